"""The KPI job as a Structured Streaming query with one-second triggers.

Each micro-batch runs :meth:`KpiStreamJob.process_batch`:

1. an empty batch is skipped and writes nothing;
2. records that earlier batches have processed are dropped, and copies inside the batch are merged. Processed offsets are
   kept as merged ranges, so files may arrive in any order and nothing unseen is taken for seen;
3. the batch is cut into *steps* that take at most the intake cap from each topic partition, in offset order. In a live
   stream each step waits for its own second. A job that works off what is there computes many steps together, each with
   its own increments, totals and progress, so a long backlog doesn't cost a round of small Spark jobs for each step;
4. steps write their counter increments, then the new totals of just the counters they touched, then publish those
   totals, move the group's offsets in the shared ledger, and last write their progress;
5. after the last step the batch's rejects and ranges are written, and old increments and progress are merged.

Everything is written under the number of its step or batch, so a batch replayed after a failure replaces what it wrote.
Only steps with progress count. Totals live in tables, not in Spark state: no watermark is needed, and a record
arriving days late still adds to its request day. The province dictionary is snapshotted into the job's folder when the
job starts.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekpi.config import DEFAULTS, KpiSettings
from pulsekpi.operators import batches, kpis, ranges, records, retention, serving
from pulsekpi.session import path_exists
from pulsekpi.sources.ledger import LEDGER_SCHEMA, SharedLedger, current_ledger_version as newest_version
from pulsekpi.sources.messages import RECORD_KEY, distinct_records

#: Step numbers of one batch; a step's number is the batch's times this, plus its place in the batch.
STEPS = 1 << 20
#: Steps that are computed together while a backlog is worked off. The stored offsets move on after each such group.
STEPS_AT_ONCE = 1000
#: Folders that a request day's totals, or the steps' increments and progress, gather before they are merged.
MERGE_AFTER = 20

_TOTALS = "key STRING, field STRING, value DECIMAL(38,4), written_at TIMESTAMP, written_in BIGINT, day STRING, step BIGINT"
SCHEMAS = {
    "increments": "batch_time TIMESTAMP, key STRING, field STRING, value DECIMAL(38,4), batch_id BIGINT, step BIGINT",
    "totals": _TOTALS,
    "rejects": "topic STRING, partition_id INT, msg_offset BIGINT, reason STRING, value STRING, batch_id BIGINT",
    "progress": "topic STRING, partition_id INT, from_offset BIGINT, until_offset BIGINT, records BIGINT, orders BIGINT,"
    " succ BIGINT, batch_no BIGINT, batch_id BIGINT, step BIGINT",
    "ranges": "topic STRING, partition_id INT, from_offset BIGINT, until_offset BIGINT, offset_block BIGINT, batch_id BIGINT",
    "start": "partition_id INT, until_offset BIGINT",
}

Publisher = Callable[[DataFrame, int], None]


class KpiStreamJob:
    """One consumer group's KPI job, keeping everything under ``work_dir``.

    ``work_dir`` must be on storage every executor and a restarted driver can reach. Starting the job again
    with the same folder resumes from the recorded progress.

    With a ``ledger``, the job starts from the group's stored offsets there and moves them on after each step.
    ``counters`` (``key, field, value``) are the totals to start from. Both apply when the folder is new.
    ``publisher`` gets the totals that each step changed (``key, field, value, ttl_s, step``) and the last step's number.
    """

    def __init__(
        self,
        spark: SparkSession,
        work_dir: str,
        dictionary: DataFrame,
        settings: KpiSettings = DEFAULTS,
        strict: bool = False,
        ledger: SharedLedger | None = None,
        counters: DataFrame | None = None,
        publisher: Publisher | None = None,
    ):
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.settings = settings
        self.strict = strict
        self.ledger = ledger
        self.publisher = publisher
        self._live_from: float | None = None
        #: Numbers of the folders that this object has written, by table or part of a table, and of the merged ones among
        #: them. It removes only these.
        self._made: dict[str, list[int]] = {}
        self._merged: dict[str, list[int]] = {}
        dictionary.write.mode("overwrite").parquet(self.path("dictionary"))
        self.dictionary = spark.read.parquet(self.path("dictionary"))
        if not path_exists(spark, f"{self.path('start')}/_SUCCESS"):
            if counters is not None:
                self._seed_totals(counters)
            stored = ledger.read()[0] if ledger else spark.createDataFrame([], LEDGER_SCHEMA)
            of_group = (F.col("topic") == settings.topic) & (F.col("group_id") == settings.group_id)
            start = stored.where(of_group).groupBy("partition_id").agg(F.max("until_offset").alias("until_offset"))
            start.coalesce(1).write.mode("overwrite").parquet(self.path("start"))

    def path(self, name: str) -> str:
        return f"{self.work_dir}/{name}"

    # -- per batch -------------------------------------------------------------------------------------------

    def _read(self, name: str) -> DataFrame:
        """A table of the job; empty before its first write. Steps that have been merged are read from where they are now."""
        if not path_exists(self.spark, self.path(name)):
            return self.spark.createDataFrame([], SCHEMAS[name])
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        merged = newest_version(self.spark, self.path(f"merged/{name}"))
        if merged is None:
            return rows
        before = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(f"merged/{name}/version={merged}"))
        return before.unionByName(rows.where(F.col("step") > merged))

    def _ranges(self, blocks: tuple[int, int], batch_id: int) -> DataFrame:
        """The processed ranges in some offset blocks as the batches before ``batch_id`` left them."""
        stored = self._read("ranges").where(F.col("offset_block").between(*blocks) & (F.col("batch_id") < F.lit(batch_id)))
        newest = stored.groupBy("offset_block").agg(F.max("batch_id").alias("batch_id"))
        return stored.join(newest, ["offset_block", "batch_id"], "left_semi").select(*ranges.RANGE_COLUMNS)

    def _not_yet_processed(self, batch: DataFrame, seen: DataFrame) -> DataFrame:
        start = self._read("start").select(F.col("partition_id").alias("_p"), F.col("until_offset").alias("_start"))
        unread = batch.join(start, F.col("partition_id") == F.col("_p"), "left").where(
            F.col("_start").isNull() | (F.col("msg_offset") >= F.col("_start"))
        )
        return ranges.outside_ranges(unread.select(*batch.columns), seen)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.where(F.col("topic") == F.lit(self.settings.topic)).select(*RECORD_KEY, "value")
        first, last = batch.select(F.min("msg_offset"), F.max("msg_offset")).first()
        if last is None:
            return
        seen = self._ranges((first // ranges.BLOCK, last // ranges.BLOCK), batch_id)
        classified = records.classified_records(batch, self.settings)
        narrow = classified.select(
            *RECORD_KEY, "outcome", *records.FACT_COLUMNS,
            F.when(F.col("outcome").isin(records.REJECT_REASONS), F.col("value")).alias("value"),
        )
        # Messages are parsed before they are sorted by offset, so that their texts stay where they were read.
        narrow = distinct_records(self._not_yet_processed(narrow, seen))
        turns = ranges.capped_turns(narrow, self.settings.max_records_per_second_per_partition * self.settings.trigger_seconds)
        turns = turns.persist()
        try:
            last_turn = turns.agg(F.max("turn")).first()[0]
            if last_turn is None:
                return
            rejects = turns.where(F.col("outcome").isin(records.REJECT_REASONS)).select(
                *RECORD_KEY, F.col("outcome").alias("reason"), "value"
            )
            if self.strict and not rejects.isEmpty():
                bad = rejects.first()
                raise records.RejectedRecordError(
                    f"record {bad['topic']}/{bad['partition_id']}/{bad['msg_offset']} rejected: {bad['reason']}"
                )
            step = (F.lit(batch_id * STEPS) + F.col("turn")).alias("step")
            at_once = STEPS_AT_ONCE if self._live_from is None else 1
            for turn in range(0, last_turn + 1, at_once):
                self._wait_for_turn()
                until = min(turn + at_once, last_turn + 1) - 1
                mine = turns.where(F.col("turn").between(turn, until)).select("*", step).drop("turn")
                self._process_steps(mine, batch_id, batch_id * STEPS + turn, batch_id * STEPS + until)
            self._write(rejects, "rejects", batch_id=batch_id)
            merged = ranges.merge_ranges(seen.unionByName(ranges.position_ranges(turns)))
            self._write(merged, "ranges", "offset_block", batch_id=batch_id)
            for block in range(first // ranges.BLOCK, last // ranges.BLOCK + 1):
                self._note(f"ranges/offset_block={block}", batch_id, True)
                self._clear(f"ranges/offset_block={block}", "batch_id", batch_id)
            self._merge_steps(batch_id)
        finally:
            turns.unpersist()

    def _wait_for_turn(self) -> None:
        """In a live stream, let each step begin a trigger interval after the last, which is what keeps to the cap."""
        if self._live_from is not None:
            time.sleep(max(0.0, self._live_from + self.settings.trigger_seconds - time.monotonic()))
            self._live_from = time.monotonic()

    def _process_steps(self, step_records: DataFrame, batch_id: int, first: int, last: int) -> None:
        """Count the records of the steps ``first`` to ``last``; each record says in ``step`` which one takes it."""
        facts = step_records.where(F.col("outcome") == F.lit(records.ACCEPTED))
        layout = serving.counter_layout(kpis.minute_province_deltas(facts, by=["step"]), self.dictionary, by=["step"])
        self._write_steps(
            layout.select(
                F.current_timestamp().alias("batch_time"), "key", "field", F.col("value").cast(batches.EXACT).alias("value"),
                F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "step",
            ),
            "increments", first, last,
        )
        self._update_totals(self._read("increments").where(F.col("step").between(first, last)), first, last)
        if self.publisher:
            self.publisher(self._changed_totals(first, last), last)
        accepted = F.col("outcome") == F.lit(records.ACCEPTED)
        earlier = self._read("progress").where(F.col("step") < first).agg(F.max("batch_no")).first()[0] or 0
        read = step_records.groupBy("topic", "partition_id", "step").agg(
            F.min("msg_offset").alias("from_offset"), (F.max("msg_offset") + 1).alias("until_offset"),
            F.count(F.lit(1)).alias("records"), F.count(F.when(accepted, F.lit(1))).alias("orders"),
            F.coalesce(F.sum(F.when(accepted, F.col("success_cnt"))), F.lit(0)).cast("bigint").alias("succ"),
        )
        if self.ledger:
            # One row for each partition of the topic.
            moved = step_records.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect()
            self.ledger.advance(self.settings.topic, self.settings.group_id, [tuple(row) for row in moved])
        done = read.select(
            "topic", "partition_id", "from_offset", "until_offset", "records", "orders", "succ",
            (F.col("step") - F.lit(first) + F.lit(earlier + 1)).cast("bigint").alias("batch_no"),
            F.lit(int(batch_id)).cast("bigint").alias("batch_id"), "step",
        )
        self._write_steps(done, "progress", first, last)

    def _write_steps(self, df: DataFrame, name: str, first: int, last: int) -> None:
        """Write each step's rows into the step's own folder, replacing what an earlier attempt wrote there."""
        (
            df.withColumn("step", F.col("step").cast("bigint")).repartition("step")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("step")
            .parquet(self.path(name))
        )
        for step in range(first, last + 1):
            self._note(name, step, False)

    def _write(self, df: DataFrame, name: str, *by: str, **number: int) -> None:
        """Write rows under the number of their last step or batch, replacing what an earlier attempt wrote there."""
        ((column, value),) = number.items()
        (
            df.withColumn(column, F.lit(int(value)).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*by, column)
            .parquet(self.path(name))
        )

    # -- totals ----------------------------------------------------------------------------------------------

    def _latest_totals(self, before: int, days: list[str] | None = None) -> DataFrame:
        """Each counter's newest total among the steps before ``before``, from the folders of ``days`` only."""
        stored = self._read("totals").where(F.col("step") < before)
        if days is not None:
            stored = stored.where(F.col("day").isin(days))
        newest = F.max_by(F.struct("value", "written_at", "written_in"), "written_in")
        return stored.groupBy("day", "key", "field").agg(newest.alias("t")).select("day", "key", "field", "t.*")

    def _expired(self, now: Column) -> Column:
        """Whether a total's minute had expired by ``now``: a later write then starts it again from zero."""
        age = F.unix_micros(now) - F.unix_micros(F.col("written_at"))
        return F.col("key").startswith("C-") & (age > F.lit(self.settings.minute_ttl_s * 1_000_000))

    def _update_totals(self, increments: DataFrame, first: int, last: int) -> None:
        """New totals of the counters that each step touched: their last totals plus the increments up to that step.

        Counters belong to a request day, and only the touched days are read. A day with many folders gets one that holds
        all its latest totals. Readers take the newest total of each counter, so they find the same ones before and
        after the folders it replaces are gone.
        """
        day = F.substring("key", 3, 8).alias("day")
        # One value for each request day, a handful in a batch.
        days = [row["day"] for row in increments.select(day).distinct().collect()]
        if not days:
            return
        prior = self._latest_totals(first, days).select(
            F.col("day").alias("_day"), F.col("key").alias("_key"), F.col("field").alias("_field"),
            F.col("value").alias("_value"), "written_at", "written_in",
        )
        same = (F.col("day") == F.col("_day")) & (F.col("key") == F.col("_key")) & (F.col("field") == F.col("_field"))
        merged_days = [d for d in days if self._since_merge(f"totals/day={d}") >= MERGE_AFTER]
        # A counter has one row for each step that touched it. These steps are written at one time, so none expires between.
        so_far = Window.partitionBy("key", "field").orderBy("step").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        added = increments.select(day, "key", "field", F.sum("value").over(so_far).alias("value"), "batch_time", "step")
        joined = added.join(prior, same, "full")
        touched = F.col("key").isNotNull()
        alive = F.when(F.col("_value").isNotNull() & ~self._expired(F.col("batch_time")), F.col("_value")).otherwise(F.lit(0))
        new = joined.where(touched | F.col("_day").isin(merged_days)).select(
            F.coalesce("day", "_day").alias("day"), F.coalesce("key", "_key").alias("key"),
            F.coalesce("field", "_field").alias("field"),
            F.when(touched, F.col("value") + alive).otherwise(F.col("_value")).cast(batches.EXACT).alias("value"),
            F.coalesce("batch_time", "written_at").alias("written_at"),
            F.when(touched, F.col("step")).otherwise(F.col("written_in")).cast("bigint").alias("written_in"),
        )
        self._write(new.repartition("day"), "totals", "day", step=last)
        for d in days:
            self._note(f"totals/day={d}", last, d in merged_days)
            self._clear(f"totals/day={d}", "step", last // STEPS * STEPS)

    # -- merging -----------------------------------------------------------------------------------------------

    def _since_merge(self, part: str) -> int:
        last = max(self._merged.get(part, []), default=-1)
        return sum(number >= last for number in self._made.get(part, []))

    def _note(self, part: str, number: int, merged: bool) -> None:
        """Keep in mind that this object has written a folder."""
        for numbers in (self._made, self._merged)[: 1 + merged]:
            if number not in numbers.setdefault(part, []):
                numbers[part].append(number)

    def _clear(self, part: str, column: str, current: int) -> None:
        """Remove this object's folders that a merged one holds.

        The batch that starts with number ``current`` may have to run again, so the newest merged folder from before it
        stays, with all that came later.
        """
        kept_from = max((n for n in self._merged.get(part, []) if n < current), default=None)
        if kept_from is None:
            return
        for number in [n for n in self._made[part] if n < kept_from]:
            path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path(part)}/{column}={number}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._made[part].remove(number)

    def _merge_steps(self, batch_id: int) -> None:
        """Merge the increments and progress of earlier batches, once they have gathered many folders.

        A merged version holds everything up to its number. Readers turn to it when its write has committed, all at once,
        and then leave out the steps that it holds. Minutes keep their write sessions, so expiry results don't change.
        """
        upto = batch_id * STEPS - 1
        if self._since_merge("progress") < MERGE_AFTER or not any(n <= upto for n in self._made["progress"]):
            return
        upto = max(n for n in self._made["progress"] if n <= upto)
        old = self.committed_increments().where(F.col("step") <= upto)
        latest = old.agg(F.max("batch_time").cast("string")).first()[0]
        merged = {"progress": self._read("progress").where(F.col("step") <= upto)}
        if latest is not None:
            merged["increments"] = batches.compact_increments(old, latest, self.settings.minute_ttl_s).select(
                "batch_time", "key", "field", F.col("value").cast(batches.EXACT).alias("value"),
                F.lit(upto // STEPS).alias("batch_id"), F.lit(upto).alias("step"),
            )
        for name in sorted(merged):
            if newest_version(self.spark, self.path(f"merged/{name}")) != upto:
                merged[name].coalesce(1).write.mode("overwrite").parquet(self.path(f"merged/{name}/version={upto}"))
            if upto not in self._merged.setdefault(name, []):
                self._merged[name].append(upto)
            # What the merged version before this one doesn't hold stays for readers that have planned already.
            self._clear(name, "step", upto)

    def _seed_totals(self, counters: DataFrame) -> None:
        """Take over stored counters, as if written before the first step."""
        rows = counters.select(
            F.substring("key", 3, 8).alias("day"), "key", "field", F.col("value").cast(batches.EXACT).alias("value"),
            F.current_timestamp().alias("written_at"), F.lit(-1).cast("bigint").alias("written_in"),
        )
        self._write(rows, "totals", "day", step=-1)

    def changed_totals(self, step: int) -> DataFrame:
        """The totals that a step changed, as they are published: ``key, field, value, ttl_s``."""
        return self._changed_totals(step, step).drop("step")

    def _changed_totals(self, first: int, last: int) -> DataFrame:
        ttl = F.when(F.col("key").startswith("C-"), F.lit(self.settings.minute_ttl_s)).cast("bigint")
        mine = self._read("totals").where((F.col("step") >= first) & F.col("written_in").between(first, last))
        # A merged folder repeats totals that others hold.
        return mine.select(
            "key", "field", F.col("value").cast("double").alias("value"), ttl.alias("ttl_s"), F.col("written_in").alias("step")
        ).dropDuplicates(["key", "field", "step"])

    # -- running ---------------------------------------------------------------------------------------------

    def start(self, source: DataFrame, available_now: bool = False, query_name: str | None = None) -> StreamingQuery:
        """Start the query on a stream of records. ``available_now`` drains what is there and stops.

        With a ledger the group is marked as running; call :meth:`stop`, or :meth:`run` in place of this, to end it.
        """
        if self.ledger:
            self.ledger.start_group(self.settings.topic, self.settings.group_id)
        self._live_from = None if available_now else float("-inf")
        writer = source.writeStream.foreachBatch(self.process_batch).option(
            "checkpointLocation", self.path("checkpoint")
        )
        if query_name:
            writer = writer.queryName(query_name)
        if available_now:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{int(self.settings.trigger_seconds)} seconds")
        return writer.start()

    def stop(self, query: StreamingQuery) -> None:
        """Stop the query and take the group's running mark away."""
        try:
            query.stop()
        finally:
            if self.ledger:
                self.ledger.stop_group(self.settings.topic, self.settings.group_id)

    def run(self, source: DataFrame) -> None:
        """Process everything that is there, then stop."""
        query = self.start(source, available_now=True)
        try:
            query.awaitTermination()
        finally:
            self.stop(query)

    def _committed(self, name: str, number: str) -> DataFrame:
        return self._read(name).join(self._read("progress").select(number).distinct(), number, "left_semi")

    def committed_increments(self) -> DataFrame:
        """Increments of steps that recorded their progress."""
        return self._committed("increments", "step")

    def totals(self) -> DataFrame:
        """Absolute counters: ``key, field, value`` after the last step with progress. No rows before the first fact.

        A minute that has expired keeps its last total here; see :meth:`minute_counters` for the live ones.
        """
        last = self._read("progress").agg(F.max("step")).first()[0]
        latest = self._latest_totals(0 if last is None else last + 1)
        return latest.select("key", "field", F.col("value").cast("double").alias("value"))

    def minute_counters(self, as_of, ttl_s: int | None = None) -> DataFrame:
        """Per-minute counters as the dashboard store holds them at ``as_of``: a minute lives ``ttl_s`` seconds
        after the last batch that wrote it, and a write after a longer gap starts it again."""
        writes = retention.increment_writes(self.committed_increments())
        return retention.minute_retention(writes, as_of, ttl_s or self.settings.minute_ttl_s)

    def steps(self) -> DataFrame:
        """What each step read from each partition, in ``batch_no`` order."""
        return self._read("progress").select(
            "batch_no", "partition_id", "from_offset", "until_offset", "records", "orders", "succ"
        )

    def progress(self) -> DataFrame:
        """The job's own ledger: the next offset per topic and partition."""
        return (
            self._read("progress")
            .groupBy("topic", "partition_id")
            .agg(F.max("until_offset").alias("until_offset"))
        )

    def rejects(self) -> DataFrame:
        """Rejected records of committed batches, each with its reason and message."""
        return self._committed("rejects", "batch_id")
