"""Per-minute counters that outlive the dashboard store: a stream job that keeps each counter's final values.

The dashboard forgets a minute a day after its last write. This job follows the topic, keeps the live counters in one small
table and moves a counter to the history once it has expired. A counter is a *session* of writes: those of one minute with
gaps of at most the time to live.

Each batch writes its tables under its own number and reads only those of earlier batches, so a batch that runs again
replaces what it wrote. Time is the topic's own: the latest arrival of any record so far.

Files may be read in any order. Records read late can belong to a counter that is in the history already, or join two of them.
They are then stored as a session of their own, and :meth:`MinuteHistory.expired` joins sessions that touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekpi.config import DEFAULTS, KpiSettings
from pulsekpi.operators import ranges, records
from pulsekpi.operators.kpis import MINUTE_KEY
from pulsekpi.session import path_exists, remove_folder
from pulsekpi.sources.messages import RECORD_KEY

_SESSION = "hour STRING, minute STRING, first_write_at TIMESTAMP, last_write_at TIMESTAMP, succ BIGINT, money DECIMAL(28,4)"
SCHEMAS = {
    "live": f"day STRING, {_SESSION}, batch_id BIGINT",
    "history": f"{_SESSION}, day STRING, batch_id BIGINT",
    "ranges": f"{ranges.RANGE_SCHEMA}, batch_id BIGINT",
    "present": "present_us BIGINT, batch_id BIGINT",
}
SESSION_COLUMNS = [*MINUTE_KEY, "first_write_at", "last_write_at", "succ", "money"]


def joined_sessions(sessions: DataFrame, ttl_s: int) -> DataFrame:
    """One row for each counter: sessions of a minute that overlap or lie at most ``ttl_s`` seconds apart become one.

    A window holds the sessions of one minute. Sum single writes with :func:`write_sessions` first, so that they are few.
    """
    minute = Window.partitionBy(*MINUTE_KEY).orderBy("first_write_at", "last_write_at")
    before = F.max("last_write_at").over(minute.rowsBetween(Window.unboundedPreceding, -1))
    gap = F.unix_micros("first_write_at") - F.unix_micros(before)
    apart = F.coalesce((gap > ttl_s * 1_000_000).cast("int"), F.lit(0))
    numbered = sessions.withColumn("_apart", apart).withColumn(
        "_session", F.sum("_apart").over(minute.rowsBetween(Window.unboundedPreceding, 0))
    )
    return _summed(numbered, *MINUTE_KEY, "_session").select(*SESSION_COLUMNS)


def write_sessions(facts: DataFrame, ttl_s: int) -> DataFrame:
    """Each minute's writes, summed by spans of ``ttl_s`` seconds of arrival, within which no gap can end a counter.

    ``facts`` has ``arrived_at``. The sums are formed before the shuffle, however busy a minute is.
    """
    writes = facts.select(
        *MINUTE_KEY, F.col("arrived_at").alias("first_write_at"), F.col("arrived_at").alias("last_write_at"),
        F.col("success_cnt").alias("succ"), "money",
        F.floor(F.unix_micros("arrived_at") / F.lit(ttl_s * 1_000_000)).alias("_span"),
    )
    return _summed(writes, *MINUTE_KEY, "_span").select(*SESSION_COLUMNS)


def _summed(sessions: DataFrame, *key: str) -> DataFrame:
    return sessions.groupBy(*key).agg(
        F.min("first_write_at").alias("first_write_at"), F.max("last_write_at").alias("last_write_at"),
        F.sum("succ").cast("bigint").alias("succ"), F.sum("money").cast("decimal(28,4)").alias("money"),
    )


class MinuteHistory:
    """The live and expired minute counters of one topic, kept under ``folder``.

    ``folder`` must be on storage that every executor and a restarted driver can reach. A restart goes on from the checkpoint
    in it. The job removes only tables of earlier batches that it wrote itself and that nothing needs any more.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: KpiSettings = DEFAULTS):
        self.spark, self.folder, self.settings = spark, folder.rstrip("/"), settings
        #: The last two batches that this object wrote. The last one may have to run again from the one before it.
        self._made: list[int] = []

    def _read(self, name: str, before: int | None = None) -> DataFrame:
        """A table's rows from batches before ``before``, or from all."""
        if not path_exists(self.spark, f"{self.folder}/{name}"):
            return self.spark.createDataFrame([], SCHEMAS[name])
        rows = self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.folder}/{name}")
        return rows if before is None else rows.where(F.col("batch_id") < before)

    def _newest(self, name: str, before: int | None = None) -> DataFrame:
        """The rows that the last batch before ``before`` wrote, for tables that each batch writes whole."""
        last = self._present(before)[1]
        return self._read(name).where(F.col("batch_id") == F.lit(last))

    def _present(self, before: int | None = None) -> tuple[int | None, int | None]:
        """The latest arrival so far in microseconds, and the last finished batch."""
        return tuple(self._read("present", before).agg(F.max("present_us"), F.max("batch_id")).first())

    def _is_expired(self, present_us: int | None) -> Column:
        return F.lit(present_us) - F.unix_micros("last_write_at") > self.settings.minute_ttl_s * 1_000_000

    def _write(self, df: DataFrame, name: str, batch_id: int, *by: str) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        writer = rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("batch_id", *by).parquet(f"{self.folder}/{name}")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        mine = batch.where(F.col("topic") == F.lit(self.settings.topic)).select(*RECORD_KEY, "value", "arrived_at")
        latest = mine.agg(F.max(F.unix_micros("arrived_at"))).first()[0]
        if latest is None:
            return
        present_us = max(latest, self._present(batch_id)[0] or latest)
        seen = self._newest("ranges", batch_id).select(*ranges.RANGE_COLUMNS)
        facts = records.recharge_facts(ranges.outside_ranges(mine, seen), self.settings, ["arrived_at"])
        ttl_s, live = self.settings.minute_ttl_s, self._newest("live", batch_id).select(*SESSION_COLUMNS)
        sessions = joined_sessions(live.unionByName(write_sessions(facts, ttl_s)), ttl_s).persist()
        try:
            self._write(sessions.where(self._is_expired(present_us)), "history", batch_id, "day")
            self._write(sessions.where(~self._is_expired(present_us)), "live", batch_id)
        finally:
            sessions.unpersist()
        self._write(ranges.merge_ranges(seen.unionByName(ranges.position_ranges(mine))), "ranges", batch_id)
        # Written last: only with it has the batch ended.
        self._write(self.spark.createDataFrame([(present_us,)], "present_us BIGINT"), "present", batch_id)
        self._clear(batch_id)

    def _clear(self, batch_id: int) -> None:
        made = [*(n for n in self._made if n != batch_id), batch_id]
        for old in made[:-2]:
            for name in ("live", "ranges", "present"):
                remove_folder(self.spark, f"{self.folder}/{name}/batch_id={old}")
        self._made = made[-2:]

    def start(self, source: DataFrame, every: str = "1 hour", available_now: bool = False) -> StreamingQuery:
        """Follow a stream of records."""
        writer = source.writeStream.foreachBatch(self.process_batch).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()

    def _counters(self) -> tuple[DataFrame, Column]:
        present_us, last = self._present()
        history = self._read("history").where(F.col("batch_id") <= F.lit(last)).select(*SESSION_COLUMNS)
        sessions = history.unionByName(self._newest("live").select(*SESSION_COLUMNS))
        return joined_sessions(sessions, self.settings.minute_ttl_s), self._is_expired(present_us)

    def expired(self) -> DataFrame:
        """Each expired counter with its first and last write and its final values. A minute may have several."""
        counters, is_expired = self._counters()
        return counters.where(is_expired)

    def live(self) -> DataFrame:
        """The counters that the dashboard still holds."""
        counters, is_expired = self._counters()
        return counters.where(~is_expired)
