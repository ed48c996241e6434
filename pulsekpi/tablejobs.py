"""Ready-made jobs over a folder of stored tables (see :mod:`pulsekpi.tables`).

Each function takes a ``SparkSession`` and the folder, and returns the result as a DataFrame. Jobs that write
tables put them in a fresh run folder under the cluster's shared work folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekpi.config import DEFAULTS
from pulsekpi.functions.timecode import utc_instant
from pulsekpi.operators import accounts, batches, kpis, offsets, outages, quality, records, retention, serving
from pulsekpi.operators import lookup
from pulsekpi.plans import backfill
from pulsekpi.session import new_run_dir
from pulsekpi.sources.counters import stored_kpi_counters
from pulsekpi.sources import ledger
from pulsekpi.sources.messages import MESSAGE_COLUMNS, distinct_records, log_stream_source
from pulsekpi.streaming.archive import TopicArchive
from pulsekpi.streaming.expiry import MinuteHistory
from pulsekpi.streaming.job import KpiStreamJob
from pulsekpi.streaming.publish import file_publisher, minute_ttl, publish_files
from pulsekpi.tables import MESSAGES, TableFolder

# Moments used by the dated reports: the dashboard snapshot is taken at AS_OF, and consumers are rewound to
# REWIND_TO. Day rebuilds cover REBUILD_DAYS.
AS_OF = "2026-03-31 12:00:00"
REWIND_TO = "2026-03-15 00:00:00"
REBUILD_DAYS = ("20260310", "20260312")


def _facts(spark: SparkSession, folder: str, extra: list[str] | None = None) -> DataFrame:
    return records.recharge_facts(TableFolder(spark, folder).messages(), DEFAULTS, extra)


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.minute_province_deltas(_facts(spark, folder))


def parse_json_log(spark: SparkSession, folder: str) -> DataFrame:
    msgs = TableFolder(spark, folder).messages().select("topic", "partition_id", "msg_offset", "value")
    parsed = records.parse_json_log(msgs).drop("value")
    return distinct_records(parsed)


def filter_service(spark: SparkSession, folder: str) -> DataFrame:
    msgs = TableFolder(spark, folder).messages().select("topic", "partition_id", "msg_offset", "value")
    kept = records.filter_service(records.parse_json_log(msgs)).drop("value", "is_object")
    return distinct_records(kept)


def recharge_facts(spark: SparkSession, folder: str) -> DataFrame:
    return _facts(spark, folder)


def success_measures(spark: SparkSession, folder: str) -> DataFrame:
    return records.success_measures(_facts(spark, folder))


def recharge_latency(spark: SparkSession, folder: str) -> DataFrame:
    return records.recharge_latency(_facts(spark, folder))


def time_buckets(spark: SparkSession, folder: str) -> DataFrame:
    return records.time_buckets(_facts(spark, folder))


def reject_bad_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.reject_bad_records(TableFolder(spark, folder).messages())


def input_accounting(spark: SparkSession, folder: str) -> DataFrame:
    return records.input_accounting(TableFolder(spark, folder).messages())


def province_dictionary_load(spark: SparkSession, folder: str) -> DataFrame:
    return TableFolder(spark, folder).dictionary()


def province_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.province_name_lookup(_facts(spark, folder), TableFolder(spark, folder).dictionary())


def minute_province_deltas(spark: SparkSession, folder: str) -> DataFrame:
    return _deltas(spark, folder)


def daily_overview(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_overview(_deltas(spark, folder))


def hourly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.hourly_trend(_deltas(spark, folder))


def province_success(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.province_success(_deltas(spark, folder), TableFolder(spark, folder).dictionary())


def minute_volume(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.minute_volume(_deltas(spark, folder))


def daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.daily_rates(kpis.daily_overview(_deltas(spark, folder)))


def province_daily_rates(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.province_daily_rates(_deltas(spark, folder), TableFolder(spark, folder).dictionary())


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    facts = records.recharge_facts(TableFolder(spark, folder).messages(), DEFAULTS, extra_fields=("channel",))
    return kpis.channel_mix(facts)


def latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return kpis.latency_percentiles(_facts(spark, folder))


def serving_layout(spark: SparkSession, folder: str) -> DataFrame:
    return serving.counter_layout(_deltas(spark, folder), TableFolder(spark, folder).dictionary())


def unmapped_provinces(spark: SparkSession, folder: str) -> DataFrame:
    return lookup.unmapped_provinces(_facts(spark, folder), TableFolder(spark, folder).dictionary())


def offset_ledger_scan(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.offset_ledger_scan(TableFolder(spark, folder).ledger(), DEFAULTS.topic, DEFAULTS.group_id)


def log_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct record of the topic, columns as landed."""
    return distinct_records(TableFolder(spark, folder).messages().select(*MESSAGE_COLUMNS))


def counter_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return serving.reconcile_counters(stored_kpi_counters(tables.counter_snapshot()), serving_layout(spark, folder))


# -- outages and accounts --------------------------------------------------------------------------------------


def success_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Hours in which a province's success rate fell clearly below its own rate of the week before."""
    return outages.success_drop_alerts(_deltas(spark, folder), TableFolder(spark, folder).dictionary())


def failure_drilldown(spark: SparkSession, folder: str) -> DataFrame:
    """Failures per day by province, channel and result code, to find the cause after an alert."""
    tables = TableFolder(spark, folder)
    facts = records.recharge_facts(tables.messages(), DEFAULTS, ["result_code"], ("channel",))
    return outages.failure_drilldown(facts, tables.dictionary())


def longest_failure_run(spark: SparkSession, folder: str) -> DataFrame:
    """Each province's longest unbroken run of failures per day, to see when it was down."""
    return outages.longest_failure_run(_facts(spark, folder, ["request_id"]), TableFolder(spark, folder).dictionary())


def active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts topped up per day, within seven days and for the first time."""
    facts = records.recharge_facts(TableFolder(spark, folder).messages(), DEFAULTS, extra_fields=("chargeNo",))
    return accounts.active_accounts(facts)


# -- offsets -------------------------------------------------------------------------------------------------


def resume_from_offsets(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return offsets.resume_from_offsets(tables.messages(), tables.ledger(), DEFAULTS.topic, DEFAULTS.group_id)


def offset_ledger_upsert(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    new = offsets.next_offsets(tables.messages(), DEFAULTS.topic)
    shared = _shared_ledger(tables)
    stored, version = shared.read()
    shared.replace(offsets.offset_ledger_upsert(stored, new, DEFAULTS.group_id), version)
    return shared.read()[0]


def _shared_ledger(tables: TableFolder) -> ledger.SharedLedger:
    """A ledger in a folder of its own that holds the stored rows."""
    shared = ledger.SharedLedger(tables.spark, new_run_dir(tables.spark, "ledger"))
    shared.replace(tables.ledger(), 0)
    return shared


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return offsets.consumer_lag(tables.messages(), tables.ledger(), DEFAULTS.topic, DEFAULTS.group_id)


def offsets_for_time(spark: SparkSession, folder: str) -> DataFrame:
    return offsets.offsets_for_time(TableFolder(spark, folder).messages(), REWIND_TO, DEFAULTS.topic)


def ledger_rewind_to_time(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    shared = _shared_ledger(tables)
    stored, version = shared.read()
    rewound = offsets.ledger_rewind_to_time(tables.messages(), stored, REWIND_TO, DEFAULTS.topic, DEFAULTS.group_id)
    shared.replace_stopped(rewound, version, DEFAULTS.topic, DEFAULTS.group_id)
    return shared.read()[0]


# -- data quality ----------------------------------------------------------------------------------------------


def duplicate_request_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_request_ids(_facts(spark, folder, ["request_id", "arrived_at"]))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    return quality.late_arrivals(_facts(spark, folder, ["request_id", "arrived_at"]))


def partition_peak_rate(spark: SparkSession, folder: str) -> DataFrame:
    return quality.partition_peak_rate(
        TableFolder(spark, folder).messages(), DEFAULTS.max_records_per_second_per_partition
    )


def offset_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Offset ranges missing from the landed topic, to check before counters are rebuilt from it."""
    return quality.offset_gap_audit(TableFolder(spark, folder).messages())


# -- expiry and snapshots ----------------------------------------------------------------------------------------


def minute_retention(spark: SparkSession, folder: str) -> DataFrame:
    facts = _facts(spark, folder, ["arrived_at"])
    return retention.minute_retention(retention.fact_writes(facts), AS_OF, DEFAULTS.minute_ttl_s)


def _snapshot_parts(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return retention.snapshot_sums(_facts(spark, folder, ["arrived_at"]), AS_OF, DEFAULTS.minute_ttl_s)


def serving_snapshot_as_of(spark: SparkSession, folder: str) -> DataFrame:
    deltas, live = _snapshot_parts(spark, folder)
    dictionary = TableFolder(spark, folder).dictionary()
    return serving.serving_layout(
        kpis.daily_overview(deltas), kpis.hourly_trend(deltas), kpis.province_success(deltas, dictionary), live
    )


# -- per-batch increments ------------------------------------------------------------------------------------------


def _increments(spark: SparkSession, folder: str) -> DataFrame:
    return batches.batch_increments(_facts(spark, folder, ["arrived_at"]), TableFolder(spark, folder).dictionary())


def counter_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Per-second increments written under their batch identity, read back from the written table."""
    out = new_run_dir(spark, "counter_sink")
    batches.write_increments(_increments(spark, folder), f"{out}/increments")
    return batches.read_increments(spark, f"{out}/increments")


def running_totals(spark: SparkSession, folder: str) -> DataFrame:
    return batches.running_totals(_increments(spark, folder))


def delta_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Increments from more than a day before ``AS_OF`` merged, written as a new increment table and read back."""
    out = new_run_dir(spark, "delta_compaction")
    batches.write_increments(_increments(spark, folder), f"{out}/increments")
    stored = batches.read_increments(spark, f"{out}/increments")
    compacted = batches.compact_increments(stored, _day_before(AS_OF), DEFAULTS.minute_ttl_s)
    batches.write_increments(compacted, f"{out}/compacted")
    return batches.read_increments(spark, f"{out}/compacted")


def _day_before(moment: str) -> str:
    return (datetime.fromisoformat(moment) - timedelta(seconds=DEFAULTS.minute_ttl_s)).strftime("%Y-%m-%d %H:%M:%S")


# -- whole jobs ------------------------------------------------------------------------------------------------------


def kpi_batch_backfill(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return backfill.kpi_batch_backfill(tables.messages(""), tables.dictionary(), new_run_dir(spark, "backfill"))


def kpi_day_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill every day into a fresh store, then rebuild ``REBUILD_DAYS`` in place."""
    tables = TableFolder(spark, folder)
    out = new_run_dir(spark, "day_rebuild")
    backfill.kpi_batch_backfill(tables.messages(""), tables.dictionary(), out)
    first, last = REBUILD_DAYS
    return backfill.kpi_day_rebuild(tables.messages(""), tables.dictionary(), out, first, last)


def kpi_restart_resume(spark: SparkSession, folder: str) -> DataFrame:
    tables = TableFolder(spark, folder)
    return backfill.kpi_restart_resume(
        tables.messages(""), tables.ledger(), tables.counter_snapshot(), tables.dictionary(),
        new_run_dir(spark, "restart"),
    )


def log_stream_records(spark: SparkSession, folder: str) -> DataFrame:
    """The topic read as a stream into a Parquet table (exactly-once file sink), then one row per record."""
    out = new_run_dir(spark, "log_stream")
    stream = log_stream_source(spark, TableFolder(spark, folder).path(MESSAGES), DEFAULTS.topic, 1)
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/records")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return distinct_records(spark.read.schema(stream.schema).parquet(f"{out}/records").select(*MESSAGE_COLUMNS))


def kpi_stream_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the streaming job over the stored topic until it is drained; the counters it holds at the end."""
    tables = TableFolder(spark, folder)
    job = KpiStreamJob(spark, new_run_dir(spark, "stream"), tables.dictionary())
    job.run(log_stream_source(spark, tables.path(MESSAGES), DEFAULTS.topic, max_bytes_per_trigger=1 << 30))
    return job.totals()


def backlog_catchup(spark: SparkSession, folder: str) -> DataFrame:
    """Catch the group up from its stored offsets at the intake cap, and show what each batch read from each partition.

    Counters go on from the stored ones. After every batch the changed totals are published and the group's offsets moved.
    """
    tables, out = TableFolder(spark, folder), new_run_dir(spark, "catchup")
    shared = ledger.SharedLedger(spark, f"{out}/ledger")
    shared.replace(tables.ledger(), 0)
    job = KpiStreamJob(
        spark, f"{out}/job", tables.dictionary(), ledger=shared, counters=stored_kpi_counters(tables.counter_snapshot()),
        publisher=file_publisher(f"{out}/published"),
    )
    job.run(log_stream_source(spark, tables.path(MESSAGES), DEFAULTS.topic))
    return job.steps()


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the topic as a stream until it is drained; the archive's table of contents."""
    archive = TopicArchive(spark, new_run_dir(spark, "archive"))
    source = log_stream_source(spark, TableFolder(spark, folder).path(MESSAGES), DEFAULTS.topic)
    archive.start(source, available_now=True).awaitTermination()
    return archive.table_of_contents()


def expired_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Follow the topic until it is drained; the final values of every minute counter that has expired by then."""
    history = MinuteHistory(spark, new_run_dir(spark, "minute_history"))
    source = log_stream_source(spark, TableFolder(spark, folder).path(MESSAGES), DEFAULTS.topic)
    history.start(source, available_now=True).awaitTermination()
    return history.expired()


def kv_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the counters as they stand at ``AS_OF`` (live minutes with the seconds they have left) as files for a
    loader, and read back what was published."""
    deltas, live = _snapshot_parts(spark, folder)
    dictionary = TableFolder(spark, folder).dictionary()
    day_rows = serving.serving_layout(
        kpis.daily_overview(deltas), kpis.hourly_trend(deltas), kpis.province_success(deltas, dictionary), None
    ).withColumn("ttl_s", F.lit(None).cast("bigint"))
    minutes = minute_ttl(live, utc_instant(AS_OF), DEFAULTS.minute_ttl_s).select(
        F.concat(F.lit("C-"), "day", "hour", "minute").alias("key"),
        F.inline(F.array(
            F.struct(F.lit("succ").alias("field"), F.col("succ").cast("double").alias("value")),
            F.struct(F.lit("money").alias("field"), F.col("money").cast("double").alias("value")),
        )),
        "ttl_s",
    )
    spool = new_run_dir(spark, "kv_publish") + "/spool"
    publish_files(day_rows.unionByName(minutes), spool)
    return spark.read.schema("key STRING, field STRING, value DOUBLE, ttl_s BIGINT").json(spool)
