"""Batch jobs over stored messages: full backfill, rebuild of chosen days, and restart from stored offsets.

Each job parses the messages once. The classified records (one narrow row per distinct record: outcome, fact
columns, and the message only when it is rejected) are written as a table in the job's folder; every output
is derived from that table, which cuts the lineage back to the raw scan and lets a lost executor's work be
redone from the table rather than from the messages.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsekpi.config import DEFAULTS, KpiSettings
from pulsekpi.operators import kpis, offsets, records, serving
from pulsekpi.session import new_run_dir, path_exists
from pulsekpi.sources.counters import stored_kpi_counters
from pulsekpi.sources.ledger import (
    current_ledger_version,
    next_ledger_version,
    read_current_ledger,
    write_ledger_version,
)
from pulsekpi.sources.messages import RECORD_KEY, distinct_records
from pulsekpi.streaming.archive import TopicArchive

KPI_TABLES = ("daily_overview", "hourly_trend", "province_success", "minute_volume")

# Column types of the stored KPI tables; ``day`` is the partition column and must stay text.
KPI_SCHEMAS = {
    "daily_overview": "total BIGINT, succ BIGINT, money DOUBLE, total_time_ms BIGINT, day STRING",
    "hourly_trend": "hour STRING, total BIGINT, succ BIGINT, day STRING",
    "province_success": "province STRING, succ BIGINT, day STRING",
    "minute_volume": "hour STRING, minute STRING, succ BIGINT, money DOUBLE, day STRING",
}
KPI_COLUMNS = {
    "daily_overview": ["day", "total", "succ", "money", "total_time_ms"],
    "hourly_trend": ["day", "hour", "total", "succ"],
    "province_success": ["day", "province", "succ"],
    "minute_volume": ["day", "hour", "minute", "succ", "money"],
}

CLASSIFIED_COLUMNS = [*RECORD_KEY, "outcome", *records.FACT_COLUMNS, "value"]

DELTAS = "minute_province_deltas"
DELTAS_SCHEMA = ("hour STRING, minute STRING, province_code STRING, orders BIGINT, succ BIGINT, "
                 "money DECIMAL(28,4), total_time_ms BIGINT, day STRING")
DELTAS_COLUMNS = ["day", "hour", "minute", "province_code", "orders", "succ", "money", "total_time_ms"]


def write_classified(messages: DataFrame, path: str, settings: KpiSettings = DEFAULTS) -> DataFrame:
    """Parse, classify and deduplicate records of the topic, write them to ``path`` and read them back.

    Only rejected records keep their message text, so the shuffle and the table carry narrow rows.
    """
    mine = messages.where(F.col("topic") == F.lit(settings.topic)).select(*RECORD_KEY, "value")
    classified = records.classified_records(mine, settings)
    narrow = classified.select(
        *RECORD_KEY,
        "outcome",
        *records.FACT_COLUMNS,
        F.when(F.col("outcome").isin(records.REJECT_REASONS), F.col("value")).alias("value"),
    )
    distinct_records(narrow).write.mode("overwrite").parquet(path)
    return messages.sparkSession.read.parquet(path)


def _kpi_frames(deltas: DataFrame, dictionary: DataFrame) -> dict[str, DataFrame]:
    return {
        "daily_overview": kpis.daily_overview(deltas),
        "hourly_trend": kpis.hourly_trend(deltas),
        "province_success": kpis.province_success(deltas, dictionary),
        "minute_volume": kpis.minute_volume(deltas),
    }


def _write_kpi(df: DataFrame, path: str, only_days: bool) -> None:
    writer = df.repartition("day").write.mode("overwrite").partitionBy("day")
    if only_days:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)


def _replace_days(df: DataFrame, path: str, days: list[str]) -> None:
    """Replace ``days`` of a stored table by the rows of ``df``; a day that ``df`` lacks is emptied."""
    _write_kpi(df, path, only_days=True)
    present = {row["day"] for row in df.select("day").distinct().collect()}
    for day in days:
        if day not in present and path_exists(df.sparkSession, f"{path}/day={day}"):
            df.drop("day").limit(0).write.mode("overwrite").parquet(f"{path}/day={day}")


def _days(first_day: str, last_day: str) -> list[str]:
    first, last = (datetime.strptime(day, "%Y%m%d") for day in (first_day, last_day))
    return [(first + timedelta(days=n)).strftime("%Y%m%d") for n in range((last - first).days + 1)]


def run_together(writes: list[Callable[[], None]]) -> None:
    """Run independent writes as concurrent Spark jobs; each is small, so together they keep all slots busy."""
    with ThreadPoolExecutor(max_workers=len(writes)) as pool:
        for future in [pool.submit(write) for write in writes]:
            future.result()


def read_deltas(spark: SparkSession, store_dir: str) -> DataFrame:
    """The stored finest-grain sums, partitioned by request day (kept as text)."""
    return spark.read.schema(DELTAS_SCHEMA).parquet(f"{store_dir}/{DELTAS}").select(*DELTAS_COLUMNS)


def read_kpi_tables(spark: SparkSession, kpi_dir: str) -> dict[str, DataFrame]:
    """The stored KPI tables, with ``day`` kept as text."""
    return {
        name: spark.read.schema(KPI_SCHEMAS[name]).parquet(f"{kpi_dir}/{name}").select(*KPI_COLUMNS[name])
        for name in KPI_TABLES
    }


def layout_from_tables(tables: dict[str, DataFrame]) -> DataFrame:
    return serving.serving_layout(
        tables["daily_overview"], tables["hourly_trend"], tables["province_success"], tables["minute_volume"]
    )


def kpi_batch_backfill(
    messages: DataFrame,
    dictionary: DataFrame,
    out_dir: str,
    settings: KpiSettings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Recompute the four KPI tables, the reject table and the counter layout from stored messages.

    Writes ``<out_dir>/rejects``, the finest-grain sums ``<out_dir>/minute_province_deltas``, the KPI tables
    ``<out_dir>/kpi/<table>`` (partitioned by request day) and ``<out_dir>/counters``, each overwritten, so
    running it again on the same input leaves the same tables. The KPI tables and counters are rollups of the
    small sums table, which is bounded by days x minutes x provinces whatever the message volume.
    Returns the counters as written. With ``strict`` the job fails at the first rejected record instead.
    """
    spark = messages.sparkSession
    classified = write_classified(messages, f"{out_dir}/classified_records", settings)
    rejects = classified.where(F.col("outcome").isin(records.REJECT_REASONS)).select(
        *RECORD_KEY, F.col("outcome").alias("reason"), "value"
    )
    if strict and rejects.limit(1).count() > 0:
        first = rejects.limit(1).collect()[0]
        raise records.RejectedRecordError(
            f"record {first['topic']}/{first['partition_id']}/{first['msg_offset']} rejected: {first['reason']}"
        )
    facts = classified.where(F.col("outcome") == F.lit(records.ACCEPTED))
    run_together([
        lambda: rejects.write.mode("overwrite").parquet(f"{out_dir}/rejects"),
        lambda: _write_kpi(kpis.minute_province_deltas(facts), f"{out_dir}/{DELTAS}", only_days=False),
    ])
    deltas = read_deltas(spark, out_dir)
    writes = [
        (lambda f=frame, n=name: _write_kpi(f.select(*KPI_COLUMNS[n]), f"{out_dir}/kpi/{n}", only_days=False))
        for name, frame in _kpi_frames(deltas, dictionary).items()
    ]
    writes.append(lambda: serving.counter_layout(deltas, dictionary).write.mode("overwrite").parquet(
        f"{out_dir}/counters"))
    run_together(writes)
    return spark.read.parquet(f"{out_dir}/counters")


def kpi_day_rebuild(
    messages: DataFrame,
    dictionary: DataFrame,
    store_dir: str,
    first_day: str,
    last_day: str,
    settings: KpiSettings = DEFAULTS,
) -> DataFrame:
    """Recompute request days ``first_day``..``last_day`` from all stored records and replace only those days
    in a store written by :func:`kpi_batch_backfill`; other days stay as they are.

    Facts are narrowed to the days right after classification, before the deduplication shuffle. Their
    finest-grain sums replace the chosen days of ``<store_dir>/minute_province_deltas``; the KPI tables'
    chosen days are then rebuilt from those partitions, and so are their counters. A chosen day without facts is
    emptied. Returns the counter layout of the chosen days.
    """
    spark = messages.sparkSession
    mine = messages.where(F.col("topic") == F.lit(settings.topic)).select(*RECORD_KEY, "value")
    classified = records.classified_records(mine, settings)
    in_range = F.col("day").between(F.lit(first_day), F.lit(last_day))
    facts = records.facts_from_classified(classified.where(in_range))
    days = _days(first_day, last_day)
    work_dir = new_run_dir(spark, "day_rebuild_parts")
    kpis.minute_province_deltas(facts).write.parquet(f"{work_dir}/sums")
    _replace_days(spark.read.parquet(f"{work_dir}/sums"), f"{store_dir}/{DELTAS}", days)
    deltas = read_deltas(spark, store_dir).where(in_range)
    run_together([
        (lambda f=frame, n=name: _replace_days(f.select(*KPI_COLUMNS[n]), f"{store_dir}/kpi/{n}", days))
        for name, frame in _kpi_frames(deltas, dictionary).items()
    ])
    rebuilt = serving.counter_layout(deltas, dictionary)
    # The day is part of a counter's key: A-<day>, B-<day>, C-<day><hour><minute>.
    of_other_days = ~F.substring("key", 3, 8).between(first_day, last_day)
    counters = spark.read.parquet(f"{store_dir}/counters").where(of_other_days).unionByName(rebuilt)
    counters.write.parquet(f"{work_dir}/counters")
    spark.read.parquet(f"{work_dir}/counters").write.mode("overwrite").parquet(f"{store_dir}/counters")
    return spark.read.parquet(f"{work_dir}/counters").where(~of_other_days)


def kpi_restart_resume(
    messages: DataFrame | TopicArchive,
    ledger: DataFrame,
    snapshot: DataFrame,
    dictionary: DataFrame,
    out_dir: str,
    settings: KpiSettings = DEFAULTS,
) -> DataFrame:
    """Restart a consumer group: read what it has not processed, add the new sums to the stored counters,
    then move its offsets forward.

    ``ledger`` and ``snapshot`` are where the group's first restart into ``out_dir`` starts from. Later ones go on
    from what the last one stored there, so each record counts once. Partitions without a stored offset are read from
    their start. Counters (prior value plus new sum, 0 where absent) go to ``<out_dir>/counters/version=<n>``, then
    the merged ledger to version ``n`` of ``<out_dir>/offset_ledger``. Counters count only with their ledger, so a
    restart that fails in between changes neither. Returns the counters as written.

    Given a :class:`~pulsekpi.streaming.archive.TopicArchive`, only the blocks from the stored offsets on are read.
    """
    spark = ledger.sparkSession
    ledgers = f"{out_dir}/offset_ledger"
    prior, last = stored_kpi_counters(snapshot), current_ledger_version(spark, ledgers)
    if last is not None:
        ledger = read_current_ledger(spark, ledgers)
        prior = spark.read.parquet(f"{out_dir}/counters/version={last}")
    if isinstance(messages, TopicArchive):
        unread = messages.unread(ledger, settings.group_id)
    else:
        unread = offsets.unread_records(messages, ledger, settings.topic, settings.group_id)
    facts = records.recharge_facts(unread.select(*RECORD_KEY, "value"), settings)
    new = serving.counter_layout(kpis.minute_province_deltas(facts), dictionary)
    version = next_ledger_version(spark, ledgers)
    written = f"{out_dir}/counters/version={version}"
    serving.add_counters(prior, new).write.parquet(written)

    merged = offsets.offset_ledger_upsert(ledger, offsets.next_offsets(unread, settings.topic), settings.group_id)
    write_ledger_version(merged, ledgers, version)
    return spark.read.parquet(written)


def read_written_ledger(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ledger a restart wrote: the newest committed version under ``<out_dir>/offset_ledger``."""
    return read_current_ledger(spark, f"{out_dir}/offset_ledger")
