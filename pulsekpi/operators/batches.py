"""Per-batch counter increments: what each one-second batch adds to every counter it touches.

A batch is the set of records that arrived within one UTC second, the unit the streaming job processes. The
increments of all batches add up to the counter layout over all facts, so totals, running totals and expiry
can all be rebuilt from them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulsekpi.operators.kpis import minute_province_deltas
from pulsekpi.functions.timecode import utc_instant
from pulsekpi.operators.serving import counter_layout
from pulsekpi.session import path_exists
from pulsekpi.sources.messages import arrival_second

INCREMENT_COLUMNS = ["batch_time", "key", "field", "value"]
EXACT = "decimal(38,4)"


def batch_increments(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``batch_time, key, field, value``: the counter layout of each arrival second's facts.

    ``facts`` carries ``arrived_at``. Sums are taken per second at the finest grain first, so the rollups and
    the dictionary join work on pre-aggregated rows.
    """
    stamped = facts.withColumn("batch_time", arrival_second(F.col("arrived_at")))
    deltas = minute_province_deltas(stamped, by=["batch_time"])
    return counter_layout(deltas, dictionary, by=["batch_time"]).select(*INCREMENT_COLUMNS)


WRITTEN = "batch_time TIMESTAMP, key STRING, field STRING, value DECIMAL(38,4), write_id BIGINT"
WRITTEN_BATCHES = "batch_time TIMESTAMP, write_id BIGINT"


def write_increments(increments: DataFrame, path: str, rewritten: DataFrame | None = None) -> None:
    """Store increments under their batch identity so that writing a batch again replaces it and nothing else.

    Each call appends its rows under a write id of its own, then the list of batches it holds. A batch counts as
    its latest listed write has it, so a failed write changes nothing. ``rewritten`` lists every batch of the write
    (``batch_time``), also those that now have no rows and so lose their old ones; by default the batches that have
    rows. There is one writer at a time. Values are stored exactly, integer counts and decimal amounts alike.
    """
    spark = increments.sparkSession
    last = _written(spark, f"{path}/batches", WRITTEN_BATCHES).agg(F.max("write_id")).first()[0]
    write_id = F.lit(0 if last is None else last + 1).cast("bigint").alias("write_id")
    rows = increments.select("batch_time", "key", "field", F.col("value").cast(EXACT).alias("value"), write_id)
    rows.write.mode("append").partitionBy("write_id").parquet(f"{path}/rows")
    if rewritten is None:
        rewritten = spark.read.schema(WRITTEN).parquet(f"{path}/rows").where(F.col("write_id") == write_id)
    rewritten.select("batch_time").distinct().select("batch_time", write_id).write.mode("append").parquet(f"{path}/batches")


def _written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_increments(spark: SparkSession, path: str) -> DataFrame:
    """The stored increments, each batch as its latest write has it."""
    latest = _written(spark, f"{path}/batches", WRITTEN_BATCHES).groupBy("batch_time").agg(
        F.max("write_id").alias("write_id")
    )
    return _written(spark, f"{path}/rows", WRITTEN).join(latest, ["batch_time", "write_id"], "left_semi").select(
        "batch_time", "key", "field", F.col("value").cast("double").alias("value")
    )


def running_totals(increments: DataFrame) -> DataFrame:
    """After each batch, the running total of every counter it touched.

    Each counter's batches are ordered by time and summed exactly. A counter's batches are bounded by the
    seconds in which its facts arrived (its day plus however late its records come), not by data volume.
    """
    ordered = Window.partitionBy("key", "field").orderBy("batch_time").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return increments.select(
        "batch_time", "key", "field",
        F.sum(F.col("value").cast(EXACT)).over(ordered).cast("double").alias("value"),
    )


def compact_increments(increments: DataFrame, before: datetime | str, ttl_s: int = 86_400) -> DataFrame:
    """Merge batches older than ``before`` into fewer rows, keeping every total and every minute expiry result.

    Day and province counters never expire, so their old batches collapse into one row per counter, stamped
    with the last old batch time. A minute counter's old batches collapse per write session (writes no more
    than ``ttl_s`` apart), stamped with the session's last write: later writes then see the same gap as before,
    and the sum since the last restart is unchanged. Batches from ``before`` on are kept as they are.
    Expiry results are preserved for moments from ``before`` on.
    """
    cutoff = utc_instant(before)
    old = increments.where(F.col("batch_time") < cutoff)
    recent = increments.where(F.col("batch_time") >= cutoff)
    is_minute = F.col("key").startswith("C-")

    # A minute's rows in time order; both fields of one batch share its time, so their gap is 0 and only a
    # gap longer than the time to live starts a new session.
    ordered = Window.partitionBy("key").orderBy("batch_time")
    gap = F.unix_micros(F.col("batch_time")) - F.unix_micros(F.lag("batch_time").over(ordered))
    starts = F.coalesce((gap > F.lit(int(ttl_s) * 1_000_000)).cast("int"), F.lit(0))
    minute_rows = old.where(is_minute).withColumn("_session", F.sum(starts).over(ordered))
    other_rows = old.where(~is_minute).withColumn("_session", F.lit(0))
    merged = (
        minute_rows.unionByName(other_rows)
        .groupBy("key", "field", "_session")
        .agg(
            F.max("batch_time").alias("batch_time"),
            F.sum(F.col("value").cast(EXACT)).cast("double").alias("value"),
        )
        .select(*INCREMENT_COLUMNS)
    )
    return merged.unionByName(recent.select(*INCREMENT_COLUMNS))


def totals_from_increments(increments: DataFrame) -> DataFrame:
    """Absolute counter values: every batch's increments summed exactly."""
    return increments.groupBy("key", "field").agg(
        F.sum(F.col("value").cast(EXACT)).cast("double").alias("value")
    )
