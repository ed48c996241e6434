"""Data-quality reports over facts and records: repeats, late arrivals, intake peaks and missing offsets.

The aggregates here are algebraic (count, sum, min, max), so Spark combines them before the shuffle and a
hot key costs one partial row per task rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.functions.timecode import time_code_millis, utc_day_text
from pulsekpi.sources.messages import arrival_second


def duplicate_request_ids(facts: DataFrame) -> DataFrame:
    """Request IDs carried by two or more fact rows, which the counters count again.

    ``facts`` must hold one row per record (stored copies removed) with ``request_id`` and ``arrived_at``.
    """
    return (
        facts.groupBy("request_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.sum("success_cnt").cast("bigint").alias("successes"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("copies") >= 2)
    )


def late_arrivals(facts: DataFrame) -> DataFrame:
    """Per request day: facts, facts that arrived on a later UTC date, and the longest arrival delay in ms.

    ``facts`` carries ``request_id`` and ``arrived_at``. The delay uses the request time embedded in the request
    ID and is null for a day whose facts have no valid request time.
    """
    request_ms = time_code_millis(F.substring(F.col("request_id"), 1, 17))
    return facts.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(utc_day_text(F.col("arrived_at")) > F.col("day"), F.lit(1))).alias("late_orders"),
        F.max(F.unix_millis(F.col("arrived_at")) - request_ms).alias("max_delay_ms"),
    )


def partition_peak_rate(records: DataFrame, cap_per_second: int = 5_000) -> DataFrame:
    """Per partition: its distinct records, its busiest arrival second (earliest on ties) and that second's count.

    Distinct positions are counted per second first (stored copies share their second), then each partition
    keeps its top second. ``over_cap`` flags a second above the intake cap.
    """
    positions = records.select("partition_id", "msg_offset", arrival_second(F.col("arrived_at")).alias("second"))
    per_second = positions.distinct().groupBy("partition_id", "second").agg(F.count(F.lit(1)).alias("n"))
    ranked = per_second.groupBy("partition_id").agg(
        F.sum("n").cast("bigint").alias("records"),
        F.max(F.struct(F.col("n"), (-F.unix_micros(F.col("second"))).alias("neg_us"))).alias("top"),
    )
    return ranked.select(
        "partition_id",
        "records",
        F.timestamp_micros(-F.col("top.neg_us")).alias("peak_second"),
        F.col("top.n").cast("bigint").alias("peak_records"),
        (F.col("top.n") > F.lit(cap_per_second)).alias("over_cap"),
    )


def offset_gap_audit(records: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Offset ranges that no record has, between neighbouring records of a partition, with the arrivals around them.

    Neighbours are found within blocks of ``block`` offsets, and between blocks from each block's first and last
    record, so no task orders a whole partition.
    """
    here = F.struct("msg_offset", "arrived_at")
    placed = records.select("partition_id", "msg_offset", "arrived_at").distinct().select(
        "partition_id", F.floor(F.col("msg_offset") / block).alias("_block"), here.alias("_after")
    )
    in_block = Window.partitionBy("partition_id", "_block").orderBy("_after")
    within = placed.select("partition_id", F.lag("_after").over(in_block).alias("_before"), "_after")
    ends = placed.groupBy("partition_id", "_block").agg(F.min("_after").alias("_after"), F.max("_after").alias("_last"))
    by_block = Window.partitionBy("partition_id").orderBy("_block")
    between = ends.select("partition_id", F.lag("_last").over(by_block).alias("_before"), "_after")
    first, last = F.col("_before.msg_offset") + 1, F.col("_after.msg_offset") - 1
    return within.unionByName(between).where(last >= first).select(
        "partition_id",
        first.alias("first_missing"),
        last.alias("last_missing"),
        (last - first + 1).alias("missing"),
        F.col("_before.arrived_at").alias("arrived_before"),
        F.col("_after.arrived_at").alias("arrived_after"),
    )
