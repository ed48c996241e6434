"""Expiry of per-minute counters, as the dashboard store applies it.

A minute's counter is written whenever a fact of that minute is processed. It lives ``ttl`` seconds after
its last write; a write that comes more than ``ttl`` after the previous one finds it expired and starts it
again from zero (a gap of exactly ``ttl`` does not). Expiry follows write times, not request times.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.operators.kpis import MINUTE_KEY
from pulsekpi.functions.timecode import utc_instant
from pulsekpi.sources.messages import arrival_second


def per_second_writes(writes: DataFrame, as_of: datetime | str, key: Sequence[str] = MINUTE_KEY,
                      time_col: str = "written_at") -> DataFrame:
    """Writes up to ``as_of`` summed per key and write second, with the first and last write time of each.

    No two writes inside one second are more than a day apart, and keeping each second's first and last time
    keeps the gaps between seconds exact, so expiry can be decided on these rows. They are bounded by the
    seconds a key was written in, whatever the data volume.
    """
    t = F.col(time_col)
    return (
        writes.where(t <= utc_instant(as_of))
        .groupBy(*key, arrival_second(t).alias("_sec"))
        .agg(
            F.min(t).alias("_first"),
            F.max(t).alias("_last"),
            F.sum("success_cnt").alias("_succ"),
            F.sum("money").alias("_money"),
        )
    )


def live_minutes(per_second: DataFrame, as_of: datetime | str, ttl_s: int = 86_400,
                 key: Sequence[str] = MINUTE_KEY) -> DataFrame:
    """Live keys at ``as_of`` from :func:`per_second_writes` rows: what each holds since its last restart."""
    key = list(key)
    as_of_ts = utc_instant(as_of)
    ttl_us = F.lit(int(ttl_s) * 1_000_000)
    ordered = Window.partitionBy(*key).orderBy("_sec")
    whole = Window.partitionBy(*key)
    gap = F.unix_micros(F.col("_first")) - F.unix_micros(F.lag("_last").over(ordered))
    flagged = per_second.withColumn("_restart", F.coalesce(gap > ttl_us, F.lit(True)))
    with_start = flagged.withColumn("_live_from", F.max(F.when(F.col("_restart"), F.col("_sec"))).over(whole))
    current = with_start.where(F.col("_sec") >= F.col("_live_from"))
    totals = current.groupBy(*key).agg(
        F.sum("_succ").cast("bigint").alias("succ"),
        F.sum("_money").cast("double").alias("money"),
        F.max("_last").alias("last_write_at"),
    )
    return totals.where(F.unix_micros(as_of_ts) - F.unix_micros(F.col("last_write_at")) <= ttl_us)


def minute_retention(
    writes: DataFrame,
    as_of: datetime | str,
    ttl_s: int = 86_400,
    key: Sequence[str] = MINUTE_KEY,
    time_col: str = "written_at",
) -> DataFrame:
    """Live minutes at ``as_of`` with what they hold: ``succ``, ``money`` and ``last_write_at``.

    ``writes`` has the key columns, the write time and the ``success_cnt`` and ``money`` each write adds.
    Writes after ``as_of`` are ignored. Writes are first summed per key and second (see
    :func:`per_second_writes`), then each key's seconds are ordered to find its last restart.
    """
    return live_minutes(per_second_writes(writes, as_of, key, time_col), as_of, ttl_s, key)


def fact_writes(facts: DataFrame) -> DataFrame:
    """Each fact as a write of its minute at its message's arrival time."""
    return facts.select(*MINUTE_KEY, F.col("arrived_at").alias("written_at"), "success_cnt", "money")


def increment_writes(increments: DataFrame) -> DataFrame:
    """Minute counters of per-batch increments as writes at their batch time."""
    minutes = (
        increments.where(F.col("key").startswith("C-"))
        .groupBy("batch_time", "key")
        .agg(
            F.sum(F.when(F.col("field") == "succ", F.col("value"))).alias("success_cnt"),
            F.sum(F.when(F.col("field") == "money", F.col("value")).cast("decimal(38,4)")).alias("money"),
        )
    )
    return minutes.select(
        F.substring("key", 3, 8).alias("day"),
        F.substring("key", 11, 2).alias("hour"),
        F.substring("key", 13, 2).alias("minute"),
        F.col("batch_time").alias("written_at"),
        "success_cnt",
        "money",
    )


def snapshot_sums(facts: DataFrame, as_of: datetime | str, ttl_s: int = 86_400) -> tuple[DataFrame, DataFrame]:
    """What the dashboard holds at ``as_of``: finest-grain sums of the facts written by then, and the live
    minutes (see :func:`minute_retention`).

    Both come from one aggregation of the facts per minute, province code and write second, checkpointed to
    the shared checkpoint folder, so the two results read it instead of parsing the messages twice. ``facts``
    carries ``arrived_at``, the time each fact was written.
    """
    from pulsekpi.session import shared_work_dir

    shared_work_dir(facts.sparkSession)
    t = F.col("arrived_at")
    grain = (
        facts.where(t <= utc_instant(as_of))
        .groupBy(*MINUTE_KEY, "province_code", arrival_second(t).alias("_sec"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("success_cnt").cast("bigint").alias("succ"),
            F.sum("money").alias("money"),
            F.sum("latency_ms").cast("bigint").alias("total_time_ms"),
            F.min(t).alias("_first"),
            F.max(t).alias("_last"),
        )
        .checkpoint()
    )
    deltas = grain.groupBy(*MINUTE_KEY, "province_code").agg(
        F.sum("orders").alias("orders"), F.sum("succ").alias("succ"), F.sum("money").alias("money"),
        F.sum("total_time_ms").alias("total_time_ms"),
    )
    per_second = grain.groupBy(*MINUTE_KEY, "_sec").agg(
        F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("succ").alias("_succ"), F.sum("money").alias("_money"),
    )
    return deltas, live_minutes(per_second, as_of, ttl_s)
