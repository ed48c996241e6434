"""The four KPIs and the finest-grain sums they roll up from.

Facts are summed once at ``(day, hour, minute, province_code)``. That table is bounded by the calendar and
the number of provinces, not by data volume, so the four KPIs are cheap rollups of it and the province
dictionary meets it only after aggregation. Every function takes ``by``: extra grouping columns carried
through unchanged, such as the batch a row belongs to.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.operators.lookup import with_province

MINUTE_KEY = ["day", "hour", "minute"]


def minute_province_deltas(facts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Every measure summed per day, hour, minute and province code.

    Columns: ``orders``, ``succ`` (BIGINT), ``money`` (DECIMAL(28,4), exact) and ``total_time_ms``.
    Partial aggregation before the shuffle keeps hot provinces and busy minutes from piling onto one task.
    """
    keys = [*by, *MINUTE_KEY, "province_code"]
    return facts.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("success_cnt").cast("bigint").alias("succ"),
        F.sum("money").alias("money"),
        F.sum("latency_ms").cast("bigint").alias("total_time_ms"),
    )


def daily_overview(deltas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per request day: orders, successes, successful amount and summed processing time."""
    return deltas.groupBy(*by, "day").agg(
        F.sum("orders").cast("bigint").alias("total"),
        F.sum("succ").cast("bigint").alias("succ"),
        F.sum("money").cast("double").alias("money"),
        F.sum("total_time_ms").cast("bigint").alias("total_time_ms"),
    )


def hourly_trend(deltas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per request day and hour: orders and successes."""
    return deltas.groupBy(*by, "day", "hour").agg(
        F.sum("orders").cast("bigint").alias("total"),
        F.sum("succ").cast("bigint").alias("succ"),
    )


def province_success(deltas: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per request day and province name: successes. Codes that share a name merge into one row.

    Deltas are first summed per day and code so the dictionary join sees one row per code and day.
    """
    per_code = deltas.groupBy(*by, "day", "province_code").agg(F.sum("succ").alias("succ"))
    named = with_province(per_code, dictionary)
    return named.groupBy(*by, "day", "province").agg(F.sum("succ").cast("bigint").alias("succ"))


def minute_volume(deltas: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per request minute: successes and successful amount."""
    return deltas.groupBy(*by, *MINUTE_KEY).agg(
        F.sum("succ").cast("bigint").alias("succ"),
        F.sum("money").cast("double").alias("money"),
    )


def daily_rates(overview: DataFrame) -> DataFrame:
    """Success rate, average processing time and average fee per day from the daily sums."""
    succ = F.col("succ")
    return overview.select(
        "day",
        "total",
        "succ",
        (succ / F.col("total")).cast("double").alias("success_rate"),
        F.when(succ != 0, F.col("total_time_ms") / succ).cast("double").alias("avg_latency_ms"),
        F.when(succ != 0, F.col("money") / succ).cast("double").alias("avg_fee"),
    )


def province_daily_rates(deltas: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per request day and province name: orders, successes, success rate, average processing time and
    average fee of successful top-ups. Codes sharing a name merge, as on the dashboard."""
    per_code = deltas.groupBy("day", "province_code").agg(
        F.sum("orders").alias("orders"), F.sum("succ").alias("succ"),
        F.sum("money").alias("money"), F.sum("total_time_ms").alias("total_time_ms"),
    )
    named = with_province(per_code, dictionary)
    sums = named.groupBy("day", "province").agg(
        F.sum("orders").cast("bigint").alias("orders"),
        F.sum("succ").cast("bigint").alias("succ"),
        F.sum("money").alias("money"),
        F.sum("total_time_ms").alias("total_time_ms"),
    )
    succ = F.col("succ")
    return sums.select(
        "day", "province", "orders", "succ",
        (succ / F.col("orders")).cast("double").alias("success_rate"),
        F.when(succ != 0, F.col("total_time_ms") / succ).cast("double").alias("avg_latency_ms"),
        F.when(succ != 0, F.col("money") / succ).cast("double").alias("avg_fee"),
    )


def latency_percentiles(facts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per request day and hour: approximate 50th, 95th and 99th percentile of the processing time of
    successful top-ups, with their count.

    ``percentile_approx`` keeps a mergeable sketch per group, combined before the shuffle, so a busy hour
    costs one sketch per task; its rank error is about 1/``accuracy`` of the group's size.
    """
    ok = facts.where(F.col("success_cnt") == 1)
    pct = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    return ok.groupBy("day", "hour").agg(F.count(F.lit(1)).alias("successes"), pct.alias("_p")).select(
        "day", "hour", "successes",
        F.col("_p")[0].alias("p50_ms"), F.col("_p")[1].alias("p95_ms"), F.col("_p")[2].alias("p99_ms"),
    )


def channel_mix(facts: DataFrame) -> DataFrame:
    """Per request day and sales channel: orders, successes, success rate and successful amount.

    ``facts`` carries the message's ``channel`` field; a message without one is counted under a null channel.
    """
    sums = facts.groupBy("day", "channel").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("success_cnt").cast("bigint").alias("succ"),
        F.sum("money").cast("double").alias("money"),
    )
    return sums.select("day", "channel", "orders", "succ",
                       (F.col("succ") / F.col("orders")).cast("double").alias("success_rate"), "money")
