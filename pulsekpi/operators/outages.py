"""Reports for finding where and when top-ups fail: hourly alerts, failures by cause and the longest outages."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulsekpi.functions.timecode import day_number
from pulsekpi.operators.kpis import MINUTE_KEY
from pulsekpi.operators.lookup import with_province

CAUSES = ["province", "channel", "result_code"]


def failure_drilldown(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Failed top-ups per day by province, channel and result code, with every subtotal.

    ``facts`` carries ``result_code`` and ``channel``; a missing channel counts as the empty text. A column that a
    subtotal leaves out is null. ``day_share`` is the row's part of all failures of its day. Failures are counted
    per combination first, so the subtotals are sums over a small table.
    """
    per_code = (
        facts.where(F.col("success_cnt") == 0)
        .groupBy("day", "province_code", F.coalesce(F.col("channel"), F.lit("")).alias("channel"), "result_code")
        .agg(F.count(F.lit(1)).alias("failures"))
    )
    subtotals = [["day", *chosen] for n in range(len(CAUSES) + 1) for chosen in combinations(CAUSES, n)]
    counts = with_province(per_code, dictionary).groupingSets(subtotals, "day", *CAUSES).agg(
        F.sum("failures").alias("failures")
    )
    # The largest row of a day is its whole-day total.
    of_day = F.max("failures").over(Window.partitionBy("day"))
    return counts.select("day", *CAUSES, "failures", (F.col("failures") / of_day).alias("day_share"))


def success_drop_alerts(deltas: DataFrame, dictionary: DataFrame, days: int = 7, deviations: int = 3,
                        min_failures: int = 3) -> DataFrame:
    """Per day, hour and province: orders and successes beside what the province's previous ``days`` days suggest.

    ``alert`` is true when at least ``min_failures`` orders failed and successes lie more than ``deviations``
    standard deviations below the expected number. The comparison is made on whole numbers, so rounding never
    decides it. Days that are no calendar date are left out. Works on the finest-grain sums, whose size is bounded
    by the calendar and the provinces.
    """
    per_code = deltas.groupBy("day", "hour", "province_code").agg(
        F.sum("orders").alias("orders"), F.sum("succ").alias("succ")
    )
    hours = (
        with_province(per_code, dictionary)
        .groupBy("day", "hour", "province")
        .agg(F.sum("orders").alias("orders"), F.sum("succ").alias("succ"))
        .withColumn("_day", day_number(F.col("day")))
        .where(F.col("_day").isNotNull())
    )
    before = Window.partitionBy("province").orderBy("_day").rangeBetween(-days, -1)
    compared = hours.select(
        "*",
        F.coalesce(F.sum("orders").over(before), F.lit(0)).alias("base_orders"),
        F.coalesce(F.sum("succ").over(before), F.lit(0)).alias("base_succ"),
    )
    orders, succ, base_orders, base_succ = (
        F.col(name).cast("decimal(38,0)") for name in ("orders", "succ", "base_orders", "base_succ")
    )
    # Both sides of "expected - succ > deviations * sqrt(orders * p * (1 - p))", times base_orders.
    missing = orders * base_succ - succ * base_orders
    variance = orders * base_succ * (base_orders - base_succ)
    alert = (
        (F.col("orders") - F.col("succ") >= min_failures)
        & (missing > 0)
        & (missing * missing > F.lit(deviations**2) * variance)
    )
    expected = F.when(F.col("base_orders") > 0, F.col("orders") * F.col("base_succ") / F.col("base_orders"))
    return compared.select(
        "day", "hour", "province", "orders", "succ", "base_orders", "base_succ", expected.alias("expected_succ"),
        alert.alias("alert"),
    )


def longest_failure_run(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per day and province, the longest unbroken run of failures in order of request ID; the earliest on ties.

    ``facts`` carries ``request_id``; equal IDs are ordered by topic position. Rows are only put in order within a
    minute. Of each minute its first, last and longest run remain, and runs that touch across minutes are joined
    afterwards, so no task sorts a province's whole day.
    """
    named = with_province(facts, dictionary)
    minute = ["day", "province", *MINUTE_KEY[1:]]
    in_order = Window.partitionBy(*minute).orderBy("request_id", "partition_id", "msg_offset")
    place = F.struct("request_id", "partition_id", "msg_offset")
    failed = F.col("success_cnt") == 0
    # A run is known by the number of successes before it. The last success stays to carry its minute's number on.
    runs = (
        named.select(
            *minute, failed.alias("_failed"), place.alias("_place"),
            F.sum("success_cnt").over(in_order).alias("_run"),
            F.sum("success_cnt").over(Window.partitionBy(*minute)).alias("_successes"),
        )
        .where(F.col("_failed") | (F.col("_run") == F.col("_successes")))
        .groupBy(*minute, "_run", "_successes")
        .agg(
            F.count_if("_failed").alias("failures"),
            F.min(F.when(F.col("_failed"), F.col("_place"))).alias("_first"),
            F.max(F.when(F.col("_failed"), F.col("_place"))).alias("_last"),
        )
    )
    longest = Window.partitionBy(*minute).orderBy(F.desc("failures"), F.asc("_first"))
    at_edge = (F.col("_run") == 0) | (F.col("_run") == F.col("_successes"))
    kept = runs.withColumn("_rank", F.row_number().over(longest)).where(at_edge | (F.col("_rank") == 1))

    earlier = Window.partitionBy("day", "province").orderBy("hour", "minute", "_run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    of_minute = F.when(F.col("_run") == F.col("_successes"), F.col("_successes")).otherwise(0)
    run_of_day = F.coalesce(F.sum(of_minute).over(earlier), F.lit(0)) + F.col("_run")
    joined = (
        kept.withColumn("_run_of_day", run_of_day)
        .groupBy("day", "province", "_run_of_day")
        .agg(F.sum("failures").alias("failures"), F.min("_first").alias("_first"), F.max("_last").alias("_last"))
        .where(F.col("failures") > 0)
    )
    best = joined.groupBy("day", "province").agg(
        F.min(F.struct((-F.col("failures")).alias("neg"), "_first", "_last")).alias("_best")
    )
    return best.select(
        "day", "province", (-F.col("_best.neg")).alias("failures"),
        F.col("_best._first.request_id").alias("first_request_id"),
        F.col("_best._last.request_id").alias("last_request_id"),
    )
