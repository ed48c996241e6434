"""Laws that tie the queries together, checked over whole tables."""

import pytest
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.operators import kpis
from pulsekpi.tables import TableFolder
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def deltas(spark, sf001):
    return tablejobs.minute_province_deltas(spark, sf001).cache()


def test_success_never_exceeds_orders(spark, sf001):
    assert tablejobs.daily_overview(spark, sf001).where(F.col("succ") > F.col("total")).count() == 0


def test_hours_and_provinces_sum_to_days(spark, sf001, deltas):
    overview = kpis.daily_overview(deltas)
    hours = kpis.hourly_trend(deltas).groupBy("day").agg(F.sum("total").alias("total"), F.sum("succ").alias("succ"))
    assert_same_rows(hours.toPandas(), overview.select("day", "total", "succ").toPandas())
    provinces = tablejobs.province_success(spark, sf001).groupBy("day").agg(F.sum("succ").alias("succ"))
    assert_same_rows(provinces.toPandas(), overview.select("day", "succ").toPandas())
    minutes = kpis.minute_volume(deltas).groupBy("day").agg(F.sum("succ").alias("succ"))
    assert_same_rows(minutes.toPandas(), overview.select("day", "succ").toPandas())


def test_every_record_has_one_outcome(spark, sf001):
    total = TableFolder(spark, sf001).messages().select("partition_id", "msg_offset").distinct().count()
    counts = tablejobs.input_accounting(spark, sf001).agg(F.sum("records")).first()[0]
    assert counts == total
    accepted = tablejobs.input_accounting(spark, sf001).where("outcome = 'accepted'").first()["records"]
    assert accepted == tablejobs.recharge_facts(spark, sf001).count()


def test_rates_follow_from_sums(spark, sf001):
    rows = tablejobs.daily_rates(spark, sf001).join(tablejobs.daily_overview(spark, sf001), ["day", "total", "succ"])
    for r in rows.collect():
        assert r.success_rate == pytest.approx(r.succ / r.total)
        assert r.avg_latency_ms == (pytest.approx(r.total_time_ms / r.succ) if r.succ else None)
        assert r.avg_fee == (pytest.approx(r.money / r.succ) if r.succ else None)


def test_duplicates_and_unmapped_codes_are_consistent(spark, sf001):
    facts = tablejobs.recharge_facts(spark, sf001)
    dup = tablejobs.duplicate_request_ids(spark, sf001)
    assert dup.where("copies < 2").count() == 0
    assert dup.agg(F.sum("copies")).first()[0] <= facts.count()
    unmapped = {r.province_code for r in tablejobs.unmapped_provinces(spark, sf001).collect()}
    codes = {r.code for r in tablejobs.province_dictionary_load(spark, sf001).collect()}
    seen = {r.province_code for r in facts.select("province_code").distinct().collect()}
    assert unmapped == seen - codes


def test_late_arrivals_bounds(spark, sf001):
    late = tablejobs.late_arrivals(spark, sf001)
    assert late.where("late_orders > orders").count() == 0
    overview = tablejobs.daily_overview(spark, sf001).select("day", F.col("total").alias("orders"))
    assert_same_rows(late.select("day", "orders").toPandas(), overview.toPandas())


def test_snapshot_day_counters_cover_arrivals_up_to_as_of(spark, sf001):
    snap = tablejobs.serving_snapshot_as_of(spark, sf001)
    minutes = snap.where(F.col("key").startswith("C-")).select("key").distinct().count()
    assert minutes == tablejobs.minute_retention(spark, sf001).count()
    full = tablejobs.serving_layout(spark, sf001).where(~F.col("key").startswith("C-"))
    day = snap.where(~F.col("key").startswith("C-"))
    assert day.count() <= full.count()


def test_reconciliation_lists_only_disagreements(spark, sf001):
    diffs = tablejobs.counter_reconciliation(spark, sf001)
    both = diffs.where(F.col("stored_value").isNotNull() & F.col("computed_value").isNotNull())
    close = both.where(F.abs(F.col("stored_value") - F.col("computed_value"))
                       <= 1e-6 * F.greatest(F.lit(1.0), F.abs(F.col("computed_value"))))
    assert close.count() == 0
    layout_keys = tablejobs.serving_layout(spark, sf001).count()
    only_computed = diffs.where(F.col("stored_value").isNull()).count()
    assert only_computed <= layout_keys


def test_province_rates_follow_from_province_sums(spark, sf001):
    rates = tablejobs.province_daily_rates(spark, sf001)
    succ = rates.select("day", "province", "succ")
    assert_same_rows(succ.toPandas(), tablejobs.province_success(spark, sf001).toPandas())
    orders = rates.groupBy("day").agg(F.sum("orders").alias("total"))
    assert_same_rows(orders.toPandas(), tablejobs.daily_overview(spark, sf001).select("day", "total").toPandas())
    assert rates.where("success_rate < 0 OR success_rate > 1").count() == 0


def test_latency_percentiles_against_exact_ranks(spark, sf001):
    import numpy as np

    facts = tablejobs.recharge_facts(spark, sf001).where("success_cnt = 1").toPandas()
    got = tablejobs.latency_percentiles(spark, sf001).toPandas().set_index(["day", "hour"])
    for (day, hour), group in facts.groupby(["day", "hour"]):
        values = np.sort(group.latency_ms.to_numpy())
        row = got.loc[(day, hour)]
        assert row.successes == len(values)
        for q, col in [(0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")]:
            rank = np.searchsorted(values, row[col], side="right")
            assert abs(rank - q * len(values)) <= max(1, len(values) / 1000) + 1
