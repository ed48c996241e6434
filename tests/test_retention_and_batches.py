"""Minute expiry against a brute-force model, and per-batch increments against the whole-table counters."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.operators import batches, records, retention
from pulsekpi.tables import TableFolder
from tests.helpers import assert_same_rows

AS_OF = "2026-03-31 12:00:00"
TTL = 86_400


def brute_force_retention(writes: pd.DataFrame, as_of: pd.Timestamp, ttl_s: int) -> pd.DataFrame:
    """Replay every write in time order, as the store would, and keep the minutes alive at ``as_of``."""
    out = []
    ttl = pd.Timedelta(seconds=ttl_s)
    for (day, hour, minute), group in writes[writes.written_at <= as_of].groupby(["day", "hour", "minute"]):
        succ, money, last = 0, 0.0, None
        for w in group.sort_values("written_at").itertuples():
            if last is not None and w.written_at - last > ttl:
                succ, money = 0, 0.0
            succ += w.success_cnt
            money += float(w.money)
            last = w.written_at
        if as_of - last <= ttl:
            out.append((day, hour, minute, succ, money, last))
    return pd.DataFrame(out, columns=["day", "hour", "minute", "succ", "money", "last_write_at"])


def test_minute_retention_matches_replay(spark, sf001):
    got = tablejobs.minute_retention(spark, sf001).toPandas()
    facts = records.recharge_facts(TableFolder(spark, sf001).messages(), extra=["arrived_at"])
    writes = retention.fact_writes(facts).toPandas()
    want = brute_force_retention(writes, pd.Timestamp(AS_OF), TTL)
    assert len(want) > 0
    assert_same_rows(got, want, rel=1e-9)


def test_gap_of_exactly_ttl_does_not_restart(spark):
    t0 = datetime(2026, 3, 1, 0, 0, 0)
    rows = [
        ("20260301", "00", "00", t0, 1, 10),
        ("20260301", "00", "00", t0 + timedelta(seconds=TTL), 1, 10),
        ("20260301", "00", "01", t0, 1, 10),
        ("20260301", "00", "01", t0 + timedelta(seconds=TTL, microseconds=1), 1, 10),
    ]
    writes = spark.createDataFrame(rows, "day string, hour string, minute string, written_at timestamp, "
                                         "success_cnt int, money int").withColumn("money", F.col("money").cast("decimal(18,4)"))
    as_of = (t0 + timedelta(seconds=TTL + 10)).strftime("%Y-%m-%d %H:%M:%S")
    got = {r.minute: r.succ for r in retention.minute_retention(writes, as_of, TTL).collect()}
    assert got == {"00": 2, "01": 1}


def test_expired_minute_is_gone(spark):
    t0 = datetime(2026, 3, 1, 0, 0, 0)
    writes = spark.createDataFrame([("20260301", "00", "00", t0, 1, 10)],
                                   "day string, hour string, minute string, written_at timestamp, success_cnt int, money int")
    late = (t0 + timedelta(seconds=TTL + 1)).strftime("%Y-%m-%d %H:%M:%S")
    assert retention.minute_retention(writes, late, TTL).count() == 0


@pytest.fixture(scope="module")
def increments(spark, sf001):
    return tablejobs._increments(spark, sf001).cache()


def test_batch_increments_add_up_to_the_layout(spark, sf001, increments):
    assert_same_rows(batches.totals_from_increments(increments).toPandas(),
                     tablejobs.serving_layout(spark, sf001).toPandas(), rel=1e-9)


def test_running_total_at_last_batch_is_the_layout(spark, sf001, increments):
    running = batches.running_totals(increments)
    last = running.groupBy("key", "field").agg(F.max_by("value", "batch_time").alias("value"))
    assert_same_rows(last.toPandas(), tablejobs.serving_layout(spark, sf001).toPandas(), rel=1e-9)
    assert running.count() == increments.count()


def test_counter_sink_rewrite_replaces(spark, sf001, increments, scratch):
    path = f"{scratch}/increments"
    batches.write_increments(increments, path)
    first = batches.read_increments(spark, path).toPandas()
    batches.write_increments(increments, path)
    assert_same_rows(batches.read_increments(spark, path).toPandas(), first)
    second = increments.groupBy("batch_time").count().orderBy(F.desc("count"), "batch_time").first()["batch_time"]
    one = increments.where(F.col("batch_time") == F.lit(second))
    batches.write_increments(one.withColumn("value", F.col("value") + 1), path)
    rewritten = batches.read_increments(spark, path).toPandas()
    want = first.copy()
    want.loc[want["batch_time"] == second, "value"] += 1
    assert_same_rows(rewritten, want)
    # Written again without facts, the batch loses its rows and the others keep theirs.
    batches.write_increments(one.limit(0), path, rewritten=one.select("batch_time"))
    assert_same_rows(batches.read_increments(spark, path).toPandas(), first[first["batch_time"] != second])


def test_counter_sink_without_facts_is_empty(spark, increments, scratch):
    batches.write_increments(increments.limit(0), f"{scratch}/none")
    assert batches.read_increments(spark, f"{scratch}/none").count() == 0


def test_compaction_keeps_totals_and_expiry(spark, increments):
    cutoff = "2026-03-30 12:00:00"
    compacted = batches.compact_increments(increments, cutoff, TTL).cache()
    assert compacted.count() < increments.count()
    assert_same_rows(batches.totals_from_increments(compacted).toPandas(),
                     batches.totals_from_increments(increments).toPandas(), rel=1e-9)
    for as_of in [cutoff, AS_OF, "2026-04-02 00:00:00"]:
        before = retention.minute_retention(retention.increment_writes(increments), as_of, TTL)
        after = retention.minute_retention(retention.increment_writes(compacted), as_of, TTL)
        assert_same_rows(after.toPandas(), before.toPandas(), rel=1e-9)
