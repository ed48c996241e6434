"""Jobs that write tables: backfill, day rebuild, restart from stored offsets, publishing."""

import json
import os
import uuid
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.operators import kpis, offsets, records, serving
from pulsekpi.plans import backfill
from pulsekpi.sources import province_dictionary
from pulsekpi.sources.counters import stored_kpi_counters
from pulsekpi.streaming.publish import publish_counters, publish_files
from pulsekpi.tables import TableFolder
from tests import fixtures
from tests.helpers import assert_same_rows


def test_backfill_writes_kpis_and_is_repeatable(spark, sf001, scratch):
    t = TableFolder(spark, sf001)
    counters = backfill.kpi_batch_backfill(t.messages(""), t.dictionary(), scratch).toPandas()
    assert_same_rows(counters, tablejobs.serving_layout(spark, sf001).toPandas(), rel=1e-9)
    first = {n: df.toPandas() for n, df in backfill.read_kpi_tables(spark, f"{scratch}/kpi").items()}
    assert_same_rows(first["daily_overview"], tablejobs.daily_overview(spark, sf001).toPandas(), rel=1e-9)
    assert_same_rows(first["province_success"], tablejobs.province_success(spark, sf001).toPandas())
    rejects = spark.read.parquet(f"{scratch}/rejects").toPandas()
    assert_same_rows(rejects, tablejobs.reject_bad_records(spark, sf001).toPandas())
    backfill.kpi_batch_backfill(t.messages(""), t.dictionary(), scratch)
    again = {n: df.toPandas() for n, df in backfill.read_kpi_tables(spark, f"{scratch}/kpi").items()}
    for name in first:
        assert_same_rows(again[name], first[name])


def test_backfill_strict_mode_stops_on_bad_records(spark, sf0001, scratch):
    t = TableFolder(spark, sf0001)
    with pytest.raises(records.RejectedRecordError):
        backfill.kpi_batch_backfill(t.messages(""), t.dictionary(), scratch, strict=True)


def test_day_rebuild_replaces_only_chosen_days(spark, sf001, scratch):
    t = TableFolder(spark, sf001)
    backfill.kpi_batch_backfill(t.messages(""), t.dictionary(), scratch)
    kpi = f"{scratch}/kpi/daily_overview"
    untouched = {d: os.listdir(os.path.join(kpi, d)) for d in os.listdir(kpi) if d.startswith("day=")
                 and not ("day=20260310" <= d <= "day=20260312")}
    got = backfill.kpi_day_rebuild(t.messages(""), t.dictionary(), scratch, "20260310", "20260312")
    want = tablejobs.serving_layout(spark, sf001).where(serving.counter_day(F.col("key")).between("20260310", "20260312"))
    assert_same_rows(got.toPandas(), want.toPandas(), rel=1e-9)
    after = {d: os.listdir(os.path.join(kpi, d)) for d in untouched}
    assert after == untouched


def test_day_rebuild_empties_days_without_facts(spark, sf001, scratch):
    t = TableFolder(spark, sf001)
    backfill.kpi_batch_backfill(t.messages(""), t.dictionary(), scratch)
    of_day = F.coalesce(F.get_json_object("value", "$.requestId").startswith("20260311"), F.lit(False))
    left = t.messages("").where(~of_day)
    got = backfill.kpi_day_rebuild(left, t.dictionary(), scratch, "20260310", "20260312")
    assert got.where("key = 'A-20260311'").count() == 0
    backfill.kpi_batch_backfill(left, t.dictionary(), f"{scratch}/fresh")
    for name, table in backfill.read_kpi_tables(spark, f"{scratch}/kpi").items():
        want = backfill.read_kpi_tables(spark, f"{scratch}/fresh/kpi")[name]
        assert_same_rows(table.toPandas(), want.toPandas(), rel=1e-9)
    want = spark.read.parquet(f"{scratch}/fresh/counters").toPandas()
    assert_same_rows(spark.read.parquet(f"{scratch}/counters").toPandas(), want, rel=1e-9)


def test_restart_adds_new_sums_to_stored_counters(spark, sf001, scratch):
    t = TableFolder(spark, sf001)
    got = backfill.kpi_restart_resume(t.messages(""), t.ledger(), t.counter_snapshot(), t.dictionary(), scratch)
    unread = offsets.resume_from_offsets(t.messages(), t.ledger(), "topup_log", "kpi_main")
    new = {(r.key, r.field): r.value for r in serving.counter_layout(
        kpis.minute_province_deltas(records.recharge_facts(unread)), t.dictionary()).collect()}
    prior = {(r.key, r.field): r.value or 0.0 for r in stored_kpi_counters(t.counter_snapshot()).collect()}
    want = {k: prior.get(k, 0.0) + new.get(k, 0.0) for k in set(prior) | set(new)}
    assert {(r.key, r.field): r.value for r in got.collect()} == pytest.approx(want)
    written = backfill.read_written_ledger(spark, scratch)
    expected = offsets.offset_ledger_upsert(t.ledger(), offsets.next_offsets(unread, "topup_log"), "kpi_main")
    assert sorted(written.collect()) == sorted(expected.collect())


def test_publish_sends_each_key_once_with_expiry(spark, sf0001, scratch):
    counters = tablejobs.serving_layout(spark, sf0001).withColumn(
        "ttl_s", F.when(F.col("key").startswith("C-"), F.lit(100)).cast("bigint"))
    spool = f"{scratch}/spool"

    class LineClient:
        """Writes what a store would get, a line for each command."""

        def __init__(self):
            os.makedirs(spool, exist_ok=True)
            self.file = open(f"{spool}/{uuid.uuid4().hex}", "w", encoding="utf-8")

        def put(self, key, fields, ttl_s):
            self.file.write(json.dumps([key, fields, ttl_s]) + "\n")

        def close(self):
            self.file.close()

        abort = close

    publish_counters(counters, LineClient)
    sent = [json.loads(line) for name in os.listdir(spool) for line in open(f"{spool}/{name}", encoding="utf-8")]
    assert len({key for key, _, _ in sent}) == len(sent)
    rows = [(key, field, value, ttl_s) for key, fields, ttl_s in sent for field, value in fields.items()]
    assert sorted(rows, key=str) == sorted(map(tuple, counters.select("key", "field", "value", "ttl_s").collect()), key=str)


def test_publish_sends_the_newest_of_several_steps(spark, scratch):
    class LineClient:
        def __init__(self):
            self.file = open(f"{scratch}/{uuid.uuid4().hex}", "w", encoding="utf-8")

        def put(self, key, fields, ttl_s):
            self.file.write(json.dumps([key, fields]) + "\n")

        def close(self):
            self.file.close()

        abort = close

    steps = [("A-20260301", "total", float(10 * step), step) for step in (3, 1, 7, 2, 5)]
    publish_counters(spark.createDataFrame(steps, "key STRING, field STRING, value DOUBLE, step BIGINT"), LineClient)
    sent = [json.loads(line) for name in os.listdir(scratch) for line in open(f"{scratch}/{name}", encoding="utf-8")]
    assert sent == [["A-20260301", {"total": 70.0}]]


def test_published_files_hold_the_counters_once(spark, sf0001, scratch):
    counters = tablejobs.serving_layout(spark, sf0001).withColumn("ttl_s", F.lit(100).cast("bigint"))
    spool = f"{scratch}/files"
    for _ in range(2):
        publish_files(counters, spool)
        sent = spark.read.schema("key STRING, field STRING, value DOUBLE, ttl_s BIGINT").json(spool)
        assert_same_rows(sent.toPandas(), counters.toPandas())


def test_snapshot_holds_what_had_arrived_and_not_expired(spark, scratch):
    # Arrivals of the made-up records: the first minute's early write has expired when its next one comes, another
    # minute was last written 25 hours before the snapshot, and the last three records come a second after it.
    moment = datetime.fromisoformat(tablejobs.AS_OF).replace(tzinfo=timezone.utc)
    hours_before = [72, 1, 25, 1, 0]
    arrived = [moment - timedelta(hours=h) for h in hours_before] + [moment + timedelta(seconds=1)] * 3
    fixtures.messages(spark, fixtures.GOLDEN_LINES, arrived=arrived).write.parquet(f"{scratch}/topup_messages.parquet")
    fixtures.dictionary_lines(spark, fixtures.GOLDEN_DICTIONARY).write.parquet(f"{scratch}/province_lines.parquet")
    got = {(r["key"], r["field"]): r["value"] for r in tablejobs.serving_snapshot_as_of(spark, scratch).collect()}
    assert got == {
        ("A-20240101", "total"): 4, ("A-20240101", "succ"): 3, ("A-20240101", "money"): 170.5,
        ("A-20240101", "ttime"): 1950, ("A-20240101", "t-10"): 3, ("A-20240101", "s-10"): 2,
        ("A-20240101", "t-23"): 1, ("A-20240101", "s-23"): 1,
        ("B-20240101", "North"): 1, ("B-20240101", "South"): 1, ("B-20240101", "East"): 0, ("B-20240101", "99"): 1,
        ("C-202401011000", "succ"): 1, ("C-202401011000", "money"): 50.5,
        ("C-202401012359", "succ"): 1, ("C-202401012359", "money"): 20,
    }


def test_second_restart_goes_on_from_the_first(spark, scratch):
    names = fixtures.dictionary_lines(spark, fixtures.GOLDEN_DICTIONARY)
    dictionary = province_dictionary(names)
    ledger = fixtures.ledger(spark, [("topup_log", 0, "kpi_main", 2)])
    snapshot = spark.createDataFrame([("A-20240101", "total", "2", None)], "key string, field string, value string, ttl_s long")

    def restart(n_records):
        landed = fixtures.messages(spark, fixtures.GOLDEN_LINES[:n_records])
        rows = backfill.kpi_restart_resume(landed, ledger, snapshot, dictionary, scratch).collect()
        return {(r["key"], r["field"]): r["value"] for r in rows}

    first = restart(5)
    assert first["A-20240101", "total"] == 4
    assert restart(5) == first
    assert restart(8)["A-20240101", "total"] == 6
    (row,) = backfill.read_written_ledger(spark, scratch).collect()
    assert row["until_offset"] == 8
