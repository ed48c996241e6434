"""The streaming job against the batch result: any split into batches, restarts and replays count once."""

import os
from dataclasses import replace

import pandas as pd
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.config import DEFAULTS
from pulsekpi.operators import offsets, records
from pulsekpi.operators.offsets import starting_offsets_json
from pulsekpi.sources import province_dictionary
from pulsekpi.sources.ledger import SharedLedger
from pulsekpi.sources.messages import MESSAGE_COLUMNS, log_stream_source
from pulsekpi.streaming import job as streaming_job
from pulsekpi.streaming.job import KpiStreamJob
from pulsekpi.streaming.publish import file_publisher
from pulsekpi.tables import TableFolder
from tests import fixtures
from tests.helpers import assert_same_rows


def _land(spark, sf0001, folder, pieces, copies_of=None):
    """Write the topic's records into ``folder`` as one file per arrival range, oldest first."""
    os.makedirs(folder, exist_ok=True)
    msgs = TableFolder(spark, sf0001).messages("").select(*MESSAGE_COLUMNS).toPandas()
    msgs = msgs.sort_values(["arrived_at", "partition_id", "msg_offset"]).reset_index(drop=True)
    bounds = [round(i * len(msgs) / pieces) for i in range(pieces + 1)]
    written = []
    for i in range(pieces):
        part = msgs.iloc[bounds[i]:bounds[i + 1]]
        written.append(part)
    if copies_of is not None:
        written.append(written[copies_of].head(50))
    for i, part in enumerate(written):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        part = part.assign(arrived_at=pd.to_datetime(part["arrived_at"]).dt.tz_localize("UTC"))
        part.to_parquet(path, index=False, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return written


def _run(job, spark, landing):
    source = log_stream_source(spark, landing, "topup_log", max_files_per_trigger=1)
    job.start(source, available_now=True).awaitTermination()


def test_stream_equals_batch_over_several_batches(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    _land(spark, sf0001, landing, pieces=5, copies_of=1)
    dictionary = TableFolder(spark, sf0001).dictionary()
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), dictionary)
    _run(job, spark, landing)
    # Six files make six batches; the last holds only copies of records already processed, so it reads
    # nothing new and records no progress.
    batches = job.spark.read.parquet(job.path("progress")).select("batch_id").distinct().count()
    assert batches == 5
    assert_same_rows(job.totals().toPandas(), tablejobs.serving_layout(spark, sf0001).toPandas(), rel=1e-9)


def test_restart_resumes_without_double_counting(spark, sf0001, scratch):
    landing = os.path.join(scratch, "landing")
    pieces = _land(spark, sf0001, landing, pieces=4)
    held_back = os.path.join(scratch, "later.parquet")
    os.replace(os.path.join(landing, "part-003.parquet"), held_back)
    dictionary = TableFolder(spark, sf0001).dictionary()
    work = os.path.join(scratch, "job")
    _run(KpiStreamJob(spark, work, dictionary), spark, landing)
    os.replace(held_back, os.path.join(landing, "part-003.parquet"))
    job = KpiStreamJob(spark, work, dictionary)
    _run(job, spark, landing)
    assert len(pieces) == 4
    assert_same_rows(job.totals().toPandas(), tablejobs.serving_layout(spark, sf0001).toPandas(), rel=1e-9)


def test_files_in_any_offset_order_count_fully(spark, sf0001, scratch):
    msgs = TableFolder(spark, sf0001).messages("").select(*MESSAGE_COLUMNS)
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), TableFolder(spark, sf0001).dictionary())
    for i in range(4):
        job.process_batch(msgs.where(F.pmod(F.xxhash64("msg_offset"), F.lit(4)) == i), i)
    want = tablejobs.serving_layout(spark, sf0001).toPandas()
    assert len(want) > 0
    assert_same_rows(job.totals().toPandas(), want, rel=1e-9)
    # Copies in a later batch add nothing, and neither does a replay of the last one, by a restarted job too.
    job.process_batch(msgs.limit(200), 4)
    restarted = KpiStreamJob(spark, os.path.join(scratch, "job"), TableFolder(spark, sf0001).dictionary())
    restarted.process_batch(msgs.where(F.pmod(F.xxhash64("msg_offset"), F.lit(4)) == 3), 3)
    assert_same_rows(restarted.totals().toPandas(), want, rel=1e-9)


def test_stream_without_facts_has_no_totals(spark, sf0001, scratch):
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), TableFolder(spark, sf0001).dictionary())
    job.process_batch(TableFolder(spark, sf0001).messages().withColumn("value", F.lit("{bad")), 0)
    assert job.totals().count() == 0
    assert job.rejects().count() > 0


def test_replayed_batch_replaces_its_rows(spark, sf0001, scratch):
    dictionary = TableFolder(spark, sf0001).dictionary()
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), dictionary)
    batch = TableFolder(spark, sf0001).messages()
    job.process_batch(batch, 0)
    first = job.totals().toPandas()
    job.process_batch(batch, 0)
    assert_same_rows(job.totals().toPandas(), first)
    assert_same_rows(first, tablejobs.serving_layout(spark, sf0001).toPandas(), rel=1e-9)


def test_empty_batch_writes_nothing(spark, sf0001, scratch):
    dictionary = TableFolder(spark, sf0001).dictionary()
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), dictionary)
    job.process_batch(TableFolder(spark, sf0001).messages().where(F.lit(False)), 0)
    assert not os.path.exists(os.path.join(scratch, "job", "progress"))
    assert job.totals().count() == 0


def test_progress_advances_past_unusable_records(spark, sf0001, scratch):
    dictionary = TableFolder(spark, sf0001).dictionary()
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), dictionary)
    msgs = TableFolder(spark, sf0001).messages()
    job.process_batch(msgs, 0)
    got = {r.partition_id: r.until_offset for r in job.progress().collect()}
    want = {r.partition_id: r.m + 1 for r in msgs.groupBy("partition_id").agg(F.max("msg_offset").alias("m")).collect()}
    assert got == want
    rejected = job.rejects().count()
    assert rejected == tablejobs.reject_bad_records(spark, sf0001).count()


def test_log_stream_source_reads_every_record_once(spark, sf0001):
    got = tablejobs.log_stream_records(spark, sf0001).toPandas()
    want = tablejobs.log_records(spark, sf0001).toPandas()
    assert_same_rows(got, want)


def test_stored_offsets_become_starting_offsets():
    assert starting_offsets_json([{"partition_id": 1, "until_offset": 7}], "t", 3) == '{"t": {"0": -2, "1": 7, "2": -2}}'


def _published(spark, folder):
    """What the dashboard holds after all published files: the newest value of each counter."""
    rows = spark.read.schema("key STRING, field STRING, value DOUBLE, ttl_s BIGINT, step BIGINT").json(folder)
    return rows.groupBy("key", "field").agg(F.max_by("value", "step").alias("value"))


def test_steps_keep_to_the_cap_publish_and_move_the_ledger(spark, sf0001, scratch):
    tables, shared = TableFolder(spark, sf0001), SharedLedger(spark, f"{scratch}/ledger")
    capped = replace(DEFAULTS, max_records_per_second_per_partition=150)
    job = KpiStreamJob(
        spark, f"{scratch}/job", tables.dictionary(), capped, ledger=shared, publisher=file_publisher(f"{scratch}/published")
    )
    job.run(log_stream_source(spark, tables.path("topup_messages"), "topup_log"))
    steps = job.steps().toPandas()
    sizes = tables.messages().select("partition_id", "msg_offset").distinct().groupBy("partition_id").count().collect()
    assert max(r["count"] for r in sizes) > 150 >= steps["records"].max()
    assert steps.groupby("partition_id")["records"].sum().to_dict() == {r.partition_id: r["count"] for r in sizes}
    want = tablejobs.serving_layout(spark, sf0001).toPandas()
    assert_same_rows(job.totals().toPandas(), want, rel=1e-9)
    assert_same_rows(_published(spark, f"{scratch}/published").toPandas(), want, rel=1e-9)
    # Each step publishes what it counted and nothing else.
    first, touched = job.changed_totals(0), job.committed_increments().where("step = 0")
    assert sorted(first.select("key", "field").collect()) == sorted(touched.select("key", "field").collect())
    lag = offsets.consumer_lag(tables.messages(), shared.read()[0]).collect()
    assert {r.pending_records for r in lag} == {0}
    assert not shared.is_running("topup_log", "kpi_main")


def test_a_backlog_of_many_steps_is_counted_together(spark, sf0001, scratch):
    tables, rounds = TableFolder(spark, sf0001), []
    capped = replace(DEFAULTS, max_records_per_second_per_partition=30)
    job = KpiStreamJob(
        spark, f"{scratch}/job", tables.dictionary(), capped, publisher=lambda counters, last: rounds.append(last)
    )
    job.process_batch(tables.messages(), 0)
    steps = job.steps().toPandas()
    assert steps["records"].max() == 30 and sorted(set(steps["batch_no"])) == list(range(1, steps["batch_no"].max() + 1))
    assert steps["batch_no"].max() > 10 and rounds == [steps["batch_no"].max() - 1]
    assert_same_rows(job.totals().toPandas(), tablejobs.serving_layout(spark, sf0001).toPandas(), rel=1e-9)


def test_merging_bounds_the_folders_and_changes_nothing(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(streaming_job, "MERGE_AFTER", 2)
    tables = TableFolder(spark, sf0001)
    job = KpiStreamJob(spark, f"{scratch}/job", tables.dictionary())
    part = F.pmod(F.xxhash64("msg_offset"), F.lit(9))
    for i in range(9):
        job.process_batch(tables.messages().where(part == i), i)
    want = tablejobs.serving_layout(spark, sf0001).toPandas()
    assert_same_rows(job.totals().toPandas(), want, rel=1e-9)
    for _ in range(2):
        for folder in ("progress", "increments", "totals/day=20260310", "ranges/offset_block=0"):
            assert len([n for n in os.listdir(f"{scratch}/job/{folder}") if "=" in n]) <= 6, folder
        summed = job.committed_increments().groupBy("key", "field").agg(F.sum("value").cast("double").alias("value"))
        assert_same_rows(summed.toPandas(), want, rel=1e-9)
        assert job.steps().select("batch_no").distinct().count() == 9
        # The last batch may run again after a failure.
        job.process_batch(tables.messages().where(part == 8), 8)
        assert_same_rows(job.totals().toPandas(), want, rel=1e-9)


def test_expired_minute_starts_again(spark, scratch):
    """A minute whose last write is too old counts from zero, and day counters go on."""
    messages = fixtures.messages(spark, fixtures.GOLDEN_LINES)
    dictionary = province_dictionary(fixtures.dictionary_lines(spark, fixtures.GOLDEN_DICTIONARY))
    job = KpiStreamJob(spark, f"{scratch}/job", dictionary, replace(DEFAULTS, minute_ttl_s=0))
    for i, half in enumerate(("msg_offset = 0", "msg_offset > 0")):
        job.process_batch(messages.where(half), i)
    found = {(r.key, r.field): r.value for r in job.totals().collect()}
    assert found["A-20240101", "total"] == 6
    last = {(r.key, r.field): r.value for r in job.committed_increments().where(f"step = {streaming_job.STEPS}").collect()}
    assert {k: v for k, v in found.items() if k[0].startswith("C-") and k in last} == {
        k: float(v) for k, v in last.items() if k[0].startswith("C-")
    }


def test_backlog_is_caught_up_from_the_stored_offsets(spark, sf0001):
    got = tablejobs.backlog_catchup(spark, sf0001).collect()
    unread = tablejobs.resume_from_offsets(spark, sf0001)
    facts = records.recharge_facts(unread).toPandas()
    want = []
    for partition, rows in unread.toPandas().groupby("partition_id"):
        taken = sorted(rows["msg_offset"])
        for number, start in enumerate(range(0, len(taken), 5000), 1):
            mine = taken[start : start + 5000]
            of = facts[(facts["partition_id"] == partition) & facts["msg_offset"].between(mine[0], mine[-1])]
            want.append((number, partition, mine[0], mine[-1] + 1, len(mine), len(of), int(of["success_cnt"].sum())))
    assert sorted(map(tuple, got)) == sorted(want)


def test_stream_minute_counters_follow_write_times(spark, sf0001, scratch):
    dictionary = TableFolder(spark, sf0001).dictionary()
    job = KpiStreamJob(spark, os.path.join(scratch, "job"), dictionary)
    job.process_batch(TableFolder(spark, sf0001).messages(), 0)
    now = job.committed_increments().agg(F.max("batch_time")).first()[0]
    live = job.minute_counters(now.strftime("%Y-%m-%d %H:%M:%S.%f"))
    minutes = tablejobs.minute_volume(spark, sf0001)
    assert_same_rows(live.select("day", "hour", "minute", "succ", "money").toPandas(), minutes.toPandas(), rel=1e-9)
    later = (now + pd.Timedelta(days=2)).strftime("%Y-%m-%d %H:%M:%S")
    assert job.minute_counters(later).count() == 0
