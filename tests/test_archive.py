"""The topic archive against the topic itself: every record once, in few files, and read in parts."""

import os

import pytest
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.operators import offsets, ranges
from pulsekpi.plans import backfill
from pulsekpi.sources.ledger import read_offset_ledger
from pulsekpi.sources.messages import MESSAGE_COLUMNS, distinct_records
from pulsekpi.streaming.archive import TopicArchive
from pulsekpi.tables import TableFolder
from tests.helpers import assert_same_rows


def part_folders(folder):
    return [name for name, _, _ in os.walk(os.path.join(folder, "records")) if os.path.basename(name).startswith("part=")]


@pytest.fixture()
def messages(spark, sf0001):
    """Three partitions of the topic over a few days, and other topics."""
    return TableFolder(spark, sf0001).messages("").where("partition_id < 3 AND arrived_at < '2026-03-06'")


@pytest.fixture()
def archive(spark, messages, scratch, monkeypatch):
    """An archive with small blocks, fed in mixed order, with one batch twice."""
    monkeypatch.setattr(ranges, "BLOCK", 10)
    archive = TopicArchive(spark, scratch)
    for piece in (1, 0, 0):
        archive.store(messages.where(F.pmod(F.xxhash64("msg_offset"), F.lit(2)) == piece))
    return archive


def of_topic(messages):
    return distinct_records(messages.where("topic = 'topup_log'").select(*MESSAGE_COLUMNS))


def test_holds_every_record_once(spark, messages, archive):
    want = of_topic(messages).toPandas()
    assert len(want) > 0
    assert_same_rows(archive.records().select(*MESSAGE_COLUMNS).toPandas(), want)
    # Another job goes on with the same archive; records that it holds already change nothing.
    restarted = TopicArchive(spark, archive.folder)
    restarted.store(messages.limit(30))
    assert_same_rows(restarted.records().select(*MESSAGE_COLUMNS).toPandas(), want)


def test_folders_do_not_grow_with_batches(spark, messages, archive):
    archive.store(messages)
    before = len(part_folders(archive.folder))
    for _ in range(2):
        archive.store(messages)
    assert len(part_folders(archive.folder)) == before
    assert len(os.listdir(os.path.join(archive.folder, "contents"))) == 2


def test_unfinished_batch_is_not_seen(spark, messages, archive):
    want = archive.table_of_contents().toPandas()
    stray = archive._records(archive._contents()[0]).limit(50).withColumn("part", F.lit("punfinished"))
    stray.write.mode("append").partitionBy("partition_id", "offset_block", "part", "arrival_day").parquet(
        f"{archive.folder}/records"
    )
    assert_same_rows(archive.table_of_contents().toPandas(), want)


def files_read(df):
    """How many files the query's scans have read."""
    df.collect()
    text = df._jdf.queryExecution().executedPlan()
    scans = [leaf for leaf in _leaves(text) if leaf.metrics().contains("numFiles")]
    return sum(scan.metrics().apply("numFiles").value() for scan in scans)


def _leaves(plan):
    if plan.nodeName().startswith("AdaptiveSparkPlan"):
        return _leaves(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _leaves(plan.plan())
    children = plan.children()
    if children.isEmpty():
        return [plan]
    return [leaf for i in range(children.size()) for leaf in _leaves(children.apply(i))]


def test_parts_are_read_alone(spark, messages, archive):
    topic, everything = of_topic(messages), files_read(archive.records())
    some = archive.offset_range(2, 15, 30)
    want = topic.where("partition_id = 2 AND msg_offset >= 15 AND msg_offset < 30").toPandas()
    assert len(want) > 0
    assert_same_rows(some.toPandas(), want)
    assert files_read(archive.offset_range(2, 15, 30)) < everything / 2
    day = topic.select(F.to_date(F.max("arrived_at"))).first()[0]
    assert_same_rows(archive.arrived_on(day).toPandas(), topic.where(F.to_date("arrived_at") == F.lit(day)).toPandas())
    assert files_read(archive.arrived_on(day)) < everything / 2


def test_restart_reads_only_blocks_after_its_offsets(spark, messages, archive, scratch):
    # The group has read nearly everything.
    ends = offsets.next_offsets(messages.where("topic = 'topup_log'")).withColumn("until_offset", F.col("until_offset") - 3)
    ends.select("topic", "partition_id", F.lit("kpi_main").alias("group_id"), "until_offset").write.parquet(f"{scratch}/ends")
    ledger = read_offset_ledger(spark, f"{scratch}/ends")
    want = offsets.resume_from_offsets(messages, ledger, "topup_log", "kpi_main").select(*MESSAGE_COLUMNS)
    assert_same_rows(archive.unread(ledger, "kpi_main").toPandas(), want.toPandas())
    assert files_read(archive.unread(ledger, "kpi_main")) < files_read(archive.records()) / 2


def test_restarted_kpis_can_read_the_archive(spark, sf0001, messages, archive, scratch):
    tables = TableFolder(spark, sf0001)
    stored = tables.ledger(), tables.counter_snapshot(), tables.dictionary()
    got = backfill.kpi_restart_resume(archive, *stored, f"{scratch}/restart")
    want = backfill.kpi_restart_resume(messages, *stored, f"{scratch}/plain_restart")
    assert_same_rows(got.toPandas(), want.toPandas())


def test_contents_of_the_streamed_topic(spark, sf0001):
    got = tablejobs.topic_archive(spark, sf0001)
    topic = distinct_records(TableFolder(spark, sf0001).messages())
    want = topic.groupBy("partition_id", F.to_date("arrived_at").alias("arrival_day")).agg(
        F.count("*").alias("records"), F.min("msg_offset").alias("first_offset"), F.max("msg_offset").alias("last_offset"),
        F.sum(F.coalesce(F.length(F.encode("value", "UTF-8")), F.lit(0))).alias("value_bytes"),
    )
    assert_same_rows(got.toPandas(), want.toPandas())
