"""Consumer progress on a hand-made ledger: resume, merge, lag, offsets for a time and rewind."""

from datetime import datetime, timedelta

from pulsekpi.operators import offsets
from tests.fixtures import ledger, messages

T0 = datetime(2026, 3, 1, 0, 0, 0)


def _topic(spark):
    # Partition 0 has offsets 0-9, partition 1 offsets 0-4, partition 2 offsets 0-2; offset 3 of partition 0
    # is stored twice. One record of another topic. Arrival times grow by a minute per offset.
    parts = []
    for p, n in [(0, 10), (1, 5), (2, 3)]:
        parts.append(messages(spark, [f'{{"n":{i}}}' for i in range(n)], partition=p,
                              arrived=[T0 + timedelta(minutes=i) for i in range(n)]))
    parts.append(messages(spark, ['{"n":3}'], partition=0, start_offset=3, arrived=[T0 + timedelta(minutes=3)]))
    parts.append(messages(spark, ['{"n":0}'], topic="other", partition=0))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _ledger(spark):
    return ledger(spark, [
        ("topup_log", 0, "main", 4),
        ("topup_log", 1, "main", 50),
        ("topup_log", 0, "shadow", 9),
        ("retired", 0, "main", 7),
    ])


def test_resume_reads_from_stored_offsets(spark):
    got = sorted((r.partition_id, r.msg_offset) for r in
                 offsets.resume_from_offsets(_topic(spark), _ledger(spark), "topup_log", "main").collect())
    assert got == [(0, o) for o in range(4, 10)] + [(2, 0), (2, 1), (2, 2)]


def test_resume_without_rows_reads_everything(spark):
    got = offsets.resume_from_offsets(_topic(spark), _ledger(spark), "topup_log", "nobody").count()
    assert got == 18


def test_resume_with_thousands_of_partitions(spark):
    topic = spark.range(5000).selectExpr(
        "'topup_log' AS topic", "CAST(id AS INT) AS partition_id", "explode(array(0L, 1L, 2L)) AS msg_offset"
    )
    ledger = spark.range(5000).selectExpr(
        "'topup_log' AS topic", "CAST(id AS INT) AS partition_id", "'main' AS group_id", "2L AS until_offset"
    )
    got = offsets.resume_from_offsets(topic, ledger, "topup_log", "main")
    assert got.count() == 5000
    assert {r.msg_offset for r in got.select("msg_offset").distinct().collect()} == {2}


def test_upsert_keeps_the_higher_offset(spark):
    new = offsets.next_offsets(_topic(spark), "topup_log")
    got = {(r.topic, r.partition_id, r.group_id): r.until_offset
           for r in offsets.offset_ledger_upsert(_ledger(spark), new, "main").collect()}
    assert got == {
        ("topup_log", 0, "main"): 10,
        ("topup_log", 1, "main"): 50,
        ("topup_log", 2, "main"): 3,
        ("topup_log", 0, "shadow"): 9,
        ("retired", 0, "main"): 7,
    }


def test_lag_counts_distinct_pending_records(spark):
    got = {r.partition_id: (r.end_offset, r.until_offset, r.pending_records)
           for r in offsets.consumer_lag(_topic(spark), _ledger(spark), "topup_log", "main").collect()}
    assert got == {0: (10, 4, 6), 1: (5, 50, 0), 2: (3, None, 3)}


def test_offsets_for_time_and_rewind(spark):
    start = (T0 + timedelta(minutes=4)).strftime("%Y-%m-%d %H:%M:%S")
    got = {r.partition_id: r.start_offset for r in offsets.offsets_for_time(_topic(spark), start, "topup_log").collect()}
    assert got == {0: 4, 1: 4, 2: 3}
    rewound = {(r.topic, r.partition_id, r.group_id): r.until_offset
               for r in offsets.ledger_rewind_to_time(_topic(spark), _ledger(spark), start, "topup_log", "main").collect()}
    assert rewound == {
        ("topup_log", 0, "main"): 4,
        ("topup_log", 1, "main"): 4,
        ("topup_log", 2, "main"): 3,
        ("topup_log", 0, "shadow"): 9,
        ("retired", 0, "main"): 7,
    }


def test_ledger_versions_replace_the_whole_ledger_at_once(spark, scratch):
    import os

    from pulsekpi.sources.ledger import read_current_ledger, write_ledger_version

    root = os.path.join(scratch, "ledger")
    first = write_ledger_version(_ledger(spark), root)
    new = offsets.next_offsets(_topic(spark), "topup_log")
    second = write_ledger_version(offsets.offset_ledger_upsert(read_current_ledger(spark, root), new, "main"), root)
    assert first != second
    current = {(r.topic, r.partition_id, r.group_id): r.until_offset for r in read_current_ledger(spark, root).collect()}
    assert current[("topup_log", 0, "main")] == 10 and current[("topup_log", 2, "main")] == 3
    # A version whose write never committed (no _SUCCESS marker) is ignored by readers.
    os.makedirs(os.path.join(root, "version=99999999999999"))
    again = {(r.topic, r.partition_id, r.group_id): r.until_offset for r in read_current_ledger(spark, root).collect()}
    assert again == current
