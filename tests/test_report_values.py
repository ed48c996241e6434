"""Reports against small made-up records with known answers."""

from datetime import datetime

from pulsekpi.operators import lookup, outages, quality, serving

COUNTERS = "key string, field string, value double"


def test_reconciliation_lists_missing_and_different_counters(spark):
    stored = spark.createDataFrame([("A-1", "total", 5.0), ("A-1", "succ", 4.0), ("A-2", "total", 1.0)], COUNTERS)
    computed = spark.createDataFrame([("A-1", "total", 5.0), ("A-1", "succ", 3.0), ("A-3", "total", 2.0)], COUNTERS)
    got = {tuple(row) for row in serving.reconcile_counters(stored, computed).collect()}
    assert got == {("A-1", "succ", 4.0, 3.0), ("A-2", "total", 1.0, None), ("A-3", "total", None, 2.0)}


def test_repeated_request_ids_and_late_arrivals(spark):
    first, second = datetime(2024, 1, 1, 10, 0, 1), datetime(2024, 1, 2, 0, 0, 0)
    facts = spark.createDataFrame(
        [("20240101", "202401011000000000001", 1, first), ("20240101", "202401011000000000001", 0, second),
         ("20240101", "202401011000000000002", 1, first)],
        "day string, request_id string, success_cnt int, arrived_at timestamp",
    )
    (row,) = quality.duplicate_request_ids(facts).select("request_id", "copies", "successes").collect()
    assert tuple(row) == ("202401011000000000001", 2, 1)
    (row,) = quality.late_arrivals(facts).collect()
    assert tuple(row) == ("20240101", 3, 1, 14 * 3_600_000)


def test_province_names_match_exact_codes(spark):
    facts = spark.createDataFrame([("1",), (" 1",), ("9",)], "province_code string")
    names = spark.createDataFrame([("1", "North")], "code string, name string")
    got = {tuple(row) for row in lookup.province_name_lookup(facts, names).collect()}
    assert got == {("1", "North"), (" 1", " 1"), ("9", "9")}


def test_gaps_are_found_within_and_between_blocks(spark):
    at = [datetime(2024, 1, 1, 0, 0, n) for n in range(4)]
    rows = [(0, 1, at[0]), (0, 3, at[1]), (0, 3, at[1]), (0, 4, at[2]), (0, 13, at[3]), (1, 7, at[0])]
    records = spark.createDataFrame(rows, "partition_id int, msg_offset long, arrived_at timestamp")
    got = {tuple(row)[:4] for row in quality.offset_gap_audit(records, block=4).collect()}
    assert got == {(0, 2, 2, 1), (0, 5, 12, 8)}


def test_failure_runs_join_across_minutes(spark):
    # Minutes 00 to 03: a run of two inside minute 00, then one that lasts from its end to the start of minute 02.
    outcomes = {"00": [1, 0, 0, 1, 0], "01": [0, 0], "02": [0, 1], "03": [0, 0, 0, 1]}
    rows = [
        ("20240101", "10", minute, f"2024010110{minute}{n:05d}", 0, n, "1", ok)
        for minute, oks in outcomes.items() for n, ok in enumerate(oks)
    ]
    facts = spark.createDataFrame(rows, "day string, hour string, minute string, request_id string, partition_id int, "
                                        "msg_offset long, province_code string, success_cnt int")
    names = spark.createDataFrame([("1", "North")], "code string, name string")
    (row,) = outages.longest_failure_run(facts, names).collect()
    assert tuple(row) == ("20240101", "North", 4, "20240101100000004", "20240101100200000")
