"""Offset ranges and capped turns against plain sets and sorted lists."""

from collections import defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pulsekpi.operators import ranges

POSITIONS = "topic string, partition_id int, msg_offset long"
offsets = st.lists(st.tuples(st.just("t"), st.integers(0, 1), st.integers(0, 25)), max_size=40)


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(ranges, "BLOCK", 10)


def covered(rows):
    return {(r.topic, r.partition_id, o) for r in rows for o in range(r.from_offset, r.until_offset)}


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(offsets, offsets)
def test_merged_ranges_cover_the_processed_offsets(spark, first, second):
    merged = None
    for part in (first, second):
        new = ranges.position_ranges(spark.createDataFrame(part, POSITIONS))
        rows = ranges.merge_ranges(new if merged is None else merged.unionByName(new)).collect()
        merged = spark.createDataFrame(rows, ranges.RANGE_SCHEMA)
    seen = {*first, *second}
    assert covered(rows) == seen
    # The fewest: no two ranges of a block touch.
    starts = {(r.topic, r.partition_id, r.from_offset) for r in rows}
    assert all((r.topic, r.partition_id, r.until_offset) not in starts or r.until_offset % 10 == 0 for r in rows)
    every = [("t", p, o) for p in (0, 1, 2) for o in range(26)] * 2
    left = ranges.outside_ranges(spark.createDataFrame(every, POSITIONS), merged).collect()
    assert sorted(map(tuple, left)) == sorted(x for x in every if x not in seen)


def test_turns_take_the_cap_in_offset_order(spark):
    # A busy partition with gaps and a quiet one.
    rows = [("t", 0, o * 3 + o // 7) for o in range(95)] + [("t", 1, 5)]
    found = defaultdict(list)
    for r in ranges.capped_turns(spark.createDataFrame(rows, POSITIONS).repartition(3), 20).collect():
        found[r.partition_id, r.turn].append(r.msg_offset)
    want = sorted(o for _, p, o in rows if p == 0)
    assert {k: sorted(v) for k, v in found.items()} == {
        **{(0, i): want[20 * i : 20 * i + 20] for i in range(5)}, (1, 0): [5],
    }
