"""Plan shapes that matter at scale: one parse per message, no Python in the hot path, bounded broadcasts."""

import pytest

from pulsekpi import tablejobs

NO_PYTHON = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["recharge_facts", "serving_layout", "minute_retention", "late_arrivals",
                                  "reject_bad_records", "input_accounting", "partition_peak_rate"])
def test_no_python_and_one_parse(spark, sf0001, name):
    plan = _plan(getattr(tablejobs, name)(spark, sf0001))
    assert not any(word in plan for word in NO_PYTHON)
    assert plan.count("from_json(") <= 1


def test_scan_reads_only_needed_columns_and_pushes_topic(spark, sf0001):
    plan = tablejobs.serving_layout(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,topup_log)" in plan
    assert "msg_key" not in plan and "arrived_at" not in plan


def test_dictionary_is_broadcast_after_aggregation(spark, sf0001):
    plan = _plan(tablejobs.serving_layout(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert plan.count("FileScan parquet") == 2


def test_resume_joins_the_ledger_once(spark, sf0001):
    plan = _plan(tablejobs.resume_from_offsets(spark, sf0001))
    assert "EqualTo(topic,topup_log)" in plan
    assert plan.count("Join ") + plan.count("HashJoin\n") >= 1
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_records_are_spread_before_copies_are_merged(spark, sf0001):
    """Merging copies where files are read would hold a whole file split in memory."""
    steps = _plan(tablejobs.resume_from_offsets(spark, sf0001)).splitlines()
    merges = [i for i, line in enumerate(steps) if "Aggregate(" in line and "msg_key" in line]
    spread = [i for i, line in enumerate(steps) if "Exchange hashpartitioning(" in line and "msg_offset" in line]
    # The plan lists its last step first.
    assert merges and len(spread) == 1 and max(merges) < spread[0]
