"""The ledger that several jobs change: one change for each version, and none from outside while a group runs."""

import pytest

from pulsekpi.operators import offsets
from pulsekpi.sources.ledger import LedgerConflictError, SharedLedger
from tests import fixtures


@pytest.fixture()
def shared(spark, scratch):
    ledger = SharedLedger(spark, f"{scratch}/ledger")
    ledger.replace(fixtures.ledger(spark, [("t", 0, "g", 5), ("t", 1, "g", 9), ("t", 0, "other", 1)]), 0)
    return ledger


def rows(ledger):
    return sorted(map(tuple, ledger.read()[0].collect()))


def test_second_writer_of_a_version_is_refused(spark, shared):
    stored, version = shared.read()
    shared.replace(stored.where("group_id = 'g'"), version)
    with pytest.raises(LedgerConflictError, match="changed"):
        shared.replace(stored.limit(0), version)
    assert rows(shared) == [("t", 0, "g", 5), ("t", 1, "g", 9)]


def test_half_written_change_is_not_read_and_not_passed(spark, shared):
    stored, version = shared.read()
    # A writer that has claimed the next version and not finished.
    assert shared._create(f"{shared.root}/claims/{version + 1}")
    with pytest.raises(LedgerConflictError, match="being written"):
        shared.replace(stored, version)
    assert shared.read()[1] == version


def test_advance_keeps_higher_offsets_and_other_groups(shared):
    shared.advance("t", "g", [(0, 7), (1, 2), (2, 4)])
    assert rows(shared) == [("t", 0, "g", 7), ("t", 0, "other", 1), ("t", 1, "g", 9), ("t", 2, "g", 4)]


def test_rewind_is_refused_while_the_group_runs(spark, shared):
    stored, version = shared.read()
    landed = fixtures.messages(spark, fixtures.GOLDEN_LINES)
    rewound = offsets.ledger_rewind_to_time(landed, stored, "2030-01-01 00:00:00", "t", "g")
    shared.start_group("t", "g")
    with pytest.raises(LedgerConflictError, match="running"):
        shared.replace_stopped(rewound, version, "t", "g")
    with pytest.raises(LedgerConflictError, match="running"):
        shared.start_group("t", "g")
    shared.stop_group("t", "g")
    shared.replace_stopped(rewound, version, "t", "g")
    assert not shared.is_running("t", "g")
