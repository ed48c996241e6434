"""Expired minute counters against a plain replay of every write in order of arrival."""

from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from pulsekpi import tablejobs
from pulsekpi.operators import records
from pulsekpi.streaming.expiry import MinuteHistory
from pulsekpi.tables import TableFolder
from tests import fixtures
from tests.helpers import assert_same_rows

DAY = pd.Timedelta(days=1)
COLUMNS = ["day", "hour", "minute", "first_write_at", "last_write_at", "succ", "money"]


def replayed(messages):
    """Every counter that the writes make, and the latest arrival."""
    facts = records.recharge_facts(messages, extra=["arrived_at"]).toPandas().sort_values("arrived_at", kind="stable")
    counters, current = [], {}
    for fact in facts.itertuples():
        minute = (fact.day, fact.hour, fact.minute)
        counter = current.get(minute)
        if counter is None or fact.arrived_at - counter[4] > DAY:
            counter = current[minute] = [*minute, fact.arrived_at, fact.arrived_at, 0, Decimal(0)]
            counters.append(counter)
        counter[4] = fact.arrived_at
        counter[5] += fact.success_cnt
        counter[6] += fact.money
    return pd.DataFrame(counters, columns=COLUMNS), messages.agg(F.max("arrived_at")).first()[0]


@pytest.fixture()
def messages(spark, sf0001):
    return TableFolder(spark, sf0001).messages()


def test_drained_topic(spark, sf0001, messages):
    counters, present = replayed(messages)
    want = counters[present - counters["last_write_at"] > DAY]
    assert 0 < len(want) < len(counters)
    assert_same_rows(tablejobs.expired_minutes(spark, sf0001).toPandas(), want)


@pytest.mark.parametrize("in_order", [True, False])
def test_batches_and_their_order_do_not_matter(spark, messages, scratch, in_order):
    counters, present = replayed(messages)
    job = MinuteHistory(spark, scratch)
    piece = F.floor(F.dayofmonth("arrived_at") / 11) if in_order else F.pmod(F.xxhash64("msg_offset"), F.lit(3))
    for n in range(3):
        job.process_batch(messages.where(piece == n), n)
    # The last batch runs again, in a restarted job; then come copies only.
    again = MinuteHistory(spark, scratch)
    again.process_batch(messages.where(piece == 2), 2)
    again.process_batch(messages.limit(100), 3)
    gone = present - counters["last_write_at"] > DAY
    assert_same_rows(again.expired().toPandas(), counters[gone])
    assert_same_rows(again.live().toPandas(), counters[~gone])


def test_gap_of_exactly_a_day_goes_on(spark, scratch):
    start = pd.Timestamp("2024-01-02 00:00:00")
    times = [start, start + DAY, start + 2 * DAY + pd.Timedelta(microseconds=1), start + 5 * DAY]
    lines = [fixtures.GOLDEN_LINES[0]] * 3 + [fixtures.GOLDEN_LINES[3]]
    job = MinuteHistory(spark, scratch)
    job.process_batch(fixtures.messages(spark, lines, arrived=[t.to_pydatetime() for t in times]), 0)
    got = job.expired().orderBy("first_write_at").toPandas()
    assert list(got["succ"]) == [2, 1]
    assert list(got["last_write_at"]) == times[1:3]
    assert job.live().count() == 0


def test_topic_without_records(spark, messages, scratch):
    job = MinuteHistory(spark, scratch)
    job.process_batch(messages.where("false"), 0)
    assert job.expired().count() == 0
