"""Properties over generated records: letter case never changes what passes, and batches add up."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pulsekpi.operators import batches, kpis, records, serving
from pulsekpi.sources.dictionary import province_dictionary
from tests.fixtures import GOLDEN_DICTIONARY, dictionary_lines, messages

SERVICE = "reChargeNotifyReq"

# Made-up notifications built from random parts, some of them broken on purpose.
record = st.fixed_dictionaries({
    "case": st.lists(st.booleans(), min_size=len(SERVICE), max_size=len(SERVICE)),
    "ok": st.sampled_from(["0000", "2003", " 0000", None]),
    "fee": st.sampled_from(["50", "49.90", 50, 20.5, "", "abc", None]),
    "minute": st.integers(0, 3),
    "ms": st.integers(0, 999),
    "delay": st.integers(-3000, 120_000),
    "province": st.sampled_from(["1", "2", "3", "4", "99", 17, " 1", None]),
    "second": st.integers(0, 5),
})


def _message(r, service=None) -> str:
    name = service if service is not None else "".join(
        c.upper() if up else c.lower() for c, up in zip(SERVICE, r["case"]))
    request = f"2024010110{r['minute']:02d}00{r['ms']:03d}"
    notify_ms = r["minute"] * 60_000 + r["ms"] + r["delay"]
    notify = f"202401011{notify_ms // 3_600_000:01d}{(notify_ms // 60_000) % 60:02d}" \
             f"{(notify_ms // 1000) % 60:02d}{notify_ms % 1000:03d}" if 0 <= notify_ms < 3_600_000 else "junk"
    body = {"serviceName": name, "bussinessRst": r["ok"], "chargefee": r["fee"],
            "requestId": request + "0000000001", "receiveNotifyTime": notify, "provinceCode": r["province"]}
    return json.dumps({k: v for k, v in body.items() if v is not None})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=25))
def test_letter_case_never_changes_what_passes(spark, rows):
    plain = messages(spark, [_message(r, SERVICE) for r in rows])
    cased = messages(spark, [_message(r) for r in rows])
    kept = lambda df: sorted((r.msg_offset, r.outcome) for r in records.classified_records(df).collect())
    assert kept(plain) == kept(cased)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(record, min_size=1, max_size=25))
def test_any_split_into_batches_adds_up(spark, rows):
    from datetime import datetime, timedelta

    start = datetime(2024, 1, 1, 12, 0, 0)
    msgs = messages(spark, [_message(r) for r in rows], arrived=[start + timedelta(seconds=r["second"]) for r in rows])
    dictionary = province_dictionary(dictionary_lines(spark, GOLDEN_DICTIONARY))
    facts = records.recharge_facts(msgs, extra=["arrived_at"])
    whole = {(r.key, r.field): r.value for r in
             serving.counter_layout(kpis.minute_province_deltas(facts), dictionary).collect()}
    parts = batches.totals_from_increments(batches.batch_increments(facts, dictionary))
    split = {(r.key, r.field): r.value for r in parts.collect()}
    assert split.keys() == whole.keys()
    for k, v in whole.items():
        assert abs(split[k] - v) <= 1e-9 * max(1.0, abs(v))
    succ = facts.agg(F.sum("success_cnt")).first()[0] or 0
    assert succ <= facts.count()
