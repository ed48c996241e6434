"""Hand-made records with known counters, and one bad record per reject reason."""

import json

import pytest

from pulsekpi.operators import kpis, records, serving
from pulsekpi.sources.dictionary import province_dictionary
from tests.fixtures import GOLDEN_DICTIONARY, GOLDEN_LAYOUT, GOLDEN_LINES, dictionary_lines, messages


def _layout(spark, lines):
    facts = records.recharge_facts(messages(spark, lines))
    dictionary = province_dictionary(dictionary_lines(spark, GOLDEN_DICTIONARY))
    return serving.counter_layout(kpis.minute_province_deltas(facts), dictionary)


def test_golden_layout(spark):
    got = {(r.key, r.field): r.value for r in _layout(spark, GOLDEN_LINES).collect()}
    assert got == pytest.approx(GOLDEN_LAYOUT)
    assert len(got) == 27


def test_golden_layout_from_kpi_tables_agrees(spark):
    facts = records.recharge_facts(messages(spark, GOLDEN_LINES))
    dictionary = province_dictionary(dictionary_lines(spark, GOLDEN_DICTIONARY))
    deltas = kpis.minute_province_deltas(facts)
    via_tables = serving.serving_layout(
        kpis.daily_overview(deltas), kpis.hourly_trend(deltas), kpis.province_success(deltas, dictionary),
        kpis.minute_volume(deltas),
    )
    assert {(r.key, r.field): r.value for r in via_tables.collect()} == pytest.approx(GOLDEN_LAYOUT)


def test_golden_latency(spark):
    facts = records.recharge_facts(messages(spark, GOLDEN_LINES)).orderBy("msg_offset").collect()
    assert [f.latency_ms for f in facts] == [1500, 250, 0, 200, -1000, 1500, 50]
    assert [f.money is not None for f in facts] == [True] * 7


def _with(base: dict, **changes) -> str:
    out = dict(base)
    for k, v in changes.items():
        if v is ...:
            out.pop(k, None)
        else:
            out[k] = v
    return json.dumps(out)


GOOD = json.loads(GOLDEN_LINES[0])

# Each made-up message breaks golden line 1 in one way; the expected reason is the first that applies.
BAD = [
    ("{bad", "malformed_json"),
    ("", "malformed_json"),
    ("null", "malformed_json"),
    ("[1,2,3]", "malformed_json"),
    ('{"serviceName":"reChargeNotifyReq","bussinessRst":"00', "malformed_json"),
    (None, "malformed_json"),
    (_with(GOOD, serviceName=...), "missing_service"),
    (_with(GOOD, chargefee="abc"), "bad_fee"),
    (_with(GOOD, chargefee="abc", bussinessRst="2003"), "bad_fee"),
    (_with(GOOD, bussinessRst=...), "missing_result"),
    (_with(GOOD, requestId=...), "bad_request_id"),
    (_with(GOOD, requestId="20240101"), "bad_request_id"),
    (_with(GOOD, requestId="2024013210000000000001"), "bad_request_id"),
    (_with(GOOD, receiveNotifyTime=...), "bad_timestamp"),
    (_with(GOOD, receiveNotifyTime="junk"), "bad_timestamp"),
    (_with(GOOD, receiveNotifyTime="20241301100001500"), "bad_timestamp"),
    (_with(GOOD, chargefee=...), "missing_fee"),
    (_with(GOOD, chargefee=""), "missing_fee"),
    (_with(GOOD, provinceCode=...), "missing_province"),
]


def test_each_reject_reason(spark):
    values = [v for v, _ in BAD]
    got = {r.msg_offset: r.reason for r in records.reject_bad_records(messages(spark, values)).collect()}
    assert got == {i: reason for i, (_, reason) in enumerate(BAD)}


def test_rejected_value_is_copied_unchanged(spark):
    values = [v for v, _ in BAD]
    got = {r.msg_offset: r.value for r in records.reject_bad_records(messages(spark, values)).collect()}
    assert got == {i: v for i, (v, _) in enumerate(BAD)}


def test_failures_may_lack_fee_and_notify_time(spark):
    values = [_with(GOOD, bussinessRst="2003", chargefee=..., receiveNotifyTime=...),
              _with(GOOD, bussinessRst=" 0000", receiveNotifyTime="junk"),
              _with(GOOD, requestId="202401011000", bussinessRst="2003")]
    facts = records.recharge_facts(messages(spark, values)).orderBy("msg_offset").collect()
    assert [(f.success_cnt, float(f.money), f.latency_ms) for f in facts] == [(0, 0.0, 0)] * 3
    assert (facts[2].day, facts[2].hour, facts[2].minute) == ("20240101", "10", "00")


def test_service_match_ignores_case_not_spaces(spark):
    values = [_with(GOOD, serviceName=name) for name in
              ["reChargeNotifyReq", "RECHARGENOTIFYREQ", "rechargenotifyreq", " reChargeNotifyReq", "payNotifyReq"]]
    parsed = records.parse_json_log(messages(spark, values).select("topic", "partition_id", "msg_offset", "value"))
    kept = sorted(r.msg_offset for r in records.filter_service(parsed).collect())
    assert kept == [0, 1, 2]
    accounting = {r.outcome: r.records for r in records.input_accounting(messages(spark, values)).collect()}
    assert accounting == {"accepted": 3, "filtered": 2}


def test_fields_keep_their_literal_text(spark):
    values = ['{"serviceName":"x","chargefee":49.90,"provinceCode":17,"requestId":null}',
              "{'serviceName': 'x', 'chargefee': '50.00', 'provinceCode': ' 17'}",
              '{"serviceName":"x","chargefee":50.0,"remark":"\\"chargefee\\": 1.50"}']
    parsed = records.parse_json_log(messages(spark, values).select("topic", "partition_id", "msg_offset", "value"))
    rows = {r.msg_offset: r for r in parsed.collect()}
    assert (rows[0].charge_fee, rows[0].province_code, rows[0].request_id) == ("49.90", "17", None)
    assert (rows[1].is_object, rows[1].charge_fee, rows[1].province_code) == (True, "50.00", " 17")
    assert rows[2].charge_fee == "50.0"


def test_strict_mode_fails(spark):
    with pytest.raises(Exception, match="rejected record"):
        records.reject_bad_records(messages(spark, ["{bad"]), strict=True).collect()


def test_dictionary_last_line_wins_and_missing_name_fails(spark):
    lines = ["23\tOld", "31\tOstmark", "32\tOstmark", "27\tRushwater\tmerged", "23\tNew", "36\tTrail "]
    got = {r.code: r.name for r in province_dictionary(dictionary_lines(spark, lines)).collect()}
    assert got == {"23": "New", "31": "Ostmark", "32": "Ostmark", "27": "Rushwater", "36": "Trail "}
    with pytest.raises(Exception, match="has no name"):
        province_dictionary(dictionary_lines(spark, ["17\tHarrowgate", "18"])).collect()


def test_dictionary_from_a_text_file(spark, scratch):
    from pulsekpi.sources.dictionary import read_province_text_file

    path = f"{scratch}/provinces.txt"
    with open(path, "w", encoding="utf-8") as f:
        f.write("23\tOld name\n17\tHarrowgate Vale\n28\tŠaldor Reach\n23\tNew name\n")
    got = {r.code: r.name for r in province_dictionary(read_province_text_file(spark, path)).collect()}
    assert got == {"23": "New name", "17": "Harrowgate Vale", "28": "Šaldor Reach"}


def test_time_codes_agree_with_the_date_parser(spark):
    from pyspark.sql import functions as F

    from pulsekpi.functions.timecode import is_time_code, time_code_millis

    # Every day from 1899 to 2101, plus impossible days of every month, each with a time of day.
    days = spark.range(-25_600, 48_300).select(F.date_format(F.date_from_unix_date(F.col("id").cast("int")),
                                                            "yyyyMMdd").alias("d"))
    bad = spark.createDataFrame([(f"{y}{m:02d}{d:02d}",) for y in (1900, 2000, 2023, 2024, 2100)
                                 for m in range(0, 14) for d in (0, 28, 29, 30, 31, 32)], "d string")
    codes = days.unionByName(bad).select(F.concat("d", F.lit("235959999")).alias("c"))
    parsed_date = F.try_to_date(F.substring("c", 1, 8), "yyyyMMdd")
    check = codes.select(
        "c", is_time_code(F.col("c")).alias("ok"), time_code_millis(F.col("c")).alias("ms"),
        (parsed_date.isNotNull()).alias("want_ok"),
        (F.unix_date(parsed_date).cast("bigint") * 86_400_000 + 86_399_999).alias("want_ms"),
    )
    assert check.where("ok != want_ok").count() == 0
    assert check.where("ok AND ms != want_ms").count() == 0
