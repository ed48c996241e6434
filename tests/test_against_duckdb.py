"""Each query against a second, independent statement of its result in DuckDB SQL, over whole tables."""

import pytest

from pulsekpi import tablejobs
from pulsekpi.operators import duckdb_equivalents as sql
from tests.helpers import assert_same_rows, duck

CASES = {
    "recharge_facts": (tablejobs.recharge_facts, sql.RECHARGE_FACTS_SQL),
    "parse_json_log": (tablejobs.parse_json_log, sql.PARSE_JSON_LOG_SQL),
    "reject_bad_records": (tablejobs.reject_bad_records, sql.REJECT_BAD_RECORDS_SQL),
    "input_accounting": (tablejobs.input_accounting, sql.INPUT_ACCOUNTING_SQL),
    "daily_overview": (tablejobs.daily_overview, sql.DAILY_OVERVIEW_SQL),
    "hourly_trend": (tablejobs.hourly_trend, sql.HOURLY_TREND_SQL),
    "province_success": (tablejobs.province_success, sql.PROVINCE_SUCCESS_SQL),
    "minute_volume": (tablejobs.minute_volume, sql.MINUTE_VOLUME_SQL),
    "minute_province_deltas": (tablejobs.minute_province_deltas, sql.MINUTE_PROVINCE_DELTAS_SQL),
    "serving_layout": (tablejobs.serving_layout, sql.SERVING_LAYOUT_SQL),
    "province_dictionary_load": (tablejobs.province_dictionary_load, sql.PROVINCE_DICTIONARY_LOAD_SQL),
    "offset_ledger_scan": (tablejobs.offset_ledger_scan, sql.OFFSET_LEDGER_SCAN_SQL),
    "offsets_for_time": (tablejobs.offsets_for_time, sql.OFFSETS_FOR_TIME_SQL),
    "consumer_lag": (tablejobs.consumer_lag, sql.CONSUMER_LAG_SQL),
    "resume_from_offsets": (tablejobs.resume_from_offsets, sql.RESUME_FROM_OFFSETS_SQL),
    "offset_ledger_upsert": (tablejobs.offset_ledger_upsert, sql.OFFSET_LEDGER_UPSERT_SQL),
    "log_records": (tablejobs.log_records, sql.LOG_STREAM_SOURCE_SQL),
    "partition_peak_rate": (tablejobs.partition_peak_rate, sql.PARTITION_PEAK_RATE_SQL),
    "channel_mix": (tablejobs.channel_mix, sql.CHANNEL_MIX_SQL),
    "success_drop_alerts": (tablejobs.success_drop_alerts, sql.SUCCESS_DROP_ALERTS_SQL),
    "failure_drilldown": (tablejobs.failure_drilldown, sql.FAILURE_DRILLDOWN_SQL),
    "longest_failure_run": (tablejobs.longest_failure_run, sql.LONGEST_FAILURE_RUN_SQL),
    "active_accounts": (tablejobs.active_accounts, sql.ACTIVE_ACCOUNTS_SQL),
    "offset_gap_audit": (tablejobs.offset_gap_audit, sql.OFFSET_GAP_AUDIT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb(spark, sf001, name):
    job, statement = CASES[name]
    got = job(spark, sf001).toPandas()
    want = duck(sf001).sql(statement).df()
    assert_same_rows(got, want)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_on_odd_tables(spark, data_root, name):
    import os

    folder = os.path.join(data_root, "odd")
    if not os.path.exists(os.path.join(folder, "topup_messages.parquet")):
        pytest.skip("no odd tables")
    job, statement = CASES[name]
    assert_same_rows(job(spark, folder).toPandas(), duck(folder).sql(statement).df())
