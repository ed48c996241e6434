"""The same results written as plain SQL for DuckDB, over views named after the stored tables.

They state what the Spark operators return in a second, independent form and are used by the tests to
compare the two. They read whole tables and are not meant for large data.
"""

from __future__ import annotations

# Parsed messages: single-quoted JSON is read by swapping quotes; the fee keeps its literal number text.
_PARSED_CTE = r"""
msgs AS (
  SELECT DISTINCT ON (topic, partition_id, msg_offset) topic, partition_id, msg_offset, value, arrived_at
  FROM topup_messages WHERE topic = 'topup_log'
),
fixed AS (
  SELECT *, CASE WHEN json_valid(value) THEN value
                 WHEN json_valid(replace(value, '''', '"')) THEN replace(value, '''', '"') END AS jtext
  FROM msgs
),
parsed AS (
  SELECT topic, partition_id, msg_offset, value, arrived_at,
         coalesce(json_type(jtext::JSON) = 'OBJECT', false) AS is_object,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.serviceName' END AS service_name,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.bussinessRst' END AS result_code,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN
           CASE WHEN json_type(jtext::JSON, '$.chargefee') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
                     AND regexp_extract(value, '["'']chargefee["'']\s*:\s*(-?[0-9][0-9.eE+-]*)', 1) <> ''
                THEN regexp_extract(value, '["'']chargefee["'']\s*:\s*(-?[0-9][0-9.eE+-]*)', 1)
                ELSE jtext::JSON->>'$.chargefee' END END AS charge_fee,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.requestId' END AS request_id,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.receiveNotifyTime' END AS notify_time,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.provinceCode' END AS province_code,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.channel' END AS channel,
         CASE WHEN json_type(jtext::JSON) = 'OBJECT' THEN jtext::JSON->>'$.chargeNo' END AS account
  FROM fixed
),
timed AS (
  SELECT *, coalesce(result_code = '0000', false) AS ok,
         CASE WHEN regexp_full_match(substr(request_id, 1, 17), '[0-9]{17}')
                   AND try_strptime(substr(request_id, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
              THEN epoch_ms(try_strptime(substr(request_id, 1, 14), '%Y%m%d%H%M%S'))
                   + CAST(substr(request_id, 15, 3) AS BIGINT) END AS req_ms,
         CASE WHEN regexp_full_match(notify_time, '[0-9]{17}')
                   AND try_strptime(substr(notify_time, 1, 14), '%Y%m%d%H%M%S') IS NOT NULL
              THEN epoch_ms(try_strptime(substr(notify_time, 1, 14), '%Y%m%d%H%M%S'))
                   + CAST(substr(notify_time, 15, 3) AS BIGINT) END AS notify_ms
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN NOT is_object THEN 'malformed_json'
         WHEN service_name IS NULL THEN 'missing_service'
         WHEN lower(service_name) <> 'rechargenotifyreq' THEN 'filtered'
         WHEN charge_fee IS NOT NULL AND charge_fee <> '' AND TRY_CAST(charge_fee AS DECIMAL(18,4)) IS NULL
              THEN 'bad_fee'
         WHEN result_code IS NULL THEN 'missing_result'
         WHEN request_id IS NULL OR length(request_id) < 12 OR (ok AND req_ms IS NULL) THEN 'bad_request_id'
         WHEN ok AND notify_ms IS NULL THEN 'bad_timestamp'
         WHEN ok AND (charge_fee IS NULL OR charge_fee = '') THEN 'missing_fee'
         WHEN province_code IS NULL THEN 'missing_province'
         ELSE 'accepted' END AS outcome
  FROM timed
),
facts AS (
  SELECT topic, partition_id, msg_offset, province_code, 1 AS order_cnt,
         CASE WHEN ok THEN 1 ELSE 0 END AS success_cnt,
         CASE WHEN ok THEN CAST(charge_fee AS DECIMAL(18,4)) ELSE 0 END AS money,
         CASE WHEN ok THEN notify_ms - req_ms ELSE 0 END AS latency_ms,
         substr(request_id, 1, 8) AS day, substr(request_id, 9, 2) AS hour, substr(request_id, 11, 2) AS minute,
         request_id, arrived_at, channel, account, result_code
  FROM classified WHERE outcome = 'accepted'
),
dictionary AS (
  SELECT split_part(line, chr(9), 1) AS code, arg_max(split_part(line, chr(9), 2), line_no) AS name
  FROM province_lines GROUP BY 1
),
named AS (
  SELECT f.*, coalesce(d.name, f.province_code) AS province
  FROM facts f LEFT JOIN dictionary d ON f.province_code = d.code
)
"""


def _with(select: str) -> str:
    return "WITH " + _PARSED_CTE.strip() + "\n" + select.strip() + "\n"


RECHARGE_FACTS_SQL = _with("""
SELECT topic, partition_id, msg_offset, province_code, CAST(order_cnt AS INTEGER) AS order_cnt,
       CAST(success_cnt AS INTEGER) AS success_cnt, CAST(money AS DECIMAL(18,4)) AS money,
       CAST(latency_ms AS BIGINT) AS latency_ms, day, hour, minute
FROM facts
""")

PARSE_JSON_LOG_SQL = _with("""
SELECT topic, partition_id, msg_offset, is_object, service_name, result_code, charge_fee, request_id,
       notify_time, province_code
FROM parsed
""")

REJECT_BAD_RECORDS_SQL = _with("""
SELECT topic, partition_id, msg_offset, outcome AS reason, value
FROM classified WHERE outcome NOT IN ('accepted', 'filtered')
""")

INPUT_ACCOUNTING_SQL = _with("""
SELECT outcome, CAST(count(*) AS BIGINT) AS records FROM classified GROUP BY outcome
""")

DAILY_OVERVIEW_SQL = _with("""
SELECT day, CAST(count(*) AS BIGINT) AS total, CAST(sum(success_cnt) AS BIGINT) AS succ,
       CAST(sum(money) AS DOUBLE) AS money, CAST(sum(latency_ms) AS BIGINT) AS total_time_ms
FROM facts GROUP BY day
""")

HOURLY_TREND_SQL = _with("""
SELECT day, hour, CAST(count(*) AS BIGINT) AS total, CAST(sum(success_cnt) AS BIGINT) AS succ
FROM facts GROUP BY day, hour
""")

PROVINCE_SUCCESS_SQL = _with("""
SELECT day, province, CAST(sum(success_cnt) AS BIGINT) AS succ FROM named GROUP BY day, province
""")

MINUTE_VOLUME_SQL = _with("""
SELECT day, hour, minute, CAST(sum(success_cnt) AS BIGINT) AS succ, CAST(sum(money) AS DOUBLE) AS money
FROM facts GROUP BY day, hour, minute
""")

MINUTE_PROVINCE_DELTAS_SQL = _with("""
SELECT day, hour, minute, province_code, CAST(count(*) AS BIGINT) AS orders,
       CAST(sum(success_cnt) AS BIGINT) AS succ, CAST(sum(money) AS DECIMAL(28,4)) AS money,
       CAST(sum(latency_ms) AS BIGINT) AS total_time_ms
FROM facts GROUP BY day, hour, minute, province_code
""")

SERVING_LAYOUT_SQL = _with("""
SELECT 'A-' || day AS key, 'total' AS field, CAST(count(*) AS DOUBLE) AS value FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'succ', CAST(sum(success_cnt) AS DOUBLE) FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'money', CAST(sum(money) AS DOUBLE) FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 'ttime', CAST(sum(latency_ms) AS DOUBLE) FROM facts GROUP BY day
UNION ALL SELECT 'A-' || day, 't-' || hour, CAST(count(*) AS DOUBLE) FROM facts GROUP BY day, hour
UNION ALL SELECT 'A-' || day, 's-' || hour, CAST(sum(success_cnt) AS DOUBLE) FROM facts GROUP BY day, hour
UNION ALL SELECT 'B-' || day, province, CAST(sum(success_cnt) AS DOUBLE) FROM named GROUP BY day, province
UNION ALL SELECT 'C-' || day || hour || minute, 'succ', CAST(sum(success_cnt) AS DOUBLE)
          FROM facts GROUP BY day, hour, minute
UNION ALL SELECT 'C-' || day || hour || minute, 'money', CAST(sum(money) AS DOUBLE)
          FROM facts GROUP BY day, hour, minute
""")

PROVINCE_DICTIONARY_LOAD_SQL = _with("SELECT code, name FROM dictionary")

CHANNEL_MIX_SQL = _with("""
SELECT day, channel, CAST(count(*) AS BIGINT) AS orders, CAST(sum(success_cnt) AS BIGINT) AS succ,
       CAST(sum(success_cnt) AS DOUBLE) / count(*) AS success_rate, CAST(sum(money) AS DOUBLE) AS money
FROM facts GROUP BY day, channel
""")

OFFSET_LEDGER_SCAN_SQL = """
SELECT DISTINCT topic, partition_id, until_offset FROM offset_ledger
WHERE topic = 'topup_log' AND group_id = 'kpi_main'
"""

OFFSETS_FOR_TIME_SQL = """
SELECT topic, partition_id,
       coalesce(min(msg_offset) FILTER (WHERE arrived_at >= TIMESTAMPTZ '2026-03-15 00:00:00+00'),
                max(msg_offset) + 1) AS start_offset
FROM topup_messages WHERE topic = 'topup_log' GROUP BY topic, partition_id
"""

CONSUMER_LAG_SQL = """
WITH recs AS (SELECT DISTINCT partition_id, msg_offset FROM topup_messages WHERE topic = 'topup_log'),
led AS (SELECT DISTINCT partition_id, until_offset FROM offset_ledger
        WHERE topic = 'topup_log' AND group_id = 'kpi_main')
SELECT r.partition_id, max(r.msg_offset) + 1 AS end_offset, any_value(l.until_offset) AS until_offset,
       CAST(count(*) FILTER (WHERE l.until_offset IS NULL OR r.msg_offset >= l.until_offset) AS BIGINT)
         AS pending_records
FROM recs r LEFT JOIN led l USING (partition_id) GROUP BY r.partition_id
"""

RESUME_FROM_OFFSETS_SQL = """
WITH led AS (SELECT DISTINCT partition_id, until_offset FROM offset_ledger
             WHERE topic = 'topup_log' AND group_id = 'kpi_main')
SELECT DISTINCT m.topic, m.partition_id, m.msg_offset, m.msg_key, m.value, m.arrived_at
FROM topup_messages m LEFT JOIN led l USING (partition_id)
WHERE m.topic = 'topup_log' AND (l.until_offset IS NULL OR m.msg_offset >= l.until_offset)
"""

OFFSET_LEDGER_UPSERT_SQL = """
WITH newest AS (SELECT topic, partition_id, 'kpi_main' AS group_id, max(msg_offset) + 1 AS until_offset
                FROM topup_messages WHERE topic = 'topup_log' GROUP BY topic, partition_id)
SELECT topic, partition_id, group_id, max(until_offset) AS until_offset
FROM (SELECT * FROM offset_ledger UNION ALL SELECT * FROM newest)
GROUP BY topic, partition_id, group_id
"""

LOG_STREAM_SOURCE_SQL = """
SELECT DISTINCT topic, partition_id, msg_offset, msg_key, value, arrived_at
FROM topup_messages WHERE topic = 'topup_log'
"""

PARTITION_PEAK_RATE_SQL = """
WITH recs AS (SELECT DISTINCT partition_id, msg_offset, date_trunc('second', arrived_at) AS sec
              FROM topup_messages WHERE topic = 'topup_log'),
per_sec AS (SELECT partition_id, sec, count(*) AS n FROM recs GROUP BY ALL)
SELECT partition_id, CAST(sum(n) AS BIGINT) AS records, arg_max(sec, (n, -epoch_us(sec))) AS peak_second,
       CAST(max(n) AS BIGINT) AS peak_records, max(n) > 5000 AS over_cap
FROM per_sec GROUP BY partition_id
"""

OFFSET_GAP_AUDIT_SQL = """
WITH recs AS (SELECT DISTINCT partition_id, msg_offset, arrived_at FROM topup_messages WHERE topic = 'topup_log'),
pairs AS (SELECT partition_id, msg_offset, arrived_at, lag(msg_offset) OVER w AS last_offset,
                 lag(arrived_at) OVER w AS last_arrival
          FROM recs WINDOW w AS (PARTITION BY partition_id ORDER BY msg_offset))
SELECT partition_id, last_offset + 1 AS first_missing, msg_offset - 1 AS last_missing,
       msg_offset - last_offset - 1 AS missing, last_arrival AS arrived_before, arrived_at AS arrived_after
FROM pairs WHERE msg_offset > last_offset + 1
"""

FAILURE_DRILLDOWN_SQL = _with("""
, failed AS (SELECT day, province, coalesce(channel, '') AS channel, result_code FROM named WHERE success_cnt = 0),
days AS (SELECT day, count(*) AS n FROM failed GROUP BY day),
sums AS (SELECT day, province, channel, result_code, count(*) AS failures
         FROM failed GROUP BY day, CUBE (province, channel, result_code))
SELECT day, province, channel, result_code, failures, CAST(failures AS DOUBLE) / n AS day_share
FROM sums JOIN days USING (day)
""")

LONGEST_FAILURE_RUN_SQL = _with("""
, numbered AS (
  SELECT *, sum(success_cnt) OVER w AS run, row_number() OVER w AS place FROM named
  WINDOW w AS (PARTITION BY day, province ORDER BY request_id, partition_id, msg_offset ROWS UNBOUNDED PRECEDING)
),
runs AS (
  SELECT day, province, count(*) AS failures, min(place) AS start, arg_min(request_id, place) AS first_request_id,
         arg_max(request_id, place) AS last_request_id
  FROM numbered WHERE success_cnt = 0 GROUP BY day, province, run
)
SELECT day, province, failures, first_request_id, last_request_id FROM runs
QUALIFY row_number() OVER (PARTITION BY day, province ORDER BY failures DESC, start) = 1
""")

SUCCESS_DROP_ALERTS_SQL = _with("""
, hours AS (
  SELECT day, CAST(try_strptime(day, '%Y%m%d') AS DATE) AS d, hour, province, count(*) AS orders,
         CAST(sum(success_cnt) AS BIGINT) AS succ
  FROM named WHERE regexp_full_match(day, '[0-9]{8}') AND try_strptime(day, '%Y%m%d') IS NOT NULL GROUP BY ALL
),
based AS (
  SELECT h.day, h.hour, h.province, h.orders, h.succ, CAST(coalesce(sum(b.orders), 0) AS BIGINT) AS base_orders,
         CAST(coalesce(sum(b.succ), 0) AS BIGINT) AS base_succ
  FROM hours h LEFT JOIN hours b ON b.province = h.province AND h.d - b.d BETWEEN 1 AND 7 GROUP BY ALL
)
SELECT *, CASE WHEN base_orders > 0 THEN CAST(orders * base_succ AS DOUBLE) / base_orders END AS expected_succ,
       orders - succ >= 3 AND orders * base_succ > succ * base_orders
       AND (orders * base_succ - succ * base_orders)::HUGEINT * (orders * base_succ - succ * base_orders)
           > 9::HUGEINT * orders * base_succ * (base_orders - base_succ) AS alert
FROM based
""")

ACTIVE_ACCOUNTS_SQL = _with("""
, active AS (SELECT DISTINCT day, CAST(strptime(day, '%Y%m%d') AS DATE) AS d, account FROM facts
             WHERE success_cnt = 1 AND account <> ''),
firsts AS (SELECT account, min(d) AS first_day FROM active GROUP BY account),
days AS (SELECT DISTINCT day, d FROM active)
SELECT day, count(DISTINCT account) FILTER (WHERE a.d = days.d) AS accounts, count(DISTINCT account) AS accounts_7d,
       count(DISTINCT account) FILTER (WHERE a.d = days.d AND first_day = days.d) AS new_accounts
FROM days JOIN (SELECT d, account FROM active) a ON days.d - a.d BETWEEN 0 AND 6 JOIN firsts USING (account)
GROUP BY day
""")
