"""From raw topic records to clean facts: parse, filter by service, validate, measure and bucket.

Every record gets exactly one outcome: ``accepted`` (it becomes a fact), ``filtered`` (a valid message of
another service) or the first reject reason that applies. Parsing and classification are pipelined into the
scan: each message is parsed once and each record classified once, behind one-row generators that keep the
optimizer from copying either into later expressions or pushed-down filters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekpi.config import DEFAULTS, KpiSettings
from pulsekpi.functions.jsonlog import LOG_FIELDS, extra_log_fields, log_fields, parsed_json
from pulsekpi.functions.timecode import time_code_millis
from pulsekpi.sources.messages import RECORD_KEY, distinct_records

FIELD_COLUMNS = list(LOG_FIELDS.values())

ACCEPTED = "accepted"
FILTERED = "filtered"

# Reject reasons in the order they are tested; the first that applies is the record's reason.
REJECT_REASONS = [
    "malformed_json",
    "missing_service",
    "bad_fee",
    "missing_result",
    "bad_request_id",
    "bad_timestamp",
    "missing_fee",
    "missing_province",
]

FACT_COLUMNS = [
    "province_code",
    "order_cnt",
    "success_cnt",
    "money",
    "latency_ms",
    "day",
    "hour",
    "minute",
]

MONEY_TYPE = "decimal(18,4)"


class RejectedRecordError(RuntimeError):
    """Raised in strict mode when a record cannot be used."""


def parse_json_log(records: DataFrame, extra_fields: tuple[str, ...] = ()) -> DataFrame:
    """``records`` plus ``is_object`` and the six log fields as text; other columns are kept.

    ``extra_fields`` names further message fields to read in the same parse, as text.

    The message is parsed once per row. The parse is produced by a one-row generator, which the optimizer
    cannot merge into later projections or filters, so no field, test or pushed-down filter parses the
    message again.
    """
    parse = parsed_json(F.col("value"), tuple(extra_fields))
    parsed = records.select("*", F.inline(F.array(F.struct(parse.alias("_json")))))
    return parsed.select(
        *records.columns,
        *log_fields(F.col("_json"), F.col("value")),
        *extra_log_fields(F.col("_json"), F.col("value"), tuple(extra_fields)),
    )


def is_service(service_name: Column, settings: KpiSettings = DEFAULTS) -> Column:
    """The service test: equal to the top-up notification name, ignoring letter case but not spaces."""
    return F.coalesce(F.lower(service_name) == F.lit(settings.service_name.lower()), F.lit(False))


def filter_service(parsed: DataFrame, settings: KpiSettings = DEFAULTS) -> DataFrame:
    """Keep parsed records of the top-up notification service; non-objects and missing names drop out."""
    return parsed.where(F.col("is_object") & is_service(F.col("service_name"), settings))


def _is_decimal_text(text: Column) -> Column:
    return text.try_cast(MONEY_TYPE).isNotNull()


def classify(parsed: DataFrame, settings: KpiSettings = DEFAULTS) -> DataFrame:
    """Add ``outcome`` and the fact measures to parsed records.

    Measures are filled for every row but mean something only where ``outcome`` is ``accepted``.
    """
    fee = F.col("charge_fee")
    result = F.col("result_code")
    request_id = F.col("request_id")
    notify = F.col("notify_time")
    success = F.coalesce(result == F.lit(settings.success_code), F.lit(False))
    timed = parsed.select(
        "*",
        time_code_millis(F.substring(request_id, 1, 17)).alias("_request_ms"),
        F.when(success, time_code_millis(notify)).alias("_notify_ms"),
    )
    request_ms, notify_ms = F.col("_request_ms"), F.col("_notify_ms")

    outcome = (
        F.when(~F.col("is_object"), F.lit("malformed_json"))
        .when(F.col("service_name").isNull(), F.lit("missing_service"))
        .when(~is_service(F.col("service_name"), settings), F.lit(FILTERED))
        .when(fee.isNotNull() & (fee != F.lit("")) & ~_is_decimal_text(fee), F.lit("bad_fee"))
        .when(result.isNull(), F.lit("missing_result"))
        .when(
            request_id.isNull() | (F.char_length(request_id) < 12) | (success & request_ms.isNull()),
            F.lit("bad_request_id"),
        )
        .when(success & notify_ms.isNull(), F.lit("bad_timestamp"))
        .when(success & (fee.isNull() | (fee == F.lit(""))), F.lit("missing_fee"))
        .when(F.col("province_code").isNull(), F.lit("missing_province"))
        .otherwise(F.lit(ACCEPTED))
    )
    zero_money = F.lit(0).cast(MONEY_TYPE)
    derived = F.struct(
        outcome.alias("outcome"),
        success.alias("is_success"),
        F.lit(1).alias("order_cnt"),
        F.when(success, F.lit(1)).otherwise(F.lit(0)).alias("success_cnt"),
        F.when(success, fee.try_cast(MONEY_TYPE)).otherwise(zero_money).alias("money"),
        F.when(success, notify_ms - request_ms).otherwise(F.lit(0).cast("bigint")).alias("latency_ms"),
        F.substring(request_id, 1, 8).alias("day"),
        F.substring(request_id, 9, 2).alias("hour"),
        F.substring(request_id, 11, 2).alias("minute"),
    )
    # Emitted by a one-row generator, so a filter on ``outcome`` compares a computed value instead of having
    # the whole classification copied into it, and every measure is computed once per record.
    return timed.select(*parsed.columns, F.inline(F.array(derived)))


def classified_records(
    records: DataFrame, settings: KpiSettings = DEFAULTS, extra_fields: tuple[str, ...] = ()
) -> DataFrame:
    """Parse and classify raw records in one pass over them (records are not deduplicated here)."""
    return classify(parse_json_log(records, extra_fields), settings)


def facts_from_classified(classified: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One fact row per accepted record, deduplicated on the record position.

    Filtering before deduplication is exact because stored copies are identical rows, and it keeps the
    shuffle to accepted rows and fact columns only. ``extra`` carries more columns along (for example
    ``arrived_at`` or ``request_id``).
    """
    cols = RECORD_KEY + FACT_COLUMNS + list(extra or [])
    accepted = classified.where(F.col("outcome") == F.lit(ACCEPTED)).select(*cols)
    return distinct_records(accepted)


def recharge_facts(
    records: DataFrame,
    settings: KpiSettings = DEFAULTS,
    extra: list[str] | None = None,
    extra_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Raw records of one topic -> one clean fact row per accepted top-up notification.

    Columns: record position, ``province_code``, ``order_cnt`` (1), ``success_cnt`` (1 on success),
    ``money`` (fee on success, else 0), ``latency_ms`` (notify time minus request time on success, else 0),
    and the text buckets ``day``, ``hour``, ``minute`` cut from the request ID. ``extra`` keeps further
    columns; ``extra_fields`` reads further message fields and keeps them too.
    """
    classified = classified_records(records, settings, tuple(extra_fields))
    return facts_from_classified(classified, [*(extra or []), *extra_fields])


def reject_bad_records(records: DataFrame, settings: KpiSettings = DEFAULTS, strict: bool = False) -> DataFrame:
    """Records the KPI job cannot use, one row each with its first reject reason and the message unchanged.

    With ``strict`` the returned frame fails when evaluated if any record is rejected, naming the first
    reason found; use it where bad input must stop the job rather than be quarantined.
    """
    return rejects_from_classified(classified_records(records, settings), strict)


def rejects_from_classified(classified: DataFrame, strict: bool = False) -> DataFrame:
    rejected = classified.where(F.col("outcome").isin(REJECT_REASONS)).select(
        *RECORD_KEY, F.col("outcome").alias("reason"), "value"
    )
    rejected = distinct_records(rejected)
    if strict:
        rejected = rejected.select(
            *RECORD_KEY,
            F.raise_error(
                F.concat(F.lit("rejected record "), F.col("topic"), F.lit("/"), F.col("partition_id").cast("string"),
                         F.lit("/"), F.col("msg_offset").cast("string"), F.lit(": "), F.col("reason"))
            ).cast("string").alias("reason"),
            "value",
        )
    return rejected


def input_accounting(records: DataFrame, settings: KpiSettings = DEFAULTS) -> DataFrame:
    """Every distinct record counted once under its outcome: accepted, filtered or a reject reason."""
    classified = classified_records(records, settings)
    outcomes = distinct_records(classified.select(*RECORD_KEY, "outcome"))
    return outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("records"))


def success_measures(facts: DataFrame) -> DataFrame:
    return facts.select(*RECORD_KEY, "order_cnt", "success_cnt", "money")


def recharge_latency(facts: DataFrame) -> DataFrame:
    return facts.select(*RECORD_KEY, "latency_ms")


def time_buckets(facts: DataFrame) -> DataFrame:
    return facts.select(*RECORD_KEY, "day", "hour", "minute")
