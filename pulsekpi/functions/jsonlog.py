"""Extraction of the six log fields from a message's JSON text, with one parse per message."""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON field name in the message -> column name in our tables. Names match exactly, letter case included.
LOG_FIELDS = {
    "serviceName": "service_name",
    "bussinessRst": "result_code",
    "chargefee": "charge_fee",
    "requestId": "request_id",
    "receiveNotifyTime": "notify_time",
    "provinceCode": "province_code",
}

# Ends every parsed array. No message can know it, so none can end the array itself and go on behind it.
_END = uuid.uuid4().hex

_PARSE_SCHEMA = ", ".join(f"`{name}` STRING" for name in LOG_FIELDS)

# Spark's JSON reader accepts single-quoted names and strings by default.
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "true"}


def parsed_json(value: Column, extra_fields: tuple[str, ...] = ()) -> Column:
    """The message parsed once: an array whose first element has the six fields (and any ``extra_fields``) as
    text when the message is one JSON object. See :func:`is_one_object`.

    The reader ignores what follows a complete value. Put in an array before an end mark, the message must be complete:
    text behind the object breaks the array or hides the mark, and a second object becomes another element.
    """
    schema = _PARSE_SCHEMA + "".join(f", `{name}` STRING" for name in extra_fields) + f", `{_END}` STRING"
    return F.from_json(F.concat(F.lit("["), value, F.lit(f',{{"{_END}":"1"}}]')), f"array<struct<{schema.replace(' STRING', ': STRING')}>>",
                       _PARSE_OPTIONS)


def is_one_object(parsed: Column, value: Column) -> Column:
    """Whether the message is exactly one JSON object."""
    text = F.btrim(value, F.lit(" \t\r\n"))
    braces = text.startswith("{") & text.endswith("}")
    ended = (F.size(parsed) == 2) & F.get(parsed, F.lit(1))[_END].isNotNull()
    return F.coalesce(ended & F.get(parsed, F.lit(0)).isNotNull() & braces, F.lit(False))


def extra_log_fields(parsed: Column, value: Column, extra_fields: tuple[str, ...]) -> list[Column]:
    """Further message fields, read as text by the same parse and named as in the message."""
    fields = F.get(parsed, F.lit(0))
    return [
        F.when(is_one_object(parsed, value), _literal_number_text(value, name, fields[name])).alias(name)
        for name in extra_fields
    ]


def log_fields(parsed: Column, value: Column) -> list[Column]:
    """``is_object`` and the six fields from a parsed message (see :func:`parsed_json`).

    ``parsed`` should be a column already computed, not the parse expression itself, so that every field
    reads the same parse. A JSON string is kept as written (case and spaces included); a JSON number becomes
    its literal text; an absent field or a JSON null gives null; every field is null for a non-object.
    """
    is_object = is_one_object(parsed, value)
    fields = F.get(parsed, F.lit(0))
    return [
        is_object.alias("is_object"),
        *[
            F.when(is_object, _literal_number_text(value, json_name, fields[json_name])).alias(column_name)
            for json_name, column_name in LOG_FIELDS.items()
        ],
    ]


def _literal_number_text(value: Column, json_name: str, parsed_text: Column) -> Column:
    """Restore the literal text of a fractional JSON number (``49.90`` rather than ``49.9``).

    Spark renders a JSON number read as text through a double, which drops trailing zeros. Only texts that
    contain a point or an exponent can differ, so only those rows look the token up in the raw message. The
    token is used only when it denotes the same number the parser read, which rules out a match inside another
    field's text.
    """
    token = F.regexp_extract(
        value,
        r"""(?<![\\\w])["']""" + json_name + r"""["']\s*:\s*(-?[0-9][0-9.eE+\-]*)""",
        1,
    )
    same_number = (token != F.lit("")) & (token.try_cast("double") == parsed_text.try_cast("double"))
    # The usual quoted form is already exact, so the lookup is only needed for unquoted numbers.
    quoted = F.instr(value, '"' + json_name + '":"') > 0
    return F.when(parsed_text.rlike("[.eE]") & ~quoted & same_number, token).otherwise(parsed_text)
