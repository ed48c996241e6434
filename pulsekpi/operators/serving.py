"""The dashboard's counter layout: hash key, field and value.

``A-<day>`` holds the daily overview (``total``, ``succ``, ``money``, ``ttime``) and the hourly trend
(``t-<HH>``, ``s-<HH>``); ``B-<day>`` holds successes per province name; ``C-<day><HH><mm>`` holds the
minute's ``succ`` and ``money``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsekpi.operators.lookup import with_province

LAYOUT_COLUMNS = ["key", "field", "value"]
EXACT = "decimal(38,4)"


def _rows(df: DataFrame, by: Sequence[str], key: Column, fields: list[tuple[Column, Column]]) -> DataFrame:
    entries = F.array(
        *[F.struct(name.alias("field"), value.cast("double").alias("value")) for name, value in fields]
    )
    return df.select(*by, key.alias("key"), F.inline(entries))


def serving_layout(
    overview: DataFrame,
    trend: DataFrame,
    provinces: DataFrame,
    minutes: DataFrame | None,
    by: Sequence[str] = (),
) -> DataFrame:
    """Reshape the four KPI tables into ``key, field, value`` counters. Zero values are kept.

    ``minutes`` may be None for the day and province counters alone.
    """
    by = list(by)
    day_key = F.concat(F.lit("A-"), F.col("day"))
    parts = [
        _rows(overview, by, day_key, [
            (F.lit("total"), F.col("total")),
            (F.lit("succ"), F.col("succ")),
            (F.lit("money"), F.col("money")),
            (F.lit("ttime"), F.col("total_time_ms")),
        ]),
        _rows(trend, by, day_key, [
            (F.concat(F.lit("t-"), F.col("hour")), F.col("total")),
            (F.concat(F.lit("s-"), F.col("hour")), F.col("succ")),
        ]),
        _rows(provinces, by, F.concat(F.lit("B-"), F.col("day")), [
            (F.col("province"), F.col("succ")),
        ]),
    ]
    if minutes is not None:
        parts.append(_rows(minutes, by, F.concat(F.lit("C-"), F.col("day"), F.col("hour"), F.col("minute")), [
            (F.lit("succ"), F.col("succ")),
            (F.lit("money"), F.col("money")),
        ]))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def counter_layout(
    deltas: DataFrame, dictionary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Counters straight from the finest-grain sums, in one pass.

    Each row of ``deltas`` (one day, hour, minute and province code) contributes to nine counters: the day's
    four overview fields, its hour's two trend fields, its province's successes and its minute's two fields.
    The contributions are summed exactly in one aggregation, so the facts below are scanned, parsed and
    deduplicated once, and the province names are attached to the small ``deltas`` table, not to facts.
    """
    by = list(by)
    named = with_province(deltas, dictionary)
    day_key = F.concat(F.lit("A-"), F.col("day"))
    minute_key = F.concat(F.lit("C-"), F.col("day"), F.col("hour"), F.col("minute"))

    def entry(key: Column, field: Column, value: str) -> Column:
        return F.struct(key.alias("key"), field.alias("field"), F.col(value).cast(EXACT).alias("value"))

    contributions = F.array(
        entry(day_key, F.lit("total"), "orders"),
        entry(day_key, F.lit("succ"), "succ"),
        entry(day_key, F.lit("money"), "money"),
        entry(day_key, F.lit("ttime"), "total_time_ms"),
        entry(day_key, F.concat(F.lit("t-"), F.col("hour")), "orders"),
        entry(day_key, F.concat(F.lit("s-"), F.col("hour")), "succ"),
        entry(F.concat(F.lit("B-"), F.col("day")), F.col("province"), "succ"),
        entry(minute_key, F.lit("succ"), "succ"),
        entry(minute_key, F.lit("money"), "money"),
    )
    return (
        named.select(*by, F.inline(contributions))
        .groupBy(*by, "key", "field")
        .agg(F.sum("value").cast("double").alias("value"))
    )


def add_counters(prior: DataFrame, new: DataFrame) -> DataFrame:
    """Counters after adding ``new`` sums to ``prior`` values; a side that lacks a counter adds 0.

    One aggregation over the union does the merge: no join, and a single shuffle on the counter key.
    """
    both = prior.select("key", "field", F.col("value").alias("_prior"), F.lit(None).cast("double").alias("_new"))
    both = both.unionByName(
        new.select("key", "field", F.lit(None).cast("double").alias("_prior"), F.col("value").alias("_new"))
    )
    return both.groupBy("key", "field").agg(
        (F.coalesce(F.max("_prior"), F.lit(0.0)) + F.coalesce(F.sum("_new"), F.lit(0.0))).alias("value")
    )


def reconcile_counters(stored: DataFrame, computed: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Counters where the store and a recomputation disagree.

    A counter disagrees when one side lacks it (that side's value is null) or when both hold it and the
    difference exceeds ``rel_tol`` times the larger of 1 and the computed magnitude. A stored value that is
    not a number cannot agree with anything and is listed with a null stored value.
    """
    both = stored.select(
        "key", "field", F.col("value").alias("_s"), F.lit(None).cast("double").alias("_c"),
        F.lit(1).alias("_in_s"), F.lit(0).alias("_in_c"),
    ).unionByName(
        computed.select(
            "key", "field", F.lit(None).cast("double").alias("_s"), F.col("value").alias("_c"),
            F.lit(0).alias("_in_s"), F.lit(1).alias("_in_c"),
        )
    )
    merged = both.groupBy("key", "field").agg(
        F.max("_s").alias("stored_value"),
        F.max("_c").alias("computed_value"),
        F.max("_in_s").alias("_in_s"),
        F.max("_in_c").alias("_in_c"),
    )
    s, c = F.col("stored_value"), F.col("computed_value")
    tolerance = F.lit(rel_tol) * F.greatest(F.lit(1.0), F.abs(c))
    disagree = (
        (F.col("_in_s") == 0)
        | (F.col("_in_c") == 0)
        | s.isNull()
        | c.isNull()
        | (F.abs(s - c) > tolerance)
    )
    return merged.where(disagree).select("key", "field", "stored_value", "computed_value")


def counter_day(key: Column) -> Column:
    """The request day a counter key belongs to: the text after ``A-``/``B-``, or the first 8 digits of a minute."""
    return F.substring(key, 3, 8)
