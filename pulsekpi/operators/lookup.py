"""Province names for codes. Spark broadcasts the dictionary while it is within its own size limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_province(df: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``df`` plus ``province``: the dictionary name of ``province_code``, or the code itself when unknown.

    Codes match as exact text, so ``' 17'`` does not find ``'17'``. Names are kept exactly as written.
    """
    names = dictionary.select(F.col("code").alias("_code"), F.col("name").alias("_name"))
    joined = df.join(names, F.col("province_code") == F.col("_code"), "left")
    return joined.select(
        *[F.col(c) for c in df.columns],
        F.coalesce(F.col("_name"), F.col("province_code")).alias("province"),
    )


def province_name_lookup(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every fact with its province name attached."""
    return with_province(facts, dictionary)


def unmapped_provinces(facts: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Province codes that no dictionary code equals, with their volume and first and last request day.

    Facts are summed per code first (partial aggregation absorbs hot codes), so only one row per code meets
    the dictionary.
    """
    per_code = facts.groupBy("province_code").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("success_cnt").cast("bigint").alias("succ"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    codes = dictionary.select(F.col("code").alias("province_code"))
    return per_code.join(codes, "province_code", "left_anti")
