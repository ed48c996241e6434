"""The province dictionary: a tab-separated text file mapping province codes to names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_province_lines(spark: SparkSession, path: str) -> DataFrame:
    """The dictionary file as stored: one row per line with its line number."""
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_province_text_file(spark: SparkSession, path: str) -> DataFrame:
    """A raw dictionary text file as numbered lines.

    ``line_no`` grows with the position in the file (and with the file, for a folder, in the order Spark lists
    them), which is all the last-line-wins rule needs; it is not dense.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_no"),
        F.col("value").alias("line"),
    )


def province_dictionary(lines: DataFrame) -> DataFrame:
    """One name per province code, columns ``code`` and ``name``.

    Each line is split on tabs; the first field is the code and the second the name, both kept exactly as
    written, and further fields are ignored. When a code repeats, the line with the highest number wins.
    A line without a name fails the job instead of being skipped.
    """
    parts = F.split(F.col("line"), "\t", -1)
    # The check sits in the code, which every use of the dictionary reads; a name may be pruned away.
    checked_code = F.when(
        F.size(parts) < 2,
        F.raise_error(F.concat(F.lit("province dictionary line "), F.col("line_no").cast("string"),
                               F.lit(" has no name: "), F.col("line"))),
    ).otherwise(F.get(parts, 0))
    fields = lines.select(
        F.col("line_no"),
        checked_code.cast("string").alias("code"),
        F.get(parts, 1).alias("name"),
    )
    return fields.groupBy("code").agg(F.max_by("name", "line_no").alias("name"))
