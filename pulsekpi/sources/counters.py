"""Dashboard counters as held by the key-value store: one row per hash key and field."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ttl_s", T.LongType()),
    ]
)

# Key prefixes written by the KPI job: daily overview and hourly trend, provinces, and minutes.
KPI_KEY_PATTERN = "^[ABC]-"


def read_counter_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """A dump of the store: numbers are kept as text, as the store holds them."""
    return spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)


def stored_kpi_counters(snapshot: DataFrame) -> DataFrame:
    """The KPI counters of a dump as ``key, field, value DOUBLE``; unrelated keys and expiry are left out.

    Rows sharing a key and field are copies of one counter, so one is kept.
    """
    return (
        snapshot.where(F.col("key").rlike(KPI_KEY_PATTERN))
        .select("key", "field", F.col("value").try_cast("double").alias("value"))
        .dropDuplicates(["key", "field"])
    )
