"""Raw topic records: declared schema, batch and streaming readers, and record identity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One landed topic record. ``value`` is the message text; ``arrived_at`` is when it reached the topic.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("msg_offset", T.LongType()),
        T.StructField("msg_key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]

# A record is identified by where it sits in the topic; rows sharing these are stored copies of one record.
RECORD_KEY = ["topic", "partition_id", "msg_offset"]


def read_messages(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Stored topic records with the declared schema; ``topic`` keeps one topic and is pushed into the scan."""
    df = spark.read.schema(MESSAGE_SCHEMA).parquet(path)
    if topic is not None:
        df = df.where(F.col("topic") == F.lit(topic))
    return df


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per record: rows stored twice at the same topic, partition and offset count once.

    Rows stored at one position are copies of one record, identical in every column, and so is anything
    derived from them; removing identical rows therefore keeps one row per position. Grouping on all columns
    runs as a hash aggregation (keeping the first of each string column would need a sort), and the shuffle is
    spread by the record position, so no key is hot: each holds at most its copies. Callers should narrow
    ``df`` to the columns they need first, because every column crosses the shuffle.

    Rows are spread before they are compared. Comparing them where they were read would hold nearly all of a file split in
    one task's memory, since few rows are copies.
    """
    return df.repartition(*RECORD_KEY).distinct()


def log_stream_source(
    spark: SparkSession,
    path: str,
    topic: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: int | None = None,
) -> DataFrame:
    """The landed topic as a stream of records, read from the earliest file with the declared schema.

    ``path`` is a folder of Parquet files (or one file) that a landing job appends to. Each trigger picks up
    files not yet recorded in the query's checkpoint; nothing is committed back to the source. A trigger's files can be
    limited by number or by their total size; by size, many small files make few triggers.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", int(max_bytes_per_trigger))
    if not _looks_like_folder(spark, path):
        # The file source takes a single file's path as its partition root, which must be a folder; a
        # pattern that matches exactly that file avoids it.
        path = path.rstrip("/")
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).where(F.col("topic") == F.lit(topic))


def kafka_stream_source(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    partitions: int,
    max_records_per_second_per_partition: int = 5_000,
    trigger_seconds: int = 1,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """The live topic, shaped like the landed records.

    Kafka's ``maxOffsetsPerTrigger`` caps a whole trigger, so the per-partition rate is multiplied by the
    partition count and the trigger length. ``starting_offsets`` is ``earliest`` for a new consumer group or
    the JSON map built by :func:`pulsekpi.operators.offsets.starting_offsets_json`; it applies only when the
    query has no checkpoint yet. Needs the Kafka connector on the classpath.
    """
    cap = int(max_records_per_second_per_partition) * int(partitions) * int(trigger_seconds)
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("maxOffsetsPerTrigger", cap)
        .option("enable.auto.commit", "false")
        .option("failOnDataLoss", "true")
        .load()
    )
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("arrived_at"),
    )


def kafka_source_from_ledger(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    partitions: int,
    ledger: DataFrame,
    group_id: str,
    max_records_per_second_per_partition: int = 5_000,
    trigger_seconds: int = 1,
) -> DataFrame:
    """The live topic for a consumer group restarting without a checkpoint: each partition starts at the
    group's stored offset, or at its earliest record when none is stored.

    The group's offsets (one row per partition) are read before the topic is opened.
    """
    from pulsekpi.operators.offsets import starting_offsets_json
    from pulsekpi.sources.ledger import offset_ledger_scan

    stored = offset_ledger_scan(ledger, topic, group_id).select("partition_id", "until_offset")
    rows = stored.limit(int(partitions) + 1).collect()
    if len(rows) > int(partitions):
        raise ValueError(f"ledger holds more partitions of {topic} than the {partitions} given")
    return kafka_stream_source(
        spark, bootstrap_servers, topic, partitions, max_records_per_second_per_partition, trigger_seconds,
        starting_offsets_json(rows, topic, partitions),
    )


def arrival_second(col: Column) -> Column:
    """The UTC second a record arrived in, used as the identity of a one-second batch."""
    return F.timestamp_seconds(F.floor(F.unix_micros(col) / F.lit(1_000_000)))


def _looks_like_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory())
