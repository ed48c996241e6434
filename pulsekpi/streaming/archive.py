"""A lasting archive of one topic, laid out so that a restart or a recount reads only the part it needs.

Records lie in folders by partition, block of offsets and arrival day, each record once::

    records/partition_id=3/offset_block=17/part=<name>/arrival_day=2026-03-10/
    contents/version=<n>/       which part of each block counts

A batch writes the blocks that it touches again, old and new records together, as new parts. They count when the next
version of the contents is stored, so readers see a whole batch or nothing of it, and a batch that runs again changes
nothing. A block has one part however many batches fed it. Because each batch writes the newest block of every partition
again, the archive is meant to run every few minutes or hours, well within the time that the topic keeps its messages.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulsekpi.config import DEFAULTS
from pulsekpi.operators import offsets, ranges
from pulsekpi.session import path_exists, remove_folder
from pulsekpi.sources.ledger import current_ledger_version as newest_version
from pulsekpi.sources.ledger import offset_ledger_scan
from pulsekpi.sources.messages import MESSAGE_COLUMNS

PART = ["partition_id", "offset_block", "part"]
CONTENTS_SCHEMA = "partition_id INT, offset_block BIGINT, part STRING"
STORED_SCHEMA = (
    "topic STRING, msg_offset BIGINT, msg_key STRING, value STRING, arrived_at TIMESTAMP,"
    f" {CONTENTS_SCHEMA}, arrival_day DATE"
)


def arrival_day(moment: str = "arrived_at") -> Column:
    """The UTC date of a moment, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(moment)) / F.lit(86_400_000_000)).cast("int"))


class TopicArchive:
    """The archive of ``topic`` under ``folder``, which every executor and a restarted driver must reach.

    One job writes at a time. It removes parts that it wrote itself and has replaced since, a batch later, so that readers
    who have already planned can finish; what an earlier run wrote stays.
    """

    def __init__(self, spark: SparkSession, folder: str, topic: str = DEFAULTS.topic):
        self.spark, self.folder, self.topic = spark, folder.rstrip("/"), topic
        #: The part that this object wrote for each block, and folders that nothing planned from now on will read.
        self._parts: dict[tuple[int, int], str] = {}
        self._replaced: list[str] = []
        self._version: int | None = None

    # -- writing ---------------------------------------------------------------------------------------------------

    def store(self, batch: DataFrame, batch_id: int | None = None) -> None:
        """Add the batch's records of the topic that the archive doesn't hold yet."""
        new = batch.where(F.col("topic") == F.lit(self.topic)).select(
            *MESSAGE_COLUMNS, ranges.offset_block().alias("offset_block"), arrival_day().alias("arrival_day")
        )
        # One row for each million offsets of a partition.
        touched = [tuple(row) for row in new.select("partition_id", "offset_block").distinct().collect()]
        if not touched:
            return
        part = f"p{uuid.uuid4().hex}"
        contents, version = self._contents()
        blocks = self.spark.createDataFrame([(*block, part) for block in touched], CONTENTS_SCHEMA)
        held = contents.join(blocks.drop("part"), ["partition_id", "offset_block"], "left_semi")
        old = self._records(held).select(*new.columns)
        (
            old.unionByName(new)
            .repartition("partition_id", "offset_block")
            .distinct()
            .withColumn("part", F.lit(part))
            .sortWithinPartitions(*PART, "arrival_day", "msg_offset")
            .write.mode("append")
            .partitionBy(*PART, "arrival_day")
            .parquet(f"{self.folder}/records")
        )
        others = contents.join(blocks.drop("part"), ["partition_id", "offset_block"], "left_anti")
        following = f"{self.folder}/contents/version={version + 1}"
        others.unionByName(blocks).coalesce(1).write.mode("overwrite").parquet(following)
        self._clear(touched, part, version)

    def _clear(self, touched: list[tuple[int, int]], part: str, version: int) -> None:
        for path in self._replaced:
            remove_folder(self.spark, path)
        self._replaced = [
            f"{self.folder}/records/partition_id={p}/offset_block={b}/part={self._parts[p, b]}"
            for p, b in touched if (p, b) in self._parts
        ]
        if self._version == version:
            self._replaced.append(f"{self.folder}/contents/version={version}")
        self._parts.update(dict.fromkeys(touched, part))
        self._version = version + 1

    def start(self, source: DataFrame, every: str = "10 minutes", available_now: bool = False) -> StreamingQuery:
        """Archive a stream of records. A restart goes on from the checkpoint in the archive's folder."""
        writer = source.writeStream.foreachBatch(self.store).option("checkpointLocation", f"{self.folder}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)).start()

    # -- reading ---------------------------------------------------------------------------------------------------

    def _contents(self) -> tuple[DataFrame, int]:
        version = newest_version(self.spark, f"{self.folder}/contents")
        if version is None:
            return self.spark.createDataFrame([], CONTENTS_SCHEMA), 0
        return self.spark.read.schema(CONTENTS_SCHEMA).parquet(f"{self.folder}/contents/version={version}"), version

    def _records(self, parts: DataFrame) -> DataFrame:
        """The records of some parts. Spark prunes the folders of all others when the query runs."""
        if not path_exists(self.spark, f"{self.folder}/records"):
            return self.spark.createDataFrame([], STORED_SCHEMA)
        return self.spark.read.schema(STORED_SCHEMA).parquet(f"{self.folder}/records").join(parts, PART, "left_semi")

    def records(self) -> DataFrame:
        """Every archived record once, with the columns as they arrived and ``arrival_day``.

        A filter on ``arrival_day`` or ``partition_id`` keeps other folders from being read.
        """
        return self._records(self._contents()[0]).select(*MESSAGE_COLUMNS, "arrival_day")

    def offset_range(self, partition_id: int, from_offset: int, until_offset: int) -> DataFrame:
        """One partition's records from ``from_offset`` to before ``until_offset``."""
        blocks = F.col("offset_block").between(from_offset // ranges.BLOCK, (until_offset - 1) // ranges.BLOCK)
        wanted = (F.col("msg_offset") >= from_offset) & (F.col("msg_offset") < until_offset)
        found = self._records(self._contents()[0]).where((F.col("partition_id") == partition_id) & blocks & wanted)
        return found.select(*MESSAGE_COLUMNS)

    def arrived_on(self, day: date) -> DataFrame:
        """The records that arrived on one UTC day."""
        return self.records().where(F.col("arrival_day") == F.lit(day)).select(*MESSAGE_COLUMNS)

    def unread(self, ledger: DataFrame, group_id: str = DEFAULTS.group_id) -> DataFrame:
        """What a restarted group must still process. Blocks that lie before its stored offsets aren't read."""
        stored = offset_ledger_scan(ledger, self.topic, group_id).select(
            F.col("partition_id").alias("_p"), F.col("until_offset").alias("_until")
        )
        contents = self._contents()[0].join(stored, F.col("partition_id") == F.col("_p"), "left")
        ahead = (F.col("offset_block") + 1) * ranges.BLOCK > F.coalesce("_until", F.lit(0))
        found = self._records(contents.where(ahead).select(*PART)).select(*MESSAGE_COLUMNS)
        return offsets.unread_records(found, ledger, self.topic, group_id)

    def table_of_contents(self) -> DataFrame:
        """Per partition and arrival day: how many records are stored, their lowest and highest offset and their size."""
        return self.records().groupBy("partition_id", "arrival_day").agg(
            F.count(F.lit(1)).alias("records"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.sum(F.coalesce(F.octet_length("value"), F.lit(0))).cast("bigint").alias("value_bytes"),
        )
