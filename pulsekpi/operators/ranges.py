"""Processed offsets as ranges, and the cut of a backlog into capped batches.

A range is ``topic, partition_id, offset_block, from_offset, until_offset`` (exclusive). Ranges never cross the border of a
block of :data:`BLOCK` offsets, so each block can be read, merged and stored without the others, and no window holds
more than one block of one partition, however busy the partition is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets in a block.
BLOCK = 1_000_000

PARTITION = ["topic", "partition_id"]
RANGE_SCHEMA = "topic STRING, partition_id INT, offset_block BIGINT, from_offset BIGINT, until_offset BIGINT"
RANGE_COLUMNS = [*PARTITION, "offset_block", "from_offset", "until_offset"]


def offset_block(offset: str = "msg_offset"):
    return F.floor(F.col(offset) / F.lit(BLOCK)).cast("bigint")


def position_ranges(records: DataFrame) -> DataFrame:
    """Each record's position as a range of one offset. Merge them with :func:`merge_ranges`."""
    return records.select(
        *PARTITION, offset_block().alias("offset_block"), F.col("msg_offset").alias("from_offset"),
        (F.col("msg_offset") + 1).alias("until_offset"),
    )


def merge_ranges(ranges: DataFrame) -> DataFrame:
    """The fewest ranges that cover the same offsets: those that touch or overlap become one."""
    block = Window.partitionBy(*PARTITION, "offset_block").orderBy("from_offset", "until_offset")
    before = F.max("until_offset").over(block.rowsBetween(Window.unboundedPreceding, -1))
    apart = ranges.select(*RANGE_COLUMNS, F.coalesce((F.col("from_offset") > before).cast("int"), F.lit(0)).alias("_apart"))
    numbered = apart.withColumn("_range", F.sum("_apart").over(block.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*PARTITION, "offset_block", "_range").agg(
        F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")
    ).select(*RANGE_COLUMNS)


def outside_ranges(records: DataFrame, ranges: DataFrame) -> DataFrame:
    """Records whose position lies in none of the merged ``ranges``.

    Each record looks up the last range that starts at or before it: records and ranges are sorted together by offset, so
    neither side is repeated for the other.
    """
    columns = records.columns
    sorted_in = records.withColumns({"offset_block": offset_block(), "_at": F.col("msg_offset"), "_until": F.lit(None).cast("bigint")})
    starts = ranges.select(*PARTITION, "offset_block", F.col("from_offset").alias("_at"), F.col("until_offset").alias("_until"))
    # Of a range and a record at one offset the range comes first.
    order = Window.partitionBy(*PARTITION, "offset_block").orderBy("_at", F.col("_until").isNull())
    both = sorted_in.unionByName(starts, allowMissingColumns=True)
    found = both.withColumn("_covered", F.last("_until", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    outside = F.col("_covered").isNull() | (F.col("msg_offset") >= F.col("_covered"))
    return found.where(F.col("_until").isNull() & outside).select(*columns)


def capped_turns(records: DataFrame, cap: int) -> DataFrame:
    """Add ``turn``: a partition's first ``cap`` records by offset have turn 0, the next ones turn 1, and so on.

    ``records`` has one row for each record. Ranks are counted within small blocks of offsets and start from the number of
    records in the blocks before, so a busy partition is ranked by many tasks.
    """
    block = F.floor(F.col("msg_offset") / F.lit(BLOCK // 10)).alias("_block")
    blocked = records.select("*", block)
    sizes = blocked.groupBy(*PARTITION, "_block").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*PARTITION).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*PARTITION, "_block", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    rank = F.row_number().over(Window.partitionBy(*PARTITION, "_block").orderBy("msg_offset"))
    return blocked.join(starts, [*PARTITION, "_block"]).select(
        *[blocked[c] for c in records.columns], F.floor((F.col("_before") + rank - 1) / F.lit(int(cap))).cast("int").alias("turn")
    )
