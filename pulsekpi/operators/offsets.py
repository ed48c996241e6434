"""Consumer progress: what a group still has to read, where it stands, and how to move it.

The ledger holds one row per topic, partition and consumer group, so it is bounded by the partition count of
the topics, never by the data.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsekpi.config import DEFAULTS
from pulsekpi.functions.timecode import utc_instant
from pulsekpi.sources.ledger import LEDGER_KEY, offset_ledger_scan
from pulsekpi.sources.messages import distinct_records


def resume_from_offsets(
    records: DataFrame,
    ledger: DataFrame,
    topic: str = DEFAULTS.topic,
    group_id: str = DEFAULTS.group_id,
) -> DataFrame:
    """Records a restarted group must still process: at or after its stored offset, or every record of a
    partition it has no offset for. A group with no ledger rows reads everything.

    Deduplication of stored copies comes after the filter, so only the rows still to read are shuffled.
    """
    return distinct_records(unread_records(records, ledger, topic, group_id))


def unread_records(
    records: DataFrame,
    ledger: DataFrame,
    topic: str = DEFAULTS.topic,
    group_id: str = DEFAULTS.group_id,
) -> DataFrame:
    """The offset filter of :func:`resume_from_offsets` without removing stored copies.

    The group's offsets, one row per partition, are joined to the records, whatever their number. Spark
    broadcasts them while they are within its own size limit.
    """
    stored = (
        offset_ledger_scan(ledger, topic, group_id)
        .groupBy(F.col("partition_id").alias("_p"))
        .agg(F.max("until_offset").alias("_until"))
    )
    joined = records.where(F.col("topic") == F.lit(topic)).join(stored, F.col("partition_id") == F.col("_p"), "left")
    return joined.where(F.col("_until").isNull() | (F.col("msg_offset") >= F.col("_until"))).select(*records.columns)


def next_offsets(records: DataFrame, topic: str = DEFAULTS.topic) -> DataFrame:
    """Per partition read, the next offset to process: the highest offset seen plus one.

    Taken over raw records, before any parsing or filtering, so unusable records advance progress too.
    """
    return (
        records.where(F.col("topic") == F.lit(topic))
        .groupBy("topic", "partition_id")
        .agg((F.max("msg_offset") + F.lit(1)).alias("until_offset"))
    )


def offset_ledger_upsert(
    ledger: DataFrame, new_offsets: DataFrame, group_id: str = DEFAULTS.group_id
) -> DataFrame:
    """The whole ledger after merging ``new_offsets`` for one group: the higher offset wins.

    A stored offset past the end stays; partitions without a row gain one; other rows are unchanged. The merge
    is one aggregation over the union of old and new rows.
    """
    incoming = new_offsets.select("topic", "partition_id", F.lit(group_id).alias("group_id"), "until_offset")
    return ledger.select(*LEDGER_KEY, "until_offset").unionByName(incoming).groupBy(*LEDGER_KEY).agg(
        F.max("until_offset").alias("until_offset")
    )


def consumer_lag(records: DataFrame, ledger: DataFrame, topic: str = DEFAULTS.topic,
                 group_id: str = DEFAULTS.group_id) -> DataFrame:
    """Per partition with records: the end of the topic, the group's stored offset and the distinct records
    not yet processed (0 when the stored offset is past the end).

    Records are first reduced to distinct positions, a shuffle keyed on the position and so free of skew,
    before the per-partition totals.
    """
    positions = records.where(F.col("topic") == F.lit(topic)).select("partition_id", "msg_offset").distinct()
    stored = offset_ledger_scan(ledger, topic, group_id).select(
        F.col("partition_id").alias("_p"), F.col("until_offset")
    )
    joined = positions.join(stored, F.col("partition_id") == F.col("_p"), "left")
    pending = F.col("until_offset").isNull() | (F.col("msg_offset") >= F.col("until_offset"))
    return joined.groupBy("partition_id").agg(
        (F.max("msg_offset") + F.lit(1)).alias("end_offset"),
        F.max("until_offset").alias("until_offset"),
        F.count(F.when(pending, F.lit(1))).alias("pending_records"),
    )


def offsets_for_time(records: DataFrame, start: datetime | str, topic: str = DEFAULTS.topic) -> DataFrame:
    """Per partition, the first offset that arrived at or after ``start``; the end of the partition when none did.

    ``start`` is a UTC time. Stored copies do not change a minimum or maximum, so no deduplication is needed.
    """
    start_ts = utc_instant(start)
    return (
        records.where(F.col("topic") == F.lit(topic))
        .groupBy("topic", "partition_id")
        .agg(
            F.coalesce(
                F.min(F.when(F.col("arrived_at") >= start_ts, F.col("msg_offset"))),
                F.max("msg_offset") + F.lit(1),
            ).alias("start_offset")
        )
    )


def ledger_rewind_to_time(
    records: DataFrame,
    ledger: DataFrame,
    start: datetime | str,
    topic: str = DEFAULTS.topic,
    group_id: str = DEFAULTS.group_id,
) -> DataFrame:
    """The whole ledger after moving one group, on one topic, back (or forward) to ``start``.

    Every partition with records gets the offset of :func:`offsets_for_time`, replacing its stored value or
    gaining a row; rows of other groups and topics, and of partitions without records, are unchanged. Run it
    only while the group is stopped and write the result as one replacement of the ledger.
    """
    targets = offsets_for_time(records, start, topic).select(
        "topic", "partition_id", F.lit(group_id).alias("group_id"), F.col("start_offset").alias("until_offset")
    )
    kept = ledger.select(*LEDGER_KEY, "until_offset").dropDuplicates(LEDGER_KEY).join(
        targets.select(*LEDGER_KEY), LEDGER_KEY, "left_anti"
    )
    return kept.unionByName(targets)


def starting_offsets_json(scan_rows: list, topic: str, partitions: int) -> str:
    """Kafka ``startingOffsets`` for a group's stored offsets over all ``partitions`` of the topic.

    Partitions without a stored offset start at the earliest one (``-2``), so partitions added since the last
    run are read from their start rather than skipped.
    """
    stored = {int(r["partition_id"]): int(r["until_offset"]) for r in scan_rows}
    return json.dumps({topic: {str(p): stored.get(p, -2) for p in range(int(partitions))}})
