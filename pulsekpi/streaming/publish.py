"""Publishing absolute counter totals to the dashboard's key-value store, partition by partition.

Totals, not increments, are sent (``HSET``, never ``HINCRBY``), so publishing again after a failure leaves the
store right. Counters are grouped by hash key so that each task sends one command per key with all its
fields, and a key's expiry is set together with its fields.

A client is anything with ``put(key, fields, ttl_s)`` (set the fields of one hash key and, when ``ttl_s`` is
not None, its expiry), ``close()`` to complete the output and ``abort()`` to give it up after an error; the caller passes a factory that builds one inside each task, because
connections cannot be shipped from the driver.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from typing import Any

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks run this module's code; shipping it with the task means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class RedisHashClient:
    """A client for a Redis-compatible store, built inside each task (needs the ``redis`` package)."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, timeout_s: float = 3.0, batch: int = 500):
        import redis  # imported in the task, where the client is used

        self._conn = redis.Redis(host=host, port=port, db=db, socket_timeout=timeout_s)
        self._pipe = self._conn.pipeline(transaction=False)
        self._pending = 0
        self._batch = batch

    def put(self, key: str, fields: dict[str, float], ttl_s: int | None) -> None:
        self._pipe.hset(key, mapping=fields)
        if ttl_s is not None:
            self._pipe.expire(key, int(ttl_s))
        self._tick()

    def _tick(self) -> None:
        self._pending += 1
        if self._pending >= self._batch:
            self._pipe.execute()
            self._pending = 0

    def close(self) -> None:
        self._pipe.execute()
        self._conn.close()

    def abort(self) -> None:
        self._conn.close()


def publish_files(counters: DataFrame, folder: str) -> None:
    """Write totals as JSON lines into ``folder``, for a loader on the store's side to replay.

    Spark's own committer makes the files visible when the whole job has succeeded, on any file system that it can write.
    Until then, and after a failure, loaders see what was there before. Writing again replaces the folder's files.
    """
    counters.write.mode("overwrite").option("ignoreNullFields", "false").json(folder)


def file_publisher(folder: str) -> Callable[[DataFrame, int], None]:
    """A publisher for :class:`pulsekpi.streaming.job.KpiStreamJob`: one folder of JSON lines for each step.

    Publishing a step again replaces its folder and no other.
    """

    def publish(counters: DataFrame, last_step: int) -> None:
        by_step = counters.repartition("step").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        by_step.option("ignoreNullFields", "false").partitionBy("step").json(folder)

    return publish


def _publish_partition(client_factory: Callable[[], Any]) -> Callable[[Iterator], None]:
    def publish(rows: Iterator) -> None:
        client = None
        key, fields, ttl = None, {}, None
        try:
            for row in rows:
                if client is None:
                    client = client_factory()
                if row["key"] != key:
                    if key is not None:
                        client.put(key, fields, ttl)
                    key, fields, ttl = row["key"], {}, None
                fields[row["field"]] = row["value"]
                if row["ttl_s"] is not None:
                    ttl = row["ttl_s"]
            if key is not None:
                client.put(key, fields, ttl)
        except BaseException:
            if client is not None:
                client.abort()
            raise
        if client is not None:
            client.close()

    return publish


def publish_counters(
    counters: DataFrame,
    client_factory: Callable[[], Any],
    partitions: int | None = None,
) -> None:
    """Send ``key, field, value`` (and an optional ``ttl_s``) to the store, one task per partition.

    Rows are hash-partitioned and sorted by key so every key is sent once, whole, by one task. Given the totals of several
    steps (``step``), it sends each field's newest one.
    """
    cols = counters.columns
    ttl = F.col("ttl_s").cast("bigint") if "ttl_s" in cols else F.lit(None).cast("bigint")
    step = F.col("step") if "step" in cols else F.lit(0).alias("step")
    shaped = counters.select("key", "field", F.col("value").cast("double").alias("value"), ttl.alias("ttl_s"), step)
    n = partitions or int(counters.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shaped.repartition(n, "key").sortWithinPartitions("key", "step").foreachPartition(_publish_partition(client_factory))


def minute_ttl(snapshot_minutes: DataFrame, as_of_ts, ttl_s: int = 86_400) -> DataFrame:
    """Seconds each live minute has left at ``as_of_ts``, from its ``last_write_at``."""
    left = F.lit(int(ttl_s)) - (F.unix_seconds(as_of_ts) - F.unix_seconds(F.col("last_write_at")))
    return snapshot_minutes.withColumn("ttl_s", left.cast("bigint"))
