"""The consumer offset ledger: the next offset to read per topic, partition and consumer group."""

from __future__ import annotations

import time
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition_id", T.IntegerType()),
        T.StructField("group_id", T.StringType()),
        T.StructField("until_offset", T.LongType()),
    ]
)

LEDGER_KEY = ["topic", "partition_id", "group_id"]


def read_offset_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The stored ledger. ``until_offset`` is exclusive: everything before it was processed."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def next_ledger_version(spark: SparkSession, root: str) -> int:
    """A version number above every committed one under ``root``."""
    return max([int(time.time() * 1000), *[v + 1 for v in _committed_versions(spark, root)]])


def write_ledger_version(ledger: DataFrame, root: str, version: int | None = None) -> str:
    """Store a whole new ledger as the next version under ``root`` and return its folder.

    Readers use the newest version whose write has committed (see :func:`read_current_ledger`), so replacing
    every row of a group, or of the whole ledger, takes effect at once: no reader sees half a change. Older
    versions stay as the ledger's history.
    """
    spark = ledger.sparkSession
    version = version or next_ledger_version(spark, root)
    folder = f"{root.rstrip('/')}/version={version}"
    ledger.select(*LEDGER_KEY, "until_offset").coalesce(1).write.mode("error").parquet(folder)
    return folder


def current_ledger_version(spark: SparkSession, root: str) -> int | None:
    """The newest committed version under ``root``; none before the first."""
    return max(_committed_versions(spark, root), default=None)


def read_current_ledger(spark: SparkSession, root: str) -> DataFrame:
    """The newest committed ledger version under ``root``."""
    version = current_ledger_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed ledger version under {root}")
    return read_offset_ledger(spark, f"{root.rstrip('/')}/version={version}")


class LedgerConflictError(RuntimeError):
    """Someone else changed the ledger since it was read, or a running group is in the way."""


class SharedLedger:
    """The ledger that several jobs read and change, kept as whole versions under ``root``.

    A change names the version it was made from. Only one change can follow a version: it first creates the next
    version's claim, a file that can be created once, and a second writer is refused and has to read again.
    While a group is running it has a mark, and a change from outside, such as a rewind, is refused.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def read(self) -> tuple[DataFrame, int]:
        """The current ledger and its version; empty with version 0 before the first change."""
        version = current_ledger_version(self.spark, self.root)
        if version is None:
            return self.spark.createDataFrame([], LEDGER_SCHEMA), 0
        return read_offset_ledger(self.spark, f"{self.root}/version={version}"), version

    def replace(self, ledger: DataFrame, version: int) -> int:
        """Store ``ledger`` as what follows ``version`` and return its own version.

        Refused if another change has followed that version already. A claim whose writer failed is passed over by the
        next reader's version, since only committed versions are read; such a writer's change is lost, as it reported.
        """
        following = version + 1
        while not self._create(f"{self.root}/claims/{following}"):
            if current_ledger_version(self.spark, self.root) != (version or None):
                raise LedgerConflictError(f"the ledger has changed since version {version}")
            if not self._abandoned(following):
                raise LedgerConflictError(f"version {following} of the ledger is being written")
            following += 1
        write_ledger_version(ledger, self.root, following)
        return following

    def advance(self, topic: str, group_id: str, offsets: list[tuple[int, int]], tries: int = 5) -> int:
        """Move a group's partitions on to the given next offsets; a higher stored one stays. Tries again after conflicts."""
        from pulsekpi.operators.offsets import offset_ledger_upsert

        new = self.spark.createDataFrame(
            [(topic, p, until) for p, until in offsets], "topic STRING, partition_id INT, until_offset BIGINT"
        )
        for left in range(tries - 1, -1, -1):
            ledger, version = self.read()
            try:
                return self.replace(offset_ledger_upsert(ledger, new, group_id), version)
            except LedgerConflictError:
                if not left:
                    raise
                time.sleep(0.2)
        raise AssertionError("unreachable")

    # -- running groups ------------------------------------------------------------------------------------------

    def start_group(self, topic: str, group_id: str) -> None:
        """Mark a group as running. Refused while it has a mark; a crashed job's mark is taken away by hand."""
        if not self._create(self._mark(topic, group_id)):
            raise LedgerConflictError(f"group {group_id} of {topic} is running; if it crashed, remove {self._mark(topic, group_id)}")

    def stop_group(self, topic: str, group_id: str) -> None:
        """Take away the mark that this job's :meth:`start_group` made."""
        path, files = self._file(self._mark(topic, group_id))
        files.delete(path, False)

    def is_running(self, topic: str, group_id: str) -> bool:
        path, files = self._file(self._mark(topic, group_id))
        return files.exists(path)

    def replace_stopped(self, ledger: DataFrame, version: int, topic: str, group_id: str) -> int:
        """:meth:`replace` for changes that need the group to stand still, such as a rewind. It can't start meanwhile."""
        self.start_group(topic, group_id)
        try:
            return self.replace(ledger, version)
        finally:
            self.stop_group(topic, group_id)

    def _mark(self, topic: str, group_id: str) -> str:
        return f"{self.root}/running/{quote(topic, safe='')}/{quote(group_id, safe='')}"

    def _file(self, name: str):
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(name)
        return path, path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def _create(self, name: str) -> bool:
        path, files = self._file(name)
        return files.createNewFile(path)

    def _abandoned(self, version: int, after_s: float = 600) -> bool:
        """Whether a claim is so old that its writer must have failed."""
        path, files = self._file(f"{self.root}/claims/{version}")
        return time.time() - files.getFileStatus(path).getModificationTime() / 1000 > after_s


def _committed_versions(spark: SparkSession, root: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return []
    out = []
    for status in fs.listStatus(base):
        name = status.getPath().getName()
        if name.startswith("version=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name.split("=", 1)[1]))
    return out


def read_offset_ledger_jdbc(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    """The same ledger kept in a relational table; filters on topic and group are pushed to the database."""
    df = spark.read.jdbc(url, table, properties=properties or {})
    return df.select(
        F.col("topic").cast("string"),
        F.col("partition_id").cast("int"),
        F.col("group_id").cast("string"),
        F.col("until_offset").cast("bigint"),
    )


def offset_ledger_scan(ledger: DataFrame, topic: str, group_id: str) -> DataFrame:
    """Stored next offsets of one topic and consumer group (exact, case-sensitive match)."""
    return (
        ledger.where((F.col("topic") == F.lit(topic)) & (F.col("group_id") == F.lit(group_id)))
        .select("topic", "partition_id", "until_offset")
        .dropDuplicates(["topic", "partition_id"])
    )
