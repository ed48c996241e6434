"""Helpers that several corpus operators share."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from pulsekpi.session import new_run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the cluster's shared folder and read it back.

    This cuts the lineage: a lost executor's work is redone from the table, and later steps don't repeat what made it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def open_filesystem(path: str):
    """The pyarrow file system that serves ``path``, and the path on it. Takes URIs of any supported store."""
    from pyarrow import fs

    if path.startswith("file:"):
        return fs.LocalFileSystem(), "/" + path[len("file:") :].lstrip("/")
    return fs.FileSystem.from_uri(path)


def unique_name(stem: str, suffix: str) -> str:
    """A file name that no other attempt of the same task uses."""
    return f"{stem}-{uuid.uuid4().hex}{suffix}"


def text_parts(batches: Iterator[pa.RecordBatch], rows: int, *columns: str, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows whose texts together have about ``size`` bytes, so that long texts that come
    together don't raise a task's memory. A single longer text is a slice of its own."""
    for batch in batches:
        lengths = sum(np.asarray(pc.fill_null(pc.binary_length(batch.column(c)), 0), np.int64) for c in columns)
        ends, start = np.cumsum(lengths), 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, before + size, "right"))))
            yield batch.slice(start, stop - start)
            start = stop


def default_parallelism(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
