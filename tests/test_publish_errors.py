"""A publishing job that fails completes nothing."""

import os

import pytest
from pyspark.sql import functions as F

from pulsekpi.streaming.publish import _publish_partition, publish_files


class Client:
    """Remembers what was asked of it."""

    def __init__(self):
        self.keys, self.ended = [], None

    def put(self, key, fields, ttl_s):
        self.keys.append(key)

    def close(self):
        self.ended = "closed"

    def abort(self):
        self.ended = "aborted"


def _rows(fail):
    yield {"key": "A-20240101", "field": "total", "value": 6.0, "ttl_s": None}
    yield {"key": "A-20240102", "field": "total", "value": 1.0, "ttl_s": None}
    if fail:
        raise OSError("lost input")


def test_failed_task_gives_its_client_up():
    client = Client()
    with pytest.raises(OSError, match="lost input"):
        _publish_partition(lambda: client)(_rows(fail=True))
    assert client.ended == "aborted"


def test_finished_task_publishes_every_key():
    client = Client()
    _publish_partition(lambda: client)(_rows(fail=False))
    assert (client.keys, client.ended) == (["A-20240101", "A-20240102"], "closed")


def test_failed_job_leaves_no_visible_file(spark, scratch):
    # One of four tasks fails after the others have written their files.
    rows = spark.range(0, 40, 1, 4).select(
        F.col("id").cast("string").alias("key"), F.lit("total").alias("field"),
        F.when(F.col("id") == 39, F.raise_error(F.lit("lost input")).cast("double")).otherwise(F.lit(1.0)).alias("value"),
    )
    folder = f"{scratch}/published"
    with pytest.raises(Exception, match="lost input"):
        publish_files(rows, folder)
    visible = [n for _, _, names in os.walk(folder) for n in names if not n.startswith(("_", "."))] if os.path.exists(folder) else []
    assert [n for n in visible if "_temporary" not in n] == []
    assert not os.path.exists(f"{folder}/_SUCCESS")
