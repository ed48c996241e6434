"""The stored tables of a deployment, kept as Parquet under one folder.

``<folder>/topup_messages.parquet``  raw topic records
``<folder>/province_lines.parquet``  the dictionary file, one row per line
``<folder>/offset_ledger.parquet``   stored consumer progress
``<folder>/counter_snapshot.parquet`` a dump of the dashboard store
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pulsekpi.config import DEFAULTS, KpiSettings
from pulsekpi.sources.counters import read_counter_snapshot
from pulsekpi.sources.dictionary import province_dictionary, read_province_lines
from pulsekpi.sources.ledger import read_offset_ledger
from pulsekpi.sources.messages import read_messages

MESSAGES = "topup_messages"
PROVINCE_LINES = "province_lines"
OFFSET_LEDGER = "offset_ledger"
COUNTER_SNAPSHOT = "counter_snapshot"


@dataclass
class TableFolder:
    spark: SparkSession
    folder: str
    settings: KpiSettings = DEFAULTS

    def path(self, table: str) -> str:
        return f"{self.folder.rstrip('/')}/{table}.parquet"

    def messages(self, topic: str | None = None) -> DataFrame:
        """Records of ``topic`` (the configured topic by default); pass ``""`` for every topic."""
        chosen = self.settings.topic if topic is None else (topic or None)
        return read_messages(self.spark, self.path(MESSAGES), chosen)

    def province_lines(self) -> DataFrame:
        return read_province_lines(self.spark, self.path(PROVINCE_LINES))

    def dictionary(self) -> DataFrame:
        return province_dictionary(self.province_lines())

    def ledger(self) -> DataFrame:
        return read_offset_ledger(self.spark, self.path(OFFSET_LEDGER))

    def counter_snapshot(self) -> DataFrame:
        return read_counter_snapshot(self.spark, self.path(COUNTER_SNAPSHOT))
