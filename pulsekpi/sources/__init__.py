"""Readers for the stored tables and the live topic."""

from pulsekpi.sources.counters import read_counter_snapshot, stored_kpi_counters
from pulsekpi.sources.dictionary import province_dictionary, read_province_lines
from pulsekpi.sources.ledger import offset_ledger_scan, read_offset_ledger
from pulsekpi.sources.messages import (
    MESSAGE_SCHEMA,
    RECORD_KEY,
    distinct_records,
    kafka_stream_source,
    log_stream_source,
    read_messages,
)

__all__ = [
    "MESSAGE_SCHEMA",
    "RECORD_KEY",
    "distinct_records",
    "kafka_stream_source",
    "log_stream_source",
    "offset_ledger_scan",
    "province_dictionary",
    "read_counter_snapshot",
    "read_messages",
    "read_offset_ledger",
    "read_province_lines",
    "stored_kpi_counters",
]
