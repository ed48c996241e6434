"""Column expressions shared by the operators."""

from pulsekpi.functions.jsonlog import LOG_FIELDS
from pulsekpi.functions.timecode import is_time_code, time_code_millis, utc_day_text

__all__ = ["LOG_FIELDS", "is_time_code", "time_code_millis", "utc_day_text"]
