"""Top-up transaction KPIs on Spark.

The package turns raw JSON service logs (mobile top-up notifications landed from a message topic) into
operational counters: orders, successes, amounts and processing time by day, hour, minute and province.
Every step is a ``DataFrame -> DataFrame`` function built from Spark's own expressions, so the same code runs
over a stored table, one streaming micro-batch or the whole history.

Subpackages:

* ``sources``   - declared-schema readers for messages, the province dictionary, the offset ledger and
  stored counters, plus the streaming source.
* ``functions`` - column expressions: JSON field extraction and 17-digit time codes.
* ``operators`` - facts, KPIs, the counter layout, offsets, retention and data-quality reports.
* ``plans``     - jobs that write tables: batch backfill, day rebuild, restart from stored offsets,
  per-batch counter sinks and compaction.
* ``streaming`` - the one-second Structured Streaming KPI job and the key-value publisher.
"""

from pulsekpi.config import KpiSettings

__all__ = ["KpiSettings"]
