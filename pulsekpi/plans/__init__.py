"""Jobs that write tables: batch backfill, day rebuild, restart from stored offsets and per-batch sinks."""
