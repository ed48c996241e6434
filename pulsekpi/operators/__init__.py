"""Operators: DataFrame-to-DataFrame steps from raw records to counters, offsets and reports."""
