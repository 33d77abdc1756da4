"""statusflow: DataFrame operators for feeds of per-entity status reports.

A fleet of devices (taxis) publishes one JSON message per status report.  The
operators here validate those messages, route bad ones to a dead-letter output,
fold each taxi's reports into a tracked status while ignoring stale ones,
publish fleet counts, keep one row per taxi and time window, and load rows into
SQL tables.  Every operator takes and returns Spark DataFrames, so the same
code runs on batch tables and, where Spark allows it, on Structured Streaming
sources.
"""

from statusflow.session import configure, work_path

__all__ = ["configure", "work_path"]
