"""Structured Streaming jobs that keep the event log and its summaries current.

All jobs use ``foreachBatch`` with their state kept in Parquet tables of a
store (see :mod:`floorflow.sources.store`), plus Spark's own checkpoint for
source progress.  No watermark is used: late events of any age still correct
their buckets, as the plant's summaries require.  Every batch writes only its
own partitions (or replaces whole dates), so a batch replayed after a failure
rewrites the same rows.
"""
