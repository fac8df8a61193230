"""Structured Streaming jobs that incrementally update result tables.

These jobs accept arbitrarily late data, which rules out watermarks. State therefore grows with
history, but the cost per micro-batch does not: existing state is looked up by key in Spark's
RocksDB state store, and only changed rows and partitions are written.
:mod:`tallywell.streaming.watermarked` also bounds the state size, given a maximum lateness.
"""
