"""Structured Streaming jobs that process incoming files incrementally.

These jobs use no watermark because they must never drop late data and must detect duplicates of any age. State is kept
by key in Spark's state store, where each micro-batch looks up only its own keys. Each batch's changes are committed to
a warehouse together with the batch ID, which gives exactly-once results across restarts. Small writes are compacted
while the stream runs, so a batch never lists or scans a table's full history.
"""
