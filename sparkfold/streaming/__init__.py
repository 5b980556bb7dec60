"""Structured Streaming versions of the keyed reductions.

Every stream keeps its state in Spark's state store (a streaming aggregation
in update mode) and writes the rows each micro-batch changed to
``<out>/updates/batch_id=<n>``.  A replayed batch overwrites its own folder,
so a restart from the checkpoint never applies a write twice; the current
state is the latest row per key across batches.
"""
