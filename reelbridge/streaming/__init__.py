"""Structured Streaming jobs. Each entry point starts its query and returns it.

These jobs must not drop late data, so they cannot use watermarks. To avoid an unbounded state
store, the stateful jobs keep their state in partitioned tables and read only the partitions that a
micro-batch touches.
"""
