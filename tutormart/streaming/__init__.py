"""Streaming versions of the batch jobs, with the same results for any micro-batch boundaries.

No stream uses a watermark, because late-arriving rows must not be dropped. To keep state bounded,
anything that grows with message volume is stored in day-partitioned tables, not the state store.
"""
