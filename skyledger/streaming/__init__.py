"""Streaming jobs that incrementally update stored results as data arrives.

Records can arrive days late and must never be dropped, so no watermark could safely evict entries from a state
store. The jobs keep their state in day-partitioned tables instead: each micro-batch reads and rewrites only the
affected partitions, and every update is idempotent, so it can be replayed after a restart.
"""
