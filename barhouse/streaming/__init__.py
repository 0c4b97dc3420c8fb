"""Streaming jobs that update tables incrementally as files arrive.

Arbitrarily late data is accepted, so there is no watermark that would let Spark evict state.
The jobs store their state in time-partitioned tables instead, and each micro-batch reads
only the partitions it affects. Every batch handler is idempotent, which turns Spark's
at-least-once delivery into exactly-once results.
"""
