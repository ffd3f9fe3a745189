"""Structured Streaming jobs that incrementally update stored tables.

Bars are accepted no matter how late they arrive, so a watermark on trading time could never evict anything from
Spark's state store. Jobs that group by trading time keep their state in date-partitioned tables instead: each
micro-batch overwrites only the partitions it affects.
"""
