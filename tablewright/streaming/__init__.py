"""Streaming jobs that update tables and data quality findings with exactly-once semantics.

These jobs do not use watermarks. A row violates a constraint no matter how late it arrives, so
late data is never dropped, and a job's state grows with the number of distinct keys.
State is kept on disk, in RocksDB state stores or in the job's own tables.
"""
