"""Structured Streaming jobs that incrementally update tables as files arrive.

Feeds can arrive days late and no row may be dropped, so the jobs use no watermarks and Spark can
never evict state. Jobs with low key cardinality still use the state store. Jobs with unbounded
keys instead merge each micro-batch into their target table, reading only the affected part.
"""
