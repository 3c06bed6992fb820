"""Helpers for partitioned writes that avoid sorting rows."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

MAX_OPEN_FILES_KEY = "spark.sql.maxConcurrentOutputFileWriters"
MAX_OPEN_FILES = 128

_lock = Lock()
_ref_counts: Counter[SparkSession] = Counter()
_previous_settings: dict[SparkSession, str] = {}


def get_open_file_limit(spark: SparkSession) -> int:
    """Return the partition count at which a task in `unsorted_writes` falls back to sorting."""
    return int(spark.conf.get(MAX_OPEN_FILES_KEY)) or MAX_OPEN_FILES


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent writers, so tasks keep one file open per partition instead of sorting.

    A task that reaches `MAX_OPEN_FILES` partitions sorts its remaining rows. A limit already set
    on the session takes precedence. Contexts may overlap across threads; the last one to exit
    restores the original setting.
    """
    with _lock:
        if not _ref_counts[spark]:
            _previous_settings[spark] = spark.conf.get(MAX_OPEN_FILES_KEY)
            spark.conf.set(MAX_OPEN_FILES_KEY, get_open_file_limit(spark))
        _ref_counts[spark] += 1
    try:
        yield
    finally:
        with _lock:
            _ref_counts[spark] -= 1
            if not _ref_counts[spark]:
                del _ref_counts[spark]
                spark.conf.set(MAX_OPEN_FILES_KEY, _previous_settings.pop(spark))
