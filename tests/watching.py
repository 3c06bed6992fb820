"""Helpers for capturing a job's writes and their physical plans at write time."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from typing import NamedTuple
from unittest.mock import patch

from pyspark.sql import DataFrame, DataFrameWriter


class Write(NamedTuple):
    path: str
    plan: str
    sorts_by_partition: bool


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def parse_shuffles(plan: str) -> list[str]:
    """Return the keys and partition count of each shuffle, starting with the final one."""
    return re.findall(r"Exchange \w+partitioning\((.*)\), [A-Z_]+", plan)


def max_folders_per_task(root: Path) -> int:
    """Return the maximum number of folders under `root` that a single task wrote CSV files to."""
    task_folders = {
        (part_file.name.split("-")[1], part_file.parent)
        for part_file in root.rglob("part-*.csv")
    }
    return max(Counter(task for task, _ in task_folders).values())


@contextmanager
def watched_writes() -> Iterator[list[Write]]:
    writes = []

    def make_spy(write_method):
        def wrapper(writer: DataFrameWriter, path: str, *args, **kwargs):
            max_writers = writer._spark.conf.get(
                "spark.sql.maxConcurrentOutputFileWriters"
            )
            writes.append(
                Write(path, get_executed_plan(writer._df), max_writers == "0")
            )
            return write_method(writer, path, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for method_name in ("save", "parquet"):
            spy = make_spy(getattr(DataFrameWriter, method_name))
            patches.enter_context(patch.object(DataFrameWriter, method_name, spy))
        yield writes
