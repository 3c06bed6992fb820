"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from waferline.sources import files

_releasable_dirs: ContextVar[list[str]] = ContextVar("releasable")


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="waferline-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared directory that is deleted when the application exits."""
    return files.create_temp_dir(spark, get_scratch_root(spark), label)


def resolve_output_dir(spark: SparkSession, parent: str | None, name: str) -> str:
    """Return the path of table `name` under `parent`, falling back to a new scratch directory."""
    return f"{parent}/{name}" if parent else create_scratch_dir(spark, name)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once and return a DataFrame backed by a Parquet copy.

    This truncates the lineage, lets multiple consumers prune columns independently, and gives the
    planner a measured size for deciding whether to use a broadcast join.
    """
    folder = create_scratch_dir(rows.sparkSession, "stage")
    _releasable_dirs.get([]).append(folder)
    return _copy(rows.sparkSession, rows, folder)


@contextmanager
def releasing_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all copies that this thread created with `materialize` inside the block."""
    folders: list[str] = []
    token = _releasable_dirs.set(folders)
    try:
        yield
    finally:
        _releasable_dirs.reset(token)
        for folder in folders:
            files.delete_temp_dir(spark, folder)


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` for the duration of a `with` block, for use in long-running jobs.

    The copy is bound to `spark`. This matters for a micro-batch, whose own session may have
    adaptive query execution, and therefore skew join handling, disabled.
    """
    with files.temporary(spark, get_scratch_root(spark), "stage") as folder:
        yield _copy(spark, rows, folder)


class IterationCheckpointer:
    """Checkpoint each iteration's state to Parquet and delete the previous checkpoint."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        spark = rows.sparkSession
        folder = create_scratch_dir(spark, "state")
        checkpointed = _copy(spark, rows, folder)
        if self._folder:
            files.delete_temp_dir(spark, self._folder)
        self._folder = folder
        return checkpointed


def _copy(spark: SparkSession, rows: DataFrame, folder: str) -> DataFrame:
    rows.write.mode("append").parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)
