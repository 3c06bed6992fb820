"""Read WARC archives of any size in parallel by validating the chain of record boundaries.

A task that starts mid-file cannot distinguish a real record from one embedded in a payload, so
reading takes three steps:

1. Scan each file split for candidate record offsets and the offsets of their successors. Pointer
   jumping within the split finds the exit offset of each candidate chain.
2. Run pointer jumping across splits in Spark to follow the chain from the start of the file. This
   finds each split's true entry offset in O(log n) iterations for a file with n splits.
3. Read only the records reachable from each split's entry offset. False positives are unreachable.
"""

from collections.abc import Callable, Iterator
from functools import partial
from io import BufferedReader
from math import inf
from typing import BinaryIO

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, MapType, StructType

from waferline.llm.tasks import Batches, to_record_batches, iter_records
from waferline.llm.warc_format import (
    CorruptArchiveError,
    candidates,
    http_body,
    parse_records,
)
from waferline.operators.joins import join_aggregates
from waferline.schemas import BIGINT, TEXT, struct
from waferline.scratch import IterationCheckpointer, materialize
from waferline.sources import files
from waferline.sources.store import Store

SPLIT_BYTES = 4 << 20
TASK_BYTES = 128 << 20
READ_BUFFER_BYTES = 1 << 20

CANDIDATE_SCHEMA = struct(offset=BIGINT, successor=BIGINT, exit=BIGINT)
SCANNED_SPLIT_SCHEMA = struct(
    file=TEXT,
    length=BIGINT,
    start=BIGINT,
    end=BIGINT,
    candidates=ArrayType(CANDIDATE_SCHEMA),
)
RECORD_SCHEMA = struct(
    file=TEXT,
    offset=BIGINT,
    record_type=TEXT,
    record_id=TEXT,
    target_uri=TEXT,
    headers=MapType(TEXT, TEXT),
    payload=BinaryType(),
    damage=TEXT,
)


def read_warc(
    spark: SparkSession,
    path: str,
    split_bytes: int = SPLIT_BYTES,
    *,
    report_damage: bool = False,
) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files at `path` as one `RECORD_SCHEMA` row per record.

    Header names are lowercased, and the payload is the block without its HTTP header. If a record
    chain breaks before the end of a file, the read fails with the file name and offset. With
    `report_damage`, the error is reported in a row's `damage` column instead, and all reachable
    records are kept. An empty directory returns no rows. `split_bytes` does not affect the result.
    """
    listing = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{warc,warc.gz}"
    )
    archives = listing.select(F.col("_metadata.file_path").alias("file"), "length")
    total_bytes, max_file_bytes = archives.agg(F.sum("length"), F.max("length")).first()
    n_partitions = max(
        spark.sparkContext.defaultParallelism, (total_bytes or 0) // TASK_BYTES
    )
    store = Store.of(spark, files.qualify_uri(spark, path))

    def map_splits(splits: DataFrame, work: Callable, schema: StructType) -> DataFrame:
        repartitioned = splits.repartition(n_partitions, "file", "start")
        return repartitioned.mapInArrow(
            partial(_run_on_splits, store, work, schema), schema
        )

    split_starts = F.explode(
        F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes))
    )
    splits = archives.withColumn("start", split_starts).withColumn(
        "end", F.least(F.col("start") + split_bytes, "length")
    )
    scanned_splits = materialize(map_splits(splits, _scan_split, SCANNED_SPLIT_SCHEMA))
    n_iterations = (((max_file_bytes or 1) - 1) // split_bytes).bit_length()
    entries = _reachable_entries(scanned_splits, n_iterations).select(
        "file",
        (F.col("offset") - F.col("offset") % split_bytes).alias("start"),
        "offset",
    )
    read_split = partial(_read_split, report_damage=report_damage)
    return map_splits(
        scanned_splits.join(entries, ["file", "start"]), read_split, RECORD_SCHEMA
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with the `columns` of the response that each revisit refers to.

    The struct is null if the response is missing from `records`. Other record types get their own
    column values. Note that `records` is read twice.
    """
    is_revisit = F.col("record_type") == "revisit"
    responses = (
        records.where(
            (F.col("record_type") == "response") & F.col("record_id").isNotNull()
        )
        .select(
            F.col("record_id").alias("wanted"), F.struct(*columns).alias("original")
        )
        .dropDuplicates(["wanted"])
    )
    revisits = records.where(is_revisit).withColumn(
        "wanted", F.col("headers")["warc-refers-to"]
    )
    others = records.where(~is_revisit.eqNullSafe(True)).withColumn(
        "original", F.struct(*columns)
    )
    return others.unionByName(
        join_aggregates(revisits, responses, ["wanted"]).drop("wanted")
    )


def _reachable_entries(splits: DataFrame, n_iterations: int) -> DataFrame:
    """Return the split entry offsets that are reachable from the start of each file.

    Each pointer-jumping iteration marks the targets of reached entries as reached, then replaces
    every target with its own target. This covers chains of up to `2 ** n_iterations` splits.
    """
    node_key = ["file", "offset"]
    edges = (
        splits.select("file", "length", F.inline("candidates"))
        .where(F.col("exit") < F.col("length"))
        .select(*node_key, F.col("exit").alias("target"))
    )
    file_starts = splits.where(F.col("start") == 0).select(
        "file", F.col("start").alias("offset")
    )
    entries = file_starts.union(edges.select("file", "target")).distinct()

    checkpointer = IterationCheckpointer()
    nodes = checkpointer.store(
        entries.join(edges, node_key, "left").selectExpr("*", "offset = 0 AS reached")
    )
    for _ in range(n_iterations):
        frontier = nodes.where("reached").selectExpr(
            "file", "target AS offset", "true AS arrived"
        )
        next_hops = nodes.selectExpr("file", "offset AS target", "target AS beyond")
        joined = nodes.join(frontier, node_key, "left").join(
            next_hops, ["file", "target"], "left"
        )
        is_reached = F.coalesce("arrived", "reached").alias("reached")
        nodes = checkpointer.store(
            joined.select(*node_key, F.col("beyond").alias("target"), is_reached)
        )
    return nodes.where("reached").select(*node_key)


def _run_on_splits(
    store: Store, work: Callable, schema: StructType, batches: Batches
) -> Batches:
    def iter_rows() -> Iterator[dict]:
        for split in iter_records(batches, at_once=1):
            fs, path = store.locate(split["file"])
            with BufferedReader(fs.open_input_file(path), READ_BUFFER_BYTES) as stream:
                yield from work(stream, split, split["file"].endswith(".gz"))

    return to_record_batches(
        iter_rows(), to_arrow_schema(schema), lambda row: len(row.get("payload", b""))
    )


def _scan_split(stream: BinaryIO, split: dict, compressed: bool) -> Iterator[dict]:
    matches = candidates(stream, split["start"], split["end"], compressed)
    offsets = np.fromiter(matches, np.int64)
    successors = np.fromiter(matches.values(), np.int64)

    # Use pointer jumping to find the last candidate in each chain, which points to itself.
    next_index = np.searchsorted(offsets, successors).clip(max=len(matches) - 1)
    tail_index = np.where(
        offsets[next_index] == successors, next_index, np.arange(len(matches))
    )
    for _ in range(len(matches).bit_length()):
        tail_index = tail_index[tail_index]
    exit_offsets = [
        end if end >= split["end"] else None for end in successors[tail_index].tolist()
    ]
    yield split | {
        "candidates": list(zip(matches, matches.values(), exit_offsets, strict=True))
    }


def _read_split(
    stream: BinaryIO, split: dict, compressed: bool, report_damage: bool
) -> Iterator[dict]:
    successors = {
        candidate["offset"]: candidate["successor"] for candidate in split["candidates"]
    }
    offset = split["offset"]
    while offset < split["end"]:
        location = {"file": split["file"], "offset": offset}
        successor = successors.get(offset, inf)
        try:
            if successor > split["length"]:
                raise CorruptArchiveError("no complete record starts there")
            stream.seek(offset)
            for fields, block in parse_records(stream, successor - offset, compressed):
                yield location | {
                    "record_type": fields.get("warc-type"),
                    "record_id": fields.get("warc-record-id"),
                    "target_uri": fields.get("warc-target-uri"),
                    "headers": fields,
                    "payload": http_body(fields, block),
                }
        except CorruptArchiveError as error:
            message = f"{split['file']} is damaged at byte {offset}: {error}"
            if not report_damage:
                raise CorruptArchiveError(message) from None
            yield location | {"damage": message}
        offset = successor
