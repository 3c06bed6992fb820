"""Tokenize a corpus into a directory of shards and read the documents back.

Each task encodes one doc_id range into one file in the format defined in `token_shards`. The
`manifest` table in the same directory is written last, so it also marks the corpus as complete. It
lists the shards in order, with the global token and sequence offset of each.
"""

import json
import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from waferline.llm.pieces import (
    PieceCache,
    split_texts,
    build_split_table,
    read_definition,
)
from waferline.llm.rows import as_id, as_text
from waferline.llm.tasks import Batches, cache_per_worker, iter_records, text_slices
from waferline.llm.token_shards import TokenRun, TokenShard, write_shard
from waferline.schemas import BIGINT, TEXT, struct
from waferline.session import get_shuffle_partitions
from waferline.sources import files
from waferline.sources.store import Store, atomic_output
from waferline.sources.tables import create_small_df

MANIFEST_SCHEMA = struct(
    file=TEXT,
    n_documents=BIGINT,
    n_tokens=BIGINT,
    n_sequences=BIGINT,
    first_token=BIGINT,
    first_sequence=BIGINT,
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_file: str,
    *,
    end_id: int,
    sequence_length: int = 2048,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize documents in ascending doc_id order into the empty `folder`; return the manifest.

    The end-of-document token `end_id` is appended to every document, so null or empty text
    produces only that token. Long documents span multiple sequences. Token IDs are stored as
    uint16 if the vocabulary fits, otherwise as uint32.

    Duplicate rows are kept. Ties on doc_id are broken by text hash, and null doc_ids sort last.
    Other columns are ignored. Empty input produces an empty manifest and no shards. At most
    `shards` files are written, defaulting to the session's shuffle partition count.
    """
    if sequence_length < 1 or end_id < 0:
        raise ValueError("sequence_length must be positive and end_id not negative")
    spark = docs.sparkSession
    encoder = cache_per_worker(
        spark, partial(Encoder, end_id=end_id), read_definition(tokenizer_file)
    )
    uri = files.create_output_dir(spark, folder)

    # The last key acts as a salt: heavily duplicated rows can span shards, with order unchanged.
    sort_keys = [F.col("doc_id").asc_nulls_last(), "text_hash", "origin"]
    keyed_docs = docs.select(as_id("doc_id"), as_text("text")).withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    shard_stats = (
        keyed_docs.repartitionByRange(
            shards or get_shuffle_partitions(spark), *sort_keys
        )
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(
            partial(
                _write_partition, Store.of(spark, uri), uri, encoder, sequence_length
            ),
            "shard int, file string, n_documents bigint, n_tokens bigint",
        )
    )

    entries, first_token, first_sequence = [], 0, 0
    for _, file, n_documents, n_tokens in sorted(shard_stats.collect()):
        n_sequences = -(-n_tokens // sequence_length)
        entries.append(
            (file, n_documents, n_tokens, n_sequences, first_token, first_sequence)
        )
        first_token = first_token + n_tokens
        first_sequence = first_sequence + n_sequences
    create_small_df(spark, entries, MANIFEST_SCHEMA).coalesce(1).write.parquet(
        f"{folder}/manifest"
    )
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per stored document, with doc_id, start, n_tokens and ids.

    `start` is the document's global token offset, excluding padding. `ids` holds its token IDs,
    including the end-of-document token, as little-endian unsigned 32-bit integers.
    """
    manifest = read_manifest(spark, folder)
    uri = files.qualify_uri(spark, folder)
    return manifest.repartition(max(1, manifest.count())).mapInArrow(
        partial(_read_shards, Store.of(spark, uri), uri),
        "doc_id bigint, start bigint, n_tokens bigint, ids binary",
    )


class Encoder:
    """Tokenizes Arrow text arrays on a worker, caching the token IDs of each distinct piece."""

    def __init__(self, source: str, end_id: int) -> None:
        # Spark allocates one core per task, so disable the tokenizer's own thread pool.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(source)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        max_token_id = max(end_id, *self._tokenizer.get_vocab().values())
        self.id_type = pa.uint16() if max_token_id < 1 << 16 else pa.uint32()
        self._cuts = build_split_table(json.loads(source))
        self._memo = PieceCache(self._encode_pieces, pa.list_(self.id_type))

    def encode(self, doc_ids: pa.Array, texts: pa.Array) -> Iterator[TokenRun]:
        for row_slice in text_slices(texts):
            pieces, piece_offsets = split_texts(texts[row_slice], self._cuts)
            encoded = self._memo(pieces)
            end_offsets = encoded.offsets.to_numpy()[piece_offsets[1:]]
            ids = np.insert(encoded.flatten().to_numpy(), end_offsets, self._end_id)
            is_end = np.zeros(len(ids), bool)
            is_end[end_offsets + np.arange(len(end_offsets))] = True
            yield TokenRun(ids, is_end, doc_ids[row_slice])

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]


def _write_partition(
    store: Store,
    folder: str,
    encoder: Callable[[], Encoder],
    length: int,
    batches: Batches,
) -> Batches:
    """Write one shard, named by partition ID so that a retried task overwrites its own output."""
    runs = (
        run
        for batch in batches
        for run in encoder().encode(batch["doc_id"], batch["text"])
    )
    first_run = next(runs, None)
    if first_run is None:
        return
    shard_id = TaskContext.get().partitionId()
    file_name = f"shard-{shard_id:06d}.arrow"
    fs, root = store.locate(folder)
    with atomic_output(fs, f"{root}/{file_name}") as sink:
        n_documents, n_tokens = write_shard(
            sink, chain([first_run], runs), encoder().id_type, length
        )
    yield pa.record_batch(
        {
            "shard": pa.array([shard_id], pa.int32()),
            "file": [file_name],
            "n_documents": [n_documents],
            "n_tokens": [n_tokens],
        }
    )


def _read_shards(store: Store, folder: str, batches: Batches) -> Batches:
    fs, root = store.locate(folder)
    for entry in iter_records(batches):
        global_offset = entry["first_token"]
        with fs.open_input_file(f"{root}/{entry['file']}") as source:
            for doc_ids, ids in TokenShard(source).documents():
                offsets = ids.offsets.to_numpy()
                ids_u32 = ids.flatten().to_numpy().astype("<u4")
                buffers = [
                    None,
                    pa.py_buffer(offsets * ids_u32.itemsize),
                    pa.py_buffer(ids_u32),
                ]
                packed_ids = pa.Array.from_buffers(pa.large_binary(), len(ids), buffers)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": global_offset + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": packed_ids.cast(pa.binary()),
                    }
                )
                global_offset += int(offsets[-1])
