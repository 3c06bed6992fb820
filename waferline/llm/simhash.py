"""Near-duplicate document detection with SimHash.

Fingerprints are deduplicated first, so exact duplicates take up a single row. They are then
bucketed using the pigeonhole principle: if the bits are split into `max_distance + 1` bands, two
fingerprints within that Hamming distance agree on at least one band. Oversized buckets are split
recursively on their remaining bits, which bounds the bucket size without missing a match. Within a
bucket, fingerprints are compared using the bit-sliced counters in `bit_slices`.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from waferline.llm.bit_slices import BITS, unpack_bits, find_hamming_pairs
from waferline.llm.classes import merge_components, with_component_ids, with_roots
from waferline.llm.rows import as_id, wrap_rows, row_digest, unwrap_rows
from waferline.llm.tasks import Batches, to_utf8_bytes
from waferline.operators.joins import join_aggregates, union_by_name
from waferline.scratch import materialize

BUCKET_KEY = ["mask", "masked"]
ROW_KEY = ["doc_id", "digest"]
WHITE_SPACE = re.compile(rb"[\x20\x09-\x0D]")
WINDOW_BYTES = 1 << 20


@dataclass(frozen=True)
class SimHash:
    """Settings for fingerprinting texts and matching fingerprints.

    Buckets with more than `max_bucket` fingerprints are split. This only affects performance.
    """

    shingle_words: int = 3
    max_distance: int = 2
    seed: int = 42
    max_bucket: int = 4096

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be positive and max_distance not negative"
            )
        if self.max_bucket < 2**self.max_distance:
            raise ValueError(
                "No bucket can be split below 2 ** max_distance fingerprints"
            )


def cluster_near_duplicates(
    docs: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return doc_id, hex fingerprint and component_id for each row of `docs`.

    component_id is the smallest doc_id in the connected component. Null and blank texts have a
    zero fingerprint and are matched normally; long texts are not truncated. Duplicate rows are
    preserved. Rows with a null doc_id are also matched, and component_id is null only if every id
    in the component is null. Other columns are ignored, and empty input returns an empty result.
    """
    components = with_component_ids(_with_component_roots(docs, settings), "doc_id")
    hex_fingerprint = F.lower(F.lpad(F.hex("fingerprint"), BITS // 4, "0"))
    return components.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, settings: SimHash = SimHash()) -> DataFrame:
    """Keep exactly one row per connected component, preserving all input columns.

    The row with the smallest doc_id is kept, with nulls last and ties broken by row hash. Identical
    rows are deduplicated. Texts are matched as in `cluster_near_duplicates`.
    """
    digest = row_digest(docs).alias("digest")
    row_counts = materialize(
        _with_component_roots(docs, settings, digest).groupBy("root", *ROW_KEY).count()
    )
    sort_key = F.struct(F.col("doc_id").isNull().alias("lacks_id"), *ROW_KEY)
    min_keys = row_counts.groupBy("root").agg(F.min(sort_key).alias("first"))
    flagged = join_aggregates(row_counts, min_keys, ["root"]).withColumn(
        "stays", sort_key == F.col("first")
    )

    # List only rows to drop or deduplicate, which avoids shuffling texts when duplicates are rare.
    duplicate_keys = materialize(
        flagged.filter(~F.col("stays") | (F.col("count") > 1)).select(*ROW_KEY, "stays")
    )
    keyed_docs = wrap_rows(docs, as_id("doc_id"), digest)
    deduped = join_aggregates(keyed_docs, duplicate_keys, ROW_KEY, "left_anti")
    keys_to_restore = materialize(duplicate_keys.filter("stays"))
    if not keys_to_restore.isEmpty():
        deduped = deduped.union(
            join_aggregates(
                keyed_docs, keys_to_restore, ROW_KEY, "left_semi"
            ).dropDuplicates(ROW_KEY)
        )
    return unwrap_rows(deduped)


def fingerprint(text: Column, settings: SimHash = SimHash()) -> Column:
    """Compute the SimHash fingerprint of `text` as a bigint.

    Words are split on ASCII whitespace, and only A-Z are lowercased. A bit is set if it is set in
    the XXH64 hash of more than half the shingles. A text shorter than a shingle is hashed as one.
    """

    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _fingerprint(text_bytes.as_py(), settings)
            for text_bytes in to_utf8_bytes(texts)
        ]
        return pa.array(np.array(fingerprints, np.uint64).view(np.int64))

    return simhash(text.cast("string"))


def build_fingerprint_edges(
    fingerprints: DataFrame, settings: SimHash = SimHash()
) -> DataFrame:
    """Return edges that span the connected components, given distinct `fingerprint` values."""
    buckets = _build_bounded_buckets(fingerprints, settings)
    return (
        buckets.repartition(*BUCKET_KEY)
        .sortWithinPartitions(*BUCKET_KEY)
        .select(*BUCKET_KEY, "fingerprint")
        .mapInArrow(
            partial(_find_bucket_edges, settings.max_distance),
            "node bigint, root bigint",
        )
    )


def _with_component_roots(
    docs: DataFrame, settings: SimHash, *passthrough_columns: Column
) -> DataFrame:
    fingerprint_column = fingerprint(F.col("text"), settings).alias("fingerprint")
    doc_fingerprints = materialize(
        docs.select(as_id("doc_id"), *passthrough_columns, fingerprint_column)
    )
    distinct_fingerprints = materialize(
        doc_fingerprints.select("fingerprint").distinct()
    )
    return with_roots(
        doc_fingerprints,
        "fingerprint",
        build_fingerprint_edges(distinct_fingerprints, settings),
    )


def _fingerprint(text: bytes, settings: SimHash) -> int:
    bit_counts = np.zeros(BITS, np.int64)
    shingle_count = 0
    overlap = []
    for chunk in _word_windows(text):
        words = overlap + chunk
        shifted = [words[shift:] for shift in range(settings.shingle_words)]
        shingles = map(b" ".join, zip(*shifted, strict=False))
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(settings.seed)), np.uint64
        )
        bit_counts += unpack_bits(hashes).sum(axis=0, dtype=np.int32)
        shingle_count += len(hashes)
        overlap = words[len(hashes) :]
    if not shingle_count:
        return xxh64_intdigest(b" ".join(overlap), settings.seed) if overlap else 0
    majority_bits = np.packbits(2 * bit_counts > shingle_count, bitorder="little")
    return int.from_bytes(majority_bits.tobytes(), "little")


def _word_windows(text: bytes) -> Iterator[list[bytes]]:
    """Yield the lowercased words in order, in chunks of bounded size."""
    start = 0
    while start < len(text):
        separator = WHITE_SPACE.search(text, start + WINDOW_BYTES)
        end = separator.start() if separator else len(text)
        yield text[start:end].lower().split()
        start = end


def _build_bounded_buckets(fingerprints: DataFrame, settings: SimHash) -> DataFrame:
    """Build buckets of at most `max_bucket` fingerprints so that every matching pair shares one."""
    n_bands = settings.max_distance + 1
    entries = _split_buckets(
        fingerprints.withColumn("mask", _to_signed_bigint(0)), [0], n_bands
    )
    bounded_buckets = []
    while True:
        bucket_sizes = entries.groupBy(*BUCKET_KEY).count()
        oversized = materialize(
            bucket_sizes.filter(F.col("count") > settings.max_bucket)
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        if not masks:
            return union_by_name(*bounded_buckets, entries)
        bounded_buckets.append(entries.join(oversized, BUCKET_KEY, "left_anti"))
        sub_buckets = _split_buckets(
            entries.join(oversized, BUCKET_KEY, "left_semi"), masks, n_bands
        )
        entries = materialize(sub_buckets.distinct())


def _split_buckets(entries: DataFrame, masks: Iterable[int], n_bands: int) -> DataFrame:
    """Explode each fingerprint into one row per band of the bits not yet covered by its mask."""
    map_args = []
    for mask in masks:
        free_bits = [1 << bit for bit in range(BITS) if not mask >> bit & 1]
        child_masks = [
            _to_signed_bigint(mask | sum(free_bits[band::n_bands]))
            for band in range(n_bands)
        ]
        map_args += [_to_signed_bigint(mask), F.array(*child_masks)]
    exploded = entries.select(
        F.explode(F.create_map(*map_args)[F.col("mask")]).alias("mask"), "fingerprint"
    )
    return exploded.withColumn("masked", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _to_signed_bigint(bits: int) -> Column:
    sign_bit = 1 << BITS - 1
    return F.lit((bits + sign_bit) % (1 << BITS) - sign_bit).cast("bigint")


def _find_bucket_edges(radius: int, batches: Batches) -> Batches:
    for fingerprints, bucket_ends in _iter_complete_buckets(batches):
        roots = np.arange(len(fingerprints))
        for left, right in find_hamming_pairs(
            fingerprints.view(np.uint64), bucket_ends, radius
        ):
            merge_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(fingerprints)))
        yield pa.record_batch(
            {"node": fingerprints[non_roots], "root": fingerprints[roots[non_roots]]}
        )


def _iter_complete_buckets(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted entries on bucket boundaries, yielding fingerprints and their bucket ends."""
    buffer = np.empty((0, 3), np.int64)
    for batch in batches:
        buffer = np.vstack(
            [buffer, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        ends = 1 + np.flatnonzero((buffer[1:, :2] != buffer[:-1, :2]).any(axis=1))
        if len(ends):
            yield buffer[: ends[-1], 2].copy(), np.repeat(
                ends, np.diff(ends, prepend=0)
            )
            buffer = buffer[ends[-1] :]
    if len(buffer):
        yield buffer[:, 2].copy(), np.full(len(buffer), len(buffer))
