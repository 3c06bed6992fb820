"""Best-fit bin packing of documents into training sequences, with conflict constraints.

Documents are split only if they are longer than a sequence. The pieces are hash-partitioned into
shards of a fixed expected size, so a large source or duplicate cluster is spread across all tasks.
Each shard is packed independently, which wastes about one sequence per shard.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Collection, Hashable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.functions.numbers import integer_divide
from waferline.llm.rows import as_id
from waferline.operators.repeats import repeat_rows
from waferline.schemas import BIGINT, struct
from waferline.scratch import materialize

DOCUMENT_COLUMNS = ["doc_id", "source", "cluster", "n_tokens"]
SHARD_STRIDE = 1 << 24
ID_BYTES = 4


@dataclass(frozen=True)
class PackingConfig:
    """Constraints on the contents of a sequence.

    A sequence holds at most `capacity` tokens, at most one piece per duplicate cluster, at most
    `max_sources` sources, and no pair of sources listed in `kept_apart`.
    """

    capacity: int = 4096
    max_sources: int = 4
    kept_apart: Collection[tuple[str, str]] = ()
    shard_pieces: int = 4096

    def __post_init__(self) -> None:
        if (
            min(self.capacity, self.max_sources) < 1
            or not 0 < self.shard_pieces <= 1 << 20
        ):
            raise ValueError(
                "Limits must be positive, and shard_pieces at most 2 ** 20"
            )


@dataclass(slots=True)
class Bin:
    """A sequence being packed, with bitmasks of the sources and clusters it contains."""

    used: int = 0
    sources: int = 0
    clusters: int = 0


def pack_documents(
    docs: DataFrame, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Build a packing plan for rows of doc_id, source, cluster and n_tokens.

    Returns those columns for each piece of a row, plus: `copy`, which numbers duplicate rows, all
    of which are packed; `doc_offset` and `length`, the piece's token range within its document; and
    `sequence_id` and `sequence_offset`, its placement. Sequence ids are unique but not consecutive.

    A row with a zero or null token count gets one empty piece and no sequence. A null source is
    treated as a separate source, a null cluster never conflicts, and doc_id is only passed through.
    Ties for best fit go to the oldest sequence, and the plan is independent of partitioning. Other
    columns are ignored, and empty input gives an empty result.
    """
    n_tokens = F.greatest(as_id("n_tokens"), F.lit(0)).alias("n_tokens")
    source = F.col("source").cast("string").alias("source")
    doc_metadata = docs.select(as_id("doc_id"), source, as_id("cluster"), n_tokens)
    doc_counts = materialize(doc_metadata.groupBy(*DOCUMENT_COLUMNS).count())

    pieces_per_doc = F.greatest(
        integer_divide(F.col("n_tokens") - 1, config.capacity) + 1, F.lit(1)
    )
    total_pieces = (
        doc_counts.agg(F.sum(F.col("count") * pieces_per_doc)).first()[0] or 0
    )
    num_shards = max(1, -(-total_pieces // config.shard_pieces))
    doc_offset = F.col("piece") % pieces_per_doc * config.capacity
    pieces = repeat_rows(doc_counts, F.col("count") * pieces_per_doc, "piece").select(
        *DOCUMENT_COLUMNS,
        integer_divide("piece", pieces_per_doc).alias("copy"),
        doc_offset.alias("doc_offset"),
        F.least(F.col("n_tokens") - doc_offset, F.lit(config.capacity)).alias("length"),
        F.pmod(F.xxhash64(*DOCUMENT_COLUMNS, "piece"), num_shards).alias("shard"),
    )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(shard, config)

    schema = struct(
        *pieces.drop("shard").schema, sequence_id=BIGINT, sequence_offset=BIGINT
    )
    return pieces.groupBy("shard").applyInArrow(pack, schema.toNullable())


def fill_sequences(plan: DataFrame, tokens: DataFrame) -> DataFrame:
    """Assemble each planned sequence_id with its `ids`, and its pieces' `doc_ids` and `lengths`.

    `tokens` has one row per doc_id, with `ids` in the format returned by `read_token_files`; the
    output uses the same format. The job fails if any of a piece's tokens are missing.
    """
    byte_start = F.col("doc_offset") * ID_BYTES + 1
    byte_length = F.col("length") * ID_BYTES
    ids = F.substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    missing_tokens_error = F.raise_error(
        F.format_string("Tokens of document %s are missing", "doc_id")
    )
    validated_ids = (
        F.when(F.length(ids) == byte_length, ids)
        .otherwise(missing_tokens_error)
        .alias("ids")
    )
    piece = F.struct("sequence_offset", "doc_id", "length", validated_ids)
    pieces = F.col("pieces")
    return (
        plan.filter(F.col("length") > 0)
        .join(tokens.select("doc_id", "ids"), "doc_id", "left")
        .groupBy("sequence_id")
        .agg(F.sort_array(F.collect_list(piece)).alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                pieces["ids"], F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
            pieces["doc_id"].alias("doc_ids"),
            pieces["length"].alias("lengths"),
        )
    )


def best_fit(
    lengths: Sequence[int],
    sources: Sequence[Hashable],
    clusters: Sequence[Hashable],
    config: PackingConfig,
) -> list[tuple[int, int] | None]:
    """Return the bin id and offset of each piece, or None for an empty piece.

    Open bins are kept sorted by remaining capacity. A binary search finds the first one with enough
    space, then a linear scan continues until a bin's bitmasks allow the piece.
    """
    cluster_sizes = Counter(
        cluster for cluster, length in zip(clusters, lengths, strict=True) if length > 0
    )
    del cluster_sizes[None]
    cluster_bits = _assign_bitmasks(
        [cluster for cluster, count in cluster_sizes.items() if count > 1]
    )
    source_bits = _assign_bitmasks(list(dict.fromkeys(sources)))
    conflict_masks = dict.fromkeys(source_bits, 0)
    for pair in config.kept_apart:
        for source_a, source_b in (pair, pair[::-1]):
            conflict_masks[source_a] = conflict_masks.get(
                source_a, 0
            ) | source_bits.get(source_b, 0)

    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    placements: list[tuple[int, int] | None] = [None] * len(lengths)
    for piece in _placement_order(
        lengths, [cluster_sizes[cluster] for cluster in clusters], config
    ):
        length, source = lengths[piece], sources[piece]
        source_bit = source_bits[source]
        cluster_bit = cluster_bits.get(clusters[piece], 0)
        for i in range(bisect_left(open_bins, (length, 0)), len(open_bins)):
            target_bin = bins[open_bins[i][1]]
            conflicts = (
                target_bin.clusters & cluster_bit
                or target_bin.sources & conflict_masks[source]
            )
            if (
                not conflicts
                and (target_bin.sources | source_bit).bit_count() <= config.max_sources
            ):
                _, bin_id = open_bins.pop(i)
                break
        else:
            bin_id, target_bin = len(bins), Bin()
            bins.append(target_bin)
        placements[piece] = bin_id, target_bin.used
        target_bin.used += length
        target_bin.sources |= source_bit
        target_bin.clusters |= cluster_bit
        if target_bin.used < config.capacity:
            insort(open_bins, (config.capacity - target_bin.used, bin_id))
    return placements


def _placement_order(
    lengths: Sequence[int], cluster_sizes: Sequence[int], config: PackingConfig
) -> list[int]:
    """Return the indices of non-empty pieces: large clusters first, then by descending length.

    Each piece in a cluster needs a separate bin. If placed after the bins fill up, a large cluster
    would open many new bins that stay nearly empty.
    """
    large_cluster_threshold = max(8, sum(lengths) // config.capacity // 32)
    pieces = [piece for piece, length in enumerate(lengths) if length > 0]
    return sorted(
        pieces,
        key=lambda piece: (
            cluster_sizes[piece] <= large_cluster_threshold,
            -lengths[piece],
        ),
    )


def _assign_bitmasks(values: Sequence[Hashable]) -> dict[Hashable, int]:
    return {value: 1 << position for position, value in enumerate(values)}


def _pack_shard(pieces: pa.Table, config: PackingConfig) -> pa.Table:
    pieces = pieces.sort_by(
        [(name, "ascending") for name in (*DOCUMENT_COLUMNS, "copy", "doc_offset")]
    )
    columns = [pieces[name].to_pylist() for name in ("length", "source", "cluster")]
    placements = best_fit(*columns, config)
    first_id = pieces["shard"][0].as_py() * SHARD_STRIDE
    sequence_ids = [placement and first_id + placement[0] for placement in placements]
    offsets = [placement and placement[1] for placement in placements]
    return (
        pieces.drop_columns("shard")
        .append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
        .append_column("sequence_offset", pa.array(offsets, pa.int64()))
    )
