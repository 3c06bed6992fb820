import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from waferline.llm import queries
from waferline.llm.__main__ import main
from waferline.llm.packing import (
    SHARD_STRIDE,
    PackingConfig,
    best_fit,
    fill_sequences,
    pack_documents,
)
from waferline.llm.token_files import read_token_files
from waferline.schemas import BIGINT, TEXT, struct
from waferline.sources.tables import create_small_df

PACKING_INPUT_SCHEMA = struct(
    doc_id=BIGINT, source=TEXT, cluster=BIGINT, n_tokens=BIGINT
)


def satisfies_constraints(items: list[tuple], config: PackingConfig) -> bool:
    lengths, sources, clusters = zip(*items, strict=True)
    non_null_clusters = [cluster for cluster in clusters if cluster is not None]
    return (
        sum(lengths) <= config.capacity
        and len(non_null_clusters) == len(set(non_null_clusters))
        and len(set(sources)) <= config.max_sources
        and not any(set(pair) <= set(sources) for pair in config.kept_apart)
    )


def validate_and_group_sequences(
    pieces: list[dict], config: PackingConfig
) -> dict[int, list[dict]]:
    """Group pieces by sequence, asserting each sequence is contiguous and meets the constraints."""
    sequences = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: piece["sequence_offset"] or 0):
        assert (piece["sequence_id"] is None) == (piece["length"] == 0)
        if piece["length"]:
            preceding_pieces = sequences[piece["sequence_id"]]
            assert piece["sequence_offset"] == sum(
                p["length"] for p in preceding_pieces
            )
            preceding_pieces.append(piece)
    for sequence in sequences.values():
        items = [(p["length"], p["source"], p["cluster"]) for p in sequence]
        assert satisfies_constraints(items, config)
    return sequences


@pytest.mark.parametrize("seed", range(5))
def test_best_fit_assigns_each_piece_to_fullest_compatible_bin(seed):
    rng = random.Random(seed)
    config = PackingConfig(
        capacity=40, max_sources=2, kept_apart=[("a", "b"), ("c", "absent")]
    )
    sources = ["a", "b", "c", None]
    items = [
        (rng.randint(1, 25), rng.choice(sources), rng.choice([i // 6, None]))
        for i in range(300)
    ]
    bins, expected = [], {}
    for i in sorted(range(len(items)), key=lambda i: -items[i][0]):
        bins += [] if [] in bins else [[]]
        candidates = [
            n
            for n, packed in enumerate(bins)
            if satisfies_constraints([*packed, items[i]], config)
        ]
        bin_loads = {
            bin_id: sum(length for length, *_ in bins[bin_id]) for bin_id in candidates
        }
        best_bin = max(bin_loads, key=bin_loads.get)
        expected[i] = best_bin, bin_loads[best_bin]
        bins[best_bin].append(items[i])
    assert dict(enumerate(best_fit(*zip(*items, strict=True), config))) == expected


def test_packs_each_token_once_for_edge_case_rows(spark):
    rows = [(1, "a", 1, 25), (1, "a", 1, 25), (2, None, None, 5), (None, "b", None, 5)]
    rows += [(3, "a", 3, 0), (4, "a", 4, None), (5, "b", 5, 10), (6, "b", 6, 700_001)]
    config = PackingConfig(capacity=10)
    items = corpus.with_conflicting_columns(
        create_small_df(spark, rows, PACKING_INPUT_SCHEMA)
    )
    pieces = corpus.records(pack_documents(items, config))
    validate_and_group_sequences(pieces, config)
    expected = [
        (row[0], rows[:i].count(row), start, min(10, (row[3] or 0) - start))
        for i, row in enumerate(rows)
        for start in range(0, row[3] or 1, 10)
    ]
    actual = [(p["doc_id"], p["copy"], p["doc_offset"], p["length"]) for p in pieces]
    assert Counter(actual) == Counter(expected)


def test_hot_key_is_spread_across_shards_and_plan_is_deterministic(spark):
    rng = random.Random(0)
    rows = [(0, "hot", 0, 3)] * 2000 + [
        (n, "s", n, rng.randint(20, 90)) for n in range(1, 4001)
    ]
    config = PackingConfig(capacity=100, shard_pieces=1000)
    items = create_small_df(spark, rows, PACKING_INPUT_SCHEMA)
    plan = pack_documents(items, config)
    pieces = corpus.records(plan)
    assert (
        max(Counter(p["sequence_id"] // SHARD_STRIDE for p in pieces).values()) < 1200
    )
    assert sum(row[3] for row in rows) > 0.88 * 100 * len(
        validate_and_group_sequences(pieces, config)
    )
    assert_rows_equal(pack_documents(items.repartition(3), config), collect_rows(plan))


def test_packs_sample_documents_efficiently(spark, sample_dir):
    pieces = corpus.records(queries.packed_sequences(spark, sample_dir))
    texts = [row[1] or "" for row in corpus.read_sample_rows(sample_dir, "documents")]
    n_tokens = sum(map(len, corpus.library_tokenizer().encode_batch(texts)))
    assert sum(p["length"] for p in pieces) == n_tokens

    # Allow extra sequences: the smallest documents are packed last and limited by max_sources.
    config = PackingConfig()
    extra_sequences = len({p["source"] for p in pieces}) / config.max_sources
    assert (
        len(validate_and_group_sequences(pieces, config))
        <= n_tokens / config.capacity + 1 + extra_sequences
    )


def test_fills_sequences_from_token_files_written_by_cli(spark, tmp_path):
    rows = [
        corpus.make_doc(doc_id, corpus.generate_text(doc_id, 3 * doc_id))
        for doc_id in range(20)
    ]
    docs = corpus.documents(spark, rows)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    main(["token_file_round_trip", str(tmp_path), str(tmp_path)])
    tokens = read_token_files(spark, f"{tmp_path}/tokens")

    config = PackingConfig(capacity=64)
    plan = pack_documents(queries.build_packing_items(docs.union(docs)), config)
    token_ids = [
        enc.ids
        for enc in corpus.library_tokenizer().encode_batch([row[1] for row in rows])
    ]
    sequence_bytes = dict(
        collect_rows(fill_sequences(plan, tokens).select("sequence_id", "ids"))
    )
    for sequence_id, pieces in validate_and_group_sequences(
        corpus.records(plan), config
    ).items():
        token_slices = [
            token_ids[p["doc_id"]][p["doc_offset"] :][: p["length"]] for p in pieces
        ]
        assert np.frombuffer(sequence_bytes[sequence_id], "<u4").tolist() == sum(
            token_slices, []
        )
    with pytest.raises(Exception, match="document 7 are missing"):
        fill_sequences(plan, tokens.filter("doc_id <> 7")).collect()


def test_empty_table(spark):
    assert pack_documents(create_small_df(spark, [], PACKING_INPUT_SCHEMA)).isEmpty()
