import random
import re
from collections import Counter
from functools import cache
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_doc, documents, generate_text
from waferline.llm import bit_slices, queries, simhash
from waferline.llm.simhash import SimHash
from waferline.schemas import BIGINT, struct
from waferline.sources.tables import create_small_df


@cache
def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        f"{xxh64(' '.join(shingle), seed=42).intdigest():064b}" for shingle in shingles
    ]
    bits = [
        str(int(2 * column.count("1") > len(hashes)))
        for column in zip(*hashes, strict=True)
    ]
    return int("".join(bits) or "0", 2)


def reference_hamming_pairs(
    values: list[int], radius: int = 2
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(values)), 2)
    return [(a, b) for a, b in pairs if (values[a] ^ values[b]).bit_count() <= radius]


def reference_components(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [plain_fingerprint(row[1]) for row in rows]
    components = corpus.reference_component_ids(
        ids, reference_hamming_pairs(fingerprints)
    )
    return list(
        zip(ids, [f"{value:016x}" for value in fingerprints], components, strict=True)
    )


def make_clustered_fingerprints(count: int) -> list[int]:
    """Generate distinct fingerprints within Hamming distance 4 of one of three cluster centres."""
    rng = random.Random(count)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_flips = [rng.sample(range(64), rng.randint(0, 4)) for _ in range(count)]
    return list(
        {rng.choice(centres) ^ sum(1 << bit for bit in bits) for bits in bit_flips}
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_bit_sliced_hamming_pairs_match_brute_force_per_bucket(radius):
    fingerprints = make_clustered_fingerprints(400) * 2
    bucket_ends = np.minimum(
        (np.arange(len(fingerprints)) // 450 + 1) * 450, len(fingerprints)
    )
    blocks = bit_slices.find_hamming_pairs(
        np.array(fingerprints, np.uint64), bucket_ends, radius
    )
    actual = [pair for left, right in blocks for pair in zip(left, right, strict=True)]
    assert sorted(actual) == [
        (a, b)
        for a, b in reference_hamming_pairs(fingerprints, radius)
        if b < bucket_ends[a]
    ]


def test_block_scan_exits_early_when_all_lanes_exceed_radius():
    planes = list(bit_slices.bit_planes(np.full(64, 0b111, np.uint64)))
    planes[bit_slices.PLANES_PER_CHECK :] = [np.zeros(0, np.uint64)] * 56
    query = np.zeros(1, np.uint64)
    lanes = bit_slices.LANE_PREFIX_MASKS[-1:]
    matches, _ = bit_slices.find_lanes_within_radius(
        planes, query, np.zeros(1, int), lanes, radius=2
    )
    assert len(matches) == 0


def test_sample_documents_match_brute_force(spark, sample_dir):
    expected = reference_components(corpus.read_sample_rows(sample_dir, "documents"))
    assert_rows_equal(queries.simhash_components(spark, sample_dir), expected)


def test_edge_case_documents_match_brute_force(spark):
    rows = corpus.make_edge_case_docs()
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    assert_rows_equal(simhash.cluster_near_duplicates(docs), reference_components(rows))


def test_splitting_oversized_buckets_preserves_connected_components(spark, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    fingerprints = make_clustered_fingerprints(600)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_df(
        spark, zip(signed, strict=True), struct(fingerprint=BIGINT)
    )
    edges = collect_rows(
        simhash.build_fingerprint_edges(fingerprints_df, SimHash(max_bucket=24))
    )
    index_pairs = [(signed.index(a), signed.index(b)) for a, b in edges]
    expected = corpus.reference_component_ids(
        signed, reference_hamming_pairs(fingerprints)
    )
    assert corpus.reference_component_ids(signed, index_pairs) == expected


def test_deduplication_keeps_one_full_row_per_component(spark):
    original = generate_text(20, words=3000)
    near_duplicates = [
        make_doc(21, original + " more"),
        make_doc(20, original.replace("B", "b")),
        make_doc(None, original),
    ]
    rows = corpus.make_edge_case_docs() + near_duplicates
    deduplicated_df = simhash.drop_near_duplicates(
        corpus.with_conflicting_columns(documents(spark, rows))
    )
    assignments = zip(rows, reference_components(rows), strict=True)
    expected = Counter(
        {row for row, (doc_id, _, component) in assignments if doc_id == component}
    )
    assert corpus.own_rows(deduplicated_df) == expected
    assert [row[0] for row in near_duplicates if row in expected] == [20]


def test_large_duplicate_group_forms_one_component(spark):
    text_expr = "IF(id % 3 = 0, 'a b c d', CAST(id AS STRING)) AS text"
    components = simhash.cluster_near_duplicates(
        spark.range(30_000).selectExpr("id AS doc_id", text_expr)
    )
    assert collect_rows(
        components.groupBy("component_id").count().filter("count > 1")
    ) == [(0, 10_000)]


def test_empty_tables(spark):
    assert simhash.cluster_near_duplicates(documents(spark, [])).isEmpty()
    assert simhash.drop_near_duplicates(documents(spark, [])).isEmpty()
