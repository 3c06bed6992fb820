import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from waferline.llm import queries
from waferline.llm.mixing import MixConfig, choose_exponent, mix_sources, source_weights
from waferline.schemas import BIGINT, TEXT, struct
from waferline.sources.tables import create_small_df

DOC_SIZES_SCHEMA = struct(doc_id=BIGINT, source=TEXT, n_tokens=BIGINT)
SIZES = np.array([10.0, 100.0, 5000.0])
COUNTS = np.array([3.0, 1.0, 1.0])


def reference_weights(exponent: float) -> np.ndarray:
    powers = np.repeat(SIZES, COUNTS.astype(int)) ** exponent
    return powers / powers.sum()


def entropy(weights) -> float:
    probabilities = np.array(list(weights)) / sum(weights)
    return -(probabilities * np.log2(probabilities)).sum()


def test_exponent_achieves_target_entropy():
    exponent = choose_exponent(
        SIZES, COUNTS, 100, MixConfig(entropy_bits=1.5, max_epochs=99)
    )
    assert entropy(reference_weights(exponent)) == pytest.approx(1.5)


def test_max_epochs_takes_precedence_over_target_entropy():
    exponent = choose_exponent(
        SIZES, COUNTS, 5130, MixConfig(entropy_bits=2.3, max_epochs=3)
    )
    assert reference_weights(exponent)[0] * 5130 / 10 == pytest.approx(3)


def test_infeasible_targets_clamp_exponent_or_raise():
    assert choose_exponent(SIZES, COUNTS, 10, MixConfig(entropy_bits=9)) == 0
    assert choose_exponent(SIZES, COUNTS, 10, MixConfig(entropy_bits=0)) == 1
    with pytest.raises(ValueError, match="epochs"):
        choose_exponent(SIZES, COUNTS, 5130 * 5, MixConfig())


def test_token_budgets_are_filled_by_block_shuffled_epochs(spark):
    rng = random.Random(1)
    sources = ["hot"] * 3000 + ["small"] * 300 + [None] * 500
    rows = [
        (doc_id, source, rng.randint(1, 50)) for doc_id, source in enumerate(sources)
    ]
    docs = create_small_df(spark, rows, DOC_SIZES_SCHEMA)
    config = MixConfig(block_tokens=400)
    mixed = mix_sources(docs, config)
    samples = sorted(
        corpus.records(mixed), key=lambda row: (row["position"], row["doc_id"])
    )

    for plan in corpus.records(source_weights(docs, config)):
        source_samples = [row for row in samples if row["source"] == plan["source"]]
        assert 0 <= plan["budget"] - sum(row["n_tokens"] for row in source_samples) < 50
        first_half_tokens = sum(
            row["n_tokens"] for row in source_samples if row["position"] < 0.5
        )
        assert first_half_tokens == pytest.approx(plan["budget"] / 2, rel=0.15)
        epochs = defaultdict(list)
        for sample in source_samples:
            epochs[sample["epoch"]].append(sample["doc_id"])
        *full_epochs, last_epoch = epochs.values()
        doc_ids = [row[0] for row in rows if row[1] == plan["source"]]
        assert list(epochs) == list(range(plan["budget"] // plan["tokens"] + 1))
        assert all(sorted(order) == doc_ids for order in full_epochs) and len(
            set(last_epoch)
        ) == len(last_epoch)
        assert len({tuple(order[:40]) for order in epochs.values()}) == len(epochs)

    assert_rows_equal(mix_sources(docs.repartition(5), config), collect_rows(mixed))


def test_preserves_input_columns_for_edge_case_rows(spark):
    rows = [
        (1, "a", 5),
        (1, "a", 5),
        (None, None, 10**12),
        (2, "none", None),
        (3, "none", 0),
    ]
    docs = corpus.with_conflicting_columns(
        create_small_df(spark, rows, DOC_SIZES_SCHEMA)
    )
    mixed = mix_sources(docs, MixConfig(entropy_bits=0, budget=2 * (10**12 + 10)))
    replaced_cols = ("weight", "Epoch", "position")
    preserved_cols = [name for name in docs.columns if name not in replaced_cols]
    assert mixed.columns == [*preserved_cols, "weight", "epoch", "position"]
    expected = [
        (*row, "my row", "my lot", epoch) for row in rows[:3] for epoch in (0, 1)
    ]
    assert_rows_equal(
        mixed.select(*DOC_SIZES_SCHEMA.names, "row", "lot", "epoch"), expected
    )


def test_rebalances_sample_sources(spark, sample_dir):
    rows = corpus.read_sample_rows(sample_dir, "documents")
    tokens_before = Counter()
    tokens_after = Counter()
    weights = {}
    encoded = corpus.library_tokenizer().encode_batch([row[1] or "" for row in rows])
    for row, tokens in zip(rows, encoded, strict=True):
        tokens_before[row[3]] += len(tokens)
    for sample in corpus.records(queries.temperature_mix(spark, sample_dir)):
        tokens_after[sample["source"]] += sample["n_tokens"]
        weights[sample["source"]] = sample["weight"]
    target_entropy = 0.25 * entropy(tokens_before.values()) + 0.75 * np.log2(
        len(tokens_before)
    )
    assert entropy(weights.values()) == pytest.approx(target_entropy)
    assert 0.95 * tokens_before.total() < tokens_after.total() <= tokens_before.total()


def test_empty_table(spark):
    assert mix_sources(create_small_df(spark, [], DOC_SIZES_SCHEMA)).isEmpty()
