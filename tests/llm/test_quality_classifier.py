from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa

from tests.comparison import assert_rows_equal, collect_rows
from tests.llm import corpus
from tests.llm.corpus import make_doc, documents, junk, make_labels_df, generate_text
from waferline.llm import quality_classifier, queries
from waferline.llm.additive_model import BoostingConfig, fit
from waferline.llm.quality_classifier import TrainingConfig, classify_documents
from waferline.llm.text_features import feature_matrix

LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 340)]
LABELLED = [
    make_doc(doc_id, generate_text(doc_id) if is_good else junk(doc_id))
    for doc_id, is_good in LABELS
]


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and crc32(str(doc_id).encode()) % 3 == 1


def test_pairwise_terms_learn_feature_interactions():
    features = np.random.default_rng(0).uniform(-1, 1, (6000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def accuracy(model) -> float:
        return np.mean((model.probabilities(features[4000:]) >= 0.5) == labels[4000:])

    pairwise_model = fit(features[:4000], labels[:4000], BoostingConfig(pairs=1))
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (4,), (1, 3)]
    assert accuracy(pairwise_model) > 0.95
    assert accuracy(fit(features[:4000], labels[:4000], BoostingConfig(pairs=0))) < 0.6


def test_univariate_terms_recover_nonlinear_effects():
    rng = np.random.default_rng(1)
    features = rng.uniform(-2, 2, (20_000, 2))
    true_probabilities = 1 / (
        1 + np.exp(-(features[:, 0] ** 2 - 1 + np.sin(2 * features[:, 1])))
    )
    model = fit(features, (rng.random(20_000) < true_probabilities).astype(float))
    assert np.abs(model.probabilities(features) - true_probabilities).mean() < 0.04


def test_error_rates_are_low_on_held_out_sample_documents(spark, sample_dir):
    labels = {row[0]: row[1] for row in corpus.read_sample_rows(sample_dir, "labels")}
    scored = collect_rows(queries.quality_scores(spark, sample_dir))
    assert len(scored) == len(corpus.read_sample_rows(sample_dir, "documents"))
    confusion = Counter(
        (labels.get(row[0]), row[3]) for row in scored if is_held_out(row[0])
    )
    assert (
        confusion[1, 0] <= 0.03 * confusion[1, 1]
        and confusion[0, 1] <= 0.15 * confusion[0, 0]
    )


def test_edge_case_document_scores_depend_only_on_text(spark):
    rows = (
        LABELLED
        + corpus.make_edge_case_docs()
        + [make_doc(900, junk(900), "xx", "elsewhere")]
    )
    docs = corpus.with_conflicting_columns(documents(spark, rows))
    labels = make_labels_df(
        spark, LABELS * 2 + [(None, 0), (1, None), (2, 0), (2, 1), (999, 1)]
    )
    model = quality_classifier.train_classifier(documents(spark, LABELLED), labels)
    scores = model.probabilities(
        feature_matrix(pa.array([row[1] for row in rows]))
    ).tolist()
    assert (
        all(0 <= score <= 1 for score in scores)
        and scores[-1] < 0.1 < 0.9 < scores[len(LABELS)]
    )

    scored = list(zip(rows, scores, strict=True))
    expected = [
        (row[0], is_held_out(row[0]), score, int(score >= 0.5)) for row, score in scored
    ]
    assert_rows_equal(classify_documents(docs, labels), expected)
    filtered_rows = corpus.own_rows(
        quality_classifier.filter_by_classifier(docs, labels)
    )
    assert filtered_rows == Counter(row for row, score in scored if score >= 0.5)


def test_scores_are_independent_of_held_out_labels_and_partitioning(spark):
    flipped_labels = [(doc_id, label ^ is_held_out(doc_id)) for doc_id, label in LABELS]
    docs = documents(spark, LABELLED)
    config = TrainingConfig(max_rows=90)
    baseline = classify_documents(docs, make_labels_df(spark, LABELS), config)
    result = classify_documents(
        docs.repartition(3), make_labels_df(spark, flipped_labels), config
    )
    assert sorted(collect_rows(baseline)) == sorted(collect_rows(result))


def test_empty_tables_and_missing_labels(spark):
    assert classify_documents(
        documents(spark, []), make_labels_df(spark, LABELS)
    ).isEmpty()
    unlabelled = classify_documents(
        documents(spark, LABELLED), make_labels_df(spark, [])
    )
    assert set(collect_rows(unlabelled.select("score", "predicted"))) == {(0.5, 1)}
    assert fit(np.eye(3), np.ones(3)).probabilities(np.zeros((1, 3))) > 0.5
