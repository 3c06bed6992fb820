"""Document quality scoring with an additive model trained on labelled documents.

Features and scores are computed on the executors. Only the feature rows of a bounded training
sample are collected to the driver, and only the model's small lookup tables are sent back.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.llm.additive_model import AdditiveModel, BoostingConfig, fit
from waferline.llm.rows import as_id, as_text, clean_quality_labels
from waferline.llm.text_features import FEATURES, feature_matrix
from waferline.scratch import materialize

SCORE_THRESHOLD = 0.5


@dataclass(frozen=True)
class TrainingConfig:
    """Controls which labelled rows are used for training.

    Each row is assigned to one of `folds` by the CRC-32 of its doc_id as a string. Labels in
    `held_out_fold` are never used, and at most `max_rows` of the rest are sampled by hash.
    """

    max_rows: int = 50_000
    folds: int = 3
    held_out_fold: int = 1
    boosting: BoostingConfig = BoostingConfig()

    def holds_out(self, doc_id: Column) -> Column:
        return (F.crc32(doc_id.cast("string")) % self.folds).eqNullSafe(
            self.held_out_fold
        )


def classify_documents(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return doc_id, held_out, score and predicted (1 if score >= 0.5) for each row of `docs`.

    The score is the probability of label 1 and depends only on the full, untruncated text. Null
    text is scored as empty. Every row is scored, including duplicates; a row with a null doc_id is
    not held out. With no labels all scores are 0.5, and with only one class all are biased towards
    it. Other columns are ignored, and empty input gives an empty result.
    """
    model = train_classifier(docs, labels, config)
    scored = docs.select(
        as_id("doc_id"),
        config.holds_out(as_id("doc_id")).alias("held_out"),
        quality_score(F.col("text"), model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def filter_by_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return the rows that `classify_documents` predicts to be good, with columns unchanged."""
    model = train_classifier(docs, labels, config)
    return docs.filter(quality_score(F.col("text"), model) >= SCORE_THRESHOLD)


def train_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> AdditiveModel:
    """Train a model to predict `labels.quality` from text. It is independent of partitioning."""
    texts = docs.select(as_id("doc_id"), as_text("text"))
    hash_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = materialize(
        clean_quality_labels(labels)
        .filter(~config.holds_out(F.col("doc_id")))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(*hash_order)
        .limit(config.max_rows)
    )
    # The limit bounds the broadcast size. Reapply it because many texts may share a doc_id.
    examples = (
        texts.join(F.broadcast(sampled_labels), "doc_id")
        .select("doc_id", "is_good", _extract_features(F.col("text")).alias("features"))
        .distinct()
        .orderBy(*hash_order, "features")
        .limit(config.max_rows)
        .toArrow()
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    is_good = np.asarray(examples["is_good"], float)
    return fit(features.reshape(-1, len(FEATURES)), is_good, config.boosting)


def quality_score(text: Column, model: AdditiveModel) -> Column:
    """Return the model's predicted probability that the text is of good quality."""

    @F.arrow_udf("double")
    def additive_score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(feature_matrix(texts)))

    return additive_score(text.cast("string"))


def _extract_features(text: Column) -> Column:
    @F.arrow_udf("array<double>")
    def text_features(texts: pa.Array) -> pa.Array:
        offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(offsets, feature_matrix(texts).ravel())

    return text_features(text)
