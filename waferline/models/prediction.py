"""Supervised models, each with a deterministic train/test split for holdout evaluation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waferline.fab import ANOMALY_SUFFIX, NO_FAILURE
from waferline.functions import naming
from waferline.functions.numbers import clamp
from waferline.models.factors import symptoms, wafer_factors, with_factor_sets
from waferline.models.linear import predict_class_probabilities, fit_ridge
from waferline.operators.joins import drop_null_rows
from waferline.operators.measurements import WAFER_TOOL_KEY
from waferline.operators.pilot import unpivot_samples
from waferline.operators.results import REASON_COLUMN, wafer_yields
from waferline.scratch import materialize

# Round outputs for reproducibility: distributed floating-point sums vary slightly between runs.
_ROUND_DIGITS = 6


def is_test_wafer() -> Column:
    return F.right("wafer_id", F.lit(1)).isin("3", "7")


def predict_yield(
    readings: DataFrame, logs: DataFrame, results: DataFrame, penalty: float = 5.0
) -> DataFrame:
    """Predict the yield of each wafer with a yield result, using only its steps and readings."""
    wafers = wafer_yields(results).select(
        "wafer_id",
        is_test_wafer().alias("is_test"),
        F.col("wafer_yield").alias("actual_yield"),
    )
    features_df = materialize(
        with_factor_sets(wafers, wafer_factors(readings, logs), ["wafer_id"])
    )
    model = fit_ridge(features_df.filter(~F.col("is_test")), "actual_yield", penalty)
    predicted_yield = F.round(
        clamp(F.col("estimate"), 0.0, 100.0), _ROUND_DIGITS
    ).alias("predicted_yield")
    return model.predict(features_df, "estimate").select(
        *wafers.columns, predicted_yield
    )


def classify_failures(
    readings: DataFrame, logs: DataFrame, results: DataFrame, penalty: float = 0.5
) -> DataFrame:
    """Predict whether each wafer fails, and at which step, from its sensor and step features."""
    is_anomaly = F.col(REASON_COLUMN).endswith(ANOMALY_SUFFIX)
    actual_reason = F.coalesce(
        F.min(F.when(is_anomaly, F.col(REASON_COLUMN))), F.lit(NO_FAILURE)
    )
    wafers = (
        drop_null_rows(results, "wafer_id")
        .filter(is_anomaly | (F.col(REASON_COLUMN) == NO_FAILURE))
        .groupBy("wafer_id", is_test_wafer().alias("is_test"))
        .agg(actual_reason.alias("actual_reason"))
    )
    factors = wafer_factors(readings, logs).filter(F.col("kind").isin("sensor", "step"))
    features_df = materialize(with_factor_sets(wafers, factors, ["wafer_id"]))
    train_df = features_df.filter(~F.col("is_test"))

    reason_counts = (
        train_df.groupBy("actual_reason")
        .count()
        .orderBy(F.desc("count"), "actual_reason")
    )
    class_names = [row.actual_reason for row in reason_counts.collect()]
    reasons = F.lit(class_names).cast("array<string>")
    labelled_df = train_df.withColumn(
        "label", F.array_position(reasons, F.col("actual_reason")) - 1
    )
    scored_df = predict_class_probabilities(
        labelled_df, features_df, len(class_names), penalty
    )
    argmax_position = F.array_position(
        "probabilities", F.array_max("probabilities")
    ).cast("int")
    return scored_df.select(
        *wafers.columns,
        F.try_element_at(reasons, argmax_position).alias("predicted_reason")
    )


def score_steps(
    records: DataFrame, samples: DataFrame, penalty: float = 1.0
) -> DataFrame:
    """Predict each pilot step's fault probability, training on engineer-assigned labels."""
    split_role = (
        F.when(F.col("is_anomaly").isNull(), "unlabelled")
        .when(F.col("slot_no") % 5 == 0, "test")
        .otherwise("train")
    )
    steps = records.withColumns({"role": split_role, "wafer_id": naming.wafer_id()})
    factors = symptoms(unpivot_samples(samples), WAFER_TOOL_KEY).withColumn(
        "factor", F.concat_ws("|", "cause", "grade")
    )
    features_df = materialize(with_factor_sets(steps, factors, WAFER_TOOL_KEY))
    train_df = features_df.filter(F.col("role") == "train")
    labelled_df = train_df.withColumn("label", F.col("is_anomaly").cast("int"))
    score = F.round(F.col("probabilities")[1], _ROUND_DIGITS).alias("score")
    scored_df = predict_class_probabilities(labelled_df, features_df, 2, penalty)
    return scored_df.select("record_id", "role", "is_anomaly", score)
