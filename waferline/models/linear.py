"""Linear models over the array column `factors`, fitted with Spark ML."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from waferline.operators.joins import union_by_name
from waferline.schemas import DOUBLE, TEXT, struct
from waferline.scratch import materialize, create_scratch_dir
from waferline.sources.tables import create_small_df

# Limit the feature count, because the model coefficients are sent to every task.
MAX_FACTORS = 1_000_000

# Maximum feature count for Spark ML's single-pass normal equation solver; L-BFGS is used above it.
_NORMAL_EQUATION_LIMIT = 4096


def _fit_encoder(train_df: DataFrame) -> CountVectorizerModel:
    """Build a multi-hot encoder for the training factors, with a deterministic vocabulary order."""
    factor_rows = train_df.select(F.explode("factors")).distinct().take(MAX_FACTORS + 1)
    if len(factor_rows) > MAX_FACTORS:
        raise ValueError(
            f"More than {MAX_FACTORS} different factors; are the tool ids valid?"
        )
    vocabulary = sorted(row[0] for row in factor_rows) or [""]
    return CountVectorizerModel.from_vocabulary(
        vocabulary, "factors", "features", binary=True
    )


@dataclass(frozen=True)
class AdditiveModel:
    """Linear model that predicts the target mean plus the effect of each factor present."""

    mean: float
    encoder: CountVectorizerModel
    regression: LinearRegressionModel

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        scored_df = self.regression.transform(self.encoder.transform(df))
        return scored_df.select(
            *df.columns, (F.col("prediction") + self.mean).alias(output)
        )

    def with_effects(self, df: DataFrame) -> DataFrame:
        """Add an `effect` column with the fitted coefficient of each row's `factor`."""
        effects = zip(
            self.encoder.vocabulary, self.regression.coefficients.toArray(), strict=True
        )
        schema = struct(factor=TEXT, effect=DOUBLE)
        return df.join(create_small_df(df.sparkSession, effects, schema), "factor")


def fit_ridge(train_df: DataFrame, target_col: str, penalty: float) -> AdditiveModel:
    """Fit a ridge regression on the mean-centred target.

    Minimises the sum of squared errors plus `penalty` times the sum of squared coefficients.
    If the training set is empty, the mean and all predictions are null.
    """
    count, mean, variance = train_df.agg(
        F.count("*"), F.avg(target_col), F.var_pop(target_col)
    ).first()
    encoder = _fit_encoder(train_df)

    # Spark ML ignores constant features and cannot fit a constant label. Two dummy rows with no
    # factors guarantee non-zero variance, and their residuals do not depend on the coefficients.
    dummy_df = train_df.sparkSession.range(-1, 2, 2, 1).select(
        F.array().cast("array<string>").alias("factors"),
        F.col("id").cast("double").alias("label"),
    )
    padded_df = union_by_name(
        train_df.select("factors", (F.col(target_col) - mean).alias("label")), dummy_df
    )

    # Rescale the penalty: Spark ML averages the loss and divides regParam by the label's stddev.
    use_normal_solver = len(encoder.vocabulary) <= _NORMAL_EQUATION_LIMIT
    sum_squares = count * (variance or 0.0) + 2
    num_rows = count + 2
    label_stddev = (
        sum_squares / (num_rows if use_normal_solver else num_rows - 1)
    ) ** 0.5
    regression = LinearRegression(
        regParam=penalty * label_stddev / num_rows,
        fitIntercept=False,
        standardization=False,
        solver="normal" if use_normal_solver else "l-bfgs",
        maxIter=1000,
        tol=1e-14,
    )
    return AdditiveModel(mean, encoder, regression.fit(encoder.transform(padded_df)))


def predict_class_probabilities(
    train_df: DataFrame, df: DataFrame, num_classes: int, penalty: float
) -> DataFrame:
    """Fit a logistic regression on `train_df` and add a `probabilities` array column to `df`.

    `label` must be a zero-based class index. With fewer than two distinct labels, every row gets
    the Laplace-smoothed class priors.
    """
    # Most training rows are duplicates, so fit on distinct examples weighted by their count.
    weighted_df = materialize(train_df.groupBy("factors", "label").count())
    label_counts = dict(weighted_df.groupBy("label").sum("count").take(num_classes))
    num_rows = sum(label_counts.values())
    if len(label_counts) < 2:
        priors = [
            (label_counts.get(label, 0) + 1) / (num_rows + num_classes)
            for label in range(num_classes)
        ]
        return df.withColumn("probabilities", F.lit(priors).cast("array<double>"))

    encoder = _fit_encoder(weighted_df)
    classifier = LogisticRegression(
        weightCol="count",
        regParam=penalty / num_rows,
        standardization=False,
        maxIter=50,
    )
    model = classifier.fit(encoder.transform(weighted_df))
    # A newly fitted binary model references its session, which is not serializable once a query
    # has been observed in it. Saving and reloading the model drops that reference.
    path = f"{create_scratch_dir(df.sparkSession, 'model')}/classifier"
    model.save(path)
    scored_df = LogisticRegressionModel.load(path).transform(encoder.transform(df))
    return scored_df.select(
        *df.columns, vector_to_array("probability").alias("probabilities")
    )
