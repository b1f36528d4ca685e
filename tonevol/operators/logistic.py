"""L2-regularised logistic regression, used as a linear baseline for the boosted trees."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.functions.moments import has_variation
from tonevol.operators.direction import LABEL, get_model_features, split_sizes
from tonevol.operators.frames import melt
from tonevol.operators.roc import roc_auc
from tonevol.runtime import concurrently

# L2 regularisation strength: the objective is mean log loss + PENALTY * sum of squared coefficients.
PENALTY = 0.0005
# The penalty keeps the coefficients within TOLERANCE / (2 * PENALTY) of the optimum.
TOLERANCE, MAX_ITERATIONS = 2e-7, 500

RESULT_SCHEMA = (
    "model string, n_train bigint, n_test bigint, coefficients array<double>, "
    "train_loss double, test_loss double, test_auc double"
)


def standardize(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Z-score features using training statistics. Features that are constant in training become 0."""
    moments = [
        F.array(F.avg(name), F.when(has_variation(F.col(name)), F.stddev_samp(name)))
        for name in features
    ]
    train_stats = df.filter(F.col("split") == "train").agg(*moments).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(features, train_stats)
        }
    )


def fit_logistic(
    train: DataFrame, features: Sequence[str], penalty: float = PENALTY
) -> list[float]:
    """Minimise the penalised log loss and return the intercept followed by the coefficients."""
    assembled_df = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(train)
    # MLlib scales the L2 term by 1/2, so double regParam to compensate.
    model = LogisticRegression(
        labelCol=LABEL,
        regParam=2 * penalty,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    ).fit(assembled_df)
    return [model.intercept, *model.coefficients.toArray().tolist()]


def _log_odds(features: Sequence[str], coefficients: Sequence[float]) -> Column:
    intercept, *weights = coefficients
    return sum(
        (F.col(name) * weight for name, weight in zip(features, weights)),
        F.lit(intercept),
    )


def fit_logistic_baselines(df: DataFrame) -> DataFrame:
    """Return coefficients, losses and test AUC for models A and B, or no rows if a split lacks a class."""
    spark = df.sparkSession
    sizes = split_sizes(df)
    features = get_model_features(df)
    if not sizes.have_both_classes:
        return spark.createDataFrame([], RESULT_SCHEMA)
    scaled_df = standardize(df, features["B"])
    is_train = F.col("split") == "train"
    fit_tasks = {
        name: partial(fit_logistic, scaled_df.filter(is_train), features[name])
        for name in features
    }
    coefficients = concurrently(spark, fit_tasks)

    logits = {name: _log_odds(features[name], coefficients[name]) for name in features}
    scored_df = melt(
        scaled_df.withColumns(logits),
        list(logits),
        ["split", LABEL],
        "model",
        "log_odds",
    )
    neg_margin = F.when(F.col(LABEL) == 1, -F.col("log_odds")).otherwise(
        F.col("log_odds")
    )
    loss = F.greatest(neg_margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(neg_margin)))
    losses = scored_df.groupBy("model").agg(
        F.avg(F.when(is_train, loss)).alias("train_loss"),
        F.avg(F.when(~is_train, loss)).alias("test_loss"),
    )
    aucs = roc_auc(scored_df.filter(~is_train), LABEL, "log_odds", ["model"])
    model_coefs = F.coalesce(
        *[F.when(F.col("model") == name, F.lit(coefficients[name])) for name in logits]
    )
    return losses.join(aucs, "model").select(
        "model",
        *sizes.columns(),
        model_coefs.alias("coefficients"),
        "train_loss",
        "test_loss",
        F.col("auc").alias("test_auc"),
    )
