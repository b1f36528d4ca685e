"""Test the third hypothesis: sentiment features improve forecasts of volatility direction."""

from collections.abc import Callable, Sequence
from functools import cached_property, partial

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.functions.labels import market_regime
from tonevol.operators import boosting
from tonevol.operators.bootstrap import bootstrap_auc_difference
from tonevol.operators.direction import (
    LABEL,
    SplitSizes,
    majority_accuracy,
    get_model_features,
    split_sizes,
)
from tonevol.operators.distributions import exact_median
from tonevol.operators.frames import join_group_stats, melt, select_existing_columns
from tonevol.operators.roc import roc_auc, roc_curve
from tonevol.runtime import concurrently, materialize

MIN_REGIME_ROWS = 20
# A feature counts as sentiment if its name contains one of these.
SENTIMENT_FEATURE_KEYWORDS = ("sentiment", "fear", "poly", "neg", "pos")


def with_regime(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``regime`` by splitting each group at its exact median ``vix``.

    Assumes a small number of groups. ``regime`` is null if there is no ``vix`` column.
    """
    if "vix" not in df.columns:
        return df.withColumn("regime", F.lit(None).cast("string"))
    with_median_df = join_group_stats(df, F.broadcast(exact_median(df, "vix", by)), by)
    return with_median_df.withColumn(
        "regime", market_regime(F.col("vix"), F.col("median"))
    ).drop("median")


class DirectionForecast:
    """Train and evaluate the market-only model A and the full model B on a feature table with a ``split``.

    ``fit`` trains a model from training rows and feature names, and is called lazily when a report
    first needs that model. If a report needs both, ``fit_together`` trains the same models from both
    feature sets in one call. Predictions and their metrics are computed on the test split.
    """

    def __init__(
        self,
        df: DataFrame,
        fit: Callable[
            [DataFrame, Sequence[str]], PipelineModel
        ] = boosting.train_classifier,
        fit_together: (
            Callable[[DataFrame, Sequence[Sequence[str]]], list[PipelineModel]] | None
        ) = None,
    ) -> None:
        self._spark = df.sparkSession
        self._table = df
        self._fit = fit
        self._fit_together = fit_together
        self._fitted: dict[str, PipelineModel] = {}
        self._splits = {
            name: df.filter(F.col("split") == name) for name in ("train", "test")
        }
        self.features = get_model_features(df)

    @cached_property
    def sizes(self) -> SplitSizes:
        """The sizes of both splits. Computed lazily, as most reports do not need this table scan."""
        return split_sizes(self._table)

    def model(self, name: str) -> PipelineModel:
        """Return model 'A' or 'B', training it on first use."""
        if name not in self._fitted:
            self._fitted[name] = self._fit(self._splits["train"], self.features[name])
        return self._fitted[name]

    @cached_property
    def models(self) -> dict[str, PipelineModel]:
        """Both models, trained concurrently."""
        if self.features["A"] == self.features["B"]:
            return dict.fromkeys(self.features, self.model("B"))
        if self._fit_together and not self._fitted:
            fitted_models = self._fit_together(
                self._splits["train"], list(self.features.values())
            )
            self._fitted.update(zip(self.features, fitted_models))
        return concurrently(
            self._spark, {name: partial(self.model, name) for name in "AB"}
        )

    @cached_property
    def predictions(self) -> DataFrame:
        """Both models' test probabilities and predicted classes, with keys, label and ``vix`` if present."""
        test_df = self._splits["test"]
        for name, model in self.models.items():
            test_df = boosting.predict_direction(model, test_df, f"_{name.lower()}")
        prediction_columns = ("prob_a", "prob_b", "pred_a", "pred_b")
        return materialize(
            select_existing_columns(
                test_df, [*KEY_COLUMNS, "vix", LABEL, *prediction_columns]
            )
        )

    def comparison(self) -> DataFrame:
        """Return one row with both models' accuracy and AUC, and a bootstrap interval for B's AUC gain."""
        accuracy_df = self.predictions.agg(
            majority_accuracy(F.avg(LABEL)).alias("baseline_accuracy"),
            F.expr(f"avg(int(pred_a = {LABEL})) AS accuracy_a"),
            F.expr(f"avg(int(pred_b = {LABEL})) AS accuracy_b"),
        )
        interval_df = bootstrap_auc_difference(
            self.predictions, KEY_COLUMNS, LABEL, "prob_a", "prob_b"
        )
        return join_group_stats(interval_df, accuracy_df, by=()).select(
            *self.sizes.columns(),
            *accuracy_df.columns,
            "auc_a",
            "auc_b",
            F.expr("auc_b - auc_a AS auc_gain"),
            "gain_mean",
            "ci_low",
            "ci_high",
            "supported",
        )

    def aucs(self) -> DataFrame:
        """Return one row with both models' exact AUC and B's gain."""
        return _paired_aucs(self.predictions, [])

    def aucs_by_regime(self, min_rows: int = MIN_REGIME_ROWS) -> DataFrame:
        """Return both models' exact AUC and B's gain for each market regime with at least ``min_rows`` rows."""
        with_regime_df = with_regime(self.predictions).dropna(subset=["regime"])
        return _paired_aucs(with_regime_df, ["regime"]).filter(F.col("n") >= min_rows)

    def roc_curves(self) -> DataFrame:
        """Return the ROC curve of each ``model``."""
        return roc_curve(
            _unpivot_predictions(self.predictions, []), LABEL, "probability", ["model"]
        )

    def importance(self) -> DataFrame:
        """Rank model B's features by descending importance and flag the sentiment features."""
        features = self.features["B"]
        importances = boosting.importances(self.model("B"), features)
        rank_window = Window.orderBy(F.desc("importance"), "feature")
        derived_columns = {
            "position": F.row_number().over(rank_window),
            "is_sentiment": F.col("feature").rlike(
                "|".join(SENTIMENT_FEATURE_KEYWORDS)
            ),
        }
        importance_df = self._spark.createDataFrame(
            pa.table({"feature": features, "importance": importances})
        )
        return importance_df.withColumns(derived_columns)

    def loss_curves(self) -> DataFrame:
        """Return each model's train and test log loss after every tree, or no rows if a split lacks a class."""
        models = self.models if self.sizes.have_both_classes else {}
        evaluations = {
            (name, split): partial(boosting.losses_by_tree, model, split_df)
            for name, model in models.items()
            for split, split_df in self._splits.items()
        }
        losses = concurrently(self._spark, evaluations)
        points = [
            (name, num_trees, self.sizes.train, self.sizes.test, *split_losses)
            for name in models
            for num_trees, split_losses in enumerate(
                zip(losses[name, "train"], losses[name, "test"]), start=1
            )
        ]
        return self._spark.createDataFrame(
            points,
            "model string, trees int, n_train bigint, n_test bigint, "
            "train_loss double, test_loss double",
        )


def _unpivot_predictions(predictions: DataFrame, keep: Sequence[str]) -> DataFrame:
    renamed_df = predictions.withColumnsRenamed({"prob_a": "A", "prob_b": "B"})
    return melt(renamed_df, ["A", "B"], [*keep, LABEL], "model", "probability")


def _paired_aucs(predictions: DataFrame, by: Sequence[str]) -> DataFrame:
    auc_df = roc_auc(
        _unpivot_predictions(predictions, by), LABEL, "probability", [*by, "model"]
    )
    pivoted_df = auc_df.groupBy(*by).agg(
        F.max("n").alias("n"),
        F.max("n_up").alias("n_up"),
        F.expr("max(if(model = 'A', auc, NULL)) AS auc_a"),
        F.expr("max(if(model = 'B', auc, NULL)) AS auc_b"),
    )
    return pivoted_df.withColumn("auc_gain", F.col("auc_b") - F.col("auc_a"))
