"""Gradient-boosted trees for predicting the direction of volatility.

Small datasets are trained with MLlib. It keeps per-row objects and shuffles for every level of every
tree, so larger datasets use ``binned_trees``: the same algorithm, with its own bin edges and sampling.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.operators import binned_trees
from tonevol.operators.direction import LABEL
from tonevol.runtime import concurrently, materialize
from tonevol.settings import SEED

# Up to this size, job startup dominates training time, so columnar blocks would give no speedup.
MAX_MLLIB_ROWS = 30_000
MLLIB_TASK_ROWS = 15_000
# MLlib minimizes the deviance, which is twice the log loss: its gradients and losses are both doubled.
DEVIANCE_FACTOR = 2


@dataclass(frozen=True)
class Boosting:
    """Hyperparameters for gradient-boosted trees. The learning rate applies to the log loss."""

    trees: int = 300
    depth: int = 4
    learning_rate: float = 0.05
    row_share: float = 0.8
    feature_share: float = 0.8
    min_leaf_rows: int = 4
    seed: int = SEED


STUDY_BOOSTING = Boosting()


class BinnedTreesModel(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pipeline stage that adds an ensemble's positive-class ``probability`` and is saved with its trees."""

    def __init__(self, ensemble: binned_trees.Ensemble | None = None) -> None:
        super().__init__()
        self.fitted = Param(
            self, "fitted", "the ensemble as JSON", TypeConverters.toString
        )
        self.set(self.fitted, json.dumps(ensemble))

    @property
    def ensemble(self) -> binned_trees.Ensemble:
        """The fitted ensemble, deserialized from the ``fitted`` param."""
        return binned_trees.Ensemble.from_json(self.getOrDefault(self.fitted))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            "probability", binned_trees.probability(self.ensemble)
        )


def class_counts() -> list[Column]:
    """Return aggregate expressions for the row count and the positive-label count."""
    return [F.count("*"), F.count_if(F.col(LABEL) == 1)]


def should_use_binned_trees(num_rows: int) -> bool:
    """Return whether a training set of this size should use ``binned_trees`` instead of MLlib."""
    return num_rows > MAX_MLLIB_ROWS


def train_classifier(
    train: DataFrame,
    features: Sequence[str],
    settings: Boosting = STUDY_BOOSTING,
    counts: Sequence[int] | None = None,
) -> PipelineModel:
    """Train a classifier on the features. Single-class training data yields a constant model.

    The model depends only on the data and settings, not on the cluster. Pass precomputed
    ``class_counts`` as ``counts`` to avoid recomputing them.
    """
    num_rows, num_positives = counts or train.agg(*class_counts()).first()
    if num_positives in (0, num_rows):
        constant_sql = (
            f"SELECT *, {min(num_positives, 1)}D AS probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=constant_sql)])
    if should_use_binned_trees(num_rows):
        return PipelineModel(
            [BinnedTreesModel(binned_trees.fit(train, features, settings, num_rows))]
        )

    # MLlib samples rows by position within a partition, so fix the partitioning and order for reproducibility.
    num_partitions = math.ceil(num_rows / MLLIB_TASK_ROWS)
    partitioned_df = train.repartition(
        num_partitions, *KEY_COLUMNS
    ).sortWithinPartitions(*KEY_COLUMNS)
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    assembled_df = materialize(
        assembler.transform(partitioned_df).select("features", LABEL)
    )
    classifier = GBTClassifier(
        labelCol=LABEL,
        maxIter=settings.trees,
        maxDepth=settings.depth,
        stepSize=settings.learning_rate / DEVIANCE_FACTOR,
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.row_share,
        featureSubsetStrategy=str(float(settings.feature_share)),
        seed=settings.seed,
    )
    return PipelineModel([assembler, classifier.fit(assembled_df)])


def train_classifiers(
    train: DataFrame,
    feature_sets: Sequence[Sequence[str]],
    settings: Boosting = STUDY_BOOSTING,
    counts: Sequence[int] | None = None,
) -> list[PipelineModel]:
    """Train one model per feature set, as ``train_classifier`` would. On large datasets they share every pass."""
    num_rows, num_positives = counts = counts or train.agg(*class_counts()).first()
    if (
        should_use_binned_trees(num_rows)
        and 0 < num_positives < num_rows
        and len(feature_sets) > 1
    ):
        ensembles = binned_trees.fit_ensembles(train, feature_sets, settings, num_rows)
        return [PipelineModel([BinnedTreesModel(ensemble)]) for ensemble in ensembles]
    train_fns = [
        partial(train_classifier, train, features, settings, counts)
        for features in feature_sets
    ]
    return list(concurrently(train.sparkSession, dict(enumerate(train_fns))).values())


def _get_gbt_stage(model: PipelineModel) -> GBTClassificationModel | None:
    last_stage = model.stages[-1]
    return last_stage if isinstance(last_stage, GBTClassificationModel) else None


def predict_direction(
    model: PipelineModel, df: DataFrame, suffix: str = ""
) -> DataFrame:
    """Add ``prob<suffix>``, the probability that volatility rises, and the predicted class ``pred<suffix>``."""
    probability = F.col("probability")
    positive_probability = (
        vector_to_array(probability)[1] if _get_gbt_stage(model) else probability
    )
    scored_df = model.transform(df).select(
        *df.columns, positive_probability.alias(f"prob{suffix}")
    )
    return scored_df.withColumn(
        f"pred{suffix}", (F.col(f"prob{suffix}") > 0.5).cast("int")
    )


def importances(model: PipelineModel, features: Sequence[str]) -> list[float]:
    """Return each feature's importance as its fraction of the model's total split gain."""
    if isinstance(last_stage := model.stages[-1], BinnedTreesModel):
        gains = last_stage.ensemble.gains
        return [gain / (sum(gains) or 1) for gain in gains]
    gbt_model = _get_gbt_stage(model)
    return (
        gbt_model.featureImportances.toArray().tolist()
        if gbt_model
        else [0.0] * len(features)
    )


def losses_by_tree(model: PipelineModel, df: DataFrame) -> list[float]:
    """Compute the mean log loss on ``df`` after each tree, in a single pass."""
    if isinstance(last_stage := model.stages[-1], BinnedTreesModel):
        return binned_trees.compute_staged_losses(last_stage.ensemble, df)
    assembler, gbt_model = model.stages
    deviances = gbt_model.evaluateEachIteration(assembler.transform(df))
    return [deviance / DEVIANCE_FACTOR for deviance in deviances]
