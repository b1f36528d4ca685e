"""Persistence and caching of trained models."""

import hashlib
import logging
from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tonevol.columns import KEY_COLUMNS
from tonevol.operators import boosting
from tonevol.operators.direction import LABEL
from tonevol.runtime import application_folder, concurrently
from tonevol.sources.storage import Location

logger = logging.getLogger(__name__)

COMPLETION_MARKER = "_COMPLETE"
# Row hashes are summed in three segments of this width, so each sum fits in 64 bits for a trillion rows.
HASH_SEGMENT_BITS = 22


def load_or_train(
    location: Location, train: Callable[[], PipelineModel]
) -> PipelineModel:
    """Load the model at ``location``, first training and saving it if it has no completion marker."""
    marker = location / COMPLETION_MARKER
    if marker.exists():
        logger.info("reusing the model in %s", location.path)
    else:
        logger.info("training a model for %s", location.path)
        train().write().overwrite().save(location.path)
        marker.touch()
    return PipelineModel.load(location.path)


def _hash_segment_sums(column: str) -> Column:
    """Sum each bit segment of a hash column, lowest first. A single decimal sum is much slower."""
    low, middle, high = (F.shiftright(column, i * HASH_SEGMENT_BITS) for i in range(3))
    mask = 2**HASH_SEGMENT_BITS - 1
    return F.array(
        F.sum(low.bitwiseAND(mask)), F.sum(middle.bitwiseAND(mask)), F.sum(high)
    )


def _checksum(part_sums: Sequence[int | None]) -> Decimal | None:
    """Combine the segment sums into the exact sum of the hashes, or return None if there are no rows."""
    if None in part_sums:
        return None
    return Decimal(
        sum(total << i * HASH_SEGMENT_BITS for i, total in enumerate(part_sums))
    )


class ModelStore:
    """On-disk cache of boosted-tree models, keyed by a hash of training data, features and settings.

    Training costs far more than reporting, so reports on the same panel share models and a
    restarted study reuses them. If ``folder`` is not set, models are stored in the application's
    own directory and are not shared with other applications.
    """

    def __init__(
        self,
        spark: SparkSession,
        settings: boosting.Boosting,
        folder: str | None = None,
    ) -> None:
        self._settings = settings
        self._folder = Location(spark, folder or f"{application_folder(spark)}/models")

    def model(self, train: DataFrame, features: Sequence[str]) -> PipelineModel:
        """Load or train the model for this exact training data and feature set."""
        return self.models(train, [features])[0]

    def models(
        self, train: DataFrame, feature_sets: Sequence[Sequence[str]]
    ) -> list[PipelineModel]:
        """Return one model per feature set, training all uncached models together."""
        hashes = {
            f"_hash_{i}": F.xxhash64(*KEY_COLUMNS, *features, LABEL)
            for i, features in enumerate(feature_sets)
        }
        totals = train.withColumns(hashes).agg(
            *boosting.class_counts(), *map(_hash_segment_sums, hashes)
        )
        row_count, positive_count, *part_sums = totals.first()
        counts = [row_count, positive_count]
        names = [
            self._name(counts, *pair)
            for pair in zip(map(_checksum, part_sums), feature_sets)
        ]
        missing = {
            name: features
            for name, features in zip(names, feature_sets)
            if not (self._folder / name / COMPLETION_MARKER).exists()
        }
        logger.info(
            "%d of %d models have to be trained on %d rows",
            len(missing),
            len(names),
            row_count,
        )
        fitted = boosting.train_classifiers(
            train, list(missing.values()), self._settings, counts
        )
        new_models = dict(zip(missing, fitted))
        load_tasks = {
            name: partial(
                load_or_train, self._folder / name, partial(new_models.get, name)
            )
            for name in names
        }
        loaded_models = concurrently(train.sparkSession, load_tasks)
        return [loaded_models[name] for name in names]

    def _name(
        self, counts: list[int], checksum: Decimal | None, features: Sequence[str]
    ) -> str:
        cache_key = repr((counts, checksum, list(features), self._settings))
        return hashlib.sha256(cache_key.encode()).hexdigest()[:32]
