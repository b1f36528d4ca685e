"""A paired bootstrap of the difference between two scores' AUCs.

Each resample gives every row a Poisson(1) weight (Hanley and MacGibbon 2006), derived from a hash of
the row's key. Resamples are therefore identical across both scores and across task retries. Rows are
shuffled once, into slices (contiguous score ranges), and never replicated per resample: each slice
emits three sums per resample, from which the exact weighted AUCs are computed.
"""

import math
from collections import Counter
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.functions.significance import is_true
from tonevol.operators.frames import melt
from tonevol.operators.ranking import (
    with_running_totals,
    sample_slice_quantiles,
    with_slice,
)
from tonevol.runtime import materialize
from tonevol.settings import SEED

RESAMPLES = 500
# Resample 0 gives every row a weight of 1, which yields the AUCs of the original data.
ORIGINAL_SAMPLE_ID = 0

# Grouping keys for ``applyInArrow``. Each call holds one whole group in memory.
GROUP_KEYS = ("variable", "_slice", "hand")

# Increment and (shift, multiplier) pairs of the SplitMix64 generator (Steele et al. 2014).
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_DRAW_BITS = 16


def _build_poisson_table() -> np.ndarray:
    """Build an inverse-CDF lookup table that maps each uniform draw to a Poisson(1) value."""
    cdf = np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)])
    probabilities = (np.arange(2**_DRAW_BITS) + 0.5) / 2**_DRAW_BITS
    return np.searchsorted(cdf, probabilities).astype(np.uint8)


def _make_slice_summariser(resamples: int) -> Callable[[pa.Table], pa.Table]:
    """Build the per-slice aggregation function. Closures are pickled by value, so workers need not import it."""
    poisson_table = _build_poisson_table()

    def compute_weights(row_seeds: np.ndarray, resample: int) -> np.ndarray:
        if resample == ORIGINAL_SAMPLE_ID:
            return np.ones(len(row_seeds), np.int64)
        state = row_seeds + np.uint64(resample * _GOLDEN_GAMMA % 2**64)
        for shift, multiplier in _MIXING_STEPS:
            state ^= state >> np.uint64(shift)
            state *= np.uint64(multiplier)
        draws = (state >> np.uint64(64 - _DRAW_BITS)).view(np.int64)
        return poisson_table[draws].astype(np.int64)

    def summarise_slice(table: pa.Table) -> pa.Table:
        table = table.sort_by("value")
        is_positive = table["is_up"].to_numpy()
        scores = table["value"].to_numpy()
        row_seeds = table["stream"].to_numpy().view(np.uint64)
        pos_seeds = row_seeds[is_positive]
        neg_seeds = row_seeds[~is_positive]
        tie_starts, tie_ends = (
            np.searchsorted(scores[~is_positive], scores[is_positive], side)
            for side in ("left", "right")
        )
        sums = np.empty((3, resamples + 1))
        for resample in range(resamples + 1):
            pos_weights = compute_weights(pos_seeds, resample)
            neg_cumsum = np.concatenate(
                [[0], np.cumsum(compute_weights(neg_seeds, resample))]
            )
            net_concordance = pos_weights @ (
                neg_cumsum[tie_starts] + neg_cumsum[tie_ends] - neg_cumsum[-1]
            )
            sums[:, resample] = pos_weights.sum(), neg_cumsum[-1], net_concordance
        summary = table.select(["variable", "_slice"]).take(
            np.zeros(resamples + 1, int)
        )
        columns = {
            "resample": np.arange(resamples + 1),
            **dict(zip(("up", "down", "net"), sums)),
        }
        for name, values in columns.items():
            summary = summary.append_column(name, pa.array(values))
        return summary

    return summarise_slice


def partition_scores(scores_df: DataFrame) -> DataFrame:
    """Repartition scores by ``GROUP_KEYS``, so that no group or task is much larger than one slice.

    A heavily tied score appears in the sampled quantiles once per slice that it fills. It gets its
    own slice, which is salted into a matching number of buckets (``hand``) to avoid skew. Salting is
    safe because all pairs in that slice are ties.
    """
    quantile_counts = Counter(sample_slice_quantiles(scores_df, "value"))
    edges = sorted(
        {
            edge
            for quantile in quantile_counts
            for edge in (quantile, math.nextafter(quantile, math.inf))
        }
    )
    bucket_counts = F.from_json(
        F.lit(str([1, *(quantile_counts[edge] + 1 for edge in edges)])), "array<int>"
    )
    salt = F.pmod("stream", F.get(bucket_counts, F.col("_slice").cast("int")))
    # The partitions are small but compute-heavy, so they must not be coalesced by size.
    return (
        with_slice(scores_df, "value", edges)
        .withColumn("hand", salt)
        .repartition(quantile_counts.total() + 1, *GROUP_KEYS)
    )


def compute_resampled_aucs(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    score_cols: Sequence[str],
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Compute the ``auc`` per score (``variable``) and ``resample``; null if only one class is present.

    ``key_cols`` must uniquely identify the rows, and the scores must not be null.
    """
    seeded_df = df.withColumns(
        {"is_up": F.col(label_col) == 1, "stream": F.xxhash64(F.lit(seed), *key_cols)}
    )
    scores_df = materialize(melt(seeded_df, score_cols, keep=["is_up", "stream"]))
    slice_totals_df = (
        partition_scores(scores_df)
        .groupBy(*GROUP_KEYS)
        .applyInArrow(
            _make_slice_summariser(resamples),
            "variable string, _slice double, resample bigint, up double, down double, net double",
        )
        .groupBy("variable", "resample", "_slice")
        .agg(*[F.sum(name).alias(name) for name in ("up", "down", "net")])
    )
    # Within a slice, ``net`` is the weight of concordant pairs minus that of discordant pairs.
    u_statistic = F.expr("sum(up * down_before + (up * down + net) / 2)")
    return (
        with_running_totals(
            slice_totals_df,
            ["variable", "resample"],
            "_slice",
            ["down"],
            small_groups=True,
        )
        .groupBy("variable", "resample")
        .agg(F.try_divide(u_statistic, F.sum("up") * F.sum("down")).alias("auc"))
    )


def bootstrap_auc_difference(
    df: DataFrame,
    key_cols: Sequence[str],
    label_col: str,
    score_a: str,
    score_b: str,
    resamples: int = RESAMPLES,
    seed: int = SEED,
) -> DataFrame:
    """Return one row with both exact AUCs and the mean and 95% confidence interval of AUC(b) - AUC(a).

    ``supported`` is true if the whole interval lies above 0.
    """
    aucs_df = compute_resampled_aucs(
        df, key_cols, label_col, [score_a, score_b], resamples, seed
    )
    paired_df = (
        aucs_df.groupBy("resample").pivot("variable", [score_a, score_b]).max("auc")
    )
    is_original = F.col("resample") == ORIGINAL_SAMPLE_ID
    auc_gain = F.when(~is_original, F.col(score_b) - F.col(score_a))
    return paired_df.agg(
        F.max(F.when(is_original, F.col(score_a))).alias("auc_a"),
        F.max(F.when(is_original, F.col(score_b))).alias("auc_b"),
        F.avg(auc_gain).alias("gain_mean"),
        F.percentile(auc_gain, 0.025).alias("ci_low"),
        F.percentile(auc_gain, 0.975).alias("ci_high"),
    ).withColumn("supported", is_true(F.col("ci_low") > 0))
