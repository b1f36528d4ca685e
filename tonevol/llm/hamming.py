"""Exact Hamming-distance self-join using the generalised pigeonhole principle (Qin et al., 2018).

The 64 bits are split into parts. Each part is assigned a threshold of at least -1, such that
``sum(threshold + 1) == distance + 1``. Any two fingerprints within the distance must then be within
the threshold in at least one part. Thresholds are chosen per fingerprint to minimise the estimated
number of candidates, which avoids probing parts where its value is a hot key.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonevol.llm.batches import sum_batch_matrices
from tonevol.llm.partitioning import salted_join, saved

BITS = 64
MAX_DISTANCE = 4
HISTOGRAM_BITS = 11
# Shuffling a probe costs about as much as verifying this many candidates.
PROBE_COST = 10
MAX_BUCKET_ROWS = 5_000
PROBES_PER_BATCH = 1_000_000


def _build_bitmask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return np.uint64(sum(1 << bit for bit in bits)).view(np.int64).item()


def _build_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return all XOR masks that flip at most ``radius`` of the given bits."""
    subsets = (
        subset for count in range(radius + 1) for subset in combinations(bits, count)
    )
    return np.array([_build_bitmask(subset) for subset in subsets], np.int64)


def _count_flip_masks(width: int, radius: int) -> int:
    return sum(math.comb(width, count) for count in range(radius + 1))


def _extract_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return (fingerprints[:, None] >> np.array(bits)) & 1


def _pack_bits(fingerprints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return _extract_bits(fingerprints, bits) @ (1 << np.arange(len(bits)))


def choose_part_count(num_rows: int, distance: int) -> int:
    """Return the cheapest part count for uniform bits. Large inputs get fewer, wider parts to keep buckets small."""

    def estimate_cost(num_parts: int) -> float:
        width = BITS // num_parts
        num_probes = sum(
            _count_flip_masks(width, (distance - part) // num_parts)
            for part in range(num_parts)
        )
        return num_probes * (PROBE_COST + num_rows / 2**width)

    return min(range(1, distance + 2), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[list[int]]:
    """Group the bits into parts, given the fraction of fingerprints with each pair of bits set.

    Each part greedily adds the bit most correlated with its current bits. This concentrates skew in
    a few parts, which fingerprints with frequent values in those parts can skip.
    """
    marginals = cooccurrence.diagonal()
    stddev = np.sqrt(np.maximum(marginals * (1 - marginals), 1e-12))
    correlation = np.abs(cooccurrence - np.outer(marginals, marginals)) / np.outer(
        stddev, stddev
    )
    np.fill_diagonal(correlation, 0)
    unassigned, groups = list(range(BITS)), []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, group or unassigned)]
                    .sum(axis=1)
                    .argmax()
                )
            )
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost valid thresholds [part, row], given costs [part, threshold + 1, row]."""
    num_parts, num_options, num_rows = costs.shape
    min_costs, choices = costs[0], [
        np.broadcast_to(np.arange(num_options)[:, None], (num_options, num_rows))
    ]
    for part in range(1, num_parts):
        totals = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_options)
        ]
        choices.append(np.array([total.argmin(axis=0) for total in totals]))
        min_costs = np.array([total.min(axis=0) for total in totals])
    allocation = np.empty((num_parts, num_rows), int)
    remaining_budget = np.full(num_rows, num_options - 1)
    for part in reversed(range(num_parts)):
        allocation[part] = choices[part][remaining_budget, np.arange(num_rows)]
        remaining_budget -= allocation[part]
    return allocation - 1


class CostModel:
    """Estimates candidate counts from histograms of each part's pieces, assuming they are independent."""

    def __init__(self, parts: list[list[int]], num_rows: int, distance: int) -> None:
        self.parts = parts
        self.rows = num_rows
        self.distance = distance
        self.pieces = [
            (part, bits[start : start + HISTOGRAM_BITS])
            for part, bits in enumerate(parts)
            for start in range(0, len(bits), HISTOGRAM_BITS)
        ]
        # Fraction of fingerprints at a given distance from a value, indexed by [piece, distance, value].
        self._shares = np.zeros((len(self.pieces), distance + 1, 2**HISTOGRAM_BITS))

    def histograms(self, batch: pa.RecordBatch) -> np.ndarray:
        """Compute the value histogram of each piece for a batch."""
        values = (
            _pack_bits(batch["fingerprint"].to_numpy(), bits) for _, bits in self.pieces
        )
        return np.array(
            [np.bincount(piece, minlength=2**HISTOGRAM_BITS) for piece in values]
        )

    def learn(self, histograms: np.ndarray) -> None:
        """Fit the model to histograms aggregated over all fingerprints."""
        values = np.arange(2**HISTOGRAM_BITS)
        for mask in _build_flip_masks(range(HISTOGRAM_BITS), self.distance):
            self._shares[:, mask.bit_count()] += histograms[:, values ^ mask] / max(
                self.rows, 1
            )

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate the probe and verification cost, indexed by [part, threshold + 1, fingerprint]."""
        radii = range(self.distance + 1)
        part_probs = np.zeros((len(self.parts), len(radii), len(fingerprints)))
        part_probs[:, 0] = 1
        for (part, bits), table in zip(self.pieces, self._shares):
            piece_probs = table[:, _pack_bits(fingerprints, bits)]
            part_probs[part] = [
                (part_probs[part, : r + 1] * piece_probs[r::-1]).sum(axis=0)
                for r in radii
            ]
        probe_counts = np.array(
            [[_count_flip_masks(len(bits), r) for r in radii] for bits in self.parts]
        )
        costs = PROBE_COST * probe_counts[:, :, None] + self.rows * part_probs.cumsum(
            axis=1
        )
        return np.pad(costs, ((0, 0), (1, 0), (0, 0)))


def _count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
    bits = _extract_bits(batch["fingerprint"].to_numpy(), range(BITS)).astype(float)
    return bits.T @ bits


def _fit_cost_model(
    nodes: DataFrame, distance: int, num_parts: int | None
) -> CostModel:
    num_rows = nodes.count()
    fingerprints = nodes.select("fingerprint")
    cooccurrence = sum_batch_matrices(
        fingerprints, _count_bit_pairs, (BITS, BITS)
    ) / max(num_rows, 1)
    groups = group_correlated_bits(
        cooccurrence, num_parts or choose_part_count(num_rows, distance)
    )
    model = CostModel(groups, num_rows, distance)
    model.learn(
        sum_batch_matrices(
            fingerprints, model.histograms, (len(model.pieces), 2**HISTOGRAM_BITS)
        )
    )
    return model


def _generate_key_variants(
    rows: pa.RecordBatch, keys: np.ndarray, flip_masks: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each row once per mask, with the mask XORed into its key, in batches of bounded size."""
    step = max(1, PROBES_PER_BATCH // len(flip_masks))
    for start in range(0, len(keys), step):
        indices = np.arange(start, min(start + step, len(keys)))
        variants = (keys[indices, None] ^ flip_masks).ravel()
        yield rows.take(indices.repeat(len(flip_masks))).append_column(
            "key", pa.array(variants)
        )


def _generate_probes(
    model: CostModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = batch["fingerprint"].to_numpy()
        allocation = allocate_thresholds(model.costs(fingerprints))
        for part, (bits, thresholds) in enumerate(zip(model.parts, allocation)):
            rows = batch.append_column(
                "part", pa.array(np.full(len(batch), part, np.int32))
            )
            for radius in np.unique(thresholds[thresholds >= 0]):
                row_mask = thresholds == radius
                keys = fingerprints[row_mask] & _build_bitmask(bits)
                yield from _generate_key_variants(
                    rows.filter(row_mask), keys, _build_flip_masks(bits, radius)
                )


def _enumerate_candidate_fingerprints(
    model: CostModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield every possible full fingerprint in each probe's bucket that is within the distance."""
    for batch in batches:
        fingerprints, parts, keys = (
            batch[name].to_numpy() for name in ("fingerprint", "part", "key")
        )
        for part, bits in enumerate(model.parts):
            base_keys = fingerprints & ~_build_bitmask(bits) | keys
            part_distances = np.bitwise_count(
                (base_keys ^ fingerprints).view(np.uint64)
            )
            other_bits = sorted(set(range(BITS)) - set(bits))
            for part_distance in np.unique(part_distances[parts == part]).tolist():
                row_mask = (parts == part) & (part_distances == part_distance)
                rows = batch.select(["node"]).filter(row_mask)
                yield from _generate_key_variants(
                    rows,
                    base_keys[row_mask],
                    _build_flip_masks(other_bits, model.distance - part_distance),
                )


def find_hamming_pairs(
    nodes: DataFrame,
    distance: int,
    num_parts: int | None = None,
    max_bucket_rows: int = MAX_BUCKET_ROWS,
) -> DataFrame:
    """Return all pairs ``node`` > ``other`` whose fingerprints differ in at most ``distance`` bits.

    ``nodes`` must be a materialised DataFrame of ``node`` and a unique, non-null ``fingerprint``.
    The result may contain duplicate pairs. Buckets larger than ``max_bucket_rows`` are not scanned;
    their probes enumerate every possible match and look it up with an equi-join. This keeps a large
    cluster of near-duplicates from landing on one task and bounds the work per fingerprint without
    missing any pairs.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    nodes = nodes.select("node", "fingerprint")
    model = _fit_cost_model(nodes, distance, num_parts)
    bucket = F.struct("part", "key").alias("bucket")
    probes = nodes.mapInArrow(
        partial(_generate_probes, model),
        "node long, fingerprint long, part int, key long",
    )
    probes = probes.select("node", "fingerprint", bucket)
    targets = nodes.select(
        F.col("node").alias("other"), F.col("fingerprint").alias("stored")
    )
    keys = F.array(
        *[F.col("stored").bitwiseAND(_build_bitmask(bits)) for bits in model.parts]
    )
    index = targets.select("*", F.posexplode(keys).alias("part", "key")).select(
        "other", "stored", bucket
    )

    def verify_candidates(candidates: DataFrame) -> DataFrame:
        hamming_distance = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("stored")))
        return candidates.filter(hamming_distance <= distance).select("node", "other")

    hot_buckets = saved(
        index.groupBy("bucket").count().filter(F.col("count") > max_bucket_rows)
    )
    if hot_buckets.isEmpty():
        return verify_candidates(probes.join(index, "bucket")).filter("node > other")
    probes = saved(probes)
    small_bucket_index = salted_join(index, hot_buckets, "bucket", "other", "anti")
    small_bucket_pairs = verify_candidates(
        salted_join(probes, small_bucket_index, "bucket", "node")
    )
    hot_bucket_pairs = (
        salted_join(probes, hot_buckets, "bucket", "node", "semi")
        .select("node", "fingerprint", "bucket.*")
        .repartition("node")
        .mapInArrow(
            partial(_enumerate_candidate_fingerprints, model), "node long, key long"
        )
        .join(targets, F.col("key") == F.col("stored"))
    )
    return small_bucket_pairs.unionByName(
        hot_bucket_pairs.select("node", "other")
    ).filter("node > other")
