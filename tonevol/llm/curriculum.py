"""Mix sources using weights that change over the course of training.

A *schedule* is a table of phases: ``source``, ``start``, ``end``, ``start_weight`` and
``end_weight``. Training runs from position 0 to 1, and within a phase the source's weight is
interpolated linearly. A source's phases must not overlap; outside them its weight is zero.

The area under a source's weight curve determines its share of the mix. The cumulative area gives its
word demand over time, and each document is placed where that demand reaches the document's offset.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.llm.partitioning import (
    with_row_address,
    hash_slice,
    with_global_rank,
    running_sum,
    saved,
)
from tonevol.operators.series import expanding_window
from tonevol.settings import SEED

MAX_EPOCHS = 3.0


def word_count(text: Column) -> Column:
    """Count words separated by ASCII whitespace. Return 0 for null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast(
        "long"
    )


def build_sharpening_schedule(
    documents: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Build a schedule that starts near a uniform mix and shifts towards higher-weighted sources.

    Sources are sorted by code point, nulls last, and assigned ``weights`` round-robin as their average
    weight. Each starts halfway between its weight and the mean of ``weights``, capped at twice its weight.
    """
    names = documents.select(F.col("source").cast("string")).distinct()
    sources = with_global_rank(names, [F.asc_nulls_last("source")])
    weight = F.get(
        F.lit([float(w) for w in weights]), (F.col("rank") % len(weights)).cast("int")
    )
    start_weight = F.least((weight + sum(weights) / len(weights)) / 2, 2 * weight)
    return sources.select(
        "source",
        F.lit(0.0).alias("start"),
        F.lit(1.0).alias("end"),
        start_weight.alias("start_weight"),
        (2 * weight - start_weight).alias("end_weight"),
    )


def _integrate_schedule(schedule: DataFrame) -> DataFrame:
    """Return each source's total ``area`` and sorted ``phases``, with the cumulative area before each."""
    length = F.col("end") - F.col("start")
    start_weight = F.col("start_weight")
    end_weight = F.col("end_weight")
    valid = schedule.filter(
        (length > 0)
        & (start_weight >= 0)
        & (end_weight >= 0)
        & (start_weight + end_weight > 0)
    )
    phase_areas = valid.select(
        "source",
        F.col("start").cast("double"),
        start_weight.cast("double").alias("weight"),
        ((end_weight - start_weight) / length).cast("double").alias("slope"),
        (length * (start_weight + end_weight) / 2).cast("double").alias("area"),
    )
    prior_area = F.sum("area").over(
        expanding_window(Window.partitionBy("source").orderBy("start"))
    ) - F.col("area")
    phases = F.sort_array(
        F.collect_list(F.struct("start", "earlier", "weight", "slope"))
    )
    cumulative_areas = phase_areas.distinct().withColumn("earlier", prior_area)
    return cumulative_areas.groupBy("source").agg(
        F.sum("area").alias("area"), phases.alias("phases")
    )


def _with_targets(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Allocate the budget in proportion to area, redistributing any excess over a source's capacity."""
    area = F.coalesce("area", F.lit(0.0))
    capacity = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = area * rate > capacity
        remaining_budget = F.sum(
            F.col("source_size") * budget_share
            - F.when(is_capped, capacity).otherwise(0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, area)))
        ).first()[0]
        if next_rate is None or next_rate <= rate * (1 + 1e-12):
            return sources.withColumn("target", F.least(area * rate, capacity))
        rate = next_rate


def _training_position(words_before: Column) -> Column:
    """Return the training position at which a source's cumulative demand reaches ``words_before``."""
    demand = words_before / F.col("target") * F.col("area")
    phase = F.element_at(F.filter("phases", lambda p: p.earlier < demand), -1)
    remaining_area = demand - phase.earlier
    # Solve weight * t + slope * t^2 / 2 = remaining_area, in a form that allows a slope of zero.
    current_weight = F.sqrt(
        F.greatest(phase.weight**2 + 2 * phase.slope * remaining_area, F.lit(0.0))
    )
    return phase.start + 2 * remaining_area / (phase.weight + current_weight)


def plan_mix(
    documents: DataFrame,
    schedule: DataFrame,
    size: Column,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Compute how many times each document is sampled and at which training positions.

    The budget is ``budget_share`` times the total corpus ``size``, with each source capped at
    ``max_epochs`` times its own size. A source's documents follow the same seeded order in every epoch
    and are selected while their midpoint is below the target, so the target is met to within half
    a document. Returns each input row as the struct ``document``, along with ``source``, ``size``,
    ``source_size``, ``target`` and the ``positions`` of its copies.

    A null source is its own group. Documents of null or zero size and sources without a valid phase
    are not sampled. Duplicate rows and null ids get no special handling, and documents are never
    truncated. Extra columns are preserved; empty input produces empty output.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        F.col("source").cast("string"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
    ).withColumn("draw", F.xxhash64(F.lit(seed), "document.doc_id", "size"))
    metadata = saved(rows.drop("document"))
    sizes = metadata.groupBy("source").agg(F.sum("size").alias("source_size"))
    curves = _integrate_schedule(schedule).withColumnRenamed("source", "scheduled")
    sources = sizes.join(
        curves, F.col("source").eqNullSafe(F.col("scheduled")), "left"
    ).drop("scheduled")
    with_offsets = running_sum(
        rows,
        F.col("size"),
        by=["source"],
        slices=[hash_slice(rows, F.col("draw"))],
        order=[F.col("draw"), F.col("document.doc_id")],
        facts=_with_targets(saved(sources), budget_share, max_epochs),
        outline=metadata,
    )
    midpoint = F.col("before") + F.col("size") / 2
    midpoints = F.array(
        *[
            midpoint + epoch * F.col("source_size")
            for epoch in range(math.ceil(max_epochs))
        ]
    )
    selected = F.filter(
        midpoints, lambda offset: (F.col("size") > 0) & (offset < F.col("target"))
    )
    positions = F.transform(selected, _training_position).alias("positions")
    return with_offsets.select(
        "document", "source", "size", "source_size", "target", positions
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Explode a plan into one row per ``document`` and ``epoch``, globally sorted by ``position``."""
    copies = plan.select(
        F.posexplode("positions").alias("epoch", "position"), "document"
    )
    return copies.orderBy("position", "document.doc_id")


def mix_documents(
    documents: DataFrame, schedule: DataFrame, size: Column, **options: float
) -> DataFrame:
    """Sample documents using ``plan_mix`` and its ``options``, and return them in ``training_order``.

    The plan is computed from ids and sizes, and only the selected documents are joined back and sorted.
    """
    rows = with_row_address(documents, "doc_id", "source", size.alias("size"))
    plan = plan_mix(
        saved(rows.drop("document", "file")), schedule, F.col("size"), **options
    )
    selected = saved(plan.select("document.address", "positions")).filter(
        F.size("positions") > 0
    )
    # A shuffle hash join built on the narrow side avoids sorting the documents twice.
    return training_order(rows.join(selected.hint("shuffle_hash"), "address"))
