"""Shard linked documents by balanced label propagation (Ugander and Backstrom, 2013).

Linked documents start scattered over shards of equal size. Again and again, each asks to move to
the shard that holds most of its neighbours, and quotas admit the most useful moves. Documents
without links come last and level the shards. Only built-in functions are used.

Single moves cannot make room in a full shard, so two steps look at *circles*: a hub with the
documents whose best-connected neighbour it is, such as the copies of one text. A circle too large
for a shard's spare room starts in one place, cut into shard-sized parts if need be, and so uses up no
quota. A hub whose shard has refused some of its circle draws all of it to a shard with room.
"""

import heapq
import json
import logging
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonevol.llm.partitioning import (
    Workspace,
    with_row_address,
    hash_slice,
    with_global_rank,
    running_sum,
    salted_join,
    saved,
)
from tonevol.operators.frames import evaluate_once

logger = logging.getLogger(__name__)

BALANCE_TOLERANCE = 0.02
MAX_ITERATIONS = 30
SHINGLE_WORDS = 5
# The share of a shard beyond which the many rows of one id no longer move as one document.
HOT_ID_SHARD_FRACTION = 0.5
# Slots that follow the stored order are numbered in slices of this many rows of a file.
ROWS_PER_SLICE = 100_000

_CLUSTER_PARTS_SCHEMA = (
    "array<struct<hub: long, shard: int, start: double, end: double, is_cut: boolean>>"
)


@dataclass(frozen=True)
class _ShardSpec:
    """How many shards there are, their ``mean`` size, and the ``margin`` by which one may differ from it."""

    count: int
    mean: float
    margin: float

    def loads(self, placement: DataFrame) -> list[int]:
        """The size of each shard."""
        totals = dict(placement.groupBy("shard").sum("size").collect())
        return [totals.get(shard, 0) for shard in range(self.count)]


def stored_size(text: Column) -> Column:
    """The bytes that a text takes in a shard: its own, if any, and a separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _text() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _link_by_digest(documents: DataFrame, digest: Column) -> DataFrame:
    digests = saved(
        documents.select(F.col("doc_id").cast("long"), digest.alias("digest"))
    )
    groups = digests.groupBy("digest").agg(
        F.min("doc_id").alias("neighbour"), F.count("*").alias("copies")
    )
    return salted_join(digests, groups.filter("copies > 1"), "digest", "doc_id").select(
        "doc_id", "neighbour"
    )


def link_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Link each document to the one with the smallest id among those with its text; null is empty."""
    return _link_by_digest(documents, F.unhex(F.sha2(_text(), 256)))


def link_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Link each document to the one with the smallest id among those with its min-hash sketch.

    The sketch is the lowest and the highest hash of a whole text's word shingles. Copies always share
    it, and other texts with a chance of about their Jaccard similarity squared (Broder, 1997). A text
    shorter than a shingle is its own only shingle; null is empty.
    """
    words = documents.select(
        "doc_id", evaluate_once(F.split(_text(), r"\s+")).alias("words")
    )
    starts = F.sequence(
        F.lit(1), F.greatest(F.size("words") - shingle_words + 1, F.lit(1))
    )
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice("words", start, shingle_words))
    )
    hashed = words.select("doc_id", evaluate_once(hashes).alias("hashes"))
    return _link_by_digest(
        hashed, F.xxhash64(F.array_min("hashes"), F.array_max("hashes"))
    )


def _with_cumulative_size(nodes: DataFrame, *by: str) -> DataFrame:
    """Line each group's nodes up by their hashes, and add the size up to each one's ``middle``."""
    draw = F.xxhash64("doc_id")
    slices = [hash_slice(nodes, draw)]
    order = [draw, F.col("doc_id")]
    summed = running_sum(nodes, F.col("size"), by=by, slices=slices, order=order)
    return summed.withColumn("middle", F.col("before") + F.col("size") / 2)


def _fill_smallest_shards(nodes: DataFrame, loads: list[int]) -> DataFrame:
    """Give nodes a ``shard``, in the order of their hashes, so that they fill the emptiest to one level."""
    volume = nodes.agg(F.sum("size")).first()[0]
    if not volume:
        return nodes.withColumn("shard", F.lit(0)).limit(0)
    level = min(
        (volume + held) / count
        for count, held in enumerate(accumulate(sorted(loads)), 1)
    )
    ends = F.lit(list(accumulate(max(0.0, level - load) for load in loads)))
    shard = F.size(F.filter(ends, lambda end: end <= F.col("middle")))
    return saved(
        _with_cumulative_size(nodes).select(*nodes.columns, shard.alias("shard"))
    )


def _join_neighbour_values(
    edges: DataFrame, nodes: DataFrame, value: Column
) -> DataFrame:
    """Each edge with a value of the node at its far end."""
    return salted_join(
        edges,
        nodes.select(F.col("doc_id").alias("neighbour"), value),
        "neighbour",
        "doc_id",
    )


def _with_hubs(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Each node's ``hub``: of itself and its neighbours, that with the most links, then the smallest id."""
    standing = F.struct((-F.col("degree")).alias("rank"), F.col("doc_id").alias("hub"))
    around = _join_neighbour_values(edges, nodes, standing.alias("best"))
    compared = nodes.join(
        around.groupBy("doc_id").agg(F.min("best").alias("best")), "doc_id", "left"
    )
    return compared.select("doc_id", "size", F.least(standing, "best").hub.alias("hub"))


def _bin_pack_clusters(volumes: dict[int, int], shards: _ShardSpec) -> list[dict]:
    """Deal circles to the emptiest shards, the largest first, in parts only where they do not fit."""
    emptiest = [(0.0, shard) for shard in range(shards.count)]
    parts = []
    for hub, volume in sorted(
        volumes.items(), key=lambda circle: (-circle[1], circle[0])
    ):
        start = 0.0
        while start < volume:
            load, shard = emptiest[0]
            fits = load + volume - start <= shards.mean + shards.margin
            end = float(volume) if fits else start + shards.mean - load
            is_cut = end - start < volume
            parts.append(
                {
                    "hub": hub,
                    "shard": shard,
                    "start": start,
                    "end": end,
                    "is_cut": is_cut,
                }
            )
            heapq.heapreplace(emptiest, (load + end - start, shard))
            start = end
    return parts


def _initialize_placement(
    edges: DataFrame, nodes: DataFrame, shards: _ShardSpec
) -> tuple[DataFrame, DataFrame]:
    """A first placement of linked nodes, and the edges of those that may move.

    At most one circle per margin of the total size is large, so those are collected. The members of
    one that had to be cut stay where they are, as no shard could hold them all.
    """
    members = saved(_with_hubs(edges, nodes))
    volumes = members.groupBy("hub").agg(F.sum("size").alias("volume"))
    parts = _bin_pack_clusters(
        dict(volumes.filter(F.col("volume") > shards.margin).collect()), shards
    )
    if not parts:
        return _fill_smallest_shards(members, [0] * shards.count), edges
    listed = F.inline(F.from_json(F.lit(json.dumps(parts)), _CLUSTER_PARTS_SCHEMA))
    plan = F.broadcast(nodes.sparkSession.range(1, numPartitions=1).select(listed))
    queued = _with_cumulative_size(members.join(plan, "hub", "semi"), "hub").join(
        plan, "hub"
    )
    in_parts = queued.filter(
        (F.col("start") <= F.col("middle")) & (F.col("middle") < F.col("end"))
    )
    large = saved(in_parts.select(*members.columns, "shard", "is_cut"))
    scattered = _fill_smallest_shards(
        members.join(plan, "hub", "anti"), shards.loads(large)
    )
    movable = salted_join(edges, large.filter("is_cut"), "doc_id", "neighbour", "anti")
    return scattered.unionByName(large.drop("is_cut")), saved(movable)


def _count_neighbours_by_shard(edges: DataFrame, placement: DataFrame) -> DataFrame:
    """Each placed node with the ``count`` of its neighbours in every ``target`` shard that has some."""
    around = _join_neighbour_values(edges, placement, F.col("shard").alias("target"))
    return around.groupBy("doc_id", "target").count().join(placement, "doc_id")


def _propose_moves(edges: DataFrame, placement: DataFrame) -> DataFrame:
    """The nodes that have more neighbours in a ``target`` shard than in their own, and that ``gain``."""
    at_home = F.when(F.col("target") == F.col("shard"), F.col("count")).otherwise(0)
    choices = _count_neighbours_by_shard(edges, placement).groupBy(
        "doc_id", "size", "shard"
    )
    return choices.agg(
        F.max_by("target", F.struct("count", F.xxhash64("doc_id", "target"))).alias(
            "target"
        ),
        (F.max("count") - F.sum(at_home)).alias("gain"),
        F.sum("count").alias("degree"),
    ).filter("gain > 0")


def _drop_conflicting_moves(
    edges: DataFrame, wishes: DataFrame, iteration: int
) -> DataFrame:
    """Wishes of which no two are neighbours', so that every move gains what it expects.

    Nodes with few neighbours go first in even iterations, and last in odd ones.
    """
    turn = F.col("degree") + F.xxhash64("doc_id", F.lit(iteration // 2)) / 2.0**65
    ordered = wishes.withColumn("turn", -turn if iteration % 2 else turn)
    around = _join_neighbour_values(edges, ordered, F.col("turn"))
    compared = ordered.join(
        around.groupBy("doc_id").agg(F.min("turn").alias("rival")), "doc_id", "left"
    )
    return compared.filter("rival IS NULL OR turn < rival").select(*wishes.columns)


def _apply_move_quotas(
    moves: DataFrame, may_gain: list[float], may_lose: list[float]
) -> DataFrame:
    """The moves within the quota of their pair of shards, those that gain most per byte first.

    Two shards trade equal volumes freely. Demand beyond that shares what the target may gain and
    what the source may lose.
    """
    demand = moves.groupBy("shard", "target").agg(F.sum("size").alias("demand"))
    pair = Window.partitionBy(F.least("shard", "target"), F.greatest("shard", "target"))
    traded = F.sum("demand").over(pair) - F.max("demand").over(pair)
    surplus = F.col("demand") - F.col("traded")

    def share_of(limits: list[float], side: str) -> Column:
        share = F.try_divide(surplus, F.sum(surplus).over(Window.partitionBy(side)))
        return share * F.get(F.lit(limits), side)

    allowance = F.least(share_of(may_gain, "target"), share_of(may_lose, "shard"))
    quota = F.col("traded") + F.greatest(allowance, F.lit(0))
    quotas = demand.withColumn("traded", traded).select(
        "shard", "target", quota.alias("quota")
    )
    draw = F.xxhash64("doc_id")
    price = F.floor(F.log2(F.col("size") / F.col("gain")))
    queued = running_sum(
        moves,
        F.col("size"),
        by=["shard", "target"],
        slices=[price, hash_slice(moves, draw)],
        order=[draw, F.col("doc_id")],
        facts=quotas,
    )
    return queued.filter("before + size <= quota").select("doc_id", "target")


def _apply_moves(placement: DataFrame) -> DataFrame:
    return placement.withColumn("shard", F.coalesce("target", "shard")).drop("target")


def _colocate_split_clusters(
    edges: DataFrame, placement: DataFrame, shards: _ShardSpec
) -> DataFrame:
    """Move each split circle that has no outside links, whole, to a shard with room. This cuts no link."""
    around = _join_neighbour_values(
        edges, placement, F.col("hub").alias("far")
    ).groupBy("doc_id")
    reach = around.agg(F.min("far").alias("lowest"), F.max("far").alias("highest"))
    is_split = F.every(F.expr("lowest = hub AND highest = hub")) & (
        F.min("shard") < F.max("shard")
    )
    circles = placement.join(reach, "doc_id").groupBy("hub")
    split = saved(
        circles.agg(F.sum("size").alias("size"), is_split.alias("is_split")).filter(
            "is_split"
        )
    )
    staying = salted_join(placement, split.select("hub"), "hub", "doc_id", "anti")
    poured = _fill_smallest_shards(
        split.selectExpr("hub AS doc_id", "size"), shards.loads(staying)
    )
    moves = poured.selectExpr("doc_id AS hub", "shard AS target")
    return _apply_moves(salted_join(placement, moves, "hub", "doc_id", "left"))


def _propagate_labels(
    edges: DataFrame, placement: DataFrame, shards: _ShardSpec, max_iterations: int
) -> DataFrame:
    """Move nodes until none wishes to, or until the quotas admit none in either order of turns."""
    tables = Workspace()
    first_loads = shards.loads(placement)
    idle = 0
    for iteration in range(max_iterations):
        wishes = tables.saved(_propose_moves(edges, placement))
        if wishes.isEmpty():
            break
        loads = shards.loads(placement)
        may_gain = [shards.mean + shards.margin - load for load in loads]
        may_lose = [
            shards.margin + load - first for load, first in zip(loads, first_loads)
        ]
        moves = _apply_move_quotas(
            tables.saved(_drop_conflicting_moves(edges, wishes, iteration)),
            may_gain,
            may_lose,
        )
        moved = tables.concluded(placement.join(moves, "doc_id", "left"))
        placement = _apply_moves(moved)
        idle = idle + 1 if moved.filter("target >= 0").isEmpty() else 0
        if idle == 2 or iteration == max_iterations - 1:
            if idle < 2:
                logger.warning(
                    "label propagation was stopped after %d iterations", max_iterations
                )
            return tables.concluded(_colocate_split_clusters(edges, placement, shards))
    return placement


def assign_balanced_shards(
    sizes: DataFrame,
    links: DataFrame,
    shards: int,
    slack: float = BALANCE_TOLERANCE,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Give each ``doc_id`` of a table of positive ``size`` values a ``shard``, cutting few links.

    ``links`` has ``doc_id`` and ``neighbour``; loops, repeats and unknown ends do not count. Shards
    stay within ``slack`` of the mean, give or take single documents, so copies are split only if no
    shard has room for all of them. Rows that share an id, null included, are one document of their
    total size. The number of links left cut is logged, and so is a stop at ``max_iterations``.
    """
    if shards < 1 or slack <= 0:
        raise ValueError("there must be at least one shard, and some slack")
    both_ways = links.select("doc_id", "neighbour").union(
        links.select("neighbour", "doc_id")
    )
    edges = saved(both_ways.filter("doc_id != neighbour").distinct())
    ends = edges.selectExpr("doc_id", "0 AS size", "1 AS degree")
    marked = (
        sizes.selectExpr("doc_id", "size", "0 AS degree").union(ends).groupBy("doc_id")
    )
    nodes = saved(
        marked.agg(F.sum("size").alias("size"), F.sum("degree").alias("degree")).filter(
            "size > 0"
        )
    )
    figures = nodes.agg(F.sum("size"), F.avg("size"), F.sum("degree")).first()
    total, typical, edge_count = (figure or 0 for figure in figures)
    layout = _ShardSpec(shards, total / shards, slack * total / shards)

    placement = nodes.selectExpr("doc_id", "size", "0 AS shard").limit(0)
    if edge_count:
        start, movable = _initialize_placement(
            edges, nodes.filter("degree > 0"), layout
        )
        placement = _propagate_labels(movable, start, layout, max_iterations).select(
            placement.columns
        )
        cut = (
            _count_neighbours_by_shard(edges, placement)
            .filter("target != shard")
            .agg(F.sum("count"))
            .first()[0]
            or 0
        )
        logger.info("%d of %d links are cut", cut // 2, edge_count // 2)
    # Small documents come last, to even out what the large ones leave.
    for kind in (F.col("size") > typical, F.col("size") <= typical):
        unlinked = nodes.filter((F.col("degree") == 0) & kind).drop("degree")
        placement = placement.union(
            _fill_smallest_shards(unlinked, layout.loads(placement))
        )
    return placement


def _split_hot_ids(rows: DataFrame, outline: DataFrame, shards: int) -> DataFrame:
    """The outline of the rows, with an id of its own for each row of a crowded id.

    No more than ``shards / CROWDED_SHARE`` ids can be crowded, so they are collected.
    """
    limit = (
        HOT_ID_SHARD_FRACTION * (outline.agg(F.sum("size")).first()[0] or 0) / shards
    )
    totals = outline.groupBy("doc_id").agg(
        F.sum("size").alias("size"), F.count("*").alias("rows")
    )
    ids = {
        row.doc_id
        for row in totals.filter(
            (F.col("rows") > shards) & (F.col("size") > limit)
        ).collect()
    }
    if not ids:
        return outline
    is_crowded = F.when(F.isnull("doc_id"), None in ids).otherwise(
        F.col("doc_id").isin(ids - {None})
    )
    crowd = (
        rows.filter(is_crowded)
        .withColumn("content", F.xxhash64(F.to_json("document")))
        .drop("document")
    )
    numbered = with_global_rank(crowd, [F.col("content"), F.col("address")])
    renamed = numbered.withColumn("doc_id", F.xxhash64("doc_id", "rank"))
    return outline.filter(~is_crowded).union(renamed.select(outline.columns))


def _with_slots(placed: DataFrame, keep_order: bool) -> DataFrame:
    """Number each shard's rows, slice by slice, in their stored order or in that of their ids' hashes."""
    draw = F.xxhash64(F.lit("slot"), "doc_id")
    if keep_order:
        slices = [F.col("file"), F.floor(F.col("address.row") / ROWS_PER_SLICE)]
        order = []
    else:
        slices = [hash_slice(placed, draw)]
        order = [draw, F.col("doc_id"), F.col("size")]
    numbered = running_sum(
        placed, F.lit(1), by=["shard"], slices=slices, order=[*order, F.col("address")]
    )
    return numbered.select("address", "shard", F.col("before").alias("slot"))


def shard_documents(
    documents: DataFrame,
    links: DataFrame,
    shards: int,
    size: Column,
    keep_order: bool = False,
) -> DataFrame:
    """Each input row as the struct ``document``, with its ``shard`` and its ``slot`` there, from 0.

    Shards are nearly equal in ``size``. With ``keep_order``, slots follow the order of the input's
    files, or else of its partitions; by default they are shuffled. All is decided on ids and sizes,
    and the documents are joined to that last.

    A null or smaller size counts as 1. Rows that share an id, null included, share a shard and get a
    slot each. If they outnumber the shards and would fill over half of one, they are placed one by
    one instead, without links. A document is never split, however long, and hashes of the id break
    ties. Any other columns are carried along; no rows give no rows.
    """
    measured = F.greatest(size.cast("long"), F.lit(1)).alias("size")
    rows = with_row_address(documents, F.col("doc_id").cast("long"), measured)
    outline = _split_hot_ids(rows, saved(rows.drop("document")), shards)
    placement = assign_balanced_shards(outline, links, shards).select(
        F.col("doc_id").alias("placed"), "shard"
    )
    placed = outline.join(placement, F.col("doc_id").eqNullSafe(F.col("placed")))
    # Hashing the narrow side spares the documents a sort.
    slots = saved(_with_slots(placed, keep_order)).hint("shuffle_hash")
    return rows.join(slots, "address").select("document", "shard", "slot")


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write a table with ``shard`` and ``slot`` as Parquet in slot order, a new subfolder per shard."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(folder)
