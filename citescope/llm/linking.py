"""Find which members of a group are connected by similarity, without enumerating pairs or loading a whole group.

Each group is split into blocks of bounded weight, and a few *anchor* members are replicated to every block. Within a
block, members are compared unless they are already known to be connected. The members connected to the group's
dominant anchor form its core component and need no further comparison with each other. Only the *unmatched* members,
those outside the core, are then compared with the other blocks. A huge group of near-duplicates therefore takes
linear time, and a group compared in this way loses no connections.

A group with very many unmatched members, such as unrelated texts with a common footer, can be refined into subgroups
instead. Refinement is probabilistic: it loses the edge between two similar members that share no subgroup.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citescope.llm.blocks import mix64, rebatch_by_key
from citescope.llm.documents import index_range
from citescope.plans.joins import broadcast_if_small, join_lookup
from citescope.plans.staging import stage_compact

# Takes a block's rows and returns a predicate that tests whether the row at one index is similar to those at others.
ComparatorFactory = Callable[[pa.RecordBatch], Callable[[int, np.ndarray], np.ndarray]]

_NUM_ANCHORS = 8
_UNMATCHED_BLOCKS_THRESHOLD = 8
_MAX_REFINEMENTS = 8


def build_similarity_edges(
    members: DataFrame,
    payloads: DataFrame,
    compare: ComparatorFactory,
    block_weight: int,
    refine: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return edges (`a`, `b`) that connect two members of a group only if a path of similar members does.

    `members` has a bigint `group`, `doc_id` and `weight`; `payloads` has the columns `compare` needs per `doc_id`.
    `refine` takes the members and payloads of groups with too many unmatched members, and returns the members of the
    subgroups that replace them. A group that is still oversized after several refinements is compared in full.

    Without `refine`, every such path is found. With it, members that share no subgroup may never be compared.
    With `hyperminhash.longer_bands`, a pair of similarity 0.75 drops out of a group with a probability of about 11%
    after one step and 19% after all eight, so callers must give each pair many candidate groups. With 64 bands, all
    refined eight times, the false negative rate is about 2 in 100,000, compared with 3e-11 without refinement.
    """
    edge_dfs = []
    for refinements_left in range(_MAX_REFINEMENTS if refine else 0, -1, -1):
        labelled = _assign_roots(
            _assign_blocks(members, payloads, block_weight),
            compare,
            firsts_against_rest=False,
        )
        # Only members of multi-block groups are compared again, so only they keep their payloads.
        payload_cols = {
            name: F.when(F.col("blocks") > 1, F.col(name))
            for name in payloads.columns
            if name != "doc_id"
        }
        labelled = stage_compact(
            labelled.filter("root != doc_id OR blocks > 1").withColumns(payload_cols)
        )
        edge_dfs.append(labelled.select("doc_id", "root"))

        multi_block_members = labelled.filter(
            (F.col("blocks") > 1) & (F.col("block") == _block_id("blocks"))
        )
        cores = stage_compact(_find_core_components(multi_block_members, block_weight))
        if cores.isEmpty():
            break
        unresolved = multi_block_members.join(broadcast_if_small(cores), "group")
        should_refine = (F.col("stray_blocks") > _UNMATCHED_BLOCKS_THRESHOLD) & F.lit(
            refinements_left > 0
        )
        relabelled = _assign_roots(
            _build_unmatched_tiles(unresolved.filter(~should_refine)),
            compare,
            firsts_against_rest=True,
        )
        edge_dfs.append(relabelled.filter("root != known").select("known", "root"))
        if cores.filter(should_refine).isEmpty():
            break
        members = stage_compact(refine(unresolved.filter(should_refine)))
        payloads = multi_block_members.select(payloads.columns).dropDuplicates(
            ["doc_id"]
        )
    return reduce(DataFrame.union, edge_dfs).toDF("a", "b")


def find_connected_components(
    edges: DataFrame, links_per_task: int = 1_000_000
) -> DataFrame:
    """Return the `component_id`, the smallest reachable id, for each `doc_id` with an edge.

    Each iteration repartitions the edges evenly into tasks of bounded size, which contract their local components.
    Edges between contracted nodes carry over to the next iteration, and their count falls by a constant factor.
    """
    edges, roots = _deduplicate_edges(edges), None
    while True:
        num_partitions = max(1, -(-edges.count() // links_per_task))
        local_roots = edges.repartition(num_partitions).mapInArrow(
            _find_local_roots, "node bigint, root bigint, rank bigint"
        )
        root_mapping = stage_compact(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        roots = (
            root_mapping
            if roots is None
            else stage_compact(_remap_ids(roots, "root", root_mapping))
        )
        if num_partitions == 1:
            break
        edges = _deduplicate_edges(
            _remap_ids(_remap_ids(edges, "a", root_mapping), "b", root_mapping)
        )
    component_ids = stage_compact(
        roots.groupBy("root").agg(F.min("node").alias("component_id"))
    )
    return roots.join(broadcast_if_small(component_ids), "root").select(
        F.col("node").alias("doc_id"), "component_id"
    )


def _block_id(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "group"), F.col(num_blocks_col))


def _assign_blocks(
    members: DataFrame, payloads: DataFrame, block_weight: int
) -> DataFrame:
    """Assign each member of a non-singleton group to a `block`. Replicate anchors to every block, flagged as `first`."""
    anchors = F.array(
        *(
            F.min_by("doc_id", F.xxhash64("doc_id", F.lit(seed)))
            for seed in range(_NUM_ANCHORS)
        )
    )
    num_blocks = F.when(F.count("*") > 1, F.ceil(F.sum("weight") / block_weight))
    groups = members.groupBy("group").agg(
        num_blocks.alias("blocks"), F.when(num_blocks > 1, anchors).alias("anchors")
    )
    is_anchor = F.coalesce(F.array_contains("anchors", F.col("doc_id")), F.lit(False))
    members = members.join(
        broadcast_if_small(stage_compact(groups.filter("blocks > 0"))), "group"
    )
    members = members.select(
        "group",
        "doc_id",
        "weight",
        "blocks",
        F.col("doc_id").alias("known"),
        is_anchor.alias("first"),
    )
    block_ids = F.when(F.col("first"), index_range(F.col("blocks"))).otherwise(
        F.array(_block_id("blocks"))
    )
    return members.join(payloads, "doc_id").withColumn("block", F.explode(block_ids))


def _find_core_components(labelled: DataFrame, block_weight: int) -> DataFrame:
    """For each group with unmatched members, return its `core` root and how many blocks they fill (`stray_blocks`)."""
    components = labelled.groupBy("group", "root").agg(F.sum("weight").alias("weight"))
    core = F.max(F.struct("weight", "root"))["root"]
    unmatched_blocks = (F.sum("weight") - F.max("weight")) / block_weight
    cores = components.groupBy("group").agg(
        core.alias("core"), F.ceil(unmatched_blocks).alias("stray_blocks")
    )
    return cores.filter("stray_blocks > 0")


def _build_unmatched_tiles(members: DataFrame) -> DataFrame:
    """Pair each block of a group's unmatched members with each block of the full group."""

    def build_tiles(
        count: Column, is_first: bool, tile_id: Callable[[Column], Column]
    ) -> Column:
        return F.transform(
            index_range(count),
            lambda i: F.struct(
                F.lit(is_first).alias("first"), tile_id(i).alias("block")
            ),
        )

    num_blocks = F.col("blocks")
    unmatched_tiles = build_tiles(
        F.when(F.col("root") != F.col("core"), num_blocks),
        True,
        lambda i: _block_id("stray_blocks") * num_blocks + i,
    )
    member_tiles = build_tiles(
        F.col("stray_blocks"), False, lambda i: i * num_blocks + _block_id("blocks")
    )
    tiled = members.drop("known", "first", "block").select(
        "*", F.inline(F.concat(unmatched_tiles, member_tiles))
    )
    return tiled.drop("core", "stray_blocks").withColumnRenamed("root", "known")


def _assign_roots(
    block_members: DataFrame, compare: ComparatorFactory, firsts_against_rest: bool
) -> DataFrame:
    """Add each row's component `root` within its block. Rows with the same `known` value start out connected."""
    label_partition = partial(
        _assign_tile_roots, compare=compare, firsts_against_rest=firsts_against_rest
    )
    return (
        block_members.withColumn("tile", F.xxhash64("group", "block"))
        .repartition("tile")
        .sortWithinPartitions("tile", F.desc("first"), "doc_id")
        .mapInArrow(
            label_partition,
            block_members.withColumn("root", F.lit(None).cast("bigint")).schema,
        )
    )


def _assign_tile_roots(
    batches: Iterator[pa.RecordBatch],
    compare: ComparatorFactory,
    firsts_against_rest: bool,
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "tile", 1024):
        tiles = batch["tile"].to_numpy()
        roots = batch["known"].to_numpy().copy()
        is_first = batch["first"].to_numpy(zero_copy_only=False)
        for start, stop in pairwise(
            [0, *np.flatnonzero(tiles[1:] != tiles[:-1]) + 1, len(batch)]
        ):
            num_probes = (
                np.count_nonzero(is_first[start:stop]) if firsts_against_rest else None
            )
            _union_similar_rows(
                roots[start:stop], compare(batch.slice(start, stop - start)), num_probes
            )
        yield batch.drop_columns("tile").append_column("root", pa.array(roots))


def _union_similar_rows(
    roots: np.ndarray,
    is_similar: Callable[[int, np.ndarray], np.ndarray],
    num_probes: int | None,
) -> None:
    """Give connected rows the earliest row's root. With `num_probes`, compare only that many leading rows to the rest."""
    for row in range(len(roots) - 1 if num_probes is None else num_probes):
        start = row + 1 if num_probes is None else num_probes
        candidates = start + np.flatnonzero(roots[start:] != roots[row])
        if len(candidates) and len(matches := candidates[is_similar(row, candidates)]):
            in_component = np.isin(roots, roots[matches]) | (roots == roots[row])
            roots[in_component] = roots[in_component.argmax()]


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return stage_compact(
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _remap_ids(df: DataFrame, column: str, root_mapping: DataFrame) -> DataFrame:
    lookup = root_mapping.select(
        F.col("node").alias(column), F.col("root").alias("moved")
    )
    return (
        join_lookup(df, lookup, [column])
        .withColumn(column, F.coalesce("moved", column))
        .drop("moved")
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over a partition's edges. Roots are chosen by hashed id, so even a path graph contracts quickly."""
    if not (
        endpoints := [
            np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
            for batch in batches
        ]
    ):
        return
    endpoints = np.concatenate(endpoints, axis=1).ravel()
    ranks, first_indices, node_indices = np.unique(
        mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    edges = node_indices.reshape(2, -1)
    parents = np.arange(len(ranks))
    while edges.size:
        np.minimum.at(parents, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        edges = parents[edges]
        edges = edges[:, edges[0] != edges[1]]
    yield pa.record_batch(
        {"node": nodes, "root": nodes[parents], "rank": ranks[parents]}
    )
