"""Connected components under a pairwise predicate evaluated within groups, without materializing all pairs.

A task compares the members of a *tile* with each other, skips pairs already known to be connected, and returns only
a spanning forest. A small group is a single tile. A large group is first hash-partitioned into tiles twice, with
different salts, which connects large clusters of near duplicates at linear cost. After that, only members outside
the group's largest component are compared, block by block, with the rest. Every pair that could merge two components
is therefore tested.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.llm.arrays import concat_ranges, find_run_starts, slices
from claimloom.llm.tasks import Batches, map_batches
from claimloom.operators.graphs import connected_components
from claimloom.operators.joins import join_lookup
from claimloom.plans.lineage import materialize, materialize_measured
from claimloom.plans.sizing import coalesce_by_size

# Returns a match mask for pairs of left and right row indices. Within a call, a tile's pairs share one left index.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds the predicate for a table of complete tiles.
PairPredicateFactory = Callable[[pa.Table], PairPredicate]

# Approximate number of edges a task contracts at a time. Each edge takes 16 bytes.
LINKS_PER_TASK = 1_000_000

_EDGE_SCHEMA = "a bigint, b bigint"


def connect_within_groups(
    members: DataFrame, make_predicate: PairPredicateFactory, tile_bytes: int
) -> DataFrame:
    """Return a materialized DataFrame of `id` and `component` for members that match another in their group.

    `members` must be materialized and contain `group`, `id`, the member's `size` in bytes, the columns the predicate
    reads, and the number of `tiles` the group needs. `tiles` must be 1 for all of a group's members or for none.
    """
    is_split = F.col("tiles") > 1
    n_tiles = F.col("tiles")
    tiled = members.withColumn(
        "deal", F.explode(F.sequence(F.lit(0), is_split.cast("int")))
    )
    tiled = tiled.withColumns(
        {
            "tile": F.xxhash64(
                "group", "deal", F.pmod(F.xxhash64("group", "deal", "id"), n_tiles)
            ),
            "component": F.col("id"),
            "asks": F.lit(True),
            "answers": F.lit(True),
        }
    )
    components = assign_component_ids(
        _find_spanning_edges(tiled, make_predicate, tile_bytes)
    )
    if members.filter(is_split).isEmpty():
        return components
    labelled = join_lookup(members.filter(is_split), components, "id", "left")
    remaining = _build_remaining_tiles(
        labelled.withColumn("component", F.coalesce("component", "id")), tile_bytes
    )
    if remaining is None:
        return components
    return assign_component_ids(
        _find_spanning_edges(remaining, make_predicate, tile_bytes).union(components)
    )


def assign_component_ids(edges: DataFrame) -> DataFrame:
    """Label each `id` in the edges (`a`, `b`) with its lowest reachable id as `component`, and materialize the result."""
    edges = materialize(edges.filter(F.col("a") != F.col("b")), "links")
    star_edges = map_batches(
        edges, partial(_contract_edges, limit=LINKS_PER_TASK), _EDGE_SCHEMA
    )
    labels = materialize(connected_components(star_edges), "labels")
    min_ids = coalesce_by_size(
        labels.groupBy("component").agg(F.min("node").alias("lowest"))
    )
    relabelled = join_lookup(
        labels, materialize(min_ids, "lowest"), "component", "inner"
    )
    return materialize(
        relabelled.select(
            F.col("node").alias("id"), F.col("lowest").alias("component")
        ),
        "labels",
    )


def _build_remaining_tiles(members: DataFrame, tile_bytes: int) -> DataFrame | None:
    """Build tiles pairing each block outside a group's largest component with every block in the group.

    Return None if every group is already a single component.
    """

    def count_blocks(size: Column) -> Column:
        return F.ceil(size / tile_bytes)

    groups, metrics = materialize_measured(
        members.groupBy("group", "component")
        .agg(F.sum("size").alias("size"))
        .groupBy("group")
        .agg(
            F.max_by("component", F.struct("size", "component")).alias("main"),
            count_blocks(F.sum("size") - F.max("size")).alias("stray_blocks"),
            count_blocks(F.max("size")).alias("main_blocks"),
        )
        .filter(F.col("stray_blocks") > 0),
        "groups",
        groups=F.count("*"),
    )
    if not metrics["groups"]:
        return None
    block, other_block, n_minor, n_main = map(
        F.col, ("block", "other", "stray_blocks", "main_blocks")
    )
    is_minor = F.col("component") != F.col("main")
    id_hash = F.xxhash64("id")
    return (
        join_lookup(members, groups, "group", "inner")
        .withColumn(
            "block",
            F.when(is_minor, F.pmod(id_hash, n_minor)).otherwise(
                n_minor + F.pmod(id_hash, n_main)
            ),
        )
        .withColumn(
            "other",
            F.explode(
                F.sequence(
                    F.lit(0), F.when(is_minor, n_minor + n_main).otherwise(n_minor) - 1
                )
            ),
        )
        .withColumns(
            {
                "tile": F.xxhash64(
                    "group", F.least(block, other_block), F.greatest(block, other_block)
                ),
                "asks": block <= other_block,
                "answers": block >= other_block,
            }
        )
    )


def _find_spanning_edges(
    tiled: DataFrame, make_predicate: PairPredicateFactory, tile_bytes: int
) -> DataFrame:
    def find_edges(batches: Batches) -> Batches:
        for members in _rebatch_by_tile(batches, 2 * tile_bytes):
            edges = np.unique(
                members["id"].to_numpy()[
                    _build_spanning_forest(members, make_predicate(members))
                ],
                axis=0,
            )
            yield pa.record_batch({"a": edges[:, 0], "b": edges[:, 1]})

    return map_batches(
        tiled.repartition("tile").sortWithinPartitions("tile", F.desc("asks"), "id"),
        find_edges,
        _EDGE_SCHEMA,
    )


def _rebatch_by_tile(batches: Batches, limit: int) -> Iterator[pa.Table]:
    """Rebatch rows sorted by tile into tables of complete tiles, each at most `limit` bytes or a single tile."""

    def split_by_size(table: pa.Table) -> Iterator[pa.Table]:
        starts = find_run_starts(table["tile"].to_numpy())
        offsets = np.append(starts, table.num_rows)
        for tile_slice in slices(
            np.add.reduceat(table["size"].to_numpy(), starts), limit
        ):
            yield table[
                offsets[tile_slice.start] : offsets[tile_slice.stop]
            ].combine_chunks()

    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        last_tile_start = find_run_starts(table["tile"].to_numpy())[-1]
        yield from split_by_size(table[:last_tile_start])
        pending_batches = table[last_tile_start:].to_batches()
    if pending_batches:
        yield from split_by_size(pa.Table.from_batches(pending_batches))


def _build_spanning_forest(members: pa.Table, predicate: PairPredicate) -> np.ndarray:
    """Return spanning edges as pairs of row indices.

    Tiles are processed in lockstep: each iteration compares one probe row per tile with the rows after it.
    The `asks` column flags probe rows, and `answers` flags the candidates they may be compared with.
    """
    is_probe = members["asks"].to_numpy()
    is_candidate = members["answers"].to_numpy()
    starts = find_run_starts(members["tile"].to_numpy())
    stops = np.append(starts[1:], members.num_rows)
    labels = np.unique(members["component"].to_numpy(), return_inverse=True)[1]
    probes = starts
    edges = [np.empty((0, 2), np.intp)]
    while len(probes):
        n_following = stops - probes - 1
        left = np.repeat(probes, n_following)
        right = concat_ranges(probes + 1, n_following)
        is_disconnected = labels[left] != labels[right]
        should_compare = is_disconnected & is_candidate[right] & is_probe[left]
        pairs = np.column_stack([left[should_compare], right[should_compare]])
        if len(pairs) and len(pairs := pairs[predicate(pairs[:, 0], pairs[:, 1])]):
            edges.append(pairs)
            labels = _find_roots(members.num_rows, labels[pairs])[labels]
        is_active = (
            np.isin(probes, left[is_disconnected], kind="table") & is_probe[probes]
        )
        probes = probes[is_active] + 1
        stops = stops[is_active]
    return np.concatenate(edges)


def _find_roots(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Return the lowest node in each node's connected component."""
    roots = np.arange(n_nodes)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(roots, edges.max(axis=1), edges.min(axis=1))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
    return roots


def _contract_edges(batches: Batches, limit: int) -> Batches:
    """Contract edges into stars that link each id to its lowest locally reachable id, preserving the components."""

    def build_star_edges(edges: list[np.ndarray]) -> pa.RecordBatch:
        ids, endpoints = np.unique(np.concatenate(edges), return_inverse=True)
        root_ids = ids[_find_roots(len(ids), endpoints.reshape(-1, 2))]
        return pa.record_batch(
            {"a": ids[ids != root_ids], "b": root_ids[ids != root_ids]}
        )

    buffer = []
    for batch in batches:
        buffer.append(np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        if sum(map(len, buffer)) >= limit:
            yield build_star_edges(buffer)
            buffer = []
    if buffer:
        yield build_star_edges(buffer)
