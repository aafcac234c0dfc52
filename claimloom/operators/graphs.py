"""Chain resolution and connected components, in a number of iterations logarithmic in chain or component size.

Each iteration is written to the shared checkpoint folder. This truncates the lineage, and losing an executor
costs at most the current iteration.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimloom.operators.changes import union_all
from claimloom.operators.joins import join_skewed
from claimloom.plans.lineage import materialize, materialize_measured
from claimloom.plans.sizing import coalesce_by_size


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve each `node` to its terminal node by following `successor` links.

    `links` must have one row per node. The result adds the terminal node `end` and the number of `hops` to it;
    both are null for nodes that are in a cycle or lead into one. Each iteration uses pointer jumping: every
    unresolved node takes over its current target's pointer, doubling the distance covered. An unresolved acyclic
    chain always has a node that resolves in the next iteration, so if none resolves, only cycles remain.
    """
    unresolved = materialize(
        links.select(
            "node",
            "successor",
            F.col("successor").alias("end"),
            F.lit(1).cast("bigint").alias("hops"),
            F.lit(False).alias("arrived"),
        ),
        "chains",
    )
    resolved = []
    while True:
        updated, metrics = materialize_measured(
            _jump_pointers(unresolved, union_all([unresolved, *resolved])),
            "chains",
            nodes=F.count("*"),
            arrived=F.count_if("arrived"),
        )
        resolved.append(updated.filter("arrived"))
        unresolved = updated.filter(~F.col("arrived"))
        if metrics["arrived"] in (0, metrics["nodes"]):
            break
    resolved_columns = {
        column: F.when(F.col("arrived"), F.col(column)) for column in ("end", "hops")
    }
    return (
        union_all([unresolved, *resolved]).withColumns(resolved_columns).drop("arrived")
    )


def _jump_pointers(unresolved: DataFrame, all_nodes: DataFrame) -> DataFrame:
    next_pointers = all_nodes.select(
        F.col("node").alias("end"),
        F.col("end").alias("next_end"),
        F.col("hops").alias("next_hops"),
        F.col("arrived").alias("next_arrived"),
    )
    return join_skewed(
        unresolved, next_pointers, ["end"], "left", spread_by="node"
    ).select(
        "node",
        "successor",
        F.coalesce("next_end", "end").alias("end"),
        (F.col("hops") + F.zeroifnull("next_hops")).alias("hops"),
        F.coalesce("next_arrived", F.lit(True)).alias("arrived"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` that has an edge (`a`, `b`) to another node with its `component`, the id of one member.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis",
    2020): each node merges into the neighbour with the lowest hash. The graph shrinks by a constant factor per
    iteration, so the total cost is about that of a few passes over the input. The task count shrinks with the graph.
    """
    contractions = []
    for seed in count():
        edges, metrics = materialize_measured(
            _normalize_edges(edges), "components", edges=F.count("*")
        )
        if contractions and not metrics["edges"]:
            break
        contractions.append(_find_min_neighbours(edges, seed))
        for endpoint in ("a", "b"):
            mapping = contractions[-1].withColumnRenamed("node", endpoint)
            edges = (
                coalesce_by_size(join_skewed(edges, mapping, [endpoint]))
                .drop(endpoint)
                .withColumnRenamed("component", endpoint)
            )

    # A component keeps its label from the iteration in which its last edge was contracted.
    labels = contractions.pop()
    for contraction in reversed(contractions):
        next_labels = labels.select(
            F.col("node").alias("component"), F.col("component").alias("merged_into")
        )
        labels = coalesce_by_size(
            join_skewed(
                contraction, next_labels, ["component"], "left", spread_by="node"
            )
        ).select("node", F.coalesce("merged_into", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return coalesce_by_size(
        non_loop_edges.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hash_node(column: str) -> Column:
        return F.xxhash64(F.lit(seed), column)

    min_endpoint = F.when(hash_node("a") <= hash_node("b"), F.col("a")).otherwise(
        F.col("b")
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return coalesce_by_size(
        candidates.groupBy("node").agg(
            F.min_by("offer", hash_node("offer")).alias("component")
        )
    )
