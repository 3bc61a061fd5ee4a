"""Iterative join-based graph algorithms.

Every iteration is materialized, so losing an executor only requires recomputing one iteration.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tunemill.operators.joins import joined_repeatedly, skew_join
from tunemill.scratch import materialize


def _materialize_with_sum(df: DataFrame, expr: str) -> tuple[DataFrame, float]:
    """Materialize `df` and sum a SQL expression over its rows in the same pass."""
    observation = Observation()
    result = materialize(
        df.observe(observation, F.expr(f"coalesce(sum({expr}), 0) AS total"))
    )
    return result, observation.get["total"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` labels for a graph of undirected `(source, target)` edges.

    The label is an arbitrary node of the component. Isolated nodes need a self-loop. Each iteration
    contracts every node into the neighbour with the lowest hash, shrinking even a long chain by a
    constant factor (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    """
    symmetric = edges.select("source", "target").union(edges.select("target", "source"))
    links = symmetric.where(F.col("source") != F.col("target")).withColumn(
        "is_link", lit(True)
    )
    # Rows where `is_link` is false map an original node (`source`) to its merged node (`target`).
    memberships = symmetric.select("source", "source", lit(False))
    graph = materialize(links.union(memberships).distinct())
    for step in count():
        graph, link_count = _materialize_with_sum(
            _merge_neighbours(graph, step), "int(is_link)"
        )
        if link_count == 0:
            break
    return graph.select(
        F.col("source").alias("node"), F.col("target").alias("component")
    )


def _merge_neighbours(graph: DataFrame, step: int) -> DataFrame:
    endpoints = [
        struct(
            xxhash64(lit(f"step {step}"), col).alias("hash"), F.col(col).alias("node")
        )
        for col in ("source", "target")
    ]
    merges = (
        graph.where("is_link").groupBy("source").agg(F.min(least(*endpoints))["node"])
    )
    merges = materialize(merges.toDF("node", "merged"))
    for col, should_relabel in {
        "target": lit(True),
        "source": F.col("is_link"),
    }.items():
        graph = (
            skew_join(graph, merges.withColumnRenamed("node", col), [col], "left")
            .withColumn(col, coalesce(when(should_relabel, F.col("merged")), col))
            .drop("merged")
        )
    return graph.where("source != target OR NOT is_link").distinct()


def hop_distances(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a breadth-first search from `sources`; `node`s are adjacent if they share a `clique`.

    Returns `(node, hops, reached_from)` for reachable nodes, where `reached_from` is the smallest
    neighbour that is one hop closer. Traversal joins through cliques without enumerating pairs.
    """
    null_parent = lit(None).cast(sources.schema["node"].dataType).alias("reached_from")
    levels = [materialize(sources.select("node", lit(0).alias("hops"), null_parent))]
    with (
        joined_repeatedly(memberships, ["node"]) as by_node,
        joined_repeatedly(memberships, ["clique"]) as by_clique,
    ):
        while True:
            frontier_cliques = (
                by_node.join(levels[-1].drop("reached_from"))
                .groupBy("clique", (F.col("hops") + 1).alias("hops"))
                .agg(F.min("node").alias("reached_from"))
            )
            # A neighbour of the frontier is in the current, previous or next level. Nodes from the
            # first two are unioned in with null `hops`, so the filter below excludes them.
            visited = reduce(DataFrame.union, levels[-2:]).select("node")
            next_frontier = (
                by_clique.join(frontier_cliques)
                .unionByName(visited, allowMissingColumns=True)
                .groupBy("node")
                .agg(F.min(struct("hops", "reached_from")).alias("way"))
                .where(F.col("way.hops").isNotNull())
                .select("node", "way.*")
            )
            level, size = _materialize_with_sum(next_frontier, "1")
            if size == 0:
                return reduce(DataFrame.union, levels)
            levels.append(level)


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute weighted PageRank over distinct `(source, target, weight)` edges.

    Returns `(node, score, weight_in, weight_out)`. Scores start uniform and always sum to 1; the
    score of a dangling node (one with no outgoing edges) is redistributed evenly across all nodes.
    """
    edges = materialize(edges)
    outgoing = edges.select("source", lit(0), "weight").toDF(
        "node", "weight_in", "weight_out"
    )
    nodes = materialize(
        outgoing.union(edges.select("target", "weight", lit(0)))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
        .withColumn("id", monotonically_increasing_id())
    )
    node_count = nodes.count()
    if node_count == 0:
        return nodes.select("node", lit(0.0).alias("score"), "weight_in", "weight_out")

    # Use numeric IDs so the loop does not shuffle node names.
    sources = nodes.select(F.col("node").alias("source"), "id", "weight_out")
    targets = nodes.select("node", "id").toDF("target", "target_id")
    transitions = skew_join(
        skew_join(edges, sources, ["source"]), targets, ["target"]
    ).select(
        "id",
        "target_id",
        (damping * F.col("weight") / F.col("weight_out")).alias("share"),
    )
    # A score is the sum of incoming contributions plus a uniform term that brings the total to 1.
    inflows = nodes.select("id", lit(0.0).alias("inflow"))
    score = lit(1 / node_count)
    with joined_repeatedly(materialize(transitions), ["id"]) as by_source:
        for _ in range(iterations):
            by_target = by_source.join(inflows, "left").groupBy(
                F.col("target_id").alias("id")
            )
            inflow = F.sum(F.col("share") * score).alias("inflow")
            inflows, total_inflow = _materialize_with_sum(
                by_target.agg(inflow), "inflow"
            )
            score = coalesce("inflow", lit(0.0)) + (1 - total_inflow) / node_count
    scored = nodes.join(inflows, "id", "left")
    return scored.select("node", score.alias("score"), "weight_in", "weight_out")
