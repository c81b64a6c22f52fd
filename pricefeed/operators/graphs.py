"""Connected components and PageRank, implemented as iterative joins and aggregations.

Each iteration is materialized to shared storage, which truncates the query plan and limits
recomputation after an executor failure to at most one iteration.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricefeed.operators.sizing import prepare_for_skew_join
from pricefeed.workspace import materialize, materialize_with_metric, partitioned_by


def connected_components(links: DataFrame) -> DataFrame:
    """Label each `node` in the undirected edges (`node`, `other`) with the minimum node of its `component`.

    Nodes with no edge to another node are omitted. Implements the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): each iteration
    roughly halves path lengths, and the edge count never grows.
    """
    links = materialize(_canonicalize_edges(links), "links")
    while not _is_star_forest(links):
        large_star_links = materialize(_large_star(links), "links")
        links = materialize(_small_star(large_star_links), "links")
    leaves = links.select("node", F.col("other").alias("component"))
    return leaves.unionByName(
        leaves.select(F.col("component").alias("node"), "component").distinct()
    )


def _canonicalize_edges(links: DataFrame) -> DataFrame:
    """Orient each edge from its larger to its smaller node, dropping self-loops and duplicates."""
    endpoints = F.greatest("node", "other").alias("node"), F.least(
        "node", "other"
    ).alias("other")
    return links.filter(F.col("node") != F.col("other")).select(*endpoints).distinct()


def _min_neighbours(links: DataFrame) -> DataFrame:
    return prepare_for_skew_join(
        links.groupBy("node").agg(F.min("other").alias("least"))
    )


def _large_star(links: DataFrame) -> DataFrame:
    min_neighbours = _min_neighbours(links).withColumnRenamed("node", "other")
    return links.join(min_neighbours, "other", "left").select(
        "node", F.coalesce("least", "other").alias("other")
    )


def _small_star(links: DataFrame) -> DataFrame:
    relinked_node = F.when(F.col("other") == F.col("least"), F.col("node")).otherwise(
        F.col("other")
    )
    with_min_neighbour = links.join(_min_neighbours(links), "node")
    return _canonicalize_edges(
        with_min_neighbour.select(
            relinked_node.alias("node"), F.col("least").alias("other")
        )
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = links.select(
        F.posexplode(F.array("node", "other")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.bool_or(F.col("side") == 0).alias("points"), F.count("*").alias("links")
    )
    return degrees.filter(F.col("points") & (F.col("links") > 1)).isEmpty()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    num_iterations: int,
    damping: float,
    propagate: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add a PageRank `score` to distinct `node`s, given edges (`source`, `target`, `weight`). Scores sum to 1.

    Each score is a uniform base score plus the contributions from incoming edges. Rank that is not
    propagated along an edge is redistributed uniformly, so dangling nodes need no special handling.

    Edges too numerous to enumerate may be given as one row per source with a null target. In each iteration,
    `propagate` receives the `amount` each such `node` sends per unit of weight and returns the amounts received.
    """
    node_count = max(nodes.count(), 1)
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    has_target = F.col("target").isNotNull()
    transition_weight = (
        damping * F.when(has_target, F.col("weight")).otherwise(1) / F.col("outgoing")
    ).alias("passed_on")
    transitions = edges.join(out_weights, "source").select(
        F.col("source").alias("node"), "target", transition_weight
    )

    inflows = nodes.select("node", F.lit(0.0).alias("inflow")).limit(0)
    base_score = 1 / node_count
    inflow = F.coalesce("inflow", F.lit(0.0))
    with partitioned_by(transitions, ["node"]) as cached_transitions:
        for _ in range(num_iterations):
            contributions = cached_transitions.join(inflows, "node", "left").withColumn(
                "amount", (base_score + inflow) * F.col("passed_on")
            )
            incoming = contributions.filter(has_target).select(
                F.col("target").alias("node"), "amount"
            )
            if propagate:
                incoming = incoming.unionByName(
                    propagate(
                        contributions.filter(~has_target).select("node", "amount")
                    )
                )
            next_inflows = incoming.groupBy("node").agg(F.sum("amount").alias("inflow"))
            inflows, total_inflow = materialize_with_metric(
                next_inflows, F.sum("inflow"), "inflows"
            )
            base_score = (1 - (total_inflow or 0.0)) / node_count
    return (
        nodes.join(inflows, "node", "left")
        .withColumn("score", base_score + inflow)
        .drop("inflow")
    )
