"""Connected components and PageRank as iterative joins. Adjacency lists are never collected into a single row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallbook.operators.keyed import join_summary, union_all
from stallbook.sources.scratch import (
    materialize_iteration,
    compact_partitions,
    materialize,
    materialize_for_join,
    materialize_with_metrics,
)

_EDGE_BYTES = 32


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label every ``node`` in a two-column edge list with its ``component``, identified by the lowest node id.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge list never grows, and a chain of n nodes converges in about log n iterations.
    """
    edges = (
        edge_list.toDF("one", "other")
        .filter("one <> other")
        .selectExpr("greatest(one, other) AS high", "least(one, other) AS low")
    )
    edges, edge_metrics = materialize_with_metrics(edges.distinct(), edges=F.count("*"))
    while True:
        # Large-star: replace each edge's low endpoint with that node's lowest neighbour.
        large_star = join_summary(
            edges, _lowest_neighbour(edges).toDF("low", "lowest"), "low"
        ).selectExpr(
            "high", "coalesce(lowest, low) AS low", "lowest IS NOT NULL AS moved"
        )
        # Small-star: keep each node's lowest neighbour and reconnect its other lower neighbours to that one.
        small_star = join_summary(
            large_star, _lowest_neighbour(large_star), "high"
        ).selectExpr(
            "IF(low = lowest, high, low) AS high",
            "lowest AS low",
            "moved OR low <> lowest AS moved",
        )
        distinct_edges = small_star.groupBy("high", "low").agg(
            F.bool_or("moved").alias("moved")
        )
        edges, iteration_metrics = materialize_iteration(
            compact_partitions(distinct_edges, _EDGE_BYTES * edge_metrics["edges"]),
            moved=F.count_if("moved"),
        )
        if not iteration_metrics["moved"]:
            roots = edges.selectExpr("low AS node", "low AS component").distinct()
            return edges.selectExpr("high AS node", "low AS component").unionByName(
                roots
            )


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Return each ``node``'s weighted PageRank ``score`` and ``in_degree``, given distinct (source, target, weight) edges.

    Dangling nodes (no outgoing edges) distribute their score evenly across all nodes. Nodes with no incoming
    edges, the vast majority in a marketplace, all have the same score. Their edges are therefore pre-aggregated
    into a ``base_share`` per target, and the iterations run over the remaining edges only.
    """
    edges = materialize(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, 0L, target, 0L, 1L) AS (node, out_weight, in_degree)"
    )
    nodes, node_metrics = materialize_with_metrics(
        endpoints.groupBy("node").agg(
            F.sum("out_weight").alias("out_weight"),
            F.sum("in_degree").alias("in_degree"),
        ),
        nodes=F.count("*"),
        dead_ends=F.expr("count_if(out_weight = 0)"),
    )
    normalized_edges = edges.join(nodes, F.expr("source = node")).selectExpr(
        "source", "target", "weight / out_weight AS share", "in_degree > 0 AS is_inner"
    )
    inner_edges = materialize_for_join(
        normalized_edges.filter("is_inner").drop("is_inner")
    )
    outer_edges = normalized_edges.filter("NOT is_inner").selectExpr(
        "target AS node", "share AS base_share"
    )
    targets = materialize(
        union_all(
            [
                nodes.filter("in_degree > 0").withColumn("base_share", F.lit(0.0)),
                outer_edges,
            ]
        )
        .groupBy("node")
        .agg(
            F.sum("base_share").alias("base_share"),
            F.expr("max(out_weight) = 0 AS is_dead_end"),
        )
    )

    node_count = max(node_metrics["nodes"], 1)
    base_score = 1 / node_count
    dangling_mass = node_metrics["dead_ends"] / node_count
    scores = targets.withColumn("score", F.lit(base_score))
    for _ in range(iterations):
        contributions = [
            targets.select(
                "node",
                "is_dead_end",
                (F.col("base_share") * base_score).alias("inflow"),
            ),
            inner_edges.join(scores, F.expr("source = node")).selectExpr(
                "target AS node", "score * share AS inflow"
            ),
        ]
        base_score = (1 - damping + damping * dangling_mass) / node_count
        scores, iteration_metrics = materialize_with_metrics(
            union_all(contributions)
            .groupBy("node")
            .agg(
                F.max("is_dead_end").alias("is_dead_end"),
                (F.sum("inflow") * damping + base_score).alias("score"),
            ),
            stranded=F.expr("coalesce(sum(IF(is_dead_end, score, 0)), 0)"),
        )
        dangling_mass = iteration_metrics["stranded"]
    return nodes.join(scores.select("node", "score"), "node", "left").select(
        "node", F.coalesce("score", F.lit(base_score)).alias("score"), "in_degree"
    )
