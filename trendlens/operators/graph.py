"""Graph analyses as iterated joins and aggregates: connected components and PageRank.

Edges stay distributed; every iteration is a join and a grouped aggregate, and
each iteration's per-node table is checkpointed (into ``spark.checkpoint.dir``)
so long runs neither re-plan nor recompute from the sources, and survive lost
executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendlens.sources.store import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as (a, b) edges of any one orderable type.

    Returns (node, component) for every node with an edge to another node; component is
    the smallest node of its component. Edges with a NULL end, loops and repeats are ignored.

    Alternates two contractions until nothing changes, so the number of rounds grows with
    the logarithm of the graph's size, whatever the order of the ids along a chain:
    every node links its smaller neighbours to the smallest of them, then every edge is moved from
    its lower end to that end's own smallest neighbour. The graph ends as one star per component.
    """
    shared_dir(edges.sparkSession)  # makes sure checkpoints have a folder
    stars = (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
        .distinct()
        .checkpoint()
    )
    while True:
        # Both sides of each join are checkpoints, so adaptive execution can split a hub's partition.
        lowest = stars.groupBy("a").agg(F.min("b").alias("low")).checkpoint()
        moved = stars.join(lowest, "a").where(F.col("b") != F.col("low")).select(F.col("b").alias("a"), F.col("low").alias("b"))
        linked = lowest.select("a", F.col("low").alias("b")).union(moved).distinct().checkpoint()
        below = linked.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low")).checkpoint()
        joined = linked.join(below, "b", "left").select("a", F.coalesce("low", "b").alias("b"), F.col("low").isNotNull().alias("moved"))
        joined = joined.groupBy("a", "b").agg(F.max("moved").alias("moved")).checkpoint()
        stars = joined.select("a", "b")
        unfinished = joined.agg(F.max("moved"), F.count("*") != F.count_distinct("a")).first()
        if not unfinished[0] and not unfinished[1]:
            break
    roots = stars.select(F.col("b").alias("node")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        roots.select("node", F.col("node").alias("component"))
    )


def bipartite_components(edges: DataFrame) -> DataFrame:
    """Connected components of a bipartite graph given as (left, right) edges.

    Returns (left, component) where component is the smallest ``left`` value in the
    component. Each right node links its left neighbours to the smallest of them, so no
    pairs of same-side nodes are formed beyond one link per edge.
    """
    shared_dir(edges.sparkSession)  # makes sure checkpoints have a folder
    e = edges.select("left", "right").distinct().checkpoint()
    hubs = e.groupBy("right").agg(F.min("left").alias("hub")).checkpoint()
    components = connected_components(e.join(hubs, "right").select(F.col("left").alias("a"), F.col("hub").alias("b")))
    return (
        e.select("left").distinct()
        .join(components, F.col("left") == F.col("node"), "left")
        .select("left", F.coalesce("component", "left").alias("component"))
    )


def pagerank(
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-10,
    max_iterations: int = 500,
    block: int = 4,
) -> DataFrame:
    """PageRank over weighted directed edges (src, dst, w) with uniform teleport.

    ``nodes`` (column node) may add nodes without edges. Out-weights are normalized
    per source, and the rank of nodes with no out-edges is spread uniformly.

    Because dangling rank goes to the same uniform vector as the teleport, the
    result is the normalized solution of x = d * P^T x + (1 - d) / n, which needs no
    per-iteration global sum: ``block`` iterations are chained lazily, then
    checkpointed, and the L1 change over the block decides whether to stop.
    Returns (node, score) with scores summing to 1; raises RuntimeError if ``max_iterations`` do not reach the tolerance.
    """
    spark = edges.sparkSession
    shared_dir(spark)  # makes sure checkpoints have a folder
    e = edges.groupBy("src", "dst").agg(F.sum("w").alias("w"))
    out_w = e.groupBy("src").agg(F.sum("w").alias("__out"))
    e = e.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("__out")).alias("p")).checkpoint(eager=True)
    linked = e.select(F.col("src").alias("node")).union(e.select(F.col("dst").alias("node")))
    if nodes is not None:
        linked = linked.union(nodes.select("node"))
    nodes = linked.distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, score double")
    base = F.lit((1.0 - damping) / n)
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    done = 0
    while done < max_iterations:
        previous = ranks
        for _ in range(min(block, max_iterations - done)):
            # Each step reads the last ranks once, so a chained block stays a linear plan.
            contrib = ranks.join(e, ranks["node"] == e["src"]).groupBy(F.col("dst").alias("node")).agg(
                F.sum(F.col("rank") * F.col("p")).alias("__c")
            )
            ranks = nodes.join(contrib, "node", "left").select(
                "node", (base + F.lit(damping) * F.coalesce(F.col("__c"), F.lit(0.0))).alias("rank")
            )
            done += 1
        ranks = ranks.checkpoint(eager=True)
        delta = (
            ranks.join(previous.select("node", F.col("rank").alias("__prev")), "node")
            .agg(F.sum(F.abs(F.col("rank") - F.col("__prev"))))
            .first()[0]
        )
        if delta is not None and delta < tolerance:
            break
    else:
        raise RuntimeError(f"PageRank did not converge to {tolerance} in {max_iterations} iterations")
    total = ranks.agg(F.sum("rank")).scalar()
    return ranks.select("node", (F.col("rank") / total).alias("score"))
