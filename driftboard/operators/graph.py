"""Connected components and shortest paths over edge tables.

Both algorithms iterate until convergence, with no fixed depth. Each iteration is materialised so
that neither the query plan nor the cost of recovering a lost executor grows with the iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftboard.sources.scratch import materialise


def _orient_edges(src_col: str, dst_col: str, pairs: DataFrame) -> DataFrame:
    endpoints = F.greatest(src_col, dst_col).alias("vertex"), F.least(
        src_col, dst_col
    ).alias("component")
    return pairs.filter(F.col(src_col) != F.col(dst_col)).select(*endpoints)


def _min_neighbour_per_vertex(edges: DataFrame) -> DataFrame:
    return edges.groupBy("vertex").agg(F.min("component").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex's larger neighbours to the minimum vertex in its neighbourhood."""
    min_neighbours = _min_neighbour_per_vertex(edges).withColumnRenamed(
        "vertex", "component"
    )
    return edges.join(min_neighbours, "component", "left").select(
        "vertex", F.coalesce("least", "component").alias("component")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    is_min_neighbour = F.col("component") == F.col("least")
    relinked_vertex = F.when(is_min_neighbour, F.col("vertex")).otherwise(
        F.col("component")
    )
    joined_df = edges.join(_min_neighbour_per_vertex(edges), "vertex")
    return joined_df.select(
        relinked_vertex.alias("vertex"), F.col("least").alias("component")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("vertex", "component")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.min("side").alias("side"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("degree") > 1)).isEmpty()


def connected_components(pairs: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each ``vertex`` to its ``component``, identified by the component's minimum vertex.

    The minimum vertex itself gets no row. Uses the alternating star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014): the number of edges never grows, and the
    number of iterations is logarithmic in the length of the longest chain.
    """
    edges = materialise(_orient_edges(src_col, dst_col, pairs).distinct(), "components")
    while not _has_converged(edges):
        edges = materialise(_small_star(_large_star(edges)).distinct(), "components")
    return edges


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the minimum ``cost`` from each ``origin`` to every other reachable ``target``.

    ``edges`` must have one row per ``origin`` and ``target`` with a positive ``cost``. ``n_links``
    is the lowest hop count among the minimum-cost paths.

    Each iteration doubles the hop limit. Any shortest path beyond the current limit starts with a
    shortest path of exactly that many hops, so only those paths (the frontier) are extended. The
    search ends when the frontier is empty.
    """
    cost = F.col("cost").cast("double")
    n_links = F.lit(1).alias("n_links")
    is_not_self_loop = F.col("origin") != F.col("target")
    paths = edges.select("origin", "target", cost, n_links).filter(is_not_self_loop)
    paths, max_hops = materialise(paths, "paths"), 1
    while not (frontier := paths.filter(F.col("n_links") == max_hops)).isEmpty():
        next_paths = paths.toDF("target", "next", "next_cost", "next_links")
        extended_paths = frontier.join(next_paths, "target").select(
            "origin",
            F.col("next").alias("target"),
            (F.col("cost") + F.col("next_cost")).alias("cost"),
            (F.col("n_links") + F.col("next_links")).alias("n_links"),
        )
        best_paths = (
            paths.unionByName(extended_paths.filter(is_not_self_loop))
            .groupBy("origin", "target")
            .agg(F.min(F.struct("cost", "n_links")).alias("best"))
        )
        paths = materialise(best_paths.select("origin", "target", "best.*"), "paths")
        max_hops = 2 * max_hops
    return paths
