"""Connected components by randomised contraction.

The algorithm follows Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.operators.joins import fits_broadcast, detect_hot_keys, left_enrich
from flowlens.sources.workspace import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (``a``, ``b``) with its ``component``, a member node's id.

    Each iteration merges every node into the lowest-hashing node among itself and its neighbours. This removes a
    constant fraction of the nodes on average, so even a long chain converges in O(log n) iterations, and the
    edge table never grows. Nodes with no edge to another node are omitted.
    """
    merges = []
    remaining_edges = stage(_normalize_edges(edges))
    while not remaining_edges.isEmpty():
        merges.append(stage(_choose_merges(remaining_edges, seed=len(merges))))
        remaining_edges = stage(
            _normalize_edges(_relabel_nodes(remaining_edges, ["a", "b"], merges[-1]))
        )
    if not merges:
        return remaining_edges.toDF("node", "component")
    labels = merges.pop()
    for previous_merges in reversed(merges):
        labels = _relabel_nodes(previous_merges, ["component"], labels)
    return labels


def node_priority(node_col: str, iteration: int = 0) -> Column:
    """Return a node's hash for one iteration. A star whose centre hashes lowest contracts fully in that iteration."""
    return F.xxhash64(F.lit(iteration), node_col)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(F.col("a") != F.col("b"))
    return non_loop_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _choose_merges(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_node = F.when(
        node_priority("a", seed) < node_priority("b", seed), F.col("a")
    ).otherwise(F.col("b"))
    candidates = edges.select(
        min_hash_node.alias("offer"), F.explode(F.array("a", "b")).alias("node")
    )
    return candidates.groupBy("node").agg(
        F.min_by("offer", node_priority("offer", seed)).alias("component")
    )


def _relabel_nodes(df: DataFrame, columns: list[str], merges: DataFrame) -> DataFrame:
    """Replace each node in ``columns`` with its merge target, if any. Hot keys (high-degree nodes) are salted."""
    relabeled = df
    for column in columns:
        hot_keys = None if fits_broadcast(merges) else detect_hot_keys(df, column)
        joined = left_enrich(
            relabeled, merges.toDF(column, "_merged"), column, hot=hot_keys
        )
        relabeled = joined.withColumn(column, F.coalesce("_merged", column)).select(
            *df.columns
        )
    return relabeled
