"""Connected components of a link graph, as iterated DataFrame joins.

Records linked directly or through others form one cluster, labelled by its
smallest member.  Links come from groups (records sharing a number or a match
key); a group of k records is linked as a star of k-1 edges to its smallest
member, never as all k*(k-1)/2 pairs.

Components are found with the alternating large-star / small-star rounds of
Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components
in MapReduce and Beyond" (SoCC 2014): every round is two aggregations and two
joins on the node column, it needs O(log^2 n) rounds, and at convergence every
node points straight at its component's smallest node.  Each round's edges are
checkpointed to the shared checkpoint folder, so lineage stays short and a lost
executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.operators.grouping import null_safe_key_join
from shelfmatch.session import checkpoint_dir

MAX_ROUNDS = 200


def star_edges(rows: DataFrame, node: str, keys: Sequence[str | Column], null_safe: bool = True) -> DataFrame:
    """Edges ``(src, dst)`` linking every row's node to the smallest node of its key group.

    Rows with a null key in a non-null-safe grouping are skipped.  The group
    minimum is joined back to the members (a partial aggregation plus a join
    that AQE can split for a hot key), instead of collecting a group anywhere.
    """
    keyed = rows.select(F.col(node).alias("src"), *[(F.col(k) if isinstance(k, str) else k) for k in keys])
    names = keyed.columns[1:]
    if not null_safe:
        keyed = keyed.dropna(subset=names)
    mins = keyed.groupBy(*names).agg(F.min("src").alias("dst"))
    joined = null_safe_key_join(keyed, mins, names)
    return joined.select("src", "dst").where(F.col("src") != F.col("dst"))


def _undirected(edges: DataFrame) -> DataFrame:
    """Each edge once, as (larger, smaller), without self loops."""
    return (
        edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood.

    The output already runs from larger to smaller without loops
    (v > u >= m); repeats are removed by the small-star step that follows.
    """
    both = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).unionByName(
        edges.select(F.col("dst").alias("u"), F.col("src").alias("v"))
    )
    mins = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.join(mins, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("src"), F.col("m").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link every node and its smaller neighbours to the smallest of them, each edge once."""
    oriented = edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))  # v < u
    mins = oriented.groupBy("u").agg(F.min("v").alias("m"))
    spokes = oriented.join(mins, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centre = mins.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centre).where(F.col("src") != F.col("dst")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Whether every node has at most one edge to a smaller one, and no target has an edge of its own.

    Edges run from the larger node to the smaller, and every round keeps
    the components unchanged; the edges then form disjoint stars, each a
    whole component centred on its smallest node, which is the fixed point
    of the rounds.
    """
    targets = edges.select("dst").distinct()
    sources = edges.groupBy(F.col("src").alias("dst")).agg(F.count(F.lit(1)).alias("n"))
    chained = targets.join(sources, "dst", "left_semi")
    return chained.unionByName(sources.where("n > 1").select("dst")).isEmpty()


def component_edges(spark: SparkSession, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Edges ``(src, dst)`` pointing every non-minimal node at its component's smallest node."""
    checkpoint_dir(spark)
    current = _undirected(edges).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(current):
            return current
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Every node with its ``cluster`` (smallest node of its component) and the component ``size``.

    ``nodes`` has one column ``node``; ``edges`` has ``(src, dst)`` over those nodes.
    """
    stars = component_edges(spark, edges)
    labelled = nodes.join(stars.withColumnRenamed("src", "node"), "node", "left").select(
        "node", F.coalesce(F.col("dst"), F.col("node")).alias("cluster")
    )
    sizes = labelled.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "cluster").select("node", "cluster", "size")
