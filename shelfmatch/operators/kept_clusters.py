"""Clusters of stored documents, kept as a table that a change feed brings up to date.

Two documents are linked when they agree on all match keys, or when they share a
catalogue number and agree on enumerationChronology (parts of a multi-volume set
share a number but are no copies).  Clusters are the connected components.

The table keeps each document's links, hashed, and its cluster.  An update parses
only the documents that the feed brings.  It solves again only the clusters that lost a
document or that a new one links to; a withdrawn document can split these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.operators.clusters import connected_components, star_edges
from shelfmatch.operators.stored_numbers import numbered_documents
from shelfmatch.session import saved
from shelfmatch.sources.store import OP_UPSERT


def _link(*values: Column) -> Column:
    """A hash that is equal only for equal values; null and the empty text differ."""
    return F.md5(F.to_json(F.array(*values)))


def linked_documents(store: DataFrame) -> DataFrame:
    """Usable documents with ``links``: documents with a link in common belong together."""
    docs = numbered_documents(store, MATCH_KEYS)
    by_number = F.transform("numbers", lambda n: _link(n, F.col("enumerationChronology")))
    return docs.select("path", "volumeIdentifier", F.concat(F.array(_link(*[F.col(k) for k in MATCH_KEYS])), by_number).alias("links"))


def _solved(spark: SparkSession, docs: DataFrame) -> DataFrame:
    edges = star_edges(docs.select("path", F.explode("links").alias("link")), "path", ["link"])
    found = connected_components(spark, docs.select(F.col("path").alias("node")), edges)
    return docs.join(found.withColumnRenamed("node", "path"), "path")


def cluster_documents(spark: SparkSession, store: DataFrame) -> DataFrame:
    """The table ``(path, volumeIdentifier, links, cluster, size)``; a cluster is named by its smallest path."""
    return _solved(spark, saved(linked_documents(store), "links"))


def update_clusters(spark: SparkSession, table: DataFrame, changes: DataFrame) -> DataFrame:
    """The table of clusters after the versions in ``changes`` took effect, with ``changed``.

    ``changes`` is the result of ``applied_changes``.  ``changed`` is false where
    exactly the same paths formed a cluster before.
    """
    arrived = saved(linked_documents(changes.where(F.col("op") == OP_UPSERT)), "links")
    gone = changes.select("path")
    stayed = table.join(gone, "path", "left_anti")
    new_links = arrived.select(F.explode("links").alias("link")).distinct()
    met = stayed.select("cluster", F.explode("links").alias("link")).join(new_links, "link", "left_semi")
    open_ = saved(met.select("cluster").unionByName(table.join(gone, "path", "left_semi").select("cluster")).distinct(), "open-clusters")

    again = stayed.join(open_, "cluster", "left_semi").select("path", "volumeIdentifier", "links")
    solved = _solved(spark, saved(again.unionByName(arrived), "links"))
    earlier = table.select("path", F.col("cluster").alias("was"), F.col("size").alias("was_size"))
    compared = saved(solved.join(earlier, "path", "left"), "solved-clusters")
    same = (F.count("was") == F.count("*")) & (F.min("was") == F.max("was")) & (F.max("was_size") == F.count("*"))
    verdicts = compared.groupBy("cluster").agg((~same).alias("changed"))
    columns = ["path", "volumeIdentifier", "links", "cluster", "size"]
    kept = table.join(open_, "cluster", "left_anti").select(*columns, F.lit(False).alias("changed"))
    return compared.join(verdicts, "cluster").select(*columns, F.coalesce("changed", F.lit(True)).alias("changed")).unionByName(kept)
