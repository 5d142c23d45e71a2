"""Jobs that keep groups, their numbers and clusters as tables, and bring them up to date.

A ``start_`` job makes the tables from a store.  An ``update_`` job reads the tables
of the run before and writes those after a batch of changes to a new folder, all or
nothing, so a run stopped midway leaves the earlier tables in force.  The store
given to an update is the one before the batch; merge the batch into it afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.operators import grouping, kept_clusters, kept_groups
from shelfmatch.plans import sinks
from shelfmatch.session import saved
from shelfmatch.sources.store import applied_changes

MEMBERS = "members"
GROUPS = "groups"
CHANGED = "changed"
NUMBERS = "numbers"
LAST_NUMBER = "last_number"
CLUSTERS = "clusters"


def start_groups(spark: SparkSession, store: DataFrame, output: str) -> None:
    """Write ``members``, ``groups`` and ``numbers`` of a store."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    kept_groups.members(store).write.parquet(f"{staging}/{MEMBERS}")
    held = spark.read.parquet(f"{staging}/{MEMBERS}")
    grouping.duplicate_groups(held).write.parquet(f"{staging}/{GROUPS}")
    _write_numbers(spark, kept_groups.first_numbers(held).withColumn("inherited_from", F.lit(None).cast("string")), -1, staging)
    sinks.publish(spark, staging, output)


def update_groups(spark: SparkSession, tables: str, store: DataFrame, updates: DataFrame, output: str) -> None:
    """Bring the tables in the folder ``tables`` up to date; ``changed`` lists the groups whose members differ."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    read = lambda name: spark.read.parquet(f"{tables.rstrip('/')}/{name}")
    changes = saved(applied_changes(store, updates), "changes")
    moved = saved(kept_groups.moves(read(MEMBERS), changes), "moves")
    touched = saved(kept_groups.touched_members(moved), "touched-members")
    kept_groups.members_after(moved).write.parquet(f"{staging}/{MEMBERS}")
    kept_groups.updated_groups(read(GROUPS), touched).write.parquet(f"{staging}/{GROUPS}")
    kept_groups.changed_groups(touched).write.parquet(f"{staging}/{CHANGED}")
    last = read(LAST_NUMBER).first()["number"]
    _write_numbers(spark, kept_groups.updated_numbers(read(NUMBERS), touched, last), last, staging)
    sinks.publish(spark, staging, output)


def _write_numbers(spark: SparkSession, numbers: DataFrame, last: int, staging: str) -> None:
    """The numbers, and the highest one ever given, which also counts groups that are gone."""
    numbers.write.parquet(f"{staging}/{NUMBERS}")
    highest = F.greatest(F.max("number"), F.lit(last)).alias("number")
    spark.read.parquet(f"{staging}/{NUMBERS}").agg(highest).write.parquet(f"{staging}/{LAST_NUMBER}")


def compare_numbers(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Each match key's number in two folders of tables, and which earlier group the later one took it from."""
    side = lambda folder, name: spark.read.parquet(f"{folder}/{NUMBERS}").select(
        *MATCH_KEYS, F.col("number").alias(f"number_{name}"), F.col("inherited_from") if name == "after" else F.lit(None).cast("string").alias("inherited_from")
    )
    rows = side(before, "before").unionByName(side(after, "after"), allowMissingColumns=True)
    return rows.groupBy(*MATCH_KEYS).agg(*[F.max(c).alias(c) for c in ("number_before", "number_after", "inherited_from")])


def start_clusters(spark: SparkSession, store: DataFrame, output: str) -> None:
    """Write the table of ``clusters`` of a store."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    kept_clusters.cluster_documents(spark, store).withColumn("changed", F.lit(False)).write.parquet(f"{staging}/{CLUSTERS}")
    sinks.publish(spark, staging, output)


def update_clusters(spark: SparkSession, tables: str, store: DataFrame, updates: DataFrame, output: str) -> None:
    """Bring the clusters in the folder ``tables`` up to date."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    table = spark.read.parquet(f"{tables.rstrip('/')}/{CLUSTERS}")
    changes = saved(applied_changes(store, updates), "changes")
    kept_clusters.update_clusters(spark, table, changes).write.parquet(f"{staging}/{CLUSTERS}")
    sinks.publish(spark, staging, output)
