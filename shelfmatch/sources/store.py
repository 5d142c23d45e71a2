"""The document store: a table ``(path, modified, length, content)`` keyed by path.

A store replaces the metadata file tree for repeated runs: the document of
a manifest ID is the row at the ID's pairtree path.  The store is kept
current by merging a change feed ``(path, op, modified, content)`` where
``op`` is ``upsert`` or ``delete``.

The winner of a path is its greatest version by (modified, delete before
upsert, content bytes).  That order is total, so the merge is commutative,
associative and idempotent: late, repeated or reordered change rows give the
same store.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.identifiers import id_path, is_valid_id
from shelfmatch.session import saved

OP_UPSERT = "upsert"
OP_DELETE = "delete"

# Paths of a manifest that are looked for one by one in the store's files.
SHORT_LIST = 1000
# Spark passes longer lists of values on to the files as a range only.
_PUSHED_VALUES = 10


def document_lookup(manifest: DataFrame, store: DataFrame) -> DataFrame:
    """Every valid manifest line with its path and the stored document there, if any.

    A left join keeps repeated manifest IDs as separate rows.  The store is
    unique on ``path``, so a hot repeated ID can only skew the manifest side,
    which AQE's skew-join handling splits.
    """
    value = F.col("value")
    wanted = manifest.where(is_valid_id(value)).select("line_no", value.alias("id"), id_path(value).alias("path"))
    docs = store.select("path", F.col("content").alias("__content"), F.lit(True).alias("__found"))
    joined = wanted.join(docs, "path", "left")
    return joined.select(
        "line_no",
        "id",
        "path",
        F.coalesce(F.col("__found"), F.lit(False)).alias("found"),
        F.col("__content").alias("content"),
    )


def narrowed_store(wanted: DataFrame, store: DataFrame, most: int = SHORT_LIST) -> DataFrame:
    """``store`` cut down to the paths in ``wanted`` where these are few, else ``store`` as it is.

    The paths then reach the Parquet scan, which skips every row group that
    cannot hold one of them (see ``plans.jobs.sorted_store_job``).  A list of more than
    ``most`` rows needs most of the store anyway.
    """
    rows = wanted.select("path").where("path is not null").limit(most + 1).collect()
    if len(rows) > most:
        return store
    paths = sorted({r["path"] for r in rows})
    parts = [F.col("path").isin(paths[i : i + _PUSHED_VALUES]) for i in range(0, len(paths), _PUSHED_VALUES)] or [F.lit(False)]
    while len(parts) > 1:  # a balanced tree stays shallow
        parts = [reduce(Column.__or__, parts[i : i + 2]) for i in range(0, len(parts), 2)]
    return store.where(parts[0])


def _version() -> Column:
    """A version's rank: later modified first, then delete over upsert, then greater content bytes."""
    return F.struct(
        F.col("modified").alias("modified"),
        (F.col("op") == F.lit(OP_DELETE)).alias("is_delete"),
        F.col("content").alias("content"),
    )


def winning_versions(versions: DataFrame) -> DataFrame:
    """Per path, the winning version ``(path, op, modified, content)``, deletions included.

    The winner is the greatest (modified, is_delete, content) struct; binary
    values compare as unsigned bytes, so among upserts at one instant the
    greater content wins.  Exact repeats cannot change a maximum, and the
    maximum of maxima is the maximum, so winners of separate batches can be
    merged again later with the same function.
    """
    winners = versions.groupBy("path").agg(F.max(_version()).alias("w"))
    return winners.select(
        "path",
        F.when(F.col("w.is_delete"), F.lit(OP_DELETE)).otherwise(F.lit(OP_UPSERT)).alias("op"),
        F.col("w.modified").alias("modified"),
        F.col("w.content").alias("content"),
    )


def store_upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The store after the change feed: newest version per path, deletions removed.

    The feed is reduced to one winner per path first.  Each stored row is then
    compared with the winner of its path, and winners of new paths are added.
    Stored paths are unique, so stored content is never sorted or aggregated,
    and Spark can send a small feed to the store instead of moving the store.
    """
    winners = winning_versions(updates)
    change = F.struct("modified", (F.col("op") == F.lit(OP_DELETE)).alias("is_delete"), "content")
    joined = store.select("path", "modified", "content").join(winners.select("path", change.alias("change")), "path", "left")
    stored = F.struct("modified", F.lit(False).alias("is_delete"), "content")
    changed = F.coalesce(F.col("change") > stored, F.lit(False))
    newest = lambda field: F.when(changed, F.col(f"change.{field}")).otherwise(F.col(field)).alias(field)
    kept = joined.where(~(changed & F.col("change.is_delete"))).select("path", newest("modified"), newest("content"))
    return kept.unionByName(_added(store, winners))


def _added(store: DataFrame, winners: DataFrame) -> DataFrame:
    added = winners.where(F.col("op") == F.lit(OP_UPSERT)).join(store.select("path"), "path", "left_anti")
    return added.select("path", "modified", "content")


def merged_versions(versions: DataFrame, updates: DataFrame) -> DataFrame:
    """The winning version of every path, deletions included: ``(path, op, modified, content)``.

    ``versions`` holds one winner for each path.  Kept deletions make sure that
    an older upsert which arrives later does not bring its document back.
    """
    rank = F.struct("modified", (F.col("op") == F.lit(OP_DELETE)).alias("is_delete"), "content")
    winners = winning_versions(updates)
    change = winners.select("path", F.struct("op", rank.alias("rank")).alias("change"))
    joined = versions.select("path", "op", "modified", "content").join(change, "path", "left")
    changed = F.coalesce(F.col("change.rank") > rank, F.lit(False))
    newest = lambda field, of: F.when(changed, F.col(f"change.{of}")).otherwise(F.col(field)).alias(field)
    kept = joined.select("path", newest("op", "op"), newest("modified", "rank.modified"), newest("content", "rank.content"))
    return kept.unionByName(winners.join(versions.select("path"), "path", "left_anti"))


def new_volumes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """What the change feed adds: winning versions ``(path, modified, content)`` of paths the store lacks."""
    return _added(store, winning_versions(updates))


def applied_changes(store: DataFrame, updates: DataFrame) -> DataFrame:
    """The versions ``(path, op, modified, content)`` of the feed that replace, add or remove a stored document.

    These are the winning versions that also beat the stored row.  Only paths
    and times of the store are read; contents are compared only where both
    versions carry the same instant.
    """
    winners = winning_versions(updates).join(store.select("path", F.col("modified").alias("held")), "path", "left")
    is_delete = F.col("op") == F.lit(OP_DELETE)
    winners = saved(winners.where(~(F.col("held").isNull() & is_delete)), "winning-versions")
    level = (F.col("held") == F.col("modified")) & ~is_delete
    newer = winners.where(F.col("held").isNull() | (F.col("modified") > F.col("held")) | ((F.col("modified") == F.col("held")) & is_delete))
    tied = winners.where(level)
    if not tied.isEmpty():
        both = tied.join(store.select("path", F.col("content").alias("other")), "path")
        greater = F.col("content").isNotNull() & (F.col("other").isNull() | (F.col("content") > F.col("other")))
        newer = newer.unionByName(both.where(greater).drop("other"))
    return newer.drop("held")


def store_as_of(store: DataFrame, updates: DataFrame, instant: dt.datetime | str) -> DataFrame:
    """The store as it stood at ``instant``: only versions modified at or before it count.

    A text must carry its offset, as in ``2023-06-30 00:00:00+00:00``; without one it means the session's time zone.
    """
    at = F.lit(instant).cast("timestamp") if isinstance(instant, str) else F.lit(instant)
    until = F.col("modified") <= at
    return store_upsert(store.where(until), updates.where(until))
