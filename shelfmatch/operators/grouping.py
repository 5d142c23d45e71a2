"""Duplicate groups: records that agree exactly on a set of key fields.

Keys are compared raw (case, white space and Unicode form matter) and a null
key equals another null but not the empty string, which is how Spark's
``groupBy`` treats them.  Callers may pass Column expressions as keys to
match on tidied values instead.

Shape of the work: one shuffle on the key.  Aggregates are partial first
(map-side), so a hot key holding a large share of the rows arrives at its
reducer as one partial result per map task, not as raw rows.  Only
``duplicate_groups`` and ``groups_by_keys`` build member arrays, because
their output is defined as one row per group; every other operator here
keeps to bounded per-group state (counts and minimums), so a giant group
never has to fit in one row.  ``merging_variants`` lists the raw keys that
tidying would merge, one row per raw spelling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.session import checkpoint_dir

KeyLike = str | Column


def _key_columns(keys: Sequence[KeyLike]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def _key_names(df: DataFrame, keys: Sequence[KeyLike]) -> list[str]:
    return df.select(*_key_columns(keys)).columns


def groups_by_keys(
    df: DataFrame,
    id_col: str = "volumeIdentifier",
    keys: Sequence[KeyLike] = MATCH_KEYS,
) -> DataFrame:
    """One row per distinct key: the keys, ``ids`` (sorted, repeats kept) and ``n``.

    ``n`` counts rows; ``ids`` lists the non-null IDs in code-point order.
    """
    return df.groupBy(*_key_columns(keys)).agg(
        F.sort_array(F.collect_list(F.col(id_col))).alias("ids"),
        F.count(F.lit(1)).alias("n"),
    )


def duplicate_groups(docs: DataFrame, keys: Sequence[KeyLike] = MATCH_KEYS) -> DataFrame:
    """The default match over parsed documents: title, pubDate and enumerationChronology."""
    return groups_by_keys(docs, "volumeIdentifier", keys)


def duplicate_sets(docs: DataFrame, keys: Sequence[KeyLike] = MATCH_KEYS) -> DataFrame:
    """Only the groups with at least two members."""
    return duplicate_groups(docs, keys).where(F.col("n") >= 2)


def deduplicated_ids(
    df: DataFrame, id_col: str = "volumeIdentifier", keys: Sequence[KeyLike] = MATCH_KEYS
) -> DataFrame:
    """One representative per group: the smallest ID by code point, next to the keys.

    No member array is built, so this stays cheap for giant groups.
    """
    return df.groupBy(*_key_columns(keys)).agg(F.min(F.col(id_col)).alias(id_col))


def group_sizes(
    df: DataFrame, id_col: str = "volumeIdentifier", keys: Sequence[KeyLike] = MATCH_KEYS
) -> DataFrame:
    """Per group: keys, its member count ``n`` and its smallest member ``first_id``."""
    return df.groupBy(*_key_columns(keys)).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.col(id_col)).alias("first_id")
    )


def null_safe_key_join(left: DataFrame, right: DataFrame, key_names: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where null equals null, keeping the left side's key columns.

    ``<=>`` on every key still plans as an equi-join (sort-merge or hash), so
    AQE can split a hot key's partition of the left side.
    """
    renamed = right.select(
        *[F.col(k).alias(f"__r_{k}") for k in key_names],
        *[c for c in right.columns if c not in key_names],
    )
    cond = [F.col(k).eqNullSafe(F.col(f"__r_{k}")) for k in key_names]
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in key_names])


def group_membership(docs: DataFrame, keys: Sequence[KeyLike] = MATCH_KEYS) -> DataFrame:
    """One row per document: path, volumeIdentifier, its group's representative and size.

    Groups are reduced to (keys, min ID, count) and joined back to their
    members, instead of ranking members with a window, which would put a
    whole giant group into one task.  Needs a checkpoint folder.
    """
    keyed = docs.select("path", "volumeIdentifier", *_key_columns(keys))
    # Members are read twice (group summaries, then the join back); the
    # small keyed rows are checkpointed so the documents are parsed once.
    checkpoint_dir(keyed.sparkSession)
    keyed = keyed.checkpoint(eager=True)
    names = _key_names(docs, keys)
    sizes = group_sizes(keyed, "volumeIdentifier", names).select(
        *names, F.col("first_id").alias("group_rep"), F.col("n").alias("group_size")
    )
    return null_safe_key_join(keyed, sizes, names).select("path", "volumeIdentifier", "group_rep", "group_size")


def merging_variants(
    df: DataFrame, raw_keys: Sequence[str], tidied: Callable[[Column], Column], suffix: str = "_key"
) -> DataFrame:
    """Raw keys that become one key once tidied, for curating the source values.

    One row per distinct raw key whose tidied key is shared with at least one
    other raw key: the tidied keys (each raw name plus ``suffix``), the raw
    keys, ``n`` (rows carrying that raw key) and ``variants`` (distinct raw
    keys with the same tidied key).

    Rows are counted per raw key first (one partially aggregated shuffle), so
    ``tidied`` runs once per distinct raw key, not per row, and the window
    over a tidied key holds one row per raw spelling however many rows share
    it.
    """
    per_raw = df.groupBy(*raw_keys).agg(F.count(F.lit(1)).alias("n"))
    tidy_names = [f"{k}{suffix}" for k in raw_keys]
    keyed = per_raw.select(*[tidied(F.col(k)).alias(t) for k, t in zip(raw_keys, tidy_names)], *raw_keys, "n")
    variants = F.count(F.lit(1)).over(Window.partitionBy(*tidy_names))
    return keyed.select("*", variants.alias("variants")).where(F.col("variants") > 1)
