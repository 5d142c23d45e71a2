"""Spark takes parsed documents for about as large as they are, and does not send a large store to every executor."""

from __future__ import annotations

import os

import pytest

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.plans import from_tables, jobs
from shelfmatch.sources.tables import MANIFEST_LINES, VOLUME_DOCS, read_table


def listed_documents(spark, folder):
    fields = ("volumeIdentifier", *MATCH_KEYS)
    return jobs.lines_from_store(spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), fields=fields)


QUERIES = [
    listed_documents,
    from_tables.error_capture,
    from_tables.manifest_reconciliation,
    from_tables.group_membership,
    from_tables.near_duplicate_title_pairs,
    from_tables.group_moves_by_updates,
]


@pytest.mark.parametrize("query", QUERIES)
def test_parsed_store_is_not_broadcast(spark, data_dir, capsys, query):
    folder = f"{data_dir}/sf0.01"
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, str(os.path.getsize(f"{folder}/volume_docs.parquet") // 15))
    try:
        query(spark, folder).explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    assert "Join" in plan and "Broadcast" not in plan


# Spark takes band rows for twenty times fewer than they are, so these joins must not go by its estimates.
TITLE_QUERIES = [from_tables.near_duplicate_title_pairs, from_tables.near_duplicate_titles, from_tables.near_duplicate_groups]


@pytest.mark.parametrize("query", TITLE_QUERIES)
def test_title_joins_broadcast_nothing_whatever_spark_expects(spark, data_dir, capsys, query):
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "1g")
    try:
        query(spark, f"{data_dir}/sf0.001").explain()
    finally:
        spark.conf.set(limit, before)
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
