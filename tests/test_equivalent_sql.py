"""Queries compared with their equivalent SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from shelfmatch.plans import from_tables

TABLES = ["volume_docs", "manifest_lines", "doc_updates", "catalog_records"]

CASES = [
    (from_tables.manifest_scan, from_tables.MANIFEST_SCAN_SQL),
    (from_tables.id_validate, from_tables.ID_VALIDATE_SQL),
    (from_tables.store_upsert, from_tables.STORE_UPSERT_SQL),
    (from_tables.store_as_of, from_tables.STORE_AS_OF_SQL),
    (from_tables.records_duplicate_groups, from_tables.RECORDS_DUPLICATE_GROUPS_SQL),
    (from_tables.groups_by_keys, from_tables.GROUPS_BY_TITLE_AND_NAMES_SQL),
    (from_tables.oclc_split, from_tables.OCLC_SPLIT_SQL),
    (from_tables.groups_without_oclc, from_tables.GROUPS_WITHOUT_OCLC_SQL),
    (from_tables.oclc_explode, from_tables.OCLC_EXPLODE_SQL),
    (from_tables.oclc_normalize, from_tables.OCLC_NORMALIZE_SQL),
    (from_tables.oclc_distinct, from_tables.OCLC_DISTINCT_SQL),
    (from_tables.oclc_number_groups, from_tables.OCLC_NUMBER_GROUPS_SQL),
    (from_tables.groups_with_oclc, from_tables.GROUPS_WITH_OCLC_SQL),
    (from_tables.oclc_union, from_tables.OCLC_UNION_SQL),
    (from_tables.oclc_error_capture, from_tables.OCLC_ERROR_CAPTURE_SQL),
    (from_tables.metadata_parse, from_tables.METADATA_PARSE_SQL),
    (from_tables.parse_quarantine, from_tables.PARSE_QUARANTINE_SQL),
    (from_tables.duplicate_groups, from_tables.DUPLICATE_GROUPS_SQL),
    (from_tables.duplicate_sets, from_tables.DUPLICATE_SETS_SQL),
    (from_tables.deduplicated_ids, from_tables.DEDUPLICATED_IDS_SQL),
    (from_tables.report_ids, from_tables.REPORT_IDS_SQL),
    (from_tables.report_with_meta, from_tables.REPORT_WITH_META_SQL),
    (from_tables.group_membership, from_tables.GROUP_MEMBERSHIP_SQL),
    (from_tables.group_size_histogram, from_tables.GROUP_SIZE_HISTOGRAM_SQL),
    (from_tables.top_groups, from_tables.TOP_GROUPS_SQL),
    (from_tables.duplicates_by_institution, from_tables.DUPLICATES_BY_INSTITUTION_SQL),
    (from_tables.group_rights_conflicts, from_tables.GROUP_RIGHTS_CONFLICTS_SQL),
    (from_tables.isbn_groups, from_tables.ISBN_GROUPS_SQL),
    (from_tables.catalog_coverage, from_tables.CATALOG_COVERAGE_SQL),
    (from_tables.cross_catalog_matches, from_tables.CROSS_CATALOG_MATCHES_SQL),
    (from_tables.store_catalog_diff, from_tables.STORE_CATALOG_DIFF_SQL),
    (from_tables.multivolume_sets, from_tables.MULTIVOLUME_SETS_SQL),
    (from_tables.cross_namespace_duplicates, from_tables.CROSS_NAMESPACE_DUPLICATES_SQL),
    (from_tables.path_resolve, from_tables.PATH_RESOLVE_SQL),
    (from_tables.misfiled_documents, from_tables.MISFILED_DOCUMENTS_SQL),
    (from_tables.document_lookup, from_tables.DOCUMENT_LOOKUP_SQL),
    (from_tables.error_capture, from_tables.ERROR_CAPTURE_SQL),
    (from_tables.manifest_reconciliation, from_tables.MANIFEST_RECONCILIATION_SQL),
]


def _plain(value):
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None) if value.tzinfo is None else value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, list):
        return tuple(_plain(v) for v in value)
    return value


def _rows(rows):
    return sorted((tuple(_plain(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_equivalent_sql(spark, data_dir, name, query, sql):
    folder = f"{data_dir}/{name}"
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    expected = _rows(con.execute(sql).fetchall())
    df = query(spark, folder)
    got = _rows(df.collect())
    assert got == expected
