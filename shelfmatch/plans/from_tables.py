"""Ready-made queries over a folder of catalogue tables.

Each function takes a Spark session and the folder holding the tables
(``volume_docs``, ``manifest_lines``, ``doc_updates``, ``catalog_records``,
each as ``<name>.parquet``) and returns a lazy DataFrame.  They are thin
compositions of the operators, so they also document how the operators fit
together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_FIELDS, MATCH_KEYS
from shelfmatch.functions.identifiers import id_path
from shelfmatch.functions.text import tidy_key
from shelfmatch.operators import (
    clusters,
    compare,
    grouping,
    kept_groups,
    oclc,
    parsing,
    reports,
    resolution,
    similarity,
    snapshots,
    stats,
    stored_numbers,
)
from shelfmatch.session import saved
from shelfmatch.sources import manifest as manifest_src
from shelfmatch.sources import store as store_src
from shelfmatch.sources.tables import CATALOG_RECORDS, DOC_UPDATES, MANIFEST_LINES, VOLUME_DOCS, read_table

# The instant store_as_of rebuilds the store at.
AS_OF_INSTANT = "2023-06-30 00:00:00+00:00"

# The later instant that group_changes_between_snapshots compares with it.
LATER_INSTANT = "2024-06-30 00:00:00+00:00"


def _store(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, VOLUME_DOCS)


def _docs(spark: SparkSession, folder: str, fields=MATCH_FIELDS) -> DataFrame:
    """Usable documents of the store with the requested fields."""
    return parsing.usable_documents(_store(spark, folder), fields)


def match_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Usable stored documents with their volume ID and the three match keys."""
    return _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS))


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, CATALOG_RECORDS)


def _manifest(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, MANIFEST_LINES)


def _updates(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, DOC_UPDATES)


# --- parsing -----------------------------------------------------------------


# Equivalent SQL (DuckDB dialect) of the document parse, shared by the SQL of the
# queries below: decoded, one byte-order mark dropped, the first JSON object
# (of several lines) kept, documents with a text volumeIdentifier, and their groups.
_PARSED_DOCUMENTS_SQL = r"""
WITH decoded AS (
    SELECT path, length, try(decode(content)) AS raw FROM volume_docs
), unmarked AS (
    SELECT path, length, raw,
           CASE WHEN starts_with(raw, chr(65279)) THEN substr(raw, 2) ELSE raw END AS txt
    FROM decoded
), candidate AS (
    SELECT path, length, raw,
           CASE WHEN json_valid(txt) THEN txt
                WHEN json_valid(split_part(txt, chr(10), 1)) THEN split_part(txt, chr(10), 1)
           END AS doc
    FROM unmarked
), objects AS (
    SELECT path, doc::JSON AS j FROM candidate
    WHERE doc IS NOT NULL AND json_type(doc::JSON) = 'OBJECT'
), fields AS (
    SELECT path,
           j ->> '$.volumeIdentifier' AS volumeIdentifier,
           json_type(j, '$.volumeIdentifier') AS id_type,
           CASE json_type(j, '$.title') WHEN 'VARCHAR' THEN j ->> '$.title' WHEN 'NULL' THEN NULL
                ELSE (j -> '$.title')::VARCHAR END AS title,
           CASE WHEN json_type(j, '$.names') = 'ARRAY' THEN
               list_transform(json_extract(j, '$.names[*]'), lambda x:
                   CASE json_type(x) WHEN 'VARCHAR' THEN x ->> '$' WHEN 'NULL' THEN NULL ELSE x::VARCHAR END)
           END AS names,
           CASE json_type(j, '$.pubDate') WHEN 'VARCHAR' THEN j ->> '$.pubDate' WHEN 'NULL' THEN NULL
                ELSE (j -> '$.pubDate')::VARCHAR END AS pubDate,
           CASE json_type(j, '$.enumerationChronology') WHEN 'VARCHAR' THEN j ->> '$.enumerationChronology'
                WHEN 'NULL' THEN NULL ELSE (j -> '$.enumerationChronology')::VARCHAR END AS enumerationChronology,
           CASE json_type(j, '$.sourceInstitution') WHEN 'VARCHAR' THEN j ->> '$.sourceInstitution'
                WHEN 'NULL' THEN NULL ELSE (j -> '$.sourceInstitution')::VARCHAR END AS sourceInstitution,
           CASE json_type(j, '$.rightsAttributes') WHEN 'VARCHAR' THEN j ->> '$.rightsAttributes'
                WHEN 'NULL' THEN NULL ELSE (j -> '$.rightsAttributes')::VARCHAR END AS rightsAttributes,
           CASE WHEN json_type(j, '$.isbn') = 'ARRAY' THEN
               list_transform(json_extract(j, '$.isbn[*]'), lambda x:
                   CASE json_type(x) WHEN 'VARCHAR' THEN x ->> '$' WHEN 'NULL' THEN NULL ELSE x::VARCHAR END)
           END AS isbn
    FROM objects
), documents AS (
    SELECT path, volumeIdentifier, title, names, pubDate, enumerationChronology,
           sourceInstitution, rightsAttributes, isbn
    FROM fields WHERE id_type = 'VARCHAR'
), groups AS (
    SELECT title, pubDate, enumerationChronology, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
    FROM documents GROUP BY title, pubDate, enumerationChronology
)
"""


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the five match fields of usable documents.
METADATA_PARSE_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT path, volumeIdentifier, title, names, pubDate, enumerationChronology FROM documents
"""

def metadata_parse(spark: SparkSession, folder: str) -> DataFrame:
    """The five match fields of every usable stored document."""
    return parsing.metadata_parse(_store(spark, folder))


def metadata_parse_full(spark: SparkSession, folder: str) -> DataFrame:
    """Nested, dated, boolean and list fields of every usable stored document."""
    return parsing.metadata_parse_full(_store(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: documents that fail to decode or parse.
PARSE_QUARANTINE_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT path, CASE WHEN raw IS NULL THEN 'decode' ELSE 'parse' END AS reason, length
FROM candidate WHERE path NOT IN (SELECT path FROM documents)
"""

def parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents that cannot take part in matching, with the reason."""
    return parsing.parse_quarantine(_store(spark, folder))


# --- duplicate groups over the store -------------------------------------------


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: exact-key groups of usable documents.
DUPLICATE_GROUPS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT title, pubDate, enumerationChronology, ids, n FROM groups
"""

def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stored volumes grouped on exact title, pubDate and enumerationChronology."""
    return grouping.duplicate_groups(match_documents(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: groups of two or more.
DUPLICATE_SETS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT title, pubDate, enumerationChronology, ids, n FROM groups WHERE n >= 2
"""

def duplicate_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups with at least two members."""
    return grouping.duplicate_sets(match_documents(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the smallest ID of each group.
DEDUPLICATED_IDS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT title, pubDate, enumerationChronology, ids[1] AS volumeIdentifier FROM groups
"""

def deduplicated_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest member ID of every duplicate group, next to the group's keys."""
    return grouping.deduplicated_ids(match_documents(spark, folder)).select(*MATCH_KEYS, "volumeIdentifier")


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: each group as a line of IDs.
REPORT_IDS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT array_to_string(ids, ' ') AS line FROM groups
"""

def report_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups as lines of member IDs."""
    return reports.report_ids(duplicate_groups(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: each group as IDs and its three keys.
REPORT_WITH_META_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT array_to_string(ids, ' ') || chr(9) || coalesce(title, 'null') || chr(9)
       || coalesce(pubDate, 'null') || chr(9) || coalesce(enumerationChronology, 'null') AS line
FROM groups
"""

def report_with_meta(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups as lines of member IDs followed by the three keys."""
    return reports.report_with_meta(duplicate_groups(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: each document with its group's representative and size.
GROUP_MEMBERSHIP_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT d.path, d.volumeIdentifier, g.ids[1] AS group_rep, g.n AS group_size
FROM documents d JOIN groups g
  ON d.title IS NOT DISTINCT FROM g.title
 AND d.pubDate IS NOT DISTINCT FROM g.pubDate
 AND d.enumerationChronology IS NOT DISTINCT FROM g.enumerationChronology
"""

def group_membership(spark: SparkSession, folder: str) -> DataFrame:
    """One row per usable document with its group's representative and size."""
    return grouping.group_membership(_docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS)))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: groups and volumes per group size.
GROUP_SIZE_HISTOGRAM_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT n, count(*) AS groups, n * count(*) AS volumes FROM groups GROUP BY n
"""

def group_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """How many groups and volumes there are of each group size."""
    return stats.group_size_histogram(match_documents(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the hundred largest groups in rank order.
TOP_GROUPS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, ids[1], title NULLS FIRST, pubDate NULLS FIRST,
                                        enumerationChronology NULLS FIRST) AS INTEGER) AS rank,
       title, pubDate, enumerationChronology, n
FROM groups
ORDER BY rank
LIMIT 100
"""

def top_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred largest duplicate groups."""
    return stats.top_groups(match_documents(spark, folder), 100)


def approx_distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated number of distinct match keys in the store."""
    return stats.approx_distinct_keys(match_documents(spark, folder))


def approx_group_size_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate group-size quantiles and the exact largest group."""
    return stats.approx_group_size_quantiles(match_documents(spark, folder))


def heavy_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys holding at least 0.1% of all documents."""
    return stats.heavy_keys(match_documents(spark, folder), 0.001)


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: documents and group sizes per source institution.
DUPLICATES_BY_INSTITUTION_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT d.sourceInstitution, count(*) AS volumes, count(*) FILTER (WHERE g.n >= 2) AS duplicated,
       (count(*) FILTER (WHERE g.n >= 2))::DOUBLE / count(*) AS share
FROM documents d JOIN groups g
  ON d.title IS NOT DISTINCT FROM g.title
 AND d.pubDate IS NOT DISTINCT FROM g.pubDate
 AND d.enumerationChronology IS NOT DISTINCT FROM g.enumerationChronology
GROUP BY d.sourceInstitution
"""

def duplicates_by_institution(spark: SparkSession, folder: str) -> DataFrame:
    """Per institution, how many of its volumes have a duplicate."""
    docs = _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS, "sourceInstitution"))
    return stats.duplicates_by_institution(docs)


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: groups of two or more whose members hold several rights values.
GROUP_RIGHTS_CONFLICTS_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT title, pubDate, enumerationChronology,
       list_sort(list(DISTINCT rightsAttributes) FILTER (WHERE rightsAttributes IS NOT NULL)) AS rights,
       count(*) AS n
FROM documents
GROUP BY title, pubDate, enumerationChronology
HAVING count(*) >= 2 AND count(DISTINCT rightsAttributes) > 1
"""

def group_rights_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups whose members carry different rights statements."""
    docs = _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS, "rightsAttributes"))
    return stats.group_rights_conflicts(docs)


def normalized_key_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups on keys tidied for case, Unicode form and spacing."""
    keys = [
        tidy_key(F.col("title")).alias("title_key"),
        tidy_key(F.col("pubDate")).alias("pubDate_key"),
        tidy_key(F.col("enumerationChronology")).alias("enumeration_key"),
    ]
    return grouping.groups_by_keys(match_documents(spark, folder), "volumeIdentifier", keys)


def normalized_key_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw (title, pubDate, enumeration) keys that merge with others once tidied.

    Columns as in ``normalized_key_groups`` for the tidied keys
    (``title_key``, ``pubDate_key``, ``enumeration_key``), then the raw keys,
    the documents carrying each raw key and how many raw keys merge.
    """
    changes = grouping.merging_variants(match_documents(spark, folder), list(MATCH_KEYS), tidy_key)
    return changes.withColumnRenamed("enumerationChronology_key", "enumeration_key")


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: documents grouped on each distinct ISBN element.
ISBN_GROUPS_SQL = _PARSED_DOCUMENTS_SQL + """
, isbn_rows AS (
    SELECT DISTINCT path, volumeIdentifier, isbn
    FROM (SELECT path, volumeIdentifier, unnest(isbn) AS isbn FROM documents)
    WHERE isbn IS NOT NULL
)
SELECT isbn, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n FROM isbn_rows GROUP BY isbn
"""

def isbn_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Stored volumes grouped by each distinct ISBN text they carry."""
    docs = _docs(spark, folder, ("volumeIdentifier", "isbn"))
    per_isbn = docs.select(
        "volumeIdentifier", F.explode(F.array_distinct(F.filter("isbn", lambda x: x.isNotNull()))).alias("isbn")
    )
    return grouping.groups_by_keys(per_isbn, "volumeIdentifier", ["isbn"])


# Equivalent SQL (DuckDB dialect) of the pairtree path of an ID, shared by the SQL of
# the path queries: reads ids_in(k, value) and gives id_paths(k, value, path), the
# path null for an invalid ID.  Bytes outside 0x21-0x7E and the reserved characters
# are written as a caret and two lowercase hex digits.
_PAIRTREE_STEPS_SQL = r"""
, split_ids AS (
    SELECT k, value, regexp_full_match(value, '[^./]+\.[^\r\n]+') AS valid,
           split_part(value, '.', 1) AS namespace, substr(value, strpos(value, '.') + 1) AS local_id
    FROM ids_in
), cleaned AS (
    SELECT k, value, valid, namespace,
           translate(array_to_string(list_transform(regexp_extract_all(hex(encode(local_id)), '..'), lambda h:
               CASE WHEN ('0x' || h)::INTEGER BETWEEN 33 AND 126
                         AND chr(('0x' || h)::INTEGER) NOT IN ('"', '*', '+', ',', '<', '=', '>', '?', '\', '^', '|')
                    THEN chr(('0x' || h)::INTEGER) ELSE '^' || lower(h) END), ''), '/:.', '=+,') AS clean
    FROM split_ids
), id_paths AS (
    SELECT k, value,
           CASE WHEN valid THEN namespace || '/pairtree_root/' || array_to_string(regexp_extract_all(clean, '..?'), '/')
                                || '/' || clean || '/' || clean || '.json' END AS path
    FROM cleaned
)
"""


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: documents stored away from the path of their own ID.
MISFILED_DOCUMENTS_SQL = (
    _PARSED_DOCUMENTS_SQL
    + ", ids_in AS (SELECT path AS k, volumeIdentifier AS value FROM documents)"
    + _PAIRTREE_STEPS_SQL
    + """
SELECT k AS path, value AS volumeIdentifier, path AS expected_path FROM id_paths WHERE path IS NULL OR path <> k
"""
)

def misfiled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Stored documents whose own ID is invalid or belongs at another path."""
    docs = _docs(spark, folder, ("volumeIdentifier",))
    expected = id_path(F.col("volumeIdentifier"))
    return (
        docs.select("path", "volumeIdentifier", expected.alias("expected_path"))
        .where(F.col("expected_path").isNull() | (F.col("expected_path") != F.col("path")))
    )


# --- manifest --------------------------------------------------------------------


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the manifest as written.
MANIFEST_SCAN_SQL = "SELECT line_no, value AS id FROM manifest_lines"

def manifest_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest as written, one row per line, spread over the default parallelism."""
    return manifest_src.manifest_scan(spark, _manifest(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: ID validity and the namespace / local ID split.
ID_VALIDATE_SQL = r"""
SELECT line_no, value AS id,
       coalesce(regexp_full_match(value, '[^./]+\.[^\r\n]+'), false) AS valid,
       CASE WHEN regexp_full_match(value, '[^./]+\.[^\r\n]+') THEN split_part(value, '.', 1) END AS namespace,
       CASE WHEN regexp_full_match(value, '[^./]+\.[^\r\n]+') THEN substr(value, strpos(value, '.') + 1) END AS local_id
FROM manifest_lines
"""

def id_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest line with its validity, namespace and local ID."""
    return manifest_src.id_validate(_manifest(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the pairtree path of every valid manifest ID.
PATH_RESOLVE_SQL = "WITH ids_in AS (SELECT line_no AS k, value FROM manifest_lines)" + _PAIRTREE_STEPS_SQL + """
SELECT k AS line_no, value AS id, path FROM id_paths WHERE path IS NOT NULL
"""

def path_resolve(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid manifest line with the relative path of its metadata file."""
    return manifest_src.path_resolve(_manifest(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: each valid manifest line with the stored document at its path.
DOCUMENT_LOOKUP_SQL = "WITH ids_in AS (SELECT line_no AS k, value FROM manifest_lines)" + _PAIRTREE_STEPS_SQL + """
SELECT i.k AS line_no, i.value AS id, i.path, d.path IS NOT NULL AS found, d.content
FROM id_paths i LEFT JOIN volume_docs d ON d.path = i.path
WHERE i.path IS NOT NULL
"""

def document_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid manifest line matched to the stored document at its path."""
    return store_src.document_lookup(_manifest(spark, folder), _store(spark, folder))


def manifest_lines_classified(spark: SparkSession, folder: str, fields=MATCH_FIELDS) -> DataFrame:
    """Every manifest line followed through lookup and parsing to its outcome."""
    resolved = resolution.resolve_manifest(_manifest(spark, folder))
    return resolution.classify_lines_from_store(resolved, _store(spark, folder), fields)


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: failing manifest lines at their first failing step.
ERROR_CAPTURE_SQL = (
    _PARSED_DOCUMENTS_SQL
    + ", ids_in AS (SELECT line_no AS k, value FROM manifest_lines)"
    + _PAIRTREE_STEPS_SQL
    + """
, outcomes AS (
    SELECT i.k AS line_no, i.value, i.path,
           CASE WHEN i.path IS NULL THEN 'id' WHEN c.path IS NULL OR c.raw IS NULL THEN 'fetch'
                WHEN d.path IS NULL THEN 'parse' END AS stage,
           CASE WHEN i.path IS NULL THEN 'not a valid volume ID (<namespace>.<local id>)'
                WHEN c.path IS NULL THEN 'no document at this path'
                WHEN c.raw IS NULL THEN 'document bytes are not valid UTF-8'
                WHEN d.path IS NULL THEN 'document is not a JSON object with a volumeIdentifier' END AS error
    FROM id_paths i LEFT JOIN candidate c ON c.path = i.path LEFT JOIN documents d ON d.path = i.path
)
SELECT line_no, stage, CASE WHEN stage = 'id' THEN value ELSE path END AS input, error
FROM outcomes WHERE stage IS NOT NULL
"""
)

def error_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest lines that fail, at their first failing step."""
    return resolution.error_capture(_manifest(spark, folder), _store(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: every manifest line with its outcome.
MANIFEST_RECONCILIATION_SQL = (
    _PARSED_DOCUMENTS_SQL
    + ", ids_in AS (SELECT line_no AS k, value FROM manifest_lines)"
    + _PAIRTREE_STEPS_SQL
    + """
SELECT i.k AS line_no,
       CASE WHEN i.path IS NULL THEN 'id' WHEN c.path IS NULL OR c.raw IS NULL THEN 'fetch'
            WHEN d.path IS NULL THEN 'parse' ELSE 'grouped' END AS status,
       d.volumeIdentifier
FROM id_paths i LEFT JOIN candidate c ON c.path = i.path LEFT JOIN documents d ON d.path = i.path
"""
)

def manifest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every manifest line with its outcome."""
    return resolution.manifest_reconciliation(manifest_lines_classified(spark, folder, ("volumeIdentifier",)))


# --- store and change feed ----------------------------------------------------------


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the newest version of each path, deletions removed.
STORE_UPSERT_SQL = """
WITH versions AS (
  SELECT path, 'upsert' AS op, modified, content FROM volume_docs
  UNION ALL SELECT path, op, modified, content FROM doc_updates
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY path ORDER BY modified DESC, (op = 'delete') DESC, content DESC NULLS LAST) AS rn
  FROM versions
)
SELECT path, modified, content FROM ranked WHERE rn = 1 AND op = 'upsert'
"""

def store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store after merging the whole change feed."""
    return store_src.store_upsert(_store(spark, folder), _updates(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the store rebuilt at the fixed past instant.
STORE_AS_OF_SQL = """
WITH versions AS (
  SELECT path, 'upsert' AS op, modified, content FROM volume_docs
  UNION ALL SELECT path, op, modified, content FROM doc_updates
), kept AS (
  SELECT * FROM versions WHERE modified <= TIMESTAMPTZ '2023-06-30 00:00:00+00'
), ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY path ORDER BY modified DESC, (op = 'delete') DESC, content DESC NULLS LAST) AS rn
  FROM kept
)
SELECT path, modified, content FROM ranked WHERE rn = 1 AND op = 'upsert'
"""

def store_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """The store as it stood at the fixed past instant."""
    return store_src.store_as_of(_store(spark, folder), _updates(spark, folder), AS_OF_INSTANT)


def incremental_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups of the store after the change feed is applied."""
    merged = store_upsert(spark, folder)
    return grouping.duplicate_groups(parsing.usable_documents(merged, ("volumeIdentifier", *MATCH_KEYS)))


def groups_changed_by_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys whose member list differs before and after the change feed.

    The store is parsed once; of the feed, only versions that take effect are parsed.
    """
    store = _store(spark, folder)
    changes = saved(store_src.applied_changes(store, _updates(spark, folder)), "changes")
    moved = saved(kept_groups.moves(kept_groups.members(store), changes), "moves")
    return kept_groups.changed_groups(kept_groups.touched_members(moved))


# --- second catalogue -----------------------------------------------------------------


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: the default match over catalogue records.
RECORDS_DUPLICATE_GROUPS_SQL = """
SELECT title, pubDate, enumerationChronology, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM catalog_records GROUP BY title, pubDate, enumerationChronology
"""

def records_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The default match over the catalogue's typed records."""
    return grouping.duplicate_groups(_records(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: catalogue records grouped on title and names.
GROUPS_BY_TITLE_AND_NAMES_SQL = """
SELECT title, names, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM catalog_records GROUP BY title, names
"""

def groups_by_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records grouped on title and the whole names array."""
    return grouping.groups_by_keys(_records(spark, folder), "volumeIdentifier", ["title", "names"])


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: which IDs the store and the catalogue each hold.
CATALOG_COVERAGE_SQL = _PARSED_DOCUMENTS_SQL + """
SELECT coalesce(s.id, c.id) AS volumeIdentifier, s.id IS NOT NULL AS in_store, c.id IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT volumeIdentifier AS id FROM documents) s
FULL OUTER JOIN (SELECT DISTINCT volumeIdentifier AS id FROM catalog_records) c ON s.id = c.id
"""

def catalog_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which volume IDs the store and the catalogue each hold."""
    return compare.catalog_coverage(_docs(spark, folder, ("volumeIdentifier",)), _records(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: match keys found in both the store and the catalogue.
CROSS_CATALOG_MATCHES_SQL = _PARSED_DOCUMENTS_SQL + """
, records AS (
    SELECT title, pubDate, enumerationChronology, list_sort(list(volumeIdentifier)) AS record_ids
    FROM catalog_records GROUP BY title, pubDate, enumerationChronology
)
SELECT g.title, g.pubDate, g.enumerationChronology, g.ids AS doc_ids, r.record_ids
FROM groups g JOIN records r
  ON g.title IS NOT DISTINCT FROM r.title
 AND g.pubDate IS NOT DISTINCT FROM r.pubDate
 AND g.enumerationChronology IS NOT DISTINCT FROM r.enumerationChronology
"""

def cross_catalog_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Match keys found on both sides, with each side's volumes."""
    return compare.cross_catalog_matches(match_documents(spark, folder), _records(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: key fields on which a stored document and its catalogue row disagree.
STORE_CATALOG_DIFF_SQL = _PARSED_DOCUMENTS_SQL + """
, records AS (
    SELECT DISTINCT volumeIdentifier, title, pubDate, enumerationChronology FROM catalog_records
), pairs AS (
    SELECT d.volumeIdentifier, d.path,
           d.title AS doc_title, r.title AS record_title,
           d.pubDate AS doc_pub, r.pubDate AS record_pub,
           d.enumerationChronology AS doc_enum, r.enumerationChronology AS record_enum
    FROM documents d JOIN records r ON d.volumeIdentifier = r.volumeIdentifier
)
SELECT volumeIdentifier, path, 'title' AS field, doc_title AS doc_value, record_title AS record_value
FROM pairs WHERE doc_title IS DISTINCT FROM record_title
UNION ALL
SELECT volumeIdentifier, path, 'pubDate', doc_pub, record_pub FROM pairs WHERE doc_pub IS DISTINCT FROM record_pub
UNION ALL
SELECT volumeIdentifier, path, 'enumerationChronology', doc_enum, record_enum
FROM pairs WHERE doc_enum IS DISTINCT FROM record_enum
"""

def store_catalog_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Match-key fields on which a stored document and a catalogue row of the same ID disagree."""
    return compare.store_catalog_diff(match_documents(spark, folder), _records(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: records with and without a catalogue number.
OCLC_SPLIT_SQL = "SELECT volumeIdentifier, oclc IS NOT NULL AS has_oclc FROM catalog_records"

def oclc_split(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records with and without a catalogue number."""
    return oclc.oclc_split(_records(spark, folder))


# Equivalent SQL (DuckDB dialect), used by the tests to check the catalogue-number
# queries.  The shared steps: number each record row that has a number text, expand
# the text into candidate values (string elements of a JSON array, or the whole
# non-empty text; null for a "[" text that is not a JSON array), cut each value's
# trailing number, and keep each row's distinct numbers.
_OCLC_STEPS_SQL = r"""
WITH numbered AS (
  SELECT row_number() OVER () AS rid, volumeIdentifier, title, pubDate, oclc
  FROM catalog_records WHERE oclc IS NOT NULL
), expanded AS (
  SELECT *, CASE
      WHEN starts_with(oclc, '[') THEN
        CASE WHEN json_valid(oclc) AND json_type(oclc) = 'ARRAY' THEN
          list_transform(list_filter(json_extract(oclc, '$[*]'), lambda e: json_type(e) = 'VARCHAR'),
                         lambda e: json_extract_string(e, '$'))
        END
      WHEN oclc = '' THEN []
      ELSE [oclc]
    END AS vals
  FROM numbered
), exploded AS (
  SELECT rid, volumeIdentifier, title, pubDate, unnest(vals) AS value FROM expanded
), normalized AS (
  SELECT *, nullif(regexp_extract(value, '(?s)\A.*?([1-9][0-9]+)\z', 1), '') AS number FROM exploded
), distinct_numbers AS (
  SELECT DISTINCT rid, volumeIdentifier, title, pubDate, number FROM normalized WHERE number IS NOT NULL
)
"""

# Equivalent SQL: one row per candidate value.
OCLC_EXPLODE_SQL = _OCLC_STEPS_SQL + "SELECT volumeIdentifier, value FROM exploded"

# Equivalent SQL: candidate values with their trailing number.
OCLC_NORMALIZE_SQL = _OCLC_STEPS_SQL + "SELECT volumeIdentifier, value, number FROM normalized"

# Equivalent SQL: each record row's distinct numbers.
OCLC_DISTINCT_SQL = _OCLC_STEPS_SQL + "SELECT volumeIdentifier, title, pubDate, number FROM distinct_numbers"

# Equivalent SQL: records grouped by the number itself.
OCLC_NUMBER_GROUPS_SQL = _OCLC_STEPS_SQL + """
SELECT number, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n FROM distinct_numbers GROUP BY number
"""

# Equivalent SQL: number rows grouped by title and date.
GROUPS_WITH_OCLC_SQL = _OCLC_STEPS_SQL + """
SELECT title, pubDate, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM distinct_numbers GROUP BY title, pubDate
"""

# Equivalent SQL: both legacy group sets, side by side, equal keys not merged.
OCLC_UNION_SQL = _OCLC_STEPS_SQL + """
SELECT 'without' AS side, title, pubDate, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM catalog_records WHERE oclc IS NULL GROUP BY title, pubDate
UNION ALL
SELECT 'with' AS side, title, pubDate, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM distinct_numbers GROUP BY title, pubDate
"""

# Equivalent SQL: record rows whose number text yields no number, with the reason.
OCLC_ERROR_CAPTURE_SQL = _OCLC_STEPS_SQL + """
SELECT volumeIdentifier, oclc,
       CASE WHEN oclc = '' THEN 'empty' WHEN vals IS NULL THEN 'bad_array'
            WHEN len(vals) = 0 THEN 'no_value' ELSE 'no_number' END AS reason
FROM expanded e WHERE NOT EXISTS (SELECT 1 FROM distinct_numbers d WHERE d.rid = e.rid)
"""


def oclc_explode(spark: SparkSession, folder: str) -> DataFrame:
    """One row per candidate catalogue-number value."""
    return oclc.oclc_explode(_records(spark, folder))


def oclc_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Candidate values with their normalized number."""
    return oclc.oclc_normalize(_records(spark, folder))


def oclc_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct valid number once per record."""
    return oclc.oclc_distinct(_records(spark, folder))


def oclc_error_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose catalogue-number text yields no number, with the reason."""
    return oclc.oclc_errors(_records(spark, folder))


def oclc_step_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue record without a candidate value and every value without a number."""
    return oclc.oclc_step_errors(_records(spark, folder))


def stored_number_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Stored volumes with their catalogue numbers and how many volumes share each."""
    return stored_numbers.number_matches(_store(spark, folder))


def group_number_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups whose members carry contradicting catalogue numbers."""
    return stored_numbers.group_number_conflicts(_store(spark, folder))


def match_key_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """The duplicates that every choice of match fields finds in the store."""
    return stats.match_key_comparison(_docs(spark, folder))


def group_changes_between_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate groups that split, merged or changed representative between two past states of the store."""
    before = store_as_of(spark, folder)
    after = store_src.store_as_of(_store(spark, folder), _updates(spark, folder), LATER_INSTANT)
    return snapshots.group_changes(before, after)


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: number-less records grouped by title and date.
GROUPS_WITHOUT_OCLC_SQL = """
SELECT title, pubDate, list_sort(list(volumeIdentifier)) AS ids, count(*) AS n
FROM catalog_records WHERE oclc IS NULL GROUP BY title, pubDate
"""

def groups_without_oclc(spark: SparkSession, folder: str) -> DataFrame:
    """Records without a catalogue number grouped by title and date."""
    return oclc.groups_without_oclc(_records(spark, folder))


def groups_with_oclc(spark: SparkSession, folder: str) -> DataFrame:
    """Expanded number rows grouped by title and date."""
    return oclc.groups_with_oclc(_records(spark, folder))


def oclc_union(spark: SparkSession, folder: str) -> DataFrame:
    """Both legacy group sets appended, tagged by side."""
    return oclc.oclc_union(_records(spark, folder))


def oclc_number_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records grouped by the catalogue number itself."""
    return oclc.oclc_number_groups(_records(spark, folder))


# --- clusters and similarity --------------------------------------------------------------


def oclc_transitive_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue records clustered through shared numbers and equal match keys."""
    records = _records(spark, folder).select("volumeIdentifier", *MATCH_KEYS, "oclc")
    nodes = records.select(F.col("volumeIdentifier").alias("node")).distinct()
    by_number = clusters.star_edges(oclc.oclc_distinct(records), "volumeIdentifier", ["number"])
    by_key = clusters.star_edges(records, "volumeIdentifier", list(MATCH_KEYS))
    out = clusters.connected_components(spark, nodes, by_number.unionByName(by_key))
    return out.select(F.col("node").alias("volumeIdentifier"), "cluster", "size")


def near_duplicate_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of stored volumes in one date and enumeration whose titles nearly match."""
    return similarity.near_duplicate_titles(spark, _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS)))


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: titles of one date spread over two or more enumerations.
MULTIVOLUME_SETS_SQL = _PARSED_DOCUMENTS_SQL + """
, per_part AS (
    SELECT title, pubDate, enumerationChronology, count(*) AS c
    FROM documents GROUP BY title, pubDate, enumerationChronology
)
SELECT title, pubDate,
       count(*) FILTER (WHERE coalesce(enumerationChronology, '') <> '') AS parts,
       sum(c) AS documents,
       coalesce(sum(c) FILTER (WHERE coalesce(enumerationChronology, '') = ''), 0) AS unnumbered,
       count(*) FILTER (WHERE coalesce(enumerationChronology, '') <> '' AND c >= 2) AS copied_parts
FROM per_part
GROUP BY title, pubDate
HAVING count(*) FILTER (WHERE coalesce(enumerationChronology, '') <> '') >= 2
"""

def multivolume_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Stored titles of one date spread over several enumerations, with their parts and copies."""
    return stats.multivolume_sets(match_documents(spark, folder))


def near_duplicate_title_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of nearly equal stored titles in one date and enumeration, with their document counts."""
    return similarity.near_duplicate_title_pairs(spark, _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS)))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of stored volumes linked through near-duplicate titles in one date and enumeration."""
    return similarity.near_duplicate_groups(spark, _docs(spark, folder, ("volumeIdentifier", *MATCH_KEYS)))


# --- further views of the match ---------------------------------------------------------


# Equivalent SQL (DuckDB dialect), used by the tests to check this query: per namespace, volumes sharing a group with another namespace.
CROSS_NAMESPACE_DUPLICATES_SQL = _PARSED_DOCUMENTS_SQL + """
, per AS (
    SELECT title, pubDate, enumerationChronology,
           CASE WHEN contains(volumeIdentifier, '.') THEN split_part(volumeIdentifier, '.', 1) END AS namespace,
           count(*) AS c
    FROM documents GROUP BY ALL
), spread AS (
    SELECT title, pubDate, enumerationChronology, count(*) AS namespaces
    FROM per GROUP BY title, pubDate, enumerationChronology
)
SELECT p.namespace, sum(p.c) AS volumes,
       sum(CASE WHEN s.namespaces > 1 THEN p.c ELSE 0 END) AS shared,
       sum(CASE WHEN s.namespaces > 1 THEN p.c ELSE 0 END)::DOUBLE / sum(p.c) AS share
FROM per p JOIN spread s
  ON p.title IS NOT DISTINCT FROM s.title
 AND p.pubDate IS NOT DISTINCT FROM s.pubDate
 AND p.enumerationChronology IS NOT DISTINCT FROM s.enumerationChronology
GROUP BY p.namespace
"""

def cross_namespace_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Per contributor namespace, how many of its volumes have a duplicate held by another namespace."""
    return stats.cross_namespace_duplicates(match_documents(spark, folder))


def group_moves_by_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Documents whose group representative changes when the change feed is applied.

    One row per path whose representative differs before and after the
    updates, including paths that appear or disappear (null on that side).
    Unlike comparing member lists, every row stays small however large the
    groups are.
    """
    fields = ("volumeIdentifier", *MATCH_KEYS)
    before = grouping.group_membership(parsing.usable_documents(_store(spark, folder), fields))
    after = grouping.group_membership(parsing.usable_documents(store_upsert(spark, folder), fields))
    joined = before.select("path", F.col("volumeIdentifier").alias("id_before"), F.col("group_rep").alias("rep_before")).join(
        after.select("path", F.col("volumeIdentifier").alias("id_after"), F.col("group_rep").alias("rep_after")),
        "path",
        "full",
    )
    return joined.where(~F.col("rep_before").eqNullSafe(F.col("rep_after"))).select(
        "path", F.coalesce("id_after", "id_before").alias("volumeIdentifier"), "rep_before", "rep_after"
    )
