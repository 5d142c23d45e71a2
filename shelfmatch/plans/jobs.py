"""Whole jobs: from a manifest (or a catalogue) to a folder of reports.

Every job follows the same shape:

1. fail at once if the output folder exists;
2. build one DataFrame that follows every input row to its outcome, and
   keep its small rows, because the report and the error reports are separate
   writes (separate actions) that must not fetch and parse the documents again;
3. write the report and the non-empty error reports into a hidden staging
   folder, then rename it to the output folder (see ``sinks``).

The persisted rows are small (IDs and match keys); document bytes are
dropped right after parsing.  If an executor is lost, Spark recomputes the
lost cached blocks from lineage.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_FIELDS, MATCH_KEYS
from shelfmatch.operators import compare, grouping, linkage, oclc, parsing, reports, resolution, retention, snapshots, works
from shelfmatch.operators.stored_numbers import classified_numbered, numbered_documents
from shelfmatch.plans import sinks
from shelfmatch.session import saved, saved_in_turn
from shelfmatch.sources import files
from shelfmatch.sources import store as store_src

OCLC_ERRORS = "oclc_errors.json"
QUARANTINE = "quarantine"
TYPED = "records"
STORE = "store"
FAILED = "failed"
KEPT = "kept"
CROSSWALK = "crosswalk"
CHECKED = "checked"
ASSIGNED = "assigned"
MERGED = "merged"
SETS = "sets"
OVERLAP = "overlap"
NOT_HELD = "not_held"
SHARES = "shares"
PLAN = "plan"
LOADS = "loads"
STORE_ERRORS = sinks.META_ERRORS


def _spread(spark: SparkSession, manifest: DataFrame, num_partitions: int | None) -> DataFrame:
    """Spread manifest rows over ``num_partitions`` (or the default parallelism)."""
    n = num_partitions or spark.sparkContext.defaultParallelism
    if n <= 0:
        raise ValueError("num_partitions must be positive")
    return manifest.repartition(n)


def lines_from_tree(
    spark: SparkSession, manifest: DataFrame, root: files.Tree, num_partitions: int | None = None, fields=MATCH_FIELDS
) -> DataFrame:
    """Every manifest line followed to a parsed document read from the file tree, or an error.

    Of a tree that is unpacked part by part, the outcomes of each part are saved before the next.
    """
    if isinstance(root, str):
        resolved = resolution.resolve_manifest(_spread(spark, manifest, num_partitions))
        return resolution.classify_lines(files.fetch_documents(resolved, root), fields)
    parts = files.standing_parts(resolution.resolve_manifest(manifest), root)
    read = (files.fetch_documents(_spread(spark, rows, num_partitions), part_root) for rows, part_root in parts)
    return saved_in_turn(spark, (resolution.classify_lines(fetched, fields) for fetched in read), "lines")


def lines_from_store(
    spark: SparkSession, manifest: DataFrame, store: DataFrame, num_partitions: int | None = None, fields=MATCH_FIELDS
) -> DataFrame:
    """Every manifest line followed to a parsed document looked up in ``store``, or an error."""
    store = store_src.narrowed_store(resolution.resolve_manifest(manifest), store)
    if num_partitions is not None:
        manifest = _spread(spark, manifest, num_partitions)
    resolved = resolution.resolve_manifest(manifest)
    return resolution.classify_lines_from_store(resolved, store, fields)


def sorted_store_job(store: DataFrame, output: str, row_group_bytes: int = 128 << 20) -> None:
    """Write ``store`` sorted by path, with a Bloom filter of the paths in each row group.

    Jobs with a short manifest then read only the row groups that hold its documents.
    """
    options = {
        "parquet.bloom.filter.enabled#path": "true",
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.enable.dictionary#path": "false",  # no path comes twice
        "parquet.block.size": str(row_group_bytes),
    }
    sinks.write_table(store.repartitionByRange("path").sortWithinPartitions("path"), output, **options)


def write_dedup_output(spark: SparkSession, lines: DataFrame, output: str, with_meta: bool = False) -> None:
    """Group the parsed lines and write the report and error reports to ``output``."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    rows = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = grouping.duplicate_groups(resolution.grouped_documents(rows))
        lines = reports.report_with_meta(groups) if with_meta else reports.report_ids(groups)
        sinks.write_report(lines.select("line"), staging)
        sinks.write_error_reports(resolution.error_rows(rows), staging)
        sinks.publish(spark, staging, output)
    finally:
        rows.unpersist()


def dedup_job(
    spark: SparkSession,
    manifest: DataFrame,
    root: files.Tree,
    output: str,
    with_meta: bool = False,
    num_partitions: int | None = None,
) -> None:
    """Manifest plus metadata file tree to a folder of duplicate-group lines and error reports."""
    fields = MATCH_FIELDS if with_meta else ("volumeIdentifier", *MATCH_KEYS)
    sinks.require_new_output(spark, output)
    write_dedup_output(spark, lines_from_tree(spark, manifest, root, num_partitions, fields), output, with_meta)


def dedup_job_from_store(
    spark: SparkSession,
    manifest: DataFrame,
    store: DataFrame,
    output: str,
    with_meta: bool = False,
    num_partitions: int | None = None,
) -> None:
    """The same job with documents looked up by path in a store table."""
    sinks.require_new_output(spark, output)
    lines = lines_from_store(spark, manifest, store, num_partitions, ("volumeIdentifier", *MATCH_KEYS))
    write_dedup_output(spark, lines, output, with_meta)


def deduplicated_id_job(
    spark: SparkSession, manifest: DataFrame, store: DataFrame, output: str, num_partitions: int | None = None
) -> None:
    """Write one representative ID per duplicate group (the smallest), plus the error reports."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    lines = lines_from_store(spark, manifest, store, num_partitions, ("volumeIdentifier", *MATCH_KEYS))
    rows = lines.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        reps = grouping.deduplicated_ids(resolution.grouped_documents(rows))
        sinks.write_report(reps.select(F.col("volumeIdentifier").alias("line")), staging)
        sinks.write_error_reports(resolution.error_rows(rows), staging)
        sinks.publish(spark, staging, output)
    finally:
        rows.unpersist()


def oclc_dedup_job(spark: SparkSession, records: DataFrame, output: str) -> None:
    """Legacy catalogue-number job: both group sets as ID lines, plus the records and values without a number.

    Records are read once and persisted for both sides and the error report.
    Errors are JSON lines, since the failed texts may hold tabs and line breaks.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    recs = records.select("volumeIdentifier", "title", "pubDate", "oclc").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        groups = oclc.groups_without_oclc(recs).unionByName(oclc.groups_with_oclc(recs))
        sinks.write_report(reports.report_ids(groups).select("line"), staging)
        errors = oclc.oclc_step_errors(recs)
        if not errors.isEmpty():
            errors.write.json(f"{staging}/{OCLC_ERRORS}")
        sinks.publish(spark, staging, output)
    finally:
        recs.unpersist()


def full_metadata_load(spark: SparkSession, store: DataFrame, output: str) -> None:
    """Parse every stored document into all typed fields; write ``records`` and ``quarantine`` tables.

    Both tables come from one parse and one write of the store, so both have
    the columns path, reason (null in ``records``) and the typed fields.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    classified = parsing.classified_documents(store, list(parsing.FULL_DOCUMENT_FIELDS), keep=("path",))
    table = F.when(F.col("reason").isNull(), F.lit(TYPED)).otherwise(F.lit(QUARANTINE))
    typed = parsing.typed_records(classified, keep=("path", "reason"))
    sinks.write_split(typed.withColumn("table", table), "table", [TYPED, QUARANTINE], staging)
    sinks.publish(spark, staging, output)


def document_store_build(
    spark: SparkSession, manifest: DataFrame, root: files.Tree, output: str, num_partitions: int | None = None
) -> None:
    """Load the files named by a manifest into a store table keyed by path.

    Each distinct path is read once.  Readable files go to the ``store``
    table (Parquet, unique on path, content as decoded text); missing and
    undecodable files go to ``meta_errors.txt`` as ``path<TAB>error``.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    resolved = resolution.resolve_manifest(manifest).where(F.col("valid"))
    paths = resolved.select("path").distinct()
    columns = (
        "path",
        F.col("text").alias("content"),
        F.col("fetch_error").alias("error"),
        F.when(F.col("fetch_error").isNull(), F.lit(STORE)).otherwise(F.lit(FAILED)).alias("table"),
    )
    fetched = (
        files.fetch_documents(rows if num_partitions is None else rows.repartition(num_partitions), part_root).select(*columns)
        for rows, part_root in files.standing_parts(paths, root)
    )
    sinks.write_split_in_turn(spark, fetched, "table", [STORE, FAILED], staging)
    errors = spark.read.parquet(f"{staging}/{FAILED}").select(F.col("path").alias("input"), "error")
    if not errors.isEmpty():
        sinks.write_lines(errors.select(sinks.error_line().alias("value")), f"{staging}/{STORE_ERRORS}")
    sinks.publish(spark, staging, output)


def deduplicated_collection_job(spark: SparkSession, manifest: DataFrame, store: DataFrame, output: str) -> None:
    """Write one full document per duplicate group, and which document replaced each dropped copy.

    An openly accessible copy is kept where there is one, else the one with
    the smallest volume ID.  ``kept`` holds the documents with their bytes,
    ``crosswalk`` the dropped paths with the path kept for each; the error
    reports are those of the duplicate match.  A document listed on several
    manifest lines counts once.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    fields = ("volumeIdentifier", *MATCH_KEYS, "accessProfile")
    lines = saved(lines_from_store(spark, manifest, store, fields=fields), "lines")
    docs = resolution.grouped_documents(lines).select("path", *fields).distinct()
    closed = ~F.col("accessProfile").eqNullSafe(F.lit("open"))
    best = F.min(F.struct(closed.alias("closed"), "volumeIdentifier", "path")).alias("best")
    groups = saved(docs.groupBy(*MATCH_KEYS).agg(best, F.count("*").alias("copies")), "groups")
    kept = groups.select("best.path", "best.volumeIdentifier", "copies").join(store.select("path", "content"), "path")
    kept.write.parquet(f"{staging}/{KEPT}")
    replaced = grouping.null_safe_key_join(docs, groups.select(*MATCH_KEYS, F.col("best.path").alias("kept_path")), MATCH_KEYS)
    dropped = replaced.where(F.col("path") != F.col("kept_path")).select(F.col("path").alias("dropped_path"), "kept_path")
    dropped.write.parquet(f"{staging}/{CROSSWALK}")
    sinks.write_error_reports(resolution.error_rows(lines), staging)
    sinks.publish(spark, staging, output)


def incoming_volume_check(spark: SparkSession, store: DataFrame, updates: DataFrame, output: str) -> None:
    """Screen the volumes a change feed would add: write ``checked`` (copies held and incoming) and ``quarantine``."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    delivered = saved(snapshots.classified_deliveries(store_src.new_volumes(store, updates)), "deliveries")
    held = parsing.usable_documents(store, ("volumeIdentifier", *MATCH_KEYS))
    readable = delivered.where(F.col("reason").isNull())
    snapshots.copies_of_deliveries(readable, held).write.parquet(f"{staging}/{CHECKED}")
    delivered.where(F.col("reason").isNotNull()).select("path", "reason").write.parquet(f"{staging}/{QUARANTINE}")
    sinks.publish(spark, staging, output)


def missing_number_job(spark: SparkSession, store: DataFrame, output: str, held_out: Column | None = None, wanted: float = 0.95) -> None:
    """Give documents without a catalogue number that of the work they are copies of.

    Writes ``assigned`` and ``shares``, one row that tells how well the
    documents named by ``held_out`` got their own numbers back.  By default one
    numbered document in ten is held out, by a hash of its path.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    apart = F.pmod(F.xxhash64("path", F.lit("held out")), F.lit(10)) == 0 if held_out is None else held_out
    assigned = saved(linkage.assign_numbers(store, apart, wanted), "assigned")
    assigned.drop("correct", "findable").write.parquet(f"{staging}/{ASSIGNED}")
    linkage.assignment_shares(assigned).write.parquet(f"{staging}/{SHARES}")
    sinks.publish(spark, staging, output)


def merged_metadata_job(spark: SparkSession, manifest: DataFrame, store: DataFrame, output: str) -> None:
    """Merge the copies of every listed volume into one record; write ``merged`` and the error reports.

    A document listed on several manifest lines counts once.
    """
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    fields = [*MATCH_KEYS, "names", "governmentDocument", "classification", *works.VOTED, *[f for f in works.COLLECTED if f in parsing.FULL_DOCUMENT_FIELDS and f != "oclc"]]
    parsed = classified_numbered(store, fields)
    lines = saved(resolution.match_lines(resolution.resolve_manifest(manifest), parsed, ["volumeIdentifier", *fields, "numbers"]), "lines")
    docs = resolution.grouped_documents(lines).dropDuplicates(["path"])
    docs = docs.withColumns({"ddc": F.col("classification.ddc"), "lcc": F.col("classification.lcc"), "oclc": F.col("numbers")})
    works.merged_records(docs).write.parquet(f"{staging}/{MERGED}")
    sinks.write_error_reports(resolution.error_rows(lines), staging)
    sinks.publish(spark, staging, output)


def complete_sets_job(spark: SparkSession, manifest: DataFrame, store: DataFrame, output: str) -> None:
    """Assemble one complete set of every listed multi-volume title; write ``sets`` and the error reports."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    fields = ("volumeIdentifier", *MATCH_KEYS, "sourceInstitution")
    lines = saved(lines_from_store(spark, manifest, store, fields=fields), "lines")
    works.complete_sets(resolution.grouped_documents(lines)).write.parquet(f"{staging}/{SETS}")
    sinks.write_error_reports(resolution.error_rows(lines), staging)
    sinks.publish(spark, staging, output)


def holdings_overlap_job(spark: SparkSession, records: DataFrame, store: DataFrame, output: str) -> None:
    """Look for a stored copy of every record; write ``overlap`` and ``not_held``, the records without one."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    docs = saved(numbered_documents(store, MATCH_KEYS), "numbered-documents")
    compare.holdings_overlap(docs, records).write.parquet(f"{staging}/{OVERLAP}")
    missing = spark.read.parquet(f"{staging}/{OVERLAP}").where("not held").select("volumeIdentifier")
    missing.write.parquet(f"{staging}/{NOT_HELD}")
    sinks.publish(spark, staging, output)


def retention_plan_job(spark: SparkSession, store: DataFrame, output: str) -> None:
    """Decide who keeps each volume; write ``plan``, one keeper for each group, and ``loads``, what each institution keeps."""
    sinks.require_new_output(spark, output)
    staging = sinks.staging_folder(output)
    docs = parsing.usable_documents(store, (*MATCH_KEYS, "sourceInstitution"))
    retention.retention_plan(docs).write.parquet(f"{staging}/{PLAN}")
    retention.retention_loads(spark.read.parquet(f"{staging}/{PLAN}")).write.parquet(f"{staging}/{LOADS}")
    sinks.publish(spark, staging, output)
