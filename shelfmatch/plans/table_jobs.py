"""The whole jobs run over a folder of catalogue tables, returning what they wrote.

Each function runs one job from ``jobs`` with its output in a new folder
under the session's shared checkpoint folder, then reads the written output
back as a DataFrame, so a caller can check exactly what a run produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.operators import grouping, reports, summaries
from shelfmatch.plans import from_tables, jobs, kept_tables, monthly, sinks
from shelfmatch.session import run_folder
from shelfmatch.sources.tables import CATALOG_RECORDS, DOC_UPDATES, MANIFEST_LINES, VOLUME_DOCS, read_table


def dedup_job_from_store(spark: SparkSession, folder: str) -> DataFrame:
    """The default job with documents looked up in ``volume_docs``; returns the report lines."""
    output = run_folder(spark, "dedup")
    jobs.dedup_job_from_store(
        spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output
    )
    return sinks.read_report(spark, output)


def deduplicated_id_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated ID list job over ``volume_docs``; returns the written IDs."""
    output = run_folder(spark, "dedup-ids")
    jobs.deduplicated_id_job(
        spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output
    )
    return sinks.read_report(spark, output).select(F.col("line").alias("volumeIdentifier"))


def error_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """The error reports of the store-backed job, read back as ``(report, input)``."""
    output = run_folder(spark, "dedup")
    jobs.dedup_job_from_store(
        spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output
    )
    return sinks.read_error_reports(spark, output).select("report", "input")


def report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Duplicate-group lines of the whole store written to a new folder and read back."""
    output = run_folder(spark, "report")
    lines = reports.report_ids(grouping.duplicate_groups(from_tables.match_documents(spark, folder)))
    sinks.write_report(lines.select("line"), output)
    return sinks.read_report(spark, output)


def oclc_dedup_job(spark: SparkSession, folder: str) -> DataFrame:
    """The legacy catalogue-number job over ``catalog_records``; returns the report lines."""
    output = run_folder(spark, "oclc")
    jobs.oclc_dedup_job(spark, read_table(spark, folder, CATALOG_RECORDS), output)
    return sinks.read_report(spark, output)


def full_metadata_load(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents parsed into the typed table; returns the written table."""
    output = run_folder(spark, "typed")
    jobs.full_metadata_load(spark, read_table(spark, folder, VOLUME_DOCS), output)
    return spark.read.parquet(f"{output}/{jobs.TYPED}").drop("reason")


def deduplicated_collection_job(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated collection of ``volume_docs``; returns the kept documents."""
    output = run_folder(spark, "collection")
    jobs.deduplicated_collection_job(
        spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output
    )
    return spark.read.parquet(f"{output}/{jobs.KEPT}")


def incoming_volume_check(spark: SparkSession, folder: str) -> DataFrame:
    """The volumes that ``doc_updates`` would add, with the copies of each already held or also arriving."""
    output = run_folder(spark, "incoming")
    jobs.incoming_volume_check(spark, read_table(spark, folder, VOLUME_DOCS), read_table(spark, folder, DOC_UPDATES), output)
    return spark.read.parquet(f"{output}/{jobs.CHECKED}")


def missing_number_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers for stored volumes without one; numbered documents whose length ends in 0 are held out to measure it."""
    output = run_folder(spark, "numbers")
    jobs.missing_number_job(spark, read_table(spark, folder, VOLUME_DOCS), output, F.col("length") % 10 == 0)
    return spark.read.parquet(f"{output}/{jobs.ASSIGNED}")


def merged_metadata_job(spark: SparkSession, folder: str) -> DataFrame:
    """One record from the copies of each listed volume; returns the merged records."""
    output = run_folder(spark, "merged")
    jobs.merged_metadata_job(spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output)
    return spark.read.parquet(f"{output}/{jobs.MERGED}")


def complete_sets_job(spark: SparkSession, folder: str) -> DataFrame:
    """One complete set of each listed multi-volume title; returns who supplies each part."""
    output = run_folder(spark, "sets")
    jobs.complete_sets_job(spark, read_table(spark, folder, MANIFEST_LINES), read_table(spark, folder, VOLUME_DOCS), output)
    return spark.read.parquet(f"{output}/{jobs.SETS}")


def holdings_overlap_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which records of ``catalog_records`` have a copy in ``volume_docs``, and how it was found."""
    output = run_folder(spark, "overlap")
    jobs.holdings_overlap_job(spark, read_table(spark, folder, CATALOG_RECORDS), read_table(spark, folder, VOLUME_DOCS), output)
    return spark.read.parquet(f"{output}/{jobs.OVERLAP}")


def retention_plan_job(spark: SparkSession, folder: str) -> DataFrame:
    """Which institution keeps its copy of each volume of ``volume_docs``, and how many held one."""
    output = run_folder(spark, "retention")
    jobs.retention_plan_job(spark, read_table(spark, folder, VOLUME_DOCS), output)
    plan = spark.read.parquet(f"{output}/{jobs.PLAN}")
    return plan.select(*MATCH_KEYS, F.size("held_by").cast("long").alias("holders"), "keeper", "path")


def stable_group_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """The number of every duplicate group of ``volume_docs`` before and after ``doc_updates``."""
    before, after = run_folder(spark, "groups"), run_folder(spark, "groups")
    store = read_table(spark, folder, VOLUME_DOCS)
    kept_tables.start_groups(spark, store, before)
    kept_tables.update_groups(spark, before, store, read_table(spark, folder, DOC_UPDATES), after)
    return kept_tables.compare_numbers(spark, before, after)


def updated_work_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of ``volume_docs`` by match key and catalogue number, brought up to date with ``doc_updates``."""
    before, after = run_folder(spark, "clusters"), run_folder(spark, "clusters")
    store = read_table(spark, folder, VOLUME_DOCS)
    kept_tables.start_clusters(spark, store, before)
    kept_tables.update_clusters(spark, before, store, read_table(spark, folder, DOC_UPDATES), after)
    return spark.read.parquet(f"{after}/{kept_tables.CLUSTERS}").drop("links")


def _monthly(spark: SparkSession, folder: str) -> str:
    output = run_folder(spark, "months")
    monthly.add_months(spark, read_table(spark, folder, VOLUME_DOCS), output)
    return output


def collection_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Documents and estimated different volumes of ``volume_docs`` month by month, from saved summaries."""
    return summaries.growth(monthly.month_counts(spark, _monthly(spark, folder)))


def group_sizes_from_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated quantiles of duplicate-group size of ``volume_docs``, from saved monthly summaries."""
    return summaries.size_quantiles(monthly.month_samples(spark, _monthly(spark, folder)))


def _written(result: DataFrame, kind: str) -> DataFrame:
    output = run_folder(result.sparkSession, kind)
    sinks.write_table(result, output)
    return result.sparkSession.read.parquet(output)


def store_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The store merged with the whole change feed, written as the next store table."""
    return _written(from_tables.store_upsert(spark, folder), "store")


def incremental_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The groups table rewritten to match the store after the change feed."""
    return _written(from_tables.incremental_duplicate_groups(spark, folder), "groups")


def parse_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that cannot take part in matching, written to a table of their own."""
    return _written(from_tables.parse_quarantine(spark, folder), "quarantine")
