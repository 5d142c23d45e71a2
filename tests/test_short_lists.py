"""Looking a short manifest up in a sorted store reads only the row groups that hold its documents."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from shelfmatch.plans import jobs, sinks
from shelfmatch.sources import store as store_src


def _rows_scanned(df) -> tuple[int, int]:
    """Rows that the result has and rows that its file scan gave out."""
    plan = df._jdf.queryExecution().executedPlan()
    found = plan.executeCollectPublic()
    return len(found), plan.collectLeaves().head().metrics().apply("numOutputRows").value()


@pytest.fixture(scope="module")
def sorted_store(spark, data_dir, tmp_path_factory):
    output = f"{tmp_path_factory.mktemp('store')}/sorted"
    jobs.sorted_store_job(spark.read.parquet(f"{data_dir}/sf0.01/volume_docs.parquet").coalesce(1), output, row_group_bytes=1 << 16)
    return output


def test_scan_skips_row_groups(spark, sorted_store):
    groups = sum(f.num_row_groups for f in pq.ParquetDataset(sorted_store).fragments for f in [f.metadata])
    assert groups > 8
    store = spark.read.parquet(sorted_store)
    paths = [r.path for r in store.select("path").orderBy("path").collect()]
    listed = lambda wanted: store_src.narrowed_store(spark.createDataFrame([(p,) for p in wanted], "path string"), store)
    found, scanned = _rows_scanned(listed([paths[5], paths[1000], paths[1000], None]))
    assert found == 2 <= scanned <= len(paths) / 4
    # Within the range of a row group, its Bloom filter tells that a path is absent.
    absent = [p + "x" for p in paths[10::100]]
    found, scanned = _rows_scanned(listed(absent))
    assert found == 0 and scanned <= len(paths) / 4
    assert listed([None]).isEmpty()
    assert store_src.narrowed_store(store, store, most=len(paths) - 1) is store
    assert store_src.narrowed_store(store, store, most=len(paths)).count() == len(paths)


def test_job_with_a_short_manifest(spark, data_dir, sorted_store, scratch):
    store = spark.read.parquet(f"{data_dir}/sf0.01/volume_docs.parquet")
    manifest = spark.read.parquet(f"{data_dir}/sf0.01/manifest_lines.parquet").where("line_no % 40 = 0")
    jobs.dedup_job_from_store(spark, manifest, spark.read.parquet(sorted_store), f"{scratch}/short")
    found = {r.line for r in sinks.read_report(spark, f"{scratch}/short").collect()}
    errors = sinks.read_error_reports(spark, f"{scratch}/short").count()
    whole = jobs.resolution.classify_lines_from_store(jobs.resolution.resolve_manifest(manifest), store)
    groups = jobs.grouping.duplicate_groups(jobs.resolution.grouped_documents(whole))
    assert found == {r.line for r in jobs.reports.report_ids(groups).collect()} and found
    assert errors == jobs.resolution.error_rows(whole).count()
