"""Jobs over a file tree that is unpacked part by part, so that it never stands whole."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from shelfmatch.plans import jobs, sinks
from tests import brute_force

TITLES = {f"a.{i}": f"title {i % 3}" for i in range(12)}


@pytest.fixture
def tree(spark, scratch):
    """A tree of which the files of one third of the paths stand at a time."""

    part = F.create_map(*[F.lit(x) for i, vid in enumerate(TITLES) for x in (brute_force.pairtree_path(vid), i % 3)])

    def parts(rows):
        for k in range(3):
            root = f"{scratch}/part-{k}"
            for vid, title in list(TITLES.items())[k::3]:
                full = os.path.join(root, brute_force.pairtree_path(vid))
                os.makedirs(os.path.dirname(full))
                with open(full, "w") as f:
                    f.write(f'{{"volumeIdentifier": "{vid}", "title": "{title}"}}')
            yield rows.where(F.coalesce(part[F.col("path")], F.lit(0)) == k), root
            shutil.rmtree(root)

    return parts


@pytest.fixture
def manifest(spark):
    return spark.createDataFrame(list(enumerate([*TITLES, "a.1", "a.missing", "nodot"])), "line_no long, value string")


def test_dedup_job(spark, scratch, tree, manifest):
    jobs.dedup_job(spark, manifest, tree, f"{scratch}/out")
    lines = sorted(r["line"] for r in sinks.read_report(spark, f"{scratch}/out").collect())
    assert lines == ["a.0 a.3 a.6 a.9", "a.1 a.1 a.10 a.4 a.7", "a.11 a.2 a.5 a.8"]
    errors = {r["input"] for r in sinks.read_error_reports(spark, f"{scratch}/out").collect()}
    assert errors == {"nodot", brute_force.pairtree_path("a.missing")}


def test_dedup_job_with_meta(spark, scratch, tree, manifest):
    jobs.dedup_job(spark, manifest, tree, f"{scratch}/out", with_meta=True)
    lines = sorted(r["line"] for r in sinks.read_report(spark, f"{scratch}/out").collect())
    ids = ["a.0 a.3 a.6 a.9", "a.1 a.1 a.10 a.4 a.7", "a.11 a.2 a.5 a.8"]
    assert lines == [f"{members}\ttitle {i}\tnull\tnull" for i, members in enumerate(ids)]


def test_document_store_build(spark, scratch, tree, manifest):
    paths = sorted(map(brute_force.pairtree_path, TITLES))
    jobs.document_store_build(spark, manifest, tree, f"{scratch}/store")
    assert sorted(r["path"] for r in spark.read.parquet(f"{scratch}/store/store").collect()) == paths
