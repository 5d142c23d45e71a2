"""Merged records, complete sets and the overlap with a second catalogue, against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from shelfmatch.plans import jobs, sinks, table_jobs
from tests import brute_force
from tests.conftest import arrow_rows
from tests.test_stored_volumes import _numbers

KEYS = ("title", "pubDate", "enumerationChronology")
FOLDERS = ["sf0.001", "odd"]


def _text_array(value):
    return brute_force.as_text_array(value) if isinstance(value, list) else None


def _array_order(values):
    """Arrays compare element by element, null first."""
    return [(v is not None, v or "") for v in values]


@pytest.mark.parametrize("tables", FOLDERS)
def test_holdings_overlap(spark, data_dir, tables):
    folder = f"{data_dir}/{tables}"
    by_id, by_number, by_key = defaultdict(set), defaultdict(set), defaultdict(set)
    for path, content in arrow_rows(folder, "volume_docs", ["path", "content"]):
        if doc := brute_force.document(content):
            by_id[doc["volumeIdentifier"]].add(path)
            by_key[tuple(doc[k] for k in KEYS)].add(path)
            for n in _numbers(content):
                by_number[n, doc["enumerationChronology"]].add(path)
    want = {}
    for vid, oclc, *key in arrow_rows(folder, "catalog_records", ["volumeIdentifier", "oclc", *KEYS]):
        numbers = {n for n in map(brute_force.oclc_number, brute_force.oclc_values(oclc) or []) if n}
        found = (by_id.get(vid, set()), {p for n in numbers for p in by_number.get((n, key[2]), ())}, by_key.get(tuple(key), set()))
        want[vid] = (any(found), *[min(f, default=None) for f in found])
    got = table_jobs.holdings_overlap_job(spark, folder).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(got) == len(want)


def test_jobs_write_lists_and_error_reports(spark, data_dir, scratch):
    read = lambda name: spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
    jobs.holdings_overlap_job(spark, read("catalog_records"), read("volume_docs"), f"{scratch}/overlap")
    overlap = spark.read.parquet(f"{scratch}/overlap/{jobs.OVERLAP}")
    assert spark.read.parquet(f"{scratch}/overlap/{jobs.NOT_HELD}").count() == overlap.where("not held").count() > 0
    jobs.merged_metadata_job(spark, read("manifest_lines"), read("volume_docs"), f"{scratch}/merged")
    jobs.complete_sets_job(spark, read("manifest_lines"), read("volume_docs"), f"{scratch}/sets")
    jobs.dedup_job_from_store(spark, read("manifest_lines"), read("volume_docs"), f"{scratch}/plain")
    errors = {o: sorted(map(tuple, sinks.read_error_reports(spark, f"{scratch}/{o}").collect())) for o in ("merged", "sets", "plain")}
    assert errors["merged"] == errors["sets"] == errors["plain"] and errors["plain"]
    assert os.path.isdir(f"{scratch}/sets/meta_errors.txt")
    with pytest.raises(FileExistsError):
        jobs.complete_sets_job(spark, read("manifest_lines"), read("volume_docs"), f"{scratch}/sets")
