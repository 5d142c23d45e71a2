"""Whole jobs over a small hand-made file tree, and the streaming versions."""

from __future__ import annotations

import json
import os

import pytest

from shelfmatch.plans import jobs, sinks
from shelfmatch.sources.manifest import read_manifest_text
from shelfmatch.streaming import store_stream
from shelfmatch.plans import from_tables
from shelfmatch.sources.tables import read_table


def _doc(vid, title, date="1901", enum="v.1"):
    return json.dumps({"volumeIdentifier": vid, "title": title, "pubDate": date, "enumerationChronology": enum}).encode()


def _tree(root):
    """A small metadata tree: good files, an empty one, bad bytes, a folder in place of a file."""
    files = {
        "a/pairtree_root/1/1/1.json": _doc("a.1", "Tides"),
        "a/pairtree_root/2/2/2.json": b"\xef\xbb\xbf" + _doc("a.2", "Tides"),
        "a/pairtree_root/3/3/3.json": _doc("a.3", "Tides", enum="v.2"),
        "a/pairtree_root/_c/_c/_c.json": _doc("a._c", "Other"),
        "a/pairtree_root/x[/1]/x[1]/x[1].json": _doc("a.x[1]", "Other"),
        "a/pairtree_root/e/e/e.json": b"",
        "a/pairtree_root/l/l/l.json": b'{"volumeIdentifier": "a.l", "title": "caf\xe9"}',
        "a/pairtree_root/n/n/n.json": b'{"title": "no id"}',
    }
    for path, content in files.items():
        full = os.path.join(root, path)
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as f:
            f.write(content)
    os.makedirs(os.path.join(root, "a/pairtree_root/d/d/d.json"))


# Manifest lines, including a repeat, CRLF, a missing file and lines that are not IDs.
MANIFEST = ["a.1", "a.2", "a.3", "a.3", "a._c", "a.x[1]", "a.e", "a.l", "a.n", "a.d", "a.missing", "nodot", "", "a.1\r"]


def _manifest(spark):
    return spark.createDataFrame(list(enumerate(MANIFEST, start=1)), "line_no long, value string")


def test_dedup_job_over_a_tree(spark, scratch):
    root = f"{scratch}/tree"
    _tree(root)
    out = f"{scratch}/out"
    jobs.dedup_job(spark, _manifest(spark), root, out, num_partitions=3)
    lines = sorted(r["line"] for r in sinks.read_report(spark, out).collect())
    assert lines == ["a.1 a.2", "a.3 a.3", "a._c a.x[1]"]
    errors = {(r["report"], r["input"]) for r in sinks.read_error_reports(spark, out).collect()}
    assert ("volume_errors.txt", "nodot") in errors and ("volume_errors.txt", "") in errors
    assert ("volume_errors.txt", "a.1\r") in errors
    meta_inputs = {i for rep, i in errors if rep == "meta_errors.txt"}
    assert meta_inputs == {
        "a/pairtree_root/e/e/e.json",
        "a/pairtree_root/l/l/l.json",
        "a/pairtree_root/n/n/n.json",
        "a/pairtree_root/d/d/d.json",
        "a/pairtree_root/mi/ss/in/g/missing/missing.json",
    }
    members = sum(len(line.split(" ")) for line in lines)
    assert members + len(errors) == len(MANIFEST)
    assert not [n for n in os.listdir(scratch) if n.startswith(".out.staging")]

    with pytest.raises(FileExistsError):
        jobs.dedup_job(spark, _manifest(spark), root, out)
    again = f"{scratch}/again"
    jobs.dedup_job(spark, _manifest(spark), root, again, with_meta=True)
    meta_lines = sorted(r["line"] for r in sinks.read_report(spark, again).collect())
    assert meta_lines[0] == "a.1 a.2\tTides\t1901\tv.1"


def test_clean_run_writes_no_error_reports(spark, scratch):
    root = f"{scratch}/tree"
    _tree(root)
    manifest = spark.createDataFrame([(1, "a.1"), (2, "a.2")], "line_no long, value string")
    out = f"{scratch}/out"
    jobs.dedup_job(spark, manifest, root, out)
    assert not os.path.exists(f"{out}/volume_errors.txt") and not os.path.exists(f"{out}/meta_errors.txt")
    empty = spark.createDataFrame([], "line_no long, value string")
    out2 = f"{scratch}/empty"
    jobs.dedup_job(spark, empty, root, out2)
    assert not any(os.path.getsize(f"{out2}/{name}") for name in os.listdir(out2) if name.startswith("part-"))


def test_manifest_text_keeps_lines_as_written(spark, scratch):
    path = f"{scratch}/ids.txt"
    with open(path, "wb") as f:
        f.write(b"a.1\r\n a.2\n\na.1\n")
    values = [r["value"] for r in read_manifest_text(spark, path).orderBy("line_no").collect()]
    assert values == ["a.1\r", " a.2", "", "a.1"]


def test_document_store_build_then_store_job(spark, scratch):
    root = f"{scratch}/tree"
    _tree(root)
    store_out = f"{scratch}/store"
    jobs.document_store_build(spark, _manifest(spark), root, store_out)
    store = spark.read.parquet(f"{store_out}/store")
    paths = [r["path"] for r in store.collect()]
    assert len(paths) == len(set(paths))
    assert "a/pairtree_root/2/2/2.json" in paths and "a/pairtree_root/l/l/l.json" not in paths
    out = f"{scratch}/out"
    jobs.dedup_job_from_store(spark, _manifest(spark), store, out)
    lines = sorted(r["line"] for r in sinks.read_report(spark, out).collect())
    assert lines == ["a.1 a.2", "a.3 a.3", "a._c a.x[1]"]


def test_streaming_store_upsert_equals_batch_merge(spark, data_dir):
    folder = f"{data_dir}/odd"
    streamed = {r["path"]: (r["modified"], r["content"]) for r in store_stream.streaming_store_upsert(spark, folder).collect()}
    batch = {r["path"]: (r["modified"], r["content"]) for r in from_tables.store_upsert(spark, folder).collect()}
    assert streamed == batch


def test_change_stream_survives_a_restart(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    updates = read_table(spark, folder, "doc_updates")
    feed = f"{scratch}/feed"
    halves = updates.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(f"{feed}/part=0")
    state = f"{scratch}/state"
    schema = updates.schema

    def run():
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{feed}/*")
        store_stream.start_change_stream(stream, state).awaitTermination()

    run()
    halves[1].write.parquet(f"{feed}/part=1")
    run()
    run()
    merged = store_stream.current_store(spark, read_table(spark, folder, "volume_docs"), state)
    batch = from_tables.store_upsert(spark, folder)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, batch.collect()))


def test_merging_a_feed_twice_changes_nothing(spark, data_dir, scratch):
    folder = f"{data_dir}/odd"
    store = read_table(spark, folder, "volume_docs")
    updates = read_table(spark, folder, "doc_updates")
    state = f"{scratch}/state"
    assert store_stream.merge_changes(spark, updates, state, 0)
    once = sorted(map(tuple, store_stream.current_store(spark, store, state).collect()))
    assert not store_stream.merge_changes(spark, updates, state, 0)
    assert store_stream.merge_changes(spark, updates, state, 1)
    twice = sorted(map(tuple, store_stream.current_store(spark, store, state).collect()))
    assert once == twice == sorted(map(tuple, from_tables.store_upsert(spark, folder).collect()))
