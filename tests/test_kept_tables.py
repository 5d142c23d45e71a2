"""Kept tables of groups, numbers and clusters against the whole collection worked out anew."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from shelfmatch.plans import kept_tables
from shelfmatch.session import saved
from shelfmatch.sources import store as store_src
from shelfmatch.streaming import store_stream
from tests import brute_force
from tests.test_stored_volumes import _numbers

KEYS = ("title", "pubDate", "enumerationChronology")


def _tables(spark, data_dir, tables):
    store = spark.read.parquet(f"{data_dir}/{tables}/volume_docs.parquet").select("path", "modified", "content")
    return store, spark.read.parquet(f"{data_dir}/{tables}/doc_updates.parquet")


def _batches(updates, n):
    """The feed dealt to ``n`` batches without regard to time or path."""
    dealt = F.pmod(F.xxhash64("path", "modified", "op"), F.lit(n))
    return [updates.where(dealt == i) for i in range(n)]


def _contents(store):
    return {r["path"]: None if r["content"] is None else bytes(r["content"]) for r in store.collect()}


def _by_key(contents):
    found = defaultdict(dict)
    for path, content in contents.items():
        doc = brute_force.document(content)
        if doc:
            found[tuple(doc[k] for k in KEYS)][path] = doc["volumeIdentifier"]
    return found


def _inherited(before, after):
    """Earlier and later groups paired one by one, those with most documents in common first; named by smallest path."""
    key_before = {p: k for k, paths in before.items() for p in paths}
    common = Counter((min(before[key_before[p]]), min(paths)) for paths in after.values() for p in paths if p in key_before)
    pairs, taken = {}, set()
    for _, old, new in sorted((-n, old, new) for (old, new), n in common.items()):
        if old not in taken and new not in pairs:
            pairs[new] = old
            taken.add(old)
    return pairs


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_groups_and_numbers_after_batches(spark, data_dir, scratch, tables):
    store, updates = _tables(spark, data_dir, tables)
    kept_tables.start_groups(spark, store, f"{scratch}/0")
    given = {r["number"] for r in spark.read.parquet(f"{scratch}/0/numbers").collect()}
    before = _by_key(_contents(store))
    for i, batch in enumerate(_batches(updates, 3), start=1):
        kept_tables.update_groups(spark, f"{scratch}/{i - 1}", store, batch, f"{scratch}/{i}")
        store = saved(store_src.store_upsert(store, batch), "store")
        after = _by_key(_contents(store))
        groups = {tuple(r[k] for k in KEYS): r["ids"] for r in spark.read.parquet(f"{scratch}/{i}/groups").collect()}
        assert groups == {k: sorted(ids.values()) for k, ids in after.items()}
        changed = {tuple(r[k] for k in KEYS): (r["ids_before"], r["ids_after"]) for r in spark.read.parquet(f"{scratch}/{i}/changed").collect()}
        lists = lambda side, k: sorted(side[k].values()) if k in side else None
        assert changed == {k: (lists(before, k), lists(after, k)) for k in before.keys() | after.keys() if lists(before, k) != lists(after, k)}

        pairs = _inherited(before, after)
        rows = kept_tables.compare_numbers(spark, f"{scratch}/{i - 1}", f"{scratch}/{i}").collect()
        number_of = {min(before[k]): r["number_before"] for r in rows if (k := tuple(r[c] for c in KEYS)) in before}
        assert len(rows) == len(before.keys() | after.keys())
        fresh = set()
        for r in rows:
            key = tuple(r[c] for c in KEYS)
            assert (r["number_before"] is None) == (key not in before) and (r["number_after"] is None) == (key not in after)
            if key in after:
                assert r["inherited_from"] == pairs.get(min(after[key]))
                if r["inherited_from"] is None:
                    fresh.add(r["number_after"])
                else:
                    assert r["number_after"] == number_of[r["inherited_from"]]
        numbers = [r["number_after"] for r in rows if r["number_after"] is not None]
        assert len(numbers) == len(set(numbers)) and not fresh & given
        given |= fresh
        before = after


def test_untouched_documents_are_not_parsed(spark, scratch):
    doc = lambda i, title: bytearray(f'{{"volumeIdentifier":"a.{i}","title":"{title}"}}'.encode())
    schema = "path string, modified timestamp, content binary"
    old, new = "2020-01-01 00:00:00", "2021-01-01 00:00:00"
    rows = spark.createDataFrame([(f"p{i}", doc(i, f"T{i % 3}")) for i in range(9)], "path string, content binary")
    store = rows.select("path", F.lit(old).cast("timestamp").alias("modified"), "content")
    feed = spark.createDataFrame([("p0", "upsert", doc(0, "T1"))], "path string, op string, content binary")
    feed = feed.select("path", "op", F.lit(new).cast("timestamp").alias("modified"), "content")
    kept_tables.start_groups(spark, store, f"{scratch}/groups")
    kept_tables.start_clusters(spark, store, f"{scratch}/clusters")
    # Whoever reads one of these contents fails.
    unread = store.withColumn("content", F.expr("cast(raise_error('a stored document was read') as binary)"))
    assert unread.schema.simpleString() == spark.createDataFrame([], schema).schema.simpleString()
    kept_tables.update_groups(spark, f"{scratch}/groups", unread, feed, f"{scratch}/groups1")
    kept_tables.update_clusters(spark, f"{scratch}/clusters", unread, feed, f"{scratch}/clusters1")
    groups = {r["title"]: r["n"] for r in spark.read.parquet(f"{scratch}/groups1/groups").collect()}
    assert groups == {"T0": 2, "T1": 4, "T2": 3}
    clusters = {r["path"]: (r["cluster"], r["changed"]) for r in spark.read.parquet(f"{scratch}/clusters1/clusters").collect()}
    assert clusters["p0"] == ("p0", True) and clusters["p3"] == ("p3", True) and clusters["p2"] == ("p2", False)


def _clusters(contents):
    links, docs = defaultdict(list), []
    for path, content in contents.items():
        doc = brute_force.document(content)
        if doc:
            docs.append(path)
            links[tuple(doc[k] for k in KEYS)].append(path)
            for n in _numbers(content):
                links[n, doc["enumerationChronology"]].append(path)
    found = defaultdict(set)
    for path, cluster in brute_force.components(docs, [(p, paths[0]) for paths in links.values() for p in paths]).items():
        found[cluster].add(path)
    return {min(paths): frozenset(paths) for paths in found.values()}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_clusters_after_batches(spark, data_dir, scratch, tables):
    store, updates = _tables(spark, data_dir, tables)
    kept_tables.start_clusters(spark, store, f"{scratch}/0")
    before = set(_clusters(_contents(store)).values())
    for i, batch in enumerate(_batches(updates, 2), start=1):
        kept_tables.update_clusters(spark, f"{scratch}/{i - 1}", store, batch, f"{scratch}/{i}")
        store = saved(store_src.store_upsert(store, batch), "store")
        after = _clusters(_contents(store))
        got = {r["path"]: (r["cluster"], r["size"], r["changed"]) for r in spark.read.parquet(f"{scratch}/{i}/clusters").collect()}
        assert got == {p: (name, len(paths), paths not in before) for name, paths in after.items() for p in paths}
        before = set(after.values())


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_store_stays_right_when_its_log_is_compacted(spark, data_dir, scratch, tables):
    store, updates = _tables(spark, data_dir, tables)
    rows = lambda df: sorted((r["path"], r["modified"], None if r["content"] is None else bytes(r["content"])) for r in df.collect())
    for i, batch in enumerate(_batches(updates, 4)):
        store_stream.merge_changes(spark, batch, scratch, i)
        if i in (1, 2):
            assert store_stream.compact_log(spark, store, scratch)
            assert not store_stream.compact_log(spark, store, scratch)
    # Neither the first store nor compacted batches are read again.
    unread = store.withColumn("content", F.expr("cast(raise_error('read again') as binary)"))
    assert rows(store_stream.current_store(spark, unread, scratch)) == rows(store_src.store_upsert(store, updates))


def test_a_late_version_does_not_bring_a_deleted_document_back(spark, scratch):
    at = lambda day: F.lit(f"2020-01-0{day} 00:00:00").cast("timestamp").alias("modified")
    content = F.lit(b"x").alias("content")
    store = spark.range(1).select(F.lit("p").alias("path"), at(1), content)
    deleted = spark.range(1).select(F.lit("p").alias("path"), F.lit("delete").alias("op"), at(5), F.lit(None).cast("binary").alias("content"))
    late = spark.range(1).select(F.lit("p").alias("path"), F.lit("upsert").alias("op"), at(3), content)
    store_stream.merge_changes(spark, deleted, scratch, 0)
    store_stream.compact_log(spark, store, scratch)
    store_stream.merge_changes(spark, late, scratch, 1)
    assert store_stream.current_store(spark, store, scratch).isEmpty()


def test_a_batch_stopped_midway_is_not_compacted(spark, data_dir, scratch):
    store, updates = _tables(spark, data_dir, "sf0.001")
    first, second, third = _batches(updates, 3)
    store_stream.merge_changes(spark, first, scratch, 0)
    store_src.winning_versions(second).limit(5).write.parquet(f"{scratch}/{store_stream.CHANGES}/batch={1:020d}")
    store_stream.merge_changes(spark, third, scratch, 2)
    store_stream.compact_log(spark, store, scratch)
    store_stream.merge_changes(spark, second, scratch, 1)
    got, want = store_stream.current_store(spark, store, scratch), store_src.store_upsert(store, updates)
    key = lambda df: sorted((r["path"], r["modified"], bytes(r["content"])) for r in df.collect())
    assert key(got) == key(want)
