"""Manifest IDs, paths, lookups, catalogue numbers and the store merge."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfmatch.functions.identifiers import id_path, is_valid_id
from shelfmatch.plans import from_tables
from tests import brute_force as bf
from tests.conftest import arrow_rows

PATH_CASES = [
    ("mdp.39015012345678", "mdp/pairtree_root/39/01/50/12/34/56/78/39015012345678/39015012345678.json"),
    ("uc2.ark:/13960/t0abc", "uc2/pairtree_root/ar/k+/=1/39/60/=t/0a/bc/ark+=13960=t0abc/ark+=13960=t0abc.json"),
    ("uc1.$b12345", "uc1/pairtree_root/$b/12/34/5/$b12345/$b12345.json"),
    ("tsu2.$b12345", "tsu2/pairtree_root/$b/12/34/5/$b12345/$b12345.json"),
    ("miun.abc1234.0001.001", "miun/pairtree_root/ab/c1/23/4,/00/01/,0/01/abc1234,0001,001/abc1234,0001,001.json"),
    ("x.é b", "x/pairtree_root/^c/3^/a9/^2/0b/^c3^a9^20b/^c3^a9^20b.json"),
    ("x.ab_c", "x/pairtree_root/ab/_c/ab_c/ab_c.json"),
    ("x.a[1]", "x/pairtree_root/a[/1]/a[1]/a[1].json"),
    ("x.a^b", "x/pairtree_root/a^/5e/b/a^5eb/a^5eb.json"),
]

INVALID = ["", " ", "nodot", ".x", "x.", "/a.b", "a/b.c", "a.b\r", "a.b\nc", None]


def test_pairtree_paths(spark):
    df = spark.createDataFrame([(i, p) for i, p in PATH_CASES], "id string, expected string")
    for row in df.select("expected", id_path(F.col("id")).alias("path")).collect():
        assert row["path"] == row["expected"]


def test_pairtree_paths_of_every_ascii_character(spark):
    # Each printable character alone, beside a plain letter, and beside one
    # that needs escaping, so that both ways of cleaning an ID see it.
    ids = []
    for code in range(0x20, 0x80):
        c = chr(code)
        ids += [f"x.a{c}b", f"x.{c}", f"x.é{c}"]
    ids = [i for i in ids if bf.is_valid_id(i)]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["path"] for r in df.select("id", id_path(F.col("id")).alias("path")).collect()}
    assert got == {i: bf.pairtree_path(i) for i in ids}


def test_invalid_ids(spark):
    df = spark.createDataFrame([(v,) for v in INVALID], "id string")
    rows = df.select(is_valid_id(F.col("id")).alias("valid"), id_path(F.col("id")).alias("path")).collect()
    assert all(r["valid"] is False and r["path"] is None for r in rows)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_id_validate_and_paths_match_python(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    lines = arrow_rows(folder, "manifest_lines", ["line_no", "value"])
    got = {r["line_no"]: r for r in from_tables.id_validate(spark, folder).collect()}
    assert len(got) == len(lines)
    for line_no, value in lines:
        row = got[line_no]
        assert row["id"] == value
        assert row["valid"] == bf.is_valid_id(value)
        if row["valid"]:
            assert row["namespace"] + "." + row["local_id"] == value
        else:
            assert row["namespace"] is None and row["local_id"] is None
    paths = {r["line_no"]: r["path"] for r in from_tables.path_resolve(spark, folder).collect()}
    assert paths == {n: bf.pairtree_path(v) for n, v in lines if bf.is_valid_id(v)}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_lookup_errors_and_reconciliation(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    lines = arrow_rows(folder, "manifest_lines", ["line_no", "value"])
    store = dict(arrow_rows(folder, "volume_docs", ["path", "content"]))
    expected = {}
    for line_no, value in lines:
        if not bf.is_valid_id(value):
            expected[line_no] = ("id", None)
            continue
        path = bf.pairtree_path(value)
        content = store.get(path)
        if content is None or bf.decode(content) is None:
            expected[line_no] = ("fetch", None)
        elif bf.document(content) is None:
            expected[line_no] = ("parse", None)
        else:
            expected[line_no] = ("grouped", bf.document(content)["volumeIdentifier"])
    got = {r["line_no"]: (r["status"], r["volumeIdentifier"])
           for r in from_tables.manifest_reconciliation(spark, folder).collect()}
    assert got == expected
    errors = {r["line_no"]: r for r in from_tables.error_capture(spark, folder).collect()}
    assert {n for n, (s, _) in expected.items() if s != "grouped"} == set(errors)
    for n, r in errors.items():
        assert r["stage"] == expected[n][0] and r["error"]
    lookup = {r["line_no"]: r["found"] for r in from_tables.document_lookup(spark, folder).collect()}
    assert lookup == {n: bf.pairtree_path(v) in store for n, v in lines if bf.is_valid_id(v)}


OCLC_CASES = [
    ("(OCoLC)ocm00012345", ["12345"], None),
    ("12a34", ["34"], None),
    ("0010", ["10"], None),
    ('["ocm0012","12"]', ["12"], None),
    ('["12","34",56,null]', ["12", "34"], None),
    ("[]", [], "no_value"),
    ("5", [], "no_number"),
    ("007", [], "no_number"),
    ("123x", [], "no_number"),
    ("123\n", [], "no_number"),
    ("n/a", [], "no_number"),
    ("", [], "empty"),
    ("[oops", [], "bad_array"),
]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_oclc_queries_match_python(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    recs = arrow_rows(folder, "catalog_records", ["volumeIdentifier", "title", "pubDate", "oclc"])
    exploded, distinct_rows, failures = [], [], []
    for vid, title, date, text in recs:
        if text is None:
            continue
        values = bf.oclc_values(text)
        exploded += [(vid, v) for v in values or []]
        nums = sorted({n for n in (bf.oclc_number(v) for v in values or []) if n is not None})
        distinct_rows += [(vid, title, date, n) for n in nums]
        if not nums:
            failures.append(vid)
    got_exploded = sorted(tuple(r) for r in from_tables.oclc_explode(spark, folder).collect())
    assert got_exploded == sorted(exploded)
    got_distinct = [tuple(r) for r in from_tables.oclc_distinct(spark, folder).collect()]
    assert sorted(got_distinct, key=repr) == sorted(distinct_rows, key=repr)
    assert sorted(r["volumeIdentifier"] for r in from_tables.oclc_error_capture(spark, folder).collect()) == sorted(failures)
    norm = from_tables.oclc_normalize(spark, folder).collect()
    assert all(r["number"] == bf.oclc_number(r["value"]) for r in norm)
    without = bf.groups(
        [{"volumeIdentifier": v, "title": t, "pubDate": d} for v, t, d, o in recs if o is None], ("title", "pubDate")
    )
    with_ = bf.groups(
        [{"volumeIdentifier": v, "title": t, "pubDate": d} for v, t, d, _ in distinct_rows], ("title", "pubDate")
    )
    union = sorted(
        (r["side"], r["title"] or "", r["pubDate"] or "", tuple(r["ids"]), r["n"])
        for r in from_tables.oclc_union(spark, folder).collect()
    )
    expected = sorted(
        [("without", k[0] or "", k[1] or "", tuple(v), len(v)) for k, v in without.items()]
        + [("with", k[0] or "", k[1] or "", tuple(v), len(v)) for k, v in with_.items()]
    )
    assert union == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_store_upsert_and_as_of(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    store = arrow_rows(folder, "volume_docs", ["path", "modified", "content"])
    updates = arrow_rows(folder, "doc_updates", ["path", "op", "modified", "content"])
    got = {
        r["path"]: (r["modified"], None if r["content"] is None else bytes(r["content"]))
        for r in from_tables.store_upsert(spark, folder).collect()
    }
    expected = bf.store_winners(store, updates)
    assert set(got) == set(expected)
    for path, (modified, content) in expected.items():
        assert got[path][1] == content
        assert got[path][0].replace(tzinfo=None) == modified.replace(tzinfo=None)
    until = dt.datetime(2023, 6, 30, tzinfo=dt.timezone.utc)
    got_as_of = {
        r["path"]: None if r["content"] is None else bytes(r["content"])
        for r in from_tables.store_as_of(spark, folder).collect()
    }
    assert got_as_of == {p: c for p, (_, c) in bf.store_winners(store, updates, until).items()}


def test_store_merge_is_idempotent(spark, data_dir):
    from shelfmatch.sources import store as store_src
    from shelfmatch.sources.tables import read_table

    folder = f"{data_dir}/odd"
    store = read_table(spark, folder, "volume_docs")
    updates = read_table(spark, folder, "doc_updates")
    once = store_src.store_upsert(store, updates)
    twice = store_src.store_upsert(once.withColumn("length", F.length("content")), updates)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
