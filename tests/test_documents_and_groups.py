"""Parsing stored documents and grouping them, checked against plain-Python rules."""

from __future__ import annotations

from collections import Counter

import pytest

from shelfmatch.operators import grouping, parsing
from shelfmatch.plans import from_tables
from tests import brute_force as bf
from tests.conftest import arrow_rows

FOLDERS = ["sf0.001", "odd"]


def _folder(data_dir, name):
    return f"{data_dir}/{name}"


@pytest.mark.parametrize("name", FOLDERS)
def test_metadata_parse_matches_python_json(spark, data_dir, name):
    folder = _folder(data_dir, name)
    rows = arrow_rows(folder, "volume_docs", ["path", "content"])
    fields = ("volumeIdentifier", "title", "names", "pubDate", "enumerationChronology")
    expected = {d["path"]: tuple(d[f] for f in fields) for d in bf.usable_documents(rows, fields)}
    got = {
        r["path"]: (r["volumeIdentifier"], r["title"], r["names"], r["pubDate"], r["enumerationChronology"])
        for r in from_tables.metadata_parse(spark, folder).collect()
    }
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_duplicate_groups_match_python_grouping(spark, data_dir, name):
    folder = _folder(data_dir, name)
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    expected = bf.groups(docs)
    got = {}
    for r in from_tables.duplicate_groups(spark, folder).collect():
        key = (r["title"], r["pubDate"], r["enumerationChronology"])
        assert key not in got
        assert r["n"] == len(r["ids"])
        got[key] = list(r["ids"])
    assert got == expected


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_and_usable_documents_partition_the_store(spark, data_dir, name):
    folder = _folder(data_dir, name)
    rows = arrow_rows(folder, "volume_docs", ["path", "content"])
    expected = {}
    for path, content in rows:
        if bf.decode(content) is None:
            expected[path] = "decode"
        elif bf.document(content) is None:
            expected[path] = "parse"
    got = {r["path"]: r["reason"] for r in from_tables.parse_quarantine(spark, folder).collect()}
    assert got == expected
    usable = from_tables.metadata_parse(spark, folder).count()
    assert usable + len(got) == len(rows)


def _edge_docs(spark):
    # Hand-written grouping cases: author ignored, case, spaces, empty versus null.
    rows = [
        ("p1", "a.1", "Tides", ["Roe"], "1901", "v.1"),
        ("p2", "a.2", "Tides", ["Doe"], "1901", "v.1"),
        ("p3", "a.3", "Tides", [], "1901", "v.2"),
        ("p4", "a.4", "tides", [], "1901", "v.1"),
        ("p5", "a.5", "Tides ", [], "1901", "v.1"),
        ("p6", "a.6", "Tides", [], "1901", ""),
        ("p7", "a.7", "Tides", [], "1901", None),
        ("p8", "a.8", "Tides", [], "1901", None),
        ("p9", "a.3", "Tides", [], "1901", "v.2"),
    ]
    schema = "path string, volumeIdentifier string, title string, names array<string>, pubDate string, enumerationChronology string"
    return spark.createDataFrame(rows, schema)


def test_empty_input_gives_no_groups(spark):
    empty = _edge_docs(spark).limit(0)
    assert grouping.duplicate_groups(empty).count() == 0


def test_membership_sizes_and_representatives(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    groups = bf.groups(docs)
    got = {r["path"]: (r["group_rep"], r["group_size"]) for r in from_tables.group_membership(spark, folder).collect()}
    expected = {}
    for d in docs:
        ids = groups[tuple(d[k] for k in bf.MATCH_KEYS)]
        expected[d["path"]] = (ids[0], len(ids))
    assert got == expected


def test_deduplicated_ids_and_histogram(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    groups = bf.groups(docs)
    reps = {(r["title"], r["pubDate"], r["enumerationChronology"]): r["volumeIdentifier"]
            for r in from_tables.deduplicated_ids(spark, folder).collect()}
    assert reps == {k: v[0] for k, v in groups.items()}
    hist = {r["n"]: (r["groups"], r["volumes"]) for r in from_tables.group_size_histogram(spark, folder).collect()}
    sizes = Counter(len(v) for v in groups.values())
    assert hist == {n: (c, n * c) for n, c in sizes.items()}
    assert sum(v for _, v in hist.values()) == len(docs)


def test_top_groups_order(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    groups = bf.groups(docs)

    def order(item):
        key, ids = item
        nulls_first = tuple((k is not None, k or "") for k in key)
        return (-len(ids), ids[0], nulls_first)

    expected = [(i + 1, *key, len(ids)) for i, (key, ids) in enumerate(sorted(groups.items(), key=order)[:100])]
    got = [tuple(r) for r in from_tables.top_groups(spark, folder).orderBy("rank").collect()]
    assert got == expected


def test_heavy_keys_and_estimates(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    groups = bf.groups(docs)
    n = len(docs)
    heavy = {(r["title"], r["pubDate"], r["enumerationChronology"]): r["count"]
             for r in from_tables.heavy_keys(spark, folder).collect()}
    for key, ids in groups.items():
        if len(ids) >= 0.001 * n:
            assert heavy[key] == len(ids)
        if len(ids) < 0.0005 * n:
            assert key not in heavy
    estimate = from_tables.approx_distinct_keys(spark, folder).first()["estimate"]
    assert abs(estimate - len(groups)) <= 0.05 * len(groups)
    q = {r["q"]: (r["size"], r["max_size"]) for r in from_tables.approx_group_size_quantiles(spark, folder).collect()}
    sizes = sorted(len(v) for v in groups.values())
    assert set(q) == {0.5, 0.9, 0.99, 0.999}
    for quantile, (size, max_size) in q.items():
        assert max_size == sizes[-1]
        lo = sum(1 for s in sizes if s < size)
        hi = sum(1 for s in sizes if s <= size)
        target = quantile * len(sizes)
        assert lo - 0.01 * len(sizes) <= target <= hi + 0.01 * len(sizes)


def test_institutions_and_rights(spark, data_dir):
    folder = _folder(data_dir, "odd")
    rows = arrow_rows(folder, "volume_docs", ["path", "content"])
    fields = ("volumeIdentifier", *bf.MATCH_KEYS, "sourceInstitution", "rightsAttributes")
    docs = bf.usable_documents(rows, fields)
    groups = bf.groups(docs)
    per = {}
    for d in docs:
        size = len(groups[tuple(d[k] for k in bf.MATCH_KEYS)])
        v, dup = per.get(d["sourceInstitution"], (0, 0))
        per[d["sourceInstitution"]] = (v + 1, dup + (size >= 2))
    got = {r["sourceInstitution"]: (r["volumes"], r["duplicated"])
           for r in from_tables.duplicates_by_institution(spark, folder).collect()}
    assert got == per
    rights = {}
    for d in docs:
        rights.setdefault(tuple(d[k] for k in bf.MATCH_KEYS), []).append(d["rightsAttributes"])
    expected = {k: sorted({r for r in v if r is not None}) for k, v in rights.items()
                if len(v) >= 2 and len({r for r in v if r is not None}) > 1}
    got_rights = {(r["title"], r["pubDate"], r["enumerationChronology"]): list(r["rights"])
                  for r in from_tables.group_rights_conflicts(spark, folder).collect()}
    assert got_rights == expected


def test_normalized_keys(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    tidied = [{**d, **{k: bf.tidy(d[k]) for k in bf.MATCH_KEYS}} for d in docs]
    expected = bf.groups(tidied)
    got = {(r["title_key"], r["pubDate_key"], r["enumeration_key"]): list(r["ids"])
           for r in from_tables.normalized_key_groups(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_normalized_key_changes_match_python(spark, data_dir, name):
    folder = _folder(data_dir, name)
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    per_raw = {}
    for d in docs:
        raw = tuple(d[k] for k in bf.MATCH_KEYS)
        per_raw[raw] = per_raw.get(raw, 0) + 1
    by_tidy = {}
    for raw in per_raw:
        by_tidy.setdefault(tuple(bf.tidy(v) for v in raw), []).append(raw)
    expected = {
        (*tidied, *raw, per_raw[raw], len(raws))
        for tidied, raws in by_tidy.items() if len(raws) > 1 for raw in raws
    }
    got = {tuple(r) for r in from_tables.normalized_key_changes(spark, folder).collect()}
    assert got == expected


def _multivolume_truth(docs):
    """Brute force: per (title, pubDate), its parts, documents, unnumbered documents and copied parts."""
    per = {}
    for d in docs:
        per.setdefault((d["title"], d["pubDate"]), []).append(d["enumerationChronology"])
    out = {}
    for key, enums in per.items():
        counts = Counter(e for e in enums if e not in (None, ""))
        if len(counts) >= 2:
            unnumbered = sum(1 for e in enums if e in (None, ""))
            out[key] = (len(counts), len(enums), unnumbered, sum(1 for c in counts.values() if c >= 2))
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_multivolume_sets_match_python(spark, data_dir, name):
    folder = _folder(data_dir, name)
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    expected = _multivolume_truth(docs)
    got = {(r["title"], r["pubDate"]): (r["parts"], r["documents"], r["unnumbered"], r["copied_parts"])
           for r in from_tables.multivolume_sets(spark, folder).collect()}
    assert got == expected and expected


WHOLE_OR_NOT = {
    '{"volumeIdentifier":"a.b"}': True,
    ' {"volumeIdentifier":"a.b"} \r\n': True,
    '{\n "volumeIdentifier": "a.b"\n}': True,
    '{"volumeIdentifier":"a.b"}\n{"volumeIdentifier":"c.d"}': True,
    '{"volumeIdentifier":"a.b"}\ntrailing text': True,
    '{"volumeIdentifier":"a.b"} trailing text': False,
    '{"volumeIdentifier":"a.b"} {"volumeIdentifier":"c.d"}': False,
    '{"volumeIdentifier":"a.b"},{"volumeIdentifier":"c.d"}': False,
    '{"volumeIdentifier":"a.b"}] trailing text': False,
    '{"volumeIdentifier":"a.b"}}': False,
    '[{"volumeIdentifier":"a.b"}]': False,
    '{"volumeIdentifier":"a.b"': False,
}


def test_only_whole_documents_count(spark):
    rows = [(text, bytearray(text.encode())) for text in WHOLE_OR_NOT]
    found = parsing.classified_documents(spark.createDataFrame(rows, "path string, content binary"), ["title"]).collect()
    assert {r["path"]: (r["volumeIdentifier"], r["reason"]) for r in found} == {
        text: ("a.b", None) if whole else (None, "parse") for text, whole in WHOLE_OR_NOT.items()
    }


def test_parse_is_single_pass(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    plan = parsing.usable_documents(from_tables._store(spark, folder))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1


def test_duplicate_groups_plan_has_one_exchange(spark, data_dir):
    plan = from_tables.duplicate_groups(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_cross_namespace_duplicates(spark, data_dir):
    folder = _folder(data_dir, "odd")
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    spaces = {}
    for d in docs:
        key = tuple(d[k] for k in bf.MATCH_KEYS)
        ns = d["volumeIdentifier"].split(".", 1)[0] if "." in d["volumeIdentifier"] else None
        spaces.setdefault(key, set()).add(ns)
    expected = {}
    for d in docs:
        key = tuple(d[k] for k in bf.MATCH_KEYS)
        ns = d["volumeIdentifier"].split(".", 1)[0] if "." in d["volumeIdentifier"] else None
        v, s = expected.get(ns, (0, 0))
        expected[ns] = (v + 1, s + (len(spaces[key]) > 1))
    got = {r["namespace"]: (r["volumes"], r["shared"]) for r in from_tables.cross_namespace_duplicates(spark, folder).collect()}
    assert got == expected


def test_group_moves_by_updates(spark, data_dir):
    folder = _folder(data_dir, "odd")
    store = arrow_rows(folder, "volume_docs", ["path", "modified", "content"])
    updates = arrow_rows(folder, "doc_updates", ["path", "op", "modified", "content"])

    def reps(rows):
        docs = bf.usable_documents(rows)
        groups = bf.groups(docs)
        return {d["path"]: (d["volumeIdentifier"], groups[tuple(d[k] for k in bf.MATCH_KEYS)][0]) for d in docs}

    before = reps([(p, c) for p, _, c in store])
    after = reps([(p, c) for p, (_, c) in bf.store_winners(store, updates).items()])
    expected = {}
    for path in before.keys() | after.keys():
        rb = before.get(path, (None, None))[1]
        ra = after.get(path, (None, None))[1]
        if rb != ra:
            expected[path] = ((after.get(path) or before.get(path))[0], rb, ra)
    got = {r["path"]: (r["volumeIdentifier"], r["rep_before"], r["rep_after"])
           for r in from_tables.group_moves_by_updates(spark, folder).collect()}
    assert got == expected
