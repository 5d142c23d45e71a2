"""Connected components, near-duplicate titles and store-versus-catalogue comparisons."""

from __future__ import annotations

import itertools

import pytest

from shelfmatch.operators import clusters
from shelfmatch.plans import from_tables
from tests import brute_force as bf
from tests.conftest import arrow_rows


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_transitive_clusters_match_union_find(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    recs = arrow_rows(folder, "catalog_records", ["volumeIdentifier", "title", "pubDate", "enumerationChronology", "oclc"])
    nodes = {r[0] for r in recs}
    links = []
    by_number, by_key = {}, {}
    for vid, title, date, enum, text in recs:
        for value in bf.oclc_values(text) or []:
            number = bf.oclc_number(value)
            if number is not None:
                by_number.setdefault(number, []).append(vid)
        by_key.setdefault((title, date, enum), []).append(vid)
    for members in list(by_number.values()) + list(by_key.values()):
        links += [(members[0], m) for m in members[1:]]
    labels = bf.components(nodes, links)
    sizes = {}
    for label in labels.values():
        sizes[label] = sizes.get(label, 0) + 1
    got = {r["volumeIdentifier"]: (r["cluster"], r["size"]) for r in from_tables.oclc_transitive_clusters(spark, folder).collect()}
    assert got == {n: (labels[n], sizes[labels[n]]) for n in nodes}


def test_components_of_a_long_chain(spark):
    # A path graph needs many label-propagation steps; star rounds finish in few.
    n = 200
    edges = spark.createDataFrame([(f"n{i:04d}", f"n{i + 1:04d}") for i in range(n - 1)], "src string, dst string")
    nodes = spark.createDataFrame([(f"n{i:04d}",) for i in range(n)] + [("lonely",)], "node string")
    out = {r["node"]: (r["cluster"], r["size"]) for r in clusters.connected_components(spark, nodes, edges).collect()}
    assert out["lonely"] == ("lonely", 1)
    assert all(out[f"n{i:04d}"] == ("n0000", n) for i in range(n))


def test_a_node_joins_two_smaller_ones(spark):
    """Nodes 1 and 2 meet only through node 3, which no other edge points to."""
    nodes = spark.createDataFrame([(1,), (2,), (3,)], "node long")
    edges = spark.createDataFrame([(3, 1), (3, 2)], "src long, dst long")
    assert {tuple(r) for r in clusters.connected_components(spark, nodes, edges).collect()} == {(1, 1, 3), (2, 1, 3), (3, 1, 3)}


def test_near_duplicate_titles_against_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    rows = arrow_rows(folder, "volume_docs", ["path", "content"])
    docs = [d for d in bf.usable_documents(rows) if d["title"] is not None and d["pubDate"] is not None]
    truth = {}
    for a, b in itertools.combinations(docs, 2):
        if a["pubDate"] != b["pubDate"] or a["enumerationChronology"] != b["enumerationChronology"]:
            continue
        if a["title"] == b["title"]:
            continue
        ga, gb = bf.grams(bf.tidy(a["title"])), bf.grams(bf.tidy(b["title"]))
        sim = len(ga & gb) / len(ga | gb)
        if sim >= 0.8:
            truth[tuple(sorted((a["path"], b["path"])))] = sim
    got = {(r["path_a"], r["path_b"]): r["similarity"] for r in from_tables.near_duplicate_titles(spark, folder).collect()}
    for pair, sim in got.items():
        assert pair[0] < pair[1]
        assert pair in truth and abs(truth[pair] - sim) < 1e-12
    assert len(got) >= 0.9 * len(truth)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_store_and_catalogue_comparisons(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
    recs = arrow_rows(folder, "catalog_records", ["volumeIdentifier", "title", "pubDate", "enumerationChronology"])
    store_ids = {d["volumeIdentifier"] for d in docs}
    cat_ids = {r[0] for r in recs}
    coverage = {r["volumeIdentifier"]: (r["in_store"], r["in_catalog"]) for r in from_tables.catalog_coverage(spark, folder).collect()}
    assert coverage == {i: (i in store_ids, i in cat_ids) for i in store_ids | cat_ids}

    store_groups = bf.groups(docs)
    cat_groups = bf.groups([dict(zip(["volumeIdentifier", *bf.MATCH_KEYS], r)) for r in recs])
    matches = {(r["title"], r["pubDate"], r["enumerationChronology"]): (list(r["doc_ids"]), list(r["record_ids"]))
               for r in from_tables.cross_catalog_matches(spark, folder).collect()}
    assert matches == {k: (store_groups[k], cat_groups[k]) for k in store_groups.keys() & cat_groups.keys()}

    distinct_recs = set(recs)
    expected = set()
    for d in docs:
        for r in distinct_recs:
            if r[0] != d["volumeIdentifier"]:
                continue
            for field, value in zip(bf.MATCH_KEYS, r[1:]):
                if d[field] != value:
                    expected.add((d["volumeIdentifier"], d["path"], field, d[field], value))
    got = {tuple(r) for r in from_tables.store_catalog_diff(spark, folder).collect()}
    assert got == expected


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_records_groups_and_isbn_groups(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    recs = arrow_rows(folder, "catalog_records", ["volumeIdentifier", "title", "pubDate", "enumerationChronology", "names"])
    expected = bf.groups([dict(zip(["volumeIdentifier", *bf.MATCH_KEYS], r[:4])) for r in recs])
    got = {(r["title"], r["pubDate"], r["enumerationChronology"]): list(r["ids"])
           for r in from_tables.records_duplicate_groups(spark, folder).collect()}
    assert got == expected
    by_names = {}
    for vid, title, _, _, names in recs:
        by_names.setdefault((title, None if names is None else tuple(names)), []).append(vid)
    got_names = {(r["title"], None if r["names"] is None else tuple(r["names"])): list(r["ids"])
                 for r in from_tables.groups_by_keys(spark, folder).collect()}
    assert got_names == {k: sorted(v) for k, v in by_names.items()}

    docs = bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]), ("volumeIdentifier", "isbn"))
    isbn = {}
    for d in docs:
        for value in {v for v in d["isbn"] or [] if v is not None}:
            isbn.setdefault(value, []).append(d["volumeIdentifier"])
    got_isbn = {r["isbn"]: list(r["ids"]) for r in from_tables.isbn_groups(spark, folder).collect()}
    assert got_isbn == {k: sorted(v) for k, v in isbn.items()}


NEAR_DOC_SCHEMA = "path string, volumeIdentifier string, title string, pubDate string, enumerationChronology string"


def _near_duplicate_truth(docs, threshold=0.8):
    """Brute force: all document pairs of one block, their similarity, and the components they link."""
    links, sims = [], []
    for a, b in itertools.combinations(docs, 2):
        if a[2] is None or b[2] is None or a[3] is None or b[3] is None:
            continue
        if a[3] != b[3] or a[4] != b[4]:
            continue
        if a[2] == b[2]:
            continue
        ga, gb = bf.grams(bf.tidy(a[2])), bf.grams(bf.tidy(b[2]))
        sim = len(ga & gb) / len(ga | gb)
        if sim >= threshold:
            links.append((a[0], b[0]))
            sims.append(sim)
    exact = {}
    for d in docs:
        if d[2] is not None and d[3] is not None:
            exact.setdefault((d[2], d[3], d[4]), []).append(d[0])
    # Same-title documents of a linked title share its cluster.
    linked = {p for pair in links for p in pair}
    for paths in exact.values():
        if linked & set(paths):
            links += [(paths[0], p) for p in paths[1:]]
    nodes = {p for pair in links for p in pair}
    labels = bf.components(nodes, links)
    sizes = {}
    for label in labels.values():
        sizes[label] = sizes.get(label, 0) + 1
    return {n: (labels[n], sizes[labels[n]]) for n in nodes}, sims


def test_near_duplicate_groups_consistent_with_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairs = from_tables.near_duplicate_titles(spark, folder).collect()
    groups = {r["path"]: (r["cluster"], r["size"]) for r in from_tables.near_duplicate_groups(spark, folder).collect()}
    # Both sides of every reported pair are in one cluster.
    for r in pairs:
        assert groups[r["path_a"]][0] == groups[r["path_b"]][0]
    sizes = {}
    for cluster, _ in groups.values():
        sizes[cluster] = sizes.get(cluster, 0) + 1
    assert all(size == sizes[cluster] and cluster in groups for cluster, size in groups.values())
    assert all(cluster == min(p for p, (c, _) in groups.items() if c == cluster) for cluster, _ in groups.values())


def test_near_duplicate_title_pairs_against_all_pairs(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    docs = [d for d in bf.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]))
            if d["title"] is not None and d["pubDate"] is not None]
    carried = {}
    for d in docs:
        key = (d["title"], d["pubDate"], d["enumerationChronology"])
        carried[key] = carried.get(key, 0) + 1
    truth = {}
    for (ta, pa, ea), (tb, pb, eb) in itertools.combinations(carried, 2):
        if pa != pb or ea != eb or ta == tb:
            continue
        ga, gb = bf.grams(bf.tidy(ta)), bf.grams(bf.tidy(tb))
        sim = len(ga & gb) / len(ga | gb)
        if sim >= 0.8:
            a, b = sorted((ta, tb))
            truth[(a, b, pa, ea)] = (sim, carried[(a, pa, ea)], carried[(b, pa, ea)])
    rows = from_tables.near_duplicate_title_pairs(spark, folder).collect()
    got = {(r["title_a"], r["title_b"], r["pubDate"], r["enumerationChronology"]): (r["similarity"], r["docs_a"], r["docs_b"])
           for r in rows}
    assert len(got) == len(rows) and truth
    for key, (sim, na, nb) in got.items():
        assert key in truth
        assert abs(truth[key][0] - sim) < 1e-12 and truth[key][1:] == (na, nb)
    assert len(got) >= 0.9 * len(truth)
    # Expanded to documents, the title pairs are exactly the document pairs.
    pairs = from_tables.near_duplicate_titles(spark, folder).count()
    assert pairs == sum(na * nb for _, na, nb in got.values())
