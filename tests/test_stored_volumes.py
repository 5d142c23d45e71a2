"""Numbers, snapshots, deliveries and written tables of the store, against plain Python on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import json
import os
from collections import Counter, defaultdict

import pytest

from shelfmatch.functions.documents import MATCH_KEYS
from shelfmatch.plans import from_tables, jobs, sinks, table_jobs
from tests import brute_force
from tests.conftest import arrow_rows

FOLDERS = ["sf0.001", "odd"]


def _store(spark, docs):
    rows = [(f"p{i:02d}", bytearray(d if isinstance(d, bytes) else json.dumps(d).encode())) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, "path string, content binary")


def _volume(vid, title="T", number=None, part=None, **more):
    return {"volumeIdentifier": vid, "title": title, "oclc": number, "enumerationChronology": part} | more


def _numbers(content):
    """Distinct numbers of one document, stated directly."""
    value = brute_force.first_object(brute_force.decode(content)).get("oclc")
    if isinstance(value, list):
        values = [brute_force.as_text(v) for v in value if isinstance(v, (str, int, float)) and not isinstance(v, bool)]
    elif isinstance(value, str):
        values = brute_force.oclc_values(value) or []
    else:
        values = [str(value)] if isinstance(value, (int, float)) and not isinstance(value, bool) else []
    return {n for n in map(brute_force.oclc_number, values) if n}


@pytest.mark.parametrize("name", FOLDERS)
def test_number_matches_and_conflicts(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    content = dict(arrow_rows(folder, "volume_docs", ["path", "content"]))
    docs = [d | {"numbers": _numbers(content[d["path"]])} for d in brute_force.usable_documents(content.items())]
    volumes = Counter(n for d in docs for n in d["numbers"])
    copies = Counter((n, d["enumerationChronology"]) for d in docs for n in d["numbers"])
    expected = {(n, d["path"], d["volumeIdentifier"], volumes[n], copies[n, d["enumerationChronology"]]) for d in docs for n in d["numbers"]}
    got = from_tables.stored_number_matches(spark, folder).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)

    groups = defaultdict(list)
    for d in docs:
        groups[tuple(d[k] for k in MATCH_KEYS)].append(d["numbers"])
    conflicts = set()
    for key, members in groups.items():
        numbered = [m for m in members if m]
        if len(numbered) >= 2 and not set.intersection(*numbered):
            conflicts.add((*key, len(members), len(numbered), len(set.union(*numbered))))
    assert {tuple(r) for r in from_tables.group_number_conflicts(spark, folder).collect()} == conflicts


@pytest.mark.parametrize("name", FOLDERS)
def test_every_failed_number_is_reported(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    expected = Counter()
    for vid, text in arrow_rows(folder, "catalog_records", ["volumeIdentifier", "oclc"]):
        if text is not None:
            values = brute_force.oclc_values(text)
            bad = [v for v in values if brute_force.oclc_number(v) is None] if values else [text]
            expected.update((vid, "oclc", v) for v in bad)
    rows = from_tables.oclc_step_errors(spark, folder).collect()
    assert Counter(tuple(r)[:3] for r in rows) == expected and all(r.error for r in rows)


@pytest.mark.parametrize("name", FOLDERS)
def test_match_key_comparison(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    fields = ("title", "names", "pubDate", "enumerationChronology")
    docs = brute_force.usable_documents(arrow_rows(folder, "volume_docs", ["path", "content"]), ("volumeIdentifier", *fields))
    expected = set()
    for size in range(1, 5):
        for chosen in itertools.combinations(fields, size):
            sizes = Counter(tuple(repr(d[f]) for f in chosen) for d in docs).values()
            expected.add((",".join(chosen), len(sizes), sum(n for n in sizes if n > 1), max(sizes)))
    assert {tuple(r) for r in from_tables.match_key_comparison(spark, folder).collect()} == expected


def _expected_changes(before, after):
    """Split, merged and re-represented groups of two {path: document} states."""
    key = lambda d: tuple(d[k] for k in MATCH_KEYS)
    sides = []
    for state in (before, after):
        groups = defaultdict(dict)
        for path, d in state.items():
            groups[key(d)][path] = d["volumeIdentifier"]
        sides.append(groups)
    out = set()
    for k in set(sides[0]) | set(sides[1]):
        old, new = sides[0].get(k, {}), sides[1].get(k, {})
        split = len({key(after[p]) for p in old if p in after})
        merged = len({key(before[p]) for p in new if p in before})
        reps = [min(g.values()) if g else None for g in (old, new)]
        if split >= 2 or merged >= 2 or (old and new and reps[0] != reps[1]):
            out.add((*k, split, merged, *reps, len(old), len(new)))
    return out


@pytest.mark.parametrize("name", FOLDERS)
def test_group_changes_between_snapshots(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    stored = arrow_rows(folder, "volume_docs", ["path", "modified", "content"])
    feed = arrow_rows(folder, "doc_updates", ["path", "op", "modified", "content"])
    states = []
    for year in (2023, 2024):
        until = dt.datetime(year, 6, 30, tzinfo=dt.timezone.utc if stored[0][1].tzinfo else None)
        winners = brute_force.store_winners(stored, feed, until)
        states.append({d["path"]: d for d in brute_force.usable_documents((p, c) for p, (_, c) in winners.items())})
    assert {tuple(r) for r in from_tables.group_changes_between_snapshots(spark, folder).collect()} == _expected_changes(*states)


@pytest.mark.parametrize("name", FOLDERS)
def test_incoming_volumes(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    stored = arrow_rows(folder, "volume_docs", ["path", "modified", "content"])
    winners = brute_force.store_winners([], arrow_rows(folder, "doc_updates", ["path", "op", "modified", "content"]))
    known = {p for p, _, _ in stored}
    new = brute_force.usable_documents((p, c) for p, (_, c) in winners.items() if p not in known)
    held = brute_force.groups(brute_force.usable_documents((p, c) for p, _, c in stored))
    arriving = brute_force.groups(new)
    expected = set()
    for d in new:
        key = tuple(d[k] for k in MATCH_KEYS)
        ids = held.get(key, [])
        expected.add((d["path"], d["volumeIdentifier"], len(ids), ids[0] if ids else None, len(arriving[key]) - 1))
    assert {tuple(r) for r in table_jobs.incoming_volume_check(spark, folder).collect()} == expected


def test_deduplicated_collection(spark, scratch):
    docs = [_volume("n.b"), _volume("n.c", accessProfile="open"), _volume("n.a"), _volume("n.d", "U"), b"\xff"]
    ids = ["n.1", "n.2", "n.3", "n.4", "n.5", "n.2", "n.9", "nodot"]
    manifest = spark.createDataFrame(list(enumerate(ids)), "line_no long, value string")
    rows = [(brute_force.pairtree_path(f"n.{i}"), bytearray(d if isinstance(d, bytes) else json.dumps(d).encode())) for i, d in enumerate(docs, 1)]
    store = spark.createDataFrame(rows, "path string, content binary")
    jobs.deduplicated_collection_job(spark, manifest, store, f"{scratch}/out")
    paths = [r[0] for r in rows]
    kept = {(r.path, r.volumeIdentifier, r.copies, bytes(r.content)) for r in spark.read.parquet(f"{scratch}/out/kept").collect()}
    assert kept == {(paths[1], "n.c", 3, bytes(rows[1][1])), (paths[3], "n.d", 1, bytes(rows[3][1]))}
    crosswalk = {tuple(r) for r in spark.read.parquet(f"{scratch}/out/crosswalk").collect()}
    assert crosswalk == {(paths[0], paths[1]), (paths[2], paths[1])}
    errors = {r.input for r in sinks.read_error_reports(spark, f"{scratch}/out").collect()}
    assert errors == {"nodot", paths[4], brute_force.pairtree_path("n.9")}


def test_full_load_splits_one_write(spark, scratch):
    store = _store(spark, [_volume("a.1", dateCreated="2020-01-02"), b"\xff", b"[]"])
    jobs.full_metadata_load(spark, store, f"{scratch}/typed")
    records = spark.read.parquet(f"{scratch}/typed/records").collect()
    assert [(r.path, r.volumeIdentifier, r.dateCreated) for r in records] == [("p00", "a.1", dt.date(2020, 1, 2))]
    failed = spark.read.parquet(f"{scratch}/typed/quarantine").select("path", "reason").collect()
    assert {tuple(r) for r in failed} == {("p01", "decode"), ("p02", "parse")}
    jobs.full_metadata_load(spark, store.where("path = 'p00'"), f"{scratch}/clean")
    assert spark.read.parquet(f"{scratch}/clean/quarantine").count() == 0


@pytest.mark.parametrize("name", FOLDERS)
def test_written_groups_follow_the_updates(spark, data_dir, name):
    folder = f"{data_dir}/{name}"
    stored = arrow_rows(folder, "volume_docs", ["path", "modified", "content"])
    winners = brute_force.store_winners(stored, arrow_rows(folder, "doc_updates", ["path", "op", "modified", "content"]))
    after = brute_force.groups(brute_force.usable_documents((p, c) for p, (_, c) in winners.items()))
    before = brute_force.groups(brute_force.usable_documents((p, c) for p, _, c in stored))
    got = {tuple(r)[:3]: list(r.ids) for r in table_jobs.incremental_duplicate_groups(spark, folder).collect()}
    assert got == after
    changed = {tuple(r)[:3]: (r.ids_before, r.ids_after) for r in from_tables.groups_changed_by_updates(spark, folder).collect()}
    assert changed == {k: (before.get(k), after.get(k)) for k in before.keys() | after.keys() if before.get(k) != after.get(k)}


def test_report_of_numbers_job(spark, data_dir):
    folder = f"{data_dir}/odd"
    without, with_number = defaultdict(list), defaultdict(list)
    for vid, title, date, text in arrow_rows(folder, "catalog_records", ["volumeIdentifier", "title", "pubDate", "oclc"]):
        if text is None:
            without[title, date].append(vid)
        for _ in {n for n in map(brute_force.oclc_number, brute_force.oclc_values(text) or []) if n}:
            with_number[title, date].append(vid)
    lines = sorted(" ".join(sorted(ids)) for ids in [*without.values(), *with_number.values()])
    assert sorted(r.line for r in table_jobs.oclc_dedup_job(spark, folder).collect()) == lines


def test_line_break_in_a_title_keeps_one_line(spark, scratch):
    lines = spark.createDataFrame([("a.1\tOne\nTwo\t\t",)], "line string")
    sinks.write_report(lines, f"{scratch}/report")
    assert [r.line for r in sinks.read_report(spark, f"{scratch}/report").collect()] == ["a.1\tOne\nTwo\t\t"]
    assert spark.read.text(f"{scratch}/report/part-*").count() == 2
    with pytest.raises(FileExistsError):
        sinks.write_report(lines, f"{scratch}/report")


def test_line_breaks_in_ids_keep_one_row_per_group_and_error(spark, scratch):
    odd = json.dumps({"volumeIdentifier": "a.1\nb", "title": "T"}).encode()
    files = [(brute_force.pairtree_path("a.1"), bytearray(odd)), (brute_force.pairtree_path("a.2"), bytearray(json.dumps(_volume("a.2", "U")).encode()))]
    store = spark.createDataFrame(files, "path string, content binary")
    manifest = spark.createDataFrame([(1, "a.1"), (2, "a.2"), (3, "no\ndot"), (4, "a.3\n"), (5, None)], "line_no long, value string")
    jobs.dedup_job_from_store(spark, manifest, store, f"{scratch}/lines")
    assert sorted(r.line for r in sinks.read_report(spark, f"{scratch}/lines").collect()) == ["a.1\nb", "a.2"]
    jobs.deduplicated_id_job(spark, manifest, store, f"{scratch}/ids")
    assert sorted(r.line for r in sinks.read_report(spark, f"{scratch}/ids").collect()) == ["a.1\nb", "a.2"]
    for output in ("lines", "ids"):
        errors = sinks.read_error_reports(spark, f"{scratch}/{output}").select("report", "input").collect()
        assert sorted(map(tuple, errors), key=str) == [("volume_errors.txt", "a.3\n"), ("volume_errors.txt", "no\ndot"), ("volume_errors.txt", None)]
        assert all(os.path.isdir(f"{scratch}/{output}/{r.report}") for r in errors)


def test_an_attempt_stopped_midway_is_written_again(spark, scratch):
    rows = spark.range(3)
    rows.limit(1).write.parquet(f"{scratch}/log")
    assert not sinks.is_complete(spark, f"{scratch}/log")
    assert sinks.publish_once(spark, rows, f"{scratch}/log") and not sinks.publish_once(spark, rows, f"{scratch}/log")
    assert {r.id for r in spark.read.parquet(f"{scratch}/log").collect()} == {0, 1, 2}


def test_a_failed_job_leaves_no_output(spark, scratch):
    store = _store(spark, [_volume("a.1")])
    broken = store.selectExpr("path", "IF(path = 'p00', raise_error('stopped'), content) AS content")
    with pytest.raises(Exception, match="stopped"):
        jobs.full_metadata_load(spark, broken, f"{scratch}/typed")
    assert not os.path.exists(f"{scratch}/typed")
    jobs.full_metadata_load(spark, store, f"{scratch}/typed")
    assert sinks.is_complete(spark, f"{scratch}/typed")
