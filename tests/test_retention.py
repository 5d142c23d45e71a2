"""The retention plan: every volume kept once by one of its holders, and loads near the least possible peak."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from shelfmatch.operators import retention
from shelfmatch.plans import jobs, table_jobs
from tests import brute_force
from tests.conftest import arrow_rows

KEYS = ("title", "pubDate", "enumerationChronology")
SCHEMA = "path string, title string, pubDate string, enumerationChronology string, sourceInstitution string"


def _lowest_peak(holders):
    """The least largest load of any plan: the fullest set of institutions that must keep what only it holds."""
    names, sets = sorted(set().union(*holders)), Counter(map(frozenset, holders))
    subsets = (set(c) for k in range(1, len(names) + 1) for c in combinations(names, k))
    return max(-(-sum(n for s, n in sets.items() if s <= c) // len(c)) for c in subsets)


def _check(rows, held):
    """``rows`` of (key, holders, keeper, path) against ``held``, paths by key and institution."""
    assert len(rows) == len(held)
    for key, holders, keeper, path in rows:
        assert holders == len(held[key]) and path == min(held[key][keeper])
    lowest = _lowest_peak([set(h) for h in held.values()])
    assert max(Counter(r[2] for r in rows).values()) <= max(lowest * 1.02, lowest + 1)


@pytest.mark.parametrize("tables", ["sf0.001", "sf0.01", "odd"])
def test_plan_of_stored_volumes(spark, data_dir, tables):
    folder, held = f"{data_dir}/{tables}", defaultdict(lambda: defaultdict(list))
    for path, content in arrow_rows(folder, "volume_docs", ["path", "content"]):
        doc = brute_force.document(content, ("volumeIdentifier", *KEYS, "sourceInstitution"))
        if doc and doc["sourceInstitution"] is not None:
            held[tuple(doc[k] for k in KEYS)][doc["sourceInstitution"]].append(path)
    _check([(tuple(r[:3]), *r[3:]) for r in table_jobs.retention_plan_job(spark, folder).collect()], held)


def test_uneven_holdings(spark):
    """One institution has a part in nearly everything; two hold much that nobody else has; some are linked only through others."""
    rng, held, rows = random.Random(5), defaultdict(lambda: defaultdict(list)), []
    kinds = [("A", "B")] * 300 + [("B", "C")] * 40 + [("C", "D", "E")] * 30 + [("A",)] * 50 + [("F", "G")] * 400 + [("G", "A")] * 9 + [("E", "H")] * 5
    for i, kind in enumerate(kinds):
        for by in (*kind, None):
            for copy in range(rng.randint(1, 2)):
                rows.append((f"p{i}-{by}-{copy}", f"t{i}", None, "", by))
                if by:
                    held[f"t{i}"][by].append(rows[-1][0])
    plan = retention.retention_plan(spark.createDataFrame(rows, SCHEMA))
    _check([(r.title, len(r.held_by), r.keeper, r.path) for r in plan.collect()], held)


def test_job_writes_loads(spark, data_dir, scratch):
    store = spark.read.parquet(f"{data_dir}/sf0.001/volume_docs.parquet")
    jobs.retention_plan_job(spark, store, f"{scratch}/plan")
    loads = {r.institution: r.kept for r in spark.read.parquet(f"{scratch}/plan/{jobs.LOADS}").collect()}
    plan = spark.read.parquet(f"{scratch}/plan/{jobs.PLAN}")
    assert {k: n for k, n in loads.items() if n} == Counter(r.keeper for r in plan.collect())
    with pytest.raises(FileExistsError):
        jobs.retention_plan_job(spark, store, f"{scratch}/plan")


def test_nobody_holds_anything(spark):
    rows = [("p1", "t", "1900", "", None)]
    plan = retention.retention_plan(spark.createDataFrame(rows, SCHEMA))
    assert plan.isEmpty() and retention.retention_loads(plan).isEmpty()
