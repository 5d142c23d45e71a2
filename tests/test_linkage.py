"""Catalogue numbers assigned from copies of the same work."""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

from shelfmatch.operators import linkage
from shelfmatch.plans import jobs


def _store(spark, docs):
    rows = [(p, len(json.dumps(d)), bytearray(json.dumps(d).encode())) for p, d in docs.items()]
    return spark.createDataFrame(rows, "path string, length long, content binary")


def _copy(work, number, **more):
    """A made-up copy of a work."""
    return {
        "volumeIdentifier": f"a.{work}", "title": f"Title of work {work}", "names": [f"Writer {work % 40}, 1850-1900."],
        "pubDate": str(1800 + work % 90), "language": "eng", "oclc": number,
    } | more


@pytest.fixture(scope="module")
def assigned(spark):
    rng = random.Random(1)
    docs = {f"known{w}-{c}": _copy(w, [str(1000 + w)]) for w in range(300) for c in range(rng.randint(1, 3))}
    # One generic title with many works, told apart by their names and dates only.
    docs |= {f"generic{w}-{c}": _copy(w, [str(5000 + w)], title="Annual report", names=[f"Board {w}"]) for w in range(60) for c in range(3)}
    docs |= {
        "respelled": _copy(7, None, title="TITLE  OF WORK 7 / by Writer."),
        "undated": _copy(8, None, pubDate=None),
        "untitled": _copy(9, None, title=None),
        "report": _copy(20, None, title="Annual report", names=["Board 20"]),
        "unknown": _copy(999, None, names=["Nobody"], pubDate="1650"),
        "bare": {"volumeIdentifier": "a.bare"},
        "apart": _copy(10, ["1010"]),
        "apart-alone": _copy(998, ["7777"], names=["No one"], pubDate="1651"),
        "without-id": {"title": "Title of work 7"},
    }
    return {r["path"]: r for r in linkage.assign_numbers(_store(spark, docs), F.col("path").startswith("apart")).collect()}


def test_copies_get_the_number_of_their_work(assigned):
    numbers = {p: r["number"] for p, r in assigned.items()}
    assert numbers.pop("untitled") in (None, "1009")
    assert numbers == {
        "respelled": "1007", "undated": "1008", "report": "5020", "unknown": None, "bare": None, "apart": "1010", "apart-alone": None,
    }


def test_held_out_documents_are_told_apart(assigned, spark):
    assert {p for p, r in assigned.items() if r["held_out"]} == {"apart", "apart-alone"}
    assert assigned["apart"]["correct"] and assigned["apart"]["findable"] and not assigned["apart-alone"]["findable"]


def test_no_known_number(spark):
    got = linkage.assign_numbers(_store(spark, {"p": _copy(1, None)}), F.lit(False)).collect()
    assert [(r["path"], r["number"]) for r in got] == [("p", None)]


def test_both_shares_reach_nine_in_ten(spark, data_dir, scratch):
    store = spark.read.parquet(f"{data_dir}/sf0.1/volume_docs.parquet")
    jobs.missing_number_job(spark, store, f"{scratch}/numbers", F.col("length") % 10 == 0)
    shares = spark.read.parquet(f"{scratch}/numbers/{jobs.SHARES}").first()
    assert shares["given"] >= 100 and shares["findable"] >= 100
    assert shares["right_share"] >= 0.9 and shares["found_share"] >= 0.9


def test_weights_and_cut():
    weights = linkage.answer_weights({("====", True): 90, ("x===", True): 5, ("x--x", False): 30, ("---=", False): 10})
    assert weights["===="] > weights["x==="] > 0 > weights["x--x"]
    assert linkage.lowest_cut({3.0: (10, 10), 2.0: (10, 9), 1.0: (10, 2)}, 0.95) == 2.0
    assert linkage.lowest_cut({1.0: (10, 2)}, 0.95) == float("inf") and linkage.lowest_cut({}, 0.95) == float("inf")
