"""The whole preparation pipeline on a small made-up collection."""

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from shelfmatch.llm.decontaminate import benchmark_overlaps, tiled_words
from shelfmatch.llm.words import text_words


@pytest.fixture(scope="module")
def folder(spark, data_dir, tmp_path_factory):
    """Real prose from the test tables, with planted copies, a benchmark item, private data and a column named ``_row``."""
    path = str(tmp_path_factory.mktemp("corpus"))
    rows = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").where("length(text) between 1500 and 4000").orderBy("doc_id").limit(120).collect()
    item = "which of these seven made-up rivers runs north past the old mill before it meets the silver lake"
    texts = {r["doc_id"]: (r["text"], r["lang"], r["source"]) for r in rows}
    first, second, third = rows[0], rows[1], rows[2]
    texts |= {
        10_001: (first["text"], first["lang"], "web"), 10_002: (first["text"] + " end", first["lang"], "web"),
        10_003: (second["text"][:700] + " " + item, second["lang"], "web"),
        10_004: (third["text"][:900] + " write to jo.doe@example.org today", third["lang"], "web"),
        10_005: ("12 34 !!", None, "web"), 10_006: (None, None, None),
    }
    table = [(i, t, lang, source, len(t or ""), "kept") for i, (t, lang, source) in texts.items()]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, _row string").write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_every_stage_takes_effect(spark, folder):
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert set(docs.columns) == {"doc_id", "text", "lang", "source", "n_chars", "_row"} and {r["_row"] for r in docs.collect()} == {"kept"}
        kept[name] = {r["doc_id"] for r in docs.collect()}
    assert not kept["language"] & {10_005} and {10_001, 10_003, 10_004} <= kept["language"]
    assert not kept["near duplicates"] & {10_001, 10_002}
    assert 10_003 in kept["near duplicates"] and 10_003 not in kept["benchmark passages"]
    assert "<EMAIL>" in docs.where("doc_id = 10004").first()["text"]
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).select("doc_id").distinct().collect()}
    assert packed == kept["personal data"] and len(packed) > 60


def test_overlaps_equal_comparing_every_pair(spark):
    """Few words and common runs, so that many documents share seeds with many items."""
    rng = random.Random(8)
    runs = [" ".join(rng.choices("abcdefgh", k=rng.randint(5, 9))) for _ in range(12)]
    docs = [(i, " ".join(rng.choice(runs) if rng.random() < 0.6 else rng.choice("abcdefgh") for _ in range(rng.randint(0, 12)))) for i in range(150)]
    items = [(i, " ".join(rng.choices(runs, k=rng.randint(1, 4)))) for i in range(40)]
    hashes = lambda rows: list(text_words(pa.array([t for _, t in rows])))
    want = set()
    for (d, _), text in zip(docs, hashes(docs), strict=True):
        for (i, _), item in zip(items, hashes(items), strict=True):
            if (covered := tiled_words(item, text)) * 100 >= 60 * len(item):
                want.add((d, i, covered, len(item)))
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} long, text string")
    got = benchmark_overlaps(frame(docs, "doc_id"), frame(items, "item_id")).collect()
    pairs = lambda rows: {tuple(r)[:2] for r in rows}
    assert pairs(got) == pairs(want) and len(want) > 100
