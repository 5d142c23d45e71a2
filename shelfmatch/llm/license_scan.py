"""Licence notices in documents, found by MinHash over overlapping text windows.

Words are runs of letters and digits without regard to case, and shingles are
runs of five words.  A notice counts as present when a stretch of text holds at
least 80 % of its shingles.

* *Anchors.*  A match keeps all but a few of a notice's shingles.  A small set
  of anchor words is chosen so that more shingles hold an anchor than can be
  missing; a text without an anchor word therefore holds no notice, and only
  windows with one are hashed.
* *Windows.*  Notices fall into classes by length.  Windows of a class are long
  enough, and overlap enough, that one of them covers the whole stretch.
* *Bands.*  One MinHash value makes a band.  Such a window has a Jaccard
  similarity of 0.3 or more to the notice, so with 24 bands it meets the notice
  with a probability above 0.999.
* Retrieved notices are checked by exact containment of their shingles.
* *Similar licences.*  Notices of different licences may differ in one word, such
  as the version.  A notice therefore needs a shingle that the other one lacks,
  and of notices that begin at the same word the one with most shingles counts,
  so a longer licence is not also taken for a shorter one that it includes.

Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.licenses import LINES, NOTICES

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 24
# Windows of a class are at least this much longer than its notices, and start this part of their length apart.
_ROOM, _STEP = 4 / 3, 4
# Windows are cut from sections that start this many words apart, so that a very long text costs no more a word than others.
_SECTION = 4096
# Words of notices that many other texts use too.
_ORDINARY = frozenset("any available by distributed later licensed of or released subject terms the to under version".split())


def notice_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def window_shingles(notice: list[str]) -> int:
    """Shingles in a window for a notice: the power of two that leaves room for windows to overlap."""
    return max(4, 2 ** math.ceil(math.log2(_ROOM * (len(notice) - SHINGLE_WORDS + 1))))


def choose_anchors(notices: Iterable[list[str]]) -> list[str]:
    """Words such that every match of a notice has one of them in a shingle that is present."""
    chosen: list[str] = []
    for words in sorted(notices, key=len):
        shingles = [set(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)]
        may_miss = len(shingles) - math.ceil(CONTAINMENT * len(shingles))
        while sum(not s.isdisjoint(chosen) for s in shingles) <= may_miss:
            open_shingles = [s for s in shingles if s.isdisjoint(chosen)]
            # Long words are rare in other texts.
            rare = lambda w: (w.isalpha() and w not in _ORDINARY, len(w) > 6)
            chosen.append(max(sorted(set().union(*open_shingles)), key=lambda w: (*rare(w), sum(w in s for s in open_shingles))))
    return chosen


def telling_shingles(notices: list[tuple[str, list[str]]]) -> list[list[list[str]]]:
    """For each notice, sets of shingles of which a match needs one each.

    They are those that a similar notice of another licence lacks, and those with the number of the version.
    """
    runs = [{" ".join(words[i : i + SHINGLE_WORDS]) for i in range(len(words) - SHINGLE_WORDS + 1)} for _, words in notices]
    telling = []
    for (name, _), own in zip(notices, runs, strict=True):
        may_miss = len(own) - math.ceil(CONTAINMENT * len(own))
        lacking = {frozenset(own - other) for (license, _), other in zip(notices, runs, strict=True) if license != name}
        versions = frozenset(s for s in own if re.search(r"\b(version |v ?)[0-9]", s))
        telling.append(sorted(sorted(s) for s in {versions, *(s for s in lacking if len(s) <= may_miss)} if s))
    return telling


def _hashes(words: Column) -> Column:
    """Hashes of all shingles of an array of at least five words, in their order."""
    run = lambda i: F.xxhash64(F.array_join(F.slice(words, i, SHINGLE_WORDS), " "))
    return F.transform(F.sequence(F.lit(1), F.size(words) - SHINGLE_WORDS + 1), run)


def _bands(hashes: Column) -> Column:
    """MinHash values, each marked with its number."""
    least = lambda k: F.array_min(F.transform(hashes, lambda h: F.xxhash64(h, F.lit(k))))
    return F.array(*[F.xxhash64(F.lit(k), least(k)) for k in range(BANDS)])


def _templates(spark: SparkSession, notices: list[tuple[str, list[str]]]) -> DataFrame:
    table = pa.table(
        {
            "license": [name for name, _ in notices],
            "notice": pa.array(range(len(notices)), pa.int32()),
            "notice_words": [words for _, words in notices],
            "window": pa.array([window_shingles(words) for _, words in notices], pa.int32()),
            "telling": pa.array(telling_shingles(notices), pa.list_(pa.list_(pa.string()))),
        }
    )
    telling = F.transform("telling", lambda shingles: F.transform(shingles, lambda s: F.xxhash64(s)))
    hashed = spark.createDataFrame(table).withColumns({"notice_shingles": _hashes(F.col("notice_words")), "telling": telling})
    return hashed.select("license", "window", "notice_shingles", "telling", F.explode(_bands(F.col("notice_shingles"))).alias("band"))


def scan_licenses(
    docs: DataFrame, notices: Iterable[tuple[str, str]] = (*LINES, *NOTICES), id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document and licence found: ``id_col``, ``license``, ``containment`` and ``word``.

    ``containment`` is the share of the best matching notice's shingles that is
    present and ``word`` the number of words before the window that holds it.
    Null, empty and shorter texts than a shingle have no licence and no row.
    Repeated rows give one result, and other columns are not looked at.  Very
    long texts are scanned whole.  Notices need at least five words.
    """
    listed = [(name, notice_words(text)) for name, text in notices]
    if any(len(words) < SHINGLE_WORDS for _, words in listed):
        raise ValueError(f"a notice needs at least {SHINGLE_WORDS} words")
    anchors = choose_anchors(words for _, words in listed)
    lower = F.lower(F.col(text_col))
    anchored = docs.where(_any_of(lower, anchors))
    words = anchored.select(F.col(id_col).alias("id"), F.regexp_extract_all(lower, F.lit("([a-z0-9]+)"), F.lit(1)).alias("words"))

    sizes = sorted({window_shingles(words) for _, words in listed})
    section = lambda s: F.struct(s.alias("from"), F.slice("words", s + 1, _SECTION + sizes[-1] + SHINGLE_WORDS - 2).alias("part"))
    first_words = lambda limit, step: F.sequence(F.lit(0), limit, F.lit(step))
    sections = words.where(F.size("words") >= SHINGLE_WORDS).select(
        "id", F.explode(F.transform(first_words(F.size("words") - SHINGLE_WORDS, _SECTION), section)).alias("section")
    )
    last = F.least(F.size("section.part") - SHINGLE_WORDS, F.lit(_SECTION - 1))
    window = lambda n: lambda s: F.struct(
        F.lit(n).alias("window"), (F.col("section.from") + s).alias("start"), F.slice("section.part", s + 1, n + SHINGLE_WORDS - 1).alias("part")
    )
    cut = F.concat(*[F.transform(first_words(last, n // _STEP), window(n)) for n in sizes])
    windows = (
        sections.select("id", F.explode(F.filter(cut, lambda w: F.arrays_overlap(w["part"], F.array(*map(F.lit, anchors))))).alias("at"))
        .select("id", "at.window", "at.start", _hashes(F.col("at.part")).alias("shingles"))
    )
    met = windows.select("*", F.explode(_bands(F.col("shingles"))).alias("band")).join(_templates(docs.sparkSession, listed), ["window", "band"])
    common = F.array_intersect("notice_shingles", "shingles")
    held = met.withColumn("common", common).where(F.size("common") >= CONTAINMENT * F.size(F.array_distinct("notice_shingles")))
    told = held.where(F.forall("telling", lambda shingles: F.arrays_overlap(shingles, "common")))
    first = F.col("common")[0]
    matches = told.select(
        "id",
        "license",
        "start",
        (F.col("start") + F.array_position("shingles", first) - F.array_position("notice_shingles", first)).alias("begin"),
        F.size("common").alias("n"),
        (F.size("common") / F.size(F.array_distinct("notice_shingles"))).alias("containment"),
    )
    stretches = matches.groupBy("id", "begin").agg(F.max(F.struct("n", "containment", (-F.col("start")).alias("back"), "license")).alias("best"))
    return (
        stretches.select("id", "best.*")
        .groupBy(F.col("id").alias(id_col), "license")
        .agg(F.max(F.struct("containment", "back")).alias("best"))
        .select(id_col, "license", "best.containment", (-F.col("best.back")).alias("word"))
    )


def _any_of(text: Column, parts: list[str]) -> Column:
    found = F.lit(False)
    for part in parts:
        found = found | F.contains(text, F.lit(part))
    return found


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences named in all ``documents``."""
    return scan_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
