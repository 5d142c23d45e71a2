"""Language of documents and web pages by fusing several kinds of evidence.

Bayes' rule adds up, for each language, the logarithms of

* the likelihood of the text under byte-trigram statistics,
* the chance of the language that the page declares in its markup,
* the chance of the address suffix, such as ``.fr``,
* a prior for the host, taken from what the texts of that host look like.

Host priors are smoothed in steps: a host leans on its domain, a domain on the
whole collection, each with the weight of a few documents.  They come from
grouped counts, so a host with a third of all pages costs no more than others.

Statistics are learned from labelled documents.  Each language gives all its
texts, or about ``SAMPLE_TEXTS`` of them drawn by a hash if it has more, so a
rare language is learned however large the collection is.
"""

from __future__ import annotations

import html
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm import words
from shelfmatch.session import checkpoint_dir

SAMPLE_TEXTS = 20_000
_BUCKETS = 1 << 15
# The share of a language's trigrams that were never seen, whether it has few texts or many.
_UNSEEN = 0.01
_CHUNK = 1 << 20
_DRAWS = 1 << 40

# How often a declared language and an address suffix are right, and how many documents a smoothing step weighs.
DECLARED_RIGHT, SUFFIX_RIGHT, PRIOR_WEIGHT = 0.9, 0.8, 5.0
# Trigrams overlap and topics repeat, so a text counts for no more independent trigrams than this.
MOST_EVIDENCE = 60.0
# Texts whose trigrams are this much less likely, on average, than those of known languages are in none of
# them.  The mean of a few trigrams varies more, so short texts get a wider margin.
UNKNOWN_MARGIN, SHORT_TEXT_MARGIN = 3.0, 12.0

# Languages by country suffix.
SUFFIX_LANGUAGES = {
    "at": "de", "au": "en", "ar": "es", "cl": "es", "co": "es", "de": "de", "es": "es",
    "fr": "fr", "ie": "en", "mx": "es", "nz": "en", "pe": "es", "uk": "en", "us": "en",
}


@dataclass
class TrigramModel:
    """Log-probabilities of hashed byte trigrams, one column for each language, and the usual score of a text."""

    languages: list[str]
    table: np.ndarray
    usual: float

    def score(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The mean log-probability of each text's trigrams by language, their number, and whether it has letters."""
        data, offsets = words.text_buffer(texts)
        sums = np.zeros((len(texts), len(self.languages)))
        counts = np.zeros(len(texts), np.int64)
        for codes, text in _trigrams(data, offsets):
            present = np.unique(text)
            first = np.searchsorted(text, present)
            sums[present] += np.add.reduceat(self.table[codes], first, axis=0)
            counts[present] += np.diff(np.append(first, len(text)))
        letters = counts > 0
        for i in np.flatnonzero(~letters):
            letters[i] = _LETTERS[data[offsets[i] : offsets[i + 1]]].any()
        return sums / np.maximum(counts, 1)[:, None], counts, letters


def _letters() -> np.ndarray:
    """Bytes as small codes: letters without case, all else one code; bytes of non-ASCII letters stay."""
    codes = np.zeros(256, np.uint32)
    for i, c in enumerate(range(ord("a"), ord("z") + 1), 1):
        codes[c] = codes[c - 32] = i
    codes[128:] = np.arange(27, 27 + 128)
    return codes


_LETTERS = _letters()


def _trigrams(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashed trigrams that begin or end in a letter, with the number of their text, a chunk at a time."""
    for low in range(0, len(data), _CHUNK):
        part = _LETTERS[data[low : low + _CHUNK + 2]]
        if len(part) < 3:
            return
        a, b, c = part[:-2], part[1:-1], part[2:]
        codes = ((a * np.uint32(155) + b) * np.uint32(155) + c) * np.uint32(2654435761) >> np.uint32(17)
        at = np.arange(low, low + len(codes))
        text = np.searchsorted(offsets, at, "right") - 1
        keep = (b > 0) & ((a > 0) | (c > 0)) & (at + 2 < offsets[text + 1])
        if keep.any():
            yield codes[keep], text[keep]


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in words.small_batches(batches):
        languages = np.array(batch.column(0).to_pylist(), object)
        data, offsets = words.text_buffer(batch.column(1))
        for codes, text in _trigrams(data, offsets):
            for language in set(languages[np.unique(text)]):
                counted = np.bincount(codes[languages[text] == language], minlength=_BUCKETS)
                totals[language] = totals.get(language, 0) + counted
    for language, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(used)), pa.array(used), pa.array(counts[used])], ["language", "bucket", "n"])


def learn_trigrams(labelled: DataFrame, text_col: str = "text", language_col: str = "lang") -> TrigramModel:
    """Trigram statistics from up to about ``SAMPLE_TEXTS`` different texts of every label.

    Rows without text or label are passed over; if none is left, the model has no languages.
    """
    known = labelled.select(F.col(language_col).cast("string").alias("language"), F.col(text_col).cast("string").alias("text")).dropna()
    known = known.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(_DRAWS)))
    texts = known.groupBy("language").agg(F.approx_count_distinct("draw").alias("n")).where(F.col("n") > SAMPLE_TEXTS).collect()
    drawn = known
    if texts:
        limits = F.create_map(*[F.lit(x) for r in texts for x in (r["language"], _DRAWS * SAMPLE_TEXTS // r["n"])])
        drawn = known.where(F.col("draw") < F.coalesce(F.element_at(limits, F.col("language")), F.lit(_DRAWS)))
    drawn = drawn.select("language", "text")
    counted = drawn.mapInArrow(_count_trigrams, "language string, bucket long, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["language"].unique())
    if not languages:
        return TrigramModel([], np.empty((_BUCKETS, 0), np.float32), 0.0)
    counts = np.zeros((_BUCKETS, len(languages)))
    counts[counted["bucket"], np.searchsorted(languages, counted["language"])] = counted["n"]
    table = np.log((1 - _UNSEEN) * counts / np.maximum(counts.sum(0), 1) + _UNSEEN / _BUCKETS)
    usual = float((counts * table).sum() / counts.sum())
    return TrigramModel(languages, table.astype(np.float32), usual)


_HIDDEN = re.compile(r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>")


def visible_text(page: str | None) -> str:
    """The text of an HTML page without markup, scripts and styles."""
    return html.unescape(_HIDDEN.sub(" ", page or ""))


def _scores(model: TrigramModel, markup: bool):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches):
            texts = pa.array([visible_text(t) for t in batch.column(1).to_pylist()], pa.large_string()) if markup else batch.column(1)
            means, counts, letters = model.score(texts)
            margin = UNKNOWN_MARGIN + SHORT_TEXT_MARGIN / np.sqrt(np.maximum(counts, 1))
            known = letters & (means.max(1) >= model.usual - margin)
            weight = np.minimum(counts / 3, MOST_EVIDENCE) * known
            columns = [batch.column(0), pa.array(list(means * weight[:, None]), pa.list_(pa.float64())), pa.array(known)]
            yield pa.RecordBatch.from_arrays(columns, ["row", "scores", "known"])

    return score


def domain_of(host: Column) -> Column:
    """The last two labels of a host."""
    return F.substring_index(host, ".", -2)


def _priors(rows: DataFrame, languages: list[str]) -> DataFrame:
    """Smoothed language shares of each host, as logarithms."""
    best = F.array_position("scores", F.array_max("scores"))
    counts = [F.count_if(F.col("known") & (best == i + 1)).alias(f"n{i}") for i in range(len(languages))]
    hosts = rows.groupBy("host").agg(*counts).withColumn("domain", domain_of(F.col("host"))).checkpoint()
    sums = [F.sum(f"n{i}").alias(f"d{i}") for i in range(len(languages))]
    domains = hosts.groupBy("domain").agg(*sums)
    everything = hosts.agg(*[F.coalesce(F.sum(f"n{i}"), F.lit(0)) for i in range(len(languages))]).first()
    total = sum(everything)
    overall = [(n + 1) / (total + len(languages)) for n in everything]
    add = lambda name: sum((F.col(f"{name}{i}") for i in range(len(languages))), F.lit(0))
    smoothed = []
    for i, share in enumerate(overall):
        by_domain = (F.col(f"d{i}") + PRIOR_WEIGHT * share) / (add("d") + PRIOR_WEIGHT)
        smoothed.append(F.log((F.col(f"n{i}") + PRIOR_WEIGHT * by_domain) / (add("n") + PRIOR_WEIGHT)))
    return hosts.join(domains, hosts["domain"].eqNullSafe(domains["domain"])).select(F.col("host").alias("prior_host"), F.array(*smoothed).alias("prior"))


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    id_col: str,
    text_col: str,
    host: Column,
    declared: Column | None = None,
    markup: bool = False,
) -> DataFrame:
    """One row per document: ``id_col``, ``language``, ``probability`` and ``known``.

    ``host`` groups documents for the prior and may be any label of their
    origin; null is a group of its own.  ``declared`` is a language tag such as
    ``en-GB``; tags and suffixes of languages outside the model count for
    nothing.  ``known`` is false where the text has no letters or resembles no
    language of the model; the other evidence then decides alone.  A model
    without languages leaves ``language`` and ``probability`` null.  Repeated
    rows give a row each.
    """
    checkpoint_dir(docs.sparkSession)
    languages = model.languages
    if not languages:
        nothing = [F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(False).alias("known")]
        return docs.select(F.col(id_col).cast("long").alias(id_col), *nothing)
    tag = F.lower(F.substring_index(F.translate(declared, "_", "-"), "-", 1)) if declared is not None else F.lit(None)
    texts = docs.select(
        F.struct(F.col(id_col).cast("long").alias("id"), host.cast("string").alias("host"), tag.cast("string").alias("declared")).alias("row"),
        F.col(text_col).cast("string").alias("text"),
    )
    schema = "row struct<id: long, host: string, declared: string>, scores array<double>, known boolean"
    scored = texts.mapInArrow(_scores(model, markup), schema).select("row.*", "scores", "known").checkpoint()
    suffix = F.element_at(F.create_map(*[F.lit(x) for pair in SUFFIX_LANGUAGES.items() for x in pair]), F.coalesce(F.substring_index("host", ".", -1), F.lit("")))

    def evidence(value: Column, language: str, right: float) -> Column:
        wrong = (1 - right) / max(1, len(languages) - 1)
        return F.when(value.isin(languages), F.when(value == language, math.log(right)).otherwise(math.log(wrong))).otherwise(0.0)

    joined = scored.join(_priors(scored, languages), F.col("host").eqNullSafe(F.col("prior_host")))
    totals = [
        F.col("scores")[i] + F.col("prior")[i] + evidence(F.col("declared"), name, DECLARED_RIGHT) + evidence(suffix, name, SUFFIX_RIGHT)
        for i, name in enumerate(languages)
    ]
    summed = joined.select("id", "known", F.array(*totals).alias("total")).withColumn("top", F.array_max("total"))
    share = 1 / F.aggregate("total", F.lit(0.0), lambda s, x: s + F.exp(x - F.col("top")))
    language = F.element_at(F.array(*map(F.lit, languages)), F.array_position("total", F.col("top")).cast("int"))
    return summed.select(F.col("id").alias(id_col), language.alias("language"), share.alias("probability"), "known")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of all ``pages``, with statistics learned from the labelled ``documents``."""
    model = learn_trigrams(spark.read.parquet(f"{folder}/documents.parquet"))
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), "://([^/?#:]*)", 1))
    declared = F.regexp_extract("html", r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z_-]+)", 1)
    return identify_languages(pages, model, "page_id", "html", host, declared, markup=True)
