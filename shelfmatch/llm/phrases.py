"""Word phrases that occur together more often than their parts suggest, for every language.

Texts are lower-cased (A-Z) and cut at punctuation marks and line ends; a phrase
never crosses a cut.  Every word occurrence opens one window: the word and the
words that follow it, as many as the longest phrase has, padded where the piece
ends.  Only these windows are counted.  A roll-up over the columns of the distinct
windows then adds them up by ever shorter beginnings, which gives the count of every
phrase of every length at once.

A phrase can only be frequent if all pairs and triples of words in it are.  First
passes count hashed pairs, then triples of frequent pairs, in cells; a window ends
early at one whose cell stays below the least count.  A cell may hold several pairs,
so it never hides a frequent one, and counts of what is reported are exact.  The
cells grow with the texts up to a bitmap of 128 MB; past that they let more windows
through and change no result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmatch.llm import words
from shelfmatch.llm.hot_keys import join_facts
from shelfmatch.session import saved

NO_LANGUAGE = "und"
MOST_CELL_BITS = 30
_BYTES_PER_CELL = 32
_BITMAP_BITS = 32768
# Runs of up to this many words are counted in cells.
FILTERED_WORDS = 3
# Words whose windows are made and compared at a time, which bounds a task's memory however long a text is.
WORDS_AT_ONCE = 1 << 18

_CUTS = np.zeros(256, bool)
_CUTS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
# Cuts also part words, as blanks and tabs do.
_SPACED = np.where(_CUTS, np.uint8(0x20), _FOLDED)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class _Words:
    """The words of a batch of ``(lang, text)`` rows, and which of them go on from the word before."""

    def __init__(self, batch: pa.RecordBatch):
        data, offsets = words.text_buffer(batch.column(1))
        self.data = _FOLDED[data]
        self.starts, self.ends, first = words.word_bounds(_SPACED[data], offsets)
        cuts = np.searchsorted(np.flatnonzero(_CUTS[data]), self.starts)
        self.follows = np.zeros(len(self.starts), bool)
        self.follows[1:] = cuts[1:] == cuts[:-1]
        self.follows[first[:-1][first[:-1] < len(self.starts)]] = False
        self.hashes = words.hash_spans(self.data, self.starts, self.ends, fold_case=False)
        langs = batch.column(0).dictionary_encode()
        self.lang_names = langs.dictionary
        self.langs = np.repeat(langs.indices.to_numpy(), np.diff(first))
        seeds = np.fromiter((int.from_bytes(n.encode()[:8], "little") for n in self.lang_names.to_pylist()), np.uint64, len(self.lang_names))
        self.seeds = words.mix(seeds)[self.langs] if len(seeds) else np.empty(0, np.uint64)

    def run_cells(self, at: np.ndarray, size: int, cell_bits: int) -> np.ndarray:
        """The cells of the runs of ``size`` words that start at the given words."""
        total = self.seeds[at]
        for k in range(size):
            total = words.mix(total * _STEP + self.hashes[at + k])
        return (total >> np.uint64(64 - cell_bits)).astype(np.int64)

    def frequent_runs(self, filters: list[np.ndarray], cell_bits: int) -> list[np.ndarray]:
        """For runs of one word, two and so on: at which words one starts that may be frequent by the filters given."""
        open_ = [np.ones(len(self.starts), bool)]
        for size, bits in enumerate(filters, start=2):
            at = self.longer_runs(open_[-1], size)
            cells = self.run_cells(at, size, cell_bits)
            kept = np.zeros(len(self.starts), bool)
            kept[at[(bits[cells >> 3] >> (cells & 7).astype(np.uint8)) & 1 == 1]] = True
            open_.append(kept)
        return open_

    def longer_runs(self, shorter: np.ndarray, size: int) -> np.ndarray:
        """Where runs of ``size`` words start in one piece, if those of one word less are open at both ends."""
        n = len(self.starts) - size + 1
        if n <= 0:
            return np.empty(0, np.int64)
        return np.flatnonzero(shorter[:n] & shorter[1 : n + 1] & self.follows[1 : n + 1])


def _run_counts(filters: Broadcast, cell_bits: int):
    """How often each cell is met by runs one word longer than the filters cover."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(filters.value) + 2
        for batch in words.small_batches(batches, most_bytes=words.CHUNK_BYTES):
            found = _Words(batch)
            at = found.longer_runs(found.frequent_runs(filters.value, cell_bits)[-1], size)
            cells, times = np.unique(found.run_cells(at, size, cell_bits), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(times)], ["cell", "times"])

    return count


def _frequent_cells(texts: DataFrame, filters: list[np.ndarray], cell_bits: int, min_count: int) -> np.ndarray:
    """One bit for every cell: whether its runs occur ``min_count`` times together."""
    given = texts.sparkSession.sparkContext.broadcast(filters)
    counted = texts.mapInArrow(_run_counts(given, cell_bits), "cell long, times long").groupBy("cell").agg(F.sum("times").alias("times"))
    kept = counted.where(F.col("times") >= min_count).select((F.col("cell") + 1).alias("cell"))
    maps = kept.groupBy(F.bitmap_bucket_number("cell").alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position("cell")).alias("bits"))
    bits = np.zeros(max(1 << cell_bits, _BITMAP_BITS) // 8, np.uint8)
    for row in maps.toLocalIterator():
        at = (row["part"] - 1) * _BITMAP_BITS // 8
        bits[at : at + _BITMAP_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _windows(filters: Broadcast, cell_bits: int, longest: int):
    """Distinct windows with their number, for a bounded number of words at a time."""

    def open_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, most_bytes=words.CHUNK_BYTES):
            found = _Words(batch)
            # Whether a window goes on to its second word, and to each further one by the last run of words.
            goes_on = [np.concatenate([runs, np.zeros(longest, bool)]) for runs in found.frequent_runs(filters.value, cell_bits)[1:]]
            for low in range(0, len(found.starts), WORDS_AT_ONCE):
                yield _distinct_windows(found, goes_on, low, longest)

    return open_windows


def _distinct_windows(found: _Words, goes_on: list[np.ndarray], low: int, longest: int) -> pa.RecordBatch:
    """The windows that the words from number ``low`` open; they may end after the last of these."""
    high = min(low + WORDS_AT_ONCE, len(found.starts))
    n, seen = high - low, slice(low, high + longest - 1)
    _, first, codes = np.unique(found.hashes[seen], return_index=True, return_inverse=True)
    spans = zip(found.starts[seen][first].tolist(), found.ends[seen][first].tolist(), strict=True)
    texts = pa.array([found.data[s:e].tobytes().decode("utf-8", "replace") for s, e in spans] + [""])
    pad = len(first)
    codes = np.concatenate([codes, np.full(longest, pad)])
    columns, open_ = [codes[:n]], np.ones(n, bool)
    for i in range(1, longest):
        size = min(i + 1, len(goes_on) + 1)
        open_ = open_ & goes_on[size - 2][low + i + 1 - size : high + i + 1 - size]
        columns.append(np.where(open_, codes[i : n + i], pad))
    columns.append(found.langs[low:high])
    key = np.zeros(n, np.uint64)
    for column in columns:
        key = words.mix(key * _STEP + column.astype(np.uint64))
    _, rows, owner = np.unique(key, return_index=True, return_inverse=True)
    times = np.bincount(owner, minlength=len(rows))
    # Different windows of one key are counted apart.
    apart = np.flatnonzero(np.any([c != c[rows][owner] for c in columns], axis=0))
    np.subtract.at(times, owner[apart], 1)
    rows, times = np.concatenate([rows, apart]), np.concatenate([times, np.ones(len(apart), np.int64)])
    return pa.RecordBatch.from_arrays(
        [found.lang_names.take(pa.array(columns[-1][rows])), *(texts.take(pa.array(c[rows])) for c in columns[:-1]), pa.array(times)],
        ["lang", *(f"w{i + 1}" for i in range(longest)), "times"],
    )


def phrase_counts(docs: DataFrame, longest: int = 5, min_count: int = 100, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``min_count`` times in its language.

    Columns ``lang``, ``words``, ``phrase`` and ``times``; the row of 0 words
    and an empty phrase holds the number of all words of the language.
    """
    spark: SparkSession = docs.sparkSession
    texts = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    cell_bits = min(MOST_CELL_BITS, max(16, (size // _BYTES_PER_CELL).bit_length()))
    filters: list[np.ndarray] = []
    for _ in range(min(FILTERED_WORDS, longest) - 1):
        filters.append(_frequent_cells(texts, filters, cell_bits, min_count))
    names = [f"w{i + 1}" for i in range(longest)]
    schema = "lang string, " + ", ".join(f"{n} string" for n in names) + ", times long"
    windows = texts.mapInArrow(_windows(spark.sparkContext.broadcast(filters), cell_bits, longest), schema)
    counted = saved(windows.groupBy("lang", *names).agg(F.sum("times").alias("times")), "windows")

    # Most words open a window of their own, which has no shorter beginning to add to.
    alone = F.col(names[1]) == ""
    rolled = counted.where(~alone).rollup("lang", *names).agg(F.sum("times").alias("times"), F.grouping_id().alias("summed"))
    # grouping_id has one bit for each summed column, the last column's lowest.
    length = longest - F.bit_count("summed")
    last = F.element_at(F.array(*names), F.greatest(length, F.lit(1)))
    whole = (length > 0) & (last != "") & ((length == 1) | (F.col("times") >= min_count))
    phrases = rolled.where(whole).select("lang", length.alias("words"), F.concat_ws(" ", *names).alias("phrase"), "times")
    singles = counted.where(alone).select("lang", F.lit(1).alias("words"), F.col(names[0]).alias("phrase"), "times")
    found = phrases.unionByName(singles).groupBy("lang", "words", "phrase").agg(F.sum("times").alias("times"))
    totals = counted.groupBy("lang").agg(F.sum("times").alias("times"))
    return found.where(F.col("times") >= min_count).unionByName(totals.select("lang", F.lit(0).alias("words"), F.lit("").alias("phrase"), "times"))


def _parts(cuts: DataFrame, counted: DataFrame, part: str, name: str) -> DataFrame:
    """``cuts`` with the count of the phrase in column ``part`` as ``name``."""
    used = cuts.groupBy("lang", part).agg(F.count(F.lit(1)).alias("uses"))
    facts = used.join(counted.select("lang", F.col("phrase").alias(part), F.col("times").alias(name)), ["lang", part])
    return join_facts(cuts, saved(facts, "phrase-parts"), ["lang", part], "uses").drop("uses")


def collocations(
    docs: DataFrame,
    longest: int = 5,
    min_count: int = 100,
    top: int = 2000,
    covered_percent: int = 100,
    text_col: str = "text",
    lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than by chance.

    A phrase of 2 to ``longest`` words that occurs ``a >= min_count`` times is
    cut in two at every place.  With ``l`` and ``r`` occurrences of the parts
    and ``n`` words in all, a cut scores ``floor(1000 * a * n / (l * r))``; the
    lowest score counts, of equal ones that of the shortest first part.  A
    phrase is left out when a longer frequent phrase around it has at least
    ``covered_percent`` of its occurrences.

    Returns ``lang``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` and
    ``score``, ordered by score, then ``a``, both falling, then phrase by code
    point.  Words are runs of characters other than blank and tab.  A null
    language is ``und``, a null text is empty, repeated rows count as often as
    they come, further columns do no harm, and an empty table gives no rows.
    """
    counted = saved(phrase_counts(docs, longest, min_count, text_col, lang_col), "phrases")
    totals = counted.where("words = 0").select("lang", F.col("times").alias("n"))
    known = counted.where("words > 0")
    candidates = known.where("words > 1")

    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = candidates.select("lang", "phrase", F.col("times").alias("a"), cut).withColumn("first", F.expr("substring_index(phrase, ' ', cut)"))
    cuts = saved(cuts.withColumn("rest", F.expr("substring(phrase, length(first) + 2)")), "phrase-cuts")
    both = saved(_parts(cuts, known, "first", "l").drop("first"), "phrase-cuts")
    both = _parts(both, known, "rest", "r").join(F.broadcast(totals), "lang")
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    both = both.withColumn("above", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n")).withColumn("below", wide("l") * wide("r"))
    lowest = both.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr("above div below").alias("score"), "cut", "l", "r")).alias("low"))

    inner = "flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), i -> array_join(slice(split(phrase, ' '), i, k), ' '))))"
    around = candidates.where("words > 2").select("lang", F.explode(F.expr(inner)).alias("phrase"), "times")
    around = around.groupBy("lang", "phrase").agg(F.max("times").alias("longer"))
    alone = lowest.join(around, ["lang", "phrase"], "left").where(100 * F.coalesce("longer", F.lit(0)) < covered_percent * F.col("a"))

    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = alone.select("lang", "phrase", "a", "low.l", "low.r", "n", "low.score").withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= top).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of each language of ``documents``."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
