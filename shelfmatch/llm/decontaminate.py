"""Documents that contain benchmark passages, by greedy string tiling.

Greedy string tiling covers two texts with the longest runs of words they
share, each word used once, so a passage is recognised when its parts come in
another order or with other text between them.  An item counts as contained
when the tiles cover a set share of its words.

* Every tile holds a *seed*, a run of ``SEED_WORDS`` words (a shorter item is one seed).  A bitmap of fixed
  size tells which runs of a document can be seeds, and a join on the exact
  seeds then gives the pairs of documents and items to compare.  Nothing else of
  a document leaves its task than the stretches made of possible seeds.
* A pair is tiled by running Karp-Rabin matching: rolling hashes find shared
  runs of the current length, matches are extended and marked longest first, and
  the length goes down until no run of ``SEED_WORDS`` is left.
"""

from __future__ import annotations

import heapq
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmatch.llm import words
from shelfmatch.session import checkpoint_dir

SEED_WORDS = 5
COVERED_PERCENT = 60
# The bitmap takes 4 MiB whatever the benchmark's size; a fuller one only lets more runs through to the join.
_BITMAP_BITS = 1 << 25


def _runs(free: np.ndarray, size: int) -> np.ndarray:
    """Starts of all runs of ``size`` free words."""
    if len(free) < size:
        return np.empty(0, np.int64)
    taken = np.concatenate([[0], np.cumsum(~free)])
    return np.flatnonzero(taken[size:] == taken[:-size])


def _matches(item: np.ndarray, text: np.ndarray, item_free: np.ndarray, text_free: np.ndarray, size: int) -> list[tuple[int, int, int]]:
    """Shared runs of at least ``size`` free words as ``(length, item start, text start)``, each as long as possible."""
    places = defaultdict(list)
    hashes = words.shingle_hashes(text, size)
    wanted = words.shingle_hashes(item, size)
    open_item = _runs(item_free, size)
    open_text = _runs(text_free, size)
    for j in open_text[np.isin(hashes[open_text], wanted[open_item])].tolist():
        places[int(hashes[j])].append(j)
    found = []
    for i in open_item.tolist():
        for j in places.get(int(wanted[i]), ()):
            if i and j and item_free[i - 1] and text_free[j - 1] and item[i - 1] == text[j - 1]:
                continue  # part of a longer match
            n = size
            while i + n < len(item) and j + n < len(text) and item_free[i + n] and text_free[j + n] and item[i + n] == text[j + n]:
                n += 1
            found.append((n, i, j))
    return found


def tiled_words(item: np.ndarray, text: np.ndarray, least: int = SEED_WORDS) -> int:
    """How many words of ``item`` the tiles cover; both are arrays of word hashes.

    An item of fewer than ``least`` words is covered as a whole or not at all.
    """
    least = min(least, len(item))
    item_free, text_free = np.ones(len(item), bool), np.ones(len(text), bool)
    size = max(least, min(len(item), len(text)))
    while 0 < least <= len(text):
        found = [(-n, i, j) for n, i, j in _matches(item, text, item_free, text_free, size)]
        heapq.heapify(found)
        while found:
            n, i, j = heapq.heappop(found)
            free = item_free[i : i - n] & text_free[j : j - n]
            if free.all():
                item_free[i : i - n] = text_free[j : j - n] = False
                continue
            # What a tile left of this match waits its turn among the shorter ones.
            edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
            for start, end in edges.reshape(-1, 2).tolist():
                if end - start >= size:
                    heapq.heappush(found, (start - end, i + start, j + start))
        if size == least:
            break
        size = max(least, size // 2)
    return int((~item_free).sum())


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Items as arrays of word hashes, with their seeds and the number of words in a seed."""
    for batch in batches:
        tokens = list(words.text_words(batch.column(1)))
        kept = [t for t in tokens if len(t)]
        sizes = [min(SEED_WORDS, len(t)) for t in kept]
        seeds = [np.unique(words.shingle_hashes(t, n)).view(np.int64) for t, n in zip(kept, sizes, strict=True)]
        repeats = [len(t) - n + 1 - len(s) for t, n, s in zip(kept, sizes, seeds, strict=True)]
        columns = [
            batch.column(0).filter(pa.array([len(t) > 0 for t in tokens], pa.bool_())),
            pa.array([t.tobytes() for t in kept], pa.binary()),
            pa.array(seeds, pa.list_(pa.int64())),
            pa.array(repeats, pa.int64()),
            pa.array(sizes, pa.int32()),
        ]
        yield pa.RecordBatch.from_arrays(columns, ["item", "item_words", "seeds", "repeats", "seed_words"])


def _telling_seeds(items: DataFrame, met: DataFrame, covered_percent: int) -> DataFrame:
    """Seeds of which a document must hold at least one to contain the item: ``(item, seed)``.

    A tile of ``n`` words holds ``n - 4`` seeds and no fewer than a fifth of ``n``.  A
    document that covers enough of an item therefore shares ``m`` of its seeds, and at least one
    of them when ``m - 1`` are left out.  Those left out are the ones most documents have,
    so a common run of words pairs no document with an item by itself.
    """
    least = F.ceil(F.octet_length("item_words") / 8 * covered_percent / (100 * SEED_WORDS)).cast("int")
    asked = items.select("item", least.alias("least"), F.explode("seeds").alias("seed"), F.col("repeats"))
    common = met.groupBy("seed").agg(F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("documents"), "seed"))
    # Seeds that an item repeats could be shared several times over, so then none is left out for them.
    return asked.join(common, "seed").withColumn("place", place).where(F.col("place") > F.col("least") - 1 - F.col("repeats")).select("item", "seed")


def _bit(seed: np.ndarray) -> np.ndarray:
    return (seed.view(np.uint64) % np.uint64(_BITMAP_BITS)).astype(np.int64)


def _seed_bitmap(seeds: DataFrame) -> np.ndarray:
    """A bit for every remainder that a seed leaves."""
    # Spark numbers bits from one, in blocks of 4096 bytes.
    bit = (F.col("seed").bitwiseAND(F.lit(_BITMAP_BITS - 1)) + 1).alias("bit")
    blocks = seeds.select(bit).groupBy(F.bitmap_bucket_number("bit").alias("block"))
    bitmap = np.zeros(_BITMAP_BITS // 8, np.uint8)
    for row in blocks.agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect():
        bitmap[(row["block"] - 1) * 4096 : row["block"] * 4096] = np.frombuffer(bytes(row["bits"]), np.uint8)
    return bitmap


def _seeded(bitmap, sizes: list[int]):
    """For each document with possible seeds: the seeds, and the words of the stretches they make up.

    ``sizes`` are the numbers of words that seeds have.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(bitmap.value, bitorder="little").view(bool)
        for batch in words.small_batches(batches):
            ids, stretches, seeds = [], [], []
            for doc, tokens in zip(batch.column(0).to_pylist(), words.text_words(batch.column(1)), strict=True):
                kept, met = np.zeros(len(tokens) + 1, bool), []
                for size in sizes:
                    if len(tokens) < size:
                        continue
                    runs = words.shingle_hashes(tokens, size)
                    hits = np.flatnonzero(bits[_bit(runs)])
                    met.append(runs[hits])
                    for k in range(size):
                        kept[hits + k] = True
                if kept.any():
                    # One word that no item has stands for whatever lies between two stretches.
                    gap = kept[:-1] & ~kept[1:]
                    marked = np.where(kept[:-1], tokens, np.uint64(0))
                    stretches.append(marked[kept[:-1] | np.concatenate([[False], gap[:-1]])].tobytes())
                    ids.append(doc)
                    seeds.append(np.unique(np.concatenate(met)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(stretches, pa.large_binary()), pa.array(seeds, pa.list_(pa.int64()))], ["doc", "stretches", "seeds"]
            )

    return find


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered, total = [], []
        for item, text in zip(batch.column(2), batch.column(3), strict=True):
            tokens = np.frombuffer(item.as_buffer(), np.uint64)
            covered.append(tiled_words(tokens, np.frombuffer(text.as_buffer(), np.uint64)))
            total.append(len(tokens))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(covered, pa.int64()), pa.array(total, pa.int64())], ["doc", "item", "covered", "words"])


def benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    covered_percent: int = COVERED_PERCENT,
) -> DataFrame:
    """Every benchmark item that a document contains: ``id_col``, ``item_col``, ``covered`` and ``words``.

    ``covered`` of the item's ``words`` lie in tiles, at least
    ``covered_percent`` of them.  Words are separated by white space; ASCII
    letters compare without case.  An item shorter than a seed is its own seed and
    must occur as a whole.  Null texts and texts without words match nothing, as
    documents and as items.  Repeated rows give one result.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_dir(spark)
    items = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).cast("string").alias("text"))
    items = items.mapInArrow(_hashed, "item long, item_words binary, seeds array<long>, repeats long, seed_words int").checkpoint()
    seeds = items.select("item", F.explode("seeds").alias("seed"))
    bitmap = spark.sparkContext.broadcast(_seed_bitmap(seeds))

    sizes = sorted(r["seed_words"] for r in items.select("seed_words").distinct().collect())
    texts = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(_seeded(bitmap, sizes), "doc long, stretches binary, seeds array<long>").checkpoint()
    met = found.select("doc", F.explode("seeds").alias("seed")).join(seeds.select("seed").distinct(), "seed").checkpoint()
    pairs = met.join(_telling_seeds(items, met, covered_percent), "seed").select("doc", "item").distinct()
    both = pairs.join(found.select("doc", "stretches"), "doc").join(items.select("item", "item_words"), "item")
    tiled = both.select("doc", "item", "item_words", "stretches").mapInArrow(_tile, "doc long, item long, covered long, words long")
    enough = tiled.where(F.col("covered") * 100 >= F.col("words") * covered_percent)
    best = enough.groupBy("doc", "item").agg(F.max(F.struct("covered", "words")).alias("best"))
    return best.select(F.col("doc").alias(id_col), F.col("item").alias(item_col), "best.covered", "best.words")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ``benchmark`` items that ``documents`` contain."""
    docs, benchmark = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return benchmark_overlaps(docs, benchmark)
