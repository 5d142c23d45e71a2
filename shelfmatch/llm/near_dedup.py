"""Near-duplicate documents by min-max hashing of word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets is
at least the threshold; linked documents form components, directly or through
others.  Min-max hashing keeps both the smallest and the largest shingle under
every permutation, so a signature needs half as many hash evaluations as one of
minimums alone.  Bands of six signature values find the candidates, and every
link is confirmed on the full shingle sets.

How the work is spread:

* Documents with equal shingle sets are one *class* from the start, so a crowd
  of copies is one row in everything that follows.
* Every bucket of equal band values has a hub, the class that meets most others,
  and the buckets of one hub make up its neighbourhood.  Each class is first
  compared with its hubs.  Two classes linked to the same hub need no comparison
  of their own, so only classes not linked to a hub are compared with the rest
  of its neighbourhood.  That happens inside tasks of bounded size, which count
  common shingles and return the links that join what they found; pairs are
  never listed.
* Only documents that share a bucket have their texts read again.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm import words
from shelfmatch.llm.hot_keys import join_facts
from shelfmatch.llm.links import spanning_links
from shelfmatch.operators.clusters import component_edges
from shelfmatch.session import checkpoint_dir

# 32 bands of 6 values: a pair at similarity 0.8 shares a band with a
# probability of 0.9999, one at 0.1 with a probability of 0.00003.
BANDS, BAND_VALUES = 32, 6
PERMUTATIONS = BANDS * BAND_VALUES // 2
# Most shingles of either side in one comparison task.
BLOCK_SHINGLES = 1 << 21
_SHINGLES_AT_ONCE = 2048

_SKETCH = "id long, n_shingles long, set_key binary, bands array<long>"


def _multipliers() -> np.ndarray:
    return words.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def band_hashes(shingles: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """The band values of a non-empty set of shingle hashes: minimums fill the first half, maximums the second."""
    low = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(multipliers), np.uint64)
    for i in range(0, len(shingles), _SHINGLES_AT_ONCE):
        order = multipliers[:, None] * shingles[None, i : i + _SHINGLES_AT_ONCE]
        np.minimum(low, order.min(axis=1), out=low)
        np.maximum(high, order.max(axis=1), out=high)
    values = np.concatenate([low, high]).reshape(BANDS, BAND_VALUES)
    total = np.arange(1, BANDS + 1, dtype=np.uint64)
    for k in range(BAND_VALUES):
        total = words.mix(total) + values[:, k]
    return words.mix(total).view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    """Sixteen bytes that tell different shingle sets apart."""
    one, two = words.mix(shingles + np.uint64(1)).sum(), words.mix(shingles ^ np.uint64(0xA5A5A5A5A5A5A5A5)).sum()
    return one.tobytes() + two.tobytes()


def _sketches(shingle_words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        multipliers = _multipliers()
        for batch in words.small_batches(batches):
            counts, keys, bands = [], [], []
            for hashes in words.text_words(batch.column(1)):
                shingles = np.unique(words.shingle_hashes(hashes, shingle_words))
                counts.append(len(shingles))
                keys.append(_set_key(shingles) if len(shingles) else None)
                bands.append(band_hashes(shingles, multipliers) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["id", "n_shingles", "set_key", "bands"],
            )

    return sketch


def _shingle_sets(shingle_words: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches):
            found = [np.unique(words.shingle_hashes(h, shingle_words)).tobytes() for h in words.text_words(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.large_binary())], ["node", "shingles"])

    return sets


def _confirm(threshold_percent: int):
    """Keep the pairs whose sets overlap enough: 100 * common >= threshold * union."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                one, two = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                if 100 * min(len(one), len(two)) < threshold_percent * max(len(one), len(two)):
                    keep.append(False)
                    continue
                common = len(one) + len(two) - len(np.union1d(one, two))
                keep.append(100 * common >= threshold_percent * (len(one) + len(two) - common))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["src", "dst"]).filter(pa.array(keep, pa.bool_()))

    return confirm


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold_percent: int) -> DataFrame:
    both = (
        pairs.join(sets.select(F.col("node").alias("src"), F.col("shingles").alias("one")), "src")
        .join(sets.select(F.col("node").alias("dst"), F.col("shingles").alias("two")), "dst")
        .select("src", "dst", "one", "two")
    )
    return both.mapInArrow(_confirm(threshold_percent), "src long, dst long")


def _neighbourhoods(buckets: DataFrame) -> DataFrame:
    """Every class with each hub of its buckets, as ``(src, dst, n_shingles)``, hubs themselves left out."""
    met = buckets.groupBy("bucket").agg(F.count(F.lit(1)).alias("met"))
    degrees = buckets.join(met, "bucket").groupBy("node").agg(F.sum("met").alias("degree"))
    hubs = buckets.join(degrees, "node").groupBy("bucket").agg(F.max_by("node", F.struct("degree", "node")).alias("dst"))
    near = buckets.join(hubs, "bucket").select(F.col("node").alias("src"), "dst", "n_shingles")
    return near.where("src != dst").distinct()


def _blocks(near: DataFrame, linked: DataFrame, sets: DataFrame) -> DataFrame:
    """Neighbourhoods with classes not linked to the hub: those classes as queries, all classes as stored rows."""
    status = near.join(linked.withColumn("linked", F.lit(True)), ["src", "dst"], "left").withColumn("query", F.col("linked").isNull()).checkpoint()
    parts = lambda n: F.ceil(n / BLOCK_SHINGLES).cast("int")
    sizes = status.groupBy("dst").agg(
        parts(F.sum("n_shingles")).alias("stored_parts"),
        parts(F.sum(F.when(F.col("query"), F.col("n_shingles")))).alias("query_parts"),
        F.count(F.lit(1)).alias("classes"),
    )
    cut = join_facts(status, sizes.where("classes > 1 and query_parts > 0").checkpoint(), ["dst"], "classes")
    own = lambda n: F.pmod(F.xxhash64("src"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    stored = cut.withColumn("query", F.lit(False)).withColumn("stored_part", own("stored_parts")).withColumn("query_part", every("query_parts"))
    asked = cut.where("query").withColumn("query_part", own("query_parts")).withColumn("stored_part", every("stored_parts"))
    both = stored.unionByName(asked).select("dst", "stored_part", "query_part", "query", F.col("src").alias("node"))
    return both.join(sets, "node").select("dst", "stored_part", "query_part", "query", "node", "shingles")


def _compare(threshold_percent: int):
    """Links of a block: common shingles are counted for one query and all stored sets at a time."""

    def compare(block: pa.Table) -> pa.Table:
        asked, nodes = block.column("query").to_numpy(), block.column("node").to_numpy()
        sets = [np.frombuffer(s.as_buffer(), np.uint64) for s in block.column("shingles")]
        stored = np.flatnonzero(~asked)
        sizes = np.array([len(sets[i]) for i in stored], np.int64)
        left, right = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        if len(stored):
            values = np.concatenate([sets[i] for i in stored])
            order = np.argsort(values)
            values, owners = values[order], np.repeat(np.arange(len(stored)), sizes)[order]
            for i in np.flatnonzero(asked):
                first = np.searchsorted(values, sets[i], "left")
                found = np.searchsorted(values, sets[i], "right") - first
                at = np.repeat(first - (np.cumsum(found) - found), found) + np.arange(int(found.sum()))
                common = np.bincount(owners[at], minlength=len(stored))
                linked = 100 * common >= threshold_percent * (len(sets[i]) + sizes - common)
                others = nodes[stored[linked]]
                others = others[others != nodes[i]]
                left.append(np.full(len(others), nodes[i]))
                right.append(others)
        src, dst = spanning_links(np.concatenate(left), np.concatenate(right))
        return pa.table({"src": src, "dst": dst})

    return compare


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, threshold_percent: int = 80
) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id reachable by links, the document's own
    included, and ``kept`` marks the document that stays of its component.  A
    text of fewer words than a shingle is one shingle; a null text or one
    without words has none and links with nothing.  Rows that repeat an id are
    returned as often as they come.  An empty table gives an empty result.
    """
    spark: SparkSession = docs.sparkSession
    checkpoint_dir(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = texts.mapInArrow(_sketches(shingle_words), _SKETCH).checkpoint()
    classes = sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    exploded = classes.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    shared = exploded.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("bucket")
    buckets = exploded.join(shared, "bucket").checkpoint()

    involved = buckets.select(F.col("node").alias("id")).distinct()
    sets = texts.join(involved, "id", "left_semi").mapInArrow(_shingle_sets(shingle_words), "node long, shingles binary")
    sets = sets.dropDuplicates(["node"]).checkpoint()
    near = _neighbourhoods(buckets).checkpoint()
    linked = _confirmed(near.select("src", "dst"), sets, threshold_percent).checkpoint()
    blocks = _blocks(near, linked, sets).groupBy("dst", "stored_part", "query_part")
    rest = blocks.applyInArrow(_compare(threshold_percent), "src long, dst long")
    links = component_edges(spark, linked.unionByName(rest))

    members = classes.select("set_key", "node").join(links.withColumnRenamed("src", "node"), "node", "left")
    found = sketches.select("id", "n_shingles", "set_key").join(
        members.select("set_key", F.coalesce("dst", "node").alias("component_id")), "set_key", "left"
    )
    component = F.coalesce("component_id", "id")
    return found.select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"), (component == F.col("id")).alias("kept")
    )


def two_word_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all ``documents`` on two-word shingles at similarity 0.8."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return near_duplicates(docs, shingle_words=2)
