"""How probable every text is under a byte model and a word model of the collection.

The byte model is prediction by partial matching.  Its contexts, the last bytes
before a symbol, form a trie; a symbol not yet seen in the longest context is
looked for in ever shorter ones.  Each step down pays for the escape, estimated
by method D (half a count for every distinct symbol), and leaves out symbols that
the longer context already knew.  A context counts a symbol only where the next
longer one met it for the first time, so that a frequent string does not swamp the
shorter contexts it ends with.  The word model, the base to compare with, counts
words and adds one to every count.

How the work is spread:

* One pass over all texts counts words and byte strings of context and symbol.
  Both tables grow with the collection and stay distributed.
* Byte strings with the same last two context bytes meet in one task, which works
  out the whole escape chain of each.  Shorter contexts have 65,536 counts at most
  and are sent to every task.
* A second pass adds up each text's values.  Those of the most frequent keys, at
  most ``HOT_KEYS`` of each kind, are sent to the texts.  Only the rare rest is
  joined by key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm import words
from shelfmatch.session import saved

CONTEXT_BYTES = 5
# Most keys of each kind whose values are sent to every task.
HOT_KEYS = 1 << 20

# Bytes that UTF-8 never uses stand for the places before a text and for its end.
BEFORE, END = 0xFE, 0xFF
SYMBOLS = 255
WORD, STRING, TEXT = 0, 1, 2
END_WORD = np.uint64(0x5DEECE66D1CE4E5B)

_POSITIONS_AT_ONCE = 1 << 20
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32

_COUNTS = "kind int, key long, learned long, met long"
_SCORED = (
    "row long, kind int, key long, times long, id long, held_out boolean, n_tokens long, n_known long, base_score double, score double"
)


def _byte_strings(data: np.ndarray, offsets: np.ndarray, context: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Context and symbol at every place of every text, its end included, as one integer, with the text's number.

    Places come in parts of bounded size, however long a text is.
    """
    lengths = np.diff(offsets) + context + 1
    begins = np.cumsum(lengths) - lengths
    stream = np.full(int(lengths.sum()), BEFORE, np.uint8)
    for i, (start, end) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
        at = begins[i] + context
        stream[at : at + end - start] = _FOLDED[data[start:end]]
        stream[at + end - start] = END
    for low in range(context, len(stream), _POSITIONS_AT_ONCE):
        high = min(low + _POSITIONS_AT_ONCE, len(stream))
        keys = np.zeros(high - low, np.uint64)
        for back in range(context, -1, -1):
            keys = (keys << np.uint64(8)) | stream[low - back : high - back]
        real = np.flatnonzero(stream[low:high] != BEFORE)
        yield keys[real], np.searchsorted(begins, low + real, "right") - 1


def _word_keys(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and one end for every text, with the text's number."""
    starts, ends, first = words.word_bounds(data, offsets)
    hashes = words.hash_spans(data, starts, ends)
    texts = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return np.insert(hashes, first[1:], END_WORD), np.insert(texts, first[1:], np.arange(len(first) - 1))


def _counted(context: int):
    """How often a few megabytes of text hold each key, and how often texts to learn from do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches):
            held = batch.column(0).to_numpy(zero_copy_only=False).astype(bool)
            for learn in (True, False):
                part = batch.column(1).filter(pa.array(held != learn))
                if len(part) == 0:
                    continue
                data, offsets = words.text_buffer(part)
                for kind, keys in [(WORD, _word_keys(data, offsets)[0]), *((STRING, k) for k, _ in _byte_strings(data, offsets, context))]:
                    found, times = np.unique(keys, return_counts=True)
                    learned = times if learn else np.zeros_like(times)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(found), kind, np.int32)), *(pa.array(x) for x in (found.view(np.int64), learned, times))],
                        ["kind", "key", "learned", "met"],
                    )

    return count


def _grouped_sums(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the sum of each, and the place of every row's key among them."""
    found, owner = np.unique(keys, return_inverse=True)
    return found, np.bincount(owner, counts, len(found)), owner


def escape_chain(keys: np.ndarray, learned: np.ndarray, short: np.ndarray, context: int) -> np.ndarray:
    """Log10 probability of the last byte of every key after the bytes before it.

    The keys hold all strings learned after the same two last context bytes,
    with their counts; ``short[b, s]`` is the number of different bytes
    learned before byte ``b`` and symbol ``s``.
    """
    n_keys = len(keys)
    symbol, last = (keys & np.uint64(0xFF)).astype(np.int64), ((keys >> np.uint64(8)) & np.uint64(0xFF)).astype(np.int64)
    # For each context length: the symbol's count, all counts, distinct symbols, and
    # what the next shorter context counts for symbols that this one knows.
    count, total, distinct, known_below = (np.zeros((context + 1, n_keys)) for _ in range(4))
    levels, new_here = {}, learned
    for k in range(context, 1, -1):
        strings, sums, owner = _grouped_sums(keys & np.uint64((1 << (8 * (k + 1))) - 1), new_here)
        _, in_context, place = _grouped_sums(strings >> np.uint64(8), sums)
        count[k], total[k] = sums[owner], in_context[place][owner]
        distinct[k] = np.bincount(place, sums > 0)[place][owner]
        first = np.zeros(len(strings), np.int64)
        first[owner] = np.arange(n_keys)
        levels[k] = (sums > 0, first, place, owner)
        new_here = np.zeros(n_keys)
        new_here[first] = sums > 0
    count[1], total[1], distinct[1] = short[last, symbol], short.sum(1)[last], (short > 0).sum(1)[last]
    single = (short > 0).sum(0)
    count[0], total[0], distinct[0] = single[symbol], single.sum(), (single > 0).sum()
    for k, (seen, first, place, owner) in levels.items():
        known_below[k] = np.bincount(place, seen * count[k - 1][first])[place][owner]
    known_below[1] = ((short > 0) * single).sum(1)[last]

    log, open_ = np.zeros(n_keys), np.ones(n_keys, bool)
    below, excluded = np.zeros(n_keys), np.zeros(n_keys)
    for k in range(context, -1, -1):
        left, new = total[k] - below, distinct[k] - excluded
        here = open_ & (new > 0)
        hit = here & (count[k] > 0)
        escaped = here & ~hit
        log[hit] += np.log10((2 * count[k][hit] - 1) / (2 * left[hit]))
        log[escaped] += np.log10(new[escaped] / (2 * left[escaped]))
        open_ &= ~hit
        below, excluded = known_below[k], distinct[k]
    log[open_] -= np.log10(SYMBOLS - distinct[0][open_])
    return log


def _string_values(short: Broadcast, context: int):
    def values(group: pa.Table) -> pa.Table:
        keys = group.column("key").to_numpy().view(np.uint64)
        logs = escape_chain(keys, group.column("learned").to_numpy(), short.value, context)
        return pa.table({"kind": group.column("kind"), "key": group.column("key"), "learned": group.column("learned"), "met": group.column("met"), "value": logs})

    return values


def _hot_from(counts: DataFrame, hot_keys: int) -> dict[int, int]:
    """For each kind the least number of occurrences that at most ``hot_keys`` keys reach.

    Keys are counted by the order of magnitude of their occurrences, in steps of an eighth of a power of two.
    """
    step = F.floor(F.log2("met") * 8).cast("int").alias("step")
    by_step = counts.groupBy("kind", step).agg(F.count(F.lit(1)).alias("keys"), F.min("met").alias("least")).collect()
    reached = {}
    for kind in (WORD, STRING):
        room, reached[kind] = hot_keys, np.iinfo(np.int64).max
        for row in sorted((r for r in by_step if r["kind"] == kind), key=lambda r: -r["step"]):
            room -= row["keys"]
            if room < 0:
                break
            reached[kind] = row["least"]
    return reached


def _hot(values: DataFrame, kind: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sorted keys of one kind marked hot, their values, and whether they were learned."""
    rows = values.where((F.col("kind") == kind) & F.col("hot")).select("key", "value", (F.col("learned") > 0).alias("known")).toArrow()
    keys = rows.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], rows.column("value").to_numpy()[order], rows.column("known").to_numpy()[order]


def _added_up(hot: Broadcast, context: int):
    """One row for each text with the sums over its hot keys, and one for each rare key of a text."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.small_batches(batches, text=3, most_bytes=words.CHUNK_BYTES):
            n = len(batch)
            data, offsets = words.text_buffer(batch.column(3))
            rows = batch.column(0).to_numpy()
            tokens, sums, known, rare = np.zeros(n, np.int64), np.zeros((2, n)), np.zeros(n, np.int64), []
            for kind, (keys, texts) in [(WORD, _word_keys(data, offsets)), *((STRING, part) for part in _byte_strings(data, offsets, context))]:
                table, values, learned = hot.value[kind]
                found, owner = np.unique(keys, return_inverse=True)
                at = np.minimum(np.searchsorted(table, found), max(len(table) - 1, 0))
                hit = table[at] == found if len(table) else np.zeros(len(found), bool)
                value = np.zeros(len(found))
                value[hit] = values[at[hit]]
                sums[kind] += np.bincount(texts, value[owner], n)
                if kind == WORD:
                    tokens += np.bincount(texts, minlength=n)
                    is_known = np.zeros(len(found), bool)
                    is_known[hit] = learned[at[hit]]
                    known += np.bincount(texts[is_known[owner]], minlength=n)
                cold = ~hit[owner]
                pairs, times = np.unique(texts[cold] * len(found) + owner[cold], return_counts=True)
                rare.append((kind, rows[pairs // max(len(found), 1)], found[pairs % max(len(found), 1)].view(np.int64), times))
            nothing = lambda size, kind: pa.nulls(size, kind)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.full(n, TEXT, np.int32)), batch.column(0), pa.array(np.ones(n, np.int64)), batch.column(1), batch.column(2),
                 pa.array(tokens), pa.array(known), pa.array(sums[WORD]), pa.array(sums[STRING])],
                _NAMES,
            )
            for kind, row, key, times in rare:
                size = len(row)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row), pa.array(np.full(size, kind, np.int32)), pa.array(key), pa.array(times), nothing(size, pa.int64()), nothing(size, pa.bool_()),
                     *(nothing(size, pa.int64()) for _ in range(2)), *(nothing(size, pa.float64()) for _ in range(2))],
                    _NAMES,
                )

    return score


_NAMES = [field.split()[0] for field in _SCORED.split(", ")]


def text_scores(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", context_bytes: int = CONTEXT_BYTES, hot_keys: int = HOT_KEYS
) -> DataFrame:
    """Log10 probabilities of all texts, learned from the rows where ``held_out`` is not true.

    ASCII letters count as lower case in both models.  Words are runs of
    characters other than ASCII white space, and every text has one end, which
    counts as a word and as a symbol.  Returns for each row:

    * ``id_col`` and ``held_out``
    * ``n_tokens``, ``n_known``: words with the end, and how many of them were learned
    * ``train_tokens``: words and ends learned from, the same in every row
    * ``base_score``: the word model, ``(c + 1) / (N + V + 1)`` for a word met ``c`` times among ``N`` of ``V`` kinds
    * ``score``: the byte model, with up to ``context_bytes`` (2 to 7) bytes of context

    A null text is empty.  Repeated rows and ids are scored as often as they
    come, further columns do no harm, and an empty table gives no rows.  With
    nothing to learn from, every word is as probable as any other.
    """
    if not 2 <= context_bytes <= 7:
        raise ValueError("context_bytes must be from 2 to 7")
    spark: SparkSession = docs.sparkSession
    apart = F.coalesce(held_out, F.lit(False)).alias("held_out")
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), apart, F.col(text_col).cast("string").alias("text"))

    met = texts.select("held_out", "text").mapInArrow(_counted(context_bytes), _COUNTS)
    counts = saved(met.groupBy("kind", "key").agg(F.sum("learned").alias("learned"), F.sum("met").alias("met")), "text-counts")
    learned, kinds = counts.where(F.col("kind") == WORD).agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count_if(F.col("learned") > 0)).first()
    hot_from = _hot_from(counts, hot_keys)

    strings = counts.where(F.col("kind") == STRING)
    short = np.zeros((256, 256))
    triples = strings.where("learned > 0").select(F.col("key").bitwiseAND(0xFFFFFF).alias("triple")).distinct()
    ends = triples.groupBy(F.col("triple").bitwiseAND(0xFFFF).alias("pair")).agg(F.count(F.lit(1)).alias("n"))
    for row in ends.collect():
        short[row["pair"] >> 8, row["pair"] & 0xFF] = row["n"]
    pair = F.shiftright("key", 8).bitwiseAND(0xFFFF)
    word_value = F.log10((F.col("learned") + 1) / F.lit(float(learned + kinds + 1)))
    values = strings.groupBy(pair.alias("pair")).applyInArrow(_string_values(spark.sparkContext.broadcast(short), context_bytes), _COUNTS + ", value double")
    values = values.unionByName(counts.where(F.col("kind") == WORD).withColumn("value", word_value))
    least = F.when(F.col("kind") == WORD, F.lit(hot_from[WORD])).otherwise(F.lit(hot_from[STRING]))
    values = saved(values.withColumn("hot", F.col("met") >= least), "text-values")

    hot = spark.sparkContext.broadcast({kind: _hot(values, kind) for kind in (WORD, STRING)})
    rows = texts.mapInArrow(_added_up(hot, context_bytes), _SCORED)
    rare = values.where("not hot").select("kind", "key", "value", "learned")
    joined = rows.join(rare, ["kind", "key"], "left")
    of_kind = lambda kind, value: F.when(F.col("kind") == kind, F.col("times") * value).otherwise(0)
    added = lambda name, kind, value: F.sum(F.coalesce(name, F.lit(0)) + of_kind(kind, value)).alias(name)
    scored = joined.groupBy("row").agg(
        F.max("id").alias(id_col), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        added("n_known", WORD, (F.col("learned") > 0).cast("long")),
        added("base_score", WORD, F.col("value")), added("score", STRING, F.col("value")),
    )
    return scored.select(id_col, "held_out", "n_tokens", "n_known", F.lit(learned).cast("long").alias("train_tokens"), "base_score", "score")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all ``documents``; those whose id has a checksum of 2 modulo 7 are held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return text_scores(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
