"""Token sequences of a fixed length with a controlled mixture of sources.

Every source is a queue of tokens.  Deficit round-robin serves the queues one
quantum at a time: each turn credits every queue with its share of the mixture,
a queue is served when its credit reaches a quantum, and what is left of the
credit carries over.  The turn that serves quantum ``i`` of a queue with share
``r`` is therefore ``(i + 1/2) / r``, so its place in the packed stream can be
worked out from the queue lengths alone.  Partitions need no common state, yet
deficits carry across windows and partitions as in one long run: any window of
the stream holds each source's share to within one quantum.  When a queue is
empty, the others keep their proportions.

The stream is cut every ``sequence_tokens`` tokens.  Only the last sequence can
be short, and every token is in exactly one piece.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfmatch.llm.word_table import WordTable
from shelfmatch.llm.words import small_batches
from shelfmatch.session import checkpoint_dir

SEQUENCE_TOKENS = 2048
QUANTUM = 512
END_OF_TEXT = 1

PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


@dataclass(frozen=True)
class Queue:
    """A source's tokens and its share of the mixture."""

    tokens: int
    share: float


def word_encoder(tokenizer: Tokenizer) -> Callable[[list[str]], Sequence[Sequence[int]]]:
    """Ids of words under a tokenizer that lower-cases, and splits at white space and between letters and other signs.

    A word of ASCII letters is one unit to such a tokenizer and goes straight to its model.
    """
    model = tokenizer.model

    def encode(found: list[str]) -> list[Sequence[int]]:
        plain = [w.isascii() and w.isalpha() for w in found]
        others = iter(tokenizer.encode_batch_fast([w for w, p in zip(found, plain, strict=True) if not p], add_special_tokens=False))
        return [[t.id for t in model.tokenize(w.lower())] if p else next(others).ids for w, p in zip(found, plain, strict=True)]

    return encode


@cache
def _word_ids(tokenizer_path: str, width: str) -> WordTable:
    """One table for all tasks of a worker process."""
    return WordTable(word_encoder(Tokenizer.from_file(tokenizer_path)), np.dtype(width), stops_apart=True)


def _tokenized(tokenizer_path: str, end_id: int, width: str):
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_ids(tokenizer_path, width)
        part, before = TaskContext.get().partitionId(), {}
        for batch in small_batches(batches, text=2):
            values, offsets = table.encode(batch.column(2))
            values = np.insert(values, offsets[1:], end_id)
            offsets = offsets + np.arange(len(offsets))
            lengths, first = np.diff(offsets), []
            for source, n in zip(batch.column(1).to_pylist(), lengths.tolist(), strict=True):
                first.append(before.get(source, 0))
                before[source] = first[-1] + n
            bounds = pa.py_buffer(offsets * values.itemsize)
            ids = pa.Array.from_buffers(pa.large_binary(), len(batch), [None, bounds, pa.py_buffer(values)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([part] * len(batch), pa.int32()), pa.array(first, pa.int64()), pa.array(lengths), ids],
                ["id", "source", "part", "first", "n", "ids"],
            )

    return tokenize


def _cut(position: np.ndarray, length: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut spans at multiples of ``step``: for each part the index of its span, its start in the span and its length."""
    first = position // step
    parts = (position + length - 1) // step - first + 1
    span = np.repeat(np.arange(len(position)), parts)
    line = (first[span] + np.arange(len(span)) - np.repeat(np.cumsum(parts) - parts, parts)) * step
    start = np.maximum(position[span], line)
    return span, start - position[span], np.minimum(position[span] + length[span], line + step) - start


def stream_positions(queues: Sequence[Queue], queue: np.ndarray, quantum: np.ndarray) -> np.ndarray:
    """Where in the packed stream each quantum begins, given by the index of its queue and its number there."""
    share = np.array([q.share for q in queues])
    turn = (quantum + 0.5) / share[queue]
    position = np.zeros(len(queue), np.int64)
    for other, (tokens, r) in enumerate((q.tokens, q.share) for q in queues):
        served = np.floor(turn * r + 0.5).astype(np.int64)
        # Division rounds: settle the count with the very turns that the other queue's quanta get.
        earlier = lambda n, r=r, other=other: ((n + 0.5) / r < turn) | (((n + 0.5) / r == turn) & (other < queue))
        for _ in range(2):
            served -= (served > 0) & ~earlier(served - 1)
            served += earlier(served)
        served = np.where(queue == other, quantum, served)
        position += np.minimum(served * QUANTUM, tokens)
    return position


def _pieces(queues: Mapping[str | None, Queue], sequence_tokens: int, width: str):
    numbers, listed = {source: i for i, source in enumerate(queues)}, list(queues.values())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc, start, n = (batch.column(i).to_numpy() for i in (0, 2, 3))
            queue = np.array([numbers[s] for s in batch.column(1).to_pylist()], np.int64)
            at, skipped, length = _cut(start, n, QUANTUM)
            place = start[at] + skipped
            stream = stream_positions(listed, queue[at], place // QUANTUM) + place % QUANTUM
            inner, more, length = _cut(stream, length, sequence_tokens)
            at, skipped, stream = at[inner], skipped[inner] + more, stream[inner] + more
            # The pieces follow one another just as the texts' ids do.
            ids = np.frombuffer(b"".join(v.as_buffer() for v in batch.column(4)), width).astype("<u4")
            bounds = np.concatenate([[0], np.cumsum(length)]) * 4
            joined = pa.Array.from_buffers(pa.large_binary(), len(length), [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
            columns = [doc[at], skipped, length, joined, n[at], stream // sequence_tokens, stream % sequence_tokens]
            names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            yield pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)

    return cut


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    mixture: Mapping[str | None, float] | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pieces of documents with their place in the packed sequences.

    Columns: ``id_col``; ``start``, the document's ids before the piece;
    ``length``; ``ids`` as little-endian unsigned 32-bit numbers; ``doc_tokens``,
    the document's ids with the end id; ``sequence_id`` and ``offset``.

    ``mixture`` gives every source's share in any unit and must name them all;
    without it each source has the share it holds of all tokens, and all run
    out together.  The queues are listed on the driver, as a mixture is: one
    small row for each source.  A null source is a queue like any other.  A null
    or empty text gives the end id alone.  Repeated rows are packed each.
    """
    checkpoint_dir(docs.sparkSession)
    width = "<u2" if Tokenizer.from_file(tokenizer_path).get_vocab_size() <= 1 << 16 else "<u4"
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"), F.col(text_col).cast("string").alias("text")
    )
    schema = "id long, source string, part int, first long, n long, ids binary"
    tokenized = texts.mapInArrow(_tokenized(tokenizer_path, end_id, width), schema).checkpoint()

    parts = tokenized.groupBy("source", "part").agg(F.sum("n").alias("tokens")).checkpoint()
    totals = {r["source"]: r["tokens"] for r in parts.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    if mixture is not None and (missing := totals.keys() - mixture.keys()):
        raise ValueError(f"the mixture gives no share for the sources {sorted(map(str, missing))}")
    shares = mixture or totals
    queues = {source: Queue(totals[source], float(shares[source])) for source in sorted(totals, key=lambda s: (s is not None, s))}

    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = parts.select(F.col("source").alias("queue"), F.col("part").alias("queue_part"), F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("begin"))
    placed = tokenized.join(begins, F.col("source").eqNullSafe(F.col("queue")) & (F.col("part") == F.col("queue_part")))
    queued = placed.select("id", "source", (F.col("begin") + F.col("first")).alias("start"), "n", "ids")
    return queued.mapInArrow(_pieces(queues, sequence_tokens, width), PIECES).withColumnRenamed("id", id_col)


def word_bpe_path(tokenizer_dir: str | None = None) -> str:
    """The lower-casing word tokenizer in ``tokenizer_dir``, or else in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens, with a checksum of each piece's ids."""
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), word_bpe_path())
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
