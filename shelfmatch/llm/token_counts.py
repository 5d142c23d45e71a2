"""Token counts of a unigram tokenizer without producing its tokens.

A unigram tokenizer splits a word into the pieces with the highest total score.
The Aho-Corasick automaton of the vocabulary lists every piece that occurs in a
word in one pass; the Viterbi step keeps, for each position, the best score and
the number of pieces that reach it, and no back pointers.

Ties and unknown characters follow the public ``tokenizers`` Unigram model:

* of equally good ways to reach a position, the one whose last piece starts first wins;
* a character without a piece of its own length costs the lowest score minus ten;
* neighbouring unknown characters count as one token.
"""

from __future__ import annotations

import math
import os
import re
from collections.abc import Iterator, Sequence
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.word_table import WordTable
from shelfmatch.llm.words import small_batches

WORD_START = "▁"
_UNKNOWN_PENALTY = 10.0
# The characters with the Unicode property White_Space.
_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
_MARKED = re.compile(f"{WORD_START}[^{WORD_START}]*")


def load_vocabulary(path: str) -> list[tuple[str, float]]:
    """Pieces of a SentencePiece file with log-probabilities, the unknown piece first.

    The file orders pieces by how early they were merged, so how often each
    occurs is estimated from its place by Zipf's law.  Control and byte pieces
    never match text and are left out.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [
        model.id_to_piece(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))
    ]
    return [("<unk>", 0.0), *((piece, -math.log(place + 2.0)) for place, piece in enumerate(normal))]


class PieceCounter:
    """Counts the pieces of words under a vocabulary whose first entry is the unknown piece."""

    def __init__(self, vocabulary: Sequence[tuple[str, float]]):
        self._unknown = min(score for _, score in vocabulary) - _UNKNOWN_PENALTY
        self._pieces = ahocorasick.Automaton()
        for piece, score in vocabulary:
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()

    def count(self, word: str) -> int:
        """The number of tokens of one word, its start mark included in ``word``."""
        best, pieces, unknown = [0.0], [0], [False]
        top, count, single = -math.inf, 0, False

        def close() -> None:
            """Settle the next position from the best match ending there, or as an unknown character."""
            nonlocal top, single
            other = best[-1] + self._unknown
            if single or top >= other:
                best.append(top)
                pieces.append(count)
                unknown.append(False)
            else:
                best.append(other)
                pieces.append(pieces[-1] + (not unknown[-1]))
                unknown.append(True)
            top, single = -math.inf, False

        # Matches come by their last character, the longest first.
        for end, (length, score) in self._pieces.iter(word):
            while len(best) <= end:
                close()
            total = best[end + 1 - length] + score
            if total > top:
                top, count = total, pieces[end + 1 - length] + 1
            single |= length == 1
        while len(best) <= len(word):
            close()
        return pieces[-1]

    def count_words(self, found: list[str]) -> list[tuple[int]]:
        """Counts of white-space separated words; Unicode spaces and start marks inside them separate too."""
        counts = []
        for word in found:
            parts = [p if p[0] == WORD_START else WORD_START + p for p in _SPACE.split(word) if p]
            counts.append((sum(self.count(piece) for part in parts for piece in _MARKED.findall(part)),))
        return counts


@cache
def _word_counts(vocabulary_path: str) -> WordTable:
    """One table for all tasks of a worker process."""
    return WordTable(PieceCounter(load_vocabulary(vocabulary_path)).count_words)


def _counts(vocabulary_path: str):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _word_counts(vocabulary_path)
        for batch in small_batches(batches):
            values, offsets = table.encode(batch.column(1))
            total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
            columns = [batch.column(0), pa.array(np.diff(offsets)), pa.array(total[offsets[1:]] - total[offsets[:-1]])]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_tokens"])

    return count


def token_counts(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_words`` and ``n_tokens``, both 0 for a null or empty text.

    ``vocabulary_path`` names a SentencePiece file that every executor can
    read.  Repeated rows are counted each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_counts(vocabulary_path), "id long, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all ``documents``; the vocabulary lies in ``TOKENIZER_DIR`` unless a folder is given."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_counts(spark.read.parquet(f"{folder}/documents.parquet"), path)
