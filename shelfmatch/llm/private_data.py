"""Personal data in texts: fixed forms by pattern, other private numbers by a sequence tagger.

E-mail addresses, IP addresses, card numbers and international phone numbers
have forms that patterns and checksums settle.  Other private numbers (local
phone numbers, identity and account numbers, dates of birth) are told from
ordinary ones by their surroundings, which a linear-chain conditional random
field judges.  It sees every word with a digit outside the pattern matches, with
the words around it; no other word can be part of such a number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmatch.llm.number_tagger import OTHER, NumberTagger
from shelfmatch.llm.words import small_batches

PATTERN_KINDS = ("email", "ip", "card", "phone")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive repeats keep long runs of digits linear; a shorter match could not succeed where these fail.
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SPACE = re.compile(r"\s")

# Words before and after a number that the tagger looks at, and characters searched for them.
_BEFORE, _AFTER, _NEAR_CHARS = 3, 3, 120
_LINES_AT_ONCE = 2048

Span = tuple[str, int, int]


def _emails(text: str) -> Iterator[Span]:
    floor, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > floor and _LOCAL.match(text[start - 1]):
            start -= 1
        if start < at and (domain := _DOMAIN.match(text, at + 1)):
            yield "email", start, domain.end()
            floor = domain.end()
        at = text.find("@", max(at + 1, floor))


def luhn(digits: str) -> bool:
    """Whether a digit string passes the checksum of payment cards."""
    total = sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Addresses, cards and phone numbers by kind and place; matches of one kind do not overlap."""
    found = list(_emails(text))
    if not _DIGIT.search(text):
        return found
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.groups()):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    for m in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, m[0])) <= 15:
            found.append(("phone", *m.span()))
    return found


def _number_lines(text: str, taken: list[Span]) -> Iterator[tuple[list[str], list[tuple[int, int] | None]]]:
    """Stretches of words around digits, with the place of each word that may be private."""
    covered = sorted((s, e) for _, s, e in taken)
    at = next_taken = 0
    words: list[str] = []
    places: list[tuple[int, int] | None] = []
    last = -1
    while digit := _DIGIT.search(text, at):
        start, end = digit.start(), _SPACE.search(text, digit.end())
        while start > max(at, 0) and not text[start - 1].isspace():
            start -= 1
        end = end.start() if end else len(text)
        while next_taken < len(covered) and covered[next_taken][1] <= start:
            next_taken += 1
        free = next_taken == len(covered) or covered[next_taken][0] >= end
        between = text[last:start].split() if last >= 0 and start - last <= _NEAR_CHARS else None
        if between is None or len(between) > _BEFORE:
            if words:
                yield words + text[last : last + _NEAR_CHARS].split()[:_AFTER], places
            between, words, places = text[max(0, start - _NEAR_CHARS) : start].split()[-_BEFORE:], [], []
        words += [*between, text[start:end]]
        places += [None] * len(between) + [(start, end) if free else None]
        at = last = end
    if words:
        yield words + text[last : last + _NEAR_CHARS].split()[:_AFTER], places


def _tagged_spans(texts: list[str], taken: list[list[Span]], tagger: NumberTagger) -> None:
    """Add the spans of private numbers to those already found; neighbouring words of a kind are one span.

    A span with fewer digits than any example of its kind has is dropped.
    """
    lines, owners = [], []

    def settle() -> None:
        for (number, places), kinds in zip(owners, tagger.tag(lines), strict=True):
            previous, before = None, len(taken[number])
            for place, kind in zip(places, kinds, strict=False):
                if place is None or kind == OTHER:
                    previous = None
                    continue
                text = texts[number]
                start, end = place
                while end > start and text[end - 1] in ".,;:!?\"')":
                    end -= 1
                if previous == kind:
                    start = taken[number].pop()[1]
                taken[number].append((kind, start, end))
                previous = kind
            enough = [s for s in taken[number][before:] if sum(map(str.isdigit, texts[number][s[1] : s[2]])) >= tagger.fewest_digits[s[0]]]
            taken[number][before:] = enough
        lines.clear()
        owners.clear()

    for number, text in enumerate(texts):
        for words, places in _number_lines(text, taken[number]):
            if any(places):
                lines.append(words)
                owners.append((number, places))
            if len(lines) >= _LINES_AT_ONCE:
                settle()
    settle()


def _find(tagger: NumberTagger):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            spans = [pattern_spans(t) for t in texts]
            _tagged_spans(texts, spans, tagger)
            order = {kind: i for i, kind in enumerate((*PATTERN_KINDS, *tagger.kinds))}
            rows = [[{"kind": k, "start": s, "end": e} for k, s, e in sorted(x, key=lambda x: (order[x[0]], x[1]))] for x in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["id", "spans"])

    return find


_SPANS = "spans array<struct<kind: string, start: long, end: long>>"


def private_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col`` and ``spans``, an array of kind, start and end in code points, end exclusive.

    Spans are ordered by kind, patterns first, then by start.  Null and empty
    texts have none.  Repeated rows give a row each; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(_find(NumberTagger()), f"id long, {_SPANS}").withColumnRenamed("id", id_col)


def _mask(tagger: NumberTagger, column: int):
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, column):
            texts = batch.column(column).to_pylist()
            spans = [pattern_spans(t or "") for t in texts]
            _tagged_spans([t or "" for t in texts], spans, tagger)
            changed = [masked(t, s) if s else t for t, s in zip(texts, spans, strict=True)]
            yield batch.set_column(column, batch.schema.field(column), pa.array(changed, batch.schema.field(column).type))

    return mask


def masked(text: str, spans: list[Span]) -> str:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= at:
            parts += [text[at:start], f"<{kind.upper()}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def mask_private_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced by markers such as ``<EMAIL>``; other texts and nulls stay."""
    return docs.mapInArrow(_mask(NumberTagger(), docs.columns.index(text_col)), docs.schema)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_data_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all ``documents``: counts of the pattern kinds, their checksum, and all spans."""
    found = private_spans(spark.read.parquet(f"{folder}/documents.parquet"))
    spans = F.col("spans")
    of = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    patterns = F.filter(spans, lambda s: s["kind"].isin(*PATTERN_KINDS))
    return found.select("doc_id", *map(of, PATTERN_KINDS), F.sha2(_listed(patterns), 256).alias("base_sha256"), _listed(spans).alias("spans"))
