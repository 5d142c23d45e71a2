"""From stored document bytes to typed metadata rows.

``classified_documents`` is the one place where raw documents are decoded
and parsed.  It keeps every input row and tags it with a ``reason``: null
for a usable document, ``decode`` for bytes that are not UTF-8 and
``parse`` for text that is not a JSON object with a volume ID.  Usable
documents and the quarantine are two filters of that one result.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.documents import (
    FULL_DOCUMENT_FIELDS,
    MATCH_FIELDS,
    date_created,
    decoded_text,
    parsed_document,
    strip_byte_order_mark,
)

REASON_DECODE = "decode"
REASON_PARSE = "parse"


def classified_documents(
    docs: DataFrame,
    fields: Iterable[str] = MATCH_FIELDS,
    keep: Sequence[str] = ("path",),
    content: str = "content",
    text_input: bool = False,
) -> DataFrame:
    """Every row of ``docs`` with its parsed ``fields`` and a failure ``reason``.

    ``content`` holds the document bytes (or, with ``text_input``, text that
    is already decoded).  The parsed struct is expanded in a Generate node
    (``inline`` of a one-element array) so that filters on the parsed
    fields stay above it: Catalyst would otherwise copy ``from_json`` into
    the pushed-down filter and parse every document twice.
    """
    fields = list(dict.fromkeys(["volumeIdentifier", *fields]))
    raw = F.col(content)
    text = strip_byte_order_mark(raw.cast("string")) if text_input else decoded_text(raw)
    with_text = docs.select(*keep, text.alias("__text"))
    parsed = with_text.select(
        *keep,
        F.col("__text").isNull().alias("__undecodable"),
        F.inline(F.array(parsed_document(F.col("__text"), fields))),
    )
    reason = (
        F.when(F.col("__undecodable"), F.lit(REASON_DECODE))
        .when(F.col("volumeIdentifier").isNull(), F.lit(REASON_PARSE))
    )
    return parsed.select(*keep, *fields, reason.alias("reason"))


def usable_documents(
    docs: DataFrame,
    fields: Iterable[str] = MATCH_FIELDS,
    keep: Sequence[str] = ("path",),
    content: str = "content",
    text_input: bool = False,
) -> DataFrame:
    """Documents that can take part in matching: ``keep`` columns plus parsed ``fields``."""
    fields = list(dict.fromkeys(["volumeIdentifier", *fields]))
    rows = classified_documents(docs, fields, keep, content, text_input)
    return rows.where(F.col("reason").isNull()).select(*keep, *fields)


def metadata_parse(store: DataFrame) -> DataFrame:
    """The five match fields of every usable stored document, with its path."""
    return usable_documents(store, MATCH_FIELDS).select("path", *MATCH_FIELDS)


def metadata_parse_full(store: DataFrame) -> DataFrame:
    """The nested, dated, boolean and list fields of every usable stored document."""
    fields = ["classification", "dateCreated", "governmentDocument", "genre", "isbn", "oclc", "lastUpdateDate"]
    docs = usable_documents(store, fields)
    return docs.select(
        "path",
        "volumeIdentifier",
        F.col("classification.ddc").alias("ddc"),
        F.col("classification.lcc").alias("lcc"),
        date_created(F.col("dateCreated")).alias("dateCreated"),
        "governmentDocument",
        "genre",
        "isbn",
        "oclc",
        "lastUpdateDate",
    )


def typed_records(docs: DataFrame, keep: Sequence[str] = ("path",)) -> DataFrame:
    """Parsed documents as typed records: the ``keep`` columns, volumeIdentifier, then the other fields."""
    fields = ["volumeIdentifier"] + [f for f in FULL_DOCUMENT_FIELDS if f != "volumeIdentifier"]
    typed: list[Column] = [
        date_created(F.col(f)).alias(f) if f == "dateCreated" else F.col(f) for f in fields
    ]
    return docs.select(*keep, *typed)


def full_metadata(store: DataFrame) -> DataFrame:
    """All 28 typed fields of every usable stored document, with its path."""
    return typed_records(usable_documents(store, list(FULL_DOCUMENT_FIELDS)))


def parse_quarantine(store: DataFrame) -> DataFrame:
    """Stored documents that cannot take part in matching: path, reason and length."""
    rows = classified_documents(store, ["volumeIdentifier"], keep=("path", "length"))
    return rows.where(F.col("reason").isNotNull()).select("path", "reason", "length")
