"""Decoding and parsing of raw metadata documents.

A metadata document is the bytes of one JSON file.  It is usable when the
bytes are valid UTF-8 and, after one leading byte-order mark is dropped, the
text or its first line is one whole JSON object carrying a ``volumeIdentifier``.
Everything here is a Spark Column expression, so decoding and parsing run in the JVM
next to the scan, with no Python on the executors.

Parsing uses ``from_json`` with a fixed schema, which gives the rules the
duplicate match relies on:

* field names are case-sensitive (``Title`` is not ``title``);
* a number, array or object in a text field yields its JSON text;
* a text field in an array field, a non-boolean in a boolean field, and
  similar mismatches yield null for that field only;
* of several objects on separate lines the first one counts, but nothing may
  follow an object on its own line;
* unknown fields are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

BYTE_ORDER_MARK = "\ufeff"

_TEXT_ARRAY = T.ArrayType(T.StringType())

# The 28 fields of a volume metadata document and their types, in the order
# they appear in the document schema.  dateCreated is read as text and turned
# into a date by ``date_created`` so that only yyyy-mm-dd values are accepted.
FULL_DOCUMENT_FIELDS: dict[str, T.DataType] = {
    "accessProfile": T.StringType(),
    "bibliographicFormat": T.StringType(),
    "classification": T.StructType(
        [T.StructField("ddc", _TEXT_ARRAY), T.StructField("lcc", _TEXT_ARRAY)]
    ),
    "dateCreated": T.StringType(),
    "enumerationChronology": T.StringType(),
    "genre": _TEXT_ARRAY,
    "governmentDocument": T.BooleanType(),
    "handleUrl": T.StringType(),
    "recordNumber": T.StringType(),
    "bibUrl": T.StringType(),
    "imprint": T.StringType(),
    "isbn": _TEXT_ARRAY,
    "issn": _TEXT_ARRAY,
    "issuance": T.StringType(),
    "language": T.StringType(),
    "lastUpdateDate": T.StringType(),
    "lccn": _TEXT_ARRAY,
    "names": _TEXT_ARRAY,
    "oclc": _TEXT_ARRAY,
    "pubDate": T.StringType(),
    "pubPlace": T.StringType(),
    "rightsAttributes": T.StringType(),
    "schemaVersion": T.StringType(),
    "sourceInstitution": T.StringType(),
    "sourceInstitutionRecordNumber": T.StringType(),
    "title": T.StringType(),
    "typeOfResource": T.StringType(),
    "volumeIdentifier": T.StringType(),
}

# The default duplicate match key.
MATCH_KEYS = ("title", "pubDate", "enumerationChronology")

# Fields the default match needs; ``names`` is parsed for reports but never matched.
MATCH_FIELDS = ("volumeIdentifier", "title", "names", "pubDate", "enumerationChronology")


# Quotes and numbers must be those of JSON itself.
_END_MARK = "__end_of_document"
_STRICT_JSON = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def document_schema(fields: Iterable[str]) -> T.StructType:
    """A narrow parse schema holding only ``fields`` (plus the volume ID).

    Parsing only what a query needs keeps ``from_json`` cheap: unknown and
    unrequested fields are skipped by the parser instead of being built.
    """
    wanted = ["volumeIdentifier"] + [f for f in fields if f != "volumeIdentifier"]
    unknown = [f for f in wanted if f not in FULL_DOCUMENT_FIELDS]
    if unknown:
        raise ValueError(f"not document fields: {unknown}")
    types = FULL_DOCUMENT_FIELDS | {"volumeIdentifier": T.VariantType()}
    return T.StructType([T.StructField(f, types[f]) for f in wanted])


def decoded_text(content: Column) -> Column:
    """UTF-8 text of ``content`` bytes without one leading byte-order mark.

    Null when the bytes are not valid UTF-8.  Runs in the JVM: the cast
    reinterprets the bytes, ``is_valid_utf8`` checks them without throwing.
    """
    text = content.cast("string")
    return F.when(F.is_valid_utf8(text), strip_byte_order_mark(text))


def strip_byte_order_mark(text: Column) -> Column:
    """``text`` without one leading byte-order mark."""
    return F.when(text.startswith(BYTE_ORDER_MARK), text.substr(F.lit(2), F.length(text))).otherwise(text)


def parsed_document(text: Column, fields: Iterable[str]) -> Column:
    """The struct of ``fields`` parsed from a JSON document ``text``; see ``_volume_id`` for the ID.

    Null unless the text, or else its first line, is one whole JSON object.
    The first line is parsed on its own only where the text is not one.
    ``from_json`` ignores what follows an object.  As the first of two array
    elements the object must end where the text does, or the second, an end
    mark, is not found in its place; so one parse checks and reads a document.

    The ID leaves here as text.  Spark takes a variant column for 2 KB a row, and
    a step that drops one for twenty times smaller than it is: small enough to
    broadcast a store of millions of documents.
    """
    schema = document_schema(fields).add(_END_MARK, T.BooleanType())
    ends = lambda a: (F.size(a) == 2) & F.get(a, F.lit(1))[_END_MARK]

    def only_object(t: Column) -> Column:
        listed = F.from_json(F.concat(F.lit("["), t, F.lit(f',{{"{_END_MARK}":true}}]')), T.ArrayType(schema), _STRICT_JSON)
        return F.get(F.get(F.filter(F.array(listed), ends), F.lit(0)), F.lit(0))

    candidates = F.array(text, F.when(text.contains("\n"), F.substring_index(text, "\n", 1)))
    return F.aggregate(
        candidates,
        F.lit(None).cast(schema),
        lambda found, t: F.coalesce(found, only_object(t)),
        lambda found: found.withField("volumeIdentifier", _volume_id(found["volumeIdentifier"])).dropFields(_END_MARK),
    )


def _volume_id(parsed: Column) -> Column:
    """The parsed ``volumeIdentifier`` when the document gives it as text, else null."""
    return F.when(F.schema_of_variant(parsed) == "STRING", F.try_variant_get(parsed, "$", "string"))


def date_created(raw: Column) -> Column:
    """A document's dateCreated as a DATE when it is a valid yyyy-mm-dd text, else null."""
    return F.when(
        raw.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_date(raw, "yyyy-MM-dd")
    )
