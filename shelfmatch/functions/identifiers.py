"""Volume IDs and their pairtree paths, as Column expressions.

A volume ID is ``<namespace>.<local id>``, split at the first dot.  It is
valid when the namespace is one or more characters other than dot and slash
and the local ID is one or more characters other than carriage return and
line feed.  The rule keeps every path under the tree root.

The metadata file of a valid ID lives at
``<namespace>/pairtree_root/<pairs>/<clean>/<clean>.json`` where ``clean``
is the local ID with every UTF-8 byte outside 0x21-0x7E, or one of the
reserved characters, written as ``^`` and two lowercase hex digits, then
``/`` replaced by ``=``, ``:`` by ``+`` and ``.`` by ``,``; ``pairs`` is
``clean`` cut into two-character directories (the last may have one).

Everything is built from Spark's string and array functions, so the path is
computed in the JVM without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The whole value: a namespace without dots or slashes, a dot, then a local ID
# without carriage returns or line feeds.
VALID_ID_PATTERN = r"\A[^./]+\.[^\r\n]+\z"

# Characters inside 0x21-0x7E that the pairtree cleaning still escapes.
PAIRTREE_RESERVED = '"*+,<=>?\\^|'

# Single-character substitutions applied after escaping.
PAIRTREE_FROM = "/:."
PAIRTREE_TO = "=+,"

_RESERVED_HEX = [format(ord(c), "02X") for c in PAIRTREE_RESERVED]

# A local ID made only of characters that pairtree cleaning keeps as they are.
PLAIN_LOCAL_PATTERN = r'\A[\x21-\x7E&&[^"*+,<=>?\\^|]]*\z'


def is_valid_id(value: Column) -> Column:
    """True when ``value`` is a well-formed volume ID; false (never null) otherwise."""
    return F.coalesce(value.rlike(VALID_ID_PATTERN), F.lit(False))


def id_namespace(value: Column) -> Column:
    """The part of a valid ID before its first dot, else null."""
    return F.when(is_valid_id(value), F.substring_index(value, ".", 1))


def id_local(value: Column) -> Column:
    """The part of a valid ID after its first dot, else null."""
    return F.when(is_valid_id(value), value.substr(F.instr(value, ".") + 1, F.length(value)))


def pairtree_clean(local_id: Column) -> Column:
    """The cleaned form of a local ID, used for directory and file names.

    Most IDs need no escaping and take the single ``translate``; only the
    others are cut into UTF-8 bytes, whose per-byte lambda is interpreted
    rather than compiled.
    """
    return F.when(
        local_id.rlike(PLAIN_LOCAL_PATTERN), F.translate(local_id, PAIRTREE_FROM, PAIRTREE_TO)
    ).otherwise(_escaped_clean(local_id))


def _escaped_clean(local_id: Column) -> Column:
    byte_hex = F.regexp_extract_all(F.hex(F.encode(local_id, "UTF-8")), F.lit("(..)"), 1)
    escaped = F.transform(
        byte_hex,
        lambda h: F.when(
            (h >= F.lit("21")) & (h <= F.lit("7E")) & ~h.isin(_RESERVED_HEX),
            F.chr(F.conv(h, 16, 10).cast("bigint")),
        ).otherwise(F.concat(F.lit("^"), F.lower(h))),
    )
    return F.translate(F.array_join(escaped, ""), PAIRTREE_FROM, PAIRTREE_TO)


def pairtree_path(namespace: Column, local_id: Column) -> Column:
    """Relative path of the metadata file for an ID with this namespace and local ID."""
    clean = pairtree_clean(local_id)
    pairs = F.array_join(F.regexp_extract_all(clean, F.lit("(..?)"), 1), "/")
    return F.concat(namespace, F.lit("/pairtree_root/"), pairs, F.lit("/"), clean, F.lit("/"), clean, F.lit(".json"))


def id_path(value: Column) -> Column:
    """Relative metadata path for a raw ID value; null when the ID is not valid."""
    namespace = F.substring_index(value, ".", 1)
    local = value.substr(F.instr(value, ".") + 1, F.length(value))
    return F.when(is_valid_id(value), pairtree_path(namespace, local))
