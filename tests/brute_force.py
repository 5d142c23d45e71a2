"""Plain-Python statements of the library's rules, for checking Spark results on small tables.

Each function restates one rule directly (row by row, with dicts and sorted
lists) so that the tests can compare the distributed plans against it.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections import defaultdict

MATCH_KEYS = ("title", "pubDate", "enumerationChronology")


def decode(content: bytes | None) -> str | None:
    """UTF-8 text without one leading byte-order mark, or None when not UTF-8."""
    if content is None:
        return None
    try:
        text = bytes(content).decode("utf-8")
    except UnicodeDecodeError:
        return None
    return text[1:] if text.startswith("\ufeff") else text


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def first_object(text: str | None) -> dict | None:
    """The JSON object that makes up the text or its first line, else None."""
    for candidate in [] if text is None else [text, text.split("\n")[0]]:
        try:
            value = json.loads(candidate.strip(" \t\r\n"), parse_constant=_no_constant)
        except ValueError:
            continue
        return value if isinstance(value, dict) else None
    return None


def as_text(value):
    """A JSON value read into a text field: strings as they are, anything else as JSON text."""
    if value is None or isinstance(value, str):
        return value
    return json.dumps(value, separators=(",", ":"), ensure_ascii=False)


def as_text_array(value):
    """A JSON value read into a text-array field: None unless it is an array."""
    if not isinstance(value, list):
        return None
    return [as_text(v) for v in value]


def document(content: bytes | None, fields=("volumeIdentifier", *MATCH_KEYS)) -> dict | None:
    """The parsed text fields of a usable document, or None when it is not usable."""
    obj = first_object(decode(content))
    if obj is None or not isinstance(obj.get("volumeIdentifier"), str):
        return None
    out = {}
    for f in fields:
        out[f] = as_text_array(obj.get(f)) if f in ("names", "isbn", "genre", "oclc") else as_text(obj.get(f))
    return out


def usable_documents(rows, fields=("volumeIdentifier", *MATCH_KEYS)) -> list[dict]:
    """Parsed documents of ``(path, content)`` rows, each with its path."""
    out = []
    for path, content in rows:
        doc = document(content, fields)
        if doc is not None:
            out.append({"path": path, **doc})
    return out


def groups(docs, keys=MATCH_KEYS, id_field="volumeIdentifier") -> dict:
    """Key tuple -> sorted member IDs (repeats kept)."""
    out = defaultdict(list)
    for d in docs:
        out[tuple(d[k] for k in keys)].append(d[id_field])
    return {k: sorted(v) for k, v in out.items()}


VALID_ID = re.compile(r"\A[^./]+\.[^\r\n]+\Z")
RESERVED = set('"*+,<=>?\\^|')


def is_valid_id(value) -> bool:
    return value is not None and VALID_ID.match(value) is not None and not value.endswith("\n")


def pairtree_path(value: str) -> str:
    namespace, local = value.split(".", 1)
    clean = ""
    for byte in local.encode("utf-8"):
        ch = chr(byte)
        if 0x21 <= byte <= 0x7E and ch not in RESERVED:
            clean += ch
        else:
            clean += "^" + format(byte, "02x")
    clean = clean.translate(str.maketrans("/:.", "=+,"))
    pairs = "/".join(clean[i : i + 2] for i in range(0, len(clean), 2))
    return f"{namespace}/pairtree_root/{pairs}/{clean}/{clean}.json"


def oclc_values(oclc):
    """Candidate values of a legacy catalogue-number text, or None for an invalid array."""
    if oclc is None:
        return None
    if oclc.startswith("["):
        try:
            parsed = json.loads(oclc)
        except ValueError:
            return None
        if not isinstance(parsed, list):
            return None
        return [v for v in parsed if isinstance(v, str)]
    if oclc == "":
        return []
    return [oclc]


def oclc_number(value: str):
    """Longest all-digit suffix starting with 1-9, when at least two characters long."""
    best = None
    for i in range(len(value)):
        suffix = value[i:]
        if suffix.isascii() and suffix.isdigit() and suffix[0] != "0":
            best = suffix
            break
    return best if best is not None and len(best) >= 2 else None


def tidy(value):
    if value is None:
        return None
    lowered = unicodedata.normalize("NFC", value).lower()
    return re.sub(r"\s+", " ", lowered).strip(" ")


def grams(form: str, size: int = 3) -> set:
    if len(form) < size:
        return {form}
    return {form[i : i + size] for i in range(len(form) - size + 1)}


def store_winners(store_rows, update_rows, until=None) -> dict:
    """path -> (modified, content) of the winning upsert after all changes (optionally up to ``until``)."""
    best = {}
    versions = [(p, "upsert", m, c) for p, m, c in store_rows] + list(update_rows)
    for path, op, modified, content in versions:
        if until is not None and modified > until:
            continue
        # A missing content orders below any bytes, as a null does in Spark.
        key = (modified, op == "delete", content is not None, bytes(content) if content is not None else b"")
        if path not in best or key > best[path][0]:
            best[path] = (key, op, modified, content)
    return {p: (v[2], None if v[3] is None else bytes(v[3])) for p, v in best.items() if v[1] == "upsert"}


def components(nodes, links) -> dict:
    """node -> smallest node of its connected component (union-find)."""
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}
