"""Catalogue numbers for documents that lack one, taken from the work they are copies of.

This is record linkage with learned weights.  A document is compared with works,
not with other documents: each *view*, a choice of description fields, names the
number that most known documents with the same values carry.  Up to four views
give a document up to four candidate numbers.  How far to trust a candidate
follows from what each view says about it: it names the same number, another one,
or none.

The weights of these answers are learned from a fifth of the known documents, judged by
the others: the logarithm of how much more often right candidates get an answer than
wrong ones.  The same documents set the cut-off, the lowest total at which the
numbers given still reach the wanted share of right ones.

Only counts by value and number are shuffled, one row for each document and view
meets them, and the weights come from at most 3**4 rows.  No pairs of documents
are made, so a generic title held by very many documents costs no more than others.
"""

from __future__ import annotations

import itertools
import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmatch.functions.text import tidy_key
from shelfmatch.operators.stored_numbers import numbered_documents
from shelfmatch.session import saved

DESCRIPTION = ("title", "names", "pubDate", "enumerationChronology", "language")
VIEWS = (("work", "people"), ("work", "date"), ("people", "date", "language"), ("work",))
# What a view says about a candidate: the same number, another number, or no number.
SAME, OTHER, NOTHING = "=", "x", "-"

# One known document in this many is kept back to learn the weights.
LEARNING_SHARE = 5


def _words(text: Column) -> Column:
    """Letters and digits of a tidied text, one blank between words; null when nothing is left."""
    return F.nullif(F.trim(F.regexp_replace(tidy_key(text), r"[^\p{L}\p{M}\p{N}]+", " ")), F.lit(""))


def described(docs: DataFrame) -> DataFrame:
    """``docs`` with ``views``: for each view a hash of its field values, null when a value is missing.

    The title counts up to its statement of responsibility (`` / ``), dates only
    with four digits, and names without their years.
    """
    date = F.when(F.col("pubDate").rlike(r"\A[0-9]{4}\z") & (F.col("pubDate") != "9999"), F.col("pubDate"))
    names = F.regexp_replace(F.array_join(F.array_sort("names"), " "), "[0-9]+", " ")
    parts = docs.withColumns(
        {"__work": _words(F.regexp_extract("title", r"(?s)\A(.+?)(?: /.*)?\z", 1)), "__people": _words(names), "__date": date, "__language": F.col("language")}
    )
    keys = []
    for number, fields in enumerate(VIEWS):
        values = [F.col(f"__{f}") for f in fields]
        keys.append(F.when(~F.greatest(*[v.isNull() for v in values], F.lit(False)), F.xxhash64(F.lit(number), *values)))
    return parts.select(*docs.columns, F.array(*keys).alias("views"))


def _works(known: DataFrame) -> DataFrame:
    """For each value of a view the number that most of its documents carry: ``(key, number)``."""
    rows = known.select(F.explode("views").alias("key"), "numbers").where("key is not null")
    votes = rows.select("key", F.explode("numbers").alias("number")).groupBy("key", "number").agg(F.count("*").alias("votes"))
    return votes.groupBy("key").agg(F.max_by("number", F.struct("votes", "number")).alias("number"))


def _candidates(docs: DataFrame, works: DataFrame) -> DataFrame:
    """Every document with each number some view names, and ``answers``, one sign for each view."""
    rows = docs.select("path", F.posexplode("views").alias("view", "key")).where("key is not null")
    named = rows.join(works, "key")
    by_view = [F.max(F.when(F.col("view") == v, F.col("number"))) for v in range(len(VIEWS))]
    found = named.groupBy("path").agg(F.array(*by_view).alias("named"))
    candidates = found.select("path", "named", F.explode(F.array_distinct(F.array_compact("named"))).alias("number"))
    answer = lambda n: F.when(n.isNull(), NOTHING).when(n == F.col("number"), SAME).otherwise(OTHER)
    return candidates.select("path", "number", F.array_join(F.transform("named", answer), "").alias("answers"))


def answer_weights(seen: dict[tuple[str, bool], int]) -> dict[str, float]:
    """The weight of every combination of answers, from how often right and wrong candidates got each.

    Views count as independent; half an occurrence is added to every answer.
    """
    counts: dict[tuple[int, str, bool], int] = defaultdict(int)
    totals: dict[bool, int] = defaultdict(int)
    for (answers, right), n in seen.items():
        totals[right] += n
        for view, answer in enumerate(answers):
            counts[view, answer, right] += n
    share = lambda view, answer, right: (counts[view, answer, right] + 0.5) / (totals[right] + 1.5)
    return {
        "".join(answers): round(sum(math.log2(share(v, a, True) / share(v, a, False)) for v, a in enumerate(answers)), 6)
        for answers in itertools.product((SAME, OTHER, NOTHING), repeat=len(VIEWS))
    }


def lowest_cut(found: dict[float, tuple[int, int]], wanted: float) -> float:
    """The lowest weight from which on the share of right numbers is still at least ``wanted``.

    ``found`` has the documents and the right ones among them for each weight.
    """
    cut, given, right = math.inf, 0, 0
    for weight in sorted(found, reverse=True):
        given, right = given + found[weight][0], right + found[weight][1]
        if right >= wanted * given:
            cut = weight
    return cut


def _best(candidates: DataFrame, weights: dict[str, float]) -> DataFrame:
    """For every document its candidate of the highest weight: ``(path, number, weight)``."""
    table = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    weighed = candidates.withColumn("weight", table[F.col("answers")])
    return weighed.groupBy("path").agg(F.max(F.struct("weight", "number")).alias("best")).select("path", "best.number", "best.weight")


def assign_numbers(store: DataFrame, held_out: Column, wanted: float = 0.95) -> DataFrame:
    """Numbers for the documents without one and for those held out.

    Returns ``path``, ``volumeIdentifier``, ``held_out``, ``number``, ``correct``
    and ``findable``.  ``held_out`` is a condition on the store's columns ``path``
    and ``length``; nothing is learned from the numbers of these documents.
    ``number`` is null where no number reaches the cut-off, which aims at a share
    of ``wanted`` right ones.  ``correct`` tells whether a document carries the
    number given, ``findable`` whether it shares one with a known document; both
    are false for documents without numbers.
    """
    docs = numbered_documents(store, DESCRIPTION, keep=("path", "length"))
    numbered = F.size("numbers") > 0
    docs = described(docs.withColumn("held_out", held_out & numbered))
    docs = saved(docs.select("path", "volumeIdentifier", "numbers", "held_out", "views"), "descriptions")
    known = docs.where(numbered & ~F.col("held_out"))

    learning = F.pmod(F.xxhash64("path"), F.lit(LEARNING_SHARE)) == 0
    judged = _candidates(known.where(learning), _works(known.where(~learning)))
    is_right = F.array_contains("numbers", F.col("number")).alias("right")
    judged = saved(judged.join(known.select("path", "numbers"), "path").select("path", "number", "answers", is_right), "judged-numbers")
    weights = answer_weights({(r["answers"], r["right"]): r["count"] for r in judged.groupBy("answers", "right").count().collect()})
    best = _best(judged, weights).join(judged.select("path", "number", "right"), ["path", "number"])
    by_weight = best.groupBy("weight").agg(F.count("*").alias("given"), F.count_if("right").alias("right"))
    cut = lowest_cut({r["weight"]: (r["given"], r["right"]) for r in by_weight.collect()}, wanted)

    asked = docs.where(~numbered | F.col("held_out"))
    given = _best(_candidates(asked, _works(known)), weights).where(F.col("weight") >= cut)
    taken = known.select(F.explode("numbers").alias("own")).distinct()
    shared = docs.where("held_out").select("path", F.explode("numbers").alias("own")).join(taken, "own", "left_semi")
    shared = shared.select("path", F.lit(True).alias("findable")).distinct()
    joined = asked.join(given.select("path", "number"), "path", "left").join(shared, "path", "left")
    or_false = lambda c: F.coalesce(c, F.lit(False))
    return joined.select(
        "path", "volumeIdentifier", "held_out", "number",
        or_false(F.array_contains("numbers", F.col("number"))).alias("correct"), or_false(F.col("findable")).alias("findable"),
    )


def assignment_shares(assigned: DataFrame) -> DataFrame:
    """How well held-out documents got their numbers back, as one row.

    ``given`` held-out documents got a number and ``right`` of them carry it;
    ``findable`` ones share a number with a known document and ``found`` of
    these got one they carry.  ``right_share`` and ``found_share`` are null
    when there is nothing to divide by.
    """
    counts = assigned.where("held_out").agg(
        F.count("number").alias("given"), F.count_if("correct").alias("right"),
        F.count_if("findable").alias("findable"), F.count_if(F.col("findable") & F.col("correct")).alias("found"),
    )
    share = lambda part, whole: F.try_divide(F.col(part), F.col(whole)).alias(f"{part}_share")
    return counts.select("*", share("right", "given"), share("found", "findable"))
