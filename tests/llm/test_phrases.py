"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfmatch.llm.phrases import collocations


def plain_collocations(rows, longest, least, top, covered):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lang = lang or "und"
        lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(found)
            for i in range(len(found)):
                for k in range(1, min(longest, len(found) - i) + 1):
                    counts[lang][tuple(found[i : i + k])] += 1
    out = []
    for lang, n in totals.items():
        f = counts[lang]
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        kept = []
        for p, a in frequent.items():
            inside = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= covered * a and inside(q) for q, b in frequent.items()):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: fixed phrases among random words, nulls, blanks, copies, odd white space and one long text."""
    rng = random.Random(5)
    vocabulary = ["Ba", "ke", "lo,", "mi", "é", "ra.", "so", "TI", "x\x0by", "a b", "漢字"]
    fixed = ["in the long run", "New York City", "so far so good", "the the the"]
    text = lambda n: rng.choice([" ", "  ", "\t"]).join(rng.choice(fixed) if rng.random() < 0.2 else rng.choice(vocabulary) for _ in range(n))
    out = [(text(rng.randrange(60)), rng.choice(["en", "fr", None, "und"])) for _ in range(150)]
    return [*out, *out[:20], (None, "en"), ("", None), (" \n,", "de"), ("one", "it"), (text(30_000), "fr")]


@pytest.mark.parametrize("longest, least, top, covered", [(5, 10, 2000, 100), (3, 4, 7, 60), (2, 1, 50, 100)])
def test_equals_a_plain_count(spark, rows, longest, least, top, covered):
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, cut int").repartition(3)
    got = collocations(docs, longest, least, top, covered)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, longest, least, top, covered)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "text string, lang string")).isEmpty()
