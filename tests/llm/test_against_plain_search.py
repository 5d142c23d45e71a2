"""The indexed searches against plain ones that try everything, on texts and addresses made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np

from shelfmatch.llm import url_filter
from shelfmatch.llm.decontaminate import benchmark_overlaps, tiled_words
from shelfmatch.llm.license_scan import scan_licenses
from shelfmatch.llm.licenses import LINES, NOTICES


def test_every_rule_on_every_address(spark):
    rng = random.Random(3)
    rules = [*url_filter.EXAMPLE_RULES, *url_filter.unwanted_rules(), url_filter.address_rule("allow", "example.net/en/free-spins")]
    assert sum(len(r.words) > 1 for r in rules) * 2 > len(rules)
    phrases = [" ".join(r.words) for r in rules] + ["en", "de", "fr", "school", "x1"]
    part = lambda: rng.choice("-.") .join(w for p in rng.choices(phrases, k=rng.randint(1, 2)) for w in p.split())
    urls = [f"http://{part()}.example.{rng.choice(['net', 'com', 'org'])}/{rng.choice(['en', 'de', 'fr'])}/{part().title()}?q={part()}" for _ in range(1500)]

    def judge(url):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        fits = [r for r in rules if re.search(r.pattern, host.lower() + path)]
        best = min(fits, key=lambda r: (-r.priority, r.name or ""), default=None)
        return (best.name, best.verdict) if best else (None, "allow")

    judged = url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()
    assert {r.url: (r.rule, r.verdict) for r in judged} == {u: judge(u) for u in urls}
    assert {r.verdict for r in judged} == {"allow", "block"}


def _plainly_tiled(item, text, least):
    """Mark the longest run that both have free, the first of equals, until none of ``least`` words is left."""
    least, item, text, covered = min(least, len(item)), list(item), list(text), 0
    while item:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] is not None:
                    n += 1
                best = max(best, (n, -i, -j))
        n, i, j = best[0], -best[1], -best[2]
        if n < max(least, 1):
            break
        item[i : i + n] = text[j : j + n] = [None] * n
        covered += n
    return covered


def test_tiles_are_those_of_plain_greedy_tiling():
    rng = random.Random(4)
    for _ in range(600):
        item, text = ([rng.randint(1, 3) for _ in range(rng.randint(0, 24))] for _ in range(2))
        assert tiled_words(np.array(item, np.uint64), np.array(text, np.uint64), 3) == _plainly_tiled(item, text, 3), (item, text)


def test_short_items_match_as_a_whole(spark):
    items = [(1, "Quidnunc"), (2, "what is flummery"), (3, ""), (4, None), (5, "one two three four five six seven eight")]
    docs = [(1, "a quidnunc asks what is that"), (2, "tell me What is Flummery"), (3, "quidnunc"), (4, "what is"), (5, None), (6, "x one two three four five six y")]
    found = benchmark_overlaps(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1, 1), (3, 1, 1, 1), (2, 2, 3, 3), (6, 5, 6, 8)}


def test_notices_anywhere_in_long_texts(spark):
    """Notices that lie across the places where long texts are cut."""
    rng, notices, rows = random.Random(6), [*LINES, *NOTICES], []
    for number, (_, notice) in enumerate(notices):
        before = rng.randint(4096 - len(notice.split()), 4100)
        rows.append((number, " ".join(["filler"] * before + [notice] + ["filler"] * 9000), "x"))
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (name, _) in enumerate(notices)}
