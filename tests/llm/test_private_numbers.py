"""The tagger of private numbers: exact best paths, and the same finds wherever a number stands.

All numbers and names are made up for these tests.
"""

import itertools
import random

import numpy as np
import pytest

from shelfmatch.llm import number_tagger, private_data
from shelfmatch.llm.number_tagger import NumberTagger


@pytest.fixture(scope="module")
def tagger():
    return NumberTagger()


def found(text, tagger):
    spans = [private_data.pattern_spans(text)]
    private_data._tagged_spans([text], spans, tagger)
    return {(kind, text[start:end]) for kind, start, end in spans[0]}


def best_by_trial(tagger, line):
    """The path of highest score among all paths."""
    features, _, open_ = tagger._pad([line])
    scores = tagger._emissions(features, open_)[0]
    def score(path):
        return sum(scores[t, k] for t, k in enumerate(path)) + sum(tagger._steps[a, b] for a, b in itertools.pairwise(path))
    return max(itertools.product(range(len(tagger.kinds)), repeat=len(line)), key=score), score


def test_best_path_equals_trying_all(tagger, monkeypatch):
    monkeypatch.setattr(number_tagger, "_PLACES_AT_ONCE", 2)
    monkeypatch.setattr(number_tagger, "_WORDS_AT_ONCE", 10)
    rng = random.Random(6)
    words = ["call", "020", "7946", "0018", "tel.", "ssn:", "078-05-1120", "born", "12.03.1984", "in", "1999"]
    lines = [rng.choices(words, k=rng.randint(1, 5)) for _ in range(12)] + [[]]
    for line, kinds in zip(lines, tagger.tag(lines), strict=True):
        if line:
            path, score = best_by_trial(tagger, line)
            assert np.isclose(score([tagger.kinds.index(k) for k in kinds]), score(path))
    assert tagger.tag([]) == [] and tagger.tag([[]]) == [[]]


def test_a_number_is_found_at_every_place_of_a_long_stretch(tagger):
    for before in range(200):
        text = "item 12 box " * (before // 3) + "7 " * (before % 3) + "you can call 020 7946 0018 any time, item 12 box 13"
        assert found(text, tagger) == {("phone_number", "020 7946 0018")}, before


def test_too_few_digits_are_no_phone_number(tagger):
    assert found("7 7 7 7 you can call any time", tagger) == set()


def test_long_words_and_long_runs(tagger):
    text = "9" * 50_000 + " " + "12 " * 30_000 + "tel 030 901820 for questions"
    assert ("phone_number", "030 901820") in found(text, tagger)
