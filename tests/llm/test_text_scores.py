"""Text scores against plain models of Python dictionaries, and on held-out texts."""

import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfmatch.llm.text_scores import SYMBOLS, document_scores, escape_chain, text_scores


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered(text)), None]


def learn_bytes(texts, order):
    contexts = defaultdict(Counter)
    for text in texts:
        stream = [0xFE] * order + [*lowered(text).encode(), 0xFF]
        for i in range(order, len(stream)):
            for k in range(order, -1, -1):
                seen = contexts[tuple(stream[i - k : i])]
                seen[stream[i]] += 1
                if seen[stream[i]] > 1:
                    break
    return contexts


def symbol_log(contexts, context, symbol):
    log, excluded = 0.0, set()
    for k in range(len(context), -1, -1):
        seen = {s: c for s, c in contexts.get(tuple(context[len(context) - k :]), {}).items() if s not in excluded}
        if not seen:
            continue
        total = 2 * sum(seen.values())
        if symbol in seen:
            return log + math.log10((2 * seen[symbol] - 1) / total)
        log += math.log10(len(seen) / total)
        excluded |= set(seen)
    return log - math.log10(SYMBOLS - len(excluded))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with copies, nulls, blanks, capitals and one long text."""
    rng = random.Random(3)
    vocabulary = ["Ba", "ke", "lo,", "mi", "é", "ra.", "so", "TI", "漢字", "so-so"]
    text = lambda n: rng.choice([" ", "\n"]).join(rng.choice(vocabulary) for _ in range(n))
    texts = [text(rng.randrange(30)) for _ in range(60)] + [None, "", " \n", "zebra", "quiz 42", text(4000)]
    out = [(i, t, i % 7 == 2 or t == "zebra", 1) for i, t in enumerate(texts)]
    return [*out, out[3], (None, "ba ke", False, 1), (5, "ba", None, 1)]


@pytest.mark.parametrize("order, hot", [(5, 1 << 20), (3, 50), (2, 1)])
def test_equals_plain_models(spark, rows, order, hot):
    docs = spark.createDataFrame(rows, "doc_id long, text string, apart boolean, key int").repartition(3)
    got = sorted(map(tuple, text_scores(docs, F.col("apart"), context_bytes=order, hot_keys=hot).collect()), key=repr)
    training = [t for _, t, apart, _ in rows if not apart]
    counts = Counter(w for t in training for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    contexts = learn_bytes(training, order)
    want = []
    for i, text, apart, _ in rows:
        found = tokens(text)
        stream = [0xFE] * order + [*lowered(text).encode(), 0xFF]
        want.append((i, bool(apart), len(found), sum(counts[w] > 0 for w in found), n,
                     sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in found),
                     sum(symbol_log(contexts, stream[j - order : j], stream[j]) for j in range(order, len(stream)))))
    want.sort(key=repr)
    assert [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5:] for r in got], [r[5:] for r in want])


def test_probabilities_of_all_symbols_add_up_to_one():
    rng = np.random.default_rng(2)
    learned = rng.integers(0, 4, 255) * (rng.random(255) < 0.3)
    short = np.zeros((256, 256))
    short[98, :254], short[98, 255] = learned[:254], learned[254]
    short[99, :40] = 2
    symbols = np.array([*range(254), 255], np.uint64)
    keys = np.uint64(97 << 16 | 98 << 8) | symbols
    assert np.isclose((10 ** escape_chain(keys, learned, short, 2)).sum(), 1)


def test_nothing_to_learn_from(spark, rows):
    docs = spark.createDataFrame(rows[:4], "doc_id long, text string, apart boolean, key int")
    got = text_scores(docs, F.lit(True)).collect()
    assert len(got) == 4 and all(r["train_tokens"] == 0 and r["n_known"] == 0 and r["base_score"] == 0 and r["score"] < 0 for r in got)
    assert text_scores(docs.limit(0), F.lit(False)).isEmpty()


def test_bytes_predict_held_out_texts_better_than_words(spark, data_dir):
    held = document_scores(spark, f"{data_dir}/sf0.1").where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1]
