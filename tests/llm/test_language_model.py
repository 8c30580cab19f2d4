"""Counts against brute force, and the model against plain word frequencies on held-out texts."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from logspark.llm import language_model
from logspark.llm.common import packed, unpacked


def made_up_docs():
    rng = random.Random(9)
    follow = {w: rng.sample(range(80), 4) for w in range(80)}  # each word is followed by few others
    docs = [(0, None), (1, ""), (2, "Only ONE only"), (3, "É é \x85 É"), (4, "w1 " * 20000)]
    for i in range(5, 400):
        w, words = rng.randrange(80), []
        for _ in range(rng.randint(1, 120)):
            words.append(f"W{w}" if rng.random() < 0.95 else f"new{rng.randrange(10**6)}")
            w = rng.choice(follow[w])
        docs.append((i, "\n".join(words)))
    return docs


def slow_tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [" "]


def slow_scores(docs):
    """{id: log10 probability}, word by word from dictionaries of counts."""
    texts = {i: [" ", *slow_tokens(t)] for i, t in docs}
    folds = {i: zlib.crc32(str(i).encode()) % 7 for i in texts}
    words, pairs = ({dev: Counter(x for i, t in texts.items() if folds[i] == 0 or not dev and folds[i] != 2 for x in of(t)) for dev in (False, True)}
                    for of in (lambda t: t[1:], lambda t: zip(t, t[1:])))
    total, left, equal = sum(words[False].values()), sum(words[False].values()) - sum(words[True].values()), 1 / (len(words[False]) + 1)

    def rounded(p):
        return 2 ** (round(math.log2(p) * 4) / 4) if p else 0.0

    def level(n):
        return n.bit_length() - 1
    events = []
    for i, t in texts.items():
        for before, word in zip(t, t[1:]) if folds[i] == 0 else ():
            c1, c2 = (words[False][w] - words[True][w] for w in (before, word))
            c12 = pairs[False][before, word] - pairs[True][before, word]
            events.append((level(c1), rounded(c12 / c1 if c1 else 0), rounded(c2 / left), 1))
    weights = language_model.mixture_weights(pd.DataFrame(events, columns=["bucket", "p2", "p1", "n"]), equal)
    spare = weights.pop(-1, [0, 0.5, 0.5])

    def p(before, word):
        c1 = words[False][before]
        if c1:
            w2, w1, w0 = weights[min(weights, key=lambda b: abs(b - level(c1)))]
        else:
            w2, w1, w0 = 0, spare[1] / (spare[1] + spare[2]), spare[2] / (spare[1] + spare[2])
        return w2 * (pairs[False][before, word] / c1 if c1 else 0) + w1 * words[False][word] / total + w0 * equal
    return {i: sum(math.log10(p(*x)) for x in zip(t, t[1:])) for i, t in texts.items()}


@pytest.mark.parametrize("sizes", [{}, {"block_tokens": 500, "range_tokens": 300}])
def test_counts_and_scores(spark, sizes):
    docs = made_up_docs()
    table = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, n int").repartition(4)
    got = {r.doc_id: r for r in language_model.score(table, **sizes).collect()}
    held = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in docs}
    counts = Counter(w for i, t in docs if not held[i] for w in slow_tokens(t))
    total, known, want = sum(counts.values()), len(counts), slow_scores(docs)
    assert len(got) == len(docs)
    for i, t in docs:
        r, words = got[i], slow_tokens(t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[i], len(words), sum(counts[w] > 0 for w in words), total)
        assert math.isclose(r.base_score, sum(math.log10((counts[w] + 1) / (total + known + 1)) for w in words), rel_tol=1e-9)
        assert math.isclose(r.score, want[i], rel_tol=1e-9)
    new = [r for r in got.values() if r.held_out]
    assert sum(r.score for r in new) > sum(r.base_score for r in new) * 0.75


def test_packed_numbers_come_back():
    for values in ([], [0], [2**64 - 1, 0, 258, 2**40]):
        assert unpacked(packed(np.array(values, np.uint64))).tolist() == values


def test_weights_see_every_word(spark, monkeypatch):
    seen = []
    find = language_model.mixture_weights
    monkeypatch.setattr(language_model, "mixture_weights", lambda events, equal: seen.append(events["n"].sum()) or find(events, equal))
    docs = made_up_docs()
    language_model.score(spark.createDataFrame(docs, "doc_id long, text string"))
    assert seen == [sum(len(slow_tokens(t)) for i, t in docs if language_model.fold(i) == 2)]


def test_probabilities_after_a_context_sum_to_one(spark):
    # The one-word texts "a".."e", and an unknown one, follow the same context, an end, and end alike.
    words = ["a", "b", "c", "d", "e"]
    docs = [(i, words[i * i % 5]) for i in range(300)]
    held = [i for i in range(300, 400) if zlib.crc32(str(i).encode()) % 7 == 2][:6]
    table = spark.createDataFrame(docs + list(zip(held, [*words, "unknown"])) + [(999, "")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_model.score(table).collect()}
    seen = [got[h] for h, w in zip(held, [*words, "unknown"])]
    assert got[held[5]].n_known == 1 and all(10 ** r.score <= 1 for r in seen)
    assert sum(10 ** r.score for r in seen) <= 1


def test_weights_find_the_better_estimate():
    events = pd.DataFrame({"bucket": [3, 3, 5], "p2": [0.5, 0.5, 0.0], "p1": [0.01, 0.02, 0.1], "n": [10, 20, 5]})
    weights = language_model.mixture_weights(events, 0.001)
    assert weights[3][0] > 0.99 and weights[5][1] > 0.99 and np.isclose(weights[3].sum(), 1)


def test_no_rows_and_null_ids(spark):
    table = spark.createDataFrame([(None, "a b"), (None, "a")], "doc_id long, text string")
    (row,) = language_model.score(table).collect()
    assert (row.doc_id, row.n_tokens, row.held_out) == (None, 5, False)
    assert language_model.score(table.limit(0)).collect() == []
