"""Near-duplicate fingerprints and links against brute force."""

import itertools
import random
import re

import numpy as np
import xxhash

from logspark.llm import simhash


def slow_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    n = min(4, len(words))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + n]).encode(), 42) for i in range(len(words) - n + 1)]
    return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def slow_components(prints, max_bits):
    """Smallest id reachable by chains of close fingerprints; prints: {id: fingerprint}."""
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for a, b in itertools.combinations(sorted(prints), 2):
        if (prints[a] ^ prints[b]).bit_count() <= max_bits:
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {i: find(i) for i in prints}


def odd_texts():
    rng = random.Random(3)
    words = ["Alpha", "beta x", "Ünder", "delta", "ΟΔΟΣ", "e", "zeta,"] + [f"w{i}" for i in range(60)]
    texts = [None, "", " \t\n", "one", "ONE", "one two three", "one two three four", "\x1c odd \x85 gap here now"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.randint(4, 400))]
        texts.append(" ".join(base))
        near = list(base)
        near[rng.randrange(len(near))] = "changed"
        texts += ["\n".join(near), " ".join(base)]
    texts.append("long " * 100_000)
    return texts


def test_fingerprints_and_classes(spark):
    rows = [(i * 3 % 101, t, i) for i, t in enumerate(odd_texts())] + [(None, "one", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint long").repartition(5)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: slow_fingerprint(t) for i, t, _ in rows if i is not None}
    assert {i: got[i].fingerprint for i in prints} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: got[i].component_id for i in prints} == slow_components(prints, 4)
    assert got[None].component_id is None


def test_no_rows_and_repeated_rows(spark):
    docs = spark.createDataFrame([(2, "a b"), (2, "a b"), (1, "a b")], "doc_id long, text string")
    assert sorted(r.component_id for r in simhash.near_duplicates(docs).collect()) == [1, 1, 1]
    assert simhash.near_duplicates(docs.limit(0)).collect() == []


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{x}{i}" for i in range(50)) for x in "abc")
    docs = spark.createDataFrame([(None, a), (None, a), (7, b), (7, c), (9, b), (None, c)], "doc_id long, text string")
    got = simhash.keep_representatives(docs)
    assert got.columns == docs.columns
    assert sorted((r.text, r.doc_id) for r in got.collect()) == [(a, None), (b, 7), (c, 7)]


def test_every_close_pair_is_joined_in_small_shards(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF_POINTS", 40)
    monkeypatch.setattr(simhash, "BLOCK_POINTS", 64)
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**64, 500, dtype=np.uint64)
    close = base[rng.integers(0, 60, 900)]  # crowds around some points
    for _ in range(4):
        close ^= np.uint64(1) << rng.integers(0, 64, 900, dtype=np.uint64)
    prints = np.unique(np.concatenate([base, close]))
    points = spark.createDataFrame([(i, int(p)) for i, p in enumerate(prints.view(np.int64))], "id long, fingerprint long")
    root = {i: i for i in range(len(prints))}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for r in simhash.linked_points(points, 4).collect():
        low, high = sorted((find(r.src), find(r.dst)))
        root[high] = low
    assert {i: find(i) for i in root} == slow_components({i: int(p) for i, p in enumerate(prints)}, 4)
