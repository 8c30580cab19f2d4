"""Aligned tokens of small made-up texts, against a plain version with the tokenizers library."""

import os
import random
from collections import Counter
from hashlib import sha256

import pytest

from logspark.llm import token_alignment as A

FILES = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "\n", "a", "The quick brown fox jumps over unbelievably lazy dogs.", "  two  spaces \n\n and\tmore  ", "été naïve façade, 漢字かな 🙂",
         "a ▁ marker", "<|endoftext|> and </s> are plain text here", "x" * 3000, "it's 12345 o'clock\r\n" * 40, " odd　spaces\u0085   ",
         "The quick brown fox jumps over unbelievably lazy dogs."]


def slow_rows(texts):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    alphabet = A.byte_alphabet()
    per_text = []
    for text in texts:
        a = [(i, bytes(alphabet[c] for c in first.id_to_token(i))) for i in first.encode(" " + (text or ""), add_special_tokens=False).ids]
        b = [(i, bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode())
             for i in second.encode(text or "")]
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            per_text.append(([], [], [], []))
            continue
        spans = []
        for side in (a, b):
            at, found = 0, []
            for i, t in side:
                found.append((at, at + len(t), i))
                at += len(t)
            spans.append(found)
        links = [(i, j) for s, e, i in spans[0] for u, v, j in spans[1] if max(s, u) < min(e, v)]
        cuts = sorted({e for _, e, _ in spans[0]} & {e for _, e, _ in spans[1]})
        groups = [tuple([i for s, e, i in side if lo < e <= hi] for side in spans) for lo, hi in zip([0, *cuts], cuts)]
        per_text.append((spans[0], spans[1], groups, links))
    total = Counter(x for *_, links in per_text for x in links)
    best = Counter()
    for (_, j), n in total.items():
        best[j] = max(best[j], n)
    return [(len(a), len(b), len(groups), len(links), sum(total[x] == best[x[1]] for x in links), sum(total[x] for x in links),
             ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)) for a, b, groups, links in per_text]


@pytest.mark.parametrize("hot_pairs", [A.HOT_PAIRS, 5, 0])
def test_links_and_groups_match_a_plain_version(spark, hot_pairs):
    table = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, None, "x")], "doc_id long, text string, a string")
    groups = {r.doc_id: r.groups for r in A.align(table, *FILES).collect()}
    rows = A.link_counts(table, *FILES, hot_pairs=hot_pairs).orderBy(A.F.asc_nulls_last("doc_id")).collect()
    got = [(r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, groups[r.doc_id]) for r in rows]
    assert got == slow_rows([*TEXTS, None])
    assert [r.groups_sha256 for r in rows] == [sha256(g.encode()).hexdigest() if g else "" for *_, g in got]


def test_common_ends_of_any_lists():
    rng = random.Random(4)
    for _ in range(3000):
        n = rng.randint(1, 60)
        a, b = (sorted(rng.sample(range(n), rng.randint(0, n))) + [n] for _ in range(2))
        if rng.random() < 0.5:
            a = b[:rng.randint(0, len(b))] + [x for x in a if x > max(b)] + [n]
            a = sorted(set(a))
        i, j = A.common_ends(a, b)
        assert [a[x] for x in i] == [b[y] for y in j] == sorted(set(a) & set(b))


def test_no_texts(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert A.align(none, *FILES).count() == A.link_counts(none, *FILES).count() == 0
