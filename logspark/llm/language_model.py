"""A word bigram model by deleted interpolation, trained on and applied to a corpus.

A word's probability after a context mixes three estimates: how often it
followed the context, how often it occurs at all (both maximum likelihood),
and an equal share for every word, known or not.  The mixture weights depend
on how frequent the context is; expectation-maximisation finds them on counts
of a development part of the training documents, against estimates from which
that part is deleted.

Documents are stored as blocks of some million tokens.  Each block asks once
for each of its words and word pairs: the sorted keys go out in ranges, every
range is summed up over all blocks, and the counts come back in the order in
which the block asked.  So a pair moves once per block and not once per
occurrence, and no task holds more than one block or one range.  Words and
pairs are told apart by 64-bit hashes.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import in_parts, packed, unpacked, written
from logspark.session import ship_package

BLOCK = 1 << 21  # tokens
RANGE = 1 << 20  # tokens of the corpus for each range of keys
END = b" "  # the end of a text, also the context of its first word; no word holds a space
FOLDS, HELD_OUT, DEVELOPMENT = 7, 2, 0
STEPS = 4  # per doubling of a probability, when counts are summed up for the weights
MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that a word and its context don't change places


def fold(doc_id) -> int:
    """0: held out from training, 1: training, 2: training and development."""
    part = zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS
    return 0 if part == HELD_OUT else 2 if part == DEVELOPMENT else 1


def _block(number: int, parts: list[tuple]) -> pd.DataFrame:
    ids, sizes, words = zip(*parts)
    found, place, n = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")  # frequent words get small numbers, which compress well
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    return pd.DataFrame({"block": [uuid.uuid4().int >> 65], "fold": [number], "tokens": [len(place)], "ids": [",".join(chain.from_iterable(ids))],
                         "sizes": [packed(np.concatenate(sizes))], "words": [packed(found[order])], "places": [packed(rank[place])]})


def _blocks(batches: Iterator[pd.DataFrame], most: int):
    """Documents as blocks of word hashes; all documents of a block are of one fold."""
    waiting, tokens = [[], [], []], [0, 0, 0]
    for part in in_parts(batches, "text"):
        folds = np.array([fold(i) for i in part["id"]])
        for number in np.unique(folds):
            rows = part[folds == number]
            texts = [[*t.encode().lower().split(), END] for t in rows["text"]]
            sizes = np.fromiter(map(len, texts), np.int64, len(texts))
            words = np.fromiter(map(xxhash.xxh64_intdigest, chain.from_iterable(texts)), np.uint64, int(sizes.sum()))
            waiting[number].append((list(rows["id"]), sizes, words))
            tokens[number] += len(words)
            if tokens[number] >= most:
                yield _block(number, waiting[number])
                waiting[number], tokens[number] = [], 0
    for number, parts in enumerate(waiting):
        if parts:
            yield _block(number, parts)


def _pairs(words: np.ndarray) -> np.ndarray:
    """The key of each word with the one before it; a block's first word follows an end, its last one."""
    return words * MIX + np.roll(words, 1)


def _asked(blocks: DataFrame, bits: int) -> DataFrame:
    """(pair, range, block, fold, keys, n): the words and pairs of every block, in ranges by their highest ``bits``."""
    def of(batches):
        for batch in batches:
            for row in batch.itertuples():
                words = unpacked(row.words)[unpacked(row.places)]
                for pair, keys in ((False, words), (True, _pairs(words))):
                    keys, n = np.unique(keys, return_counts=True)
                    ranges = (keys >> np.uint64(64 - bits)).astype(np.int64)
                    cuts = np.flatnonzero(np.diff(ranges)) + 1
                    yield pd.DataFrame({
                        "pair": pair, "range": ranges[np.concatenate([[0], cuts])], "block": row.block, "fold": row.fold,
                        "keys": [packed(np.diff(k, prepend=np.uint64(0))) for k in np.split(keys, cuts)],
                        "n": [packed(x) for x in np.split(n * (row.fold > 0), cuts)]})

    return blocks.select("block", "fold", "words", "places").mapInPandas(
        of, "pair boolean, range long, block long, fold int, keys binary, n binary")


def _answered(rows: pd.DataFrame) -> pd.DataFrame:
    """For one range: each block's keys give way to their counts in all training documents, and in the development part (``held``)."""
    keys = [np.cumsum(unpacked(k)) for k in rows["keys"]]
    sizes = np.fromiter(map(len, keys), np.int64, len(keys))
    found, place = np.unique(np.concatenate(keys), return_inverse=True)
    n = np.concatenate([unpacked(x) for x in rows["n"]])
    total = np.bincount(place, n, len(found))
    held = np.bincount(place, n * np.repeat(rows["fold"].to_numpy() == 2, sizes), len(found))
    cuts = np.cumsum(sizes)[:-1]
    known = np.zeros(len(rows), np.int64)
    known[0] = np.count_nonzero(total)
    # Only development blocks need the counts of the development part.
    return rows[["pair", "range", "block", "fold"]].assign(
        n=[packed(x) for x in np.split(total[place], cuts)], known=known,
        held=[packed(x) if f == 2 else None for x, f in zip(np.split(held[place], cuts), rows["fold"])])


def _token_counts(block, answers: pd.DataFrame, column: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(c1, c2, c12) for every token of a block: counts of its context, of itself, and of itself after its context."""
    answers = answers.sort_values(["pair", "range"])
    of_words, of_pairs = (np.concatenate([unpacked(x) for x in answers.loc[answers["pair"] == pair, column]]).astype(np.int64) for pair in (False, True))
    vocabulary, places = unpacked(block.words), unpacked(block.places)
    by_place = np.empty(len(vocabulary), np.int64)
    by_place[np.argsort(vocabulary)] = of_words
    c2 = by_place[places]
    return np.roll(c2, 1), c2, of_pairs[np.unique(_pairs(vocabulary[places]), return_inverse=True)[1]]


def _levels(counts: np.ndarray) -> np.ndarray:
    """How often a count can be halved: its bucket; -1 for none."""
    return np.where(counts > 0, np.frexp(counts.astype(float))[1] - 1, -1)


def _share(n: np.ndarray, of) -> np.ndarray:
    return np.divide(n, of, out=np.zeros(len(n)), where=np.asarray(of) > 0)


def mixture_weights(events: pd.DataFrame, equal: float, rounds: int = 200) -> dict[int, np.ndarray]:
    """{bucket: weights of bigram, unigram and equal share} by expectation-maximisation.

    ``events``: (bucket, p2, p1, n), how often a word with these estimates came up.
    """
    found = {}
    for bucket, rows in events.groupby("bucket"):
        each = np.stack([rows["p2"], rows["p1"], np.full(len(rows), equal)], 1)
        weights, n = np.full(3, 1 / 3), rows["n"].to_numpy(float)
        for _ in range(rounds):
            parts = each * weights
            weights = n @ (parts / parts.sum(1, keepdims=True)) / n.sum()
        found[int(bucket)] = np.maximum(weights, 1e-6) / np.maximum(weights, 1e-6).sum()
    return found


def _development_events(blocks: DataFrame, answers: DataFrame, deleted: int) -> pd.DataFrame:
    """(bucket, p2, p1, n) of the development part, by estimates from the ``deleted`` tokens that remain without it.

    Estimates are rounded, so there are some thousand combinations at most, whatever the corpus.
    """
    def of(rows, found):
        block = next(rows.itertuples())
        c1, c2, c12 = (n - held for n, held in zip(_token_counts(block, found, "n"), _token_counts(block, found, "held")))
        # Contexts that only the development part has stand for unknown ones, bucket -1.
        events = pd.DataFrame({"bucket": _levels(c1)})
        for name, p in (("p2", _share(c12, c1)), ("p1", c2 / max(1, deleted))):
            events[name] = np.where(p > 0, np.round(np.log2(np.where(p > 0, p, 1)) * STEPS), 1).astype(int)  # 1: never seen
        return events.groupby(["bucket", "p2", "p1"]).size().reset_index(name="n")

    events = (blocks.filter("fold = 2").select("block", "words", "places").groupBy("block")
              .cogroup(answers.filter("fold = 2").select("block", "pair", "range", "n", "held").groupBy("block"))
              .applyInPandas(of, "bucket int, p2 int, p1 int, n long").groupBy("bucket", "p2", "p1").agg(F.sum("n").alias("n")).toPandas())
    for p in ("p1", "p2"):
        events[p] = np.where(events[p] > 0, 0.0, np.exp2(events[p].astype(float) / STEPS))
    return events


def score(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = BLOCK, range_tokens: int = RANGE) -> DataFrame:
    """(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score) per document.

    A-Z are lower-cased; a text's tokens are its words and one end.  Null
    texts are empty and have the end only.  ``score`` is the model's log10
    probability of the text and ``base_score`` that of add-one unigrams.  Rows
    that share an id, null included, are scored together.  Without training
    documents every word is unknown.  Other columns are ignored.  The sizes of
    blocks and ranges bound a task's memory and don't change the result.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(id_col).cast("long").cast("string"), F.lit("")).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    blocks = written(rows.mapInPandas(
        lambda batches: _blocks(batches, block_tokens),
        "block long, fold int, tokens long, ids string, sizes binary, words binary, places binary"), "token-blocks")
    tokens = dict(blocks.groupBy("fold").agg(F.sum("tokens")).collect())
    held = tokens.get(2, 0)
    total = tokens.get(1, 0) + held
    answers = written(_asked(blocks, max(1, (sum(tokens.values()) // range_tokens).bit_length())).groupBy("pair", "range").applyInPandas(
        _answered, "pair boolean, range long, block long, fold int, n binary, known long, held binary"), "token-counts")
    known = answers.filter("not pair").agg(F.coalesce(F.sum("known"), F.lit(0))).first()[0] + 1  # and all unknown words as one
    weights = mixture_weights(_development_events(blocks, answers, total - held), 1 / known)

    spare = weights.pop(-1, np.array([0.0, 0.5, 0.5]))[1:]
    # A bucket without development counts takes the weights of the nearest one that has some.
    by_level = np.array([[0.0, *spare / spare.sum()]] + [
        weights[min(weights, key=lambda b: abs(b - level))] if weights else [0.0, 0.5, 0.5] for level in range(64)])

    def of(rows, found):
        block = next(rows.itertuples())
        c1, c2, c12 = _token_counts(block, found, "n")
        w2, w1, w0 = by_level[_levels(c1) + 1].T
        p = w2 * _share(c12, c1) + w1 * c2 / max(1, total) + w0 / known
        sizes = unpacked(block.sizes).astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        return pd.DataFrame({"id": block.ids.split(","), "held_out": block.fold == 0, "n_tokens": sizes,
                             "n_known": np.add.reduceat((c2 > 0).astype(np.int64), starts),
                             "base_score": np.add.reduceat(np.log10((c2 + 1) / (total + known)), starts),
                             "score": np.add.reduceat(np.log10(p), starts)})

    scored = (blocks.drop("tokens").groupBy("block").cogroup(answers.select("block", "pair", "range", "n").groupBy("block"))
              .applyInPandas(of, "id string, held_out boolean, n_tokens long, n_known long, base_score double, score double"))
    return scored.groupBy(F.expr("cast(nullif(id, '') as long)").alias(id_col)).agg(
        F.max("held_out").alias("held_out"), F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
