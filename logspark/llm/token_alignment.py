"""Which tokens of two tokenizers cover the same text.

Both tokenizers cut a text into byte ranges.  Where both end a token at the
same byte, a group ends; inside a group tokens overlap crosswise.  Long
stretches pair off one to one: there the end arrays are equal at a fixed shift
between their indexes, so ever longer slices are compared at once, and only
the groups between such stretches are walked token by token.

Overlapping tokens are linked.  How often two ids are linked in the whole
corpus tells how well they fit: the ``HOT_PAIRS`` most frequent pairs of ids go
to every task, and the links of all other pairs meet their counts in a join.
"""

from __future__ import annotations

import json
import re
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import in_parts, packed, unpacked, written
from logspark.llm.pieces import Slots
from logspark.session import ship_package

HOT_PAIRS = 1 << 18
PART = 1 << 18  # characters that are aligned at once
KEPT_PAIRS = 1 << 20
# How byte-level vocabularies of this family split a text before they merge bytes.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACES = re.compile(r"\s ")
# A space after a character that is no white space, unless the text ends with it.
CUT = re.compile(r"(?<=\S) (?=[\s\S])")
_loaded: dict[tuple, "TokenizerPair"] = {}


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Indexes (i, j) of all equal values of two ascending lists, which end in the same value."""
    left, right, i, j = [], [], 0, 0
    while i < len(a):
        start, shift, step, grows = i, j - i, 1, True
        while step:  # a stretch of equal ends: longer and longer slices, then shorter ones up to its last
            part = a[i:i + step]
            if part and part == b[i + shift:i + shift + step]:
                i += len(part)
                step = step * 2 if grows else step // 2
            else:
                step, grows = step // 2, False
        left += range(start, i)
        right += range(start + shift, i + shift)
        j = i + shift
        if i < len(a):  # an irregular group: the side that lags moves on
            x, y = a[i], b[j]
            while x != y:
                if x < y:
                    i += 1
                    x = a[i]
                else:
                    j += 1
                    y = b[j]
    return left, right


def byte_alphabet() -> dict[str, int]:
    """Character -> byte in byte-level vocabularies: visible characters of Latin-1 stand for themselves, the rest follow from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = sorted(set(range(256)) - set(visible))
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Runs:
    """Lists of ids by slot, in one array."""

    def __init__(self):
        self.flat, self.ends = np.empty(0, np.int32), np.zeros(1, np.int64)

    def add(self, lists: list[list[int]]) -> np.ndarray:
        """Append lists; returns their ids one after another."""
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        new = np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum()))
        self.flat, self.ends = np.concatenate([self.flat, new]), np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        return new

    def of(self, slots: list[list[int]]) -> list[np.ndarray]:
        """For each list of slots, the ids of all of them in order."""
        found = []
        for x in slots:
            x = np.array(x, np.int64)
            starts, sizes = self.ends[x], self.ends[x + 1] - self.ends[x]
            upto = np.cumsum(sizes)
            found.append(self.flat[np.repeat(starts - upto + sizes, sizes) + np.arange(upto[-1])] if len(x) else self.flat[:0])
        return found


class TokenizerPair:
    """A byte-level BPE tokenizer (a) and a SentencePiece model (b).

    Neither joins a word to the space after it, so both end a token there and
    texts are aligned word by word, each new word once.  After ``most`` words
    the known ones are forgotten, which bounds the memory.
    """

    def __init__(self, byte_tokenizer: str, piece_model: str, most: int = 1 << 18):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_tokenizer, encoding="utf-8") as f:
            model = json.load(f)["model"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        alphabet, vocabulary = byte_alphabet(), model["vocab"]
        if [vocabulary[t] for t in merged] != list(range(256, 256 + len(merged))):
            raise ValueError("the ids of the vocabulary aren't in the order of its merges")
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in vocabulary.items() if i < 256 + len(merged)}
        self.a = Encoding("byte-level", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=piece_model)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", p) for p in pieces):
            raise ValueError("the model has pieces that reach over a space")
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.a_sizes = np.array([len(t) for t, _ in sorted(ranks.items(), key=lambda x: x[1])])
        self.b_sizes = np.array(list(map(len, self.b_bytes)))
        self.most = most
        self.forget()

    def forget(self) -> None:
        self.slots, self.exact, self.groups, self.n_groups = Slots(), np.empty(0, bool), [], np.empty(0, np.int64)
        self.a_ids, self.b_ids = Runs(), Runs()

    def _learn(self, words: list[str]) -> None:
        """Encode and align words, each with a space before it; one that a tokenizer doesn't give back byte by byte has no tokens."""
        spaced = [f" {w}" for w in words]
        a, b = list(map(self.a.encode_ordinary, spaced)), self.b.encode(words, num_threads=1)
        exact = [self.a.decode_bytes(x) == b"".join(map(self.b_bytes.__getitem__, y)) == w.encode() for x, y, w in zip(a, b, spaced)]
        a, b = ([x if fits else [] for x, fits in zip(side, exact)] for side in (a, b))
        self.exact = np.concatenate([self.exact, exact])
        a, b = self.a_ids.add(a), self.b_ids.add(b)
        a_ends = np.cumsum(self.a_sizes[a])
        i, j = common_ends(a_ends.tolist(), np.cumsum(self.b_sizes[b]).tolist())
        a_text, b_text, p, q, found = list(map(str, a.tolist())), list(map(str, b.tolist())), 0, 0, []
        for r, s in zip(i, j):
            found.append(f"{a_text[r]}|{b_text[s]}" if p == r and q == s else f"{','.join(a_text[p:r + 1])}|{','.join(b_text[q:s + 1])}")
            p, q = r + 1, s + 1
        upto = np.searchsorted(i, self.a_ids.ends[-len(words):] - self.a_ids.ends[-len(words) - 1])
        self.n_groups = np.concatenate([self.n_groups, np.diff(upto, prepend=0)])
        self.groups += [";".join(found[x:y]) for x, y in zip([0, *upto.tolist()], upto.tolist())]

    def align(self, texts) -> pd.DataFrame:
        """(a, b, groups, n_groups) for each text with a space before it.

        ``groups`` reads ``a1,a2|b1;a3|b2,b3``: the ids of each group on both sides.
        """
        if len(self.slots) > self.most:
            self.forget()
        # str.split is much faster where every space stands alone between words.
        words = [[] if not t else CUT.split(t) if t[0] == " " or t[-1] == " " or SPACES.search(t) else t.split(" ") for t in texts]
        slots = [list(map(self.slots.__getitem__, w)) for w in words]
        if self.slots.new:
            new, self.slots.new = self.slots.new, []
            self._learn(new)
        slots = [x if x and self.exact[x].all() else [] for x in slots]
        return pd.DataFrame({"a": self.a_ids.of(slots), "b": self.b_ids.of(slots), "groups": [";".join(map(self.groups.__getitem__, x)) for x in slots],
                             "n_groups": [int(self.n_groups[x].sum()) if x else 0 for x in slots]})

    def links(self, a, b) -> tuple[np.ndarray, np.ndarray]:
        """For lists of id arrays: every overlap of two tokens as a pair of ids (a's in the upper 32 bits), and their number per text.

        A stretch of bytes between two neighbouring ends, of either side, lies in one token of each.
        """
        per_text = np.fromiter(map(len, a), np.int64, len(a))
        if not per_text.sum():
            return np.empty(0, np.int64), per_text
        a, b = np.concatenate(list(a)).astype(np.int64), np.concatenate(list(b)).astype(np.int64)
        a_ends, b_ends = np.cumsum(self.a_sizes[a]), np.cumsum(self.b_sizes[b])
        ends_a, ends_b = np.zeros(a_ends[-1] + 1, np.int32), np.zeros(a_ends[-1] + 1, np.int32)
        ends_a[a_ends], ends_b[b_ends] = 1, 1
        ends = np.flatnonzero(ends_a | ends_b)
        pairs = a[np.cumsum(ends_a)[ends - 1]] << 32 | b[np.cumsum(ends_b)[ends - 1]]
        upto = np.concatenate([[0], a_ends])[np.cumsum(per_text)]
        return pairs, np.diff(np.searchsorted(ends, upto, "right"), prepend=0)


def load(byte_tokenizer: str, piece_model: str) -> TokenizerPair:
    """The two tokenizers, built once per Python process from files on the executor's own disk."""
    key = (byte_tokenizer, piece_model)
    if key not in _loaded:
        _loaded[key] = TokenizerPair(*key)
    return _loaded[key]


def align(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, a, b, groups, n_groups) for every row: the ids of both tokenizers and how they group.

    Null and empty texts, and those that a tokenizer doesn't give back byte by
    byte, have no tokens.  Null ids and repeated rows stay as they are; other
    columns are ignored.
    """
    def of(batches):
        pair = load(byte_tokenizer, piece_model)
        for part in in_parts(batches, "text", PART):
            yield pair.align(part["text"]).assign(id=part["id"].to_numpy())
        pair.forget()  # the process serves other steps too

    ship_package(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInPandas(of, f"id {kind}, a array<int>, b array<int>, groups string, n_groups long").withColumnRenamed("id", id_col))


def _aligned_blocks(docs: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """The ids of both tokenizers for (id, text) rows, a block of texts in each row."""
    def of(batches):
        pair = load(byte_tokenizer, piece_model)
        for part in in_parts(batches, "text", PART):
            rows = pair.align(part["text"])
            block = {"id": part["id"].tolist(), "groups_sha256": [sha256(g.encode()).hexdigest() if g else "" for g in rows["groups"]],
                     "n_groups": packed(rows["n_groups"].to_numpy())}
            for side in ("a", "b"):
                block |= {side: packed(np.concatenate(list(rows[side]))), f"n_{side}": packed(rows[side].str.len().to_numpy())}
            yield pd.DataFrame([block])
        pair.forget()  # the process serves other steps too

    return written(docs.mapInPandas(of, "id array<string>, groups_sha256 array<string>, n_groups binary, a binary, n_a binary, b binary, n_b binary"),
                   "aligned")


def _ids(block) -> list[list[np.ndarray]]:
    """Both tokenizers' ids of each text of a block."""
    return [np.split(unpacked(ids).astype(np.int64), np.cumsum(unpacked(n).astype(np.int64))[:-1]) for ids, n in ((block.a, block.n_a), (block.b, block.n_b))]


def _pair_counts(blocks: DataFrame, byte_tokenizer: str, piece_model: str) -> DataFrame:
    """(pair, n, best): how often the corpus links two ids, and whether no other id is linked to b's more often."""
    def count(batches):
        pair = load(byte_tokenizer, piece_model)
        pairs, n = np.empty(0, np.int64), np.empty(0, np.int64)
        for batch in batches:
            for block in batch.itertuples():
                found, times = np.unique(pair.links(*_ids(block))[0], return_counts=True)
                pairs, where = np.unique(np.concatenate([pairs, found]), return_inverse=True)
                n = np.bincount(where, np.concatenate([n, times]), len(pairs)).astype(np.int64)
                if len(pairs) > KEPT_PAIRS:
                    yield pd.DataFrame({"pair": pairs, "n": n})
                    pairs, n = pairs[:0], n[:0]
        yield pd.DataFrame({"pair": pairs, "n": n})

    pairs = written(blocks.select("a", "n_a", "b", "n_b").mapInPandas(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                    .withColumn("second", F.col("pair").bitwiseAND(F.lit((1 << 32) - 1))), "pair-counts")
    most = pairs.groupBy("second").agg(F.max("n").alias("most"))  # one row per id of b
    return written(pairs.join(most, "second").select("pair", "n", (F.col("n") == F.col("most")).alias("best")), "linked-ids")


def link_counts(docs: DataFrame, byte_tokenizer: str, piece_model: str, id_col: str = "doc_id", text_col: str = "text",
                hot_pairs: int = HOT_PAIRS) -> DataFrame:
    """(id_col, n_a, n_b, n_groups, groups_sha256, n_links, n_best, count_sum) for every row.

    A link's count is how often the corpus links its two ids.  ``count_sum``
    adds them up over a row's links; ``n_best`` are the links whose count is
    the highest that b's id has.  ``groups_sha256`` digests the groups as
    ``align`` writes them.  Rows without tokens, as defined there, have zeros
    and an empty digest.  Null ids and repeated rows stay as they are.
    """
    ship_package(docs.sparkSession)
    blocks = _aligned_blocks(docs.select(F.col(id_col).cast("string").alias("id"), F.col(text_col).alias("text")), byte_tokenizer, piece_model)
    counts = _pair_counts(blocks, byte_tokenizer, piece_model)
    hot = counts.orderBy(F.desc("n"), "pair").limit(hot_pairs).toPandas().sort_values("pair")
    known, n, best = hot["pair"].to_numpy(), hot["n"].to_numpy(), hot["best"].to_numpy(bool)

    def rate(batches):
        pair = load(byte_tokenizer, piece_model)
        for batch in batches:
            for block in batch.itertuples():
                pairs, sizes = pair.links(*_ids(block))
                owner = np.repeat(np.arange(len(sizes)), sizes)
                where = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
                found = known[where] == pairs if len(known) else np.zeros(len(pairs), bool)
                total = np.zeros(len(sizes), np.int64)
                np.add.at(total, owner[found], n[where[found]])
                rare = np.split(pairs[~found], np.cumsum(np.bincount(owner[~found], minlength=len(sizes)))[:-1])
                yield pd.DataFrame({
                    "id": block.id, **{c: unpacked(getattr(block, c)).astype(np.int64) for c in ("n_a", "n_b", "n_groups")},
                    "groups_sha256": block.groups_sha256, "n_links": sizes, "count_sum": total,
                    "n_best": np.bincount(owner[found], best[where[found]], len(sizes)).astype(np.int64), "rare": rare})

    rated = written(blocks.mapInPandas(rate, "id string, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, "
                                             "count_sum long, n_best long, rare array<long>")
                    .withColumn("row", F.monotonically_increasing_id()), "rated-links")
    # Each of these pairs makes up less than one part in ``hot_pairs`` of all links.
    rest = (rated.select("row", F.explode("rare").alias("pair")).join(counts, "pair").groupBy("row")
            .agg(F.sum("n").alias("more"), F.sum(F.col("best").cast("long")).alias("more_best")))
    return (rated.join(rest, "row", "left")
            .select(F.col("id").cast(docs.schema[id_col].dataType).alias(id_col), "n_a", "n_b", "n_groups", "groups_sha256", "n_links",
                    (F.col("n_best") + F.coalesce("more_best", F.lit(0))).alias("n_best"),
                    (F.col("count_sum") + F.coalesce("more", F.lit(0))).alias("count_sum")))
