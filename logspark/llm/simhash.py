"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A fingerprint has 64 bits; texts whose fingerprints differ in at most
``max_bits`` bits are linked.  Equal fingerprints are folded into one point
first, so a text copied a million times costs one point.

Distances between unrelated 64-bit fingerprints all lie near 32, where a
vantage-point tree can prune little.  Each fingerprint is therefore cut into
``PARTS`` bit ranges: two fingerprints within ``max_bits`` are within
``max_bits // PARTS`` in at least one range (pigeonhole), and a tree over one
range prunes by that much smaller radius.  A tree node splits the points by
their distance to a vantage point; its leaves are the shards.  Every point
has one home leaf and also visits each leaf that the triangle inequality
can't rule out, so every pair meets in some leaf, where the full 64 bits are
compared.  Crowded leaves are cut into blocks that meet pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.llm.common import local_components, written
from logspark.operators.graph import connected_components
from logspark.session import ship_package, work_dir

SEED = 42
PARTS = 3
LEAF_POINTS = 1000
BLOCK_POINTS = 8192
SAMPLE_POINTS = 65536
HASH_BLOCK = 65536


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """SimHash of the text's word shingles as a signed 64-bit integer.

    A-Z are lower-cased; words are separated by ASCII white space.  A text
    with fewer than ``shingle`` words is one shingle; one without words (or
    null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    span = min(shingle, len(words))
    starts, ends = starts[: len(words) - span + 1], ends[span - 1:]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(starts), HASH_BLOCK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[i:i + HASH_BLOCK].tolist(), ends[i:i + HASH_BLOCK].tolist())], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(starts), bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle: int) -> DataFrame:
    """(id, fingerprint) of every row of ``docs``."""
    @F.pandas_udf("long")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64")

    ship_package(docs.sparkSession)
    return docs.select(F.col(id_col).alias("id"), of(F.col(text_col)).alias("fingerprint"))


class VantageTree:
    """A vantage-point tree over one bit range of the fingerprints.

    ``sample`` only shapes the tree; any point can be routed through it.
    """

    def __init__(self, sample: np.ndarray, shift: int, width: int, radius: int, leaf_share: float, first_leaf: int):
        self.shift, self.mask, self.radius = np.uint64(shift), np.uint64((1 << width) - 1), radius
        self.nodes: list[tuple] = []  # (vantage, threshold, inner, outer); a leaf is ~number
        self.leaves = first_leaf
        self.smallest = max(4.0, leaf_share * len(sample))
        self.root = self._grow(self._part(sample), np.random.default_rng(SEED))

    def _part(self, prints: np.ndarray) -> np.ndarray:
        return (prints.view(np.uint64) >> self.shift) & self.mask

    def _grow(self, points: np.ndarray, rng) -> int:
        best = None
        if len(points) > self.smallest:
            for vantage in rng.choice(points, 4):  # the split that sends the fewest points to both sides
                near = np.cumsum(np.bincount(np.bitwise_count(points ^ vantage), minlength=65))
                for t in range(64):
                    if min(near[t], len(points) - near[t]) >= len(points) / 4:
                        both = near[min(64, t + self.radius)] - (near[t - self.radius] if t >= self.radius else 0)
                        best = min(best or (np.inf,), (both, int(vantage), t))
        if best is None:
            self.leaves += 1
            return ~(self.leaves - 1)
        _, vantage, t = best
        inside = np.bitwise_count(points ^ np.uint64(vantage)) <= t
        self.nodes.append(None)
        at = len(self.nodes) - 1
        self.nodes[at] = (np.uint64(vantage), t, self._grow(points[inside], rng), self._grow(points[~inside], rng))
        return at

    def route(self, prints: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """(leaf, positions of the points that visit it, which of them live there).

        Of two close points that a node separates, the outer one visits the
        inner side; a visitor goes wherever a close point may live.
        """
        part, r = self._part(prints), self.radius
        stack = [(self.root, np.arange(len(prints)), np.ones(len(prints), bool))]
        while stack:
            at, rows, home = stack.pop()
            if not len(rows):
                continue
            if at < 0:
                yield ~at, rows, home
                continue
            vantage, t, inner, outer = self.nodes[at]
            far = np.bitwise_count(part[rows] ^ vantage).astype(np.int64) - t
            go_in, go_out = far <= r, np.where(home, far > 0, far > -r)
            stack.append((inner, rows[go_in], home[go_in] & (far[go_in] <= 0)))
            stack.append((outer, rows[go_out], home[go_out]))


def _trees(points: DataFrame, total: int, max_bits: int) -> list[VantageTree]:
    """One tree per bit range, shaped by a bounded, repeatable sample of the points."""
    keep = max(1, total // SAMPLE_POINTS)
    rows = points.select("fingerprint").filter(F.pmod(F.xxhash64("fingerprint"), F.lit(keep)) == 0) \
        .limit(2 * SAMPLE_POINTS).toPandas()
    sample = np.sort(rows["fingerprint"].to_numpy(np.int64))
    edges = np.linspace(0, 64, PARTS + 1).astype(int)
    trees, leaf = [], 0
    for low, high in zip(edges[:-1].tolist(), edges[1:].tolist()):
        trees.append(VantageTree(sample, low, high - low, max_bits // PARTS, LEAF_POINTS / max(total, 1), leaf))
        leaf = trees[-1].leaves
    return trees


def _links_in_leaf(left: pd.DataFrame, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the pairs within ``max_bits``, at least one of each living in the leaf."""
    prints, home = left["fingerprint"].to_numpy(np.int64).view(np.uint64), left["home"].to_numpy(bool)
    side = left["side"].to_numpy()
    found = []
    at_home = np.flatnonzero(home)
    for i in range(0, len(at_home), 256):
        rows = at_home[i:i + 256]
        close = np.bitwise_count(prints[rows, None] ^ prints[None, :]) <= max_bits
        a, b = np.nonzero(close)
        a = rows[a]
        fresh = (a != b) & ((side[a] != side[b]) | (side[a] == 2))
        found.append((a[fresh], b[fresh]))
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def linked_points(points: DataFrame, max_bits: int) -> DataFrame:
    """(src, dst) edges between points (id, fingerprint) with distinct fingerprints.

    They join exactly the points that a chain of pairs within ``max_bits``
    joins; a dense group of k points gives about k edges, not k * k.
    """
    trees = _trees(points, points.count(), max_bits)

    def visits(batches):
        for batch in batches:
            prints = batch["fingerprint"].to_numpy(np.int64)
            found = [(leaf, len(rows)) for tree in trees for leaf, rows, _ in tree.route(prints)]
            yield pd.DataFrame(found, columns=["leaf", "n"]).astype("int64")

    ship_package(points.sparkSession)
    crowd = (points.select("fingerprint").mapInPandas(visits, "leaf long, n long")
             .groupBy("leaf").agg(F.sum("n").alias("n")).filter(F.col("n") > BLOCK_POINTS).toPandas())
    blocks = dict(zip(crowd["leaf"].tolist(), (-(-crowd["n"] // BLOCK_POINTS)).tolist()))

    def deal(batches):
        for batch in batches:
            ids, prints = batch["id"].to_numpy(), batch["fingerprint"].to_numpy(np.int64)
            out = []
            for tree in trees:
                for leaf, rows, home in tree.route(prints):
                    n = blocks.get(leaf, 1)
                    own = (prints[rows].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(n)
                    for other in range(n):  # side: 0 and 1 meet each other, 2 meets itself
                        low, high = np.minimum(own, other).astype(np.int64), np.maximum(own, other).astype(np.int64)
                        side = np.where(own == other, 2, (own > other).astype(np.int64))
                        out.append(pd.DataFrame({"leaf": leaf, "a": low, "b": high, "side": side, "home": home,
                                                 "id": ids[rows], "fingerprint": prints[rows]}))
            if out:
                yield pd.concat(out)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        a, b = _links_in_leaf(group, max_bits)
        root = local_components(len(group), a, b)
        ids = group["id"].to_numpy()
        moved = root != np.arange(len(group))
        return pd.DataFrame({"src": ids[moved], "dst": ids[root[moved]]})

    dealt = points.mapInPandas(deal, "leaf long, a long, b long, side long, home boolean, id long, fingerprint long")
    return dealt.groupBy("leaf", "a", "b").applyInPandas(link, "src long, dst long").distinct()


def _classes(prints: DataFrame, max_bits: int) -> DataFrame:
    """(_print, root, first) per fingerprint: its class, and the smallest id that has it."""
    points = written(prints.groupBy("fingerprint").agg(F.min("id").alias("first")).withColumn("id", F.col("fingerprint")), "points")
    edges = written(linked_points(points.select("id", "fingerprint"), max_bits), "fingerprint-links")
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    roots = connected_components(ends, edges)
    return written(points.join(roots, "id", "left").select(
        F.col("fingerprint").alias("_print"), F.coalesce("component", "id").alias("root"), "first"), "classes")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                    max_bits: int = 4) -> DataFrame:
    """(id_col, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that a chain of links reaches, the
    row's own included.  Null, empty and blank texts have fingerprint 0 and
    link like any other.  Rows with a null id link others, but have a null
    component themselves.  Repeated rows give repeated results; other
    columns of ``docs`` are ignored.
    """
    work_dir(docs.sparkSession)
    prints = written(fingerprints(docs, id_col, text_col, shingle), "fingerprints")
    classes = _classes(prints, max_bits)
    names = classes.groupBy("root").agg(F.min("first").alias("component_id"))
    return (prints.join(classes.join(names, "root"), F.col("fingerprint") == F.col("_print"), "left")
            .select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                    F.when(F.col("id").isNotNull(), F.col("component_id")).alias("component_id")))


def keep_representatives(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4,
                         max_bits: int = 4) -> DataFrame:
    """One row of ``docs`` for each class of near-duplicates: that with the smallest id, null ids last.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    work_dir(docs.sparkSession)
    # The row stays in one column, so that no name of its own can clash.
    whole = docs.select(F.struct("*").alias("doc"), F.col(text_col).alias("text"))
    # Stored once, so that every later step sees the same numbers.
    rows = written(fingerprints(whole, "doc", "text", shingle).select(
        F.col("id").alias("doc"), "fingerprint", F.monotonically_increasing_id().alias("row")), "numbered-rows")
    classes = _classes(rows.select(F.col("row").alias("id"), "fingerprint"), max_bits)
    best = (rows.select("row", "fingerprint", F.col("doc")[id_col].alias("id")).join(classes, F.col("fingerprint") == F.col("_print")).groupBy("root")
            .agg(F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id", "row")).alias("best")).select("best.row"))
    # The list is short next to the documents, and broadcast when small, so
    # the texts are shuffled only where many documents go.
    others = written(rows.select("row").join(best, "row", "left_anti"), "others")
    return rows.join(others, "row", "left_anti").select("doc.*")
