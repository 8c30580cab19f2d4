"""Hard negatives for training on embeddings: near vectors of another label.

Every vector is stored with the mean and deviation of its segments: the whole
vector first, then its quarters, and so on.  For two vectors the products of
the means, plus or minus the products of the deviations, bound the part of
their score that a segment gives (the Cauchy-Schwarz inequality), so most
pairs can be left out before they are scored.  The bounds are refined segment
by segment size, and only pairs that every level lets through get exact scores.

Anchors are dealt in blocks of ``BLOCK``, each compared with all vectors where
those lie.  One vector in ``SAMPLE`` is scored first: its best scores are ones
that the best of all can't fall below, which is what the bounds are held against.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logspark.functions.ids import dense_index
from logspark.llm.common import written
from logspark.session import new_subdir, ship_package, work_dir

BLOCK, ROWS, SAMPLE = 1024, 2048, 32
SEGMENTS = (1, 4, 16)
FOUND = "anchor int, window int, id long, score double"


def summaries(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Means and deviations of the segments of each row, level after level, times the root of the segment's length.

    Rows are cut into equal segments; a rest that fills none is padded with zeros.
    """
    means, deviations = [], []
    for n in SEGMENTS:
        length = -(-vectors.shape[1] // n)
        cut = np.pad(vectors, ((0, 0), (0, n * length - vectors.shape[1]))).reshape(len(vectors), n, length)
        means.append(cut.mean(2) * np.sqrt(length))
        deviations.append(cut.std(2) * np.sqrt(length))
    return np.concatenate(means, 1), np.concatenate(deviations, 1)


def quantized(vectors, dims: int, scale: int) -> np.ndarray:
    """One row per vector: its components times ``scale``, rounded down, and zeros up to ``dims``."""
    out = np.zeros((len(vectors), dims))
    for row, v in zip(out, vectors):
        row[:len(v)] = v
    return np.floor(out * scale)


@dataclass
class Anchors:
    """A block of anchors and, for each of its windows, the range of scores that is wanted of other vectors."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    same: bool  # wanted are vectors of the anchor's label, or of any other
    least: np.ndarray  # anchors x windows
    most: np.ndarray
    k: int

    def candidates(self, ids, labels, means, deviations) -> tuple[np.ndarray, np.ndarray]:
        """Rows that some anchor may want, and for these which anchors do."""
        rows = np.arange(len(ids))
        alive = ((labels[:, None] == self.labels) == self.same) & (ids[:, None] != self.ids)
        floor, roof, start = self.least.min(1), self.most.max(1), 0
        for n in SEGMENTS:
            level = slice(start, start := start + n)
            middle = means[rows, level] @ self.means[:, level].T
            spread = deviations[rows, level] @ self.deviations[:, level].T
            slack = 1e-9 * (np.abs(middle) + spread) + 1e-6
            alive &= (middle + spread + slack >= floor) & (middle - spread - slack <= roof)
            left = alive.any(1)
            rows, alive = rows[left], alive[left]
        return rows, alive

    def best(self, ids, labels, vectors, means, deviations) -> pd.DataFrame:
        """The ``k`` best rows of every window of every anchor; higher scores first, then smaller ids."""
        rows, alive = self.candidates(ids, labels, means, deviations)
        scores, found = vectors[rows] @ self.vectors.T, []
        for w in range(self.least.shape[1]):
            wanted = np.where(alive & (scores >= self.least[:, w]) & (scores <= self.most[:, w]), scores, -np.inf)
            if len(rows) > self.k:
                wanted[wanted < np.partition(wanted, -self.k, axis=0)[-self.k]] = -np.inf
            row, anchor = np.nonzero(wanted > -np.inf)
            found.append(pd.DataFrame({"anchor": anchor.astype(np.int32), "window": np.int32(w), "id": ids[rows[row]], "score": scores[row, anchor]}))
        return first(pd.concat(found), self.k)


def first(found: pd.DataFrame, k: int) -> pd.DataFrame:
    found = found.sort_values(["anchor", "window", "score", "id"], ascending=[True, True, False, True])
    return found[found.groupby(["anchor", "window"]).cumcount() < k]


def best_of_all(points: DataFrame, block: Anchors) -> DataFrame:
    """(anchor, window, id, score, place): ``Anchors.best`` over all points, ``place`` from 1."""
    def of(batches):
        kept = pd.DataFrame({"anchor": [], "window": [], "id": [], "score": []})
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                part = batch.iloc[at:at + ROWS]
                new = block.best(part["id"].to_numpy(), part["label"].to_numpy(), *map(np.stack, (part["vector"], part["means"], part["deviations"])))
                if len(new):
                    kept = first(pd.concat([kept, new]), block.k) if len(kept) else new
        yield kept

    place = F.row_number().over(Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id"))
    return points.mapInPandas(of, FOUND).withColumn("place", place).filter(F.col("place") <= block.k)


def with_floor(points: DataFrame, block: Anchors) -> Anchors:
    """``block`` without the scores that a sample of the points already surpasses ``k`` times."""
    sample = points.filter(F.pmod(F.xxhash64("id"), F.lit(SAMPLE)) == 0)
    last = best_of_all(sample, block).filter(F.col("place") == block.k).toPandas()
    least = block.least.copy()
    least[last["anchor"], last["window"]] = last["score"]
    return replace(block, least=least)


def mine(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
         positives: int = 5, negatives: int = 10, least: int = 30, most: int = 90, scale: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every row with ``is_anchor``.

    A score is the inner product of two vectors whose components were
    multiplied by ``scale`` and rounded down.  An anchor's positives are the
    ``positives`` best-scored other vectors of its label; each gets the
    ``negatives`` best vectors of other labels that score between ``least`` and
    ``most`` percent of it.  Ties go to smaller ids.

    Rows without an id, label or vector, or with a component that is null or not
    finite, take no part.  Of rows with one id, that with the least label and
    vector counts.  Shorter vectors are filled up with zeros.  Other columns
    are ignored.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    work_dir(spark)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"),
                          F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    usable = written(rows.filter(F.col("id").isNotNull() & F.col("label").isNotNull()
                                 & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
                     .groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row")).select("id", "row.*"), "vectors")
    dims = usable.agg(F.max(F.size("vector"))).first()[0] or 1

    def summarize(batches):
        for batch in batches:
            whole = quantized(batch["vector"], dims, scale)
            means, deviations = summaries(whole)
            yield batch.assign(vector=list(whole), means=list(means), deviations=list(deviations))
    columns = ", ".join(f"{c} {kind}" for c, kind in usable.dtypes)
    points = written(usable.mapInPandas(summarize, f"{columns}, means array<double>, deviations array<double>"), "summaries")
    anchors = dense_index(points.filter("is_anchor"), [F.col("id")], "number")
    out, id_type = f"{new_subdir(spark, 'hard-negatives')}/rows", usable.schema["id"].dataType.simpleString()
    columns = f"anchor_id {id_type}, positive_id {id_type}, rank int, negative_id {id_type}, positive_score long, negative_score long"
    spark.createDataFrame([], columns).write.parquet(out)
    for start in range(0, anchors.count(), BLOCK):
        rows = anchors.filter(F.col("number").between(start, start + BLOCK - 1)).orderBy("number").toPandas()
        anything = np.full((len(rows), 1), np.inf)
        block = Anchors(rows["id"].to_numpy(), rows["label"].to_numpy(), *map(np.stack, (rows["vector"], rows["means"], rows["deviations"])),
                        same=True, least=-anything, most=anything, k=positives)
        near = best_of_all(points, with_floor(points, block)).toPandas()
        if near.empty:
            continue
        # Each positive opens a window of its own; an anchor with fewer positives has empty ones.
        low, high = np.full((len(rows), positives), np.inf), np.full((len(rows), positives), -np.inf)
        low[near["anchor"], near["place"] - 1] = np.ceil(least * near["score"] / 100)
        high[near["anchor"], near["place"] - 1] = np.floor(most * near["score"] / 100)
        hard = best_of_all(points, with_floor(points, replace(block, same=False, least=low, most=high, k=negatives)))
        known = spark.createDataFrame(pd.DataFrame({
            "anchor": near["anchor"], "window": near["place"] - 1, "anchor_id": block.ids[near["anchor"]], "positive_id": near["id"],
            "positive_score": near["score"]}))
        (hard.join(F.broadcast(known), ["anchor", "window"])
         .select("anchor_id", "positive_id", F.col("place").alias("rank"), F.col("id").alias("negative_id"),
                 F.col("positive_score").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
         .write.mode("append").parquet(out))
    return spark.read.schema(columns).parquet(out)
