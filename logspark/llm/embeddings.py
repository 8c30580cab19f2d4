"""Exact near-duplicates among embeddings, by cover trees on two scales.

Equal vectors of a label are folded into one point first.  A label with many
points is cut into cells around a bounded number of pivots, the top level of
its tree, and crowded cells into blocks.  Two cells meet only if the triangle
inequality lets them hold a close pair, and each vector only joins the cells
that it may have a partner in; where two blocks meet, a task builds a cover
tree of each and descends both together.

How much is pruned depends on the vectors.  Where nearly all pairs of a label
are about equally far apart, as with random directions, no exact method prunes
much between cells, and the work grows with the square of a label's points.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logspark.llm.common import local_components, written
from logspark.llm.cover_tree import ROUNDING, close_pairs, cover_tree, distance
from logspark.operators.graph import connected_components
from logspark.session import ship_package, work_dir

CELL_POINTS = 2048
MAX_PIVOTS = 1024


def _unit(vectors) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    found /= np.abs(found).max(1, keepdims=True)  # keeps squares of tiny and huge components in range
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _pivots(points: DataFrame, sizes: DataFrame) -> dict[tuple, tuple[np.ndarray, np.ndarray]]:
    """{(label, dims): unit vectors} for the largest groups, ``MAX_PIVOTS`` vectors in all at most."""
    large = sizes.filter(F.col("n") > CELL_POINTS).orderBy(F.desc("n"), "label", "dims").limit(MAX_PIVOTS // 2).collect()
    total = sum(r.n for r in large)
    wanted = [(r.label, r.dims, int(min(-(-r.n // CELL_POINTS), max(1, MAX_PIVOTS * r.n // total)))) for r in large]
    if not wanted:
        return {}
    spark = points.sparkSession
    wanted = F.broadcast(spark.createDataFrame(wanted, f"label {points.schema['label'].dataType.simpleString()}, dims int, wanted int"))
    place = F.row_number().over(Window.partitionBy("label", "dims").orderBy(F.xxhash64("id"), "id"))
    rows = (points.select("id", "label", "dims").withColumn("place", place).filter(F.col("place") <= MAX_PIVOTS)
            .join(wanted, ["label", "dims"]).filter(F.col("place") <= F.col("wanted")).select("id"))
    found = points.join(F.broadcast(rows), "id").orderBy("id").collect()
    groups: dict = {}
    for r in found:
        groups.setdefault((r.label, r.dims), []).append(r.vector)
    return {k: _unit(v) for k, v in groups.items()}


def linked_vectors(points: DataFrame, least: float) -> DataFrame:
    """(id, links, root) for points (id, label, dims, vector, copies) with a close partner.

    ``links`` counts the partners met in one task, copies included, and
    ``root`` is a point of the same class; sum and join them over all rows.
    """
    sizes = written(points.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n")), "label-sizes")
    pivots, near = _pivots(points, sizes), float(distance(np.float64(least)))

    def place(batches):
        """Each point's cell (nearest pivot) and distance to it."""
        for batch in batches:
            out = []
            for key, rows in batch.groupby(["label", "dims"]):
                cosines = _unit(rows["vector"]) @ pivots[key].T
                cell = cosines.argmax(1)
                out.append(pd.DataFrame({"label": key[0], "dims": key[1], "cell": cell, "away": distance(cosines[np.arange(len(rows)), cell])}))
            if out:
                yield pd.concat(out)

    label = points.schema["label"].dataType.simpleString()
    ship_package(points.sparkSession)
    cells: dict = {}
    if pivots:
        keys = points.sparkSession.createDataFrame(list(pivots), f"label {label}, dims int")
        # One row per pivot at most.
        for r in (points.join(F.broadcast(keys), ["label", "dims"]).select("label", "dims", "vector")
                  .mapInPandas(place, f"label {label}, dims int, cell int, away double")
                  .groupBy("label", "dims", "cell").agg(F.count(F.lit(1)).alias("n"), F.max("away").alias("radius")).collect()):
            cells.setdefault((r.label, r.dims), {})[r.cell] = (-(-r.n // CELL_POINTS), r.radius)

    def deal(batches):
        """Each point to every pair of blocks that its own block forms with one that may hold a partner."""
        for batch in batches:
            out = []
            for key, rows in batch.groupby(["label", "dims"]):
                spot = rows["id"].to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
                if key in pivots:
                    cosines = _unit(rows["vector"]) @ pivots[key].T
                    cell, away, known = cosines.argmax(1), distance(cosines), cells[key]
                else:  # one cell, everything in reach
                    blocks = -(-int(rows["n"].iloc[0]) // CELL_POINTS)
                    cell, away, known = np.zeros(len(rows), int), np.zeros((len(rows), 1)), {0: (blocks, 0.0)}
                block = (spot % np.array([known[c][0] for c in cell], np.uint64)).astype(np.int64)
                own = cell * (1 << 32) + block
                for other, (blocks, radius) in known.items():
                    reach = np.flatnonzero((away[:, other] <= near + radius + ROUNDING) | (cell == other))
                    for b in range(blocks):
                        there = other * (1 << 32) + b
                        part = rows.iloc[reach][["label", "dims", "id", "vector", "copies"]]
                        out.append(part.assign(a=np.minimum(own[reach], there), b=np.maximum(own[reach], there), second=own[reach] > there))
            if out:
                yield pd.concat(out)

    def link(group: pd.DataFrame) -> pd.DataFrame:
        vectors, second = _unit(group["vector"]), group["second"].to_numpy(bool)
        ids, copies, n = group["id"].to_numpy(), group["copies"].to_numpy(), len(group)
        if group["a"].iloc[0] == group["b"].iloc[0]:
            tree = cover_tree(vectors, np.arange(n), near)
            left, right = close_pairs(vectors, tree, tree, least)
            left, right = left[left != right], right[left != right]
        elif second.all() or not second.any():
            left = right = np.empty(0, np.int64)
        else:
            a, b = (cover_tree(vectors, np.flatnonzero(x), near) for x in (~second, second))
            left, right = close_pairs(vectors, a, b, least)
            left, right = np.concatenate([left, right]), np.concatenate([right, left])
        links = np.bincount(left, copies[right], n).astype(np.int64)
        root = ids[local_components(n, left, right)]
        return pd.DataFrame({"id": ids, "links": links, "root": root})[links > 0]

    dealt = points.join(sizes, ["label", "dims"]).mapInPandas(
        deal, f"label {label}, dims int, id long, vector {points.schema['vector'].dataType.simpleString()}, copies long, "
              "a long, b long, second boolean")
    return dealt.groupBy("label", "dims", "a", "b").applyInPandas(link, "id long, links long, root long")


def near_duplicates(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    least: float = 0.93) -> DataFrame:
    """(id_col, n_links, component_id, kept) for every row of ``vectors``.

    Rows of one label (not null) are linked when their cosine, in double
    precision, is ``least`` or more.  Null and zero vectors and those with null or
    non-finite components link with nothing, nor do vectors of different
    lengths.  ``component_id`` is the smallest id that links reach.  Ids are
    taken as unique and not null; other columns are ignored.
    """
    work_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    usable = rows.filter(F.col("label").isNotNull() & F.col("id").isNotNull()
                         & F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                         & F.exists("vector", lambda x: x != 0)).withColumn("dims", F.size("vector"))
    points = written(usable.groupBy("label", "dims", "vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")), "points")
    found = written(linked_vectors(points, least), "vector-links")
    edges = written(found.filter(F.col("id") != F.col("root")).select(F.col("id").alias("src"), F.col("root").alias("dst")).distinct(), "edges")
    ends = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()
    roots = connected_components(ends, edges)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    classes = written(points.join(links, "id", "left").join(roots, "id", "left").select(
        "label", "dims", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")).filter((F.col("n_links") > 0)), "classes")
    linked = usable.join(classes, ["label", "dims", "vector"]).select("id", "n_links", "component_id")
    return (rows.select("id").join(linked, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "id").cast("long").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
