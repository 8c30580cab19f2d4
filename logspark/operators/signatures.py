"""Per-component signatures (pairwise-LCS fold) and cluster names."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logspark.functions.ids import dense_index
from logspark.functions.lcs import EPS, LcsLength, contains, lcs_tokens
from logspark.session import ship_package, work_dir

FOLD_IDS = 4096
WALK_ROWS = 1024
SIGNATURE_SCHEMA = "component long, feature array<string>, n_members long"


def dfs_order(ids: list[int], edges: list[tuple[int, int]]) -> list[int]:
    """Depth-first pre-order from the lowest id, lowest neighbour first."""
    adj: dict[int, list[int]] = {i: [] for i in ids}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
        adj.setdefault(b, []).append(a)
    for nbrs in adj.values():
        nbrs.sort()
    seen, order = set(), []
    for root in sorted(adj):
        if root in seen:
            continue
        stack = [root]
        while stack:
            v = stack.pop()
            if v in seen:
                continue
            seen.add(v)
            order.append(v)
            stack.extend(reversed([w for w in adj[v] if w not in seen]))
    return order


def fold_signature(tokens_by_id: dict, order: list[int]) -> list:
    """sig = first member; then sig = LCS(sig, next member) in ``order``."""
    sig = list(tokens_by_id[order[0]])
    for v in order[1:]:
        if not sig:
            break
        sig = lcs_tokens(sig, list(tokens_by_id[v]))
    return sig


def _fold_group(members: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    if members.empty:
        return pd.DataFrame({"component": [], "feature": [], "n_members": []})
    tokens_by_id = dict(zip(members["id"].tolist(), members["tokens"].tolist()))
    pairs = list(zip(edges["src"].tolist(), edges["dst"].tolist())) if not edges.empty else []
    order = dfs_order(sorted(tokens_by_id), pairs)
    sig = fold_signature(tokens_by_id, order)
    return pd.DataFrame({"component": [int(members["component"].iloc[0])], "feature": [sig],
                         "n_members": [len(tokens_by_id)]})


def cluster_signatures(members: DataFrame, edges: DataFrame) -> DataFrame:
    """One signature per component.

    ``members``: (component, id, tokens); ``edges``: (src, dst) similarity
    edges between member ids.  Members and their edges are co-grouped by
    component; the fold itself is sequential by definition (each step needs
    the previous signature), so one component is folded in one task.  Its
    memory is that component's own tokens and edges.
    """
    ship_package(members.sparkSession)
    comp = members.select(F.col("id").alias("src"), F.col("component").alias("_c"))
    e = edges.join(comp, "src").select(F.col("_c").alias("component"), "src", "dst")
    m = members.select(F.col("component").alias("component"), F.col("id").alias("id"), F.col("tokens").alias("tokens"))
    return (m.groupBy("component")
            .cogroup(e.groupBy("component"))
            .applyInPandas(_fold_group, SIGNATURE_SCHEMA))


def depth_first(members: list[list], s: float):
    """Positions of ``members`` in depth-first pre-order over their similar pairs, from the first one.

    The order is that of ``dfs_order`` over all similar pairs, but a pair is
    compared only when the walk asks for it: each member looks for its next
    unseen similar one from where it last stopped.
    """
    n = np.array([len(m) for m in members])
    need = np.ceil(n * s - EPS)
    unseen = np.ones(len(members), dtype=bool)
    unseen[0] = False
    yield 0
    path, lcs_with = [[0, 0]], LcsLength(members[0])
    while path:
        v, start = path[-1]
        if lcs_with.a is not members[v]:
            lcs_with = LcsLength(members[v])
        found = None
        while found is None and start < len(members):
            end = start + WALK_ROWS
            near = np.flatnonzero(unseen[start:end] & (n[start:end] >= need[v]) & (need[start:end] <= n[v])) + start
            found = next((w for w in near.tolist() if lcs_with(members[w]) >= max(need[v], need[w])), None)
            start = end if found is None else found + 1
        path[-1][1] = start
        if found is None:
            path.pop()
        else:
            unseen[found] = False
            yield found
            path.append([found, 0])


def walk_signature(members: list[list], s: float) -> list:
    """The signature that ``fold_signature`` gives in ``depth_first`` order.

    A member that contains the signature leaves it as it is, so the walk ends
    as soon as all members do.
    """
    order = depth_first(members, s)
    sig, checked = members[next(order)], 0
    for v in order:
        while checked < len(members) and contains(members[checked], sig):
            checked += 1
        if checked == len(members):
            break
        if not contains(members[v], sig):
            sig = lcs_tokens(sig, members[v])
    return sig


def walked_signatures(members: DataFrame, s: float) -> DataFrame:
    """(component, feature, n_members) as ``cluster_signatures`` gives them with all pairs of similarity ``s`` as edges.

    ``members``: (component, id, tokens), tokens without spaces.  One task folds
    one component and holds its tokens; the edges are never listed.
    """
    def fold(rows: pd.DataFrame) -> pd.DataFrame:
        rows, shared = rows.sort_values("id"), {}
        sequences = [[shared.setdefault(t, t) for t in text.split(" ")] for text in rows["text"]]
        return pd.DataFrame({"component": rows["component"].iloc[:1].to_numpy(), "feature": [walk_signature(sequences, s)],
                             "n_members": [len(rows)]})
    ship_package(members.sparkSession)
    return (members.select("component", "id", F.array_join("tokens", " ").alias("text"))
            .groupBy("component").applyInPandas(fold, SIGNATURE_SCHEMA))


def _fold_rows(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("id")
    sig = fold_signature(dict(enumerate(rows["tokens"])), list(range(len(rows))))
    return pd.DataFrame({"component": rows["component"].iloc[:1].to_numpy(), "id": [int(rows["id"].iloc[0]) // FOLD_IDS],
                         "tokens": [sig]})


def template_signatures(members: DataFrame) -> DataFrame:
    """(component, feature): a common subsequence of all members of each component.

    ``members``: (component, id, tokens), ids unique and from 0 on.  Ranges of
    ``FOLD_IDS`` ids are folded in parallel, then ranges of the results, until
    one is left per component, so no task gets more than ``FOLD_IDS`` rows of
    a component.  Which of several equally long subsequences remains follows
    the order of the ids.
    """
    ship_package(members.sparkSession)
    work_dir(members.sparkSession)
    rows = members.select("component", F.col("id").cast("long").alias("id"), "tokens")
    top = rows.agg(F.max("id")).first()[0]
    while top:
        rows = (rows.groupBy("component", F.expr(f"id div {FOLD_IDS}")).applyInPandas(
            _fold_rows, "component long, id long, tokens array<string>").checkpoint(eager=True))
        top //= FOLD_IDS
    return rows.select("component", F.col("tokens").alias("feature"))


def name_clusters(components: DataFrame, order_col: str, offset=0, prefix: str = "L_") -> DataFrame:
    """Label every component ``prefix + (rank + offset)``, rank from 0 by ``order_col``.

    ``offset`` may be an int or a one-row DataFrame column value (such as the
    row count of an existing feature library).
    """
    ranked = dense_index(components, [F.col(order_col)], "_rank", start=0)
    if isinstance(offset, DataFrame):
        ranked = ranked.join(F.broadcast(offset.select(F.col(offset.columns[0]).alias("_off"))), how="inner")
    else:
        ranked = ranked.withColumn("_off", F.lit(int(offset)))
    return ranked.withColumn("label", F.concat(F.lit(prefix), (F.col("_rank") + F.col("_off")).cast("string"))) \
        .drop("_rank", "_off")
