"""A cover tree over unit vectors and its dual traversal.

Level by level the covering radius halves: every node's points lie within the
node's radius of its centre, and the centre is also the centre of the node's
first child (the levels are nested).  Two nodes can hold a close pair only if
their centres are no farther apart than the threshold plus both radii, so
pairs of nodes are descended together and dropped as soon as that fails.

Where points lie about equally far apart, each would be a node of its own.  So
a node has a bounded number of children; its remaining points share a leaf.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np

LEAF = 256
MAX_CHILDREN = 32
ROUNDING = 1e-9


@dataclass
class Node:
    """``rows`` of the vectors around the centre ``rows[0]``; no children: compared one by one."""

    rows: np.ndarray
    radius: float
    children: list["Node"] = field(default_factory=list)
    centres: np.ndarray | None = None
    radii: np.ndarray | None = None


def distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosine))


def cover_tree(vectors: np.ndarray, rows: np.ndarray, near: float, scale: float = 2.0) -> Node:
    """The tree over ``vectors[rows]``; groups tighter than half of ``near`` aren't split further."""
    away = distance(vectors[rows] @ vectors[rows[0]])
    node = Node(rows, float(away.max()))
    if len(rows) <= LEAF or node.radius <= near / 2:
        return node
    while scale >= node.radius:
        scale /= 2
    left, away = rows, away
    while len(left) and len(node.children) < MAX_CHILDREN:
        inside = away <= scale
        inside[0] = True
        node.children.append(cover_tree(vectors, left[inside], near, scale))
        left = left[~inside]
        if len(left):
            away = distance(vectors[left] @ vectors[left[0]])
    if len(left):
        node.children.append(Node(left, float(away.max())))
    node.centres = vectors[[c.rows[0] for c in node.children]]
    node.radii = np.array([c.radius for c in node.children])
    return node


def close_pairs(vectors: np.ndarray, a: Node, b: Node, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All (row of a, row of b) whose cosine is ``least`` or more; a row meets itself where a and b overlap."""
    near, found, stack = float(distance(np.float64(least))), [], [(a, b)]
    while stack:
        a, b = stack.pop()
        if a.children and (not b.children or a.radius >= b.radius):
            split, whole, swapped = a, b, False
        elif b.children:
            split, whole, swapped = b, a, True
        else:
            i, j = np.nonzero(vectors[a.rows] @ vectors[b.rows].T >= least)
            found.append((a.rows[i], b.rows[j]))
            continue
        if whole.children:  # both levels at once, in one matrix product
            apart = distance(split.centres @ whole.centres.T) - split.radii[:, None] - whole.radii
            pairs = [(split.children[i], whole.children[j]) for i, j in np.argwhere(apart <= near + ROUNDING)]
        else:
            apart = distance(split.centres @ vectors[whole.rows[0]]) - split.radii - whole.radius
            pairs = [(split.children[i], whole) for i in np.flatnonzero(apart <= near + ROUNDING)]
        stack += [(y, x) for x, y in pairs] if swapped else pairs
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    return np.concatenate([i for i, _ in found]), np.concatenate([j for _, j in found])
