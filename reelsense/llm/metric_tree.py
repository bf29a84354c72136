"""Metric trees that find the nearest codebook entry of many vectors at once.

A tree is built middle-out with anchors: pivots far from each other each own the
vectors nearest to them, are joined pairwise into ever larger balls, and each
one's vectors are divided in the same way.  A ball keeps the count and the sum of its
vectors.  To assign vectors to entries, a ball takes over the entries that its parent
could not exclude and excludes those that another entry beats everywhere in the
ball.  Once one entry is left, the ball belongs to it as a whole and its cached sum
and count stand for its vectors.

All components are integers.  Bounds are compared with a margin above their rounding error
and distances are exact, so the result equals that of comparing every vector with every entry.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

LEAF_SIZE = 16
EXACT = 2 ** 53  # below it, sums of products of integers are exact in floating point
MARGIN = 1e-9


@dataclass
class MetricTree:
    """Balls in the order of their level; ball 0 holds all vectors."""

    points: np.ndarray  # int64, one row a vector, those of a ball next to each other
    order: np.ndarray  # place of each row in the input
    first: np.ndarray
    last: np.ndarray
    parent: np.ndarray
    level: np.ndarray
    leaf: np.ndarray
    radius: np.ndarray
    sums: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances between the rows of two integer matrices, exact, in the smallest sufficient type."""
    most = (int(np.abs(a).max(initial=0)) + int(np.abs(b).max(initial=0))) ** 2 * max(a.shape[-1], 1)
    kind = np.float64 if most < EXACT else np.int64
    x, y = a.astype(kind), b.astype(kind)
    return (x * x).sum(-1)[:, None] - 2 * (x @ y.T) + (y * y).sum(-1)[None, :]


def _anchors(points: np.ndarray) -> list[np.ndarray]:
    """Row numbers owned by each of about sqrt(n) anchors.

    The next pivot is the vector farthest from its own anchor.  It takes over the vectors
    nearer to it; those within half the distance between the two pivots cannot be.
    """
    own = np.sqrt(((points - points[0]) ** 2).sum(1))
    owner, pivots = np.zeros(len(points), np.int64), [0]
    for _ in range(math.isqrt(len(points) - 1)):
        far = int(own.argmax())
        if own[far] == 0:
            break
        between = np.sqrt(((points[pivots] - points[far]) ** 2).sum(1))
        open_ = np.flatnonzero(own * 2 > between[owner])
        new = np.sqrt(((points[open_] - points[far]) ** 2).sum(1))
        taken = open_[new < own[open_]]
        own[taken], owner[taken] = new[new < own[open_]], len(pivots)
        pivots.append(far)
    return [np.flatnonzero(owner == i) for i in range(len(pivots))]


def _join(groups: list, points: np.ndarray):
    """Joins groups pairwise, always the two whose common ball is smallest, into one nested pair."""
    centres = np.array([points[g].mean(0) for g in groups])
    radii = np.array([np.sqrt(((points[g] - c) ** 2).sum(1).max()) for g, c in zip(groups, centres)])
    sizes, nodes = np.array([len(g) for g in groups]), list(groups)
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(-1))
    width = np.maximum(apart + radii[:, None] + radii[None], 2 * np.maximum(radii[:, None], radii[None]))
    np.fill_diagonal(width, np.inf)
    for _ in range(len(groups) - 1):
        i, j = sorted(divmod(int(width.argmin()), len(groups)))
        centre = (centres[i] * sizes[i] + centres[j] * sizes[j]) / (sizes[i] + sizes[j])
        radii[i] = max(radii[k] + np.sqrt(((centres[k] - centre) ** 2).sum()) for k in (i, j))
        centres[i], sizes[i], nodes[i], nodes[j] = centre, sizes[i] + sizes[j], (nodes[i], nodes[j]), None
        row = np.maximum(np.sqrt(((centres - centre) ** 2).sum(1)) + radii[i] + radii, 2 * np.maximum(radii[i], radii))
        row[[n is None for n in nodes]] = np.inf
        row[i] = np.inf
        width[i], width[:, i], width[j], width[:, j] = row, row, np.inf, np.inf
    return nodes[0]


def build_tree(vectors: np.ndarray) -> MetricTree:
    """The tree of the rows of an integer matrix with at least one row."""
    points = vectors.astype(np.float64)
    order: list[np.ndarray] = []
    balls: list[list[int]] = []  # first, last, parent, level, leaf
    placed = 0
    # Depth first, so that the vectors of a ball are placed next to each other.
    todo: list[tuple[object, int, int]] = [(np.arange(len(points)), -1, 0)]
    while todo:
        node, parent, level = todo.pop()
        if isinstance(node, np.ndarray) and len(node) > LEAF_SIZE:
            groups = _anchors(points[node])
            node = _join([node[g] for g in groups], points) if len(groups) > 1 else node
        balls.append([placed, placed, parent, level, isinstance(node, np.ndarray)])
        if isinstance(node, np.ndarray):
            order.append(node)
            placed += len(node)
            at = len(balls) - 1
            while at >= 0:
                balls[at][1] = placed
                at = balls[at][2]
        else:
            todo += [(child, len(balls) - 1, level + 1) for child in node]
    table = np.array(balls, dtype=np.int64)
    by_level = np.argsort(table[:, 3], kind="stable")
    place = np.empty(len(table), np.int64)
    place[by_level] = np.arange(len(table))
    first, last, parent, level, leaf = table[by_level].T
    rows = np.concatenate(order)
    kept = vectors[rows].astype(np.int64)
    totals = np.vstack([np.zeros((1, kept.shape[1]), np.int64), kept.cumsum(0)])
    sums = totals[last] - totals[first]
    centres = sums / (last - first)[:, None]
    radius = np.array([np.sqrt(((kept[a:b] - c) ** 2).sum(1).max()) for a, b, c in zip(first, last, centres)])
    return MetricTree(kept, rows, first, last, np.where(parent < 0, -1, place[parent]), level, leaf.astype(bool),
                      radius, sums)


def assign(tree: MetricTree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The nearest entry of every row of ``tree.points``, and the count and sum of the rows of each entry.

    Of equally near entries the first counts.
    """
    nearest = np.empty(len(tree.points), np.int64)
    counts, sums = np.zeros(len(entries), np.int64), np.zeros(entries.shape, np.int64)
    plain = entries.astype(np.float64)
    between = np.sqrt(np.maximum(squared(entries, entries), 0).astype(np.float64))
    # Of equal entries only the first can win.
    first_of_equals = np.zeros(len(entries), bool)
    first_of_equals[np.unique(entries, axis=0, return_index=True)[1]] = True
    left = np.zeros((len(tree.first), len(entries)), bool)
    undecided = np.zeros(len(tree.first), bool)
    rest = []
    for level in range(int(tree.level.max()) + 1):
        balls = np.flatnonzero(tree.level == level)
        if level:
            balls = balls[undecided[tree.parent[balls]]]
        if not len(balls):
            break
        inherited = left[tree.parent[balls]] if level else np.repeat(first_of_equals[None], len(balls), 0)
        centres = tree.sums[balls] / (tree.last - tree.first)[balls, None]
        lengths, norms = (centres ** 2).sum(1)[:, None], (plain ** 2).sum(1)[None]
        away = np.where(inherited, lengths - 2 * (centres @ plain.T) + norms, np.inf)
        best = away.argmin(1)
        ahead = away - away[np.arange(len(balls)), best][:, None]
        # An entry is beaten everywhere in the ball if the whole ball lies on the better one's side of their bisector.
        reach = 2 * tree.radius[balls, None] * between[best] + MARGIN * (1 + lengths + norms)
        kept = inherited & (ahead <= reach)
        kept[np.arange(len(balls)), best] = True
        owned = kept.sum(1) == 1
        for ball, entry in zip(balls[owned], best[owned]):
            nearest[tree.first[ball]:tree.last[ball]] = entry
        np.add.at(counts, best[owned], (tree.last - tree.first)[balls[owned]])
        np.add.at(sums, best[owned], tree.sums[balls[owned]])
        left[balls], undecided[balls] = kept, ~owned
        rest.append(balls[~owned & tree.leaf[balls]])
    leaves = np.concatenate(rest)
    if len(leaves):
        sizes = (tree.last - tree.first)[leaves]
        rows = np.concatenate([np.arange(a, b) for a, b in zip(tree.first[leaves], tree.last[leaves])])
        away = squared(tree.points[rows], entries)
        far = np.inf if away.dtype == np.float64 else np.iinfo(np.int64).max
        chosen = np.where(np.repeat(left[leaves], sizes, 0), away, far).argmin(1)
        nearest[rows] = chosen
        np.add.at(counts, chosen, 1)
        np.add.at(sums, chosen, tree.points[rows])
    return nearest, counts, sums
