"""Multiway hyperplane trees that find the best-scoring rows within a window of scores.

Scores are inner products. With one more component, chosen so that all rows have the same length, a
higher score is a smaller distance, and a window of scores is a ring around the query. A node has several
split points; every row goes to the nearest one. Each split point keeps the range of its distances to the
rows of every subtree, its siblings' too: a subtree is left out if one of those ranges shows that none of
its rows can lie in the ring. Leaves compare exactly.
"""

from __future__ import annotations

import numpy as np

SPLITS = 8
LEAF_ROWS = 256
NONE = np.iinfo(np.int64).min


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that makes each one's squared length ``longest``."""
    rest = np.sqrt(np.maximum(0.0, longest - np.einsum("ij,ij->i", vectors, vectors)))
    return np.column_stack([vectors, rest])


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = np.einsum("ij,ij->i", a, a)[:, None] + np.einsum("ij,ij->i", b, b) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0.0, squares))


def split_points(rows: np.ndarray, count: int) -> np.ndarray:
    """Positions of up to ``count`` rows that lie far from each other."""
    chosen, near = [0], distances(rows, rows[:1])[:, 0]
    while len(chosen) < count and near.max() > 0:
        chosen.append(int(near.argmax()))
        near = np.minimum(near, distances(rows, rows[chosen[-1:]])[:, 0])
    return np.array(chosen)


class Queries:
    """Queries with one or more score windows each, and the best rows found for every window."""

    def __init__(self, ids, labels, vectors: np.ndarray, lows: np.ndarray, highs: np.ndarray, longest: float, k: int, same: bool):
        self.ids, self.labels, self.vectors, self.same, self.k = ids, labels, vectors, same, k
        self.lows, self.highs, self.longest = lows.astype(np.float64), highs.astype(np.float64), longest
        self.base = np.einsum("ij,ij->i", vectors, vectors)[:, None] + longest
        self.points = np.column_stack([vectors, np.zeros(len(vectors))])
        self.slack = 1e-6 * np.sqrt(self.base.max(initial=1.0))
        self.scores = np.full((*lows.shape, k), NONE)
        self.found = np.zeros((*lows.shape, k), np.int64)

    def reach(self, own: np.ndarray, to_split: np.ndarray, near: np.ndarray, far: np.ndarray) -> np.ndarray:
        """Which queries may find rows in a subtree whose distances to the split points lie in near..far."""
        closest = np.maximum(np.maximum(near - to_split, to_split - far), 0).max(axis=1)[:, None] - self.slack
        farthest = (to_split + far).min(axis=1)[:, None] + self.slack
        inner = np.sqrt(np.maximum(0.0, self.base[own] - 2 * self.highs[own]))
        outer = np.sqrt(np.maximum(0.0, self.base[own] - 2 * self.lows[own]))
        return ((self.lows[own] <= self.highs[own]) & (closest <= outer) & (farthest >= inner)).any(axis=1)

    def compare(self, own: np.ndarray, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take the rows of a leaf, ordered by id, into the best rows of the queries ``own``."""
        scores = self.vectors[own] @ vectors.T
        usable = (self.labels[own][:, None] == labels) == self.same
        usable &= self.ids[own][:, None] != ids
        line = np.arange(len(own))
        for window in range(self.lows.shape[1]):
            open_ = np.where(usable & (scores >= self.lows[own, window, None]) & (scores <= self.highs[own, window, None]), scores, -np.inf)
            for _ in range(self.k):
                best = open_.argmax(axis=1)  # the first of equal scores has the smallest id
                value = open_[line, best]
                held = np.flatnonzero(value > -np.inf)
                if not len(held):
                    break
                open_[line, best] = -np.inf
                self._put(own[held], window, value[held].astype(np.int64), ids[best[held]])

    def _put(self, own: np.ndarray, window: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores = np.column_stack([self.scores[own, window], scores])
        ids = np.column_stack([self.found[own, window], ids])
        order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=1)[:, : self.k]
        self.scores[own, window] = kept = np.take_along_axis(scores, order, axis=1)
        self.found[own, window] = np.take_along_axis(ids, order, axis=1)
        last = kept[:, -1]
        self.lows[own, window] = np.where(last > NONE, np.maximum(self.lows[own, window], last), self.lows[own, window])

    def results(self) -> dict[str, np.ndarray]:
        query, window, place = np.nonzero(self.scores > NONE)
        return {
            "query": self.ids[query], "window": window, "found": self.found[query, window, place],
            "score": self.scores[query, window, place],
        }


def search(queries: Queries, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Build the tree of the rows part by part and take every part to the queries that may need it."""
    order = np.argsort(ids, kind="stable")
    ids, labels, vectors = ids[order], labels[order], vectors[order]
    lifted = lift(vectors, queries.longest)
    open_ = [(np.arange(len(ids)), np.arange(len(queries.ids)))]
    while open_:
        rows, own = open_.pop()
        if not len(own) or not len(rows):
            continue
        points = lifted[rows[split_points(lifted[rows], SPLITS)]] if len(rows) > LEAF_ROWS else ()
        if len(points) < 2:
            for start in range(0, len(rows), LEAF_ROWS):
                part = rows[start : start + LEAF_ROWS]
                queries.compare(own, ids[part], labels[part], vectors[part])
            continue
        apart = distances(lifted[rows], points)
        nearest, to_split = apart.argmin(axis=1), distances(queries.points[own], points)
        for branch in range(len(points)):
            inside = nearest == branch
            if inside.any():
                near, far = apart[inside].min(axis=0), apart[inside].max(axis=0)
                open_.append((rows[inside], own[queries.reach(own, to_split, near, far)]))
