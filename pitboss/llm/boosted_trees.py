"""Small gradient-boosted trees for a yes-or-no label over integer features.

A tree grows level by level from sums over all rows: the gradient and weight of
the logistic loss by node, feature and value. Sums of parts of the rows add up, so
the rows can lie anywhere. They are whole numbers, so their order changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

#: Feature values are clipped to 0 .. BINS - 1.
BINS = 64
DEPTH = 3
#: Gradients and weights are summed in units of 1 / UNIT.
UNIT = 1 << 24


@dataclass(frozen=True)
class Trees:
    """Complete trees of ``DEPTH`` levels: node k tests ``feature > threshold`` and leads to node 2k + 1 or 2k + 2."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def nodes(self, rows: np.ndarray, tree: int, levels: int) -> np.ndarray:
        """Where the first levels of a tree lead each row, counted within the level."""
        node, at = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for _ in range(levels):
            node = 2 * node + 1 + (rows[at, self.features[tree][node]] > self.thresholds[tree][node])
        return node - (2**levels - 1)

    def chance(self, rows: np.ndarray) -> np.ndarray:
        rows = np.clip(rows, 0, BINS - 1)
        score = np.full(len(rows), self.start)
        for tree, leaf in enumerate(self.leaves):
            score += leaf[self.nodes(rows, tree, DEPTH)]
        return 1 / (1 + np.exp(-score))


def loss_sums(trees: Trees, level: int, rows: np.ndarray, label: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sums for the nodes at a level of the last tree, by node, feature, value and (gradient, weight). Row i stands for ``count[i]`` equal ones."""
    rows = np.clip(rows, 0, BINS - 1)
    chance = trees.chance(rows)
    node = trees.nodes(rows, -1, level)
    parts = [np.rint(UNIT * part) * count for part in (label - chance, chance * (1 - chance))]
    sums = [[np.bincount(node * BINS + rows[:, f], part, 2**level * BINS) for part in parts] for f in range(rows.shape[1])]
    return np.array(sums).reshape(rows.shape[1], 2, 2**level, BINS).transpose(2, 0, 3, 1).astype(np.int64)


def _split(sums: np.ndarray) -> tuple[int, int, np.ndarray]:
    """The feature and threshold that lower the loss most, and the sums on both sides; a threshold of BINS sends all rows left."""
    score = lambda s: s[..., 0] ** 2 / (s[..., 1] + 1)
    left, whole = np.cumsum(sums, axis=1), sums[0].sum(axis=0)
    gain = (score(left) + score(whole - left) - score(whole))[:, :-1]
    f, k = np.unravel_index(gain.argmax(), gain.shape)
    if gain[f, k] <= 1e-6:
        return 0, BINS, np.array([whole, 0 * whole])
    return int(f), int(k), np.array([left[f, k], whole - left[f, k]])


def boost(sums: Callable[[Sequence[Trees], int], np.ndarray], models: int = 1, trees: int = 40, rate: float = 0.3) -> list[Trees]:
    """Boost ``trees`` trees for each model on the logistic loss. The same rows always give the same trees.

    ``sums`` gives the ``loss_sums`` of every model over all its rows.
    """
    inner, leaves = 2**DEPTH - 1, 2**DEPTH
    whole = Trees(0.0, np.zeros((trees, inner), np.int64), np.full((trees, inner), BINS, np.int64), np.zeros((trees, leaves)))
    gradient, weight = sums([Trees(0.0, *(a[:0] for a in (whole.features, whole.thresholds, whole.leaves)))] * models, 0)[:, 0, 0].sum(axis=1).T
    share = np.clip(0.5 + gradient / np.maximum(4 * weight, 1), 1e-4, 1 - 1e-4)  # at even chances, each row weighs a quarter
    out = [Trees(float(np.log(s / (1 - s))), whole.features.copy(), whole.thresholds.copy(), whole.leaves.copy()) for s in share]
    for t in range(trees):
        grown = [Trees(m.start, m.features[: t + 1], m.thresholds[: t + 1], m.leaves[: t + 1]) for m in out]
        for level in range(DEPTH):
            for m, of_model in zip(out, sums(grown, level) / UNIT):
                for k, of_node in enumerate(of_model):
                    at = 2**level - 1 + k
                    m.features[t, at], m.thresholds[t, at], sides = _split(of_node)
                    if level == DEPTH - 1:
                        m.leaves[t, 2 * k : 2 * k + 2] = rate * sides[:, 0] / (sides[:, 1] + 1)
    return out


def fit(rows: np.ndarray, label: np.ndarray, trees: int = 40, rate: float = 0.3) -> Trees:
    """The trees for rows at hand."""
    return boost(lambda grown, level: loss_sums(grown[0], level, rows, label, np.ones(len(rows)))[None], 1, trees, rate)[0]
