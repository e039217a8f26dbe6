"""Isolation scoring of one series' weekly counts (Liu, Ting and Zhou 2008).

With a single feature the expected path length over all isolation trees can be computed exactly, so no
trees are drawn.  A node is a run of sorted distinct values.  A uniform split point falls into a gap with
probability ``gap / range``.  Nodes stop at one distinct value or at depth ``ceil(log2(n))``, where ``c(size)``
is added.  The score is ``2^(-E[h]/c(n))``; weeks above the interpolated percentile of scores are flagged.
"""

from __future__ import annotations

import math

import numpy as np

EULER_GAMMA = 0.5772156649015329


def average_path(size) -> np.ndarray:
    """c(m): average unsuccessful-search path length in a binary search tree of m items."""
    m = np.asarray(size, dtype=float)
    out = np.zeros_like(m)
    out = np.where(m == 2, 1.0, out)
    big = m > 2
    mm = np.where(big, m, 3.0)
    out = np.where(big, 2.0 * (np.log(mm - 1.0) + EULER_GAMMA) - 2.0 * (mm - 1.0) / mm, out)
    return out


def expected_path_lengths(values: np.ndarray, counts: np.ndarray, max_depth: int) -> np.ndarray:
    """Exact expected isolation depth (plus leaf correction) of each distinct value, in ascending order.

    With two dimensions, each row is a series of its own, with counts of 0 behind its last value.
    ``reached[a, b]`` is the probability that the values a to b form a node at the present depth.  The nodes
    of the next depth follow from running sums over the ranges that a split point can cut, so a depth costs
    as many steps as there are ranges.
    """
    v, counts = np.atleast_2d(np.asarray(values, dtype=float)), np.atleast_2d(np.asarray(counts, dtype=float))
    k, m = v.shape
    csum = np.concatenate([np.zeros((k, 1)), np.cumsum(counts, axis=1)], axis=1)
    gaps = np.where(counts[:, 1:] > 0, np.diff(v, axis=1), 0.0)
    width = np.where(v[:, None, :] > v[:, :, None], v[:, None, :] - v[:, :, None], np.inf)
    inside = np.tri(m, dtype=bool).T
    reached = np.zeros((k, m, m))
    reached[np.arange(k), 0, (counts > 0).sum(axis=1) - 1] = 1.0
    single = np.arange(m)
    alone = average_path(counts)
    out = np.zeros((k, m))
    for depth in range(max_depth):
        out += reached[:, single, single] * (depth + alone)
        cut = reached / width  # nodes of one value are done and not cut
        reached = np.zeros((k, m, m))
        # The part up to value i comes from any node that ends after i, the rest from any that starts by i.
        reached[:, :, :-1] += np.cumsum(cut[:, :, ::-1], axis=2)[:, :, ::-1][:, :, 1:] * gaps[:, None, :]
        reached[:, 1:, :] += np.cumsum(cut, axis=1)[:, :-1] * gaps[:, :, None]
        # A part lies inside the node that it comes from.
        reached *= inside
    size = np.maximum(csum[:, None, 1:] - csum[:, :-1, None], 0.0)
    sizes = np.arange(csum.max() + 1)
    rest = reached * (max_depth + average_path(sizes)[size.astype(np.int64)])
    edges = np.concatenate([rest.sum(axis=2), np.zeros((k, 1))], axis=1)
    edges[:, 1:] -= rest.sum(axis=1)
    return (out + np.cumsum(edges, axis=1)[:, :m]).reshape(np.shape(values))


#: Ranges of values that are followed together at most: few enough for a processor's cache.
_MANY_RANGES = 40_000


def scores_of_many(series: list[np.ndarray]) -> list[np.ndarray]:
    """`isolation_scores` of many series, those with similar numbers of distinct values together."""
    out: list = [None] * len(series)
    found = [np.unique(np.asarray(y, dtype=float), return_inverse=True, return_counts=True) for y in series]
    depths = [math.ceil(math.log2(len(y))) for y in series]
    left = sorted(range(len(series)), key=lambda k: (depths[k], len(found[k][0])))
    while left:
        depth, m = depths[left[-1]], len(found[left[-1]][0])
        chosen = [k for k in left[-max(_MANY_RANGES // (m * m), 1):] if depths[k] == depth]
        del left[-len(chosen):]
        values, counts = np.zeros((2, len(chosen), m))
        for row, k in enumerate(chosen):
            values[row, :len(found[k][0])], counts[row, :len(found[k][0])] = found[k][0], found[k][2]
        for k, lengths in zip(chosen, expected_path_lengths(values, counts, depth)):
            out[k] = np.power(2.0, -lengths[found[k][1]] / float(average_path(len(series[k]))))
    return out


def isolation_scores(y: np.ndarray) -> np.ndarray:
    """Anomaly scores ``2^(-E[h]/c(n))`` of two weeks or more; higher is more isolated."""
    return scores_of_many([y])[0]


def most_isolated(scores: np.ndarray, contamination: float = 0.1) -> np.ndarray:
    """Flag scores above the percentile that leaves the share `contamination`, rounding errors aside."""
    return scores > np.percentile(scores, 100.0 * (1.0 - contamination)) + 1e-9


def isolation_flags(y: np.ndarray, contamination: float = 0.1, min_weeks: int = 8) -> np.ndarray:
    """Flag the most isolated share of weeks; all false below ``min_weeks`` weeks."""
    return flags_of_many([np.asarray(y, dtype=float)], contamination, min_weeks)[0]


def flags_of_many(series: list[np.ndarray], contamination: float = 0.1, min_weeks: int = 8) -> list[np.ndarray]:
    """`isolation_flags` of many series."""
    scores = iter(scores_of_many([y for y in series if len(y) >= min_weeks]))
    return [most_isolated(next(scores), contamination) if len(y) >= min_weeks else np.zeros(len(y), dtype=bool) for y in series]
