"""Change points by penalised kernel segmentation (Killick, Fearnhead and Eckley 2012).

The optimal partition of a series minimises the sum of segment costs plus ``pen`` per
segment.  With the RBF kernel ``G_ij = exp(-clip(gamma (y_i - y_j)^2, 0.01, 100))``
(``G_ii = 1``; ``gamma`` is 1 over the median squared pairwise difference, or 1 when that
median is 0) a segment of m points costs ``m - sum(G over the segment)/m``.  Breaks fall
on multiples of ``jump`` and every segment holds at least ``min_size`` points.  The result
lists the exclusive segment ends, always ending with n.

Candidate breaks are only every ``jump``-th week, so the exact dynamic programme over
them (O((n/jump)^2) segment costs from a 2-D prefix sum of G, each step vectorised) is
cheap; it returns the same optimum as pruned search.
"""

from __future__ import annotations

import math

import numpy as np


def rbf_gamma(y: np.ndarray) -> float:
    """1 over the median squared difference of all pairs i < j (1 when that median is 0 or
    there are fewer than two points).

    Computed from pairs of distinct values weighted by their multiplicities, so memory
    grows with the number of distinct counts rather than with the series length squared."""
    y = np.asarray(y, dtype=float)
    n = y.size
    if n < 2:
        return 1.0
    vals, cnt = np.unique(y, return_counts=True)
    cnt = cnt.astype(float)
    d2 = (vals[:, None] - vals[None, :]) ** 2
    iu = np.triu_indices(vals.size, k=1)
    keys = np.concatenate([[0.0], d2[iu]])
    weights = np.concatenate([[float(np.sum(cnt * (cnt - 1) / 2))], (cnt[:, None] * cnt[None, :])[iu]])
    order = np.argsort(keys, kind="stable")
    keys, cum = keys[order], np.cumsum(weights[order])
    total = n * (n - 1) // 2

    def kth(k: int) -> float:  # k-th smallest pair difference, 0-based
        return float(keys[np.searchsorted(cum, k + 1, side="left")])

    med = kth(total // 2) if total % 2 else 0.5 * (kth(total // 2 - 1) + kth(total // 2))
    return 1.0 / med if med != 0 else 1.0


def _kernel_values(a: np.ndarray, b: np.ndarray, gamma: float) -> np.ndarray:
    return np.exp(-np.clip(gamma * (a[:, None] - b[None, :]) ** 2, 1e-2, 1e2))


def rbf_gram(y: np.ndarray) -> np.ndarray:
    y = np.asarray(y, dtype=float)
    G = _kernel_values(y, y, rbf_gamma(y))
    np.fill_diagonal(G, 1.0)
    return G


# Above this length the Gram matrix (n^2 doubles) is not built; segment sums are
# accumulated block by block in O(n) memory instead.
GRAM_MAX_N = 4000


def _segment_sums_streaming(y: np.ndarray, bounds: np.ndarray, gamma: float):
    """Yield, for each boundary j >= 1, the kernel sums S(bounds[i], bounds[j]) for all i < j.

    Adding the block [b_{j-1}, b_j) to every segment ending at b_{j-1} adds twice its cross
    sum with the segment plus the block's own sum, so only O(n) values are kept."""
    sums = np.zeros(0)
    for j in range(1, bounds.size):
        lo, hi = int(bounds[j - 1]), int(bounds[j])
        block = y[lo:hi]
        own = _kernel_values(block, block, gamma)
        np.fill_diagonal(own, 1.0)
        cross_per_point = _kernel_values(y[:lo], block, gamma).sum(axis=1) if lo else np.zeros(0)
        # cross sum between the block and [bounds[i], lo) for every earlier boundary i
        tail = np.concatenate([np.cumsum(cross_per_point[::-1])[::-1], [0.0]])
        cross = tail[bounds[:j - 1]] if j > 1 else np.zeros(0)
        sums = np.concatenate([sums + 2.0 * cross, [0.0]]) + own.sum()
        yield sums


def change_points(y: np.ndarray, pen: float = 10.0, jump: int = 5, min_size: int = 2) -> list[int]:
    """Exclusive segment ends of the optimal penalised segmentation (last element is n)."""
    y = np.asarray(y, dtype=float)
    n = y.size
    if n == 0:
        return []
    bounds = np.array([0, *range(jump, n, jump), n], dtype=np.int64)
    if n > GRAM_MAX_N:
        sums = _segment_sums_streaming(y, bounds, rbf_gamma(y))
        return _dp(bounds, (_costs(s, bounds[j] - bounds[:j], min_size) for j, s in enumerate(sums, 1)), pen)
    # Sums of G over the blocks between candidates follow from how often each block holds each distinct count.
    vals, which = np.unique(y, return_inverse=True)
    held = np.zeros((bounds.size - 1, vals.size))
    np.add.at(held, (np.searchsorted(bounds, np.arange(n), side="right") - 1, which), 1.0)
    kernel = _kernel_values(vals, vals, rbf_gamma(y))
    blocks = held @ kernel @ held.T
    blocks[np.diag_indices_from(blocks)] += (1.0 - kernel[0, 0]) * np.diff(bounds)
    P = np.zeros((bounds.size, bounds.size))
    P[1:, 1:] = blocks.cumsum(axis=0).cumsum(axis=1)

    own = np.diag(P)
    costs = _costs(own[:, None] - P.T - P + own, bounds[:, None] - bounds, min_size)
    return _dp(bounds, (costs[j, :j] for j in range(1, bounds.size)), pen)


def _costs(sums: np.ndarray, sizes: np.ndarray, min_size: int) -> np.ndarray:
    """Costs of segments with these kernel sums and numbers of points, infinite for those too short."""
    m = np.maximum(sizes, 1).astype(float)
    return np.where(sizes >= min_size, m - sums / m, np.inf)


def _dp(bounds: np.ndarray, costs, pen: float) -> list[int]:
    """Optimal partition over the candidate boundaries, given the costs of every
    segment ending at each boundary (in boundary order)."""
    n = int(bounds[-1])

    # Boundaries are 0, the candidate breaks and n; best[j] is the optimal cost of the
    # series up to boundary j.  Ties keep the earliest start.  Most series have so few boundaries
    # that plain numbers take less time than arrays.
    best, prev = [0.0], [-1]
    for cost in costs:
        val = [b + c + pen for b, c in zip(best, cost.tolist())]
        least = min(val)
        best.append(least)
        prev.append(val.index(least) if least < math.inf else -1)
    if not math.isfinite(best[-1]):
        return [n]
    out = []
    j = bounds.size - 1
    while j > 0:
        out.append(int(bounds[j]))
        j = prev[j]
    return sorted(out)
