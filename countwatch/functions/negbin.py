"""Distribution function and quantiles of the negative binomial (NB2) distribution, for arrays.

NB2 has mean ``mu`` and variance ``mu + alpha mu^2``; ``r`` is ``1/alpha``.  Its distribution function is a
regularised incomplete beta function, so the cost of a quantile hardly grows with the mean.
"""

from __future__ import annotations

import math

import numpy as np

_lgamma = np.frompyfunc(math.lgamma, 1, 1)
_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(80)
#: Counts below this are summed one by one; r is raised by this, as the integral needs it well above 0.
_SMALL = 10
#: Distributions up to this count are tabulated, which is faster.
_TABLE = 1000
#: Parts of an integrand below exp(-_DROP) of its start are left out.
_DROP = 45.0


def _gamma_error(x: np.ndarray) -> np.ndarray:
    """ln Gamma(x + 1) less Stirling's formula."""
    big = np.maximum(x, 16.0)
    i2 = 1.0 / (big * big)
    out = (1 / 12 - (1 / 360 - (1 / 1260 - i2 / 1680) * i2) * i2) / big
    small = x < 16
    if small.any():
        s = x[small]
        out[small] = _lgamma(s + 1).astype(float) - (s + 0.5) * np.log(s) + s - 0.5 * math.log(2 * math.pi)
    return out


def log_mass(k: np.ndarray, mu: np.ndarray, r: np.ndarray) -> np.ndarray:
    """ln P(X = k), for real k > 0.  Written in differences from the mean, so that nothing large cancels."""
    apart = (k - mu) / (1 + mu / r)
    e, f = apart / r, -apart / k
    return (_gamma_error(r + k) - _gamma_error(r) - _gamma_error(k) - r * (e - np.log1p(e)) - k * (f - np.log1p(f))
            - 0.5 * np.log(2 * math.pi * k * (1 + k / r)))


def _tail(k: np.ndarray, mu: np.ndarray, r: np.ndarray, up: np.ndarray) -> np.ndarray:
    """P(X <= k) where `up`, else P(X > k): the derivative by the mean, integrated from mu to the end
    where it vanishes, over the mean's logarithm."""
    def height(u):
        m = mu * np.exp(u)
        return log_mass(k, m, r) + np.log(m * (r + k) / (r + m))

    start, sign = height(0.0), np.where(up, 1.0, -1.0)
    reach = np.full(len(mu), 1e-9)
    short = np.ones(len(mu), bool)
    while short.any():
        reach = np.where(short, reach * 2, reach)
        short = height(sign * reach) > start - _DROP
    k, mu, r = k[:, None], mu[:, None], r[:, None]
    return np.exp(height(sign[:, None] * reach[:, None] * (_NODES + 1) / 2)) @ _WEIGHTS * reach / 2


def nb2_cdf(k: np.ndarray, mu: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """P(X <= k) for whole k >= 0, mu > 0 and alpha > 0."""
    k, mu, r = (np.array(x, dtype=float) for x in np.broadcast_arrays(k, mu, 1 / np.asarray(alpha, float)))
    out = np.exp(-r * np.log1p(mu / r))
    few = k < _SMALL
    for j in range(1, _SMALL):
        at = few & (k >= j)
        out[at] += np.exp(log_mass(np.full(at.sum(), float(j)), mu[at], r[at]))
    if not few.all():
        k, mu, r = k[~few], mu[~few], r[~few]
        # With the same odds, a distribution with r + 1 has less below k by one term of the beta function.
        steps, odds = np.zeros(len(k)), mu / r
        for _ in range(_SMALL):
            low = r < _SMALL
            steps[low] += np.exp(log_mass(k[low], (r * odds)[low], r[low])) * (odds / (1 + odds) * (1 + k / r))[low]
            r = np.where(low, r + 1, r)
        up = k < r * odds
        tail = _tail(k, r * odds, r, up)
        out[~few] = steps + np.where(up, tail, 1 - tail)
    return out


def _from_table(mu: np.ndarray, alpha: np.ndarray, q: tuple[float, float]) -> tuple[np.ndarray, np.ndarray]:
    """Quantiles of distributions that lie below _TABLE, by adding up their masses; -1 for others."""
    k = np.arange(float(min(_TABLE, np.max(mu + 12 * np.sqrt(mu + alpha * mu * mu), initial=0) + 30)))
    mu, alpha = mu[:, None], alpha[:, None]
    steps = np.log1p(alpha * k) + np.log(mu) - np.log1p(k) - np.log1p(alpha * mu)
    mass = np.concatenate([-np.log1p(alpha * mu) / alpha, steps[:, :-1]], axis=1)
    total = np.cumsum(np.exp(np.cumsum(mass, axis=1)), axis=1)
    low, high = ((total < p).sum(axis=1) for p in q)
    return low, np.where(high < len(k), high, -1)


def nb2_quantiles(mu: np.ndarray, alpha: np.ndarray | float, level: float = 0.99, min_alpha: float = 1e-12):
    """Smallest k with P(X <= k) >= (1 -/+ level)/2 for each mean; 0 where the mean is 0."""
    mu = np.asarray(mu, dtype=float)
    alpha = np.maximum(np.broadcast_to(np.asarray(alpha, dtype=float), mu.shape), min_alpha)
    q = (1 - level) / 2, (1 + level) / 2
    low, high = np.zeros(len(mu), np.int64), np.where(mu > 0, -1, 0)
    near = np.flatnonzero((mu > 0) & (mu < _TABLE / 2))
    for i in range(0, len(near), 256):
        at = near[i:i + 256]
        low[at], high[at] = _from_table(mu[at], alpha[at], q)
    wide = np.flatnonzero(high < 0)
    if len(wide):
        low[wide], high[wide] = (_bisect(mu[wide], alpha[wide], p) for p in q)
    return low, high


def _bisect(m: np.ndarray, a: np.ndarray, q: float) -> np.ndarray:
    """Smallest k with P(X <= k) >= q, from a range that grows around the mean and is then halved."""
    below, above = np.full(len(m), -1.0), np.ceil(m)
    step = np.ceil(np.sqrt(m + a * m * m))
    short = nb2_cdf(above, m, a) < q
    while short.any():
        below = np.where(short, above, below)
        above = np.where(short, above + step, above)
        step *= 2
        short[short] = nb2_cdf(above[short], m[short], a[short]) < q
    while (apart := above - below > 1).any():
        middle = np.floor((above[apart] + below[apart]) / 2)
        reached = nb2_cdf(middle, m[apart], a[apart]) >= q
        above[apart] = np.where(reached, middle, above[apart])
        below[apart] = np.where(reached, below[apart], middle)
    return above.astype(np.int64)
