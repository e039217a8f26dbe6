"""Per-series count regression: log-link Poisson and NB2 (variance ``mu + alpha*mu^2``).

The fits are small iterative solves (a few thousand rows at most per series), so they run
as NumPy inside ``groupBy(key).applyInPandas``; everything around them stays in Spark.

* Poisson: IRLS (Nelder and Wedderburn 1972) from ``mu = (y + mean(y))/2`` with a
  least-squares solve, so rank-deficient short series do not raise.
* NB2: the same IRLS with weights ``mu/(1 + alpha*mu)`` inside a one-dimensional search
  over ``log(alpha)`` (Lawless 1987).  When the Poisson fit shows no overdispersion
  (``sum((y - mu)^2 - y) <= 0``) the optimum is the Poisson limit ``alpha = 0``.
* Log-likelihoods include the ``ln y!`` terms; AIC is ``2k - 2l`` with k parameters.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.negbin import nb2_quantiles
from countwatch.operators.batches import map_series
from countwatch.operators.series import design_columns

_lgamma = np.frompyfunc(math.lgamma, 1, 1)


def lgamma(x: np.ndarray) -> np.ndarray:
    return _lgamma(np.asarray(x, dtype=float)).astype(float)


def log_factorial(y: np.ndarray) -> np.ndarray:
    return lgamma(np.asarray(y, dtype=float) + 1.0)


def design_matrix(n: int, fourier_k: int = 1, period: float = 52.0, seasonal: bool = True,
                  scale_trend: bool = True) -> np.ndarray:
    """Intercept, ``fourier_k`` yearly sin/cos pairs and trend (``t/period`` or raw ``t``)."""
    t = np.arange(n, dtype=float)
    cols = [np.ones(n)]
    if seasonal:
        for k in range(1, fourier_k + 1):
            cols += [np.sin(2 * np.pi * k * t / period), np.cos(2 * np.pi * k * t / period)]
    cols.append(t / period if scale_trend else t)
    return np.column_stack(cols)


class FitResult:
    __slots__ = ("beta", "mu", "loglik", "aic", "alpha", "converged", "iterations")

    def __init__(self, beta, mu, loglik, aic, alpha, converged, iterations):
        self.beta, self.mu, self.loglik, self.aic = beta, mu, loglik, aic
        self.alpha, self.converged, self.iterations = alpha, converged, iterations


def poisson_loglik(y: np.ndarray, mu: np.ndarray, lfact: np.ndarray | None = None) -> float:
    lf = log_factorial(y) if lfact is None else lfact
    ylogmu = np.where(y > 0, y * np.log(np.maximum(mu, 1e-300)), 0.0)
    return float(np.sum(ylogmu - mu - lf))


# Linear predictors are kept within +-40: means from 4e-18 to 2e17 cover every count
# series, and the bound keeps squares and exponentials finite.
ETA_BOUND = 40.0


def _weighted_solve(X, w, z):
    """Weighted least squares by the normal equations, with a least-squares fallback
    for rank-deficient designs (very short or all-zero series)."""
    Xw = X * w[:, None]
    A = X.T @ Xw
    b = Xw.T @ z
    try:
        L = np.linalg.cholesky(A)
        if np.min(np.abs(np.diag(L))) > 1e-7 * np.max(np.abs(np.diag(L))):
            beta = np.linalg.solve(A, b)
            if np.all(np.isfinite(beta)):
                return beta
    except np.linalg.LinAlgError:
        pass
    sw = np.sqrt(w)
    return np.linalg.lstsq(X * sw[:, None], z * sw, rcond=None)[0]


def _irls(y, X, weight_fn, beta0=None, max_iter=100, tol=1e-9):
    """Generic log-link IRLS; ``weight_fn(mu)`` gives the working weights.

    Converged when no coefficient moves by more than ``tol`` relative to the largest
    coefficient.  (A test on the working residuals alone stops early from a warm start,
    while the coefficients are still moving.)"""
    if beta0 is None:
        mu = (y + y.mean()) / 2.0
        mu = np.maximum(mu, 1e-8)
        eta = np.log(mu)
    else:
        eta = np.clip(X @ beta0, -ETA_BOUND, ETA_BOUND)
        mu = np.exp(eta)
    beta = beta0
    converged = False
    it = 0
    for it in range(1, max_iter + 1):
        w = weight_fn(mu)
        z = eta + (y - mu) / mu
        new = _weighted_solve(X, w, z)
        eta = np.clip(X @ new, -ETA_BOUND, ETA_BOUND)
        mu = np.exp(eta)
        if beta is not None and np.max(np.abs(new - beta)) <= tol * (1.0 + np.max(np.abs(beta))):
            beta = new
            converged = True
            break
        beta = new
    return beta, mu, converged, it


def fit_poisson(y: np.ndarray, X: np.ndarray, lfact: np.ndarray | None = None) -> FitResult:
    """Maximum-likelihood Poisson regression with log link."""
    y = np.asarray(y, dtype=float)
    beta, mu, conv, it = _irls(y, X, lambda m: m)
    ll = poisson_loglik(y, mu, lfact)
    return FitResult(beta, mu, ll, 2.0 * X.shape[1] - 2.0 * ll, 0.0, conv, it)


def _log_rising(y: np.ndarray, alpha: float) -> np.ndarray:
    """sum_{j<y} log1p(alpha*j) for each y: the first terms one by one, the rest by Stirling's series
    for lgamma(1/alpha + y), written in log1p so that it holds for every dispersion."""
    first = 32
    table = np.concatenate([[0.0], np.cumsum(np.log1p(alpha * np.arange(first, dtype=float)))])
    rest = np.maximum(y - first, 0.0)
    a = 1.0 / alpha + first
    b = a + rest
    tail = ((b - 0.5) * np.log1p(rest / a) + rest * (np.log1p(alpha * first) - 1.0)
            + (1 / b - 1 / a) / 12.0 - (1 / b ** 3 - 1 / a ** 3) / 360.0)
    return table[np.minimum(y, first).astype(np.int64)] + tail


def nb2_loglik(y: np.ndarray, mu: np.ndarray, alpha: float, lfact: np.ndarray | None = None) -> float:
    if alpha <= 0:
        return poisson_loglik(y, mu, lfact)
    lf = log_factorial(y) if lfact is None else lfact
    ylogmu = np.where(y > 0, y * np.log(np.maximum(mu, 1e-300)), 0.0)
    return float(np.sum(_log_rising(y, alpha) + ylogmu - (y + 1.0 / alpha) * np.log1p(alpha * mu) - lf))


def _brent_maximise(f, a: float, x: float, b: float, tol: float, max_iter: int = 100) -> bool:
    """Maximise ``f`` on ``[a, b]`` from the interior point ``x`` by Brent's method
    (golden-section steps with parabolic interpolation).  Returns whether the bracket
    shrank below ``tol``; every evaluated point is left in ``f``'s own cache."""
    golden = 0.5 * (3.0 - math.sqrt(5.0))
    w = v = x
    fx = fw = fv = -f(x)
    d = e = 0.0
    for _ in range(max_iter):
        m = 0.5 * (a + b)
        tol1 = tol * 0.5
        if abs(x - m) <= 2.0 * tol1 - 0.5 * (b - a):
            return True
        parabolic = False
        if abs(e) > tol1:
            r = (x - w) * (fx - fv)
            q = (x - v) * (fx - fw)
            p = (x - v) * q - (x - w) * r
            q = 2.0 * (q - r)
            if q > 0:
                p = -p
            q = abs(q)
            if abs(p) < abs(0.5 * q * e) and q * (a - x) < p < q * (b - x):
                e, d = d, p / q
                u = x + d
                if u - a < 2.0 * tol1 or b - u < 2.0 * tol1:
                    d = tol1 if x < m else -tol1
                parabolic = True
        if not parabolic:
            e = (b - x) if x < m else (a - x)
            d = golden * e
        u = x + (d if abs(d) >= tol1 else (tol1 if d > 0 else -tol1))
        fu = -f(u)
        if fu <= fx:
            if u < x:
                b = x
            else:
                a = x
            v, w, x = w, x, u
            fv, fw, fx = fw, fx, fu
        else:
            if u < x:
                a = u
            else:
                b = u
            if fu <= fw or w == x:
                v, w, fv, fw = w, u, fw, fu
            elif fu <= fv or v == x or v == w:
                v, fv = u, fu
    return False


def fit_nb2(y: np.ndarray, X: np.ndarray, lfact: np.ndarray | None = None,
            poisson: FitResult | None = None, log_alpha_bounds=(-25.0, 8.0), tol=1e-5) -> FitResult:
    """Maximum-likelihood NB2 regression: IRLS for the coefficients inside a search of the
    profile likelihood over ``log(alpha)``: a coarse grid, then Brent's method."""
    y = np.asarray(y, dtype=float)
    lf = log_factorial(y) if lfact is None else lfact
    p = X.shape[1]
    pois = poisson if poisson is not None else fit_poisson(y, X, lf)
    if float(np.sum((y - pois.mu) ** 2 - y)) <= 0.0:
        return FitResult(pois.beta, pois.mu, pois.loglik, 2.0 * (p + 1) - 2.0 * pois.loglik, 0.0,
                         pois.converged, pois.iterations)

    cache = {}

    def profile(la):
        if la in cache:
            return cache[la][0]
        a = math.exp(la)
        beta, mu, conv, it = _irls(y, X, lambda m: m / (1.0 + a * m), beta0=state["beta"])
        state["beta"] = beta
        ll = nb2_loglik(y, mu, a, lf)
        cache[la] = (ll, beta, mu, conv, it)
        return ll

    state = {"beta": pois.beta}
    grid = np.linspace(log_alpha_bounds[0], log_alpha_bounds[1], 12)
    vals = [profile(g) for g in grid]
    i = int(np.argmax(vals))
    lo = grid[max(i - 1, 0)]
    hi = grid[min(i + 1, len(grid) - 1)]
    search_ok = _brent_maximise(profile, lo, grid[i], hi, tol)
    best = max(cache, key=lambda k: cache[k][0])
    ll, beta, mu, conv, it = cache[best]
    alpha = math.exp(best)
    # The Poisson limit is the boundary of the search: keep it when it is at least as good.
    if pois.loglik >= ll:
        return FitResult(pois.beta, pois.mu, pois.loglik, 2.0 * (p + 1) - 2.0 * pois.loglik, 0.0,
                         pois.converged, pois.iterations)
    return FitResult(beta, mu, ll, 2.0 * (p + 1) - 2.0 * ll, alpha, bool(conv and search_ok), it)


# --- many series at once -------------------------------------------------------------------------

#: Weeks that are fitted together at most: few enough for a processor's cache.
_MANY_WEEKS = 40_000


def _solve_many(A: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solutions of many small positive definite systems by Cholesky factors, and which of them are well determined."""
    m, p = b.shape
    L, x = np.zeros_like(A), np.zeros_like(b)
    for j in range(p):
        L[:, j, j] = np.sqrt(np.maximum(A[:, j, j] - (L[:, j, :j] ** 2).sum(axis=1), 0.0))
        L[:, j + 1:, j] = (A[:, j + 1:, j] - np.einsum("mij,mj->mi", L[:, j + 1:, :j], L[:, j, :j])) / L[:, j, j, None]
    for j in range(p):
        x[:, j] = (b[:, j] - (L[:, j, :j] * x[:, :j]).sum(axis=1)) / L[:, j, j]
    for j in reversed(range(p)):
        x[:, j] = (x[:, j] - (L[:, j + 1:, j] * x[:, j + 1:]).sum(axis=1)) / L[:, j, j]
    size = np.diagonal(L, axis1=1, axis2=2)
    return x, (size.min(axis=1) > 1e-7 * size.max(axis=1)) & np.isfinite(x).all(axis=1)


def _irls_many(y, held, X, alpha, beta, max_iter: int = 100, tol: float = 1e-9):
    """The coefficients that `_irls` finds for the rows of ``y`` with their own dispersions, by Newton's method.

    ``held`` is 1, and 0 behind a series' end.  Returns coefficients, means and which rows converged; the others
    keep the coefficients from which they started."""
    m, p = len(y), X.shape[1]
    squares = (X[:, :, None] * X[:, None, :]).reshape(-1, p * p)
    if beta is None:
        eta = np.log(np.maximum((y + (y.sum(axis=1) / held.sum(axis=1))[:, None]) / 2.0, 1e-8))
        last = np.full((m, p), np.inf)
        betas, means = np.zeros((m, p)), np.ones_like(y)
    else:
        eta, last = np.clip(beta @ X.T, -ETA_BOUND, ETA_BOUND), beta
        betas, means = beta.copy(), np.exp(eta)
    mu = np.exp(eta)
    converged = np.zeros(m, bool)
    live, a = np.arange(m), alpha[:, None]
    for _ in range(max_iter):
        part = held / (1.0 + a * mu)
        w = part * mu * (1.0 + a * y) / (1.0 + a * mu)
        new, good = _solve_many((w @ squares).reshape(-1, p, p), (w * eta + part * (y - mu)) @ X)
        eta = np.clip(new @ X.T, -ETA_BOUND, ETA_BOUND)
        mu = np.exp(eta)
        done = good & (np.abs(new - last).max(axis=1) <= tol * (1.0 + np.abs(last).max(axis=1))) & np.isfinite(last[:, 0])
        betas[live[done]], means[live[done]], converged[live[done]] = new[done], mu[done], True
        more = good & ~done
        if not more.any():
            break
        last = new
        if not more.all():
            live, y, held, a, eta, mu, last = (v[more] for v in (live, y, held, a, eta, mu, last))
    return betas, means, converged


def _rising(y, alpha, term, rest) -> np.ndarray:
    """Sums of ``term(alpha * j)`` over j < y for each row's alpha: the first terms one by one, ``rest(y, alpha)`` beyond them."""
    first = np.concatenate([np.zeros((len(y), 1)), np.cumsum(term(alpha[:, None] * np.arange(32.0)), axis=1)], axis=1)
    out = np.take_along_axis(first, np.minimum(y, 32).astype(np.int64), axis=1)
    row, at = np.nonzero(y > 32)
    out[row, at] += rest(y[row, at], alpha[row])
    return out


def _log_rest(y, alpha) -> np.ndarray:
    """sum of log1p(alpha * j) over 32 <= j < y, by Stirling's series as in `_log_rising`."""
    a, more = 1.0 / alpha + 32, y - 32
    b = a + more
    return ((b - 0.5) * np.log1p(more / a) + more * (np.log1p(alpha * 32) - 1.0)
            + (1 / b - 1 / a) / 12.0 - (1 / b ** 3 - 1 / a ** 3) / 360.0)


def _share_rest(y, alpha) -> np.ndarray:
    """sum of alpha * j / (1 + alpha * j) over 32 <= j < y, by the same series' derivative."""
    a, more = 1.0 / alpha + 32, y - 32
    b = a + more
    return more - (np.log1p(more / a) - (1 / b - 1 / a) / 2.0 - (1 / b ** 2 - 1 / a ** 2) / 12.0
                   + (1 / b ** 4 - 1 / a ** 4) / 120.0) / alpha


def _logliks(y, held, mu, alpha, lfact) -> np.ndarray:
    """NB2 log-likelihood of each row, the Poisson one where alpha is 0."""
    fit = y * np.log(np.maximum(mu, 1e-300)) - lfact
    if not alpha.any():
        return (held * (fit - mu)).sum(axis=1)
    a = np.maximum(alpha, 1e-300)
    nb2 = _rising(y, a, np.log1p, _log_rest) + fit - (y + 1.0 / a[:, None]) * np.log1p(a[:, None] * mu)
    return (held * np.where(alpha[:, None] > 0, nb2, fit - mu)).sum(axis=1)


def _slopes(y, held, mu, alpha) -> np.ndarray:
    """Derivative of each row's NB2 log-likelihood by log(alpha).  At fitted means it is also that of the profile."""
    a = alpha[:, None]
    share = _rising(y, alpha, lambda x: x / (1.0 + x), _share_rest)
    return (held * (share + np.log1p(a * mu) / a - mu * (1.0 + a * y) / (1.0 + a * mu))).sum(axis=1)


def fit_many(series: list[np.ndarray], X: np.ndarray, nb2: bool = True, log_alpha_bounds=(-25.0, 8.0),
             tol: float = 1e-5) -> list[tuple[FitResult, FitResult | None]]:
    """`fit_poisson` and `fit_nb2` of many series; ``X`` is the design of the longest.

    The same likelihoods are maximised over the same grid of dispersions, then by the root of their slope.  Series that
    do not converge here are fitted one by one."""
    out: list = [None] * len(series)
    left = sorted(range(len(series)), key=lambda k: len(series[k]))
    with np.errstate(all="ignore"):
        while left:
            many = max(_MANY_WEEKS // len(series[left[-1]]), 1)
            _fit_chunk(series, left[-many:], X, nb2, log_alpha_bounds, tol, out)
            del left[-many:]
    for k, s in enumerate(series):
        if out[k] is None:
            pois = fit_poisson(s, X[:len(s)])
            out[k] = pois, fit_nb2(s, X[:len(s)], poisson=pois) if nb2 else None
    return out


def _peak(y, held, X, low, la, high, beta, tol):
    """log(alpha) where the slope of each row's profile likelihood is 0, between ``low`` and ``high`` and starting at ``la``.

    Secant steps, or halves of the bracket where they leave it.  Returns it with coefficients, means and which rows converged."""
    m = len(y)
    out = la.copy(), beta.copy(), np.ones_like(y), np.zeros(m, bool)
    live, before, slope_before = np.arange(m), np.full(m, np.nan), np.full(m, np.nan)
    for _ in range(100):
        alpha = np.exp(la)
        beta, means, sound = _irls_many(y, held, X, alpha, beta)
        slope = _slopes(y, held, means, alpha)
        low, high = np.where(slope > 0, la, low), np.where(slope > 0, high, la)
        step = la - slope * (la - before) / (slope - slope_before)
        new = np.where((step > low) & (step < high), step, (low + high) / 2.0)
        done = ~sound | (np.abs(new - la) <= tol) | (high - low <= tol)
        for held_out, value in zip(out, (la, beta, means, sound)):
            held_out[live[done]] = value[done]
        before, slope_before, la = la, slope, new
        if done.all():
            break
        live, y, held, low, la, high, beta, before, slope_before = (
            v[~done] for v in (live, y, held, low, la, high, beta, before, slope_before))
    return out


def _fit_chunk(series, chosen, X, nb2, bounds, tol, out) -> None:
    sizes = np.array([len(series[k]) for k in chosen])
    X, p = X[:sizes.max()], X.shape[1]
    held = (np.arange(sizes.max()) < sizes[:, None]).astype(float)
    y = np.zeros_like(held)
    for row, k in enumerate(chosen):
        y[row, :sizes[row]] = series[k]
    lfact = log_factorial(np.arange(y.max() + 1))[y.astype(np.int64)] if y.max() < 100_000 else log_factorial(y)
    beta, mu, fitted = _irls_many(y, held, X, np.zeros(len(y)), None)
    loglik = _logliks(y, held, mu, np.zeros(len(y)), lfact)
    poisson = {row: FitResult(beta[row], mu[row, :sizes[row]], float(loglik[row]), float(2.0 * p - 2.0 * loglik[row]), 0.0, True, 0)
               for row in np.flatnonzero(fitted)}
    limit = {row: FitResult(f.beta, f.mu, f.loglik, 2.0 * (p + 1) - 2.0 * f.loglik, 0.0, True, 0) for row, f in poisson.items()}
    spread = (held * ((y - mu) ** 2 - y)).sum(axis=1) > 0
    for row in np.flatnonzero(fitted & ~(spread & nb2)):
        out[chosen[row]] = poisson[row], limit[row] if nb2 else None
    at = np.flatnonzero(fitted & spread & nb2)
    if not len(at):
        return
    y, held, lfact, beta = y[at], held[at], lfact[at], beta[at]
    grid = np.linspace(*bounds, 12)
    logliks, starts = [], []
    for la in grid:
        alpha = np.full(len(at), math.exp(la))
        beta, means, _ = _irls_many(y, held, X, alpha, beta)
        logliks.append(_logliks(y, held, means, alpha, lfact))
        starts.append(beta)
    top = np.argmax(logliks, axis=0)
    low, high = grid[np.maximum(top - 1, 0)], grid[np.minimum(top + 1, len(grid) - 1)]
    la, beta, means, sound = _peak(y, held, X, low, grid[top], high, np.stack(starts)[top, np.arange(len(at))], tol)
    found = _logliks(y, held, means, np.exp(la), lfact)
    # Where the bound on linear predictors holds a mean, the slope does not lead to the highest likelihood.
    sound &= ((np.abs(beta @ X.T) < ETA_BOUND) | (held == 0)).all(axis=1) & (found >= np.max(logliks, axis=0) - 1e-6)
    for i in np.flatnonzero(sound):
        f, ll, row = poisson[at[i]], float(found[i]), at[i]
        out[chosen[row]] = f, limit[row] if f.loglik >= ll else FitResult(
            beta[i], means[i, :sizes[row]], ll, 2.0 * (p + 1) - 2.0 * ll, math.exp(la[i]), True, 0)


# --- discrete quantiles, vectorised over a series' rows -------------------------------------

def _walk_quantiles(mu, sd, logp_start, step, q_low, q_high):
    mu = np.asarray(mu, dtype=float)
    n = mu.size
    lo = np.floor(mu - 10.0 * sd - 10.0)
    lo = np.where(lo >= 20, lo, 0.0)
    hi = np.ceil(mu + 12.0 * sd + 30.0)
    lp = logp_start(lo)
    cdf = np.zeros(n)
    ql = np.full(n, -1, dtype=np.int64)
    qh = np.full(n, -1, dtype=np.int64)
    k = lo.copy()
    for _ in range(int(np.max(hi - lo)) + 1 if n else 0):
        live = k <= hi
        cdf = cdf + np.where(live, np.exp(lp), 0.0)
        newl = (ql < 0) & live & (cdf >= q_low)
        newh = (qh < 0) & live & (cdf >= q_high)
        ql[newl] = k[newl].astype(np.int64)
        qh[newh] = k[newh].astype(np.int64)
        if (qh >= 0).all():
            break
        lp = lp + step(k)
        k = k + 1.0
    return ql, qh


def poisson_quantiles_np(mu: np.ndarray, level: float = 0.99):
    """Smallest k with Poisson CDF(k; mu) >= (1 -/+ level)/2, per element."""
    q_low, q_high = (1 - level) / 2, 1 - (1 - level) / 2
    mu = np.maximum(np.asarray(mu, dtype=float), 0.0)
    pos = mu > 0
    m = np.where(pos, mu, 1.0)
    lnm = np.log(m)
    sd = np.sqrt(m)
    ql, qh = _walk_quantiles(m, sd, lambda lo: np.where(lo > 0, lo * lnm - m - lgamma(lo + 1.0), -m),
                             lambda k: lnm - np.log(k + 1.0), q_low, q_high)
    return np.where(pos, ql, 0), np.where(pos, qh, 0)


# --- Spark operators -------------------------------------------------------------------------

FIT_SCHEMA_POISSON = "n_weeks long, loglik double, aic_pois double, converged boolean"
FIT_SCHEMA_NB2 = "n_weeks long, alpha double, loglik double, aic_nb2 double, converged boolean"


def _sorted_y(pdf: pd.DataFrame) -> np.ndarray:
    return pdf.sort_values("week_start")["count"].to_numpy(dtype=float)


def poisson_fit(dense: DataFrame, key: Sequence[str] = SERIES_KEY, fourier_k: int = 1,
                min_weeks: int | None = None) -> DataFrame:
    """One row per series: Poisson log-likelihood and AIC on the seasonal design.

    Series with ``n_weeks <= p`` (p design columns) are not fitted and get nulls."""
    key = list(key)
    p = 2 + 2 * fourier_k
    min_n = (p + 1) if min_weeks is None else min_weeks

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        y = _sorted_y(pdf)
        n = len(y)
        out = {k: [pdf[k].iloc[0]] for k in key}
        out["n_weeks"] = [n]
        if n < min_n:
            out.update(loglik=[None], aic_pois=[None], converged=[None])
        else:
            res = fit_poisson(y, design_matrix(n, fourier_k))
            out.update(loglik=[res.loglik], aic_pois=[res.aic], converged=[res.converged])
        return pd.DataFrame(out)

    schema = ", ".join(f"{k} string" for k in key) + ", " + FIT_SCHEMA_POISSON
    from countwatch.session import ship_package

    ship_package(dense.sparkSession)
    return dense.select(*key, "week_start", "count").groupBy(*key).applyInPandas(fit, schema)


def negbin_fit(dense: DataFrame, key: Sequence[str] = SERIES_KEY, fourier_k: int = 1,
               seasonal: bool = True, scale_trend: bool = True, min_weeks: int | None = None) -> DataFrame:
    """One row per series: NB2 dispersion, log-likelihood and AIC (``2(p+1) - 2l``).

    Series with ``n_weeks <= p + 1`` get nulls."""
    key = list(key)
    p = (2 + 2 * fourier_k) if seasonal else 2
    min_n = (p + 2) if min_weeks is None else min_weeks

    def fit(rows: pd.DataFrame, series: list[slice]) -> pd.DataFrame:
        y = rows["count"].to_numpy(dtype=float)
        sizes = [at.stop - at.start for at in series]
        X = design_matrix(max(sizes), fourier_k, seasonal=seasonal, scale_trend=scale_trend)
        fits = iter(fit_many([y[at] for at in series if at.stop - at.start >= min_n], X))
        found = [next(fits)[1] if n >= min_n else None for n in sizes]
        out = rows.iloc[[at.start for at in series]][key].reset_index(drop=True).assign(n_weeks=sizes)
        for column, name in (("alpha", "alpha"), ("loglik", "loglik"), ("aic_nb2", "aic"), ("converged", "converged")):
            out[column] = pd.Series([getattr(f, name) if f else None for f in found], dtype=object)
        return out

    schema = ", ".join(f"{k} string" for k in key) + ", " + FIT_SCHEMA_NB2
    return map_series(dense, key, fit, schema)


def sorted_quantiles(find, mu: np.ndarray, *others: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``find(mu, *others)`` for any number of means, in runs of similar ones: a run takes as long as its widest range."""
    low, high = np.zeros((2, len(mu)), np.int64)
    order = np.argsort(mu)
    for i in range(0, len(mu), 2048):
        at = order[i:i + 2048]
        low[at], high[at] = find(mu[at], *(x[at] for x in others))
    return low, high


def fitted_means(dense: DataFrame, key: Sequence[str] = SERIES_KEY, fourier_k: int = 1,
                 model: str = "poisson", min_weeks: int | None = None, level: float = 0.99,
                 min_alpha: float = 1e-12, carry: Sequence[str] = ()) -> DataFrame:
    """Per series-week fitted mean ``mu``, the series' ``alpha`` (0 for Poisson) and the
    prediction quantiles ``q_low``/``q_high`` at ``level``.

    Series too short for the model give no rows.  ``carry`` names double columns passed
    through unchanged (such as a rolling z-score computed before the fit), so callers need
    no join back to the input."""
    key = list(key)
    p = 2 + 2 * fourier_k
    if min_weeks is None:
        min_weeks = p + 1 if model == "poisson" else p + 2

    def fit(rows: pd.DataFrame, series: list[slice]) -> pd.DataFrame:
        y = rows["count"].to_numpy(dtype=float)
        kept = [at for at in series if at.stop - at.start >= min_weeks]
        out = rows.iloc[np.concatenate([np.r_[at] for at in kept] or [np.zeros(0, np.int64)])][
            [*key, "week_start", "count", *carry]]
        X = design_matrix(max((at.stop - at.start for at in kept), default=1), fourier_k)
        fits = [pois if model == "poisson" else nb for pois, nb in fit_many([y[at] for at in kept], X, model != "poisson")]
        mu = np.concatenate([f.mu for f in fits] or [np.zeros(0)])
        alpha = np.repeat([0.0 if model == "poisson" else max(f.alpha, min_alpha) for f in fits], [len(f.mu) for f in fits])
        if model == "poisson":
            low, high = sorted_quantiles(lambda m: poisson_quantiles_np(m, level), mu)
        else:
            low, high = sorted_quantiles(lambda m, a: nb2_quantiles(m, a, level, min_alpha), mu, alpha)
        return out.assign(mu=mu, alpha=alpha, q_low=low, q_high=high)

    schema = (", ".join(f"{k} string" for k in key)
              + ", week_start date, count long" + "".join(f", {c} double" for c in carry)
              + ", mu double, alpha double, q_low long, q_high long")
    return map_series(dense, key, fit, schema).select(
        *key, "week_start", "count", "mu", "alpha", "q_low", "q_high", *carry)


def moment_dispersion(dense: DataFrame, key: Sequence[str] = SERIES_KEY, min_alpha: float = 1e-12) -> DataFrame:
    """Add the series mean ``mu`` and the method-of-moments NB2 dispersion
    ``alpha = max(min_alpha, (v - m)/m^2)`` with the population variance ``v``."""
    from pyspark.sql import Window

    w = Window.partitionBy(*key)
    m = F.avg("count").over(w)
    v = F.var_pop("count").over(w)
    return (dense.withColumn("mu", m).withColumn("_v", v)
            .withColumn("alpha", F.greatest(F.lit(min_alpha), F.try_divide(F.col("_v") - F.col("mu"), F.col("mu") * F.col("mu"))))
            .drop("_v"))


__all__ = [
    "design_matrix", "fit_poisson", "fit_nb2", "poisson_quantiles_np", "nb2_quantiles",
    "poisson_fit", "negbin_fit", "fitted_means", "moment_dispersion", "design_columns",
]
