"""Per-series numerical kernels checked against brute force and exact identities."""

import itertools
import math

import numpy as np
import pytest

from countwatch.operators import changepoints as C
from countwatch.operators import decomposition as D
from countwatch.operators import isolation as I
from countwatch.operators import regression as R


# --- change points ---------------------------------------------------------------------------

def _cost(G, a, b):
    m = b - a
    return m - G[a:b, a:b].sum() / m


def _exhaustive(y, pen, jump=5, min_size=2):
    n = len(y)
    G = C.rbf_gram(y)
    cands = [k for k in range(jump, n, jump)]
    best, best_ends = None, None
    for r in range(len(cands) + 1):
        for combo in itertools.combinations(cands, r):
            ends = [*combo, n]
            starts = [0, *combo]
            if any(e - s < min_size for s, e in zip(starts, ends)):
                continue
            total = sum(_cost(G, s, e) for s, e in zip(starts, ends)) + pen * len(ends)
            if best is None or total < best - 1e-12:
                best, best_ends = total, ends
    return best_ends


@pytest.mark.parametrize("seed", range(12))
def test_change_points_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(4, 31))
    level = rng.integers(0, 3, size=n).cumsum() if seed % 2 else np.repeat(rng.integers(0, 20, 3), n)[:n]
    y = rng.poisson(1 + level).astype(float)
    for pen in (0.5, 2.0, 10.0):
        assert C.change_points(y, pen=pen) == _exhaustive(y, pen)


def test_change_points_short_series_is_one_segment():
    assert C.change_points(np.array([3.0, 9.0, 1.0]), pen=0.1) == [3]
    assert C.change_points(np.array([5.0]), pen=10.0) == [1]


def test_change_points_find_a_level_shift():
    y = np.array([2.0] * 20 + [40.0] * 20)
    assert C.change_points(y, pen=1.0) == [20, 40]


# --- isolation ---------------------------------------------------------------------------------

def _simulated_depths(values, trials=20000, seed=0):
    """Average isolation depth of each value over random one-feature trees (no subsampling)."""
    rng = np.random.default_rng(seed)
    x = np.asarray(values, dtype=float)
    n = x.size
    max_depth = math.ceil(math.log2(n))
    total = np.zeros(n)
    for _ in range(trials):
        depth = np.zeros(n)
        stack = [(np.arange(n), 0)]
        while stack:
            idx, d = stack.pop()
            sub = x[idx]
            if d >= max_depth or idx.size <= 1 or sub.min() == sub.max():
                depth[idx] = d + I.average_path(np.array([idx.size]))[0]
                continue
            cut = rng.uniform(sub.min(), sub.max())
            stack.append((idx[sub < cut], d + 1))
            stack.append((idx[sub >= cut], d + 1))
        total += depth
    return total / trials


def test_expected_path_lengths_match_simulation():
    y = np.array([1.0, 2.0, 2.0, 3.0, 10.0, 4.0, 2.0, 30.0])
    vals, inv, counts = np.unique(y, return_inverse=True, return_counts=True)
    exact = I.expected_path_lengths(vals, counts, math.ceil(math.log2(y.size)))[inv]
    sim = _simulated_depths(y)
    assert np.allclose(exact, sim, atol=0.03)


def test_isolation_flags_pick_the_outliers_and_respect_the_share():
    y = np.array([5.0] * 20 + [6.0] * 15 + [80.0, 90.0])
    flags = I.isolation_flags(y, 0.1)
    assert flags[-1] and flags[-2]
    assert flags.sum() <= math.ceil(0.1 * y.size)


def test_isolation_flags_short_series_never_flag():
    assert not I.isolation_flags(np.array([1.0, 100.0, 1.0]), 0.1).any()


# --- regression -------------------------------------------------------------------------------

def test_poisson_intercept_only_fit_is_the_mean():
    y = np.array([3, 0, 7, 2, 9, 4, 4, 1], dtype=float)
    X = np.ones((y.size, 1))
    res = R.fit_poisson(y, X)
    assert np.allclose(res.mu, y.mean(), rtol=1e-10)
    ll = sum(v * math.log(y.mean()) - y.mean() - math.lgamma(v + 1) for v in y)
    assert res.loglik == pytest.approx(ll, rel=1e-12)
    assert res.aic == pytest.approx(2 - 2 * ll, rel=1e-12)


@pytest.mark.parametrize("seed", range(5))
def test_poisson_fit_solves_the_score_equations(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(20, 160))
    X = R.design_matrix(n)
    y = rng.poisson(np.exp(1.5 + 0.4 * X[:, 1] + 0.3 * X[:, 3])).astype(float)
    res = R.fit_poisson(y, X)
    assert res.converged
    assert np.abs(X.T @ (y - res.mu)).max() < 1e-6 * max(1.0, y.sum())


@pytest.mark.parametrize("seed", range(5))
def test_negbin_fit_maximises_the_profile_likelihood(seed):
    rng = np.random.default_rng(100 + seed)
    n = int(rng.integers(40, 160))
    X = R.design_matrix(n)
    mu = np.exp(2.0 + 0.5 * X[:, 1])
    y = rng.negative_binomial(2.0, 2.0 / (2.0 + mu)).astype(float)
    res = R.fit_nb2(y, X)
    assert res.alpha > 0
    w = (y - res.mu) / (1 + res.alpha * res.mu)
    assert np.abs(X.T @ w).max() < 1e-4 * max(1.0, y.sum())
    for f in (0.97, 1.03):
        other = R._irls(y, X, lambda m: m / (1 + res.alpha * f * m), beta0=res.beta)
        assert R.nb2_loglik(y, other[1], res.alpha * f) <= res.loglik + 1e-7


def test_negbin_without_overdispersion_is_the_poisson_limit():
    y = np.array([4, 5, 4, 5, 4, 5, 4, 5, 4, 5], dtype=float)
    X = R.design_matrix(y.size)
    nb, po = R.fit_nb2(y, X), R.fit_poisson(y, X)
    assert nb.alpha == 0.0
    assert np.allclose(nb.mu, po.mu)
    assert nb.aic == pytest.approx(po.aic + 2.0)


def _brute_quantile(logpmf, q):
    cdf, k = 0.0, 0
    while True:
        cdf += math.exp(logpmf(k))
        if cdf >= q:
            return k
        k += 1


@pytest.mark.parametrize("mu", [1e-6, 0.3, 1.0, 4.5, 37.2, 250.0, 3000.0])
def test_numpy_poisson_quantiles_match_brute_force(mu):
    ql, qh = R.poisson_quantiles_np(np.array([mu]))
    lp = lambda k: k * math.log(mu) - mu - math.lgamma(k + 1)
    assert (int(ql[0]), int(qh[0])) == (_brute_quantile(lp, 0.005), _brute_quantile(lp, 0.995))


@pytest.mark.parametrize("mu,alpha", [(0.5, 0.2), (3.0, 1e-9), (12.0, 0.05), (80.0, 1.5), (900.0, 0.01)])
def test_numpy_nb2_quantiles_match_brute_force(mu, alpha):
    ql, qh = R.nb2_quantiles(np.array([mu]), alpha)
    r = 1.0 / alpha

    def lp(k):
        return (math.lgamma(k + r) - math.lgamma(r) - math.lgamma(k + 1)
                + r * math.log(r / (r + mu)) + k * math.log(mu / (r + mu)))

    assert (int(ql[0]), int(qh[0])) == (_brute_quantile(lp, 0.005), _brute_quantile(lp, 0.995))


# --- decomposition and the additive band ------------------------------------------------------------

def test_stl_components_add_up_and_recover_a_clean_season():
    n = 208
    t = np.arange(n)
    season = 10 * np.sin(2 * np.pi * t / 52)
    y = 50 + 0.1 * t + season
    tr, se, re = D.stl(y, period=52)
    assert np.allclose(tr + se + re, y, atol=1e-9)
    assert np.abs(re).max() < 1.0
    assert np.corrcoef(se, season)[0, 1] > 0.99


def test_stl_is_robust_to_one_spike():
    n = 208
    t = np.arange(n)
    y = 50 + 10 * np.sin(2 * np.pi * t / 52) + np.random.default_rng(7).normal(0, 2, n)
    y[120] += 200
    _tr, _se, re = D.stl(y, period=52)
    # With four cycles the first pass spreads the spike over its whole cycle-subseries, so
    # robustness cannot remove all of it; most of it must stay in the residual.
    assert np.argmax(np.abs(re)) == 120
    assert re[120] > 100


def test_additive_band_follows_a_trend_and_flags_a_spike():
    n = 104
    days = 7.0 * np.arange(n)
    y = 20 + 0.2 * np.arange(n) + np.random.default_rng(3).normal(0, 1, n)
    y[60] += 40
    yhat, lo, hi = D.additive_band(y, days)
    assert np.all(lo <= yhat) and np.all(yhat <= hi)
    assert (y[60] > hi[60])
    inside = (y >= lo) & (y <= hi)
    assert inside.mean() > 0.6


def _additive_reference(y, days):
    """The same model by coordinate descent, with the noise scale found by scanning down from 1."""
    n, top = len(y), y.max()
    v, t = y / top, np.linspace(0, 1, len(y))
    h = int(0.8 * n)
    count = min(25, h - 1)
    bends = [np.maximum(0, t - t[round(j * (h - 1) / count)]) for j in range(1, count + 1)]
    waves = [f(2 * np.pi * k * days / p) for p, m in ((365.25, 10), (7, 3)) for k in range(1, m + 1) for f in (np.sin, np.cos)]
    smooth = np.column_stack([np.ones(n), t, *waves])
    bends = np.column_stack(bends)
    prior = np.r_[1 / 25, 1 / 25, np.full(len(waves), 1 / 100)]

    def fit(sigma):
        d = np.zeros(count)
        hat = smooth @ np.linalg.solve(smooth.T @ smooth + sigma ** 2 * np.diag(prior), smooth.T)
        left, rest = bends - hat @ bends, v - hat @ v
        for _ in range(4000):
            for j in range(count):
                g = bends[:, j] @ (rest - left @ d) + bends[:, j] @ left[:, j] * d[j]
                d[j] = np.sign(g) * max(abs(g) - sigma ** 2 / 0.05, 0) / (bends[:, j] @ left[:, j])
        return v - (rest - left @ d)

    def excess(sigma):
        return 4 * sigma ** 4 + n * sigma ** 2 - ((v - fit(sigma)) ** 2).sum()

    grid = np.linspace(1, 0.01, 12)
    low = next(s for s in grid if excess(s) < 0)
    high = low + grid[0] - grid[1]
    for _ in range(12):
        middle = (low + high) / 2
        low, high = (middle, high) if excess(middle) < 0 else (low, middle)
    return top * fit(low), top * 1.2815516 * low


@pytest.mark.parametrize("seed", range(2))
def test_additive_band_equals_coordinate_descent(seed):
    rng = np.random.default_rng(seed)
    n = 40 + 30 * seed
    y = rng.poisson(np.where(np.arange(n) < n // 2, 6, 25)).astype(float)
    days = 19_000 + 7.0 * np.arange(n)
    yhat, low, high = D.additive_band(y, days)
    want, half = _additive_reference(y, days)
    assert np.abs(yhat - want).max() < 0.001 * y.max()
    assert np.abs(high - yhat - half).max() < 0.001 * y.max() and np.allclose(yhat - low, high - yhat)


def test_additive_band_of_tiny_series():
    assert np.isnan(D.additive_band(np.array([4.0]), np.array([19_000.0]))).all()
    for y in ([2.0, 5.0], [1.0, 0.0, 7.0], [3.0] * 4):
        yhat, low, high = D.additive_band(np.array(y), 19_000 + 7.0 * np.arange(len(y)))
        assert np.all(low <= yhat) and np.all(yhat <= high)


def _plain_loess(y, weights, span, x):
    """Local line at x over the `span` nearest of the positions 1..n, one point at a time; None without weight."""
    n = len(y)
    left = 1 if span >= n else int(min(max(np.floor(x) - (span + 1) // 2 + 1, 1), n - span + 1))
    near = np.arange(left, left + min(span, n))
    reach = np.abs(near - x).max() + max(0, (span - n) // 2)
    u = np.abs(near - x) / reach
    w = np.where(u <= 0.001, 1, np.where(u <= 0.999, (1 - u ** 3) ** 3, 0)) * weights[near - 1]
    if w.sum() <= 0:
        return None
    centre = (w * near).sum() / w.sum()
    spread = (w * (near - centre) ** 2).sum() / w.sum()
    value = (w * y[near - 1]).sum() / w.sum()
    if np.sqrt(spread) > 0.001 * (n - 1):
        value += (x - centre) * (w * (near - centre) * y[near - 1]).sum() / w.sum() / spread
    return value


def _plain_stl(y, period=52):
    n, trend, weights = len(y), np.zeros(len(y)), np.ones(len(y))
    for _ in range(16):
        for _ in range(2):
            cycle = np.zeros(n + 2 * period)
            for phase in range(period):
                part, w = (y - trend)[phase::period], weights[phase::period]
                inner = [_plain_loess(part, w, 7, i) for i in range(len(part) + 2)]
                for i in range(1, len(part) + 1):
                    inner[i] = part[i - 1] if inner[i] is None else inner[i]
                inner[0] = inner[1] if inner[0] is None else inner[0]
                inner[-1] = inner[-2] if inner[-1] is None else inner[-1]
                cycle[phase::period] = inner
            low = cycle
            for length in (period, period, 3):
                low = np.convolve(low, np.ones(length) / length, "valid")
            season = cycle[period:-period] - [_plain_loess(low, np.ones(n), 53, i + 1) for i in range(n)]
            rest = y - season
            smooth = [_plain_loess(rest, weights, 101, i + 1) for i in range(n)]
            trend = np.array([r if s is None else s for r, s in zip(rest, smooth)])
        resid = np.abs(y - season - trend)
        h = 6 * np.median(resid)
        if h < 1e-6 * max(1, y.max()):
            break
        weights = np.where(resid <= 0.001 * h, 1, np.where(resid > 0.999 * h, 0, (1 - (resid / h) ** 2) ** 2))
    return trend, season


@pytest.mark.parametrize("n", [52, 75, 104, 131, 230])
def test_published_stl_equals_a_point_by_point_version(n):
    y = np.random.default_rng(n).poisson(8 + 5 * np.sin(np.arange(n) / 8.3)).astype(float)
    y[n // 2] = 90
    trend, season, resid = D.stl(y, refit=False)
    want_trend, want_season = _plain_stl(y)
    assert np.abs(trend - want_trend).max() < 1e-4 and np.abs(season - want_season).max() < 1e-4
    assert np.allclose(trend + season + resid, y)
    assert n > 104 or np.abs(resid).max() < 1e-6


def test_stl_needs_a_whole_period():
    assert np.isnan(D.stl(np.arange(51.0))).all()


def _series_cases():
    rng = np.random.default_rng(42)
    n = 600
    sparse_then_busy = np.zeros(n)
    sparse_then_busy[0] = 1  # one stray early event, then a busy final stretch
    sparse_then_busy[-150:] = rng.negative_binomial(1.0, 1.0 / (1.0 + 6.0), 150)
    t = np.arange(156)
    seasonal = rng.negative_binomial(3.0, 3.0 / (3.0 + 20 + 8 * np.sin(2 * np.pi * t / 52)))
    return [sparse_then_busy.astype(float), seasonal.astype(float)]


@pytest.mark.parametrize("case", range(2))
def test_negbin_fit_beats_a_scan_over_alpha(case):
    y = _series_cases()[case]
    X = R.design_matrix(y.size)
    fit = R.fit_nb2(y, X)
    assert fit.converged
    best = -np.inf
    for la in np.linspace(-8, 4, 121):
        a = math.exp(la)
        _b, mu, _c, _i = R._irls(y, X, lambda m: m / (1 + a * m))
        best = max(best, R.nb2_loglik(y, mu, a))
    assert fit.loglik >= best - 1e-6


@pytest.mark.parametrize("seed", range(8))
def test_rbf_gamma_equals_the_median_over_all_pairs(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 120))
    y = rng.poisson(rng.uniform(0.2, 30), n).astype(float)
    if seed == 0:
        y[:] = 3.0
    d2 = (y[:, None] - y[None, :]) ** 2
    med = float(np.median(d2[np.triu_indices(n, k=1)]))
    assert C.rbf_gamma(y) == (1.0 / med if med != 0 else 1.0)


@pytest.mark.parametrize("seed", range(6))
def test_low_memory_segmentation_matches_the_gram_path(seed, monkeypatch):
    rng = np.random.default_rng(50 + seed)
    n = int(rng.integers(30, 400))
    y = rng.poisson(np.where(np.arange(n) < n // 2, 4.0, 12.0)).astype(float)
    with_gram = C.change_points(y, pen=3.0)
    monkeypatch.setattr(C, "GRAM_MAX_N", 0)
    assert C.change_points(y, pen=3.0) == with_gram
    bounds = np.array([0, *range(5, n, 5), n])
    G = C.rbf_gram(y)
    for j, sums in zip(range(1, bounds.size), C._segment_sums_streaming(y, bounds, C.rbf_gamma(y))):
        e = bounds[j]
        want = [G[s:e, s:e].sum() for s in bounds[:j]]
        assert np.allclose(sums, want, rtol=1e-10, atol=1e-9)


@pytest.mark.parametrize("alpha", [1e-12, 1e-4, 0.09, 0.11, 1.0, 20.0])
@pytest.mark.parametrize("mu", [0.01, 9.0, 450.0, 30_000.0])
def test_nb2_distribution_function_equals_the_sum_of_its_masses(mu, alpha):
    from countwatch.functions.negbin import nb2_cdf

    k = np.arange(int(mu + 15 * math.sqrt(mu + alpha * mu * mu)) + 50, dtype=float)
    steps = np.log1p(alpha * k) + math.log(mu) - np.log1p(k) - math.log1p(alpha * mu)
    total = np.cumsum(np.exp(np.cumsum(np.concatenate([[-math.log1p(alpha * mu) / alpha], steps[:-1]]))))
    some = np.unique(np.concatenate([np.arange(12), np.linspace(0, len(k) - 1, 40).astype(int)]))
    assert np.allclose(nb2_cdf(k[some], mu, alpha), total[some], rtol=0, atol=1e-9)
    low, high = R.nb2_quantiles(np.array([mu, 0.0]), alpha)
    assert abs(low[0] - np.searchsorted(total, 0.005)) <= 1e-6 * mu and abs(high[0] - np.searchsorted(total, 0.995)) <= 1e-6 * len(k)
    assert low[1] == high[1] == 0


def test_nb2_quantiles_of_a_million_are_quick():
    import time

    began = time.perf_counter()
    low, high = R.nb2_quantiles(np.linspace(9e5, 1.1e6, 52), 0.3)
    assert time.perf_counter() - began < 2  # stepping through all counts takes minutes
    assert (np.diff(low) > 0).all() and (np.diff(high) > 0).all() and (low > 0).all()


def test_expected_path_lengths_of_many_values_match_simulation():
    rng = np.random.default_rng(9)
    y = rng.integers(0, 400, 60).astype(float)
    vals, inv, counts = np.unique(y, return_inverse=True, return_counts=True)
    exact = I.expected_path_lengths(vals, counts, math.ceil(math.log2(y.size)))[inv]
    assert len(vals) > 40 and np.allclose(exact, _simulated_depths(y, trials=4000), atol=0.12)


def test_isolation_scores_do_not_depend_on_the_order_of_weeks():
    y = np.random.default_rng(5).negative_binomial(2, 0.01, 300).astype(float)
    order = np.random.default_rng(6).permutation(300)
    assert np.allclose(I.isolation_scores(y)[order], I.isolation_scores(y[order]), rtol=0, atol=1e-12)
    assert I.isolation_flags(np.full(20, 3.0)).sum() == 0
