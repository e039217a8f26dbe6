"""Seasonal-trend decomposition (STL) and the additive trend-plus-seasonality band.

Both are per-series fits in NumPy, called from grouped maps.

STL follows Cleveland, Cleveland, McRae and Terpenning (1990) with the settings of a
robust fit at period 52: seasonal span 7, trend span 101, low-pass span 53, local-linear
loess everywhere, jumps of 1, 2 inner passes and up to 15 robustness passes with bisquare
weights.  Loess is evaluated for all positions at once from a weight matrix.

The additive band is a maximum a posteriori version of the additive model of Taylor and
Letham (2018): y scaled by its largest absolute value, time scaled to [0, 1], a
piecewise-linear trend with up to 25 slope changes over the first 80% of the history
(Laplace prior, scale 0.05), intercept and slope (normal prior, sd 5), 10 yearly and 3
weekly Fourier pairs on calendar days (normal prior, sd 10) and a half-normal(0.5) noise
scale.  Slope changes that the prior outweighs are exactly zero, and the noise scale is the
largest one that agrees with its own fit.  The band is ``yhat +- z_{0.9} * sigma`` (80% by
default), scaled back.
"""

from __future__ import annotations

import functools
import math

import numpy as np


# --- loess -------------------------------------------------------------------------------

@functools.lru_cache(maxsize=1024)
def _kernel(n: int, span: int, beyond: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tricube neighbourhood weights and indices for positions 1..n, evaluated there and up to ``beyond`` past both ends.

    Returns (weights e x w, 0-based indices e x w, half-widths e) with ``w = min(span, n)``:
    each neighbourhood is the ``span`` nearest positions (the whole series when span >= n),
    weighted over the larger distance to the neighbourhood ends and widened by
    ``(span - n) // 2`` when the span exceeds the series.  Storing only the band keeps a
    pass at O(n * span) rather than O(n^2).  They depend only on the series length, so they
    are cached across series and passes.
    """
    x = np.arange(1.0 - beyond, n + beyond + 1)
    w = min(span, n)
    if span >= n:
        nleft = np.ones_like(x)
        nright = np.full_like(x, n)
    else:
        half = (span + 1) // 2
        nleft = np.clip(np.floor(x) - half + 1, 1, n - span + 1)
        nleft = np.where(x < 1, 1, np.where(x > n, n - span + 1, nleft))
        nright = nleft + span - 1
    h = np.maximum(x - nleft, nright - x)
    if span > n:
        h = h + (span - n) // 2
    pos = nleft[:, None] + np.arange(w, dtype=float)[None, :]
    dist = np.abs(pos - x[:, None])
    hh = h[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        u = np.where(hh > 0, dist / hh, 0.0)
    base = np.where(dist <= 0.001 * hh, 1.0, np.where(dist <= 0.999 * hh, (1.0 - u ** 3) ** 3, 0.0))
    idx = (pos - 1).astype(np.int64)
    for arr in (base, idx, h):
        arr.setflags(write=False)
    return base, idx, h


@functools.lru_cache(maxsize=1024)
def _moment_matrix(n: int, span: int, beyond: int) -> np.ndarray:
    """The kernel of `_kernel` times 1, pos and pos^2, as three matrices of positions by evaluation points side by side."""
    base, idx, _h = _kernel(n, span, beyond)
    out = np.zeros((n, 3, len(base)))
    at = np.arange(len(base))[:, None]
    for k in range(3):
        out[idx, k, at] = base * (idx + 1.0) ** k
    out = out.reshape(n, -1)
    out.setflags(write=False)
    return out


def _moments(values: np.ndarray, n: int, span: int, beyond: int, many: int) -> np.ndarray:
    """Sums of values, values * pos and values * pos^2 over each neighbourhood: the first ``many`` of them (m x many x e).

    Short series take them as matrix products, which serve many series at once; for long ones
    only the neighbours are summed."""
    e = n + 2 * beyond
    if n <= _MATRIX_MAX_N:
        return (values @ _moment_matrix(n, span, beyond)[:, :many * e]).reshape(-1, many, e)
    base, idx, _h = _kernel(n, span, beyond)
    out = np.zeros((len(values), many, e))
    ends, half = np.arange(e), span // 2
    if span % 2 and span < n and not beyond:
        # Away from the ends all points weigh their neighbours alike.
        for k in range(many):
            for row, part in enumerate(values * np.arange(1.0, n + 1) ** k):
                out[row, k, half:n - half] = np.correlate(part, base[half], "valid")
        ends = np.concatenate([ends[:half], ends[n - half:]])
    near = base[ends] * values[:, idx[ends]]
    for k in range(many):
        out[:, k, ends] = (near * (idx[ends] + 1.0) ** k).sum(-1)
    return out


def _runs(sizes: np.ndarray) -> list[tuple[int, slice]]:
    """The lengths in ascending ``sizes``, each with the rows that have it."""
    edges = [0, *(np.flatnonzero(np.diff(sizes)) + 1).tolist(), len(sizes)]
    return [(int(sizes[a]), slice(a, b)) for a, b in zip(edges, edges[1:])]


def _loess(sizes: np.ndarray, span: int, rw: np.ndarray, refit: bool = True, beyond: int = 0):
    """Local-linear loess of series of ascending ``sizes`` with the robustness weights ``rw``, one series per row.

    Returns a function from values (like ``rw``, padded behind a series' end) to their fit at each position and
    up to ``beyond`` past both ends, and where there is a fit.  The local line is solved from weighted
    moments over each point's band of neighbours; those of the weights are taken once for all values.  Where all
    neighbours weigh nothing there is no fit, which ``refit`` prevents.
    """
    runs, e = _runs(sizes), rw.shape[1] + 2 * beyond

    def moments(values: np.ndarray, many: int) -> np.ndarray:
        out = np.zeros((many, len(values), e))
        for n, rows in runs:
            out[:, rows, :n + 2 * beyond] = _moments(values[rows, :n], n, span, beyond, many).transpose(1, 0, 2)
        return out

    sums = moments(rw, 3)
    ok, lost = sums[0] > 0, None
    if refit:
        inside = np.arange(e) < sizes[:, None] + 2 * beyond
        if (ok != inside).any():
            # A neighbourhood whose points all carry zero robustness weight (a spike that
            # pulled its whole cycle-subseries off on the first pass) is refitted without
            # robustness weights instead of passing the raw values through.
            lost, ok = inside & ~ok, inside
            sums = np.where(lost, moments(np.ones_like(rw), 3), sums)
    s0 = np.where(ok, sums[0], 1.0)
    a = sums[1] / s0
    c = np.maximum(sums[2] / s0 - a * a, 0.0)
    lin = (np.sqrt(c) > 0.001 * (sizes[:, None] - 1)) & ok
    b = np.where(lin, (np.arange(1.0 - beyond, e - beyond + 1) - a) / np.where(lin, c, 1.0), 0.0)
    level, slope = np.where(ok, (1.0 - a * b) / s0, 0.0), np.where(ok, b / s0, 0.0)

    def fit(y: np.ndarray) -> np.ndarray:
        found = moments(rw * y, 2)
        if lost is not None:
            found = np.where(lost, moments(y, 2), found)
        return level * found[0] + slope * found[1]

    return fit, ok


# Without robustness weights a loess smoother is a fixed linear map for a given length
# and span; up to this length it is kept as a matrix and applied as one product.  All
# lengths up to it take about 160 MB per worker, those of robust smoothers included.
_MATRIX_MAX_N = 200


@functools.lru_cache(maxsize=512)
def _smoother_matrix(n: int, span: int) -> np.ndarray:
    """Rows of the unweighted local-linear smoother: the fit at x_i is
    ``sum_j w_ij (1 + b_i (j - a_i)) y_j / S0_i``, built directly from the band weights."""
    xs = np.arange(1, n + 1, dtype=float)
    base, idx, h = _kernel(n, int(span))
    pos = idx + 1.0
    s0 = base.sum(axis=1)
    a = (base * pos).sum(axis=1) / s0
    c = np.maximum((base * pos * pos).sum(axis=1) / s0 - a * a, 0.0)
    lin = (h > 0) & (np.sqrt(c) > 0.001 * (n - 1))
    b = np.where(lin, (xs - a) / np.where(lin, c, 1.0), 0.0)
    coef = base * (1.0 + b[:, None] * (pos - a[:, None])) / s0[:, None]
    out = np.zeros((n, n))
    out[np.arange(n)[:, None], idx] = coef
    out.setflags(write=False)
    return out


def _smooth(y: np.ndarray, span: int, rw: np.ndarray | None = None, refit: bool = True) -> np.ndarray:
    """Smooth each row of ``y``."""
    n = y.shape[-1]
    if rw is not None and np.all(rw == 1.0):
        rw = None
    if rw is None and n <= _MATRIX_MAX_N:
        return y @ _smoother_matrix(n, int(span)).T
    fit, ok = _loess(np.full(len(y), n), span, np.ones_like(y) if rw is None else rw, refit)
    return np.where(ok, fit(y), y)


def _moving_average(x: np.ndarray, length: int) -> np.ndarray:
    c = np.concatenate([np.zeros((len(x), 1)), np.cumsum(x, axis=1)], axis=1)
    return (c[:, length:] - c[:, :-length]) / length


def _cycle_smoother(sizes: np.ndarray, period: int, span: int, rw: np.ndarray, refit: bool = True):
    """A function that smooths each cycle-subseries of each row and extends it one cycle at each end (2*period longer).

    The subseries are the columns of a series laid out one cycle per row; the first ``n % period`` of
    them are one point longer.  Those of all series are smoothed together, in order of length.
    """
    m, n = rw.shape
    rows = n // period + 1
    points = (sizes[:, None] // period + (np.arange(period) < sizes[:, None] % period)).ravel()
    order = np.argsort(points, kind="stable")
    points, each = points[order], np.arange(len(order))

    def lay_out(x: np.ndarray) -> np.ndarray:
        x = np.concatenate([x, np.zeros((m, rows * period - n))], axis=1)
        return x.reshape(m, rows, period).transpose(0, 2, 1).reshape(-1, rows)[order]

    fit, ok = _loess(points, span, lay_out(rw), refit, beyond=1)

    def smooth(w: np.ndarray) -> np.ndarray:
        y = lay_out(w)
        vals = fit(y)
        if not refit:  # points without a fit keep their value, and the ends that of the point beside them
            vals[:, 1:-1] = np.where(ok[:, 1:-1], vals[:, 1:-1], y)
            for end, beside in ((0, 1), (points + 1, points)):
                vals[each, end] = np.where(ok[each, end], vals[each, end], vals[each, beside])
        out = np.empty_like(vals)
        out[order] = vals
        return out.reshape(m, period, rows + 2).transpose(0, 2, 1).reshape(m, -1)[:, :n + 2 * period]

    return smooth


#: Residuals below this share of the largest count are rounding noise.
NEGLIGIBLE = 1e-6


def _odd_at_least(x: float) -> int:
    v = int(math.ceil(x))
    return v + 1 if v % 2 == 0 else v


def stl(y: np.ndarray, period: int = 52, seasonal: int = 7, trend: int | None = None,
        low_pass: int | None = None, robust: bool = True, inner: int | None = None,
        outer: int | None = None, refit: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Robust STL: returns (trend, seasonal, residual) with ``y = trend + seasonal + resid``.

    All three are NaN for a series shorter than one period.  Robustness passes end once the
    residuals are negligible against the series.  A point whose neighbours all weigh nothing is
    refitted without robustness weights; with ``refit=False`` it keeps its value, as in the
    published procedure.
    """
    y = np.asarray(y, dtype=float)
    return tuple(part[0] for part in stl_many(y[None, :], np.array([y.size]), period, seasonal, trend, low_pass,
                                              robust, inner, outer, refit))


def stl_many(y: np.ndarray, sizes: np.ndarray, period: int = 52, seasonal: int = 7, trend: int | None = None,
             low_pass: int | None = None, robust: bool = True, inner: int | None = None,
             outer: int | None = None, refit: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """`stl` of many series of ascending ``sizes``, the rows of ``y`` with zeros behind their ends.

    Each ends its passes by itself.  Values behind a series' end mean nothing."""
    if y.shape[1] < period:
        return tuple(np.full((3, *y.shape), np.nan))
    if trend is None:
        trend = _odd_at_least(1.5 * period / (1.0 - 1.5 / seasonal))
    if low_pass is None:
        low_pass = _odd_at_least(period + 1)
    inner = (2 if robust else 5) if inner is None else inner
    outer = (15 if robust else 0) if outer is None else outer
    n = y.shape[1]
    trends, seasons = np.zeros_like(y), np.zeros_like(y)
    live, left, ends = np.arange(len(y)), y, sizes
    held = (np.arange(n) < sizes[:, None]).astype(float)
    rw, tr = held, np.zeros_like(y)
    for k in range(outer + 1):
        cycles = _cycle_smoother(ends, period, seasonal, rw, refit)
        line, ok = _loess(ends, trend, rw, refit)
        for _ in range(inner):
            c = cycles(left - tr)
            lp = _moving_average(_moving_average(_moving_average(c, period), period), 3)
            season = c[:, period:period + n]
            for size, rows in _runs(ends):
                season[rows, :size] -= _smooth(lp[rows, :size], low_pass)
            tr = np.where(ok, line(left - season), left - season)
        trends[live], seasons[live] = tr, season
        r = np.abs(left - season - tr)
        ordered, each = np.sort(np.where(held > 0, r, np.inf), axis=1), np.arange(len(r))
        cmad = 3.0 * (ordered[each, (ends - 1) // 2] + ordered[each, ends // 2])  # six medians
        more = cmad >= NEGLIGIBLE * np.maximum(1.0, np.abs(left).max(axis=1))
        if k == outer or not more.any():
            break
        live, left, ends, held, tr, r, cmad = (v[more] for v in (live, left, ends, held, tr, r, cmad[:, None]))
        u = r / cmad
        rw = held * np.where(r <= 0.001 * cmad, 1.0, np.where(r <= 0.999 * cmad, (1.0 - u ** 2) ** 2, 0.0))
    return trends, seasons, y - seasons - trends


def stl_by_length(series: list[np.ndarray], period: int = 52, **options) -> list[np.ndarray]:
    """Trend, season and residual (3 x n) of each series, found together for series of similar length."""
    out: list = [np.full((3, len(y)), np.nan) for y in series]
    left = sorted((k for k, y in enumerate(series) if len(y) >= period), key=lambda k: len(series[k]))
    while left:
        longest = len(series[left[-1]])
        # Long series are few and take no matrices, so only those of one length go together.
        chosen = [k for k in left[-256:] if longest <= _MATRIX_MAX_N or len(series[k]) == longest]
        del left[-len(chosen):]
        sizes = np.array([len(series[k]) for k in chosen])
        y = np.zeros((len(chosen), longest))
        for row, k in enumerate(chosen):
            y[row, :sizes[row]] = series[k]
        for k, size, parts in zip(chosen, sizes, np.stack(stl_many(y, sizes, period, **options), axis=1)):
            out[k] = parts[:, :size]
    return out


# --- additive band -------------------------------------------------------------------------

Z_80 = 1.2815515655446004  # standard normal quantile at 0.9: half-width of an 80% band


def _fourier(days: np.ndarray, period: float, order: int) -> np.ndarray:
    cols = []
    for k in range(1, order + 1):
        ang = 2.0 * np.pi * k * days / period
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols) if cols else np.zeros((days.size, 0))


def _sparse_slopes(gram: np.ndarray, slope: np.ndarray, penalty: float, start: np.ndarray) -> np.ndarray:
    """The d that minimises ``d'gram d/2 - slope'd + penalty * sum|d|``, exactly, by an active set.

    Given the signs of its non-zero entries, d solves a linear system.  An entry that would change
    sign on the way there stops at zero; a zero entry whose gradient exceeds the penalty enters.
    """
    d, sign = start.copy(), np.sign(start)
    for _ in range(20 * d.size + 20):
        on = np.flatnonzero(sign)
        if on.size:
            goal = np.linalg.solve(gram[np.ix_(on, on)], slope[on] - penalty * sign[on])
            turns = np.flatnonzero(goal * sign[on] < 0)
            if turns.size:
                reach = d[on][turns] / (d[on][turns] - goal[turns])
                first = int(np.argmin(reach))
                d[on] += reach[first] * (goal - d[on])
                d[on[turns[first]]] = sign[on[turns[first]]] = 0.0
                continue
            d[on] = goal
        pull = slope - gram @ d
        excess = np.where(sign == 0, np.abs(pull), 0.0)
        enters = int(np.argmax(excess))
        if excess[enters] <= penalty * (1.0 + 1e-9):
            break
        sign[enters] = np.sign(pull[enters])
    return d


def additive_band(y: np.ndarray, days: np.ndarray, interval_z: float = Z_80, n_changepoints: int = 25,
                  changepoint_range: float = 0.8, changepoint_scale: float = 0.05,
                  seasonality_scale: float = 10.0, yearly_order: int = 10, weekly_order: int = 3,
                  min_sigma: float = 0.001, max_iter: int = 2000) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """In-sample (yhat, lower, upper) of the additive model for one series.

    ``days`` is the calendar day number of each week (days since 1970-01-01).  A series that the model
    reproduces, with noise under ``min_sigma`` of its largest count, is its own fit and band.  A single
    week has neither (NaN)."""
    y = np.asarray(y, dtype=float)
    days = np.asarray(days, dtype=float)
    n = y.size
    if n < 2:
        return tuple(np.full((3, n), np.nan))
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    t = (days - days[0]) / (days[-1] - days[0])
    hist = int(np.floor(n * changepoint_range))
    knots = np.linspace(0, hist - 1, max(min(n_changepoints, hist - 1), 0) + 1).round().astype(int)[1:]
    bends = np.maximum(t[:, None] - t[knots], 0.0)
    # Terms with normal priors, scaled to unit prior deviation.  For any noise level their part of the
    # fit shrinks along fixed directions, which leaves a small problem in the slope changes alone.
    smooth = np.column_stack([5.0 * np.ones(n), 5.0 * t, seasonality_scale * _fourier(days, 365.25, yearly_order),
                              seasonality_scale * _fourier(days, 7.0, weekly_order)])
    axes, size, _ = np.linalg.svd(smooth, full_matrices=False)
    bends_along, y_along = axes.T @ bends, axes.T @ ys
    gram, slope = bends.T @ bends, bends.T @ ys
    changes = np.zeros(knots.size)
    variance = 1.0  # no fit leaves more; from above, the steps fall to the largest root and never pass it
    for _ in range(max_iter):
        kept = size ** 2 / (size ** 2 + variance)
        if knots.size:
            changes = _sparse_slopes(gram - bends_along.T @ (kept[:, None] * bends_along),
                                     slope - bends_along.T @ (kept * y_along), variance / changepoint_scale, changes)
        resid = ys - bends @ changes - axes @ (kept * (y_along - bends_along @ changes))
        rss = float(resid @ resid)
        last, variance = variance, 2.0 * rss / (n + math.sqrt(n * n + 16.0 * rss))
        if variance < min_sigma ** 2:
            return y.copy(), y.copy(), y.copy()
        if last - variance <= 1e-7 * variance:
            break
    yhat = ys - resid
    half = interval_z * math.sqrt(variance)
    return yhat * scale, (yhat - half) * scale, (yhat + half) * scale
