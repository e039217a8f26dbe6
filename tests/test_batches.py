"""Fits of many series at once give what fits one by one give."""

import numpy as np
import pandas as pd
import pytest

from countwatch.operators import decomposition as D
from countwatch.operators import isolation as I
from countwatch.operators import regression as R
from countwatch.plans.detection import DetectionConfig, _series_fitter


@pytest.fixture(scope="module")
def series():
    rng = np.random.default_rng(5)
    found = [rng.negative_binomial(2, 2 / (2 + mean), n).astype(float)
             for n in (6, 20, 60, 110, 156, 156, 450) for mean in (0.5, 4.0, 60.0)]
    return [*found, np.zeros(30), np.eye(1, 70)[0] * 9, rng.poisson(3.0, 156).astype(float)]


def test_regressions_of_many_series(series, monkeypatch):
    X = R.design_matrix(450)
    want = [(p := R.fit_poisson(y, X[:len(y)]), R.fit_nb2(y, X[:len(y)], poisson=p)) for y in series]
    alone, fit = [], R.fit_nb2
    monkeypatch.setattr(R, "fit_nb2", lambda *args, **options: alone.append(1) or fit(*args, **options))
    for (pois, nb), (pois_want, nb_want) in zip(R.fit_many(series, X), want):
        assert pois.aic == pytest.approx(pois_want.aic, abs=1e-6)
        assert nb.aic == pytest.approx(nb_want.aic, abs=1e-6)
        np.testing.assert_allclose(nb.mu, nb_want.mu, rtol=1e-4, atol=1e-6)
    assert len(alone) < len(series) / 3


def test_dispersion_search_takes_few_fits(series, monkeypatch):
    fits, solve = [], R._irls_many
    monkeypatch.setattr(R, "_irls_many", lambda *args, **options: fits.append(1) or solve(*args, **options))
    R.fit_many([y for y in series if len(y) == 156], R.design_matrix(156))
    assert len(fits) < 30


@pytest.mark.parametrize("refit", [True, False])
def test_decompositions_of_many_series(series, refit):
    for y, parts in zip(series, D.stl_by_length(series, refit=refit)):
        np.testing.assert_allclose(parts, D.stl(y, refit=refit), atol=1e-7 * max(1.0, y.max()))


def test_long_smoother_equals_the_short_one(monkeypatch):
    y = np.random.default_rng(6).poisson(4.0, (2, 180)).astype(float)
    weights = np.random.default_rng(7).random((2, 180)) * (np.arange(180) > 30)
    short = D._smooth(y, 101, weights)
    monkeypatch.setattr(D, "_MATRIX_MAX_N", 10)
    np.testing.assert_allclose(D._smooth(y, 101, weights), short, atol=1e-8)


def test_series_of_many_lengths_are_decomposed_together(monkeypatch):
    rng = np.random.default_rng(8)
    found = [rng.poisson(5.0, n).astype(float) for n in rng.permutation(np.arange(40, 157))]
    want, calls, many = [D.stl(y) for y in found], [], D.stl_many
    monkeypatch.setattr(D, "stl_many", lambda *args, **options: calls.append(1) or many(*args, **options))
    for y, parts, alone in zip(found, D.stl_by_length(found), want):
        np.testing.assert_allclose(parts, alone, atol=1e-7 * y.max())
    assert len(calls) == 1


def test_isolation_scores_of_many_series(monkeypatch):
    rng = np.random.default_rng(9)
    found = [rng.poisson(mean, n).astype(float) for n in (8, 30, 100, 128, 156) for mean in (0.0, 1.0, 9.0, 80.0)]
    want, calls, paths = [I.isolation_scores(y) for y in found], [], I.expected_path_lengths
    monkeypatch.setattr(I, "expected_path_lengths", lambda *args: calls.append(1) or paths(*args))
    for scores, alone in zip(I.scores_of_many(found), want):
        np.testing.assert_allclose(scores, alone, atol=1e-12)
    assert len(calls) < len(found) / 2


def test_failed_series_leave_columns_of_numbers():
    counts = np.random.default_rng(10).poisson(4.0, 63)
    rows = pd.DataFrame({"kind": ["long"] * 60 + ["short"] * 3, "week_start": pd.date_range("2024-01-02", periods=63, freq="7D"),
                         "count": counts, "z_roll": 0.0, "is_anom_roll": False})
    out = _series_fitter(["kind"], DetectionConfig())(rows, [slice(0, 60), slice(60, 63)])
    assert out["error"].tolist() == [None] * 60 + ["too_short"]
    assert out["mu_nb2"].dtype == float and out["count"].dtype == "Int64"
    assert out["count"].tolist()[:60] == counts[:60].tolist() and out.iloc[60][["count", "mu_nb2"]].isna().all()
