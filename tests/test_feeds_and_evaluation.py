"""Approximate aggregates stay within their stated error, planted spikes obey their laws,
and scoring counts true and false positives as defined."""

import datetime as dt
import os

import numpy as np
import pytest

from countwatch.plans import evaluation, feeds
from countwatch.testing import duckdb_views


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_views(path)

def test_approx_series_cardinality_is_within_five_percent(spark, tables):
    path, con = tables
    exact = dict(con.execute(
        "SELECT insight_type, COUNT(DISTINCT target_key) FROM insight_events "
        "WHERE insight_type IS NOT NULL AND target_key IS NOT NULL GROUP BY 1").fetchall())
    got = {r.insight_type: r.series_estimate for r in feeds.approx_series_cardinality(spark, path).collect()}
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_approx_count_quantiles_fall_in_the_rank_window(spark, tables):
    from countwatch.plans.series import WEEKLY_SERIES_FROM_EVENTS_SQL

    path, con = tables
    dense = con.execute(WEEKLY_SERIES_FROM_EVENTS_SQL).df()
    got = {r.insight_type: (r.p50, r.p99) for r in feeds.approx_count_quantiles(spark, path).collect()}
    assert set(got) == set(dense.insight_type)
    for it, g in dense.groupby("insight_type"):
        vals = np.sort(g["count"].to_numpy())
        n = vals.size
        for q, v in zip((0.5, 0.99), got[it]):
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            # some rank in [lo, hi] of value v lies within 0.01 n of q n
            assert lo <= q * n + 0.01 * n + 1 and hi >= q * n - 0.01 * n - 1, (it, q, v)


def test_injected_spikes_follow_their_laws(spark, small_dir, tmp_path):
    out1 = evaluation.inject_anomalies(spark, small_dir, str(tmp_path / "a")).toPandas()
    out2 = evaluation.inject_anomalies(spark, small_dir, str(tmp_path / "b")).toPandas()
    keys = sorted(set(zip(out1.insight_type, out1.target_key)))
    chosen = set(keys[:10])
    per = out1.groupby(["insight_type", "target_key"]).agg(n=("injected", "size"), k=("injected", "sum"))
    for key, row in per.iterrows():
        assert row.k == (min(5, row.n) if key in chosen else 0)
    hit = out1[out1.injected]
    assert (hit["count"] == np.floor(hit.original_count * 3 + 1)).all()
    assert (out1[~out1.injected]["count"] == out1[~out1.injected].original_count).all()
    cols = ["insight_type", "target_key", "week_start", "injected"]
    assert out1.sort_values(cols[:3])[cols].values.tolist() == out2.sort_values(cols[:3])[cols].values.tolist()
    gold = spark.read.parquet(str(tmp_path / "a" / "gold")).count()
    assert gold == len(hit)


def test_scoring_counts_positives_misses_and_unscored_gold(spark):
    w = [dt.date(2024, 1, 2) + dt.timedelta(7 * i) for i in range(4)]
    flags = spark.createDataFrame(
        [("r", "A", w[0], True), ("r", "A", w[0], True),  # a repeated row counts twice
         ("r", "A", w[1], True), ("r", "A", w[2], False), ("r", "A", None, True)],
        "insight_type string, target_key string, week_start date, ensemble_is_anom boolean")
    gold = spark.createDataFrame([("r", "A", w[0]), ("r", "A", w[0]), ("r", "A", w[2]), ("r", "B", w[3])],
                                 "insight_type string, target_key string, week_start date")
    r = evaluation.score(flags, gold).collect()[0]
    assert (r.tp, r.fp, r.fn, r.unscored_gold) == (2, 1, 1, 1)
    assert r.precision == pytest.approx(2 / 3) and r.recall == pytest.approx(2 / 3)
    empty = evaluation.score(flags.limit(0), gold.limit(0)).collect()[0]
    assert (empty.precision, empty.recall) == (0.0, 0.0)


def test_trend_refit_marks_short_series(spark):
    from countwatch.plans.evaluation import trend_refits

    rows = [("r", "S", dt.date(2024, 1, 2) + dt.timedelta(7 * i), c) for i, c in enumerate([3, 1, 4])]
    rows += [("r", "L", dt.date(2024, 1, 2) + dt.timedelta(7 * i), int(c))
             for i, c in enumerate(np.random.default_rng(1).negative_binomial(2, 0.2, 40))]
    dense = spark.createDataFrame(rows, "insight_type string, target_key string, week_start date, count bigint")
    got = {r.target_key: r for r in trend_refits(dense).collect()}
    assert got["S"].error == "too_short" and got["S"].aic is None
    assert got["L"].error is None and np.isfinite(got["L"].aic)
