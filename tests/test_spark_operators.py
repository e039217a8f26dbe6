"""Spark operators on small rows built here, odd rows included, against brute force."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countwatch.functions.quantiles import nb2_quantiles, poisson_quantiles
from countwatch.functions.ranking import global_row_number
from countwatch.functions.weeks import week_start
from countwatch.operators import regression as R
from countwatch.operators import series as S
from countwatch.operators import windows as W
from countwatch.plans import feeds

EV_SCHEMA = "insight_type string, target_key string, insight_date_time timestamp_ntz"
D = dt.date
T = dt.datetime


def test_week_start_is_the_tuesday_on_or_before(spark):
    days = [T(2024, 1, 1, 23, 59), T(2024, 1, 2, 0, 0), T(2024, 1, 7, 12), T(2024, 1, 8, 23, 59, 59),
            T(1970, 1, 1, 0, 0), None]
    df = spark.createDataFrame([(d,) for d in days], "ts timestamp_ntz")
    got = [r[0] for r in df.select(week_start("ts")).collect()]
    assert got == [D(2023, 12, 26), D(2024, 1, 2), D(2024, 1, 2), D(2024, 1, 2), D(1969, 12, 30), None]
    assert [r[0] for r in df.select(week_start("ts", "MON")).limit(2).collect()] == [D(2024, 1, 1), D(2024, 1, 1)]


def test_weekly_counts_drop_incomplete_rows_and_count_repeats(spark):
    rows = [("risk", "ACC-1", T(2024, 1, 3)), ("risk", "ACC-1", T(2024, 1, 3)),  # a repeated delivery
            ("Risk", "ACC-1", T(2024, 1, 3)),  # case makes another series
            ("risk ", "ACC-1", T(2024, 1, 3)),
            (None, "ACC-1", T(2024, 1, 3)), ("risk", None, T(2024, 1, 3)), ("risk", "ACC-1", None),
            ("risk", "ACC-1", T(2024, 1, 20))]
    got = {tuple(r) for r in S.weekly_counts(spark.createDataFrame(rows, EV_SCHEMA)).collect()}
    assert got == {("risk", "ACC-1", D(2024, 1, 2), 2), ("Risk", "ACC-1", D(2024, 1, 2), 1),
                   ("risk ", "ACC-1", D(2024, 1, 2), 1), ("risk", "ACC-1", D(2024, 1, 16), 1)}


def _sparse(spark, rows):
    return spark.createDataFrame(rows, "insight_type string, target_key string, week_start date, count bigint")


def test_fill_gaps_zero_fills_inside_each_series_only(spark):
    base = D(2024, 1, 2)
    rows = [("a", "k1", base, 3), ("a", "k1", base + dt.timedelta(21), 5), ("a", "k1", base + dt.timedelta(28), 1),
            ("a", "k2", base + dt.timedelta(70), 4),
            ("b", "k1", base, 2), ("b", "k1", base + dt.timedelta(13), 7)]  # a Monday-dated week stays as it is
    out = S.fill_gaps(_sparse(spark, rows)).toPandas()
    k1 = out[(out.insight_type == "a") & (out.target_key == "k1")].sort_values("week_start")
    assert list(k1["count"]) == [3, 0, 0, 5, 1]
    assert [(w - base).days for w in k1.week_start] == [0, 7, 14, 21, 28]
    assert len(out[(out.target_key == "k2")]) == 1
    b = out[out.insight_type == "b"].sort_values("week_start")
    assert [(w - base).days for w in b.week_start] == [0, 7, 13]
    assert list(b["count"]) == [2, 0, 7]
    assert out["count"].sum() == sum(r[3] for r in rows)


def test_fill_gaps_totals_hold_on_random_series(spark):
    rng = np.random.default_rng(5)
    rows = []
    for s in range(30):
        weeks = sorted(set(rng.integers(0, 80, size=int(rng.integers(1, 15))).tolist()))
        rows += [("t", f"k{s}", D(2023, 1, 3) + dt.timedelta(7 * w), int(rng.integers(1, 9))) for w in weeks]
    dense = S.fill_gaps(_sparse(spark, rows).repartition(5))
    per = dense.groupBy("target_key").agg(F.sum("count").alias("s"), F.count(F.lit(1)).alias("n"),
                                         F.min("week_start").alias("f"), F.max("week_start").alias("l")).toPandas()
    src = pd.DataFrame(rows, columns=["it", "target_key", "w", "c"]).groupby("target_key")
    for _, r in per.iterrows():
        g = src.get_group(r.target_key)
        assert r.s == g.c.sum()
        assert r.n == (g.w.max() - g.w.min()).days // 7 + 1


def _brute(logpmf, q):
    cdf, k = 0.0, 0
    while True:
        cdf += math.exp(logpmf(k))
        if cdf >= q:
            return k
        k += 1


def test_spark_poisson_quantiles_match_brute_force(spark):
    mus = [0.0, 1e-9, 0.2, 1.0, 2.5, 9.99, 63.0, 480.5, 5000.0, None]
    df = spark.createDataFrame([(m,) for m in mus], "mu double")
    got = df.select(poisson_quantiles(F.col("mu")).alias("q")).collect()
    for m, r in zip(mus, got):
        if m is None:
            assert r.q is None
            continue
        if m == 0:
            assert (r.q.q_low, r.q.q_high) == (0, 0)
            continue
        lp = lambda k, m=m: k * math.log(m) - m - math.lgamma(k + 1)
        assert (r.q.q_low, r.q.q_high) == (_brute(lp, 0.005), _brute(lp, 0.995)), m


def test_spark_nb2_quantiles_match_numpy(spark):
    cases = [(0.4, 0.3), (3.0, 1e-12), (3.0, 1e-6), (25.0, 0.08), (140.0, 2.0), (2000.0, 0.02)]
    df = spark.createDataFrame(cases, "mu double, alpha double")
    got = df.select(nb2_quantiles(F.col("mu"), F.col("alpha")).alias("q")).collect()
    for (m, a), r in zip(cases, got):
        ql, qh = R.nb2_quantiles(np.array([m]), a)
        assert (r.q.q_low, r.q.q_high) == (int(ql[0]), int(qh[0])), (m, a)


def test_rolling_zscore_matches_a_pandas_centred_window(spark):
    rng = np.random.default_rng(11)
    rows = []
    for s in range(6):
        n = int(rng.integers(1, 25))
        ys = rng.poisson(5, n)
        if s == 0:
            ys[:] = 4  # a flat series has no z
        rows += [("t", f"k{s}", D(2024, 1, 2) + dt.timedelta(7 * i), int(y)) for i, y in enumerate(ys)]
    for window, thresh in ((8, 3.0), (11, 1.5)):
        got = W.rolling_zscore(_sparse(spark, rows), window=window, z_thresh=thresh).toPandas()
        pdf = pd.DataFrame(rows, columns=["insight_type", "target_key", "week_start", "count"])
        lo, hi = W.centred_frame(window)
        for key, g in pdf.groupby("target_key"):
            y = g.sort_values("week_start")["count"].to_numpy(float)
            mine = got[got.target_key == key].sort_values("week_start")
            for i in range(len(y)):
                seg = y[max(0, i + lo): i + hi + 1]
                sd = seg.std()
                z = (y[i] - seg.mean()) / sd if sd > 0 else None
                zr = mine.z_roll.iloc[i]
                if z is None:
                    assert pd.isna(zr) and not mine.is_anom_roll.iloc[i]
                else:
                    assert zr == pytest.approx(z, abs=1e-12)
                    assert mine.is_anom_roll.iloc[i] == (abs(z) > thresh)


def test_latest_counts_resolve_restatements(spark):
    t1, t2 = T(2024, 1, 1), T(2024, 2, 1)
    w = D(2024, 1, 2)
    rows = [("a", "k", w, 5, t1), ("a", "k", w, 9, t2), ("a", "k", w, 9, t2),  # restated, then repeated
            ("a", "k2", w, 3, t2), ("a", "k2", w, 4, t2),  # a tie on load time keeps the larger count
            ("a", "k3", w, 6, t1), ("a", "k3", w, None, t2)]  # a later null count wins
    feed = spark.createDataFrame(rows, "insight_type string, target_key string, week_start date, count bigint, loaded_at timestamp_ntz")
    got = {(r.target_key, r["count"]) for r in S.latest_counts(feed).collect()}
    assert got == {("k", 9), ("k2", 4), ("k3", None)}
    dense = {r.target_key for r in S.weekly_series_from_counts(feed).collect()}
    assert dense == {"k", "k2"}


def test_event_status_quarantines_repeats_and_incomplete_rows(spark):
    rows = [(1, "risk", "A", T(2024, 1, 3), T(2024, 1, 4)), (1, "risk", "A", T(2024, 1, 3), T(2024, 1, 9)),
            (2, None, "A", T(2024, 1, 3), T(2024, 1, 4)), (3, "risk", "A", None, T(2024, 1, 4)),
            (4, "risk", "A", T(2024, 1, 3), T(2024, 1, 6)), (4, None, "A", T(2024, 1, 3), T(2024, 1, 2))]
    df = spark.createDataFrame(rows, "event_id long, insight_type string, target_key string, "
                                     "insight_date_time timestamp_ntz, ingested_at timestamp_ntz")
    got = sorted((r.event_id, r.ingested_at.day, r.status) for r in feeds.event_status(df).collect())
    assert got == [(1, 4, "ok"), (1, 9, "repeat"), (2, 4, "missing_key"), (3, 4, "missing_time"),
                   (4, 2, "missing_key"), (4, 6, "ok")]


def test_global_row_number_equals_a_single_window(spark):
    rng = np.random.default_rng(2)
    rows = [(f"k{i}", float(rng.integers(0, 20))) for i in range(500)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    order = [F.col("v").desc(), F.col("k").asc()]
    got = {(r.k, r["rank"]) for r in global_row_number(df, order).collect()}
    want = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {(k, i + 1) for i, (k, _v) in enumerate(want)}


def test_results_do_not_depend_on_partitioning(spark):
    rng = np.random.default_rng(9)
    rows = [("t", f"k{int(rng.integers(0, 12))}", T(2024, 1, 1) + dt.timedelta(days=int(rng.integers(0, 300))))
            for _ in range(3000)]
    ev = spark.createDataFrame(rows, EV_SCHEMA)
    a = {tuple(r) for r in W.rolling_zscore(S.weekly_series(ev.repartition(1))).collect()}
    b = {tuple(r) for r in W.rolling_zscore(S.weekly_series(ev.repartition(13))).collect()}
    assert a == b


def test_event_status_with_row_ids_handles_a_hot_event(spark, tmp_path):
    base = T(2024, 1, 1)
    rows = [(7, "risk", "A", base, base + dt.timedelta(hours=i % 50)) for i in range(3000)]  # one event, many copies
    rows += [(8, None, "B", base, base), (8, "risk", "B", base, base + dt.timedelta(hours=1)),
             (9, "risk", "C", None, base), (10, "risk", "D", base, base), (10, "risk", "D", base, base)]
    df = spark.createDataFrame(rows, "event_id long, insight_type string, target_key string, "
                                     "insight_date_time timestamp_ntz, ingested_at timestamp_ntz")
    path = str(tmp_path / "events")
    df.repartition(6).write.parquet(path)
    stored = spark.read.parquet(path)
    by_id = feeds.event_status(stored, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    by_window = feeds.event_status(stored)
    got = sorted((r.event_id, r.ingested_at, r.status) for r in by_id.collect())
    assert got == sorted((r.event_id, r.ingested_at, r.status) for r in by_window.collect())
    oks = [g for g in got if g[2] == "ok"]
    assert sorted(e for e, _t, _s in oks) == [7, 8, 10]
    assert [t for e, t, _s in oks if e == 7] == [base]
    assert len(got) == len(rows)
