"""The detection job on planted series: spikes and level shifts are found, failures stay
isolated, thresholds behave monotonically and incremental runs equal full runs."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.plans import incremental
from countwatch.plans.detection import DetectionConfig, detect
from countwatch.schemas import FLAG_COLUMNS

SCHEMA = "insight_type string, target_key string, week_start date, count bigint"
START = dt.date(2022, 9, 6)


def _series(key, ys):
    return [("risk", key, START + dt.timedelta(7 * i), int(y)) for i, y in enumerate(ys)]


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    rng = np.random.default_rng(21)
    n = 156
    t = np.arange(n)
    season = 20 + 6 * np.sin(2 * np.pi * t / 52)
    spike = rng.poisson(season)
    spike[100] = 150
    shift = rng.poisson(np.where(t < 80, 10, 45))
    quiet = rng.poisson(np.full(n, 12.0))
    rows = (_series("SPIKE", spike) + _series("SHIFT", shift) + _series("QUIET", quiet)
            + _series("SHORT", [3, 4, 2]) + _series("ZERO", [0, 0, 0, 0, 0, 0, 0, 0]))
    dense = spark.createDataFrame(rows, SCHEMA)
    work = str(tmp_path_factory.mktemp("fits"))
    flags, diags = detect(dense, work_dir=work)
    return dense, flags.toPandas(), diags.toPandas()


def test_flags_have_the_published_columns(planted):
    _dense, flags, _diags = planted
    assert list(flags.columns) == FLAG_COLUMNS


def test_a_planted_spike_is_an_ensemble_anomaly(planted):
    _dense, flags, _diags = planted
    s = flags[flags.target_key == "SPIKE"].sort_values("week_start").reset_index(drop=True)
    assert len(s) == 156
    row = s.iloc[100]
    assert row.ensemble_is_anom and row.is_anom_pois and row.is_anom_nb2
    assert row.sum_norm_dist == s.sum_norm_dist.max()


def test_a_level_shift_is_a_change_point(planted):
    _dense, _flags, diags = planted
    cps = list(diags[diags.target_key == "SHIFT"].change_points.iloc[0])
    assert cps[-1] == 156
    assert any(abs(c - 80) <= 5 for c in cps[:-1])


def test_a_short_series_fails_alone(planted):
    _dense, flags, diags = planted
    short = diags[diags.target_key == "SHORT"].iloc[0]
    assert short.error == "too_short" and short.traceback
    assert (flags.target_key == "SHORT").sum() == 0
    ok = diags[diags.target_key != "SHORT"]
    assert ok.error.isna().all()
    assert set(flags.target_key) == {"SPIKE", "SHIFT", "QUIET", "ZERO"}


def test_a_sparse_series_stays_in_the_diagnostics(spark, tmp_path):
    rows = _series("SPARSE", [1, 0, 0, 0, 0, 0, 0, 2]) + _series("FULL", [3, 4, 2, 5, 3, 4, 2, 6]) + _series("FIVE", [3] * 5)
    flags, diags = detect(spark.createDataFrame(rows, SCHEMA), cfg=DetectionConfig(min_nonzero_weeks=4), work_dir=str(tmp_path / "fits"))
    assert {r.target_key: r.error for r in diags.collect()} == {"SPARSE": "too_sparse", "FULL": None, "FIVE": "too_short"}
    assert {r.target_key for r in flags.collect()} == {"FULL"}


def test_votes_and_severities_follow_their_definitions(planted):
    _dense, flags, _diags = planted
    votes = flags[["is_anom_nb2", "is_anom_pois", "is_anom_stl", "is_anom_prophet", "is_anom_iforest",
                   "is_anom_roll"]].fillna(False).astype(int).sum(axis=1)
    assert (votes == flags.consensus_count).all()
    assert ((flags.consensus_count >= 2) == flags.ensemble_is_anom).all()
    width = np.maximum(flags.pi_high_pois - flags.pi_low_pois, 0.5)
    assert np.allclose(flags.pois_norm_dist, (flags["count"] - flags.mu_pois).abs() / width)
    total = flags.nb2_norm_dist.fillna(0) + flags.pois_norm_dist.fillna(0) + flags.z_roll.abs().fillna(0)
    assert np.allclose(flags.sum_norm_dist, total)


def test_diagnostics_summarise_the_flags(planted):
    _dense, flags, diags = planted
    for key, g in flags.groupby("target_key"):
        d = diags[diags.target_key == key].iloc[0]
        assert d.mean_consensus == pytest.approx(g.consensus_count.mean())
        assert d.max_consensus == g.consensus_count.max()
        assert d.n_weeks == len(g)


def test_a_higher_threshold_never_adds_flags(spark, planted, tmp_path):
    dense, flags, _diags = planted
    strict, _ = detect(dense, cfg=DetectionConfig(ensemble_thresh=3.0), work_dir=str(tmp_path / "fits"))
    s = strict.toPandas().set_index(["target_key", "week_start"]).ensemble_is_anom
    loose = flags.set_index(["target_key", "week_start"]).ensemble_is_anom
    assert not (s & ~loose.reindex(s.index)).any()


def test_full_run_reads_its_source_once(spark, planted, tmp_path):
    weeks = spark.sparkContext.accumulator(0)

    def read(batches):
        for batch in batches:
            weeks.add(len(batch))
            yield batch

    source = planted[0].select(*SERIES_KEY, "week_start", "count")
    incremental.full_run(source.mapInPandas(read, source.schema), str(tmp_path / "run"))
    assert weeks.value == source.count()


def test_incremental_run_equals_a_full_run(spark, planted, tmp_path):
    dense, _flags, _diags = planted
    first = dense.where(F.col("week_start") < F.lit(START + dt.timedelta(7 * 120)))
    grown = dense.unionByName(spark.createDataFrame(_series("NEW", [5, 6, 7, 5, 30, 6, 5, 4, 6]), SCHEMA))
    root = str(tmp_path)
    incremental.full_run(first, f"{root}/run1")
    inc_flags, inc_diags = incremental.incremental_run(grown, f"{root}/run1", f"{root}/run2")
    full_flags, full_diags = incremental.full_run(grown, f"{root}/full")

    def rows(df):
        return sorted(tuple(None if isinstance(v, float) and np.isnan(v) else v for v in r)
                      for r in df.select(*FLAG_COLUMNS).collect())

    assert rows(inc_flags) == rows(full_flags)
    cols = ["insight_type", "target_key", "aic_nb2", "aic_pois", "mean_consensus", "max_consensus", "error"]
    assert sorted(map(tuple, inc_diags.select(*cols).collect())) == sorted(map(tuple, full_diags.select(*cols).collect()))
