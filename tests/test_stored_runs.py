"""Run folders come back as they were written, and series without a score are refitted from stored counts."""

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from countwatch.plans import stored_runs
from countwatch.schemas import FLAG_RESULTS, RUN_DIAGNOSTICS
from countwatch.sources import readers, sinks

# Error texts made up for the test, with all that text files tend to lose.
TEXTS = ["", " ", " outer ", "a,b", 'say "no"', '"', '""', "line\nbreak\n", "\r\n", "\r", "007", "null", "\\", "\\N", "a\\\"b", "#x", "é\t", None]


def _diagnostics(spark, rows):
    return spark.createDataFrame(
        [("risk", key, 1 / 3, None, [3, 9], True, 0.5, 2, error, trace) for key, error, trace in rows], RUN_DIAGNOSTICS)


def _flags(spark, rows):
    """rows: (key, week text, count)"""
    names = FLAG_RESULTS.names
    return spark.createDataFrame(
        [tuple({"insight_type": "risk", "target_key": k, "week_start": w, "count": n}.get(c) for c in names) for k, w, n in rows],
        FLAG_RESULTS)


def test_run_folder_keeps_every_text(spark, tmp_path):
    diagnostics = _diagnostics(spark, [(f"K{i}", a, b) for i, a in enumerate(TEXTS) for b in TEXTS])
    sinks.write_run_folder(diagnostics, _flags(spark, [(" 007", "2024-01-02", 5)]), str(tmp_path / "run"))
    back, flags = readers.read_run_folder(spark, str(tmp_path / "run"))
    assert sorted(map(repr, back.collect())) == sorted(map(repr, diagnostics.collect()))
    assert [(r.target_key, r["count"], r.z_roll) for r in flags.collect()] == [(" 007", 5, None)]


def test_run_without_failures_has_no_error_columns(spark, tmp_path):
    diagnostics = _diagnostics(spark, [("K1", None, None), ("K1", None, None)])
    folder = str(tmp_path / "run")
    sinks.write_run_folder(diagnostics, _flags(spark, [("K1", "x", 1), ("K1", "x", 1), ("k1", "x", 1)]), folder)
    assert "error" not in spark.read.option("header", True).csv(f"{folder}/diagnostics").columns
    out = stored_runs.with_flag_rows(*readers.read_run_folder(spark, folder)).collect()
    assert [(r.error, r.traceback, r.change_points, r.flag_rows) for r in out] == [(None, None, [3, 9], 2)] * 2


def test_wide_files_and_odd_file_names_load_in_full(spark, tmp_path):
    wide = pd.DataFrame({**{f"x{i}": [i, i] for i in range(100)}, "target_key": ["a\nb", "c"], "aic_nb2": [1.5, "none"]})
    wide.to_csv(tmp_path / "one [1] {x} 50%20.csv", index=False)
    wide[["aic_nb2", "target_key"]].to_csv(tmp_path / "two (1)+.csv", index=False)
    (tmp_path / "empty.csv").write_text("")
    out = readers.read_text_tables(spark, str(tmp_path), RUN_DIAGNOSTICS, "*.csv", others=True)
    got = {(r.target_key, r.aic_nb2, r.x99, r.source_file) for r in out.collect()}
    assert got == {(k, v, x, f) for k, v in (("a\nb", 1.5), ("c", None))
                   for x, f in (("99", "one [1] {x} 50%20.csv"), (None, "two (1)+.csv"))}


def test_a_filter_on_the_type_reads_only_its_folder(spark, tmp_path):
    flags = spark.createDataFrame([("risk", "a"), ("_risk", "b"), ("", "c"), ("12", "d"), (None, "e")], "insight_type string, target_key string")
    sinks.write_flags(flags, str(tmp_path / "flags"))
    back = sinks.read_flags(spark, str(tmp_path / "flags"), flags.schema)
    for value, key in (("risk", "a"), ("_risk", "b"), ("", "c"), ("12", "d")):
        one = back.where(back.insight_type == value)
        plan = one._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: []" not in plan and "PartitionFilters: [" in plan
        assert [tuple(r) for r in one.collect()] == [(value, key)] and len(one.inputFiles()) == 5
        assert one.rdd.getNumPartitions() == 1


def _best_loglik(y, rng):
    """The highest NB2 likelihood of a trend model, by random search that narrows around the best point."""
    t, lf = np.arange(len(y)), np.array([math.lgamma(v + 1) for v in y])
    centre, width, best = np.array([math.log(y.mean()), 0.0, -1.0]), np.array([3.0, 1.0, 6.0]), -np.inf
    for _ in range(60):
        points = centre + rng.normal(size=(4000, 3)) * width
        mu = np.exp(np.clip(points[:, :1] + points[:, 1:2] * t, -30, 30))
        r = np.exp(-np.clip(points[:, 2:], -20, 12))
        rising = sum(np.where(k < y, np.log(r + k), 0.0) for k in range(int(y.max())))
        ll = (rising - lf + r * np.log(r / (r + mu)) + y * np.log(mu / (r + mu))).sum(1)
        if ll.max() > best:
            best, centre = ll.max(), points[ll.argmax()]
        width *= 0.8
    return best


def test_unscored_series_are_refitted_from_stored_counts(spark):
    rng = np.random.default_rng(3)
    series = {"even": [4, 5, 4, 5, 4, 5, 5, 4], "spread": [0, 9, 1, 30, 2, 0, 14, 3, 0, 55], "short": [1, 2, 3], "zero": [0] * 6, "none": []}
    day = dt.date(2024, 1, 2)
    rows = [(k, str(day + dt.timedelta(7 * i)), n) for k, counts in series.items() for i, n in enumerate(counts)]
    rows += [("spread", str(day), 0), ("even", str(day), 1), ("none", "2024-02-30", 5), ("scored", str(day), 5)]  # repeats and bad dates
    diagnostics = spark.createDataFrame(
        [("risk", k, None) for k in [*series, "even"]] + [("risk", "scored", 0.1)], "insight_type string, target_key string, mean_consensus double")
    out = stored_runs.refit_unscored(diagnostics, _flags(spark, rows)).collect()
    got = {r.target_key: r for r in out}
    assert len(out) == 5 and {k: (r.status, r.n_weeks) for k, r in got.items()} == {
        "even": ("refitted", 8), "spread": ("refitted", 10), "short": ("too_short", 3), "zero": ("refitted", 6), "none": ("missing_flags", 0)}
    assert got["short"].aic is None and got["none"].aic is None
    assert got["zero"].aic == pytest.approx(6, abs=1e-4)
    for key in ("even", "spread"):
        assert got[key].aic == pytest.approx(6 - 2 * _best_loglik(np.array(series[key], float), rng), abs=2e-3)
