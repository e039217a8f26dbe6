"""Sinks round-trip exactly; the streaming jobs survive
restarts and agree with their batch counterparts."""

import datetime as dt
import os
import time

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countwatch.operators import series as S
from countwatch.plans import feeds
from countwatch.schemas import INSIGHT_EVENTS, RUN_DIAGNOSTICS
from countwatch.sources import sinks
from countwatch.streaming import feeds as streams

T = dt.datetime


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_flags_round_trip_and_filter_by_series(spark, tmp_path):
    rows = [("risk", f"ACC-{i:07d}", dt.date(2024, 1, 2) + dt.timedelta(7 * (i % 5)), i) for i in range(200)]
    rows.append(("quality", "PRD-0000001", dt.date(2024, 1, 2), 7))
    schema = "insight_type string, target_key string, week_start date, count bigint"
    df = spark.createDataFrame(rows, schema)
    out = str(tmp_path / "flags")
    sinks.write_flags(df, out, partitions=4)
    assert sorted(d for d in os.listdir(out) if d.startswith("insight_type=")) == [
        "insight_type=quality", "insight_type=risk"]
    back = spark.read.schema(schema).parquet(out).select("insight_type", "target_key", "week_start", "count")
    assert _rows(back) == _rows(df)
    one = back.where((F.col("insight_type") == "risk") & (F.col("target_key") == "ACC-0000042"))
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "PushedFilters" in plan
    assert one.count() == 1


def test_reports_round_trip_with_arrays_and_multiline_text(spark, tmp_path):
    # The traceback text is made up for the test.
    rows = [("risk", "ACC-1", 10.5, 9.25, [5, 10, 52], True, 0.5, 2, None, None),
            ("risk", "ACC-2", None, None, None, None, None, None, "ValueError: bad, \"quoted\"",
             "Traceback (most recent call last):\n  line 1\nValueError: bad")]
    df = spark.createDataFrame(rows, RUN_DIAGNOSTICS)
    out = str(tmp_path / "diag")
    sinks.write_csv(df, out)
    back = sinks.read_csv(spark, out, sinks.text_schema(RUN_DIAGNOSTICS))
    got = {r.target_key: r for r in back.collect()}
    assert got["ACC-1"].change_points == "[5,10,52]"
    assert got["ACC-2"].traceback == rows[1][9]
    assert got["ACC-2"].error == rows[1][8]
    assert got["ACC-1"].aic_nb2 == 10.5


def _feed(spark, rows):
    return spark.createDataFrame(
        rows, "insight_type string, target_key string, week_start date, count bigint, loaded_at timestamp_ntz")


def _current(spark, out):
    return _rows(streams.read_current_counts(spark, out).select("target_key", "count", "loaded_at"))


def test_current_counts_take_late_repeated_and_finely_stamped_loads(spark, tmp_path, monkeypatch):
    w = dt.date(2024, 1, 2)
    loads = [
        [("a", "k", w, 1, T(2024, 1, 1)), ("a", "k2", w, 5, T(2024, 1, 2))],
        [("a", "k", w, 3, T(2024, 1, 3, 0, 0, 0, 123456)), ("a", "k", w, 4, T(2024, 1, 3, 0, 0, 0, 123455))],
        [("a", "k", w, 9, T(2023, 12, 31)), ("a", "k3", w, 1, T(2023, 1, 1))],  # arrives late
        [("a", "k2", w, None, T(2024, 1, 4)), ("a", "k", w, 3, T(2024, 1, 3, 0, 0, 0, 123456))],
    ]
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, rows in enumerate(loads):
        # The process may run in any time zone; the session stays in its own.
        monkeypatch.setenv("TZ", ["Asia/Tokyo", "America/New_York"][i % 2])
        time.tzset()
        _feed(spark, rows).coalesce(1).write.mode("append").parquet(landing)
        streams.merge_counts(spark, landing, out, ckpt, files_per_batch=1)
        every = _feed(spark, [row for load in loads[:i + 1] for row in load])
        assert _current(spark, out) == _rows(S.latest_counts(every).select("target_key", "count", "loaded_at"))
    before = _current(spark, out)
    streams.merge_counts(spark, landing, out, ckpt)  # nothing new
    assert _current(spark, out) == before
    streams.merge_counts(spark, landing, out, str(tmp_path / "fresh"))  # every load again
    assert _current(spark, out) == before
    monkeypatch.undo()
    time.tzset()


def test_current_counts_resume_after_a_stop_within_a_batch(spark, tmp_path, monkeypatch):
    w = dt.date(2024, 1, 2)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i in range(3):
        _feed(spark, [("a", f"k{j}", w, i, T(2024, 1, 1 + i)) for j in range(i, 20)]).coalesce(1).write.mode("append").parquet(landing)
    merge, calls = streams.latest_counts, []

    def stops(rows, *key):
        calls.append(rows)
        if len(calls) == 4:  # the second batch has read its load and is about to write
            raise RuntimeError("stopped")
        return merge(rows, *key)

    monkeypatch.setattr(streams, "latest_counts", stops)
    with pytest.raises(Exception, match="stopped"):
        streams.merge_counts(spark, landing, out, ckpt, files_per_batch=1)
    monkeypatch.undo()
    streams.merge_counts(spark, landing, out, ckpt, files_per_batch=1)
    assert {r.target_key: r["count"] for r in streams.read_current_counts(spark, out).collect()} == {
        f"k{j}": min(j, 2) for j in range(20)}


def _events(spark, n=600, seed=4):
    rng = np.random.default_rng(seed)
    base = T(2024, 1, 1)
    rows = []
    for i in range(n):
        key = None if i % 97 == 0 else f"ACC-{int(rng.integers(0, 6))}"
        when = None if i % 89 == 0 else base + dt.timedelta(hours=int(rng.integers(0, 24 * 120)))
        arrived = base + dt.timedelta(hours=i)
        rows.append((i, "risk", "account", key, when, arrived, "api", None))
        if i % 10 == 0:  # a repeat delivery of the same event, arriving later
            rows.append((i, "risk", "account", key, when, arrived + dt.timedelta(days=3), "api", None))
    return spark.createDataFrame(rows, INSIGHT_EVENTS)


def _land(events, landing, slices):
    pdf = events.toPandas().sort_values("ingested_at", kind="stable")
    for i, part in enumerate(np.array_split(np.arange(len(pdf)), slices)):
        yield i, pdf.iloc[part]


def test_streaming_weekly_counts_survive_restarts(spark, tmp_path):
    ev = _events(spark)
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for i, part in _land(ev, landing, 4):
        spark.createDataFrame(part, INSIGHT_EVENTS).coalesce(1).write.mode("append").parquet(landing)
        if i in (1, 3):
            streams.weekly_counts(spark, landing, out, ckpt)
    streams.weekly_counts(spark, landing, out, ckpt)  # a restart with nothing new changes nothing
    got = _rows(streams.read_weekly_counts(spark, out))
    want = _rows(S.weekly_counts(ev.select("insight_type", "target_key", "insight_date_time")))
    assert got == want


def test_streaming_quarantine_matches_batch_validation(spark, tmp_path):
    ev = _events(spark, seed=8)
    hot = [(99999, "risk", "account", "ACC-9", T(2024, 1, 2), T(2024, 1, 1) + dt.timedelta(hours=7 * i), "api", None)
           for i in range(300)]  # one event delivered many times
    ev = ev.unionByName(spark.createDataFrame(hot, INSIGHT_EVENTS))
    old = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "16")  # many chunks per group
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    try:
        for i, part in _land(ev, landing, 3):
            spark.createDataFrame(part, INSIGHT_EVENTS).coalesce(1).write.mode("append").parquet(landing)
            streams.quarantine(spark, landing, out, ckpt)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", old)
    passed, held = streams.clean_rows(spark, out), streams.quarantined_rows(spark, out)
    assert passed.columns == INSIGHT_EVENTS.names and held.columns == [*INSIGHT_EVENTS.names, "status"]
    assert _rows(passed.unionByName(held.drop("status"))) == _rows(ev)
    got = _rows(streams.read_quarantine(spark, out))
    want = _rows(feeds.event_status(ev).select("event_id", "ingested_at", "status"))
    assert got == want
    assert sum(1 for r in got if r[0] == 99999 and r[2] == "ok") == 1


def test_result_files_of_two_layouts_are_read_by_header(spark, tmp_path):
    from countwatch.schemas import FLAG_COLUMNS
    from countwatch.sources.readers import read_result_files

    new_cols = FLAG_COLUMNS
    old_cols = [c for c in FLAG_COLUMNS if not c.startswith("prophet_") and c not in ("is_anom_prophet", "is_anom_iforest")]

    def row(key, week, count, anom):
        return {"insight_type": "risk", "target_key": key, "week_start": week, "count": count,
                "mu_nb2": 2.5, "pi_low_nb2": -1.0, "pi_high_nb2": 6.0, "is_anom_nb2": anom,
                "mu_pois": 2.5, "pi_low_pois": 0.5, "pi_high_pois": 4.5, "is_anom_pois": anom,
                "stl_resid": None, "is_anom_stl": False, "prophet_yhat": 2.0, "prophet_yhat_lower": 1.0,
                "prophet_yhat_upper": 3.0, "is_anom_prophet": anom, "is_anom_iforest": False,
                "z_roll": 1.25, "is_anom_roll": False, "consensus_count": 3 if anom else 0,
                "nb2_norm_dist": 0.5, "pois_norm_dist": 0.75, "sum_norm_dist": 2.5, "ensemble_is_anom": anom}

    a = pd.DataFrame([row("ACC-1", "2024-01-02", 9, True), row("ACC-1", "NaT", 1, False)])[new_cols]
    b = pd.DataFrame([row("ACC-2", "2024-01-09", 4, False)])[old_cols]
    folder = tmp_path / "run"
    folder.mkdir()
    a.to_csv(folder / "flags_risk_ACC-1_multi.csv", index=False)
    a.to_csv(folder / "flags_risk_ACC-1_multi (1).csv", index=False)  # a second copy of one series
    b.to_csv(folder / "flags_risk_ACC-2_multi.csv", index=False)
    pd.DataFrame({"x": [1]}).to_csv(folder / "diagnostics_multi.csv", index=False)
    got = read_result_files(spark, str(folder)).toPandas()
    assert len(got) == 5
    old = got[got.target_key == "ACC-2"].iloc[0]
    assert old["count"] == 4 and old.z_roll == 1.25 and old.consensus_count == 0
    assert pd.isna(old.prophet_yhat) and pd.isna(old.is_anom_iforest)
    new = got[(got.target_key == "ACC-1") & (got.week_start == "2024-01-02")]
    assert len(new) == 2 and set(new.source_file) == {"flags_risk_ACC-1_multi.csv", "flags_risk_ACC-1_multi (1).csv"}
    assert bool(new.is_anom_prophet.iloc[0]) and new.prophet_yhat_upper.iloc[0] == 3.0
    assert pd.isna(new.stl_resid.iloc[0])
    assert set(got.week_start) == {"2024-01-02", "NaT", "2024-01-09"}


def test_report_run_writes_the_ranking_and_top_rows(spark, small_dir, tmp_path):
    from countwatch.plans import outputs, reports

    out = str(tmp_path / "report")
    totals = outputs.report_run(spark, small_dir, out).collect()[0]
    ranking = spark.read.option("header", True).option("inferSchema", False).csv(f"{out}/series_ranking")
    want = reports.top_series(spark, small_dir)
    assert sorted((int(r["rank"]), r.target_key) for r in ranking.collect()) == sorted(
        (r["rank"], r.target_key) for r in want.collect())
    assert totals.series_scored == want.count()
    top = spark.read.option("header", True).csv(f"{out}/top_anomalies")
    assert top.count() == min(100, reports.flag_results(spark, small_dir).count())


def test_events_csv_keeps_keys_as_text_and_multiline_notes(spark, tmp_path):
    from countwatch.sources.readers import read_events

    # A made-up event feed: a numeric-looking key, a quoted note spanning two lines, a missing time.
    text = ("event_id,insight_type,target_type,target_key,insight_date_time,ingested_at,source,detail\n"
            '1,risk,account,0012345,2024-01-03 10:00:00,2024-01-03 11:00:00,api,"first line\nsecond, line"\n'
            "2,risk,account,0012345,,2024-01-04 11:00:00,web,\n"
            "3,quality,product,PRD-0000001,2024-01-09 00:00:00,2024-01-09 01:00:00,crm,plain\n")
    path = tmp_path / "events.csv"
    path.write_text(text)
    df = read_events(spark, str(path), fmt="csv")
    assert df.columns == ["insight_type", "target_key", "insight_date_time"]
    got = {(r.insight_type, r.target_key, r.insight_date_time) for r in df.collect()}
    assert got == {("risk", "0012345", T(2024, 1, 3, 10, 0)), ("risk", "0012345", None),
                   ("quality", "PRD-0000001", T(2024, 1, 9, 0, 0))}
