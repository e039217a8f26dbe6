"""Physical-plan properties the jobs rely on at scale: one scan per source, map-side
partial aggregation, key filters reaching the scan, and a fit stage whose partition count
adaptive execution cannot shrink."""

import re

from countwatch.plans import models, series, shared
from countwatch.plans.detection import _event_series, fit_all


def _plan(df, capsys, mode="formatted"):
    capsys.readouterr()
    df.explain(mode)
    return capsys.readouterr().out


def test_severity_reads_the_events_once(spark, small_dir, capsys):
    plan = _plan(models.severity_score(spark, small_dir), capsys)
    assert len(re.findall(r"Scan parquet", plan.split("\n\n")[0])) == 1


def test_shipment_outliers_read_the_line_items_once(spark, small_dir, capsys):
    plan = _plan(shared.shipment_count_outliers(spark, small_dir), capsys)
    assert len(re.findall(r"Scan parquet", plan.split("\n\n")[0])) == 1


def test_weekly_counts_combine_map_side(spark, small_dir, capsys):
    plan = _plan(series.weekly_counts_sparse(spark, small_dir), capsys, mode="simple")
    assert "partial_count" in plan
    assert plan.index("partial_count") > plan.index("Exchange")  # the partial aggregate sits below the shuffle


def test_series_filter_reaches_the_scan(spark, small_dir, capsys):
    plan = _plan(models.series_detail(spark, small_dir, "risk", "ACC-9999917"), capsys)
    assert "EqualTo(target_key,ACC-9999917)" in plan and "EqualTo(insight_type,risk)" in plan
    assert "ReadSchema: struct<insight_type:string,target_key:string,insight_date_time:timestamp_ntz>" in plan


def test_fit_stage_keeps_its_partition_count(spark, small_dir, capsys):
    plan = _plan(fit_all(_event_series(spark, small_dir)), capsys)
    exchanges = re.findall(r"Arguments: hashpartitioning\((.*)\), (\w+), \[plan_id", plan)
    assert len(exchanges) == 2, exchanges
    assert exchanges[-1][1] == "REPARTITION_BY_NUM"
    assert "FlatMapGroupsInPandas" in plan


def test_first_deliveries_combine_map_side_without_an_event_window(spark, small_dir, capsys):
    from pyspark.sql import functions as F

    from countwatch.plans import feeds
    from countwatch.sources.readers import read_table

    raw = read_table(spark, small_dir, "insight_events")
    checked = feeds.event_status(raw, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    plan = _plan(checked, capsys, mode="simple")
    assert "partial_min" in plan
    assert "Window [" not in plan and "Window(" not in plan
