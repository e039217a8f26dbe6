"""Jobs that write result tables and read them back: the flags table, the diagnostics
report and the reporting job over a finished run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.rows import attach_row
from countwatch.plans import reports
from countwatch.schemas import FLAG_RESULTS, RUN_DIAGNOSTICS
from countwatch.session import scratch_path
from countwatch.sources import sinks
from countwatch.sources.readers import read_table

K = list(SERIES_KEY)


def write_flags(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the result rows partitioned by insight type and read them back."""
    out = out_dir or scratch_path(spark, "flags")
    sinks.write_flags(read_table(spark, tables_dir, "flag_results"), out)
    return sinks.read_flags(spark, out, FLAG_RESULTS).select(*K, "week_start", "count", "source_file")


def write_reports(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the diagnostics as headed CSV (change points as JSON text) and read it back."""
    out = out_dir or scratch_path(spark, "diagnostics-csv")
    sinks.write_csv(read_table(spark, tables_dir, "run_diagnostics"), out)
    back = sinks.read_csv(spark, out, sinks.text_schema(RUN_DIAGNOSTICS))
    return back.select(*K, "aic_nb2", "aic_pois", "change_points", "error", "traceback")


def report_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n: int = 100) -> DataFrame:
    """Totals of a finished run, with the top anomalies, failed series and series ranking
    written as CSV report tables under ``out_dir``."""
    out = (out_dir or scratch_path(spark, "report")).rstrip("/")
    flags = read_table(spark, tables_dir, "flag_results")
    diags = read_table(spark, tables_dir, "run_diagnostics")
    sinks.write_csv(reports.top_rows(flags, n).select(
        "rank", *K, "week_start", "count", "sum_norm_dist", "consensus_count", "ensemble_is_anom", "source_file",
    ), f"{out}/top_anomalies")
    sinks.write_csv(reports.failures(diags), f"{out}/failed_series")
    # One pass over the result rows gives every per-series figure; the ranking and the
    # totals both come from that table.
    reports.series_peaks(flags).write.mode("overwrite").parquet(f"{out}/_series")
    per = spark.read.parquet(f"{out}/_series")
    sinks.write_csv(reports.rank_peaks(per), f"{out}/series_ranking")
    run = per.agg(F.count(F.lit(1)).alias("series_scored"),
                  F.sum("ensemble_anomalies").cast("long").alias("ensemble_anomalies"))
    d = diags.agg(
        F.count(F.lit(1)).alias("diagnostics_rows"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.struct(*K))).alias("failed_series"))
    return (attach_row(run, d)
            .withColumn("series_charted", F.least(F.lit(100).cast("long"), F.col("series_scored")))
            .select("series_scored", "series_charted", "diagnostics_rows", "failed_series", "ensemble_anomalies"))


WRITE_FLAGS_SQL = "SELECT insight_type, target_key, week_start, count, source_file FROM flag_results"

WRITE_REPORTS_SQL = """
SELECT insight_type, target_key, aic_nb2, aic_pois,
       CASE WHEN change_points IS NULL THEN NULL ELSE '[' || array_to_string(change_points, ',') || ']' END AS change_points,
       error, traceback
FROM run_diagnostics
"""

REPORT_RUN_SQL = """
SELECT CAST((SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM flag_results)) AS BIGINT) AS series_scored,
       CAST(LEAST(100, (SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM flag_results))) AS BIGINT) AS series_charted,
       CAST((SELECT COUNT(*) FROM run_diagnostics) AS BIGINT) AS diagnostics_rows,
       CAST((SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM run_diagnostics WHERE error IS NOT NULL)) AS BIGINT) AS failed_series,
       CAST((SELECT COUNT(*) FROM flag_results WHERE ensemble_is_anom) AS BIGINT) AS ensemble_anomalies
"""
