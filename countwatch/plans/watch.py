"""The analysts' sheet: what all tables hold on each series of the watch list, however its key was typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.plans.evaluation import stored_flags
from countwatch.session import scratch_path
from countwatch.sources.readers import read_table

K = list(SERIES_KEY)


def one_spelling(df: DataFrame) -> DataFrame:
    """Series keys without outer spaces, types in lower and keys in upper case.  Rows without either go."""
    return df.withColumns({"insight_type": F.lower(F.trim("insight_type")), "target_key": F.upper(F.trim("target_key"))}).dropna(subset=K)


def watch_report(watch: DataFrame, diagnostics: DataFrame, flags: DataFrame, events: DataFrame, counts: DataFrame) -> DataFrame:
    """One row per watched series: status, and the latest and worst that each table holds on it.

    status is ``failed`` with an error in the diagnostics, else ``scored`` with stored flags, else
    ``unscored`` with events or counts, else ``unknown``.  Repeated rows change nothing.
    """
    watched = one_spelling(watch).groupBy(*K).agg(F.min("added_at").alias("first_added"))

    def listed(df):  # other series go before anything is shuffled
        return one_spelling(df).join(watched.select(*K), K, "left_semi")

    failed = listed(diagnostics).groupBy(*K).agg(F.min("error").alias("error"))
    weeks = listed(stored_flags(flags)).groupBy(*K, "week_start").agg(F.max("ensemble_is_anom").alias("is_anom"))
    scored = weeks.groupBy(*K).agg(F.count("week_start").alias("scored_weeks"),
                                   F.count_if(F.col("is_anom") & F.col("week_start").isNotNull()).alias("anomalies"))
    seen = listed(events).groupBy(*K).agg(F.max("insight_date_time").alias("last_event"), F.lit(True).alias("_seen"))
    counted = listed(counts).groupBy(*K).agg(
        F.max(F.when(F.col("count") > 0, F.col("week_start"))).alias("last_count_week"), F.lit(True).alias("_counted"))
    sheet = watched
    for found in (failed, scored, seen, counted):
        sheet = sheet.join(found, K, "left")
    status = (F.when(F.col("error").isNotNull(), "failed").when(F.col("scored_weeks").isNotNull(), "scored")
              .when(F.coalesce("_seen", "_counted").isNotNull(), "unscored").otherwise("unknown"))
    number = lambda c: F.coalesce(c, F.lit(0).cast("bigint")).alias(c)
    return sheet.select(*K, status.alias("status"), "first_added", "error", number("scored_weeks"), number("anomalies"),
                        "last_event", "last_count_week")


def watch_list_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sheet of all watched series as a table and read it back."""
    out = out_dir or scratch_path(spark, "watch-report")
    tables = ("watch_list", "run_diagnostics", "flag_results", "insight_events", "weekly_counts")
    watch_report(*(read_table(spark, tables_dir, t) for t in tables)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _spelt(table: str, columns: str) -> str:
    return (f"(SELECT lower(trim(insight_type, ' ')) AS i, upper(trim(target_key, ' ')) AS k, {columns} FROM {table} "
            "WHERE insight_type IS NOT NULL AND target_key IS NOT NULL)")


WATCH_LIST_REPORT_SQL = f"""
WITH w AS (SELECT i, k, MIN(added_at) AS first_added FROM {_spelt('watch_list', 'added_at')} GROUP BY 1, 2),
d AS (SELECT i, k, MIN(error) AS error FROM {_spelt('run_diagnostics', 'error')} GROUP BY 1, 2),
f AS (
  SELECT i, k, COUNT(DISTINCT week_start) FILTER (WHERE valid) AS n, COUNT(DISTINCT week_start) FILTER (WHERE valid AND ensemble_is_anom) AS a
  FROM {_spelt('flag_results', '''week_start, ensemble_is_anom, COALESCE(regexp_full_match(week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND try_strptime(week_start, '%Y-%m-%d') IS NOT NULL, false) AS valid''')} GROUP BY 1, 2
),
e AS (SELECT i, k, MAX(insight_date_time) AS last_event FROM {_spelt('insight_events', 'insight_date_time')} GROUP BY 1, 2),
c AS (SELECT i, k, MAX(week_start) FILTER (WHERE count > 0) AS last_week FROM {_spelt('weekly_counts', 'week_start, count')} GROUP BY 1, 2)
SELECT w.i, w.k, CASE WHEN error IS NOT NULL THEN 'failed' WHEN f.i IS NOT NULL THEN 'scored'
                      WHEN e.i IS NOT NULL OR c.i IS NOT NULL THEN 'unscored' ELSE 'unknown' END,
       first_added, error, COALESCE(n, 0), COALESCE(a, 0), last_event, last_week
FROM w LEFT JOIN d USING (i, k) LEFT JOIN f USING (i, k) LEFT JOIN e USING (i, k) LEFT JOIN c USING (i, k)
"""
