"""Reports over the stored results of a detection run.

The inputs are the per-week result rows (``flag_results``: one row per series-week, read
back from result files, possibly from several file layouts and with repeats) and the
per-series diagnostics (``run_diagnostics``).  Rankings break ties by key, week and file
so that every report is deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.ranking import global_row_number
from countwatch.functions.rows import attach_row
from countwatch.functions.scoring import DETECTOR_FLAGS, vote_count
from countwatch.sources.readers import read_table

K = list(SERIES_KEY)

# Text dates are valid only as zero-padded YYYY-MM-DD calendar dates.
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_week(text: Column) -> Column:
    """A ``YYYY-MM-DD`` calendar date, or null for anything else (``NaT``, ``2024-02-30``)."""
    return F.when(text.rlike(DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def flag_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flag_results")


def run_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_diagnostics")


# --- operators on DataFrames ------------------------------------------------------------------

def conform(flags: DataFrame) -> DataFrame:
    """One typed shape for result rows of any layout: absent flags false, absent scores 0,
    unparseable dates null; the additive-model fit stays null where it is absent."""
    out = flags.withColumn("week_start", parse_week(F.col("week_start")))
    for c in [*DETECTOR_FLAGS, "ensemble_is_anom"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(False)))
    for c in ["z_roll", "nb2_norm_dist", "pois_norm_dist", "sum_norm_dist"]:
        out = out.withColumn(c, F.coalesce(F.col(c), F.lit(0.0)))
    return out


def revote(flags: DataFrame, ensemble_thresh: float = 3.0) -> DataFrame:
    """Re-decide the ensemble from the six stored detector flags at another threshold."""
    votes = vote_count(DETECTOR_FLAGS)
    return flags.withColumn("votes", votes).withColumn("is_strict_anom", F.col("votes") >= F.lit(ensemble_thresh))


def top_rows(flags: DataFrame, n: int = 100, by: str = "sum_norm_dist") -> DataFrame:
    """Global top ``n`` rows by ``by`` (descending, nulls last), numbered from 1.

    A sort with a limit plans as a per-partition top-``n`` followed by one merge of
    ``n`` rows per partition, so no full sort or single-task gather of the table happens.
    """
    order = [F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in K], F.col("week_start").asc(),
             F.col("source_file").asc()]
    top = flags.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def series_peaks(flags: DataFrame, by: str = "sum_norm_dist") -> DataFrame:
    """Per series: peak severity (0 when absent) and number of ensemble anomalies."""
    return flags.groupBy(*K).agg(
        F.coalesce(F.max(by), F.lit(0.0)).alias("peak"),
        F.count_if(F.coalesce(F.col("ensemble_is_anom"), F.lit(False))).alias("ensemble_anomalies"))


def rank_series(flags: DataFrame, topn: int = 0, by: str = "sum_norm_dist") -> DataFrame:
    """Per series: peak severity (0 when absent) and ensemble anomalies, ranked by peak.

    The ranking runs over one row per series; ``topn > 0`` keeps the first ``topn``.
    """
    return rank_peaks(series_peaks(flags, by), topn)


def rank_peaks(per: DataFrame, topn: int = 0) -> DataFrame:
    """Rank the rows of ``series_peaks`` by peak, ties by key."""
    order = [F.col("peak").desc(), *[F.col(c).asc() for c in K]]
    if topn and topn > 0:
        per = per.orderBy(*order).limit(topn)
    if topn and topn > 0:
        ranked = per.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    else:
        ranked = global_row_number(per, order)
    return ranked.select("rank", *K, "peak", "ensemble_anomalies")


def detector_counts(flags: DataFrame) -> DataFrame:
    """Per series: rows, and weeks flagged by each detector and by the ensemble."""
    def n(c):
        return F.count_if(F.coalesce(F.col(c), F.lit(False)))

    return flags.groupBy(*K).agg(
        F.count(F.lit(1)).alias("rows"),
        n("is_anom_nb2").alias("nb2"), n("is_anom_pois").alias("pois"), n("is_anom_stl").alias("stl"),
        n("is_anom_prophet").alias("prophet"), n("is_anom_iforest").alias("iforest"),
        n("is_anom_roll").alias("roll"), n("ensemble_is_anom").alias("ensemble"))


def failures(diagnostics: DataFrame) -> DataFrame:
    """Diagnostics rows of failed series, repeats kept."""
    if "error" not in diagnostics.columns:
        return diagnostics.select(*K, F.lit(None).cast("string").alias("error"),
                                  F.lit(None).cast("string").alias("traceback")).limit(0)
    return diagnostics.where(F.col("error").isNotNull()).select(*K, "error", "traceback")


def totals(flags: DataFrame, diagnostics: DataFrame, charted: int = 100) -> DataFrame:
    """One row of run totals: series scored and charted, diagnostics rows, failed series and
    ensemble anomalies.  Each side is a one-row aggregate; one is attached to the other."""
    f = flags.agg(
        F.count_distinct(F.struct(*K)).alias("series_scored"),
        F.count_if(F.coalesce(F.col("ensemble_is_anom"), F.lit(False))).alias("ensemble_anomalies"))
    d = diagnostics.agg(
        F.count(F.lit(1)).alias("diagnostics_rows"),
        F.count_distinct(F.when(F.col("error").isNotNull(), F.struct(*K))).alias("failed_series"))
    return (attach_row(f, d).withColumn("series_charted", F.least(F.lit(charted).cast("long"), F.col("series_scored"))))


def change_point_dates(diagnostics: DataFrame, flags: DataFrame) -> DataFrame:
    """Calendar week of each change-point index below the series' stored week count."""
    valid = flags.select(*K, parse_week(F.col("week_start")).alias("w")).where(F.col("w").isNotNull())
    span = valid.groupBy(*K).agg(F.min("w").alias("first_week"), F.count_distinct("w").alias("n_weeks"))
    cps = (diagnostics.where(F.col("change_points").isNotNull())
           .select(*K, F.explode("change_points").alias("cp_index")).distinct())
    return (cps.join(span, K, "inner").where(F.col("cp_index") < F.col("n_weeks"))
            .select(*K, F.col("cp_index").cast("int").alias("cp_index"),
                    F.date_add("first_week", F.col("cp_index") * 7).alias("week_start")))


# --- jobs --------------------------------------------------------------------------------------

def read_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored result row with its key, week text, count, ensemble columns and file."""
    from countwatch.sources.readers import read_results as _rr

    return _rr(flag_results(spark, tables_dir))


def conform_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored result rows of any layout in one typed shape."""
    return conform(flag_results(spark, tables_dir)).select(
        *K, "week_start", "count", *DETECTOR_FLAGS, "z_roll", "prophet_yhat", "sum_norm_dist",
        "ensemble_is_anom", "source_file")


def consensus_vote(spark: SparkSession, tables_dir: str, ensemble_thresh: float = 3.0) -> DataFrame:
    """Stored rows re-decided at a stricter vote threshold."""
    return revote(flag_results(spark, tables_dir), ensemble_thresh).select(
        *K, "week_start", "source_file", "is_strict_anom")


def top_anomalies(spark: SparkSession, tables_dir: str, n: int = 100, by: str = "sum_norm_dist") -> DataFrame:
    """Global top ``n`` stored rows by severity, flagged or not."""
    return top_rows(flag_results(spark, tables_dir), n, by).select(
        "rank", *K, "week_start", "count", "sum_norm_dist", "consensus_count", "ensemble_is_anom", "source_file")


def top_series(spark: SparkSession, tables_dir: str, topn: int = 0) -> DataFrame:
    """All series of a stored run ranked by peak severity."""
    return rank_series(flag_results(spark, tables_dir), topn)


def detector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series, weeks flagged by each detector and by the ensemble."""
    return detector_counts(flag_results(spark, tables_dir))


def list_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series keys with stored results."""
    return flag_results(spark, tables_dir).select(*K).distinct()


def failed_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed series of a stored run with their error and traceback."""
    return failures(run_diagnostics(spark, tables_dir))


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of run totals."""
    return totals(flag_results(spark, tables_dir), run_diagnostics(spark, tables_dir)).select(
        "series_scored", "series_charted", "diagnostics_rows", "ensemble_anomalies")


def change_point_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored change-point indices as calendar weeks."""
    return change_point_dates(run_diagnostics(spark, tables_dir), flag_results(spark, tables_dir))


# --- SQL statements of the same results --------------------------------------------------------

VALID_WEEK_SQL = ("CASE WHEN regexp_full_match(week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
                  "THEN CAST(try_strptime(week_start, '%Y-%m-%d') AS DATE) END")

READ_RESULTS_SQL = """
SELECT insight_type, target_key, week_start, count, consensus_count, sum_norm_dist, ensemble_is_anom, source_file
FROM flag_results
"""

CONFORM_RESULTS_SQL = f"""
SELECT insight_type, target_key, {VALID_WEEK_SQL} AS week_start, count,
       COALESCE(is_anom_nb2, false), COALESCE(is_anom_pois, false), COALESCE(is_anom_stl, false),
       COALESCE(is_anom_prophet, false), COALESCE(is_anom_iforest, false), COALESCE(is_anom_roll, false),
       COALESCE(z_roll, 0.0), prophet_yhat, COALESCE(sum_norm_dist, 0.0), COALESCE(ensemble_is_anom, false),
       source_file
FROM flag_results
"""

CONSENSUS_VOTE_SQL = """
SELECT insight_type, target_key, week_start, source_file,
       (CAST(COALESCE(is_anom_nb2, false) AS INT) + CAST(COALESCE(is_anom_pois, false) AS INT)
        + CAST(COALESCE(is_anom_stl, false) AS INT) + CAST(COALESCE(is_anom_prophet, false) AS INT)
        + CAST(COALESCE(is_anom_iforest, false) AS INT) + CAST(COALESCE(is_anom_roll, false) AS INT)) >= 3
        AS is_strict_anom
FROM flag_results
"""

TOP_ANOMALIES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY sum_norm_dist DESC NULLS LAST, insight_type, target_key, week_start, source_file) AS INTEGER) AS rank,
       insight_type, target_key, week_start, count, sum_norm_dist, consensus_count, ensemble_is_anom, source_file
FROM flag_results
ORDER BY sum_norm_dist DESC NULLS LAST, insight_type, target_key, week_start, source_file
LIMIT 100
"""

TOP_SERIES_SQL = """
WITH per AS (
  SELECT insight_type, target_key, COALESCE(MAX(sum_norm_dist), 0.0) AS peak,
         CAST(COUNT(*) FILTER (WHERE ensemble_is_anom) AS BIGINT) AS ensemble_anomalies
  FROM flag_results GROUP BY 1, 2
)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY peak DESC, insight_type, target_key) AS INTEGER) AS rank,
       insight_type, target_key, peak, ensemble_anomalies
FROM per
"""

DETECTOR_SUMMARY_SQL = """
SELECT insight_type, target_key, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE is_anom_nb2) AS BIGINT) AS nb2,
  CAST(COUNT(*) FILTER (WHERE is_anom_pois) AS BIGINT) AS pois,
  CAST(COUNT(*) FILTER (WHERE is_anom_stl) AS BIGINT) AS stl,
  CAST(COUNT(*) FILTER (WHERE is_anom_prophet) AS BIGINT) AS prophet,
  CAST(COUNT(*) FILTER (WHERE is_anom_iforest) AS BIGINT) AS iforest,
  CAST(COUNT(*) FILTER (WHERE is_anom_roll) AS BIGINT) AS roll,
  CAST(COUNT(*) FILTER (WHERE ensemble_is_anom) AS BIGINT) AS ensemble
FROM flag_results GROUP BY 1, 2
"""

LIST_SERIES_SQL = "SELECT DISTINCT insight_type, target_key FROM flag_results"

FAILED_SERIES_SQL = """
SELECT insight_type, target_key, error, traceback FROM run_diagnostics WHERE error IS NOT NULL
"""

RUN_SUMMARY_SQL = """
SELECT CAST((SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM flag_results)) AS BIGINT) AS series_scored,
       CAST(LEAST(100, (SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM flag_results))) AS BIGINT) AS series_charted,
       CAST((SELECT COUNT(*) FROM run_diagnostics) AS BIGINT) AS diagnostics_rows,
       CAST((SELECT COUNT(*) FROM flag_results WHERE ensemble_is_anom) AS BIGINT) AS ensemble_anomalies
"""

CHANGE_POINT_WEEKS_SQL = f"""
WITH v AS (
  SELECT insight_type, target_key, {VALID_WEEK_SQL} AS w FROM flag_results
),
span AS (
  SELECT insight_type, target_key, MIN(w) AS first_week, COUNT(DISTINCT w) AS n_weeks
  FROM v WHERE w IS NOT NULL GROUP BY 1, 2
),
cps AS (
  SELECT DISTINCT insight_type, target_key, unnest(change_points) AS cp_index
  FROM run_diagnostics WHERE change_points IS NOT NULL
)
SELECT c.insight_type, c.target_key, CAST(c.cp_index AS INTEGER) AS cp_index,
       CAST(s.first_week + CAST(7 * c.cp_index AS INTEGER) AS DATE) AS week_start
FROM cps c JOIN span s USING (insight_type, target_key)
WHERE c.cp_index < s.n_weeks
"""
