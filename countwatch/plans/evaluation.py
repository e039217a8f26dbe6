"""Fit triage and evaluation: refit candidates, trend-only refits, planted anomalies and
precision and recall against gold labels.

Labels and watch lists are small next to the series, but nothing here assumes it: they
join on the series key (and week) like any other table, and adaptive execution turns
the joins into broadcasts when a side is measured to be small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.rows import attach_row
from countwatch.operators import regression as R
from countwatch.plans.reports import parse_week
from countwatch.session import fit_partitions, scratch_path
from countwatch.sources.readers import read_table

K = list(SERIES_KEY)


# --- operators ----------------------------------------------------------------------------------

def candidates(diagnostics: DataFrame, watch: DataFrame, flags: DataFrame, limit: int = 50) -> DataFrame:
    """Failed series named on the watch list (exact keys), first ``limit`` by key, with
    ``missing_flags`` where no result row exists for them."""
    failed = diagnostics.where(F.col("error").isNotNull()).select(*K).distinct()
    named = failed.join(watch.select(*K).distinct(), K, "left_semi")
    first = named.orderBy(*K).limit(limit)
    scored = flags.select(*K).distinct().withColumn("_has", F.lit(True))
    return (first.join(scored, K, "left")
            .select(*K, F.when(F.col("_has"), "has_flags").otherwise("missing_flags").alias("status")))


def trend_refits(dense: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Per series: NB2 on ``[1, t]`` (raw t, no seasonality); AIC ``2*3 - 2l`` and
    convergence, or ``too_short`` for series of at most three weeks."""
    fits = R.negbin_fit(dense, seasonal=False, scale_trend=False, min_weeks=min_weeks)
    short = F.col("n_weeks") < min_weeks
    return fits.select(*K, "n_weeks", F.col("aic_nb2").alias("aic"), "converged",
                       F.when(short, F.lit("too_short")).alias("error"))


def inject(dense: DataFrame, n_series: int = 10, n_inject: int = 5, mag: float = 3.0, seed: int = 42) -> DataFrame:
    """Plant multiplicative spikes: in the first ``n_series`` series by key, the
    ``min(n_inject, n)`` weeks that come first in a seeded hash order become
    ``floor(count * mag + 1)``.  Adds ``original_count`` and ``injected``."""
    chosen = dense.select(*K).distinct().orderBy(*K).limit(n_series).withColumn("_chosen", F.lit(True))
    h = F.xxhash64(F.lit(seed), *[F.col(k) for k in K], F.col("week_start"))
    order = Window.partitionBy(*K).orderBy(h, F.col("week_start"))
    marked = dense.join(F.broadcast(chosen), K, "left")
    pick = F.coalesce(F.col("_chosen"), F.lit(False)) & (F.row_number().over(order) <= n_inject)
    out = marked.withColumn("injected", pick)
    new = F.when(F.col("injected"), F.floor(F.col("count") * F.lit(mag) + 1).cast("long")).otherwise(F.col("count"))
    return out.select(*K, "week_start", F.col("count").alias("original_count"), new.alias("count"), "injected")


def gold_of(labels: DataFrame) -> DataFrame:
    return labels.select(*K, "week_start").distinct()


def score(flags: DataFrame, gold: DataFrame) -> DataFrame:
    """TP, FP, FN, precision, recall and unscored gold of ensemble flags against gold weeks.

    ``flags`` carries ``week_start`` as a date (null when unparseable) and
    ``ensemble_is_anom``; every row counts, repeats included."""
    g = gold_of(gold).withColumn("_gold", F.lit(True))
    rows = flags.where(F.col("week_start").isNotNull()).select(*K, "week_start", "ensemble_is_anom")
    joined = rows.join(g, [*K, "week_start"], "left")
    flagged = F.coalesce(F.col("ensemble_is_anom"), F.lit(False))
    matched = F.coalesce(F.col("_gold"), F.lit(False))
    m = joined.agg(F.count_if(flagged & matched).alias("tp"), F.count_if(flagged & ~matched).alias("fp"),
                   F.count_if(~flagged & matched).alias("fn"))
    unscored = g.join(rows.select(*K, "week_start").distinct(), [*K, "week_start"], "left_anti").agg(
        F.count(F.lit(1)).alias("unscored_gold"))
    prec = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fp")).cast("double")), F.lit(0.0))
    rec = F.coalesce(F.try_divide(F.col("tp").cast("double"), (F.col("tp") + F.col("fn")).cast("double")), F.lit(0.0))
    return attach_row(m, unscored).select("tp", "fp", "fn", prec.alias("precision"), rec.alias("recall"), "unscored_gold")


def stored_flags(flag_results: DataFrame) -> DataFrame:
    return flag_results.withColumn("week_start", parse_week(F.col("week_start")))


# --- jobs -----------------------------------------------------------------------------------------

def refit_candidates(spark: SparkSession, tables_dir: str, limit: int = 50) -> DataFrame:
    """Up to ``limit`` failed, watch-listed series to refit, noting missing flags."""
    return candidates(read_table(spark, tables_dir, "run_diagnostics"), read_table(spark, tables_dir, "watch_list"),
                      read_table(spark, tables_dir, "flag_results"), limit)


def trend_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend-only NB2 refits of the watch-listed event series."""
    from countwatch.operators.series import weekly_series
    from countwatch.plans.series import read_events

    watch = read_table(spark, tables_dir, "watch_list").select(*K).distinct()
    listed = read_events(spark, tables_dir).join(watch, K, "left_semi")  # other series are never counted or filled
    return trend_refits(weekly_series(listed, partitions=fit_partitions(spark)))


def inject_anomalies(spark: SparkSession, tables_dir: str, out_dir: str | None = None, n_series: int = 10,
                     n_inject: int = 5, mag: float = 3.0, seed: int = 42) -> DataFrame:
    """Planted spikes in the weekly-count series; the gold labels are written under
    ``out_dir`` and the changed series returned."""
    from countwatch.plans.series import weekly_series_from_counts

    out = (out_dir or scratch_path(spark, "injected")).rstrip("/")
    changed = inject(weekly_series_from_counts(spark, tables_dir), n_series, n_inject, mag, seed)
    changed.write.mode("overwrite").parquet(f"{out}/counts")
    stored = spark.read.parquet(f"{out}/counts")
    stored.where("injected").select(*K, "week_start").write.mode("overwrite").parquet(f"{out}/gold")
    return stored


def score_detections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored ensemble flags scored against the gold labels."""
    return score(stored_flags(read_table(spark, tables_dir, "flag_results")),
                 read_table(spark, tables_dir, "anomaly_labels"))


def unscored_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold labels that no stored result row could score."""
    gold = gold_of(read_table(spark, tables_dir, "anomaly_labels"))
    rows = stored_flags(read_table(spark, tables_dir, "flag_results")).select(*K, "week_start")
    return gold.join(rows, [*K, "week_start"], "left_anti")


def evaluate_detector(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **inject_args) -> DataFrame:
    """Inject spikes into the weekly counts, detect on the changed counts and score the
    ensemble flags against the injected weeks.  One metrics row."""
    from countwatch.plans.detection import DetectionConfig, detect

    out = (out_dir or scratch_path(spark, "evaluation")).rstrip("/")
    changed = inject_anomalies(spark, tables_dir, f"{out}/injected", **inject_args)
    flags, _diags = detect(changed.select(*K, "week_start", "count"), cfg=DetectionConfig(), work_dir=f"{out}/fits")
    gold = spark.read.parquet(f"{out}/injected/gold")
    return score(flags, gold)


# --- SQL statements of the same results --------------------------------------------------------

REFIT_CANDIDATES_SQL = """
WITH f AS (SELECT DISTINCT insight_type, target_key FROM run_diagnostics WHERE error IS NOT NULL),
n AS (SELECT * FROM f WHERE (insight_type, target_key) IN (SELECT insight_type, target_key FROM watch_list)
      ORDER BY insight_type, target_key LIMIT 50),
s AS (SELECT DISTINCT insight_type, target_key FROM flag_results)
SELECT n.insight_type, n.target_key,
       CASE WHEN s.insight_type IS NULL THEN 'missing_flags' ELSE 'has_flags' END AS status
FROM n LEFT JOIN s USING (insight_type, target_key)
"""

_VALID_WEEK = ("CASE WHEN regexp_full_match(week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
               "THEN CAST(try_strptime(week_start, '%Y-%m-%d') AS DATE) END")

SCORE_DETECTIONS_SQL = f"""
WITH g AS (SELECT DISTINCT insight_type, target_key, week_start FROM anomaly_labels),
r AS (SELECT insight_type, target_key, {_VALID_WEEK} AS week_start, COALESCE(ensemble_is_anom, false) AS f FROM flag_results),
j AS (
  SELECT r.f, g.week_start IS NOT NULL AS m FROM r
  LEFT JOIN g ON r.insight_type = g.insight_type AND r.target_key = g.target_key AND r.week_start = g.week_start
  WHERE r.week_start IS NOT NULL
),
c AS (
  SELECT CAST(COUNT(*) FILTER (WHERE f AND m) AS BIGINT) AS tp, CAST(COUNT(*) FILTER (WHERE f AND NOT m) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE NOT f AND m) AS BIGINT) AS fn FROM j
),
u AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS unscored_gold FROM g
  WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.insight_type = g.insight_type AND r.target_key = g.target_key AND r.week_start = g.week_start)
)
SELECT tp, fp, fn, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall, unscored_gold
FROM c, u
"""

UNSCORED_GOLD_SQL = f"""
WITH g AS (SELECT DISTINCT insight_type, target_key, week_start FROM anomaly_labels),
r AS (SELECT DISTINCT insight_type, target_key, {_VALID_WEEK} AS week_start FROM flag_results)
SELECT * FROM g WHERE NOT EXISTS (
  SELECT 1 FROM r WHERE r.insight_type = g.insight_type AND r.target_key = g.target_key AND r.week_start = g.week_start)
"""
