"""Jobs on the stored results of a finished run: loading it back from its folder, refitting what has no
score, and judging its votes, bands and incidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.scoring import DETECTOR_FLAGS, vote_count
from countwatch.plans.evaluation import gold_of, stored_flags, trend_refits
from countwatch.schemas import RUN_DIAGNOSTICS
from countwatch.session import fit_partitions, scratch_path
from countwatch.sources.readers import read_run_folder, read_table
from countwatch.sources.sinks import write_run_folder

K = list(SERIES_KEY)

#: Each model's band and the share of weeks that it promises to hold.
BANDS = {"nb2": ("pi_low_nb2", "pi_high_nb2", 0.99), "pois": ("pi_low_pois", "pi_high_pois", 0.99),
         "additive": ("prophet_yhat_lower", "prophet_yhat_upper", 0.8)}


# --- operators ----------------------------------------------------------------------------------

def with_flag_rows(diagnostics: DataFrame, flags: DataFrame) -> DataFrame:
    """Add `flag_rows`, the number of result rows that a run holds for each diagnostics row's series."""
    held = flags.groupBy(*(F.col(k).alias(f"_{k}") for k in K)).agg(F.count(F.lit(1)).alias("flag_rows"))
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in K]
    return diagnostics.join(held, same, "left").withColumn(
        "flag_rows", F.coalesce("flag_rows", F.lit(0))).drop(*(f"_{k}" for k in K))


def weekly_results(flags: DataFrame) -> DataFrame:
    """The stored counts of every series, one row per valid week: the largest count where copies differ."""
    return stored_flags(flags).where("week_start is not null").groupBy(*K, "week_start").agg(F.max("count").alias("count"))


def refit_unscored(diagnostics: DataFrame, flags: DataFrame) -> DataFrame:
    """One row per series without a consensus score: status, number of stored weeks, and AIC and
    convergence of a trend-only NB2 fit to the stored counts.

    A series fails by having no score, so the run needs no error column.  status is ``missing_flags``
    without stored weeks, ``too_short`` with up to three, else ``refitted``.
    """
    unscored = diagnostics.where("mean_consensus is null").select(*K).distinct()
    # The list of series goes in before the weeks are combined, so other series' rows aren't shuffled by week.
    weeks = weekly_results(flags.join(unscored, K, "left_semi")).repartition(fit_partitions(flags.sparkSession), *K)
    fits = trend_refits(weeks)
    status = F.when(F.col("n_weeks").isNull(), "missing_flags").when(F.col("error").isNotNull(), F.col("error")).otherwise("refitted")
    return unscored.join(fits, K, "left").select(
        *K, status.alias("status"), F.coalesce("n_weeks", F.lit(0).cast("bigint")).alias("n_weeks"), "aic", "converged")


def score_thresholds(flags: DataFrame, gold: DataFrame) -> DataFrame:
    """Precision and recall of a stored run at every ensemble threshold from 1 vote to all.

    Every row with a valid week counts, repeats included; a null flag casts no vote.  All thresholds come from one
    pass over the rows.
    """
    rows = stored_flags(flags).where("week_start is not null").select(*K, "week_start", vote_count(DETECTOR_FLAGS).alias("votes"))
    known = gold_of(gold).withColumn("gold", F.lit(True))
    matched = F.col("gold").isNotNull()
    at = range(1, len(DETECTOR_FLAGS) + 1)
    counts = rows.join(known, [*K, "week_start"], "left").agg(*(
        F.struct(F.lit(t).alias("threshold"), F.count_if((F.col("votes") >= t) & matched).alias("tp"),
                 F.count_if((F.col("votes") >= t) & ~matched).alias("fp"),
                 F.count_if((F.col("votes") < t) & matched).alias("fn")).alias(f"at_{t}") for t in at))
    share = lambda other: F.coalesce(F.try_divide(F.col("tp"), F.col("tp") + F.col(other)), F.lit(0.0))
    return counts.select(F.inline(F.array(*(f"at_{t}" for t in at)))).select(
        "*", share("fp").alias("precision"), share("fn").alias("recall"))


def episodes(flags: DataFrame, gold: DataFrame, apart: int = 7) -> DataFrame:
    """Ensemble anomalies of each series merged into episodes: flagged weeks at most `apart` days from the next.

    Repeated rows and second copies of a file change nothing.  `is_labelled` tells whether a gold week
    lies between an episode's first and last week.
    """
    weeks = (stored_flags(flags).where("ensemble_is_anom and week_start is not null")
             .groupBy(*K, "week_start").agg(F.max("sum_norm_dist").alias("peak"), F.max("count").alias("peak_count")))
    order = Window.partitionBy(*K).orderBy("week_start")
    starts = F.coalesce(F.datediff("week_start", F.lag("week_start").over(order)) > apart, F.lit(True))
    found = (weeks.withColumn("_starts", starts.cast("int")).withColumn("_episode", F.sum("_starts").over(order))
             .groupBy(*K, "_episode").agg(
                 F.min("week_start").alias("first_week"), F.max("week_start").alias("last_week"),
                 F.count(F.lit(1)).alias("weeks"), F.max("peak").alias("peak"), F.max("peak_count").alias("peak_count")))
    labelled = gold.groupBy(*K).agg(F.collect_set("week_start").alias("_gold"))  # at most one entry a day
    within = F.exists("_gold", lambda w: w.between(F.col("first_week"), F.col("last_week")))
    return found.join(labelled, K, "left").select(
        *K, "first_week", "last_week", "weeks", "peak", "peak_count", F.coalesce(within, F.lit(False)).alias("is_labelled"))


def _incidents(days: DataFrame, mark: str, apart: int) -> DataFrame:
    """The days inside incidents, which are numbered in `_incident`: marked days at most `apart` days from the next.

    Unmarked days between two marked ones of an incident stay, so other marks in its span can be judged."""
    order = Window.partitionBy(*K).orderBy("week_start")
    marked = F.when(F.col(mark), F.col("week_start"))
    last = F.last(marked, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.first(marked, ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    near = lambda a, b: F.coalesce(F.datediff(a, b) <= apart, F.lit(False))
    starts = F.col(mark) & ~near("week_start", "_last")
    return (days.withColumns({"_last": last, "_next": following})
            .withColumn("_incident", F.count_if(starts).over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col(mark) | near("_next", "_last")))


def score_incidents(flags: DataFrame, gold: DataFrame, apart: int = 7) -> DataFrame:
    """A stored run judged by incident, per insight type: labelled incidents caught at least once and how late,
    and alerts that hold a labelled week.

    Labelled incidents without a stored week in their span can't be caught and don't count.  Repeated rows and
    labels change nothing.  All spans come from one table of series and days, without joining spans to each other.
    """
    no, yes = F.lit(False), F.lit(True)
    days = (stored_flags(flags).where("week_start is not null")
            .select(*K, "week_start", yes.alias("stored"), F.coalesce("ensemble_is_anom", no).alias("flagged"), no.alias("gold"))
            .unionByName(gold.select(*K, "week_start", no.alias("stored"), no.alias("flagged"), yes.alias("gold")))
            .groupBy(*K, "week_start").agg(*(F.max(c).alias(c) for c in ("stored", "flagged", "gold"))))
    labelled = (_incidents(days, "gold", apart).groupBy(*K, "_incident").agg(
        F.max("stored").alias("stored"), F.min("week_start").alias("first"),
        F.min(F.when(F.col("flagged"), F.col("week_start"))).alias("found"))
        .where("stored").select("insight_type", F.datediff("found", "first").alias("delay"), yes.alias("is_gold"), no.alias("justified")))
    alerts = (_incidents(days, "flagged", apart).groupBy(*K, "_incident").agg(F.max("gold").alias("justified"))
              .select("insight_type", F.lit(None).cast("int").alias("delay"), no.alias("is_gold"), "justified"))
    found = labelled.unionByName(alerts).groupBy("insight_type").agg(
        F.count_if("is_gold").alias("gold_episodes"), F.count("delay").alias("caught"), F.count_if(~F.col("is_gold")).alias("alert_episodes"),
        F.count_if("justified").alias("justified"), (F.avg("delay") / 7).alias("mean_delay_weeks"))
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return found.withColumns({"recall": share("caught", "gold_episodes"), "precision": share("justified", "alert_episodes")}).select(
        "insight_type", "gold_episodes", "caught", "alert_episodes", "justified", "recall", "precision",
        share(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"), "mean_delay_weeks")


def band_coverage(flags: DataFrame) -> DataFrame:
    """Per insight type and model, the share of weeks inside the stored prediction band, edges included.

    Rows without both edges don't count for a model, and a model without rows isn't listed.
    """
    def counted(name, low, high, nominal):
        # A missing edge is null or NaN; either leaves the row out.
        there = F.coalesce(~F.isnan(low) & ~F.isnan(high) & F.col(low).isNotNull() & F.col(high).isNotNull(), F.lit(False))
        return F.struct(
            F.lit(name).alias("model"), F.lit(nominal).alias("nominal"), F.count_if(there).alias("weeks"),
            F.count_if(there & (F.col("count") < F.col(low))).alias("below"),
            F.count_if(there & (F.col("count") > F.col(high))).alias("above")).alias(name)

    wide = flags.groupBy("insight_type").agg(*(counted(name, *band) for name, band in BANDS.items()))
    return wide.select("insight_type", F.inline(F.array(*BANDS))).where("weeks > 0").withColumn(
        "coverage", (F.col("weeks") - F.col("below") - F.col("above")) / F.col("weeks"))


# --- jobs -----------------------------------------------------------------------------------------

def reload_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write a run's diagnostics and flags as text files into one folder and load the folder back: every
    diagnostics row with the number of result rows of its series."""
    out = out_dir or scratch_path(spark, "run")
    write_run_folder(read_table(spark, tables_dir, "run_diagnostics"), read_table(spark, tables_dir, "flag_results"), out)
    diagnostics, flags = read_run_folder(spark, out)
    return with_flag_rows(diagnostics, flags).select(*RUN_DIAGNOSTICS.names, "flag_rows")


def diagnose_fits(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refit every series that a run left without a consensus score, and store the outcome as a table."""
    out = out_dir or scratch_path(spark, "fit-diagnostics")
    diagnostics = read_table(spark, tables_dir, "run_diagnostics").drop("error", "traceback")
    refit_unscored(diagnostics, read_table(spark, tables_dir, "flag_results")).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def threshold_tuning(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision and recall of a stored run at every vote threshold."""
    return score_thresholds(read_table(spark, tables_dir, "flag_results"), read_table(spark, tables_dir, "anomaly_labels"))


def anomaly_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored run's anomalous weeks merged into episodes."""
    return episodes(read_table(spark, tables_dir, "flag_results"), read_table(spark, tables_dir, "anomaly_labels"))


def score_episodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A stored run scored by incident instead of by week."""
    return score_incidents(read_table(spark, tables_dir, "flag_results"), read_table(spark, tables_dir, "anomaly_labels"))


def interval_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the stored weeks lie inside the bands of each model."""
    return band_coverage(read_table(spark, tables_dir, "flag_results"))


# --- SQL statements of the same results --------------------------------------------------------

RELOAD_RUN_SQL = """
SELECT d.*, CAST(COALESCE(f.n, 0) AS BIGINT) AS flag_rows FROM run_diagnostics d
LEFT JOIN (SELECT insight_type, target_key, COUNT(*) AS n FROM flag_results GROUP BY 1, 2) f USING (insight_type, target_key)
"""

_WEEKS = """
SELECT *, CAST(try_strptime(week_start, '%Y-%m-%d') AS DATE) AS w FROM flag_results
WHERE regexp_full_match(week_start, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(week_start, '%Y-%m-%d') IS NOT NULL
"""

THRESHOLD_TUNING_SQL = f"""
WITH g AS (SELECT DISTINCT insight_type, target_key, week_start AS w FROM anomaly_labels),
v AS (
  SELECT insight_type, target_key, w, COALESCE(is_anom_nb2::INT, 0) + COALESCE(is_anom_pois::INT, 0) + COALESCE(is_anom_stl::INT, 0)
    + COALESCE(is_anom_prophet::INT, 0) + COALESCE(is_anom_iforest::INT, 0) + COALESCE(is_anom_roll::INT, 0) AS votes FROM ({_WEEKS})
),
j AS (SELECT votes, (insight_type, target_key, w) IN (SELECT (insight_type, target_key, w) FROM g) AS m FROM v),
c AS (
  SELECT t.threshold, CAST(COUNT(*) FILTER (WHERE votes >= t.threshold AND m) AS BIGINT) AS tp,
         CAST(COUNT(*) FILTER (WHERE votes >= t.threshold AND NOT m) AS BIGINT) AS fp,
         CAST(COUNT(*) FILTER (WHERE votes < t.threshold AND m) AS BIGINT) AS fn
  FROM (SELECT CAST(UNNEST(range(1, 7)) AS INTEGER) AS threshold) t LEFT JOIN j ON true GROUP BY 1
)
SELECT *, CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c
"""

ANOMALY_EPISODES_SQL = f"""
WITH d AS (
  SELECT insight_type, target_key, w, MAX(sum_norm_dist) AS peak, MAX(count) AS peak_count
  FROM ({_WEEKS}) WHERE ensemble_is_anom GROUP BY 1, 2, 3
),
s AS (SELECT *, CASE WHEN w - LAG(w) OVER k <= 7 THEN 0 ELSE 1 END AS starts FROM d WINDOW k AS (PARTITION BY insight_type, target_key ORDER BY w)),
e AS (SELECT *, SUM(starts) OVER (PARTITION BY insight_type, target_key ORDER BY w) AS episode FROM s),
a AS (
  SELECT insight_type, target_key, MIN(w) AS first_week, MAX(w) AS last_week, CAST(COUNT(*) AS BIGINT) AS weeks,
         MAX(peak) AS peak, MAX(peak_count) AS peak_count FROM e GROUP BY insight_type, target_key, episode
)
SELECT *, EXISTS (SELECT 1 FROM anomaly_labels l WHERE l.insight_type = a.insight_type AND l.target_key = a.target_key
                  AND l.week_start BETWEEN first_week AND last_week) AS is_labelled FROM a
"""

def _merged(days: str) -> str:
    """Days of (i, k, w) as spans of days at most a week apart: i, k, a, b."""
    return f"""(
  SELECT i, k, MIN(w) AS a, MAX(w) AS b FROM (
    SELECT *, SUM(s) OVER (PARTITION BY i, k ORDER BY w) AS e FROM (
      SELECT *, CASE WHEN w - LAG(w) OVER (PARTITION BY i, k ORDER BY w) <= 7 THEN 0 ELSE 1 END AS s FROM {days}))
  GROUP BY i, k, e)"""


SCORE_EPISODES_SQL = f"""
WITH r AS (SELECT DISTINCT insight_type AS i, target_key AS k, w, ensemble_is_anom AS f FROM ({_WEEKS})),
fl AS (SELECT DISTINCT i, k, w FROM r WHERE f),
l AS (SELECT DISTINCT insight_type AS i, target_key AS k, week_start AS w FROM anomaly_labels),
g AS (
  SELECT x.*, (SELECT MIN(w) FROM fl WHERE fl.i = x.i AND fl.k = x.k AND fl.w BETWEEN a AND b) AS hit FROM {_merged('l')} x
  WHERE EXISTS (SELECT 1 FROM r WHERE r.i = x.i AND r.k = x.k AND r.w BETWEEN a AND b)
),
p AS (SELECT x.*, EXISTS (SELECT 1 FROM l WHERE l.i = x.i AND l.k = x.k AND l.w BETWEEN a AND b) AS ok FROM {_merged('fl')} x),
gs AS (SELECT i, COUNT(*) AS n, COUNT(hit) AS c, AVG(hit - a) / 7 AS late FROM g GROUP BY 1),
ps AS (SELECT i, COUNT(*) AS m, COUNT(*) FILTER (WHERE ok) AS j FROM p GROUP BY 1),
t AS (
  SELECT i, COALESCE(n, 0) AS n, COALESCE(c, 0) AS c, COALESCE(m, 0) AS m, COALESCE(j, 0) AS j, late, COALESCE(c / n, 0) AS rc, COALESCE(j / m, 0) AS pr
  FROM gs FULL JOIN ps USING (i)
)
SELECT i, n, c, m, j, rc, pr, CASE WHEN rc + pr > 0 THEN 2 * rc * pr / (rc + pr) ELSE 0.0 END, late FROM t
"""

INTERVAL_CALIBRATION_SQL = """
WITH b AS (
  SELECT insight_type, 'nb2' AS model, 0.99::DOUBLE AS nominal, count, pi_low_nb2 AS low, pi_high_nb2 AS high FROM flag_results
  UNION ALL SELECT insight_type, 'pois', 0.99, count, pi_low_pois, pi_high_pois FROM flag_results
  UNION ALL SELECT insight_type, 'additive', 0.8, count, prophet_yhat_lower, prophet_yhat_upper FROM flag_results
)
SELECT insight_type, model, nominal, CAST(COUNT(*) AS BIGINT) AS weeks, CAST(COUNT(*) FILTER (WHERE count < low) AS BIGINT) AS below,
       CAST(COUNT(*) FILTER (WHERE count > high) AS BIGINT) AS above, COUNT(*) FILTER (WHERE count BETWEEN low AND high) / COUNT(*) AS coverage
FROM b WHERE low IS NOT NULL AND high IS NOT NULL AND NOT isnan(low) AND NOT isnan(high) GROUP BY 1, 2, 3
"""
