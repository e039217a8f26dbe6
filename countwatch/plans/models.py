"""Per-detector jobs over the event series: regression fits, prediction intervals, bands,
severity, decomposition, the additive band, isolation flags and change points.

The interval jobs centre the distributions on each series' mean weekly count (the exact
intercept-only fit) and, for NB2, the moment estimate of the dispersion; their quantiles
are found once per series.  The detector jobs use the maximum-likelihood seasonal fits.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.quantiles import nb2_quantiles, poisson_quantiles
from countwatch.functions.scoring import outside, recentred_band
from countwatch.operators import regression as R
from countwatch.operators import windows as W
from countwatch.operators.batches import map_series
from countwatch.plans.series import EVENT_WEEKS_CTE, weekly_series_from_events
from countwatch.session import fit_partitions, ship_package

K = list(SERIES_KEY)


def _dense(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weekly_series_from_events(spark, tables_dir, partitions=fit_partitions(spark))


def _batched(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same series, placed for fits that take many at a time."""
    return weekly_series_from_events(spark, tables_dir, batches=True)


# --- intervals around the series mean --------------------------------------------------------

def _once_per_series(df: DataFrame, mean: str, quantiles, key: Sequence[str]) -> DataFrame:
    """Add ``q_low``/``q_high`` from ``quantiles(mean)``, evaluated on each series' first week only
    and spread to its other weeks by a window over the key, so quantiles are found once per series
    and the rows never leave their partitioning."""
    first = F.row_number().over(Window.partitionBy(*key).orderBy("week_start")) == 1
    staged = df.withColumn("_mean", F.when(first, F.col(mean))).withColumn("_q", quantiles(F.col("_mean")))
    spread = Window.partitionBy(*key)
    return (staged.withColumn("q_low", F.max("_q.q_low").over(spread))
            .withColumn("q_high", F.max("_q.q_high").over(spread)).drop("_q", "_mean"))


def mean_intervals(dense: DataFrame, key: Sequence[str] = SERIES_KEY, level: float = 0.99) -> DataFrame:
    """Add ``mu_pois`` (the series' mean count) and its Poisson quantiles ``q_low``/``q_high``.

    Per-series values come from windows over the series key, not an aggregate joined back,
    so the series are read once and stay in one partitioning; other columns pass through."""
    key = list(key)
    staged = dense.withColumn("mu_pois", F.avg("count").over(Window.partitionBy(*key)))
    return _once_per_series(staged, "mu_pois", lambda mu: poisson_quantiles(mu, level), key)


def poisson_interval(spark: SparkSession, tables_dir: str, level: float = 0.99) -> DataFrame:
    """Per week, the Poisson prediction quantiles around the series mean."""
    return mean_intervals(weekly_series_from_events(spark, tables_dir), level=level).select(
        *K, "week_start", "count", "mu_pois", "q_low", "q_high")


def negbin_interval(spark: SparkSession, tables_dir: str, level: float = 0.99) -> DataFrame:
    """Per week, the NB2 prediction quantiles around the series mean, with the moment
    estimate of the dispersion ``max(1e-12, (v - m)/m^2)``."""
    dense = weekly_series_from_events(spark, tables_dir)
    # Moments from exact integer sums: v = s2/n - m^2, so the value does not depend on the
    # order in which partial sums are merged.
    w = Window.partitionBy(*K)
    n = F.count(F.lit(1)).over(w)
    m = F.sum("count").over(w).cast("double") / n
    v = F.sum(F.col("count") * F.col("count")).over(w).cast("double") / n - m * m
    staged = dense.withColumn("mu_nb2", m).withColumn("_v", v).withColumn(
        "alpha", F.greatest(F.lit(1e-12), F.try_divide(F.col("_v") - F.col("mu_nb2"), F.col("mu_nb2") * F.col("mu_nb2"))))
    out = _once_per_series(staged, "mu_nb2", lambda mu: nb2_quantiles(mu, F.col("alpha"), level), K)
    return out.select(*K, "week_start", "count", "mu_nb2", "alpha", "q_low", "q_high")


def band_flags(intervals: DataFrame, min_width: float = 0.5) -> DataFrame:
    lo, hi = recentred_band(F.col("mu_pois"), F.col("q_low"), F.col("q_high"), min_width)
    return (intervals.withColumn("pi_low_pois", lo).withColumn("pi_high_pois", hi)
            .withColumn("is_anom_pois", outside(F.col("count").cast("double"), F.col("pi_low_pois"), F.col("pi_high_pois"))))


def interval_flags(spark: SparkSession, tables_dir: str, min_width: float = 0.5) -> DataFrame:
    """The re-centred Poisson band around the series mean and its flags."""
    return band_flags(poisson_interval(spark, tables_dir), min_width).select(
        *K, "week_start", "count", "mu_pois", "pi_low_pois", "pi_high_pois", "is_anom_pois")


def severity_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance from the Poisson band plus the absolute rolling z-score, per week.

    The rolling window, the series mean and its quantiles are all windows over the one
    exchange on the series key: the events are read once."""
    flagged = band_flags(mean_intervals(W.rolling_zscore(_dense(spark, tables_dir))))
    width = F.col("pi_high_pois") - F.col("pi_low_pois")
    d = F.abs(F.col("count") - F.col("mu_pois")) / width
    return (flagged.withColumn("pois_norm_dist", d)
            .withColumn("sum_norm_dist", F.col("pois_norm_dist") + F.coalesce(F.abs(F.col("z_roll")), F.lit(0.0)))
            .select(*K, "week_start", "pois_norm_dist", "sum_norm_dist"))


def series_detail(spark: SparkSession, tables_dir: str, insight_type: str = "risk",
                  target_key: str = "ACC-9999917") -> DataFrame:
    """One series' weeks with its Poisson band (around its mean) and rolling z-score, in
    time order.  The key filter is applied to the events, before any aggregation, and
    reaches the Parquet scan."""
    from countwatch.operators import series as S
    from countwatch.plans.series import read_events

    ev = read_events(spark, tables_dir).where(
        (F.col("insight_type") == insight_type) & (F.col("target_key") == target_key))
    flagged = band_flags(mean_intervals(W.rolling_zscore(S.weekly_series(ev))))
    return flagged.select("week_start", "count", "mu_pois", "pi_low_pois", "pi_high_pois", "is_anom_pois",
                          "z_roll", "is_anom_roll").orderBy("week_start")


# --- regression fits ---------------------------------------------------------------------------

def poisson_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: Poisson log-likelihood and AIC of the seasonal fit."""
    return R.poisson_fit(_dense(spark, tables_dir)).select(*K, "n_weeks", "loglik", "aic_pois")


def negbin_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per series: NB2 dispersion, log-likelihood and AIC of the seasonal fit."""
    return R.negbin_fit(_batched(spark, tables_dir)).select(*K, "n_weeks", "alpha", "loglik", "aic_nb2")


def _detector(spark: SparkSession, tables_dir: str, model: str, level: float = 0.99,
              min_width: float = 0.5) -> DataFrame:
    fitted = R.fitted_means(_batched(spark, tables_dir), model=model, level=level)
    suffix = "pois" if model == "poisson" else "nb2"
    lo, hi = recentred_band(F.col("mu"), F.col("q_low"), F.col("q_high"), min_width)
    out = (fitted.withColumn(f"pi_low_{suffix}", lo).withColumn(f"pi_high_{suffix}", hi)
           .withColumn(f"is_anom_{suffix}", outside(F.col("count").cast("double"), F.col(f"pi_low_{suffix}"),
                                                    F.col(f"pi_high_{suffix}"))))
    return out.select(*K, "week_start", "count", F.col("mu").alias(f"mu_{suffix}"), f"pi_low_{suffix}",
                      f"pi_high_{suffix}", f"is_anom_{suffix}")


def poisson_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal Poisson fit, 99% quantiles, re-centred band and flag, per series-week."""
    return _detector(spark, tables_dir, "poisson")


def negbin_detector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal NB2 fit, 99% quantiles, re-centred band and flag, per series-week."""
    return _detector(spark, tables_dir, "nb2")


# --- decomposition, additive band, isolation, change points -----------------------------------

def _per_series(dense: DataFrame, fn, schema: str, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    key = list(key)
    ship_package(dense.sparkSession)

    def run(keyvals, pdf):
        pdf = pdf.sort_values("week_start", kind="stable").reset_index(drop=True)
        return fn(keyvals, pdf)

    return dense.select(*key, "week_start", "count").groupBy(*key).applyInPandas(run, schema)


def _keys_frame(keyvals, n):
    return {k: [v] * n for k, v in zip(K, keyvals)}


def stl_decompose(spark: SparkSession, tables_dir: str, period: int = 52, refit: bool = True) -> DataFrame:
    """Robust STL of every series into trend, season and residual (they sum to the count).

    Series under one period have none of them."""
    from countwatch.operators.decomposition import stl_by_length

    def fit(rows, series):
        y = rows["count"].to_numpy(dtype=float)
        parts = np.concatenate(stl_by_length([y[at] for at in series], period=period, refit=refit), axis=1)
        return rows[[*K, "week_start", "count"]].assign(trend=parts[0], season=parts[1], resid=parts[2])

    schema = "insight_type string, target_key string, week_start date, count bigint, trend double, season double, resid double"
    return map_series(_batched(spark, tables_dir), K, fit, schema)


def stl_decompose_published(spark: SparkSession, tables_dir: str) -> DataFrame:
    """STL exactly as published: a week whose neighbours all weigh nothing keeps its value."""
    return stl_decompose(spark, tables_dir, refit=False)


def additive_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Piecewise-linear trend plus yearly seasonality per series, its 80% band and flags."""
    from countwatch.operators.decomposition import additive_band as fit

    def fn(keyvals, pdf):
        y = pdf["count"].to_numpy(dtype=float)
        days = pd.to_datetime(pdf["week_start"]).to_numpy().astype("datetime64[D]").astype(np.int64).astype(float)
        yhat, lo, hi = fit(y, days)
        return pd.DataFrame({**_keys_frame(keyvals, len(y)), "week_start": pdf["week_start"].to_numpy(),
                             "count": pdf["count"].to_numpy(), "prophet_yhat": yhat, "prophet_yhat_lower": lo,
                             "prophet_yhat_upper": hi, "is_anom_prophet": (y < lo) | (y > hi)})

    schema = ("insight_type string, target_key string, week_start date, count bigint, prophet_yhat double, "
              "prophet_yhat_lower double, prophet_yhat_upper double, is_anom_prophet boolean")
    return _per_series(_dense(spark, tables_dir), fn, schema)


def isolation_flags(spark: SparkSession, tables_dir: str, contamination: float = 0.1) -> DataFrame:
    """Exact isolation scores of each series' counts; the most isolated tenth of weeks flagged.

    Series under 8 weeks have no scores and no flags."""
    from countwatch.operators.isolation import isolation_scores, most_isolated

    def fn(keyvals, pdf):
        y = pdf["count"].to_numpy(dtype=float)
        s = isolation_scores(y) if y.size >= 8 else np.full(y.size, np.nan)
        f = most_isolated(s, contamination)  # no score, no flag
        return pd.DataFrame({**_keys_frame(keyvals, len(y)), "week_start": pdf["week_start"].to_numpy(),
                             "count": pdf["count"].to_numpy(), "score": s, "is_anom_iforest": f})

    schema = "insight_type string, target_key string, week_start date, count bigint, score double, is_anom_iforest boolean"
    return _per_series(_dense(spark, tables_dir), fn, schema)


def change_points(spark: SparkSession, tables_dir: str, pen: float = 10.0) -> DataFrame:
    """Exclusive segment ends of each series' penalised kernel segmentation."""
    from countwatch.operators.changepoints import change_points as segment

    def fn(keyvals, pdf):
        y = pdf["count"].to_numpy(dtype=float)
        return pd.DataFrame({**_keys_frame(keyvals, 1), "n_weeks": [len(y)],
                             "change_points": [list(map(int, segment(y, pen=pen)))]})

    schema = "insight_type string, target_key string, n_weeks bigint, change_points array<int>"
    return _per_series(_dense(spark, tables_dir), fn, schema)


# --- SQL statements of the same results --------------------------------------------------------

# Poisson and NB2 quantiles by summing the mass over k = 0 .. mu + 12 sd + 30, with the log
# mass from lgamma.  For NB2 with alpha below 1e-8 the Poisson mass is used (the two
# differ by O(alpha mu^2), and lgamma differences lose all precision as 1/alpha grows).
_QUANTILE_SQL = """
per AS (
  SELECT insight_type, target_key, CAST(SUM(count) AS DOUBLE) / COUNT(*) AS m,
         CAST(SUM(count * count) AS DOUBLE) / COUNT(*) - (CAST(SUM(count) AS DOUBLE) / COUNT(*)) * (CAST(SUM(count) AS DOUBLE) / COUNT(*)) AS v
  FROM dense GROUP BY 1, 2
),
par AS (
  SELECT *, GREATEST(1e-12, (v - m) / (m * m)) AS alpha FROM per
),
ks AS (
  SELECT p.*, k FROM par p, LATERAL (SELECT unnest(range(0, CAST(ceil(p.m + 12 * sqrt(p.m + {var_extra}) + 30) AS BIGINT) + 1)) AS k)
  WHERE p.m > 0
),
pm AS (
  SELECT *, exp({logp}) AS pk FROM ks
),
cdf AS (
  SELECT *, SUM(pk) OVER (PARTITION BY insight_type, target_key ORDER BY k) AS c FROM pm
),
q AS (
  SELECT insight_type, target_key, MIN(k) FILTER (WHERE c >= 0.005) AS q_low, MIN(k) FILTER (WHERE c >= 0.995) AS q_high
  FROM cdf GROUP BY 1, 2
)
"""

_POIS_LOGP = "k * ln(m) - m - lgamma(k + 1)"
_NB_LOGP = ("CASE WHEN alpha < 1e-8 THEN k * ln(m) - m - lgamma(k + 1) ELSE "
            "lgamma(k + 1 / alpha) - lgamma(1 / alpha) - lgamma(k + 1) "
            "- (1 / alpha) * ln(1 + alpha * m) + k * (ln(alpha * m) - ln(1 + alpha * m)) END")

POISSON_INTERVAL_SQL = "WITH " + EVENT_WEEKS_CTE + "," + _QUANTILE_SQL.format(var_extra="0", logp=_POIS_LOGP) + """
SELECT d.insight_type, d.target_key, d.week_start, d.count, p.m AS mu_pois,
       CAST(COALESCE(q.q_low, 0) AS BIGINT) AS q_low, CAST(COALESCE(q.q_high, 0) AS BIGINT) AS q_high
FROM dense d JOIN par p USING (insight_type, target_key) LEFT JOIN q USING (insight_type, target_key)
"""

NEGBIN_INTERVAL_SQL = "WITH " + EVENT_WEEKS_CTE + "," + _QUANTILE_SQL.format(var_extra="alpha * m * m", logp=_NB_LOGP) + """
SELECT d.insight_type, d.target_key, d.week_start, d.count, p.m AS mu_nb2, p.alpha,
       CAST(COALESCE(q.q_low, 0) AS BIGINT) AS q_low, CAST(COALESCE(q.q_high, 0) AS BIGINT) AS q_high
FROM dense d JOIN par p USING (insight_type, target_key) LEFT JOIN q USING (insight_type, target_key)
"""

INTERVAL_FLAGS_SQL = "WITH " + EVENT_WEEKS_CTE + "," + _QUANTILE_SQL.format(var_extra="0", logp=_POIS_LOGP) + """,
b AS (
  SELECT d.insight_type, d.target_key, d.week_start, d.count, p.m AS mu_pois,
         GREATEST(CAST(COALESCE(q.q_high, 0) - COALESCE(q.q_low, 0) AS DOUBLE), 0.5) AS width
  FROM dense d JOIN par p USING (insight_type, target_key) LEFT JOIN q USING (insight_type, target_key)
)
SELECT insight_type, target_key, week_start, count, mu_pois, mu_pois - width / 2 AS pi_low_pois,
       mu_pois + width / 2 AS pi_high_pois,
       (count < mu_pois - width / 2 OR count > mu_pois + width / 2) AS is_anom_pois
FROM b
"""

SEVERITY_SCORE_SQL = "WITH " + EVENT_WEEKS_CTE + "," + _QUANTILE_SQL.format(var_extra="0", logp=_POIS_LOGP) + """,
b AS (
  SELECT d.insight_type, d.target_key, d.week_start, d.count, p.m AS mu_pois,
         GREATEST(CAST(COALESCE(q.q_high, 0) - COALESCE(q.q_low, 0) AS DOUBLE), 0.5) AS width
  FROM dense d JOIN par p USING (insight_type, target_key) LEFT JOIN q USING (insight_type, target_key)
),
z AS (
  SELECT *, AVG(count) OVER w AS rm, STDDEV_POP(count) OVER w AS rs FROM dense
  WINDOW w AS (PARTITION BY insight_type, target_key ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
)
SELECT b.insight_type, b.target_key, b.week_start, ABS(b.count - b.mu_pois) / b.width AS pois_norm_dist,
       ABS(b.count - b.mu_pois) / b.width + COALESCE(ABS(CASE WHEN z.rs > 0 THEN (z.count - z.rm) / z.rs END), 0) AS sum_norm_dist
FROM b JOIN z USING (insight_type, target_key, week_start)
"""

SERIES_DETAIL_SQL = "WITH " + EVENT_WEEKS_CTE.replace(
    "WHERE insight_type IS NOT NULL", "WHERE insight_type = 'risk' AND target_key = 'ACC-9999917' AND insight_type IS NOT NULL"
) + "," + _QUANTILE_SQL.format(var_extra="0", logp=_POIS_LOGP) + """,
b AS (
  SELECT d.insight_type, d.target_key, d.week_start, d.count, p.m AS mu_pois,
         GREATEST(CAST(COALESCE(q.q_high, 0) - COALESCE(q.q_low, 0) AS DOUBLE), 0.5) AS width
  FROM dense d JOIN par p USING (insight_type, target_key) LEFT JOIN q USING (insight_type, target_key)
),
z AS (
  SELECT *, AVG(count) OVER w AS rm, STDDEV_POP(count) OVER w AS rs FROM dense
  WINDOW w AS (PARTITION BY insight_type, target_key ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
)
SELECT b.week_start, b.count, b.mu_pois, b.mu_pois - b.width / 2 AS pi_low_pois, b.mu_pois + b.width / 2 AS pi_high_pois,
       (b.count < b.mu_pois - b.width / 2 OR b.count > b.mu_pois + b.width / 2) AS is_anom_pois,
       CASE WHEN z.rs > 0 THEN (z.count - z.rm) / z.rs END AS z_roll,
       COALESCE(ABS(CASE WHEN z.rs > 0 THEN (z.count - z.rm) / z.rs END) > 3, false) AS is_anom_roll
FROM b JOIN z USING (insight_type, target_key, week_start)
ORDER BY b.week_start
"""
