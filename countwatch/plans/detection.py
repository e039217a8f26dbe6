"""The detection job: weekly count series in, one 26-column flags row per series-week and
one diagnostics row per series out.

Plan shape (one exchange on the series key after the weekly aggregate)::

    weekly counts ─▶ repartition(N, batch of series) ─▶ gap fill, rolling z (windows) ─▶ fits
                 (grouped map) ─▶ fit table, written once
    fit table ─▶ bands, flags, severities and votes (column expressions) ─▶ flags
              └─▶ the same columns ─▶ per-series aggregate ─▶ diagnostics

The grouped map runs every iterative fit of a batch of series in one Python call: Poisson and NB2
regressions with their 99% quantiles and robust STL for many series at once, the additive trend
band, isolation scoring and change points one by one.  Everything with a closed form stays in Spark.  A series whose
fit raises becomes an error row with its traceback; the other series are unaffected.
A series is at most a few hundred weeks however large the event table, so a batch
fits in a task; a hot key is reduced to one row per week by the partial aggregate
before it reaches the exchange.
"""

from __future__ import annotations

import traceback as _tb
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.sources.sinks import read_partitioned, write_partitioned
from countwatch.functions.scoring import DETECTOR_FLAGS, norm_dist, outside, recentred_band, vote_count
from countwatch.operators import windows as W
from countwatch.operators.batches import BATCH, in_batches, map_series
from countwatch.session import scratch_path


@dataclass(frozen=True)
class DetectionConfig:
    """Parameters of the detection job, with the defaults of the original method."""

    fourier_k: int = 1
    pi_level: float = 0.99
    pen: float = 10.0
    min_pi_width: float = 0.5
    ensemble_thresh: float = 2.0
    period: int = 52
    window: int = 8
    z_thresh: float = 3.0
    contamination: float = 0.1
    additive: bool = True
    recenter: bool = True
    min_alpha: float = 1e-12
    min_nonzero_weeks: int | None = None
    stl_refit: bool = True  # False: STL exactly as published, see decomposition.stl
    detectors: tuple = field(default=DETECTOR_FLAGS)

    @property
    def p(self) -> int:
        return 2 + 2 * self.fourier_k


FIT_COLUMNS = [
    ("week_start", "date"), ("count", "bigint"), ("z_roll", "double"), ("is_anom_roll", "boolean"),
    ("mu_nb2", "double"), ("alpha", "double"), ("q_low_nb2", "bigint"), ("q_high_nb2", "bigint"),
    ("mu_pois", "double"), ("q_low_pois", "bigint"), ("q_high_pois", "bigint"),
    ("stl_resid", "double"), ("is_anom_stl", "boolean"),
    ("prophet_yhat", "double"), ("prophet_yhat_lower", "double"), ("prophet_yhat_upper", "double"),
    ("is_anom_iforest", "boolean"),
    ("n_weeks", "bigint"), ("aic_nb2", "double"), ("aic_pois", "double"),
    ("change_points", "array<int>"), ("converged", "boolean"), ("error", "string"), ("traceback", "string"),
]


def _fit_schema(key: Sequence[str]) -> str:
    return ", ".join([f"{k} string" for k in key] + [f"{n} {t}" for n, t in FIT_COLUMNS])


class Unscored(ValueError):
    """A series that the detectors can't score; its text becomes the diagnostics error."""


def stl_flags(resid: np.ndarray, y: np.ndarray, z_thresh: float) -> np.ndarray:
    """Whole-series z-score flags of an STL residual.  No votes without a residual or when its
    deviation is negligible against the counts (up to two periods, STL reproduces the data)."""
    from countwatch.operators.decomposition import NEGLIGIBLE

    sd = float(np.std(resid))
    if not sd >= NEGLIGIBLE * max(1.0, float(np.max(np.abs(y)))):  # also for NaN
        return np.zeros(resid.size, dtype=bool)
    return np.abs((resid - resid.mean()) / sd) > z_thresh


def _check_scorable(y: np.ndarray, cfg: DetectionConfig) -> None:
    if y.size <= cfg.p + 1:
        raise Unscored("too_short")
    if np.count_nonzero(y) < (cfg.min_nonzero_weeks or 0):
        raise Unscored("too_sparse")


def _fit_together(series: list[np.ndarray], cfg: DetectionConfig) -> list[tuple]:
    """Poisson fit, NB2 fit, STL residual and isolation flags of each series."""
    from countwatch.operators import decomposition as D
    from countwatch.operators import isolation as I
    from countwatch.operators import regression as R

    X = R.design_matrix(max(map(len, series), default=1), cfg.fourier_k, float(cfg.period))
    parts = D.stl_by_length(series, period=cfg.period, refit=cfg.stl_refit)
    isolated = I.flags_of_many(series, cfg.contamination)
    return [(*fits, part[2], flags) for fits, part, flags in zip(R.fit_many(series, X), parts, isolated)]


def fit_one_series(y: np.ndarray, days: np.ndarray, cfg: DetectionConfig, fitted: tuple | None = None) -> dict:
    """Every iterative fit of one series (weeks in time order), but for those ``fitted`` together with others.
    Raises Unscored for a series too short for both regressions or too sparse; the caller turns that into an
    error row."""
    from countwatch.operators import changepoints as C
    from countwatch.operators import decomposition as D

    n = y.size
    _check_scorable(y, cfg)
    pois, nb, resid, isolated = fitted or _fit_together([y], cfg)[0]
    if not np.all(np.isfinite(pois.mu)):
        raise FloatingPointError("non-finite Poisson fit")
    out = {"n_weeks": n, "aic_pois": pois.aic, "mu_pois": pois.mu}
    if not np.all(np.isfinite(nb.mu)):
        raise FloatingPointError("non-finite NB2 fit")
    out.update(aic_nb2=nb.aic, mu_nb2=nb.mu, alpha=np.full(n, max(nb.alpha, cfg.min_alpha)))
    out["stl_resid"] = resid
    out["is_anom_stl"] = stl_flags(resid, y, cfg.z_thresh)
    if cfg.additive:
        out["prophet_yhat"], out["prophet_yhat_lower"], out["prophet_yhat_upper"] = D.additive_band(y, days)
    else:
        out["prophet_yhat"] = out["prophet_yhat_lower"] = out["prophet_yhat_upper"] = np.full(n, np.nan)
    out["is_anom_iforest"] = isolated
    out["change_points"] = C.change_points(y, pen=cfg.pen)
    out["converged"] = bool(pois.converged and nb.converged)
    return out


#: Columns of the fit table with one value for each week, and those with one for the series.
_WEEKLY = ["mu_nb2", "alpha", "mu_pois", "stl_resid", "is_anom_stl", "prophet_yhat", "prophet_yhat_lower",
           "prophet_yhat_upper", "is_anom_iforest"]
_SINGLE = ["n_weeks", "aic_nb2", "aic_pois", "converged", "change_points"]


def _series_fitter(key: Sequence[str], cfg: DetectionConfig):
    key = list(key)

    def fit(rows: pd.DataFrame, series: list[slice]) -> pd.DataFrame:
        from countwatch.operators import regression as R

        counts = rows["count"].to_numpy(dtype=float)
        days = rows["week_start"].to_numpy().astype("datetime64[D]").astype(np.int64).astype(float)
        together = [at for at in series if at.stop - at.start > cfg.p + 1]
        try:
            fitted = dict(zip((at.start for at in together), _fit_together([counts[at] for at in together], cfg)))
        except Exception:  # one of them fails, and does so by itself below
            fitted = {}
        good, fits, failed = [], [], []
        for at in series:
            try:
                fits.append(fit_one_series(counts[at], days[at], cfg, fitted.get(at.start)))
                good.append(at)
            except Exception as exc:
                msg = str(exc) if isinstance(exc, Unscored) else f"{type(exc).__name__}: {exc}"
                failed.append((*rows.iloc[at.start][key], at.stop - at.start, msg, _tb.format_exc()))
        names = [name for name, _ in FIT_COLUMNS]
        errors = pd.DataFrame(failed, columns=[*key, "n_weeks", "error", "traceback"]).reindex(columns=[*key, *names])
        if not good:
            return errors.astype(object).where(errors.notna(), None)
        out = rows.iloc[np.concatenate([np.r_[at] for at in good])].reset_index(drop=True)
        weekly = {name: np.concatenate([f[name] for f in fits]) for name in _WEEKLY}
        weekly["q_low_pois"], weekly["q_high_pois"] = R.sorted_quantiles(
            lambda mu: R.poisson_quantiles_np(mu, cfg.pi_level), weekly["mu_pois"])
        weekly["q_low_nb2"], weekly["q_high_nb2"] = R.sorted_quantiles(
            lambda mu, alpha: R.nb2_quantiles(mu, alpha, cfg.pi_level, cfg.min_alpha), weekly["mu_nb2"], weekly["alpha"])
        single = {name: [f[name] for f in fits for _ in range(f["n_weeks"])] for name in _SINGLE}
        out = out.assign(**weekly, **single)[[*key, *names[:-2]]]
        if failed:
            # Types with room for nulls, so that the other rows stay columns of numbers.
            types = {name: {"i": "Int64", "b": "boolean"}.get(kind.kind, kind) for name, kind in out.dtypes.items()}
            out = pd.concat([out.astype(types), errors[out.columns].astype(types).assign(change_points=None)], ignore_index=True)
        texts = np.full((2, len(out)), None, dtype=object)
        texts[:, len(out) - len(failed):] = errors[["error", "traceback"]].to_numpy(dtype=object).T
        return out.assign(error=texts[0], traceback=texts[1])

    return fit


def fit_all(dense: DataFrame, key: Sequence[str] = SERIES_KEY, cfg: DetectionConfig = DetectionConfig(),
            partitions: int | None = None) -> DataFrame:
    """Per series-week fit outputs (and per-series fit summaries on every row; a failed
    series gives one row with ``error`` set and no week)."""
    key = list(key)
    placed = in_batches(dense, key, partitions).select(BATCH, *key, "week_start", F.col("count").cast("long").alias("count"))
    scored = W.rolling_zscore(placed, [BATCH, *key], window=cfg.window, z_thresh=cfg.z_thresh)
    return map_series(scored, key, _series_fitter(key, cfg), _fit_schema(key))


def _scored(fits: DataFrame, cfg: DetectionConfig) -> DataFrame:
    """Fit rows with re-centred bands, flags, severities and the vote added as column
    expressions (null on the rows of failed series)."""
    y = F.col("count").cast("double")
    lo_nb, hi_nb = recentred_band(F.col("mu_nb2"), F.col("q_low_nb2"), F.col("q_high_nb2"), cfg.min_pi_width, cfg.recenter)
    lo_p, hi_p = recentred_band(F.col("mu_pois"), F.col("q_low_pois"), F.col("q_high_pois"), cfg.min_pi_width, cfg.recenter)
    out = (fits.withColumn("pi_low_nb2", lo_nb).withColumn("pi_high_nb2", hi_nb)
           .withColumn("pi_low_pois", lo_p).withColumn("pi_high_pois", hi_p)
           .withColumn("is_anom_nb2", outside(y, F.col("pi_low_nb2"), F.col("pi_high_nb2")))
           .withColumn("is_anom_pois", outside(y, F.col("pi_low_pois"), F.col("pi_high_pois")))
           .withColumn("is_anom_prophet", outside(y, F.col("prophet_yhat_lower"), F.col("prophet_yhat_upper"))))
    votes = F.when(F.col("error").isNull(), vote_count([c for c in DETECTOR_FLAGS if c in cfg.detectors]))
    nb_d = norm_dist(y, F.col("mu_nb2"), F.col("pi_low_nb2"), F.col("pi_high_nb2"), cfg.min_pi_width)
    po_d = norm_dist(y, F.col("mu_pois"), F.col("pi_low_pois"), F.col("pi_high_pois"), cfg.min_pi_width)
    return (out.withColumn("consensus_count", votes)
            .withColumn("nb2_norm_dist", nb_d).withColumn("pois_norm_dist", po_d)
            .withColumn("sum_norm_dist", F.coalesce(F.col("nb2_norm_dist"), F.lit(0.0))
                        + F.coalesce(F.col("pois_norm_dist"), F.lit(0.0))
                        + F.coalesce(F.abs(F.col("z_roll")), F.lit(0.0)))
            .withColumn("ensemble_is_anom", F.col("consensus_count") >= F.lit(cfg.ensemble_thresh)))


def flags_from_fits(fits: DataFrame, key: Sequence[str] = SERIES_KEY,
                    cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The 26 flag columns from the fit outputs: re-centred bands, flags, severities and the
    vote, all as column expressions."""
    from countwatch.schemas import FLAG_COLUMNS

    key = list(key)
    return _scored(fits, cfg).where(F.col("error").isNull()).select(*key, *FLAG_COLUMNS[2:])


def diagnostics_from(fits: DataFrame, key: Sequence[str] = SERIES_KEY,
                     cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """One row per series: AICs, change points, additive-model availability, mean and
    maximum consensus, convergence and, for failed series, the error and traceback.

    Computed in one aggregate over the scored fit rows, so the stored fits are read once
    for the flags and once for the diagnostics; a failed series has no votes."""
    key = list(key)
    summary = _scored(fits, cfg).groupBy(*key).agg(
        F.first("n_weeks").alias("n_weeks"), F.first("aic_nb2").alias("aic_nb2"),
        F.first("aic_pois").alias("aic_pois"), F.first("change_points").alias("change_points"),
        F.first("converged").alias("converged"), F.first("error").alias("error"),
        F.first("traceback").alias("traceback"),
        F.avg("consensus_count").alias("mean_consensus"), F.max("consensus_count").alias("max_consensus"))
    failed = F.col("error").isNotNull()
    return summary.select(*key, "n_weeks", "aic_nb2", "aic_pois", "change_points",
                          F.when(failed, F.lit(None).cast("boolean")).otherwise(F.lit(cfg.additive)).alias("prophet_available"),
                          "mean_consensus", "max_consensus", "converged", "error", "traceback")


def detect(dense: DataFrame, key: Sequence[str] = SERIES_KEY, cfg: DetectionConfig = DetectionConfig(),
           work_dir: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Flags and diagnostics of gap-free weekly series.

    The fit outputs are written once to ``work_dir`` (by default a fresh folder under the
    session's shared checkpoint folder) so that flags and diagnostics derive from one set
    of fits and a lost executor never refits more than its own series."""
    spark = dense.sparkSession
    fits = fit_all(dense, key, cfg)
    where = work_dir or scratch_path(spark, "fits")
    fits.write.mode("overwrite").parquet(where)
    stored = spark.read.parquet(where)
    flags = flags_from_fits(stored, key, cfg)
    return flags, diagnostics_from(stored, key, cfg)


# --- jobs -------------------------------------------------------------------------------------

def _event_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from countwatch.plans.series import weekly_series_from_events

    return weekly_series_from_events(spark, tables_dir, batches=True)


def _count_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    from countwatch.plans.series import weekly_series_from_counts

    return weekly_series_from_counts(spark, tables_dir, batches=True)


def write_run(flags: DataFrame, diagnostics: DataFrame, out_dir: str) -> None:
    """Store a run: flags partitioned by insight type, diagnostics as one table."""
    out = out_dir.rstrip("/")
    write_partitioned(flags, flags.columns[0], f"{out}/flags")
    diagnostics.write.mode("overwrite").parquet(f"{out}/diagnostics")


def read_run(spark: SparkSession, out_dir: str, columns: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    out = out_dir.rstrip("/")
    return (read_partitioned(spark, columns[0], f"{out}/flags").select(*columns), spark.read.parquet(f"{out}/diagnostics"))


def detect_anomalies_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """Whole detection job from raw events: writes flags and diagnostics under ``out_dir``
    and returns the stored flags (26 columns)."""
    from countwatch.schemas import FLAG_COLUMNS

    out = out_dir or scratch_path(spark, "run-events")
    flags, diags = detect(_event_series(spark, tables_dir), cfg=cfg, work_dir=f"{out.rstrip('/')}/fits")
    write_run(flags, diags, out)
    return read_run(spark, out, FLAG_COLUMNS)[0]


def detect_anomalies_published(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The detection job from raw events with every detector exactly as published, STL included, so that
    each mean, band and flag can be checked against another implementation."""
    return detect_anomalies_events(spark, tables_dir, out_dir, DetectionConfig(stl_refit=False))


def detect_anomalies_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """The detection job entered from the loaded weekly-count feed (restatements resolved)."""
    from countwatch.schemas import FLAG_COLUMNS

    out = out_dir or scratch_path(spark, "run-counts")
    flags, diags = detect(_count_series(spark, tables_dir), cfg=cfg, work_dir=f"{out.rstrip('/')}/fits")
    write_run(flags, diags, out)
    return read_run(spark, out, FLAG_COLUMNS)[0]


def series_diagnostics(spark: SparkSession, tables_dir: str, cfg: DetectionConfig = DetectionConfig()) -> DataFrame:
    """One diagnostics row per event series, from a full detection run."""
    _flags, diags = detect(_event_series(spark, tables_dir), cfg=cfg)
    return diags
