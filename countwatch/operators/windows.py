"""Window detectors: centred rolling z-score and whole-series residual z-score."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY


def centred_frame(window: int) -> tuple[int, int]:
    """Row frame of a centred moving window of ``window`` rows that includes the current row:
    ``window // 2`` rows before and ``(window - 1) // 2`` after, clipped at the series ends."""
    return -(window // 2), (window - 1) // 2


def flag_above(z: Column, z_thresh: float) -> Column:
    """``abs(z) > z_thresh``; false where z is null."""
    return F.coalesce(F.abs(z) > F.lit(z_thresh), F.lit(False))


def rolling_zscore(dense: DataFrame, key: Sequence[str] = SERIES_KEY, value: str = "count",
                   window: int = 8, z_thresh: float = 3.0) -> DataFrame:
    """Add ``z_roll`` and ``is_anom_roll``: each week against the mean and population
    deviation of its centred window.  A flat window has no z and no flag.

    With the default window of 8 a point can reach at most ``sqrt(7)`` inside its own
    window, so the flag cannot fire at the default threshold of 3; ``z_roll`` still feeds
    the severity score.
    """
    lo, hi = centred_frame(window)
    w = Window.partitionBy(*key).orderBy("week_start").rowsBetween(lo, hi)
    mean = F.avg(F.col(value)).over(w)
    sd = F.stddev_pop(F.col(value)).over(w)
    z = F.try_divide(F.col(value) - mean, F.when(sd > 0, sd))
    return dense.withColumn("z_roll", z).withColumn("is_anom_roll", flag_above(F.col("z_roll"), z_thresh))


def residual_zscore(df: DataFrame, resid: str = "resid", key: Sequence[str] = SERIES_KEY,
                    z_thresh: float = 3.0, out_z: str = "z", out_flag: str = "is_anom_stl") -> DataFrame:
    """Whole-series population z-score of a residual column, ignoring nulls; flags
    ``abs(z) > z_thresh``.  A constant residual has no z and no flag."""
    w = Window.partitionBy(*key)
    mean = F.avg(resid).over(w)
    sd = F.stddev_pop(resid).over(w)
    z = F.try_divide(F.col(resid) - mean, F.when(sd > 0, sd))
    return df.withColumn(out_z, z).withColumn(out_flag, flag_above(F.col(out_z), z_thresh))


def mean_residual(dense: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Residual of each week against its series' mean count (the exact intercept-only fit)."""
    return dense.withColumn("resid", F.col("count") - F.avg("count").over(Window.partitionBy(*key)))
