"""Bands, severity and votes as column expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DETECTOR_FLAGS = ("is_anom_nb2", "is_anom_pois", "is_anom_stl", "is_anom_prophet", "is_anom_iforest", "is_anom_roll")


def band_width(q_low: Column, q_high: Column, min_width: float = 0.5) -> Column:
    """``max(q_high - q_low, min_width)``."""
    return F.greatest(q_high.cast("double") - q_low.cast("double"), F.lit(float(min_width)))


def recentred_band(mu: Column, q_low: Column, q_high: Column, min_width: float = 0.5,
                   recenter: bool = True) -> tuple[Column, Column]:
    """Prediction band for flagging.  By default it is re-centred on the mean with the
    quantile width (floored at ``min_width``), so it can fall below zero; with
    ``recenter=False`` the quantiles themselves are the band."""
    if not recenter:
        return q_low.cast("double"), q_high.cast("double")
    width = band_width(q_low, q_high, min_width)
    return mu - width / 2.0, mu + width / 2.0


def outside(y: Column, low: Column, high: Column) -> Column:
    """``y`` strictly outside ``[low, high]``; false when a bound is missing."""
    return F.coalesce((y < low) | (y > high), F.lit(False))


def norm_dist(y: Column, mu: Column, low: Column, high: Column, min_width: float = 0.5) -> Column:
    """``abs(y - mu) / width`` with the band's width (at least ``min_width``)."""
    return F.try_divide(F.abs(y - mu), F.greatest(high - low, F.lit(float(min_width))))


def null_as_zero(c: Column) -> Column:
    return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))


def vote_count(flags: Sequence[Column | str] = DETECTOR_FLAGS) -> Column:
    """Unweighted number of true flags; a null flag (absent detector) casts no vote."""
    total = F.lit(0).cast("long")
    for f in flags:
        c = F.col(f) if isinstance(f, str) else f
        total = total + F.coalesce(c, F.lit(False)).cast("long")
    return total
