"""Series preparation: sparse weekly counts, gap filling, seasonal design, eligibility.

A series is the exact key tuple (case, spaces and Unicode matter).  All operators here are
built-in Spark expressions: one partial/final aggregate for the counts and one window
exchange on the series key for everything that needs week order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.weeks import week_start
from countwatch.operators.batches import BATCH, in_batches


def series_window(key: Sequence[str] = SERIES_KEY, order: str = "week_start") -> Window:
    return Window.partitionBy(*key).orderBy(order)


def bucket_weeks(events: DataFrame, time_col: str = "insight_date_time", week_day: str = "TUE") -> DataFrame:
    """Add ``week_start``: the week day on or before each event's calendar date."""
    return events.withColumn("week_start", week_start(time_col, week_day))


def weekly_counts(events: DataFrame, key: Sequence[str] = SERIES_KEY,
                  time_col: str = "insight_date_time", week_day: str = "TUE") -> DataFrame:
    """Events per series and week, for weeks with events.

    Rows missing a key part or the time drop out; repeated deliveries each count.  The
    count is a partial (map-side) then final aggregate, so a hot key that holds a large
    share of all events is reduced to one row per week before any shuffle.
    """
    key = list(key)
    cond = F.col(time_col).isNotNull()
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return (
        events.select(*key, time_col).where(cond)
        .groupBy(*key, week_start(time_col, week_day).alias("week_start"))
        .agg(F.count(F.lit(1)).alias("count"))
    )


def fill_gaps(counts: DataFrame, key: Sequence[str] = SERIES_KEY, step_days: int = 7,
              partitions: int | None = None) -> DataFrame:
    """Zero-fill each series between its own first and last week.

    The grid runs from the series' earliest week in ``step_days`` steps up to its latest
    week.  Weeks that are kept but fall off the grid (a feed dating a week on the wrong
    weekday) are emitted as they are.  Each sparse row expands into itself plus the grid
    weeks before the next sparse row, so filling needs only the window exchange on the key
    and no join; every series' first and last counts are therefore its own.

    ``partitions`` places the sparse rows by series key into exactly that many partitions
    before the window.  Per-series model fits that follow reuse this placement with no
    further exchange, and because the count is the caller's, adaptive execution does not
    coalesce it: fits cost CPU out of proportion to their bytes, so byte-sized partitions
    would leave most cores idle.
    """
    key = list(key)
    if partitions:
        counts = counts.repartition(partitions, *key)
    w = series_window(key)
    first = F.min("week_start").over(Window.partitionBy(*key))
    nxt = F.lead("week_start").over(w)
    staged = counts.select(*key, "week_start", "count", first.alias("_f"), nxt.alias("_n"))
    d = F.datediff("week_start", "_f")
    k1 = F.floor(d / step_days) + 1
    k2 = F.floor((F.datediff("_n", "_f") - 1) / step_days)
    gap = F.when(F.col("_n").isNotNull() & (k1 <= k2),
                 F.transform(F.sequence(k1.cast("int"), k2.cast("int")),
                             lambda k: F.struct(F.date_add(F.col("_f"), k * step_days).alias("w"),
                                                F.lit(0).cast("long").alias("c"))))
    own = F.array(F.struct(F.col("week_start").alias("w"), F.col("count").cast("long").alias("c")))
    rows = F.explode(F.when(gap.isNull(), own).otherwise(F.concat(own, gap))).alias("_r")
    return staged.select(*key, rows).select(*key, F.col("_r.w").alias("week_start"), F.col("_r.c").alias("count"))


def fill_to(dense: DataFrame, last_week: str, key: Sequence[str] = SERIES_KEY, step_days: int = 7) -> DataFrame:
    """Continue gap-free series with zero weeks up to the date in the column ``last_week``.

    Adds ``is_silent``, true for these weeks, and drops ``last_week``."""
    key = list(key)
    is_last = F.col("week_start") == F.max("week_start").over(Window.partitionBy(*key))
    until = F.when(is_last, F.greatest(F.col(last_week), F.col("week_start"))).otherwise(F.col("week_start"))
    return dense.select(*key, "week_start", "count", until.alias("_until")).select(
        *key, "count", F.posexplode(F.sequence("week_start", "_until", F.expr(f"INTERVAL {step_days} DAYS"))).alias("_n", "week_start")
    ).select(*key, "week_start", F.when(F.col("_n") == 0, F.col("count")).otherwise(0).alias("count"), (F.col("_n") > 0).alias("is_silent"))


def weekly_series(events: DataFrame, key: Sequence[str] = SERIES_KEY,
                  time_col: str = "insight_date_time", week_day: str = "TUE",
                  partitions: int | None = None, batches: bool = False) -> DataFrame:
    """Gap-free weekly count series from raw events: ``weekly_counts`` then ``fill_gaps``.

    With ``batches`` the series are placed, and their batch named, for fits of many series at a time."""
    return _filled(weekly_counts(events, key, time_col, week_day), key, partitions, batches)


def _filled(counts: DataFrame, key: Sequence[str], partitions: int | None, batches: bool) -> DataFrame:
    if batches:
        return fill_gaps(in_batches(counts, key, partitions), [BATCH, *key])
    return fill_gaps(counts, key, partitions=partitions)


def seasonal_features(dense: DataFrame, key: Sequence[str] = SERIES_KEY, fourier_k: int = 1,
                      period: float = 52.0) -> DataFrame:
    """Add the design row: ``t`` from 0 at the series' first week, ``sin_k``/``cos_k`` yearly
    Fourier pairs and ``trend = t/period``.  The phase follows the series start."""
    t = F.row_number().over(series_window(key)) - 1
    out = dense.withColumn("t", t.cast("int"))
    for k in range(1, fourier_k + 1):
        ang = F.lit(2.0 * math.pi * k) * F.col("t") / F.lit(period)
        out = out.withColumn(f"sin_{k}", F.sin(ang)).withColumn(f"cos_{k}", F.cos(ang))
    return out.withColumn("trend", F.col("t") / F.lit(period))


def design_columns(fourier_k: int = 1) -> list[str]:
    cols = []
    for k in range(1, fourier_k + 1):
        cols += [f"sin_{k}", f"cos_{k}"]
    return cols + ["trend"]


def series_sizes(dense: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: number of weeks, non-zero weeks and total count."""
    return dense.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_weeks"),
        F.count_if(F.col("count") > 0).alias("nonzero_weeks"),
        F.sum("count").alias("total"),
    )


def eligible_series(dense: DataFrame, key: Sequence[str] = SERIES_KEY, min_nonzero_weeks: int = 4) -> DataFrame:
    """Series with at least ``min_nonzero_weeks`` weeks of non-zero count."""
    return (series_sizes(dense, key).where(F.col("nonzero_weeks") >= min_nonzero_weeks)
            .select(*key, "nonzero_weeks", "n_weeks"))


def latest_counts(feed: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Resolve restatements of a loaded weekly-count feed: per series and week keep the row
    with the latest ``loaded_at``; among ties the largest count (null below any number).

    ``max_by`` over a struct ordering is a plain aggregate with map-side partial results,
    so many loads of one hot series-week never gather in a single task.
    """
    key = list(key)
    order = F.struct(F.col("loaded_at"), F.col("count").isNotNull(), F.col("count"))
    best = F.max_by(F.struct("count", "loaded_at"), order)
    return (feed.groupBy(*key, "week_start").agg(best.alias("_b"))
            .select(*key, "week_start", F.col("_b.count").alias("count"), F.col("_b.loaded_at").alias("loaded_at")))


def weekly_series_from_counts(feed: DataFrame, key: Sequence[str] = SERIES_KEY,
                              partitions: int | None = None, batches: bool = False) -> DataFrame:
    """Gap-free weekly series from a loaded weekly-count feed: latest load wins, null kept
    counts drop out, then the series are zero-filled on the grid of their first week."""
    kept = latest_counts(feed, key).where(F.col("count").isNotNull()).drop("loaded_at")
    return _filled(kept, key, partitions, batches)
