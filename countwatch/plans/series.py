"""Series-preparation jobs over the event and weekly-count feeds.

Each job takes a Spark session and the folder holding the tables, and returns a lazy
DataFrame.  The constants ending in ``_SQL`` state the same results in plain SQL over
views named after the tables; the test suite compares the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.rows import attach_row
from countwatch.functions.weeks import week_start
from countwatch.operators import series as S
from countwatch.operators import windows as W
from countwatch.sources.readers import read_events as _read_events_file
from countwatch.sources.readers import read_table, table_path

K = list(SERIES_KEY)

# --- SQL statements of the same results (views named after the tables) -------------------

# Tuesday on or before a date, in SQL: dayofweek counts Sunday as 0, so Tuesday is 2.
EVENT_WEEKS_CTE = """
ev AS (
  SELECT insight_type, target_key, CAST(insight_date_time AS DATE) AS d
  FROM insight_events
  WHERE insight_type IS NOT NULL AND target_key IS NOT NULL AND insight_date_time IS NOT NULL
),
sparse AS (
  SELECT insight_type, target_key,
         CAST(d - CAST((dayofweek(d) + 5) % 7 AS INTEGER) AS DATE) AS week_start,
         CAST(COUNT(*) AS BIGINT) AS count
  FROM ev GROUP BY 1, 2, 3
),
span AS (
  SELECT insight_type, target_key, MIN(week_start) AS f, MAX(week_start) AS l
  FROM sparse GROUP BY 1, 2
),
grid AS (
  SELECT insight_type, target_key, CAST(f + CAST(7 * i AS INTEGER) AS DATE) AS week_start
  FROM (SELECT *, unnest(range(0, CAST(floor((l - f) / 7) AS BIGINT) + 1)) AS i FROM span)
),
dense AS (
  SELECT g.insight_type, g.target_key, g.week_start, CAST(COALESCE(s.count, 0) AS BIGINT) AS count
  FROM grid g LEFT JOIN sparse s USING (insight_type, target_key, week_start)
)
"""

WEEK_BUCKET_SQL = """
SELECT event_id, insight_date_time,
       CAST(CAST(insight_date_time AS DATE)
            - CAST((dayofweek(CAST(insight_date_time AS DATE)) + 5) % 7 AS INTEGER) AS DATE) AS week_start
FROM insight_events
"""

WEEKLY_COUNTS_SPARSE_SQL = "WITH " + EVENT_WEEKS_CTE + "SELECT * FROM sparse"

WEEKLY_SERIES_FROM_EVENTS_SQL = "WITH " + EVENT_WEEKS_CTE + "SELECT * FROM dense"

SERIES_WEEK_CALENDAR_SQL = "WITH " + EVENT_WEEKS_CTE + """,
feed AS (SELECT MAX(week_start) AS z FROM sparse),
days AS (
  SELECT insight_type, target_key, l, CAST(f + CAST(7 * i AS INTEGER) AS DATE) AS week_start
  FROM (SELECT *, unnest(range(0, CAST((z - f) / 7 AS BIGINT) + 1)) AS i FROM span, feed)
)
SELECT insight_type, target_key, week_start, CAST(COALESCE(count, 0) AS BIGINT) AS count, week_start > l AS is_silent
FROM days LEFT JOIN sparse USING (insight_type, target_key, week_start)
"""

SEASONAL_FEATURES_SQL = "WITH " + EVENT_WEEKS_CTE + """,
idx AS (
  SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY insight_type, target_key ORDER BY week_start) - 1 AS INTEGER) AS t
  FROM dense
)
SELECT insight_type, target_key, week_start, t,
       sin(2 * pi() * t / 52.0) AS sin_1, cos(2 * pi() * t / 52.0) AS cos_1, t / 52.0 AS trend
FROM idx
"""

ELIGIBLE_SERIES_SQL = "WITH " + EVENT_WEEKS_CTE + """
SELECT insight_type, target_key,
       CAST(COUNT(*) FILTER (WHERE count > 0) AS BIGINT) AS nonzero_weeks,
       CAST(COUNT(*) AS BIGINT) AS n_weeks
FROM dense GROUP BY 1, 2
HAVING COUNT(*) FILTER (WHERE count > 0) >= 4
"""

SHORT_SERIES_ERRORS_SQL = "WITH " + EVENT_WEEKS_CTE + """
SELECT insight_type, target_key, CAST(COUNT(*) AS BIGINT) AS n_weeks, 'too_short' AS error
FROM dense GROUP BY 1, 2 HAVING COUNT(*) <= 4
"""

ROLLING_ZSCORE_SQL = "WITH " + EVENT_WEEKS_CTE + """,
win AS (
  SELECT *,
    AVG(count) OVER w AS m,
    STDDEV_POP(count) OVER w AS sd
  FROM dense
  WINDOW w AS (PARTITION BY insight_type, target_key ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
)
SELECT insight_type, target_key, week_start, count,
       CASE WHEN sd > 0 THEN (count - m) / sd END AS z_roll,
       COALESCE(ABS(CASE WHEN sd > 0 THEN (count - m) / sd END) > 3, false) AS is_anom_roll
FROM win
"""

RESIDUAL_ZSCORE_SQL = "WITH " + EVENT_WEEKS_CTE + """,
r AS (
  SELECT *, count - AVG(count) OVER (PARTITION BY insight_type, target_key) AS resid FROM dense
),
z AS (
  SELECT *, AVG(resid) OVER p AS rm, STDDEV_POP(resid) OVER p AS rs
  FROM r WINDOW p AS (PARTITION BY insight_type, target_key)
)
SELECT insight_type, target_key, week_start, resid,
       CASE WHEN rs > 0 THEN (resid - rm) / rs END AS z,
       COALESCE(ABS(CASE WHEN rs > 0 THEN (resid - rm) / rs END) > 3, false) AS is_anom_stl
FROM z
"""

READ_EVENTS_SQL = "SELECT insight_type, target_key, insight_date_time FROM insight_events"

READ_WEEKLY_COUNTS_SQL = "SELECT insight_type, target_key, week_start, count FROM weekly_counts"

LATEST_COUNTS_CTE = """
ranked AS (
  SELECT *, ROW_NUMBER() OVER (
      PARTITION BY insight_type, target_key, week_start
      ORDER BY loaded_at DESC, count DESC NULLS LAST) AS rn
  FROM weekly_counts
),
kept AS (
  SELECT insight_type, target_key, week_start, count, loaded_at FROM ranked WHERE rn = 1
)
"""

WEEKLY_SERIES_FROM_COUNTS_SQL = "WITH " + LATEST_COUNTS_CTE + """,
nn AS (SELECT insight_type, target_key, week_start, count FROM kept WHERE count IS NOT NULL),
span AS (SELECT insight_type, target_key, MIN(week_start) AS f, MAX(week_start) AS l FROM nn GROUP BY 1, 2),
grid AS (
  SELECT insight_type, target_key, CAST(f + CAST(7 * i AS INTEGER) AS DATE) AS week_start
  FROM (SELECT *, unnest(range(0, CAST(floor((l - f) / 7) AS BIGINT) + 1)) AS i FROM span)
),
allw AS (SELECT insight_type, target_key, week_start FROM grid UNION SELECT insight_type, target_key, week_start FROM nn)
SELECT a.insight_type, a.target_key, a.week_start, CAST(COALESCE(n.count, 0) AS BIGINT) AS count
FROM allw a LEFT JOIN nn n USING (insight_type, target_key, week_start)
"""

MERGE_WEEKLY_COUNTS_SQL = "WITH " + LATEST_COUNTS_CTE + "SELECT * FROM kept"

# --- jobs ----------------------------------------------------------------------------------


def events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "insight_events")


def read_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series key and event time of every event row, read with the fixed schema."""
    return _read_events_file(spark, table_path(tables_dir, "insight_events"))


def read_weekly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the weekly-count feed, with the fixed schema and no load time."""
    from countwatch.sources.readers import read_weekly_counts as _rwc

    return _rwc(spark, table_path(tables_dir, "weekly_counts"))


def week_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event's Tuesday-starting week."""
    return events(spark, tables_dir).select(
        "event_id", "insight_date_time", week_start("insight_date_time").alias("week_start"))


def weekly_counts_sparse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per series and Tuesday week, only for weeks that have events."""
    return S.weekly_counts(read_events(spark, tables_dir))


def weekly_series_from_events(spark: SparkSession, tables_dir: str, partitions: int | None = None,
                              batches: bool = False) -> DataFrame:
    """Gap-free weekly count series of the event feed (``partitions``: see ``fill_gaps``, ``batches``: see ``weekly_series``)."""
    return S.weekly_series(read_events(spark, tables_dir), partitions=partitions, batches=batches)


def series_week_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly counts of every series up to the feed's last week, so that one that went silent ends in zeros."""
    from countwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    # The feed's last week and the series both derive from these counts, so the events are read once.
    counts = weekly_counts_sparse(spark, tables_dir).checkpoint(eager=True)
    last = counts.agg(F.max("week_start").alias("feed_end"))
    return S.fill_to(attach_row(S.fill_gaps(counts), last), "feed_end")


def fill_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Zero-filled weeks between each series' own first and last event week."""
    return S.fill_gaps(weekly_counts_sparse(spark, tables_dir))


def seasonal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regression design row of every series-week."""
    return (S.seasonal_features(weekly_series_from_events(spark, tables_dir))
            .select(*K, "week_start", "t", "sin_1", "cos_1", "trend"))


def eligible_series(spark: SparkSession, tables_dir: str, min_nonzero_weeks: int = 4) -> DataFrame:
    """Series with at least ``min_nonzero_weeks`` non-zero weeks."""
    return S.eligible_series(weekly_series_from_events(spark, tables_dir), min_nonzero_weeks=min_nonzero_weeks)


def short_series_errors(spark: SparkSession, tables_dir: str, p: int = 4) -> DataFrame:
    """Series with no more weeks than design columns, reported as ``too_short`` error rows."""
    sizes = S.series_sizes(weekly_series_from_events(spark, tables_dir))
    return (sizes.where(F.col("n_weeks") <= p)
            .select(*K, "n_weeks", F.lit("too_short").alias("error")))


def rolling_zscore(spark: SparkSession, tables_dir: str, window: int = 8, z_thresh: float = 3.0) -> DataFrame:
    """Centred rolling z-score of every series-week."""
    return W.rolling_zscore(weekly_series_from_events(spark, tables_dir), window=window, z_thresh=z_thresh)


def residual_zscore(spark: SparkSession, tables_dir: str, z_thresh: float = 3.0) -> DataFrame:
    """Whole-series z-score of each week's residual against its series mean."""
    dense = W.mean_residual(weekly_series_from_events(spark, tables_dir))
    return (W.residual_zscore(dense, z_thresh=z_thresh)
            .select(*K, "week_start", "resid", "z", "is_anom_stl"))


def weekly_series_from_counts(spark: SparkSession, tables_dir: str, partitions: int | None = None,
                              batches: bool = False) -> DataFrame:
    """Gap-free weekly series of the loaded weekly-count feed, latest load winning."""
    feed = read_table(spark, tables_dir, "weekly_counts")
    return S.weekly_series_from_counts(feed, partitions=partitions, batches=batches)


def profile_events(spark: SparkSession, tables_dir: str, n_series: int = 3, n_weeks: int = 5) -> DataFrame:
    """Row and series totals of the event feed, and the first sparse weeks of its first series.

    The first series are taken by key order from the distinct keys (a small top-k), then
    joined back to the sparse weekly counts.
    """
    from countwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    ev = read_events(spark, tables_dir)
    # One aggregate of every row (incomplete ones included) is written once to the shared
    # checkpoint folder; the totals and the sparse weeks both derive from it, so the events
    # are read once.
    every_week = (ev.groupBy(*K, week_start("insight_date_time").alias("week_start"),
                             F.col("insight_date_time").isNull().alias("_no_time"))
                  .agg(F.count(F.lit(1)).alias("count")).checkpoint(eager=True))
    complete = F.col("insight_type").isNotNull() & F.col("target_key").isNotNull()
    totals = every_week.agg(
        F.sum("count").alias("total_rows"),
        F.count_distinct(F.when(complete, F.struct(*K))).alias("total_series"))
    sparse = every_week.where(complete & ~F.col("_no_time")).select(*K, "week_start", "count")
    first = sparse.select(*K).distinct().orderBy(*K).limit(n_series)
    weeks = sparse.join(F.broadcast(first), K, "left_semi")
    pos = F.row_number().over(Window.partitionBy(*K).orderBy("week_start"))
    head = weeks.withColumn("position", pos.cast("int")).where(F.col("position") <= n_weeks)
    return (attach_row(head, totals)
            .select("total_rows", "total_series", *K, "position", "week_start", "count"))


PROFILE_EVENTS_SQL = "WITH " + EVENT_WEEKS_CTE + """,
tot AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS total_rows,
         CAST((SELECT COUNT(*) FROM (SELECT DISTINCT insight_type, target_key FROM insight_events
               WHERE insight_type IS NOT NULL AND target_key IS NOT NULL)) AS BIGINT) AS total_series
  FROM insight_events
),
first3 AS (SELECT DISTINCT insight_type, target_key FROM sparse ORDER BY 1, 2 LIMIT 3),
pos AS (
  SELECT s.*, CAST(ROW_NUMBER() OVER (PARTITION BY s.insight_type, s.target_key ORDER BY s.week_start) AS INTEGER) AS position
  FROM sparse s JOIN first3 f USING (insight_type, target_key)
)
SELECT total_rows, total_series, insight_type, target_key, position, week_start, count
FROM pos, tot WHERE position <= 5
"""
