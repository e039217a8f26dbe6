"""Detection over other event sources: shipments per supplier, orders per priority and
nation, and the shared event table per event type and user.

Each source is mapped onto the series-key and event-time columns by name; numeric keys
become text so that every source has the same string series key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch.functions.scoring import norm_dist, recentred_band
from countwatch.operators import regression as R
from countwatch.operators import series as S
from countwatch.operators import windows as W
from countwatch.session import fit_partitions
from countwatch.sources.readers import read_table

SHIP_KEY = ["l_returnflag", "l_suppkey"]
ORDER_KEY = ["o_orderpriority", "c_nationkey"]
EVENT_KEY = ["event_type", "user_id"]


def shipment_series(spark: SparkSession, tables_dir: str, partitions: int | None = None) -> DataFrame:
    li = read_table(spark, tables_dir, "lineitem").select(
        F.col("l_returnflag").cast("string").alias("l_returnflag"),
        F.col("l_suppkey").cast("string").alias("l_suppkey"), F.col("l_shipdate").alias("ts"))
    return S.weekly_series(li, SHIP_KEY, time_col="ts", partitions=partitions)


def shipment_count_outliers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The supplier-weeks with the most unusual shipment counts: seasonal Poisson band
    distance plus absolute rolling z-score, top ``n``.

    The rolling window and the Poisson fits share one exchange on the series key, and the
    z-score rides through the fit, so the line items are read once; the top-``n`` is a
    per-partition top-k and a merge of ``n`` rows per partition."""
    dense = shipment_series(spark, tables_dir, partitions=fit_partitions(spark))
    rolled = W.rolling_zscore(dense, SHIP_KEY)
    scored = R.fitted_means(rolled, SHIP_KEY, model="poisson", carry=["z_roll"])
    lo, hi = recentred_band(F.col("mu"), F.col("q_low"), F.col("q_high"))
    d = norm_dist(F.col("count").cast("double"), F.col("mu"), lo, hi)
    sev = d + F.coalesce(F.abs(F.col("z_roll")), F.lit(0.0))
    out = scored.select(*SHIP_KEY, "week_start", "count", F.col("mu").alias("mu_pois"), sev.alias("sum_norm_dist"))
    order = [F.col("sum_norm_dist").desc(), *[F.col(k).asc() for k in SHIP_KEY], F.col("week_start").asc()]
    top = out.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *top.columns)


def order_priority_anomalies(spark: SparkSession, tables_dir: str, window: int = 8, z_thresh: float = 3.0) -> DataFrame:
    """Rolling z-scores of weekly order counts per order priority and customer nation."""
    orders = read_table(spark, tables_dir, "orders").select("o_custkey", "o_orderpriority", "o_orderdate")
    cust = read_table(spark, tables_dir, "customer").select("c_custkey", "c_nationkey")
    ev = orders.join(cust, orders.o_custkey == cust.c_custkey, "inner").select(
        F.col("o_orderpriority").cast("string").alias("o_orderpriority"),
        F.col("c_nationkey").cast("string").alias("c_nationkey"), F.col("o_orderdate").alias("ts"))
    dense = S.weekly_series(ev, ORDER_KEY, time_col="ts")
    return W.rolling_zscore(dense, ORDER_KEY, window=window, z_thresh=z_thresh)


def shared_events_weekly(spark: SparkSession, tables_dir: str, p: int = 4) -> DataFrame:
    """Gap-free weekly series of the shared event table, with series of at most ``p``
    weeks marked ``too_short`` on every row."""
    ev = read_table(spark, tables_dir, "events").select(
        F.col("event_type").cast("string").alias("event_type"),
        F.col("user_id").cast("string").alias("user_id"), F.col("ts"))
    dense = S.weekly_series(ev, EVENT_KEY, time_col="ts")
    n = F.count(F.lit(1)).over(Window.partitionBy(*EVENT_KEY))
    return dense.withColumn("too_short", n <= p)


_WEEK = "CAST(CAST({t} AS DATE) - CAST((dayofweek(CAST({t} AS DATE)) + 5) % 7 AS INTEGER) AS DATE)"


def _dense_sql(src: str, a: str, b: str) -> str:
    return f"""
sparse AS (
  SELECT {a}, {b}, {_WEEK.format(t='ts')} AS week_start, CAST(COUNT(*) AS BIGINT) AS count
  FROM ({src}) WHERE {a} IS NOT NULL AND {b} IS NOT NULL AND ts IS NOT NULL GROUP BY 1, 2, 3
),
span AS (SELECT {a}, {b}, MIN(week_start) AS f, MAX(week_start) AS l FROM sparse GROUP BY 1, 2),
grid AS (
  SELECT {a}, {b}, CAST(f + CAST(7 * i AS INTEGER) AS DATE) AS week_start
  FROM (SELECT *, unnest(range(0, CAST(floor((l - f) / 7) AS BIGINT) + 1)) AS i FROM span)
),
dense AS (
  SELECT g.{a}, g.{b}, g.week_start, CAST(COALESCE(s.count, 0) AS BIGINT) AS count
  FROM grid g LEFT JOIN sparse s USING ({a}, {b}, week_start)
)
"""


ORDER_PRIORITY_ANOMALIES_SQL = "WITH " + _dense_sql(
    "SELECT CAST(o_orderpriority AS VARCHAR) AS o_orderpriority, CAST(c_nationkey AS VARCHAR) AS c_nationkey, "
    "o_orderdate AS ts FROM orders JOIN customer ON o_custkey = c_custkey", "o_orderpriority", "c_nationkey") + """,
w AS (
  SELECT *, AVG(count) OVER x AS m, STDDEV_POP(count) OVER x AS sd FROM dense
  WINDOW x AS (PARTITION BY o_orderpriority, c_nationkey ORDER BY week_start ROWS BETWEEN 4 PRECEDING AND 3 FOLLOWING)
)
SELECT o_orderpriority, c_nationkey, week_start, count, CASE WHEN sd > 0 THEN (count - m) / sd END AS z_roll,
       COALESCE(ABS(CASE WHEN sd > 0 THEN (count - m) / sd END) > 3, false) AS is_anom_roll
FROM w
"""

SHARED_EVENTS_WEEKLY_SQL = "WITH " + _dense_sql(
    "SELECT CAST(event_type AS VARCHAR) AS event_type, CAST(user_id AS VARCHAR) AS user_id, ts FROM events",
    "event_type", "user_id") + """
SELECT event_type, user_id, week_start, count,
       COUNT(*) OVER (PARTITION BY event_type, user_id) <= 4 AS too_short
FROM dense
"""
