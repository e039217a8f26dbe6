"""Jobs on the raw feeds: staging, validation, restatement audits, upserts and profiles.

The first delivery of each event is found by a map-side-combined aggregate and joined
back, so neither a hot series nor an event delivered very many times gathers in one
task.  The weekly-count upsert is a plain aggregate keyed by series and week whose merge
rule (latest load, then largest count) is associative and idempotent, so loads can be
merged one at a time, all at once, twice, or after a restart with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.functions.rows import attach_row
from countwatch.operators import series as S
from countwatch.schemas import INSIGHT_EVENTS
from countwatch.session import scratch_path
from countwatch.sources.readers import read_table, table_path
from countwatch.streaming import feeds as streams

K = list(SERIES_KEY)


# --- operators ------------------------------------------------------------------------------

def event_status(events: DataFrame, row_id: Column | None = None) -> DataFrame:
    """Add ``status``: ``missing_key``, ``missing_time``, ``repeat`` or ``ok``.

    Among the usable deliveries of one ``event_id`` the earliest ``ingested_at`` is ``ok``
    (exactly one of several equal ones); the rest are repeats.

    With ``row_id`` (a stable identity of each row, such as its file and row index) the
    first delivery of every event is found by a ``min`` aggregate, which combines map-side,
    and joined back on ``event_id``; the joined side has one row per event, so adaptive
    skew handling can split an event delivered millions of times across tasks.  Without
    it, deliveries are ranked by a window over ``event_id``.
    """
    usable = (F.col("insight_type").isNotNull() & F.col("target_key").isNotNull()
              & F.col("insight_date_time").isNotNull())
    missing = (F.when(F.col("insight_type").isNull() | F.col("target_key").isNull(), "missing_key")
               .when(F.col("insight_date_time").isNull(), "missing_time"))
    if row_id is None:
        w = Window.partitionBy("event_id", usable.alias("_u")).orderBy("ingested_at")
        first = F.row_number().over(w) == 1
        return events.withColumn("status", missing.when(~first, "repeat").otherwise("ok"))
    rows = events.withColumn("_rid", F.struct(F.col("ingested_at"), row_id.alias("id")))
    firsts = (rows.where(usable).groupBy("event_id").agg(F.min("_rid").alias("_first"))
              .where(F.col("event_id").isNotNull()))
    joined = rows.join(firsts, "event_id", "left")
    ok = F.coalesce(F.col("_rid") == F.col("_first"), F.lit(False))
    return joined.withColumn("status", missing.when(ok, "ok").otherwise("repeat")).drop("_rid", "_first")


def restatements(feed: DataFrame) -> DataFrame:
    """Series-weeks of a loaded weekly-count feed with at least two distinct non-null
    counts: number of loads, the first loaded and the last loaded count (ties on
    ``loaded_at`` take the larger count)."""
    nn = F.col("count").isNotNull()
    first = F.min_by(F.struct("count"), F.when(nn, F.struct(F.col("loaded_at"), -F.col("count"))))
    last = F.max_by(F.struct("count"), F.when(nn, F.struct(F.col("loaded_at"), F.col("count"))))
    agg = feed.groupBy(*K, "week_start").agg(
        F.count(F.lit(1)).alias("loads"),
        F.count_distinct("count").alias("_distinct"),
        first.alias("_first"), last.alias("_last"))
    return (agg.where(F.col("_distinct") >= 2)
            .select(*K, "week_start", "loads", F.col("_first.count").alias("first_count"),
                    F.col("_last.count").alias("last_count")))


def first_deliveries(events: DataFrame, kinds: DataFrame) -> DataFrame:
    """One cleaned row per event: its earliest usable delivery, ties by insight type, key and time.

    Spelling variants of an insight type are merged (outer spaces, letter case).  The target type is that
    of the kind whose prefix stands before the key's first hyphen, or null.  Deliveries are combined
    before the shuffle, so an event that arrives very often costs one row per task.
    """
    order = ["ingested_at", "insight_type", "target_key", "insight_date_time"]
    first = events.where(usable_event()).groupBy("event_id").agg(F.min(F.struct(*order)).alias("first"))
    prefix = F.when(F.instr("target_key", "-") > 0, F.substring_index("target_key", "-", 1))
    named = kinds.where("prefix is not null").groupBy("prefix").agg(F.min("target_type").alias("target_type"))
    return (first.select("event_id", "first.*").withColumn("prefix", prefix).join(named, "prefix", "left")
            .select("event_id", F.lower(F.trim("insight_type")).alias("insight_type"), "target_key", "target_type",
                    "insight_date_time", "ingested_at"))


def usable_event() -> Column:
    """Whether an event row has what detection needs: both key columns and a time."""
    return F.col("insight_type").isNotNull() & F.col("target_key").isNotNull() & F.col("insight_date_time").isNotNull()


def series_shares(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` series with the most usable events and their share of all usable events."""
    usable = events.where(F.col("insight_type").isNotNull() & F.col("target_key").isNotNull()
                          & F.col("insight_date_time").isNotNull())
    # Per-series counts are written once to the shared checkpoint folder; the total and the
    # ranking both derive from them, so the events are read once.
    from countwatch.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(events.sparkSession)
    per = usable.groupBy(*K).agg(F.count(F.lit(1)).alias("events")).checkpoint(eager=True)
    total = per.agg(F.sum("events").alias("_total"))
    order = [F.col("events").desc(), F.col("insight_type").asc(), F.col("target_key").asc()]
    top = per.orderBy(*order).limit(n)
    return (attach_row(top, total)
            .withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *K, "events", (F.col("events") / F.col("_total")).alias("share")))


# --- jobs -----------------------------------------------------------------------------------

def stage_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Copy the event feed into a typed Parquet table, unchanged; a rerun replaces it."""
    src = spark.read.schema(INSIGHT_EVENTS).parquet(table_path(tables_dir, "insight_events"))
    out = out_dir or scratch_path(spark, "staged-events")
    src.write.mode("overwrite").parquet(out)
    return spark.read.schema(INSIGHT_EVENTS).parquet(out)


def validate_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Status of every event row; usable first deliveries go to a clean table and the rest
    to a quarantine table (both Parquet under ``out_dir``).  Returns all statuses."""
    raw = read_table(spark, tables_dir, "insight_events")
    checked = event_status(raw, F.struct(F.col("_metadata.file_path"), F.col("_metadata.row_index")))
    out = (out_dir or scratch_path(spark, "validated-events")).rstrip("/")
    checked.write.mode("overwrite").partitionBy("status").parquet(f"{out}/all")
    stored = spark.read.parquet(f"{out}/all")
    stored.where(F.col("status") == "ok").drop("status").write.mode("overwrite").parquet(f"{out}/clean")
    stored.where(F.col("status") != "ok").write.mode("overwrite").parquet(f"{out}/quarantine")
    clean = spark.read.parquet(f"{out}/clean").select("event_id", "ingested_at", F.lit("ok").alias("status"))
    quarantine = spark.read.parquet(f"{out}/quarantine").select("event_id", "ingested_at", "status")
    return clean.unionByName(quarantine)


def clean_events(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the event feed for detection.  Under ``out_dir``, ``clean`` holds one row per event and
    ``quarantine`` all rows without a key or time, unchanged."""
    out = (out_dir or scratch_path(spark, "cleaned-events")).rstrip("/")
    events = read_table(spark, tables_dir, "insight_events")
    events.where(~usable_event()).write.mode("overwrite").parquet(f"{out}/quarantine")
    first_deliveries(events, read_table(spark, tables_dir, "target_kinds")).write.mode("overwrite").parquet(f"{out}/clean")
    return spark.read.parquet(f"{out}/clean")


def restated_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series-weeks whose count a later load changed."""
    return restatements(read_table(spark, tables_dir, "weekly_counts"))


def merge_weekly_counts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the loads of the weekly-count feed into a table of current counts and return the table.

    The feed is read as a file stream whose checkpoint, kept beside the table, records what was merged.
    A run that stopped resumes there, and the next run merges only new files.
    """
    out = (out_dir or scratch_path(spark, "current-counts")).rstrip("/")
    # A pattern, because a stream reads a folder or what a pattern matches, and a table may be a single file.
    feed = f"{tables_dir.rstrip('/')}/weekly_counts.{{parquet}}"
    streams.merge_counts(spark, feed, f"{out}/counts", f"{out}/checkpoint")
    return streams.read_current_counts(spark, f"{out}/counts")


def heavy_series(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The series with the most usable events and their share."""
    return series_shares(read_table(spark, tables_dir, "insight_events"), n)


def approx_series_cardinality(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct target keys per insight type (HyperLogLog++, relative
    standard deviation ``rsd``)."""
    ev = read_table(spark, tables_dir, "insight_events").where(
        F.col("insight_type").isNotNull() & F.col("target_key").isNotNull())
    return ev.groupBy("insight_type").agg(
        F.approx_count_distinct("target_key", rsd).cast("double").alias("series_estimate"))


def approx_count_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of weekly counts per insight type
    (Greenwald-Khanna summaries merged across partitions; rank error about 1/accuracy)."""
    dense = S.weekly_series(read_table(spark, tables_dir, "insight_events").select(*K, "insight_date_time"))
    q = F.percentile_approx("count", [0.5, 0.99], accuracy)
    return dense.groupBy("insight_type").agg(q.alias("_q")).select(
        "insight_type", F.col("_q")[0].cast("long").alias("p50"), F.col("_q")[1].cast("long").alias("p99"))


# --- SQL statements of the same results -------------------------------------------------------

VALIDATE_EVENTS_SQL = """
WITH s AS (
  SELECT event_id, ingested_at,
         (insight_type IS NOT NULL AND target_key IS NOT NULL AND insight_date_time IS NOT NULL) AS usable,
         (insight_type IS NULL OR target_key IS NULL) AS no_key,
         insight_date_time IS NULL AS no_time
  FROM insight_events
),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id, usable ORDER BY ingested_at) AS rn FROM s)
SELECT event_id, ingested_at,
       CASE WHEN no_key THEN 'missing_key' WHEN no_time THEN 'missing_time'
            WHEN rn > 1 THEN 'repeat' ELSE 'ok' END AS status
FROM r
"""

CLEAN_EVENTS_SQL = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY event_id ORDER BY ingested_at, insight_type, target_key, insight_date_time) AS rn
  FROM insight_events
  WHERE insight_type IS NOT NULL AND target_key IS NOT NULL AND insight_date_time IS NOT NULL
)
SELECT event_id, lower(trim(insight_type, ' ')) AS insight_type, target_key, k.target_type, insight_date_time, ingested_at
FROM r LEFT JOIN target_kinds k ON contains(target_key, '-') AND k.prefix = split_part(target_key, '-', 1)
WHERE rn = 1
"""

STAGE_EVENTS_SQL = """
SELECT event_id, insight_type, target_type, target_key, insight_date_time, ingested_at, source, detail
FROM insight_events
"""

RESTATED_WEEKS_SQL = """
WITH g AS (
  SELECT insight_type, target_key, week_start,
         CAST(COUNT(*) AS BIGINT) AS loads,
         COUNT(DISTINCT count) AS nd,
         arg_min(count, (loaded_at, -count)) FILTER (WHERE count IS NOT NULL) AS first_count,
         arg_max(count, (loaded_at, count)) FILTER (WHERE count IS NOT NULL) AS last_count
  FROM weekly_counts GROUP BY 1, 2, 3
)
SELECT insight_type, target_key, week_start, loads, first_count, last_count FROM g WHERE nd >= 2
"""

HEAVY_SERIES_SQL = """
WITH u AS (
  SELECT * FROM insight_events
  WHERE insight_type IS NOT NULL AND target_key IS NOT NULL AND insight_date_time IS NOT NULL
),
per AS (SELECT insight_type, target_key, CAST(COUNT(*) AS BIGINT) AS events FROM u GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY events DESC, insight_type, target_key) AS INTEGER) AS rank,
       insight_type, target_key, events, events / (SELECT COUNT(*) FROM u) AS share
FROM per ORDER BY events DESC, insight_type, target_key LIMIT 20
"""
