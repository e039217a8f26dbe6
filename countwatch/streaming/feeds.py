"""Structured Streaming jobs over the event and weekly-count feeds.

All jobs read Parquet files landing in a folder (oldest first), keep their progress and
state in a checkpoint folder, and write every micro-batch to a folder named by its batch
id.  A batch that is replayed after a failure overwrites its own folder, so the output
is exactly-once however often the job stops and restarts.

* ``weekly_counts``: a streaming aggregate per series and Tuesday week in update mode;
  each batch writes the new totals of the weeks it touched, and the current table is
  the latest total per week.  Late events, however late, update their week because the
  aggregate keeps its state without a watermark (its size is the number of series-weeks,
  not of events).
* ``merge_counts``: upserts each load of weekly counts into a keyed table.  Series are dealt into buckets; a
  batch merges its rows with the latest version of the buckets that they touch and leaves the others alone.
* ``quarantine``: the first usable delivery of an event (earliest ``ingested_at``) passes to the clean table
  and every other row goes to the quarantine table with its reason.  A batch finds its first deliveries
  by an aggregate and joins the clean table of earlier batches, so repeats may arrive at any time.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwatch import SERIES_KEY
from countwatch.functions.weeks import week_start
from countwatch.operators.series import latest_counts
from countwatch.schemas import INSIGHT_EVENTS, WEEKLY_COUNTS

K = list(SERIES_KEY)


def _source(spark: SparkSession, landing_dir: str, files_per_batch: int, schema: T.StructType = INSIGHT_EVENTS) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(landing_dir)


def _run(query_builder, checkpoint_dir: str, available_now: bool, timeout_s: float | None):
    q = query_builder.option("checkpointLocation", checkpoint_dir)
    q = q.trigger(availableNow=True) if available_now else q.trigger(processingTime="1 second")
    handle = q.start()
    handle.awaitTermination(timeout_s) if timeout_s else handle.awaitTermination()
    return handle


# --- weekly counts --------------------------------------------------------------------------

def weekly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                  files_per_batch: int = 1, available_now: bool = True, timeout_s: float | None = None):
    """Process every landed file not yet seen; returns the finished query handle."""
    ev = _source(spark, landing_dir, files_per_batch)
    usable = ev.where(F.col("insight_type").isNotNull() & F.col("target_key").isNotNull()
                      & F.col("insight_date_time").isNotNull())
    counts = usable.groupBy(*K, week_start("insight_date_time").alias("week_start")).agg(
        F.count(F.lit(1)).alias("count"))
    out = out_dir.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batches/batch_id={batch_id}")

    builder = counts.writeStream.outputMode("update").foreachBatch(sink)
    return _run(builder, checkpoint_dir, available_now, timeout_s)


def read_weekly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current counts: per series and week, the total written by the latest batch."""
    schema = "insight_type string, target_key string, week_start date, count bigint, batch_id long"
    batches = spark.read.schema(schema).parquet(f"{out_dir.rstrip('/')}/batches")
    latest = batches.groupBy(*K, "week_start").agg(F.max_by("count", "batch_id").alias("count"))
    return latest.select(*K, "week_start", "count")


# --- current counts --------------------------------------------------------------------------

#: Buckets that a table's series are dealt into.  A table keeps the number that it was begun with.
BUCKETS = 64
_TABLE = T.StructType([*WEEKLY_COUNTS.fields, T.StructField("batch_id", T.LongType()), T.StructField("bucket", T.IntegerType())])


def merge_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str, files_per_batch: int = 1000,
                 available_now: bool = True, timeout_s: float | None = None):
    """Upsert every landed file of weekly counts not yet seen; returns the finished query handle.

    Per series and week the row with the latest ``loaded_at`` wins, then the larger count.  The rule does not
    depend on the order of loads, so files that arrive late or twice are merged like any others.
    """
    out = out_dir.rstrip("/")
    # An empty write makes the folder, so that the first batch finds a table without rows.
    spark.createDataFrame([], _TABLE).write.mode("append").partitionBy("batch_id", "bucket").parquet(out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        load = latest_counts(batch).withColumn("bucket", F.pmod(F.xxhash64(*K), F.lit(BUCKETS)).cast("int"))
        touched = [row["bucket"] for row in load.select("bucket").distinct().collect()]
        held = _newest(batch.sparkSession, out, batch_id).where(F.col("bucket").isin(touched))
        rows = load.select(*WEEKLY_COUNTS.names, "bucket").unionByName(held.drop("batch_id"))
        (latest_counts(rows, [*K, "bucket"]).repartition(BUCKETS, "bucket")
         .write.mode("overwrite").partitionBy("bucket").parquet(f"{out}/batch_id={batch_id}"))

    builder = _source(spark, landing_dir, files_per_batch, WEEKLY_COUNTS).writeStream.foreachBatch(sink)
    return _run(builder, checkpoint_dir, available_now, timeout_s)


def _newest(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    """Each bucket as its latest batch left it, or as it was before a batch."""
    table = spark.read.schema(_TABLE).parquet(out)
    if before is not None:
        table = table.where(F.col("batch_id") < before)
    versions = table.groupBy("bucket").agg(F.max("batch_id").alias("batch_id")).collect()  # BUCKETS rows at most
    newest = [(F.col("bucket") == v["bucket"]) & (F.col("batch_id") == v["batch_id"]) for v in versions]
    return table.where(reduce(Column.__or__, newest, F.lit(False)))


def read_current_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table that ``merge_counts`` maintains: one row per series and week."""
    return _newest(spark, out_dir.rstrip("/")).select(*WEEKLY_COUNTS.names)


# --- quarantine -------------------------------------------------------------------------------

_CLEAN = T.StructType([*INSIGHT_EVENTS.fields, T.StructField("batch_id", T.LongType())])
_QUARANTINED = T.StructType([*INSIGHT_EVENTS.fields, T.StructField("status", T.StringType()), T.StructField("batch_id", T.LongType())])


def quarantine(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
               files_per_batch: int = 1, available_now: bool = True, timeout_s: float | None = None):
    """Validate every landed file not yet seen: usable first deliveries go to the clean table, all other rows
    to the quarantine table with their reason."""
    from countwatch.plans.feeds import event_status

    out = out_dir.rstrip("/")
    for table, schema in (("clean", _CLEAN), ("quarantine", _QUARANTINED)):
        # An empty write makes the folder, so that the first batch finds a table without rows.
        spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(f"{out}/{table}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # An event that an earlier batch let through has no first delivery left.
        passed = (batch.sparkSession.read.schema(_CLEAN).parquet(f"{out}/clean").where(F.col("batch_id") < batch_id)
                  .select("event_id", F.lit(True).alias("_passed")))
        again = (F.col("status") == "ok") & F.col("_passed").isNotNull()
        checked = (event_status(batch, F.col("_at")).join(passed, "event_id", "left")
                   .withColumn("status", F.when(again, "repeat").otherwise(F.col("status")))
                   .select(*INSIGHT_EVENTS.names, "status").persist())
        for table, rows in (("clean", checked.where("status = 'ok'").drop("status")), ("quarantine", checked.where("status <> 'ok'"))):
            rows.write.mode("overwrite").parquet(f"{out}/{table}/batch_id={batch_id}")
        checked.unpersist()

    events = _source(spark, landing_dir, files_per_batch).select(
        "*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_at"))
    return _run(events.writeStream.foreachBatch(sink), checkpoint_dir, available_now, timeout_s)


def clean_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The clean table: one usable row per event, with all columns of the feed."""
    return spark.read.schema(_CLEAN).parquet(f"{out_dir.rstrip('/')}/clean").drop("batch_id")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table: all other rows with all columns and the reason in ``status``."""
    return spark.read.schema(_QUARANTINED).parquet(f"{out_dir.rstrip('/')}/quarantine").drop("batch_id")


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row of both tables: event id, arrival time and status."""
    columns = ["event_id", "ingested_at", "status"]
    return clean_rows(spark, out_dir).withColumn("status", F.lit("ok")).select(columns).unionByName(
        quarantined_rows(spark, out_dir).select(columns))
