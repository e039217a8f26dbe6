"""Incremental detection: refit only the series whose weekly counts changed since the last
run, and keep the stored fits of all others.

Every fit of a series depends on that series' own weeks only (the isolation trees are
seeded by the key), so rescoring the changed series and reusing the rest gives exactly
the flags and diagnostics of a full rerun.  A series is unchanged when its fingerprint
(number of weeks and an order-independent sum of 64-bit hashes of its week-count pairs)
matches the stored one.  Fits, fingerprints, flags and diagnostics of a run are stored
together under its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch import SERIES_KEY
from countwatch.sources.sinks import read_partitioned
from countwatch.plans.detection import DetectionConfig, diagnostics_from, fit_all, flags_from_fits, write_run


def fingerprints(dense: DataFrame, key: Sequence[str] = SERIES_KEY) -> DataFrame:
    """Per series: weeks and a sum of hashes of (week, count), as 128 bits in two sums."""
    key = list(key)
    h1 = F.xxhash64(F.col("week_start"), F.col("count"))
    h2 = F.xxhash64(F.lit(7), F.col("week_start"), F.col("count"))
    return dense.groupBy(*key).agg(F.count(F.lit(1)).alias("n_weeks"), F.sum(h1.cast("decimal(38,0)")).alias("fp1"),
                                   F.sum(h2.cast("decimal(38,0)")).alias("fp2"))


def run_folder_parts(out_dir: str) -> dict:
    out = out_dir.rstrip("/")
    return {"fits": f"{out}/fits", "fingerprints": f"{out}/fingerprints"}


def _store_series(dense: DataFrame, out_dir: str) -> DataFrame:
    """The series as written to the run folder.  They feed both the fingerprints and the fits, so
    that their source is read once."""
    path = f"{out_dir.rstrip('/')}/series"
    dense.write.mode("overwrite").parquet(path)
    return dense.sparkSession.read.parquet(path)


def full_run(dense: DataFrame, out_dir: str, key: Sequence[str] = SERIES_KEY,
             cfg: DetectionConfig = DetectionConfig()) -> tuple[DataFrame, DataFrame]:
    """Fit every series and store fits, fingerprints, flags and diagnostics."""
    spark = dense.sparkSession
    parts = run_folder_parts(out_dir)
    dense = _store_series(dense, out_dir)
    fingerprints(dense, key).withColumn("config", F.lit(repr(cfg))).write.mode("overwrite").parquet(parts["fingerprints"])
    fit_all(dense, key, cfg).write.mode("overwrite").parquet(parts["fits"])
    fits = spark.read.parquet(parts["fits"])
    flags = flags_from_fits(fits, key, cfg)
    write_run(flags, diagnostics_from(fits, key, cfg), out_dir)
    return _read(spark, out_dir, key[0])


def incremental_run(dense: DataFrame, previous_dir: str, out_dir: str, key: Sequence[str] = SERIES_KEY,
                    cfg: DetectionConfig = DetectionConfig()) -> tuple[DataFrame, DataFrame]:
    """Refit the series whose fingerprint changed or that are new (all, if the configuration changed) and store a complete
    run under ``out_dir``, reusing the fits of ``previous_dir`` for the others."""
    key = list(key)
    spark = dense.sparkSession
    prev, cur = run_folder_parts(previous_dir), run_folder_parts(out_dir)
    dense = _store_series(dense, out_dir)
    new_fp = fingerprints(dense, key).withColumn("config", F.lit(repr(cfg)))
    new_fp.write.mode("overwrite").parquet(cur["fingerprints"])
    new_fp = spark.read.parquet(cur["fingerprints"])
    old_fp = spark.read.parquet(prev["fingerprints"])
    same = new_fp.join(old_fp, [*key, "n_weeks", "fp1", "fp2", "config"], "left_semi").select(*key)
    changed = new_fp.select(*key).join(same, key, "left_anti")
    refit = fit_all(dense.join(changed, key, "left_semi"), key, cfg)
    kept = spark.read.parquet(prev["fits"]).join(same, key, "left_semi")
    kept.unionByName(refit).write.mode("overwrite").parquet(cur["fits"])
    fits = spark.read.parquet(cur["fits"])
    flags = flags_from_fits(fits, key, cfg)
    write_run(flags, diagnostics_from(fits, key, cfg), out_dir)
    return _read(spark, out_dir, key[0])


def _read(spark: SparkSession, out_dir: str, column: str) -> tuple[DataFrame, DataFrame]:
    out = out_dir.rstrip("/")
    return read_partitioned(spark, column, f"{out}/flags"), spark.read.parquet(f"{out}/diagnostics")
