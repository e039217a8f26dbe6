"""Writers for result tables: flags addressable by insight type and series, and headed
CSV reports with arrays as JSON text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Line breaks inside text are kept as they are, so only "\n" ends a row.
CSV_OPTIONS = {"header": "true", "escape": '"', "quoteAll": "false", "multiLine": "true", "lineSep": "\n",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_partitioned(df: DataFrame, column: str, out_dir: str) -> None:
    """Write with one folder for each value of a text column; a rerun replaces the table.

    A folder name can't be empty, so empty values, and those that begin with ``_``, get a ``_`` in front.
    """
    marked = F.when(F.col(column).rlike("^(_|$)"), F.concat(F.lit("_"), column)).otherwise(F.col(column))
    df.withColumn(column, marked).write.mode("overwrite").partitionBy(column).parquet(out_dir)


def read_partitioned(spark: SparkSession, column: str, out_dir: str, schema: T.StructType | None = None) -> DataFrame:
    """Read such a table back with the column's values as they were written.

    A filter on the column reads only the folders that match.
    """
    fields = (schema or spark.read.parquet(out_dir).schema).fields
    # As text, so that names like 007 don't become numbers.
    kept = T.StructType([T.StructField(f.name, T.StringType() if f.name == column else f.dataType) for f in fields])
    return spark.read.schema(kept).parquet(out_dir).withColumn(column, F.regexp_replace(column, "^_", ""))


def write_flags(flags: DataFrame, out_dir: str, partitions: int | None = None) -> None:
    """Write result rows partitioned by ``insight_type``; within each partition the rows are
    range-partitioned and sorted by ``target_key``, so each file covers one key range and a
    series filter skips the other files by their Parquet statistics.  A rerun replaces the
    table."""
    n = partitions or max(1, flags.sparkSession.sparkContext.defaultParallelism)
    placed = flags.repartitionByRange(n, "insight_type", "target_key").sortWithinPartitions("insight_type", "target_key")
    write_partitioned(placed, "insight_type", out_dir)


def read_flags(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    """Read a flags table back with its schema."""
    return read_partitioned(spark, "insight_type", out_dir, schema).select(*schema.fieldNames())


def to_text_columns(df: DataFrame) -> DataFrame:
    """Arrays and structs become JSON text so that the table can be written as CSV."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_csv(df: DataFrame, out_dir: str) -> None:
    """Headed CSV; a rerun replaces it.  Text with line breaks, quotes or commas is quoted, null is an empty
    cell and empty text a pair of quotes."""
    to_text_columns(df).write.mode("overwrite").options(**CSV_OPTIONS).csv(out_dir)


def write_run_folder(diagnostics: DataFrame, flags: DataFrame, folder: str) -> None:
    """Store a run's diagnostics and result rows as headed CSV below one folder; a rerun replaces them.

    A run without failed series has no error columns.
    """
    folder = folder.rstrip("/")
    errors = [c for c in ("error", "traceback") if c in diagnostics.columns]
    if errors and diagnostics.where(F.coalesce(*errors).isNotNull()).isEmpty():
        diagnostics = diagnostics.drop(*errors)
    write_csv(diagnostics, f"{folder}/diagnostics")
    write_csv(flags, f"{folder}/flags")


def read_csv(spark: SparkSession, out_dir: str, schema: T.StructType) -> DataFrame:
    return csv_reader(spark).schema(schema).csv(out_dir)


def csv_reader(spark: SparkSession):
    """Reads headed CSV files with null and empty text apart."""
    # The reader turns empty cells into this marker and marked cells into null.  No file can hold it.
    return spark.read.options(**CSV_OPTIONS).option("nullValue", uuid.uuid4().hex)


def text_schema(schema: T.StructType) -> T.StructType:
    """The schema of a table after ``to_text_columns``."""
    return T.StructType([
        T.StructField(f.name, T.StringType() if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))
                      else f.dataType, True) for f in schema.fields])
