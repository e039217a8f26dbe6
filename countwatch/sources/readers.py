"""Typed readers for the detection inputs and the stored results of earlier runs."""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from countwatch import SERIES_KEY
from countwatch.schemas import TABLES
from countwatch.sources.sinks import csv_reader


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its fixed schema; other tables as stored."""
    path = table_path(tables_dir, name)
    schema = TABLES.get(name)
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)


def read_events(spark: SparkSession, path: str, fmt: str = "parquet",
                key=SERIES_KEY, time_col: str = "insight_date_time") -> DataFrame:
    """The event feed with an explicit schema, keeping only the series key and event time.

    Strings are kept byte for byte and timestamps stay zone-free.  ``fmt="csv"`` reads a
    headed CSV with the same schema.
    """
    from countwatch.schemas import INSIGHT_EVENTS

    reader = spark.read.schema(INSIGHT_EVENTS)
    if fmt == "csv":
        df = reader.option("header", True).option("multiLine", True).option("escape", '"').csv(path)
    else:
        df = reader.format(fmt).load(path)
    return df.select(*key, time_col)


def read_weekly_counts(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The pre-aggregated weekly-count feed with an explicit schema; ``loaded_at`` dropped."""
    from countwatch.schemas import WEEKLY_COUNTS

    reader = spark.read.schema(WEEKLY_COUNTS)
    if fmt == "csv":
        reader = reader.option("header", True)
    return reader.format(fmt).load(path).select(*SERIES_KEY, "week_start", "count")


def read_results(flag_results: DataFrame) -> DataFrame:
    """Stored result rows as the reports' input: every row kept, with the file it came from."""
    return flag_results.select(
        *SERIES_KEY, "week_start", "count", "consensus_count", "sum_norm_dist",
        "ensemble_is_anom", "source_file",
    )


def _file_name():
    """The scanned file's name as stored on disk (the metadata column is URL-encoded)."""
    return F.url_decode(F.regexp_replace(F.col("_metadata.file_name"), r"\+", "%2B"))


def _layouts(files: DataFrame) -> dict[str, list[str]]:
    """Paths of text files by their header line."""
    # A file's first line lies in its first block, before the other lines of its task.
    found: dict[str, list[str]] = {}
    rows = (files.where("_metadata.file_block_start = 0")
            .select("value", F.col("_metadata.file_path").alias("path"), F.monotonically_increasing_id().alias("at"))
            .groupBy("path").agg(F.min_by("value", "at").alias("header")))
    for row in rows.toLocalIterator():  # one row for each file, as in Spark's own listing
        # A plain path, in which characters that mean a pattern stand for themselves.
        path = re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(row["path"]))
        found.setdefault(row["header"], []).append(path)
    return found


def _columns(header: str) -> T.StructType:
    """The text columns that a header line names; unnamed and repeated ones are numbered."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header]), [])):
        taken = not name or name.lower() in map(str.lower, names)
        names.append(f"{name}_c{i}" if taken else name)
    return T.StructType([T.StructField(name, T.StringType()) for name in names])


def read_text_tables(spark: SparkSession, folder: str, schema: T.StructType, pattern: str | None = None,
                     others: bool = False) -> DataFrame:
    """All headed CSV files below a folder as one table with fixed types, and the name of each row's file.

    Files of different runs have different columns.  Those with the same header are scanned together and
    columns are taken by name: null where a file lacks one, arrays parsed from JSON text, and null for a value
    that isn't of its type.  `others` keeps columns that the schema doesn't name, as text.  Repeated rows are kept,
    and text comes back as it was written.  `pattern` limits the file names; unreadable files are skipped.
    """
    options = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "true"}
    files = spark.read.options(**options, **({"pathGlobFilter": pattern} if pattern else {}))
    table = spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("source_file", T.StringType())]))
    for header, paths in _layouts(files.text(folder)).items():
        rows = csv_reader(spark).options(**options).schema(_columns(header)).csv(paths)
        columns = [_typed(rows, f).alias(f.name) for f in schema.fields]
        if others:
            columns += [rows[f"`{c}`"] for c in rows.columns if c not in schema.names]
        table = table.unionByName(rows.select(*columns, _file_name().alias("source_file")), allowMissingColumns=True)
    return table


def _typed(rows: DataFrame, field: T.StructField):
    if field.name not in rows.columns:
        return F.lit(None).cast(field.dataType)
    text = rows[f"`{field.name}`"]
    if isinstance(field.dataType, T.ArrayType):
        return F.from_json(text, field.dataType)
    return text if isinstance(field.dataType, T.StringType) else text.try_cast(field.dataType)


def read_result_files(spark: SparkSession, outdir: str, fmt: str = "csv") -> DataFrame:
    """Load every ``flags_*_multi`` result file of a run folder, of any layout, with each row's file name."""
    from countwatch.schemas import FLAG_RESULTS

    schema = T.StructType([f for f in FLAG_RESULTS.fields if f.name != "source_file"])
    if fmt == "csv":
        return read_text_tables(spark, outdir, schema, "flags_*_multi*")
    files = (spark.read.option("pathGlobFilter", "flags_*_multi*").option("ignoreCorruptFiles", True)
             .option("recursiveFileLookup", True))
    return files.schema(schema).format(fmt).load(outdir).withColumn("source_file", _file_name())


def read_run_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Diagnostics and result rows of a run folder written by ``write_run_folder``, with fixed types.

    Runs in which no series failed have no error columns; these are null then.
    """
    from countwatch.schemas import FLAG_RESULTS, RUN_DIAGNOSTICS

    folder = folder.rstrip("/")
    return (read_text_tables(spark, f"{folder}/diagnostics", RUN_DIAGNOSTICS).drop("source_file"),
            read_text_tables(spark, f"{folder}/flags", T.StructType(FLAG_RESULTS.fields[:-1])))
