"""Reproducible global shuffle of rows into shards by a keyed permutation of row numbers."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import read_table, ready, stored
from countwatch.llm.words import mix

_ROUNDS = 6


def permute(index: np.ndarray, total: int, seed: int = 0) -> np.ndarray:
    """The place of each row number 0 <= index < total under a pseudorandom permutation.

    A balanced Feistel network permutes the smallest even-width bit range that holds `total`;
    values beyond the range walk on along their cycle until they fall inside it.
    """
    half = max(1, (max(total - 1, 1).bit_length() + 1) // 2)
    bits, mask = np.uint64(half), np.uint64((1 << half) - 1)
    keys = mix(np.arange(1, _ROUNDS + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003 + 17))
    out = np.asarray(index).astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        x = out[walking]
        left, right = x >> bits, x & mask
        for key in keys:
            left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = left << bits | right
        walking = walking[out[walking] >= total]
    return out.astype(np.int64)


def number_rows(df: DataFrame, order: list[Column], name: str = "row_number") -> tuple[DataFrame, int]:
    """Add gapless row numbers from 0 in `order`, and return the number of rows.

    Rows are dealt into ranges of the order and numbered inside each; a table with one row per
    range holds the offsets.  The numbered rows are written to the shared scratch folder.
    """
    spark = df.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    placed = stored(df.repartitionByRange(ranges, *order).sortWithinPartitions(*order)
                    .withColumn("_at", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n"))
    offsets, total = {}, 0
    for row in sizes.orderBy("_part").collect():  # one row for each range
        offsets[row["_part"]] = total
        total += row["n"]
    if not total:
        return placed.withColumn(name, F.lit(0).cast("bigint")).drop("_at"), 0
    table = F.broadcast(spark.createDataFrame([(int(k), int(v)) for k, v in offsets.items()], "_part bigint, _offset bigint"))
    return (placed.withColumn("_part", part).join(table, "_part")
            .withColumn(name, F.col("_offset") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("_at", "_part", "_offset"), total)


def assign_shards(df: DataFrame, order: list[Column], shards: int = 24, seed: int = 7) -> DataFrame:
    """Add `shard` (0 to shards - 1) and `slot` (0, 1, ... without gaps in each shard).

    `order` must be reproducible; rows equal in it may swap places.  Shard sizes differ by at most
    one row.  The place of row number r is permute(r): its remainder by `shards` is the shard, its
    quotient the slot, so either can be worked out from the row number alone.  Columns of these two
    names in the input are replaced.
    """
    numbered, total = number_rows(df.drop("shard", "slot"), order, "_row")

    @F.pandas_udf("bigint")
    def place(rows: pd.Series) -> pd.Series:
        return pd.Series(permute(rows.to_numpy(), total, seed))

    return (numbered.withColumn("_place", place("_row"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.expr(f"_place div {shards}"))
            .drop("_row", "_place"))


def shard_documents(docs: DataFrame, shards: int = 24, seed: int = 7,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Shard and slot of every row of `docs`, with its size (UTF-8 bytes plus 8) and text checksum.

    Null texts count as empty.  Repeated rows take a slot each; null ids come first in the order of
    row numbers.  Other columns are ignored.
    """
    ready(docs.sparkSession)
    text = F.coalesce(docs[text_col], F.lit(""))
    rows = docs.select(docs[id_col].alias("doc_id"), (F.octet_length(text) + 8).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"))
    placed = assign_shards(rows, [F.col("doc_id"), F.col("text_crc32"), F.col("size")], shards, seed)
    return placed.select(
        F.col("doc_id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 24 shards of equal row counts."""
    return shard_documents(read_table(spark, tables_dir, "documents"))
