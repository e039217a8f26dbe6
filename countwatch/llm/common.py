"""Helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.session import ensure_checkpoint_dir, scratch_path, ship_package

#: A word as Java's and Python's regular expressions state it: a run without ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def ready(spark: SparkSession) -> None:
    """Make the shared scratch folder and this package available to tasks."""
    ensure_checkpoint_dir(spark)
    ship_package(spark)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


#: Spark's setting by which a query's shuffle files go when it ends, instead of when the driver collects its garbage.
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a result to the shared scratch folder once and read it back, which cuts its lineage.

    The shuffle files behind it are freed, so the steps of a long job do not add up on disk.
    """
    path, conf = scratch_path(df.sparkSession, name), df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, "false")
    conf.set(_FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        conf.set(_FREE_SHUFFLES, before)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(id_col, parts: int):
    """Whether an id's CRC-32 leaves 2 when divided by `parts`; false for null."""
    return F.coalesce(F.crc32(id_col.cast("string").cast("binary")) % parts == 2, F.lit(False))


#: Bits of the filters that `key_bits` makes: 8 MB, whatever the number of keys.
FILTER_BITS = 26


def filter_place(column: str):
    """Where a key has its bit in a filter."""
    return F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(1 << FILTER_BITS))


def key_bits(places: DataFrame):
    """Broadcast a bit map of the places (column place, 0 to 2^FILTER_BITS - 1) that occur.

    Its size is fixed.  More keys only make it let through more rows that a join then removes.
    """
    bit = F.bitmap_bit_position(F.pmod("place", F.lit(1 << 15)) + 1).alias("bit")
    blocks = places.select(F.shiftright("place", 15).alias("block"), bit).groupBy("block").agg(F.bitmap_construct_agg("bit").alias("bits"))
    bits = np.zeros((1 << FILTER_BITS) // 8, np.uint8)
    for block, found in blocks.toLocalIterator():
        bits[block * 4096:(block + 1) * 4096] = np.frombuffer(found, np.uint8)
    return places.sparkSession.sparkContext.broadcast(bits)


def is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether the bits at these places are set."""
    return bits[at >> 3] >> (at & 7) & 1 > 0


def only_likely(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """The rows of `df` whose `column` is probably among the keys, and all those where it is.

    Tested by a hashed bit map of fixed size, so a join that follows shuffles few other rows.
    """
    shared = key_bits(keys.select(filter_place(key).alias("place")))

    @F.pandas_udf("boolean")
    def likely(at: pd.Series) -> pd.Series:
        return pd.Series(is_set(shared.value, at.to_numpy()))

    return df.where(likely(filter_place(column)))


def utf8(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Texts as UTF-8 bytes, null as the empty text."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def groups(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[Iterator[pa.RecordBatch]]:
    """Split batches that are sorted by `keys` into one stream of batches for each key.

    A group that spans batches is handed on piece by piece, so its size does not bound memory.
    Each stream must be read before the next is asked for; what is left of it is skipped.
    """
    pieces = _pieces(batches, keys)
    held = next(pieces, None)
    while held is not None:
        key = held[0]

        def stream(key=key):
            nonlocal held
            while held is not None and held[0] == key:
                piece = held[1]
                held = next(pieces, None)
                yield piece

        group = stream()
        yield group
        for _ in group:
            pass


def _pieces(batches, keys):
    for batch in batches:
        columns = [batch.column(k).to_pylist() for k in keys]
        first = 0
        for i in range(1, batch.num_rows + 1):
            if i == batch.num_rows or any(c[i] != c[first] for c in columns):
                yield tuple(c[first] for c in columns), batch.slice(first, i - first)
                first = i


def map_batches(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """`mapInArrow` where `make()` builds the batch function once in each task."""

    def run(batches):
        work = make()
        for batch in batches:
            if batch.num_rows:
                yield from work(batch)

    return df.mapInArrow(run, schema)


def rank_from(df: DataFrame, group: str, order: list[str], amount: str, out: str, buckets: int = 1024) -> DataFrame:
    """Add `out`: the sum of `amount` over the rows of the same group that come before this one.

    Rows are ordered by a hash of the `order` columns, then by those columns.  The hash also deals
    each group into `buckets` ranges, so a group with most of the rows is summed by many tasks.
    """
    from pyspark.sql import Window

    df = df.withColumn("_hash", F.xxhash64(*order)).withColumn(
        "_bucket", F.shiftright("_hash", 32) + F.lit(1 << 31)).withColumn(
        "_bucket", F.floor(F.col("_bucket") * buckets / F.lit(1 << 32)).cast("int"))
    totals = df.groupBy(group, "_bucket").agg(F.sum(amount).alias("_total"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        F.col(group).alias("_group"), F.col("_bucket").alias("_b"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    within = (Window.partitionBy(group, "_bucket").orderBy("_hash", *order)
              .rowsBetween(Window.unboundedPreceding, -1))
    return (
        df.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0)))
        .join(totals, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(out, F.col("_before") + F.col("_within"))
        .drop("_hash", "_bucket", "_group", "_b", "_before", "_within")
    )


def highest_levels(table: DataFrame, amount: str, size, most: int) -> DataFrame:
    """The rows of `table` with the largest `amount`, as many as fit `most` when each takes `size`.

    Rows are taken by whole steps of a quarter power of two, counted in one distributed aggregate.
    """
    level = F.floor(F.log2(amount) * 4).cast("int")
    held, least = 0, 1 << 30
    steps = table.where(F.col(amount) > 0).groupBy(level.alias("level")).agg(F.sum(size).alias("size"))
    for row in steps.orderBy(F.col("level").desc()).collect():  # under 256 rows
        held += row["size"]
        if held > most:
            break
        least = row["level"]
    return table.where((F.col(amount) > 0) & (level >= least))
