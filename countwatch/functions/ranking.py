"""Distributed row numbering over a total order.

``row_number()`` over a window without a partition runs in one task.  For rankings of
every series (which grow with the data) the rows are instead range-partitioned by the
order, each partition numbers its own rows, and a one-row-per-partition table of
partition sizes supplies the offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` (which must be a total order) without a
    single-task window.  The sorted rows are checkpointed to the shared folder so both
    passes see the same partitioning."""
    from countwatch.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    placed = df.orderBy(*order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    sizes = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy("_part").orderBy(*order))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("int"))
            .drop("_part", "_offset"))
