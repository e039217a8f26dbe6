"""Attaching a one-row result (an aggregate without grouping) to other rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Append the columns of ``one_row`` to every row of ``df``.

    ``one_row`` must be an aggregate without grouping, so it holds exactly one row.  That
    row is broadcast and matched on a constant key: an equi-join against a single build
    row, with a size bound that holds however large ``df`` grows."""
    key = "_attach_key"
    return (df.withColumn(key, F.lit(1))
            .join(F.broadcast(one_row.withColumn(key, F.lit(1))), key, "inner").drop(key))
