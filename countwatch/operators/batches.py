"""Batches of whole series, so that fits in NumPy take many series at a time.

A series belongs to one batch, chosen by a hash of its key.  Batches are dealt to a fixed number of
partitions; adaptive execution does not coalesce them, as fits cost CPU out of proportion to their bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwatch.session import fit_partitions, ship_package

BATCH = "series_batch"


def in_batches(rows: DataFrame, key: Sequence[str], partitions: int | None = None) -> DataFrame:
    """Add the column ``series_batch`` and place the rows by it, unless they have it already."""
    if BATCH in rows.columns:
        return rows
    partitions = partitions or fit_partitions(rows.sparkSession)
    return rows.withColumn(BATCH, F.pmod(F.xxhash64(*key), F.lit(8 * partitions))).repartition(partitions, BATCH)


def map_series(rows: DataFrame, key: Sequence[str], fit: Callable[[pd.DataFrame, list[slice]], pd.DataFrame],
               schema: str) -> DataFrame:
    """``fit(rows, series)`` for each batch: its rows in week order, and where each series stands in them."""
    key = list(key)
    ship_package(rows.sparkSession)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        series = pdf.groupby(key, sort=False, dropna=False).ngroup().to_numpy()
        order = np.lexsort((pdf["week_start"].to_numpy().astype("datetime64[D]"), series))
        edges = [0, *(np.flatnonzero(np.diff(series[order])) + 1).tolist(), len(pdf)]
        return fit(pdf.iloc[order].reset_index(drop=True), [slice(a, b) for a, b in zip(edges, edges[1:])])

    return in_batches(rows, key).groupBy(BATCH).applyInPandas(run, schema)
