"""Document statistics of a bounded sample of labelled rows, for fitting models."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countwatch.llm.common import map_batches, utf8
from countwatch.llm.document_stats import SHAPES, document_stats


def labelled_shapes(docs: DataFrame, labels: DataFrame, most: int, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "quality") -> tuple[np.ndarray, np.ndarray]:
    """SHAPES and 0/1 labels of up to `most` labelled documents, in a reproducible order.

    The sample is the `most` labelled ids with the lowest hashes.  Null ids, null labels and ids
    labelled both ways are left out; a document that occurs more than once counts once.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1))
        .groupBy(F.col(id_col).alias("id")).agg(F.min(label_col).cast("int").alias("label"), F.max(label_col).alias("_most"))
        .where("label = _most").drop("_most").orderBy(F.xxhash64("id"), "id").limit(most))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .join(F.broadcast(chosen), "id"))  # `most` rows at the most

    def make():
        def work(batch):
            shapes = document_stats(utf8(batch.column("text")))[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array(list(shapes), pa.list_(pa.float64()))],
                ["id", "label", "shapes"])

        return work

    kind = rows.schema["id"].dataType.simpleString()
    found = (map_batches(rows.select("id", "label", "text"), make, f"id {kind}, label int, shapes array<double>")
             .groupBy("id", "label").agg(F.min("shapes").alias("shapes"))  # repeats go before they reach the driver
             .toPandas().sort_values("id", kind="stable"))
    return np.array(found["shapes"].tolist()).reshape(-1, len(SHAPES)), found["label"].to_numpy(np.int64)
