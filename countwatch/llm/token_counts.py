"""Token counts of whole documents."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from countwatch.llm.common import map_batches, read_table, ready
from countwatch.llm.tokenizing import task_encoder, tokenizer_text


def count_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 context: int = 1024, tokenizer: str | None = None) -> DataFrame:
    """One row per row of `docs`: id, n_bytes, n_tokens and over_limit (more than `context` tokens).

    Counts equal those of the tokenizers library without begin, end or other added tokens.
    Null texts count as empty: 0 bytes, 0 tokens.  Repeated rows and null ids give a row each;
    columns other than the two named are ignored, whatever their names.
    """
    spark = docs.sparkSession
    ready(spark)
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer))

    def make():
        encoder = task_encoder(definition.value)

        def work(batch):
            n_bytes, n_tokens = [], []
            for text in batch.column(1).to_pylist():
                text = text or ""
                n_bytes.append(len(text.encode()))
                n_tokens.append(len(encoder.encode(text)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64()),
                 pa.array([n > context for n in n_tokens], pa.bool_())],
                ["id", "n_bytes", "n_tokens", "over_limit"])

        return work

    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, make, f"id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean"
                       ).withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of every document, with those beyond a 1,024-token context marked."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
