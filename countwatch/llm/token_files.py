"""Token-id files: documents in id order as Simple-8b coded blocks.

A token file is a folder of Parquet files.  Each row is a run of whole documents:

- part, before: which range of document ids, and how many tokens of it precede this run
- ids, lengths: document ids and their numbers of tokens, in order
- words: the coded tokens, little-endian 64-bit words (see `simple8b`)
- offsets: the word at which each block of 256 tokens starts, so blocks decode independently
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch.llm import simple8b
from countwatch.llm.common import map_batches, read_table, ready
from countwatch.llm.tokenizing import task_encoder, tokenizer_text
from countwatch.session import scratch_path

_FILE = "part int, before bigint, ids array<bigint>, lengths array<bigint>, words binary, offsets array<bigint>"


def write_tokens(docs: DataFrame, path: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text",
                 tokenizer: str | None = None, run_tokens: int = 1 << 18) -> None:
    """Encode all texts, end each with `end_id`, and write them in ascending id order to `path`.

    Null texts count as empty and hold only the end id.  Null ids come first; rows with equal ids are
    ordered by their text.  Other columns are ignored.  A run closes once it has `run_tokens` tokens.
    """
    spark = docs.sparkSession
    ready(spark)
    definition = spark.sparkContext.broadcast(tokenizer_text(tokenizer))
    end = np.array([end_id], np.uint32)

    def make():
        encoder, state = task_encoder(definition.value), {"before": 0}

        def work(batch):
            ids, lengths, tokens, held = [], [], [], 0
            part = batch.column(2)[0].as_py()
            last = batch.num_rows - 1
            for i, (doc, text) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                found = encoder.encode(text or "")
                ids.append(doc)
                lengths.append(len(found) + 1)
                tokens += [found, end]
                held += len(found) + 1
                if held >= run_tokens or i == last:
                    words, offsets = simple8b.encode(np.concatenate(tokens))
                    yield pa.RecordBatch.from_pylist([{
                        "part": part, "before": state["before"], "ids": ids, "lengths": lengths,
                        "words": words.astype("<u8").tobytes(), "offsets": offsets}], _SCHEMA)
                    state["before"] += held
                    ids, lengths, tokens, held = [], [], [], 0

        return work

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    rows = (rows.repartitionByRange(ranges, "id", F.xxhash64("text")).sortWithinPartitions("id", "text")
            .withColumn("part", F.spark_partition_id()))
    map_batches(rows, make, _FILE).write.option("compression", "none").parquet(path)


_SCHEMA = pa.schema([
    ("part", pa.int32()), ("before", pa.int64()), ("ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("words", pa.binary()), ("offsets", pa.list_(pa.int64()))])


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token file: doc_id, start (tokens before it), n_tokens and tokens (array)."""
    return _documents(spark, path, "tokens array<int>", lambda tokens: tokens.astype(np.int32))


def token_digest(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and the CRC-32 of the ids as little-endian 32-bit integers."""
    return _documents(spark, path, "ids_crc32 bigint", lambda tokens: zlib.crc32(tokens.astype("<u4").tobytes()))


def _documents(spark: SparkSession, path: str, column: str, value) -> DataFrame:
    ready(spark)
    runs = spark.read.schema(_FILE).parquet(path)
    # Tokens before each range; the table has one row for each range.
    count = F.aggregate("lengths", F.lit(0).cast("bigint"), lambda a, x: a + x)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = runs.groupBy("part").agg(F.sum(count).alias("n")).select(
        "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("earlier"))
    runs = runs.join(F.broadcast(parts), "part").withColumn("start", F.col("before") + F.col("earlier"))
    name, kind = column.split(" ", 1)
    types = {"array<int>": pa.list_(pa.int32()), "bigint": pa.int64()}

    def make():
        def work(batch):
            for run in batch.to_pylist():
                lengths = np.array(run["lengths"], np.int64)
                tokens = simple8b.decode(np.frombuffer(run["words"], "<u8"), int(lengths.sum()), np.array(run["offsets"]))
                ends = np.cumsum(lengths)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run["ids"], pa.int64()), pa.array(ends - lengths + run["start"]), pa.array(lengths),
                     pa.array([value(tokens[e - n:e]) for e, n in zip(ends.tolist(), lengths.tolist())], types[kind])],
                    ["doc_id", "start", "n_tokens", name])

        return work

    return map_batches(runs.select("ids", "lengths", "words", "offsets", "start"), make,
                       f"doc_id bigint, start bigint, n_tokens bigint, {column}")


def document_token_file(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Write all documents to a token file (by default in the scratch folder) and digest what it holds."""
    ready(spark)
    path = path or scratch_path(spark, "tokens")
    write_tokens(read_table(spark, tables_dir, "documents"), path)
    return token_digest(spark, path)
