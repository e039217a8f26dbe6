"""Draws the documents that look most like a target collection, by importance resampling.

Documents are described by hashed runs of words.  A bucket that is more frequent in the target than in
the documents gains weight.  A document's mean gain plus seeded Gumbel noise is its score, so the
highest scores are a weighted draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import map_batches, read_table, ready, stored, utf8
from countwatch.llm.sharding import number_rows

#: What each UTF-8 byte is read as: A-Z as a-z, ASCII other than letters and digits as a space.
_READ_AS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SLICE = 1 << 20


def run_hashes(text: bytes, longest: int) -> Iterator[tuple[int, list[int]]]:
    """For each slice of a text: its number of words, and the CRC-32 of every run of 1 to `longest`
    consecutive words, joined by one space, that ends in it."""
    plain = text.translate(_READ_AS)
    last = [[] for _ in range(longest)]  # the hash of the run of each length that ended the slice before
    at = 0
    while at < len(plain):
        stop = plain.find(b" ", at + _SLICE)
        stop = stop if stop >= 0 else len(plain)
        words = plain[at:stop].split()
        at = stop
        if words:
            runs = list(map(crc32, words))
            found = list(runs)
            spaced = [b" " + w for w in words]
            for k in range(longest - 1):
                # A run one word longer continues the checksum of the run that ends a word earlier.
                seeds = last[k] + runs
                last[k] = seeds[-1:]
                runs = list(map(crc32, spaced[len(words) + 1 - len(seeds):], seeds)) if seeds else []
                found += runs
            yield len(words), found


def _buckets(hashes: list[int], buckets: int) -> np.ndarray:
    return np.array(hashes, np.int64) % buckets


def bucket_counts(texts: DataFrame, longest: int, buckets: int) -> np.ndarray:
    """How many runs of words of all `texts` (column text) fall into each bucket."""
    def count(batches):
        found = Counter()
        for batch in batches:
            for text in utf8(batch.column(0)):
                for _, hashes in run_hashes(text, longest):
                    found.update(_buckets(hashes, buckets).tolist())
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(found), pa.int64()), pa.array(list(found.values()), pa.int64())], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for bucket, n in (texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
                      .groupBy("bucket").agg(F.sum("n")).collect()):  # `buckets` rows at most
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's add-one share in the target to that in the source."""
    s, t, n = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((b + 1.0) * (s + n) / ((a + 1.0) * (t + n))))
                     for a, b in zip(source.tolist(), target.tolist())], np.int64)


def noise(key: str) -> int:
    """Thousandths of a Gumbel variate that depends on the key alone."""
    h = int(hashlib.sha256(key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, least_words: int = 20, longest: int = 2,
             buckets: int = 10_000, seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_features, weight, score, rank and n_words for every row of `docs`.

    Of the rows with at least `least_words` words, `percent` in a hundred (rounded down) are drawn and
    ranked from 1; the others' rank is null.  `target` is a table with the same text column.  Ties go to the smaller
    id.  Null and empty texts have no features and weight 0.  Repeated rows are scored and drawn each on
    its own; a null id has the noise of an empty one and comes first among ties.  An empty target or
    table is allowed.  Ids are integers; other columns are ignored.
    """
    spark = docs.sparkSession
    ready(spark)
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    gains = spark.sparkContext.broadcast(bucket_gains(
        bucket_counts(docs, longest, buckets),
        bucket_counts(target.select(target[text_col].alias("text")), longest, buckets)))

    def make():
        def work(batch):
            rows = []
            for key, text in zip(batch.column("id").to_pylist(), utf8(batch.column("text"))):
                words = features = gain = 0
                for n, hashes in run_hashes(text, longest):
                    words += n
                    features += len(hashes)
                    gain += int(gains.value[_buckets(hashes, buckets)].sum())
                weight = gain // features if features else 0
                rows.append((features, weight, weight + noise(f"{seed}:{'' if key is None else key}"), words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(c, pa.int64()) for c in zip(*rows))],
                ["id", "n_features", "weight", "score", "n_words"])

        return work

    scored = stored(map_batches(
        docs, make, "id bigint, n_features bigint, weight bigint, score bigint, n_words bigint"), "scored")
    enough = F.col("n_words") >= least_words
    ordered, n = number_rows(scored.where(enough), [F.col("score").desc(), F.col("id")], "rank")
    drawn = F.when(F.col("rank") < percent * n // 100, F.col("rank") + 1)
    return ordered.withColumn("rank", drawn).unionByName(
        scored.where(~enough).withColumn("rank", F.lit(None).cast("bigint"))).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank", "n_words")


def document_resampling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quarter of the documents drawn for their likeness to the benchmark texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
