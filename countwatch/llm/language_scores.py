"""Log probabilities of documents under a byte-context model learnt from the corpus.

A text counts as its lower-case words, each followed by a space, then an end (an empty word).  Every
byte is predicted from those before it, also across words.  Documents add up the scores of their
words and bytes: frequent ones from broadcast tables of bounded size, the others by a join.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import held_out, highest_levels, map_batches, read_table, ready, stored, utf8
from countwatch.llm.context_model import ContextModel, all_orders, context_keys, summed_keys
from countwatch.llm.words import SPACED_LOWER, Words, split_words, text_chunks


def word_counts(rows: DataFrame) -> DataFrame:
    """key (64-bit hash), n (times in all texts) and trained (times in rows not held out).

    rows has held_out and text.  The end of a text is the empty word with key 0.
    """
    def make():
        def work(batch):
            texts, held = utf8(batch.column("text")), np.array(batch.column("held_out").to_pylist(), bool)
            for first, last in text_chunks(texts, 1 << 23):
                found = split_words(texts[first:last], SPACED_LOWER)
                if len(found.hash):
                    yield _distinct(found, ~held[first:last])
            yield _counted([0], [len(texts)], [int((~held).sum())])

        return work

    counts = map_batches(rows.select("held_out", "text"), make, "key bigint, n bigint, trained bigint")
    return counts.groupBy("key").agg(F.sum("n").alias("n"), F.sum("trained").alias("trained"))


def _distinct(found: Words, trained: np.ndarray) -> pa.RecordBatch:
    """Distinct words of some texts with their counts; trained marks the texts to learn from."""
    order = np.argsort(found.hash, kind="stable")
    ranked = found.hash[order]
    first = np.flatnonzero(np.concatenate(([True], ranked[1:] != ranked[:-1])))
    learnt = np.repeat(trained, np.diff(found.bounds)).astype(np.int64)[order]
    return _counted(ranked[first].view(np.int64), np.diff(np.append(first, len(ranked))), np.add.reduceat(learnt, first))


def _counted(key, n, trained):
    return pa.RecordBatch.from_arrays(
        [pa.array(key, pa.int64()), pa.array(n, pa.int64()), pa.array(trained, pa.int64())],
        ["key", "n", "trained"])


#: Contexts shorter than this are broadcast: their number is bounded by the bytes that texts use.
SHARED = 3
#: Keys that one task holds, about 100 bytes of memory each.
_TASK_KEYS = 1_000_000


def score_keys(keys: DataFrame) -> tuple[DataFrame, ContextModel]:
    """Adds the score to every key (longest context, symbol) and n, its count in training; also the model's short contexts.

    A context's relatives end in the same bytes.  So all longer contexts that share their last bytes are
    dealt to one task, which has the whole counts it needs, and no task needs the whole model.
    """
    low = (keys.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 8 * SHARED) - 1).alias("key"))
           .agg(F.sum("n").alias("n")).toArrow())
    low = all_orders(low["key"].to_numpy().view(np.uint64), low["n"].to_numpy(), most=SHARED - 1)
    shared = keys.sparkSession.sparkContext.broadcast(low)

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        key, n = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        deep = all_orders(key[n > 0], n[n > 0], least=SHARED)
        model = ContextModel.build(*(np.concatenate(both) for both in zip(shared.value, deep)))
        for first in range(0, len(key), 1 << 18):
            part = slice(first, first + (1 << 18))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key[part].view(np.int64)), pa.array(n[part]), pa.array(model.score_keys(key[part]))], ["key", "n", "score"])

    long = keys.where(F.shiftrightunsigned("key", 8 * SHARED) != 0).select("key", "n")
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, long.count() // _TASK_KEYS + 1)
    ending = F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * SHARED) - 1)
    return long.repartition(tasks, ending).mapInArrow(run, "key bigint, n bigint, score double"), ContextModel.build(*low)


def plain(text: bytes) -> bytes:
    """The lower-case words of a text, each followed by a space."""
    return b"".join([w + b" " for w in text.lower().split()])


def byte_counts(rows: DataFrame) -> DataFrame:
    """key (longest context, symbol) of all bytes in the texts and n, its times in rows not held out."""
    def make():
        def work(batch):
            texts, learnt = utf8(batch.column("text")), ~np.array(batch.column("held_out").to_pylist(), bool)
            for first, last in text_chunks(texts, 1 << 21):
                keys, text = context_keys([plain(t) for t in texts[first:last]])
                keys, n = summed_keys(keys, learnt[first:last].astype(np.int64)[text])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(n)], ["key", "n"])

        return work

    return map_batches(rows.select("held_out", "text"), make, "key bigint, n bigint").groupBy("key").agg(F.sum("n").alias("n"))


#: Bits of a place in the table of frequent keys.
_PLACE_BITS = 22


def _places(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - _PLACE_BITS)).astype(np.int64)


def frequent_scores(scores: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and scores of about `most` frequent keys, one to a place: the most frequent that belongs there."""
    top = highest_levels(scores, "n", F.lit(1), most).toArrow()
    order = np.argsort(top["n"].to_numpy(), kind="stable")
    keys, values = top["key"].to_numpy().view(np.uint64)[order], top["score"].to_numpy()[order]
    table = np.zeros(1 << _PLACE_BITS, np.uint64), np.zeros(1 << _PLACE_BITS)
    last = len(keys) - 1 - np.unique(_places(keys)[::-1], return_index=True)[1]
    table[0][_places(keys[last])], table[1][_places(keys[last])] = keys[last], values[last]
    return table


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", frequent: int = 250_000) -> DataFrame:
    """held_out, n_tokens, n_known, train_tokens, base_score and score for every row of `docs`.

    Rows whose id's CRC-32 leaves 2 when divided by 7 are held out from learning; null ids are not.
    base_score takes each token's add-one relative frequency.  Null and empty texts hold only an end.
    Repeated rows give a row each; other columns are ignored.  `docs` must read the same rows in the
    same order each time, as stored tables do.
    """
    spark = docs.sparkSession
    ready(spark)
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), held_out(docs[id_col], 7).alias("held_out"))
    counted = stored(word_counts(rows), "words")
    tokens, distinct = counted.agg(F.coalesce(F.sum("trained"), F.lit(0)), F.count_if(F.col("trained") > 0)).first()
    words = counted.select("key", "n", (F.col("trained") > 0).alias("known"), F.log10(F.col("trained") + 1.0).alias("base"))
    scores, low = score_keys(stored(byte_counts(rows), "contexts"))
    scores = stored(scores, "scored")
    model = spark.sparkContext.broadcast((low, *frequent_scores(scores, 12 * frequent)))
    top = highest_levels(words, "n", F.lit(1), frequent).drop("n").unionByName(words.where("key = 0").drop("n")).distinct()
    top = top.toArrow().sort_by("key")
    table = spark.sparkContext.broadcast((
        top["key"].to_numpy(), np.stack([top["known"].to_numpy().astype(np.float64), top["base"].to_numpy()], axis=1)
        if len(top) else np.zeros((0, 2))))

    def summed():
        keys, values = table.value
        end = values[np.searchsorted(keys, 0)] if len(keys) else np.zeros(2)
        low, frequent_keys, key_scores = model.value

        def work(batch):
            texts = utf8(batch.column("text"))
            for first, last in text_chunks(texts):
                found = split_words(texts[first:last], SPACED_LOWER)
                key = found.hash.view(np.int64)
                at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
                known = keys[at] == key
                so_far = np.concatenate((np.zeros((1, 2)), np.cumsum(values[at] * known[:, None], axis=0)))
                sums = so_far[found.bounds[1:]] - so_far[found.bounds[:-1]] + end
                rare = [key[a:b][~known[a:b]] for a, b in zip(found.bounds[:-1], found.bounds[1:])]

                context, text = context_keys([plain(t) for t in texts[first:last]])
                at = _places(context)
                known = frequent_keys[at] == context
                score = key_scores[at] * known
                short = np.flatnonzero(context >> np.uint64(8 * SHARED) == 0)
                score[short], known[short] = low.score_keys(context[short]), True
                left = np.flatnonzero(~known)
                rare_bytes = np.split(context[left].view(np.int64), np.searchsorted(text[left], np.arange(1, last - first)))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("id"), part.column("held_out"), pa.array(np.diff(found.bounds) + 1),
                     pa.array(sums[:, 0]), pa.array(sums[:, 1]), pa.array(np.bincount(text, score, last - first)),
                     *(pa.array(r, pa.list_(pa.int64())) for r in (rare, rare_bytes))],
                    ["row", "id", "held_out", "n_tokens", "known", "base", "score", "rare", "rare_bytes"])

        return work

    kind = rows.schema["id"].dataType.simpleString()
    partial = stored(map_batches(
        rows.withColumn("row", F.monotonically_increasing_id()), summed,
        f"row bigint, id {kind}, held_out boolean, n_tokens bigint, known double, base double, score double, "
        "rare array<bigint>, rare_bytes array<bigint>"), "sums")
    rest = (partial.select("row", F.explode("rare").alias("key")).join(words.drop("n"), "key").groupBy("row")
            .agg(F.count_if("known").alias("more_known"), F.sum("base").alias("more_base")))
    rest_bytes = (partial.select("row", F.explode("rare_bytes").alias("key")).join(scores.drop("n"), "key").groupBy("row")
                  .agg(F.sum("score").alias("more_score")))
    added = lambda c: F.col(c) + F.coalesce(f"more_{c}", F.lit(0))
    return partial.drop("rare", "rare_bytes").join(rest, "row", "left").join(rest_bytes, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", F.round(added("known")).cast("bigint").alias("n_known"),
        F.lit(int(tokens)).cast("bigint").alias("train_tokens"),
        (added("base") - F.col("n_tokens") * float(np.log10(tokens + distinct + 1))).alias("base_score"),
        added("score").alias("score"))


def document_language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents under a model of those not held out."""
    return score_texts(read_table(spark, tables_dir, "documents"))
