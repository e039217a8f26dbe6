"""Mixing document sources to target weights in fixed-length blocks of words.

Each source's words form one stream that is packed into blocks.  All draws of the mix are numbered,
source by source, and a pseudorandom permutation of these numbers gives each its output shard and
slot.  So the number of blocks that a source gets in a shard is a multinomial draw, conditioned on
the totals, which are met exactly.  A permutation of each source's own block numbers decides
which block a draw takes, and blocks join the documents by number.  Both permutations are worked out
from the number alone: nothing is sorted or ranked for them.  Everything here is DataFrame expressions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch.llm.common import WORD, rank_from, read_table, ready, stored

_CHUNK = 8192


@dataclass(frozen=True)
class MixConfig:
    """weights: dealt to the sources in code-point order, null last, over and over.
    most: times a source may be read.  block_words, shard_blocks: words in a block, blocks in an
    output shard."""

    weights: tuple[int, ...] = (1, 2, 3)
    most: int = 3
    block_words: int = 128
    shard_blocks: int = 1024


def source_targets(sizes: DataFrame, cfg: MixConfig = MixConfig()) -> DataFrame:
    """Columns source, source_size, target, from rows of (source, size).

    Targets share the sum of all sizes by weight.  None exceeds `most` times its source's size; what
    is cut off goes to the other sources by weight, again and again.  That settles at one level:
    every target is the smaller of its limit and level * weight.  The level is found by taking the
    sources in order of limit / weight.  The table has one row per source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    table = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(
            F.array(*[F.lit(float(w)) for w in cfg.weights]),
            ((F.row_number().over(by_name) - 1) % len(cfg.weights) + 1).cast("int")))
        .withColumn("limit", (F.col("source_size") * cfg.most).cast("double"))
    )
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
             ) / F.sum("weight").over(onward)
    table = table.withColumn("level", level)
    met = F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))
    return table.withColumn("met", F.max(met).over(everything)).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("met") * F.col("weight")), F.col("limit")).alias("target"))


def permuted(index: Column, size: Column, *keys: Column, rounds: int = 32) -> Column:
    """The place of `index` (0 to size - 1) under the pseudorandom permutation that `keys` select.

    In each round every index has a partner, its mirror image about a random centre, and a coin that
    both share says whether the two swap places.  That is a permutation for any size.
    """
    size = F.greatest(size, F.lit(1).cast("bigint"))

    def swapped(x, step):
        partner = F.pmod(F.xxhash64(step, *keys) % size - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), step, *keys) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swapped)


def draw_blocks(targets: DataFrame, cfg: MixConfig = MixConfig()) -> DataFrame:
    """Every block the mix takes: (source, block, copy, words, shard, slot).

    words is how many of the block's words, from its start, are taken; only the last block
    drawn from a source is cut short, so that the source meets its target.
    """
    length = cfg.block_words
    plan = targets.where("source_size > 0").select(
        "source", "source_size",
        F.least(F.round("target").cast("bigint"), F.col("source_size") * cfg.most).alias("wanted")
    ).withColumns({
        "passes": F.expr("wanted div source_size"), "rest": F.expr("wanted % source_size"),
        "full": F.expr(f"source_size div {length}"), "blocks": F.expr(f"(source_size + {length - 1}) div {length}"),
    }).withColumn("draws", F.expr(f"passes * blocks + (rest + {length - 1}) div {length}"))
    before = Window.orderBy(F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    plan = plan.withColumns({"earlier": F.coalesce(F.sum("draws").over(before), F.lit(0)),
                             "all_draws": F.sum("draws").over(Window.partitionBy())})
    # Blocks are listed in two steps, so no row holds an array of all blocks of a source.  The stated
    # number of partitions keeps adaptive execution from putting these few bytes into one task.
    spark = targets.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    chunks = plan.withColumn("chunk", F.explode(F.expr(f"sequence(0L, (blocks - 1) div {_CHUNK})"))).repartition(tasks, "source", "chunk")
    blocks = chunks.withColumn("block", F.explode(F.expr(
        f"sequence(chunk * {_CHUNK}, least(blocks, (chunk + 1) * {_CHUNK}) - 1)")))
    # Each pass takes the full blocks in the source's pseudorandom order and closes with the shorter last one.
    turn = F.when(F.col("block") < F.col("full"), permuted(F.col("block"), F.col("full"), F.col("source"))).otherwise(F.col("full"))
    held = F.least(F.lit(length).cast("bigint"), F.col("source_size") - F.col("block") * length)
    last = F.greatest(F.lit(0).cast("bigint"), F.least(held, F.col("rest") - F.col("turn") * length))
    draws = (
        blocks.withColumn("turn", turn)
        .withColumn("copy", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("passes"))))
        .withColumn("words", F.when(F.col("copy") < F.col("passes"), held).otherwise(last)).where("words > 0"))
    place = permuted(F.expr("earlier + copy * blocks + turn"), F.col("all_draws"))
    return draws.withColumn("place", place).select(
        "source", "block", "copy", "words", F.expr(f"place div {cfg.shard_blocks}").alias("shard"),
        F.expr(f"place % {cfg.shard_blocks}").alias("slot"))


def place_documents(sizes: DataFrame) -> DataFrame:
    """Add `start`, the number of words before each document in its source's stream.

    `sizes` has key columns, source and size; documents stand in a pseudorandom but fixed order.
    """
    keys = [c for c in sizes.columns if c != "source"]
    return rank_from(sizes.where("size > 0"), "source", keys, "size", "start")


def taken_parts(placed: DataFrame, draws: DataFrame, cfg: MixConfig = MixConfig()) -> DataFrame:
    """The documents' parts in drawn blocks: placed columns, copy, shard, slot, first, taken.

    first is the part's first word in the document, taken its number of words.  Parts of which nothing is
    taken stay, with 0.
    """
    length = cfg.block_words
    parts = placed.withColumn("block", F.explode(F.expr(
        f"sequence(start div {length}, (start + size - 1) div {length})")))
    # Spark guesses the size of the drawn blocks from that of the few sources, and would broadcast them.
    drawn = draws.withColumnRenamed("source", "_source").withColumnRenamed("block", "_block").hint("merge")
    first = F.greatest(F.col("start"), F.col("block") * length)
    end = F.least(F.col("start") + F.col("size"), F.col("block") * length + F.col("words"))
    return (
        parts.join(drawn, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block")), "left")
        .withColumn("first", first - F.col("start"))
        .withColumn("taken", F.greatest(F.lit(0).cast("bigint"), F.when(F.col("words").isNotNull(), end - first)))
        .drop("_source", "_block", "words", "block"))


def mix_sources(docs: DataFrame, cfg: MixConfig = MixConfig(), id_col: str = "doc_id",
                text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Words the mix takes of every document: id, size, source_size, target and taken.

    A null source is a source of its own.  Null and empty texts have size 0 and give nothing.
    Repeated rows and null ids count as documents of their own.  Other columns are ignored.
    """
    ready(docs.sparkSession)
    sizes = stored(docs.select(
        docs[id_col].alias("doc_id"), docs[source_col].alias("source"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = stored(source_targets(sizes, cfg), "targets")
    taken = (
        taken_parts(place_documents(sizes), draw_blocks(targets, cfg), cfg)
        .groupBy("doc_id", "source", "size", "start").agg(F.sum("taken").alias("taken")).drop("start")
        .unionByName(sizes.where("size = 0").withColumn("taken", F.lit(0).cast("bigint"))))
    named = targets.withColumnRenamed("source", "_source")
    return taken.join(named, F.col("source").eqNullSafe(F.col("_source"))).select(
        F.col("doc_id").alias(id_col), "size", "source_size", "target", "taken")


def mixed_documents(docs: DataFrame, cfg: MixConfig = MixConfig(), text_col: str = "text",
                    source_col: str = "source", length_col: str | None = "n_chars") -> DataFrame:
    """The mix as documents, with the columns of `docs`.

    A document read k times whole gives k rows.  What a last, partial pass takes of it gives one
    more row, whose text holds the taken words with the white space between them, and whose
    `length_col`, if there is such a column, is counted anew.  Documents without words go.
    """
    ready(docs.sparkSession)
    docs = stored(docs.withColumn("_row", F.monotonically_increasing_id()), "unmixed")
    sizes = stored(docs.select(
        F.col("_row"), F.xxhash64(text_col, *[c for c in docs.columns if c not in ("_row", text_col)]).alias("_print"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "sizes")
    targets = stored(source_targets(sizes, cfg), "targets")
    ordered = rank_from(sizes.where("size > 0"), "source", ["_print", "size"], "size", "start")
    parts = taken_parts(ordered, draw_blocks(targets, cfg), cfg).where("taken > 0")
    passes = parts.groupBy("_row", "size", "copy").agg(
        F.sum("taken").alias("_taken"), F.sort_array(F.collect_list(F.struct("first", "taken"))).alias("_spans"))
    passes = passes.select("_row", "_taken", F.when(F.col("_taken") < F.col("size"), F.col("_spans")).alias("_spans"))
    words = F.regexp_extract_all(F.col(text_col), F.lit(WORD + r"[\x20\x09-\x0D]*"), F.lit(0))
    cut = F.array_join(F.flatten(F.transform("_spans", lambda s: F.slice(
        F.col("_words"), (s["first"] + 1).cast("int"), s["taken"].cast("int")))), "")
    rows = docs.join(passes, "_row").withColumn("_words", F.when(F.col("_spans").isNotNull(), words))
    rows = rows.withColumn(text_col, F.when(F.col("_spans").isNull(), F.col(text_col)).otherwise(cut))
    if length_col in docs.columns:
        kind = docs.schema[length_col].dataType
        rows = rows.withColumn(length_col, F.when(F.col("_spans").isNull(), F.col(length_col)).otherwise(
            F.char_length(text_col)).cast(kind))
    return rows.select(*[c for c in docs.columns if c != "_row"])


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents takes of each, with source weights 1, 2, 3 repeating."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
