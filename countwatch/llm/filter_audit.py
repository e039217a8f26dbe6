"""Shows how document filters interact: what each removes in every order, and what others would have removed.

Each filter's failing ids are stored as a table.  Documents that fail the same filters share their fate in
every order, so they are counted once as a class.  Left-anti and left-semi joins over the classes then give,
for every set of filters applied before, the survivors, the removals and what was redundant.
"""

from __future__ import annotations

import hashlib
from functools import reduce
from itertools import permutations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import map_batches, read_table, ready, stored, utf8
from countwatch.session import scratch_path

#: The filters of `failing_ids`: few words, few different words, many capitals, symbols, copies.
FILTERS = "ABCDE"
_CAPITALS = bytes(range(65, 91))
_SYMBOLS = b"#$%&*|"
_SLICE = 1 << 20


def text_failures(text: bytes) -> list[str]:
    """The filters A to D that a text fails.

    A: under 100 words.  B: under 80 % of its words differ.  C: over a tenth of its characters are A-Z.
    D: it holds one of # $ % & * |.
    """
    words, different, at = 0, set(), 0
    while at < len(text):
        # Long texts are split in slices that end at a space.
        stop = text.find(b" ", at + _SLICE)
        stop = stop if stop >= 0 else len(text)
        found = text[at:stop].split()
        words += len(found)
        different.update(found)
        at = stop
    capitals = len(text) - len(text.translate(None, _CAPITALS))
    fails = {"A": words < 100, "B": 100 * len(different) < 80 * words, "C": 100 * capitals > 10 * len(text.decode()),
             "D": len(text.translate(None, _SYMBOLS)) < len(text)}
    return [name for name, failed in fails.items() if failed]


def failing_ids(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (filter, id) of the ids that fail each filter, stored as one table for each.

    A to D are those of `text_failures`.  E: the text is equal to that of a smaller id.  Null texts count as
    empty.  An id that repeats fails what any of its rows fails; null ids cannot fail E.
    """
    spark = docs.sparkSession
    ready(spark)

    def make():
        def work(batch):
            texts = utf8(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(map(text_failures, texts), pa.list_(pa.string())),
                 pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary())], ["id", "failed", "print"])

        return work

    rows = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    read = stored(map_batches(rows, make, "id bigint, failed array<string>, print binary"), "read")
    by_text = read.select(F.explode("failed").alias("filter"), "id")
    first = read.groupBy("print").agg(F.min("id").alias("id"))
    copies = read.where("id is not null").join(first, ["id", "print"], "left_anti").select(F.lit("E").alias("filter"), "id")
    path = scratch_path(spark, "failing")
    by_text.unionByName(copies).write.partitionBy("filter").parquet(path)
    return spark.read.schema("id bigint, filter string").parquet(path)


def failure_classes(docs: DataFrame, failing: DataFrame, labels: DataFrame, id_col: str = "doc_id", part_col: str = "lang") -> DataFrame:
    """Per part and set of failed filters (`fails`, its letters in order): docs, good and toxic documents."""
    fails = failing.groupBy("id").agg(F.array_join(F.sort_array(F.collect_set("filter")), "").alias("fails"))
    marks = labels.groupBy(F.col(id_col).cast("bigint").alias("marked")).agg(
        *(F.max(F.coalesce((F.col(c) == 1).cast("bigint"), F.lit(0))).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))))
    rows = docs.select(docs[id_col].cast("bigint").alias("doc"), F.coalesce(docs[part_col], F.lit("")).alias("part"))
    return (rows.join(fails, F.col("doc").eqNullSafe(F.col("id")), "left").join(marks, F.col("doc") == F.col("marked"), "left")
            .groupBy("part", F.coalesce("fails", F.lit("")).alias("fails"))
            .agg(F.count(F.lit(1)).alias("docs"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic"))))


def audit_orders(classes: DataFrame, filters: str = FILTERS) -> DataFrame:
    """What each step of every order of the filters does, per part: kept, removed, redundant, unique_fails,
    good_lost, toxic_lost and shapley (what the step's filter removes, summed over all orders).

    `classes` is the result of `failure_classes`.  A part without documents has no rows.
    """
    spark = classes.sparkSession
    orders = [("".join(order), i + 1, "".join(sorted(order[:i])), name)
              for order in permutations(filters) for i, name in enumerate(order)]
    before = sorted({b for _, _, b, _ in orders})
    # Classes that a filter fails, and those that any filter of an earlier step has removed.
    held = classes.select("fails").distinct()
    failing = held.select("fails", F.explode(F.split("fails", "")).alias("filter")).where("filter <> ''")
    members = spark.createDataFrame([(b, name) for b in before for name in b], "before string, filter string")
    gone = failing.join(F.broadcast(members), "filter").select("before", "fails").distinct()

    steps = F.array(*(F.struct(F.lit(b).alias("before"), F.lit(name).alias("filter"))
                      for b in before for name in filters if name not in b))
    every = classes.select("*", F.explode(steps).alias("at")).select("part", "fails", "docs", "good", "toxic", "at.*")
    survivors = every.join(gone, ["before", "fails"], "left_anti")
    fates = {
        "any": every,  # so that steps that nothing reaches are listed too
        "kept": survivors.join(failing, ["filter", "fails"], "left_anti"),
        "removed": survivors.join(failing, ["filter", "fails"], "left_semi"),
        "redundant": every.join(failing, ["filter", "fails"], "left_semi").join(gone, ["before", "fails"], "left_semi"),
    }
    rows = reduce(DataFrame.unionByName, (
        found.select("part", "before", "filter", F.lit(fate).alias("fate"), "docs", "good", "toxic")
        for fate, found in fates.items()))
    total = lambda fate, amount: F.sum(F.when(F.col("fate") == fate, F.col(amount)).otherwise(0))
    figures = rows.groupBy("part", "before", "filter").agg(
        *(total(fate, "docs").alias(fate) for fate in fates if fate != "any"),
        total("removed", "good").alias("good_lost"), total("removed", "toxic").alias("toxic_lost"))

    listed = spark.createDataFrame(orders, "filter_order string, step int, before string, filter string")
    last = F.length("before") == len(filters) - 1
    weights = listed.groupBy("before", "filter").agg(F.count(F.lit(1)).alias("orders"))
    overall = figures.join(F.broadcast(weights), ["before", "filter"]).groupBy("part", "filter").agg(
        F.sum(F.when(last, F.col("removed")).otherwise(0)).alias("unique_fails"),
        F.sum(F.col("removed") * F.col("orders")).alias("shapley"))
    return figures.join(overall, ["part", "filter"]).join(F.broadcast(listed), ["before", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang") -> DataFrame:
    """`audit_orders` of the filters A to E over `docs`, per value of `part_col` (null as the empty text).

    `labels` has the ids and 0 or 1 in quality and toxic.  Ids without a label, or with nulls, count as neither good
    nor toxic.  Repeated rows count one each and fail alike.  An empty table gives no rows.  Other columns
    are ignored.
    """
    classes = failure_classes(docs, failing_ids(docs, id_col, text_col), labels, id_col, part_col)
    return audit_orders(stored(classes, "classes"))


def document_filter_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders of five filters over the documents, by language."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
