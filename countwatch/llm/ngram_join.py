"""Near-duplicate documents by an exact Jaccard join of their word n-grams.

1. Documents with the same n-gram set are represented by one of them.
2. Sets that are similar enough differ in few n-grams.  When n-grams are dealt by hash into more parts
   than they can differ in, one part at least is the same in both.  Documents are linked loosely
   through equal parts, which gives small clusters that hold every true link.
3. Inside each cluster the whole sets are joined exactly over a prefix tree, which is searched only for sets
   that a short print of their parts leaves possible.  A cluster too large
   for one task is cut into blocks: all blocks are first compared with the cluster's most typical
   documents, then every document still outside the main group is compared with all blocks.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from countwatch.llm.common import (
    FILTER_BITS, filter_place, groups, is_set, key_bits, map_batches, only_likely, read_table, ready, stored, utf8)
from countwatch.llm.components import connected_components
from countwatch.llm.set_trie import SetGroups
from countwatch.llm.words import SPACED_LOWER, mix, shingles, split_words, text_chunks


def _sets(texts: list[bytes], size: int):
    """Each text's sorted distinct n-gram hashes, in order."""
    for first, last in text_chunks(texts):
        found = split_words(texts[first:last], SPACED_LOWER)
        for i in range(last - first):
            yield shingles(found.hash[found.bounds[i]:found.bounds[i + 1]], size)


@lru_cache(4096)
def size_bands(percent: int, longest: int) -> list[tuple[int, int]]:
    """Bands of set sizes up to `longest`: (first size beyond the band, n-grams that two similar sets
    with sizes up to there can differ in)."""
    bands, top = [], 2
    while not bands or bands[-1][0] <= longest:
        bands.append((top, (100 - percent) * 2 * (top - 1) // (100 + percent)))
        top = top * 6 // 5 + 1
    return bands


def equal_parts(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of a set's parts.  Sets with 100 * intersection >= percent * union share one, unless
    they are equal and so small that they cannot differ.

    A set is parted for its own size band, and for the next if a similar set can lie in that.  There are
    `spare` parts beyond what is needed, so the `spare` smallest ones, which unrelated texts may share,
    are left out (all parts as large as the smallest one kept stay).  Of two similar sets,
    the one that keeps the larger parts has an equal one among them, which the other keeps as well.
    The lowest eight bits of a part's hash are the number of its band.
    """
    out, n = [], len(grams)
    for band, (top, apart) in enumerate(bands := size_bands(percent, n * 100 // percent)):
        low = bands[band - 1][0] if band else 0
        if apart and n < top and (n >= low or 100 * n >= percent * low):
            spare = apart // 6 + 4
            parts = apart + 1 + spare
            # The n-grams' hashes are even already; an odd factor for each band deals them anew.
            upper = grams * np.uint64((2 * band + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1) >> np.uint64(32)
            part = (upper * np.uint64(parts) >> np.uint64(32)).astype(np.uint16 if parts < 1 << 16 else np.int64)
            order = np.argsort(part, kind="stable")
            sizes = np.bincount(part, minlength=parts)
            held = np.flatnonzero(sizes)
            sums = np.zeros(parts, np.uint64)
            sums[held] = np.add.reduceat(grams[order], (np.cumsum(sizes) - sizes)[held])
            kept = np.flatnonzero(sizes >= np.partition(sizes, spare)[spare])
            found = mix(sums[kept] ^ mix((kept + (band + 1) * 1_000_003).astype(np.uint64)))
            out.append(found & np.uint64(~0xFF & (1 << 64) - 1) | np.uint64(band))
    return np.concatenate(out) if out else grams[:0]


def _prints(docs: DataFrame, size: int) -> DataFrame:
    """Per row: n_shingles and a 128-bit print of the set."""
    def make():
        def work(batch):
            rows = [(len(g), int(np.bitwise_xor.reduce(mix(g))), int(mix(g ^ np.uint64(0xA5A5A5A5)).sum()))
                    for g in _sets(utf8(batch.column("text")), size)]
            n, high, low = (np.array(c, np.uint64).view(np.int64) for c in zip(*rows))
            yield pa.RecordBatch.from_arrays([batch.column("id"), *map(pa.array, (n, high, low))],
                                             ["id", "n_shingles", "high", "low"])

        return work

    return map_batches(docs.select("id", "text"), make, "id bigint, n_shingles bigint, high bigint, low bigint")


def _part_place(parts: np.ndarray) -> np.ndarray:
    """Where a part has its bit in a filter: upper bits of its hash, below which lies the band."""
    return (parts >> np.uint64(12) & np.uint64((1 << FILTER_BITS) - 1)).astype(np.int64)


def _parts(docs: DataFrame, nodes, size: int, percent: int, repeated=None) -> DataFrame:
    """Rows (part, node) for the parts of every document that `nodes` lets through, or only for those of
    its parts that `repeated` lets through.  Both are broadcast filters.

    They are tested here, before rows are made, and rows leave in small batches, so a task's memory
    does not grow with the parts of its documents.
    """
    def make():
        def work(batch):
            batch = batch.filter(pa.array(is_set(nodes.value, batch.column("at").to_numpy())))
            ids, texts = batch.column("id").to_numpy(), utf8(batch.column("text"))
            for first, last in text_chunks(texts):
                parts = [equal_parts(g, percent) for g in _sets(texts[first:last], size)]
                found, owners = np.concatenate(parts), np.repeat(ids[first:last], [len(p) for p in parts])
                if repeated:
                    kept = is_set(repeated.value, _part_place(found))
                    found, owners = found[kept], owners[kept]
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(owners)], ["part", "node"])

        return work

    return map_batches(docs.select("id", "text", filter_place("id").alias("at")), make, "part bigint, node bigint")


def _clusters(docs: DataFrame, nodes: DataFrame, size: int, percent: int) -> DataFrame:
    """Loose clusters of `nodes`: node, band, cluster, and `shared`, the number of the node's parts that others have too.

    Each size band is clustered by itself, so chance links do not chain short texts to long ones.  A
    node is in one cluster for each band it is parted for.
    """
    # Most copies of an equal set are left out here; one that slips through changes nothing.
    chosen = key_bits(nodes.select(filter_place("node").alias("place")))
    repeated = stored(_parts(docs, chosen, size, percent).groupBy("part").agg(F.min("node").alias("a"), F.max("node").alias("_last"))
                      .where("a < _last").select("part", "a"), "parts")
    place = F.shiftrightunsigned("part", 12).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    parts = _parts(docs, chosen, size, percent, key_bits(repeated.select(place.alias("place"))))
    links = stored(parts.join(repeated, "part")
                   .groupBy("a", F.col("node").alias("b"), F.expr("cast(part & 255 as int)").alias("band"))
                   .agg(F.count(F.lit(1)).alias("n")), "loose")
    # Two places with the same hash would only join their clusters, which stay loose.
    found = connected_components(links.select(F.xxhash64("a", "band").alias("a"), F.xxhash64("b", "band").alias("b")))
    shared = links.groupBy(F.col("b").alias("node"), "band").agg(F.sum("n").alias("shared")).withColumn(
        "place", F.xxhash64("node", "band"))
    return shared.join(found.select(F.col("node").alias("place"), F.col("component").alias("cluster")), "place").drop("place")


def _links(rows: DataFrame, size: int, percent: int, within: bool) -> DataFrame:
    """Links (a, b) that connect what is similar inside each (cluster, block).

    Rows with role 0 form the block; others are compared with it one after another and not kept.
    `within` also compares the block's own rows.
    """
    def make(batches):
        for group in groups(batches, ["cluster", "block"]):
            ids, sets, others, block = [], [], [], None
            for batch in group:
                texts, keys, roles = utf8(batch.column("text")), batch.column("node").to_pylist(), batch.column("role").to_pylist()
                for key, role, grams in zip(keys, roles, _sets(texts, size)):
                    if not role:
                        ids.append(key)
                        sets.append(grams)
                        continue
                    block = block or _block(sets, percent, within)
                    found = block.link_other(grams)
                    if found is not None and ids[found] != key:
                        others.append((key, ids[found]))
            block = block or _block(sets, percent, within)
            links = [*others, *((ids[k], ids[label]) for k, label in enumerate(block.labels.tolist()) if k != label)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    placed = rows.repartition("cluster", "block").sortWithinPartitions("cluster", "block", "role", "node")
    return placed.select("cluster", "block", "role", "node", "text").mapInArrow(make, "a bigint, b bigint")


def _block(sets: list[np.ndarray], percent: int, within: bool) -> SetGroups:
    block = SetGroups(sets, percent)
    if within:
        block.link_members()
    return block


def similar_groups(docs: DataFrame, size: int = 4, percent: int = 85, block_ngrams: int = 1_500_000, typical: int = 32,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_shingles and component_id for every row of `docs`.

    Two documents are linked when 100 * intersection >= percent * union of their distinct lower-case
    `size`-word n-grams; a shorter text is one n-gram.  component_id is the smallest id that links
    reach.  Texts without words, null ones among them, are linked with nothing.  Rows that share an id
    are one document.  Rows with a null id join the component of an equal set that has one, else
    their component is null.  Ids are integers; other columns are ignored.

    `block_ngrams` bounds the n-grams that a task holds at once, `typical` is the number of documents
    that all blocks of a larger cluster are compared with first.  Neither changes the result.
    """
    ready(docs.sparkSession)
    docs = docs.select(docs[id_col].cast("bigint").alias("id"), docs[text_col].alias("text"))
    signed = stored(_prints(docs, size), "prints")
    prints = ["high", "low", "n_shingles"]
    nodes = stored(signed.where("n_shingles > 0 and id is not null").groupBy(*prints).agg(F.min("id").alias("node")), "nodes")
    clusters = _clusters(docs.where("id is not null"), nodes, size, percent)
    sizes = clusters.join(nodes, "node")
    # Sets that all lie below their cluster's band are compared in the band before it.
    lowest = F.array(*(F.lit(x) for x in [0, *(top for top, _ in size_bands(percent, 1 << 31))]))
    blocks = (sizes.groupBy("cluster")
              .agg(F.ceil(F.sum("n_shingles") / block_ngrams).alias("blocks"),
                   F.max(F.col("n_shingles") >= F.get(lowest, F.col("band"))).alias("_own"))
              .where("_own").drop("_own"))
    members = stored(sizes.join(blocks, "cluster").withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))).drop("high", "low", "band"), "members")
    texts = (only_likely(docs, "id", members, "node").join(members, F.col("id") == F.col("node"))
             .select("cluster", "block", "blocks", "node", "text", F.lit(0).alias("role")))
    large = members.where("blocks > 1")
    if large.isEmpty():
        links = _links(texts, size, percent, within=True)
    else:
        texts = stored(texts, "texts")
        # The documents with the largest share of common parts, found in every block first, then overall.
        best = Window.partitionBy("cluster", "block").orderBy(F.col("n_shingles") / F.col("shared"), "node")
        centres = large.withColumn("_at", F.row_number().over(best)).where(f"_at <= {typical}")
        best = Window.partitionBy("cluster").orderBy(F.col("n_shingles") / F.col("shared"), "node")
        centres = centres.withColumn("_at", F.row_number().over(best)).where(f"_at <= {typical}").select("node", "cluster")
        links = stored(_links(texts.unionByName(_to_all_blocks(texts, centres)), size, percent, within=True), "links")
        found = connected_components(links)
        # What is not in its cluster's largest group is compared with all of the cluster.
        groups_ = large.select("node", "cluster").join(found, "node", "left").withColumn(
            "component", F.coalesce("component", "node"))
        counts = groups_.groupBy("cluster", "component").count()
        main = counts.groupBy("cluster").agg(F.max_by("component", F.struct("count", "component")).alias("main"))
        outside = groups_.join(main, "cluster").where("component <> main").select("node", "cluster")
        links = links.unionByName(_links(
            texts.where("blocks > 1").unionByName(_to_all_blocks(texts, outside)), size, percent, within=False))
    labels = connected_components(links)
    named = nodes.select(*prints, "node").join(labels, "node", "left").select(
        *prints, F.coalesce("component", "node").alias("component_id"))
    return signed.join(named, prints, "left").select(
        F.col("id").alias(id_col), "n_shingles",
        F.when(F.col("n_shingles") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def _to_all_blocks(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """The texts of `nodes` (node, cluster) once for every block of the cluster, to be compared with it."""
    return texts.join(nodes, ["node", "cluster"], "left_semi").withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))).withColumn("role", F.lit(1))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of `docs` that stand for their group: those whose id is their component's smallest.

    Of rows that share an id, one stays; rows with a null id all stay.
    """
    found = stored(similar_groups(docs, id_col=id_col, text_col=text_col, **options), "groups").select(
        F.col(id_col).alias("_id"), "component_id")
    here = docs[id_col] == F.col("_id")
    kept = docs.join(found.where("component_id < _id").select("_id").distinct(), here, "left_anti")
    shared = found.where("_id is not null").groupBy("_id").count().where("count > 1").select("_id")
    if shared.isEmpty():
        return kept
    return kept.join(shared, here, "left_anti").unionByName(kept.join(shared, here, "left_semi").dropDuplicates([id_col]))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 4-word n-grams agree in 85 % or more."""
    return similar_groups(read_table(spark, tables_dir, "documents"))
