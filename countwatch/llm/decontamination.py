"""Finds and removes passages of benchmark items in documents with a generalised suffix automaton."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countwatch.llm.common import read_table, ready, stored
from countwatch.llm.words import ALPHANUMERIC_LOWER, split_words, text_chunks

WINDOW = 13


class ItemAutomaton:
    """Suffix automaton of all items' word sequences.

    A state stands for word sequences that end at the same places of the items.  `grams[s]` has the
    items that hold the last `window` words of state s; `shorts[s]` the items shorter than a window
    that end there, with their lengths.
    """

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW):
        self.window = window
        self.words = np.unique(np.concatenate([w for _, w in items])) if items else np.zeros(0, np.uint64)
        self.step: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.shortest = min([window, *(len(w) for _, w in items if len(w))])
        coded = [(name, np.searchsorted(self.words, w).tolist()) for name, w in items if len(w)]
        for _, item in coded:
            last = 0
            for word in item:
                last = self._extend(last, word)
        self.grams: dict[int, set[str]] = defaultdict(set)
        ends: dict[int, list[tuple[int, str]]] = defaultdict(list)
        for name, item in coded:
            state = 0
            for i, word in enumerate(item):
                state = self.step[state][word]
                if i + 1 >= window:
                    state = self.shortened(state)
                    self.grams[state].add(name)
            if len(item) < window:
                ends[state].append((len(item), name))
        self.shorts: dict[int, list[tuple[int, str]]] = {}
        for state in sorted(range(len(self.link)), key=self.length.__getitem__):
            found = ends.get(state, []) + (self.shorts.get(self.link[state], []) if state else [])
            if found:
                self.shorts[state] = found

    def _new(self, length: int, link: int, step: dict[int, int]) -> int:
        self.step.append(step)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def _extend(self, last: int, word: int) -> int:
        """Add one word after the sequence of state `last`; the state of the longer sequence."""
        known = self.step[last].get(word)
        if known is not None:
            return known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        new = self._new(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.step[last]:
            self.step[last][word] = new
            last = self.link[last]
        if last >= 0:
            known = self.step[last][word]
            self.link[new] = known if self.length[known] == self.length[last] + 1 else self._split(last, known, word)
        return new

    def _split(self, state: int, known: int, word: int) -> int:
        """Give the shorter sequences of state `known` a state of their own."""
        short = self._new(self.length[state] + 1, self.link[known], dict(self.step[known]))
        self.link[known] = short
        while state >= 0 and self.step[state].get(word) == known:
            self.step[state][word] = short
            state = self.link[state]
        return short

    def shortened(self, state: int) -> int:
        """The state that holds the last `window` words of a state with at least as many."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def match(self, words: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an item's window, and the items whose windows occur."""
        code = np.searchsorted(self.words, words)
        known = np.zeros(len(words), bool)
        inside = code < len(self.words)
        known[inside] = self.words[code[inside]] == words[inside]
        covered, found = np.zeros(len(words) + 1, np.int64), set()
        # Only stretches of item words that could hold the shortest window are followed.
        edges = np.flatnonzero(np.diff(np.concatenate(([False], known, [False]))))
        for first, last in edges.reshape(-1, 2).tolist():
            if last - first >= self.shortest:
                self._follow(code[first:last].tolist(), first, covered, found)
        return np.cumsum(covered[:-1]) > 0, found

    def _follow(self, words, first, covered, found) -> None:
        state, length = 0, 0
        for i, word in enumerate(words, first + 1):
            while state and word not in self.step[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.step[state]:
                state, length = self.step[state][word], length + 1
            if length >= self.window:
                found |= self.grams[self.shortened(state)]
                covered[i - self.window] += 1
                covered[i] -= 1
            for size, name in self.shorts.get(state, ()):
                if size <= length:
                    found.add(name)
                    covered[i - size] += 1
                    covered[i] -= 1


def _automata(benchmark: DataFrame, item_col: str, text_col: str, most_words: int) -> list[ItemAutomaton]:
    """Automata of at most `most_words` words each (or one longer item)."""
    held, size, out = [], 0, []
    for row in benchmark.select(F.col(item_col).cast("string"), text_col).toLocalIterator():
        words = split_words([(row[1] or "").encode()], ALPHANUMERIC_LOWER).hash
        if held and size + len(words) > most_words:
            out.append(ItemAutomaton(held))
            held, size = [], 0
        held.append((row[0] or "", words))
        size += len(words)
    return [*out, ItemAutomaton(held)]


_MATCH = "n_words bigint, items array<string>, spans array<struct<word:bigint,past:bigint,byte:bigint,end:bigint>>"


def _matcher(spark: SparkSession, automaton: ItemAutomaton):
    """A column function: a text's words, the items that occur, and its passages."""
    shared = spark.sparkContext.broadcast(automaton)

    @F.pandas_udf(_MATCH)
    def match(column: pd.Series) -> pd.DataFrame:
        texts, out = [t.encode() for t in column], []
        for first, last in text_chunks(texts):
            found = split_words(texts[first:last], ALPHANUMERIC_LOWER)
            for i in range(last - first):
                a, b = found.bounds[i], found.bounds[i + 1]
                hit, names = shared.value.match(found.hash[a:b])
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit.astype(np.int8), [0])))) if names else hit[:0]
                out.append((int(b - a), sorted(names), [
                    {"word": x, "past": y, "byte": int(found.start[a + x] - found.offset[i]),
                     "end": int(found.end[a + y - 1] - found.offset[i])} for x, y in edges.reshape(-1, 2).tolist()]))
        return pd.DataFrame(out, columns=["n_words", "items", "spans"])

    return match


def _join_spans(spans):
    """Overlapping and touching passages as one, in order."""
    def add(done, s):
        last = F.element_at(done, -1)
        longer = F.struct(last["word"].alias("word"), F.greatest(last["past"], s["past"]).alias("past"),
                          last["byte"].alias("byte"), F.greatest(last["end"], s["end"]).alias("end"))
        meets = (F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["past"] >= s["word"])
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(s)))

    return F.aggregate(F.sort_array(spans), F.slice(spans, 1, 0), add)


def with_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                  item_text_col: str = "text", most_words: int = 100_000) -> DataFrame:
    """`docs` with a column `_match`: n_words, items, spans and n_hit of each text.

    A passage is a maximal run of words inside windows of 13 consecutive item words; an item with
    fewer is one window.  Spans give its first and past-last word and byte.  Null texts have no
    words.  Items that share an id count as one; a null item id reads as the empty text.

    A task holds one automaton of at most `most_words` item words.  A larger benchmark takes several
    passes over the documents, which are written to the scratch folder in between.
    """
    spark = docs.sparkSession
    ready(spark)
    text = F.coalesce(F.col(text_col), F.lit(""))
    first, *more = _automata(benchmark, item_col, item_text_col, most_words)
    docs = docs.withColumn("_match", _matcher(spark, first)(text))
    for automaton in more:
        docs = stored(docs, "passages").withColumn("_next", _matcher(spark, automaton)(text))
        docs = docs.withColumn("_match", F.struct(
            F.col("_match.n_words"), F.array_sort(F.array_union("_match.items", "_next.items")).alias("items"),
            _join_spans(F.concat("_match.spans", "_next.spans")).alias("spans"))).drop("_next")
    n_hit = F.aggregate("_match.spans", F.lit(0).cast("bigint"), lambda n, s: n + s["past"] - s["word"])
    return docs.withColumn("_match", F.col("_match").withField("n_hit", n_hit))


def _contaminated(share: int):
    """Whether one in `share` of a document's words, or more, lies in passages."""
    return (F.col("_match.n_hit") > 0) & (share * F.col("_match.n_hit") >= F.col("_match.n_words"))


def find_contamination(docs: DataFrame, benchmark: DataFrame, share: int = 20, id_col: str = "doc_id",
                       text_col: str = "text", **options) -> DataFrame:
    """id, n_words, n_hit, n_items, items, spans and contaminated for every row of `docs`.

    Repeated rows and null ids give a row each; columns other than the two named are ignored.  See
    `with_passages` for passages and options.
    """
    rows = with_passages(docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")), benchmark, **options)
    return rows.select(
        F.col("id").alias(id_col), "_match.n_words", "_match.n_hit", F.size("_match.items").cast("bigint").alias("n_items"),
        "_match.items", "_match.spans", _contaminated(share).alias("contaminated"))


def remove_passages(docs: DataFrame, benchmark: DataFrame, share: int = 20, longest: int | None = None,
                    text_col: str = "text", **options) -> DataFrame:
    """`docs` without contaminated documents, with the same columns.

    The other documents stay as they are unless `longest` is given: then passages of more words than
    that are cut out of them.
    """
    found = with_passages(docs, benchmark, text_col, **options).where(~_contaminated(share))
    if longest is not None:
        cut = F.filter("_match.spans", lambda s: s["past"] - s["word"] > longest)

        @F.pandas_udf("string")
        def without(texts: pd.Series, spans: pd.Series) -> pd.Series:
            out = []
            for text, gone in zip(texts, spans):
                raw, at, kept = text.encode(), 0, []
                for s in gone:
                    kept.append(raw[at:s["byte"]])
                    at = s["end"]
                out.append(b"".join([*kept, raw[at:]]).decode())
            return pd.Series(out)

        found = found.withColumn(text_col, F.when(F.size(cut) > 0, without(F.coalesce(text_col, F.lit("")), cut))
                                 .otherwise(F.col(text_col)))
    return found.drop("_match")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all documents, with a digest of the items found."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
