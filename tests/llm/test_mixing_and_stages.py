"""The source mix, the quality models and the pipeline's stages against plain versions, on texts made up here."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from countwatch.llm import mixing, quality_classifier
from countwatch.llm.document_stats import COUNTS, SHAPES, document_stats

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.mark.parametrize("size", [1, 2, 3, 10, 1000])
def test_permuted_numbers_are_a_permutation(spark, size):
    got = [r[0] for r in spark.range(size).select(
        mixing.permuted(F.col("id"), F.lit(size).cast("bigint"), F.lit("a"))).collect()]
    assert sorted(got) == list(range(size))
    assert size < 1000 or abs(np.corrcoef(got, range(size))[0, 1]) < 0.1


def _targets(sizes, most):
    """Share out by weight, cut at the limits and share the excess again until nothing is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (1, 2, 3)[i % 3] for i, s in enumerate(names)}
    fixed, left = {}, float(sum(sizes.values()))
    while True:
        free = [s for s in names if s not in fixed]
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return {**fixed, **share}
        for s in over:
            fixed[s] = most * sizes[s]
            left -= fixed[s]


@pytest.mark.parametrize("sizes", [
    {"a": 900, "b": 30, "c": 5, None: 300}, {"a": 10}, {"x": 1, "y": 1000, "z": 1, "é": 7}, {"a": 5, "b": 0, None: 50}])
def test_targets_share_the_excess_again(spark, sizes):
    rows = spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(_targets(sizes, 3))


def test_draws_fill_shards_and_read_blocks_evenly(spark):
    cfg = mixing.MixConfig(block_words=10, shard_blocks=16)
    sizes = {"a": 4_003, "b": 700, None: 95}
    targets = mixing.source_targets(spark.createDataFrame([(s, n) for s, n in sizes.items()], "source string, size long"), cfg)
    draws = mixing.draw_blocks(targets, cfg).collect()
    slots = defaultdict(list)
    for d in draws:
        slots[d.shard].append(d.slot)
    assert sorted(slots) == list(range(len(slots)))
    assert all(sorted(s) == list(range(16)) for k, s in slots.items() if k < len(slots) - 1)
    read = Counter((d.source, d.block) for d in draws)
    for t in targets.collect():
        mine = [n for (s, _), n in read.items() if s == t.source]
        assert max(mine) - (min(mine) if len(mine) == -(-t.source_size // 10) else 0) <= 1
        assert sum(d.words for d in draws if d.source == t.source) == round(t.target)
    # Counts per shard vary as in random draws, rather than coming out equal or in runs.
    of_a = Counter(d.shard for d in draws if d.source == "a")
    share = sum(of_a.values()) / len(draws)
    assert 0.3 < np.var([of_a[k] for k in range(len(slots) - 1)]) / (16 * share * (1 - share)) < 3


def _documents(spark, rows):
    return spark.createDataFrame([(i, t, s, len(t or ""), "x") for i, t, s in rows],
                                 "doc_id long, text string, source string, n_chars int, taken string")


def test_mixed_documents_hold_the_words_that_the_mix_takes(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(f"{i}w{k}" for k in range(rnd.choice([1, 5, 80]))), rnd.choice(["a", "b", None])) for i in range(60)]
    docs = _documents(spark, [*rows, (90, None, "a"), (91, " \n", "b")])
    cfg = mixing.MixConfig(block_words=8)
    mixed = mixing.mixed_documents(docs, cfg)
    assert mixed.columns == docs.columns
    words, text, total = defaultdict(Counter), {i: t for i, t, _ in rows}, Counter()
    source = {i: s for i, _, s in rows}
    for r in mixed.collect():
        found = WORD.findall(r.text)
        assert found and len(set(found)) == len(found) and r.n_chars == len(r.text) and r.taken == "x"
        words[r.doc_id].update(found)
        total[source[r.doc_id]] += len(found)
    assert all(set(w) <= set(text[i].split()) and max(w.values()) - min(w.values()) <= 1 for i, w in words.items())
    targets = {source[r.doc_id]: r.target for r in mixing.mix_sources(docs, cfg).collect() if r.doc_id < 90}
    assert all(abs(total[s] - t) <= 1 for s, t in targets.items())


def _plain_counts(text):
    words = WORD.findall(text)
    places = defaultdict(list)
    for i in range(len(words) - 7):
        places[tuple(words[i:i + 8])].append(i)
    inside = {i + k for p in places.values() if len(p) > 1 for i in p for k in range(8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside)]


def test_document_counts_equal_plain_ones():
    rnd = random.Random(5)
    pieces = ["a", "b", "#", "é", "日本", "\n", "\n", " ", "\t", "\x0b", " ", "\x1c", "<|", "word"]
    texts = ["", "\n\n", "a " * 30] + ["".join(rnd.choice(pieces) + rnd.choice(["", " "]) for _ in range(rnd.randrange(90))) for _ in range(1500)]
    got = document_stats([t.encode() for t in texts])[0]
    assert len(COUNTS) == got.shape[1] and got.tolist() == [_plain_counts(t) for t in texts]


def test_discriminant_equals_plain_log_densities():
    rng = np.random.default_rng(6)
    shapes = np.abs(rng.normal(0.3, 0.1, (300, len(SHAPES))))
    shapes[:, 0], labels = np.log(200), np.arange(300) % 2
    shapes[labels == 1, 2:5] += 0.2
    model = quality_classifier.QuadraticDiscriminant.fit(shapes, labels)
    weight = 200 / 220
    usual = np.median(shapes[labels == 1], axis=0)
    x = usual + weight * (shapes - usual)
    x[:, 0] = 0
    x = np.log(x + 0.02)
    means = [x[labels == c].mean(axis=0) for c in (0, 1)]
    pooled = sum((x[labels == c] - means[c]).T @ (x[labels == c] - means[c]) for c in (0, 1)) / 300
    density = []
    for c in (0, 1):
        own = 0.9 * np.cov(x[labels == c].T, bias=True) + 0.1 * pooled
        own = 0.9 * own + 0.1 * np.diag(np.diag(own)) + 1e-3 * np.eye(len(own))
        away = x - means[c]
        density.append(-0.5 * np.einsum("ij,jk,ik->i", away, np.linalg.inv(own), away) - 0.5 * np.linalg.slogdet(own)[1])
    assert np.allclose(model.evidence(shapes), np.arcsinh(density[1] - density[0]))
