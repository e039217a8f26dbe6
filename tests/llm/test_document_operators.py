"""Document operators against brute-force versions, on small texts made up here with odd rows:
nulls, empty and blank texts, repeated rows, a very long text, and columns with clashing names."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from countwatch.llm import (
    context_model, decontamination, language_scores, mixing, ngram_join, quality_classifier, quality_rules,
    set_trie, sharding, simple8b, token_counts, token_files,
)
from countwatch.llm.document_stats import SHAPES, document_stats

SCHEMA = "doc_id long, text string, lang string, source string, n_words long, shard int"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(4)
    base = [[rnd.choice(["the", "of", "Ärger", "x1", "run.", "don't", "日本"]) + rnd.choice("abcdefgh") for _ in range(70)]
            for _ in range(5)]
    out = []
    for i in range(60):
        words = list(rnd.choice(base))
        for _ in range(rnd.choice([0, 1, 2, 9])):
            words[rnd.randrange(len(words))] = rnd.choice("uvwxyz")
        out.append((i, " ".join(words), "en", rnd.choice(["a", "b", "c", None]), -1, -1))
    texts = [None, "", " \n\t ", "one", "One two", "long " * 20_000, "a <|endoftext|> b  c\n\n", "a <|endoftext|> b  c\n\n"]
    out += [(100 + i, t, None, "a", None, None) for i, t in enumerate(texts)]
    return [*out, out[0], (None, "no id here", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    from countwatch.llm.tokenizing import tokenizer_text

    return Tokenizer.from_str(tokenizer_text(None))


def test_token_counts_equal_the_library(docs, rows, tokenizer):
    got = Counter(tuple(r) for r in token_counts.count_tokens(docs).collect())
    want = Counter()
    for doc, text, *_ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        want[doc, len((text or "").encode()), n, n > 1024] += 1
    assert got == want


def test_token_files_round_trip(spark, docs, rows, tokenizer, tmp_path):
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, run_tokens=500)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0))
    assert [r.doc_id for r in got] == [r[0] for r in order]
    assert [r.tokens for r in got] == [tokenizer.encode(r[1] or "", add_special_tokens=False).ids + [2] for r in order]
    assert [r.start for r in got] == list(np.cumsum([0, *(r.n_tokens for r in got[:-1])]))
    digest = {r.start: r.ids_crc32 for r in token_files.token_digest(spark, path).collect()}
    assert digest == {r.start: zlib.crc32(np.array(r.tokens, "<u4").tobytes()) for r in got}


@pytest.mark.parametrize("bits", [1, 7, 16, 31, 60, 64])
def test_simple8b_round_trip(bits):
    rng = np.random.default_rng(bits)
    for n in (0, 1, 255, 256, 257, 1000):
        values = rng.integers(0, 1 << 63, n, dtype=np.uint64) * np.uint64(2) >> rng.integers(64 - bits, 64, n).astype(np.uint64)
        words, offsets = simple8b.encode(values)
        assert (simple8b.decode(words, n, offsets) == values).all()


def _brute_groups(rows, size, percent):
    grams, label = {}, {}
    for doc, text, *_ in rows:
        if doc is not None:
            w = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
            grams[doc] = {tuple(w)} if 0 < len(w) < size else {tuple(w[i:i + size]) for i in range(len(w) - size + 1)}
            label[doc] = doc
    for a in grams:
        for b in grams:
            if a < b and 100 * len(grams[a] & grams[b]) >= percent * len(grams[a] | grams[b]) > 0:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {d: (len(grams[d]), label[d]) for d in grams}


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_a_part(percent):
    rng = np.random.default_rng(percent)
    for n in [*range(2, 60), *rng.integers(60, 2000, 200).tolist()]:
        grams = rng.integers(0, 1 << 63, 2 * n).astype(np.uint64)
        lost = int(rng.integers(0, (100 - percent) * n // 100 + 1))
        # `lost` grams go and as many new ones come as the limit still allows.
        new = max(0, (100 * (n - lost)) // percent - n)
        one, two = np.unique(grams[:n]), np.unique(grams[lost:n + new])
        assert 100 * len(np.intersect1d(one, two)) >= percent * len(np.union1d(one, two))
        if lost or new:
            assert len(np.intersect1d(ngram_join.equal_parts(one, percent), ngram_join.equal_parts(two, percent)))


@pytest.mark.parametrize("block", [1_500_000, 300])
def test_similar_groups_equal_comparing_all_pairs(docs, rows, block):
    found = ngram_join.similar_groups(docs, block_ngrams=block, typical=1).collect()
    assert {r[0]: (r[1], r[2]) for r in found if r[0] is not None} == _brute_groups(rows, 4, 85)
    assert len(found) == len(rows)


def test_one_document_of_each_group_stays(docs, rows):
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    want = sorted(d for d, (_, c) in _brute_groups(rows, 4, 85).items() if d == c)
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == want


def test_prefix_tree_finds_all_similar_sets():
    rng = np.random.default_rng(0)
    for _ in range(60):
        base = rng.random(40) < 0.6
        sets = [np.flatnonzero(base ^ (rng.random(40) < 0.06)) for _ in range(20)]
        tree = set_trie.SetTrie(sets)
        for s in sets[:5]:
            want = [i for i, t in enumerate(sets) if 100 * len(np.intersect1d(s, t)) >= 85 * len(np.union1d(s, t))]
            assert sorted(tree.similar(s, len(s), 85)) == want


def test_set_groups_equal_comparing_all_pairs_and_search_only_for_likely_sets(monkeypatch):
    rng = np.random.default_rng(1)
    bases = [rng.integers(0, 1 << 63, 300).astype(np.uint64) * np.uint64(2) for _ in range(60)]
    sets = [np.unique(np.concatenate((b[rng.random(300) < 0.9], bases[0][:5]))) for b in bases for _ in range(4)]
    sets += [b[:k] for b in bases[:5] for k in (1, 2, 9)]
    sets = [np.sort(s) for s in sets]
    searches, search = [], set_trie.SetTrie.similar
    monkeypatch.setattr(set_trie.SetTrie, "similar", lambda *args: searches.append(1) or search(*args))
    groups = set_trie.SetGroups(sets, 80)
    groups.link_members()
    want = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j in range(i):
            both = len(np.intersect1d(one, sets[j]))
            if 100 * both >= 80 * (len(one) + len(sets[j]) - both) and want[i] != want[j]:
                want = [want[j] if w == want[i] else w for w in want]
    assert len(set(zip(want, groups.labels.tolist()))) == len(set(want)) == len(set(groups.labels.tolist()))
    assert len(searches) < len(sets)


@pytest.mark.parametrize("most_words", [100_000, 40])
def test_passages_equal_looking_up_every_window(spark, most_words):
    rnd = random.Random(2)
    text = lambda n: " ".join(rnd.choices("abC", k=n))
    rows = [(i, text(rnd.randrange(50))) for i in range(80)] + [(80, None)]
    items = [(i, text(rnd.choice([0, 4, 6, 13, 14, 20]))) for i in range(20)] + [(None, None)]
    windows = defaultdict(set)
    for item, t in items:
        w = (t or "").lower().split()
        for i in range(max(1, len(w) - 12)) if w else ():
            windows[tuple(w[i:i + 13])].add(str(item))
    want = {}
    for doc, t in rows:
        w, hit, found = (t or "").lower().split(), set(), set()
        for n in {len(k) for k in windows}:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        want[doc] = (len(w), len(hit), sorted(found))
    docs, bench = spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    got = decontamination.find_contamination(docs, bench, most_words=most_words).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in got} == want


def test_mix_meets_targets_within_three_readings(docs, rows):
    got = mixing.mix_sources(docs, mixing.MixConfig(block_words=16)).collect()
    again = mixing.mix_sources(docs, mixing.MixConfig(block_words=16)).collect()
    assert len(got) == len(rows) and Counter(got) == Counter(again)
    source, taken, target = {r[0]: r[3] for r in rows}, Counter(), {}
    for r in got:
        assert 0 <= r.taken <= 3 * r["size"]
        taken[source[r.doc_id]] += r.taken
        target[source[r.doc_id]] = (r.target, r.source_size)
    assert all(abs(taken[s] - t) <= 1 and t <= 3 * size for s, (t, size) in target.items())
    assert abs(sum(t for t, _ in target.values()) - sum(size for _, size in target.values())) < 1e-6


def test_shards_are_even_and_without_gaps(docs, rows):
    got = sharding.shard_documents(docs, shards=7).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1 and len(got) == len(rows)
    for total in (1, 2, 5, 1000, 4097):
        assert sorted(sharding.permute(np.arange(total), total)) == list(range(total))


def _context_model(words, counts):
    keys, word = context_model.context_keys(words)
    return context_model.ContextModel.build(*context_model.all_orders(keys, counts[word]))


def test_context_model_is_a_distribution():
    words = [b"the", b"then", b"a", b"an", b""]
    model = _context_model(words, np.array([5, 2, 7, 1, 3]))
    # After the space every next byte: the end (a space) or a first letter, then anything.
    total = 10 ** model.score([b""])[0]
    for first in range(256):
        if first not in (0, 32):
            ends = [bytes([first]), *(bytes([first, b]) for b in range(33, 40))]
            assert (model.score(ends) < 0).all()
    assert 0 < total < 1 and model.score([b"the"])[0] > model.score([b"teh"])[0] > model.score([b"qqq"])[0]


def test_scores_hold_for_every_row(docs, rows):
    got = language_scores.score_texts(docs, frequent=20).collect()
    count = Counter()
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    held = lambda d: d is not None and zlib.crc32(str(d).encode()) % 7 == 2
    for doc, text, *_ in rows:
        if not held(doc):
            count.update(tokens(text))
    n, v = sum(count.values()), len(count)
    want = {d: (held(d), len(tokens(t)), sum(w in count for w in tokens(t)), n,
                pytest.approx(sum(np.log10((count[w] + 1) / (n + v + 1)) for w in tokens(t)))) for d, t, *_ in rows}
    assert len(got) == len(rows)
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want and all(r.score < 0 for r in got)


def test_scores_use_all_contexts(spark):
    rnd = random.Random(6)
    texts = [" ".join("".join(rnd.choices("abcdefghijklmnopqrstuvwxyz", k=8)) for _ in range(5000)) for _ in range(16)]
    whole = [f"{t} ".encode() for t in texts]
    learnt = [t for i, t in enumerate(whole) if zlib.crc32(str(i).encode()) % 7 != 2]
    model = _context_model(learnt, np.ones(len(learnt), np.int64))
    assert len(model.keys) > 1_000_000
    got = language_scores.score_texts(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), frequent=20)
    assert {r.doc_id: r.score for r in got.collect()} == {
        i: pytest.approx(score) for i, score in enumerate(model.score(whole))}


def test_scores_depend_on_the_order_of_words(spark):
    rows = [*((i, "to be or not to be") for i in range(20)), (100, "be not be or to to")]
    got = {r.doc_id: r.score for r in language_scores.score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[0] > got[100] + 2


def test_quality_models_tell_junk_from_prose(spark, docs):
    rnd = random.Random(1)
    good = [" ".join("".join(rnd.choices("abcdefghij", k=5)) for _ in range(60)) for _ in range(200)]
    junk = [" ".join([rnd.choice(["spam", "buy"])] * 60) for _ in range(100)] + [t.replace(" ", "### ") for t in good[:100]]
    labels = np.array([1] * 200 + [0] * 200)
    shapes = document_stats([t.encode() for t in good + junk])[1]
    train = np.arange(400) % 2 == 0
    trees = quality_rules.BoostedTrees.fit(shapes[train], labels[train], np.array([quality_rules.MONOTONE.get(s, 0) for s in SHAPES]))
    curve = quality_classifier.QuadraticDiscriminant.fit(shapes[train], labels[train])
    for model in (trees, curve):
        assert ((model.score(shapes[~train]) >= 0.5) == labels[~train]).mean() > 0.98
    assert quality_rules.judge_documents(docs, trees).count() == quality_classifier.score_quality(docs, curve).count() == docs.count()
    assert quality_rules.keep_good_documents(docs, trees).columns == docs.columns


def _words(rnd, n):
    return ["".join(rnd.choices("abcdefghijklmnop", k=4)) for _ in range(n)]
