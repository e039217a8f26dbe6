"""Importance resampling, the rank-table codec and the filter audit against brute-force versions, on
small texts made up here with nulls, empty and long texts, repeated rows and clashing column names."""

import base64
import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import pytest

from countwatch.llm import filter_audit, piece_codec, target_resampling

SCHEMA = "doc_id long, text string, lang string, n_words long, id long, rank int, filter string"


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(11)
    words = ["The", "river", "ÄRGER", "x1", "run.", "don't", "日本", "NASA", "a-b", "5%", "sum", "of", "set"]
    out = [(i, " ".join(rnd.choice(words) + rnd.choice(["", "s", "ed", "ing", "ly"]) for _ in range(rnd.choice([3, 30, 99, 100, 130]))),
            rnd.choice(["en", "de", None]), -1, -1, -1, "A") for i in range(60)]
    texts = [None, "", " \n\t\x0b ", "one", "One two", "Long, long " * 120_000, "a <|endoftext|> b  c\n\n", "a <|endoftext|> b  c\n\n",
             "tab\there\x85   x  ", "\x00\x1c\x1f 'll 12345 \U0001f600!!", "DDDD" * 50, out[3][1], out[3][1]]
    return out + [(100 + i, t, "en", None, None, None, None) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def library():
    import tiktoken

    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, piece_codec.rank_table().splitlines())}
    return tiktoken.Encoding("own", pat_str=piece_codec.SPLIT, mergeable_ranks=ranks, special_tokens={})


def test_codec_equals_the_library(docs, rows, library):
    got = {r.doc_id: r for r in piece_codec.round_trip_digests(docs).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        assert got[doc][1:] == (len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
                                hashlib.sha256((text or "").encode()).hexdigest())


def test_encoded_texts_decode_to_themselves(docs, rows):
    back = piece_codec.decode_tokens(piece_codec.encode_texts(docs)).collect()
    assert {r.doc_id: bytes(r.text).decode() for r in back} == {r[0]: r[1] or "" for r in rows}


def test_codec_equals_the_library_on_odd_characters(library):
    codec = piece_codec.RankCodec(piece_codec.rank_table(), kept=100)
    rnd = random.Random(2)
    signs = [*"  \n\t'sab12.é日", "\x1c", "\x85", "᠎", "​", "　", "\U0001f468", "́", "½", "ſ"]
    for _ in range(5_000):
        text = "".join(rnd.choice(signs) for _ in range(rnd.randrange(12)))
        assert codec.encode(text).tolist() == library.encode_ordinary(text), repr(text)


def _resampled(rows, target, percent, least, seed):
    lower = {c: c + 32 for c in range(65, 91)}
    bucket = lambda f: zlib.crc32(f.encode()) % 10_000

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(lower))
        return len(words), [bucket(f) for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]

    found = [(r[0], *features(r[1])) for r in rows]
    s = Counter(b for *_, fs in found for b in fs)
    t = Counter(b for x in target for b in features(x)[1])
    gain = lambda b: math.floor(1000 * math.log(
        (t[b] + 1) * (s.total() + 10_000) / ((s[b] + 1) * (t.total() + 10_000))))
    out = {}
    for doc, words, fs in found:
        weight = sum(map(gain, fs)) // len(fs) if fs else 0
        h = int(hashlib.sha256(f"{seed}:{doc}".encode()).hexdigest()[:8], 16)
        out[doc] = [len(fs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, words]
    order = sorted((d for d in out if out[d][4] >= least), key=lambda d: (-out[d][2], d))
    for rank, doc in enumerate(order[:percent * len(order) // 100], 1):
        out[doc][3] = rank
    return out


@pytest.mark.parametrize("target", [["the river runs", None, "Sums of SETS"], []])
def test_resampling_equals_brute_force(spark, docs, rows, target):
    texts = spark.createDataFrame([(t,) for t in target], "text string")
    got = {r.doc_id: list(r)[1:] for r in target_resampling.resample(docs, texts).collect()}
    assert got == _resampled(rows, target, 25, 20, 7)


def test_resampling_draws_repeated_rows_and_null_ids(spark):
    text = "word " * 25
    docs = spark.createDataFrame([(1, text), (1, text), (None, text), (None, None)], "doc_id long, text string")
    out = target_resampling.resample(docs, docs, percent=100).collect()
    assert sorted(r["rank"] for r in out if r["rank"]) == [1, 2, 3] and len(out) == 4


def test_runs_of_words_cross_slices(monkeypatch):
    text = b"ab cd ef gh ij kl"
    whole = Counter(h for _, hashes in target_resampling.run_hashes(text, 3) for h in hashes)
    monkeypatch.setattr(target_resampling, "_SLICE", 1)
    pieces = list(target_resampling.run_hashes(text, 3))
    assert len(pieces) == 6 and Counter(h for _, hashes in pieces for h in hashes) == whole
    assert zlib.crc32(b"cd ef gh") in whole and whole.total() == 6 + 5 + 4


def _audited(rows, labels):
    first, fails = {}, {}
    for doc, text, *_ in rows:
        first[text or ""] = min(doc, first.get(text or "", doc))
    for doc, text, *_ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails[doc] = {c for c, failed in zip("ABCDE", [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            bool(re.search(r"[#$%&*|]", text)), first[text] < doc]) if failed}
    out, share = {}, Counter()
    for order in map("".join, permutations("ABCDE")):
        for doc, _, part, *_ in rows:
            good, toxic = labels.get(doc, (0, 0))
            for i, c in enumerate(order):
                at = out.setdefault((part or "", order, i + 1), [0] * 6)
                before = bool(fails[doc] & set(order[:i]))
                removed = c in fails[doc] and not before
                share[part or "", c] += removed
                for k, n in enumerate([not before and c not in fails[doc], removed, c in fails[doc] and before,
                                       fails[doc] == {c}, removed and good == 1, removed and toxic == 1]):
                    at[k] += n
    return {k: (*v, share[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_audit_equals_brute_force(spark, docs, rows):
    labels = {doc: (doc % 2, None if doc % 3 else 1) for doc, *_ in rows if doc % 5}
    table = spark.createDataFrame([(d, *v) for d, v in labels.items()], "doc_id long, quality int, toxic int")
    got = {tuple(r[:3]): tuple(r[3:]) for r in filter_audit.audit_filters(docs, table).collect()}
    assert got == _audited(rows, labels)


def test_audit_lists_steps_that_nothing_reaches(spark):
    docs = spark.createDataFrame([(1, "short", None), (None, None, None)], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    out = filter_audit.audit_filters(docs, labels).collect()
    assert len(out) == 600 and {r.part for r in out} == {""}
    assert all(r.kept == 0 and r.removed == (2 if r.step == 1 else 0) for r in out if r.filter_order[0] == "A")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert target_resampling.resample(none, none).count() == 0
    assert piece_codec.round_trip_digests(none).count() == 0
    assert filter_audit.audit_filters(none, labels).count() == 0
