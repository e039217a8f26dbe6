"""Byte-level BPE encoding and decoding through a sentencepiece model made from a rank table.

A rank table lists byte strings and their ranks.  Its merges are those of a sentencepiece BPE model whose
pieces are the same strings, with one character for each byte, scored by negative rank.  Such a model is
written here directly from the table, without training.
"""

from __future__ import annotations

import base64
import hashlib
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from countwatch.llm.common import map_batches, read_table, ready

#: How texts are split before merging: contractions, letters, digits, other signs, white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A character beyond ASCII for each byte.
_CHARACTERS = {b: chr(0x100 + b) for b in range(256)}
_SLICE = 1 << 20


def rank_table(path: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """The rank file's content; by default `name` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as fh:
        return fh.read()


def _field(number: int, value: bytes | int | float) -> bytes:
    """One field in protocol buffer format: bytes, a whole number or a 32-bit float."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _spelt(piece: bytes) -> str:
    return piece.decode("latin-1").translate(_CHARACTERS)


def sentencepiece_model(pieces: list[bytes]) -> bytes:
    """A sentencepiece BPE model of `pieces`, in order of rank, that leaves its input as it is.

    Ids are ranks.  The model format asks for an unknown piece, which takes the id after them.
    """
    def entry(text: str, score: float, kind: int) -> bytes:
        return _field(1, _field(1, text.encode()) + _field(2, score) + _field(3, kind))

    normal, unknown, bpe = 1, 2, 2
    trainer = _field(3, bpe) + _field(4, len(pieces) + 1) + _field(40, len(pieces))
    # Neither a space in front, nor extra spaces removed, nor spaces replaced.
    normalizer = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join([*(entry(_spelt(p), -float(rank), normal) for rank, p in enumerate(pieces)),
                     entry("<unk>", 0.0, unknown), _field(2, trainer), _field(3, normalizer)])


class RankCodec:
    """Encodes texts to ids and back.  `kept` bounds the split strings whose ids stay in memory."""

    def __init__(self, ranks: bytes, split: str = SPLIT, kept: int = 500_000):
        from sentencepiece import SentencePieceProcessor

        table = {int(rank): base64.b64decode(piece) for piece, rank in map(bytes.split, ranks.splitlines())}
        if sorted(table) != list(range(len(table))):
            raise ValueError("ranks must be 0, 1, ... without gaps")
        self.pieces = [table[i] for i in range(len(table))]
        self.whole = {p: [i] for i, p in enumerate(self.pieces)}
        self.model = SentencePieceProcessor(model_proto=sentencepiece_model(self.pieces))
        self.split, self.kept = regex.compile(split), kept
        self.cut = regex.compile(r" (?=\p{L})")
        self.known: dict[str, list[int]] = {}

    def _slices(self, text: str) -> Iterator[str]:
        """A long text in slices cut before a space and a letter, where a split string always begins."""
        at = 0
        while len(text) - at > _SLICE:
            cut = self.cut.search(text, at + _SLICE)
            if not cut:
                break
            yield text[at:cut.start()]
            at = cut.start()
        yield text[at:] if at else text

    def _ids(self, part: str) -> list[int]:
        """Ids of one split string: a piece of the table as such, others by merging."""
        spelt = part.encode()
        ids = self.whole.get(spelt) or self.model.encode(_spelt(spelt))
        if len(part) <= 64:
            if len(self.known) >= self.kept:
                self.known.clear()
            self.known[part] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text; special strings in it are ordinary text."""
        out = []
        for piece in self._slices(text):
            ids: list[int] = []
            for part in self.split.findall(piece):
                ids += self.known.get(part) or self._ids(part)
            out.append(np.array(ids, np.uint32))
        return out[0] if len(out) == 1 else np.concatenate(out)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for."""
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))


_codecs: dict[int, RankCodec] = {}


def _task_codec(ranks: bytes) -> RankCodec:
    """One codec for each worker process, so consecutive tasks share it."""
    key = hash(ranks)
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = RankCodec(ranks)
    return _codecs[key]


def _over_texts(docs: DataFrame, id_col: str, source: str, ranks: str | None, columns: dict, row) -> DataFrame:
    """Per row of `docs`: its id and what row(codec, value) returns for the column `source`."""
    spark = docs.sparkSession
    ready(spark)
    table = spark.sparkContext.broadcast(rank_table(ranks))

    def make():
        codec = _task_codec(table.value)

        def work(batch):
            found = zip(*(row(codec, value) for value in batch.column(1).to_pylist()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, kind) for c, (_, kind) in zip(found, columns.values()))],
                ["id", *columns])

        return work

    rows = docs.select(docs[id_col].alias("id"), docs[source].alias("value"))
    kind = rows.schema["id"].dataType.simpleString()
    schema = ", ".join([f"id {kind}", *(f"{name} {sql}" for name, (sql, _) in columns.items())])
    return map_batches(rows, make, schema).withColumnRenamed("id", id_col)


def encode_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """The id column and `tokens`, an array of ids, for every row of `docs`.

    Null and empty texts have no tokens.  Repeated rows and null ids give a row each; other columns are
    ignored.  `ranks` is the rank file's path.
    """
    return _over_texts(docs, id_col, text_col, ranks, {"tokens": ("array<int>", pa.list_(pa.int32()))},
                       lambda codec, text: (codec.encode(text or "").astype(np.int32),))


def decode_tokens(tokens: DataFrame, id_col: str = "doc_id", tokens_col: str = "tokens", ranks: str | None = None) -> DataFrame:
    """The id column and `text`, the bytes that each row's ids stand for; null ids give no bytes."""
    return _over_texts(tokens, id_col, tokens_col, ranks, {"text": ("binary", pa.binary())},
                       lambda codec, ids: (codec.decode(np.array(ids or [], np.int64)),))


def _digest(codec: RankCodec, text: str | None) -> tuple[int, str, str]:
    ids = codec.encode(text or "")
    listed = " ".join(map(str, ids.tolist())).encode()
    return len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(codec.decode(ids)).hexdigest()


def round_trip_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", ranks: str | None = None) -> DataFrame:
    """Per row of `docs`: n_tokens, and SHA-256 of the ids (decimal, joined by spaces) and of the decoded bytes.

    Null texts count as empty.  Repeated rows and null ids give a row each; other columns are ignored.
    """
    return _over_texts(docs, id_col, text_col, ranks, {
        "n_tokens": ("bigint", pa.int64()), "ids_sha256": ("string", pa.string()), "decoded_sha256": ("string", pa.string())}, _digest)


def document_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded and decoded, as digests."""
    return round_trip_digests(read_table(spark, tables_dir, "documents"))
