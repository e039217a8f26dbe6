"""Exact byte-level BPE encoding that looks whole words up and merges only what is new.

A tokenizer file with a byte-level pre-tokenizer cuts a text before every space that a
non-space character follows, so the pieces between those cuts encode independently.  Vocabulary
strings that encode alone as one token are found once, ahead of the texts; such pieces never
reach the merge loop.
"""

from __future__ import annotations

import json
import os
import re
from array import array

import numpy as np

#: Unicode white space, as the byte-level pre-tokenizer knows it.
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CUT = re.compile(f" (?=[^{_WHITE}])")
_NOT_PLAIN = re.compile(f" (?:[{_WHITE}]|\\Z)")
#: The pre-tokenizer's pattern for ASCII text with accented Latin letters, and such text.
_LETTER = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u017f"
_LATIN = re.compile(rf"[\x00-\x7f{_LETTER}]*")
_PARTS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?[{_LETTER}]+| ?[0-9]+| ?[^\t-\r 0-9{_LETTER}]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+")


def _byte_symbols() -> str:
    """The printable character that stands for each byte in a byte-level vocabulary: printable
    Latin-1 bytes stand for themselves, the others for characters from U+0100 on, in order."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in own else next(others)) for b in range(256))


_SYMBOLS = _byte_symbols()
_LONGEST_KEPT = 64


def tokenizer_text(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """The tokenizer file's text; by default `name` in the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as fh:
        return fh.read()


class PieceEncoder:
    """Encodes texts to ids exactly as the tokenizers library does, without added special tokens.

    `kept` bounds how many pieces of each of two generations stay in memory beside the
    whole-token table; it affects speed only.
    """

    def __init__(self, definition: str, kept: int = 250_000):
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        before = spec.get("pre_tokenizer") or {}
        if (spec["model"]["type"], before.get("type")) != ("BPE", "ByteLevel") or before.get(
                "add_prefix_space") or not before.get("use_regex", True) or spec.get("normalizer"):
            raise ValueError("a byte-level BPE tokenizer without normalizer or prefix space is needed")
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that match by their surroundings are not supported")
        self.library = Tokenizer.from_str(definition)
        self.library.no_truncation()
        self.library.no_padding()
        self.special = {t["content"]: np.uint32(t["id"]).tobytes() for t in spec["added_tokens"]}
        self._specials = re.compile("(" + "|".join(
            map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.whole = self._whole_tokens()
        self._after_space = _Pieces(self, kept)

    def _whole_tokens(self) -> dict[str, bytes]:
        """Vocabulary strings that encode alone as one token, with that token."""
        ids = [i for i in range(self.library.get_vocab_size()) if self.library.id_to_token(i) not in self.special]
        texts = self.library.decode_batch([[i] for i in ids], skip_special_tokens=False)
        alone = self.library.encode_batch_fast(texts, add_special_tokens=False)
        return {t: np.uint32(i).tobytes() for i, t, e in zip(ids, texts, alone) if e.ids == [i]}

    def _merge(self, piece: str) -> bytes:
        """Ids of a piece: its parts that are whole tokens directly, the others by merging."""
        if not _LATIN.fullmatch(piece):
            return np.array(self.library.encode(piece, add_special_tokens=False).ids, np.uint32).tobytes()
        out = []
        for part in _PARTS.findall(piece):
            ids = self.whole.get(part)
            if ids is None:
                symbols = part.encode().decode("latin-1").translate(_SYMBOLS)
                ids = array("I", [t.id for t in self.library.model.tokenize(symbols)]).tobytes()
            out.append(ids)
        return b"".join(out)

    def _plain(self, text: str) -> bytes:
        """Ids of a text without special strings."""
        first, *rest = _CUT.split(text) if _NOT_PLAIN.search(text) else text.split(" ")
        start = (self.whole.get(first) or self._merge(first)) if first else b""
        return start + b"".join(map(self._after_space.__getitem__, rest))

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as unsigned 32-bit integers."""
        if self._specials and any(s in text for s in self.special):
            parts = self._specials.split(text)
            ids = b"".join(self.special[p] if i % 2 else self._plain(p) for i, p in enumerate(parts) if p)
        else:
            ids = self._plain(text) if text else b""
        return np.frombuffer(ids, np.uint32)


class _Pieces(dict):
    """Ids of pieces that follow a space.  A full table becomes the older of two generations."""

    def __init__(self, encoder: PieceEncoder, kept: int):
        self.encoder, self.kept, self.older = encoder, kept, {}

    def __missing__(self, piece: str) -> bytes:
        ids = self.older.get(piece)
        if ids is None:
            spaced = " " + piece
            ids = self.encoder.whole.get(spaced) or self.encoder._merge(spaced)
        if len(piece) <= _LONGEST_KEPT:
            if len(self) >= self.kept:
                self.older = dict(self)
                self.clear()
            self[piece] = ids
        return ids


_encoders: dict[int, PieceEncoder] = {}


def task_encoder(definition: str) -> PieceEncoder:
    """One encoder for each worker process, so consecutive tasks share its table."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
