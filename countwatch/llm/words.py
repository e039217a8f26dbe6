"""Vectorised word splitting and hashing of UTF-8 texts, for use inside Spark tasks.

Words are maximal runs of bytes of one class.  Every word gets a 64-bit hash that depends only
on its bytes, so it is the same in every task and on every machine.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_SLICE = 1 << 19
_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1


@dataclass(frozen=True)
class Letters:
    """Which bytes make up words, and what each byte is read as."""

    is_word: np.ndarray
    fold: np.ndarray


def _letters(excluded: bytes, lower: bool) -> Letters:
    is_word = np.ones(256, bool)
    is_word[list(excluded)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
        is_word[65:91] = is_word[97:123]
    return Letters(is_word, fold)


_SPACE = b"\x20\x09\x0a\x0b\x0c\x0d"
#: Words between white space, letters as they stand; and with A-Z read as a-z.
SPACED = _letters(_SPACE, lower=False)
SPACED_LOWER = _letters(_SPACE, lower=True)
#: Runs of a-z (A-Z read as such), 0-9 and all characters beyond ASCII.
ALPHANUMERIC_LOWER = _letters(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]), lower=True)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))
_tables: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_tables.get("up", ())) < n:
        size = max(n, _SLICE + 4096)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, np.uint64)
            steps[0] = 1
            _tables[name] = np.multiply.accumulate(steps)
    return _tables["up"], _tables["down"]


@dataclass(frozen=True)
class Words:
    """The words of several texts in order; words of text i are bounds[i]:bounds[i + 1].

    start and end are byte positions within the joined texts; offset[i] is where text i begins.
    """

    hash: np.ndarray
    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    offset: np.ndarray
    joined: bytes


def split_words(texts: list[bytes], letters: Letters = SPACED_LOWER) -> Words:
    """Split and hash all words of the texts.  Work memory is bounded by slices of the input."""
    joined = b"\n".join([*texts, b""])
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    offset = np.concatenate(([0], np.cumsum(lengths)))
    hashes, starts, ends = [], [], []
    at, total = 0, len(joined)
    while at < total:
        stop = min(at + _SLICE, total)
        raw = np.frombuffer(joined, np.uint8, stop - at, at)
        while stop < total and letters.is_word[raw[-1]]:
            # A word crosses the cut: extend the slice to the word's end.
            more = np.frombuffer(joined, np.uint8, min(_SLICE, total - stop), stop)
            gap = np.flatnonzero(~letters.is_word[more])
            stop += int(gap[0]) + 1 if len(gap) else len(more)
            raw = np.frombuffer(joined, np.uint8, stop - at, at)
        inside = np.zeros(len(raw) + 2, np.int8)
        inside[1:-1] = letters.is_word[raw]
        edges = np.flatnonzero(np.diff(inside))
        s, e = edges[::2], edges[1::2]
        up, down = _powers(len(raw) + 1)
        sums = np.zeros(len(raw) + 1, np.uint64)
        np.cumsum(_BYTE_CODE[letters.fold[raw]] * up[: len(raw)], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64)))
        starts.append(s + at)
        ends.append(e + at)
        at = stop
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    return Words(
        np.concatenate(hashes) if hashes else np.zeros(0, np.uint64),
        np.searchsorted(start, offset), start,
        np.concatenate(ends) if ends else np.zeros(0, np.int64), offset, joined,
    )


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words (none when there are fewer)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(size):
        factor = factor * _BASE & _MASK
        total += words[k : k + n] * np.uint64(factor)
    return mix(total)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the `size`-word shingles; a shorter text is one shingle."""
    if 0 < len(words) < size:
        return window_hashes(words, len(words)) ^ np.uint64(len(words))
    found = np.sort(window_hashes(words, size))
    return found[np.concatenate(([True], found[1:] != found[:-1]))] if len(found) else found


def text_chunks(texts: list[bytes], limit: int = _SLICE):
    """Ranges of consecutive texts of about `limit` bytes together, at least one text each."""
    first, size = 0, 0
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield first, i
            first, size = i, 0
        size += len(text) + 1
    if first < len(texts):
        yield first, len(texts)
