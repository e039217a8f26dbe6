"""Simple-8b coding of unsigned integers in word-aligned blocks, vectorised with numpy.

Each 64-bit word holds a selector in its top four bits and 60 bits of payload: as many of the next
integers as fit side by side in equal widths.  An integer too wide for the payload is escaped: a word
with only the escape selector, then the integer itself as a whole word.
"""

from __future__ import annotations

import numpy as np

#: Integers in a word for selectors 0 to 13; each has 60 // count bits.
COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
ESCAPE = 15
#: Integers coded together.  Blocks start on a word, so any block decodes alone.
BLOCK = 256


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    """Bits of each integer, from its exponent as a double.  Rounding can add one bit above 2**53,
    which costs space only."""
    return np.frexp(values.astype(np.float64))[1].astype(np.uint8)


def _selectors(bits: np.ndarray) -> np.ndarray:
    """For every position, the selector that packs most of the integers from there on."""
    n = len(bits)
    best = np.full(n, ESCAPE, np.uint8)
    width, widest = 1, bits.copy()  # widest: the largest bit length among the next `width` integers
    for selector in range(len(COUNTS) - 1, -1, -1):
        count = int(COUNTS[selector])
        while width < count:
            step = min(width, count - width)
            widest[: n - step] = np.maximum(widest[: n - step], widest[step:])
            width += step
        best[widest <= 60 // count] = selector
    return best


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The coded 64-bit words, and for each block of 256 integers the word it starts at."""
    values = np.asarray(values, np.uint64)
    n, blocks = len(values), -(-len(values) // BLOCK)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    # Zeros after each block's last integer keep a word from reaching into the next block.
    padded = np.zeros((blocks, BLOCK + 60), np.uint64)
    whole = np.zeros(blocks * BLOCK, np.uint64)
    whole[:n] = values
    padded[:, :BLOCK] = whole.reshape(blocks, BLOCK)
    flat = padded.reshape(-1)
    selector = _selectors(_bit_lengths(flat))
    taken = np.append(COUNTS, [1, 1])
    # All blocks advance together, one word at a time.
    at = np.arange(blocks) * padded.shape[1]
    end = at + np.minimum(BLOCK, n - np.arange(blocks) * BLOCK)
    live, starts, owners = np.arange(blocks), [], []
    while len(live):
        starts.append(at[live])
        owners.append(live)
        at[live] += taken[selector[at[live]]]
        live = live[at[live] < end[live]]
    starts, owners = np.concatenate(starts), np.concatenate(owners)
    order = np.argsort(starts, kind="stable")
    starts, owners = starts[order], owners[order]
    chosen = selector[starts]
    place = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(chosen == ESCAPE)[:-1]))
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), np.uint64)
    for s, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero(chosen == s)
        packed = np.full(len(mine), np.uint64(s << 60))
        for k in range(count):
            packed |= flat[starts[mine] + k] << np.uint64(k * (60 // count))
        words[place[mine]] = packed
    escaped = chosen == ESCAPE
    words[place[escaped]] = np.uint64(ESCAPE << 60)
    words[place[escaped] + 1] = flat[starts[escaped]]
    return words, place[np.searchsorted(owners, np.arange(blocks))]


def decode(words: np.ndarray, n: int, offsets: np.ndarray) -> np.ndarray:
    """The n integers of coded words, given the word at which each block starts."""
    words = np.asarray(words, np.uint64)
    if not n:
        return np.zeros(0, np.uint64)
    selector = (words >> np.uint64(60)).astype(np.int64)
    raw = _escaped_words(selector)
    taken = np.append(COUNTS, [0, 0])[selector]
    taken[raw] = 1
    # Where each word's integers go: counted within its block, as a block's last word may be padded.
    before = np.concatenate(([0], np.cumsum(taken)))
    block = np.searchsorted(offsets, np.arange(len(words)), side="right") - 1
    place = before[:-1] - before[offsets][block] + block * BLOCK
    out = np.zeros(len(offsets) * BLOCK + 60, np.uint64)
    for s, count in enumerate(COUNTS.tolist()):
        mine = np.flatnonzero((selector == s) & ~raw)
        limit = (block[mine] + 1) * BLOCK
        mask = np.uint64((1 << 60 // count) - 1)
        for k in range(count):
            ok = place[mine] + k < limit
            out[place[mine][ok] + k] = words[mine][ok] >> np.uint64(k * (60 // count)) & mask
    out[place[raw]] = words[raw]
    return out[:n]


def _escaped_words(selector: np.ndarray) -> np.ndarray:
    """Which words are whole integers: those after an escape that is not itself such an integer."""
    raw = np.zeros(len(selector), bool)
    skip = -1
    for i in np.flatnonzero(selector == ESCAPE).tolist():
        if i != skip:
            raw[i + 1] = True
            skip = i + 1
    return raw
