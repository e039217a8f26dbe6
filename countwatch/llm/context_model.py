"""Prediction by partial matching over the bytes of texts.

Contexts are the last bytes before a symbol, back to the space before the text.  They form a trie:
dropping a context's first byte gives its parent.  A symbol that a context has not seen is
predicted by escaping to the parent, where the symbols already ruled out are excluded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Longest context in bytes.  A key holds the context's bytes, then the symbol's; NUL is read as 255,
#: which no UTF-8 text has, so contexts of different lengths have different keys.
DEEPEST = 7
#: What is taken off every symbol's count; a context escapes with the probability taken off there.
DISCOUNT = 0.5


def context_keys(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The key (longest context, symbol) of every byte of the texts and their closing spaces, and its text's number."""
    symbols = np.frombuffer(b"".join([b" %b " % t for t in texts]), np.uint8).astype(np.uint64)
    symbols[symbols == 0] = 255
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 2
    starts = np.cumsum(sizes) - sizes
    key = symbols.copy()
    for k in range(1, DEEPEST + 1):
        before = symbols[:-k] << np.uint64(8 * k)
        begin = (starts[:, None] + np.arange(k)).ravel()  # these have fewer than k bytes before them
        begin = begin[begin >= k]
        before[begin[begin < len(symbols)] - k] = 0
        key[k:] |= before
    inside = np.ones(len(symbols), bool)
    inside[starts] = False
    return key[inside], np.repeat(np.arange(len(texts)), sizes - 1)


def summed_keys(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, each with its summed count."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else order
    return keys[first], np.add.reduceat(counts[order], first) if len(keys) else counts[:0]


def all_orders(keys: np.ndarray, counts: np.ndarray, least: int = 0, most: int = DEEPEST) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the contexts of `least` to `most` bytes, from those of the longest contexts."""
    out = []
    for order in range(most, least - 1, -1):
        deep = keys >> np.uint64(8 * order) > 0
        mask = np.uint64((1 << 8 * order + 8) - 1)
        out.append(summed_keys(keys[deep] & mask, counts[deep]))
    return np.concatenate([k for k, _ in out]), np.concatenate([n for _, n in out])


@dataclass
class ContextModel:
    """The trie as sorted arrays: contexts with their escapes, and counts of their symbols.

    total and escape hold a context's denominators and escape probabilities when it is the longest
    one known; after_total and after_escape those of its parent once its own symbols are excluded.
    """

    keys: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    escape: np.ndarray
    after_total: np.ndarray
    after_escape: np.ndarray
    unseen: float

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> ContextModel:
        """From the counts of whole contexts; a context's parent must be among them."""
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order].astype(np.float64)
        contexts, first = np.unique(keys >> np.uint64(8), return_index=True)
        if not len(keys):
            return cls(keys, counts, contexts, *(np.zeros(0),) * 4, float(np.log10(1 / 256)))
        of = np.repeat(np.arange(len(contexts)), np.diff(np.append(first, len(keys))))
        distinct, total = np.bincount(of).astype(float), np.bincount(of, counts)
        parents = _parents(contexts)
        parent = np.searchsorted(contexts, parents)
        # What the parent has counted of each of this context's symbols.
        same = np.minimum(np.searchsorted(keys, parents[of] << np.uint64(8) | keys & np.uint64(255)), len(keys) - 1)
        ruled_out = np.bincount(of, counts[same])
        new = distinct[parent] - distinct
        left = np.where(new > 0, total[parent] - ruled_out, 1)
        return cls(np.asarray(keys), np.log10(counts - DISCOUNT), contexts, np.log10(total),
                   np.log10(DISCOUNT * distinct / total), np.log10(left),
                   np.where(new > 0, np.log10(DISCOUNT * np.maximum(new, 1) / left), 0.0),
                   float(-np.log10(max(256 - distinct[0], 1))))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """Log10 probability of each text with the space after it, given the space before it."""
        keys, text = context_keys(texts)
        return np.bincount(text, self.score_keys(keys), len(texts))

    def score_keys(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each key's symbol after its context."""
        out = np.zeros(len(keys))
        child = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for order in range(DEEPEST, -1, -1):
            now = open_[keys[open_] >> np.uint64(8 * order) > 0]
            if not len(now) or not len(self.contexts):
                continue
            key = keys[now] & np.uint64((1 << 8 * order + 8) - 1)
            node = np.minimum(np.searchsorted(self.contexts, key >> np.uint64(8)), len(self.contexts) - 1)
            known = self.contexts[node] == key >> np.uint64(8)
            now, node, key = now[known], node[known], key[known]
            entry = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            hit, below = self.keys[entry] == key, child[now]
            out[now] += np.where(hit, self.counts[entry] - np.where(below < 0, self.total[node], self.after_total[below]),
                                 np.where(below < 0, self.escape[node], self.after_escape[below]))
            child[now] = node
            done = np.zeros(len(keys), bool)
            done[now[hit]] = True
            open_ = open_[~done[open_]]
        out[open_] += self.unseen
        return out


def _parents(contexts: np.ndarray) -> np.ndarray:
    """The contexts without their first byte; the empty context is its own parent."""
    out = np.zeros_like(contexts)
    for order in range(2, DEEPEST + 1):
        mine = contexts >> np.uint64(8 * order - 8) > 0
        out[mine] = contexts[mine] & np.uint64((1 << 8 * order - 8) - 1)
    return out
