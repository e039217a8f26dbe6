"""Statistics of a document's words, lines and characters, on which the quality models decide."""

from __future__ import annotations

import numpy as np

from countwatch.llm.words import SPACED, split_words, text_chunks, window_hashes

#: Counts of a text: words, code points in words, characters of #*$%&|<>, repeated lines with a word,
#: and words inside 8-word windows that the text holds twice or more.
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Shape of a text, each comparable between long and short ones.
SHAPES = ("log_words", "word_length", "symbol_share", "dup_line_share", "repeat_share", "distinct_share",
          "echo_share", "top_word_share", "upper_share", "digit_share", "mark_share", "shout_share", "long_word_share")
WINDOW = 8

_SYMBOLS = b"#*$%&|<>"
_WHITE = b" \t\n\x0b\x0c\r"
_CONTINUED = bytes(range(0x80, 0xC0))
_UPPER = bytes(range(65, 91))
_DIGITS = bytes(range(48, 58))
_MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum())


def _share(text: bytes, chars: bytes) -> int:
    return len(text) - len(text.translate(None, chars))


def repeated_words(words: np.ndarray, window: int = WINDOW) -> int:
    """Words inside any window of `window` words whose like occurs twice or more in the text."""
    found = window_hashes(words, window)
    if len(found) < 2:
        return 0
    order = np.argsort(found, kind="stable")
    same = found[order][1:] == found[order][:-1]
    if not same.any():
        return 0
    repeated = np.zeros(len(found), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, np.flatnonzero(repeated), 1)
    np.add.at(covered, np.flatnonzero(repeated) + window, -1)
    return int((np.cumsum(covered[:-1]) > 0).sum())


def document_stats(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """One row per text: the COUNTS as integers, and the SHAPES as floats.  Empty texts give zeros."""
    counts = np.zeros((len(texts), len(COUNTS)), np.int64)
    shapes = np.zeros((len(texts), len(SHAPES)))
    for first, last in text_chunks(texts):
        found = split_words(texts[first:last], SPACED)
        for i in range(first, last):
            a, b = found.bounds[i - first], found.bounds[i - first + 1]
            if a == b:
                continue
            text, words, n = texts[i], found.hash[a:b], int(b - a)
            lines = [x for x in text.split(b"\n") if x.translate(None, _WHITE)]
            chars = len(text.translate(None, _WHITE + _CONTINUED))
            symbols, dup, repeat = _share(text, _SYMBOLS), len(lines) - len(set(lines)), repeated_words(words)
            counts[i] = n, chars, symbols, dup, repeat
            sizes = found.end[a:b] - found.start[a:b]
            ordered = np.sort(words)
            edges = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1], [True])))
            marks = text.count(b"!") + text.count(b"?")
            shapes[i] = (
                np.log(n), chars / n, symbols / chars, dup / len(lines), repeat / n, (len(edges) - 1) / n ** 0.9,
                (words[1:] == words[:-1]).sum() / n, np.diff(edges).max() / n, _share(text, _UPPER) / chars,
                _share(text, _DIGITS) / chars, _share(text, _MARKS) / chars, marks / n, (sizes > 24).sum() / n)
    return counts, shapes
