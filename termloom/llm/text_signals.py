"""Per-text statistics used by quality rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

from termloom.llm.arrays import Words

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
)

_SYMBOLS = b"#*$%&|<>"
_CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
_NOT_WORD_CHARS = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
_WINDOW = 8


def measure(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the `SIGNALS` for UTF-8 texts. All signals are zero for a text with no words.

    `word_chars` counts code points in words, `n_symbols` counts the characters `#*$%&|<>`, and
    `n_capitals` counts A-Z. `n_lines` counts non-blank lines, and `n_dup_lines` counts those that
    duplicate an earlier line. `n_repeat_words` counts the words covered by 8-grams that occur more
    than once in the text, including the first occurrence.
    """
    words = Words(texts)
    counts = np.array([_byte_counts(text) for text in texts.to_pylist()], np.int64)
    word_chars, n_symbols, n_capitals, n_lines, n_distinct_lines = counts.T
    values = (
        words.counts,
        word_chars,
        n_symbols,
        n_lines - n_distinct_lines,
        _count_repeated_words(words),
        n_lines,
        n_capitals,
    )
    return dict(zip(SIGNALS, values))


def _byte_counts(text: bytes) -> tuple[int, ...]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(text.translate(None, _NOT_WORD_CHARS)),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(text) - len(text.translate(None, _CAPITALS)),
        len(lines),
        len(set(lines)),
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that are covered by a repeated n-gram of `_WINDOW` words.

    Ids are assigned by prefix doubling, so equal n-grams within a text share an id.
    """
    n_words = len(words.starts)
    ngram_ids = pd.factorize(words.owners * n_words + words.encoded()[0])[0]
    width = 1
    while width < _WINDOW:
        ngram_ids = pd.factorize(ngram_ids[:-width] * n_words + ngram_ids[width:])[0]
        width *= 2
    # An n-gram that spans two texts is always unique, because word ids are specific to each text.
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    covered = np.zeros(n_words, bool)
    for offset in range(_WINDOW):
        covered[starts + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))
