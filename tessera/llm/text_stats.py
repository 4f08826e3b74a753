"""Per-text statistics of Arrow batches: words, symbols, repeats, letter case."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.common import runs, sums
from tessera.llm.subwords import split_words

SYMBOLS = "[#*$%&|<>]"


@dataclass
class TextStats:
    """One number per text. Words are runs of anything but ASCII white space."""

    n_words: np.ndarray
    word_chars: np.ndarray  # code points in words
    n_symbols: np.ndarray
    n_lines: np.ndarray  # with a word
    n_dup_lines: np.ndarray  # of those, equal to an earlier one
    n_repeat_words: np.ndarray  # in three-word windows that the text holds twice or more
    n_upper: np.ndarray  # words of two letters or more in upper case
    n_shouts: np.ndarray  # words that end in two or more of ! and ?
    n_bare: np.ndarray  # words without a letter or digit


def text_stats(texts: pa.Array) -> TextStats:
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    codes, words, stops = split_words(texts)
    distinct = pa.array(words, pa.large_string())

    def per_word(values) -> np.ndarray:
        values = values.to_numpy(zero_copy_only=False)
        return sums(values[codes].astype(np.int64), stops)

    _, n_words = runs(stops)
    n_lines, n_dup_lines = _lines(texts)
    return TextStats(
        n_words=n_words,
        word_chars=per_word(pc.utf8_length(distinct)),
        n_symbols=pc.count_substring_regex(texts, SYMBOLS).to_numpy(),
        n_lines=n_lines,
        n_dup_lines=n_dup_lines,
        n_repeat_words=_repeat_words(codes.astype(np.int64), len(words), stops),
        n_upper=per_word(pc.match_substring_regex(distinct, r"^\P{L}*\p{Lu}{2}[^\p{Ll}]*$")),
        n_shouts=per_word(pc.match_substring_regex(distinct, r"[!?]{2}$")),
        n_bare=per_word(pc.invert(pc.match_substring_regex(distinct, r"[\p{L}\p{N}]"))),
    )


def _lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lines with a word in each text, and how many of them repeat an earlier one."""
    lists = pc.split_pattern(texts, "\n")
    coded = lists.flatten().dictionary_encode()
    written = pc.match_substring_regex(coded.dictionary, r"[^ \t-\r]").to_numpy(zero_copy_only=False)
    codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    real = written[codes]
    lines = text[real] * len(written) + codes[real]
    n = np.bincount(text[real], minlength=len(texts))
    return n, n - np.bincount(np.unique(lines) // max(1, len(written)), minlength=len(texts))


def _repeat_words(codes: np.ndarray, distinct: int, stops: np.ndarray) -> np.ndarray:
    if len(codes) < 3:
        return np.zeros(len(stops), np.int64)
    pairs = codes[:-1] * distinct + codes[1:]
    if distinct >= 1 << 21:  # keep three codes within 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * distinct + codes[2:]
    out = np.zeros(len(stops), np.int64)
    for i, (start, size) in enumerate(zip(*runs(stops), strict=True)):
        own = windows[start : start + size - 2] if size > 2 else windows[:0]
        ordered = np.sort(own)
        twice = ordered[1:][ordered[1:] == ordered[:-1]]
        if len(twice):
            at = np.flatnonzero(np.isin(own, twice))
            inside = np.zeros(size, bool)
            for j in range(3):
                inside[at + j] = True
            out[i] = inside.sum()
    return out
