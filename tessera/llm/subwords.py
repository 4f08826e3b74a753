"""Subword ids of texts through a public tokenizer file, with a word cache.

The tokenizer (``word_bpe_49k.json``) cuts at white space before anything
else, so the ids of a text are the ids of its white-space separated words in
order. Words repeat far more than texts do: each Python worker keeps the ids
of the words it has met, and only new words are encoded, many at a time.

Words of plain Latin letters, by far the most, take a second route to the same
ids: the vocabulary's merges in id order, run by ``tiktoken``, about eight
times as fast. The tests compare both routes.
"""

from __future__ import annotations

import os
import re
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

TOKENIZER_FILE = "word_bpe_49k.json"
VOCABULARY_SIZE = 49_408
SPECIAL = ("<|startoftext|>", "<|endoftext|>")

# Words a worker keeps; the cache starts afresh beyond it (memory only, the
# ids are the same with any size).
CACHE_WORDS = 300_000

# A word whose closing punctuation the tokenizer cuts off on its own.
_TAIL = re.compile(r"(.*[A-Za-z0-9ß-öø-ÿ])([.,!?%&$#*|;:]+)", re.S)
_LETTERS = re.compile(r"[a-zß-öø-ÿ]+")

_ENCODERS: dict[str, "WordEncoder"] = {}


def tokenizer_path(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def encoder(path: str) -> "WordEncoder":
    """This process's encoder for the tokenizer file ``path`` (kept between tasks)."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]


def split_words(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """White-space separated words of each text: codes, the distinct words, stops.

    White space is ``[\\x20\\x09-\\x0D]``. ``codes[stops[i-1]:stops[i]]`` are the
    words of text i; a null text has none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
    coded = lists.flatten().dictionary_encode()
    codes, words = coded.indices.to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    stops = lists.offsets.to_numpy()[1:].astype(np.int64) - lists.offsets[0].as_py()
    if "" in words:  # white space at either end of a text leaves an empty word
        real = codes != words.index("")
        kept = np.concatenate([[0], np.cumsum(real)])
        codes, stops = codes[real], kept[stops]
    return codes, words, stops


class WordEncoder:
    """Ids of whole texts."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._letters = _letter_encoding(self._tokenizer.get_vocab())
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._start = np.zeros(1 << 16, np.int64)
        self._length = np.zeros(1 << 16, np.int64)
        self._pool = np.zeros(1 << 18, np.uint16)
        self._used = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order (unsigned 16-bit), and where each text's ids stop."""
        return self.encode_words(*split_words(texts))

    def encode_words(self, codes: np.ndarray, words: list[str], stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(codes):
            return np.zeros(0, np.uint16), np.zeros(len(stops), np.int64)
        if len(self._number) > CACHE_WORDS:
            self._forget()
        known = self._number
        self._learn([w for w in words if w not in known])
        n = np.fromiter(map(known.__getitem__, words), np.int64, len(words))
        start, length = self._start[n][codes], self._length[n][codes]
        ends = np.cumsum(length)
        at = np.repeat(start - (ends - length), length) + np.arange(ends[-1])
        return self._pool[at], np.concatenate([[0], ends])[stops]

    @cached_property
    def closing(self) -> np.ndarray:
        """For each id, whether what follows starts afresh: the last ids of words, and special tokens."""
        out = np.ones(VOCABULARY_SIZE, bool)
        for token, i in self._tokenizer.get_vocab(with_added_tokens=False).items():
            out[i] = token.endswith("</w>") or token in SPECIAL
        return out

    def _learn(self, new: list[str]) -> None:
        if not new:
            return
        # Stems (closing punctuation cut off, lower-cased) repeat more than
        # words do. Special tokens are matched before lower-casing.
        parts = []
        for w in new:
            m = None if "<|" in w else _TAIL.fullmatch(w)
            stem, tail = (m[1], m[2]) if m else (w, "")
            low = stem.lower()
            parts.append((low if _LETTERS.fullmatch(low) else stem, tail))
        stems = list({x for p in parts for x in p})
        plain = [s for s in stems if _LETTERS.fullmatch(s)]
        ids = dict(zip(plain, self._encode_letters(plain), strict=True))
        rest = [s for s in stems if s not in ids]
        coded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        ids.update((s, e.ids) for s, e in zip(rest, coded, strict=True))
        found = [ids[stem] + ids[tail] if tail else ids[stem] for stem, tail in parts]

        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for x in found for i in x), np.uint16, int(lengths.sum()))
        first, count = len(self._number), len(new)
        self._start = with_room(self._start, first + count)
        self._length = with_room(self._length, first + count)
        self._pool = with_room(self._pool, self._used + len(flat))
        self._start[first : first + count] = self._used + np.cumsum(lengths) - lengths
        self._length[first : first + count] = lengths
        self._pool[self._used : self._used + len(flat)] = flat
        self._used += len(flat)
        self._number.update(zip(new, range(first, first + count), strict=True))

    def _encode_letters(self, words: list[str]) -> list[list[int]]:
        """Ids of words of plain lower-case Latin letters."""
        if not words:
            return []
        flat = self._letters.encode_ordinary("|".join(words) + "|")
        ends, out, at = self._word_ends, [], 0
        for i, token in enumerate(flat, 1):
            if token in ends:
                out.append(flat[at:i])
                at = i
        return out

    @cached_property
    def _word_ends(self) -> set[int]:
        return {i for t, i in self._tokenizer.get_vocab().items() if t.endswith("</w>")}


def printable_bytes() -> dict[str, int]:
    """The character that tokenizer files write for each byte: itself if printable, else the next free one from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def with_room(a: np.ndarray, size: int) -> np.ndarray:
    if size <= len(a):
        return a
    out = np.zeros((max(size, 2 * len(a)), *a.shape[1:]), a.dtype)
    out[: len(a)] = a
    return out


def _letter_encoding(vocabulary: dict[str, int]):
    """The same merges for words of letters, each closed by ``|`` in place of ``</w>``."""
    import tiktoken

    byte = printable_bytes()
    ranks = {}
    for token, i in vocabulary.items():
        stem = token.removesuffix("</w>")
        raw = bytes(byte[c] for c in stem)
        if all(0x61 <= b <= 0x7A or b >= 0x80 for b in raw):
            ranks[raw + b"|" * (stem != token)] = i
    ranks[b"|"] = len(vocabulary)
    return tiktoken.Encoding("letters", pat_str=r"[^|]+\|", mergeable_ranks=ranks, special_tokens={})
