"""Two public tokenizers over the same texts, and where their tokens end together.

Texts are cut into stretches that begin at a single space or line feed between
other characters: no token of either vocabulary crosses such a place.
Stretches repeat far more than texts do, so each Python worker keeps the ids
of those it has met. Everything after that runs over whole batches of tokens.
"""

from __future__ import annotations

import os
import re
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tessera.llm.common import runs, sums
from tessera.llm.subwords import printable_bytes, with_room

BYTE_FILE, PIECE_FILE = "byte_bpe_50k.json", "piece_bpe_32k.model"
BYTE_IDS, PIECE_IDS = 50_257, 32_000

# Stretches a worker keeps; the store starts afresh beyond it (memory only).
CACHE_STRETCHES = 500_000

# How the byte-level vocabulary cuts a text before it merges bytes.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLAIN = re.compile(r"[ \n]\S(?:.*\S)?", re.S)

# Bytes next to which a text is not cut: ASCII space, and the lead or middle
# bytes of every wider space (and of some other characters, which does no harm).
_SPACE = np.isin(np.arange(256), [*range(9, 14), *range(28, 33)])
_LEADS_SPACE = _SPACE | np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_IN_SPACE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


@dataclass
class Tokens:
    """Ids of one vocabulary, text after text."""

    ids: np.ndarray
    stops: np.ndarray  # text -> end of its ids
    closing: np.ndarray  # whether the other vocabulary has a token that ends there too


class _Pool:
    """Lists of ids by number, in one array."""

    def __init__(self) -> None:
        self._start, self._length = np.zeros((2, 1 << 16), np.int64)
        self._ids = np.zeros(1 << 18, np.uint16)
        self._lists = self._used = 0

    def add(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        first, last = self._lists, self._lists + len(lengths)
        self._start, self._length = with_room(self._start, last), with_room(self._length, last)
        self._ids = with_room(self._ids, self._used + len(ids))
        self._start[first:last] = self._used + np.cumsum(lengths) - lengths
        self._length[first:last] = lengths
        self._ids[self._used : self._used + len(ids)] = ids
        self._lists, self._used = last, self._used + len(ids)

    def take(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all lists asked for, and where each list's stop."""
        length = self._length[numbers]
        stops = np.cumsum(length)
        at = np.repeat(self._start[numbers] - (stops - length), length) + np.arange(stops[-1] if len(stops) else 0)
        return self._ids[at], stops


class Aligner:
    """A byte-level vocabulary (A) and one of pieces (B)."""

    def __init__(self, folder: str):
        import tiktoken
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        byte = printable_bytes()
        vocabulary = Tokenizer.from_file(os.path.join(folder, BYTE_FILE)).get_vocab(with_added_tokens=False)
        tokens = {bytes(map(byte.get, token)): i for token, i in vocabulary.items() if i < BYTE_IDS - 1}
        # Ids are in the order of the merges, which is all that the merging needs to know.
        self._a = tiktoken.Encoding("bytes", pat_str=_WORDS, mergeable_ranks=tokens, special_tokens={})
        self._b = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
        self.a_bytes = [b""] * BYTE_IDS
        for token, i in tokens.items():
            self.a_bytes[i] = token
        single = [self._b.is_byte(i) for i in range(PIECE_IDS)]
        pieces = [self._b.id_to_piece(i) for i in range(PIECE_IDS)]
        self.b_bytes = [
            bytes([int(p[3:5], 16)]) if one else p.replace("▁", " ").encode() for p, one in zip(pieces, single, strict=True)
        ]
        self._a_length, self._b_length = (np.array(list(map(len, x)), np.int64) for x in (self.a_bytes, self.b_bytes))
        # Single bytes stand in for missing pieces only, so a piece of the same value goes first.
        order = sorted(range(PIECE_IDS), key=lambda i: not single[i])
        by_bytes = {self.b_bytes[i]: i for i in order}
        self.same = np.array([by_bytes.get(b, -1) for b in self.a_bytes], np.int64)  # id of A -> id of B with the same bytes
        self._forget()

    def _forget(self) -> None:
        self._number: dict[str, int] = {}
        self._pools = _Pool(), _Pool()
        self._spelt = np.zeros(1 << 16, bool)  # whether both vocabularies spell the stretch out

    def align(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """The tokens of both vocabularies. A text that one of them does not spell out has none."""
        codes, stretches, stops = _stretches(texts)
        if len(self._number) > CACHE_STRETCHES:
            self._forget()
        known = self._number
        self._learn([s for s in stretches if s not in known])
        numbers = np.fromiter(map(known.__getitem__, stretches), np.int64, len(stretches))[codes]
        whole = sums((~self._spelt[numbers]).astype(np.int64), stops) == 0
        kept = np.repeat(whole, runs(stops)[1])
        stops = np.cumsum(runs(stops)[1] * whole)
        ids, lasts = zip(*(pool.take(numbers[kept]) for pool in self._pools), strict=True)
        ends = [np.cumsum(length[i]) for length, i in zip((self._a_length, self._b_length), ids, strict=True)]
        out = []
        for own, last, here, there in zip(ids, lasts, ends, reversed(ends), strict=True):
            marks = np.zeros(here[-1] + 1 if len(here) else 1, bool)
            marks[there] = True
            out.append(Tokens(own.astype(np.int64), np.concatenate([[0], last])[stops], marks[here]))
        return out[0], out[1]

    def _learn(self, new: list[str]) -> None:
        if not new:
            return
        # Plain stretches in a row are cut where they were joined.
        new.sort(key=lambda s: _PLAIN.fullmatch(s) is None)
        odd = next((i for i, s in enumerate(new) if _PLAIN.fullmatch(s) is None), len(new))
        a = self._a.encode_ordinary("".join(new[:odd]))
        a += chain.from_iterable(map(self._a.encode_ordinary, new[odd:]))
        a = np.array(a, np.int64)
        sizes = np.cumsum([len(s.encode()) for s in new])
        self._pools[0].add(a, np.diff(np.searchsorted(np.cumsum(self._a_length[a]), sizes, "right"), prepend=0))
        # B puts a space before everything. Before a line feed it is a token of its own, dropped here.
        b = self._b.encode([s[1:] if s[0] == " " else s for s in new], num_threads=1)
        b = [ids if s[0] == " " else ids[1:] for s, ids in zip(new, b, strict=True)]
        self._pools[1].add(np.fromiter(chain.from_iterable(b), np.int64), np.array(list(map(len, b))))
        first, last = len(self._number), len(self._number) + len(new)
        self._spelt = with_room(self._spelt, last)
        spell = self.b_bytes.__getitem__
        self._spelt[first:last] = [b"".join(map(spell, ids)) == s.encode() for s, ids in zip(new, b, strict=True)]
        self._number.update(zip(new, range(first, last), strict=True))


def _stretches(texts: pa.Array) -> tuple[np.ndarray, list[str], np.ndarray]:
    """A space and each text, cut up: codes, the distinct stretches, where each text's stop."""
    texts = texts.cast(pa.large_string()).fill_null("")
    spaced = pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), texts, pa.scalar("", pa.large_string()))
    spaced = pc.if_else(pc.equal(pc.binary_length(texts), 0), pa.scalar("", pa.large_string()), spaced)
    if not pc.any(pc.greater(pc.binary_length(texts), 0)).as_py():
        return np.zeros(0, np.int64), [], np.zeros(len(texts), np.int64)
    _, offsets, data = spaced.buffers()
    edges = np.frombuffer(offsets, np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
    raw = np.frombuffer(data, np.uint8)[: edges[-1]]
    at = np.flatnonzero((raw == 0x20) | (raw == 0x0A))
    at = at[(at > 1) & (at < len(raw) - 1)]
    before = raw[at - 1]
    wide = (before >= 0x80) & _IN_SPACE[raw[at - 2]]
    at = at[~(_SPACE[before] | wide | _LEADS_SPACE[raw[at + 1]])]
    starts = np.union1d(at, edges)  # ends with the end of all texts
    stretches = pa.Array.from_buffers(pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int64)), data])
    coded = stretches.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.searchsorted(starts, edges[1:])


_DIGITS = 5


def written(a: Tokens, b: Tokens) -> list[str]:
    """The groups of each text as ``a1,a2|b1;a3|b2,b3``: ids of A, ids of B, between the places where both end."""
    size = max(BYTE_IDS, PIECE_IDS)
    digits = np.zeros((size, _DIGITS + 1), np.uint8)
    digits[:, :_DIGITS] = np.arange(size)[:, None] // 10 ** np.arange(_DIGITS - 1, -1, -1) % 10 + ord("0")
    used = np.arange(size)[:, None] >= 10 ** np.arange(_DIGITS - 1, -1, -1)
    used = np.concatenate([used, np.ones((size, 1), bool)], 1)
    used[0, _DIGITS - 1] = True
    # The tokens of a group stand behind those of all earlier groups; those of B also behind those of A.
    a_last, b_last = np.flatnonzero(a.closing) + 1, np.flatnonzero(b.closing) + 1
    a_place = np.arange(len(a.ids)) + np.repeat(np.concatenate([[0], b_last[:-1]]), np.diff(a_last, prepend=0)) if len(a_last) else a.ids
    b_place = np.arange(len(b.ids)) + np.repeat(a_last, np.diff(b_last, prepend=0))
    ids, mark = np.empty(len(a.ids) + len(b.ids), np.int64), np.full(len(a.ids) + len(b.ids), ord(","), np.uint8)
    ids[a_place], ids[b_place] = a.ids, b.ids
    mark[a_place[a.closing]], mark[b_place[b.closing]] = ord("|"), ord(";")
    letters = digits[ids]
    letters[:, _DIGITS] = mark
    shown = used[ids]
    raw = letters[shown].tobytes().decode("ascii")
    ends = np.concatenate([[0], np.cumsum(shown.sum(1))])[a.stops + b.stops].tolist()
    return [raw[i : max(i, j - 1)] for i, j in zip([0, *ends[:-1]], ends, strict=True)]


_ALIGNERS: dict[str, Aligner] = {}


def aligner(folder: str) -> Aligner:
    """This process's aligner for the tokenizers in ``folder`` (kept between tasks)."""
    if folder not in _ALIGNERS:
        _ALIGNERS[folder] = Aligner(folder)
    return _ALIGNERS[folder]
