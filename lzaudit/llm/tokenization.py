"""Token ids of whole texts, encoding each distinct piece of text once.

Natural text repeats its words, and a byte-pair tokenizer never merges across
a word's end. Texts are therefore cut at places where the tokenizer cuts too,
and each process keeps the ids of the pieces it has met lately. Cutting,
looking up and joining work on many texts at once, in Arrow arrays.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# Pieces kept in memory by one process, about 50 bytes each.
MAX_PIECES = 2_000_000
# Texts cut and looked up together: so many, or fewer once they hold so many bytes.
_TEXTS_AT_ONCE = 10_000
_BYTES_AT_ONCE = 4_000_000

END_ID = b"\0\0\0\0"

# What a byte of UTF-8 is, or with the last two, the character that ends there.
_OTHER, _SPACE, _SIGN, _WORD, _WIDE, _WIDE_SPACE = range(6)
# The tokenizers count \x1c to \x1f as signs, and an apostrophe can begin the end of a word.
_KINDS = bytes(
    _WIDE if b > 127 else _SPACE if b in b" \t\n\v\f\r" else _WORD if chr(b).isalnum() else _SIGN if 32 < b < 127 and b != 39 else _OTHER
    for b in range(256)
)
_WIDE_KINDS = np.full(1 << 16, _OTHER, np.uint8)
for _c in "ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ":
    _WIDE_KINDS[int.from_bytes(_c.encode())] = _WORD
# A few other characters share their last bytes with a space; no cut is made after those either.
for _c in "\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000":
    _WIDE_KINDS[int.from_bytes(_c.encode()[-2:])] = _WIDE_SPACE

_NONE = pa.array([], pa.large_binary())


def _binary(ends: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Values that lie one after another in ``data``, between ``ends`` (from 0, in bytes)."""
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def _cuts(data: bytes) -> np.ndarray:
    """Whether a piece begins at each byte: at white space after a word, and at a sign after a letter or digit."""
    text, kind = np.frombuffer(data, np.uint8), np.frombuffer(bytearray(data.translate(_KINDS)), np.uint8)
    last = np.flatnonzero((kind[:-1] == _WIDE) & (kind[1:] != _WIDE))
    kind[last] = _WIDE_KINDS[text[last - 1].astype(np.uint16) << 8 | text[last]]
    before, here, begins = kind[:-1], kind[1:], np.zeros(len(kind), bool)
    begins[1:] = (here == _SPACE) & (before != _SPACE) & (before != _WIDE_SPACE) | (here == _SIGN) & (before == _WORD)
    return begins


def _groups(texts: Iterable[str | None]) -> Iterator[list[bytes]]:
    group, size = [], 0
    for text in texts:
        group.append((text or "").encode())
        size += len(group[-1])
        if len(group) >= _TEXTS_AT_ONCE or size >= _BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids, without special tokens."""

    def __init__(self, path: str):
        # Pieces are short: handing them to threads takes longer than encoding them, and each task has its core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text
        # Once half of all are new, the others are dropped: what is met again and again stays.
        self.pieces = self.ids = self.older = self.older_ids = _NONE

    def __call__(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Yield the ids of each text as bytes; a null text has none."""
        for group in _groups(texts):
            data, starts = b"".join(group), np.cumsum([0, *map(len, group)])
            if not data:
                yield from group
                continue
            begins = _cuts(data)
            begins[starts[starts < len(data)]] = True
            ends = np.append(np.flatnonzero(begins), len(data))
            met = _binary(ends, data).dictionary_encode()
            _, id_ends, ids = self._look_up(met.dictionary).take(met.indices).buffers()
            for start, end in pairwise(np.frombuffer(id_ends, np.int64)[np.searchsorted(ends, starts)].tolist()):
                yield ids[start:end].to_pybytes()

    def _look_up(self, met: pa.Array) -> pa.Array:
        """The ids of distinct pieces; those not met lately are encoded."""
        place = pc.index_in(met, self.pieces)
        if len(self.pieces) + place.null_count > MAX_PIECES // 2:
            self.older, self.older_ids, self.pieces, self.ids = self.pieces, self.ids, _NONE, _NONE
            place = pa.nulls(len(met), pa.int32())
        place = place.fill_null(-1).to_numpy().copy()
        new = np.flatnonzero(place < 0)
        older = pc.index_in(met.take(pa.array(new)), self.older)
        known = older.is_valid().to_numpy(zero_copy_only=False)
        new = np.concatenate([new[known], new[~known]])
        place[new] = np.arange(len(self.pieces), len(self.pieces) + len(new))
        pieces = met.take(pa.array(new))
        fresh = self._encode(pieces[int(known.sum()) :])
        self.pieces = pa.concat_arrays([self.pieces, pieces])
        self.ids = pa.concat_arrays([self.ids, self.older_ids.take(older.drop_null()), *fresh])
        return self.ids.take(pa.array(place))

    def _encode(self, pieces: pa.Array) -> Iterator[pa.Array]:
        for i in range(0, len(pieces), 10_000):
            some = pieces[i : i + 10_000].cast(pa.large_string()).to_pylist()
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(some, add_special_tokens=False)]
            yield _binary(4 * np.cumsum([0, *map(len, ids)]), np.fromiter(chain.from_iterable(ids), "<u4"))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, kept by each Python worker across its tasks."""
    return Encoder(path)
