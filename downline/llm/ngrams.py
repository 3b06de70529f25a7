"""Hashed word n-grams of whole texts, as sparse vectors in flat numpy arrays.

A text is read as UTF-8 bytes.  A token is a longest run of word bytes (letters,
digits, anything outside ASCII) or of punctuation; ASCII capitals count as small
letters.  Tokens hash to 64 bits, n-grams and skip-grams mix the hashes of their
tokens, and the top bits choose the bucket.  Beginnings of words can count too, so
that inflected and compound forms share what is learned about their stem.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

_SPACE, _WORD, _MARK = 0, 1, 2
_KIND = np.full(256, _MARK, np.uint8)
_KIND[[*range(0x21)]] = _SPACE
_KIND[[*b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"]] = _WORD
_KIND[0x80:] = _WORD
_LOWER = np.arange(1, 257, dtype=np.uint64)
_LOWER[0x41:0x5B] += 0x20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_REPEAT = np.uint64(0xA24BAED4963EE407)
_STEM = np.uint64(0x9FB21C651E98DF25)

# Texts are hashed in slices of about this many bytes, which bounds memory.
SLICE_BYTES = 2_000_000


@dataclass(frozen=True)
class NgramSpace:
    """Which token groups count, and how many buckets they share.

    ``gaps`` lists the distances of the token pairs: 1 is a bigram, 2 and more are skip-grams.
    ``stem``, unless 0, adds the first so many bytes of each longer token as a feature.
    """

    bits: int = 18
    gaps: tuple[int, ...] = (1,)
    stem: int = 0

    @property
    def size(self) -> int:
        return 1 << self.bits


def _flat(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes in one array, and where each text starts and ends; null is empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    flat = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return flat, offsets


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


def _tokens(data: np.ndarray, offsets: np.ndarray, stem: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash and row of each token, then of each stem; ``offsets`` start at 0 and end at the length of ``data``."""
    kind = _KIND[data]
    cut = np.ones(len(data), bool)
    cut[1:] = kind[1:] != kind[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _BASE)
    powers[0] = 1
    terms = _LOWER[data] * np.cumprod(powers)[place]
    real = kind[starts] != _SPACE
    rows = np.searchsorted(offsets, starts[real], side="right") - 1
    hashes = _mix(np.add.reduceat(terms, starts)[real])
    if not stem:
        return hashes, rows, hashes[:0], rows[:0]
    terms[place >= stem] = 0
    longer = lengths[real] > stem
    return hashes, rows, _mix(np.add.reduceat(terms, starts)[real][longer] + _STEM), rows[longer]


def sparse_rows(texts: pa.Array, space: NgramSpace) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Slices of the texts as ``(number of rows, row, bucket, value)``, rows and buckets ascending.

    The value grows with the logarithm of the count.  A pair of equal tokens
    counts as one shared feature, "the word is repeated", whatever the word is.
    """
    flat, offsets = _flat(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        own = offsets[first:last + 1]
        data = flat[own[0]:own[-1]]
        keys = np.zeros(0, np.uint64)
        if len(data):
            hashes, rows, *stems = _tokens(data, own - own[0], space.stem)
            parts = [(hashes, rows), stems]
            for gap in space.gaps:
                left, right = hashes[:-gap], hashes[gap:]
                pair = _mix(left * _BASE + right * _MIX + np.uint64(gap))
                pair[left == right] = _mix(_REPEAT + np.full(1, gap, np.uint64))[0]
                same = rows[:-gap] == rows[gap:]
                parts.append((pair[same], rows[:-gap][same]))
            keys = np.concatenate([(r.astype(np.uint64) << np.uint64(space.bits)) | (h >> np.uint64(64 - space.bits))
                                   for h, r in parts])
        keys, counts = np.unique(keys, return_counts=True)
        yield (last - first, (keys >> np.uint64(space.bits)).astype(np.int64),
               (keys & np.uint64(space.size - 1)).astype(np.int32), (1 + np.log(counts)).astype(np.float32))
        first = last
