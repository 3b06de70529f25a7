"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

The words of many texts lie in flat symbol arrays.  In each round every word finds
the smallest rank among its adjacent pairs and merges all pairs of that rank from
left to right; words without a pair that merges leave the arrays.  The result is
what merging one pair at a time gives: where a merge makes a pair that comes
before the word's other merges, only its leftmost pair merges in that round.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_GAP = "▁"  # stands for a space
_CODES = 0x110000
_NONE = np.iinfo(np.int64).max

# Encoded words that a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000


class PieceCoder:
    """Encodes and decodes with a byte-pair model file.

    The model must keep texts as they are (identity normalisation, a space put
    before the text), fall back to bytes and have no piece across a word's start.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.vocab_size()
        pieces = [model.id_to_piece(i) for i in range(size)]
        special = [model.is_control(i) or model.is_unknown(i) or model.is_byte(i) for i in range(size)]
        if any(_GAP in p.lstrip(_GAP) for p, skip in zip(pieces, special) if not skip):
            raise ValueError(f"{model_file} has pieces that span words")
        self.size = size
        self.byte_ids = np.zeros(256, np.int64)
        spelled = []
        for i, piece in enumerate(pieces):
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                spelled.append(bytes([int(piece[3:5], 16)]))
            else:
                spelled.append(b"" if model.is_control(i) else " ⁇ ".encode() if model.is_unknown(i)
                               else piece.replace(_GAP, " ").encode())
        self.spelled = np.frombuffer(b"".join(spelled), np.uint8)
        self.spelled_ends = np.cumsum([len(x) for x in spelled])

        # A symbol is a piece's id, or the size of the vocabulary plus a code point without a piece.
        self.symbol_of = np.arange(_CODES) + size
        symbols = {}
        for i, piece in enumerate(pieces):
            if not special[i]:
                symbols[piece] = i
                if len(piece) == 1:
                    self.symbol_of[ord(piece)] = i
        scores = np.array([model.get_score(i) for i in range(size)])
        rank = np.unique(-scores, return_inverse=True)[1]
        pairs = []
        for piece, i in symbols.items():
            for at in range(1, len(piece)):
                sides = [int(self.symbol_of[ord(x)]) if len(x) == 1 else symbols.get(x) for x in (piece[:at], piece[at:])]
                if None not in sides:
                    pairs.append((self._key(*sides), rank[i], i))
        pairs.sort()
        self.keys, self.ranks, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        self.words: dict[str, bytes] = {}

        # Characters that are nowhere neighbours in a piece never come together: words part there.
        inner = "".join(p + "\n" for p in symbols if "\n" not in p).encode("utf-32-le")
        codes = np.frombuffer(inner, np.uint32).astype(np.int64)
        self.neighbours = np.unique(codes[:-1] * _CODES + codes[1:])

        # Runs of spaces merge from the left into the longest piece of spaces.  Where that holds
        # for this model, long runs are cut there instead of merging one space a round.
        self.word = re.compile(f"{_GAP}*[^{_GAP}]+|{_GAP}+")
        longest = max((len(p) for p in symbols if not p.strip(_GAP)), default=0)
        if longest > 1:
            ids, ends = self.merge_words([_GAP * n for n in range(longest, 3 * longest + 1)])
            runs = np.split(ids, ends[:-1])
            if all(len(a) + 1 == len(b) and [symbols[_GAP * longest], *a] == b.tolist()
                   for a, b in zip(runs, runs[longest:])):
                run = f"{_GAP}{{{longest}}}(?={_GAP}{{{longest}}})"
                self.word = re.compile(f"{run}|{self.word.pattern}")

    def _key(self, left, right):
        return left * (self.size + _CODES) + right

    def _look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of each pair; pairs that never merge have the highest rank."""
        key = self._key(left, right)
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NONE), self.merged[at]

    def _pairs(self, symbols: np.ndarray, word: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and piece of the symbols at ``at`` with the one after each, in the same word."""
        after = np.minimum(at + 1, len(symbols) - 1)
        rank, piece = self._look_up(symbols[at], symbols[after])
        return np.where((after > at) & (word[after] == word[at]), rank, _NONE), piece

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of all words, and where each word's end."""
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = self.symbol_of[codes]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        pairs = codes[:-1].astype(np.int64) * _CODES + codes[1:]
        found = self.neighbours[np.minimum(np.searchsorted(self.neighbours, pairs), len(self.neighbours) - 1)] == pairs
        parts = np.append(True, (owner[1:] != owner[:-1]) | ~found)[:len(codes)]
        word, owner = np.cumsum(parts) - 1, owner[parts]
        done_symbols, done_words = [], []
        rank, piece = self._pairs(symbols, word, np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            least = np.minimum.reduceat(rank, starts)
            finished = np.repeat(least == _NONE, lengths)
            done_symbols.append(symbols[finished])
            done_words.append(word[finished])
            least = np.repeat(least, lengths)
            merge = (rank == least) & ~finished
            # Of adjacent pairs that overlap, every second one merges, from the left.
            at = np.arange(len(word))
            run = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), at, 0))
            merge &= (at - run) % 2 == 0

            at = np.flatnonzero(merge)
            new = piece[at]
            after = np.minimum(at + 2, len(word) - 1)
            right = np.where((at + 2 < len(word)) & (word[after] == word[at]), self._look_up(new, symbols[after])[0], _NONE)
            before = np.maximum(at - 1, 0)
            joined = np.append(False, merge[:-1])  # the second half of a merge
            place = np.searchsorted(at, before - 1)
            neighbour = np.where(joined[before], new[np.minimum(place, len(at) - 1)] if len(at) else 0, symbols[before])
            left = np.where((at > 0) & (word[before] == word[at]), self._look_up(neighbour, new)[0], _NONE)
            hasty = np.unique(word[at][np.minimum(left, right) <= least[at]])
            if len(hasty):
                first = np.append(True, word[at][1:] != word[at][:-1])
                merge[at[~first & np.isin(word[at], hasty)]] = False

            symbols = np.where(merge, piece, symbols)
            keep = ~np.append(False, merge[:-1]) & ~finished
            merge, symbols, word, rank, piece = (x[keep] for x in (merge, symbols, word, rank, piece))
            # Only pairs with a new piece have another rank than before.
            at = np.flatnonzero(merge | np.append(merge[1:], False)[:len(merge)])
            rank[at], piece[at] = self._pairs(symbols, word, at)
        symbols = np.concatenate([*done_symbols, np.zeros(0, np.int64)])
        word = np.concatenate([*done_words, np.zeros(0, np.int64)])
        order = np.argsort(word, kind="stable")
        ids, word = self._with_bytes(symbols[order], owner[word[order]])
        return ids, np.searchsorted(word, np.arange(1, len(words) + 1))

    def _with_bytes(self, symbols: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters without a piece by the ids of their bytes."""
        plain = symbols >= self.size
        codes = symbols[plain] - self.size
        lengths = np.ones(len(symbols), np.int64)
        lengths[plain] += np.searchsorted([0x80, 0x800, 0x10000], codes, side="right")
        ids = np.repeat(symbols, lengths)
        spelled = codes.astype("<u4").tobytes().decode("utf-32-le").encode()
        ids[np.repeat(plain, lengths)] = self.byte_ids[np.frombuffer(spelled, np.uint8)]
        return ids, np.repeat(word, lengths)

    def encode(self, texts: list[str | None], end_id: int) -> list[np.ndarray]:
        """Ids of each whole text and ``end_id``; a null text is empty."""
        split = [self.word.findall(_GAP + text.replace(" ", _GAP)) if text else [] for text in texts]
        if len(self.words) > REMEMBERED_WORDS:
            self.words.clear()
        new = list({w for words in split for w in words}.difference(self.words))
        if new:
            ids, ends = self.merge_words(new)
            data = ids.astype(np.int32).tobytes()
            self.words.update(zip(new, (data[a:b] for a, b in pairwise([0, *(4 * ends).tolist()]))))
        end = np.int32(end_id).tobytes()
        return [np.frombuffer(b"".join([*map(self.words.__getitem__, words), end]), np.int32) for words in split]

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: control pieces have none, and the space before the text goes."""
        ends = self.spelled_ends[ids]
        lengths = ends - np.where(ids > 0, self.spelled_ends[ids - 1], 0)
        at = np.repeat(ends - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        text = self.spelled[at].tobytes().decode("utf-8", "replace")
        return text.removeprefix(" ")


@cache
def _coder(model_file: str) -> PieceCoder:
    """One coder for all tasks of a worker process."""
    return PieceCoder(model_file)


def encode_pieces(text: Column, model_file: str, end_id: int) -> Column:
    """Piece ids of each whole text, ``end_id`` last.  ``model_file`` must be readable on every executor."""

    @arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model_file)
        for texts in batches:
            yield _in_lists([ids for i in range(0, len(texts), 500)
                             for ids in coder.encode(texts[i:i + 500].to_pylist(), end_id)])

    return encode(text)


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text of each list of piece ids; null has the empty text."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = _coder(model_file)
        for lists in batches:
            yield pa.array([coder.decode(np.asarray(x.values, np.int64)) if x.is_valid else "" for x in lists], pa.string())

    return decode(ids)


def _in_lists(ids: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, ids)])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.concatenate([*ids, np.zeros(0, np.int32)])))
