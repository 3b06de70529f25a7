"""Token counts from a byte-pair model compiled to a deterministic transducer.

Reading a text from left to right, the last token of what was read so far is always
certain, and later characters can only change it by making it part of a longer token.  So a
state needs to know, for each place where a token could still begin, the token before
it and how many tokens came before.  Each transition carries the change of the
number of tokens.  States are compiled when a text first needs them.

Texts are cut into chunks before each word.  No token spans two words, so a chunk's state map
sends every start state to the same end, with the same count.  Such maps
compose by adding, and one running sum over all chunks of many texts gives every text's count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_GAP = "▁"  # stands for a space
_START = 0

# Bounds on what a task remembers: compiled states, token pairs, and counts of chunks of so many characters.
STATES, PAIRS, CHUNKS, CHUNK_LENGTH = 200_000, 1_000_000, 500_000, 64

# Texts are read in parts of about so many characters.
PART = 1_000_000


class CountingTransducer:
    """Counts the tokens that a byte-pair model file gives, without making them.

    The model must keep texts as they are (identity normalisation, a space put before
    the text), fall back to bytes and have no piece across a word's start.
    """

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.rank = {model.id_to_piece(i): -model.get_score(i) for i in range(model.vocab_size())
                     if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}
        if any(_GAP in p.lstrip(_GAP) for p in self.rank):
            raise ValueError(f"{model_file} has pieces that span words")
        if any(c not in self.rank for p in self.rank for c in p):
            raise ValueError(f"{model_file} has pieces with characters that are no pieces")
        self.beginnings = {p[:i] for p in self.rank for i in range(1, len(p))}
        # Characters in no longer piece never merge, so they part chunks too.
        self.joining = {c for p in self.rank if len(p) > 1 for c in p}
        letters = "".join(map(re.escape, self.joining - {_GAP}))
        self.word = re.compile(f"{_GAP}*[{letters}]+|{_GAP}+|[^{_GAP}{letters}]+")
        self.pairs: dict[tuple[str, str], bool] = {}
        self.chunks: dict[str, int] = {}
        self._forget_states()

    def _forget_states(self) -> None:
        # A state lists (beginning of a token, token before it, tokens up to there less tokens up to here).
        start = (("", "", 0),)
        self.states, self.numbers, self.steps = [start], {start: _START}, [{}]

    def merged(self, text: str) -> list[str]:
        """The tokens of a short text, merging the best pair first, of equals the leftmost."""
        parts = list(text)
        while len(parts) > 1:
            ranks = [self.rank.get(a + b, np.inf) for a, b in zip(parts, parts[1:])]
            least = min(ranks)
            if least == np.inf:
                break
            at = ranks.index(least)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def follows(self, before: str, token: str) -> bool:
        """Whether the two tokens can stand side by side: merging their text gives them back.

        A list of tokens is the model's own exactly when this holds for all neighbours.
        """
        known = self.pairs.get((before, token))
        if known is None:
            if len(self.pairs) >= PAIRS:
                self.pairs.clear()
            known = self.pairs[before, token] = self.merged(before + token) == ([before, token] if before else [token])
        return known

    def _compile(self, state: int, character: str) -> tuple[int, int]:
        """The transition from ``state`` by ``character``: next state and change of the count."""
        if character not in self.rank:
            # Spelled in bytes, which merge with nothing.
            step = _START, len(character.encode("utf-8", "surrogatepass"))
            self.steps[state][character] = step
            return step
        places = self.states[state]
        token, count = next((begun + character, before + 1) for begun, last, before in places
                            if begun + character in self.rank and self.follows(last, begun + character))
        if character not in self.joining:
            step = self.steps[state][character] = _START, count
            return step
        after = (*((begun + character, last, before - count) for begun, last, before in places
                   if begun + character in self.beginnings), ("", token, 0))
        number = self.numbers.get(after)
        if number is None:
            if len(self.states) >= STATES:
                self._forget_states()
                state = None
            number = self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        if state is not None:
            self.steps[state][character] = number, count
        return number, count

    def run(self, chunk: str, state: int = _START) -> tuple[int, int]:
        """The state after ``chunk`` and its number of tokens."""
        total = 0
        for character in chunk:
            state, count = self.steps[state].get(character) or self._compile(state, character)
            total += count
        return state, total

    def _count(self, chunk: str) -> int:
        count = self.chunks.get(chunk)
        if count is None:
            count = self.run(chunk)[1]
            if len(chunk) <= CHUNK_LENGTH:
                self.chunks[chunk] = count
        return count

    def _parts(self, text: str) -> Iterator[str]:
        """Parts of a text that begin with a word."""
        text, first = _GAP + text.replace(" ", _GAP), 0
        begins = re.compile(f"(?<!{_GAP}){_GAP}")
        while len(text) - first > PART:
            found = begins.search(text, first + PART)
            if not found:
                break
            yield text[first:found.start()]
            first = found.start()
        yield text[first:]

    def count(self, texts: list[str | None]) -> np.ndarray:
        """Number of tokens of each whole text; a null text is empty and has none."""
        if len(self.chunks) > CHUNKS:
            self.chunks.clear()
        sums, ends = [np.zeros(1, np.int64)], []
        for text in texts:
            for part in self._parts(text) if text else ():
                sums.append(np.fromiter(map(self._count, self.word.findall(part)), np.int64))
            ends.append(len(sums))
        totals = np.cumsum([x.sum() for x in sums])
        return np.diff(totals[np.array(ends, np.int64) - 1], prepend=0)


@cache
def _transducer(model_file: str) -> CountingTransducer:
    """One transducer for all tasks of a worker process."""
    return CountingTransducer(model_file)


def count_tokens(text: Column, model_file: str) -> Column:
    """Number of tokens of each whole text, 0 if null.  ``model_file`` must be readable on every executor."""

    @arrow_udf("long")
    def counted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transducer = _transducer(model_file)
        for texts in batches:
            yield pa.array(transducer.count(texts.to_pylist()), pa.int64())

    return counted(text)
