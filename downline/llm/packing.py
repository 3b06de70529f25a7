"""Token sequences of fixed capacity, filled by the sum-of-squares rule.

A document goes where the squared counts of open sequences, taken per remaining
gap, become smallest.  That keeps the gaps varied, so later documents find one
that fits.  Longest documents go first, and a new sequence opens only when none
has room.  Each task packs its own share of the documents, with a state of one
counter and one stack per gap.
"""

from __future__ import annotations

import base64
import math
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# How GPT-2's byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def token_ids(text: Column, ranks_file: str, special: dict[str, int], end_id: int) -> Column:
    """Ids of each whole text and ``end_id``, as little-endian unsigned 32-bit integers.

    ``ranks_file`` holds a byte-level vocabulary, a token in base64 and its rank
    on each line; ``special`` tokens are recognised in the text.  It must be readable
    on every executor.  A null text is empty: its only id is ``end_id``.
    """

    @arrow_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
        for texts in batches:
            yield pa.array([np.array([*coder.encode(text.as_py() or "", allowed_special="all"), end_id], "<u4").tobytes()
                            for text in texts], pa.binary())

    return encode(text)


def cut_to_pieces(documents: DataFrame, capacity: int, ids: str = "ids") -> DataFrame:
    """One row per piece: documents longer than ``capacity`` ids are cut, the shorter piece first.

    Adds ``piece`` (from 0), ``start`` (ids before it) and ``length``, and leaves
    the piece's own ids in ``ids``.
    """
    total = F.floor(F.octet_length(ids) / 4)
    head = total - (F.ceil(total / capacity) - 1) * capacity
    starts = F.expr("transform(sequence(0, __count - 1), i -> if(i = 0, 0, __head + (i - 1) * __capacity))")
    return (documents
            .withColumns({"__count": F.ceil(total / capacity), "__head": head, "__capacity": F.lit(capacity)})
            .select("*", F.posexplode(starts).alias("__piece", "__start"))
            .withColumns({"piece": F.col("__piece"), "start": F.col("__start").cast("long"),
                          "length": F.when(F.col("__piece") == 0, F.col("__head")).otherwise(capacity).cast("long")})
            .withColumn(ids, F.expr(f"substring(`{ids}`, cast(start * 4 + 1 as int), cast(length * 4 as int))"))
            .drop("__count", "__head", "__capacity", "__piece", "__start"))


class OpenSequences:
    """The open sequences of one task, by the room they have left."""

    def __init__(self, capacity: int):
        self.capacity, self.opened = capacity, 0
        self.counts = np.zeros(capacity + 1, np.int64)
        self.stacks = [array("q") for _ in range(capacity + 1)]

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a document of ``length`` ids."""
        counts = self.counts[length:]
        if counts.any():
            # Half the change of the sum of squares; a full sequence no longer counts.
            change = self.counts[:len(counts)] - counts + 1.0
            change[0] = 0.5 - counts[0]
            change[counts == 0] = np.inf
            gap = length + int(np.argmin(change))
            sequence = self.stacks[gap].pop()
            self.counts[gap] -= 1
        else:
            gap, sequence = self.capacity, self.opened
            self.opened += 1
        if gap > length:
            self.stacks[gap - length].append(sequence)
            self.counts[gap - length] += 1
        return sequence, self.capacity - gap


def pack(pieces: DataFrame, capacity: int, pieces_per_task: int = 200_000, length: str = "length",
         ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in sequences of ``capacity``.

    Offsets are gapless from 0.  Lengths must lie between 1 and ``capacity``.
    Tasks of about ``pieces_per_task`` pieces leave only their last few sequences
    unfilled.  ``ties`` orders pieces of equal length; if it tells all pieces apart, a task that
    runs again places each where it was before.  Columns called ``sequence_id`` or ``offset`` are replaced.
    """
    tasks = max(1, math.ceil(pieces.count() / pieces_per_task))

    @arrow_udf("struct<sequence: long, offset: long>")
    def places(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        state = OpenSequences(capacity)
        for lengths in batches:
            placed = np.array([state.place(n) for n in lengths.to_pylist()], np.int64).reshape(-1, 2)
            yield pa.StructArray.from_arrays([pa.array(placed[:, 0]), pa.array(placed[:, 1])], ["sequence", "offset"])

    return (pieces.repartition(tasks).sortWithinPartitions(F.col(length).desc(), *ties)
            .withColumn("__place", places(F.col(length)))
            .withColumns({"sequence_id": F.shiftleft(F.spark_partition_id().cast("long"), 40) + F.col("__place.sequence"),
                          "offset": F.col("__place.offset")})
            .drop("__place"))
