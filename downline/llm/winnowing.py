"""Document fingerprints by winnowing, and pairs of neighbouring documents.

Every run of ``gram`` characters has a rolling hash, and every window of ``window``
consecutive hashes keeps its smallest, the rightmost of equals.  Two texts that share
``window + gram - 1`` characters in a row therefore share a fingerprint entry.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Neighbouring texts that a task copies at once.
ROWS_AT_ONCE = 500

# Beyond so many tasks each gets more documents.
MOST_TASKS = 100_000


@dataclass(frozen=True)
class Winnowing:
    """The defaults find 19 shared characters in a row, so short texts match too."""

    gram: int = 12
    window: int = 8

    def select(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Kept 32-bit hashes and their positions, in order of position.

        A text shorter than ``gram`` is one gram; an empty text keeps nothing.
        """
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hashes = rolling_hashes(codes, min(self.gram, len(codes)))
        kept = rightmost_least(hashes, min(self.window, len(hashes)))
        return (hashes[kept] >> np.uint64(32)).astype(np.int64), kept

    def fingerprint(self, text: Column) -> Column:
        """Array of ``hash`` and ``position`` for each whole text; a null text keeps nothing."""

        # Fingerprints of several columns share one Python worker, as this takes no iterator.
        @arrow_udf("array<struct<hash: long, position: long>>")
        def selected(texts: pa.Array) -> pa.Array:
            kept = [self.select(text.as_py() or "") for text in texts]
            hashes, positions = (np.concatenate([*(x[i] for x in kept), np.zeros(0, np.int64)]) for i in (0, 1))
            offsets = np.cumsum([0, *(len(x[0]) for x in kept)])
            return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(
                [pa.array(hashes), pa.array(positions)], ["hash", "position"]))

        return selected(text)


def rolling_hashes(codes: np.ndarray, width: int) -> np.ndarray:
    """64-bit hash of every run of ``width`` codes.

    Polynomial hashes of runs of 1, 2, 4, ... codes are doubled and joined up to ``width``.
    """
    codes = codes.astype(np.uint64) + np.uint64(1)
    out, done = np.zeros(len(codes) + 1, np.uint64), 0
    part, size = codes, 1
    while True:
        if width & size:
            n = len(codes) - done - size + 1
            out, done = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[done:done + n], done + size
        if done == width:
            break
        n = len(codes) - 2 * size + 1
        part, size = part[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + part[size:size + n], 2 * size
    out = (out ^ (out >> np.uint64(31))) * _MIX
    return out ^ (out >> np.uint64(29))


def rightmost_least(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash of each window, compared by the upper 32 bits; of equals the rightmost."""
    if len(hashes) >= 1 << 32:
        raise ValueError("a text of more than 2**32 characters")
    last = np.uint64(0xFFFFFFFF)
    keys = (hashes & ~last) | (last - np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return np.unique(last - (keys & last)).astype(np.int64)


def likeness(left: np.ndarray, right: np.ndarray) -> float:
    """Shared part of all distinct hashes of two fingerprints; two empty ones are alike."""
    left, right = np.unique(left), np.unique(right)
    both = len(np.intersect1d(left, right, assume_unique=True))
    every = len(left) + len(right) - both
    return both / every if every else 1.0


def written(hashes: np.ndarray) -> str:
    """A fingerprint's hashes as text, eight hexadecimal digits each."""
    return hashes.astype(">u4").tobytes().hex()


def compare_edited(documents: DataFrame, winnowing: Winnowing, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, whose last third comes from the next document.

    Returns the key, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint`` and the likeness of
    the text's fingerprint to that of the copy (``near_edited``) and of the next document
    (``near_next``).  The order is that of :func:`with_next_document`; a null text is empty.
    """
    names = ["n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    kinds = ["long", "string", "string", "string", "double", "double"]
    schema = f"`{key}` {documents.schema[key].dataType.simpleString()}, " + ", ".join(map(" ".join, zip(names, kinds)))

    def compare(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        if not rows.num_rows:
            return
        last, out = (None, None), []
        for own, after in zip(rows[text], rows[f"next_{text}"]):
            own, after = own.as_py() or "", after.as_py() or ""
            changed = len(own) // 3
            edited = own[:len(own) - changed] + after[:changed]
            # The next document of one row is mostly the document of the following row.
            hashes = last[1] if own == last[0] else winnowing.select(own)[0]
            of_edited, of_next = winnowing.select(edited)[0], winnowing.select(after)[0]
            last = after, of_next
            out.append((len(own), hashlib.sha256(edited.encode()).hexdigest(), written(hashes), written(of_edited),
                        likeness(hashes, of_edited), likeness(hashes, of_next)))
        yield pa.RecordBatch.from_arrays([rows[key].combine_chunks(), *(pa.array(x) for x in zip(*out))], [key, *names])

    return with_next_document(documents.select(key, text), key, [text], then=compare, schema=schema)


def with_next_document(documents: DataFrame, key: str, columns: list[str], documents_per_task: int = 4_000,
                       then: Callable[[pa.Table], Iterator[pa.RecordBatch]] | None = None, schema: str | None = None) -> DataFrame:
    """Add ``next_<column>`` of the document with the next smaller ``key``; after the last comes the first.

    Documents are dealt out by ranges of ``key``; the first document of each range is
    also sent to the range before it, so each text moves once.  Null keys come last.
    Documents with one key follow each other in the order of ``columns``.  Columns called
    ``next_<column>`` are replaced.  ``then`` may turn the rows into others of ``schema`` in the same task.
    """
    documents = documents.drop(*(f"next_{c}" for c in columns))
    spark = documents.sparkSession
    keys = documents.select(F.col(key).cast("long").alias("key"))
    fields = [*documents.schema.fields, *(T.StructField(f"next_{c}", documents.schema[c].dataType) for c in columns)]
    schema = schema or T.StructType(fields)
    count = documents.count()
    if not count:
        return spark.createDataFrame([], schema)
    ranges = min(math.ceil(count / documents_per_task), MOST_TASKS)
    # One bound for each range of documents, far fewer than documents.
    shares = [i / ranges for i in range(1, ranges)]
    found = keys.agg(F.percentile_approx("key", shares, 10 * ranges + 10_000)).first()[0] if shares else None
    bounds = np.unique(np.array(found or [], np.int64))

    @arrow_udf("int")
    def range_of(batch: pa.Array) -> pa.Array:
        # Ranges count up while keys go down; rows without a key have the last one.
        place = len(bounds) - np.searchsorted(bounds, batch.fill_null(0).to_numpy(), side="right")
        return pa.array(np.where(batch.is_null().to_numpy(zero_copy_only=False), len(bounds) + 1, place), pa.int32())

    position = range_of("__key")

    keyed = documents.withColumn("__key", F.col(key).cast("long")).withColumn("__range", position)
    heads = (keys.withColumnRenamed("key", "__key").withColumn("__range", position)
             .groupBy("__range").agg(F.max("__key").alias("key")).orderBy("__range").collect())
    before = [(int(own["__range"]), heads[i - 1]["__range"], own["key"]) for i, own in enumerate(heads)]
    sent = spark.createDataFrame(before, "__range int, __to int, __head long")
    copies = (keyed.join(F.broadcast(sent), "__range")
              .withColumn("__copy", F.col("__key").eqNullSafe(F.col("__head")))
              .withColumn("__at", F.explode(F.when(F.col("__copy"), F.array(
                  F.struct(F.col("__range").alias("range"), F.lit(False).alias("copy")),
                  F.struct(F.col("__to").alias("range"), F.lit(True).alias("copy"))))
                  .otherwise(F.array(F.struct(F.col("__range").alias("range"), F.lit(False).alias("copy"))))))
              .select(*documents.columns, "__key", F.col("__at.range").alias("__range"), F.col("__at.copy").alias("__copy")))
    order = [F.col("__range"), F.col("__copy"), F.col("__key").desc_nulls_last(), *map(F.col, columns)]
    dealt = copies.repartition(ranges, "__range").sortWithinPartitions(*order)
    names = documents.columns

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            held = rows.slice(rows.num_rows - 1)
            now, after = rows.slice(0, rows.num_rows - 1), rows.slice(1)
            for at in range(0, now.num_rows, ROWS_AT_ONCE):
                own, following = now.slice(at, ROWS_AT_ONCE), after.slice(at, ROWS_AT_ONCE)
                pairs = pa.table([*(own[c] for c in names), *(following[c] for c in columns)],
                                 names=[*names, *(f"next_{c}" for c in columns)]).filter(pc.invert(own["__copy"]))
                yield from then(pairs) if then else pairs.combine_chunks().to_batches()

    return dealt.mapInArrow(follow, schema)
