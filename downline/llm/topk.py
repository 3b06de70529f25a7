"""Exact top-k search by inner product, with the MaxScore rule.

Each component is a query term whose postings are the vectors' weights in it.
Within a shard a term adds at most its score bound to the worst it can add.
The terms with the smallest bounds are non-essential once they cannot lift a vector
to the k-th best score: the essential postings are summed for all vectors of a
block, and the others are probed only for vectors that can still compete.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Queries that are sent to every task at once, and vectors that are scored together.
QUERIES_AT_ONCE = 8192
BLOCK = 2048

# Non-essential terms that are probed before vectors are ruled out again.
PROBED = 8

_FOUND = "query_id long, id long, score long"


def _matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of equal width; missing components count as zero."""
    values, lengths = vectors.flatten().to_numpy(zero_copy_only=False), vectors.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(vectors), width or max(lengths, default=0)), np.int64)
    row = np.repeat(np.arange(len(vectors)), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    known = place < out.shape[1]
    out[row[known], place[known]] = values[known]
    return out


class Shard:
    """The best ``k`` vectors of one task for every query."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(query_ids)

    def add(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # Sums of whole numbers are exact in floating point up to 2**53.
        largest = float(np.abs(vectors).max(initial=0)) * float(np.abs(self.queries).max(initial=0)) * max(1, vectors.shape[1])
        kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
        columns, queries = np.ascontiguousarray(vectors.T.astype(kind)), self.queries.astype(kind)
        low, high = columns.min(axis=1), columns.max(axis=1)
        for i, query in enumerate(queries):
            least, most = np.minimum(query * low, query * high), np.maximum(query * low, query * high)
            order = np.argsort(least - most)  # widest bounds first
            found, scores = self.best[i]
            alive, total, term = np.arange(len(ids)), np.zeros(len(ids), kind), len(order)
            if len(found) == self.k:
                # lift: the most that the terms from here on add.  Without the essential terms no vector competes.
                lift = np.append(np.cumsum(most[order][::-1])[::-1], 0)
                floor = np.append(0, np.cumsum(least[order]))
                term = int(np.argmax(floor + lift < scores[-1])) or len(order)
            total = query[order[:term]] @ columns[order[:term]]
            while term < len(order):
                compete = total + lift[term] >= scores[-1]
                alive, total = alive[compete], total[compete]
                probed = order[term:term + PROBED]
                total = total + query[probed] @ columns[np.ix_(probed, alive)]
                term += PROBED
            other = ids[alive] != self.query_ids[i]
            found = np.concatenate([found, ids[alive][other]])
            scores = np.concatenate([scores, total[other].astype(np.int64)])
            if len(found) > self.k:
                cut = np.partition(scores, len(scores) - self.k)[len(scores) - self.k]
                found, scores = found[scores >= cut], scores[scores >= cut]
            top = np.lexsort((found, -scores))[:self.k]
            self.best[i] = found[top], scores[top]

    def result(self) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(self.query_ids, [len(found) for found, _ in self.best])),
             *(pa.array(np.concatenate([x[j] for x in self.best])) for j in (0, 1))], ["query_id", "id", "score"])


def top_k(vectors: DataFrame, queries: DataFrame, k: int, key: str = "id", vector: str = "vector") -> DataFrame:
    """For each row of ``queries`` the ``k`` rows of ``vectors`` with the largest inner products.

    Both have a whole-number ``key`` and an array of whole numbers.  A query never
    finds rows with its own key.  Returns ``query_id``, ``rank`` from 1, ``id`` and
    ``score``; equal scores go to the smaller ``id``.  Rows without a key or vector, or
    with a null component, take no part; of rows with one key the smallest vector counts.
    """
    def whole(rows: DataFrame) -> DataFrame:
        rows = rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"))
        return rows.dropna().filter(~F.exists("vector", F.isnull)).groupBy("id").agg(F.min("vector").alias("vector"))

    vectors, queries = whole(vectors), whole(queries)
    parts = max(1, math.ceil(queries.count() / (QUERIES_AT_ONCE // 2)))
    found = []
    for part in range(parts):
        own = queries.filter(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow().combine_chunks()
        query_ids = own["id"].to_numpy()
        matrix = _matrix(own["vector"].combine_chunks()) if len(query_ids) else np.zeros((0, 0), np.int64)
        sent = vectors.sparkSession.sparkContext.broadcast((query_ids, matrix))

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            shard = Shard(*sent.value, k)
            for batch in batches:
                for at in range(0, batch.num_rows, BLOCK):
                    rows = batch.slice(at, BLOCK)
                    shard.add(rows.column("id").to_numpy(), _matrix(rows.column("vector"), sent.value[1].shape[1]))
            if len(shard.query_ids):
                yield shard.result()

        found.append(vectors.mapInArrow(search, _FOUND))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "id", "score"))
