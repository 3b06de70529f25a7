"""Text classifiers on hashed word n-grams: fitted on a bounded sample, applied to every text."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from downline.llm.ftrl import FtrlSettings, fit_ftrl, logistic
from downline.llm.ngrams import NgramSpace, sparse_rows


@dataclass(frozen=True)
class TextClassifier:
    """What to learn from, and how.

    ``max_documents`` bounds the labelled documents that are learned from and
    ``max_features`` their n-grams in all, so that one task can hold them.
    """

    space: NgramSpace = field(default_factory=NgramSpace)
    settings: FtrlSettings = field(default_factory=FtrlSettings)
    max_documents: int = 10_000
    max_features: int = 30_000_000

    def fit(self, documents: DataFrame, labels: DataFrame, key: str, label: str,
            text: str = "text") -> ScoringModel:
        """Learn ``labels[label]`` (0 or 1) from the texts of ``documents`` with the same ``key``.

        Of more labelled keys than ``max_documents``, those with the smallest hashes
        are taken.  Null keys and labels teach nothing; a key labelled twice counts
        with its smallest label.  Without any labelled text every score is 0.5.
        """
        order = F.xxhash64(F.col("key").cast("string"))
        chosen = (labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label"))
                  .dropna().groupBy("key").agg(F.min("label").alias("label"))
                  .withColumn("place", order).orderBy("place", "key").limit(self.max_documents))
        rows = (documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
                .join(F.broadcast(chosen), "key").select("place", "text", "label")
                .orderBy("place", "text").limit(self.max_documents))
        space, settings, most = self.space, self.settings, self.max_features

        def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            examples, held = [], 0
            for batch in batches:
                labels, first = batch.column("label").to_numpy(), 0
                for n, rows, buckets, values in sparse_rows(batch.column("text"), space):
                    ends = np.searchsorted(rows, np.arange(n + 1))
                    for i in range(n):
                        if held < most:
                            own = slice(ends[i], ends[i + 1])
                            examples.append((buckets[own], values[own], labels[first + i]))
                            held += ends[i + 1] - ends[i]
                    first += n
            if examples:
                weights = fit_ftrl(examples, space.size, settings)
                used = np.flatnonzero(weights)
                yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(weights[used])], ["coordinate", "weight"])

        # At most one row for each bucket, and the bias.
        learned = rows.mapInArrow(train, "coordinate long, weight double").toPandas()
        return ScoringModel(space, learned["coordinate"].to_numpy(np.int64), learned["weight"].to_numpy(np.float64))


@dataclass(frozen=True)
class ScoringModel:
    """The coordinates with a weight; the bias stands behind the last bucket."""

    space: NgramSpace
    coordinates: np.ndarray
    weights: np.ndarray

    def score(self, text: Column) -> Column:
        """Probability of label 1 for each whole text; a null text scores as an empty one."""
        space, coordinates, sparse = self.space, self.coordinates, self.weights

        @arrow_udf("double")
        def scores(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            weights = np.zeros(space.size + 1)
            weights[coordinates] = sparse
            for texts in batches:
                sums = [np.bincount(rows, weights[buckets] * values, n)
                        for n, rows, buckets, values in sparse_rows(texts, space)]
                yield pa.array(logistic(np.concatenate([*sums, np.zeros(0)]) + weights[-1]))

        return scores(text)
