"""Clusters of whole-number vectors around centroids, in Spark's own expressions.

Centroids are few, so they are part of the plan: each vector finds its nearest one
without a join, and each round sends one row of sums for each cluster to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Centroids:
    """Centroids of equal width, numbered from 0."""

    points: list[list[int]]

    def nearest(self, vector: Column) -> Column:
        """``distance`` (squared, Euclidean) and ``cluster`` of the nearest centroid; of equals the smallest number."""
        points = F.expr(f"array({', '.join(f'array({", ".join(f"{x}L" for x in point)})' for point in self.points)})")
        distance = lambda point: F.aggregate(F.zip_with(vector, point, lambda x, c: (x - c) * (x - c)),
                                             F.lit(0).cast("long"), lambda total, x: total + x)
        return F.array_min(F.transform(points, lambda point, i: F.struct(distance(point).alias("distance"), i.alias("cluster"))))


def first_centroids(vectors: DataFrame, count: int, order: Column, vector: str = "vector") -> Centroids:
    """The ``count`` vectors that come first by ``order`` (nulls last); of equals the smaller vector."""
    rows = vectors.orderBy(order.asc_nulls_last(), vector).select(vector).limit(count).collect()
    return Centroids([list(row[0]) for row in rows])


def move_centroids(vectors: DataFrame, centroids: Centroids, vector: str = "vector") -> Centroids:
    """One round: every centroid becomes the mean of its vectors, rounded down; empty ones stay."""
    width = len(centroids.points[0])
    sums = (vectors.select(centroids.nearest(F.col(vector))["cluster"].alias("cluster"), vector)
            .groupBy("cluster").agg(F.count("*").alias("n"), *(F.expr(f"sum(`{vector}`[{i}]) as s{i}") for i in range(width))))
    points = list(centroids.points)
    # One row for each centroid at most.
    for row in sums.collect():
        points[row["cluster"]] = [row[f"s{i}"] // row["n"] for i in range(width)]
    return Centroids(points)


def cluster(vectors: DataFrame, centroids: Centroids, rounds: int, vector: str = "vector") -> tuple[DataFrame, Centroids]:
    """Move the centroids ``rounds`` times, then add ``cluster`` and ``distance`` to every vector.

    Vectors are arrays of whole numbers as wide as the centroids, without nulls, and small
    enough for squared distances to be whole 64-bit numbers.  Repeated rows count each time.
    Columns called ``cluster`` or ``distance`` are replaced.  Without centroids there must be no vectors.
    """
    if not centroids.points:
        return vectors.withColumns({"cluster": F.lit(None).cast("int"), "distance": F.lit(None).cast("long")}), centroids
    for _ in range(rounds):
        centroids = move_centroids(vectors, centroids, vector)
    placed = vectors.withColumn("__nearest", centroids.nearest(F.col(vector)))
    return (placed.withColumns({"cluster": F.col("__nearest.cluster"), "distance": F.col("__nearest.distance")})
            .drop("__nearest")), centroids
