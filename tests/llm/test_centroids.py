import hashlib
import math
import random

import pytest

from downline.llm.centroids import Centroids, cluster
from downline.llm.queries import vector_clusters


def expected(rows):
    """The clusters by plain loops over Python's whole numbers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    order = sorted((hashlib.sha256(f"1:{i}".encode()).hexdigest(), v) for i, v in kept)
    points = [v for _, v in order[:16]]
    distance = lambda v, c: sum((x - y) ** 2 for x, y in zip(v, c))
    nearest = lambda v: min((distance(v, c), i) for i, c in enumerate(points))
    for _ in range(3):
        own = [[v for _, v in kept if nearest(v)[1] == i] for i in range(len(points))]
        points = [[sum(x) // len(vs) for x in zip(*vs)] if vs else c for vs, c in zip(own, points)]
    placed = [(i, *nearest(v)[::-1]) for i, v in kept]
    inertia = [sum(d for _, c, d in placed if c == i) for i in range(len(points))]
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in points]
    return sorted((i, c, d, inertia[c], sum(inertia), digest[c]) for i, c, d in placed)


@pytest.mark.parametrize("count", [0, 3, 150])
def test_every_vector(spark, tmp_path, count):
    rng = random.Random(3)
    rows = [(i, [rng.randint(-40, 40) / 32 for _ in range(64)]) for i in range(count)]
    if count > 20:
        # Equal vectors tie, and some rows have no usable vector.
        rows += [(1000 + i, rows[0][1]) for i in range(20)]
        rows += [(2001, None), (2002, []), (2003, [1.0] * 63), (2004, [1.0] * 63 + [None]), (2005, [1.0] * 63 + [math.nan]),
                 (2006, [math.inf] * 64), (2007, [0.0] * 64), (2007, [0.0] * 64)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert sorted(tuple(r) for r in vector_clusters(spark, str(tmp_path)).collect()) == expected(rows)


def test_an_empty_centroid_stays_and_clashing_columns_are_replaced(spark):
    rows = spark.createDataFrame([([0, 0], "x"), ([2, 1], "x"), ([-3, 0], "x")], "vector array<long>, cluster string")
    placed, centroids = cluster(rows, Centroids([[0, 0], [50, 50]]), rounds=2)
    assert centroids.points == [[-1, 0], [50, 50]]
    assert sorted((*r.vector, r.cluster, r.distance) for r in placed.collect()) == [(-3, 0, 0, 4), (0, 0, 0, 1), (2, 1, 0, 10)]
