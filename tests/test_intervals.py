"""The block range join and range sums equal a brute-force range join."""

import random
from collections import Counter

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from downline.operators.intervals import levels_for, range_join, range_sums


def _frames(spark, intervals, points):
    anc = spark.createDataFrame(intervals, "a_id long, a_lo long, a_hi long")
    desc = spark.createDataFrame(points, "d_id long, d_pos long")
    return anc, desc


def _brute(intervals, points):
    return Counter((a, d) for a, lo, hi in intervals for d, p in points
                   if lo is not None and hi is not None and p is not None and lo <= p <= hi)


def _random_case(rng):
    scale = rng.choice([10, 1000, 10**9])
    intervals, points = [], []
    for i in range(rng.randint(1, 40)):
        lo = rng.randint(-scale, scale)
        hi = lo + rng.choice([0, 1, 2, rng.randint(0, scale)])
        if rng.random() < 0.1:
            lo, hi = 0, 0
        if rng.random() < 0.05:
            lo = None
        intervals.append((i, lo, hi))
    for j in range(rng.randint(1, 60)):
        p = rng.randint(-scale, 2 * scale)
        if rng.random() < 0.2:
            p = 0
        if rng.random() < 0.05:
            p = None
        points.append((j, p))
    return intervals, points


def test_range_join_matches_brute_force(spark):
    rng = random.Random(7)
    for _ in range(12):
        intervals, points = _random_case(rng)
        anc, desc = _frames(spark, intervals, points)
        levels = levels_for((anc, ["a_lo", "a_hi"]), (desc, ["d_pos"]))
        got = Counter((r.a_id, r.d_id) for r in
                      range_join(anc, desc, lo="a_lo", hi="a_hi", pos="d_pos", levels=levels).collect())
        assert got == _brute(intervals, points)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.integers(-50, 50), st.integers(0, 30)), min_size=1, max_size=15),
       st.lists(st.integers(-60, 90), min_size=1, max_size=25), st.integers(1, 5))
def test_range_join_any_salting(spark, spans, positions, salts):
    intervals = [(i, lo, lo + w) for i, (lo, w) in enumerate(spans)]
    points = list(enumerate(positions))
    anc, desc = _frames(spark, intervals, points)
    levels = levels_for((anc, ["a_lo", "a_hi"]), (desc, ["d_pos"]))
    got = Counter((r.a_id, r.d_id) for r in range_join(
        anc, desc, lo="a_lo", hi="a_hi", pos="d_pos", levels=levels, salts=salts).collect())
    assert got == _brute(intervals, points)


def test_range_join_with_depth_band(spark):
    rng = random.Random(3)
    intervals = [(i, rng.randint(0, 200), None, rng.randint(0, 6)) for i in range(30)]
    intervals = [(i, lo, lo + rng.randint(0, 80), dep) for i, lo, _, dep in intervals]
    points = [(j, rng.randint(0, 300), rng.randint(0, 9)) for j in range(80)]
    anc = spark.createDataFrame(intervals, "a_id long, a_lo long, a_hi long, a_dep int")
    desc = spark.createDataFrame(points, "d_id long, d_pos long, d_dep int")
    got = Counter((r.a_id, r.d_id) for r in range_join(
        anc, desc, lo="a_lo", hi="a_hi", pos="d_pos", levels=12,
        band=("a_dep", "d_dep", 0, 3)).collect())
    want = Counter((a, d) for a, lo, hi, ad in intervals for d, p, dd in points
                   if lo <= p <= hi and 0 <= dd - ad <= 3)
    assert got == want


def test_range_sums_match_brute_force(spark):
    rng = random.Random(11)
    intervals, points = _random_case(rng)
    points = [(j, p, rng.randint(-5, 5)) for j, p in points]
    anc = spark.createDataFrame(intervals, "a_id long, a_lo long, a_hi long")
    desc = spark.createDataFrame(points, "d_id long, d_pos long, v long")
    levels = levels_for((anc, ["a_lo", "a_hi"]), (desc, ["d_pos"]))
    got = {r.a_id: (r.n, r.s) for r in range_sums(
        anc, desc, key="a_id", lo="a_lo", hi="a_hi", pos="d_pos",
        values={"n": F.lit(1), "s": F.col("v")}, levels=levels).collect()}
    want = {}
    for a, lo, hi in intervals:
        hits = [v for _, p, v in points if lo is not None and p is not None and lo <= p <= hi]
        if hits:
            want[a] = (len(hits), sum(hits))
    assert got == want


def test_shared_position_is_spread_over_salts(spark):
    # A third of the members are unplaced: they all share position 0 and contain one another.
    intervals = [(i, 0, 0) for i in range(300)] + [(1000 + i, i + 1, i + 50) for i in range(600)]
    points = [(i, 0) for i in range(300)] + [(1000 + i, i + 1) for i in range(600)]
    anc, desc = _frames(spark, intervals, points)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        pairs = range_join(anc, desc, lo="a_lo", hi="a_hi", pos="d_pos", levels=14, salts=16)
        sizes = [r[1] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sum(sizes) == sum(_brute(intervals, points).values())
    assert max(sizes) <= 0.4 * sum(sizes)
