"""Tree operators on the test network and on random forests against brute force."""

import random

from pyspark.sql import functions as F

from downline import schemas
from downline.operators import hierarchy, metrics
from tests import network


def _pairs(df):
    return sorted((r[0], r[1]) for r in df.collect())


def test_network_breakaways_and_family(spark):
    nodes = hierarchy.current_nodes(network.performance(spark))
    assert _pairs(hierarchy.breakaway_roots(nodes)) == [(2, 5), (4, 8), (12, 11)]
    assert _pairs(hierarchy.breakaway_members(nodes)) == [(2, 5), (4, 8), (4, 9), (12, 11), (12, 12)]
    assert _pairs(hierarchy.family_pairs(nodes)) == [
        (2, 4), (2, 7), (2, 8), (2, 9), (3, 10), (4, 7), (8, 9), (11, 12)]


def test_network_metrics(spark):
    base = metrics.member_base(network.members(spark))
    assert _pairs(metrics.qualified_leader_counts(base)) == [(2, 3), (4, 2), (8, 1)]
    stats = sorted((r[0], r[1], float(r[2])) for r in metrics.active_recruit_stats(base).collect())
    assert stats == [(0, 1, 25.0), (1, 1, 100.0), (2, 2, 30.0), (3, 1, 5.0), (6, 1, 40.0), (8, 1, 10.0)]


def test_network_descendants_and_labels(spark):
    perf = network.performance(spark)
    payouts = spark.createDataFrame(
        [(i, p, c, payee, src, None, None, None) for i, (p, c, payee, src) in enumerate([
            (202205, "POUT1", 2, 4), (202205, "POUT1", 2, 8), (202205, "POUT2", 2, 8),
            (202205, "POUT3", 2, 9), (202205, "POUT1", 3, 9), (202205, "OTHER", 4, 7),
            (202204, "POUT1", 4, 8)])], schemas.PAYOUTS)
    pairs = hierarchy.descendant_pairs(hierarchy.current_nodes(perf), hierarchy.eligible_ancestors(perf))
    got = sorted(tuple(r) for r in hierarchy.label_generations(pairs, payouts, 202205).collect())
    assert got == [(2, 4, 1), (2, 5, 0), (2, 7, 0), (2, 8, 2), (2, 9, 3), (3, 10, 0), (4, 7, 0),
                   (4, 8, 0), (4, 9, 0), (8, 9, 0), (11, 12, 0)]


def _random_forest(rng, n):
    """Random nested-set forest with holes, NULL levels, ties and unplaced members."""
    children = {0: []}
    for m in range(1, n + 1):
        parent = rng.randint(0, m - 1) if rng.random() < 0.9 else 0
        children.setdefault(parent, []).append(m)
        children.setdefault(m, [])
    coords, counter = {}, [0]

    def visit(m, depth):
        counter[0] += rng.choice([1, 1, 1, 5])
        lo = counter[0]
        for c in children[m]:
            visit(c, depth + 1)
        coords[m] = (lo, counter[0], depth)

    for root in children[0]:
        visit(root, 0)
    rows = []
    for m in range(1, n + 1):
        lo, hi, depth = coords[m]
        if rng.random() < 0.1 and not children[m]:
            lo, hi, depth = 0, 0, 0
        prev = None if rng.random() < 0.1 else rng.randint(0, 4)
        rows.append((m, lo, hi, depth, prev))
    return [r for r in rows if rng.random() > 0.1]


def _brute_family(rows):
    inside = lambda a, d: a[1] <= d[1] <= a[2]
    fam = set()
    for a in rows:
        for d in rows:
            if a[0] == d[0] or not inside(a, d):
                continue
            cut = any(b[0] != a[0] and inside(a, b) and inside(b, d) and b[4] is not None
                      and a[4] is not None and b[4] >= a[4] for b in rows)
            if not cut:
                fam.add((a[0], d[0]))
    return sorted(fam)


def test_family_matches_brute_force_on_random_forests(spark):
    rng = random.Random(5)
    for _ in range(6):
        rows = _random_forest(rng, rng.randint(5, 40))
        df = spark.createDataFrame(rows, "member_id long, tree_lo long, tree_hi long, tree_depth int, "
                                         "prev_level int").withColumn("tree_pos", F.col("tree_lo"))
        assert _pairs(hierarchy.family_pairs(df)) == _brute_family(rows)
