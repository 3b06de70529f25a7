"""Pointer-chain operators: cycles, paths and renumbering."""

import re

import numpy as np

from downline.operators import links
from downline.plans import catalog


def _members(spark, uplines):
    rows = [(m, u) for m, u in uplines.items()]
    return spark.createDataFrame(rows, "member_id long, upline_id long")


def test_cycles_of_several_lengths(spark):
    # 1 is a root; 2 points at itself; 3 -> 4 -> 3; 5 -> 6 -> 7 -> 5; 8 and 9 lead into cycles.
    uplines = {1: 0, 2: 2, 3: 4, 4: 3, 5: 6, 6: 7, 7: 5, 8: 3, 9: 8, 10: 1, 11: 99}
    got = sorted(tuple(r) for r in links.upline_cycles(_members(spark, uplines)).collect())
    assert got == [(2, 2, 1), (3, 3, 2), (4, 3, 2), (5, 5, 3), (6, 5, 3), (7, 5, 3)]
    paths = {r.member_id: (r.path, r.depth) for r in links.placement_path(_members(spark, uplines)).collect()}
    assert paths[10] == ([1], 1) and paths[1] == ([], 0) and paths[11] == ([], 0)
    assert paths[9] == (None, None) and paths[2] == (None, None)


def test_nested_set_numbering_properties(spark, data_root):
    base = f"{data_root}/sf0.01"
    nums = {r.member_id: r for r in catalog.nested_set_numbering(spark, base).collect()}
    paths = {r.member_id: r.path for r in catalog.placement_path(spark, base).collect()
             if r.path is not None}
    assert set(nums) == set(paths)
    n = len(nums)
    ids = list(nums)
    lo = np.array([nums[i].tree_lo for i in ids])
    hi = np.array([nums[i].tree_hi for i in ids])
    assert sorted(lo.tolist()) == list(range(1, n + 1))
    for i in ids:
        r = nums[i]
        assert r.tree_depth == len(paths[i])
        assert r.tree_hi == r.tree_lo + r.size - 1
    below = {i: 0 for i in ids}
    for p in paths.values():
        for a in p:
            below[a] += 1
    assert all(nums[i].size == below[i] + 1 for i in ids)
    containing = ((lo[None, :] <= lo[:, None]) & (lo[:, None] <= hi[None, :])).sum(axis=1) - 1
    for k, i in enumerate(ids):
        assert containing[k] == len(paths[i])
        assert all(nums[a].tree_lo <= nums[i].tree_lo <= nums[a].tree_hi for a in paths[i])


def _preorder(parents, weight):
    children = {}
    for m, p in sorted(parents.items()):
        children.setdefault(p, []).append(m)
    out, counter = {}, [0]

    def visit(m, depth):
        counter[0] += 1
        pre, total = counter[0], weight[m]
        for c in children.get(m, []):
            total += visit(c, depth + 1)
        out[m] = (pre, counter[0] - pre + 1, depth, total)
        return total

    for root in children.get(None, []):
        visit(root, 0)
    return out


def test_subtree_tour_matches_a_recursive_walk(spark):
    import random
    rng = random.Random(4)
    for n in [1, 7, 60]:
        ids = rng.sample(range(1, 10 * n + 1), n)
        parents = {}
        for i, m in enumerate(ids):
            parents[m] = None if i == 0 or rng.random() < 0.2 else ids[rng.randrange(i)]
        weight = {m: rng.randint(0, 3) for m in ids}
        forest = spark.createDataFrame([(m, parents[m], weight[m]) for m in ids],
                                       "id long, parent long, w long")
        got = {r.id: (r.pre, r.size, r.depth, r.sum_w)
               for r in links.subtree_tour(forest, weights=["w"]).collect()}
        assert got == _preorder(parents, weight)


def test_levels_between_equal_a_walk_up_the_links(spark):
    import random
    rng = random.Random(9)
    # A chain of 40, loops of several lengths with members below them, and random parents, some unknown.
    parents = {i: i - 1 if i > 1 else None for i in range(1, 41)}
    parents |= {50: 50, 51: 50, 60: 61, 61: 62, 62: 63, 63: 60, 64: 62, 65: 64, 66: 61}
    parents |= {i: rng.choice([None, *range(100, 140)]) for i in range(100, 140)}
    known = [*parents, 999]
    pairs = sorted({(rng.choice(known), rng.choice(known)) for _ in range(1500)} | {(i, j) for i in range(60, 67) for j in range(60, 67)}
                   | {(40, 1), (40, 3), (1, 40), (50, 50), (51, 50), (999, 999)})

    def walk(start, goal):
        steps, seen = 0, set()
        while start in parents and start not in seen:
            if start == goal:
                return steps
            seen.add(start)
            start, steps = parents[start], steps + 1
        return None

    found = links.levels_between(spark.createDataFrame(pairs, "from_id long, to_id long"),
                                 spark.createDataFrame(list(parents.items()), "id long, parent long"))
    assert {(r.from_id, r.to_id): r.levels for r in found.collect()} == {pair: walk(*pair) for pair in pairs}


def test_size_estimates_do_not_grow_with_the_rounds(spark, capsys):
    chain = spark.range(1, 60).selectExpr("id", "nullif(id - 1, 0) as parent")
    links.subtree_tour(chain).explain("cost")
    plan = capsys.readouterr().out
    # If every join counted as the product of its sides, sizes would have a thousand digits.
    assert "sizeInBytes=" in plan and "E+" not in plan


def test_tasks_do_not_grow_with_the_rounds(spark):
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    line = spark.range(1, 400).selectExpr("id", "nullif(id - 1, 0) as parent")
    resolved, looped = links.resolve_chains(line)
    assert resolved.rdd.getNumPartitions() <= parts and looped.isEmpty()
    assert {(r.id, r.top, r.hops) for r in resolved.collect()} == {(i, 1, i - 1) for i in range(1, 400)}


def test_levels_over_time_equal_those_of_each_moment(spark):
    import random
    rng = random.Random(5)
    moments, spans, parents = 6, [], {}
    for i in range(1, 61):
        first = rng.randrange(3) if i % 5 == 0 else 0
        while first < moments:
            last = min(moments - 1, first + rng.randrange(1, 7))
            # Mostly chains; now and then a later member as parent, which makes loops.
            parent = rng.choice([i - 1, i - 1, i - 1, i - 2, rng.randrange(1, 61)]) if i > 2 else None
            spans.append([i, parent, first, last])
            first = last + 1
    begins = {i: min(s[2] for s in spans if s[0] == i) for i in range(1, 61)}
    spans = [(i, p if p and begins[p] <= first else None, first, last) for i, p, first, last in spans]
    for i, parent, first, last in spans:
        parents |= {(i, t): parent for t in range(first, last + 1)}

    def walk(at, goal, t):
        steps, seen = 0, set()
        while (at, t) in parents and at not in seen:
            if at == goal:
                return steps
            seen.add(at)
            at, steps = parents[at, t], steps + 1
        return None

    pairs = sorted({(rng.randrange(1, 63), rng.randrange(1, 63), t) for t in range(moments) for _ in range(600)})
    found = links.levels_over_time(spark.createDataFrame(pairs, "from_id long, to_id long, moment int"),
                                   spark.createDataFrame(spans, "id long, parent long, first int, last int"), moments)
    want = {pair: walk(*pair) for pair in pairs}
    assert {(r.from_id, r.to_id, r.moment): r.levels for r in found.collect()} == {k: v for k, v in want.items() if v is not None}


def test_sponsor_totals_keep_size_estimates_small(spark, capsys):
    line = spark.range(1, 60).selectExpr("id as member_id", "id - 1 as sponsor_id", "0 as terminated")
    totals = links.sponsor_downline_totals(line)
    assert totals.where("member_id = 1").first()["total"] == 58
    totals.explain("cost")
    assert all(int(digits) < 100 for digits in re.findall(r"E\+(\d+)", capsys.readouterr().out))
