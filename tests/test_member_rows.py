"""Families and subtrees of members that have several current rows, against brute force."""

import random

from downline.operators import hierarchy

NODE = "member_id long, tree_lo long, tree_hi long, tree_pos long, prev_level int"


def _inside(outer, inner):
    return None not in (outer[1], outer[2], inner[3]) and outer[1] <= inner[3] <= outer[2]


def _family(rows):
    own = {}
    for row in rows:
        own.setdefault(row[0], []).append(row)
    under = {(a, d) for a in own for d in own if any(_inside(x, y) for x in own[a] for y in own[d])}
    found = set()
    for a in rows:
        away = {b[0] for b in rows if b[0] != a[0] and None not in (a[4], b[4]) and b[4] >= a[4]
                and any(_inside(x, b) for x in own[a[0]])}
        cut = away | {d for b in away for d in own if (b, d) in under}
        found |= {(a[0], d[0]) for d in rows if d[0] != a[0] and _inside(a, d) and d[0] not in cut}
    return sorted(found), sorted(p for p in under if p[0] != p[1])


def _rows(rng, members):
    """A nested forest, with unplaced members, unknown values and repeated rows that differ."""
    rows = []

    def fill(lo, hi):
        while lo <= hi and len(rows) < members:
            end = rng.randint(lo, hi)
            rows.append((len(rows) + 1, lo, end, lo, rng.choice([None, 0, 1, 2, 3, 4])))
            fill(lo + 1, end)
            lo = end + rng.randint(1, 3)

    fill(1, 3 * members)
    rows += [(100 + i, 0, 0, 0, rng.choice([None, 1, 2, 3])) for i in range(rng.randint(0, 4))]
    for row in rng.sample(rows, min(len(rows), members // 6)):
        other = rng.choice(rows)
        rows.append((row[0], *rng.choice([other[1:], row[1:4] + other[4:], (None, None, *row[3:]), (*row[1:3], None, row[4])])))
    return rows


def test_pairs_match_brute_force(spark):
    rng = random.Random(11)
    for members in (6, 40, 90):
        rows = _rows(rng, members)
        nodes = spark.createDataFrame(rows, NODE)
        family, subtree = _family(rows)
        assert sorted(map(tuple, hierarchy.family_pairs(nodes).collect())) == family
        assert sorted(map(tuple, hierarchy.subtree_pairs(nodes).collect())) == subtree
        leaders = nodes.where("member_id % 2 = 0")
        descendants = hierarchy.descendant_pairs(nodes, leaders).collect()
        assert sorted(map(tuple, descendants)) == [(a, d, 0) for a, d in subtree if a % 2 == 0]


def test_a_deep_chain_does_not_build_its_pairs(spark):
    depth = 2000
    nodes = spark.range(1, depth + 1).selectExpr(
        "id as member_id", "id as tree_lo", f"{depth}L as tree_hi", "id as tree_pos", "cast(id % 3 as int) as prev_level")
    # At most the nearest two higher levels keep each member.
    assert hierarchy.family_pairs(nodes).count() < 2 * depth
