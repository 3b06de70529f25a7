"""Breakaways and the volume they take along, on the test network and a deep chain."""

from downline.operators.breakaways import family_breakaways
from downline.operators.hierarchy import family_sales, select_state, subtree_sizes, current_nodes
from tests import network


def test_families_and_breakaways_share_out_the_subtree(spark):
    nodes = select_state(network.performance(spark)).where("tree_hi > 0")
    taken = family_breakaways(nodes).collect()
    assert sorted((r[0], r[1], r[2], r[3], float(r[4])) for r in taken) == [(2, 5, 3, 1, -20.0), (4, 8, 2, 2, 50.0)]
    family = {r.member_id: r.family_sales for r in family_sales(nodes).collect()}
    for row in subtree_sizes(current_nodes(nodes)).collect():
        own = sum(r.volume for r in taken if r.member_id == row.member_id)
        assert family.get(row.member_id, 0) + own == row.below_sales


def test_only_the_outermost_breakaway_counts_in_a_chain(spark):
    depth = 300
    rows = [(i, i, depth, i, 3, 1) for i in range(1, depth + 1)]
    nodes = spark.createDataFrame(rows, "member_id long, tree_lo long, tree_hi long, tree_pos long, prev_level int, personal_sales int")
    taken = family_breakaways(nodes).collect()
    assert sorted((r[0], r[1], r[3], int(r[4])) for r in taken) == [(i, i + 1, depth - i, depth - i) for i in range(1, depth)]
