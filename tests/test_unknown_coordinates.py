"""Members with missing tree coordinates, or with several current rows."""

from downline.operators import hierarchy
from downline.operators.quality import tree_integrity_check

NODE = ("member_id long, tree_lo long, tree_hi long, tree_pos long, tree_depth int, "
        "prev_level int, level int, personal_sales double")


def pairs(frame):
    return sorted(tuple(r) for r in frame.select("member_id", "child_id").collect())


def test_a_breakaway_without_an_interval_is_cut(spark):
    nodes = spark.createDataFrame([(1, 1, 9, 1, 0, 2, 2, 0.0), (2, None, None, 3, 1, 3, 3, 0.0),
                                   (3, 4, 4, 4, 1, 1, 1, 0.0)], NODE)
    assert pairs(hierarchy.family_pairs(nodes)) == [(1, 3)]
    assert pairs(hierarchy.breakaway_members(nodes)) == [(1, 2)]


def test_a_complete_row_wins(spark):
    rows = spark.createDataFrame([(1, None, None, 1, 0, 2, 2, 0.0, 1), (1, 5, 9, 5, 0, 2, 2, 0.0, 1)], NODE + ", state int")
    assert [(r.tree_lo, r.tree_hi) for r in hierarchy.current_nodes(rows).collect()] == [(5, 9)]


def test_unknown_operands_break_no_other_rule(spark):
    members = spark.createDataFrame(
        [(1, 0, None, 9, 12, 0), (2, 3, 4, 5, 4, 1), (3, 0, 1, 9, None, 0)],
        "member_id long, upline_id long, tree_lo long, tree_hi long, tree_pos long, tree_depth int")
    assert {(r.member_id, r.rule) for r in tree_integrity_check(members).collect()} == {
        (1, "null_coordinate"), (3, "null_coordinate")}
