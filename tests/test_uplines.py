"""Nearest uplines and changes of families, against plain loops."""

import random

from pyspark.sql import functions as F

from downline import schemas
from downline.operators import hierarchy, links
from tests.test_hierarchy import _brute_family, _random_forest

FIELDS = "member_id long, tree_lo long, tree_hi long, tree_depth int, prev_level int"


def _nodes(spark, rows):
    return spark.createDataFrame(rows, FIELDS).withColumn("tree_pos", F.col("tree_lo"))


def test_family_changes_turn_the_old_families_into_the_new(spark):
    rng = random.Random(12)
    for _ in range(3):
        before = _random_forest(rng, 40)
        after = [(*r[:4], rng.choice([r[4], r[4], r[4], 4])) for r in before if rng.random() > 0.05]
        delta = hierarchy.family_delta(_nodes(spark, before), _nodes(spark, after)).collect()
        old, new = set(_brute_family(before)), set(_brute_family(after))
        assert sorted(tuple(r) for r in delta) == sorted([(*p, "added") for p in new - old] + [(*p, "removed") for p in old - new])


def test_lines_below_a_cycle_still_count(spark):
    members = spark.createDataFrame([(4, 3, 0), (3, 2, 1), (2, 1, 0), (1, 1, 0), (5, 99, 0), (6, 5, 0)],
                                    "member_id long, sponsor_id long, terminated int")
    got = sorted(tuple(r) for r in links.sponsor_downline_totals(members).collect())
    assert got == [(2, 2, 1, 1), (3, 1, 1, 1), (5, 1, 1, 1)]


def test_family_sales_count_every_row_of_a_member(spark):
    base = spark.createDataFrame([(1, 1, 4, 1, 3, "9"), (2, 2, 2, 2, 1, "5"), (2, 2, 2, 2, 1, "7"), (3, 3, 4, 3, 1, None), (4, 4, 4, 4, 3, "1")],
                                 "member_id long, tree_lo long, tree_hi long, tree_pos long, prev_level int, sales string")
    nodes = base.withColumn("personal_sales", F.col("sales").cast(schemas.MEMBERS["personal_sales"].dataType))
    assert [(r[0], r[1], float(r[2])) for r in hierarchy.family_sales(nodes).collect()] == [(1, 2, 7.0)]
