"""Physical plans: no nested-loop or Cartesian joins for tree work, no Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from downline import schemas
from downline.operators import hierarchy
from downline.operators.intervals import enclosing, range_sums
from downline.plans import catalog

TREE_QUERIES = ["subtree_pairs", "depth_bounded_pairs", "family_pairs", "breakaway_members",
                "descendant_pairs", "label_generations", "qualified_leader_counts", "subtree_sizes",
                "family_sales", "downline_sales_rollup"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TREE_QUERIES)
def test_tree_queries_use_equi_joins(spark, data_root, name):
    plan = _plan(getattr(catalog, name)(spark, f"{data_root}/sf0.001"))
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_pairs_are_labelled_without_sorting_them(spark):
    pairs = spark.range(9).selectExpr("id as member_id", "id + 1 as child_id", "0 as generation")
    plan = _plan(hierarchy.label_generations(pairs, spark.createDataFrame([], schemas.PAYOUTS), 202205))
    assert "ShuffledHashJoin" in plan and "BuildRight" in plan and "Sort " not in plan


def _above_the_join(df):
    """The first shuffle or aggregate that takes what the topmost join finds."""
    above = re.split("SortMergeJoin|BroadcastHashJoin", _plan(df))[0].splitlines()
    return next(kind for line in reversed(above) for kind in ("Exchange", "Aggregate") if kind in line)


def test_rows_found_by_blocks_are_not_merged_in_the_task_that_finds_them(spark):
    nodes = spark.range(1, 9).selectExpr("id", "id as lo", "8L as hi", "id as pos")
    names = dict(key="id", lo="lo", hi="hi", pos="pos", levels=4)
    assert _above_the_join(enclosing(nodes, **names)) == "Exchange"
    least = range_sums(nodes, nodes, values={"least": F.struct("pos", "id")}, combine=F.min, **names)
    assert _above_the_join(least) == "Exchange"


def test_state_filter_reaches_the_scan(spark, data_root):
    plan = _plan(catalog.sponsor_edges(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(state,1)" in plan.split("PushedFilters")[1].split("]")[0]
    assert "ReadSchema: struct<member_id:bigint,upline_id:bigint,sponsor_id:bigint,prev_level:int,state:int>" in plan
