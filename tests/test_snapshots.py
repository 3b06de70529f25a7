"""State transitions, refresh idempotence and versioned writes."""

import pytest
from pyspark.sql import functions as F

from downline import schemas
from downline.operators import snapshots
from downline.plans import jobs
from downline.sources import new_version_path, storage_root, write_table
from tests import network


def _states(spark, fn):
    df = spark.createDataFrame([(1, 1, s) for s in [None, 0, 1, 2, 3]], schemas.FAMILY)
    return sorted(((r.state is None, r.state) for r in fn(df).collect()))


def test_state_transitions(spark):
    key = lambda xs: sorted(((x is None, x) for x in xs))
    assert _states(spark, snapshots.purge_retired) == key([None, 0, 1])
    assert _states(spark, lambda d: snapshots.purge_retired(d, exact=True)) == key([None, 0, 1, 3])
    assert _states(spark, snapshots.remap_state) == key([None, 1, 2, 2, 3])
    assert _states(spark, snapshots.age_states) == key([1, 1, 2, 3, 4])
    assert _states(spark, snapshots.discard_staged) == key([None, 1, 2, 3])


def test_refresh_twice_equals_once(spark):
    members = network.members(spark)
    target = spark.createDataFrame([(3, 11, 3, 1), (2, 9, 3, 2)], schemas.DESCENDANTS)
    once = jobs.next_descendants_refresh(target, members, 202206)
    twice = jobs.next_descendants_refresh(once, members, 202206)
    rows = sorted(tuple(r) for r in once.collect())
    assert rows == sorted(tuple(r) for r in twice.collect())
    # (3, 11) was current and keeps its generation; (2, 9) was only retired and comes back.
    assert rows == [(2, 9, 0, 1), (2, 9, 3, 2), (3, 11, 3, 1), (3, 12, 0, 1)]


def test_three_rebuilds_leave_two_states(spark):
    perf = network.performance(spark)
    target = spark.createDataFrame([], schemas.FAMILY)
    for _ in range(3):
        target = jobs.next_family(target, perf)
    assert sorted({r.state for r in target.collect()}) == [1, 2]


def test_write_refuses_its_own_input_and_existing_tables(spark):
    root = storage_root(spark)
    path = new_version_path(root, "family")
    df = spark.createDataFrame([(1, 2, 1), (1, 3, None)], schemas.FAMILY)
    back = write_table(df, path, partition_by=["state"])
    got = sorted(((r.member_id, r.child_id, r.state) for r in back.collect()), key=str)
    assert got == sorted([(1, 2, 1), (1, 3, None)], key=str)
    with pytest.raises(FileExistsError):
        write_table(back.withColumn("state", F.lit(2)), path)
    with pytest.raises(FileExistsError):
        write_table(df, path)


def test_nightly_run_resumes_from_the_first_unwritten_table(spark, data_root):
    from downline.plans import catalog
    base = f"{data_root}/sf0.001"
    tables = {n: catalog.table(spark, base, n) for n in
              ["members", "sales_history", "payouts", "performance", "family", "group_members",
               "recruits", "descendants"]}
    run_dir = new_version_path(storage_root(spark), "nightly-test")
    # A stopped run that only got as far as the performance table.
    write_table(jobs.next_performance(tables["performance"], tables["members"]),
                f"{run_dir}/performance", partition_by=["state"])
    resumed = catalog.nightly_rebuild(spark, base, run_dir=run_dir)
    fresh = catalog.nightly_rebuild(spark, base)
    assert sorted(map(tuple, resumed.collect()), key=str) == sorted(map(tuple, fresh.collect()), key=str)
