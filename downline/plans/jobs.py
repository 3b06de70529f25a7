"""End-to-end jobs: snapshot rebuilds, incremental refreshes and the nightly run.

Each ``next_*`` function is pure: it maps the current version of a target
table (plus its inputs) to the next version.  The ``run_*`` wrappers write
that version to a new location, partitioned by ``state``, and return the
table read back.  Nothing is updated in place, so a stopped run leaves the old
version intact and can simply run again.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline import schemas
from downline.operators import hierarchy, membership, metrics, snapshots
from downline.sources import PublishedTables, new_version_path, path_exists, write_table


def next_performance(target: DataFrame, members: DataFrame, root_id: int = 1) -> DataFrame:
    """Stage live members with their metrics, retire the current snapshot, publish the new one."""
    base = metrics.member_base(members, root_id)
    staged = metrics.attach_recruit_stats(
        metrics.attach_leader_counts(base, metrics.qualified_leader_counts(base)),
        metrics.active_recruit_stats(base))
    return snapshots.rebuild_snapshot(target, staged.select(*schemas.PERFORMANCE.fieldNames()[:-1]))


def next_family(target: DataFrame, performance: DataFrame) -> DataFrame:
    """New family closure of the current performance snapshot, aged in."""
    fresh = hierarchy.family_pairs(hierarchy.select_state(performance, 1))
    return snapshots.rebuild_pairs(target, fresh)


def next_groups(target: DataFrame, sales_history: DataFrame) -> DataFrame:
    """Group membership of the latest sales period, aged in."""
    return snapshots.rebuild_pairs(target, membership.latest_period_groups(sales_history))


def next_recruits(target: DataFrame, performance: DataFrame) -> DataFrame:
    """Sponsor edges of the current performance snapshot, aged in."""
    return snapshots.rebuild_pairs(target, membership.sponsor_edges(performance))


def next_descendants(target: DataFrame, performance: DataFrame, payouts: DataFrame,
                     last_period: int) -> DataFrame:
    """Subtrees of eligible leaders, aged in, then every current row labelled by payouts.

    Labels are joined in before the single write; rows without a payout in
    ``last_period`` keep their generation.
    """
    # A member's current rows may differ, and each of them counts.
    fresh = hierarchy.descendant_pairs(hierarchy.select_state(performance, 1), hierarchy.eligible_ancestors(performance))
    aged = snapshots.rebuild_pairs(target, fresh)
    # Only current rows are relabelled, so only they meet the payout labels in a join.
    current = F.coalesce(F.col("state") == 1, F.lit(False))
    labelled = hierarchy.label_generations(aged.where(current), payouts, last_period)
    return labelled.unionByName(aged.where(~current))


def next_groups_refresh(target: DataFrame, members: DataFrame, period: int) -> DataFrame:
    """Add this period's sponsored sign-ups to their groups as current rows."""
    return snapshots.upsert_current(target, membership.period_signups(members, period),
                                    ["member_id", "child_id"])


def next_recruits_refresh(target: DataFrame, members: DataFrame) -> DataFrame:
    """Add unplaced sign-ups under their sponsors with ``prev_level`` 0."""
    rows = membership.unplaced_signups(members).withColumn("prev_level", F.lit(0))
    return snapshots.upsert_current(target, rows, ["member_id", "child_id"])


def next_descendants_refresh(target: DataFrame, members: DataFrame, period: int) -> DataFrame:
    """Add this period's sponsored sign-ups under their group leader with generation 0."""
    rows = membership.period_signups(members, period).withColumn("generation", F.lit(0))
    return snapshots.upsert_current(target, rows, ["member_id", "child_id"])


def publish(df: DataFrame, root: str, table: str, *, partition_by: tuple[str, ...] = ("state",),
            path: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` under ``root`` and return it read back."""
    return write_table(df, path or new_version_path(root, table), partition_by=list(partition_by))


def nightly(tables: dict[str, DataFrame], run_dir: str, last_period: int,
            read_back=None) -> dict[str, DataFrame]:
    """Run the five rebuilds in dependency order into ``run_dir/<table>``.

    Performance is written first and its written version feeds family,
    recruits and descendants.  A table whose folder already exists in
    ``run_dir`` is reused, so a stopped run restarts from the first unwritten
    table.  After performance, the four other rebuilds run concurrently.
    ``read_back(path, name)`` reads a finished table (needed to reuse one).
    """
    spark = tables["members"].sparkSession

    def step(name, build):
        path = f"{run_dir.rstrip('/')}/{name}"
        return read_back(path, name) if path_exists(spark, path) else write_table(build(), path, partition_by=["state"])

    return rebuild_all(tables, last_period, step)


def rebuild_all(tables: dict[str, DataFrame], last_period: int,
                step: Callable[[str, Callable[[], DataFrame]], DataFrame]) -> dict[str, DataFrame]:
    """The five rebuilds in dependency order.  ``step(name, build)`` writes a table and returns it read back."""
    perf = step("performance", lambda: next_performance(tables["performance"], tables["members"]))
    # The other four only read the written performance table (or nothing new), so their jobs are
    # submitted together and share the cluster.
    later = {
        "family": lambda: next_family(tables["family"], perf),
        "recruits": lambda: next_recruits(tables["recruits"], perf),
        "descendants": lambda: next_descendants(tables["descendants"], perf, tables["payouts"], last_period),
        "group_members": lambda: next_groups(tables["group_members"], tables["sales_history"]),
    }
    with ThreadPoolExecutor(max_workers=len(later)) as pool:
        written = {name: pool.submit(step, name, build) for name, build in later.items()}
        return {"performance": perf, **{name: future.result() for name, future in written.items()}}


def refresh_published(published: PublishedTables, members: DataFrame, period: int) -> None:
    """Add new sign-ups to the newest published recruits, groups and descendants, as new versions.

    Doing it again adds nothing.  Versions that this run published before are removed.
    """
    steps = {
        "recruits": lambda target: next_recruits_refresh(target, members),
        "group_members": lambda target: next_groups_refresh(target, members, period),
        "descendants": lambda target: next_descendants_refresh(target, members, period),
    }
    for name, refresh in steps.items():
        published.publish(refresh(published.newest(name)), name, ["state"])
        published.remove_superseded(name)


def newest_pairs(published: PublishedTables) -> DataFrame:
    """All rows of the newest recruits, groups and descendants; columns that a table lacks are NULL."""
    parts = []
    for name in ("recruits", "group_members", "descendants"):
        rows = published.newest(name)
        attribute = lambda c, kind: (F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c)
        parts.append(rows.select(F.lit(name).alias("table_name"), "member_id", "child_id", attribute("prev_level", "int"),
                                 attribute("upline_id", "long"), attribute("generation", "int"), F.col("state").cast("int")))
    return reduce(DataFrame.unionByName, parts)


def table_state_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count per ``(table_name, state)`` over several tables."""
    parts = [df.groupBy(F.col("state").cast("int").alias("state")).agg(F.count("*").alias("rows"))
             .select(F.lit(name).alias("table_name"), "state", "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
