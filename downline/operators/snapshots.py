"""Snapshot maintenance.

Every output table keeps versions side by side in a ``state`` column: 0 is
staged (being computed), 1 current, 2 the retired copy before it, and higher
values older leftovers.  Each function maps the old table to the new one; none
updates anything in place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.functions import age_state, publish_state


def purge_retired(table: DataFrame, exact: bool = False) -> DataFrame:
    """Drop retired rows: ``state > 1``, or only ``state = 2`` when ``exact``.  NULL states stay."""
    retired = (F.col("state") == 2) if exact else (F.col("state") > 1)
    return table.where(~F.coalesce(retired, F.lit(False)))


def discard_staged(table: DataFrame) -> DataFrame:
    """Drop staged leftovers (``state = 0``) of a stopped run; NULL states stay."""
    return table.where(~F.coalesce(F.col("state") == 0, F.lit(False)))


def remap_state(table: DataFrame) -> DataFrame:
    """Publish in one step: current (1) becomes 2 and staged (0) becomes 1; others unchanged."""
    return table.withColumn("state", publish_state().cast("int"))


def age_states(table: DataFrame) -> DataFrame:
    """Age by one: ``s >= 1`` becomes ``s + 1``; 0, negative and NULL become current."""
    return table.withColumn("state", age_state().cast("int"))


def append_staged(table: DataFrame, fresh: DataFrame) -> DataFrame:
    """``table`` plus every row of ``fresh`` as staged (state 0); duplicates are kept."""
    staged = fresh.withColumn("state", F.lit(0))
    return table.unionByName(staged.select(*[F.col(c).cast(table.schema[c].dataType)
                                             for c in table.columns]))


def upsert_current(table: DataFrame, rows: DataFrame, keys: list[str]) -> DataFrame:
    """Insert ``rows`` as current unless a current row with the same key exists.

    Keys compare null-safely.  Candidates are made distinct per key first (the
    lowest attribute values win, deterministically).  Existing rows, retired
    copies included, are never changed, and applying the result again adds
    nothing.
    """
    attrs = [c for c in rows.columns if c not in keys]
    distinct = rows.groupBy(*keys).agg(F.min(F.struct(*attrs)).alias("_a")) if attrs \
        else rows.select(*keys).distinct()
    if attrs:
        distinct = distinct.select(*keys, *[F.col(f"_a.{c}").alias(c) for c in attrs])
    current = table.where(F.col("state") == 1).select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    cond = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_t_{k}")) for k in keys])
    new = distinct.join(current, cond, "left_anti").withColumn("state", F.lit(1))
    return table.unionByName(new.select(*[F.col(c).cast(table.schema[c].dataType)
                                          for c in table.columns]))


def rebuild_pairs(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """Next version of a pair snapshot: discard staged leftovers, purge retired rows,
    stage ``fresh``, then age everything (staged becomes current, current retires)."""
    return age_states(append_staged(purge_retired(discard_staged(target)), fresh))


def rebuild_snapshot(target: DataFrame, fresh: DataFrame) -> DataFrame:
    """Next version of the performance snapshot: exact purge of state 2, then publish."""
    return remap_state(append_staged(purge_retired(discard_staged(target), exact=True), fresh))


def snapshot_diff(table: DataFrame, new_state: int = 1, old_state: int = 2) -> DataFrame:
    """Pairs present in only one of two snapshot states: 'added' (only new) or 'removed'."""
    keys = ["member_id", "child_id"]
    present = (table.where(F.col("state").isin(new_state, old_state))
               .groupBy(*keys).agg(F.max((F.col("state") == new_state).cast("int")).alias("_new"),
                                   F.max((F.col("state") == old_state).cast("int")).alias("_old")))
    return present.where(F.col("_new") != F.col("_old")).select(
        *keys, F.when(F.col("_new") == 1, F.lit("added")).otherwise(F.lit("removed")).alias("change"))


def state_counts(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
    """Rows and distinct keys per state of one snapshot table (NULL keys count as values)."""
    per_key = table.groupBy("state", *keys).agg(F.count("*").alias("_n"))
    counts = per_key.groupBy("state").agg(F.sum("_n").alias("rows"), F.count("*").alias("distinct_keys"))
    leftover = F.coalesce((F.col("state") == 0) | (F.col("state") > 2), F.lit(True))
    return counts.select(F.lit(name).alias("table_name"), F.col("state").cast("int").alias("state"),
                         F.col("rows").cast("long").alias("rows"), "distinct_keys",
                         leftover.alias("leftover"))


def snapshot_state_counts(tables: dict[str, tuple[DataFrame, list[str]]]) -> DataFrame:
    """:func:`state_counts` of several tables, unioned."""
    return reduce(DataFrame.unionByName,
                  [state_counts(name, df, keys) for name, (df, keys) in tables.items()])


def member_level_changes(performance: DataFrame) -> DataFrame:
    """Members whose ``prev_level`` differs between the current and the retired snapshot.

    Only members with exactly one row in each of the two states are compared.
    """
    s = F.col("state")
    per = performance.where(s.isin(1, 2)).groupBy("member_id").agg(
        F.count(F.when(s == 1, 1)).alias("_n1"), F.count(F.when(s == 2, 1)).alias("_n2"),
        F.max(F.when(s == 1, F.col("prev_level"))).alias("new_level"),
        F.max(F.when(s == 2, F.col("prev_level"))).alias("old_level"))
    changed = per.where((F.col("_n1") == 1) & (F.col("_n2") == 1)
                        & ~F.col("old_level").eqNullSafe(F.col("new_level")))
    direction = (F.when(F.col("old_level").isNull() | F.col("new_level").isNull(), F.lit("unknown"))
                 .when(F.col("new_level") > F.col("old_level"), F.lit("up")).otherwise(F.lit("down")))
    return changed.select("member_id", "old_level", "new_level", direction.alias("direction"))


_PLACEMENT = ["upline_id", "sponsor_id", "tree_lo", "tree_hi", "tree_pos", "tree_depth"]


def member_changes(base: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Members that are 'new' (only in ``base``), 'gone' (only in ``snapshot``) or 'moved'.

    'moved' means a placement column differs null-safely from any snapshot row
    of the member.
    """
    b = base.select("member_id", *[F.col(c).alias(f"_b_{c}") for c in _PLACEMENT],
                    F.lit(True).alias("_in_base"))
    s = snapshot.select("member_id", *[F.col(c).alias(f"_s_{c}") for c in _PLACEMENT],
                        F.lit(True).alias("_in_snap"))
    same = reduce(lambda a, c: a & F.col(f"_b_{c}").eqNullSafe(F.col(f"_s_{c}")), _PLACEMENT[1:],
                  F.col(f"_b_{_PLACEMENT[0]}").eqNullSafe(F.col(f"_s_{_PLACEMENT[0]}")))
    joined = b.join(s, "member_id", "full_outer").groupBy("member_id").agg(
        F.max(F.coalesce(F.col("_in_base"), F.lit(False))).alias("_b"),
        F.max(F.coalesce(F.col("_in_snap"), F.lit(False))).alias("_s"),
        F.max(~same).alias("_moved"))
    change = (F.when(F.col("_b") & ~F.col("_s"), F.lit("new"))
              .when(~F.col("_b") & F.col("_s"), F.lit("gone"))
              .when(F.col("_moved"), F.lit("moved")))
    return joined.select("member_id", change.alias("change")).where(F.col("change").isNotNull())
