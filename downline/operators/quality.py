"""Data-quality checks on the member master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RULES = ["null_coordinate", "partial_zero", "interval", "outside_upline", "depth"]


def tree_integrity_check(members: DataFrame) -> DataFrame:
    """``(member_id, rule)`` for every nested-set rule a member's stored coordinates break.

    Rules: a NULL coordinate; some but not all of the three coordinates 0;
    position outside the own interval; position outside the placement
    parent's interval; depth not one more than the parent's.  Rules other
    than 'null_coordinate' are not broken when an operand is NULL.
    """
    lo, hi, pos, depth = (F.col(c) for c in ["tree_lo", "tree_hi", "tree_pos", "tree_depth"])
    parents = members.where(F.col("tree_hi") > 0).select(
        F.col("member_id").alias("upline_id"), F.col("tree_pos").alias("_u_pos"),
        F.col("tree_hi").alias("_u_hi"), F.col("tree_depth").alias("_u_depth"),
        F.lit(True).alias("_u_placed"))
    m = members.join(parents, "upline_id", "left")
    placed = hi > 0
    zeros = (lo == 0).cast("int") + (pos == 0).cast("int") + (hi == 0).cast("int")
    up = F.coalesce(F.col("_u_placed"), F.lit(False))
    broken = {
        "null_coordinate": lo.isNull() | hi.isNull() | pos.isNull() | depth.isNull(),
        "partial_zero": zeros.between(1, 2),
        "interval": placed & lo.isNotNull() & ~pos.between(lo, hi),
        "outside_upline": placed & up & pos.isNotNull() & F.col("_u_pos").isNotNull() & ~((F.col("_u_pos") < pos) & (pos <= F.col("_u_hi"))),
        "depth": placed & up & (depth != F.col("_u_depth") + 1),
    }
    flags = F.array(*[F.when(F.coalesce(broken[r], F.lit(False)), F.lit(r)) for r in _RULES])
    return (m.select("member_id", F.explode(F.filter(flags, lambda x: x.isNotNull())).alias("rule")))


def dangling_references(members: DataFrame) -> DataFrame:
    """References to placement parents, sponsors or group leaders that name no member."""
    refs = members.select("member_id", F.explode(F.array(
        F.struct(F.lit("upline").alias("reference"), F.col("upline_id").alias("referenced_id")),
        F.struct(F.lit("sponsor").alias("reference"), F.col("sponsor_id").alias("referenced_id")),
        F.struct(F.lit("group").alias("reference"), F.col("group_id").alias("referenced_id")))).alias("r"))
    refs = refs.select("member_id", "r.reference", "r.referenced_id").where(
        F.col("referenced_id").isNotNull() & (F.col("referenced_id") != 0))
    known = members.select(F.col("member_id").alias("referenced_id"))
    return refs.join(known, "referenced_id", "left_anti").select("member_id", "reference", "referenced_id")


def sponsor_outside_subtree(members: DataFrame) -> DataFrame:
    """Live placed members whose placed sponsor does not sit above them in the tree."""
    m = members.where((F.col("terminated") == 0) & (F.col("tree_hi") > 0)).select(
        "member_id", "sponsor_id", "tree_pos")
    s = members.where(F.col("tree_hi") > 0).select(
        F.col("member_id").alias("sponsor_id"), F.col("tree_lo").alias("_s_lo"),
        F.col("tree_hi").alias("_s_hi"), F.col("terminated").alias("_s_term"))
    joined = m.join(s, "sponsor_id")
    above = F.col("tree_pos").between(F.col("_s_lo"), F.col("_s_hi")) & (F.col("sponsor_id") != F.col("member_id"))
    return joined.where(~above).select(
        "member_id", "sponsor_id", (F.col("_s_term") == 1).alias("sponsor_terminated"))
