"""Pair extraction: sponsors, groups, sign-ups and generation payouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.functions import GENERATION_CODES, generation_of_code


def sponsor_edges(performance: DataFrame, state: int = 1) -> DataFrame:
    """Sponsor-to-recruit edges of one snapshot with the recruit's ``prev_level`` and ``upline_id``."""
    rows = performance.where((F.col("state") == state) & (F.col("sponsor_id") != 0))
    return rows.select(F.col("sponsor_id").alias("member_id"), F.col("member_id").alias("child_id"),
                       "prev_level", "upline_id")


def unplaced_signups(members: DataFrame) -> DataFrame:
    """Live members not yet placed (all coordinates 0), with a sign-up date and a sponsor."""
    rows = members.where((F.col("terminated") == 0) & (F.col("tree_lo") == 0)
                         & (F.col("tree_pos") == 0) & (F.col("tree_hi") == 0)
                         & F.col("joined_at").isNotNull() & (F.col("sponsor_id") != 0))
    return rows.select(F.col("sponsor_id").alias("member_id"), F.col("member_id").alias("child_id"),
                       "upline_id")


def period_signups(members: DataFrame, period: int) -> DataFrame:
    """Live, sponsored members who signed up in ``period``, paired with their group leader."""
    rows = members.where((F.col("terminated") == 0) & (F.col("sponsor_id") != 0)
                         & (F.col("period") == period))
    return rows.select(F.col("group_id").alias("member_id"), F.col("member_id").alias("child_id"))


def payout_generations(payouts: DataFrame, period: int) -> DataFrame:
    """``(payee, source, generation)`` of every generation payout line of ``period``."""
    rows = payouts.where((F.col("period") == period) & F.col("code").isin(list(GENERATION_CODES)))
    return rows.select(F.col("payee_id").alias("member_id"), F.col("source_id").alias("child_id"),
                       generation_of_code("code").alias("generation"))


def latest_period_groups(sales_history: DataFrame) -> DataFrame:
    """``(group_id, member_id)`` of every sales row at the table-wide latest period.

    The latest period is a scalar subquery, evaluated once inside the plan.
    """
    latest = sales_history.select(F.max("period")).scalar()
    rows = sales_history.where(F.col("period") == latest)
    return rows.select(F.col("group_id").alias("member_id"), F.col("member_id").alias("child_id"))


def group_membership_by_period(sales_history: DataFrame) -> DataFrame:
    """Group membership pairs of every period, with how many sales rows gave each."""
    return (sales_history.groupBy("period", F.col("group_id").alias("member_id"),
                                  F.col("member_id").alias("child_id"))
            .agg(F.count("*").alias("rows")))


def recruit_activity(recruits: DataFrame, sales_history: DataFrame) -> DataFrame:
    """Per sponsor with current recruits: distinct recruits and how many sold in the latest period."""
    latest = sales_history.select(F.max("period")).scalar()
    sold = (sales_history.where(F.col("period") == latest)
            .select(F.col("member_id").alias("child_id")).distinct()
            .withColumn("_sold", F.lit(True)))
    pairs = recruits.where(F.col("state") == 1).select("member_id", "child_id").distinct()
    return (pairs.join(sold, "child_id", "left").groupBy("member_id")
            .agg(F.count("*").alias("recruits"),
                 F.count(F.when(F.col("_sold"), 1)).alias("active")))
