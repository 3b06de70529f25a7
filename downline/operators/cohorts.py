"""Reports that follow groups and sign-up cohorts from period to period."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downline.functions import GENERATION_CODES
from downline.operators.calendar import period_days, small_side


def _ordinals(calendar: DataFrame) -> DataFrame:
    """``period`` and ``ordinal``: how many calendar periods start no later than it does."""
    return calendar.select("period", F.count("*").over(Window.orderBy("start_date")).alias("ordinal"))


def signup_retention(members: DataFrame, sales_history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Share of each sign-up period's members that sold in each later period with sales.

    A member belongs to the period that holds its ``joined_at``; without that date it
    belongs to none.  Periods in which nobody of a cohort sold count as 0.
    """
    days = period_days(calendar.where("start_date <= end_date")).withColumnRenamed("period", "cohort")
    cohorts = (members.join(small_side(days), F.col("joined_at") == F.col("day"))
               .select("cohort", "member_id").distinct())
    sold = sales_history.select("member_id", "period").distinct()
    active = cohorts.join(sold, "member_id").groupBy("cohort", "period").agg(F.count("*").alias("active"))

    # One row for each period on either side, so both are as small as the calendar.
    ordinals = _ordinals(calendar)
    observed = ordinals.join(sales_history.select("period").distinct(), "period")
    last = observed.select(F.max("ordinal")).scalar()
    sizes = (cohorts.groupBy("cohort").agg(F.count("*").alias("members"))
             .join(ordinals.select(F.col("period").alias("cohort"), F.col("ordinal").alias("first")), "cohort")
             .where(F.col("first") <= last)
             .withColumn("ordinal", F.explode(F.sequence("first", last))))
    return (sizes.join(observed, "ordinal").join(active, ["cohort", "period"], "left")
            .select("cohort", "period", (F.col("ordinal") - F.col("first")).cast("int").alias("age"), "members",
                    F.coalesce("active", F.lit(0)).alias("active"),
                    (F.coalesce("active", F.lit(0)) / F.col("members")).alias("retention")))


def group_period_report(sales_history: DataFrame, payouts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Members that sold, came and went per group and period, and the leader's generation payouts.

    A group has a row for each period in which it or its previous period has sales, as
    long as any group sold in that period.
    """
    following = calendar.select("period", F.lead("period").over(Window.orderBy("start_date", "period")).alias("next"))
    rows = (sales_history.where("group_id != 0").select("period", "group_id", "member_id")
            .join(small_side(following), "period"))
    observed = rows.select("period").distinct()
    # Each row counts for its own period and as the past of the next one.
    views = F.array(F.struct("period", F.lit(True).alias("now")), F.struct(F.col("next").alias("period"), F.lit(False).alias("now")))
    presence = (rows.select("group_id", "member_id", F.explode(views).alias("view"))
                .groupBy("view.period", "group_id", "member_id")
                .agg(F.max("view.now").alias("now"), F.max(~F.col("view.now")).alias("before")))
    members = lambda condition: F.count(F.when(condition, F.col("member_id")))
    report = (presence.groupBy("period", "group_id")
              .agg(members(F.col("now")).alias("active"), members(F.col("now") & ~F.col("before")).alias("gained"),
                   members(F.col("before") & ~F.col("now")).alias("lost"))
              .join(small_side(observed), "period", "left_semi"))
    earned = (payouts.where(F.col("code").isin(list(GENERATION_CODES)))
              .groupBy("period", F.col("payee_id").alias("group_id")).agg(F.sum("amount").alias("payout")))
    return (report.join(earned, ["period", "group_id"], "left")
            .withColumn("payout", F.coalesce("payout", F.lit(0)).cast("decimal(18,2)")))
