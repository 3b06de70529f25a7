"""Sales-activity reports over the sales history and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downline.operators.calendar import period_days, small_side, with_previous_period


def member_activity_span(sales_history: DataFrame) -> DataFrame:
    """Per member: first and last period sold, distinct periods, distinct non-NULL groups."""
    return sales_history.groupBy("member_id").agg(
        F.min("period").alias("first_period"), F.max("period").alias("last_period"),
        F.countDistinct("period").alias("periods"), F.countDistinct("group_id").alias("groups"))


def calendar_ordinals(calendar: DataFrame) -> DataFrame:
    """``(period, ordinal)`` with consecutive ordinals in start-date order (small, bounded table)."""
    return calendar.select("period", F.row_number().over(
        Window.orderBy("start_date", "period")).alias("ordinal"))


def longest_active_streak(sales_history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per member, the longest run of consecutive calendar periods with sales and its last period.

    Gaps and islands: a run is a set of periods whose ordinal minus its rank
    within the member is constant.  Each member's window holds at most one
    row per calendar period, so no partition grows with the data.
    Ties go to the latest run.
    """
    ords = small_side(calendar_ordinals(calendar))
    active = sales_history.select("member_id", "period").distinct().join(ords, "period")
    runs = active.withColumn(
        "_island", F.col("ordinal") - F.row_number().over(Window.partitionBy("member_id").orderBy("ordinal")))
    per_run = runs.groupBy("member_id", "_island").agg(
        F.count("*").alias("_len"), F.max(F.struct("ordinal", "period")).alias("_end"))
    best = per_run.groupBy("member_id").agg(
        F.max(F.struct("_len", F.col("_end.ordinal").alias("_o"), F.col("_end.period").alias("_p")))
        .alias("_best"))
    return best.select("member_id", F.col("_best._len").cast("int").alias("streak"),
                       F.col("_best._p").alias("streak_end"))


def group_switches(sales_history: DataFrame, latest: int, previous: int) -> DataFrame:
    """Members with exactly one group (NULL counting as a value) in each of two periods, when they differ."""
    rows = sales_history.where(F.col("period").isin(latest, previous))
    per = rows.groupBy("member_id", "period").agg(
        (F.countDistinct("group_id") + F.max(F.col("group_id").isNull().cast("int"))).alias("_n"),
        F.max("group_id").alias("_g"))
    single = per.where(F.col("_n") == 1)
    pivot = single.groupBy("member_id").agg(
        F.count(F.when(F.col("period") == previous, 1)).alias("_has_old"),
        F.count(F.when(F.col("period") == latest, 1)).alias("_has_new"),
        F.max(F.when(F.col("period") == previous, F.col("_g"))).alias("old_group_id"),
        F.max(F.when(F.col("period") == latest, F.col("_g"))).alias("new_group_id"))
    return pivot.where((F.col("_has_old") == 1) & (F.col("_has_new") == 1)
                       & ~F.col("old_group_id").eqNullSafe(F.col("new_group_id"))).select(
        "member_id", "old_group_id", "new_group_id")


def payout_cutoff(calendar: DataFrame, extra_days: int = 1) -> DataFrame:
    """``(period, cutoff)``: 00:00 UTC of ``end_date + process_gap_days + extra_days``."""
    day = F.date_add(F.col("end_date"), F.col("process_gap_days") + F.lit(extra_days))
    midnight_utc = F.make_timestamp(F.year(day), F.month(day), F.dayofmonth(day),
                                    F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return calendar.select("period", midnight_utc.alias("cutoff"))


def late_sales_rows(sales_history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Sales rows loaded at or after their period's payout run, with whole days late."""
    cut = small_side(payout_cutoff(calendar))
    late = sales_history.join(cut, "period").where(F.col("loaded_at") >= F.col("cutoff"))
    days = F.floor((F.unix_micros("loaded_at") - F.unix_micros("cutoff")) / F.lit(86_400_000_000))
    return late.select("period", "member_id", "group_id", "loaded_at", days.cast("int").alias("days_late"))


def period_signup_report(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per calendar period: members who joined in it, and how many are live, placed and sponsored."""
    per_day = members.where(F.col("joined_at").isNotNull()).groupBy("joined_at").agg(
        F.count("*").alias("joined"),
        F.count(F.when(F.col("terminated") == 0, 1)).alias("live"),
        F.count(F.when(F.col("tree_hi") > 0, 1)).alias("placed"),
        F.count(F.when(F.col("sponsor_id") != 0, 1)).alias("sponsored"))
    days = small_side(period_days(calendar).withColumnRenamed("day", "joined_at"))
    per_period = per_day.join(days, "joined_at").groupBy("period").agg(
        *[F.sum(c).alias(c) for c in ["joined", "live", "placed", "sponsored"]])
    return (small_side(calendar.select("period")).join(per_period, "period", "left")
            .select("period", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                for c in ["joined", "live", "placed", "sponsored"]]))


def previous_calendar_period(calendar: DataFrame, period: int) -> int | None:
    row = with_previous_period(calendar).where(F.col("period") == period).select("previous_period").first()
    return row[0] if row else None
