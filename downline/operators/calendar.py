"""Business-period calendar: lookups from dates to periods.

The calendar is a small dimension (thirteen 28-day periods a year) that does
not grow with the member count.  Joins against it use :func:`small_side`,
which broadcasts only after checking the row count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Largest calendar (in rows) that is broadcast to every task.
CALENDAR_BROADCAST_ROWS = 100_000


class CalendarError(ValueError):
    """The calendar is not a contiguous, non-overlapping sequence of periods."""


def small_side(df: DataFrame, max_rows: int = CALENDAR_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when ``df`` has at most ``max_rows`` rows, else ``df`` unchanged."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def with_previous_period(calendar: DataFrame) -> DataFrame:
    """Calendar rows plus ``previous_period``: the period with the latest earlier start date.

    An ordered window over the whole calendar, which is small and bounded.
    """
    w = Window.orderBy("start_date", "period")
    return calendar.withColumn("previous_period", F.lag("period").over(w))


def period_days(calendar: DataFrame) -> DataFrame:
    """One row per calendar day: ``(day, period)``, so date lookups become equi-joins."""
    return calendar.select("period", F.explode(F.sequence("start_date", "end_date")).alias("day"))


def calendar_days(calendar: DataFrame) -> DataFrame:
    """Every day of every period with the period's number in its year and the week, from 1, it lies in."""
    week = F.floor(F.datediff("day", "start_date") / 7) + 1
    return (calendar.where("start_date <= end_date")
            .withColumn("day", F.explode(F.sequence("start_date", "end_date")))
            .select("day", F.col("period").alias("year_period"), (F.col("period") % 100).cast("int").alias("period_number"),
                    week.cast("int").alias("current_week"), "start_date", "end_date", "week_count", "process_gap_days"))


def resolve_period(calendar: DataFrame, run_date: str | dt.date) -> tuple[int | None, int | None]:
    """Current and previous business period of ``run_date`` (a tiny driver-side lookup)."""
    day = F.to_date(F.lit(str(run_date)))
    row = (with_previous_period(calendar)
           .where((F.col("start_date") <= day) & (day <= F.col("end_date")))
           .select("period", "previous_period").first())
    return (row["period"], row["previous_period"]) if row else (None, None)


def period_lookup(members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each distinct sign-up date with its period and the period before it."""
    dates = members.where(F.col("joined_at").isNotNull()).select("joined_at").distinct()
    days = period_days(with_previous_period(calendar).select(
        "period", "start_date", "end_date")).withColumnRenamed("day", "joined_at")
    prev = with_previous_period(calendar).select("period", "previous_period")
    mapped = dates.join(small_side(days), "joined_at", "left")
    return (mapped.join(small_side(prev), "period", "left")
            .select("joined_at", "period", F.when(F.col("period").isNotNull(), F.col("previous_period"))
                    .alias("previous_period")))


def validated_calendar(calendar: DataFrame) -> DataFrame:
    """The calendar with ``previous_period`` and ``days``, after checking it is well formed.

    Raises :class:`CalendarError` on a NULL or repeated period, a period
    ending before it starts, or consecutive periods that overlap or leave a
    gap.  The checks are one aggregation over the (small) calendar.
    """
    w = Window.orderBy("start_date", "period")
    checked = (calendar.withColumn("_prev_end", F.lag("end_date").over(w))
               .withColumn("_n_same", F.count("*").over(Window.partitionBy("period"))))
    problems = checked.agg(
        F.count(F.when(F.col("period").isNull(), 1)).alias("null_period"),
        F.count(F.when(F.col("_n_same") > 1, 1)).alias("repeated_period"),
        F.count(F.when(F.col("start_date") > F.col("end_date"), 1)).alias("reversed"),
        F.count(F.when(F.col("_prev_end").isNotNull()
                       & (F.date_add(F.col("_prev_end"), 1) != F.col("start_date")), 1))
        .alias("overlap_or_gap"),
        F.count(F.when(F.col("start_date").isNull() | F.col("end_date").isNull(), 1))
        .alias("null_dates")).first()
    bad = {k: v for k, v in problems.asDict().items() if v}
    if bad:
        raise CalendarError(f"calendar is not contiguous: {bad}")
    return with_previous_period(calendar).withColumn(
        "days", (F.datediff("end_date", "start_date") + 1).cast("int"))


def risk_date_flags(calendar: DataFrame, run_date: str | dt.date, last_week_days: int = 7) -> DataFrame:
    """Per business period, its risk window and whether ``run_date`` is a risk date.

    The risk window runs from the first day of the period's last week to the
    day its payouts are posted (``end_date + process_gap_days``): sales still
    count for the closing period while the payout run is being prepared.
    ``is_current`` marks the period holding ``run_date``.
    """
    day = F.to_date(F.lit(str(run_date)))
    start = F.date_sub(F.col("end_date"), last_week_days - 1)
    end = F.date_add(F.col("end_date"), F.col("process_gap_days"))
    return calendar.select(
        "period", start.alias("risk_start"), end.alias("risk_end"),
        ((F.col("start_date") <= day) & (day <= F.col("end_date"))).alias("is_current"),
        ((start <= day) & (day <= end)).alias("risk_date"))
