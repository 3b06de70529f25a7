"""Payout-ledger operators: cleaning, reconciliation and reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downline.functions import GENERATION_CODES, KNOWN_CODES, generation_of_code, strip_whitespace
from downline.operators.calendar import small_side

_REPEAT_KEY = ["period", "code", "payee_id", "source_id", "amount"]


def generation_lines(payouts: DataFrame) -> DataFrame:
    """Lines with an exact generation code, plus their ``generation``."""
    return (payouts.where(F.col("code").isin(list(GENERATION_CODES)))
            .withColumn("generation", generation_of_code("code")))


def payouts_dedup(payouts: DataFrame) -> DataFrame:
    """One line per set of repeated postings (equal period, code, payee, source and amount), the first.

    The smallest ``line_id`` of a set is found by an aggregation that keeps a
    single row per set in each task, so a huge repeat set is no hot spot.
    """
    rest = [c for c in payouts.columns if c not in _REPEAT_KEY]
    first = payouts.groupBy(*_REPEAT_KEY).agg(F.min(F.struct(*rest)).alias("_r"))
    return first.select(*[F.col(f"_r.{c}").alias(c) if c in rest else F.col(c) for c in payouts.columns])


def clean_code(code: str = "code") -> F.Column:
    return F.upper(strip_whitespace(F.col(code)))


def payout_code_normalize(payouts: DataFrame) -> DataFrame:
    """Trimmed, upper-cased code per line, its generation (0 if none), and whether it changed."""
    clean = clean_code()
    return payouts.select("line_id", clean.alias("clean_code"),
                          generation_of_code(clean, 0).alias("generation"),
                          (~clean.eqNullSafe(F.col("code"))).alias("changed"))


def quarantine_reasons(payouts: DataFrame, members: DataFrame, calendar: DataFrame) -> DataFrame:
    """Payout lines with the first reason later jobs cannot use them, or 'ok'."""
    periods = small_side(calendar.select("period", F.lit(True).alias("_period_known")))
    ids = members.select("member_id").distinct()
    payee = ids.select(F.col("member_id").alias("payee_id"), F.lit(True).alias("_payee_known"))
    source = ids.select(F.col("member_id").alias("source_id"), F.lit(True).alias("_source_known"))
    joined = (payouts.join(periods, "period", "left").join(payee, "payee_id", "left")
              .join(source, "source_id", "left"))
    reason = (F.when(F.col("_period_known").isNull(), "unknown_period")
              .when(F.col("amount").isNull(), "null_amount")
              .when(F.col("_payee_known").isNull(), "unknown_payee")
              .when(F.col("_source_known").isNull(), "unknown_source")
              .when(~F.coalesce(F.col("code").isin(KNOWN_CODES), F.lit(False)), "bad_code")
              .otherwise("ok"))
    return joined.select(*payouts.columns, reason.alias("reason"))


def generation_payout_totals(payouts: DataFrame) -> DataFrame:
    """Generation payouts per payee, period and generation: lines, amount, distinct sources."""
    return generation_lines(payouts).groupBy("payee_id", "period", "generation").agg(
        F.count("*").alias("lines"), F.sum("amount").cast("decimal(18,2)").alias("amount"),
        F.countDistinct("source_id").alias("sources"))


def generation_status(levels: Column) -> Column:
    """How the levels between payee and source compare with the generation that was paid."""
    return (F.when(levels.isNull(), "not_above").when(levels == F.col("generation"), "match")
            .when(levels > F.col("generation"), "deeper").otherwise("shallower"))


def payout_generation_reconcile(payouts: DataFrame, members: DataFrame) -> DataFrame:
    """Per generation line: the depth gap from payee to source when the source lies below the payee."""
    placed = members.where(F.col("tree_hi") > 0)
    payee = placed.select(F.col("member_id").alias("payee_id"), F.col("tree_lo").alias("_p_lo"),
                          F.col("tree_hi").alias("_p_hi"), F.col("tree_depth").alias("_p_depth"))
    source = placed.select(F.col("member_id").alias("source_id"), F.col("tree_pos").alias("_s_pos"),
                           F.col("tree_depth").alias("_s_depth"))
    lines = generation_lines(payouts).select("line_id", "payee_id", "source_id", "generation")
    joined = lines.join(payee, "payee_id", "left").join(source, "source_id", "left")
    inside = F.col("_s_pos").between(F.col("_p_lo"), F.col("_p_hi"))
    gap = F.when(inside, F.col("_s_depth") - F.col("_p_depth")).cast("int")
    return joined.select("line_id", "generation", gap.alias("gap"), generation_status(gap).alias("status"))


def payouts_without_pair(payouts: DataFrame, descendants: DataFrame, period: int) -> DataFrame:
    """Generation payouts of ``period`` whose (payee, source) pair is not a current descendant pair."""
    lines = (generation_lines(payouts.where(F.col("period") == period))
             .groupBy("payee_id", "source_id", "generation").agg(F.count("*").alias("lines")))
    pairs = descendants.where(F.col("state") == 1).select(
        F.col("member_id").alias("payee_id"), F.col("child_id").alias("source_id"))
    return lines.join(pairs, ["payee_id", "source_id"], "left_anti")


def top_payees(payouts: DataFrame, k: int = 10) -> DataFrame:
    """Payees ranked in the top ``k`` of each period by generation payout total; ties share a rank.

    The rank filter lets Spark keep only each task's top ``k`` per period
    before the shuffle, so a period's window never holds all of its payees.
    """
    totals = (generation_lines(payouts).where(F.col("amount").isNotNull())
              .groupBy("period", "payee_id").agg(F.sum("amount").cast("decimal(18,2)").alias("total")))
    ranked = totals.withColumn("rank", F.rank().over(Window.partitionBy("period").orderBy(F.desc("total"))))
    return ranked.where(F.col("rank") <= k).select("period", "payee_id", "total",
                                                   F.col("rank").cast("int").alias("rank"))


def payout_code_audit(payouts: DataFrame) -> DataFrame:
    """Lines per stored code, its exact generation, and the generation it nearly matches."""
    return payouts.groupBy("code").agg(F.count("*").alias("rows")).select(
        "code", "rows", generation_of_code("code").alias("generation"),
        generation_of_code(clean_code()).alias("near_generation"))


def payout_runs(calendar: DataFrame) -> DataFrame:
    """``(run_period, run_day)``: each period's payout run is at 00:00 UTC of that day, in days since 1970.

    Of periods with one run day only the first has it.
    """
    day = F.unix_date(F.date_add("end_date", F.col("process_gap_days") + 1))
    return calendar.groupBy(day.alias("run_day")).agg(F.min("period").alias("run_period"))


def lines_by_run(payouts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Payout lines without repeats and NULL amounts, with the first run after they were posted (NULL: none yet)."""
    runs = payout_runs(calendar)
    # The calendar is small: one row for each day that a run collects.
    earlier = F.lag("run_day").over(Window.orderBy("run_day"))
    days = small_side(runs.withColumn("_from", F.coalesce(earlier, F.col("run_day") - 1)).select(
        "run_day", "run_period", F.explode(F.sequence(F.col("_from"), F.col("run_day") - 1)).alias("_day")))
    first = runs.agg(F.min("run_day")).first()[0]
    posted = F.floor(F.unix_micros("posted_at") / F.lit(86_400_000_000)).cast("int")
    lines = payouts_dedup(payouts.drop("concept")).where(F.col("amount").isNotNull())
    return lines.withColumn("_day", F.greatest(posted, F.lit(first) - 1)).join(days, "_day", "left").drop("_day")


def payee_statements(lines: DataFrame) -> DataFrame:
    """Per payout run and payee: lines, what the run's own period earned, corrections to others, and the balance.

    ``lines`` come from :func:`lines_by_run`.  A payee has one row for each run at most, so the balance
    is summed over few rows, however many lines one payee has.
    """
    own = F.coalesce(F.col("period") == F.col("run_period"), F.lit(False))
    total = lambda c: F.coalesce(F.sum(F.when(c, F.col("amount"))), F.lit(0)).cast("decimal(18,2)")
    sums = lines.where(F.col("run_period").isNotNull()).groupBy("run_day", "run_period", "payee_id").agg(
        F.count("*").alias("lines"), total(own).alias("earned"), total(~own).alias("corrections"))
    so_far = Window.partitionBy("payee_id").orderBy("run_day").rowsBetween(Window.unboundedPreceding, 0)
    return sums.select("run_period", "payee_id", "lines", "earned", "corrections",
                       F.sum(F.col("earned") + F.col("corrections")).over(so_far).cast("decimal(18,2)").alias("balance"))
