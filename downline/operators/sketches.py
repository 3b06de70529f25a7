"""Approximate reports: mergeable sketches instead of exact distinct counts and sorts.

Distinct counts use HyperLogLog sketches (exact while a group holds few
values, about 1.6% relative error beyond); quantiles use Spark's
approximate percentile summaries.  Both aggregate partially in every task,
so a hot group costs one small sketch per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.operators.payouts import generation_lines

# log2 of the number of HyperLogLog buckets; 2^12 buckets give about 1.6% relative error.
HLL_LG_K = 12


def approx_distinct(col: str, lg_k: int = HLL_LG_K) -> F.Column:
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(col), lg_k))


def approx_distinct_sources(payouts: DataFrame) -> DataFrame:
    """Per payee and period: estimated distinct sources of generation payouts, exact line count."""
    return generation_lines(payouts).groupBy("payee_id", "period").agg(
        approx_distinct("source_id").alias("sources"), F.count("*").alias("lines"))


def payout_amount_quantiles(payouts: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per code and period: approximate median, 90th and 99th percentile of amounts, and line count."""
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    out = payouts.where(F.col("amount").isNotNull()).groupBy("code", "period").agg(
        q.alias("_q"), F.count("*").alias("lines"))
    return out.select("code", "period", *[F.col("_q")[i].cast("decimal(18,2)").alias(name)
                                          for i, name in enumerate(["p50", "p90", "p99"])], "lines")


def heavy_payees(payouts: DataFrame, share: float = 0.01) -> DataFrame:
    """Payees receiving at least ``share`` of all payout lines, with their line count and share.

    Line counts per payee are combined map-side; the total is a scalar
    subquery in the same plan.
    """
    total = payouts.select(F.count("*")).scalar()
    per = payouts.groupBy("payee_id").agg(F.count("*").alias("lines"))
    return (per.where(F.col("lines") >= F.lit(share) * total)
            .select("payee_id", "lines", (F.col("lines") / total).cast("double").alias("share")))


def approx_period_activity(sales_history: DataFrame) -> DataFrame:
    """Per period and group: estimated distinct members and exact row count."""
    return sales_history.groupBy("period", "group_id").agg(
        approx_distinct("member_id").alias("members"), F.count("*").alias("rows"))
