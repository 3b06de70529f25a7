"""Sketch-based estimates stay within their stated error of the exact values."""

import math

from pyspark.sql import functions as F

from downline.operators import payouts as pay
from downline.plans import catalog


def _within(est, exact):
    if exact < 100:
        return est == exact
    return abs(est - exact) <= 0.10 * exact


def test_approx_distinct_sources(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = catalog.approx_distinct_sources(spark, base)
    exact = (pay.generation_lines(catalog.table(spark, base, "payouts"))
             .groupBy("payee_id", "period").agg(F.countDistinct("source_id").alias("x"),
                                                F.count("*").alias("n")))
    rows = est.join(exact, ["payee_id", "period"], "full_outer").collect()
    assert rows and all(r.sources is not None and r.x is not None for r in rows)
    assert all(_within(r.sources, r.x) and r.lines == r.n for r in rows)
    close = sum(abs(r.sources - r.x) <= 0.05 * r.x for r in rows)
    assert close >= 0.95 * len(rows)


def test_approx_period_activity(spark, data_root):
    base = f"{data_root}/odd"
    est = catalog.approx_period_activity(spark, base)
    sales = catalog.table(spark, base, "sales_history")
    exact = sales.groupBy("period", "group_id").agg(F.countDistinct("member_id").alias("x"),
                                                    F.count("*").alias("n"))
    rows = est.join(exact, [est.period == exact.period, est.group_id.eqNullSafe(exact.group_id)]).collect()
    assert len(rows) == exact.count() == est.count()
    assert all(_within(r.members, r.x) and r.rows == r.n for r in rows)


def test_payout_amount_quantiles(spark, data_root):
    base = f"{data_root}/sf0.01"
    est = {(r.code, r.period): r for r in catalog.payout_amount_quantiles(spark, base).collect()}
    lines = (catalog.table(spark, base, "payouts").where(F.col("amount").isNotNull())
             .groupBy("code", "period").agg(F.sort_array(F.collect_list("amount")).alias("a")).collect())
    assert len(lines) == len(est)
    for r in lines:
        got, amounts, n = est[(r.code, r.period)], r.a, len(r.a)
        assert got.lines == n
        for q, value in [(0.5, got.p50), (0.9, got.p90), (0.99, got.p99)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9
