"""Per-member performance metrics computed from the member master."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from downline import schemas
from downline.functions import GENERATION_CODES
from downline.operators.intervals import levels_of_intervals, range_sums

_MONEY = schemas.MEMBER_FIELDS[10][1]


def member_base(members: DataFrame, root_id: int = 1) -> DataFrame:
    """Live members other than the company root, projected to the 17 performance columns."""
    return (members.where((F.col("terminated") == 0) & (F.col("member_id") != root_id))
            .select(*schemas.MEMBER_COLUMNS))


def qualified_leader_counts(base: DataFrame, min_level: int = 2, max_depth: int = 3) -> DataFrame:
    """Per node, the number of other nodes with ``level >= min_level`` up to ``max_depth`` levels below.

    Below means ``a.tree_lo + 1 <= d.tree_pos <= a.tree_hi`` with a stored
    depth gap of 0 to ``max_depth``.  Leaders are counted per position block
    and depth first, so the count never enumerates ancestor/leader pairs.
    Nodes without a match get no row.
    """
    anc = base.select("member_id", (F.col("tree_lo") + 1).alias("_lo1"), "tree_hi",
                      F.col("tree_depth").alias("_a_depth"))
    leaders = base.where(F.col("level") >= min_level).select(
        F.col("tree_pos").alias("_pos"), F.col("tree_depth").alias("_d_depth"))
    counts = range_sums(anc, leaders, key="member_id", lo="_lo1", hi="tree_hi", pos="_pos",
                        values={"_n": F.lit(1)},
                        levels=levels_of_intervals(base, "tree_lo", "tree_hi"),
                        band=("_a_depth", "_d_depth", 0, max_depth))
    # A node never counts itself; only malformed coordinates (tree_pos > tree_lo) could place it
    # inside its own range.
    self_counted = (F.col("level") >= min_level) & \
        F.col("tree_pos").between(F.col("tree_lo") + 1, F.col("tree_hi"))
    own = base.select("member_id", F.coalesce(self_counted, F.lit(False)).alias("_self"))
    return (counts.join(own, "member_id", "left")
            .select("member_id", (F.col("_n") - F.when(F.col("_self"), 1).otherwise(0))
                    .cast("long").alias("qualified_leaders"))
            .where(F.col("qualified_leaders") > 0))


def active_recruit_stats(base: DataFrame) -> DataFrame:
    """Per sponsor, count and total personal sales of direct recruits with non-zero sales.

    Negative sales are active; NULL sales are not.  Sponsor 0 and NULL form
    their own groups.  Partial sums are combined map-side, so a sponsor with
    a huge number of recruits is not a hot spot.
    """
    return (base.where(F.col("personal_sales") != 0).groupBy("sponsor_id")
            .agg(F.count("*").alias("active_recruits"),
                 F.sum("personal_sales").cast(_MONEY).alias("recruit_sales")))


def attach_leader_counts(base: DataFrame, counts: DataFrame, default: int | None = 0) -> DataFrame:
    """Base rows with ``qualified_leaders`` joined on; members without a count get ``default``."""
    joined = base.join(counts.select("member_id", F.col("qualified_leaders").alias("_ql")),
                       "member_id", "left")
    return joined.select(*base.columns, F.coalesce(F.col("_ql"), F.lit(default).cast("long"))
                         .alias("qualified_leaders"))


def attach_recruit_stats(base: DataFrame, stats: DataFrame, default: int | None = 0) -> DataFrame:
    """Base rows with their sponsor statistics; sponsors outside the base are dropped."""
    renamed = stats.select(F.col("sponsor_id").alias("_sid"),
                           F.col("active_recruits").alias("_ar"), F.col("recruit_sales").alias("_rs"))
    joined = base.join(renamed, base["member_id"] == renamed["_sid"], "left")
    fill = (lambda c, t: F.coalesce(F.col(c), F.lit(default).cast(t))) if default is not None \
        else (lambda c, t: F.col(c).cast(t))
    return joined.select(*base.columns, fill("_ar", "long").alias("active_recruits"),
                         fill("_rs", _MONEY).alias("recruit_sales"))


def region_leader_summary(members: DataFrame, min_level: int = 2) -> DataFrame:
    """Per region: live members, leaders, active members and total personal sales."""
    live = members.where(F.col("terminated") == 0)
    return live.groupBy("region_id").agg(
        F.count("*").alias("members"),
        F.count(F.when(F.col("level") >= min_level, 1)).alias("leaders"),
        F.count(F.when(F.col("personal_sales") != 0, 1)).alias("active"),
        F.coalesce(F.sum("personal_sales"), F.lit(0)).cast(_MONEY).alias("sales"))


def leader_overview(performance: DataFrame, family: DataFrame, descendants: DataFrame, recruits: DataFrame,
                    groups: DataFrame, payouts: DataFrame, period: int, min_level: int = 2) -> DataFrame:
    """One row per current leader with its figures from all published tables and its generation payouts of ``period``.

    Repeated pairs count once.  Each table is reduced to one row per leader before they meet.
    """
    def children(table: DataFrame, **counts: Column) -> DataFrame:
        pairs = table.where("state = 1").select("member_id", "child_id", *[c.alias(n) for n, c in counts.items()]).distinct()
        return pairs.groupBy("member_id").agg(*[F.count_if(n).alias(n) for n in counts])

    every = F.col("child_id").isNotNull()
    parts = [
        children(family, family_size=every),
        *(children(descendants.where(F.col("generation") == g), **{f"generation_{g}": every}) for g in (1, 2, 3)),
        children(recruits, recruits=every), children(groups, group_size=every),
    ]
    paid = (payouts.where((F.col("period") == period) & F.col("code").isin(list(GENERATION_CODES)))
            .groupBy(F.col("payee_id").alias("member_id")).agg(F.sum("amount").alias("payout")))
    leaders = performance.where((F.col("state") == 1) & (F.col("level") >= min_level)).select("member_id").distinct()
    for part in [*parts, paid]:
        leaders = leaders.join(part, "member_id", "left")
    return leaders.select("member_id", *[F.coalesce(c, F.lit(0)).alias(c) for part in parts for c in part.columns[1:]],
                          F.coalesce("payout", F.lit(0)).cast("decimal(18,2)").alias("payout"))
