"""Breakaway leaders: whom each member's family ends at, and the volume they take along.

A breakaway of ``a`` is another member below ``a`` whose last paid level is at least ``a``'s.  It is
outermost if it stands under no other breakaway of ``a``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.operators.hierarchy import tree_levels
from downline.operators.intervals import nearest_by_rank, range_join, range_sums, within_any
from downline.sources import storage_root

_ROW = ["id", "lo", "hi", "pos", "rank"]


def _named(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in columns or _ROW])


def outermost_breakaways(rows: DataFrame, several: DataFrame, levels: int) -> DataFrame:
    """``a_id`` and the row of every outermost breakaway ``b``, for distinct node ``rows``.

    Around most members only the nearest node of each level matters, so no pairs of members are
    built.  Where a member with several rows (``several``) is involved, all nodes around the
    breakaway are compared, as its rows may disagree.
    """
    among = rows.join(several, "id", "left_semi")
    mixed = within_any(rows, among, key="id", pos="pos", lo="lo", hi="hi", levels=levels).unionByName(several).distinct().checkpoint()
    plain = rows.join(mixed, "id", "left_anti").where("rank is not null")
    # Intervals that start before the member itself: its own is none of them.
    before = _named(rows, "a").withColumn("a_lo", F.col("a_lo") + 1)
    nearest = nearest_by_rank(before, _named(plain, "b"), key="a_id", lo="a_lo", hi="a_hi", rank="a_rank", pos="b_pos", levels=levels)
    found = nearest.where("a_rank <= b_rank").select("a_id", *[f"b_{c}" for c in _ROW])

    around = range_join(_named(rows, "a"), _named(rows.join(mixed, "id", "left_semi"), "b"), lo="a_lo", hi="a_hi", pos="b_pos",
                        levels=levels).where("a_rank is not null and b_rank is not null and a_id != b_id")
    # Only the highest level at each start of each member can be in the way of another.
    chains = around.groupBy(*[f"b_{c}" for c in _ROW]).agg(F.collect_set(F.struct(*[f"a_{c}" for c in _ROW])).alias("chain"))
    free = F.expr("""filter(chain, a -> a.a_rank <= b_rank and not exists(chain, c -> c.a_id != a.a_id and c.a_rank >= a.a_rank
                            and c.a_pos is not null and c.a_pos between a.a_lo and a.a_hi and c.a_lo < b_pos))""")
    compared = chains.select(F.explode(free).alias("a"), *[f"b_{c}" for c in _ROW]).select("a.a_id", *[f"b_{c}" for c in _ROW])
    return found.unionByName(compared).distinct()


def family_breakaways(nodes: DataFrame) -> DataFrame:
    """Per member and outermost breakaway: its level, and the members and personal sales it takes along.

    Of a member with several rows the highest sales count, once.  Unplaced members take no part.
    Returns ``member_id``, ``breakaway_id``, ``breakaway_level``, ``members`` and ``volume``.
    """
    storage_root(nodes.sparkSession)
    sales = nodes.where("tree_hi > 0").groupBy(F.col("member_id").alias("id")).agg(
        F.max("personal_sales").alias("sales"), F.count_distinct(F.struct("tree_lo", "tree_hi", "tree_pos", F.coalesce("prev_level", F.lit(-1))))
        .alias("kinds"), F.max((F.col("tree_lo") <= F.col("tree_hi")) & ~F.col("tree_pos").eqNullSafe(F.col("tree_lo"))).alias("odd")).checkpoint()
    rows = nodes.where("tree_hi > 0").select(F.col("member_id").alias("id"), F.col("tree_lo").alias("lo"), F.col("tree_hi").alias("hi"),
                                             F.col("tree_pos").alias("pos"), F.col("prev_level").alias("rank")).distinct().checkpoint()
    # A member whose position is shared, or not the start of its interval, is compared like one with several rows.
    shared = rows.groupBy("pos").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most").select("pos")
    several = (sales.where("kinds > 1 or odd").select("id").unionByName(rows.join(shared, "pos", "left_semi").select("id"))
               .distinct().checkpoint())
    levels = tree_levels(nodes)
    pairs = outermost_breakaways(rows, several, levels).checkpoint()
    result = pairs.groupBy("a_id", "b_id").agg(F.max("b_rank").alias("breakaway_level"))

    # Breakaways with one row: sums over their interval, the same for every member above.
    single = rows.join(several, "id", "left_anti")
    worth = {"n": F.lit(1).cast("long"), "s": F.coalesce(F.col("sales"), F.lit(0)).cast("decimal(38,2)")}
    sums = range_sums(single, single.join(sales, "id"), key="id", lo="lo", hi="hi", pos="pos", values=worth, levels=levels)
    # Members with several rows count once, wherever they lie; the member above never counts.
    twice = _named(rows.join(several, "id", "left_semi"), "d", "id", "pos")
    extra = range_join(_named(single, "b", "id", "lo", "hi"), twice, lo="b_lo", hi="b_hi", pos="d_pos", levels=levels).select("b_id", "d_id")
    of_single = pairs.join(several.withColumnRenamed("id", "b_id"), "b_id", "left_anti").select("a_id", "b_id").distinct()
    below = of_single.join(extra.distinct(), "b_id").select("a_id", "b_id", "d_id")
    # Breakaways with several rows: everyone under any of those that are outermost.
    spans = pairs.join(several.withColumnRenamed("id", "b_id"), "b_id", "left_semi").select("a_id", "b_id", "b_lo", "b_hi").distinct()
    under = range_join(spans, _named(rows, "d", "id", "pos"), lo="b_lo", hi="b_hi", pos="d_pos", levels=levels).select("a_id", "b_id", "d_id")
    counted = (below.unionByName(under).distinct().where("a_id != d_id").join(sales.withColumnRenamed("id", "d_id"), "d_id")
               .groupBy("a_id", "b_id").agg(F.count("*").alias("more"), F.sum("sales").alias("more_sales")))
    zero = lambda c: F.coalesce(c, F.lit(0))
    return (result.join(sums.withColumnRenamed("id", "b_id"), "b_id", "left").join(counted, ["a_id", "b_id"], "left")
            .select(F.col("a_id").alias("member_id"), F.col("b_id").alias("breakaway_id"), "breakaway_level",
                    (zero("n") + zero("more")).cast("long").alias("members"),
                    (zero("s") + zero("more_sales")).cast("decimal(18,2)").alias("volume")))
