"""Placement-tree operators: subtree closures, families, breakaways, descendants.

Nodes are members with nested-set coordinates: ``d`` lies in ``a``'s subtree
when ``a.tree_lo <= d.tree_pos <= a.tree_hi``.  Unplaced members carry the
coordinates ``(0, 0, 0)`` and therefore contain one another.  Pair outputs
are ``(member_id, child_id)`` with ``member_id`` the ancestor.

All closures go through :func:`downline.operators.intervals.range_join`, so
no operator here plans a nested-loop or Cartesian join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downline import schemas
from downline.functions import GENERATION_CODES, generation_of_code
from downline.operators.intervals import levels_of_intervals, nearest_by_rank, range_join, range_sums, within_any
from downline.operators.snapshots import snapshot_diff
from downline.sources import storage_root


def select_state(table: DataFrame, state: int = 1) -> DataFrame:
    """Rows of one snapshot state; NULL states never match.  Prunes ``state`` partitions."""
    return table.where(F.col("state") == state)


# Columns tree operators read from a node, in the order that picks one row per member.
NODE_COLUMNS = ["tree_pos", "tree_lo", "tree_hi", "tree_depth", "prev_level", "level", "personal_sales"]


def current_nodes(performance: DataFrame, state: int = 1, columns: list[str] | None = None) -> DataFrame:
    """One node per ``member_id`` among the snapshot rows of ``state``.

    Should a member carry several rows, one with all its tree coordinates
    wins over one without, then the one with the lowest position, then the lowest value of each further node column in
    turn, so the choice is deterministic.  Only ``member_id`` and the node
    columns (plus ``columns``) are carried through the shuffle, and rows
    are reduced map-side, so repeats of one member cost nothing extra.
    """
    rows = select_state(performance, state)
    cols = NODE_COLUMNS + [c for c in (columns or []) if c not in NODE_COLUMNS + ["member_id"]]
    incomplete = F.col("tree_pos").isNull() | F.col("tree_lo").isNull() | F.col("tree_hi").isNull()
    order = F.struct(incomplete.alias("_incomplete"), *[F.col(c) for c in cols])
    picked = rows.groupBy("member_id").agg(F.min_by(F.struct(*[F.col(c) for c in cols]), order).alias("_row"))
    return picked.select("member_id", *[F.col(f"_row.{c}").alias(c) for c in cols])


def tree_levels(rows: DataFrame) -> int:
    """Block levels for the subtree intervals in ``rows``: one scan and a global maximum.

    Pass the raw snapshot rows rather than :func:`current_nodes`, so the
    bound costs a column scan and no shuffle.
    """
    return levels_of_intervals(rows, "tree_lo", "tree_hi")



def _ancestors(nodes: DataFrame, extra: list[str] = ()) -> DataFrame:
    return nodes.select(F.col("member_id").alias("a_id"), F.col("tree_lo").alias("a_lo"),
                        F.col("tree_hi").alias("a_hi"), F.col("tree_pos").alias("a_pos"),
                        *[F.col(c).alias(f"a_{c}") for c in extra])


def _descendants(nodes: DataFrame, extra: list[str] = ()) -> DataFrame:
    return nodes.select(F.col("member_id").alias("d_id"), F.col("tree_pos").alias("d_pos"),
                        *[F.col(c).alias(f"d_{c}") for c in extra])


def containment_pairs(nodes: DataFrame, *, include_self: bool = False,
                      anc_extra: list[str] = (), desc_extra: list[str] = (),
                      ancestors: DataFrame | None = None, levels: int | None = None) -> DataFrame:
    """Every ``(a, d)`` of nodes with ``a.tree_lo <= d.tree_pos <= a.tree_hi``.

    Columns ``a_id, a_lo, a_hi, a_pos, d_id, d_pos`` plus ``a_<col>`` for
    ``anc_extra`` and ``d_<col>`` for ``desc_extra``.  ``ancestors`` restricts
    the ancestor side (it must have the node columns).
    """
    levels = levels or tree_levels(nodes)
    anc = _ancestors(ancestors if ancestors is not None else nodes, list(anc_extra))
    pairs = range_join(anc, _descendants(nodes, list(desc_extra)),
                       lo="a_lo", hi="a_hi", pos="d_pos", levels=levels)
    return pairs if include_self else pairs.where(F.col("a_id") != F.col("d_id"))


def _by_rows(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes as ``id, lo, hi, pos, rank``: members with one plain row, and the distinct rows of all others.

    A row is plain if its position is the start of its interval, or if it has no interval.
    """
    fields = {"lo": "tree_lo", "hi": "tree_hi", "pos": "tree_pos", "rank": "prev_level"}
    rows = nodes.select(F.col("member_id").alias("id"), F.struct(*[F.col(c).alias(n) for n, c in fields.items()]).alias("row"))
    members = rows.groupBy("id").agg(F.min("row").alias("row"), F.max("row").alias("other"))
    plain = F.col("row").eqNullSafe(F.col("other")) & (
        F.col("row.lo").isNull() | F.col("row.hi").isNull() | F.col("row.pos").eqNullSafe(F.col("row.lo")))
    storage_root(nodes.sparkSession)
    members = members.withColumn("plain", plain).checkpoint()
    several = rows.join(members.where(~F.col("plain")).select("id"), "id", "left_semi").distinct()
    return members.where("plain").select("id", "row.*"), several.select("id", "row.*").checkpoint()


def _named(rows: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(f"{prefix}_{c}") for c in ("id", *columns)])


def _under(outer: DataFrame, inner: DataFrame, levels: int, lo: str = "a_lo", hi: str = "a_hi") -> DataFrame:
    return range_join(outer, inner, lo=lo, hi=hi, pos="d_pos", levels=levels)


def subtree_pairs(nodes: DataFrame, levels: int | None = None, ancestors: DataFrame | None = None) -> DataFrame:
    """All ancestor/descendant pairs ``(member_id, child_id)``, a member never paired with itself.

    A member may have several rows; a pair counts once if any of its rows make it.
    ``ancestors`` limits the result to the ancestors whose ``member_id`` it has.
    """
    levels = levels or tree_levels(nodes)
    single, several = _by_rows(nodes)
    chosen = lambda rows: rows if ancestors is None else rows.join(ancestors.select(F.col("member_id").alias("id")), "id", "left_semi")
    outer = lambda rows: _named(chosen(rows), "a", "lo", "hi")
    inner = lambda rows: _named(rows, "d", "pos")
    # Only members with several rows can repeat a pair, so all others need no distinct.
    repeated = _under(outer(several), inner(single.unionByName(several)), levels).unionByName(
        _under(outer(single), inner(several), levels)).select("a_id", "d_id").distinct()
    return (_under(outer(single), inner(single), levels).select("a_id", "d_id").unionByName(repeated)
            .where("a_id != d_id").select(F.col("a_id").alias("member_id"), F.col("d_id").alias("child_id")))


def depth_bounded_pairs(nodes: DataFrame, max_depth: int = 3) -> DataFrame:
    """Pairs where ``d`` lies in ``[a.tree_lo + 1, a.tree_hi]`` and 0 to ``max_depth`` levels below ``a``.

    Depth is the stored ``tree_depth``, so removed members in between still
    count.  The depth band is part of the join key, so only bounded pairs are
    ever produced.
    """
    anc = nodes.select(F.col("member_id").alias("a_id"), (F.col("tree_lo") + 1).alias("a_lo1"),
                       F.col("tree_hi").alias("a_hi"), F.col("tree_depth").alias("a_depth"))
    desc = nodes.select(F.col("member_id").alias("d_id"), F.col("tree_pos").alias("d_pos"),
                        F.col("tree_depth").alias("d_depth"))
    pairs = range_join(anc, desc, lo="a_lo1", hi="a_hi", pos="d_pos",
                       levels=tree_levels(nodes), band=("a_depth", "d_depth", 0, max_depth))
    return pairs.select(F.col("a_id").alias("member_id"), F.col("d_id").alias("child_id"),
                        (F.col("d_depth") - F.col("a_depth")).cast("int").alias("depth_gap"))


def _cut_flags(nodes: DataFrame, levels: int | None = None) -> DataFrame:
    """Containment pairs (self pairs included) flagged ``cut`` by the family rule.

    ``d`` is cut from ``a``'s family when some node ``b <> a`` with
    ``a.tree_lo <= b.tree_pos <= a.tree_hi`` contains ``d`` and has
    ``b.prev_level >= a.prev_level``.  Because ``tree_pos = tree_lo``, the
    nodes that contain ``d`` and lie in ``a``'s subtree are exactly the nodes
    containing ``d`` that start at or after ``a.tree_lo``.  So one window per
    ``d``, over ``d``'s containing nodes ordered by ``tree_lo``, finds the
    highest level below each ancestor: a partition holds one member's
    ancestors, never a whole subtree.  Nodes sharing ``a``'s start are
    handled by keeping the two highest levels of that start.  ``d`` itself
    may be such a ``b`` even where its own interval is unknown, so its level
    is compared apart.
    """
    pairs = containment_pairs(nodes, include_self=True, anc_extra=["prev_level"],
                              desc_extra=["prev_level"], levels=levels)
    # Descending order with an "unbounded preceding" frame: Spark keeps a running maximum for
    # it, where a frame ending at "unbounded following" would be recomputed for every row.
    later = Window.partitionBy("d_id").orderBy(F.desc("a_lo")).rangeBetween(Window.unboundedPreceding, -1)
    same_start = Window.partitionBy("d_id", "a_lo")
    threshold = F.col("a_prev_level")
    own = F.when(F.col("a_pos").isNotNull(), threshold)
    flagged = (pairs.withColumn("_own", own)
               .withColumn("_later_max", F.max("_own").over(later))
               .withColumn("_tie_max", F.max("_own").over(same_start))
               .withColumn("_tie_max_n", F.sum((F.col("_own") == F.col("_tie_max")).cast("int"))
                           .over(same_start))
               .withColumn("_tie_next", F.max(F.when(F.col("_own") < F.col("_tie_max"), F.col("_own")))
                           .over(same_start)))
    # Highest level among the other nodes starting where a starts.
    tie_other = (F.when((F.col("_own") == F.col("_tie_max")) & (F.col("_tie_max_n") == 1),
                        F.col("_tie_next"))
                 .otherwise(F.col("_tie_max")))
    itself = F.when(F.col("a_id") != F.col("d_id"), F.col("d_prev_level"))
    cut = threshold.isNotNull() & (F.greatest(F.col("_later_max"), tie_other, itself) >= threshold)
    return flagged.select("a_id", "d_id", F.coalesce(cut, F.lit(False)).alias("cut"))


def family_pairs(nodes: DataFrame, levels: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Each member's family: its subtree, cut below every breakaway (see :func:`breakaway_roots`).

    The threshold is the ancestor's ``prev_level``, so a member cut from its
    parent's family may stay in its grandparent's; a NULL level never cuts.

    For each level, only the nearest node around ``d`` with at least that level can have
    ``d`` in its family, so the subtree pairs are never built.  Nodes without a level
    keep their whole subtree.  A member may have several rows: it breaks away by any row that
    lies under any row of the ancestor, and takes along what lies under any of its own.
    ``only`` limits the result to the children whose ``member_id`` it has.
    """
    levels = levels or tree_levels(nodes)
    single, several = _by_rows(nodes)
    chosen = lambda rows, key: rows if only is None else rows.join(only.select(F.col("member_id").alias(key)), key, "left_semi")
    inner = _named(chosen(single, "id"), "d", "pos", "rank")
    nearest = nearest_by_rank(_named(single, "a", "lo", "hi", "rank"), inner, key="a_id", lo="a_lo", hi="a_hi",
                              rank="a_rank", pos="d_pos", levels=levels)
    # A breakaway without an interval of its own is cut all the same.
    ranked = nearest.where(F.col("d_rank").isNull() | (F.col("d_rank") < F.col("a_rank")))
    unranked = _under(_named(single.where("rank is null"), "a", "lo", "hi"), inner, levels)
    family = ranked.select("a_id", "d_id").unionByName(unranked.select("a_id", "d_id"))
    if not several.isEmpty():
        family = (family.join(_cut_by_several(single, several, levels), ["a_id", "d_id"], "left_anti")
                  .unionByName(_families_of_several(single, several, levels))
                  .unionByName(_families_with_several(single, several, levels)))
        family = chosen(family, "d_id")
    return family.where("a_id != d_id").select(F.col("a_id").alias("member_id"), F.col("d_id").alias("child_id"))


def family_delta(before: DataFrame, after: DataFrame) -> DataFrame:
    """Family pairs that only one of two sets of nodes gives: ``change`` is 'added' or 'removed'.

    A pair depends on the rows of the child and of everyone it lies under.  So families are
    recomputed only for members that changed or lie in an interval of a member that did.
    """
    fields = ["member_id", "tree_lo", "tree_hi", "tree_pos", "prev_level"]
    flag = lambda rows, n: rows.select(*fields, F.lit(n).alias("_side"))
    both = flag(before, 1).unionByName(flag(after, 2))
    storage_root(both.sparkSession)
    changed = (both.groupBy(*fields).agg(F.min("_side").alias("_first"), F.max("_side").alias("_last"))
               .where("_first = _last").select("member_id").distinct().checkpoint())
    levels = tree_levels(both)
    touched = within_any(both, both.join(changed, "member_id", "left_semi"), key="member_id", pos="tree_pos",
                         lo="tree_lo", hi="tree_hi", levels=levels).unionByName(changed).distinct().checkpoint()
    pairs = (family_pairs(before, levels, touched).withColumn("state", F.lit(2))
             .unionByName(family_pairs(after, levels, touched).withColumn("state", F.lit(1))))
    return snapshot_diff(pairs)


def _cut_by_several(single: DataFrame, several: DataFrame, levels: int) -> DataFrame:
    """Pairs of single-row members that a breakaway with several rows parts."""
    breakaways = (_under(_named(single, "a", "lo", "hi", "rank"), _named(several, "d", "pos", "rank"), levels)
                  .where("d_rank >= a_rank").select("a_id", F.col("d_id").alias("b_id")).distinct())
    spans = breakaways.join(_named(several, "b", "lo", "hi"), "b_id").select("a_id", "b_lo", "b_hi").distinct()
    return _under(spans, _named(single, "d", "pos"), levels, "b_lo", "b_hi").select("a_id", "d_id")


def _families_of_several(single: DataFrame, several: DataFrame, levels: int) -> DataFrame:
    """Family pairs whose ancestor has several rows, each with a level of its own."""
    every = single.unionByName(several)
    below = _under(_named(several, "a", "lo", "hi", "rank"), _named(every, "d", "pos", "rank"), levels).where("a_id != d_id")
    breakaways = (below.select("a_id", "d_id", "d_rank").distinct()
                  .join(_named(several, "a", "rank").distinct(), "a_id").where("d_rank >= a_rank")
                  .select("a_id", "a_rank", F.col("d_id").alias("b_id")).distinct())
    # Equal intervals count once, so unplaced breakaways do not multiply.
    spans = breakaways.join(_named(every, "b", "lo", "hi"), "b_id").select("a_id", "a_rank", "b_lo", "b_hi").distinct()
    cut = (_under(spans, _named(every, "d", "pos"), levels, "b_lo", "b_hi").select("a_id", "a_rank", "d_id")
           .unionByName(breakaways.withColumnRenamed("b_id", "d_id")))
    return below.join(cut, ["a_id", "a_rank", "d_id"], "left_anti").select("a_id", "d_id").distinct()


def _families_with_several(single: DataFrame, several: DataFrame, levels: int) -> DataFrame:
    """Family pairs of single-row ancestors whose descendant has several rows."""
    every = single.unionByName(several)
    inner = _named(several, "d", "pos")
    pairs = _under(_named(single, "a", "lo", "hi", "rank"), inner, levels).drop("d_pos").distinct()
    around = (_under(_named(every, "b", "lo", "hi"), inner, levels, "b_lo", "b_hi").select("b_id", "d_id")
              .unionByName(several.select(F.col("id").alias("b_id"), F.col("id").alias("d_id"))).distinct())
    # At one position the two highest members decide, as one of them is not the ancestor itself.
    highest = Window.partitionBy("d_id", "b_pos").orderBy(F.desc("b_rank"), "b_id")
    marks = (around.join(_named(every, "b", "pos", "rank").dropna(), "b_id")
             .groupBy("d_id", "b_pos", "b_id").agg(F.max("b_rank").alias("b_rank"))
             .withColumn("_place", F.row_number().over(highest)).where("_place <= 2"))
    cut = pairs.join(marks, "d_id").where("b_pos between a_lo and a_hi and b_rank >= a_rank and b_id != a_id")
    return pairs.join(cut.select("a_id", "d_id"), ["a_id", "d_id"], "left_anti").select("a_id", "d_id")


def breakaway_members(nodes: DataFrame, levels: int | None = None) -> DataFrame:
    """Everyone cut from each member's family: its breakaways and their whole subtrees."""
    return _cut_flags(nodes, levels).where("cut").select(F.col("a_id").alias("member_id"),
                                                 F.col("d_id").alias("child_id"))


def breakaway_roots(nodes: DataFrame, levels: int | None = None) -> DataFrame:
    """For each member ``a``, the nodes ``b <> a`` in its subtree with ``b.prev_level >= a.prev_level``."""
    pairs = containment_pairs(nodes, anc_extra=["prev_level"], desc_extra=["prev_level"], levels=levels)
    return pairs.where(F.col("d_prev_level") >= F.col("a_prev_level")).select(
        F.col("a_id").alias("member_id"), F.col("d_id").alias("child_id"))


def eligible_ancestors(performance: DataFrame, min_level: int = 2) -> DataFrame:
    """Current members with a ``prev_level`` of at least ``min_level`` in any snapshot state."""
    current = select_state(performance, 1).select("member_id").distinct()
    qualified = performance.where(F.col("prev_level") >= min_level).select("member_id")
    return current.join(qualified, "member_id", "left_semi")


def descendant_pairs(nodes: DataFrame, eligible: DataFrame, levels: int | None = None) -> DataFrame:
    """Full subtree of every eligible node, each pair once, ``generation`` 0."""
    return subtree_pairs(nodes, levels, eligible).withColumn("generation", F.lit(0))


def payout_labels(payouts: DataFrame, period: int) -> DataFrame:
    """Highest generation paid per ``(payee, source)`` in ``period``; exact code match."""
    return (payouts.where((F.col("period") == period) & F.col("code").isin(list(GENERATION_CODES)))
            .groupBy(F.col("payee_id").alias("member_id"), F.col("source_id").alias("child_id"))
            .agg(F.max(generation_of_code("code")).alias("_paid")))


def label_generations(pairs: DataFrame, payouts: DataFrame, period: int) -> DataFrame:
    """Set ``generation`` on ``pairs`` to the highest generation paid on the pair in ``period``.

    Labels are aggregated per pair before the join, so repeated payout lines
    change nothing and payouts on other pairs add no rows.  Pairs without a
    payout keep their generation.  Tasks hold only their labels in memory; the pairs, which
    may be many times as many, pass by unsorted.
    """
    labels = payout_labels(payouts, period).hint("shuffle_hash")
    labelled = pairs.join(labels, ["member_id", "child_id"], "left")
    new = F.coalesce(F.col("_paid"), F.col("generation"))
    return labelled.withColumn("generation", new.cast("int")).drop("_paid").select(*pairs.columns)


def generation_by_depth(nodes: DataFrame, eligible: DataFrame, max_generation: int = 3,
                        levels: int | None = None) -> DataFrame:
    """Descendant pairs labelled by the placement levels between them, capped at ``max_generation``."""
    leaders = nodes.join(eligible.select("member_id"), "member_id", "left_semi")
    pairs = containment_pairs(nodes, ancestors=leaders, anc_extra=["tree_depth"],
                              desc_extra=["tree_depth"], levels=levels)
    gap = (F.col("d_tree_depth") - F.col("a_tree_depth")).cast("int")
    return pairs.select(F.col("a_id").alias("member_id"), F.col("d_id").alias("child_id"),
                        gap.alias("gap"),
                        F.when(gap.between(1, max_generation), gap).otherwise(F.lit(0))
                        .cast("int").alias("depth_generation"))


def _money(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast(schemas.MEMBER_FIELDS[10][1])


def subtree_sizes(nodes: DataFrame, levels: int | None = None) -> DataFrame:
    """Per placed node, how many other placed nodes lie below it and their total personal sales.

    A range aggregate: no ancestor/descendant pair is materialised.
    """
    placed = nodes.where(F.col("tree_hi") > 0)
    sums = range_sums(placed, placed, key="member_id", lo="tree_lo", hi="tree_hi", pos="tree_pos",
                      values={"_n": F.lit(1), "_s": F.coalesce(F.col("personal_sales"), F.lit(0))},
                      levels=levels or tree_levels(placed))
    self_in = F.col("tree_pos").between(F.col("tree_lo"), F.col("tree_hi"))
    return (placed.select("member_id", "tree_lo", "tree_hi", "tree_pos", "personal_sales")
            .join(sums, "member_id", "left")
            .select("member_id",
                    (F.coalesce(F.col("_n"), F.lit(0)) - F.when(self_in, 1).otherwise(0))
                    .cast("long").alias("below"),
                    _money(F.coalesce(F.col("_s"), F.lit(0))
                           - F.when(self_in, F.coalesce(F.col("personal_sales"), F.lit(0)))
                           .otherwise(F.lit(0))).alias("below_sales")))


def downline_sales_rollup(members: DataFrame) -> DataFrame:
    """Recomputed downline volume of each live placed member against the stored figure."""
    live = members.where((F.col("terminated") == 0) & (F.col("tree_hi") > 0))
    sums = range_sums(live, live, key="member_id", lo="tree_lo", hi="tree_hi", pos="tree_pos",
                      values={"_s": F.coalesce(F.col("personal_sales"), F.lit(0))},
                      levels=tree_levels(live))
    self_in = F.col("tree_pos").between(F.col("tree_lo"), F.col("tree_hi"))
    computed = _money(F.coalesce(F.col("_s"), F.lit(0))
                      - F.when(self_in, F.coalesce(F.col("personal_sales"), F.lit(0))).otherwise(0))
    out = live.join(sums, "member_id", "left").select(
        "member_id", computed.alias("computed"), F.col("downline_sales").alias("stored"))
    return out.withColumn("differs", F.coalesce(F.col("stored") != F.col("computed"), F.lit(True)))


def family_sales(nodes: DataFrame, levels: int | None = None) -> DataFrame:
    """Per member with a family: its size and the members' total personal sales.

    Of a member with several rows the highest sales count, once.
    """
    sales = nodes.groupBy(F.col("member_id").alias("child_id")).agg(F.max("personal_sales").alias("personal_sales"))
    return (family_pairs(nodes, levels).join(sales, "child_id").groupBy("member_id")
            .agg(F.count("*").alias("family_size"),
                 _money(F.sum("personal_sales")).alias("family_sales")))


def generation_drift(nodes: DataFrame, eligible: DataFrame, payouts: DataFrame, period: int,
                     levels: int | None = None) -> DataFrame:
    """Descendant pairs whose paid generation in ``period`` differs from their placement gap.

    ``generation`` comes from the payouts, ``depth_generation`` from the
    levels between the pair (0 beyond three).  Pairs without a payout are left out.  A pair paid as the
    wrong generation, or paid although more than three levels apart, shows
    up here, so the payout run can be audited against the tree.
    """
    by_depth = generation_by_depth(nodes, eligible, levels=levels)
    paid = payout_labels(payouts, period)
    return (by_depth.join(paid, ["member_id", "child_id"])
            .select("member_id", "child_id", F.col("_paid").alias("generation"),
                    "depth_generation", "gap")
            .where(F.col("generation") != F.col("depth_generation")))
