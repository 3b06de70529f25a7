"""Following parent pointers (placement parents or sponsors) with pointer doubling.

Walking a chain one link per step would need as many Spark jobs as the
deepest chain.  Pointer doubling instead lets every unresolved member jump to
its pointer's pointer in each round, so after ``k`` rounds it has covered
``2^k`` links: ``log2(depth)`` rounds of one join each.  Members whose chain
reaches a member without a parent are resolved and leave the active set;
members on or leading into a cycle never resolve, and the rounds stop as soon
as a round resolves nobody.  Each round's state is checkpointed to the
session's checkpoint folder, which keeps plans short and lets a lost
executor recompute only the last round.
"""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from downline.sources import storage_root


# Rows in a partition of a round's state, on average; there are never more partitions than a shuffle makes.
_ROWS = 50_000


def parent_links(members: DataFrame, pointer: str) -> DataFrame:
    """``(id, parent)``: ``parent`` is ``members[pointer]`` when it names a member, else NULL."""
    ids = members.select(F.col("member_id").alias("_known"))
    links = members.select(F.col("member_id").alias("id"), F.col(pointer).alias("_p"))
    return (links.join(ids, links["_p"] == ids["_known"], "left")
            .select("id", F.when(F.col("_known").isNotNull(), F.col("_p")).alias("parent")))


def _cut(df: DataFrame, merge: bool = True) -> DataFrame:
    """Checkpoint ``df`` with its true size.

    A plain checkpoint keeps the planner's estimate, which a join takes for the product of its sides.  Over many
    rounds that number alone grows to many megabytes.  The rows are kept on disk while they are written, so they
    are counted and not computed again.  Later joins shuffle them if ``merge``: a broadcast join would keep all
    partitions of a union, which would double with every round unless :func:`_gathered` limits them.  Few rows come
    in few partitions, so late rounds, which move few, have few tasks.
    """
    storage_root(df.sparkSession)
    kept = df.persist(StorageLevel.DISK_ONLY)
    try:
        written = kept.coalesce(1 + kept.count() // _ROWS).checkpoint(eager=True)
        return written.hint("merge") if merge else written
    finally:
        kept.unpersist()


def _gathered(*tables: DataFrame) -> DataFrame:
    """The rows of tables from several rounds, in no more partitions than a shuffle makes.

    A plain union keeps the partitions of all its parts, so the tasks of each round, and what Spark's
    driver keeps of them, would grow with the rounds before it.
    """
    parts = int(tables[0].sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return reduce(DataFrame.unionByName, tables).coalesce(parts)


def resolve_chains(links: DataFrame, with_path: bool = False, total: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Follow ``parent`` links from every member to the top of its chain.

    Returns ``(resolved, unresolved)``.  ``resolved`` has ``id, top, hops``
    (and ``path``, the members passed, nearest first, when ``with_path``) for
    every member whose chain ends at a member without a parent.  ``total`` names a number in ``links``;
    ``resolved`` then has its sum over the member and everyone above it.
    ``unresolved`` has ``id, ptr, dist`` for members on or leading into a
    cycle, ``ptr`` being the member ``dist`` links up.
    """
    sums = [total] if total else []
    carried = (["path"] if with_path else []) + sums
    resolved = links.where(F.col("parent").isNull()).select(
        "id", F.col("id").alias("top"), F.lit(0).alias("hops"),
        *([F.array().cast("array<bigint>").alias("path")] if with_path else []), *sums)
    active = links.where(F.col("parent").isNotNull()).select(
        "id", F.col("parent").alias("ptr"), F.lit(1).alias("dist"),
        *([F.array(F.col("parent")).alias("path")] if with_path else []), *sums)
    resolved, active = _cut(resolved, merge=False), _cut(active, merge=False)
    remaining = active.count()
    while remaining:
        # The state every pointer leads to: resolved tops, or the pointer's own jump.
        ahead = [F.col(c).alias(f"_{c}") for c in carried]
        target = _gathered(
            resolved.select(F.col("id").alias("_t"), F.col("top").alias("_top"), F.col("hops").alias("_d"),
                            F.lit(None).cast("long").alias("_ptr"), *ahead),
            active.select(F.col("id").alias("_t"), F.lit(None).cast("long").alias("_top"), F.col("dist").alias("_d"),
                          F.col("ptr").alias("_ptr"), *ahead))
        step = _cut(active.join(target, active["ptr"] == target["_t"]).select(
            "id", "_top", "_ptr", (F.col("dist") + F.col("_d")).alias("_dist"),
            *([F.concat("path", "_path").alias("path")] if with_path else []),
            *[(F.col(c) + F.col(f"_{c}")).alias(c) for c in sums]), merge=False)
        done = step.where(F.col("_top").isNotNull()).select("id", F.col("_top").alias("top"), F.col("_dist").alias("hops"), *carried)
        active = step.where(F.col("_top").isNull()).select("id", F.col("_ptr").alias("ptr"), F.col("_dist").alias("dist"), *carried)
        # Each round's rows stay where that round wrote them.
        resolved = _gathered(resolved, done)
        left = active.count()
        if left == remaining:
            break
        remaining = left
    return resolved, active.select("id", "ptr", "dist")


def cycles_from_links(links: DataFrame) -> DataFrame:
    """``(member_id, cycle_id, length)`` for members lying on a cycle of ``parent`` links."""
    _, unresolved = resolve_chains(links)
    n = unresolved.count()
    spark = links.sparkSession
    if n == 0:
        return spark.createDataFrame([], "member_id long, cycle_id long, length int")
    # Single-link pointers of the unresolved members.
    one = links.join(unresolved.select("id"), "id", "left_semi").select("id", F.col("parent").alias("ptr"))
    state, covered = one, 1
    while covered < n:
        nxt = state.select(F.col("id").alias("_i"), F.col("ptr").alias("_p"))
        state = _cut(state.join(nxt, state["ptr"] == nxt["_i"]).select("id", F.col("_p").alias("ptr")))
        covered *= 2
    on_cycle = state.select(F.col("ptr").alias("id")).distinct()
    ring = one.join(on_cycle, "id", "left_semi").withColumn("mn", F.least("id", "ptr"))
    covered = 1
    while covered < n:
        nxt = ring.select(F.col("id").alias("_i"), F.col("ptr").alias("_p"), F.col("mn").alias("_m"))
        ring = _cut(ring.join(nxt, ring["ptr"] == nxt["_i"]).select(
            "id", F.col("_p").alias("ptr"), F.least("mn", "_m").alias("mn")))
        covered *= 2
    lengths = ring.groupBy("mn").agg(F.count("*").cast("int").alias("length"))
    return ring.join(lengths, "mn").select(F.col("id").alias("member_id"),
                                           F.col("mn").alias("cycle_id"), "length")


def levels_between(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``levels`` to ``pairs``: the fewest ``parent`` links from ``from_id`` up to ``to_id``.

    0 if both are the same node; NULL if no links lead there or a node is unknown.  Every loop is opened at one
    of its nodes, which leaves a forest.  There the difference in height tells how far up ``to_id``
    would have to be, and the jump to that height is put together from jumps of 1, 2, 4, ... links.
    So the joins grow with the logarithm of the deepest chain, not with its length.
    """
    heights, looped = resolve_chains(links)
    rings = pairs.sparkSession.createDataFrame([], "member_id long, cycle_id long, length int")
    if not looped.isEmpty():
        around = _cut(links.join(looped.select("id"), "id", "left_semi"))
        rings = _cut(cycles_from_links(around))
        gates = rings.where("member_id = cycle_id").select(F.col("member_id").alias("id"), F.lit(True).alias("_gate"))
        opened = around.join(gates, "id", "left").select("id", F.when(F.col("_gate").isNull(), F.col("parent")).alias("parent"))
        heights = heights.unionByName(resolve_chains(opened)[0])
        links = links.join(looped.select("id"), "id", "left_anti").unionByName(opened)
    end = lambda name: heights.select(F.col("id").alias(f"{name}_id"), F.col("top").alias(f"_{name}_top"),
                                      F.col("hops").alias(f"_{name}_hops"))
    ring = rings.select(F.col("member_id").alias("to_id"), F.col("length").alias("_length"))
    one_tree = F.col("_from_top") == F.col("_to_top")
    gap = F.col("_from_hops") - F.col("_to_hops")
    walks = _cut(pairs.join(end("from"), "from_id", "left").join(end("to"), "to_id", "left").join(ring, "to_id", "left")
                 .select(*pairs.columns, F.when(one_tree, gap).alias("_gap"), (gap + F.col("_length")).alias("_round"),
                         F.when(one_tree & (gap >= 0), F.col("from_id")).alias("_at")))
    farthest = walks.agg(F.max("_gap")).first()[0] or 0
    jumps = links.where("parent is not null")
    for k in range(max(farthest, 0).bit_length()):
        moves = F.col("_at").isNotNull() & (F.col("_gap").bitwiseAND(F.lit(1 << k)) != 0)
        moved = (walks.where(moves).join(jumps.select(F.col("id").alias("_at"), F.col("parent").alias("_up")), "_at")
                 .withColumn("_at", F.col("_up")).drop("_up"))
        walks = _cut(moved.unionByName(walks.where(~moves)))
        if farthest >> (k + 1):
            further = jumps.select(F.col("id").alias("parent"), F.col("parent").alias("_up"))
            jumps = _cut(jumps.join(further, "parent").select("id", F.col("_up").alias("parent")))
    # Whoever is on the loop above but not on the way to its opening is reached by going around.
    levels = F.when(F.col("_at") == F.col("to_id"), F.col("_gap")).when(F.col("_gap").isNotNull(), F.col("_round"))
    return walks.select(*pairs.columns, levels.cast("int").alias("levels"))


def levels_over_time(pairs: DataFrame, spans: DataFrame, moments: int) -> DataFrame:
    """Add ``levels`` to ``pairs`` that have some: the fewest links from ``from_id`` up to ``to_id`` at ``moment``.

    ``spans`` has ``id, parent, first, last``: the ``parent`` of ``id`` (NULL: none) at the moments ``first`` to ``last``,
    of 0 to ``moments - 1``.  A chain is followed once for all moments at which it is the same, so the
    work grows with the changes of links and hardly with the number of moments.  Only loops are followed at each moment apart.
    """
    at = lambda moment, row: F.col(moment).between(F.col(f"{row}first"), F.col(f"{row}last"))
    heights = _cut(spans.where("parent is null").select("id", F.col("id").alias("top"), F.lit(0).alias("hops"), "first", "last"))
    active = _cut(spans.where("parent is not null").select("id", F.col("parent").alias("ptr"), "first", "last"))
    # jumps[k] leads 2^k links up from everyone who has so many above.
    jumps, resolved = [active], True
    while resolved and not active.isEmpty():
        ends = heights.select(F.col("id").alias("ptr"), "top", "hops", F.lit(None).cast("long").alias("next"), F.col("first").alias("_first"),
                              F.col("last").alias("_last")).unionByName(
            active.select(F.col("id").alias("ptr"), F.lit(None).cast("long").alias("top"), F.lit(1 << (len(jumps) - 1)).alias("hops"),
                          F.col("ptr").alias("next"), F.col("first").alias("_first"), F.col("last").alias("_last")))
        step = _cut(active.join(ends, "ptr").where("first <= _last and _first <= last").select(
            "id", "top", (F.col("hops") + (1 << (len(jumps) - 1))).alias("hops"), "next",
            F.greatest("first", "_first").alias("first"), F.least("last", "_last").alias("last")))
        done = step.where("top is not null").drop("next")
        resolved = not done.isEmpty()
        heights = heights.unionByName(done)
        active = step.where("top is null").select("id", F.col("next").alias("ptr"), "first", "last")
        jumps.append(active)

    end = lambda name: heights.select(F.col("id").alias(f"{name}_id"), F.col("top").alias(f"{name}_top"), F.col("hops").alias(f"{name}_hops"),
                                      F.col("first").alias(f"{name}_first"), F.col("last").alias(f"{name}_last"))
    walks = _cut(pairs.join(end("from"), "from_id").where(at("moment", "from_")).join(end("to"), "to_id").where(at("moment", "to_"))
                 .where("from_top = to_top and from_hops >= to_hops")
                 .select("from_id", "to_id", "moment", (F.col("from_hops") - F.col("to_hops")).alias("levels"), F.col("from_id").alias("at")))
    moving = walks.limit(0)
    # The longest jumps come first, so that a pair is only carried along from its own longest one on.
    for k in reversed(range((walks.agg(F.max("levels")).first()[0] or 0).bit_length())):
        here = moving.unionByName(walks.where(F.col("levels").between(1 << k, (2 << k) - 1)))
        jumping = F.col("levels").bitwiseAND(F.lit(1 << k)) != 0
        moved = (here.where(jumping).join(jumps[k].withColumnRenamed("id", "at"), "at").where(at("moment", ""))
                 .select("from_id", "to_id", "moment", "levels", F.col("ptr").alias("at")))
        moving = _cut(moved.unionByName(here.where(~jumping)))
    found = moving.unionByName(walks.where("levels = 0")).where("at = to_id").drop("at")
    if active.isEmpty():
        return found

    # Whoever is on or below a loop has only such parents.
    looped = active.select("id", F.col("first").alias("_first"), F.col("last").alias("_last"))
    node = lambda column: F.col(column) * moments + F.col("moment")
    links = _cut(spans.join(looped, "id").where("first <= _last and _first <= last").select(
        "id", "parent", F.explode(F.sequence(F.greatest("first", "_first"), F.least("last", "_last"))).alias("moment")).select(
        node("id").alias("id"), node("parent").alias("parent")))
    around = pairs.join(looped.withColumnRenamed("id", "from_id"), "from_id").where(at("moment", "_")).select(
        "from_id", "to_id", "moment")
    levels = levels_between(around.select(node("from_id").alias("from_id"), node("to_id").alias("to_id")), links)
    return found.unionByName(levels.where("levels is not null").select(
        F.expr(f"from_id div {moments}").alias("from_id"), F.expr(f"to_id div {moments}").alias("to_id"),
        F.pmod("from_id", F.lit(moments)).cast("int").alias("moment"), "levels"))


def upline_cycles(members: DataFrame) -> DataFrame:
    """Members on a cycle of placement parents, with the cycle's smallest member and length."""
    return cycles_from_links(parent_links(members, "upline_id"))


def placement_path(members: DataFrame) -> DataFrame:
    """Every member's placement ancestors, nearest first; NULL on or above a cycle."""
    resolved, _ = resolve_chains(parent_links(members, "upline_id"), with_path=True)
    return (members.select("member_id")
            .join(resolved.select(F.col("id").alias("member_id"), "path"), "member_id", "left")
            .select("member_id", "path", F.size("path").cast("int").alias("depth"))
            .withColumn("depth", F.when(F.col("path").isNotNull(), F.col("depth"))))


def sponsor_lineage(members: DataFrame) -> DataFrame:
    """Recruiting hops from every member to the top of its sponsor line, and who stands there."""
    resolved, _ = resolve_chains(parent_links(members, "sponsor_id"))
    return (members.select("member_id")
            .join(resolved.select(F.col("id").alias("member_id"), F.col("hops").cast("int").alias("hops"),
                                  F.col("top").alias("top_id")), "member_id", "left"))


def sponsor_downline_totals(members: DataFrame) -> DataFrame:
    """Per sponsor: members recruited directly or through its line, live ones, and direct ones.

    Members on a cycle are left out, and whoever they recruited starts a line of its own.  Subtree
    counts come from :func:`subtree_tour`, in at most ``O(members * log(depth))`` work however deep the
    lines run.
    """
    live = members.select(F.col("member_id").alias("id"),
                          F.coalesce((F.col("terminated") == 0).cast("long"), F.lit(0)).alias("live"))
    links = _cut(parent_links(members, "sponsor_id").join(live, "id"))
    tour = _cut(subtree_tour(links, weights=["live"]))
    # Only members on or below a cycle are missing from the tour.
    looped = _cut(links.join(tour, "id", "left_anti"))
    if not looped.isEmpty():
        cyclic = cycles_from_links(looped.select("id", "parent")).select(F.col("member_id").alias("on_cycle"))
        links = links.join(cyclic, links["id"] == cyclic["on_cycle"], "left_anti").join(
            cyclic, F.col("parent") == F.col("on_cycle"), "left").withColumn(
            "parent", F.when(F.col("on_cycle").isNull(), F.col("parent"))).drop("on_cycle")
        below = links.join(looped.select("id"), "id", "left_semi")
        tour = tour.unionByName(subtree_tour(below, weights=["live"]))
    direct = links.where(F.col("parent").isNotNull()).groupBy(F.col("parent").alias("id")).agg(
        F.count("*").alias("direct"))
    out = tour.where("size > 1").join(live, "id").join(direct, "id")
    return out.select(F.col("id").alias("member_id"), (F.col("size") - 1).alias("total"),
                      (F.col("sum_live") - F.col("live")).alias("live"), "direct")


def _subtree_sums(nodes: DataFrame, sums: list[str]) -> tuple[DataFrame, DataFrame]:
    """Per node, each of ``sums`` added up over its subtree, and apart from that the ``id`` of nodes on or below a cycle.

    In round ``k`` every node hands what it has gathered from fewer than ``2^k`` levels below to the node
    ``2^k`` links up.  Only nodes with so many links above them take part, so most leave after a few rounds.
    The sums of nodes on or below a cycle mean nothing.
    """
    active = _cut(nodes.where(F.col("parent").isNotNull()).select("id", F.col("parent").alias("ptr"), *sums), merge=False)
    handed = [nodes.select("id", *sums)]
    remaining = active.count()
    while remaining:
        up = active.select(F.col("ptr").alias("id"), *sums)
        handed.append(up)
        gained = up.groupBy("id").agg(*[F.sum(c).alias(f"_{c}") for c in sums])
        further = active.select(F.col("id").alias("ptr"), F.col("ptr").alias("_next"))
        active = _cut(active.join(further, "ptr").join(gained, "id", "left").select(
            "id", F.col("_next").alias("ptr"), *[(F.col(c) + F.coalesce(f"_{c}", F.lit(0))).alias(c) for c in sums]), merge=False)
        left = active.count()
        if left == remaining:
            break
        remaining = left
    return _gathered(*handed).groupBy("id").agg(*[F.sum(c).alias(c) for c in sums]), active.select("id")


def _with_sizes_before(nodes: DataFrame) -> DataFrame:
    """Add ``before``: the ``size`` of all siblings with a smaller id, added up.  Roots are siblings of each other.

    Siblings are range-partitioned on ``(parent, id)``; each partition adds up
    its own and the sums of earlier partitions are carried over, so a parent
    with millions of children is never one window.
    """
    parts = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = _cut(nodes.withColumn("_under", F.coalesce("parent", F.lit(_FOREST))).repartitionByRange(parts, "_under", "id")
                  .withColumn("_part", F.spark_partition_id()))
    earlier = lambda window: window.rowsBetween(Window.unboundedPreceding, -1)
    local = F.sum("size").over(earlier(Window.partitionBy("_part", "_under").orderBy("id")))
    carry = F.sum("_sum").over(earlier(Window.partitionBy("_under").orderBy("_part")))
    carried = ranged.groupBy("_part", "_under").agg(F.sum("size").alias("_sum")).withColumn("_carry", carry).drop("_sum")
    return (ranged.withColumn("_local", local).join(carried, ["_part", "_under"])
            .withColumn("before", F.coalesce("_local", F.lit(0)) + F.coalesce("_carry", F.lit(0)))
            .drop("_part", "_under", "_local", "_carry"))


# Stands for the parent of all roots.
_FOREST = -(2 ** 63)


def subtree_tour(forest: DataFrame, weights: list[str] = ()) -> DataFrame:
    """Pre-order position, subtree size, depth and subtree weight sums of every node of a forest.

    ``forest`` has ``id``, ``parent`` (NULL for a root) and the ``weights`` columns.
    Nodes on or below a cycle get no row.  The others get ``pre`` (1-based pre-order number), ``size``, ``depth``
    and ``sum_<w>`` over their subtree.  A node comes right after its parent and the subtrees of its earlier
    siblings, so ``pre`` is a sum over the way up.  Sizes and positions take ``log2(depth)`` rounds each.
    """
    sums = ["size", *[f"sum_{w}" for w in weights]]
    nodes = _cut(forest.select("id", "parent", F.lit(1).cast("long").alias("size"),
                               *[F.coalesce(F.col(w).cast("long"), F.lit(0)).alias(f"sum_{w}") for w in weights]))
    totals, looped = _subtree_sums(nodes, sums)
    sized = _cut(nodes.select("id", "parent").join(looped, "id", "left_anti").join(totals, "id"))
    steps = _with_sizes_before(sized.select("id", "parent", "size")).select("id", "parent", (F.col("before") + 1).alias("pre"))
    placed, _ = resolve_chains(_cut(steps), total="pre")
    return placed.join(sized, "id").select("id", "pre", "size", F.col("hops").alias("depth"), *sums[1:])


def nested_set_numbering(members: DataFrame) -> DataFrame:
    """Dense pre-order nested-set coordinates recomputed from the placement parents alone.

    Members on or below a cycle get no row.  The forest is numbered by
    :func:`subtree_tour`: at most ``O(members * log(depth))`` work and
    no materialised ancestor paths, however deep the chains.  Siblings, and
    roots, are visited in member-id order.
    """
    tour = subtree_tour(parent_links(members, "upline_id"))
    return tour.select(F.col("id").alias("member_id"), F.col("pre").cast("long").alias("tree_lo"),
                       (F.col("pre") + F.col("size") - 1).cast("long").alias("tree_hi"),
                       F.col("depth").alias("tree_depth"), F.col("size").cast("long").alias("size"))
