"""The history of placements: who stood where, at what paid level, at any past moment.

Each change gives a member's full state from ``changed_at`` on.  Changes may be recorded late
and more than once; of several with the same ``changed_at`` the one with the largest
``change_id`` counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from downline.operators.hierarchy import family_pairs
from downline.operators.links import levels_over_time, parent_links, subtree_tour
from downline.operators.payouts import generation_lines, generation_status
from downline.sources import storage_root

_STATE = ["upline_id", "paid_level", "terminated"]


def latest_changes(changes: DataFrame) -> DataFrame:
    """Each member's last change, whole: a NULL in it is not filled from older changes."""
    columns = [c for c in changes.columns if c != "member_id"]
    last = F.max_by(F.struct(*columns), F.struct("changed_at", "change_id"))
    return changes.groupBy("member_id").agg(last.alias("_last")).select("member_id", *[f"_last.{c}" for c in columns])


def placement_spans(changes: DataFrame, state: list[str] = _STATE) -> DataFrame:
    """Periods without a change of ``state`` per member, from ``valid_from`` up to but not including ``valid_to``.

    Neighbouring spans differ; ``valid_to`` is NULL for a member's last one.
    """
    counted = changes.groupBy("member_id", "changed_at").agg(F.max_by(F.struct(*state), "change_id").alias("_state"))
    by_time = Window.partitionBy("member_id").orderBy("changed_at")
    before = F.lag("_state").over(by_time)
    begins = counted.withColumn("_new", before.isNull() | ~F.col("_state").eqNullSafe(before)).where("_new")
    return begins.select("member_id", *[f"_state.{c}" for c in state], F.col("changed_at").alias("valid_from"),
                         F.lead("changed_at").over(by_time).alias("valid_to"))


def _day_after(day: dt.date) -> dt.datetime:
    return dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)


def end_of_period(calendar: DataFrame, period: int) -> dt.datetime:
    """00:00 UTC of the day after ``period`` ends."""
    row = calendar.where(F.col("period") == period).select("end_date").first()
    if row is None:
        raise ValueError(f"period {period} is not in the calendar")
    return _day_after(row["end_date"])


def family_as_of(changes: DataFrame, until: dt.datetime, root_id: int = 1) -> DataFrame:
    """Family pairs as they stood just before ``until``, from parent links and paid levels alone.

    Terminated members and the root link others but are in no pair, nor is anyone on or below a
    loop of parents.  The forest is numbered anew (:func:`downline.operators.links.subtree_tour`),
    so the rule of :func:`downline.operators.hierarchy.family_pairs` applies to past trees too.
    """
    then = latest_changes(changes.where(F.col("changed_at") < F.lit(until)))
    storage_root(changes.sparkSession)
    then = then.checkpoint()
    placed = subtree_tour(parent_links(then, "upline_id")).select(
        F.col("id").alias("member_id"), F.col("pre").alias("tree_lo"), F.col("pre").alias("tree_pos"),
        (F.col("pre") + F.col("size") - 1).alias("tree_hi"))
    nodes = placed.join(then.where((F.col("terminated") == 0) & (F.col("member_id") != root_id))
                        .select("member_id", F.col("paid_level").alias("prev_level")), "member_id")
    return family_pairs(nodes.checkpoint())


def _upline_spans(changes: DataFrame, ends: list[dt.datetime]) -> DataFrame:
    """``(id, parent, first, last)``: each member's upline at the moments ``ends[first]`` to ``ends[last]``, NULL for none."""
    moments = F.array(*[F.lit(end) for end in ends])
    passed = lambda time: F.size(F.filter(moments, lambda end: end <= F.col(time)))
    spans = placement_spans(changes, ["upline_id"]).select(
        "member_id", F.when(F.col("upline_id") != 0, F.col("upline_id")).alias("upline_id"), passed("valid_from").alias("first"),
        (F.when(F.col("valid_to").isNull(), len(ends)).otherwise(passed("valid_to")) - 1).alias("last")).where("first <= last")
    storage_root(changes.sparkSession)
    spans = spans.checkpoint()
    # An upline that comes into being later is none until then.
    since = spans.groupBy(F.col("member_id").alias("upline_id")).agg(F.min("first").alias("_since"))
    known = F.coalesce("_since", F.lit(len(ends)))
    part = lambda parent, first, last: F.struct(parent.cast("long").alias("parent"), first.alias("first"), last.alias("last"))
    parts = F.array(part(F.lit(None), F.col("first"), F.least(F.col("last"), known - 1)),
                    part(F.col("upline_id"), F.greatest(F.col("first"), known), F.col("last")))
    return (spans.join(since, "upline_id", "left").select(F.col("member_id").alias("id"), F.explode(parts).alias("_part"))
            .select("id", "_part.*").where("first <= last"))


def payout_history_audit(payouts: DataFrame, changes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per generation payout: the levels from source up to payee when its period closed, against those paid.

    The trees of all periods are followed at once (:func:`downline.operators.links.levels_over_time`).
    """
    lines = generation_lines(payouts).select("line_id", "period", "payee_id", "source_id", "generation")
    # One row for each period that was paid.
    closed = (calendar.join(lines.select("period").distinct(), "period", "left_semi").select("period", "end_date")
              .orderBy("end_date").collect())
    if not closed:
        return lines.limit(0).select("line_id", "generation", F.lit(None).cast("int").alias("levels"), F.lit("").alias("status"))
    numbers = F.create_map(*[F.lit(x) for i, row in enumerate(closed) for x in (row["period"], i)])
    spans = _upline_spans(changes, [_day_after(row["end_date"]) for row in closed]).checkpoint()
    lines = lines.select("line_id", "generation", F.col("source_id").alias("from_id"), F.col("payee_id").alias("to_id"),
                         numbers[F.col("period")].alias("moment")).where("moment is not null")
    levels = levels_over_time(lines.select("from_id", "to_id", "moment").distinct(), spans, len(closed))
    return lines.join(levels, ["from_id", "to_id", "moment"], "left").select(
        "line_id", "generation", F.col("levels").cast("int").alias("levels"), generation_status(F.col("levels")).alias("status"))


def number_rows(rows: DataFrame, column: str, first: int | Column) -> DataFrame:
    """Add ``column``: ``first``, ``first + 1``, ... in no particular order, without bringing the rows together.

    Each task counts its own rows; only one number for each task is summed up.
    """
    storage_root(rows.sparkSession)
    placed = rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id().bitwiseAND(
        F.lit((1 << 33) - 1))}).checkpoint()
    sizes = placed.groupBy("_part").agg(F.count("*").alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("_part", F.coalesce(before, F.lit(0)).alias("_before"))
    return (placed.join(F.broadcast(starts), "_part")
            .withColumn(column, F.lit(first) + F.col("_before") + F.col("_row")).drop("_part", "_row", "_before"))


def missing_changes(members: DataFrame, changes: DataFrame, run_time: dt.datetime) -> DataFrame:
    """The changes that bring the history up to the member master at ``run_time``.

    Placed members whose state differs from the recorded one get a change with their present state;
    members that were deleted get one that terminates them.  Once these are appended, nothing is missing.
    """
    recorded = latest_changes(changes.where(F.col("changed_at") <= F.lit(run_time))).select(
        "member_id", F.struct(*_STATE).alias("recorded"))
    master = members.select("member_id", "tree_hi", F.struct(
        F.col("upline_id"), F.col("prev_level").alias("paid_level"), F.col("terminated")).alias("present"))
    both = master.join(recorded, "member_id", "full_outer")
    moved = (F.col("tree_hi") > 0) & ~F.col("present").eqNullSafe(F.col("recorded"))
    gone = F.col("present").isNull() & ~F.col("recorded.terminated").eqNullSafe(F.lit(1))
    ended = F.struct("recorded.upline_id", "recorded.paid_level", F.lit(1).alias("terminated"))
    new = (both.withColumn("_new", F.when(gone, ended).when(moved, F.col("present"))).where("_new is not null")
           .select("member_id", *[f"_new.{c}" for c in _STATE], F.lit(run_time).alias("changed_at")))
    last = changes.agg(F.max("change_id")).first()[0] or 0
    return number_rows(new, "change_id", last + 1).select("change_id", "member_id", *_STATE, "changed_at")
