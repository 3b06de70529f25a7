"""Range joins and range aggregates over nested-set positions.

Spark has no range join: a join on ``lo <= pos <= hi`` alone becomes a nested
loop.  Here both sides are mapped onto aligned power-of-two blocks of the
position line.  An interval ``[lo, hi]`` is split into its canonical cover, the
at most two blocks per level that a segment tree would visit; a position
belongs to exactly one block on every level.  A position lies in the interval
exactly when one of the interval's cover blocks is one of the position's
blocks, and then in exactly one of them.  The range join thus becomes an
equi-join on ``(level, block)`` that yields every matching pair once, with no
residual filter and no wasted comparisons, however sparse the numbering is.

Work is ``O((ancestors + descendants) * levels + output)``, with ``levels``
the bit length of the largest position.  Range *aggregates* (counts and sums
over an interval) pre-aggregate the descendant side per block first, so they
never materialise the pairs at all.

A block of the upper levels may hold a large share of all members, and position
0 is shared by every unplaced member.  Such blocks are salted: their members are
spread over ``salts`` sub-keys, and each cover block is replicated to all of them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

_K, _B, _SALT, _DEP = "_lvl", "_blk", "_salt", "_dep"

# Blocks of so many upper levels are salted: each may hold 1/64 of the positions or more.
_UPPER = 6


def _shr(x: Column, k: Column) -> Column:
    """Arithmetic right shift by a column amount (floor division by ``2^k``)."""
    return F.call_function("shiftright", x, k)


def levels_for(*frames_and_cols: tuple[DataFrame, list[str]]) -> int:
    """Number of block levels needed for the largest absolute coordinate in the inputs.

    One small aggregation job per input.
    """
    biggest = 0
    for df, cols in frames_and_cols:
        mags = [F.abs(F.col(c)) for c in cols]
        row = df.agg(F.max(F.greatest(*mags) if len(mags) > 1 else mags[0]).alias("m")).first()
        if row is not None and row["m"] is not None:
            biggest = max(biggest, int(row["m"]))
    return max(biggest + 1, 1).bit_length() + 2


def levels_of_intervals(rows: DataFrame, lo: str, hi: str) -> int:
    """Number of block levels that cover the longest interval: no cover uses a higher one."""
    longest = rows.agg(F.max(F.col(hi) - F.col(lo) + 1)).first()[0]
    return max(int(longest or 1), 1).bit_length()


def _crowded(levels: int) -> Column:
    """Blocks that may hold a large share of all positions: those of the upper levels, and position 0."""
    return (F.col(_K) >= levels - _UPPER) | (F.col(_B) == 0)


def _ancestor_blocks(anc: DataFrame, lo: Column, hi: Column, levels: int, salts: int,
                     band: tuple[Column, int, int] | None) -> DataFrame:
    """Rows ``(anc..., _lvl, _blk)``: the canonical dyadic cover of each ``[lo, hi]``.

    At level ``k`` the part still to cover is ``[ceil(lo / 2^k), floor((hi + 1) / 2^k))``;
    its odd left end and odd right end are cover blocks.  Levels past the
    point where nothing is left are dropped before the blocks are formed.
    """
    k = F.col(_K)
    left, right = F.col("_left"), F.col("_right")
    odd = lambda c: c.bitwiseAND(F.lit(1)) == 1
    blocks = (anc.where(lo.isNotNull() & hi.isNotNull() & (lo <= hi))
              .withColumn(_K, F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
              .withColumn("_left", -_shr(-lo, k))
              .withColumn("_right", _shr(hi + 1, k))
              .where(left < right)
              .withColumn(_B, F.explode(F.array(
                  F.when(odd(left), left),
                  F.when(odd(right) & (left + left.bitwiseAND(F.lit(1)) < right), right - 1))))
              .where(F.col(_B).isNotNull())
              .drop("_left", "_right"))
    if salts > 1:
        blocks = blocks.withColumn(
            _SALT, F.explode(F.when(_crowded(levels), F.sequence(F.lit(0), F.lit(salts - 1)))
                             .otherwise(F.array(F.lit(0)))))
    if band is not None:
        depth, low, high = band
        blocks = blocks.where(depth.isNotNull()).withColumn(
            _DEP, F.explode(F.sequence(depth + low, depth + high)))
    return blocks


def _descendant_blocks(desc: DataFrame, pos: Column, levels: int, salts: int,
                       band_depth: Column | None) -> DataFrame:
    blocks = (desc.where(pos.isNotNull())
              .withColumn(_K, F.explode(F.sequence(F.lit(0), F.lit(levels - 1))))
              .withColumn(_B, _shr(pos, F.col(_K))))
    if salts > 1:
        blocks = blocks.withColumn(
            _SALT, F.when(_crowded(levels), F.pmod(F.xxhash64(*[F.col(c) for c in desc.columns]),
                                           F.lit(salts)))
            .otherwise(F.lit(0)).cast("int"))
    if band_depth is not None:
        blocks = blocks.where(band_depth.isNotNull()).withColumn(_DEP, band_depth)
    return blocks


def range_join(anc: DataFrame, desc: DataFrame, *, lo: str, hi: str, pos: str, levels: int,
               band: tuple[str, str, int, int] | None = None, salts: int = 16) -> DataFrame:
    """All row pairs with ``anc.lo <= desc.pos <= anc.hi``, each exactly once.

    ``anc`` and ``desc`` must have disjoint column names; the result carries
    the columns of both.  ``band = (anc_depth, desc_depth, low, high)`` adds
    ``low <= desc_depth - anc_depth <= high`` to the join key.  NULL
    coordinates never match.
    """
    band_anc = (F.col(band[0]), band[2], band[3]) if band else None
    a = _ancestor_blocks(anc, F.col(lo), F.col(hi), levels, salts, band_anc)
    d = _descendant_blocks(desc, F.col(pos), levels, salts, F.col(band[1]) if band else None)
    keys = [_K, _B] + ([_SALT] if salts > 1 else []) + ([_DEP] if band else [])
    # Both sides are exploded, which Spark's size estimates do not account for, so neither is
    # broadcast on an estimate: the pairs are found by a shuffle join on the block keys.
    return a.join(d.hint("merge"), keys, "inner").drop(*keys)


def range_sums(anc: DataFrame, desc: DataFrame, *, key: str, lo: str, hi: str, pos: str,
               values: dict[str, Column], levels: int,
               band: tuple[str, str, int, int] | None = None, combine: Callable = F.sum) -> DataFrame:
    """Per ``anc[key]``, sums of ``values`` over the desc rows inside its interval.

    ``combine`` may be another aggregate of which parts can be combined again, such as ``F.min``.

    ``values`` maps output names to summable desc expressions (use
    ``F.lit(1)`` for a count).  Desc rows are first aggregated per block, so
    the work does not depend on how many pairs the intervals contain.
    Ancestors with no desc row in range get no output row.
    """
    band_anc = (F.col(band[0]), band[2], band[3]) if band else None
    keys = [_K, _B] + ([_DEP] if band else [])
    d = (_descendant_blocks(desc.select(pos, *([band[1]] if band else []),
                                        *[v.alias(n) for n, v in values.items()]),
                            F.col(pos), levels, 1, F.col(band[1]) if band else None)
         .groupBy(*keys).agg(*[combine(n).alias(n) for n in values]))
    a = _ancestor_blocks(anc.select(key, lo, hi, *([band[0]] if band else [])),
                         F.col(lo), F.col(hi), levels, 1, band_anc).select(key, *keys)
    return _gathered_by(key, a.join(d, keys, "inner")).agg(*[combine(n).alias(n) for n in values])


def _gathered_by(key: str, found: DataFrame) -> GroupedData:
    """Group the rows that a join on blocks ``found`` by ``key``, after bringing each key's rows together.

    A key has at most two blocks for each level, and most of them lie in different tasks.  So merging rows before
    the shuffle would save little, but hold all that a task finds in memory.
    """
    return found.repartition(key).groupBy(key)


def enclosing(nodes: DataFrame, *, key: str, lo: str, hi: str, pos: str, levels: int, salts: int = 16) -> DataFrame:
    """Per node whose position lies in another node's interval: the nearest such interval, and how many there are.

    Returns ``key``, ``around`` (the other node's key) with ``around_lo`` and ``around_hi``, and ``depth``.
    Nearest is the interval that starts last, then ends first, then has the smallest key.
    Each block keeps its nearest two intervals (one may be the node's own) and the number of
    all, so pairs of nodes are never built, however deep the intervals nest.  Keys must be unique.
    """
    covers = _ancestor_blocks(nodes.select(F.col(key).alias("_u"), F.col(lo).alias("_lo"), F.col(hi).alias("_hi")),
                              F.col("_lo"), F.col("_hi"), levels, 1, None)
    nearness = F.struct(F.col("_lo").alias("lo"), (-F.col("_hi")).alias("end"), (-F.col("_u")).alias("key"))
    place = F.row_number().over(Window.partitionBy(_K, _B).orderBy(F.desc("_near")))
    spread = F.when(_crowded(levels), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    blocks = (covers.select(_K, _B, nearness.alias("_near")).withColumn("_place", place).groupBy(_K, _B)
              .agg(F.count("*").alias("_n"), F.max("_near").alias("_first"),
                   F.max(F.when(F.col("_place") == 2, F.col("_near"))).alias("_second"))
              .withColumn(_SALT, F.explode(spread)))
    points = _descendant_blocks(nodes.select(F.col(key).alias("_p"), F.col(pos).alias("_pos"), F.col(pos).between(
        F.col(lo), F.col(hi)).alias("_own")), F.col("_pos"), levels, salts, None)
    own_first = F.col("_first.key") == -F.col("_p")
    around = blocks.join(points.hint("merge"), [_K, _B, _SALT]).select(
        "_p", F.when(own_first, F.col("_second")).otherwise(F.col("_first")).alias("_near"), "_n", "_own")
    found = (_gathered_by("_p", around)
             .agg(F.max("_near").alias("_near"),
                  (F.sum("_n") - F.max(F.coalesce(F.col("_own"), F.lit(False)).cast("int"))).alias("depth")))
    return found.where("depth > 0").select(F.col("_p").alias(key), (-F.col("_near.key")).alias("around"),
                                           F.col("_near.lo").alias("around_lo"), (-F.col("_near.end")).alias("around_hi"), "depth")


def within_any(rows: DataFrame, spans: DataFrame, *, key: str, pos: str, lo: str, hi: str, levels: int) -> DataFrame:
    """Distinct ``key`` of the ``rows`` whose position lies in at least one of the ``spans``."""
    blocks = _ancestor_blocks(spans.select(lo, hi).distinct(), F.col(lo), F.col(hi), levels, 1, None).select(_K, _B).distinct()
    return (_descendant_blocks(rows.select(key, pos), F.col(pos), levels, 1, None)
            .join(blocks, [_K, _B], "left_semi").select(key).distinct())


def _undominated(rows: DataFrame, by: list[str]) -> DataFrame:
    """Per ``by``, the ``(_start, _rank)`` that no other one of later or equal start and higher or equal rank beats."""
    earlier = (Window.partitionBy(*by).orderBy(F.desc("_start"), F.desc("_rank"))
               .rowsBetween(Window.unboundedPreceding, -1))
    return (rows.groupBy(*by, "_start", "_rank").agg(F.min("_first").alias("_first"), F.max("_last").alias("_last"))
            .withColumn("_beaten", F.max("_rank").over(earlier))
            .where(F.col("_beaten").isNull() | (F.col("_rank") > F.col("_beaten"))).drop("_beaten"))


def nearest_by_rank(anc: DataFrame, desc: DataFrame, *, key: str, lo: str, hi: str, rank: str, pos: str,
                    levels: int, salts: int = 16) -> DataFrame:
    """Per desc row and rank, the nearest interval around it that has this rank or a higher one.

    Returns the desc columns, ``key`` and ``rank`` of every interval that contains
    the desc row while no other one with the same or a later start and at least its rank
    does.  Each block keeps only such intervals, at most one per rank, so the pairs of
    a long chain of nested intervals are never built.  Desc rows must be distinct.
    """
    covers = _ancestor_blocks(anc.where(F.col(rank).isNotNull()).select(
        F.col(key).alias("_first"), F.col(key).alias("_last"), F.col(lo).alias("_start"), F.col(hi).alias("_end"),
        F.col(rank).alias("_rank")), F.col("_start"), F.col("_end"), levels, 1, None)
    spread = F.when(_crowded(levels), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0)))
    blocks = _undominated(covers, [_K, _B]).withColumn(_SALT, F.explode(spread))
    found = blocks.join(_descendant_blocks(desc, F.col(pos), levels, salts, None).hint("merge"), [_K, _B, _SALT])
    # Two intervals of one start and rank beat each other.
    return (_undominated(found, desc.columns).where(F.col("_first") == F.col("_last"))
            .select(*desc.columns, F.col("_first").alias(key), F.col("_rank").alias(rank)))
