"""Joins that keep frequent keys out of single tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in so many rows is frequent; there are fewer such keys than this.
_SHARE = 1000


def join_counted(rows: DataFrame, counted: DataFrame, on: list[str], count: str) -> DataFrame:
    """Inner join of ``rows`` with ``counted``, which has one row per key and the key's number of ``rows``.

    The few frequent keys are broadcast, so their rows never meet in one task; all
    others are shuffled.  ``counted`` is read twice, so it should be a written table.
    """
    total = counted.agg(F.sum(count)).first()[0] or 0
    frequent = F.broadcast(counted.filter(F.col(count) > total / _SHARE))
    rare = counted.filter(F.col(count) <= total / _SHARE)
    return (rows.join(frequent, on)
            .unionByName(rows.join(frequent.select(*on), on, "left_anti").join(rare, on)))
