"""Small column expressions used across the library."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payout codes of the three generation payouts and the generation each pays.
GENERATION_CODES = {"POUT1": 1, "POUT2": 2, "POUT3": 3}
# Every payout code the ledger may carry.
KNOWN_CODES = ["POUT1", "POUT2", "POUT3", "BONUS_START", "ADJ", "REFUND", "CAR_BONUS"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def age_state(state: str | Column = "state") -> Column:
    """Snapshot ageing: states of 1 or more move one older, anything else becomes current."""
    s = _col(state)
    return F.when(s >= 1, s + 1).otherwise(F.lit(1))


def publish_state(state: str | Column = "state") -> Column:
    """Publishing a staged snapshot: current (1) retires to 2, staged (0) becomes current."""
    s = _col(state)
    return F.when(s == 1, F.lit(2)).when(s == 0, F.lit(1)).otherwise(s)


def generation_of_code(code: str | Column = "code", default: int | None = None) -> Column:
    """Generation (1..3) paid by a payout code, matched byte-exactly; ``default`` otherwise."""
    c = _col(code)
    expr = None
    for name, gen in GENERATION_CODES.items():
        expr = (F.when(c == name, F.lit(gen)) if expr is None
                else expr.when(c == name, F.lit(gen)))
    return expr.otherwise(F.lit(default).cast("int"))


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def null_safe_equal(left: list[Column], right: list[Column]) -> Column:
    """Column-wise ``<=>`` of two equally long column lists, all of them."""
    return reduce(lambda acc, pair: acc & pair[0].eqNullSafe(pair[1]),
                  zip(left[1:], right[1:]), left[0].eqNullSafe(right[0]))
