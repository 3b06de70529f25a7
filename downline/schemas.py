"""Declared schemas of every table the library reads or writes."""

from pyspark.sql import types as T

_L, _I, _S = T.LongType(), T.IntegerType(), T.StringType()
_D = T.DecimalType(18, 2)

# The 17 member columns shared by the member master and the performance table.
MEMBER_FIELDS = [
    ("member_id", _L), ("upline_id", _L), ("sponsor_id", _L),
    ("tree_lo", _L), ("tree_hi", _L), ("tree_pos", _L), ("tree_depth", _I),
    ("level", _I), ("prev_level", _I), ("prev_level_2", _I),
    ("personal_sales", _D), ("group_sales", _D), ("downline_sales", _D),
    ("balance", _D), ("group_id", _L), ("region_id", _L), ("points_balance", _D),
]
MEMBER_COLUMNS = [name for name, _ in MEMBER_FIELDS]
METRIC_FIELDS = [("qualified_leaders", _L), ("active_recruits", _L), ("recruit_sales", _D)]


def _struct(fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


MEMBERS = _struct(MEMBER_FIELDS + [("terminated", _I), ("joined_at", T.DateType()), ("period", _I)])
PERFORMANCE = _struct(MEMBER_FIELDS + METRIC_FIELDS + [("state", _I)])
CALENDAR = _struct([("period", _I), ("start_date", T.DateType()), ("end_date", T.DateType()),
                    ("week_count", _I), ("process_gap_days", _I)])
SALES_HISTORY = _struct([("period", _I), ("member_id", _L), ("group_id", _L),
                         ("loaded_at", T.TimestampType())])
PAYOUTS = _struct([("line_id", _L), ("period", _I), ("code", _S), ("payee_id", _L),
                   ("source_id", _L), ("amount", _D), ("posted_at", T.TimestampType()),
                   ("concept", _S)])
FAMILY = _struct([("member_id", _L), ("child_id", _L), ("state", _I)])
GROUP_MEMBERS = FAMILY
RECRUITS = _struct([("member_id", _L), ("child_id", _L), ("prev_level", _I),
                    ("upline_id", _L), ("state", _I)])
DESCENDANTS = _struct([("member_id", _L), ("child_id", _L), ("generation", _I), ("state", _I)])
PLACEMENT_CHANGES = _struct([("change_id", _L), ("member_id", _L), ("upline_id", _L), ("paid_level", _I),
                             ("terminated", _I), ("changed_at", T.TimestampType())])

TABLES = {
    "members": MEMBERS,
    "performance": PERFORMANCE,
    "calendar": CALENDAR,
    "sales_history": SALES_HISTORY,
    "payouts": PAYOUTS,
    "family": FAMILY,
    "group_members": GROUP_MEMBERS,
    "recruits": RECRUITS,
    "descendants": DESCENDANTS,
    "placement_changes": PLACEMENT_CHANGES,
}

# Snapshot tables and the columns that identify one of their rows.
SNAPSHOT_KEYS = {
    "performance": ["member_id"],
    "family": ["member_id", "child_id"],
    "descendants": ["member_id", "child_id"],
    "recruits": ["member_id", "child_id"],
    "group_members": ["member_id", "child_id"],
}
