"""A 12-member network built for the tests.

```
1 ─┬─ 2 ─┬─ 4 ─┬─ 6 (terminated) ── 8 ── 9
   │     │     └─ 7
   │     └─ 5
   └─ 3 ── 10                 unplaced: 11, 12
```
"""

import datetime as dt
from decimal import Decimal

from downline import schemas

# member_id, upline_id, sponsor_id, tree_lo, tree_hi, tree_depth, level, prev_level,
# personal_sales, group_id, terminated, period
ROWS = [
    (1, 0, 0, 1, 10, 0, 5, 5, 0, 1, 0, 202201),
    (2, 1, 1, 2, 8, 1, 3, 3, 100, 2, 0, 202201),
    (3, 1, 1, 9, 10, 1, 1, 1, 0, 3, 0, 202201),
    (4, 2, 2, 3, 7, 2, 2, 2, 50, 2, 0, 202201),
    (5, 2, 2, 8, 8, 2, 2, 3, -20, 2, 0, 202201),
    (6, 4, 4, 4, 6, 3, 2, 4, 30, 2, 1, 202206),
    (7, 4, 2, 7, 7, 3, 1, None, None, 2, 0, 202201),
    (8, 6, 6, 5, 6, 4, 2, 2, 40, 2, 0, 202201),
    (9, 8, 8, 6, 6, 5, 2, 0, 10, 2, 0, 202206),
    (10, 3, 0, 10, 10, 2, 0, 0, 25, 3, 0, 202206),
    (11, 3, 3, 0, 0, 0, 0, 2, 5, 3, 0, 202206),
    (12, 3, 3, 0, 0, 0, 0, 0, 0, 3, 0, 202206),
]


def members(spark):
    out = []
    zero = Decimal("0.00")
    for (mid, up, sp, lo, hi, depth, level, prev, sales, group, term, period) in ROWS:
        out.append((mid, up, sp, lo, hi, lo, depth, level, prev, 0,
                    None if sales is None else Decimal(sales).quantize(Decimal("0.01")),
                    zero, zero, zero, group, 0, zero, term,
                    None if mid == 12 else dt.date(2022, 1, 1), period))
    return spark.createDataFrame(out, schemas.MEMBERS)


def performance(spark):
    from pyspark.sql import functions as F
    from downline.operators.metrics import member_base
    base = member_base(members(spark))
    cur = base.select(*base.columns, F.lit(0).cast("long").alias("qualified_leaders"),
                      F.lit(0).cast("long").alias("active_recruits"),
                      F.lit(0).cast("decimal(18,2)").alias("recruit_sales"), F.lit(1).alias("state"))
    retired = cur.where("member_id = 3").withColumn("prev_level", F.lit(2)).withColumn("state", F.lit(2))
    return cur.unionByName(retired)
