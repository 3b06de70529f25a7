"""Streams processed over several batches and two runs equal the batch results."""

import datetime as dt
import tempfile

from downline import schemas
from downline.operators import membership
from downline.streaming import jobs as streams


def _ts(day):
    return dt.datetime(2023, 1, day, 12, 0, tzinfo=dt.timezone.utc)


# Made-up sales rows; the third file repeats rows of the first and brings a late row.
FILES = [
    [(202301, 1, 10, _ts(1)), (202301, 2, 10, _ts(1)), (202301, 2, 10, _ts(1))],
    [(202302, 1, 10, _ts(20)), (202302, 3, None, _ts(20))],
    [(202301, 1, 10, _ts(1)), (202301, 4, 11, _ts(25)), (202302, 3, None, _ts(20))],
]


def _write(spark, folder, index):
    spark.createDataFrame(FILES[index], schemas.SALES_HISTORY).coalesce(1).write.parquet(
        f"{folder}/part{index}")


def test_sales_stream_resumes_and_drops_repeats(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")
    for i in range(2):
        _write(spark, src, i)
    # The stream source reads a folder of files; each subfolder write adds one file.
    glob = f"{src}/part*"
    first = streams.run_sales_history_load(spark, glob, work, files_per_batch=1)
    assert first.count() == 4
    _write(spark, src, 2)
    again = streams.run_sales_history_load(spark, glob, work, files_per_batch=1)
    rows = sorted((tuple(r) for r in again.collect()), key=str)
    want = sorted(((p, m, g, t.replace(tzinfo=None)) for p, m, g, t in set(r for f in FILES for r in f)), key=str)
    assert rows == want


def test_latest_groups_and_activity_over_batches(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    for i in range(3):
        _write(spark, src, i)
    glob = f"{src}/part*"
    latest = streams.run_latest_groups(spark, glob, tempfile.mkdtemp(prefix="w-"), files_per_batch=1)
    all_rows = spark.createDataFrame([r for f in FILES for r in f], schemas.SALES_HISTORY)
    expect = sorted(map(tuple, membership.latest_period_groups(all_rows).collect()), key=str)
    assert sorted(map(tuple, latest.collect()), key=str) == expect
    active = {r.period: tuple(r) for r in streams.run_active_members(
        spark, glob, tempfile.mkdtemp(prefix="w-"), files_per_batch=1).collect()}
    # 202301: members 1, 2, 4; groups 10, 11; 5 rows; one row loaded 24 days after the first.
    assert active[202301] == (202301, 3, 2, 5, 0)
    assert active[202302] == (202302, 2, 1, 3, 0)


def test_repeat_flags_when_the_original_arrives_last(spark):
    from decimal import Decimal
    src = tempfile.mkdtemp(prefix="stream-src-")
    amount = Decimal("5.00")
    # Made-up payout lines: line 7 repeats line 9 in the first file; line 3, the original, comes later.
    batches = [[(9, 202301, "POUT1", 1, 2, amount), (7, 202301, "POUT1", 1, 2, amount),
                (8, 202301, "POUT2", 1, 2, None)],
               [(3, 202301, "POUT1", 1, 2, amount), (4, 202301, "POUT2", 1, 2, None)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame([r + (_ts(3), None) for r in rows], schemas.PAYOUTS).coalesce(1) \
            .write.parquet(f"{src}/part{i}")
    flags = streams.run_payout_repeat_flags(spark, f"{src}/part*", tempfile.mkdtemp(prefix="w-"),
                                            files_per_batch=1)
    assert sorted(tuple(r) for r in flags.collect()) == [(7, 3), (8, 4), (9, 3)]
