"""The placement history: past families, spans, and bringing it up to the member master."""

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from downline import schemas
from downline.operators import history, links
from downline.plans import catalog
from downline.sources import PublishedTables, storage_root, new_version_path
from downline.streaming import jobs as streams


def _at(day, hour=0):
    return dt.datetime(2023, 1, day, hour, tzinfo=dt.timezone.utc)


def _changes(spark, rows):
    return spark.createDataFrame(rows, schemas.PLACEMENT_CHANGES)


# Made-up changes: late ones, two of one moment, a repeat, and a loop of parents (6 and 7, with 8 below).
ROWS = [
    (1, 1, 0, 5, 0, _at(1)), (2, 2, 1, 3, 0, _at(1)), (3, 3, 2, 1, 0, _at(2)), (4, 4, 3, None, 0, _at(2)),
    (5, 5, 4, 3, 0, _at(3)), (9, 4, 2, 2, 0, _at(5)), (6, 4, 3, 1, 0, _at(5)), (7, 6, 7, 0, 0, _at(2)),
    (8, 7, 6, 1, 0, _at(2)), (10, 8, 7, 0, 0, _at(2)), (11, 3, 2, 1, 0, _at(4)), (12, 3, 99, 1, 1, _at(9)), (13, 9, 3, 0, 0, _at(2)),
]


def test_past_families_follow_the_links_of_their_time(spark):
    changes = _changes(spark, ROWS)
    family = lambda day: sorted(tuple(r) for r in history.family_as_of(changes, _at(day)).collect())
    # 2 > 3 > 4, 9; member 4 has no level, so it cuts nobody and keeps everyone.
    assert family(3) == [(2, 3), (2, 4), (2, 9), (3, 4), (3, 9)]
    assert family(4) == [(2, 3), (2, 4), (2, 9), (3, 4), (3, 9), (4, 5)]
    # At the same moment the larger change_id counts: 4 moved to 2.  At the end 3 has left, so 9 stands alone.
    assert family(6) == [(2, 3), (2, 4), (2, 9), (3, 9)]
    assert family(10) == [(2, 4)]
    assert family(1) == []


def test_past_families_keep_size_estimates_small(spark, capsys):
    line = spark.range(1, 60).selectExpr("id as change_id", "id as member_id", "id - 1 as upline_id", "60 - int(id) as paid_level",
                                         "0 as terminated", "timestamp'2023-01-01 00:00:00' as changed_at")
    pairs = history.family_as_of(line, _at(9))
    assert pairs.count() == 58 * 57 // 2
    pairs.explain("cost")
    assert all(int(digits) < 100 for digits in re.findall(r"E\+(\d+)", capsys.readouterr().out))


def test_spans_join_equal_neighbours(spark):
    spans = history.placement_spans(_changes(spark, ROWS)).where("member_id in (3, 4)").collect()
    naive = lambda t: t and t.replace(tzinfo=None)
    assert sorted((r.member_id, r.upline_id, r.paid_level, r.valid_from, r.valid_to) for r in spans) == [
        (3, 2, 1, naive(_at(2)), naive(_at(9))), (3, 99, 1, naive(_at(9)), None),
        (4, 2, 2, naive(_at(5)), None), (4, 3, None, naive(_at(2)), naive(_at(5)))]


def test_rows_are_numbered_without_gaps(spark):
    rows = history.number_rows(spark.range(1000).repartition(7).where("id % 3 = 0"), "n", 50)
    assert sorted(r.n for r in rows.collect()) == list(range(50, 50 + 334))
    assert history.number_rows(spark.range(0), "n", 1).count() == 0


def _expected_changes(members, changes, run_time):
    recorded = {}
    for c in sorted((c for c in changes if c["changed_at"] <= run_time), key=lambda c: (c["changed_at"], c["change_id"])):
        recorded[c["member_id"]] = (c["upline_id"], c["paid_level"], c["terminated"])
    out = {m["member_id"]: (m["upline_id"], m["prev_level"], m["terminated"]) for m in members
           if (m["tree_hi"] or 0) > 0 and recorded.get(m["member_id"]) != (m["upline_id"], m["prev_level"], m["terminated"])}
    known = {m["member_id"] for m in members}
    return out | {i: (u, level, 1) for i, (u, level, ended) in recorded.items() if i not in known and ended != 1}


def test_the_history_catches_up_with_the_master_once(spark, data_root):
    for folder in ("sf0.01", "odd"):
        base = f"{data_root}/{folder}"
        published = PublishedTables(spark, new_version_path(storage_root(spark), "test"))
        rows = [r.asDict() for r in catalog.placement_history_refresh(spark, base, published=published).collect()]
        changes = [r.asDict() for r in catalog.table(spark, base, "placement_changes").collect()]
        members = [r.asDict() for r in catalog.table(spark, base, "members").collect()]
        run_time = dt.datetime(2023, 12, 20)
        assert {r["member_id"]: (r["upline_id"], r["paid_level"], r["terminated"]) for r in rows} == _expected_changes(
            members, changes, run_time)
        last = max(c["change_id"] for c in changes)
        assert sorted(r["change_id"] for r in rows) == list(range(last + 1, last + 1 + len(rows)))
        assert {r["changed_at"] for r in rows} == {run_time}
        assert published.newest("placement_changes").count() == len(changes) + len(rows)
        assert catalog.placement_history_refresh(spark, base, published=published).count() == 0


def test_past_families_take_no_more_rounds_for_more_members(spark, monkeypatch):
    cut, rounds = links._cut, []
    monkeypatch.setattr(links, "_cut", lambda *args, **options: rounds.append(1) or cut(*args, **options))
    taken = []
    for last in (10, 1000):
        rounds.clear()
        # Everyone is right below member 2, who has the highest level.
        rows = [(i, i, 0 if i == 2 else 2, 5 if i == 2 else 1, 0, dt.datetime(2022, 1, 1)) for i in range(2, last + 1)]
        pairs = history.family_as_of(_changes(spark, rows), dt.datetime(2022, 2, 1, tzinfo=dt.timezone.utc))
        assert {(r.member_id, r.child_id) for r in pairs.collect()} == {(2, i) for i in range(3, last + 1)}
        taken.append(len(rounds))
    assert taken[0] == taken[1]


def test_placement_stream_goes_on_after_a_stop(spark, tmp_path):
    rows = ROWS + ROWS[:4]
    random.Random(3).shuffle(rows)
    source, work = f"{tmp_path}/source", f"{tmp_path}/work"
    for part in range(4):
        if part == 2:
            first = streams.run_placement_state(spark, f"{source}/part*", work, files_per_batch=1)
            assert first.count() == len({r[1] for r in rows[0::4] + rows[1::4]})
        _changes(spark, rows[part::4]).coalesce(1).write.parquet(f"{source}/part{part}")
    got = streams.run_placement_state(spark, f"{source}/part*", work, files_per_batch=1)
    want = {}
    for change in sorted(ROWS, key=lambda r: (r[5], r[0])):
        want[change[1]] = (*change[1:5], change[5].replace(tzinfo=None), change[0])
    assert {r.member_id: tuple(r) for r in got.collect()} == want
    assert got.where(F.col("paid_level").isNull()).count() == 0
