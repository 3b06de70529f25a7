"""Named queries over a folder of tables.

Every function takes a session and ``base_dir``, the folder holding one
Parquet dataset per table (``members.parquet``, ``payouts.parquet``, ...), and
returns a DataFrame.  Jobs that publish tables write new versions under the
session's shared storage folder (``spark.checkpoint.dir``).

Periods are resolved from the calendar for ``run_date``: the current period
holds the run date, the last period is the one before it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downline import schemas
from downline.operators import calendar as cal
from downline.operators import (
    activity, breakaways, cohorts, hierarchy, history, membership, metrics, quality, sketches, snapshots, uplines,
)
from downline.operators import links as chains
from downline.operators import payouts as pay
from downline.plans import jobs
from downline.streaming import jobs as streams
from downline.sources import (
    PublishedTables, new_version_path, read_table, require_unique_key, storage_root, table_path, write_table,
)

# Business date the named queries run as of, unless a caller passes another.
DEFAULT_RUN_DATE = "2023-12-20"


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Table ``name`` of ``base_dir`` with its declared schema."""
    return read_table(spark, table_path(base_dir, name), name)


def periods(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> tuple[int, int]:
    """``(current, last)`` business periods for ``run_date``."""
    current, last = cal.resolve_period(table(spark, base_dir, "calendar"), run_date)
    if current is None:
        raise ValueError(f"run date {run_date} lies outside the calendar")
    return current, last


def _nodes(spark, base_dir):
    return hierarchy.current_nodes(table(spark, base_dir, "performance"))


def _levels(spark, base_dir):
    return hierarchy.tree_levels(hierarchy.select_state(table(spark, base_dir, "performance"), 1))


def _base(spark, base_dir):
    return metrics.member_base(table(spark, base_dir, "members"))


# --- projections and filters -------------------------------------------------

def member_base(spark: SparkSession, base_dir: str) -> DataFrame:
    return _base(spark, base_dir)


def current_snapshot(spark: SparkSession, base_dir: str, state: int = 1) -> DataFrame:
    return hierarchy.select_state(table(spark, base_dir, "performance"), state)


def sponsor_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership.sponsor_edges(table(spark, base_dir, "performance"))


def unplaced_signups(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership.unplaced_signups(table(spark, base_dir, "members"))


def period_signups(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    current, _ = periods(spark, base_dir, run_date)
    return membership.period_signups(table(spark, base_dir, "members"), current)


def payout_generations(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    return membership.payout_generations(table(spark, base_dir, "payouts"), last)


def latest_period_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership.latest_period_groups(table(spark, base_dir, "sales_history"))


# --- snapshot maintenance ----------------------------------------------------

def purge_retired(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.purge_retired(table(spark, base_dir, "family"))


def remap_state(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.remap_state(table(spark, base_dir, "performance"))


def age_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.age_states(table(spark, base_dir, "recruits"))


def discard_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.discard_staged(table(spark, base_dir, "family"))


def append_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.append_staged(table(spark, base_dir, "recruits"),
                                   membership.sponsor_edges(table(spark, base_dir, "performance")))


def upsert_current(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    current, _ = periods(spark, base_dir, run_date)
    return jobs.next_descendants_refresh(table(spark, base_dir, "descendants"),
                                         table(spark, base_dir, "members"), current)


# --- tree closures and metrics -------------------------------------------------

def subtree_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.subtree_pairs(hierarchy.select_state(table(spark, base_dir, "performance")))


def depth_bounded_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.depth_bounded_pairs(_base(spark, base_dir))


def eligible_ancestors(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.eligible_ancestors(table(spark, base_dir, "performance"))


def breakaway_roots(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.breakaway_roots(_nodes(spark, base_dir), levels=_levels(spark, base_dir))


def breakaway_members(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.breakaway_members(_nodes(spark, base_dir), levels=_levels(spark, base_dir))


def family_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.family_pairs(hierarchy.select_state(table(spark, base_dir, "performance")))


def descendant_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    perf = table(spark, base_dir, "performance")
    return hierarchy.descendant_pairs(hierarchy.current_nodes(perf), hierarchy.eligible_ancestors(perf),
                                      levels=_levels(spark, base_dir))


def label_generations(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    pairs = descendant_pairs(spark, base_dir)
    return hierarchy.label_generations(pairs, table(spark, base_dir, "payouts"), last)


def generation_by_depth(spark: SparkSession, base_dir: str) -> DataFrame:
    perf = table(spark, base_dir, "performance")
    return hierarchy.generation_by_depth(hierarchy.current_nodes(perf), hierarchy.eligible_ancestors(perf),
                                         levels=_levels(spark, base_dir))


def qualified_leader_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.qualified_leader_counts(_base(spark, base_dir))


def active_recruit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.active_recruit_stats(_base(spark, base_dir))


def attach_leader_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return metrics.attach_leader_counts(base, metrics.qualified_leader_counts(base))


def attach_recruit_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    base = _base(spark, base_dir)
    return metrics.attach_recruit_stats(base, metrics.active_recruit_stats(base))


def subtree_sizes(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.subtree_sizes(_nodes(spark, base_dir), levels=_levels(spark, base_dir))


def downline_sales_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.downline_sales_rollup(table(spark, base_dir, "members"))


def family_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return hierarchy.family_sales(hierarchy.select_state(table(spark, base_dir, "performance")))


def region_leader_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.region_leader_summary(table(spark, base_dir, "members"))


# --- membership and snapshot reports --------------------------------------------

def group_membership_by_period(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership.group_membership_by_period(table(spark, base_dir, "sales_history"))


def recruit_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return membership.recruit_activity(table(spark, base_dir, "recruits"),
                                       table(spark, base_dir, "sales_history"))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_diff(table(spark, base_dir, "family"))


def snapshot_state_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.snapshot_state_counts(
        {name: (table(spark, base_dir, name), keys) for name, keys in schemas.SNAPSHOT_KEYS.items()})


def member_level_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.member_level_changes(table(spark, base_dir, "performance"))


def member_changes_since_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshots.member_changes(_base(spark, base_dir),
                                    hierarchy.select_state(table(spark, base_dir, "performance"), 1))


def period_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.period_lookup(table(spark, base_dir, "members"), table(spark, base_dir, "calendar"))


def calendar_load(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.validated_calendar(table(spark, base_dir, "calendar"))


# --- rebuilds and refreshes ------------------------------------------------------

def _publish(spark, df, name):
    return jobs.publish(df, storage_root(spark), name)


def performance_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt = jobs.next_performance(table(spark, base_dir, "performance"), table(spark, base_dir, "members"))
    return _publish(spark, nxt, "performance")


def family_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt = jobs.next_family(table(spark, base_dir, "family"), table(spark, base_dir, "performance"))
    return _publish(spark, nxt, "family")


def groups_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt = jobs.next_groups(table(spark, base_dir, "group_members"), table(spark, base_dir, "sales_history"))
    return _publish(spark, nxt, "group_members")


def recruits_rebuild(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt = jobs.next_recruits(table(spark, base_dir, "recruits"), table(spark, base_dir, "performance"))
    return _publish(spark, nxt, "recruits")


def descendants_rebuild(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    nxt = jobs.next_descendants(table(spark, base_dir, "descendants"), table(spark, base_dir, "performance"),
                                table(spark, base_dir, "payouts"), last)
    return _publish(spark, nxt, "descendants")


def groups_refresh(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    current, _ = periods(spark, base_dir, run_date)
    nxt = jobs.next_groups_refresh(table(spark, base_dir, "group_members"),
                                   table(spark, base_dir, "members"), current)
    return _publish(spark, nxt, "group_members")


def recruits_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    nxt = jobs.next_recruits_refresh(table(spark, base_dir, "recruits"), table(spark, base_dir, "members"))
    return _publish(spark, nxt, "recruits")


def descendants_refresh(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    current, _ = periods(spark, base_dir, run_date)
    nxt = jobs.next_descendants_refresh(table(spark, base_dir, "descendants"),
                                        table(spark, base_dir, "members"), current)
    return _publish(spark, nxt, "descendants")


def nightly_rebuild(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                    run_dir: str | None = None) -> DataFrame:
    """All five rebuilds in dependency order, then row counts per table and state.

    Pass the same ``run_dir`` again to resume a stopped run.
    """
    _, last = periods(spark, base_dir, run_date)
    names = ["members", "sales_history", "payouts", "performance", "family", "group_members",
             "recruits", "descendants"]
    tables = {n: table(spark, base_dir, n) for n in names}
    run_dir = run_dir or jobs_run_dir(spark)
    read_back = lambda path, name: spark.read.schema(schemas.TABLES[name]).parquet(path).select(
        *schemas.TABLES[name].fieldNames())
    out = jobs.nightly(tables, run_dir, last, read_back)
    return jobs.table_state_rows(out)


def jobs_run_dir(spark: SparkSession) -> str:
    return new_version_path(storage_root(spark), "nightly")


# --- sales activity ------------------------------------------------------------------

def member_activity_span(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.member_activity_span(table(spark, base_dir, "sales_history"))


def longest_active_streak(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.longest_active_streak(table(spark, base_dir, "sales_history"),
                                          table(spark, base_dir, "calendar"))


def group_switches(spark: SparkSession, base_dir: str) -> DataFrame:
    sales = table(spark, base_dir, "sales_history")
    latest = sales.agg(F.max("period")).first()[0]
    previous = activity.previous_calendar_period(table(spark, base_dir, "calendar"), latest)
    return activity.group_switches(sales, latest, previous)


def late_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.late_sales_rows(table(spark, base_dir, "sales_history"), table(spark, base_dir, "calendar"))


def period_signup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return activity.period_signup_report(table(spark, base_dir, "members"), table(spark, base_dir, "calendar"))


# --- payouts ---------------------------------------------------------------------------

def payouts_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.payouts_dedup(table(spark, base_dir, "payouts"))


def payout_code_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.payout_code_normalize(table(spark, base_dir, "payouts"))


def payouts_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Label every line; write 'ok' lines to a clean table and the rest to a quarantine table."""
    labelled = pay.quarantine_reasons(table(spark, base_dir, "payouts"), table(spark, base_dir, "members"),
                                      table(spark, base_dir, "calendar")).persist()
    try:
        root = storage_root(spark)
        quarantined = write_table(labelled.where(F.col("reason") != "ok"),
                                  new_version_path(root, "payouts_quarantine"))
        clean = write_table(labelled.where(F.col("reason") == "ok").drop("reason"),
                            new_version_path(root, "payouts_clean"), partition_by=["period"])
        return clean.select("line_id", F.lit("ok").alias("reason")).unionByName(
            quarantined.select("line_id", "reason"))
    finally:
        labelled.unpersist()


def generation_payout_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.generation_payout_totals(table(spark, base_dir, "payouts"))


def payout_generation_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.payout_generation_reconcile(table(spark, base_dir, "payouts"), table(spark, base_dir, "members"))


def payouts_without_pair(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    return pay.payouts_without_pair(table(spark, base_dir, "payouts"), table(spark, base_dir, "descendants"), last)


def top_payees(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.top_payees(table(spark, base_dir, "payouts"))


def payout_code_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return pay.payout_code_audit(table(spark, base_dir, "payouts"))


def approx_distinct_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_sources(table(spark, base_dir, "payouts"))


def payout_amount_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.payout_amount_quantiles(table(spark, base_dir, "payouts"))


def heavy_payees(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_payees(table(spark, base_dir, "payouts"))


def approx_period_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_period_activity(table(spark, base_dir, "sales_history"))


# --- member master quality --------------------------------------------------------------

def tree_integrity_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Broken nested-set rules per member; the members' rows go to a quarantine side table."""
    members = table(spark, base_dir, "members")
    broken = quality.tree_integrity_check(members)
    write_table(members.join(broken.select("member_id").distinct(), "member_id", "left_semi"),
                new_version_path(storage_root(spark), "members_tree_quarantine"))
    return broken


def dangling_references(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.dangling_references(table(spark, base_dir, "members"))


def sponsor_outside_subtree(spark: SparkSession, base_dir: str) -> DataFrame:
    return quality.sponsor_outside_subtree(table(spark, base_dir, "members"))


# --- typed loads and snapshot writes ------------------------------------------------------

def members_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed member table; stops before writing if ``member_id`` is NULL or repeated."""
    members = table(spark, base_dir, "members")
    require_unique_key(members, "member_id", "members")
    return write_table(members, new_version_path(storage_root(spark), "members"))


def payouts_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed payout lines partitioned by period; stops if ``line_id`` is NULL or repeated."""
    lines = table(spark, base_dir, "payouts")
    require_unique_key(lines, "line_id", "payouts")
    return write_table(lines, new_version_path(storage_root(spark), "payouts"), partition_by=["period"])


def sales_history_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct sales rows of calendar periods, by period; other rows go to a quarantine table."""
    sales = table(spark, base_dir, "sales_history").distinct()
    known = cal.small_side(table(spark, base_dir, "calendar").select("period"))
    root = storage_root(spark)
    write_table(sales.join(known, "period", "left_anti"), new_version_path(root, "sales_history_quarantine"))
    return write_table(sales.join(known, "period", "left_semi"), new_version_path(root, "sales_history"),
                       partition_by=["period"])


def snapshot_write(spark: SparkSession, base_dir: str) -> DataFrame:
    """The performance table written to a new location, partitioned by state, and read back."""
    return jobs.publish(table(spark, base_dir, "performance"), storage_root(spark), "performance")



# --- pointer chains -----------------------------------------------------------------------

def upline_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.upline_cycles(table(spark, base_dir, "members"))


def placement_path(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.placement_path(table(spark, base_dir, "members"))


def sponsor_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.sponsor_lineage(table(spark, base_dir, "members"))


def sponsor_downline_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.sponsor_downline_totals(table(spark, base_dir, "members"))


def nested_set_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    return chains.nested_set_numbering(table(spark, base_dir, "members"))


# --- streams ------------------------------------------------------------------------------

def _stream_dir(spark: SparkSession, name: str, work_dir: str | None) -> str:
    return work_dir or new_version_path(storage_root(spark), f"{name}_stream")


def sales_history_stream_load(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_sales_history_load(spark, table_path(base_dir, "sales_history"),
                                          _stream_dir(spark, "sales_history", work_dir))


def latest_groups_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_latest_groups(spark, table_path(base_dir, "sales_history"),
                                     _stream_dir(spark, "latest_groups", work_dir))


def payout_period_totals_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_payout_period_totals(spark, table_path(base_dir, "payouts"),
                                            table(spark, base_dir, "calendar"),
                                            _stream_dir(spark, "payout_totals", work_dir))


def signup_recruits_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_signup_recruits(spark, table_path(base_dir, "members"), table(spark, base_dir, "recruits"),
                                       _stream_dir(spark, "signup_recruits", work_dir))


def payout_repeat_flags_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_payout_repeat_flags(spark, table_path(base_dir, "payouts"),
                                           _stream_dir(spark, "payout_repeats", work_dir))


def active_members_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_active_members(spark, table_path(base_dir, "sales_history"),
                                      _stream_dir(spark, "active_members", work_dir))


def termination_risk(spark: SparkSession, base_dir: str) -> DataFrame:
    from downline.operators.risk import termination_risk as model
    return model(table(spark, base_dir, "members"), table(spark, base_dir, "sales_history"))


def risk_date_flag(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    return cal.risk_date_flags(table(spark, base_dir, "calendar"), run_date)


def generation_drift(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    perf = table(spark, base_dir, "performance")
    return hierarchy.generation_drift(hierarchy.current_nodes(perf), hierarchy.eligible_ancestors(perf),
                                      table(spark, base_dir, "payouts"), last, levels=_levels(spark, base_dir))


# --- calendar, group and cohort reports ----------------------------------------

def calendar_days(spark: SparkSession, base_dir: str) -> DataFrame:
    return cal.calendar_days(table(spark, base_dir, "calendar"))


def group_period_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.group_period_report(table(spark, base_dir, "sales_history"), table(spark, base_dir, "payouts"),
                                       table(spark, base_dir, "calendar"))


def signup_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    return cohorts.signup_retention(table(spark, base_dir, "members"), table(spark, base_dir, "sales_history"),
                                    table(spark, base_dir, "calendar"))


# --- placement history ------------------------------------------------------------

def placement_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.placement_spans(table(spark, base_dir, "placement_changes"))


def family_as_of(spark: SparkSession, base_dir: str, period: int = 202213) -> DataFrame:
    """The family pairs at the end of ``period``, written as a table of their own."""
    until = history.end_of_period(table(spark, base_dir, "calendar"), period)
    pairs = history.family_as_of(table(spark, base_dir, "placement_changes"), until)
    return write_table(pairs, new_version_path(storage_root(spark), f"family_{period}"))


def payout_history_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.payout_history_audit(*[table(spark, base_dir, name) for name in ("payouts", "placement_changes", "calendar")])


def placement_history_refresh(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                              published: PublishedTables | None = None) -> DataFrame:
    """Bring the placement history up to the member master; returns the appended changes.

    The newest history in ``published`` is continued, so running it again appends nothing.
    """
    published = published or PublishedTables(spark, new_version_path(storage_root(spark), "network"))
    stored = table(spark, base_dir, "placement_changes")
    if published.has("placement_changes"):
        stored = published.newest("placement_changes").select(*stored.columns)
    run_time = dt.datetime.combine(dt.date.fromisoformat(run_date), dt.time(), dt.timezone.utc)
    new = history.missing_changes(table(spark, base_dir, "members"), stored, run_time)
    published.publish(stored.unionByName(new), "placement_changes")
    return new


def placement_state_stream(spark: SparkSession, base_dir: str, work_dir: str | None = None) -> DataFrame:
    return streams.run_placement_state(spark, table_path(base_dir, "placement_changes"),
                                       _stream_dir(spark, "placement_state", work_dir))


# --- uplines, family changes and overviews ------------------------------------------

def live_tree(spark: SparkSession, base_dir: str) -> DataFrame:
    return uplines.live_tree(table(spark, base_dir, "members"))


def common_upline(spark: SparkSession, base_dir: str) -> DataFrame:
    members = table(spark, base_dir, "members")
    return uplines.common_upline(uplines.related_pairs(table(spark, base_dir, "payouts"), members), members)


def family_delta(spark: SparkSession, base_dir: str) -> DataFrame:
    snapshot = table(spark, base_dir, "performance")
    return hierarchy.family_delta(hierarchy.select_state(snapshot, 2), hierarchy.select_state(snapshot, 1))


def refresh_after_rebuild(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE,
                          published: PublishedTables | None = None) -> DataFrame:
    """Rebuild all tables, refresh what was just published, and return the newest recruits, groups and descendants."""
    current, last = periods(spark, base_dir, run_date)
    published = published or PublishedTables(spark, new_version_path(storage_root(spark), "network"))
    names = ["members", "sales_history", "payouts", *schemas.SNAPSHOT_KEYS]
    tables = {name: table(spark, base_dir, name) for name in names}
    jobs.rebuild_all(tables, last, lambda name, build: published.publish(build(), name, ["state"]))
    jobs.refresh_published(published, tables["members"], current)
    return jobs.newest_pairs(published)


def payee_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statements by payout run, written as a table; lines that are on no run yet go to a side table."""
    lines = pay.lines_by_run(table(spark, base_dir, "payouts"), table(spark, base_dir, "calendar"))
    root = storage_root(spark)
    write_table(lines.where("run_period is null").drop("run_period", "run_day"), new_version_path(root, "payouts_on_no_run"))
    return write_table(pay.payee_statements(lines), new_version_path(root, "payee_statements"), partition_by=["run_period"])


def leader_overview(spark: SparkSession, base_dir: str, run_date: str = DEFAULT_RUN_DATE) -> DataFrame:
    _, last = periods(spark, base_dir, run_date)
    published = ["performance", "family", "descendants", "recruits", "group_members", "payouts"]
    return metrics.leader_overview(*(table(spark, base_dir, name) for name in published), last)


def family_breakaway_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outermost breakaways of every member, now (state 1) and in the retired snapshot (state 2)."""
    snapshot = table(spark, base_dir, "performance")
    now, before = (breakaways.family_breakaways(hierarchy.select_state(snapshot, state)).select(
        F.lit(state).alias("state"), "*") for state in (1, 2))
    return now.unionByName(before)
