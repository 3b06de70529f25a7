"""Streaming ingestion and monitoring jobs.

Every job reads a table as a file stream and handles each micro-batch in
``foreachBatch``.  A batch writes its output to a folder named after its
batch id with overwrite semantics, so a batch replayed after a stop replaces
its own earlier attempt instead of adding to it; the streaming checkpoint
records which batches are done.  State that must outlive a batch (rows seen,
pairs added) lives in those output tables on shared storage, read back with
partition pruning, rather than in unbounded in-memory streaming state.  Only
the latest placement of each member is kept in streaming state: one row for each member.

Each ``run_*`` function drains what is available (``availableNow``) and
returns the job's result as a batch DataFrame; running it again with the
same ``work_dir`` resumes from the checkpoint.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downline import schemas
from downline.functions import null_safe_equal
from downline.operators import membership
from downline.operators.activity import payout_cutoff
from downline.operators.calendar import small_side
from downline.operators.history import latest_changes
from downline.sources.storage import _fs, path_exists

_REPEAT_KEY = ["period", "code", "payee_id", "source_id", "amount"]


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  files_per_batch: int | None = None) -> DataFrame:
    """A file stream over ``path``: a folder of Parquet files, or one file."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _drain(stream: DataFrame, work_dir: str, handle: Callable[[DataFrame, int], None],
           output: str = "append") -> None:
    query = (stream.writeStream.outputMode(output).foreachBatch(handle)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(work_dir: str, part: str, batch_id: int) -> str:
    return f"{work_dir}/{part}/batch_id={batch_id}"


def _read_parts(spark: SparkSession, work_dir: str, part: str, schema: T.StructType,
                before: int | None = None) -> DataFrame:
    """Union of the per-batch outputs ``part`` (only batches before ``before`` if given)."""
    path = f"{work_dir}/{part}"
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    if not path_exists(spark, path):
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).parquet(path).select(*full.fieldNames())
    return df if before is None else df.where(F.col("batch_id") < before)


def _write_part(df: DataFrame, work_dir: str, part: str, batch_id: int,
                partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(_batch_path(work_dir, part, batch_id))


def run_sales_history_load(spark: SparkSession, source: str, work_dir: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Append each distinct sales row once, however late it arrives.

    A batch keeps its distinct rows that no earlier batch wrote; the check
    reads only the periods present in the batch.
    """
    schema = schemas.SALES_HISTORY

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.distinct()
        periods = [r[0] for r in rows.select("period").distinct().collect()]
        seen = _read_parts(spark, work_dir, "rows", schema, batch_id).where(
            F.col("period").isin(periods) | (F.col("period").isNull() if None in periods else F.lit(False)))
        keys = schema.fieldNames()
        fresh = rows.join(seen.select(*keys), null_safe_equal([rows[c] for c in keys],
                                                              [seen[c] for c in keys]), "left_anti")
        _write_part(fresh, work_dir, "rows", batch_id, ["period"])

    _drain(stream_source(spark, source, schema, files_per_batch), work_dir, handle)
    return _read_parts(spark, work_dir, "rows", schema).drop("batch_id")


def run_latest_groups(spark: SparkSession, source: str, work_dir: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Group membership pairs of the latest period seen so far.

    A batch only needs to keep its rows of its own latest period: older
    periods can never become the latest again.
    """
    schema = schemas.SALES_HISTORY

    def handle(batch: DataFrame, batch_id: int) -> None:
        top = batch.select(F.max("period")).scalar()
        _write_part(batch.where(F.col("period") == top).select("period", "group_id", "member_id"),
                    work_dir, "latest", batch_id)

    _drain(stream_source(spark, source, schema, files_per_batch), work_dir, handle)
    kept = _read_parts(spark, work_dir, "latest", T.StructType(
        [schema["period"], schema["group_id"], schema["member_id"]]))
    return membership.latest_period_groups(kept)


def run_payout_period_totals(spark: SparkSession, source: str, calendar: DataFrame,
                             work_dir: str, grace_days: int = 29, files_per_batch: int | None = None) -> DataFrame:
    """Per-period, per-code totals of on-time payout lines; late lines go to a side table.

    A line is late when its period is not in the calendar or it was posted at
    or after 00:00 UTC of ``end_date + process_gap_days + grace_days``.
    Totals are a streaming aggregation whose state holds one row per
    (period, code).
    """
    cutoff = small_side(payout_cutoff(calendar, grace_days))
    lines = stream_source(spark, source, schemas.PAYOUTS, files_per_batch).join(cutoff, "period", "left")
    late = F.col("cutoff").isNull() | (F.col("posted_at") >= F.col("cutoff"))
    late_query = (lines.where(late).drop("cutoff").writeStream.format("parquet")
                  .option("path", f"{work_dir}/late_lines")
                  .option("checkpointLocation", f"{work_dir}/late_checkpoint")
                  .trigger(availableNow=True).start())
    totals = (lines.where(~late).groupBy("period", "code")
              .agg(F.count("*").alias("lines"), F.sum("amount").cast("decimal(18,2)").alias("amount")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, work_dir, "totals", batch_id)

    query = (totals.writeStream.outputMode("complete").foreachBatch(handle)
             .option("checkpointLocation", f"{work_dir}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    late_query.awaitTermination()
    parts = _read_parts(spark, work_dir, "totals", T.StructType([
        T.StructField("period", T.IntegerType()), T.StructField("code", T.StringType()),
        T.StructField("lines", T.LongType()), T.StructField("amount", T.DecimalType(18, 2))]))
    last = parts.select(F.max("batch_id")).scalar()
    return parts.where(F.col("batch_id") == last).drop("batch_id")


def run_signup_recruits(spark: SparkSession, source: str, recruits: DataFrame, work_dir: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Add unplaced, dated, sponsored sign-ups under their sponsors as members arrive.

    A candidate is added unless the target or an earlier batch already holds
    a current row for the pair, so each is added at most once.
    """
    keys = ["member_id", "child_id"]
    added_schema = T.StructType([T.StructField(f.name, f.dataType) for f in schemas.RECRUITS.fields])

    def handle(batch: DataFrame, batch_id: int) -> None:
        cand = (membership.unplaced_signups(batch).withColumn("prev_level", F.lit(0))
                .groupBy(*keys).agg(F.min(F.struct("prev_level", "upline_id")).alias("_a"))
                .select(*keys, "_a.prev_level", "_a.upline_id"))
        earlier = _read_parts(spark, work_dir, "added", added_schema, batch_id).select(*keys)
        current = recruits.where(F.col("state") == 1).select(*keys).unionByName(earlier)
        cond = null_safe_equal([cand[k] for k in keys], [current[k] for k in keys])
        fresh = cand.join(current, cond, "left_anti").withColumn("state", F.lit(1))
        _write_part(fresh.select(*schemas.RECRUITS.fieldNames()), work_dir, "added", batch_id)

    _drain(stream_source(spark, source, schemas.MEMBERS, files_per_batch), work_dir, handle)
    added = _read_parts(spark, work_dir, "added", added_schema).drop("batch_id")
    # The target may be an earlier result of this stream and hold these pairs already.
    current = recruits.where(F.col("state") == 1).select(*keys)
    cond = null_safe_equal([added[k] for k in keys], [current[k] for k in keys])
    return recruits.unionByName(added.join(current, cond, "left_anti"))


def run_payout_repeat_flags(spark: SparkSession, source: str, work_dir: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Lines that repeat an earlier posting, with the smallest line id of their repeat set.

    Every batch appends its lines' keys, then flags all known lines of the
    keys it touched against the smallest id seen so far.  The smallest id of
    a key only decreases, so the final flag of a line is the minimum over
    the batches.
    """
    key_schema = T.StructType([schemas.PAYOUTS[c] for c in _REPEAT_KEY] + [schemas.PAYOUTS["line_id"]])

    def handle(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select(*_REPEAT_KEY, "line_id")
        _write_part(lines, work_dir, "lines", batch_id, ["period"])
        periods = [r[0] for r in lines.select("period").distinct().collect()]
        known = _read_parts(spark, work_dir, "lines", key_schema, batch_id + 1) \
            .where(F.col("period").isin(periods)).drop("batch_id")
        touched = lines.select(*_REPEAT_KEY).distinct()
        cond = null_safe_equal([known[c] for c in _REPEAT_KEY], [touched[c] for c in _REPEAT_KEY])
        rows = known.join(touched, cond, "left_semi")
        first = rows.groupBy(*_REPEAT_KEY).agg(F.min("line_id").alias("original_id"))
        flags = (rows.join(first, null_safe_equal([rows[c] for c in _REPEAT_KEY],
                                                  [first[c] for c in _REPEAT_KEY]))
                 .where(F.col("line_id") > F.col("original_id")).select("line_id", "original_id"))
        _write_part(flags, work_dir, "flags", batch_id)

    _drain(stream_source(spark, source, schemas.PAYOUTS, files_per_batch), work_dir, handle)
    flags = _read_parts(spark, work_dir, "flags", T.StructType([
        T.StructField("line_id", T.LongType()), T.StructField("original_id", T.LongType())]))
    return flags.groupBy("line_id").agg(F.min("original_id").alias("original_id"))


def run_active_members(spark: SparkSession, source: str, work_dir: str, late_days: int = 28,
                       files_per_batch: int | None = None) -> DataFrame:
    """Per period: distinct members, distinct groups, rows and rows loaded late.

    Each batch writes compact partials: its distinct (period, member),
    (period, group) pairs and row counts per (period, loaded_at).  A row is
    late when loaded more than ``late_days`` after the first load of its
    period, which is only known once all batches are in, so lateness is
    decided when the partials are combined.
    """
    long_, int_, ts = T.LongType(), T.IntegerType(), T.TimestampType()

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch.select("period", "member_id").distinct(), work_dir, "members", batch_id)
        _write_part(batch.where(F.col("group_id").isNotNull()).select("period", "group_id").distinct(),
                    work_dir, "groups", batch_id)
        _write_part(batch.groupBy("period", "loaded_at").agg(F.count("*").alias("n")),
                    work_dir, "loads", batch_id)

    _drain(stream_source(spark, source, schemas.SALES_HISTORY, files_per_batch), work_dir, handle)
    mem = _read_parts(spark, work_dir, "members", T.StructType(
        [T.StructField("period", int_), T.StructField("member_id", long_)]))
    grp = _read_parts(spark, work_dir, "groups", T.StructType(
        [T.StructField("period", int_), T.StructField("group_id", long_)]))
    loads = _read_parts(spark, work_dir, "loads", T.StructType(
        [T.StructField("period", int_), T.StructField("loaded_at", ts), T.StructField("n", long_)]))
    first = loads.groupBy("period").agg(F.min("loaded_at").alias("_first"))
    # Whole days of 24 hours, independent of the session time zone's daylight saving.
    late = F.col("loaded_at") > F.col("_first") + F.make_dt_interval(hours=F.lit(24 * late_days))
    counts = loads.join(first, "period").groupBy("period").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late"))
    members = mem.select("period", "member_id").distinct().groupBy("period").agg(F.count("*").alias("members"))
    groups = grp.select("period", "group_id").distinct().groupBy("period").agg(F.count("*").alias("groups"))
    return (counts.join(members, "period", "left").join(groups, "period", "left")
            .select("period", F.coalesce("members", F.lit(0)).alias("members"),
                    F.coalesce("groups", F.lit(0)).alias("groups"),
                    F.col("rows").cast("long").alias("rows"), F.col("late").cast("long").alias("late")))


def run_placement_state(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each member's latest change by ``changed_at``, however late it arrives.

    The streaming state holds one row for each member, so a batch reads no earlier ones; it writes
    the members that it brought a change for.  After a stop both go on from the checkpoint.
    """
    changes = stream_source(spark, source, schemas.PLACEMENT_CHANGES, files_per_batch)

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_part(batch, work_dir, "state", batch_id)

    _drain(latest_changes(changes), work_dir, handle, output="update")
    return latest_changes(_read_parts(spark, work_dir, "state", schemas.PLACEMENT_CHANGES).drop("batch_id")).select(
        "member_id", "upline_id", "paid_level", "terminated", "changed_at", "change_id")
