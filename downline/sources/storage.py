"""Where jobs write, and how a table version becomes visible.

Every job writes a new version to a new location and never overwrites what it
reads.  A version is written to a hidden staging folder next to its final
location and renamed into place only after the write succeeded, so readers
never see a partial table and a stopped run can simply run again.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

_STORAGE_KEY = "spark.checkpoint.dir"
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def storage_root(spark: SparkSession) -> str:
    """Shared folder for job outputs and lineage cuts: the session's checkpoint folder.

    On a cluster ``spark.checkpoint.dir`` must name shared storage.  Only a
    local session without the setting gets a fresh folder of its own.
    """
    context = spark.sparkContext._jsc.sc()
    root = spark.conf.get(_STORAGE_KEY, None)
    # Each call of setCheckpointDir makes another folder, so it is called once a session.
    if not context.getCheckpointDir().isDefined():
        if not root and not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {_STORAGE_KEY} to a shared folder before running jobs")
        spark.sparkContext.setCheckpointDir(root or tempfile.mkdtemp(prefix="downline-"))
    return (root or context.getCheckpointDir().get()).rstrip("/")


def checkpoint_and_free(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder; the shuffle files it came from are removed at once.

    Otherwise they fill the executors' disks until the driver happens to collect garbage.
    """
    conf = df.sparkSession.conf
    before = conf.get(_FREE_SHUFFLES, None)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        # Spark notes the setting when a frame is made, so the checkpoint is taken of a new one.
        return df.select("*").checkpoint()
    finally:
        if before is None:
            conf.unset(_FREE_SHUFFLES)
        else:
            conf.set(_FREE_SHUFFLES, before)


def new_version_path(root: str, table: str) -> str:
    """A location no earlier run has used: ``root/table/v-<time>-<random>``, later ones sorting last."""
    seconds, rest = divmod(time.time_ns(), 10**9)
    stamp = f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime(seconds))}{rest:09d}"
    return f"{root.rstrip('/')}/{table}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to the new location ``path`` and return the table read back.

    Refuses to write over an existing table, so a job never overwrites what it
    reads.  The data lands in a hidden staging folder first and is renamed into
    place after the write job committed.  Partitioned tables are rebalanced, so that
    a partition's rows lie in few files.
    """
    spark = df.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} already exists; write each version to a new location")
    parent, _, name = path.rstrip("/").rpartition("/")
    staging = f"{parent}/_staging-{name}-{uuid.uuid4().hex[:8]}"
    writer = (df.hint("rebalance", *partition_by) if partition_by else df).write.mode("error").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(staging)
    fs, jstaging = _fs(spark, staging)
    _, jfinal = _fs(spark, path)
    fs.mkdirs(jfinal.getParent())
    if not fs.rename(jstaging, jfinal):
        raise OSError(f"could not publish {staging} as {path}")
    return spark.read.schema(df.schema).format(fmt).load(path).select(*df.columns)


def versions(spark: SparkSession, root: str, table: str) -> list[str]:
    """Paths of the complete versions of ``table`` under ``root``, oldest first.

    A version is complete once it has the marker that Spark writes after the last of its files.
    """
    fs, folder = _fs(spark, f"{root.rstrip('/')}/{table}")
    if not fs.exists(folder):
        return []
    found = [status.getPath() for status in fs.listStatus(folder)]
    complete = lambda path: path.getName().startswith("v-") and path_exists(spark, f"{path.toString()}/_SUCCESS")
    return [path.toString() for path in sorted(found, key=lambda p: p.getName()) if complete(path)]


def read_newest(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The version of ``table`` that was published last."""
    paths = versions(spark, root, table)
    if not paths:
        raise FileNotFoundError(f"no version of {table} in {root}")
    return spark.read.parquet(paths[-1])


class PublishedTables:
    """Tables under one folder, of which readers always get the newest complete version.

    Only versions that this object published itself are ever removed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._own: dict[str, list[str]] = {}

    def has(self, table: str) -> bool:
        return bool(versions(self.spark, self.root, table))

    def newest(self, table: str) -> DataFrame:
        return read_newest(self.spark, self.root, table)

    def publish(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the newest version of ``table`` and return it read back."""
        path = new_version_path(self.root, table)
        written = write_table(df, path, partition_by=partition_by)
        self._own.setdefault(table, []).append(path)
        return written

    def remove_superseded(self, table: str) -> None:
        """Remove this object's versions of ``table`` that a newer complete one has replaced."""
        newest = versions(self.spark, self.root, table)[-1].rpartition("/")[2]
        replaced = [path for path in self._own.get(table, []) if path.rpartition("/")[2] < newest]
        for path in replaced:
            fs, folder = _fs(self.spark, path)
            fs.delete(folder, True)
            self._own[table].remove(path)
