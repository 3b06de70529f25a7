import pytest
from pyspark.sql import functions as F

from downline.plans import catalog, jobs
from downline.sources import PublishedTables, new_version_path, read_newest, storage_root, versions, write_table


def test_the_newest_version_is_read(spark, tmp_path):
    root = str(tmp_path)
    for state in (1, 2):
        path = new_version_path(root, "pairs").replace("/v-", f"/v-{state}")
        write_table(spark.range(3).withColumn("state", F.lit(state)), path, partition_by=["state"])
    assert len(versions(spark, root, "pairs")) == 2
    assert [r.state for r in read_newest(spark, root, "pairs").select("state").distinct().collect()] == [2]


def test_a_failed_write_leaves_nothing_to_read(spark, tmp_path):
    broken = spark.range(3).withColumn("state", F.raise_error(F.lit("stopped")).cast("int"))
    with pytest.raises(Exception, match="stopped"):
        write_table(broken, new_version_path(str(tmp_path), "pairs"))
    assert versions(spark, str(tmp_path), "pairs") == []
    with pytest.raises(FileNotFoundError):
        read_newest(spark, str(tmp_path), "pairs")


def test_only_complete_versions_count_and_only_own_ones_go(spark, tmp_path):
    root = str(tmp_path)
    other, own = PublishedTables(spark, root), PublishedTables(spark, root)
    other.publish(spark.range(1), "pairs")
    for size in (2, 3):
        own.publish(spark.range(size), "pairs")
    # What a stopped writer leaves: files without the marker of a finished write.
    (tmp_path / "pairs" / "v-99991231T000000-stopped").mkdir()
    assert own.newest("pairs").count() == 3 and len(versions(spark, root, "pairs")) == 3
    own.remove_superseded("pairs")
    assert [spark.read.parquet(path).count() for path in versions(spark, root, "pairs")] == [1, 3]
    assert (tmp_path / "pairs" / "v-99991231T000000-stopped").exists()


def test_refreshing_again_changes_nothing(spark, data_root):
    base = f"{data_root}/sf0.001"
    published = PublishedTables(spark, new_version_path(storage_root(spark), "test"))
    rows = lambda df: sorted(map(str, df.collect()))
    first = rows(catalog.refresh_after_rebuild(spark, base, published=published))
    current, _ = catalog.periods(spark, base)
    jobs.refresh_published(published, catalog.table(spark, base, "members"), current)
    assert rows(jobs.newest_pairs(published)) == first
    assert len(versions(spark, published.root, "recruits")) == 1
