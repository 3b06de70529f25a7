"""Typed reads reject other column types; key checks stop loads with NULL or repeated keys."""

import tempfile

import pytest

from downline import schemas
from downline.sources import KeyViolation, SchemaMismatch, read_table, require_unique_key


def test_other_column_type_is_an_error(spark):
    path = tempfile.mkdtemp(prefix="typed-") + "/calendar"
    # period stored as a string instead of an integer.
    spark.createDataFrame([("202301", None, None, 4, 3)],
                          "period string, start_date date, end_date date, week_count int, "
                          "process_gap_days int").write.parquet(path)
    with pytest.raises(SchemaMismatch):
        read_table(spark, path, "calendar")


def test_declared_columns_only_are_read(spark, data_root):
    df = read_table(spark, f"{data_root}/sf0.001/members.parquet", "members")
    assert df.schema == schemas.MEMBERS


def test_key_checks(spark):
    ok = spark.createDataFrame([(1,), (2,)], "member_id long")
    require_unique_key(ok, "member_id")
    with pytest.raises(KeyViolation):
        require_unique_key(spark.createDataFrame([(1,), (1,)], "member_id long"), "member_id")
    with pytest.raises(KeyViolation):
        require_unique_key(spark.createDataFrame([(1,), (None,)], "member_id long"), "member_id")
