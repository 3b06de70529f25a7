"""Typed table scans.

Tables are read with their declared schema.  A stored column of another type is
an error rather than a silent cast, because later jobs compare keys and sum
money columns exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from downline import schemas


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared column types."""


class KeyViolation(ValueError):
    """A key column holds NULLs or repeated values."""


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def _check_schema(found: T.StructType, declared: T.StructType, where: str) -> None:
    stored = {f.name.lower(): f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        got = stored.get(field.name.lower())
        if got is None:
            problems.append(f"{field.name}: missing")
        elif got != field.dataType:
            problems.append(f"{field.name}: stored {got.simpleString()}, "
                            f"declared {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
               *, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a table with its declared schema.

    ``schema`` is a ``StructType`` or the name of a table in
    :data:`downline.schemas.TABLES`.  For Parquet the stored schema is taken
    from the file footers and compared with the declared one first; only the
    declared columns are projected, so extra stored columns cost nothing.
    ``fmt="jdbc"`` reads a relational table (``path`` is the table name,
    ``options`` carry ``url``, credentials and partitioning bounds) and casts
    to the declared types at the boundary.
    """
    if isinstance(schema, str):
        schema = schemas.TABLES[schema]
    if fmt == "jdbc":
        df = spark.read.format("jdbc").options(dbtable=path, **(options or {})).load()
        if schema is None:
            return df
        return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    reader = spark.read.options(**(options or {}))
    if schema is None:
        return reader.format(fmt).load(path)
    if fmt == "parquet":
        _check_schema(reader.parquet(path).schema, schema, path)
        return reader.schema(schema).parquet(path)
    return reader.schema(schema).format(fmt).load(path)


def require_unique_key(df: DataFrame, key: str | list[str], what: str = "table") -> None:
    """Raise :class:`KeyViolation` if ``key`` is NULL or repeated anywhere in ``df``.

    One aggregation job; the per-key counts are combined map-side, so a hot
    key costs no more than any other.
    """
    keys = [key] if isinstance(key, str) else list(key)
    null_rows = df.where(F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1
                         else F.col(keys[0]).isNull())
    repeats = df.groupBy(*keys).count().where(F.col("count") > 1)
    bad = (null_rows.select(F.lit("null").alias("problem")).limit(1)
           .unionByName(repeats.select(F.lit("repeat").alias("problem")).limit(1)))
    found = [r["problem"] for r in bad.collect()]
    if found:
        raise KeyViolation(f"{what}: key {keys} has {' and '.join(sorted(set(found)))} values")
