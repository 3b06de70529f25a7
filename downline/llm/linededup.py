"""Removal of passages that repeat elsewhere, by overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.llm.hotkeys import join_counted
from downline.sources.storage import storage_root

_WINDOW = 3


def drop_repeated_lines(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove lines that lie in a three-line window which occurred before.

    Windows are ordered by ``key`` (null first), then the text's hash, then their place.
    The first occurrence of each window stays; every line that a later one covers
    goes, also where windows overlap.  Windows of blank lines never count.  Texts of fewer than
    three lines stay as they are, null texts stay null, and rows that repeat both key
    and text count as one document.  Adds ``lines`` and ``removed_lines``, replacing
    columns of these names.
    """
    storage_root(documents.sparkSession)
    row_key = F.xxhash64(F.col(key), F.col(text), F.length(text))
    lines = F.split(F.col(text), "\n", -1)
    # Two hashes make 128 bits, so that no two windows are taken for each other.
    windows = F.expr(f"""
        transform(filter(sequence(0, size(lines) - {_WINDOW}),
                         i -> trim(concat(lines[i], lines[i + 1], lines[i + 2])) != ''),
                  i -> struct(i as place, xxhash64(lines[i], lines[i + 1], lines[i + 2]) as h1,
                              xxhash64(1, lines[i], lines[i + 1], lines[i + 2]) as h2))""")
    placed = (documents.select(F.col(key).alias("key"), row_key.alias("row"), lines.alias("lines"))
              .filter(F.size("lines") >= _WINDOW)
              .select("key", "row", F.explode(windows).alias("w"))
              .select("w.h1", "w.h2", F.struct("key", "row", "w.place").alias("at"))
              .checkpoint())
    repeated = (placed.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min("at").alias("first"))
                .filter("n > 1").checkpoint())
    covered = (join_counted(placed, repeated, ["h1", "h2"], "n").filter("at != first")
               .groupBy(F.col("at.key").alias("__key"), F.col("at.row").alias("__row"))
               .agg(F.collect_set("at.place").alias("__places")))
    kept = F.expr(f"""array_except(sequence(0, size(__lines) - 1),
                                   flatten(transform(__places, i -> sequence(i, i + {_WINDOW - 1}))))""")
    columns = [c for c in documents.columns if c not in ("lines", "removed_lines")]
    rows = documents.select(*columns, row_key.alias("__own"))
    same = (F.col("__own") == F.col("__row")) & F.col(key).eqNullSafe(F.col("__key"))
    return (rows.join(covered, same, "left")
            .withColumn("__lines", lines)
            .withColumn("__kept", F.when(F.col("__places").isNotNull(), kept))
            .withColumns({text: F.when(F.col("__kept").isNull(), F.col(text))
                          .otherwise(F.expr("array_join(transform(__kept, i -> __lines[i]), '\n')")),
                          "lines": F.coalesce(F.size("__lines"), F.lit(0)),
                          "removed_lines": F.coalesce(F.size("__lines") - F.size("__kept"), F.lit(0))})
            .select(*columns, "lines", "removed_lines"))
