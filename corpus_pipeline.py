"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns them with
the same columns; the last returns the pieces' places in the sequences.  ``run`` writes the
result of every stage as Parquet in the session's checkpoint folder and reads it again, so
a lost executor repeats a part of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downline.llm.linededup import drop_repeated_lines
from downline.llm.queries import packed_pieces, surrogate_key, toxicity_model
from downline.llm.simhash import near_duplicates
from downline.llm.surrogates import replace_personal_data
from downline.llm.toxicity import TOXIC_FROM
from downline.sources.storage import new_version_path, storage_root, write_table


def _like(changed: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    if "n_chars" in docs.columns:
        changed = changed.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    model = toxicity_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.filter(model.score(F.col("text")) < TOXIC_FROM)


def drop_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages of three lines and more that stand in an earlier document."""
    return _like(drop_repeated_lines(docs), docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-copies, the one with the smallest ``doc_id``."""
    rows = docs.withColumn("__row", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(rows.withColumn("__key", F.struct("doc_id", "__row")), "__key", "text", words=4, distance=4)
    kept = groups.select(F.col("component_id.__row").alias("__row")).distinct()
    return rows.join(kept, "__row", "left_semi").dropDuplicates(["__row", "doc_id"]).select(*docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _like(replace_personal_data(docs, surrogate_key(spark)), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into training sequences."""
    return packed_pieces(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_lines),
    ("near_dedup", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), new_version_path(storage_root(spark), f"corpus/{name}"))
    return docs
