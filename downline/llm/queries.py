"""The corpus operators with production settings, each over a folder's whole tables."""

from __future__ import annotations

import os
import secrets
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from downline.llm.alignment import align
from downline.llm.centroids import cluster, first_centroids
from downline.llm.counting import count_tokens
from downline.llm.linededup import drop_repeated_lines
from downline.llm.packing import cut_to_pieces, pack, token_ids
from downline.llm.pieces import decode_pieces, encode_pieces
from downline.llm.quality import QUALITY
from downline.llm.repeats import drop_repeated_strings
from downline.llm.simhash import near_duplicates
from downline.llm.surrogates import replace_personal_data
from downline.llm.topk import top_k
from downline.llm.toxicity import TOXIC_FROM, TOXICITY
from downline.llm.winnowing import Winnowing, compare_edited
from downline.sources.storage import storage_root

SEQUENCE_LENGTH = 1024
END_ID = 2


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def _run_secret() -> str:
    return secrets.token_hex(32)


def surrogate_key(spark: SparkSession) -> str:
    """The secret behind surrogates: the setting ``spark.downline.surrogateKey``, or a new one for each run of Python.

    Set it to get the same surrogates in later runs.
    """
    return spark.conf.get("spark.downline.surrogateKey", None) or _run_secret()


def _held_out(parts: int, part: int):
    """Rows that are never learned from: one part of the hashed ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == part, F.lit(False))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from four fifths of the labelled ones."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = _held_out(5, 0)
    model = QUALITY.fit(documents, _table(spark, tables_dir, "labels").filter(~held_out), "doc_id", "quality")
    return (documents.select("doc_id", held_out.alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def toxicity_model(documents: DataFrame, labels: DataFrame):
    """The toxicity model, learned from three quarters of the labelled documents."""
    return TOXICITY.fit(documents, labels.filter(~_held_out(4, 2)), "doc_id", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity_model(documents, _table(spark, tables_dir, "labels"))
    return (documents.select("doc_id", _held_out(4, 2).alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Where the pieces of every document lie in training sequences, with a checksum of their ids."""
    ids = token_ids(F.col("text"), _tokenizer("byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, END_ID)
    pieces = cut_to_pieces(documents.select("doc_id", ids.alias("ids")), SEQUENCE_LENGTH)
    # Only the places move between tasks, not the ids.
    storage_root(documents.sparkSession)
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")).checkpoint()
    return pack(pieces, SEQUENCE_LENGTH, ties=("doc_id", "piece"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences."""
    return packed_pieces(_table(spark, tables_dir, "documents"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document encoded to subword pieces and decoded again, as digests."""
    model = _tokenizer("piece_bpe_32k.model")
    ids = encode_pieces(F.col("text"), model, END_ID)
    return (_table(spark, tables_dir, "documents").select("doc_id", ids.alias("ids"))
            .select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                    F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
                    F.sha2(decode_pieces(F.col("ids"), model).cast("binary"), 256).alias("decoded_sha256")))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier passage already has."""
    return drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector, in whole numbers."""
    vectors = _table(spark, tables_dir, "embeddings").filter(
        ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))))
    whole = vectors.select(F.col("vec_id").alias("id"),
                           F.transform("embedding", lambda x: F.floor(x.cast("double") * 256)).alias("vector"))
    return (top_k(whole, whole.filter("id % 50 = 0"), 5)
            .select("query_id", "rank", F.col("id").alias("vec_id"), "score"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-copies that each document belongs to: four-word shingles, at most four differing bits."""
    groups = near_duplicates(_table(spark, tables_dir, "documents"), "doc_id", "text", words=4, distance=4)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def documents_without_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with surrogates for its personal data."""
    return replace_personal_data(_table(spark, tables_dir, "documents").select("doc_id", "text"), surrogate_key(spark))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the 400-byte strings that stand elsewhere too."""
    left = drop_repeated_strings(_table(spark, tables_dir, "documents"), length=400)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["end"] - run["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def edited_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of a copy whose last third comes from its neighbour."""
    return compare_edited(_table(spark, tables_dir, "documents"), Winnowing())


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every document, and which documents have more than 4096."""
    tokens = count_tokens(F.col("text"), _tokenizer("piece_bpe_32k.model"))
    return (_table(spark, tables_dir, "documents")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > 4096))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers correspond in every document, weighed by the whole corpus."""
    links = align(_table(spark, tables_dir, "documents"), _tokenizer("byte_bpe_50k.tiktoken"), _tokenizer("piece_bpe_32k.model"))
    return links.documents()


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 16, after three rounds from centroids chosen by hash."""
    known = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = (_table(spark, tables_dir, "embeddings").filter((F.size("embedding") == 64) & known)
               .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector")))
    order = F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    placed, centroids = cluster(vectors, first_centroids(vectors, 16, order), rounds=3)
    storage_root(spark)
    placed = placed.select("vec_id", "cluster", "distance").checkpoint()
    digests = F.array(*(F.sha2(F.lit(",".join(map(str, point))).cast("binary"), 256) for point in centroids.points))
    # One row for each centroid at most.
    inertia = placed.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = inertia.agg(F.sum("cluster_inertia")).first()[0]
    return (placed.join(F.broadcast(inertia), "cluster")
            .select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"),
                    F.get(digests.cast("array<string>"), F.col("cluster")).alias("centroid_sha256")))
