"""Termination risk: a gradient-boosted tree model over member and sales-activity features.

Features come from the member master (every column but the label) and from
the member's sales history (how many periods it sold in, when it last sold,
and how far that lies behind the latest period).  Training, scoring and
feature building are Spark ML stages, so they run distributed.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUMERIC = ["level", "prev_level", "prev_level_2", "personal_sales", "group_sales", "downline_sales",
            "balance", "points_balance", "tree_depth", "period"]


def risk_features(members: DataFrame, sales_history: DataFrame) -> DataFrame:
    """One feature row per member: numeric columns with NULL indicators, plus activity aggregates."""
    latest = sales_history.select(F.max("period")).scalar()
    as_of = sales_history.select(F.max(F.to_date("loaded_at"))).scalar()
    activity = sales_history.groupBy("member_id").agg(
        F.countDistinct("period").alias("f_periods"), F.count("*").alias("f_rows"),
        F.max("period").alias("_last"), F.min("period").alias("_first"))
    recent = (sales_history.where(F.col("period") > latest - 100).groupBy("member_id")
              .agg(F.countDistinct("period").alias("f_recent_periods")))
    m = members.join(activity, "member_id", "left").join(recent, "member_id", "left")
    cols = []
    for c in _NUMERIC:
        cols += [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)).alias(f"f_{c}"),
                 F.col(c).isNull().cast("double").alias(f"f_{c}_null")]
    period_index = lambda p: (F.floor(p / 100) * 13 + p % 100)
    cols += [
        F.coalesce(F.col("f_periods"), F.lit(0)).cast("double").alias("f_periods"),
        F.coalesce(F.col("f_rows"), F.lit(0)).cast("double").alias("f_rows"),
        F.coalesce(F.col("f_recent_periods"), F.lit(0)).cast("double").alias("f_recent_periods"),
        F.coalesce(period_index(latest) - period_index(F.col("_last")), F.lit(-1)).cast("double")
        .alias("f_since_last"),
        F.coalesce(period_index(F.col("_last")) - period_index(F.col("_first")), F.lit(-1)).cast("double")
        .alias("f_span"),
        F.coalesce((F.col("tree_hi") > 0).cast("double"), F.lit(-1.0)).alias("f_placed"),
        F.coalesce((F.col("sponsor_id") == 0).cast("double"), F.lit(-1.0)).alias("f_no_sponsor"),
        F.coalesce(F.datediff(as_of, F.col("joined_at")).cast("double"),
                   F.lit(-1.0)).alias("f_tenure"),
    ]
    return m.select("member_id", F.col("terminated").cast("double").alias("label"), *cols)


def termination_risk(members: DataFrame, sales_history: DataFrame,
                     held_out: F.Column | None = None, seed: int = 7) -> DataFrame:
    """``(member_id, score)`` for every member; ``score`` in [0, 1] estimates the chance of termination.

    Members matching ``held_out`` (default ``member_id % 5 = 0``) never
    contribute labels to training.
    """
    held_out = held_out if held_out is not None else (F.col("member_id") % 5 == 0)
    feats = risk_features(members, sales_history).withColumn("_held", held_out)
    inputs = [c for c in feats.columns if c.startswith("f_")]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=inputs, outputCol="features"),
        GBTClassifier(labelCol="label", featuresCol="features", maxIter=40, maxDepth=4, seed=seed),
    ]).fit(feats.where(~F.col("_held") & F.col("label").isNotNull()))
    scored = model.transform(feats)
    return scored.select("member_id", vector_to_array("probability")[1].cast("double").alias("score"))
