"""The termination-risk score separates held-out members well."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from downline.plans import catalog


def test_held_out_auc(spark, data_root):
    base = f"{data_root}/sf0.01"
    scores = catalog.termination_risk(spark, base)
    members = catalog.table(spark, base, "members")
    assert scores.count() == members.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1) | F.col("score").isNull()).count() == 0
    held = (scores.join(members.select("member_id", F.col("terminated").cast("double").alias("label")),
                        "member_id").where((F.col("member_id") % 5 == 0) & F.col("label").isNotNull()))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(held)
    assert auc >= 0.8
