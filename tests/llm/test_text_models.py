import math

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from downline.llm.classifier import TextClassifier
from downline.llm.ftrl import FtrlSettings, fit_ftrl
from downline.llm.ngrams import NgramSpace, sparse_rows

# Made-up texts: the word "bad" marks label 1.
TEXTS = [(i, f"word{i % 7} plain {'bad' if i % 2 else 'good'} thing{i % 5}", i % 2) for i in range(300)]


def test_a_marker_word_is_learned_and_odd_texts_have_a_score(spark):
    rows = spark.createDataFrame(TEXTS, "doc_id long, text string, label int")
    learned = rows.filter("doc_id < 200")
    odd = spark.createDataFrame([(1000, None, 9.0), (1001, "", 9.0), (None, "x" * 300_000, 9.0)], "doc_id long, text string, score double")
    model = TextClassifier(NgramSpace(12), FtrlSettings(alpha=0.5, l1=0.1)).fit(rows, learned.unionByName(learned), "doc_id", "label")
    held_out = rows.filter("doc_id >= 200").withColumn("score", model.score(F.col("text"))).collect()
    assert all((r.score > 0.5) == (r.label == 1) for r in held_out)
    scores = odd.withColumn("score", model.score(F.col("text"))).collect()
    assert all(0 <= r.score <= 1 for r in scores) and scores[0].score == scores[1].score


def test_no_labels_give_one_half(spark):
    rows = spark.createDataFrame(TEXTS[:3], "doc_id long, text string, label int")
    model = TextClassifier(NgramSpace(8)).fit(rows, rows.limit(0), "doc_id", "label")
    assert {r[0] for r in rows.select(model.score(F.col("text"))).collect()} == {0.5}


def test_features_do_not_depend_on_the_neighbours_in_a_batch():
    space = NgramSpace(16, (1, 2), 5)
    texts = ["One two, two!", "", "été à la mer", "a" * 5000]
    alone = [next(sparse_rows(pa.array([t]), space)) for t in texts]
    _, rows, buckets, values = next(sparse_rows(pa.array(texts), space))
    for i, (_, _, own, weights) in enumerate(alone):
        assert np.array_equal(buckets[rows == i], own) and np.allclose(values[rows == i], weights)


def test_inflected_words_share_their_stem():
    buckets = lambda text, stem: set(next(sparse_rows(pa.array([text]), NgramSpace(18, (), stem)))[2].tolist())
    assert not buckets("worthless", 0) & buckets("worthlessness", 0)
    assert len(buckets("worthless", 5) & buckets("worthlessness", 5)) == 1
    # A word no longer than a stem has none, and a stem is not taken for a word of its own.
    assert len(buckets("worth", 5)) == 1 and not buckets("worth", 5) & buckets("worthless", 5)


def _plain_ftrl(examples, size, s):
    """One coordinate at a time, as the update rule is usually written."""
    z, n = [0.0] * (size + 1), [0.0] * (size + 1)

    def weight(i):
        l1 = 0.0 if i == size else s.l1
        return 0.0 if abs(z[i]) <= l1 else -(z[i] - math.copysign(l1, z[i])) / ((s.beta + math.sqrt(n[i])) / s.alpha + s.l2)

    for _ in range(s.epochs):
        for at, values, label in examples:
            row = [*zip(at.tolist(), values.tolist()), (size, 1.0)]
            now = {i: weight(i) for i, _ in row}
            error = 1 / (1 + math.exp(-sum(now[i] * x for i, x in row))) - label
            for i, x in row:
                g = error * x
                rate = (math.sqrt(n[i] + g * g) - math.sqrt(n[i])) / s.alpha
                z[i] += g - rate * now[i]
                n[i] += g * g
    return [weight(i) for i in range(size + 1)]


def test_training_equals_a_plain_loop():
    rng = np.random.default_rng(3)
    examples = [(rng.choice(40, size, replace=False), rng.uniform(0.5, 2, size), int(rng.integers(2)))
                for size in rng.integers(0, 12, 150)]
    settings = FtrlSettings(alpha=0.7, l1=0.6, epochs=3)
    learned = fit_ftrl(examples, 40, settings)
    assert np.allclose(learned, _plain_ftrl(examples, 40, settings)) and 0 < np.count_nonzero(learned[:40]) < 40
