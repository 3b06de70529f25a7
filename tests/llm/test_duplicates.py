import random
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from downline.llm import repeats
from downline.llm.components import connected_components
from downline.llm.linededup import drop_repeated_lines
from downline.llm.repeats import drop_repeated_strings
from downline.llm.simhash import PIVOTS, link_bucket, near_duplicates, near_links


def test_only_the_first_passage_stays(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb\nq"), (4, None), (5, ""), (6, "p\np\np\np\np"),
            (None, "\n\n\n\n"), (7, "z\n\n\n\n"), (1, "a\nb\nc\nd")]
    frame = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lines", F.lit("clash"))
    found = {r.doc_id: (r.text, r.removed_lines) for r in drop_repeated_lines(frame).collect()}
    assert found == {1: ("a\nb\nc\nd", 0), 2: ("x\ny", 4), 3: ("a\nb\nq", 0), 4: (None, 0), 5: ("", 0), 6: ("p", 4),
                     None: ("\n\n\n\n", 0), 7: ("z\n\n\n\n", 0)}
    assert drop_repeated_lines(frame.limit(0)).count() == 0


def brute_force_spans(texts, length):
    seen = {}
    for text in texts:
        for i in range(len(text) - length + 1):
            seen[text[i:i + length]] = seen.get(text[i:i + length], 0) + 1
    for text in texts:
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            gone[i:i + length] |= seen[text[i:i + length]] > 1
        yield bytes(b for b, g in zip(text, gone) if not g)


def test_repeated_strings_equal_brute_force(spark, monkeypatch):
    pick = random.Random(5)
    word = lambda n: "".join(pick.choices("abcdé ", k=n))
    shared = [word(60) for _ in range(4)]
    texts = [word(pick.randint(0, 50)) + pick.choice(shared)[pick.randint(0, 25):] + word(pick.randint(0, 50)) for _ in range(60)]
    texts += ["", "=" * 200, "ab" * 80, texts[0], texts[0], shared[1], None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = dict(enumerate(brute_force_spans([(t or "").encode() for t in texts], 24)))
    for at_once in (5000, 2):
        monkeypatch.setattr(repeats, "KINDS_AT_ONCE", at_once)
        found = {r.doc_id: bytes(r.kept) for r in drop_repeated_strings(frame, length=24).collect()}
        assert found == expected


def test_copies_of_a_text_are_compared_once(spark, monkeypatch):
    pick = random.Random(8)
    text = "".join(pick.choices("abcdefgh ", k=300))
    near = text[:150] + "#" + text[151:]
    frame = spark.createDataFrame([(1, text)] * 200 + [(2, near)], "text_key long, text string").repartition(4)

    def each_row(batches, length):
        for batch in batches:
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array([-1] * n, pa.int64()), batch["place"]],
                                             ["text_key", "start", "end"])

    monkeypatch.setattr(repeats, "_compare", each_row)
    compared = [(r.text_key, r.end) for r in repeats.repeated_spans(frame, 24, 9).filter("start = -1").collect()]
    assert {key for key, _ in compared} == {1, 2} and len(compared) == len(set(compared))


def test_shuffled_texts_do_not_stay_on_disk(spark):
    pick = random.Random(9)
    word = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    shared = word(300)
    texts = [word(5000) + shared[pick.randint(0, 200):] + word(5000) for _ in range(60)]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    shuffled = lambda: {file for folder in folders for file in Path(folder.getPath()).rglob("shuffle_*.data")}
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before, setting_before = shuffled(), spark.conf.get(setting)
    left = drop_repeated_strings(frame, length=24)
    assert spark.conf.get(setting) == setting_before
    for _ in range(50):  # files are removed in the background
        size = sum(file.stat().st_size for file in shuffled() - before if file.exists())
        if size < 10_000:
            break
        time.sleep(0.2)
    assert size < 10_000
    assert left.filter(F.size("removed") > 0).count() == len(texts)


def test_near_fingerprints_are_connected(spark):
    pick = random.Random(2)
    centres = [pick.getrandbits(64) for _ in range(40)] + [0]
    prints = {c ^ sum(1 << b for b in pick.sample(range(64), pick.randint(0, 4))) for c in centres for _ in range(6)}
    signed = sorted(np.array(sorted(prints), np.uint64).view(np.int64).tolist())
    groups = connected_components(near_links(spark.createDataFrame([(x,) for x in signed], "fingerprint long"), 4))
    found = {r.node: r.root for r in groups.collect()}
    root = {x: x for x in signed}
    for _ in signed:
        root = {x: min(root[y] for y in signed if ((x ^ y) & (2**64 - 1)).bit_count() <= 4) for x in signed}
    assert {x: found.get(x, x) for x in signed} == root


def test_a_crowded_bucket_keeps_its_groups():
    pick = random.Random(3)
    prints = np.unique(np.array([sum(1 << b for b in pick.sample(range(20), 3)) for _ in range(300)]
                                + [0xFFFFFFFF << 32, 0xFFFFFFFE << 32], np.uint64))
    table = np.bitwise_count(prints ^ PIVOTS[:, None]).astype(np.int16)
    a, b = link_bucket(prints, table, 4)
    assert (np.bitwise_count(prints[a] ^ prints[b]) <= 4).all() and len(a) == len(prints) - 2


def test_near_copies_share_the_smallest_id(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [(5, text), (3, text.upper()), (9, text + " end"), (None, text), (1, "other words here"), (7, ""), (8, None), (8, None)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id", "text", 4, 4).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in found) == [(0, 3), (1, 1), (3, 3), (5, 3), (7, 7), (8, 7), (8, 7), (9, 3)]


def test_long_chains_have_one_root(spark):
    chain = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.root) for r in connected_components(chain).collect()} == {1}
    assert connected_components(chain.limit(0)).count() == 0
