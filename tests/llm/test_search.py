import hashlib
import random

from downline.llm.topk import top_k
from downline.llm import winnowing as winnowing_module
from downline.llm.winnowing import Winnowing, compare_edited, with_next_document


def test_top_k_equals_brute_force(spark):
    pick = random.Random(4)
    vectors = {i: [pick.randint(-9, 9) for _ in range(12)] for i in range(500)}
    rows = [*vectors.items(), (1, vectors[1]), (900, None), (None, vectors[2]), (901, [None, 1])]
    frame = spark.createDataFrame(rows, "id long, vector array<int>")
    found = sorted(tuple(r) for r in top_k(frame, frame.filter("id % 50 = 0"), 5).collect())
    expected = []
    for q in range(0, 500, 50):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        expected += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores, 1)]
    assert found == expected
    assert top_k(frame.limit(0), frame, 5).count() == top_k(frame, frame.limit(0), 5).count() == 0


def test_shared_runs_share_an_entry():
    pick, winnowing = random.Random(6), Winnowing(gram=5, window=7)
    word = lambda n: "".join(pick.choices("ab é", k=n))
    for _ in range(200):
        shared = word(11)
        left, right = (set(winnowing.select(word(pick.randint(0, 40)) + shared + word(pick.randint(0, 40)))[0]) for _ in range(2))
        assert left & right
    assert len(winnowing.select("")[0]) == 0 and len(winnowing.select("ab")[0]) == 1
    # Of equal hashes the rightmost in each window is kept.
    assert winnowing.select("a" * 14)[1].tolist() == [6, 7, 8, 9]


def test_short_texts_match_after_an_edit():
    pick, winnowing = random.Random(7), Winnowing()
    word = lambda n: "".join(pick.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    for size in range(28, 96):
        text = word(size)
        own, edited = (set(winnowing.select(x)[0]) for x in (text, text[:size - size // 3] + word(size // 3)))
        assert own & edited and own != edited


def test_every_document_meets_the_next_smaller_key(spark):
    ids = random.Random(7).sample(range(10_000), 300)
    frame = spark.createDataFrame([(i, f"t{i}") for i in ids], "doc_id long, text string")
    order = sorted(ids, reverse=True)
    expected = {i: f"t{order[(at + 1) % len(order)]}" for at, i in enumerate(order)}
    for size in (1000, 20):
        assert {r.doc_id: r.next_text for r in with_next_document(frame, "doc_id", ["text"], size).collect()} == expected
    assert with_next_document(frame.limit(0), "doc_id", ["text"]).count() == 0


def test_edited_copies_equal_a_plain_comparison(spark, monkeypatch):
    monkeypatch.setattr(winnowing_module, "ROWS_AT_ONCE", 3)
    pick, winnowing = random.Random(8), Winnowing()
    texts = [None, "", "a", "äöü 日本 🙂", "x" * 500, *("".join(pick.choice("abc d") for _ in range(pick.randint(2, 300))) for _ in range(30))]
    texts += texts[-3:]
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, next_text string")

    def alike(a, b):
        a, b = (set(winnowing.select(t)[0].tolist()) for t in (a, b))
        return len(a & b) / len(a | b) if a | b else 1.0

    expected = {}
    for i, text in enumerate(texts):
        own, after = text or "", texts[i - 1] or ""
        third = len(own) // 3
        edited = own[:len(own) - third] + after[:third]
        prints = ["".join(f"{h:08x}" for h in winnowing.select(t)[0].tolist()) for t in (own, edited)]
        expected[i] = (len(own), hashlib.sha256(edited.encode()).hexdigest(), *prints, alike(own, edited), alike(own, after))
    assert {r[0]: tuple(r)[1:] for r in compare_edited(rows, winnowing).collect()} == expected
    assert compare_edited(rows.limit(0), winnowing).count() == 0
