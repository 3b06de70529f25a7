import os

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from downline.llm import counting
from downline.llm.counting import CountingTransducer
from downline.llm.queries import token_counts

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
# Made up for the test: odd spaces, special strings, characters without a piece, long runs.
ODD = [None, "", " ", "a  b", "▁x", "<s>", "é①日", "ab" * 3000, " " * 90 + "x", "\x00", "\n\n a\t\tb", "x" * 5001, "word " * 4097]


@pytest.fixture(scope="module")
def counters():
    return CountingTransducer(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("aabntheing e▁ \n."))), max_size=5))
@settings(max_examples=300, deadline=None)
def test_counts_equal_the_library(counters, texts):
    own, library = counters
    assert own.count(texts).tolist() == [len(library.encode(text)) for text in texts]


def test_bounds_change_no_count(monkeypatch, counters):
    for name, value in {"STATES": 5, "PAIRS": 3, "CHUNKS": 2, "CHUNK_LENGTH": 4, "PART": 7}.items():
        monkeypatch.setattr(counting, name, value)
    texts = ["the thing in the barn", "  many   spaces  and wordswithoutanyspace", "ab" * 50, ""]
    assert CountingTransducer(MODEL).count(texts).tolist() == [len(counters[1].encode(text)) for text in texts]


def test_every_document_is_counted(spark, tmp_path, counters):
    rows = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    sizes = [len(counters[1].encode(text or "")) for text in ODD]
    assert {tuple(r) for r in token_counts(spark, str(tmp_path)).collect()} == {
        (i, len((text or "").encode()), n, n > 4096) for i, (text, n) in enumerate(zip(ODD, sizes))}
    assert token_counts(spark, str(tmp_path)).filter("doc_id < 0").count() == 0
