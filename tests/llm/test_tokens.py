import os
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from downline.llm.packing import cut_to_pieces, pack, token_ids
from downline.llm.pieces import PieceCoder, decode_pieces, encode_pieces

FOLDER = os.environ["TOKENIZER_DIR"]
MODEL = os.path.join(FOLDER, "piece_bpe_32k.model")
ODD = [None, "", " ", "a  b", "▁x", "<s>", "<|endoftext|> end", "é①日", "ab" * 3000, " " * 90 + "x", "\x00"]


@pytest.fixture(scope="module")
def coders():
    return PieceCoder(MODEL), sentencepiece.SentencePieceProcessor(model_file=MODEL)


@given(st.lists(st.text(st.one_of(st.characters(exclude_categories=["Cs"]), st.sampled_from("abn e\u2581 "))), max_size=5))
@settings(max_examples=200, deadline=None)
def test_pieces_equal_the_library(coders, texts):
    own, library = coders
    for text, ids in zip(texts, own.encode(texts, 2)):
        assert ids.tolist() == [*library.encode(text), 2]
        assert own.decode(ids) == library.decode(ids.tolist())


def test_piece_columns_round_trip(spark):
    rows = spark.createDataFrame([(t,) for t in ODD], "text string").withColumn("ids", encode_pieces(F.col("text"), MODEL, 2))
    for row in rows.withColumn("back", decode_pieces(F.col("ids"), MODEL)).collect():
        assert row.back == (row.text or "").replace("▁", " ") and row.ids[-1] == 2


def test_packed_ids_are_the_documents_ids(spark):
    texts = [*ODD, *(f"some words {i} " * (i % 40 + 1) for i in range(200))]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("offset", F.lit("clash"))
    ids = token_ids(F.col("text"), os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), {"<|endoftext|>": 50256}, 2)
    placed = pack(cut_to_pieces(rows.withColumn("ids", ids), 64), 64, pieces_per_task=150).collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    documents, sequences = defaultdict(dict), defaultdict(list)
    for row in placed:
        own = np.frombuffer(row.ids, "<u4").tolist()
        assert len(own) == row.length <= 64
        documents[row.doc_id][row.start] = own
        sequences[row.sequence_id].append((row.offset, row.length))
    for i, text in enumerate(texts):
        parts = [part for _, part in sorted(documents[i].items())]
        assert sum(parts, []) == [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert all(len(part) == 64 for part in parts[1:])
    for parts in sequences.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 64
    assert len(sequences) <= 1.1 * sum(row.length for row in placed) / 64 + 2


def test_nothing_to_pack(spark):
    assert pack(spark.createDataFrame([], "length long"), 8).count() == 0
