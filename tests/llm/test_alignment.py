import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from downline.llm import alignment
from downline.llm.alignment import align
from downline.llm.queries import aligned_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: odd spaces, scripts and marks, strings of special tokens, repeated texts, one long text.
TEXTS = [None, "", " ", "a  b", "a ▁ mark", "<s> <|endoftext|> end", "é①日本 \x00 tab\t", "The cat sat.", "The cat sat.",
         *(f"The cat number {i} sat on mat {i % 7}, ünd  slept" for i in range(60)), "the the " * 3000]


def _spelled():
    """Byte strings of the ids of both sides, from the tokenizers' own files."""
    a = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(c): c for c in plain} | {chr(256 + i): c for i, c in enumerate(sorted({*range(256)} - {*plain}))}
    return (lambda text: [(i, len([letters[c] for c in a.id_to_token(i)])) for i in a.encode(" " + text, add_special_tokens=False).ids],
            lambda text: [(i, 1 if b.is_byte(i) else len(b.id_to_piece(i).replace("▁", " ").encode())) for i in b.encode(text)])


def expected(texts):
    side_a, side_b = _spelled()
    links, groups = {}, {}
    for i, text in enumerate(texts):
        links[i], groups[i] = [], ""
        if not text or "▁" in text:
            continue
        spans = []
        for tokens in (side_a(text), side_b(text)):
            ends = [sum(n for _, n in tokens[:k + 1]) for k in range(len(tokens))] if len(tokens) < 200 else None
            if ends is None:
                ends, at = [], 0
                for _, n in tokens:
                    at += n
                    ends.append(at)
            spans.append([(token, end - n, end) for (token, n), end in zip(tokens, ends)])
        a, b = spans
        first = 0
        for token, start, end in a:
            while b[first][2] <= start:
                first += 1
            at = first
            while at < len(b) and b[at][1] < end:
                links[i].append((token, b[at][0]))
                at += 1
        both = sorted({end for *_, end in a} & {end for *_, end in b})
        parts = defaultdict(lambda: ([], []))
        for side, tokens in enumerate((a, b)):
            cut = iter(both)
            bound = next(cut)
            for token, _, end in tokens:
                while end > bound:
                    bound = next(cut)
                parts[bound][side].append(str(token))
        groups[i] = ";".join("|".join(map(",".join, parts[bound])) for bound in both)
        links[i] = links[i], len(a), len(b), len(both)
    pairs = Counter(pair for found in links.values() if found for pair in set(found[0]))
    most = defaultdict(int)
    for (a, _), n in pairs.items():
        most[a] = max(most[a], n)
    rows = set()
    for i, found in links.items():
        own, n_a, n_b, n_groups = found or ([], 0, 0, 0)
        rows.add((i, n_a, n_b, n_groups, len(own), sum(pairs[p] == most[p[0]] for p in own), sum(pairs[p] for p in own),
                  hashlib.sha256(groups[i].encode()).hexdigest() if groups[i] else ""))
    return rows, pairs, Counter(p for found in links.values() if found for p in found[0])


@pytest.mark.parametrize("places", [4096, 16])
def test_every_document_and_pair(spark, tmp_path, monkeypatch, places):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 1000 if places == 16 else 4_000_000)
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    want, documents, links = expected(TEXTS)
    assert {tuple(r) for r in aligned_tokens(spark, str(tmp_path)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256").collect()} == want
    found = align(rows, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")).pairs()
    assert {(r.a_id, r.b_id): (r.documents, r.links) for r in found.collect()} == {p: (documents[p], links[p]) for p in links}


def test_frequent_pairs_become_bitmaps(spark):
    rows = spark.createDataFrame([(i, "same words " * (1 + i % 3)) for i in range(700)], "doc_id long, text string").coalesce(1)
    found = align(rows, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert found.rows.filter("octet_length(bits) = 512").count() > 0
    totals = {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in found.documents().collect()}
    pairs = {(r.a_id, r.b_id): r.documents for r in found.pairs().collect()}
    assert max(pairs.values()) == 700 and totals[0][0] < totals[1][0] < totals[2][0]
    assert totals[0] == totals[699] and totals[0][2] >= 2 * 700


def test_nothing_to_align(spark):
    none = spark.createDataFrame([], "doc_id string, text string")
    found = align(none, os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model"))
    assert found.documents().count() == found.pairs().count() == 0
