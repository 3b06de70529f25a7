"""Which tokens of two tokenizers stand for the same text, counted over a corpus.

Two tokens of one text are linked if their byte ranges overlap.  Every pair of ids
has an inverted list: the documents that hold it linked, as compressed bitmaps.

1. Documents are numbered in blocks.  Each pair has a bitmap for each block, or a list of
   places while that is shorter.  Plane ``p`` of a pair holds the documents in whose number of
   links bit ``p`` is set, so the planes also give the number of links.
2. Blocks share no document, so a pair's whole bitmap is the union of its blocks', and the
   counts of set bits add up to its number of documents.
3. The pairs' counts go back to the documents along the same bitmaps.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.llm.hotkeys import join_counted
from downline.llm.packing import SPLIT
from downline.sources.storage import new_version_path, storage_root, write_table

# A block ends with so many documents, or with so many bytes of text.
PLACES, BLOCK_BYTES = 4096, 4_000_000

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
_PAIR = 1 << 20  # more than the ids of either vocabulary


class Vocabularies:
    """A byte-level vocabulary (A) and a SentencePiece model (B), with the bytes of each token."""

    def __init__(self, ranks_file: str, model_file: str):
        import sentencepiece
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.b_bytes = [bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(x) for x in own]) for own in (self.a_bytes, self.b_bytes))
        # Each id as text, followed by a comma, a bar or a semicolon.
        most = max(len(self.a_bytes), len(self.b_bytes))
        self.written = np.array([f"{i}{mark}" for mark in ",|;" for i in range(most)], object).reshape(3, most)

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none if they do not spell the same bytes, and none for an empty text."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        a, b = self.a.encode_ordinary(" " + text), self.b.encode(text)
        data = b" " + text.encode()
        if b"".join(map(self.a_bytes.__getitem__, a)) != data or b"".join(map(self.b_bytes.__getitem__, b)) != data:
            return none, none
        return np.array(a, np.int64), np.array(b, np.int64)


def linked(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of all overlapping pairs, from the ascending byte ends of both sides.

    Between two neighbouring ends of either side lies one token of each, and no pair has two such stretches.
    """
    ends = np.sort(np.concatenate([a_ends, b_ends]), kind="stable")
    ends = ends[np.append(True, ends[1:] != ends[:-1])[:len(ends)]]
    return np.searchsorted(a_ends, ends), np.searchsorted(b_ends, ends)


def written_groups(a: np.ndarray, b: np.ndarray, a_ends: np.ndarray, b_ends: np.ndarray, written: np.ndarray) -> np.ndarray:
    """Pieces of text that spell ``a1,a2|b1;a3|b2,b3;``: a group ends where tokens of both sides end."""
    closes_a, closes_b = np.isin(a_ends, b_ends, assume_unique=True), np.isin(b_ends, a_ends, assume_unique=True)
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
    out = np.empty(len(a) + len(b), object)
    # Before a group's A tokens stand the B tokens of all earlier groups, before its B tokens also its own A tokens.
    out[np.arange(len(a)) + np.append(0, last_b + 1)[group_a]] = written[closes_a * 1, a]
    out[np.arange(len(b)) + last_a[group_b] + 1] = written[closes_b * 2, b]
    return out


def _postings(pair: np.ndarray, place: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Bit planes of every pair of one block, from its links."""
    keys, links = np.unique(pair * PLACES + place, return_counts=True)
    lowest = links & -links
    for plane in range(int(links.max(initial=0)).bit_length()):
        own = (links >> plane) & 1 == 1
        pairs, places = np.divmod(keys[own], PLACES)
        starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
        sizes = np.diff(np.append(starts, len(pairs)))
        # Each document counts once for a pair: in the lowest of its planes.
        counted = np.add.reduceat((lowest[own] == 1 << plane).astype(np.int64), starts) if len(starts) else starts
        short = 2 * sizes < PLACES // 8
        of_short = np.repeat(short, sizes)
        offsets = np.append(0, np.cumsum(2 * sizes[short])).astype(np.int32)
        lists = pa.Array.from_buffers(pa.binary(), int(short.sum()), [None, pa.py_buffer(offsets.tobytes()),
                                                                     pa.py_buffer(places[of_short].astype("<u2").tobytes())])
        bits = np.zeros((int((~short).sum()), PLACES), np.uint8)
        bits[np.repeat(np.arange(len(bits)), sizes[~short]), places[~of_short]] = 1
        maps = pa.array([row.tobytes() for row in np.packbits(bits, axis=1)], pa.binary())
        for chosen, data in ((short, lists), (~short, maps)):
            if len(data):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[starts[chosen]]), pa.array(np.full(len(data), plane, np.int32)),
                                                  pa.array(counted[chosen]), pa.array(sizes[chosen] << plane), data],
                                                 ["pair", "plane", "documents", "links", "bits"])


def _scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums over each document's links; rows come sorted by block."""

    def result(block: int, sums: np.ndarray) -> pa.RecordBatch:
        places = np.flatnonzero(sums[0])
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(places), block)), pa.array(places.astype(np.int32)),
                                           *(pa.array(x[places]) for x in sums)], ["block", "place", "count_sum", "n_best"])

    now, sums = None, np.zeros((2, PLACES), np.int64)
    for batch in batches:
        blocks = batch.column("block").to_numpy()
        weights = np.stack([batch.column(c).to_numpy() for c in ("weight", "best")])
        bits = batch.column("bits")
        sizes = np.array([len(x) for x in bits.to_pylist()])
        cuts = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        for first, last in zip([0, *cuts], [*cuts, len(blocks)]):
            if first == last:
                continue
            if now != blocks[first]:
                if now is not None:
                    yield result(now, sums)
                now, sums = blocks[first], np.zeros((2, PLACES), np.int64)
            own, size, weight = bits.slice(first, last - first).to_pylist(), sizes[first:last], weights[:, first:last]
            whole = size == PLACES // 8
            places = np.frombuffer(b"".join(x for x, dense in zip(own, whole) if not dense), "<u2")
            for total, w in zip(sums, weight):
                np.add.at(total, places, np.repeat(w[~whole], size[~whole] // 2))
            if whole.any():
                dense = np.frombuffer(b"".join(x for x, dense in zip(own, whole) if dense), np.uint8)
                sums += weight[:, whole] @ np.unpackbits(dense.reshape(-1, PLACES // 8), axis=1).astype(np.int64)
    if now is not None:
        yield result(now, sums)


def _find(batches: Iterator[pa.RecordBatch], ranks_file: str, model_file: str) -> Iterator[pa.RecordBatch]:
    """Rows of documents and of postings, block by block."""
    tokens = Vocabularies(ranks_file, model_file)
    block = TaskContext.get().partitionId() << 32

    def rows(**columns: pa.Array) -> pa.RecordBatch:
        size = len(next(iter(columns.values())))
        return pa.RecordBatch.from_arrays([columns.get(f.name, pa.nulls(size, f.type)).cast(f.type) for f in schema], schema=schema)

    def close(keys: list[pa.Array], sides: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        n_a, n_b = (np.array([len(x[i]) for x in sides]) for i in (0, 1))
        a, b = (np.concatenate([x[i] for x in sides]) for i in (0, 1))
        a_ends, b_ends = np.cumsum(tokens.a_lengths[a]), np.cumsum(tokens.b_lengths[b])
        at_a, at_b = linked(a_ends, b_ends)
        owner = np.repeat(np.arange(len(sides)), n_a)
        place = owner[at_a]
        written = written_groups(a, b, a_ends, b_ends, tokens.written)
        ends = np.cumsum(n_a + n_b)
        groups = ["".join(written[last - size:last].tolist())[:-1] for last, size in zip(ends, n_a + n_b)]
        own = pa.array(np.full(len(sides), block))
        yield rows(block=own, place=pa.array(np.arange(len(sides))), key=pa.concat_arrays(keys), n_a=pa.array(n_a), n_b=pa.array(n_b),
                   n_groups=pa.array(np.bincount(owner[np.isin(a_ends, b_ends, assume_unique=True)], minlength=len(sides))),
                   n_links=pa.array(np.bincount(place, minlength=len(sides))),
                   groups_sha256=pa.array([hashlib.sha256(x.encode()).hexdigest() if x else "" for x in groups]))
        for found in _postings(a[at_a] * _PAIR + b[at_b], place):
            yield rows(block=pa.array(np.full(found.num_rows, block)), **dict(zip(found.schema.names, found.columns)))

    keys, sides, size, schema = [], [], 0, None
    for batch in batches:
        if schema is None:
            schema = pa.schema([("block", pa.int64()), ("place", pa.int32()), ("key", batch.schema.field("key").type),
                                *((c, pa.int64()) for c in _COUNTS), ("groups_sha256", pa.string()), ("pair", pa.int64()),
                                ("plane", pa.int32()), ("documents", pa.int64()), ("links", pa.int64()), ("bits", pa.binary())])
        for row, text in enumerate(batch.column("text")):
            text = text.as_py()
            keys.append(batch.column("key").slice(row, 1))
            sides.append(tokens.encode(text))
            size += len(text or "")
            if len(sides) == PLACES or size >= BLOCK_BYTES:
                yield from close(keys, sides)
                keys, sides, size, block = [], [], 0, block + 1
    if sides:
        yield from close(keys, sides)


@dataclass(frozen=True)
class Alignment:
    """The links of a corpus, written once: a row for each document and one for each bitmap."""

    rows: DataFrame
    key: str

    def _pairs(self) -> DataFrame:
        return (self.rows.filter("pair is not null").groupBy("pair")
                .agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"), F.count("*").alias("bitmaps"))
                .withColumn("a_id", F.shiftright("pair", 20).cast("int")))

    def pairs(self) -> DataFrame:
        """``a_id``, ``b_id``, ``documents`` that hold the pair linked, and its ``links`` in all."""
        return self._pairs().select("a_id", (F.col("pair") % _PAIR).cast("int").alias("b_id"), "documents", "links")

    def documents(self) -> DataFrame:
        """How well each document's links agree with the corpus.

        Returns the key, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``; ``n_best``, the links whose pair is in as
        many documents as any pair of its A id; ``count_sum``, the pairs' documents summed over all
        links; and ``groups_sha256``.  Texts without tokens have zeros and an empty digest.
        """
        pairs = self._pairs().checkpoint()
        # One row for each id of the vocabulary at most.
        best = pairs.groupBy("a_id").agg(F.max("documents").alias("most"))
        pairs = pairs.join(F.broadcast(best), "a_id").select(
            "pair", "bitmaps", F.col("documents").alias("weight"), (F.col("documents") == F.col("most")).cast("long").alias("best")).checkpoint()
        postings = self.rows.filter("pair is not null").select("block", "pair", "plane", "bits")
        times = lambda c: F.call_function("shiftleft", F.col(c), F.col("plane")).alias(c)
        scores = (join_counted(postings, pairs, ["pair"], "bitmaps").select("block", "bits", times("weight"), times("best"))
                  .repartition("block").sortWithinPartitions("block")
                  .mapInArrow(_scores, "block long, place int, count_sum long, n_best long"))
        zero = lambda c: F.coalesce(c, F.lit(0)).alias(c)
        return (self.rows.filter("pair is null").join(scores, ["block", "place"], "left")
                .select(F.col("key").alias(self.key), *_COUNTS, zero("n_best"), zero("count_sum"), "groups_sha256"))


def align(documents: DataFrame, ranks_file: str, model_file: str, key: str = "doc_id", text: str = "text") -> Alignment:
    """Link the tokens of a byte-level vocabulary (A) and a SentencePiece model (B) in every whole text.

    A gets a space before the text, as B adds one by itself.  Texts that are null or empty, or that
    either side does not give back byte by byte, have no tokens.  Special tokens are plain text.  Rows that
    repeat a key are documents of their own.  Both files must be readable on every executor.
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    found = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        partial(_find, ranks_file=ranks_file, model_file=model_file),
        f"block long, place int, key {kind}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
        "pair long, plane int, documents long, links long, bits binary")
    return Alignment(write_table(found, new_version_path(storage_root(spark), "alignment")), key)
