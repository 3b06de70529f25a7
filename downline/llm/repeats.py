"""Removal of every byte that lies in a long string found more than once.

A string repeats if its ``length`` bytes also start anywhere else.  Sorting all suffixes
would take a row for each byte, so only sampled suffixes, the anchors, are compared:
each string of ``length`` bytes has one, the place of its smallest rolling hash, at the same
distance from its start wherever the string stands.  The results for
all other starts follow from the anchors:

1. Anchors whose whole neighbourhood (all strings they stand for) is found twice are
   repeated throughout.  Most anchors end here, or start with bytes found nowhere else.
2. At the edges of repeated passages anchors share their first bytes but not the whole
   neighbourhood.  One of each kind is kept, and its strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from downline.llm.hotkeys import join_counted
from downline.llm.winnowing import rightmost_least, rolling_hashes
from downline.sources.storage import checkpoint_and_free, storage_root

# Kinds of neighbourhoods with equal first bytes that one task compares at once.
KINDS_AT_ONCE = 5000

_SPAN = "text_key long, start long, end long"


def _signed(values) -> pa.Array:
    return pa.array(np.array(values, np.uint64).view(np.int64))


def _find_anchors(batches: Iterator[pa.RecordBatch], length: int, gram: int) -> Iterator[pa.RecordBatch]:
    reach = length - gram
    for batch in batches:
        keys, places, heads, kinds, more = [], [], [], [], []
        for key, text in zip(batch.column("text_key").to_pylist(), batch.column("text")):
            data = (text.as_py() or "").encode()
            if len(data) < length:
                continue
            for at in rightmost_least(rolling_hashes(np.frombuffer(data, np.uint8), gram), reach + 1).tolist():
                first = max(0, at - reach)
                whole = xxhash.xxh3_128_intdigest(data[first:at + length], seed=at - first)
                keys.append(key)
                places.append(at)
                heads.append(xxhash.xxh3_64_intdigest(data[at:at + gram]))
                kinds.append(whole >> 64)
                more.append(whole & 0xFFFFFFFFFFFFFFFF)
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(places, pa.int32()), *map(_signed, (heads, kinds, more))],
                                         ["text_key", "place", "head", "k1", "k2"])


def _strings(batch: pa.Table, length: int) -> tuple[np.ndarray, ...]:
    """All strings of the neighbourhoods: row, start in the text, distance to the anchor, hash."""
    parts = [x.as_py() for x in batch["bytes"]]
    hashes = rolling_hashes(np.frombuffer(b"".join(parts), np.uint8), length)
    sizes = np.array([len(x) for x in parts])
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(parts)), counts)
    inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = batch["first"].to_numpy()[row] + inside
    return row, start, batch["place"].to_numpy()[row] - start, hashes[np.repeat(np.cumsum(sizes) - sizes, counts) + inside]


def _compare(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Spans of the strings that two neighbourhoods with one head share; rows come sorted by head."""

    def spans(rows: pa.Table) -> pa.RecordBatch:
        row, start, distance, hashes = _strings(rows, length)
        keys = np.stack([rows["head"].to_numpy()[row], distance, hashes.view(np.int64)])
        order = np.lexsort(keys)
        same = (keys[:, order[1:]] == keys[:, order[:-1]]).all(axis=0)
        repeated = np.zeros(len(row), bool)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = True
        row, start = row[repeated], start[repeated]
        begins = np.append(True, (row[1:] != row[:-1]) | (start[1:] != start[:-1] + 1))[:len(row)]
        ends = np.append(begins[1:], True)[:len(row)]
        return pa.RecordBatch.from_arrays([pa.array(rows["text_key"].to_numpy()[row[begins]]), pa.array(start[begins]),
                                           pa.array(start[ends] + length)], ["text_key", "start", "end"])

    held = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        heads = rows["head"].to_numpy()
        last = int(np.searchsorted(heads, heads[-1])) if len(heads) else 0
        while last >= KINDS_AT_ONCE:
            cut = int(np.searchsorted(heads[:last], heads[KINDS_AT_ONCE - 1], side="right"))
            yield spans(rows.slice(0, cut))
            rows, heads, last = rows.slice(cut), heads[cut:], last - cut
        held = rows.to_batches()
    if held:
        yield spans(pa.Table.from_batches(held))


def repeated_spans(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """``text_key`` and ``start`` and ``end`` in bytes of all repeated strings, some of them overlapping.

    ``documents`` has ``text_key`` and ``text``; equal texts have one key.
    """
    reach = length - gram
    storage_root(documents.sparkSession)
    anchors = checkpoint_and_free(documents.mapInArrow(partial(_find_anchors, length=length, gram=gram),
                                                       "text_key long, place int, head long, k1 long, k2 long"))
    whole = ["head", "k1", "k2"]
    kinds = (anchors.groupBy(*whole).agg(F.count("*").alias("n"), F.min(F.struct("text_key", "place")).alias("one")))
    heads = anchors.groupBy("head").agg(F.count("*").alias("n")).filter("n > 1")
    kinds = checkpoint_and_free(kinds.join(heads.select("head"), "head", "left_semi"))
    clear = (join_counted(anchors, kinds.filter("n > 1").select(*whole, "n"), whole, "n")
             .select("text_key", F.greatest(F.lit(0), F.col("place") - reach).cast("long").alias("start"),
                     (F.col("place") + length).cast("long").alias("end")))

    # Heads with more than one kind of neighbourhood: the edges.
    mixed = checkpoint_and_free(kinds.groupBy("head").agg(F.count("*").alias("kinds")).filter("kinds > 1"))
    edges = (join_counted(kinds, mixed, ["head"], "kinds")
             .groupBy("one.text_key").agg(F.collect_list(F.struct("one.place", "head", "kinds")).alias("edges")))

    @arrow_udf("array<struct<place: long, first: long, head: long, kinds: long, bytes: binary>>")
    def neighbourhoods(texts: pa.Array, edges: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, edges.to_pylist()):
            data = text.as_py().encode()
            out.append([{**e, "first": max(0, e["place"] - reach),
                         "bytes": data[max(0, e["place"] - reach):e["place"] + length]} for e in own])
        return pa.array(out, pa.list_(pa.struct([(n, pa.int64()) for n in ("place", "first", "head", "kinds")]
                                                + [("bytes", pa.binary())])))

    # Copies of a text are dropped before the shuffle that the join needs anyway.
    one_each = documents.groupBy("text_key").agg(F.any_value("text").alias("text"))
    around = checkpoint_and_free(one_each.join(edges, "text_key")
                                 .select("text_key", F.explode(neighbourhoods("text", "edges")).alias("e")).select("text_key", "e.*"))
    few = (around.filter(F.col("kinds") <= KINDS_AT_ONCE).repartition("head").sortWithinPartitions("head")
           .mapInArrow(partial(_compare, length=length), _SPAN))

    def each_string(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, KINDS_AT_ONCE):
                rows = pa.Table.from_batches([batch.slice(at, KINDS_AT_ONCE)])
                row, start, distance, hashes = _strings(rows, length)
                yield pa.RecordBatch.from_arrays([pa.array(rows["text_key"].to_numpy()[row]), pa.array(start),
                                                  pa.array(rows["head"].to_numpy()[row]), pa.array(distance), pa.array(hashes.view(np.int64))],
                                                 ["text_key", "start", "head", "distance", "hash"])

    # Too many kinds for one task: their strings are counted across all tasks.
    string = ["head", "distance", "hash"]
    strings = (around.filter(F.col("kinds") > KINDS_AT_ONCE)
               .mapInArrow(each_string, "text_key long, start long, head long, distance long, hash long"))
    counted = checkpoint_and_free(strings.groupBy(*string).agg(F.count("*").alias("n")).filter("n > 1"))
    many = (join_counted(strings, counted, string, "n")
            .select("text_key", "start", (F.col("start") + length).alias("end")))
    return clear.unionByName(few).unionByName(many)


def drop_repeated_strings(documents: DataFrame, key: str = "doc_id", text: str = "text",
                          length: int = 400, gram: int | None = None) -> DataFrame:
    """``key``, ``n_bytes``, ``removed`` and ``kept`` of every document.

    ``removed`` lists the longest runs of removed bytes as ``start`` and ``end``; ``kept`` holds
    the other bytes.  A null text is empty.  Texts shorter than ``length`` lose nothing,
    and of a document that is there twice nothing is left in either, if it is that long.
    """
    gram = gram or length * 3 // 8
    texts = documents.select(F.col(key), F.coalesce(text, F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text", F.octet_length("text")))
    spans = (repeated_spans(texts.select("text_key", "text"), length, gram)
             .groupBy("text_key").agg(F.collect_set(F.struct("start", "end")).alias("spans")))

    @arrow_udf("struct<removed: array<struct<start: long, end: long>>, kept: binary>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, own in zip(texts, spans.to_pylist()):
            data, runs = text.as_py().encode(), []
            for span in sorted((s["start"], min(s["end"], len(data))) for s in own or []):
                if runs and span[0] <= runs[-1][1]:
                    runs[-1][1] = max(runs[-1][1], span[1])
                else:
                    runs.append([*span])
            ends = [0, *(end for _, end in runs)]
            starts = [*(start for start, _ in runs), len(data)]
            out.append({"removed": [{"start": a, "end": b} for a, b in runs],
                        "kept": b"".join(data[a:b] for a, b in zip(ends, starts))})
        span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        return pa.array(out, pa.struct([("removed", pa.list_(span)), ("kept", pa.binary())]))

    return (texts.join(spans, "text_key", "left").withColumn("cut", cut("text", "spans"))
            .select(key, F.octet_length("text").cast("long").alias("n_bytes"), "cut.removed", "cut.kept"))
