"""Near-duplicate groups by SimHash fingerprints and pivot distance tables.

Two fingerprints within ``d`` bits share some of their bit blocks whole, so those that
share enough blocks are brought together.  There a table holds each fingerprint's
distances to fixed reference fingerprints (pivots).  By the triangle inequality two
fingerprints whose distances to any pivot differ by more than ``d`` are further
apart than ``d``; only the pairs that no pivot rules out are compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from downline.llm.components import connected_components
from downline.llm.hotkeys import join_counted
from downline.sources.storage import storage_root

PIVOTS = np.array([xxhash.xxh64_intdigest(str(i)) for i in range(16)], np.uint64)

# Fingerprints that share their blocks are compared with each other at once up to this many.
_SMALL = 32


def simhash(text: Column, words: int) -> Column:
    """64-bit fingerprint of each whole text's shingles of ``words`` words, as a long.

    ASCII capitals count as small letters, and ASCII white space parts words.  A bit
    is set if it is set in more than half of the shingles' hashes, repeats included.
    A text of fewer words is one shingle; one without words, or null, has fingerprint 0.
    """

    @arrow_udf("long")
    def fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        digest = xxhash.xxh64_intdigest
        for texts in batches:
            out = np.zeros(len(texts), np.uint64)
            for row, text in enumerate(texts):
                found = (text.as_py() or "").encode().lower().split()
                if not found:
                    continue
                joined = b" ".join(found)
                ends = np.cumsum([len(w) + 1 for w in found]) - 1
                starts = np.append(0, ends[:-1] + 1)
                last = min(words, len(found)) - 1
                counts = np.zeros(64, np.int64)
                spans = list(zip(starts[:len(found) - last].tolist(), ends[last:].tolist()))
                for at in range(0, len(spans), 65536):
                    hashes = np.array([digest(joined[a:b], 42) for a, b in spans[at:at + 65536]], ">u8")
                    counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
                out[row] = np.packbits(2 * counts > len(spans)).view(">u8")[0]
            yield pa.array(out.view(np.int64))

    return fingerprints(text)


def _close(prints: np.ndarray, table: np.ndarray, a: np.ndarray, b: np.ndarray, distance: int) -> np.ndarray:
    """Which pairs are within ``distance`` bits: pivot by pivot, then bit by bit."""
    alive = np.arange(len(a))
    for pivot in table:
        alive = alive[np.abs(pivot[a[alive]] - pivot[b[alive]]) <= distance]
    return alive[np.bitwise_count(prints[a[alive]] ^ prints[b[alive]]) <= distance]


def link_bucket(prints: np.ndarray, table: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the near fingerprints of one large bucket into the same groups as all pairs would.

    A search from each fingerprint takes what it finds out of the rest, so dense
    groups shrink fast and give one link per fingerprint.
    """
    rest, sources, found = np.arange(len(prints)), [], []
    while len(rest):
        queue, rest = [rest[0]], rest[1:]
        while queue and len(rest):
            at = queue.pop()
            near = _close(prints, table, np.full(len(rest), at), rest, distance)
            queue.extend(rest[near])
            sources.append(np.full(len(near), at))
            found.append(rest[near])
            rest = np.delete(rest, near)
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *sources]), np.concatenate([none, *found])


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``distance`` bits.

    Fingerprints in one group are connected, though not each pair has its own link.
    """
    count = fingerprints.count()
    # The more fingerprints, the more bits they must share to meet: of n blocks, n - distance are equal.
    blocks = distance + 1
    while blocks < distance + 4 and count >> (64 * (blocks - distance) // blocks) > 2:
        blocks += 1
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[i + 1]) - (1 << edges[i]) for i in chosen)
             for chosen in combinations(range(blocks), blocks - distance)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")).alias("bits"))
                     for i, m in enumerate(signed)))
    buckets = fingerprints.select("fingerprint", F.explode(keys).alias("key")).select("key.*", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            columns = [batch.column(i).to_numpy() for i in range(3)]
            if held is not None:
                columns = [np.concatenate(pair) for pair in zip(held, columns)]
            mask, bits, prints = columns
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero((mask != mask[-1]) | (bits != bits[-1])).max(initial=-1)) + 1
            held = [c[last:] for c in columns]
            yield from compare(mask[:last], bits[:last], prints[:last])
        if held is not None:
            yield from compare(*held)

    def compare(mask: np.ndarray, bits: np.ndarray, prints: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(mask) < 2:
            return
        starts = np.flatnonzero(np.append(True, (mask[1:] != mask[:-1]) | (bits[1:] != bits[:-1])))
        sizes = np.diff(np.append(starts, len(mask)))
        shared = np.repeat(sizes > 1, sizes)
        place = (np.arange(len(mask)) - np.repeat(starts, sizes))[shared]
        sizes, unsigned = np.repeat(sizes, sizes)[shared], prints.view(np.uint64)[shared]
        table = np.bitwise_count(unsigned ^ PIVOTS[:, None]).astype(np.int16)
        pairs = []
        for step in range(1, _SMALL):
            a = np.flatnonzero((sizes <= _SMALL) & (place + step < sizes))
            if not len(a):
                break
            near = _close(unsigned, table, a, a + step, distance)
            pairs.append((a[near], a[near] + step))
        for first in np.flatnonzero((place == 0) & (sizes > _SMALL)):
            own = slice(first, first + sizes[first])
            a, b = link_bucket(unsigned[own], table[:, own], distance)
            pairs.append((first + a, first + b))
        for a, b in pairs:
            if len(a):
                own = unsigned.view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(own[a]), pa.array(own[b])], ["a", "b"])

    return (buckets.repartition("mask", "bits").sortWithinPartitions("mask", "bits")
            .mapInArrow(link, "a long, b long").distinct())


def near_duplicates(documents: DataFrame, key: str, text: str, words: int, distance: int) -> DataFrame:
    """One row per document: ``key``, ``fingerprint``, ``component_id`` and ``component``.

    Documents are linked if their fingerprints differ by at most ``distance`` bits.
    ``component_id`` is the smallest key that links reach, null if none of them has a key;
    ``component`` is a number that only that group has.
    """
    storage_root(documents.sparkSession)
    prints = documents.select(F.col(key), simhash(F.col(text), words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).alias("least"), F.count("*").alias("n")).checkpoint()
    roots = connected_components(near_links(distinct.select("fingerprint"), distance)).withColumnRenamed("node", "fingerprint")
    rooted = (distinct.join(roots, "fingerprint", "left")
              .withColumn("component", F.coalesce("root", "fingerprint")).drop("root").checkpoint())
    groups = (rooted.groupBy("component").agg(F.min("least").alias("component_id"), F.count("*").alias("members"))
              .checkpoint())
    labelled = join_counted(rooted, groups, ["component"], "members").select("fingerprint", "n", "component", "component_id")
    return (join_counted(prints, labelled.checkpoint(), ["fingerprint"], "n")
            .select(key, "fingerprint", "component_id", "component"))
