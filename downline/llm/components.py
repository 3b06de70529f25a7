"""Connected components of links between numbered nodes, as Spark jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from downline.llm.hotkeys import join_counted
from downline.sources.storage import storage_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (``a``, ``b``): the smallest node it reaches.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones.  Rounds grow with the
    logarithm of the longest chain.  Each is written to the checkpoint folder.
    Without links there are no rows; a link with a null end counts as none.
    """
    storage_root(links.sparkSession)

    def hand_on(rows: DataFrame) -> DataFrame:
        """Pairs (neighbour, smallest neighbour or self) of each node ``a`` in ``rows``."""
        least = rows.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("n")).checkpoint()
        return join_counted(rows, least, ["a"], "n")

    def tidy(rows: DataFrame) -> DataFrame:
        return rows.filter("a != b").distinct().checkpoint()

    # From here on a > b.
    links = tidy(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).dropna())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = tidy(hand_on(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        lower = hand_on(links)
        links = tidy(lower.select(F.col("b").alias("a"), F.col("least").alias("b"))
                     .unionByName(lower.select("a", F.col("least").alias("b"))))
