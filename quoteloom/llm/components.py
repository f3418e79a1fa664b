"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.session import pin


def _contract(links: DataFrame, up: bool) -> DataFrame:
    """Link each node's neighbours above it (``up``) or below it to the smallest node around it."""
    both = links.union(links.select("b", "a")) if up else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    near = both.join(least, "a")
    if up:
        moved = near.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = near.select(F.col("b").alias("a"), F.col("low").alias("b")).union(least.select("a", F.col("low").alias("b")))
    return moved.where("a != b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and the smallest node of its component, ``root``, for every linked node but the roots.

    ``links`` has two columns ``a`` and ``b``.  Each round contracts the links in
    both directions and is written to the checkpoint folder; the number of rounds
    grows with the logarithm of the longest chain.
    """
    links, before = pin(links.where("a != b").distinct()), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = state
        links = pin(_contract(_contract(links, up=True), up=False))
