"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from framelake.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node around it."""
    around = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = around.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    return around.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them (links run from large to small)."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = links.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.unionByName(lowest.select("a", F.col("low").alias("b"))).distinct()


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every linked node that isn't the smallest of its component.

    ``links`` has columns ``a`` and ``b``; nulls and links of a node to itself say nothing and are
    ignored, an empty table gives an empty result. Each pass writes its links to the checkpoint
    folder, so a lost executor costs one pass and plans stay short. The number of passes grows
    with the logarithm of the longest chain.
    """
    links = materialize(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before = _state(links)
    while before[0]:
        links = materialize(_small_star(_large_star(links)))
        now = _state(links)
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
