"""Dense frame numbers 1..last per sequence, generated in parallel.

Empty frames still age tracks, so several jobs need every frame number, not only those with
detections. One explode per sequence would make one task generate a whole long sequence; the
spine is generated in two steps instead: blocks of frame numbers per sequence, spread over the
cluster, then the frames of each block.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPINE_BLOCK = 4096


def frame_spine(lengths: DataFrame, seq: str, last: str, frame: str = "frame", block: int = SPINE_BLOCK) -> DataFrame:
    """One row per ``seq`` and frame from 1 to ``last`` (sequences with ``last < 1`` give none)."""
    n = int(lengths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = lengths.where(F.col(last) >= 1).select(
        seq, last, F.explode(F.sequence(F.lit(0), F.floor((F.col(last) - 1) / block))).alias("_b")
    )
    return (
        blocks.repartition(n, seq, "_b")
        .select(
            seq,
            F.explode(
                F.sequence(F.col("_b") * block + 1, F.least(F.col(last), (F.col("_b") + 1) * block))
            ).alias(frame),
        )
        .select(seq, F.col(frame).cast("bigint").alias(frame))
    )
