"""Order-dependent values within a key, computed without sending a whole key to one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sorts every row of a key in one task, so a
camera holding a third of the rows becomes a third of the job. These helpers cut each key into
blocks of a monotone block column (for example ``offset div 2**20``), compute the value inside a
block with a bounded window, and stitch blocks together through a small per-block summary that
is one row per (key, block). The results are exact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = "_blk"


def with_block(df: DataFrame, block: Column) -> DataFrame:
    """Tag rows with a block number; ``block`` must not decrease along the row order."""
    return df.withColumn(BLOCK, block)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    out: str,
) -> DataFrame:
    """Row number from 1 within ``keys`` in ``order``.

    Inside a block a bounded window numbers the rows; each block then adds the number of rows of
    all earlier blocks of its key, taken from a per-block count table.
    """
    keys = list(keys)
    b = with_block(df, block)
    local = b.withColumn("_loc", F.row_number().over(Window.partitionBy(*keys, BLOCK).orderBy(*order)))
    # Aggregating the windowed rows reuses their (keys, block) partitioning: no second shuffle.
    sizes = local.groupBy(*keys, BLOCK).agg(F.max("_loc").alias("_n"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, BLOCK, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    return (
        local.join(starts, keys + [BLOCK])
        .withColumn(out, (F.col("_start") + F.col("_loc")).cast("bigint"))
        .drop("_start", "_loc", BLOCK)
    )


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    order_value: Column,
    block: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<v>`` for each value column: the value of the previous row within ``keys``.

    ``order_value`` is a sortable expression equal to the row order (a struct of the order
    columns); it picks the last row of every block for the hand-over to the next block.
    """
    keys = list(keys)
    values = list(values)
    b = with_block(df, block).withColumn("_ord", order_value)
    inner = Window.partitionBy(*keys, BLOCK).orderBy(*order)
    lagged = b.select(
        "*",
        F.row_number().over(inner).alias("_rn"),
        *[F.lag(v).over(inner).alias(prefix + v) for v in values],
    )
    last = lagged.groupBy(*keys, BLOCK).agg(F.max_by(F.struct(*values), "_ord").alias("_last"))
    before = Window.partitionBy(*keys).orderBy(BLOCK)
    handover = last.select(*keys, BLOCK, F.lag("_last").over(before).alias("_handover"))
    joined = lagged.join(handover, keys + [BLOCK])
    return joined.select(
        *[c for c in lagged.columns if c not in {BLOCK, "_ord", "_rn", *[prefix + v for v in values]}],
        *[
            F.when(F.col("_rn") == 1, F.col("_handover")[v]).otherwise(F.col(prefix + v)).alias(prefix + v)
            for v in values
        ],
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    value: str,
    out: str,
    include_current: bool = True,
) -> DataFrame:
    """Running maximum of ``value`` within ``keys`` in ``order`` (optionally excluding the row)."""
    keys = list(keys)
    b = with_block(df, block)
    upper = 0 if include_current else -1
    inner = Window.partitionBy(*keys, BLOCK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = b.withColumn("_lmax", F.max(value).over(inner))
    peaks = local.groupBy(*keys, BLOCK).agg(F.max(value).alias("_bmax"))
    before = Window.partitionBy(*keys).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    carried = peaks.select(*keys, BLOCK, F.max("_bmax").over(before).alias("_cmax"))
    return (
        local.join(carried, keys + [BLOCK])
        .withColumn(out, F.greatest("_lmax", "_cmax"))
        .drop("_lmax", "_cmax", BLOCK)
    )
