"""Ordered numbering and running totals without a single-partition window.

A window with ``orderBy`` and no ``partitionBy`` sends every row to one task.
Here rows are first grouped into blocks of a key that follows the order
(a time bucket, a record-number range, the top bits of a hash). Each block is
ranked or summed on its own, and a small table of per-block totals gives
each block its offset. Every task sees at most one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, block: Column, order_cols: Sequence[Column | str],
                   sums: dict[str, Column], partition_cols: Sequence[str] = ()) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order_cols`` order.

    ``block`` must not decrease along the order; ``partition_cols`` restart
    the sums. The totals include the current row.
    """
    parts = list(partition_cols)
    blocked = df.withColumn("_block", block)
    for name, value in sums.items():
        blocked = blocked.withColumn(f"_v_{name}", value)
    block_totals = blocked.groupBy(*parts, "_block").agg(
        *[F.sum(f"_v_{name}").alias(f"_t_{name}") for name in sums])
    earlier = (Window.partitionBy(*parts).orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = block_totals.select(
        *parts, "_block",
        *[F.coalesce(F.sum(f"_t_{name}").over(earlier), F.lit(0)).alias(f"_o_{name}")
          for name in sums])
    inside = (Window.partitionBy(*parts, "_block").orderBy(*order_cols)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    out = blocked.join(offsets, [*parts, "_block"])
    for name in sums:
        out = out.withColumn(name, F.col(f"_o_{name}") + F.sum(f"_v_{name}").over(inside))
    drop = ["_block", *[f"_v_{n}" for n in sums], *[f"_o_{n}" for n in sums]]
    return out.drop(*drop)


def ordered_index(df: DataFrame, name: str, block: Column,
                  order_cols: Sequence[Column | str],
                  partition_cols: Sequence[str] = (), start: int = 0) -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order_cols`` order (ties need a unique order)."""
    out = running_totals(df, block, order_cols, {name: F.lit(1).cast("bigint")}, partition_cols)
    return out.withColumn(name, (F.col(name) - F.lit(1 - start)).cast("bigint"))


def hash_block(hash_col: Column, bits: int = 10) -> Column:
    """Top ``bits`` of a 64-bit hash: an order-preserving block of about 2**bits equal parts."""
    return F.shiftright(hash_col, 64 - bits)
