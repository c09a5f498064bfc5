"""Consecutive, repeatable numbering without a single-partition window.

A global ``row_number()`` moves every row into one task, and
``monotonically_increasing_id`` leaves gaps. Here rows are range-partitioned
on the order key and written to reliable storage (range bounds come from
sampling, so a recomputation could otherwise move rows between partitions).
Each partition's row count goes into a table with one row per partition; its
running total gives each partition's starting offset, which is added to a
``row_number`` inside the partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from folio.session import materialize


def running_total(df: DataFrame, order: Sequence[str | Column], weight: str | Column | None,
                  name: str, inclusive: bool = True) -> DataFrame:
    """Attach the running total of ``weight`` (1 per row when None) in ``order``.

    ``order`` must be unique per row. With ``inclusive=False`` the total covers
    only the rows before each row (0 for the first). Work is spread over
    range partitions; only the per-partition counts meet in one place.
    """
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    w_col = F.lit(1).cast("long") if weight is None else (
        F.col(weight) if isinstance(weight, str) else weight).cast("long")
    ranged = (df.withColumn("_w", F.coalesce(w_col, F.lit(0).cast("long")))
              .repartitionByRange(*order_cols)
              .withColumn("_part", F.spark_partition_id()))
    ranged = materialize(ranged)
    per_part = ranged.groupBy("_part").agg(F.sum("_w").alias("_part_total"))
    # One row per partition: a bounded table, safe to order globally and broadcast.
    offsets = per_part.select(
        "_part",
        F.coalesce(F.sum("_part_total").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0).cast("long")).alias("_offset"))
    within = Window.partitionBy("_part").orderBy(*order_cols)
    frame = within.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = F.coalesce(F.sum("_w").over(frame), F.lit(0).cast("long"))
    return (ranged.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + local).cast("long"))
            .drop("_w", "_part", "_offset"))


def number_rows(df: DataFrame, order: Sequence[str | Column], name: str, start: int | Column = 1
                ) -> DataFrame:
    """Number rows consecutively from ``start`` in ``order`` (unique per row)."""
    numbered = running_total(df, order, None, "_pos")
    start_col = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (F.col("_pos") - 1 + start_col).cast("long")).drop("_pos")
