"""Global row numbering and prefix sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` pulls every row into one task.  Instead the rows
are range-partitioned on the order key, each range gets a running sum of its own, and the
ranges are offset by the totals of the ranges before them.  Only the per-range totals (one row
per range, a number we choose) pass through a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint, shuffle_partitions

_RANGE = "_range_id"
_RANGE_START = "_range_start"


def exclusive_running_sum(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    size_col: str,
    out_col: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``size_col`` over all rows that come earlier in order.

    ``order_cols`` must order the rows totally (no two rows equal on them).  The result is
    materialised in the checkpoint folder, so the numbers stay fixed even if tasks rerun.
    """
    spark = df.sparkSession
    n = num_ranges or shuffle_partitions(spark)
    order = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = reliable_checkpoint(
        df.repartitionByRange(n, *order).withColumn(_RANGE, F.spark_partition_id())
    )
    totals = ranged.groupBy(_RANGE).agg(F.sum(size_col).alias("_range_total"))
    earlier_ranges = Window.orderBy(_RANGE).rowsBetween(Window.unboundedPreceding, -1)
    # One row per range: bounded by the number of ranges, so the broadcast is safe.
    starts = totals.select(
        _RANGE,
        F.coalesce(F.sum("_range_total").over(earlier_ranges), F.lit(0)).alias(_RANGE_START),
    )
    earlier_rows = Window.partitionBy(_RANGE).orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        ranged.join(F.broadcast(starts), _RANGE)
        .withColumn(
            out_col,
            (
                F.col(_RANGE_START)
                + F.coalesce(F.sum(size_col).over(earlier_rows), F.lit(0))
            ).cast("bigint"),
        )
        .drop(_RANGE, _RANGE_START)
    )


def with_row_ordinal(
    df: DataFrame,
    order_cols: Sequence[str | Column],
    out_col: str,
    num_ranges: int | None = None,
) -> DataFrame:
    """Add a dense 0-based row number in ``order_cols`` order."""
    sized = df.withColumn("_one", F.lit(1).cast("bigint"))
    return exclusive_running_sum(sized, order_cols, "_one", out_col, num_ranges).drop("_one")
