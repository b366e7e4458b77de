"""Exact ranking at scale.

``row_number()`` over an unpartitioned window runs in a single task. These
helpers give the same exact 1..N numbering with a distributed range sort:

1. sort globally (range-partitioned, so every task gets a slice of the key space),
2. cut lineage so every later read sees the same partitions in the same order,
3. count rows per partition (a table with one row per partition),
4. rank = rows in earlier partitions + position inside the partition.

Only the per-partition counts are broadcast; their size is the partition count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.sources.storage import materialize

_PID = "__rank_pid"
_MID = "__rank_mid"
_PART, _VALUE, _CARRY = "__sum_part", "__sum_value", "__sum_carry"


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1..N in ``order_by`` order; the order must be total (unique) for stable keys."""
    ordered = materialize(df.orderBy(*order_by))
    positioned = ordered.withColumn(_PID, F.spark_partition_id()).withColumn(_MID, F.monotonically_increasing_id())
    counts = positioned.groupBy(_PID).agg(F.count(F.lit(1)).alias("__rank_n"))
    before = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_PID, F.coalesce(F.sum("__rank_n").over(before), F.lit(0)).alias("__rank_off"))
    within = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    ranked = positioned.join(F.broadcast(offsets), _PID, "inner")
    return ranked.withColumn(name, (F.col("__rank_off") + within + 1).cast("long")).drop(
        _PID, _MID, "__rank_off"
    )


def with_sum_before(
    df: DataFrame, value: Column, order_by: Sequence[Column], part: Column, name: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``name``, the sum of ``value`` over all earlier rows of the group in ``order_by`` order.

    ``part`` is a column that never falls in that order, such as the day of a time. Rows are
    summed within each part, and each part carries on from those before it. So the rows of a
    large group are spread over its parts, and one task only sees a group's list of parts.
    Null group values are a group.
    """
    keys = [*group_cols, _PART]
    rows = df.withColumn(_VALUE, value).withColumn(_PART, part)
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy(*keys).agg(F.sum(_VALUE).alias(_VALUE))
    carried = sums.select(*(F.col(k).alias(f"{k}__of") for k in keys), F.coalesce(F.sum(_VALUE).over(before), F.lit(0)).alias(_CARRY))
    inside = Window.partitionBy(*keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn(name, F.coalesce(F.sum(_VALUE).over(inside), F.lit(0)))
    found = rows.join(carried, reduce(Column.__and__, (F.col(k).eqNullSafe(F.col(f"{k}__of")) for k in keys)))
    return found.select(*df.columns, (F.col(name) + F.col(_CARRY)).cast("long").alias(name))


def band_from_rank(rank: Column, n: Column, bands: int, highest_first: bool) -> Column:
    """Equal-count band of a 1..N rank, cut at floor(N * i / bands).

    With ``highest_first`` rank 1 gets the top band (``bands``); otherwise band 1.
    Equal values may land in different bands, as the ranks are unique.
    """
    expr = None
    for i in range(1, bands):
        cut = F.floor(n.cast("long") * F.lit(i) / F.lit(bands))
        value = F.lit(bands - i + 1) if highest_first else F.lit(i)
        expr = F.when(rank <= cut, value) if expr is None else expr.when(rank <= cut, value)
    last = F.lit(1) if highest_first else F.lit(bands)
    return (expr.otherwise(last) if expr is not None else last).cast("int")
