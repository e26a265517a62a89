"""Consecutive numbering of rows in a global order, without a single-partition window.

The rows are range-partitioned on the order and sorted within each partition; every row gets
its position inside its partition (adaptive execution may merge neighbouring range partitions
by size, which keeps them in order), the partitions' row counts (one small row per partition)
give each partition's starting offset, and the offsets are added back with a broadcast join
whose size is the number of partitions.  Positions are stored with the rows before the counts
are taken, so both read the same numbering even if a task is re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.session import materialize

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def ordered_index(
    df: DataFrame,
    order: Sequence[Column | str],
    name: str = "idx",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... in ``order``.  Rows equal in ``order`` get adjacent numbers."""
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "ordered-index")
    part = F.shiftright("_rid", _LOCAL_BITS)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    local = F.col("_rid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part"))
    return numbered.withColumn(name, F.col("_start") + local).drop("_rid", "_part", "_start")


def ordered_offsets(
    df: DataFrame,
    order: Sequence[Column | str],
    weight: str,
    name: str = "offset",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over all rows before this one in ``order``.

    The same partition-offset scheme as ``ordered_index``, with sums in place of counts; the
    within-partition running sum is a window partitioned by the range partition.
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    tagged = (
        ranged.sortWithinPartitions(*order)
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    tagged = materialize(tagged, "ordered-offsets")
    part = F.shiftright("_rid", _LOCAL_BITS)
    tagged = tagged.withColumn("_part", part)
    sums = tagged.groupBy("_part").agg(F.sum(weight).alias("_w"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_part", F.coalesce(F.sum("_w").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("_part").orderBy("_rid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = F.coalesce(F.sum(weight).over(inside), F.lit(0))
    out = tagged.withColumn("_local", local).join(F.broadcast(starts), "_part")
    return out.withColumn(name, F.col("_start") + F.col("_local")).drop(
        "_rid", "_part", "_start", "_local"
    )
