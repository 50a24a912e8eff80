"""Consecutive surrogate keys at scale.

``monotonically_increasing_id`` leaves gaps and a window without a partition
runs in one task. Here the rows are range-partitioned by the whole sort key,
sorted and written once with their position inside the partition; the
partitions are counted and each row adds the rows of the partitions before
its own. There is one shuffle at every size, and no row passes through the
driver. The numbering depends only on the data, never on the partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.sources.interim import materialize

# Bits that monotonically_increasing_id keeps for the row inside a partition.
ROW_BITS = 33


def assign_identity(df: DataFrame, order_by: list[str], column: str, start: int,
                    rows_per_range: int = 1_000_000) -> DataFrame:
    """Add ``column`` = start, start + 1, ... in ``order_by`` order.

    Rows equal in every ``order_by`` column get an arbitrary but consecutive
    order, so callers pass a unique key last. The number of ranges grows
    with the rows, at ``rows_per_range`` each, and is never below the
    session's shuffle partitions.
    """
    spark = df.sparkSession
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-df.count() // rows_per_range))
    ranged = materialize(
        df.repartitionByRange(ranges, *order_by).sortWithinPartitions(*order_by)
        .withColumn("__at", F.monotonically_increasing_id()), "numbering")
    part = F.shiftright("__at", ROW_BITS)
    counts = ranged.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    # One row per range: the running sum is over counts, not over rows.
    before = counts.select("__part", (F.sum("__n").over(Window.orderBy("__part")) - F.col("__n")).alias("__before"))
    return (ranged.withColumn("__part", part).join(F.broadcast(before), "__part")
            .withColumn(column, (F.lit(start) + F.col("__before")
                                 + F.col("__at").bitwiseAND(F.lit((1 << ROW_BITS) - 1))).cast("bigint"))
            .drop("__at", "__part", "__before"))
