"""Continuous coverage spans per customer (gaps and islands).

Ranges are ordered by start; a range opens a new span when it starts more
than one day after the latest end of all earlier ranges of the customer.
The latest earlier end and the running span number are both prefix scans
(max and sum) that compose across pieces, so a customer's ranges are cut
into start-month chunks, scanned per (customer, chunk), and each chunk is
seeded from a prefix window over per-chunk summaries. An account with a
third of all subscriptions is thus spread over its chunks instead of one
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_ORDER = ("start_date", "end_date", "cust_plan_id")


def _prefix(df: DataFrame, value: str, agg, name: str, inclusive: bool) -> DataFrame:
    """``name`` = agg of ``value`` over the customer's earlier rows (and the
    row itself when inclusive), across chunks."""
    frame_end = Window.currentRow if inclusive else -1
    in_chunk = (Window.partitionBy("customer_id", "__chunk").orderBy(*_ORDER)
                .rowsBetween(Window.unboundedPreceding, frame_end))
    df = df.withColumn("__in", agg(value).over(in_chunk))
    summary = df.groupBy("customer_id", "__chunk").agg(agg(value).alias("__chunk_total"))
    before = Window.partitionBy("customer_id").orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    seeds = summary.select("customer_id", "__chunk", agg("__chunk_total").over(before).alias("__seed"))
    combined = df.join(seeds, ["customer_id", "__chunk"], "left")
    if agg is F.max:
        total = F.greatest("__in", "__seed")
    else:
        total = F.coalesce("__in", F.lit(0)) + F.coalesce("__seed", F.lit(0))
    return combined.withColumn(name, total).drop("__in", "__seed")


def coverage_spans(subscriptions: DataFrame, gap_days: int = 1) -> DataFrame:
    """customer_id, span_start, span_end and the number of subscription rows
    per span; ranges that overlap or start within ``gap_days`` of an earlier
    end join one span, transitively."""
    ranges = (subscriptions.where(F.col("customer_id").isNotNull() & F.col("start_date").isNotNull()
                                  & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date")))
              .select("customer_id", "cust_plan_id", "start_date", "end_date")
              .withColumn("__chunk", F.year("start_date") * 12 + F.month("start_date")))
    ranges = _prefix(ranges, "end_date", F.max, "__prev_end", inclusive=False)
    opens = (F.col("__prev_end").isNull()
             | (F.col("start_date") > F.date_add("__prev_end", gap_days))).cast("int")
    ranges = _prefix(ranges.withColumn("__opens", opens), "__opens", F.sum, "__span", inclusive=True)
    return (ranges.groupBy("customer_id", "__span")
            .agg(F.min("start_date").alias("span_start"), F.max("end_date").alias("span_end"),
                 F.count(F.lit(1)).alias("subscriptions"))
            .select("customer_id", "span_start", "span_end", "subscriptions"))
