"""Keeping the subscriber and subscription tables current from the change
feed read as a stream.

Each micro-batch goes through ``foreachBatch`` into one change table per
entity, which gives late changes their event-time place and counts each
change once. A restart that replays the last batch therefore changes
nothing; Spark's checkpoint restores the source position.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

from subledger.schema import CHANGE_FEED
from subledger.sources.change_table import ChangeTable

# Files that a batch takes in, by their summed size: each batch has a fixed
# cost, so their number follows the data and not how many files hold it.
BATCH_BYTES = 512 * 1024 ** 2


class ChangeStreamState:
    """foreachBatch target and reader of the stream's tables."""

    def __init__(self, spark: SparkSession, state_dir: str, bases: dict[str, DataFrame]):
        self.tables = {e: ChangeTable(spark, f"{state_dir.rstrip('/')}/{e}", e, base) for e, base in bases.items()}

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # The entities' jobs are independent, so they share the cluster.
        with ThreadPoolExecutor(max_workers=len(self.tables)) as pool:
            for step in [pool.submit(table.apply, batch, batch_id) for table in self.tables.values()]:
                step.result()

    def current(self, entity: str) -> DataFrame:
        """The table after every change that has arrived."""
        return self.tables[entity].current()

    def audit(self, entity: str) -> DataFrame:
        """Audit rows of every applied change that has arrived."""
        return self.tables[entity].audit()


def read_feed_stream(spark: SparkSession, feed_path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """The change feed as a stream of Parquet files, oldest first."""
    return (spark.readStream.schema(CHANGE_FEED.struct).option("maxBytesPerTrigger", batch_bytes)
            .parquet(feed_path))


def run_change_stream(spark: SparkSession, feed_path: str, state: ChangeStreamState,
                      checkpoint_dir: str, batch_bytes: int = BATCH_BYTES) -> ChangeStreamState:
    """Process everything available now, then stop."""
    query = (read_feed_stream(spark, feed_path, batch_bytes).writeStream
             .foreachBatch(state).option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return state
