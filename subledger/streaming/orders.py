"""Running device sales per device provider and month from the order
stream.

Redelivered orders are dropped by a streaming deduplication on order_id
whose state (every order_id seen) lives in the state store and survives
restarts through the checkpoint; the RocksDB provider keeps that state
off the JVM heap. Orders are priced by a stream-static join with the
device catalog, and the aggregate per (provider, year, month) is kept in
state too; each batch writes the complete, small result table as a new
committed version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.functions.pricing import order_amount
from subledger.schema import AMOUNT, DEVICE_ORDERS
from subledger.sources.store import SnapshotStore
from subledger.streaming.changes import BATCH_BYTES

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def order_revenue_stream(orders: DataFrame, devices: DataFrame) -> DataFrame:
    """Streaming aggregate: orders, units and revenue per (sp_id, year,
    month) over distinct order_ids."""
    dev = devices.select("asset_id", F.col("price").alias("device_price"), F.col("sp_id"),
                         F.lit(True).alias("device_known"))
    known = F.coalesce(F.col("device_known"), F.lit(False))
    priced = (orders.dropDuplicates(["order_id"]).join(dev, "asset_id", "left")
              .withColumn("amount", order_amount("quantity", "device_price", known)))
    return (priced.groupBy("sp_id", F.year("order_date").alias("year"), F.month("order_date").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.sum("quantity").cast("bigint").alias("units"),
                 F.sum("amount").cast(AMOUNT).alias("revenue")))


def run_order_revenue_stream(spark: SparkSession, orders_path: str, devices: DataFrame, state_dir: str,
                             batch_bytes: int = BATCH_BYTES) -> SnapshotStore:
    """Process all available order files, then stop; the store's newest
    version holds the running totals."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)
    # Counting the stored rows would look up every order_id once more.
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows", "false")
    store = SnapshotStore(spark, f"{state_dir.rstrip('/')}/revenue")

    def publish(batch: DataFrame, batch_id: int) -> None:
        if not store.has_version(batch_id):
            store.commit({"revenue": batch}, version=batch_id)

    orders = (spark.readStream.schema(DEVICE_ORDERS.struct).option("maxBytesPerTrigger", batch_bytes)
              .parquet(orders_path))
    query = (order_revenue_stream(orders, devices).writeStream.outputMode("complete")
             .foreachBatch(publish).option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return store
