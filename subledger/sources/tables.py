"""Typed access to the subscription tables stored as one Parquet dataset each.

Reads always pass the declared schema, so nothing is inferred and a missing
column surfaces as NULL rather than as a silent type change. Scans are lazy:
Catalyst prunes columns and pushes filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from subledger.schema import OPTIONAL_TABLES, TABLES


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    spec = TABLES.get(name) or OPTIONAL_TABLES[name]
    return spark.read.schema(spec.struct).parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessors for every table under one folder.

    ``Tables(spark, root).bills`` returns a fresh scan each time; keeping the
    scans lazy lets every job read only the columns it uses.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES or name in OPTIONAL_TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"


def store_table(df: DataFrame, name: str, root: str, mode: str = "errorifexists",
                partition_by: list[str] | None = None) -> str:
    """Write ``df`` as table ``name`` under ``root`` with its declared
    column types and order; returns the path. Partitioning bills by year
    lets yearly reports prune whole folders. Never write over a table that
    the same job reads: write a new folder or a new snapshot version."""
    spec = TABLES[name]
    typed = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
    path = f"{root.rstrip('/')}/{name}.parquet"
    writer = typed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path
