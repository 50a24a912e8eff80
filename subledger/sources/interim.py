"""Intermediate tables in the shared folder.

A result that several later steps read is written once as Parquet and read
back: lineage ends there, a lost executor costs nothing that was already
written, and later plans see real file sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from subledger.session import new_run_dir


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared root and read it back."""
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
