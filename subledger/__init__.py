"""Spark jobs for subscription businesses: pricing, billing, reports, integrity
checks, bulk corrections, change-feed ingestion with audit trails, and column
encryption.

Every operator takes and returns DataFrames; the jobs in ``subledger.plans``
bind them to tables stored as Parquet.
"""

__all__ = ["operators", "functions", "sources", "plans", "streaming"]
