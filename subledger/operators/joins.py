"""Broadcasting behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subledger.sources.interim import materialize

_UNITS = {"b": 1, "k": 1024, "kb": 1024, "m": 1024 ** 2, "mb": 1024 ** 2, "g": 1024 ** 3, "gb": 1024 ** 3}


def _bytes(text: str) -> int:
    text = text.strip().lower()
    digits = text.lstrip("-").rstrip("bkmg")
    unit = text[len(text.rstrip("bkmg")):] or "b"
    value = int(digits) if digits.isdigit() else -1
    return -value * _UNITS.get(unit, 1) if text.startswith("-") else value * _UNITS.get(unit, 1)


def broadcast_limit(df: DataFrame) -> int:
    """The session's broadcast threshold in bytes (-1 when disabled)."""
    return _bytes(df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760b"))


def broadcast_if_small(df: DataFrame, rows: int, bytes_per_row: int) -> DataFrame:
    """Mark ``df`` for broadcast when ``rows`` x ``bytes_per_row`` fits the
    session's broadcast threshold; otherwise leave the join to a shuffle.
    The caller passes a row count it has measured, never a guess."""
    limit = broadcast_limit(df)
    return F.broadcast(df) if 0 < rows * bytes_per_row <= limit else df


def unseen(rows: DataFrame, seen: DataFrame, key: str) -> DataFrame:
    """Rows of ``rows`` whose ``key`` is not in ``seen``, where ``rows`` is
    a small batch and ``seen`` a large, growing set of keys. The batch's
    keys are counted and, when they fit, broadcast into a semi-join that
    scans ``seen`` without shuffling it; only the small overlap is then
    anti-joined away."""
    keys = rows.select(key).distinct()
    overlap = seen.select(key).join(broadcast_if_small(keys, keys.count(), 16), key, "left_semi")
    return rows.join(overlap.distinct(), key, "left_anti")


def unknown_references(references: DataFrame, keys: DataFrame) -> DataFrame:
    """The distinct non-null values of ``references`` that ``keys`` lacks, as
    column ``__ref``; both have one column. There are few as a rule, so rows
    can be met with them instead of with all keys, whose table may be far too
    large to hold in memory. Many of them are met by a sort."""
    references, keys = references.toDF("__ref"), keys.toDF("__ref")
    unknown = materialize(references.where("__ref is not null").distinct().join(keys.hint("merge"), "__ref", "left_anti"), "unknown-references")
    rows = unknown.count()
    return unknown.hint("merge") if rows * 16 > broadcast_limit(unknown) else broadcast_if_small(unknown, rows, 16)
