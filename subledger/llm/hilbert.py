"""Shards cut from a Hilbert curve over several metadata columns.

Each column is cut at its quantiles into cells of equal row counts; the
cells' coordinates give a position on the Hilbert curve, which keeps rows
that are near in every column near in the order. Rows are numbered along
the curve and cut into shards whose row counts differ by at most one, so a
filter on any of the columns can skip most shards and files.

Defined results: nulls come before all values; rows at one place of the
curve are ordered by ``tie_break``; an empty table gives no shard any row.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from subledger.operators.numbering import assign_identity

BITS = 6
# Bytes of a text, after the prefix that all values share, that order it.
TEXT_BYTES = 6


def hilbert_index(cells: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position on the curve of each row of integer coordinates."""
    x = cells.astype(np.int64).T.copy()
    dims = len(x)
    for b in range(bits - 1, 0, -1):  # turn each sub-cube so that the pieces of the curve connect
        low = (1 << b) - 1
        for i in range(dims):
            flip = (x[i] >> b & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, dims):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for i in range(dims):
            out = out << 1 | x[i] >> b & 1
    return out


def _numbers(rows: DataFrame, names: list[str]) -> dict[str, Column]:
    """A double for each column that orders like it; of texts, their first
    bytes after the common prefix count."""
    texts = [c for c in names if isinstance(rows.schema[c].dataType, T.StringType)]
    ends = rows.agg(*[f(F.encode(c, "utf-8")).alias(f"{n}_{i}") for i, c in enumerate(texts)
                      for n, f in (("low", F.min), ("high", F.max))]).first() if texts else None
    out = {c: F.col(c).cast("double") for c in names}
    for i, c in enumerate(texts):
        low, high = (bytes(ends[f"{n}_{i}"] or b"") for n in ("low", "high"))
        same = next((k for k, (a, b) in enumerate(zip(low, high)) if a != b), min(len(low), len(high)))
        lead = F.hex(F.substring(F.encode(c, "utf-8"), same + 1, TEXT_BYTES))
        out[c] = F.conv(F.rpad(lead, 2 * TEXT_BYTES, "0"), 16, 10).cast("double")
    return out


def hilbert_shards(rows: DataFrame, dimensions: list[str], shards: int, tie_break: list[str]) -> DataFrame:
    """The rows with ``curve`` (place on the curve), ``shard`` and ``slot``
    (place within the shard, without gaps). Pass only columns that the
    result needs: all of them travel through the sort."""
    as_number = _numbers(rows, dimensions)
    share = [i / (1 << BITS) for i in range(1, 1 << BITS)]
    cuts = rows.agg(*[F.percentile_approx(as_number[c], share, 1000).alias(str(i)) for i, c in enumerate(dimensions)]).first()
    cuts = [np.array(c if c is not None else []) for c in cuts]

    @F.pandas_udf("long")
    def curve(cells: pd.DataFrame) -> pd.Series:
        values = [cells.iloc[:, i].fillna(-np.inf).to_numpy(float) for i in range(len(cuts))]
        return pd.Series(hilbert_index(np.stack([np.searchsorted(c, v, "right") for c, v in zip(cuts, values)], axis=1)))

    placed = rows.withColumn("curve", curve(F.struct(*[as_number[c].alias(f"d{i}") for i, c in enumerate(dimensions)])))
    ranked = assign_identity(placed, ["curve", *tie_break], "slot", 0)
    total = ranked.count()
    shard = F.expr(f"cast(slot * {shards} div {max(total, 1)} as int)")
    return (ranked.withColumn("shard", shard)
            .withColumn("slot", F.expr(f"slot - (cast(shard as long) * {total} + {shards - 1}) div {shards}")))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write one folder of Parquet files for each shard, in curve order."""
    files = max(1, -(-sharded.count() // rows_per_file))
    (sharded.repartitionByRange(files, "shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
