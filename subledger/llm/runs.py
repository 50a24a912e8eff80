"""Walk through sorted Arrow batches group by group."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """The rows of each group in turn. Rows of a group must follow each
    other, as after ``sortWithinPartitions(*keys)``, and keys are not null.
    One group at a time is held, besides the batch being read."""
    held: list[pa.Table] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.table(batch)
        values = [table.column(k).to_numpy() for k in keys]
        new = np.zeros(len(table), bool)
        new[0] = last is not None and last != tuple(v[0] for v in values)
        for v in values:
            new[1:] |= v[1:] != v[:-1]
        last = tuple(v[-1] for v in values)
        at = 0
        for to in np.flatnonzero(new).tolist():
            held.append(table.slice(at, to - at))
            yield held[0] if len(held) == 1 else pa.concat_tables(x for x in held if len(x))
            held, at = [], to
        held.append(table.slice(at))
    if held:
        yield held[0] if len(held) == 1 else pa.concat_tables(held)
