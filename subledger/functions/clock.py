"""Zone-free timestamps. Change times are ``timestamp_ntz``; converting them
through a session time zone would move them across daylight-saving gaps,
so these helpers never do."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def wall_clock(moment) -> Column:
    """A timestamp without zone for a naive datetime, built from its text so
    that no session or process time zone shifts it."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def ntz_micros(value) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-free timestamp, computed
    from its calendar fields."""
    v = F.col(value) if isinstance(value, str) else value
    days = F.unix_date(v.cast("date")).cast("long")
    seconds = F.hour(v) * 3600 + F.minute(v) * 60
    fraction = F.date_part(F.lit("SECOND"), v)
    return days * 86_400_000_000 + seconds.cast("long") * 1_000_000 + (fraction * 1_000_000).cast("long")
