"""Text rules and strict conversions of text payloads to typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of dates in text payloads: two-digit month and day, four-digit year.
DATE_LAYOUT = "MM/dd/yyyy"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def email_ok(email) -> Column:
    """An '@' with a '.' somewhere after it (even '@.' passes); NULL for NULL."""
    return _col(email).like("%@%.%")


def text_to_date(text) -> Column:
    """The date written MM/dd/yyyy, or NULL when the text is not a real date."""
    return F.try_to_date(_col(text), DATE_LAYOUT)


def text_to_int(text) -> Column:
    """The integer of the text with blanks trimmed, or NULL."""
    return _try_cast(F.trim(_col(text)), "int")


def text_to_long(text) -> Column:
    return _try_cast(F.trim(_col(text)), "bigint")


def _try_cast(c: Column, dtype: str) -> Column:
    return c.try_cast(dtype)


def digits_only(text) -> Column:
    return F.regexp_replace(_col(text), r"[^0-9]", "")


def too_long(text, max_length: int) -> Column:
    return F.char_length(_col(text)) > F.lit(max_length)
