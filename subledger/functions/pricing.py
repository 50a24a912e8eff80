"""Pricing expressions: monthly charges, order amounts, service labels and
calendar arithmetic used by bills and statements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from subledger.schema import AMOUNT, CHARGE

# Billing cycles and how many months one cycle covers. Cycle text is compared
# upper-cased with trailing blanks removed; a leading blank is not removed.
CYCLE_MONTHS = {"YEARLY": 12, "HALF-YEARLY": 6, "QUARTERLY": 3, "MONTHLY": 1}

# Labels for the services a plan includes, in output order.
SERVICE_LABELS = (("has_wifi", "WIFI, "), ("has_tv", "TV, "), ("has_mobile", "Mobile"))


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalized_cycle(cycle) -> Column:
    return F.upper(F.rtrim(_col(cycle)))


def monthly_charge(price, cycle) -> Column:
    """Price of one cycle spread over its months, rounded half-up to 3
    decimals; NULL for an unknown or NULL cycle or a NULL price."""
    price, norm = _col(price), normalized_cycle(cycle)
    expr = None
    for name, months in CYCLE_MONTHS.items():
        branch = F.round(price / F.lit(months), 3)
        expr = F.when(norm == name, branch) if expr is None else expr.when(norm == name, branch)
    return expr.cast(CHARGE)


def services_included(has_wifi="has_wifi", has_tv="has_tv", has_mobile="has_mobile") -> Column:
    """'WIFI, ', 'TV, ' and 'Mobile' for the flags that are set, in that order."""
    flags = {"has_wifi": _col(has_wifi), "has_tv": _col(has_tv), "has_mobile": _col(has_mobile)}
    return F.concat(*[F.when(flags[f], F.lit(label)).otherwise(F.lit("")) for f, label in SERVICE_LABELS])


def order_amount(quantity, price, device_known) -> Column:
    """quantity x current device price; 0 for an unknown device, NULL for a
    known device without a price."""
    return (F.when(~_col(device_known), F.lit(0))
            .otherwise(_col(quantity) * _col(price))).cast(AMOUNT)


def month_index(year, month) -> Column:
    """Months since year 0 (year x 12 + month - 1) for months 1-12, else
    NULL: an integer key for "the billed month" that joins and expands
    cheaply."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12), y.cast("int") * 12 + m - 1)


def first_month_index_on_or_after(d) -> Column:
    """Index of the first month whose first day is on or after ``d``."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1 + F.when(F.dayofmonth(d) > 1, 1).otherwise(0)


def last_month_index_on_or_before(d) -> Column:
    """Index of the last month whose first day is on or before ``d``."""
    d = _col(d)
    return F.year(d) * 12 + F.month(d) - 1


def month_boundaries(start, end) -> Column:
    """Month boundaries crossed from start to end: 31 January to 1 February
    is 1, 1 to 31 January is 0."""
    s, e = _col(start), _col(end)
    return (F.year(e) - F.year(s)) * 12 + (F.month(e) - F.month(s))
