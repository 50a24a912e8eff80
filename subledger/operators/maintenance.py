"""Bulk corrections and reconciliation: relabelling, flag and term
assignment, detail patches, registration realignment and purging, and
region resets. Each rule set is an argument, so the same operators serve
any correction, and every operator returns a new snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.operators.pricing import subscription_plans
from subledger.operators.table_changes import delete_matching
from subledger.sources.interim import materialize


def relabel(df: DataFrame, key: str, prefixes: dict[str, str]) -> DataFrame:
    """Overwrite each column in ``prefixes`` with prefix + key in decimal."""
    return df.withColumns({c: F.concat(F.lit(p), F.col(key).cast("string")) for c, p in prefixes.items()})


@dataclass(frozen=True)
class FlagRange:
    """Service flags for plan ids lo..hi, both ends included."""
    lo: int
    hi: int
    has_wifi: bool
    has_tv: bool
    has_mobile: bool


# Service flags the catalog correction assigns by plan id range.
CATALOG_FLAG_RANGES = (
    FlagRange(1, 5, True, False, False),
    FlagRange(6, 15, True, True, False),
    FlagRange(16, 20, True, True, True),
    FlagRange(21, 30, False, True, True),
    FlagRange(31, 40, True, False, True),
    FlagRange(41, 45, False, False, True),
    FlagRange(46, 50, False, True, False),
)


def set_service_flags(plans: DataFrame, ranges=CATALOG_FLAG_RANGES, key: str = "plan_id") -> DataFrame:
    """Set the three service flags from inclusive id ranges; when ranges
    overlap the last one wins; plans in no range keep their flags."""
    out = {}
    for flag in ("has_wifi", "has_tv", "has_mobile"):
        expr: Column = F.col(flag)
        for r in ranges:
            expr = F.when(F.col(key).between(r.lo, r.hi), F.lit(getattr(r, flag))).otherwise(expr)
        out[flag] = expr
    return plans.withColumns(out)


def term_months(seed: str, key) -> Column:
    """1 to 12 from the first 8 hex digits of md5(seed + ':' + key), read
    as an unsigned number: reproducible and independent of partitioning."""
    digest = F.md5(F.concat(F.lit(seed + ":"), F.col(key).cast("string")))
    h = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return (h % 12 + 1).cast("int")


def term_end(seed: str) -> Column:
    """Start date + a pseudo-random 1 to 12 months; a day past the month's end
    clamps to its last day."""
    return F.add_months("start_date", term_months(seed, "cust_plan_id"))


def assign_terms(subscriptions: DataFrame, seed: str) -> DataFrame:
    """A new end date on every row."""
    return subscriptions.withColumn("end_date", term_end(seed))


def update_from(df: DataFrame, source: DataFrame, key: str, columns: list[str],
                order_by: str | None = None) -> DataFrame:
    """Set ``columns`` from ``source`` rows with the same key; unmatched
    rows stay and the row count never changes. Several source rows for one
    key are reduced to the one with the highest ``order_by`` (or any)."""
    src = source.select(key, *columns, *([order_by] if order_by and order_by not in columns else []))
    if order_by:
        packed = F.max(F.struct(F.col(order_by).alias("__o"), *[F.col(c) for c in columns]))
    else:
        packed = F.max(F.struct(*[F.col(c) for c in columns]))
    reduced = (src.groupBy(key).agg(packed.alias("__new"))
               .withColumn("__hit", F.lit(True)))
    joined = df.join(reduced, key, "left")
    hit = F.coalesce(F.col("__hit"), F.lit(False))
    return (joined.withColumns({c: F.when(hit, F.col(f"__new.{c}")).otherwise(F.col(c)) for c in columns})
            .drop("__new", "__hit").select(*df.columns))


# Data speeds of the mobile plans 16 to 45, in order.
MOBILE_SPEEDS = (16, (90, 80, 40, 60, 50, 100, 60, 100, 100, 30, 60, 70, 100, 100, 60,
                      10, 60, 90, 50, 10, 20, 40, 20, 30, 30, 70, 70, 40, 10, 80))
# TV plan names: three plans a company, for the plans 6 to 30 and 46 to 50.
TV_PLAN_IDS = (*range(6, 31), *range(46, 51))
TV_PLAN_NAMES = tuple(f"{company} {plan} {n}" for company, plan in (
    ("Et Incorporated", "Plan"), ("Non Foundation", "Plan"), ("Eu Ltd", "Plan"), ("Proin Dolor Consulting", "plan"),
    ("Ullamcorper Duis LLP", "Plan"), ("Habitant Morbi LLP", "Plan"), ("Mauris Company", "Plan"),
    ("Vitae Risus Duis PC", "Plan"), ("At Lacus Corp.", "Plan"), ("Sit Amet Metus Corp.", "Plan")) for n in (1, 2, 3))


def customer_providers(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Distinct (customer_id, sp_id) over all subscriptions, whatever their
    dates: the providers each customer actually subscribes to."""
    return (subscription_plans(subscriptions.where(F.col("customer_id").isNotNull()), tariffs)
            .select("customer_id", F.col("plan_sp_id").alias("sp_id")).distinct())


def realign_registrations(signups: DataFrame, pairs: DataFrame) -> DataFrame:
    """Keep a registration's provider when its customer subscribes to it,
    else point it at the customer's lowest such provider; customers with no
    subscription keep theirs. No registration is removed.

    Two equi-joins (on the pair and on the customer) replace per-customer
    candidate lists, so no customer's providers are gathered in one row."""
    matched = pairs.select("customer_id", "sp_id", F.lit(True).alias("__match"))
    lowest = pairs.groupBy("customer_id").agg(F.min("sp_id").alias("__lowest"))
    return (signups.join(matched, ["customer_id", "sp_id"], "left")
            .join(lowest, "customer_id", "left")
            .withColumn("sp_id", F.when(F.col("__match"), F.col("sp_id"))
                        .otherwise(F.coalesce("__lowest", "sp_id")))
            .select(*signups.columns))


def purge_registrations(signups: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(survivors, deleted): registrations whose (customer_id, sp_id) is a
    subscribed pair survive; the others are deleted. The pairs are joined once,
    for the keys of the deleted rows."""
    unmatched = materialize(signups.join(pairs, ["customer_id", "sp_id"], "left_anti").select("reg_id"), "unmatched-registrations")
    survivors, changes = delete_matching(signups, unmatched, ["reg_id"])
    return survivors, changes.select("before.*")


# States assigned by customer_id modulo 5, in residue order 0..4.
STATES_BY_RESIDUE = ("TX", "MA", "CA", "NY", "IL")


def state_of(states=STATES_BY_RESIDUE) -> Column:
    """The state of a customer id."""
    arr = F.array(*[F.lit(s) for s in states])
    return F.element_at(arr, (F.pmod(F.col("customer_id"), F.lit(len(states))) + 1).cast("int"))


def assign_states(customers: DataFrame, states=STATES_BY_RESIDUE) -> DataFrame:
    return customers.withColumn("state", state_of(states))


@dataclass(frozen=True)
class CityRule:
    """City for customers of ``state`` with lo <= customer_id <= hi (None is open)."""
    state: str
    lo: int | None
    hi: int | None
    city: str


# Cities the region correction assigns by state and customer id range.
CITY_RULES = (
    CityRule("TX", None, 10000049, "Dallas"),
    CityRule("TX", 10000050, 10000075, "Austin"),
    CityRule("TX", 10000076, None, "Houston"),
    CityRule("MA", None, 10000060, "Boston"),
    CityRule("MA", 10000061, None, "Cambridge"),
    CityRule("CA", None, 10000026, "San Jose"),
    CityRule("CA", 10000027, 10000082, "Los Angeles"),
    CityRule("CA", 10000083, None, "San Diego"),
    CityRule("NY", None, 10000060, "New York"),
    CityRule("NY", 10000061, None, "Syracuse"),
    CityRule("IL", None, 10000060, "Chicago"),
    CityRule("IL", 10000061, None, "Rockford"),
)


def city_of(rules=CITY_RULES) -> Column:
    """City from state and customer id range; customers matching no rule keep
    their city."""
    low, high = -(2 ** 63), 2 ** 63 - 1
    out = F.col("city")
    for r in rules:
        match = (F.col("state") == r.state) & F.col("customer_id").between(low if r.lo is None else r.lo, high if r.hi is None else r.hi)
        out = F.when(match, r.city).otherwise(out)
    return out


def assign_cities(customers: DataFrame, rules=CITY_RULES) -> DataFrame:
    return customers.withColumn("city", city_of(rules))
