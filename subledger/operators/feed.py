"""Typed views of the raw change feed.

The feed carries subscriber and subscription images as text. Parsing is
strict: integers are trimmed text that converts, dates are real calendar
dates written MM/dd/yyyy, and every failed rule is listed by name so that
invalid changes can be quarantined with their reasons.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from subledger.functions.clock import ntz_micros
from subledger.functions.text import email_ok, text_to_date, text_to_int, text_to_long, too_long

ACTIONS = ("I", "U", "D")

# Subscriber payload fields that inserts and updates must carry.
SUBSCRIBER_REQUIRED = ("customer_fname", "customer_lname", "address_line1", "city", "state",
                       "zipcode", "email")
# Longest text allowed per subscriber field, in characters.
SUBSCRIBER_LENGTHS = {"customer_fname": 100, "customer_lname": 100, "address_line1": 225,
                      "city": 100, "state": 2, "phone_number": 20, "email": 225}
SUBSCRIBER_TEXT = ("customer_fname", "customer_lname", "address_line1", "city", "state",
                   "phone_number", "email")
SUBSCRIBER_IMAGE = ("customer_fname", "customer_lname", "address_line1", "city", "state", "zipcode",
                    "phone_number", "email", "date_of_birth")
SUBSCRIPTION_IMAGE = ("customer_id", "plan_id", "start_date", "end_date")


def normalized_action(action="action") -> Column:
    return F.upper(F.trim(F.col(action) if isinstance(action, str) else action))


def distinct_changes(change_feed: DataFrame) -> DataFrame:
    """Rows equal in change_id are redelivered, identical copies; a
    whole-row distinct keeps one of each with a hash aggregate."""
    return change_feed.distinct()


def _problems(checks: list[tuple[str, Column]]) -> Column:
    """Names of the failed checks, as an array (empty when all pass)."""
    return F.filter(F.array(*[F.when(failed, F.lit(name)) for name, failed in checks]),
                    lambda x: x.isNotNull())


def _subscriber_checks(action: Column) -> list[tuple[str, Column]]:
    p = lambda f: F.col(f"subscriber.{f}")
    checks = [("action", ~action.isin(*ACTIONS))]
    upsert = action.isin("I", "U")
    for f in SUBSCRIBER_REQUIRED:
        checks.append((f"required:{f}", upsert & p(f).isNull()))
    checks.append(("type:zipcode", upsert & p("zipcode").isNotNull() & text_to_int(p("zipcode")).isNull()))
    checks.append(("type:date_of_birth", upsert & p("date_of_birth").isNotNull()
                   & text_to_date(p("date_of_birth")).isNull()))
    checks.append(("email", upsert & p("email").isNotNull() & ~email_ok(p("email"))))
    for f, n in SUBSCRIBER_LENGTHS.items():
        checks.append((f"length:{f}", upsert & F.coalesce(too_long(p(f), n), F.lit(False))))
    return checks


def subscriber_changes(change_feed: DataFrame) -> DataFrame:
    """One typed row per distinct subscriber change: action, customer_id,
    changed_at, received_at, the nine image columns (NULL when absent, not
    convertible, or for a delete), valid and problems."""
    action = normalized_action()
    keep = action != "D"
    p = lambda f: F.col(f"subscriber.{f}")
    checks = _subscriber_checks(action)
    problems = _problems(checks)
    image = [F.when(keep, p(f)).alias(f) for f in SUBSCRIBER_TEXT[:5]]
    image.append(F.when(keep, text_to_int(p("zipcode"))).alias("zipcode"))
    image += [F.when(keep, p(f)).alias(f) for f in ("phone_number", "email")]
    image.append(F.when(keep, text_to_date(p("date_of_birth"))).alias("date_of_birth"))
    return (distinct_changes(change_feed.where(F.col("entity") == "subscriber"))
            .select("change_id", action.alias("action"), "customer_id", "changed_at", "received_at",
                    *image, problems.alias("problems"))
            .withColumn("valid", F.size("problems") == 0))


def subscription_changes(change_feed: DataFrame) -> DataFrame:
    """One typed row per distinct subscription change: action, cust_plan_id,
    changed_at, received_at, the four image columns, valid and problems.
    References are not checked."""
    action = normalized_action()
    keep = action != "D"
    upsert = action.isin("I", "U")
    p = lambda f: F.col(f"subscription.{f}")
    converted = {"customer_id": text_to_long(p("customer_id")), "plan_id": text_to_long(p("plan_id")),
                 "start_date": text_to_date(p("start_date")), "end_date": text_to_date(p("end_date"))}
    checks = [("action", ~action.isin(*ACTIONS))]
    checks += [(f"type:{f}", upsert & p(f).isNotNull() & c.isNull()) for f, c in converted.items()]
    return (distinct_changes(change_feed.where(F.col("entity") == "subscription"))
            .select("change_id", action.alias("action"), "cust_plan_id", "changed_at", "received_at",
                    *[F.when(keep, c).alias(f) for f, c in converted.items()],
                    _problems(checks).alias("problems"))
            .withColumn("valid", F.size("problems") == 0))


def type_violations(change_feed: DataFrame) -> DataFrame:
    """One row per (change_id, payload field) whose non-null text does not
    convert to its declared type or exceeds its length."""
    s = lambda f: F.col(f"subscriber.{f}")
    t = lambda f: F.col(f"subscription.{f}")
    rules = [("zipcode", s("zipcode"), text_to_int(s("zipcode")).isNull()),
             ("date_of_birth", s("date_of_birth"), text_to_date(s("date_of_birth")).isNull())]
    rules += [(f, s(f), too_long(s(f), n)) for f, n in SUBSCRIBER_LENGTHS.items()]
    rules += [("customer_id", t("customer_id"), text_to_long(t("customer_id")).isNull()),
              ("plan_id", t("plan_id"), text_to_long(t("plan_id")).isNull()),
              ("start_date", t("start_date"), text_to_date(t("start_date")).isNull()),
              ("end_date", t("end_date"), text_to_date(t("end_date")).isNull())]
    cells = F.array(*[F.struct(F.lit(name).alias("field"), value.alias("value"),
                               (value.isNotNull() & failed).alias("failed"))
                      for name, value, failed in rules])
    return (distinct_changes(change_feed)
            .select("change_id", "entity", F.explode(cells).alias("cell"))
            .where("cell.failed")
            .select("change_id", "entity", "cell.field", "cell.value"))


def late_change_summary(change_feed: DataFrame, late_after_seconds: int = 86400) -> DataFrame:
    """How late changes arrive per entity and action, to size the lateness
    allowance of the change stream."""
    # Difference of the zone-free timestamps themselves, so no session time
    # zone (or daylight-saving shift) enters the lag.
    micros = ntz_micros("received_at") - ntz_micros("changed_at")
    lag = F.floor(micros / 1_000_000).cast("bigint")
    return (distinct_changes(change_feed.select("change_id", "entity", "action", "changed_at", "received_at"))
            .select("entity", normalized_action().alias("action"), lag.alias("lag"))
            .groupBy("entity", "action")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.col("lag") > late_after_seconds).alias("late_changes"),
                 F.max("lag").alias("max_lag_seconds")))
