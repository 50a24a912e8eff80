"""Declared schemas of the subscription tables.

Each table has a fixed schema (nothing is inferred), a single-column primary
key, NOT NULL columns, declared text lengths and foreign keys. The integrity
checks and the typed loaders read these specs.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[Column, ...]
    foreign_keys: tuple[ForeignKey, ...] = field(default=())

    @property
    def key(self) -> str:
        return self.columns[0].name

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def required(self) -> list[str]:
        return [c.name for c in self.columns if c.required]

    def column(self, name: str) -> Column:
        return next(c for c in self.columns if c.name == name)


LONG, INT, STR, DATE, BOOL = T.LongType(), T.IntegerType(), T.StringType(), T.DateType(), T.BooleanType()
MONEY = T.DecimalType(6, 2)
TS = T.TimestampNTZType()

# Monthly charges keep three decimals; amounts and totals are widened so that
# large orders and statements cannot overflow.
CHARGE = T.DecimalType(8, 3)
AMOUNT = T.DecimalType(18, 3)


def _c(name, dtype, required=False, max_length=None):
    return Column(name, dtype, required, max_length)


PROVIDERS = TableSpec("providers", (
    _c("sp_id", LONG, True), _c("sp_name", STR, True, 50), _c("sp_email", STR, True, 50),
    _c("sp_contact", STR, True, 50)))

TARIFFS = TableSpec("tariffs", (
    _c("plan_id", LONG, True), _c("sp_id", LONG, True), _c("plan_name", STR, False, 20),
    _c("plan_desc", STR, False, 50), _c("price", MONEY), _c("cycle", STR, False, 20),
    _c("has_tv", BOOL, True), _c("has_wifi", BOOL, True), _c("has_mobile", BOOL, True)),
    (ForeignKey("sp_id", "providers", "sp_id"),))

WIFI_TERMS = TableSpec("wifi_terms", (
    _c("wplan_id", LONG, True), _c("usage", MONEY), _c("speed", MONEY), _c("extra_charge", MONEY)),
    (ForeignKey("wplan_id", "tariffs", "plan_id"),))

TV_TERMS = TableSpec("tv_terms", (
    _c("tplan_id", LONG, True), _c("tname", STR, False, 40), _c("tv_services", STR, False, 50)),
    (ForeignKey("tplan_id", "tariffs", "plan_id"),))

MOBILE_TERMS = TableSpec("mobile_terms", (
    _c("mplan_id", LONG, True), _c("data_speed", MONEY), _c("calling", STR, False, 20),
    _c("sms", STR, False, 20)),
    (ForeignKey("mplan_id", "tariffs", "plan_id"),))

DEVICES = TableSpec("devices", (
    _c("asset_id", LONG, True), _c("asset_name", STR, False, 20), _c("sp_id", LONG),
    _c("description", STR, False, 50), _c("model_no", INT), _c("serial_no", INT),
    _c("quantity", INT), _c("price", MONEY)),
    (ForeignKey("sp_id", "providers", "sp_id"),))

SUBSCRIBERS = TableSpec("subscribers", (
    _c("customer_id", LONG, True), _c("customer_fname", STR, True, 100),
    _c("customer_lname", STR, True, 100), _c("address_line1", STR, True, 225),
    _c("city", STR, True, 100), _c("state", STR, True, 2), _c("zipcode", INT, True),
    _c("phone_number", STR, False, 20), _c("email", STR, True, 225), _c("date_of_birth", DATE)))

SIGNUPS = TableSpec("signups", (
    _c("reg_id", LONG, True), _c("sp_id", LONG, True), _c("customer_id", LONG, True),
    _c("reg_date", DATE)),
    (ForeignKey("sp_id", "providers", "sp_id"), ForeignKey("customer_id", "subscribers", "customer_id")))

SUBSCRIPTIONS = TableSpec("subscriptions", (
    _c("cust_plan_id", LONG, True), _c("customer_id", LONG), _c("plan_id", LONG),
    _c("start_date", DATE), _c("end_date", DATE)),
    (ForeignKey("customer_id", "subscribers", "customer_id"), ForeignKey("plan_id", "tariffs", "plan_id")))

BILLS = TableSpec("bills", (
    _c("transaction_id", LONG, True), _c("customer_id", LONG, True), _c("month", INT, True),
    _c("year", INT, True)),
    (ForeignKey("customer_id", "subscribers", "customer_id"),))

DEVICE_ORDERS = TableSpec("device_orders", (
    _c("order_id", LONG, True), _c("customer_id", LONG, True), _c("asset_id", LONG, True),
    _c("order_desc", STR, False, 200), _c("order_date", DATE, True), _c("quantity", INT, True)),
    (ForeignKey("customer_id", "subscribers", "customer_id"), ForeignKey("asset_id", "devices", "asset_id")))

STATEMENT_REQUESTS = TableSpec("statement_requests", (
    _c("request_id", LONG, True), _c("customer_id", LONG, True), _c("from_date", DATE), _c("to_date", DATE)))

SUBSCRIBER_PAYLOAD = T.StructType([T.StructField(n, STR) for n in (
    "customer_fname", "customer_lname", "address_line1", "city", "state", "zipcode",
    "phone_number", "email", "date_of_birth")])

SUBSCRIPTION_PAYLOAD = T.StructType([T.StructField(n, STR) for n in (
    "customer_id", "plan_id", "start_date", "end_date")])

CHANGE_FEED = TableSpec("change_feed", (
    _c("change_id", LONG, True), _c("entity", STR, True), _c("action", STR, True),
    _c("customer_id", LONG), _c("cust_plan_id", LONG), _c("changed_at", TS, True),
    _c("received_at", TS, True), _c("subscriber", SUBSCRIBER_PAYLOAD),
    _c("subscription", SUBSCRIPTION_PAYLOAD)))

CUSTOMER_AUDIT = TableSpec("customer_audit", (
    _c("customer_audit_id", LONG, True),) + SUBSCRIBERS.columns + (
    _c("action", STR, False, 1), _c("action_date", TS)))

SUBSCRIPTION_AUDIT = TableSpec("customer_plan_audit", (
    _c("customer_plan_audit_id", LONG, True),) + SUBSCRIPTIONS.columns + (
    _c("action", STR, False, 1), _c("action_date", TS)))

TABLES: dict[str, TableSpec] = {s.name: s for s in (
    PROVIDERS, TARIFFS, WIFI_TERMS, TV_TERMS, MOBILE_TERMS, DEVICES, SUBSCRIBERS, SIGNUPS,
    SUBSCRIPTIONS, BILLS, DEVICE_ORDERS, CHANGE_FEED)}

# Tables that only some jobs read and a folder may lack.
OPTIONAL_TABLES: dict[str, TableSpec] = {STATEMENT_REQUESTS.name: STATEMENT_REQUESTS}

# Tables whose first column is unique by declaration; device_orders and
# change_feed may carry redelivered copies of a row.
KEYED_TABLES = ("providers", "tariffs", "wifi_terms", "tv_terms", "mobile_terms", "devices",
                "subscribers", "signups", "subscriptions", "bills", "device_orders")
