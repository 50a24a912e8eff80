"""A table kept current from a feed of changes that may arrive late, twice
or again after a restart.

Every step adds one version to a snapshot store:

* ``changes``: the changes judged in this step, each with whether it applied,
  the image before it and whether its key is present after it;
* ``rows``: the last state of every key that this step touched;
* ``seen`` and ``quarantine``: the consumed change ids, and the invalid
  changes with their reasons;
* ``base``: the table before any change, written once and linked later.

Versions take in earlier ones as their number doubles, so neither a step nor a
read grows with the number of steps before it.

A change takes its place in (changed_at, change_id) order however late it
comes. Where it comes after all known changes of its key, the key's last state
is all that is read; otherwise the key is replayed from the earliest new
change on, and its later changes are judged again. The newest version of a
change or of a row counts, so table and audit trail always equal one run over
the whole feed. A change id counts once, so a step that runs again after a
stop adds nothing.

The audit trail is numbered by day: each day keeps the positions of its rows,
and the numbers of rows of the days before give the ids. A change that comes
late moves the ids after it, but only its own day is sorted and written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subledger.operators import feed
from subledger.operators.joins import broadcast_if_small, unseen
from subledger.operators.numbering import assign_identity
from subledger.operators.replay import applied_changes, last_states, outcomes
from subledger.schema import CHANGE_FEED, SUBSCRIBERS, SUBSCRIPTIONS
from subledger.sources.interim import materialize
from subledger.sources.store import SnapshotStore

ENTITIES = {
    "subscriber": dict(parse=feed.subscriber_changes, key="customer_id", image=list(feed.SUBSCRIBER_IMAGE),
                       audit_id="customer_audit_id", columns=SUBSCRIBERS.names),
    "subscription": dict(parse=feed.subscription_changes, key="cust_plan_id",
                         image=list(feed.SUBSCRIPTION_IMAGE), audit_id="customer_plan_audit_id",
                         columns=SUBSCRIPTIONS.names),
}


def _newest(rows: DataFrame, key: str) -> DataFrame:
    last = F.max("version").over(Window.partitionBy(key))
    return rows.withColumn("__last", last).where("version = __last").drop("__last")


def _last_written(rows: DataFrame) -> DataFrame:
    """The rows of each day's newest version; there is one to look up a day."""
    newest = rows.groupBy("day").agg(F.max("version").alias("version"))
    return rows.join(F.broadcast(newest), ["day", "version"]).select(rows.columns)


class ChangeTable:
    def __init__(self, spark: SparkSession, root: str, entity: str, base: DataFrame):
        self.spark = spark
        self.store = SnapshotStore(spark, root)
        self.trail = SnapshotStore(spark, f"{root.rstrip('/')}/audit")
        self.start = base
        self.parse, self.key, self.image, self.audit_id, self.columns = (
            ENTITIES[entity][k] for k in ("parse", "key", "image", "audit_id", "columns"))

    def apply(self, feed_rows: DataFrame, batch_id: int | None = None) -> None:
        """Judge the changes of ``feed_rows`` that no earlier step consumed.
        ``batch_id`` is only noted beside the version."""
        head = self.store.latest()
        parsed = self.parse(feed_rows)
        if head is not None:
            # Ids rise with arrival, so the bounds of the batch rule out most stored ones.
            low, high = feed_rows.agg(F.min("change_id"), F.max("change_id")).first()
            parsed = unseen(parsed, self.store.appended("seen").where(F.col("change_id").between(low, high)), "change_id")
        new = materialize(parsed, "new-changes")
        if head is not None and new.isEmpty():
            return
        base = self.start if head is None else self.store.read("base")
        changes = new.where(F.col("valid") & F.col(self.key).isNotNull()).select(
            self.key, "change_id", "changed_at", "action", *self.image)
        if head is not None:
            base, changes = self._resume(base, changes)
        judged = outcomes(base, changes, self.key, self.image)
        version = 0 if head is None else head[0] + 1
        tables = {
            "changes": judged.withColumn("version", F.lit(version)),
            "rows": last_states(judged, self.key).withColumn("version", F.lit(version)),
            "seen": new.select("change_id").sortWithinPartitions("change_id"),
            "quarantine": new.where(~F.col("valid")).select(
                "change_id", "action", self.key, "changed_at", "received_at", F.col("problems").alias("reasons")),
        }
        replaced = {"changes": "change_id", "rows": self.key}
        self.store.append(tables, lambda name, rows: _newest(rows, replaced[name]) if name in replaced else rows,
                          {"batch_id": batch_id}, {"base": self.start.select(*self.columns)})

    def _resume(self, base: DataFrame, new: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The state of each changed key just before its earliest new change,
        and all its changes from there on."""
        place = F.struct("changed_at", "change_id")
        first = materialize(new.groupBy(self.key).agg(F.min(place).alias("__from")), "first-changes")
        first = broadcast_if_small(first, first.count(), 32)
        last = materialize(_newest(self.store.appended("rows").join(first, self.key), self.key), "last-states")
        state = [self.key, "present", "image"]
        before = last.where(place < F.col("__from")).select(state)
        late = last.where(place >= F.col("__from")).select(self.key, "__from")
        n_late = late.count()
        if n_late:
            known = _newest(self.store.appended("changes").join(broadcast_if_small(late, n_late, 32), self.key), "change_id")
            earlier = materialize(last_states(known.where(place < F.col("__from")), self.key), "states-before")
            before = before.unionByName(earlier.select(state))
            new = new.unionByName(known.where(place >= F.col("__from")).select(
                self.key, "change_id", "changed_at", "action", "image.*"))
        untouched = base.join(first, self.key, "left_semi").join(before, self.key, "left_anti").select(self.key, *self.image)
        return untouched.unionByName(before.where("present").select(self.key, "image.*")), new

    def _settled(self, table: str, key: str) -> DataFrame:
        """The newest rows of a table by ``key``; a version that took in all
        others holds no older ones."""
        rows = self._started().appended(table)
        return rows if self.store.latest()[1]["_since"] == 0 else _newest(rows, key)

    def _started(self) -> SnapshotStore:
        if self.store.latest() is None:
            self.apply(self.spark.createDataFrame([], CHANGE_FEED.struct))
        return self.store

    def current(self) -> DataFrame:
        """The table after every change consumed so far."""
        store = self._started()
        rows = self._settled("rows", self.key)
        return (store.read("base").join(rows, self.key, "left_anti").select(*self.columns)
                .unionByName(rows.where("present").select(self.key, "image.*").select(*self.columns)))

    def _number_days(self) -> None:
        """Number the audit rows of the days that changed since the last call."""
        head, done = self.store.latest()[0], self.trail.latest()
        upto = -1 if done is None else done[1]["upto"]
        if upto == head:
            return
        day = F.col("changed_at").cast("date")
        changes = self._settled("changes", "change_id")
        if done is not None:
            touched = materialize(self.store.appended("changes").where(F.col("version") > upto).select(day.alias("day")).distinct(), "audit-days")
            changes = changes.join(F.broadcast(touched), day == touched["day"], "left_semi")
        applied = applied_changes(changes, self.key)
        numbered = assign_identity(applied.withColumn("day", day), ["changed_at", "change_id"], "__n", 1)
        days = numbered.groupBy("day").agg(F.min("__n").alias("__first"), F.count(F.lit(1)).alias("n"))
        # A day may have lost its last row.
        counts = days if done is None else touched.join(days, "day", "left")
        version = F.lit(0 if done is None else done[0] + 1).alias("version")
        rows = numbered.join(F.broadcast(days.drop("n")), "day").withColumn("position", F.col("__n") - F.col("__first"))
        tables = {"days": counts.select("day", F.coalesce("n", F.lit(0)).cast("long").alias("n"), version),
                  "rows": rows.drop("__n", "__first").select("*", version)}
        self.trail.append(tables, lambda name, rows: _last_written(rows), {"upto": head})

    def audit(self) -> DataFrame:
        """Audit rows of every applied change, numbered from 1 in order. After
        a single step there are no earlier numbers to keep, so none are stored."""
        if self._started().latest()[0] == 0:
            applied = applied_changes(self.store.appended("changes"), self.key)
            rows = assign_identity(applied, ["changed_at", "change_id"], self.audit_id, 1)
        else:
            self._number_days()
            days = _last_written(self.trail.appended("days"))
            before = F.sum("n").over(Window.orderBy("day")) - F.col("n")
            rows = self.trail.appended("rows").join(
                F.broadcast(days.select("day", "version", before.alias("__before"))), ["day", "version"]).withColumn(
                self.audit_id, (F.col("__before") + F.col("position") + 1).cast("bigint"))
        return rows.select(self.audit_id, self.key, *self.image, "action", F.col("changed_at").alias("action_date"), "change_id")
