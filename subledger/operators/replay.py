"""Applying ordered changes to a keyed table, with the audit of each
applied change.

Changes apply per key in (changed_at, change_id) order: I adds an absent
key (an I on a present key is rejected), U replaces a present key's image,
D removes a present key; U and D on an absent key do nothing. The audit
row of an applied change holds the new image for I and the prior image for
U and D, so an update that changes nothing is still audited.

Both pieces of state are "last value" scans, which compose associatively:
whether a key is present is decided by its latest I or D, and its image by
its latest applied I or U. So a key's changes need not pass through one
task: they are cut into time chunks, scanned per (key, chunk), and each
chunk picks up the state left by the earlier chunks of its key from a
prefix window over per-chunk summaries (at most one row per key and
chunk). A key that holds a third of all changes is spread over as many
tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from subledger.operators.joins import broadcast_if_small
from subledger.session import shared_root

_ORDER = ("changed_at", "change_id")


def _carry_in(df: DataFrame, key: str, op: str, name: str) -> DataFrame:
    """Add ``name`` = the latest non-null ``op`` strictly before each row,
    looking across the key's earlier chunks as well as its own."""
    in_chunk = (Window.partitionBy(key, "__chunk").orderBy(*_ORDER)
                .rowsBetween(Window.unboundedPreceding, -1))
    df = df.withColumn("__in", F.last(op, ignorenulls=True).over(in_chunk))
    # One summary per (key, chunk), NULL when the chunk has no such op, so
    # that every chunk inherits from the earlier ones.
    latest = F.when(F.col(op).isNotNull(), F.struct(*[F.col(c) for c in _ORDER], F.col(op).alias("v")))
    summary = df.groupBy(key, "__chunk").agg(F.max(latest).alias("__last"))
    before = (Window.partitionBy(key).orderBy("__chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    carried = summary.select(key, "__chunk",
                             F.last("__last.v", ignorenulls=True).over(before).alias("__prev"))
    return (df.join(carried, [key, "__chunk"], "left")
            .withColumn(name, F.coalesce("__in", "__prev"))
            .drop("__in", "__prev"))


def _chunk_of(changed_at, unit: str):
    """The day (or the first day of the month or year) of a zone-free
    change time; no time zone is involved."""
    day = changed_at.cast("date")
    return day if unit == "day" else F.trunc(day, unit)


def outcomes(base: DataFrame, changes: DataFrame, key: str, image: list[str], chunk: str = "day") -> DataFrame:
    """Judge valid ``changes`` against ``base``.

    ``base`` holds ``key`` and the ``image`` columns; ``changes`` holds
    change_id, changed_at, action (I, U or D), ``key`` and the typed new
    ``image`` columns. Returns one row per change with a key: whether it
    ``applied``, its new ``image``, the ``prior`` one, and whether the key is
    ``present`` after it. ``chunk`` is the time unit that splits a key's
    changes across tasks.
    """
    img = F.struct(*[F.col(c) for c in image])
    shared_root(changes.sparkSession)
    prepared = (changes.where(F.col(key).isNotNull())
                .select(key, "change_id", "changed_at", "action", img.alias("image"))
                .withColumn("__chunk", _chunk_of(F.col("changed_at"), chunk))
                .withColumn("__pres_op", F.when(F.col("action") == "I", True).when(F.col("action") == "D", False))
                .checkpoint())
    # Only base rows of changed keys matter, so the base table is scanned but
    # not shuffled where those keys are few.
    base_rows = (base.join(_changed_keys(prepared, key), key, "left_semi")
                 .select(key, img.alias("__base"), F.lit(True).alias("__in_base")))
    ch = _carry_in(prepared.join(base_rows, key, "left"), key, "__pres_op", "__pres_prev")
    present_before = F.coalesce("__pres_prev", "__in_base", F.lit(False))
    applied = (((F.col("action") == "I") & ~present_before)
               | (F.col("action").isin("U", "D") & present_before))
    ch = (ch.withColumn("applied", applied)
          .withColumn("present", F.coalesce("__pres_op", present_before))
          .withColumn("__img_op", F.when(F.col("applied") & F.col("action").isin("I", "U"), F.col("image"))))
    ch = _carry_in(ch, key, "__img_op", "__img_prev")
    # Several results read the judged changes; checkpointing them to the
    # shared folder computes the scans once and cuts the lineage.
    return ch.select(key, "change_id", "changed_at", "action", "applied", "present", "image",
                     F.coalesce("__img_prev", "__base").alias("prior")).checkpoint()


def _changed_keys(changes: DataFrame, key: str) -> DataFrame:
    """The keys, counted and marked for broadcast where they fit."""
    keys = changes.select(key).distinct()
    return broadcast_if_small(keys, keys.count(), 16)


def last_states(judged: DataFrame, key: str) -> DataFrame:
    """``key``, ``present`` and ``image`` after the last change of each key,
    and the place (changed_at, change_id) of that change."""
    after = F.when(F.col("applied") & F.col("action").isin("I", "U"), F.col("image")).otherwise(F.col("prior"))
    last = F.max(F.struct(*_ORDER, "present", after.alias("image")))
    return judged.groupBy(key).agg(last.alias("__last")).select(key, "__last.present", "__last.image", *[f"__last.{c}" for c in _ORDER])


def applied_changes(judged: DataFrame, key: str) -> DataFrame:
    """The changes that applied, with their audit image."""
    audited = F.when(F.col("action") == "I", F.col("image")).otherwise(F.col("prior"))
    return (judged.where("applied").select("change_id", "changed_at", "action", key, audited.alias("__audit"))
            .select("change_id", "changed_at", "action", key, "__audit.*"))


def replay(base: DataFrame, changes: DataFrame, key: str, image: list[str],
           chunk: str = "day") -> tuple[DataFrame, DataFrame]:
    """Apply valid ``changes`` to ``base`` (both as in ``outcomes``).

    Returns (snapshot, applied): the table after all changes, and one row
    per applied change with change_id, changed_at, action, ``key`` and the
    audit image.
    """
    judged = outcomes(base, changes, key, image, chunk)
    untouched = base.join(_changed_keys(judged, key), key, "left_anti").select(key, *image)
    touched = last_states(judged, key).where("present").select(key, "image.*")
    return untouched.unionByName(touched), applied_changes(judged, key)
