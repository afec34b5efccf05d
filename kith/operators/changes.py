"""The friendship change log: de-duplication, merging into lists, lateness.

A change ``(user_id, friend_id, action)`` counts if it happened at or after
the snapshot time. Per ``(user_id, friend_id)`` the counted change with the
latest ``changed_at`` wins (ties by larger ``change_id``); redelivered copies
of a change agree, so the winner is a plain ``max`` over
``(changed_at, change_id, action)`` and needs no de-duplication first. The
winner is partially aggregated before its shuffle on the pair key.

Applying winners to a list: a winning ``remove`` drops every occurrence of
the id; a winning ``add`` appends the id if it is absent, after the original
entries, in the order of the winning change. Untouched entries keep their
order, repeats and self-loops.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.functions.lists import empty_ids, or_empty
from kith.functions.ranking import max_before
from kith.functions.times import utc_day, utc_hour_start, utc_instant

#: The time of the friend-list snapshot; earlier changes are already in it.
SNAPSHOT_TIME = dt.datetime(2026, 3, 1, 0, 0, 0, tzinfo=dt.timezone.utc)
#: How late a change may arrive before it counts as late.
LATE_AFTER = dt.timedelta(hours=1)


def dedupe_friend_changes(changes: DataFrame) -> DataFrame:
    """One row per ``change_id``: the copy that arrived first.

    A copy may have lost its ``device`` (NULL); the first one that has it gives it.
    """
    with_device = F.when(F.col("device").isNotNull(), F.col("received_at"))
    return (changes.groupBy("change_id")
            .agg(F.min_by(F.struct("user_id", "friend_id", "action", "changed_at", "received_at"),
                          "received_at").alias("c"),
                 F.min_by("device", with_device).alias("device"))
            .select("change_id", "c.*", "device"))


def event_time() -> Column:
    """When a change happened as far as the watermark is concerned.

    A few changes are dated long after their own arrival; the time of arrival
    stands in for those, so that they can't push the watermark ahead.
    """
    return F.least("changed_at", "received_at")


def counted_changes(changes: DataFrame, since: dt.datetime = SNAPSHOT_TIME,
                    until: dt.datetime | str | None = None) -> DataFrame:
    cond = F.col("changed_at") >= utc_instant(since)
    if until is not None:
        cond = cond & (F.col("changed_at") <= utc_instant(until))
    return changes.where(cond)


def winning_changes(changes: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """``keys…, friend_id, action, changed_at, change_id``: the last change per pair."""
    keys = keys or ["user_id"]
    best = F.max(F.struct("changed_at", "change_id", "action")).alias("w")
    return (changes.groupBy(*keys, "friend_id").agg(best)
            .select(*keys, "friend_id", "w.action", "w.changed_at", "w.change_id"))


def apply_winners(lists: DataFrame, winners: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Merge per-pair winning changes into lists keyed by ``keys``.

    Winners are folded into one row per list (its removals, and its additions
    in change order) and joined to the list rows, so the list entries
    themselves never leave their row.
    """
    keys = keys or ["user_id"]
    per_list = (winners.groupBy(*keys)
                .agg(F.collect_list(F.when(F.col("action") == "remove", F.col("friend_id")))
                     .alias("removes"),
                     F.array_sort(F.collect_list(F.when(
                         F.col("action") == "add",
                         F.struct("changed_at", "change_id", "friend_id")))).alias("adds")))
    joined = lists.select(*keys, or_empty(F.col("friends")).alias("friends")).join(
        per_list, keys, "full")
    base = or_empty(F.col("friends"))
    removes = F.coalesce(F.col("removes"), empty_ids())
    adds = F.transform(F.coalesce(F.col("adds"), F.array()), lambda s: s["friend_id"])
    kept = F.filter(base, lambda x: ~F.array_contains(removes, x))
    appended = F.filter(adds, lambda x: ~F.array_contains(base, x))
    merged = F.when(F.col("removes").isNull() & F.col("adds").isNull(), base).otherwise(
        F.concat(kept, appended))
    return joined.select(*keys, merged.alias("friends"))


def apply_friend_changes(lists: DataFrame, changes: DataFrame,
                         until: dt.datetime | str | None = None) -> DataFrame:
    """Every user's list after the counted changes (up to ``until`` if given)."""
    return apply_winners(lists, winning_changes(counted_changes(changes, until=until)))


def changed_users(changes: DataFrame, until: dt.datetime | str | None = None) -> DataFrame:
    return counted_changes(changes, until=until).select("user_id").distinct()


def daily_change_activity(changes: DataFrame) -> DataFrame:
    """Per UTC day of ``changed_at``: adds, removes, active users, late changes."""
    once = dedupe_friend_changes(changes)
    late = F.col("received_at") > F.col("changed_at") + F.expr("INTERVAL 1 HOUR")
    return (once.groupBy(utc_day(F.col("changed_at")).alias("day"))
            .agg(F.sum((F.col("action") == "add").cast("long")).alias("adds"),
                 F.sum((F.col("action") == "remove").cast("long")).alias("removes"),
                 F.countDistinct("user_id").alias("active_users"),
                 F.sum(late.cast("long")).alias("late_changes")))


def with_watermark(changes: DataFrame, delay: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Add ``watermark`` (largest :func:`event_time` of strictly earlier arrivals,
    minus ``delay``), ``late`` and ``lateness_seconds``."""
    seen = max_before(changes.withColumn("_event", event_time()), "received_at", "_event", "_seen").drop("_event")
    wm = F.col("_seen") - F.expr(f"INTERVAL {int(delay.total_seconds())} SECONDS")
    late = F.coalesce(F.col("changed_at") < F.col("watermark"), F.lit(False))
    lateness = F.floor((F.unix_micros("watermark") - F.unix_micros("changed_at")) / F.lit(1_000_000))
    return (seen.withColumn("watermark", wm).drop("_seen")
            .withColumn("late", late)
            .withColumn("lateness_seconds", F.when(F.col("late"), lateness.cast("long"))))


def late_friend_changes(changes: DataFrame, delay: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Rows whose event time is before the watermark when they arrive."""
    return (with_watermark(changes, delay).where("late")
            .select("change_id", "user_id", "friend_id", "changed_at", "received_at",
                    "lateness_seconds"))


def follow_counts(changes: DataFrame, delay: dt.timedelta = LATE_AFTER) -> DataFrame:
    """Hourly adds/removes per listed user, each change once by its first copy,
    unless that copy arrived late."""
    flagged = with_watermark(changes, delay)
    first = (flagged.groupBy("change_id")
             .agg(F.min_by(F.struct("friend_id", "action", "changed_at", "late"),
                           F.col("received_at")).alias("c"))
             .select("c.*"))
    return hourly_counts(first.where(~F.col("late")))


def hourly_counts(changes: DataFrame) -> DataFrame:
    """``friend_id, window_start, adds, removes, net`` for each UTC hour of ``changed_at``."""
    return (changes.groupBy("friend_id", utc_hour_start(F.col("changed_at")).alias("window_start"))
            .agg(F.sum((F.col("action") == "add").cast("long")).alias("adds"),
                 F.sum((F.col("action") == "remove").cast("long")).alias("removes"))
            .withColumn("net", F.col("adds") - F.col("removes")))
