"""Jobs over the friendship change log (``friend_changes``) and the snapshot.

Stored tables are written through :mod:`kith.sources.committed`, so every job
that writes is safe to re-run after a stop: committed tables are reused and
only unfinished ones are written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators import ages, changes, common, graph_stats, history, purge
from kith.operators.edges import adjacency
from kith.operators.intersect import HUB_DEGREE, pair_intersections
from kith.session import ensure_checkpoint_dir, scratch_path, written
from kith.sources import tables
from kith.sources.committed import read_committed, stored, write_once

#: Default moment for the list-as-of job.
DEFAULT_AS_OF_TIME = dt.datetime(2026, 3, 15, 0, 0, 0, tzinfo=dt.timezone.utc)


def _root(spark: SparkSession, root: str | None, name: str) -> str:
    return root.rstrip("/") if root else scratch_path(spark, name)


def dedupe_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.dedupe_friend_changes(tables.friend_changes(spark, tables_dir))


def daily_change_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.daily_change_activity(tables.friend_changes(spark, tables_dir))


def late_friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return changes.late_friend_changes(tables.friend_changes(spark, tables_dir))


def merged_lists(spark: SparkSession, tables_dir: str,
                 until: dt.datetime | str | None = None) -> DataFrame:
    return changes.apply_friend_changes(tables.friend_lists(spark, tables_dir),
                                        tables.friend_changes(spark, tables_dir), until)


def apply_friend_changes(spark: SparkSession, tables_dir: str,
                         root: str | None = None) -> DataFrame:
    """Merge the change log into the snapshot and store the merged table.

    Re-running with the same log and snapshot reuses the committed table. With
    new changes, a new version is stored beside it and returned.
    """
    out = _root(spark, root, "apply_friend_changes")
    return stored(merged_lists(spark, tables_dir), f"{out}/friend_lists",
                  tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir))


def friend_lists_as_of(spark: SparkSession, tables_dir: str,
                       at: dt.datetime | str = DEFAULT_AS_OF_TIME) -> DataFrame:
    return merged_lists(spark, tables_dir, at)


def incremental_common_friends(spark: SparkSession, tables_dir: str, root: str | None = None,
                               hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Shared friends after the change log, recomputing only changed users' pairs.

    The snapshot's pair table is stored first. A pair's shared friends and
    its reciprocity depend only on its two lists, so rows whose users did
    not change are kept as stored and only pairs touching a changed user are
    recomputed over the merged lists; the updated table is stored beside it.
    The merged lists are stored too, as several steps read them. New changes
    give new versions of both; the snapshot's pairs are computed once.
    """
    out = _root(spark, root, "incremental_common_friends")
    snapshot = tables.friend_lists(spark, tables_dir)
    log = tables.friend_changes(spark, tables_dir)
    before = stored(common.common_friends(snapshot, hub_degree), f"{out}/pairs_snapshot", snapshot)
    merged = stored(changes.apply_friend_changes(snapshot, log), f"{out}/merged_lists", snapshot, log)
    updated = _updated_pairs(before, merged, changes.changed_users(log), hub_degree)
    return stored(updated, f"{out}/pairs_updated", snapshot, log)


def _touching_pairs(merged: DataFrame, touched: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reciprocal pairs of ``merged`` with at least one user in ``touched``.

    Each link carries its owner's "changed" flag, taken by a join of list
    rows with the changed users (one row per user on each side). A mutual
    pair has a link from both ends, so the grouped pair row sees both flags;
    no join on the friend id, the skewed key, is needed.
    """
    adj = adjacency(merged).where(F.col("degree") > 0)
    flagged = adj.join(touched.select("user_id", F.lit(True).alias("changed")), "user_id", "left")
    links = flagged.select("user_id", "degree", F.coalesce("changed", F.lit(False)).alias("changed"),
                           F.explode("nbrs").alias("friend_id"))
    lo, hi = F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id")
    forward = F.col("user_id") < F.col("friend_id")
    grouped = (links.groupBy(lo.alias("user_a"), hi.alias("user_b"))
               .agg(F.max("changed").alias("changed"),
                    F.max(F.when(forward, F.col("degree"))).alias("degree_a"),
                    F.max(F.when(~forward, F.col("degree"))).alias("degree_b")))
    # stored, as pairs with and without long lists are worked on apart
    return written(grouped.where("changed and degree_a is not null and degree_b is not null").drop("changed"), "touching_pairs"), adj


def _updated_pairs(stored: DataFrame, merged: DataFrame, touched: DataFrame,
                   hub_degree: int) -> DataFrame:
    t = touched.select("user_id")
    keep = (stored.join(t.withColumnRenamed("user_id", "user_a"), "user_a", "left_anti")
            .join(t.withColumnRenamed("user_id", "user_b"), "user_b", "left_anti"))
    pairs, adj = _touching_pairs(merged, touched)
    fresh = pair_intersections(pairs, adj, exclude_endpoints=True, hub_degree=hub_degree)
    fresh = fresh.select("user_a", "user_b", "common",
                         F.size("common").cast("long").alias("n_common"))
    return keep.select("user_a", "user_b", "common", "n_common").unionByName(fresh)


def changed_pairs(spark: SparkSession, tables_dir: str,
                  hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Pairs whose shared-friend count differs between snapshot and merged lists.

    Only pairs touching a changed user can differ, so only those are compared.
    """
    snapshot = tables.friend_lists(spark, tables_dir)
    log = tables.friend_changes(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    # both are stored, as several steps read them
    touched = changes.changed_users(log).checkpoint()
    merged = changes.apply_friend_changes(snapshot, log).checkpoint()
    before_pairs, before_adj = _touching_pairs(snapshot, touched)
    after_pairs, after_adj = _touching_pairs(merged, touched)
    before = (pair_intersections(before_pairs, before_adj, exclude_endpoints=True,
                                 hub_degree=hub_degree)
              .select("user_a", "user_b", F.size("common").cast("long").alias("before")))
    after = (pair_intersections(after_pairs, after_adj, exclude_endpoints=True,
                                hub_degree=hub_degree)
             .select("user_a", "user_b", F.size("common").cast("long").alias("after")))
    both = before.join(after, ["user_a", "user_b"], "full")
    return (both.select("user_a", "user_b",
                        F.coalesce("before", F.lit(0)).cast("long").alias("before"),
                        F.coalesce("after", F.lit(0)).cast("long").alias("after"))
            .where(F.col("before") != F.col("after")))


def pair_lookups_as_of_request(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer each pair lookup over the two lists as they stood when it was made."""
    return history.lookups_as_of_request(tables.pair_requests(spark, tables_dir), tables.friend_lists(spark, tables_dir),
                                         tables.friend_changes(spark, tables_dir))


def nightly_graph_refresh(spark: SparkSession, tables_dir: str, root: str | None = None,
                          as_of: dt.date | None = None) -> DataFrame:
    """Merge the changes, then rebuild shared friends, top pairs and the age ranking.

    Each table is committed once under ``root``; a restart after a stop
    reuses finished tables and redoes only the unfinished ones. Returns one
    row per table with its row count.
    """
    out = _root(spark, root, "nightly_graph_refresh")
    write_once(merged_lists(spark, tables_dir), f"{out}/friend_lists")
    lists = read_committed(spark, f"{out}/friend_lists")
    write_once(common.common_friends(lists), f"{out}/common_friends")
    pairs = read_committed(spark, f"{out}/common_friends")
    write_once(common.top_pairs(pairs), f"{out}/top_pairs")
    prof = tables.profiles(spark, tables_dir)
    write_once(ages.rank_by_friend_age(lists, prof, as_of), f"{out}/friend_age_ranking")
    counts = None
    for name in ("friend_lists", "common_friends", "top_pairs", "friend_age_ranking"):
        part = read_committed(spark, f"{out}/{name}").agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "rows")
        counts = part if counts is None else counts.unionByName(part)
    return counts


def friendship_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store from when to when each user listed each friend, and return it.

    New changes give a new version of the table; unchanged input finds the old one.
    """
    out = _root(spark, root, "friendship_history")
    lists, log = tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir)
    return stored(history.friendship_history(lists, log), f"{out}/history", lists, log)


def lookup_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether lookups of two unlinked users lead to one adding the other."""
    return history.lookup_conversions(tables.pair_requests(spark, tables_dir), tables.friend_lists(spark, tables_dir),
                                      tables.friend_changes(spark, tables_dir))


def purge_deleted_accounts(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store lists, change log and lookup log without accounts that have neither list nor profile.

    Returns ``table_name, rows, removed`` for the three tables under ``root``:
    rows written, and list entries or log rows removed.
    """
    out = _root(spark, root, "purge_deleted_accounts")
    lists, log = tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir)
    requests, profiles = tables.pair_requests(spark, tables_dir), tables.profiles(spark, tables_dir, ["user_id"])
    existing = purge.existing_accounts(lists, profiles)
    purged = stored(purge.purge_lists(lists, existing), f"{out}/friend_lists", lists, profiles)
    entries = F.coalesce(F.sum(F.size("friends")), F.lit(0)).alias("entries")
    report = purged.agg(F.count(F.lit(1)).alias("rows"), entries).select(
        F.lit(tables.FRIEND_LISTS).alias("table_name"), "rows",
        (F.lit(lists.agg(entries).first().entries) - F.col("entries")).alias("removed"))
    for name, rows, columns in ((tables.FRIEND_CHANGES, log, ("user_id", "friend_id")),
                                (tables.PAIR_REQUESTS, requests, ("user_a", "user_b"))):
        kept = stored(purge.purge_rows(rows, existing, *columns).select(rows.columns), f"{out}/{name}", rows, lists, profiles)
        report = report.unionByName(kept.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", (F.lit(rows.count()) - F.col("rows")).alias("removed")))
    return report


def lost_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps in the change log, shown by changes that make no sense after the one before."""
    return history.lost_changes(tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir))


def friendship_survival(spark: SparkSession, tables_dir: str, until: dt.datetime = history.SURVIVAL_UNTIL) -> DataFrame:
    """The share of new list entries that still stand after each number of days."""
    return history.friendship_survival(tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir), until)


def friend_news(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Store every user's news page, the latest entries that the people they list have added, and return it."""
    out = _root(spark, root, "friend_news")
    lists, log = tables.friend_lists(spark, tables_dir), tables.friend_changes(spark, tables_dir)
    return stored(history.friend_news(lists, log), f"{out}/news", lists, log)


def recommendation_hits(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """How many of the people suggested at each rank users then added."""
    recommended = graph_stats.friend_recommendations(tables.friend_lists(spark, tables_dir),
                                                     tables.profiles(spark, tables_dir, ["user_id"]), k)
    return history.recommendation_hits(recommended, tables.friend_changes(spark, tables_dir))
