"""Exact list intersection for many user pairs, aware of high-degree users.

Intersecting the lists of a pair ``(a, b)`` is cheap when both lists are
short: ship both to one row and compare them there. It is the
wrong plan when one side is a celebrity with a very long list, because that
list would be copied once per pair it takes part in, which grows with the
square of its degree.

So pairs are split by the larger degree of the two:

* **light pairs** (both degrees at most ``hub_degree``) send the shorter list, packed,
  to the longer one; the per-row cost is bounded by the threshold;
* **hub pairs** explode only the *shorter* list (degree ordering) and probe the
  longer list's links with an equi-join on ``(owner, friend)``. The cost is the
  shorter degree per pair, and the hub's list is never copied.

Both paths are exact; the threshold only chooses the plan.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.functions.packed import unpack, with_packed

#: Degree above which a user's list is probed instead of copied.
HUB_DEGREE = 1000


def _with_degrees(pairs: DataFrame, adj: DataFrame) -> DataFrame:
    if "degree_a" in pairs.columns and "degree_b" in pairs.columns:
        return pairs
    deg = adj.select("user_id", "degree")
    return (pairs
            .join(deg.withColumnRenamed("user_id", "user_a").withColumnRenamed("degree", "degree_a"),
                  "user_a")
            .join(deg.withColumnRenamed("user_id", "user_b").withColumnRenamed("degree", "degree_b"),
                  "user_b"))


def _shared(exclude_endpoints: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Arrow function: the ids that the packed lists ``short`` and ``long`` of each row both hold, ascending."""
    def each(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            (ids, ends), (others, other_ends) = unpack(batch.column("short")), unpack(batch.column("long"))
            first_is_short, short_id, long_id = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("a_is_short", "short_id", "long_id"))
            n_short, n_long = np.diff(ends), np.diff(other_ends)
            row = np.repeat(np.arange(len(batch)), n_short)
            # ids as numbers from 0 on, so that a row and an id fit into one key
            every = np.concatenate((ids, others))
            low, high = (int(every.min()), int(every.max())) if len(every) else (0, 0)
            if (high - low + 1) * len(batch) < 1 << 62:
                every = every - low
            else:
                every = np.unique(every, return_inverse=True)[1]
            step = int(every.max(initial=0)) + 1
            key = every[:len(ids)] + row * step
            known = every[len(ids):] + np.repeat(np.arange(len(batch)), n_long) * step
            at = np.searchsorted(known, key)
            both = at < len(known)
            both[both] = known[at[both]] == key[both]
            if exclude_endpoints:
                both &= (ids != short_id[row]) & (ids != long_id[row])
            shared = np.concatenate(([0], np.cumsum(np.bincount(row[both], minlength=len(batch)))))
            yield pa.RecordBatch.from_pydict({
                "user_a": np.where(first_is_short, short_id, long_id), "user_b": np.where(first_is_short, long_id, short_id),
                "degree_a": np.where(first_is_short, n_short, n_long).astype(np.int32),
                "degree_b": np.where(first_is_short, n_long, n_short).astype(np.int32),
                "common": pa.ListArray.from_arrays(shared.astype(np.int32), ids[both])})

    return each


def side_by_side(pairs: DataFrame, adj: DataFrame, *, exclude_endpoints: bool) -> DataFrame:
    """``user_a, user_b, degree_a, degree_b, common`` for pairs of short lists; ``common`` is ascending.

    Only the shorter list of a pair is moved with it, packed, to where the longer one lies.
    """
    nbrs = with_packed(adj.select("user_id", "nbrs"), "nbrs")
    a_is_short = F.col("degree_a") <= F.col("degree_b")

    def first_if_short(x: str, y: str) -> Column:
        return F.when(F.col("a_is_short"), F.col(x)).otherwise(F.col(y))

    return (pairs.select("user_a", "user_b", a_is_short.alias("a_is_short"))
            .select("a_is_short", first_if_short("user_a", "user_b").alias("short_id"), first_if_short("user_b", "user_a").alias("long_id"))
            .join(nbrs.toDF("short_id", "short"), "short_id")
            .join(nbrs.toDF("long_id", "long"), "long_id")
            .mapInArrow(_shared(exclude_endpoints), "user_a bigint, user_b bigint, degree_a int, degree_b int, common array<bigint>"))


def intersect_light(pairs: DataFrame, adj: DataFrame, *, exclude_endpoints: bool,
                    keep_empty: bool = False) -> DataFrame:
    """Intersect by bringing both lists to the pair's row (short lists only)."""
    out = side_by_side(pairs, adj, exclude_endpoints=exclude_endpoints).select("user_a", "user_b", "common")
    return out if keep_empty else out.where(F.size("common") > 0)


def probe_hub_links(walked: DataFrame, adj: DataFrame, hub_degree: int) -> DataFrame:
    """Keep walked rows ``user_a, user_b, long_id, friend_id`` whose friend the
    hub ``long_id`` also lists, and gather them per pair.

    Only hubs' links are exploded for the probe, and the probe is an
    equi-join on ``(hub, friend)``, a key no more skewed than the links.
    """
    hub_links = (adj.where(F.col("degree") > F.lit(hub_degree))
                 .select(F.col("user_id").alias("long_id"), F.explode("nbrs").alias("friend_id")))
    return (walked.join(hub_links, ["long_id", "friend_id"], "left_semi")
            .groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list("friend_id")).alias("common")))


def pair_intersections(pairs: DataFrame, adj: DataFrame, *, exclude_endpoints: bool,
                       keep_empty: bool = False,
                       hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``user_a, user_b, common`` where ``common`` = sorted ``nbrs(a) ∩ nbrs(b)``.

    ``pairs`` holds distinct ``user_a, user_b`` (optionally with
    ``degree_a, degree_b``); both users must have an ``adj`` row
    (``user_id, nbrs, degree`` with distinct ``nbrs``). With
    ``exclude_endpoints`` the two users themselves are removed from the
    result. Pairs with an empty intersection are dropped unless
    ``keep_empty``.
    """
    pairs = _with_degrees(pairs.select(*[c for c in pairs.columns
                                         if c in ("user_a", "user_b", "degree_a", "degree_b")]),
                          adj)
    is_light = F.greatest("degree_a", "degree_b") <= F.lit(hub_degree)
    light = intersect_light(pairs.where(is_light), adj, exclude_endpoints=exclude_endpoints,
                            keep_empty=keep_empty)
    return light.unionByName(intersect_hubs(pairs.where(~is_light), adj, exclude_endpoints=exclude_endpoints,
                                            keep_empty=keep_empty, hub_degree=hub_degree))


def intersect_hubs(pairs: DataFrame, adj: DataFrame, *, exclude_endpoints: bool,
                   keep_empty: bool = False, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Intersect pairs with a hub: walk the shorter list, probe the longer one's links."""
    a_is_short = ((F.col("degree_a") < F.col("degree_b"))
                  | ((F.col("degree_a") == F.col("degree_b")) & (F.col("user_a") <= F.col("user_b"))))
    hub_pairs = pairs.select("user_a", "user_b",
                             F.when(a_is_short, F.col("user_a")).otherwise(F.col("user_b")).alias("short_id"),
                             F.when(a_is_short, F.col("user_b")).otherwise(F.col("user_a")).alias("long_id"))
    nbrs = adj.select("user_id", "nbrs")
    walked = (hub_pairs.join(nbrs.withColumnRenamed("user_id", "short_id"), "short_id")
              .select("user_a", "user_b", "long_id", F.explode("nbrs").alias("friend_id")))
    if exclude_endpoints:
        walked = walked.where((F.col("friend_id") != F.col("user_a"))
                              & (F.col("friend_id") != F.col("user_b")))
    heavy = probe_hub_links(walked, adj, hub_degree)
    if keep_empty:
        heavy = (hub_pairs.select("user_a", "user_b").join(heavy, ["user_a", "user_b"], "left")
                 .select("user_a", "user_b",
                         F.coalesce("common", F.array().cast("array<bigint>")).alias("common")))
    return heavy
