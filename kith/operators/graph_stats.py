"""Structure of the friendship graph: triangles, clustering, reach, suggestions.

``G`` is the undirected graph of reciprocal links (both users list each
other). Triangle counts reuse the degree-aware pair intersection, so a hub's
neighbour list is never copied once per edge.

Reach and suggestions need each list at everyone who lists its owner. Users are dealt
into blocks, and a list is sent once to every block that needs it, packed; the
two-step paths themselves exist only while one user is worked on. A hub's list is
merged once for all users of a block who list the same hubs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.functions.lists import distinct_ids
from kith.functions.packed import unpack, with_packed
from kith.operators.edges import reciprocal_pairs
from kith.operators.intersect import HUB_DEGREE, pair_intersections
from kith.session import ensure_checkpoint_dir


def triangle_counts(lists: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``user_id, degree, triangles`` for each vertex of G with an edge.

    Each edge points to its end with more friends, so that only few edges leave a vertex,
    also a hub. A triangle is then found once: from the edge between its two vertices
    with the fewest friends, whose other edges both lead to the third.
    """
    ensure_checkpoint_dir(lists.sparkSession)
    pairs = reciprocal_pairs(lists).checkpoint()  # stored, as are the edges: several steps read them
    degrees = (pairs.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("degree")).checkpoint())
    ends = F.array(*(F.struct(F.col(f"degree_{x}").alias("degree"), F.col(f"user_{x}").alias("id")) for x in "ab"))
    edges = (pairs.join(degrees.toDF("user_a", "degree_a"), "user_a").join(degrees.toDF("user_b", "degree_b"), "user_b")
             .select(F.array_sort(ends).alias("e")).select(F.col("e")[0]["id"].alias("user_a"), F.col("e")[1]["id"].alias("user_b")).checkpoint())
    outward = edges.groupBy(F.col("user_a").alias("user_id")).agg(F.collect_list("user_b").alias("nbrs")).withColumn("degree", F.size("nbrs"))
    shared = pair_intersections(edges, outward, exclude_endpoints=False, hub_degree=hub_degree)
    n = F.size("common").cast("long")
    corners = F.concat(F.array(F.struct(F.col("user_a").alias("user_id"), n.alias("t")), F.struct(F.col("user_b").alias("user_id"), n.alias("t"))),
                       F.transform("common", lambda x: F.struct(x.alias("user_id"), F.lit(1).cast("long").alias("t"))))
    tri = shared.select(F.inline(corners)).groupBy("user_id").agg(F.sum("t").alias("triangles"))
    return (degrees.join(tri, "user_id", "left")
            .select("user_id", "degree", F.coalesce("triangles", F.lit(0)).cast("long").alias("triangles")))


def clustering_coefficient(lists: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    tri = triangle_counts(lists, hub_degree)
    d = F.col("degree")
    return tri.select("user_id", "degree",
                      F.when(d >= 2, 2.0 * F.col("triangles") / (d * (d - 1))).alias("coefficient"))


#: Two-step paths a list may open in a block before its owner is treated as a hub.
PATH_BUDGET = 1 << 16
#: Users whose answers one group works out.
BLOCK_USERS = 8192


def _own_lists(lists: DataFrame) -> DataFrame:
    """``user_id, ids``: the distinct ids of each list that has any."""
    return lists.select("user_id", distinct_ids(F.col("friends")).alias("ids")).where(F.size("ids") > 0)


def _placed(full: DataFrame, block_users: int) -> DataFrame:
    """``block, user_id, ids``: blocks of about ``block_users`` users, in which many list the same people.

    Each user follows the listed id whose hash is least. Friends have many friends in common
    and so often follow the same one; the lists they all need are then sent to one block only.
    Those who follow a celebrity are dealt over several blocks.
    """
    blocks = math.ceil(full.count() / block_users) or 1
    followers = full.withColumn("followed", F.array_min(F.transform("ids", lambda x: F.xxhash64(x))))
    crowd = max(block_users // 8, 1)
    crowds = followers.groupBy("followed").agg(F.ceil(F.count(F.lit(1)) / crowd).alias("parts")).where("parts > 1")
    part = F.pmod(F.xxhash64("user_id"), F.coalesce("parts", F.lit(1)))
    return (followers.join(F.broadcast(crowds), "followed", "left")
            .select(F.pmod(F.xxhash64("followed", part), F.lit(blocks)).alias("block"), "user_id", "ids"))


def _in_blocks(full: DataFrame, reached: DataFrame, answer: Callable[[pa.Table], pa.Table], schema: str,
               block_users: int) -> DataFrame:
    """``answer`` for blocks of the users of ``full``, each with all lists of ``reached`` that they list."""
    placed = _placed(full, block_users)
    # dealt by user before it is made distinct, so that the join needn't move it again
    needed = placed.select("block", F.explode(F.array_remove("ids", F.col("user_id"))).alias("user_id")).repartition("user_id").distinct()
    sent = needed.join(with_packed(reached), "user_id").select("block", "user_id", "ids", F.lit(False).alias("asks"))
    return with_packed(placed).withColumn("asks", F.lit(True)).unionByName(sent).groupBy("block").applyInArrow(answer, schema)


def _each_user(table: pa.Table, path_budget: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, tuple[np.ndarray, np.ndarray]]]:
    """For each user of a block: id, sorted own list, all entries of the ordinary lists reached, and those of hubs' lists.

    The latter come as distinct ids with how many of the hubs list each. Users who list
    the same hubs follow each other and share one such pair.
    """
    table = table.combine_chunks()
    values, ends = unpack(table.column("ids").chunk(0))
    owner, asks = table.column("user_id").to_numpy(), table.column("asks").to_numpy()
    sent = np.flatnonzero(~asks)
    sent = sent[np.argsort(owner[sent])]
    names = owner[sent]

    def entries(places: np.ndarray) -> np.ndarray:
        return np.concatenate([values[:0], *(values[ends[p]:ends[p + 1]] for p in sent[places].tolist())])

    users = []
    for row in np.flatnonzero(asks).tolist():
        own = values[ends[row]:ends[row + 1]]
        at = np.searchsorted(names, own)
        kept = (at < len(names)) & (own != owner[row])
        at = at[kept]
        users.append((int(owner[row]), own, at[names[at] == own[kept]]))
    listed = np.bincount(np.concatenate([sent[:0], *(at for _, _, at in users)]), minlength=len(sent))
    hub = listed * (ends[1:] - ends[:-1])[sent] > path_budget
    last, merged = None, None
    for far, user, own, near in sorted(((tuple(at[hub[at]].tolist()), user, own, at[~hub[at]]) for user, own, at in users), key=lambda u: u[:2]):
        if far != last:
            last, merged = far, np.unique(entries(np.array(far, dtype=np.int64)), return_counts=True)
        yield user, own, entries(near), merged


def _within(ids: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``ids`` are among the sorted ``known``, and where."""
    if not len(known):
        return np.zeros(len(ids), dtype=bool), np.zeros(len(ids), dtype=np.int64)
    at = np.minimum(np.searchsorted(known, ids), len(known) - 1)
    return known[at] == ids, at


def two_hop_reach(lists: DataFrame, path_budget: int = PATH_BUDGET, block_users: int = BLOCK_USERS) -> DataFrame:
    """``user_id, one_hop, two_hop``: distinct ids reached in one or two steps. Exact."""
    def count(table: pa.Table) -> pa.Table:
        rows = []
        for user, own, near, (far, _) in _each_user(table, path_budget):
            near = np.unique(np.concatenate((own, near)))
            reached = len(far) + np.count_nonzero(~_within(near, far)[0])
            itself = _within(np.array([user]), near)[0][0] or _within(np.array([user]), far)[0][0]
            rows.append((user, len(own) - np.count_nonzero(own == user), reached - int(itself)))
        return pa.table(dict(zip(("user_id", "one_hop", "two_hop"), np.array(rows, dtype=np.int64).reshape(-1, 3).T, strict=True)))

    full = _own_lists(lists)
    return _in_blocks(full, full, count, "user_id bigint, one_hop bigint, two_hop bigint", block_users)


def friend_recommendations(lists: DataFrame, profiles: DataFrame, k: int = 5, path_budget: int = PATH_BUDGET,
                           block_users: int = BLOCK_USERS) -> DataFrame:
    """Up to ``k`` unlisted profiled ids per user, by how many of the people they list have them listed.

    Exact: ``user_id, rank, candidate, score``. An id that only hubs list ranks the same
    for all users who list these hubs, so a user reads just as many of the first ones as
    may have to be skipped, plus ``k``.
    """
    def best(table: pa.Table) -> pa.Table:
        found, order_of, order = [], None, None
        for user, own, near, far in _each_user(table, path_budget):
            if far is not order_of:
                order_of, order = far, np.lexsort((far[0], -far[1]))
            ids, score = np.unique(near, return_counts=True)
            fresh = ~_within(ids, own)[0] & (ids != user)
            ids, score = ids[fresh], score[fresh]
            if len(order):
                also, at = _within(ids, far[0])
                score = score + np.where(also, far[1][at], 0)
                first = order[:len(own) + len(ids) + 1 + k]
                first = first[~_within(far[0][first], own)[0] & ~_within(far[0][first], ids)[0] & (far[0][first] != user)][:k]
                ids, score = np.concatenate((ids, far[0][first])), np.concatenate((score, far[1][first]))
            top = np.lexsort((ids, -score))[:k]
            found.append(np.stack((np.full(len(top), user), np.arange(1, len(top) + 1), ids[top], score[top])))
        user_id, rank, candidate, score = np.concatenate([np.empty((4, 0), dtype=np.int64), *found], axis=1)
        return pa.table({"user_id": user_id, "rank": rank.astype(np.int32), "candidate": candidate, "score": score})

    full = _own_lists(lists)
    known = (full.select("user_id", F.explode("ids").alias("id"))
             .join(profiles.select(F.col("user_id").alias("id")), "id", "left_semi")
             .groupBy("user_id").agg(F.collect_list("id").alias("ids")))
    return _in_blocks(full, known, best, "user_id bigint, rank int, candidate bigint, score bigint", block_users)
