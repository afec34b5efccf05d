"""Shared friends: of every reciprocal pair, of requested pairs, and top-k.

A reciprocal pair ``a < b`` is one where each lists the other (self-loops
ignored, repeated entries once, NULL lists empty). Its common friends are
the distinct ids both lists hold, without ``a`` and ``b``.

A pair *lookup* is looser: any two ids, friends or not; self-loops and the
two users themselves are kept when both lists hold them; if only one user has
a (non-empty) list, or the ids are equal, the answer is an empty list; if
neither has one there is no answer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kith.functions.lists import linked_ids
from kith.operators.edges import adjacency, lookup_adjacency, reciprocal_pairs
from kith.operators.intersect import (HUB_DEGREE, intersect_hubs, intersect_light, pair_intersections,
                                      probe_hub_links, side_by_side)

#: Lists among which the search for the top pairs starts, about.
FIRST_LISTS = 1000

DETAIL_TYPE = "array<struct<user_id:bigint,first_name:string,city:string>>"


def common_friends(lists: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """``user_a, user_b, common, n_common`` for reciprocal pairs sharing someone.

    Pairs of two short lists come from the grouped pair table and intersect
    their arrays. Pairs with a hub (a list longer than ``hub_degree``) are
    found from the hubs' own lists instead: each hub entry is joined to the
    partner's row, which both proves the link is mutual and brings the
    partner's list, and that list is walked and probed against the hub's
    links, so a hub's list is never copied per pair.
    """
    adj = adjacency(lists).where(F.col("degree") > 0)
    pairs = reciprocal_pairs(lists, with_degrees=True)
    light = intersect_light(pairs.where(F.greatest("degree_a", "degree_b") <= hub_degree), adj,
                            exclude_endpoints=True)
    heavy = probe_hub_links(_hub_partner_walk(adj, hub_degree), adj, hub_degree)
    return light.unionByName(heavy).select(
        "user_a", "user_b", "common", F.size("common").cast("long").alias("n_common"))


def _hub_partner_walk(adj: DataFrame, hub_degree: int) -> DataFrame:
    """``user_a, user_b, long_id, friend_id`` for every reciprocal hub pair.

    The shorter list is walked, also between two hubs (equal lengths: that of
    the larger id), so the longest lists are never copied.
    """
    hubs = adj.where(F.col("degree") > F.lit(hub_degree)).select(
        F.col("user_id").alias("hub"), F.col("degree").alias("h_degree"), F.explode("nbrs").alias("partner"))
    partners = adj.select(F.col("user_id").alias("partner"), F.col("nbrs").alias("p_nbrs"),
                          F.col("degree").alias("p_degree"))
    mutual = (hubs.join(partners, "partner")
              .where((F.col("p_degree") < F.col("h_degree"))
                     | ((F.col("p_degree") == F.col("h_degree")) & (F.col("hub") < F.col("partner"))))
              .where(F.array_contains("p_nbrs", F.col("hub"))))
    return (mutual.select(F.least("hub", "partner").alias("user_a"),
                          F.greatest("hub", "partner").alias("user_b"),
                          F.col("hub").alias("long_id"), F.explode("p_nbrs").alias("friend_id"))
            .where(F.col("friend_id") != F.col("long_id")))


def reciprocal_overlap(lists: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Every reciprocal pair with its shared count, zero included, and degrees.

    ``user_a, user_b, degree_a, degree_b, n_common``; the degrees count
    distinct linked ids (each list holds the partner).
    """
    adj = adjacency(lists).where(F.col("degree") > 0)
    pairs = reciprocal_pairs(lists, with_degrees=True)
    is_light = F.greatest("degree_a", "degree_b") <= hub_degree
    hub_pairs = pairs.where(~is_light)
    heavy = hub_pairs.join(intersect_hubs(hub_pairs, adj, exclude_endpoints=True, hub_degree=hub_degree), ["user_a", "user_b"], "left")
    # Counted where the two lists meet; neither they nor the shared ids are moved again.
    return (side_by_side(pairs.where(is_light), adj, exclude_endpoints=True).unionByName(heavy)
            .select("user_a", "user_b", "degree_a", "degree_b",
                    F.coalesce(F.size("common"), F.lit(0)).cast("long").alias("n_common")))


def rank_top(df: DataFrame, k: int, order: list, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``order`` with their 1-based ``name``.

    ``orderBy(...).limit(k)`` plans as a top-k (each task keeps its best
    ``k``), so only ``k`` rows per task cross the exchange; numbering the
    final ``k`` rows in one partition is then bounded work.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_pairs(common: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs sharing most friends; ties by ``user_a``, ``user_b``."""
    order = [F.col("n_common").desc(), F.col("user_a").asc(), F.col("user_b").asc()]
    return rank_top(common, k, order).select("rank", "user_a", "user_b", "n_common", "common")


def _with_links(lists: DataFrame, least: int) -> DataFrame:
    return lists.where(F.size(linked_ids(F.col("friends"), F.col("user_id"))) >= least)


def shared_at_least(lists: DataFrame, k: int, hub_degree: int = HUB_DEGREE, first: int = FIRST_LISTS) -> int:
    """A number of friends that each of the ``k`` pairs sharing most has in common, at least.

    Two users share fewer friends than the shorter of their lists has links. So the longest
    lists are searched first: once the ``k``-th best pair among them shares as many friends as
    any other pair could, no further list matters. 0 if there are fewer than ``k`` pairs.
    """
    counts = dict(adjacency(lists).where(F.col("degree") > 1).groupBy(F.floor(F.log2("degree")).alias("power")).count().collect())
    power = max(counts, default=0)
    while power > 1 and sum(n for p, n in counts.items() if p >= power) < first:
        power -= 1
    length = 1 << power
    while True:
        best = (common_friends(_with_links(lists, length), hub_degree)
                .select("n_common").orderBy(F.desc("n_common")).limit(k).collect())
        least = best[-1].n_common if len(best) == k else 0
        if least >= length - 1 or length <= 2:
            return least
        length = max(least + 1, length // 4, 2)


def top_reciprocal_pairs(lists: DataFrame, k: int = 10, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """:func:`top_pairs` of :func:`common_friends`, without comparing users whose lists are too short to be among them."""
    least = shared_at_least(lists, k, hub_degree)
    return top_pairs(common_friends(_with_links(lists, least + 1), hub_degree), k)


def canonical_requests(requests: DataFrame) -> DataFrame:
    """Add ``user_a`` = smaller id, ``user_b`` = larger id to raw ``a, b`` requests."""
    return requests.select("*", F.least("a", "b").alias("user_a"),
                           F.greatest("a", "b").alias("user_b"))


def lookup_common(pairs: DataFrame, lists: DataFrame,
                  hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Answer distinct canonical pairs ``user_a <= user_b`` with their common friends.

    ``user_a, user_b, common, n_common``; pairs where neither user has a
    list give no row.
    """
    adj = lookup_adjacency(lists)
    deg = adj.select("user_id", "degree")
    with_deg = (pairs.select("user_a", "user_b").distinct()
                .join(deg.toDF("user_a", "degree_a"), "user_a", "left")
                .join(deg.toDF("user_b", "degree_b"), "user_b", "left"))
    both = (F.col("degree_a").isNotNull() & F.col("degree_b").isNotNull()
            & (F.col("user_a") != F.col("user_b")))
    either = F.col("degree_a").isNotNull() | F.col("degree_b").isNotNull()
    shared = pair_intersections(with_deg.where(both), adj, exclude_endpoints=False,
                                keep_empty=True, hub_degree=hub_degree)
    lonely = (with_deg.where(either & ~both)
              .select("user_a", "user_b", F.array().cast("array<bigint>").alias("common")))
    return (shared.unionByName(lonely)
            .withColumn("n_common", F.size("common").cast("long")))


def pair_common_friends_batch(requests: DataFrame, lists: DataFrame,
                              hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Answer each ``request_id, a, b`` with the pair's common friends.

    Repeated and reversed requests are answered once and joined back.
    """
    req = canonical_requests(requests)
    answers = lookup_common(req, lists, hub_degree)
    return (req.join(answers, ["user_a", "user_b"])
            .select("request_id", "user_a", "user_b", "common", "n_common"))


def friend_details(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_a, user_b, details``: profile name and city of each common id.

    Ids without a profile are left out; pairs with no match give no row.
    Details are ordered by ``user_id``.
    """
    ids = pairs.select("user_a", "user_b", F.explode("common").alias("user_id"))
    matched = ids.join(profiles.select("user_id", "first_name", "city"), "user_id")
    return (matched.groupBy("user_a", "user_b")
            .agg(F.array_sort(F.collect_list(F.struct("user_id", "first_name", "city")))
                 .alias("details")))


def pair_friend_details_batch(requests: DataFrame, lists: DataFrame, profiles: DataFrame,
                              hub_degree: int = HUB_DEGREE) -> DataFrame:
    req = canonical_requests(requests)
    details = friend_details(lookup_common(req, lists, hub_degree), profiles)
    return (req.join(details, ["user_a", "user_b"])
            .select("request_id", "user_a", "user_b", "details"))


def top_pairs_with_details(lists: DataFrame, profiles: DataFrame, k: int = 10,
                           hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Top pairs with both users' names and cities and their common friends' details.

    The top ``k`` rows are a bounded set, so the profile lookups for them
    broadcast the ``k`` rows, not the profiles.
    """
    top = top_reciprocal_pairs(lists, k, hub_degree)
    prof = profiles.select("user_id", "first_name", "city")
    details = friend_details(F.broadcast(top).select("user_a", "user_b", "common"), prof)
    named = (top.join(details, ["user_a", "user_b"], "left")
             .join(prof.toDF("user_a", "name_a", "city_a"), "user_a", "left")
             .join(prof.toDF("user_b", "name_b", "city_b"), "user_b", "left"))
    return named.select("rank", "user_a", "user_b", "n_common", "name_a", "city_a",
                        "name_b", "city_b",
                        F.coalesce("details", F.array().cast(DETAIL_TYPE)).alias("details"))


def pair_endpoints(common: DataFrame) -> DataFrame:
    """Both members of each pair row as ``user_id, partner, n_common``."""
    return (common.select(F.col("user_a").alias("user_id"), F.col("user_b").alias("partner"), "n_common")
            .unionByName(common.select(F.col("user_b").alias("user_id"),
                                       F.col("user_a").alias("partner"), "n_common")))


def shared_friend_totals(common: DataFrame) -> DataFrame:
    """Per user: pairs with a shared friend, total and largest shared count."""
    return (pair_endpoints(common).groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("pairs"),
                 F.sum("n_common").cast("long").alias("total_common"),
                 F.max("n_common").alias("max_common")))


def closest_partner(common: DataFrame) -> DataFrame:
    """Per user, the reciprocal friend sharing most friends; ties by smaller id.

    A ``max`` over ``(n_common, -partner)`` is a partial aggregate, so a user
    in many pairs costs one row per map task, not a sorted group.
    """
    best = (pair_endpoints(common).groupBy("user_id")
            .agg(F.max(F.struct("n_common", (-F.col("partner")).alias("neg"))).alias("best")))
    return best.select("user_id", (-F.col("best.neg")).alias("partner"),
                       F.col("best.n_common").alias("n_common"))


def jaccard_similarity(lists: DataFrame, hub_degree: int = HUB_DEGREE) -> DataFrame:
    """Per reciprocal pair: shared ids, union size and their ratio.

    Each list holds the partner, so without the two users the lists have
    ``degree - 1`` ids each, and the union is their sum minus the overlap.
    """
    ov = reciprocal_overlap(lists, hub_degree)
    union = F.col("degree_a") - 1 + F.col("degree_b") - 1 - F.col("n_common")
    return (ov.select("user_a", "user_b", F.col("n_common").alias("shared"),
                      union.cast("long").alias("union_size"))
            .where(F.col("union_size") > 0)
            .withColumn("jaccard", F.col("shared") / F.col("union_size")))
