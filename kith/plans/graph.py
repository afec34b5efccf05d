"""Jobs over the typed snapshot tables (``friend_lists``, ``profiles``, ``pair_requests``).

Every job takes the Spark session and the folder holding the tables, and
returns a lazy DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.operators import ages, circles, common, communities, edges, history
from kith.operators.intersect import HUB_DEGREE
from kith.sources import tables

#: The celebrity account whose pair lookups are the default example.
DEFAULT_PAIR_USER = 1000003
#: The default partner is the first listed user after the celebrity accounts.
DEFAULT_PARTNER_AFTER = 1000213
#: Celebrity accounts, which are known to be genuine.
GENUINE_USERS = (1000003, 1000019, 1000057, 1000111, 1000213)


def default_pair(spark: SparkSession, tables_dir: str) -> tuple[int, int | None]:
    """The celebrity and the first list owner above the celebrity range (None if there is no such user)."""
    lists = tables.friend_lists(spark, tables_dir)
    return DEFAULT_PAIR_USER, lists.where(F.col("user_id") > DEFAULT_PARTNER_AFTER).agg(F.min("user_id")).first()[0]


def pair_request(spark: SparkSession, a: int, b: int | None) -> DataFrame:
    # a row of data: literals would turn the joins on these ids into nested loops
    return spark.createDataFrame([(a, b)], "a bigint, b bigint")


def explode_friends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.explode_friends(tables.friend_lists(spark, tables_dir))


def reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.reciprocal_pairs(tables.friend_lists(spark, tables_dir))


def undirected_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (edges.undirected_edges(tables.friend_lists(spark, tables_dir))
            .select("user_a", "user_b", "a_lists_b", "b_lists_a", "reciprocal"))


def one_way_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.one_way_edges(tables.friend_lists(spark, tables_dir))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.follower_counts(tables.friend_lists(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.degree_distribution(tables.friend_lists(spark, tables_dir))


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.dangling_references(tables.friend_lists(spark, tables_dir),
                                     tables.profiles(spark, tables_dir, ["user_id"]))


def list_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edges.list_quality_report(tables.friend_lists(spark, tables_dir),
                                     tables.profiles(spark, tables_dir, ["user_id"]))


def common_friends(spark: SparkSession, tables_dir: str,
                   hub_degree: int = HUB_DEGREE) -> DataFrame:
    return common.common_friends(tables.friend_lists(spark, tables_dir), hub_degree)


def top_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return common.top_reciprocal_pairs(tables.friend_lists(spark, tables_dir), k)


def top_pairs_with_details(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return common.top_pairs_with_details(
        tables.friend_lists(spark, tables_dir),
        tables.profiles(spark, tables_dir, ["user_id", "first_name", "city"]), k)


def shared_friend_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.shared_friend_totals(common_friends(spark, tables_dir))


def closest_partner(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.closest_partner(common_friends(spark, tables_dir))


def jaccard_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return common.jaccard_similarity(tables.friend_lists(spark, tables_dir))


def _pair_answer(spark: SparkSession, tables_dir: str, a: int | None, b: int | None) -> DataFrame:
    """The answer for one pair. Both ids are known here, so that the scans read only their lists."""
    if a is None:
        a, b = default_pair(spark, tables_dir)
    asked = common.canonical_requests(pair_request(spark, a, b).where(F.col("b").isNotNull()))
    lists = tables.friend_lists(spark, tables_dir).where(F.col("user_id").isin([x for x in (a, b) if x is not None]))
    return common.lookup_common(asked, lists)


def pair_common_friends(spark: SparkSession, tables_dir: str,
                        a: int | None = None, b: int | None = None) -> DataFrame:
    """Common friends of ``a`` and ``b`` (default: the celebrity example pair)."""
    return _pair_answer(spark, tables_dir, a, b).select("user_a", "user_b", "common", "n_common")


def pair_friend_details(spark: SparkSession, tables_dir: str,
                        a: int | None = None, b: int | None = None) -> DataFrame:
    """Names and cities of the common friends of ``a`` and ``b``."""
    return common.friend_details(_pair_answer(spark, tables_dir, a, b),
                                 tables.profiles(spark, tables_dir, ["user_id", "first_name", "city"]))


def pair_common_friends_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = tables.pair_requests(spark, tables_dir).select(
        "request_id", F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    return common.pair_common_friends_batch(req, tables.friend_lists(spark, tables_dir))


def pair_friend_details_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    req = tables.pair_requests(spark, tables_dir).select(
        "request_id", F.col("user_a").alias("a"), F.col("user_b").alias("b"))
    return common.pair_friend_details_batch(
        req, tables.friend_lists(spark, tables_dir),
        tables.profiles(spark, tables_dir, ["user_id", "first_name", "city"]))


def with_age(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    return ages.with_age(tables.profiles(spark, tables_dir, ["user_id", "birth_date"]), as_of)


def attach_friend_ages(spark: SparkSession, tables_dir: str,
                       as_of: dt.date | None = None) -> DataFrame:
    return ages.attach_friend_ages(tables.friend_lists(spark, tables_dir),
                                   tables.profiles(spark, tables_dir, ["user_id", "birth_date"]),
                                   as_of)


def carry_forward_age(spark: SparkSession, tables_dir: str,
                      as_of: dt.date | None = None) -> DataFrame:
    return ages.carry_forward_age(tables.friend_lists(spark, tables_dir),
                                  tables.profiles(spark, tables_dir, ["user_id", "birth_date"]),
                                  as_of)


def avg_friend_age(spark: SparkSession, tables_dir: str,
                   as_of: dt.date | None = None) -> DataFrame:
    return ages.avg_friend_age(tables.friend_lists(spark, tables_dir),
                               tables.profiles(spark, tables_dir, ["user_id", "birth_date"]),
                               as_of)


def rank_by_friend_age(spark: SparkSession, tables_dir: str,
                       as_of: dt.date | None = None) -> DataFrame:
    return ages.rank_by_friend_age(tables.friend_lists(spark, tables_dir),
                                   tables.profiles(spark, tables_dir), as_of, "skip")


def rank_by_friend_age_carry(spark: SparkSession, tables_dir: str,
                             as_of: dt.date | None = None) -> DataFrame:
    return ages.rank_by_friend_age(tables.friend_lists(spark, tables_dir),
                                   tables.profiles(spark, tables_dir), as_of, "carry")


def age_homophily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ages.age_homophily(ages.friend_age_report(tables.friend_lists(spark, tables_dir),
                                                     tables.profiles(spark, tables_dir)))


def infer_missing_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ages.infer_missing_age(tables.friend_lists(spark, tables_dir),
                                  tables.profiles(spark, tables_dir, ["user_id", "birth_date"]))


def friends_same_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ages.friends_same_city(tables.friend_lists(spark, tables_dir),
                                  tables.profiles(spark, tables_dir, ["user_id", "city"]))


def join_lists_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full join by user id: each user once with whatever side exists."""
    lists = tables.friend_lists(spark, tables_dir).withColumn("_list", F.lit(True))
    prof = (tables.profiles(spark, tables_dir, ["user_id", "first_name", "city", "birth_date"])
            .withColumn("_profile", F.lit(True)))
    return (lists.join(prof, "user_id", "full")
            .select("user_id", "friends",
                    F.coalesce(F.size("friends") > 0, F.lit(False)).alias("has_list"),
                    F.coalesce("_profile", F.lit(False)).alias("has_profile"),
                    "first_name", "city", "birth_date"))


def union_user_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All list rows tagged ``U`` and all profile rows tagged ``R``, one stream."""
    lists = tables.friend_lists(spark, tables_dir).withColumn("tag", F.lit("U"))
    prof = (tables.profiles(spark, tables_dir, ["user_id", "first_name", "city", "birth_date"])
            .withColumn("tag", F.lit("R")))
    return (lists.unionByName(prof, allowMissingColumns=True)
            .select("user_id", "tag", "friends", "first_name", "city", "birth_date"))


def most_listed_users(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    counts = edges.follower_counts(tables.friend_lists(spark, tables_dir))
    top = common.rank_top(counts, k, [F.col("listed_by").desc(), F.col("user_id").asc()])
    prof = tables.profiles(spark, tables_dir, ["user_id", "first_name", "city"])
    return (top.join(prof, "user_id", "left")
            .select("rank", "user_id", "listed_by", "first_name", "city"))


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kith.operators import graph_stats
    return graph_stats.triangle_counts(tables.friend_lists(spark, tables_dir))


def clustering_coefficient(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kith.operators import graph_stats
    return graph_stats.clustering_coefficient(tables.friend_lists(spark, tables_dir))


def two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kith.operators import graph_stats
    return graph_stats.two_hop_reach(tables.friend_lists(spark, tables_dir))


def friend_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    from kith.operators import graph_stats
    return graph_stats.friend_recommendations(tables.friend_lists(spark, tables_dir),
                                              tables.profiles(spark, tables_dir, ["user_id"]), k)


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kith.operators import iterative
    return iterative.connected_components(tables.friend_lists(spark, tables_dir))


def pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from kith.operators import iterative
    return iterative.pagerank(tables.friend_lists(spark, tables_dir))


def pair_requests_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often lookups name each user and find a shared friend, to size caches for hot users."""
    return history.requests_by_user(tables.pair_requests(spark, tables_dir), tables.friend_lists(spark, tables_dir))


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: int = DEFAULT_PAIR_USER) -> DataFrame:
    """How many friendships lie between ``source`` and everyone they can reach, and through whom."""
    return circles.degrees_of_separation(tables.friend_lists(spark, tables_dir), source)


def core_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How tightly knit a circle each user belongs to."""
    return circles.core_numbers(tables.friend_lists(spark, tables_dir))


def widest_joint_audience(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Accounts for a campaign that together reach as many users as possible."""
    return circles.widest_joint_audience(tables.friend_lists(spark, tables_dir), k)


def state_connectedness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly friendships connect each two states."""
    return circles.state_connectedness(tables.friend_lists(spark, tables_dir),
                                       tables.profiles(spark, tables_dir, ["user_id", "state"]))


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Communities whose members are friends with each other far more than with outsiders."""
    return communities.friend_communities(tables.friend_lists(spark, tables_dir))


def trust_scores(spark: SparkSession, tables_dir: str, genuine: Sequence[int] = GENUINE_USERS) -> DataFrame:
    """How much trust reaches each user from accounts known to be genuine: little points to a fake."""
    from kith.operators import iterative
    return iterative.trust_scores(tables.friend_lists(spark, tables_dir), genuine)


def birthday_reminders(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Birthdays that people on each user's list have in the week from ``as_of``."""
    return ages.birthday_reminders(tables.friend_lists(spark, tables_dir),
                                   tables.profiles(spark, tables_dir, ["user_id", "first_name", "birth_date"]), as_of)
