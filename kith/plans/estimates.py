"""Estimate jobs over the typed snapshot tables and the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kith.operators import ages, common, estimates
from kith.sources import tables


def approx_common_friend_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared-friend counts of every reciprocal pair, zero included.

    The degree-aware intersection already bounds the work of a hub pair by
    the shorter list, so the counts it returns are exact.
    """
    return estimates.approx_common_friend_counts(
        common.reciprocal_overlap(tables.friend_lists(spark, tables_dir)))


def approx_two_hop_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_two_hop_reach(tables.friend_lists(spark, tables_dir))


def approx_friend_age_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists = tables.friend_lists(spark, tables_dir)
    prof = tables.profiles(spark, tables_dir, ["user_id", "birth_date"])
    means = ages.avg_friend_age(lists, prof).join(prof.select("user_id"), "user_id", "left_semi")
    return estimates.approx_friend_age_quantiles(means)


def approx_daily_new_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return estimates.approx_daily_new_followers(tables.friend_changes(spark, tables_dir))


def approx_most_listed(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    return estimates.approx_most_listed(tables.friend_lists(spark, tables_dir), share)


def approx_similar_users(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return estimates.approx_similar_users(tables.friend_lists(spark, tables_dir), k)
