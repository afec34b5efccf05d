"""Readers for the typed Parquet tables of a friendship-graph snapshot.

Each reader selects only the columns the jobs need, so the Parquet scan reads
nothing else; filters written after these readers are pushed into the scan
by the optimizer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FRIEND_LISTS = "friend_lists"
PROFILES = "profiles"
FRIEND_CHANGES = "friend_changes"
PAIR_REQUESTS = "pair_requests"
FRIEND_LIST_LINES = "friend_list_lines"
PROFILE_LINES = "profile_lines"

PROFILE_COLUMNS = ["user_id", "first_name", "last_name", "address", "city", "state",
                   "zip", "country", "login", "birth_date"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def friend_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``user_id BIGINT, friends ARRAY<BIGINT>``: one row per user with a list."""
    return read_table(spark, tables_dir, FRIEND_LISTS, ["user_id", "friends"])


def profiles(spark: SparkSession, tables_dir: str,
             columns: list[str] | None = None) -> DataFrame:
    """Typed ten-field profiles, one row per user."""
    return read_table(spark, tables_dir, PROFILES, columns or PROFILE_COLUMNS)


def friend_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRIEND_CHANGES)


def pair_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PAIR_REQUESTS)


def friend_list_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, FRIEND_LIST_LINES, ["line_id", "file_name", "line"])


def profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, PROFILE_LINES, ["line_id", "file_name", "line"])
