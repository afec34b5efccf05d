"""Remove accounts that no longer exist from lists and logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kith.operators.edges import known_ids
from kith.session import ensure_checkpoint_dir


def existing_accounts(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """``user_id`` of every account with a list row or a profile.

    It is stored, so that joins with it can split the many rows of one id.
    """
    ensure_checkpoint_dir(lists.sparkSession)
    return known_ids(lists, profiles).select("user_id").distinct().checkpoint()


def purge_lists(lists: DataFrame, existing: DataFrame) -> DataFrame:
    """``user_id, friends``: the lists without entries of other accounts.

    The rest of a list keeps its order, repeats and NULLs. Only the positions of
    removed entries are shuffled; a list is then joined from the runs between them.
    """
    entries = lists.select("user_id", F.posexplode("friends").alias("pos", "friend_id")).where("friend_id IS NOT NULL")
    cuts = (entries.join(existing.withColumnRenamed("user_id", "friend_id"), "friend_id", "left_anti")
            .groupBy("user_id").agg(F.array_sort(F.collect_list("pos")).alias("cuts")))
    runs = F.zip_with(F.concat(F.array(F.lit(-1)), "cuts"), F.concat("cuts", F.array(F.size("friends"))),
                      lambda before, after: F.slice("friends", before + 2, after - before - 1))
    return (lists.join(cuts, "user_id", "left")
            .select("user_id", F.when(F.col("cuts").isNull(), F.col("friends")).otherwise(F.flatten(runs)).alias("friends")))


def purge_rows(rows: DataFrame, existing: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ids in ``columns`` all exist; repeated rows stay."""
    for name in columns:
        rows = rows.join(existing.select(F.col("user_id").alias(name)), name, "left_semi")
    return rows
