"""Column expressions over friend-list arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_ids() -> Column:
    """An empty ``ARRAY<BIGINT>``."""
    return F.array().cast("array<bigint>")


def or_empty(friends: Column) -> Column:
    """A NULL list reads as an empty list."""
    return F.coalesce(friends, empty_ids())


def distinct_ids(friends: Column) -> Column:
    """Distinct non-NULL entries in first-seen order (``array_except`` against
    ``[NULL]`` drops NULLs and repeats in one step, without a lambda)."""
    return F.array_except(or_empty(friends), F.array(F.lit(None).cast("bigint")))


def linked_ids(friends: Column, owner: Column) -> Column:
    """Distinct ids a user links to: NULL list empty, repeats once, no self-loop."""
    return F.array_remove(distinct_ids(friends), owner)


def has_entries(friends: Column) -> Column:
    """The list exists and holds at least one entry."""
    return F.coalesce(F.size(friends) > 0, F.lit(False))
