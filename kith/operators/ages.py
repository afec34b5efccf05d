"""Friend ages: per-entry lookups, list averages and the age ranking.

Every list entry looks up its friend's age with an equi-join keyed on the
friend id. That key is heavily skewed (a celebrity may sit in a tenth of all
lists), and the profile side grows with the data. So each task of the join
keeps only its share of the profiles in memory and streams the entries past
them, neither sorted nor stored. The entries are then dealt by user before
they are summed: after the join, a task has entries of nearly all users, and
sums for all of them would not fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kith.functions.ages import DEFAULT_AS_OF, completed_years
from kith.functions.ranking import global_rank
from kith.operators.edges import adjacency, directed_links, explode_friends

RANK_COLUMNS = ["rank", "user_id", "first_name", "age", "address", "city", "state",
                "avg_friend_age"]


def with_age(profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``user_id, birth_date, age`` for every profile."""
    return profiles.select("user_id", "birth_date",
                           completed_years(F.col("birth_date"), as_of).alias("age"))


def known_ages(profiles: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """``friend_id, friend_age`` for every profile with a birth date."""
    return (profiles.where(F.col("birth_date").isNotNull())
            .select(F.col("user_id").alias("friend_id"),
                    completed_years(F.col("birth_date"), as_of).alias("friend_age")))


def attach_friend_ages(lists: DataFrame, profiles: DataFrame,
                       as_of: dt.date | str | None = None) -> DataFrame:
    """``user_id, pos, friend_id, friend_age``; unknown friends keep a NULL age."""
    return (explode_friends(lists)
            .join(known_ages(profiles, as_of).hint("shuffle_hash"), "friend_id", "left")
            .select("user_id", "pos", "friend_id", "friend_age"))


def carry_forward_age(lists: DataFrame, profiles: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """``user_id, pos, friend_id, carried_age``.

    An unknown friend takes the age of the nearest earlier known entry of the
    same list, or 0. The window is partitioned by the list owner, so a
    partition holds exactly one stored list.
    """
    walk = (Window.partitionBy("user_id").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = F.coalesce(F.last("friend_age", ignorenulls=True).over(walk), F.lit(0))
    return (attach_friend_ages(lists, profiles, as_of)
            .select("user_id", "pos", "friend_id", carried.cast("int").alias("carried_age")))


def avg_friend_age(lists: DataFrame, profiles: DataFrame,
                   as_of: dt.date | str | None = None) -> DataFrame:
    """``user_id, entries, known, avg_friend_age`` over known friends only."""
    return (attach_friend_ages(lists, profiles, as_of)
            .repartition("user_id").groupBy("user_id")
            .agg(F.count(F.lit(1)).cast("int").alias("entries"),
                 F.count("friend_age").cast("int").alias("known"),
                 F.avg("friend_age").alias("avg_friend_age")))


def carry_avg_friend_age(lists: DataFrame, profiles: DataFrame,
                         as_of: dt.date | str | None = None) -> DataFrame:
    """``user_id, avg_friend_age``: the mean of carried ages, never NULL."""
    return (carry_forward_age(lists, profiles, as_of)
            .groupBy("user_id")
            .agg(F.avg("carried_age").alias("avg_friend_age")))


def friend_age_report(lists: DataFrame, profiles: DataFrame,
                      as_of: dt.date | str | None = None,
                      missing: str = "skip") -> DataFrame:
    """Users with a profile and a non-empty list, with their mean friend age.

    ``missing="skip"`` averages the friends whose age is known (NULL when
    none is); ``missing="carry"`` lets an unknown friend repeat the previous
    known age of the list, or 0.
    """
    if missing == "skip":
        means = avg_friend_age(lists, profiles, as_of).select("user_id", "avg_friend_age")
    elif missing == "carry":
        means = carry_avg_friend_age(lists, profiles, as_of)
    else:
        raise ValueError(f"missing must be 'skip' or 'carry', not {missing!r}")
    own = profiles.select("user_id", "first_name",
                          completed_years(F.col("birth_date"), as_of).alias("age"),
                          "address", "city", "state")
    return means.join(own, "user_id")


def rank_by_friend_age(lists: DataFrame, profiles: DataFrame,
                       as_of: dt.date | str | None = None,
                       missing: str = "skip") -> DataFrame:
    """:func:`friend_age_report` with ranks: 1 is the highest mean, users without
    one come last, and ties go to the smaller id."""
    report = friend_age_report(lists, profiles, as_of, missing)
    ranked = global_rank(report, [F.col("avg_friend_age").desc_nulls_last(),
                                  F.col("user_id").asc()])
    return ranked.select(*RANK_COLUMNS)


def age_homophily(report: DataFrame) -> DataFrame:
    """Per ten-year band of the user's own age, the mean of mean friend ages."""
    rows = report.where(F.col("age").isNotNull() & F.col("avg_friend_age").isNotNull())
    band = (F.floor(F.col("age") / 10) * 10).cast("int")
    return (rows.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("users"),
                 F.avg("avg_friend_age").alias("mean_friend_age")))


def infer_missing_age(lists: DataFrame, profiles: DataFrame,
                      as_of: dt.date | str | None = None) -> DataFrame:
    """Estimate the age of profiles without a birth date from friends' ages.

    ``est_age`` is the mean known friend age (each occurrence counts),
    rounded half up; users with no known friend are left out.
    """
    missing = profiles.where(F.col("birth_date").isNull()).select("user_id")
    stats = (attach_friend_ages(lists.join(missing, "user_id", "left_semi"), profiles, as_of)
             .groupBy("user_id")
             .agg(F.count("friend_age").cast("int").alias("known"),
                  F.sum("friend_age").alias("age_sum")))
    est = F.floor(F.col("age_sum") / F.col("known") + F.lit(0.5)).cast("int")
    return stats.where(F.col("known") > 0).select("user_id", "known", est.alias("est_age"))


def friends_same_city(lists: DataFrame, profiles: DataFrame) -> DataFrame:
    """Per user with a profile and list: profiled friends, those in the same city.

    Cities compare after trimming and lower-casing; accents still matter.
    """
    norm = F.lower(F.trim(F.col("city")))
    users = (lists.select("user_id", F.explode(F.array_distinct("friends")).alias("friend_id"))
             .where(F.col("friend_id") != F.col("user_id")))
    prof = profiles.select("user_id", norm.alias("city_key"))
    joined = (users.join(prof.toDF("friend_id", "friend_city").hint("shuffle_hash"), "friend_id")
              .join(prof.toDF("user_id", "own_city").hint("shuffle_hash"), "user_id"))
    counts = (joined.groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("friends_with_profile"),
                   F.sum((F.col("own_city").isNotNull()
                          & (F.col("own_city") == F.col("friend_city"))).cast("long"))
                   .alias("same_city")))
    # users with a profile and a non-empty list but no profiled friend
    eligible = (lists.where(F.size("friends") > 0).select("user_id")
                .join(profiles.select("user_id"), "user_id", "left_semi"))
    return (eligible.join(counts, "user_id", "left")
            .select("user_id",
                    F.coalesce("friends_with_profile", F.lit(0)).cast("long").alias("friends_with_profile"),
                    F.coalesce("same_city", F.lit(0)).cast("long").alias("same_city"))
            .withColumn("share", F.when(F.col("friends_with_profile") > 0,
                                        F.col("same_city") / F.col("friends_with_profile"))))


def text_keyed_age_report(entries: DataFrame, keyed: DataFrame,
                          as_of: dt.date | str | None = None) -> DataFrame:
    """The unsorted age report over raw text, as a two-input join would see it.

    ``entries``: ``user_id, entries`` (raw text entries in line order);
    ``keyed``: ``key, first_name, address, city, state, birth_text`` with a
    digit-only text key. One row per id with a list or a profile. With both,
    the profile fields and the carry-mode mean: an entry whose exact text is a
    key with a valid birth date contributes that age, any other entry repeats
    the previous contribution (0 at first). Otherwise the other columns are
    NULL.
    """
    from kith.sources.text import parse_birth_date

    prof = (keyed.where(F.col("key").rlike(r"^[0-9]+\z"))
            .select("key", F.col("key").try_cast("bigint").alias("user_id"),
                    "first_name", "address", "city", "state",
                    completed_years(parse_birth_date(F.col("birth_text")), as_of).alias("age"))
            .where(F.col("user_id").isNotNull()))
    key_ages = prof.where(F.col("age").isNotNull()).select(
        F.col("key").alias("entry"), F.col("age").alias("entry_age"))
    walk = (Window.partitionBy("user_id").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    exploded = entries.select("user_id", F.posexplode("entries").alias("pos", "entry"))
    carried = (exploded.join(key_ages, "entry", "left")
               .select("user_id", F.coalesce(F.last("entry_age", ignorenulls=True).over(walk),
                                             F.lit(0)).alias("c")))
    means = carried.groupBy("user_id").agg(F.avg("c").alias("_avg"))
    both = F.col("_avg").isNotNull() & F.col("_has_profile")
    # keys such as 7 and 007 name one user; the shortest gives the user's own row
    own = (prof.groupBy("user_id").agg(F.min_by(F.struct("first_name", "address", "city", "state", "age"),
                                                F.struct(F.length("key"), "key")).alias("p"))
           .select("user_id", "p.*"))
    joined = (means.join(own.withColumn("_has_profile", F.lit(True)), "user_id", "full")
              .withColumn("_has_profile", F.coalesce("_has_profile", F.lit(False))))
    return joined.select(
        "user_id",
        *[F.when(both, F.col(c)).alias(c) for c in ("first_name", "age", "address", "city", "state")],
        F.when(both, F.col("_avg")).alias("avg_friend_age"))


def birthday_reminders(lists: DataFrame, profiles: DataFrame, as_of: dt.date | None = None, days: int = 7) -> DataFrame:
    """``user_id, friend_id, first_name, birthday, turns``: birthdays of listed people in the ``days`` from ``as_of``.

    In years without 29 February, people born on it have their birthday on 1 March.
    """
    start = as_of or DEFAULT_AS_OF
    end = start + dt.timedelta(days=days - 1)

    def birthday(year: int) -> Column:
        return F.date_add(F.make_date(F.lit(year), F.month("birth_date"), F.lit(1)), F.dayofmonth("birth_date") - 1)

    soon = (profiles.select(F.col("user_id").alias("friend_id"), "first_name", "birth_date",
                            F.explode(F.array(*(birthday(y) for y in range(start.year, end.year + 1)))).alias("birthday"))
            .where(F.col("birthday").between(F.lit(start), F.lit(end)))
            .withColumn("turns", F.year("birthday") - F.year("birth_date")).where("turns >= 1"))
    return (directed_links(adjacency(lists)).join(soon, "friend_id")
            .select("user_id", "friend_id", "first_name", "birthday", "turns"))
