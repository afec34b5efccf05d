"""Parsers for raw text uploads: friend-list lines and ten-field profile lines.

Lines arrive as rows ``line_id, file_name, line`` (``line_id`` is the file
order). Every check is a column expression evaluated where the line is read;
the only shuffle is the "latest line per user wins" reduction, which is a
``max_by`` aggregate and so is partially combined before the exchange.

Validation never raises: a rejected line is kept, with its reason, by the
matching ``quarantine_*`` function, so that it can be fixed and re-sent.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.lists import empty_ids
from kith.functions.ranking import global_rank
from kith.sources.committed import filesystem

#: Whether such an id fits a BIGINT is left to the cast. ``\z`` is the text's very end;
#: ``$`` would also match before a last line break.
DIGITS = r"^[0-9]+\z"
DIGIT_LIST = r"^[0-9]+(,[0-9]+)*+\z"
#: month/day/year with one- or two-digit month and day and a four-digit year
BIRTH_DATE_TEXT = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
BIRTH_DATE_FORMAT = "M/d/yyyy"

PROFILE_FIELDS = ["user_id", "first_name", "last_name", "address", "city", "state",
                  "zip", "country", "login", "birth_date"]


def load_lines(spark: SparkSession, path: str) -> DataFrame:
    """``line_id, file_name, line`` of the text files at ``path``, for the readers below.

    ``line_id`` counts from 1 through the files in name order, and through each in its own order.
    """
    lines = spark.read.text(path).select(
        F.col("value").alias("line"), F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row"))
    return (global_rank(lines, [F.col("_path"), F.col("_block"), F.col("_row")], "line_id")
            .select("line_id", "file_name", "line"))


def load_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``file_name, line_number, line`` for every line of the text files in and below ``folder``.

    ``file_name`` is the path relative to ``folder``; ``line_number`` counts from 1 in
    each file. Lines end at a line feed, a carriage return or both. A file may be
    larger than a task can hold: all lines are numbered in one distributed order,
    from which each file takes the number of its first line.
    """
    fs, path = filesystem(spark, folder)
    root = fs.makeQualified(path).toUri().getPath().rstrip("/")
    # Spark escapes paths as URIs, in which a plus sign stands for itself
    full = F.url_decode(F.replace(F.regexp_replace("_metadata.file_path", "^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""),
                                  F.lit("+"), F.lit("%2B")))
    lines = (spark.read.option("recursiveFileLookup", "true").text(folder)
             .select(F.col("value").alias("line"), F.substring(full, len(root) + 2, 1 << 30).alias("file_name"),
                     F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_row")))
    placed = global_rank(lines, [F.col("file_name"), F.col("_block"), F.col("_row")], "_place")
    first = placed.groupBy("file_name").agg(F.min("_place").alias("_first"))
    return (placed.join(first, "file_name")
            .select("file_name", (F.col("_place") - F.col("_first") + 1).alias("line_number"), "line"))


def load_uploads(spark: SparkSession, **folders: str) -> DataFrame:
    """:func:`load_folder` of several folders, with the name of each as ``source``."""
    parts = [load_folder(spark, folder).select(F.lit(source).alias("source"), "file_name", "line_number", "line")
             for source, folder in folders.items()]
    return reduce(DataFrame.unionByName, parts)


def drop_carriage_return(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def drop_trailing(text: Column, sep: str) -> Column:
    """``text`` without trailing separators (trailing empty fields)."""
    return F.regexp_replace(text, rf"{sep}+\z", "")


# ---------------------------------------------------------------- friend lists

def classify_adjacency_lines(lines: DataFrame) -> DataFrame:
    """Every non-blank line with ``user_id``, ``friends`` and ``reason``.

    ``reason`` is NULL for a valid line, else ``too_many_fields`` (two or
    more tabs), ``bad_user_id`` (first field not only ASCII digits) or
    ``bad_friend_id`` (an entry empty or not only digits, once trailing
    commas are removed). Ids too long for a BIGINT count as bad ids.
    """
    text = drop_carriage_return(F.col("line"))
    fields = F.split(text, "\t", -1)
    first = F.get(fields, 0)
    second = F.coalesce(F.get(fields, 1), F.lit(""))
    listed = drop_trailing(second, ",")
    owner = F.when(first.rlike(DIGITS), first.try_cast("bigint"))
    friends = F.when(listed.rlike(DIGIT_LIST) | (listed == ""), parse_id_list(listed))
    reason = (F.when(F.size(fields) > 2, F.lit("too_many_fields"))
              .when(owner.isNull(), F.lit("bad_user_id"))
              .when(friends.isNull(), F.lit("bad_friend_id")))
    return (lines.where(text != "")
            .select("line_id", "file_name", "line", owner.alias("user_id"),
                    friends.alias("friends"), reason.alias("reason")))


def parse_id_list(text: Column) -> Column:
    """Comma-separated decimal ids as ``ARRAY<BIGINT>``, NULL when an entry does not fit a BIGINT."""
    ids = F.when(text == "", empty_ids()).otherwise(
        F.transform(F.split(text, ","), lambda x: x.try_cast("bigint")))
    return F.when(F.exists(ids, lambda x: x.isNull()), F.lit(None)).otherwise(ids)


def latest_per_user(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the values of the row with the largest ``line_id``."""
    packed = F.struct(*[F.col(c) for c in value_cols + ["line_id"]])
    return (df.groupBy(key).agg(F.max_by(packed, F.col("line_id")).alias("_latest"))
            .select(key, *[F.col(f"_latest.{c}").alias(c) for c in value_cols + ["line_id"]]))


def read_adjacency(lines: DataFrame) -> DataFrame:
    """``user_id, friends, line_id``: the latest valid line of each user.

    Friends keep their line order, repeats and self-loops; a line with no
    list gives an empty array.
    """
    valid = classify_adjacency_lines(lines).where(F.col("reason").isNull())
    return latest_per_user(valid, "user_id", ["friends"])


def quarantine_adjacency_lines(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line, reason`` for each rejected friend-list line."""
    return (classify_adjacency_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line", "reason"))


def sanitize_lists(lines: DataFrame) -> DataFrame:
    """Scrubbed lists of lines with exactly two tab fields and a digit-only user.

    Every character but digits and commas is removed from the list, empty
    pieces are dropped and the rest read as numbers, so `` 12``, ``12x``,
    ``-12`` and ``012`` all give 12. Numbers too large for a BIGINT are dropped.
    One row per such line whose user fits a BIGINT.
    """
    fields = F.split(F.col("line"), "\t", -1)
    first = F.get(fields, 0)
    scrubbed = F.regexp_replace(F.get(fields, 1), "[^0-9,]", "")
    pieces = F.filter(F.split(scrubbed, ","), lambda x: x != "")
    return (lines.where((F.size(fields) == 2) & first.rlike(DIGITS) & first.try_cast("bigint").isNotNull())
            .select("line_id", first.try_cast("bigint").alias("user_id"),
                    F.filter(F.transform(pieces, lambda x: x.try_cast("bigint")), lambda x: x.isNotNull()).alias("friends")))


def scrubbed_lists(lines: DataFrame) -> DataFrame:
    """``user_id, friends``: each user's latest used line, scrubbed, non-empty."""
    latest = latest_per_user(sanitize_lists(lines), "user_id", ["friends"])
    return latest.where(F.size("friends") > 0).select("user_id", "friends")


def raw_list_entries(lines: DataFrame) -> DataFrame:
    """``user_id, entries`` with entries as raw text, for text-keyed lookups.

    Uses lines with exactly two tab fields, a digit-only user and at least one
    entry once trailing empty pieces are dropped; the latest such line wins.
    """
    text = drop_carriage_return(F.col("line"))
    fields = F.split(text, "\t", -1)
    first = F.get(fields, 0)
    entries = F.split(drop_trailing(F.get(fields, 1), ","), ",", -1)
    usable = ((F.size(fields) == 2) & first.rlike(DIGITS)
              & (drop_trailing(F.get(fields, 1), ",") != ""))
    rows = lines.where(usable).select("line_id", first.try_cast("bigint").alias("user_id"),
                                      entries.alias("entries"))
    return latest_per_user(rows.where(F.col("user_id").isNotNull()), "user_id", ["entries"])


# ---------------------------------------------------------------- profiles

def profile_fields(line: Column) -> Column:
    """Comma fields of a profile line, trailing empty fields dropped."""
    return F.split(drop_trailing(drop_carriage_return(line), ","), ",", -1)


def parse_birth_date(text: Column) -> Column:
    """A real calendar date written M/D/YYYY, else NULL."""
    return F.when(text.rlike(BIRTH_DATE_TEXT), F.try_to_date(text, BIRTH_DATE_FORMAT))


def classify_profile_lines(lines: DataFrame) -> DataFrame:
    """Every profile line with its typed fields and a rejection ``reason``.

    ``field_count`` unless exactly ten fields remain; else ``bad_user_id``
    unless field 0 without surrounding blanks is only ASCII digits. A bad
    birth date does not reject the line; it reads as NULL.
    """
    fields = profile_fields(F.col("line"))
    key = F.trim(F.get(fields, 0))
    user_id = F.when(key.rlike(DIGITS), key.try_cast("bigint"))
    reason = (F.when(F.size(fields) != 10, F.lit("field_count"))
              .when(user_id.isNull(), F.lit("bad_user_id")))
    typed = [F.get(fields, i).alias(name) for i, name in enumerate(PROFILE_FIELDS)
             if name not in ("user_id", "birth_date")]
    return lines.select("line_id", "file_name", "line", user_id.alias("user_id"), *typed,
                        parse_birth_date(F.get(fields, 9)).alias("birth_date"),
                        reason.alias("reason"))


def read_profiles(lines: DataFrame) -> DataFrame:
    """Typed profiles: the accepted line with the largest ``line_id`` per id."""
    valid = classify_profile_lines(lines).where(F.col("reason").isNull())
    return latest_per_user(valid, "user_id", PROFILE_FIELDS[1:])


def quarantine_profile_lines(lines: DataFrame) -> DataFrame:
    return (classify_profile_lines(lines).where(F.col("reason").isNotNull())
            .select("line_id", "file_name", "line", "reason"))


def keyed_profiles(lines: DataFrame) -> DataFrame:
    """Ten-field lines keyed by field 0 as trimmed *text*, latest line per key.

    ``key, first_name, address, city, state, birth_text``; the key need not
    be numeric, since text-keyed lookups match list entries by exact text.
    """
    fields = profile_fields(F.col("line"))
    rows = (lines.where(F.size(fields) == 10)
            .select("line_id", F.trim(F.get(fields, 0)).alias("key"),
                    F.get(fields, 1).alias("first_name"), F.get(fields, 3).alias("address"),
                    F.get(fields, 4).alias("city"), F.get(fields, 5).alias("state"),
                    F.get(fields, 9).alias("birth_text")))
    return latest_per_user(rows, "key", ["first_name", "address", "city", "state", "birth_text"])
