"""Text report layouts: render typed results to ``key<TAB>value`` lines and back.

Six layouts (``⇥`` is a tab):

``pairs``     ``a, b⇥⇥m1, m2``                       shared friends of each pair
``top``       ``a, b⇥⇥n⇥[m1, m2]``                   the top pairs, with count
``pair``      ``a  b⇥m1,m2``                         one pair lookup (two blanks)
``details``   ``a  b⇥[ name: city, name: city]``     names and cities of a lookup
``unsorted``  ``id⇥name,age,address,city,state,avg`` or ``id⇥`` without a match
``ranked``    ``name⇥name,age,address,city,state,avg`` the age ranking

Averages are written as single-precision text. In ``details`` a missing name
or city is written ``null``; in the age layouts a missing value is an empty
field. Writers refuse an existing folder, and order lines by their key when
asked, by a range-partitioned sort (so part files follow the order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LAYOUTS = ("pairs", "top", "pair", "details", "unsorted", "ranked")
AGE_FIELDS = ["first_name", "age", "address", "city", "state", "avg_friend_age"]


def _ids_text(ids: Column, sep: str) -> Column:
    return F.array_join(F.transform(ids, lambda x: x.cast("string")), sep)


def float_text(value: Column) -> Column:
    """Single-precision text of a double; empty for NULL."""
    return F.coalesce(value.cast("float").cast("string"), F.lit(""))


def _null_word(c: Column) -> Column:
    return F.coalesce(c, F.lit("null"))


def age_value() -> Column:
    parts = [F.coalesce(F.col("first_name"), F.lit("")),
             F.coalesce(F.col("age").cast("string"), F.lit("")),
             F.coalesce(F.col("address"), F.lit("")),
             F.coalesce(F.col("city"), F.lit("")),
             F.coalesce(F.col("state"), F.lit("")),
             float_text(F.col("avg_friend_age"))]
    return F.concat_ws(",", *parts)


def render(df: DataFrame, layout: str) -> DataFrame:
    """``sort_key, line`` for each row of a typed result in ``layout``."""
    if layout == "pairs":
        key = F.concat_ws(", ", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
        line = F.concat(key, F.lit("\t\t"), _ids_text(F.col("common"), ", "))
        return df.select(key.alias("sort_key"), line.alias("line"))
    if layout == "top":
        key = F.concat_ws(", ", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
        line = F.concat(key, F.lit("\t\t"), F.col("n_common").cast("string"), F.lit("\t["),
                        _ids_text(F.col("common"), ", "), F.lit("]"))
        return df.select(F.col("rank").alias("sort_key"), line.alias("line"))
    if layout == "pair":
        key = F.concat_ws("  ", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
        line = F.concat(key, F.lit("\t"), _ids_text(F.col("common"), ","))
        return df.select(key.alias("sort_key"), line.alias("line"))
    if layout == "details":
        key = F.concat_ws("  ", F.col("user_a").cast("string"), F.col("user_b").cast("string"))
        items = F.transform(F.col("details"), lambda d: F.concat(
            F.lit(" "), _null_word(d["first_name"]), F.lit(": "), _null_word(d["city"])))
        line = F.concat(key, F.lit("\t["), F.array_join(items, ","), F.lit("]"))
        return df.select(key.alias("sort_key"), line.alias("line"))
    if layout == "unsorted":
        matched = F.col("first_name").isNotNull() | F.col("avg_friend_age").isNotNull() \
            | F.col("age").isNotNull() | F.col("city").isNotNull()
        value = F.when(matched, age_value()).otherwise(F.lit(""))
        line = F.concat(F.col("user_id").cast("string"), F.lit("\t"), value)
        return df.select(F.col("user_id").alias("sort_key"), line.alias("line"))
    if layout == "ranked":
        line = F.concat(F.coalesce(F.col("first_name"), F.lit("")), F.lit("\t"), age_value())
        return df.select(F.col("rank").alias("sort_key"), line.alias("line"))
    raise ValueError(f"unknown layout {layout!r}")


def write_report(df: DataFrame, path: str, layout: str, ordered: bool = True) -> None:
    """Write ``df`` as text lines in ``layout`` to the new folder ``path``."""
    lines = render(df, layout)
    if ordered:
        lines = lines.orderBy("sort_key")
    lines.select("line").write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")


def _split_key(key: Column, sep: str) -> tuple[Column, Column]:
    parts = F.split(key, sep, 2)
    return F.get(parts, 0).cast("bigint"), F.get(parts, 1).cast("bigint")


def _split_ids(text: Column, sep: str) -> Column:
    return F.when(F.coalesce(text, F.lit("")) == "", F.array().cast("array<bigint>")).otherwise(
        F.transform(F.split(text, sep), lambda x: x.cast("bigint")))


def parse_pairs(lines: DataFrame) -> DataFrame:
    """``pairs`` lines back to ``user_a, user_b, common, n_common``.

    A line with no list reads as zero shared friends.
    """
    parts = F.split(F.col("line"), "\t\t", 2)
    a, b = _split_key(F.get(parts, 0), ", ")
    common = _split_ids(F.get(parts, 1), ", ")
    return lines.select(a.alias("user_a"), b.alias("user_b"), common.alias("common"),
                        F.size(common).cast("long").alias("n_common"))


def parse_top(lines: DataFrame) -> DataFrame:
    parts = F.split(F.col("line"), "\t", -1)
    a, b = _split_key(F.get(parts, 0), ", ")
    listed = F.regexp_replace(F.get(parts, 3), r"^\[|\]$", "")
    return lines.select(a.alias("user_a"), b.alias("user_b"),
                        F.get(parts, 2).cast("bigint").alias("n_common"),
                        _split_ids(listed, ", ").alias("common"))


def parse_pair_lists(lines: DataFrame) -> DataFrame:
    """``pair`` lines split at the first tab into the key and the list."""
    kv = F.split(F.col("line"), "\t", 2)
    a, b = _split_key(F.get(kv, 0), "  ")
    return lines.select(a.alias("user_a"), b.alias("user_b"),
                        _split_ids(F.get(kv, 1), ",").alias("common"))


def parse_details(lines: DataFrame) -> DataFrame:
    """``details`` lines back to ``user_a, user_b, names`` (name, city) pairs.

    The text form carries no friend ids, so the list holds name and city only.
    """
    kv = F.split(F.col("line"), "\t", 2)
    a, b = _split_key(F.get(kv, 0), "  ")
    body = F.regexp_replace(F.get(kv, 1), r"^\[|\]$", "")
    items = F.filter(F.split(F.regexp_replace(body, "^ ", ""), ", "), lambda x: x != "")

    def item(x: Column) -> Column:
        nc = F.split(x, ": ", 2)
        name, city = F.get(nc, 0), F.get(nc, 1)
        return F.struct(F.when(name != "null", name).alias("first_name"),
                        F.when(city != "null", city).alias("city"))
    return lines.select(a.alias("user_a"), b.alias("user_b"),
                        F.transform(items, item).alias("names"))


def _age_fields(value: Column, blank_as_null: bool) -> list[Column]:
    """Six positional fields; the address may itself contain commas.

    An empty age or average is NULL. An empty text field stays empty unless
    ``blank_as_null``, for reports written from typed tables, where an empty
    field is how a NULL was written.
    """
    parts = F.split(value, ",", -1)
    n = F.size(parts)
    address = F.array_join(F.slice(parts, 3, n - 5), ",")

    def blank_null(c: Column) -> Column:
        return F.when(c != "", c)

    def text_field(c: Column) -> Column:
        return blank_null(c) if blank_as_null else c
    return [text_field(F.get(parts, 0)).alias("first_name"),
            blank_null(F.get(parts, 1)).cast("int").alias("age"),
            text_field(address).alias("address"),
            text_field(F.get(parts, n - 3)).alias("city"),
            text_field(F.get(parts, n - 2)).alias("state"),
            blank_null(F.get(parts, n - 1)).try_cast("double").alias("avg_friend_age")]


def parse_age_report(lines: DataFrame, blank_as_null: bool = False) -> DataFrame:
    """``unsorted`` lines with a value back to typed rows; ``id⇥`` lines dropped."""
    kv = F.split(F.col("line"), "\t", 2)
    value = F.get(kv, 1)
    return (lines.where(F.coalesce(value, F.lit("")) != "")
            .select(F.get(kv, 0).cast("bigint").alias("user_id"), *_age_fields(value, blank_as_null)))


def parse_ranked(lines: DataFrame, blank_as_null: bool = False) -> DataFrame:
    kv = F.split(F.col("line"), "\t", 2)
    return lines.select(*_age_fields(F.get(kv, 1), blank_as_null))
