"""Jobs over raw text uploads (``friend_list_lines``, ``profile_lines``).

They parse and validate the uploads, write the six text report layouts, read
saved reports back, and load uploads into typed tables that can be re-run
safely. Output folders are created fresh under the shared checkpoint folder
unless a folder is passed in; a writer never replaces an existing folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kith.functions.ranking import global_rank
from kith.operators import ages, common
from kith.operators.intersect import HUB_DEGREE
from kith.plans import graph
from kith.session import ensure_checkpoint_dir, scratch_path
from kith.sources import reports, tables, text
from kith.sources.committed import stored

#: Default lookup pair of the text upload: its first celebrity account, and
#: the first user after the upload's celebrity range.
TEXT_PAIR_USER = 1000501
TEXT_PARTNER_AFTER = 1000523


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.friend_list_lines(spark, tables_dir)


def _profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.profile_lines(spark, tables_dir)


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return out_dir.rstrip("/") if out_dir else scratch_path(spark, name)


def read_adjacency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.read_adjacency(_lines(spark, tables_dir))


def quarantine_adjacency_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.quarantine_adjacency_lines(_lines(spark, tables_dir))


def read_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.read_profiles(_profile_lines(spark, tables_dir))


def quarantine_profile_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.quarantine_profile_lines(_profile_lines(spark, tables_dir))


def sanitize_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return text.sanitize_lists(_lines(spark, tables_dir))


# ------------------------------------------------------------ shared friends

def shared_friends_report(spark: SparkSession, tables_dir: str,
                          out_dir: str | None = None) -> DataFrame:
    """Friend-list text in, shared-friends report of every reciprocal pair out.

    Writes ``<out>/report`` (lines ordered by the pair key as text) and
    ``<out>/quarantine`` (rejected lines with reasons); returns the report's
    rows, read back from the written text.
    """
    out = _out(spark, out_dir, "shared_friends_report")
    lines = _lines(spark, tables_dir)
    lists = text.read_adjacency(lines)
    text.quarantine_adjacency_lines(lines).write.mode("errorifexists").parquet(f"{out}/quarantine")
    reports.write_report(common.common_friends(lists), f"{out}/report", "pairs")
    saved = reports.parse_pairs(reports.read_lines(spark, f"{out}/report"))
    return saved.select("user_a", "user_b", "common")


def read_pairs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the shared-friends report, then parse it back with counts."""
    out = _out(spark, out_dir, "read_pairs")
    lists = text.read_adjacency(_lines(spark, tables_dir))
    reports.write_report(common.common_friends(lists), f"{out}/report", "pairs")
    return reports.parse_pairs(reports.read_lines(spark, f"{out}/report"))


def top_ten_pairs_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         k: int = 10) -> DataFrame:
    """Read the saved shared-friends report and write the ten pairs sharing most."""
    out = _out(spark, out_dir, "top_ten_pairs_report")
    lists = text.read_adjacency(_lines(spark, tables_dir))
    reports.write_report(common.common_friends(lists), f"{out}/pairs", "pairs")
    saved = reports.parse_pairs(reports.read_lines(spark, f"{out}/pairs"))
    top = common.top_pairs(saved, k).checkpoint(eager=True)
    reports.write_report(top, f"{out}/top", "top")
    return top


# ------------------------------------------------------------ pair lookups

def text_pair(spark: SparkSession, lists: DataFrame, a: int | None, b: int | None) -> DataFrame:
    if a is not None:
        return graph.pair_request(spark, a, b)
    return (lists.where(F.col("user_id") > TEXT_PARTNER_AFTER).agg(F.min("user_id").alias("b"))
            .where(F.col("b").isNotNull())
            .select(F.lit(TEXT_PAIR_USER).cast("long").alias("a"), "b"))


def _text_lookup(spark: SparkSession, tables_dir: str, a: int | None, b: int | None) -> DataFrame:
    lists = text.scrubbed_lists(_lines(spark, tables_dir))
    req = common.canonical_requests(text_pair(spark, lists, a, b))
    return common.lookup_common(req, lists, HUB_DEGREE).select("user_a", "user_b", "common")


def pair_common_friends_report(spark: SparkSession, tables_dir: str, a: int | None = None,
                               b: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Common friends of two users from scrubbed raw lists, written as a pair report."""
    out = _out(spark, out_dir, "pair_common_friends_report")
    rows = _text_lookup(spark, tables_dir, a, b)
    reports.write_report(rows, f"{out}/report", "pair")
    return reports.parse_pair_lists(reports.read_lines(spark, f"{out}/report"))


def read_pair_lists(spark: SparkSession, tables_dir: str, a: int | None = None,
                    b: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Write the pair report, then read it back split at the first tab."""
    return pair_common_friends_report(spark, tables_dir, a, b, out_dir)


def pair_friend_details_report(spark: SparkSession, tables_dir: str, a: int | None = None,
                               b: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Names and cities of two users' common friends, from raw text.

    Writes the pair result to an intermediate folder, reads it back, matches
    each common id's decimal text against the profile keys, writes the
    details report and removes the intermediate folder it made.
    """
    out = _out(spark, out_dir, "pair_friend_details_report")
    intermediate = f"{out}/pairs_intermediate"
    reports.write_report(_text_lookup(spark, tables_dir, a, b), intermediate, "pair")
    pairs = reports.parse_pair_lists(reports.read_lines(spark, intermediate))
    keyed = text.keyed_profiles(_profile_lines(spark, tables_dir))
    ids = pairs.select("user_a", "user_b", F.explode("common").alias("user_id"))
    matched = ids.join(keyed.select(F.col("key"), "first_name", "city"),
                       ids.user_id.cast("string") == F.col("key"))
    details = (matched.groupBy("user_a", "user_b")
               .agg(F.array_sort(F.collect_list(F.struct("user_id", "first_name", "city")))
                    .alias("details"))).checkpoint(eager=True)
    reports.write_report(details, f"{out}/report", "details")
    _remove_own(spark, intermediate)
    return details


def _remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


# ------------------------------------------------------------ age reports

def friend_age_rows(spark: SparkSession, tables_dir: str,
                    as_of: dt.date | None = None) -> DataFrame:
    lines = _lines(spark, tables_dir)
    keyed = text.keyed_profiles(_profile_lines(spark, tables_dir))
    return ages.text_keyed_age_report(text.raw_list_entries(lines), keyed, as_of)


def friend_age_join_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Join list and profile text by user and write the unsorted age report.

    The rows are materialised once (checkpoint), written ordered by numeric
    user id to ``<out>/unsorted`` and returned.
    """
    out = _out(spark, out_dir, "friend_age_join_report")
    ensure_checkpoint_dir(spark)
    rows = friend_age_rows(spark, tables_dir, as_of).checkpoint(eager=True)
    reports.write_report(rows, f"{out}/unsorted", "unsorted")
    return rows


def read_age_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                    out_dir: str | None = None) -> DataFrame:
    """Write the unsorted age report, then read back the users with both inputs."""
    out = _out(spark, out_dir, "read_age_report")
    reports.write_report(friend_age_rows(spark, tables_dir, as_of), f"{out}/unsorted", "unsorted")
    return reports.parse_age_report(reports.read_lines(spark, f"{out}/unsorted"))


def friend_age_ranking_report(spark: SparkSession, tables_dir: str, as_of: dt.date | None = None,
                              out_dir: str | None = None) -> DataFrame:
    """The age ranking end to end: unsorted report, read back, ranked report.

    The unsorted report is the hand-off between the two steps: the users and
    fields of the ranking are read back from it. Its averages are
    single-precision text, so the rank and the returned averages use the
    exact means of the materialised join rows, matched by user id.
    """
    out = _out(spark, out_dir, "friend_age_ranking_report")
    ensure_checkpoint_dir(spark)
    rows = friend_age_rows(spark, tables_dir, as_of).checkpoint(eager=True)
    reports.write_report(rows, f"{out}/unsorted", "unsorted")
    saved = reports.parse_age_report(reports.read_lines(spark, f"{out}/unsorted"))
    exact = rows.select("user_id", F.col("avg_friend_age").alias("exact_avg"))
    both = (saved.join(exact, "user_id")
            .withColumn("avg_friend_age", F.col("exact_avg")).drop("exact_avg"))
    ranked = global_rank(both, [F.col("avg_friend_age").desc_nulls_last(), F.col("user_id").asc()])
    ranked = ranked.select(*ages.RANK_COLUMNS).checkpoint(eager=True)
    reports.write_report(ranked, f"{out}/ranked", "ranked")
    return ranked


# ------------------------------------------------------------ round trip

def _same(written: DataFrame, read: DataFrame) -> bool:
    return written.exceptAll(read).isEmpty() and read.exceptAll(written).isEmpty()


def report_round_trip(spark: SparkSession, tables_dir: str,
                      out_dir: str | None = None) -> DataFrame:
    """Write each of the six layouts for the typed graph and read each back.

    One row per layout: ``layout, rows, same``. Averages are compared at
    single precision, the precision of the text.
    """
    out = _out(spark, out_dir, "report_round_trip")
    ensure_checkpoint_dir(spark)
    lists = tables.friend_lists(spark, tables_dir)
    prof = tables.profiles(spark, tables_dir)
    pairs = common.common_friends(lists).checkpoint(eager=True)
    top = common.top_pairs(pairs).checkpoint(eager=True)
    lookup = graph.pair_common_friends(spark, tables_dir).checkpoint(eager=True)
    details = graph.pair_friend_details(spark, tables_dir).checkpoint(eager=True)
    ranked = ages.rank_by_friend_age(lists, prof, None, "carry").checkpoint(eager=True)
    unsorted = ranked.drop("rank")

    def single(df: DataFrame) -> DataFrame:
        return df.withColumn("avg_friend_age", F.col("avg_friend_age").cast("float"))

    cases = {
        "pairs": (pairs, reports.parse_pairs, ["user_a", "user_b", "common"], None),
        "top": (top, reports.parse_top, ["user_a", "user_b", "n_common", "common"], None),
        "pair": (lookup, reports.parse_pair_lists, ["user_a", "user_b", "common"], None),
        "details": (details, reports.parse_details, None, None),
        "unsorted": (unsorted, lambda l: reports.parse_age_report(l, True), None, single),
        "ranked": (ranked, lambda l: reports.parse_ranked(l, True), reports.AGE_FIELDS, single),
    }
    results = []
    for layout, (df, parse, cols, prep) in cases.items():
        path = f"{out}/{layout}"
        reports.write_report(df, path, layout)
        back = parse(reports.read_lines(spark, path))
        if layout == "details":
            written = df.select("user_a", "user_b", F.transform(
                "details", lambda d: F.struct(d["first_name"].alias("first_name"),
                                              d["city"].alias("city"))).alias("names"))
        elif layout == "unsorted":
            written = df.select("user_id", *reports.AGE_FIELDS)
        else:
            written = df.select(*cols)
        back = back.select(*written.columns)
        if prep:
            written, back = prep(written), prep(back)
        results.append((layout, df.count(), _same(written, back)))
    return spark.createDataFrame(results, "layout string, rows bigint, same boolean")


# ------------------------------------------------------------ ingest

def ingest_friend_lists(spark: SparkSession, tables_dir: str,
                        target: str | None = None) -> DataFrame:
    """Load a friend-list upload into ``<target>/friend_lists`` with a quarantine.

    Safe to re-run: each folder is committed once for an upload (see
    :mod:`kith.sources.committed`), so a second run or a run after a stop
    returns the same table. Another upload gives a new version of it.
    """
    root = _out(spark, target, "ingest_friend_lists")
    lines = _lines(spark, tables_dir)
    stored(text.quarantine_adjacency_lines(lines), f"{root}/quarantine", lines)
    return stored(text.read_adjacency(lines), f"{root}/friend_lists", lines)


def ingest_profiles(spark: SparkSession, tables_dir: str, target: str | None = None) -> DataFrame:
    """Load a profile upload into ``<target>/profiles`` with a quarantine; re-runnable."""
    root = _out(spark, target, "ingest_profiles")
    lines = _profile_lines(spark, tables_dir)
    stored(text.quarantine_profile_lines(lines), f"{root}/quarantine", lines)
    return stored(text.read_profiles(lines), f"{root}/profiles", lines)
