"""Hand-worked answers on the small fixture graph."""

import pytest
from pyspark.sql import functions as F

from kith.operators import ages, common
from tests.fixtures import AS_OF, frames
from tests.helpers import spark_rows


@pytest.fixture(scope="module")
def graph(spark):
    return frames(spark)


def test_common_friends_golden(graph):
    lists, _ = graph
    got = spark_rows(common.common_friends(lists), ["user_a", "user_b", "common", "n_common"])
    assert got == sorted([
        (1, 2, (3, 4, 10), 3), (1, 3, (2, 4), 2), (1, 4, (2, 3), 2), (2, 3, (1, 4), 2),
        (2, 4, (1, 3), 2), (3, 4, (1, 2), 2), (1, 10, (2,), 1), (2, 10, (1,), 1),
    ], key=repr)


@pytest.mark.parametrize("hub", [0, 1, 2, 3])
def test_hub_path_is_exact(spark, graph, hub):
    lists, _ = graph
    exact = spark_rows(common.common_friends(lists, hub_degree=10**9))
    assert spark_rows(common.common_friends(lists, hub_degree=hub)) == exact


def test_top_pairs_cut_breaks_ties_by_ids(graph):
    lists, _ = graph
    top = common.top_pairs(common.common_friends(lists), k=3)
    assert [tuple(r) for r in top.select("rank", "user_a", "user_b", "n_common").collect()] == [
        (1, 1, 2, 3), (2, 1, 3, 2), (3, 1, 4, 2)]


LOOKUPS = [
    ((2, 1), (1, 2, (3, 4, 10))),
    ((1, 3), (1, 3, (2, 3, 4))),
    ((4, 5), (4, 5, (1,))),
    ((3, 5), (3, 5, (1, 99))),
    ((5, 11), (5, 11, (99,))),
    ((1, 7), (1, 7, ())),
    ((1, 6), (1, 6, ())),
    ((1, 1), (1, 1, ())),
    ((1, 12), (1, 12, ())),
    ((6, 9), None),
    ((12, 6), None),
]


@pytest.mark.parametrize("hub", [1, 1000])
@pytest.mark.parametrize("args,expected", LOOKUPS)
def test_pair_lookup(spark, graph, args, expected, hub):
    lists, _ = graph
    req = spark.createDataFrame([args], "a bigint, b bigint")
    got = spark_rows(common.lookup_common(common.canonical_requests(req), lists, hub),
                     ["user_a", "user_b", "common"])
    assert got == ([expected] if expected else [])


def test_pair_lookup_is_symmetric_and_batched(spark, graph):
    lists, _ = graph
    req = spark.createDataFrame([(1, 2, 1), (2, 2, 1), (3, 1, 2), (4, 6, 9), (5, 3, 5)],
                                "request_id bigint, a bigint, b bigint")
    got = spark_rows(common.pair_common_friends_batch(req, lists),
                     ["request_id", "user_a", "user_b", "common"])
    assert got == sorted([(1, 1, 2, (3, 4, 10)), (2, 1, 2, (3, 4, 10)), (3, 1, 2, (3, 4, 10)),
                          (5, 3, 5, (1, 99))], key=repr)


def test_pair_details(spark, graph):
    lists, profiles = graph
    req = spark.createDataFrame([(1, 3, 5), (2, 5, 11), (3, 1, 2)],
                                "request_id bigint, a bigint, b bigint")
    got = spark_rows(common.pair_friend_details_batch(req, lists, profiles),
                     ["request_id", "details"])
    assert got == sorted([(1, ((1, "Ada", "Austin"),)),
                          (3, ((3, "Cy", "Camden"), (4, "Dee", "Dover"), (10, "Jo", "Juneau")))],
                         key=repr)


def test_age_rules(spark):
    df = spark.createDataFrame(
        [(1, "2000-02-29"), (2, "1980-02-28"), (3, "1990-03-01"), (4, None), (5, "2030-01-01")],
        "user_id bigint, b string").select("user_id", F.to_date("b").alias("birth_date"))
    got = dict((r.user_id, r.age) for r in ages.with_age(df, AS_OF).collect())
    assert got == {1: 20, 2: 41, 3: 30, 4: None, 5: -9}


def test_rank_skip_and_carry(graph):
    lists, profiles = graph
    skip = {r.user_id: (r.rank, r.age, r.avg_friend_age)
            for r in ages.rank_by_friend_age(lists, profiles, AS_OF, "skip").collect()}
    carry = {r.user_id: (r.rank, r.avg_friend_age)
             for r in ages.rank_by_friend_age(lists, profiles, AS_OF, "carry").collect()}
    assert skip[1][1:] == (31, 42.75)
    assert skip[3][2] == pytest.approx(35.5)
    assert carry[3][1] == pytest.approx(32.4)
    assert skip[5][2] == pytest.approx(31.0) and carry[5][1] == pytest.approx(15.5)
    assert skip[7][2] is None and carry[7][1] == 0.0
    assert set(skip) == {1, 2, 3, 4, 5, 7, 10, 11, 13}
    assert sorted(r for r, *_ in skip.values()) == list(range(1, 10))
    # NULL means rank last, ties by id
    assert skip[7][0] == 8 and skip[11][0] == 9


def test_carry_equals_skip_when_all_known(spark, graph):
    lists, profiles = graph
    known = lists.where(F.col("user_id").isin(1, 2, 4, 10))
    a = {r.user_id: r.avg_friend_age for r in ages.rank_by_friend_age(known, profiles, AS_OF).collect()}
    b = {r.user_id: r.avg_friend_age
         for r in ages.rank_by_friend_age(known, profiles, AS_OF, "carry").collect()}
    assert a == pytest.approx(b)


def test_change_buckets_ignore_session_time_zone(spark, sf001):
    from kith.plans import changes
    from kith.sources import tables
    from kith.operators import changes as ops

    def run():
        log = tables.friend_changes(spark, sf001)
        return (spark_rows(changes.daily_change_activity(spark, sf001)),
                spark_rows(ops.follow_counts(log)),
                spark_rows(changes.friend_lists_as_of(spark, sf001)))

    in_utc = run()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert elsewhere == in_utc
