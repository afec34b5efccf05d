"""Physical plans: built-in expressions only, no Cartesian products, a top-k
operator for the top pairs, and scans that read only the columns they need."""

import pytest

from kith.operators import ages, common
from kith.operators.purge import existing_accounts, purge_rows
from kith.plans import changes, estimates, graph, text_reports


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [graph.common_friends, graph.pair_friend_details, graph.rank_by_friend_age_carry,
        graph.pair_common_friends_batch, graph.triangle_counts, graph.follower_counts,
        graph.friend_recommendations, graph.two_hop_reach, estimates.approx_most_listed,
        changes.late_friend_changes, text_reports.read_adjacency, text_reports.read_profiles]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian(spark, sf001, job):
    text = plan_text(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text


def test_top_pairs_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(graph.top_pairs(spark, sf001))


def test_profile_scan_is_pruned(spark, sf001):
    text = plan_text(graph.pair_friend_details(spark, sf001))
    schemas = [line for line in text.splitlines() if "profiles.parquet" in line]
    assert schemas
    for line in schemas:
        assert "address" not in line and "login" not in line


@pytest.mark.parametrize("pair", [(), (1000003, 2600000001)])
def test_pair_lookup_reads_only_the_two_lists(spark, sf001, pair):
    text = plan_text(graph.pair_common_friends(spark, sf001, *pair))
    scans = [line for line in text.splitlines() if "FileScan" in line and "friend_lists.parquet" in line]
    assert scans
    for line in scans:
        assert "user_id" in line.split("PushedFilters: [")[1].replace("IsNotNull(user_id)", "").split("ReadSchema")[0]


def test_top_pairs_compares_few_pairs(spark, sf001):
    lists = graph.tables.friend_lists(spark, sf001)
    everyone = common.common_friends(lists)
    least = common.shared_at_least(lists, 10, first=50)
    expected = common.top_pairs(everyone).collect()
    assert 0 < least <= expected[-1].n_common
    compared = common.common_friends(common._with_links(lists, least + 1)).count()
    assert compared < everyone.count() / 10
    assert common.top_reciprocal_pairs(lists).collect() == expected


def test_top_pairs_of_small_graphs(spark):
    """Fewer pairs than asked for, ties, and lists that share nobody."""
    lists = spark.createDataFrame([(1, [2, 3, 4, 9]), (2, [1, 3, 4, 9]), (3, [1, 2, 4]), (4, [1, 2, 3]), (5, [6]), (6, [5]), (7, None), (8, [])],
                                  "user_id bigint, friends array<bigint>")
    for k in (1, 3, 6, 10):
        assert common.top_reciprocal_pairs(lists, k).collect() == common.top_pairs(common.common_friends(lists), k).collect()
    assert common.top_reciprocal_pairs(lists.limit(0)).count() == 0


def test_join_on_a_hot_account_is_split(spark):
    """A third of the rows name one account; the join with the accounts must not leave them to one task."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k"}
    before = {name: spark.conf.get(name) for name in settings}
    rows = (spark.range(0, 200_000, numPartitions=16)
            .selectExpr("IF(id % 3 = 0, 7, id % 5000) AS friend_id", "id AS change_id"))
    lists = spark.range(5000).selectExpr("id AS user_id", "array(id + 1) AS friends")
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        kept = purge_rows(rows, existing_accounts(lists, lists.select("user_id")), "friend_id")
        assert len(kept.collect()) == 200_000
        assert "skew=true" in plan_text(kept)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("job", [graph.avg_friend_age, graph.age_homophily, estimates.approx_friend_age_quantiles, graph.rank_by_friend_age, graph.friends_same_city], ids=lambda j: j.__name__)
def test_friends_profiles_are_neither_broadcast_nor_sorted(spark, sf001, job):
    text = plan_text(job(spark, sf001)) if job is not graph.rank_by_friend_age else plan_text(
        ages.friend_age_report(graph.tables.friend_lists(spark, sf001), graph.tables.profiles(spark, sf001)))
    joins = [line for line in text.splitlines() if "Join [friend_id" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_entries_are_dealt_by_user_before_their_ages_are_summed(spark, sf001):
    lines = plan_text(graph.avg_friend_age(spark, sf001)).splitlines()
    sums = [i for i, line in enumerate(lines) if "HashAggregate" in line]
    dealt = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning(user_id" in line)
    assert len(sums) == 2 and max(sums) < dealt
