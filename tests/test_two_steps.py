"""Reach and suggestions when users fall into several blocks, against plain Python."""

import random
from collections import Counter

import pytest

from kith.operators import graph_stats
from kith.operators.intersect import side_by_side


@pytest.fixture(scope="module")
def listed():
    rng = random.Random(4)
    listed = {u: set(rng.sample(range(60), rng.randint(1, 9))) for u in range(50)}
    return listed | {7: set(range(0, 60, 2)), 8: set(range(3, 50))}  # two that many list, with long lists


@pytest.mark.parametrize("path_budget", [20, 1 << 16])
def test_blocks_give_the_same_answers(spark, listed, path_budget):
    lists = spark.createDataFrame([(u, sorted(x)) for u, x in listed.items()], "user_id bigint, friends array<bigint>")
    profiles = spark.range(0, 60, 1).where("id % 7 > 0").withColumnRenamed("id", "user_id")
    reach, best = set(), set()
    for u, own in listed.items():
        steps = Counter(v for w in own - {u} for v in listed.get(w, ()) if v != u)
        reach.add((u, len(own - {u}), len((own - {u}) | set(steps))))
        fresh = sorted((-n, v) for v, n in steps.items() if v not in own and v % 7)[:5]
        best |= {(u, i, v, -n) for i, (n, v) in enumerate(fresh, 1)}
    two = graph_stats.two_hop_reach(lists, path_budget, block_users=8)
    assert {tuple(r) for r in two.collect()} == reach
    suggested = graph_stats.friend_recommendations(lists, profiles, 5, path_budget, block_users=8)
    assert {tuple(r) for r in suggested.collect()} == best


def test_only_the_shorter_list_is_moved(spark, listed):
    adj = spark.createDataFrame([(u, sorted(x), len(x)) for u, x in listed.items()], "user_id bigint, nbrs array<bigint>, degree int")
    pairs = [(a, b) for a in (3, 7, 8, 20) for b in (5, 7, 8, 30) if a != b]
    asked = spark.createDataFrame([(a, b, len(listed[a]), len(listed[b])) for a, b in pairs], "user_a bigint, user_b bigint, degree_a int, degree_b int")
    met = side_by_side(asked, adj, exclude_endpoints=True)
    assert {(r.user_a, r.user_b, r.degree_a, r.degree_b, frozenset(r.common)) for r in met.collect()} == {
        (a, b, len(listed[a]), len(listed[b]), frozenset((listed[a] & listed[b]) - {a, b})) for a, b in pairs}
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert "AS short_id" in plan and plan.index("Join Inner, (long_id") < plan.index("Join Inner, (short_id")


def test_users_who_list_the_same_people_share_a_block(spark):
    circles = spark.createDataFrame([(10 * c + i, list(range(10 * c, 10 * c + 10))) for c in range(40) for i in range(10)],
                                    "user_id bigint, ids array<bigint>")
    placed = graph_stats._placed(circles, block_users=80).collect()
    assert len(placed) == 400 and len({r.block for r in placed}) > 1
    assert len({(r.block, r.user_id // 10) for r in placed}) == 40
    fans = spark.createDataFrame([(u, [1000]) for u in range(400)], "user_id bigint, ids array<bigint>")
    assert len({r.block for r in graph_stats._placed(fans, block_users=80).collect()}) > 1


def test_lists_move_packed_to_be_compared(spark):
    lists = {1: [-2**63, 2, 5, 2**63 - 1], 2: [-2**63, 1, 5, 7, 2**63 - 1], 3: []}
    adj = spark.createDataFrame([(u, x, len(x)) for u, x in lists.items()], "user_id bigint, nbrs array<bigint>, degree int")
    asked = spark.createDataFrame([(1, 2, 4, 5), (1, 3, 4, 0)], "user_a bigint, user_b bigint, degree_a int, degree_b int")
    met = side_by_side(asked, adj, exclude_endpoints=True)
    assert {(r.user_a, r.user_b): r.common for r in met.collect()} == {(1, 2): [-2**63, 5, 2**63 - 1], (1, 3): []}
    plan = met._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("MapInArrow") < plan.index("Join Inner") < plan.rindex("MapInArrow")
