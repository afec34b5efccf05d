"""Triangles of a graph with a hub."""

from kith.operators import graph_stats


def test_a_hub_sends_no_long_list(spark, monkeypatch):
    sent, find = [], graph_stats.pair_intersections
    monkeypatch.setattr(graph_stats, "pair_intersections", lambda pairs, adj, **how: sent.append(adj) or find(pairs, adj, **how))
    friends = {0: list(range(1, 101))} | {u: [0, u % 100 + 1, (u - 2) % 100 + 1] for u in range(1, 101)}  # a wheel
    lists = spark.createDataFrame(list(friends.items()), "user_id bigint, friends array<bigint>")
    got = {r.user_id: (r.degree, r.triangles) for r in graph_stats.triangle_counts(lists).collect()}
    assert got == {0: (100, 100)} | {u: (3, 2) for u in range(1, 101)}
    assert max(len(r.nbrs) for r in sent[0].collect()) ** 2 <= 2 * 200
