"""Properties on random small graphs, checked against plain Python sets.

The graphs are made up by hypothesis: up to a dozen users with repeated
entries, self-loops, empty and NULL lists and ids without a row. Each
example is one Spark run of several jobs, so the example count is small.
"""

import itertools

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kith.operators import common, graph_stats

IDS = st.integers(min_value=1, max_value=14)
LISTS = st.dictionaries(
    keys=st.integers(min_value=1, max_value=12),
    values=st.one_of(st.none(), st.lists(IDS, max_size=9)),
    min_size=1, max_size=12)
SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, lists):
    return spark.createDataFrame(sorted(lists.items()), "user_id bigint, friends array<bigint>")


def linked(lists):
    return {u: {v for v in (fs or []) if v != u} for u, fs in lists.items()}


@SETTINGS
@given(lists=LISTS, hub=st.sampled_from([0, 2, 1000]))
def test_common_friends_match_sets(spark, lists, hub):
    n = linked(lists)
    expected = {}
    for a, b in itertools.combinations(sorted(n), 2):
        if b in n[a] and a in n[b]:
            shared = (n[a] & n[b]) - {a, b}
            if shared:
                expected[(a, b)] = tuple(sorted(shared))
    got = {(r.user_a, r.user_b): tuple(r.common)
           for r in common.common_friends(frame(spark, lists), hub_degree=hub).collect()}
    assert got == expected


@SETTINGS
@given(lists=LISTS, a=IDS, b=IDS, hub=st.sampled_from([0, 1000]))
def test_pair_lookup_is_symmetric_and_matches_sets(spark, lists, a, b, hub):
    df = frame(spark, lists)
    req = spark.createDataFrame([(1, a, b), (2, b, a)], "request_id bigint, a bigint, b bigint")
    got = {r.request_id: (r.user_a, r.user_b, tuple(r.common))
           for r in common.pair_common_friends_batch(req, df, hub).collect()}
    own = {u: set(v for v in (fs or []) if v is not None) for u, fs in lists.items()}
    own = {u: s for u, s in own.items() if s}
    if a not in own and b not in own:
        assert got == {}
        return
    shared = () if a == b or a not in own or b not in own else tuple(sorted(own[a] & own[b]))
    assert got[1] == got[2] == (min(a, b), max(a, b), shared)


@SETTINGS
@given(lists=LISTS, budget=st.sampled_from([0, 3, 1 << 16]))
def test_two_hop_and_recommendations_match_sets(spark, lists, budget):
    df = frame(spark, lists)
    own = {u: set(v for v in (fs or []) if v is not None) for u, fs in lists.items()}
    reach = {}
    for u, s in own.items():
        if not s:
            continue
        first = s - {u}
        far = set(first)
        for w in first:
            far |= own.get(w, set())
        reach[u] = (len(first), len(far - {u}))
    got = {r.user_id: (r.one_hop, r.two_hop)
           for r in graph_stats.two_hop_reach(df, path_budget=budget).collect()}
    assert got == reach

    profiles = spark.createDataFrame([(i,) for i in range(1, 15) if i % 4], "user_id bigint")
    expected = {}
    for u, s in own.items():
        if not s:
            continue
        scores = {}
        for w in s - {u}:
            for v in own.get(w, set()):
                if v not in (u, w) and v not in s and v % 4:
                    scores[v] = scores.get(v, 0) + 1
        best = sorted(scores.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
        for rank, (v, sc) in enumerate(best, 1):
            expected[(u, rank)] = (v, sc)
    got = {(r.user_id, r.rank): (r.candidate, r.score)
           for r in graph_stats.friend_recommendations(df, profiles, path_budget=budget).collect()}
    assert got == expected


@SETTINGS
@given(lists=LISTS)
def test_triangles_and_shared_counts_agree(spark, lists):
    df = frame(spark, lists)
    n = linked(lists)
    mutual = {u: {v for v in n[u] if v in n and u in n[v]} for u in n}
    tri = {r.user_id: r.triangles for r in graph_stats.triangle_counts(df, hub_degree=1).collect()}
    for u, nb in mutual.items():
        if nb:
            assert tri[u] == sum(1 for x, y in itertools.combinations(sorted(nb), 2) if y in mutual[x])
    # on a graph where every link is mutual, shared counts add up to three times the triangles
    sym = {u: sorted(nb) for u, nb in mutual.items()}
    sym_df = frame(spark, sym)
    total = sum(r.n_common for r in common.common_friends(sym_df).collect())
    triangles = sum(r.triangles for r in graph_stats.triangle_counts(sym_df).collect())
    assert total == triangles


CHANGES = st.lists(
    st.tuples(st.integers(min_value=1, max_value=8),        # user
              st.integers(min_value=1, max_value=10),       # friend
              st.sampled_from(["add", "remove"]),
              st.integers(min_value=-2, max_value=6)),      # day offset from the snapshot
    max_size=25)


@SETTINGS
@given(lists=LISTS, log=CHANGES, at=st.integers(min_value=0, max_value=6))
def test_merge_matches_replay(spark, lists, log, at):
    import datetime as dt

    from kith.operators import changes as ops

    start = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i, (u, f, action, day) in enumerate(log):
        when = start + dt.timedelta(days=day)
        rows.append((1000 + i, u, f, action, when, when + dt.timedelta(seconds=5), "web"))
        if i % 4 == 0:  # a redelivered copy of the same change
            rows.append((1000 + i, u, f, action, when, when + dt.timedelta(hours=2), "web"))
    schema = ("change_id bigint, user_id bigint, friend_id bigint, action string, "
              "changed_at timestamp, received_at timestamp, device string")
    log_df = spark.createDataFrame(rows, schema)
    until = start + dt.timedelta(days=at)

    counted = {}
    for cid, u, f, action, when, _, _ in rows:
        if start <= when <= until:
            key = (u, f)
            if key not in counted or (when, cid) > counted[key][:2]:
                counted[key] = (when, cid, action)
    expected = {u: list(fs or []) for u, fs in lists.items()}
    for u in {u for u, _ in counted}:
        expected.setdefault(u, [])
    for u in list(expected):
        mine = {f: w for (uu, f), w in counted.items() if uu == u}
        kept = [f for f in expected[u] if not (f in mine and mine[f][2] == "remove")]
        adds = sorted((w[0], w[1], f) for f, w in mine.items()
                      if w[2] == "add" and f not in expected[u])
        expected[u] = kept + [f for _, _, f in adds]
    got = {r.user_id: list(r.friends)
           for r in ops.apply_friend_changes(frame(spark, lists), log_df, until=until).collect()}
    assert got == expected
