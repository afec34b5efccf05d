"""Distances, cores and audiences against plain-Python versions."""

import pytest
from kith.operators.purge import existing_accounts, purge_lists
from kith.sources import tables
from tests.fixtures import frames


def _graph(lists):
    listed = {r.user_id: {f for f in r.friends or [] if f is not None and f != r.user_id} for r in lists.collect()}
    friends = {u: {f for f in fs if u in listed.get(f, ())} for u, fs in listed.items()}
    return listed, {u: fs for u, fs in friends.items() if fs}


@pytest.fixture(params=["sf001", "odd"])
def lists(spark, request):
    return tables.friend_lists(spark, request.getfixturevalue(request.param))


def test_purged_lists_keep_order_and_repeats(spark):
    lists, profiles = frames(spark)
    purged = purge_lists(lists, existing_accounts(lists, profiles))
    got = {r.user_id: r.friends for r in purged.collect()}
    assert got[3] == [1, 2, 3, 4] and got[5] == [1] and got[11] == [] and got[12] is None and got[13] == [1, 1, 2]
    assert purge_lists(purged, existing_accounts(purged, profiles)).exceptAll(purged).isEmpty()
