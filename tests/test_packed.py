"""Packed id lists: nothing is lost, and suggestions move them instead of arrays."""

import datetime as dt
import random

import numpy as np

from kith.functions.packed import pack, unpack
from kith.operators.graph_stats import friend_recommendations, two_hop_reach


def test_packed_lists_come_back():
    rng = random.Random(3)
    least, most = -(1 << 63), (1 << 63) - 1
    lists = [[], [0], [least, -1, 0, most], [], [most], [least], [127, 128, 255, 256, 1 << 35], []]
    lists += [sorted(rng.sample(range(1 << 24), rng.randint(0, 60))) for _ in range(200)]
    ends = np.concatenate(([0], np.cumsum([len(x) for x in lists])))
    packed = pack(np.array([x for some in lists for x in some], dtype=np.int64), ends)
    for part, own in ((packed, lists), (packed.slice(2, 9), lists[2:11]), (packed[:0], [])):
        values, at = unpack(part)
        assert [values[a:b].tolist() for a, b in zip(at[:-1], at[1:], strict=True)] == own
    assert packed.nbytes < 4 * ends[-1]


def test_lists_are_moved_packed(spark):
    lists = spark.createDataFrame([(1, [2, 3]), (2, [4, 3, 4]), (3, None), (4, [])], "user_id bigint, friends array<bigint>")
    for found in (two_hop_reach(lists), friend_recommendations(lists, lists)):
        moved = found._jdf.queryExecution().optimizedPlan().children().head().output()
        types = [moved.apply(k).dataType().sql() for k in range(moved.size())]
        assert "BINARY" in types and not any(t.startswith("ARRAY") for t in types)
    assert [tuple(r) for r in friend_recommendations(lists, lists).collect()] == [(1, 1, 4, 1)]
