"""Conversation repair against a search through all edit scripts. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from kith.llm.conversation_repair import repair, repaired_turns

TURNS = "conv_id bigint, turn bigint, role string, text string, fault string"
SPACE = " \t\n\v\f\r"


def cheapest(rows):
    """``(cost, audit, repaired turns)`` by trying every script that is not dearer than deleting all turns."""
    most, best = 4 * len(rows), []

    def go(k, cost, audit, out):
        if cost > most:
            return
        if k == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(role[0] if role else "-" for role, _ in out)):
            best.append((cost, audit, out))
        for role in ("user", "assistant"):
            go(k, cost + 3, audit + "I", [*out, (role, "")])
        if k < len(rows):
            role, text, fault = rows[k]
            go(k + 1, cost + 4, audit + "D", out)
            if fault not in ("blank", "duplicate"):
                extra = 3 * (fault == "truncated")
                go(k + 1, cost + extra, audit + "K", [*out, (role, text)])
                for other in ("user", "assistant"):
                    go(k + 1, cost + 3 + extra, audit + "R", [*out, (other, text)])

    go(0, 0, "", [])
    return min(best)


def expected(turns):
    rows, seen = [], set()
    ordered = sorted(((t is not None, t or 0, " " if r is None else r, " " if x is None else x) for t, r, x in turns))
    for *_, role, text in ordered:
        bare = text.strip(SPACE)
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t for t, *_ in turns if t is not None}
    cost, audit, out = cheapest(rows)
    faults = [f for *_, f in rows]
    pairs = zip(rows, rows[1:], strict=False)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
            sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()), out


def test_repairs_are_the_cheapest_of_all_scripts(spark):
    rng = random.Random(2)
    conversations = {None: [(0, "user", "Hi."), (0, "user", "Hi."), (1, None, None)], 5000: [(None, None, "Odd."), (None, "", "no end"), (3, "user", " ")]}
    for conv in range(150):
        conversations[conv] = [(rng.choice([None, *range(6)]), rng.choice(["system", "user", "user", "assistant", "assistant", None]),
                                rng.choice(["Yes.", "No!", "Why?", "cut off", "", " \n", "Fine. \n", None])) for _ in range(rng.randint(1, 4))]
    df = spark.createDataFrame([(c, *t, "x") for c, turns in conversations.items() for t in turns], TURNS)
    repairs = repair(df).checkpoint()
    found = {r.conv_id: tuple(r)[1:] for r in repairs.collect()}
    left = {}
    for r in repaired_turns(df, repairs).orderBy("conv_id", "place").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found.keys() == conversations.keys()
    for conv, turns in conversations.items():
        want, out = expected(turns)
        assert found[conv] == want, (conv, turns)
        assert left.get(conv, []) == out


def test_long_conversation_keeps_its_order_over_batches(spark):
    turns = [(7, k, "ua"[k % 2].replace("u", "user").replace("a", "assistant"), f"Line {k}." + " word" * 10 * (k == 4000) + ".") for k in range(25_000)]
    del turns[12_000:12_003]
    r = repair(spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").repartition(8)).first()
    assert (r.gaps, r.illegal, r.cost) == (3, 1, 3)
    assert r.audit.replace("K", "") in ("I", "R") and len(r.audit) == 24_997 + r.audit.count("I")


@pytest.mark.parametrize("rows", [[], [(1, 0, "user", None, None)]])
def test_nothing_to_repair(spark, rows):
    found = repair(spark.createDataFrame(rows, TURNS)).collect()
    assert [(r.cost, r.audit, r.repaired_sha256) for r in found] == [(4, "D", hashlib.sha256(b"").hexdigest())] * len(rows)
