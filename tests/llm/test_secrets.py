"""The secret scan against Python's own patterns. All credentials are random strings made up for the tests."""

import base64
import random
import re
import string

import pytest

from kith.llm.secrets import find_secrets, judge_randomness

FORMATS = (("assign", re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 12),
           ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16))
ORDINARY = """The International_Standardization-Committee met at /usr/local/share/applications/settings on 2024-05-17,
see getDefaultConfigurationForUser or CONFIGURATION_DEFAULT_LIMITS and 550e8400-e29b-41d4-a716-446655440000,
ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 and docs/2024/05/17/weekly-report-of-the-team,
Donaudampfschifffahrtsgesellschaft aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa 00112233445566778899AABBCCDDEEFF"""


def known(text):
    spans = [(m.start(), k, m.end(), kind) for k, (kind, pattern, group, least) in enumerate(FORMATS)
             for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return [(start, end, kind) for start, _, end, kind in sorted(spans)]


def test_known_forms_are_found_at_their_places(spark):
    rng = random.Random(1)
    parts = ["token=", 'Secret : "', "API_KEY='", "apikey", "=", " ", "\n", "AKIA", "é", "😀", "deadbeef", "0123456789", "ABCDEF", "x.y-z", "paſſwd=", "password", " "]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(500)]
    texts += [None, "", "secret=token: abcdefghijklmnop", "token=" + "a1" * 50_000, "0123456789abcdef " * 20_000]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id bigint, text string, spans string").repartition(4)
    found = {r.doc_id: r.spans for r in find_secrets(docs).collect()}
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        assert [tuple(s) for s in found[k] if s.kind != "random"] == known(text)


def test_random_strings_are_told_from_ordinary_ones(spark):
    rng = random.Random(2)
    keys = [base64.urlsafe_b64encode(rng.randbytes(30)).decode() for _ in range(200)] + ["".join(rng.choices(string.ascii_letters + string.digits, k=36)) for _ in range(200)]
    docs = spark.createDataFrame([(k, f"é {ORDINARY}\nuse {key} here {ORDINARY}") for k, key in enumerate(keys)], "doc_id bigint, text string")
    hits = wrong = 0
    for r in find_secrets(docs).collect():
        text = f"é {ORDINARY}\nuse {keys[r.doc_id]} here {ORDINARY}"
        found = {text[s.start:s.end] for s in r.spans if s.kind == "random"}
        hits += keys[r.doc_id] in found
        wrong += len(found - {keys[r.doc_id]})
    assert hits > 340 and wrong < 8  # at most a hundredth of the reports are wrong, by the setting


@pytest.mark.parametrize("length", [20, 40, 80])
def test_more_symbols_give_more_evidence(spark, length):
    rng = random.Random(3)
    rows = [("".join(rng.choices(string.ascii_letters + string.digits, k=length)),) for _ in range(300)]
    found = sorted(r.evidence for r in judge_randomness(spark.createDataFrame(rows, "value string")).collect())
    assert found[150] > {20: 3, 40: 25, 80: 80}[length]
    assert found[15] > 0  # a random string hardly ever fails a test of randomness


def test_no_documents(spark):
    assert find_secrets(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
