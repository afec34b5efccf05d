"""Importance resampling against plain Python, on texts made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from kith.llm.target_sampling import drawn_documents, first_of, resample

DOCS = "doc_id bigint, text string, weight string"


def features(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]
    return words, [zlib.crc32(r.encode()) % 10_000 for r in runs]


def expected(rows, target):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in rows], target))
    s_all, t_all = s.total(), t.total()
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s_all + 10_000) / ((s[b] + 1) * (t_all + 10_000)))) for b in range(10_000)]
    out, fit = [], []
    for doc_id, text, _ in rows:
        words, buckets = features(text)
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        row = [doc_id, len(buckets), weight, score, None]
        out.append(row)
        if len(words) >= 20:
            fit.append(row)
    fit.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(fit[:math.floor(25 * len(fit) / 100)], 1):
        row[4] = rank
    return sorted(map(repr, map(tuple, out)))


def test_draw_matches_plain_python(spark):
    rng = random.Random(1)
    common = ["Word", "été", "x2", "don't", "A-b", "naïve", "日本", "İstanbul", " line", "y" * 70, "@_@"]
    texts = [" ".join(rng.choices(common + [f"w{k % 7}{j}" for j in range(9)], k=rng.randint(0, 60))) for k in range(400)]
    rows = [(k, t, "x") for k, t in enumerate([*texts, None, "", "z" * 300_000, "ab " * 50_000])]
    rows += [rows[5]] * 3 + [(None, texts[6] + " more" * 20, "x"), (1 << 62, texts[7], None)]
    target = [t for t in texts[::7] if t] + [None, ""]
    found = resample(spark.createDataFrame(rows, DOCS).repartition(5), spark.createDataFrame([(t,) for t in target], "text string")).collect()
    assert sorted(repr(tuple(r)) for r in found) == expected(rows, target)


def test_draw_prefers_the_target(spark):
    rng = random.Random(3)
    kinds = [[f"{c}{k}" for k in range(40)] for c in "ab"]
    docs = spark.createDataFrame([(k, " ".join(rng.choices(kinds[k % 10 == 0], k=30)), "x") for k in range(1000)], DOCS)
    target = spark.createDataFrame([(" ".join(rng.choices(kinds[1], k=200)),)], "text string")
    drawn = [r.doc_id for r in drawn_documents(docs, target, share=0.1).collect()]
    assert len(drawn) == 100 and sum(k % 10 == 0 for k in drawn) > 40  # a plain draw has about 10


def test_cutoff_is_exact_with_ties(spark):
    rng = random.Random(4)
    rows = [(rng.choice([-5, 0, 3, 1 << 60]), rng.choice([1, 2]), k) for k in range(200)]
    df = spark.createDataFrame(rows, "a bigint, b bigint, c bigint").repartition(4).cache()
    for n in (0, 1, 37, 112, 199, 200):
        assert sorted(map(tuple, df.where(first_of(df, ["a", "b", "c"], n)).collect())) == sorted(rows)[:n]


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert resample(none, none).count() == 0
    assert resample(spark.createDataFrame([(1, "a " * 30, "x")] * 4, DOCS), none).where("rank = 1").count() == 1
