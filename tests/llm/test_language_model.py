"""What the language model learns about neighbouring words, on texts made up for the tests."""

import random
import zlib

import pytest

from kith.llm import language_model

DOCS = "doc_id bigint, text string, score string"


def held_out(k: int) -> bool:
    return zlib.crc32(str(k).encode()) % 10 == 0


def texts(n: int, seed: int, pair: tuple[str, str] | None = None) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        words = [f"w{rng.randrange(300)}" for _ in range(60)]
        if pair:
            words[30:32] = pair
        out.append(" ".join(words))
    return out


def test_a_pair_of_words_raises_the_score(spark, monkeypatch):
    """Also where most weights meet their words in a join instead of travelling with the tasks."""
    rows = list(enumerate(texts(600, 1, ("salt", "pepper"))))
    probes = [k for k in range(10_000, 10_400) if held_out(k)][:30]
    together, apart = texts(15, 2, ("salt", "pepper")), texts(15, 2, ("pepper", "salt"))
    docs = spark.createDataFrame([(k, t, "x") for k, t in [*rows, *zip(probes, together + apart, strict=True)]], DOCS)
    found = {r.doc_id: r for r in language_model.score_documents(docs).collect()}
    for a, b in zip(probes[:15], probes[15:], strict=True):
        assert found[a].base_score == pytest.approx(found[b].base_score)
        assert found[a].score > found[b].score + 1.5
    monkeypatch.setattr(language_model, "SENT_WEIGHTS", 5)
    joined = {r.doc_id: r.score for r in language_model.score_documents(docs).collect()}
    assert joined == pytest.approx({k: r.score for k, r in found.items()})


def test_more_text_gives_better_scores(spark):
    rng = random.Random(4)
    after = {k: [rng.randrange(200) for _ in range(3)] for k in range(200)}  # each word has three successors

    def text() -> str:
        words = [rng.randrange(200)]
        while len(words) < 80:
            words.append(rng.choice(after[words[-1]]))
        return " ".join(f"w{w}" for w in words)

    probes = [k for k in range(100_000, 101_000) if held_out(k)][:40]
    probe_rows, gains = [(k, text(), "x") for k in probes], []
    for n in (50, 400, 3000):
        docs = spark.createDataFrame([(k, text(), "x") for k in range(n)] + probe_rows, DOCS)
        found = language_model.score_documents(docs).where(f"doc_id >= {probes[0]}").collect()
        gains.append(sum(r.score - r.base_score for r in found) / sum(r.n_tokens for r in found))
    assert gains[0] < gains[1] - 0.1 and gains[1] < gains[2] - 0.05


def test_word_probabilities_add_up(spark):
    """All texts of up to two known words together are no more than certain, also where weights raise some of them."""
    rows = [(k, " ".join(random.Random(k).choices(["a1", "b1", "c2", "d2", "e3"], weights=[5, 4, 3, 2, 1], k=12)), "x") for k in range(200)]
    probes = [k for k in range(5000, 6000) if held_out(k)]
    words = ["a1", "b1", "c2", "d2", "e3"]
    ends = dict(zip(probes, ["", *(f"{v}" for v in words), *(f"{v} {w}" for v in words for w in words)], strict=False))
    docs = spark.createDataFrame(rows + [(k, t, "x") for k, t in ends.items()], DOCS)
    score = {ends[r.doc_id]: r.score for r in language_model.score_documents(docs).where("doc_id >= 5000").collect()}
    assert sum(10 ** s for s in score.values()) < 1
