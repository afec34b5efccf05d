"""The corpus operators against brute-force versions, on texts made up for the tests."""

import base64
import hashlib
import math
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from kith.llm import (decontaminate, language_model, licenses, quality_rules, repeated_passages,
                      shards, shingle_join, source_mix, web_archive)

DOCS = "doc_id bigint, text string, lang string, source string, size string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(n))


def changed(text: str, *places: int) -> str:
    parts = text.split(" ")
    for k in places:
        parts[k] = "changed"
    return " ".join(parts)


@pytest.fixture(scope="module")
def rows():
    base = words(200, 1)
    texts = [base, base, changed(base, 50), changed(base, 150), words(80, 2), words(3, 3), words(3, 3), "", None, " \n\t",
             words(9000, 4), "the of and " * 30, *(words(40 + k, 100 + k) for k in range(20))]
    return [(k, t, None if k == 3 else "en", None if k == 4 else "ab"[k % 2], "x") for k, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_mix_reaches_targets_within_limits(spark, no_docs):
    docs = spark.createDataFrame([(k, words(5 + k % 7, k), None, "abc"[min(k % 20, 2)], "x") for k in range(600)]
                                 + [(900, None, None, None, "x"), (901, "", None, "d", "x")], DOCS)
    found = source_mix.mix_sources(docs).collect()
    assert len(found) == 602
    size, target, taken = Counter(), {}, Counter()
    for r in found:
        size[r.source] += r.size
        taken[r.source] += r.taken
        target[r.source] = r.target
        assert r.taken <= 3 * r.size and (r.size == 0 or r.taken % r.size == 0)
    assert sum(target.values()) == pytest.approx(sum(size.values()))
    assert target["a"] == pytest.approx(3 * size["a"]) and target[None] == 0
    assert all(abs(taken[s] - target[s]) <= 12 for s in target)
    assert sorted(found) == sorted(source_mix.mix_sources(docs.repartition(3)).collect())
    assert source_mix.mix_sources(no_docs).count() == 0
    assert source_mix.mixed(docs).count() == sum(r.taken // r.size for r in found if r.size)


def test_quality_counts_match_plain_python(docs, rows, no_docs):
    found = by_id(quality_rules.apply_rules(docs))
    for doc_id, text, *_ in rows:
        w = WORD.findall(text or "")
        windows = defaultdict(list)
        for k in range(len(w) - 4):
            windows[tuple(w[k:k + 5])].append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(5)}
        r = found[doc_id]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w))
    kept = {r.doc_id for r in found.values() if r.kept}
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == kept
    assert quality_rules.keep_good(no_docs).columns == docs.columns


def test_quality_counts_lines_and_symbols(spark):
    docs = spark.createDataFrame([(1, "a b\n\na b\n \n \n#x|*\na b", None, None, "x")], DOCS)
    r = quality_rules.apply_rules(docs).first()
    assert (r.n_dup_lines, r.n_symbols) == (2, 3)


def test_stop_words_count_only_for_listed_languages(spark):
    texts = [(k, " ".join(f"word{n}" for n in range(80)), lang, None, "x") for k, lang in enumerate(["en", "en-GB", "ru", "el", None])]
    df = spark.createDataFrame(texts, DOCS)
    assert {r.doc_id for r in quality_rules.apply_rules(df).where("kept").collect()} == {2, 3, 4}
    assert {r.doc_id for r in quality_rules.keep_good(df).collect()} == {2, 3, 4}


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


@pytest.mark.parametrize("limits", [{}, {"BUCKET": 2, "BLOCK_BYTES": 3000, "DEPTH": 3}])
def test_near_duplicates_match_brute_force(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(shingle_join, name, value)
    rng = random.Random(5)
    texts = [None, "", "a b", "a b", "a b c"]
    for g in range(6):
        base = words(120, 50 + g)
        texts += [base] + [changed(base, *rng.sample(range(120), rng.randint(1, 4))) for _ in range(g * 2)]
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate(texts)], DOCS)
    found = by_id(shingle_join.classes(docs))
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))
    for i in range(len(texts)):
        alike = [j for j in range(len(texts)) if sets[i] and sets[j]
                 and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
        assert found[i].n_links == len({texts[j] for j in alike} - {texts[i]})
        for j in alike:
            low, high = sorted((parent[i], parent[j]))
            parent = [low if p == high else p for p in parent]
    assert [found[k].class_id for k in range(len(texts))] == parent
    kept = {r.doc_id for r in shingle_join.keep_one(docs).collect()}
    assert kept == set(parent)


def test_one_of_repeated_and_unnamed_rows_stays(spark):
    base = words(60, 9)
    rows = [("b", base), ("a", changed(base, 30)), ("a", changed(base, 30)), (None, base), (None, None), ("c", " "), (None, words(60, 10))]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    assert sorted(map(tuple, shingle_join.keep_one(docs).collect()), key=repr) == sorted((rows[1], *rows[4:]), key=repr)
    assert shingle_join.keep_one(docs.limit(0)).count() == 0
    assert shingle_join.classes(docs.limit(0)).count() == 0


def test_repeated_passage_goes_but_for_its_first_place(spark, no_docs):
    def sentences(n, seed):
        return " ".join(words(8, seed * 100 + k).capitalize() + "." for k in range(n))
    passage, texts = sentences(8, 1), [sentences(5, k) for k in range(2, 6)]
    docs = spark.createDataFrame([(1, f"{texts[0]} {passage}\n{texts[1]}", None, None, "x"), (2, f"{texts[2]} {passage} {texts[3]}", None, None, "x"),
                                  (3, None, None, None, "x"), (4, "", None, None, "x"), (5, texts[0][:60], None, None, "x")], DOCS)
    found = by_id(repeated_passages.drop_repeated_passages(docs))
    assert found[1].text == f"{texts[0]} {passage}\n{texts[1]}" and found[1].n_removed == 0
    assert found[2].text == f"{texts[2]} {texts[3]}" and found[2].n_removed == 64
    assert found[3].text is None and found[4].text == "" and found[5].text == texts[0][:60]
    assert repeated_passages.drop_repeated_passages(no_docs).count() == 0


def test_repeated_passage_is_found_without_full_stops(spark):
    texts = [f"{words(23 + 7 * k, 40 + k)} {words(50, 1)} {words(31, 60 + k)}" for k in range(8)]
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate(texts)], DOCS)
    found = by_id(repeated_passages.drop_repeated_passages(docs))
    assert found[0].n_removed == 0
    for k in range(1, 8):
        assert 21 <= found[k].n_removed <= 50
        assert found[k].text.startswith(words(23 + 7 * k, 40 + k)) and found[k].text.endswith(words(31, 60 + k))


def test_benchmark_items_are_found_despite_edits(spark, no_docs):
    items = [(k, words(30, 700 + k), "x") for k in range(40)] + [(90, None, "x"), (91, "too short", "x")]
    rng = random.Random(9)
    texts = []
    for k in range(40):
        item = items[k][1].split(" ")
        for _ in range(k % 7):  # up to six edits, a fifth of the words
            place = rng.randrange(len(item))
            item[place:place + rng.randint(0, 1)] = ["new"] * rng.randint(0, 1)
        texts.append(f"{words(60, 800 + k)} {' '.join(item)} {words(30, 900 + k)}")
    clean = [words(200, 2000 + k) for k in range(20)]
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate([*texts, *clean, None, ""])], DOCS)
    benchmark = spark.createDataFrame(items, "item_id bigint, text string, doc_id string")
    found = decontaminate.find_items(docs, benchmark).collect()
    assert all(r.doc_id == r.item_id and r.edits <= r.doc_id % 7 for r in found)
    assert len(found) >= 39
    left = {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()}
    assert left == set(range(62)) - {r.doc_id for r in found}
    assert decontaminate.find_items(docs, benchmark.limit(0)).count() == decontaminate.find_items(no_docs, benchmark).count() == 0


def plain_items(texts, items):
    """``doc, item, edits`` by comparing every item with every text, word by word."""
    out = set()
    for i, item in enumerate(items):
        a = (item or "").lower().split()
        for d, text in enumerate(texts):
            row = [0] * (len((text or "").split()) + 1)
            for k, word in enumerate(a, 1):
                new = [k]
                for j, other in enumerate((text or "").lower().split(), 1):
                    new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (word != other)))
                row = new
            if a and min(row) <= (0.2 * len(a) if len(a) >= 8 else 0):
                out.add((d, i, min(row)))
    return out


def test_leaks_match_a_full_comparison(spark):
    """Items of one to sixty words, whole or with some words changed, also in repeated rows."""
    rng = random.Random(12)
    items = [words(n, 300 + n) for n in (*range(1, 16), 25, 40, 60)] + [None, "", "A  B c"]
    texts = [None, "", "a b C", items[17]]
    for k in range(60):
        item = items[k % 18].split(" ")
        for _ in range(rng.randint(0, len(item) // 7)):
            item[rng.randrange(len(item))] = "new"
        texts.append(f"{words(20, 400 + k)} {' '.join(item)} {words(9, 500 + k)}")
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string")
    found = decontaminate.find_items(docs.union(docs.limit(4)), benchmark.union(benchmark)).collect()
    expected = plain_items(texts, items)
    assert {(r.doc_id, r.item_id, r.edits) for r in found} == expected
    assert len(found) == len(expected) + sum(d < 4 for d, *_ in expected)
    dropped = {d for d, i, _ in expected if len((items[i] or "").split()) >= 5}
    assert {r.doc_id for r in decontaminate.drop_contaminated(docs, benchmark).collect()} == set(range(len(texts))) - dropped


def test_one_very_long_item_needs_little_memory():
    texts = [words(10, k % 500) for k in range(98_000)] + [" ".join(words(100, k) for k in range(200))]
    tracemalloc.start()
    index = decontaminate._index(pa.array(texts))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(index.words.hash) == 1_000_000 and most < 1 << 29


def test_archive_gives_back_every_page(spark, tmp_path):
    pages = [(1, "http://a.example/", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example/\r\nX: y", None), (4, "u", ""),
             (5, "u", "z" * 5000), (None, "u", "lone")]
    df = spark.createDataFrame([(*p, "x") for p in pages], "page_id bigint, url string, html string, digest string")
    web_archive.write_archive(df, f"{tmp_path}/archive")
    records = web_archive.read_archive(spark, f"{tmp_path}/archive")
    found = {r.page_id: r for r in web_archive.describe(records).collect()}
    for page_id, _, html in pages:
        data = (html or "").encode()
        assert (found[page_id].payload_bytes, found[page_id].payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 4), 4: ("response", None), 5: ("response", None), None: ("response", None)}
    for r in records.collect():
        header, _, block = bytes(r.record).partition(b"\r\n\r\n")
        assert int(re.search(rb"\r\nContent-Length: (\d+)", header)[1]) == len(block) - 4
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 4


def test_license_comes_from_the_file_or_the_nearest_folder(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c.py", "print()"), (3, "a/b/d/COPYING", "# Licensed under CC BY 4.0.\nmore"),
             (4, "a/b/d/e.py", "x"), (5, "a/b/d/f.py", "// Licensed under the Apache License, Version 2.0."), (6, "z/g.py", "a license"),
             (7, None, "Released under the MIT License."), (8, "a/h.py", None)]
    df = spark.createDataFrame([(*f, "x") for f in files], "doc_id bigint, path string, text string, license string")
    assert {k: r.license for k, r in by_id(licenses.scan_licenses(df.drop("license"))).items()} == {
        1: "MIT", 2: "MIT", 3: "CC-BY-4.0", 4: "CC-BY-4.0", 5: "Apache-2.0", 6: None, 7: None, 8: "MIT"}


def test_license_is_found_in_standard_headers_and_texts(spark):
    gnu = ("# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {}General Public License as\n"
           "# published by the Free Software Foundation, either version {} of the\n# License, or (at your option) any later version.\n#\nimport os")
    bsd = ("Copyright (c) 2020, A. Person\n\nRedistribution and use in source and binary forms, with or without\nmodification, are permitted provided "
           "that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice.\n")
    clause = ("3. Neither the name of the copyright holder nor the names of its\n   contributors may be used to endorse or promote products derived from\n"
              "   this software without specific prior written permission.\n")
    isc = ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\n"
           "copyright notice and this permission notice appear in all copies.\n")
    texts = {"a.py": (gnu.format("", 3), "GPL-3.0"), "b.py": (gnu.format("", 2), "GPL-2.0"), "c.py": (gnu.format("Affero ", 3), "AGPL-3.0"),
             "d.c": ("/* SPDX-License-Identifier: MIT */", "MIT"), "e.c": ("// SPDX-License-Identifier: Apache-2.0 OR MIT\nint x;", "Apache-2.0 OR MIT"),
             "f/COPYING": ("      GNU GENERAL PUBLIC LICENSE\n        Version 3, 29 June 2007\n\n Everyone is permitted to copy", "GPL-3.0"),
             "f/g.py": ("print()", "GPL-3.0"), "h/LICENSE": (bsd, "BSD-2-Clause"), "i/LICENSE": (bsd + clause, "BSD-3-Clause"),
             "j/LICENSE": (isc, "ISC"), "l/COPYING": ("GNU GENERAL PUBLIC LICENSE\nVersion 1, February 1989", "GPL-1.0"), "m.txt": ("Mit.", None), "k.py": ("# the general version of this software\n# is published by the foundation", None)}
    df = spark.createDataFrame([(k, path, text) for k, (path, (text, _)) in enumerate(texts.items())], "doc_id bigint, path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(df).collect()} == {path: name for path, (_, name) in texts.items()}


def test_license_is_found_inside_long_lines(spark):
    mit = ("Copyright (c) 2020 A. Person. Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
           "documentation files, to deal in the Software without restriction, subject to the following conditions: the notice shall be included.")
    bsd = ("Copyright (c) 2020, A. Person. All rights reserved. Redistribution and use in source and binary forms, with or without modification, are "
           "permitted provided that the following conditions are met: redistributions of source code must retain the above copyright notice.")
    clause = (" Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
              "this software without specific prior written permission.")
    rest = words(60, 5)
    texts = {"a": (mit, "MIT"), "b": (bsd, "BSD-2-Clause"), "c": (bsd + clause, "BSD-3-Clause"),
             "d": (f"{rest} This is free and unencumbered software released into the public domain. {rest}", "Unlicense"),
             "e": (f"{rest} Distributed under the Boost Software License, Version 1.0. {rest}", "BSL-1.0"),
             "f": (f"{rest} Licensed under the Apache License, Version 2.0 {rest}", "Apache-2.0"),
             "g": ("Eclipse Public License - v 2.0", "EPL-2.0"), "h": ("Creative Commons Legal Code\n\nCC0 1.0 Universal\n", "CC0-1.0"),
             "i": (f"{rest} a license to drive is not permission to race {rest}", None), "j": ("license " * 20_000, None)}
    df = spark.createDataFrame([(k, path, text) for k, (path, (text, _)) in enumerate(texts.items())], "doc_id bigint, path string, text string")
    assert {r.path: r.license for r in licenses.scan_licenses(df).collect()} == {path: name for path, (_, name) in texts.items()}


def test_shards_are_even_and_gapless(spark, no_docs):
    copied = words(50, 1)
    docs = spark.createDataFrame([(k, copied if k % 3 == 0 else words(20 + k % 60, k), None, None, "x") for k in range(3000)]
                                 + [(9000, None, None, None, "x")], DOCS)
    found = shards.into_shards(docs).collect()
    size, slots = Counter(), defaultdict(list)
    for r in found:
        size[r.shard] += len((r.text or "").encode()) + 1
        slots[r.shard].append(r.slot)
    assert len(found) == 3001 and sorted(size) == list(range(16))
    assert max(size.values()) <= 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert shards.into_shards(no_docs).count() == 0


def test_equal_texts_share_a_shard_if_they_fit(spark):
    """Groups of copies from two to a whole shard; only the one that is larger than a shard is split."""
    copies = [1500, 590, 400, 300, 150, 40, 12, *[2] * 200]
    texts = [words(40, g) for g, n in enumerate(copies) for _ in range(n)] + [None, ""] * 300
    texts += [words(30 + k % 20, 5000 + k) for k in range(10_000 - len(texts))]
    rows = [(k, t, None, "x", 5) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + rows[:2], "doc_id bigint, text string, lang string, Shard string, slot int")
    found = shards.into_shards(docs).collect()
    size, groups, slots = Counter(), defaultdict(set), defaultdict(list)
    for r in found:
        size[r.shard] += len((r.text or "").encode()) + 1
        groups[r.text or ""].add(r.shard)
        slots[r.shard].append(r.slot)
    assert len(found) == len(rows) + 2 and max(size.values()) <= 1.03 * min(size.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {text for text, s in groups.items() if len(s) > 1} == {words(40, 0)}


def test_each_source_of_a_text_is_mixed_by_itself(spark):
    rows = [(k, words(10, k), None, source, "x") for source in "abc" for k in range(30)]
    docs = spark.createDataFrame(rows + [(5, words(10, 5), None, None, "x")], DOCS)
    taken, mixed = Counter(), Counter()
    for r in source_mix.mix_sources(docs).collect():
        taken[r.source] += r.taken
    for r in source_mix.mixed(docs).collect():
        mixed[r.source] += 10
    assert mixed == +taken and len(set(taken.values())) > 2


def test_language_model_beats_word_counts_on_unseen_text(spark, no_docs):
    rng = random.Random(3)
    sets = [[f"{k}n{c}" for k in range(30)] for c in "ab"]  # each text's words share an ending
    texts = [" ".join(rng.choices(sets[k % 2], k=60)) for k in range(300)] + ["", None, "The the THE"]
    docs = spark.createDataFrame([(k, t, None, None, "x") for k, t in enumerate(texts)], DOCS)
    found = by_id(language_model.score_documents(docs))
    tokens = {k: [w.lower() for w in WORD.findall(t or "")] + ["\n"] for k, t in enumerate(texts)}
    held_out = {k for k in tokens if zlib.crc32(str(k).encode()) % 10 == 0}
    counts = Counter(w for k, t in tokens.items() if k not in held_out for w in t)
    total = sum(counts.values())
    for k, t in tokens.items():
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t)
        assert found[k].base_score == pytest.approx(base)
        assert (found[k].held_out, found[k].n_tokens, found[k].n_known, found[k].train_tokens) == (
            k in held_out, len(t), sum(counts[w] > 0 for w in t), total)
    assert sum(found[k].score - found[k].base_score for k in held_out) > 5 * len(held_out)
    assert language_model.score_documents(no_docs).count() == 0
