"""Find the licence of each file from its header, or from the licence files above it."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kith.llm.quality_rules import STOP_WORDS

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} "
        "as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")
#: Notices by which files name a licence, and the titles and granting sentences of the licences' own texts.
TEMPLATES = (
    ("MIT", "Released under the MIT License."),
    ("MIT", "The MIT License (MIT)"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    *((f"{short}-{version}", text) for short, name, version, date in (
        ("GPL", "General Public License", "1.0", "February 1989"),
        ("GPL", "General Public License", "2.0", "June 1991"),
        ("GPL", "General Public License", "3.0", "29 June 2007"),
        ("LGPL", "Library General Public License", "2.0", "June 1991"),
        ("LGPL", "Lesser General Public License", "2.1", "February 1999"),
        ("LGPL", "Lesser General Public License", "3.0", "29 June 2007"),
        ("AGPL", "Affero General Public License", "3.0", "19 November 2007"),
    ) for text in (f"This work is licensed under the GNU {name}, version {version.removesuffix('.0')}.",
                   f"GNU {name} Version {version.removesuffix('.0')}, {date}",
                   _GNU.format(name, version.removesuffix(".0")))),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                     "products derived from this software without specific prior written permission."),
    ("Artistic-1.0", "The name of the Copyright Holder may not be used to endorse or promote products derived from this software "
                     "without specific prior written permission."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("EPL-1.0", "Eclipse Public License - v 1.0"),
    ("EPL-2.0", "Eclipse Public License - v 2.0"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("BSL-1.0", "Boost Software License - Version 1.0 - August 17th, 2003"),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("CC0-1.0", "CC0 1.0 Universal"),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights "
                "to this software to the public domain worldwide."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
)
#: Words of a notice that a match must have, besides those of the licence's short name.
NAMING = {"license", "lesser", "library", "affero"}
#: The first licence's text has all of the second's, so the second does not count beside it.
EXTENDS = ("BSD-3-Clause", "BSD-2-Clause")
#: A licence expression that a file declares in the form of the SPDX standard.
SPDX = r"(?i)SPDX-License-Identifier:[ \t]*(\(*[a-z0-9][a-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[a-z0-9][a-z0-9.+-]*\)*)*)"
#: Most lines over which a notice is wrapped, and most characters of each.
WRAPPED, LINE_CHARS = 6, 200
#: Least cosine of a line and a notice.
COSINE = 0.75
TERM = "[a-z0-9]+"
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|notice)[^/]*$"


def _weights(templates) -> tuple[list[tuple[int, str, str, float, int]], dict[str, float], float]:
    """Unit-length TF-IDF vectors of the notices as ``(notice, licence, term, weight, needed)``, and the terms' IDFs.

    ``needed`` is 0, or for a term that names the licence or its version, how many such terms the notice has.
    """
    terms = [Counter(re.findall(TERM, text.lower())) for _, text in templates]
    seen = Counter(t for counts in terms for t in counts)
    idf = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in seen.items()}
    rows = []
    for k, ((name, _), counts) in enumerate(zip(templates, terms, strict=True)):
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in counts.items()))
        naming = ({*re.findall(TERM, name.lower())} - {"0"} | NAMING) & counts.keys()
        rows += [(k, name, t, n * idf[t] / norm, len(naming) * (t in naming)) for t, n in counts.items()]
    return rows, idf, math.log(1 + len(terms)) + 1


def _key_terms(rows, cosine: float) -> list[str]:
    """Terms of which a line has at least one if it reaches ``cosine`` with any notice.

    Without these terms a notice's vector is shorter than ``cosine``, and so
    is what a line can share with it. Of the terms that a match must have, one is enough.
    """
    keys = set()
    for k in {r[0] for r in rows}:
        if needed := [(r[2] not in STOP_WORDS, len(r[2]), r[2]) for r in rows if r[0] == k and r[4]]:
            keys.add(max(needed)[2])
            continue
        rest = 1.0
        # Any such set will do, so words that are rare in texts come first.
        for _, weight, _, term in sorted(((r[2] not in STOP_WORDS, r[3], len(r[2]), r[2]) for r in rows if r[0] == k), reverse=True):
            if rest < cosine ** 2:
                break
            keys.add(term)
            rest -= weight ** 2
    return sorted(keys)


def _stretches(line: Column, templates, keys: set[str]) -> Column:
    """The stretches of a long line where a notice may stand, as an array of texts.

    One key term of each notice, its longest, says where the notice would begin and end.
    """
    places = {}
    for _, text in templates:
        terms = re.findall(TERM, text.lower())
        key = max(keys & set(terms), key=lambda t: (len(t), t))
        places.setdefault(key, set()).update((k, len(terms)) for k, t in enumerate(terms) if t == key)
    spots = F.create_map(*(x for key, found in sorted(places.items()) for x in (
        F.lit(key), F.array(*(F.struct(F.lit(before).alias("before"), F.lit(n).alias("n")) for before, n in sorted(found))))))

    def around(terms: Column, at: Column) -> Column:
        fitting = F.filter(F.element_at(spots, F.get(terms, at)), lambda spot: spot["before"] <= at)
        return F.transform(fitting, lambda spot: F.array_join(F.slice(terms, at - spot["before"] + 1, spot["n"]), " "))

    def stretches(terms: Column) -> Column:
        keyed = F.filter(F.transform(terms, lambda x, i: F.when(x.isin(*places), i)), lambda i: i.isNotNull())
        return F.flatten(F.transform(keyed, lambda at: around(terms, at)))

    # an array of one, so that the line is split into terms only once
    return F.flatten(F.transform(F.array(F.regexp_extract_all(line, F.lit(TERM), F.lit(0))), stretches))


def find_notices(files: DataFrame, templates=TEMPLATES, cosine: float = COSINE) -> DataFrame:
    """``path, license, cosine``: the best licence notice in each file that has one.

    Every line of a file, every run of up to WRAPPED short lines, and in longer lines every
    stretch where a notice may stand, is compared with every notice by the cosine of their TF-IDF vectors; it must have the terms that name
    the notice's licence and version. An SPDX line counts as a perfect
    match and goes first; its licence expression is returned as it is written. Other ties
    go to the licence that comes first by name.
    """
    rows, idf, unseen = _weights(templates)
    spark = files.sparkSession
    notices = spark.createDataFrame(rows, "notice int, license string, term string, share double, needed int")
    weights = spark.createDataFrame(list(idf.items()), "term string, idf double")
    keys = _key_terms(rows, cosine)
    has_key = rf"(?<![a-z0-9])({'|'.join(keys)})(?![a-z0-9])"
    lines = F.filter(F.split(F.lower("text"), r"[\r\n]+"), lambda x: x.rlike(TERM))
    short = F.transform("lines", lambda x: F.length(x) <= LINE_CHARS)

    def wrapped(n: int) -> Column:
        """Each run of ``n`` short lines as one; null where a line is longer."""
        return F.transform("lines", lambda x, i: F.when(
            (i + n <= F.size("lines")) & F.forall(F.slice("short", i + 1, n), lambda y: y), F.array_join(F.slice("lines", i + 1, n), "\n")))

    lines = (files.where(F.lower("text").rlike(has_key)).select("path", lines.alias("lines")).withColumn("short", short)
             .select("path", F.explode(F.array_distinct(F.concat("lines", *(wrapped(n) for n in range(2, WRAPPED + 1))))).alias("line"))
             .where(F.col("line").rlike(has_key)))
    # lines joined by wrapped() have line breaks
    is_long = (F.length("line") > LINE_CHARS) & ~F.col("line").contains("\n")
    stretches = F.when(is_long, _stretches(F.col("line"), templates, set(keys))).otherwise(F.array().cast("array<string>"))
    lines = lines.select("path", F.explode(F.concat(F.array("line"), stretches)).alias("line")).distinct()
    terms = (lines.select("path", "line", F.explode(F.regexp_extract_all("line", F.lit(TERM), F.lit(0))).alias("term"))
             .groupBy("path", "line", "term").agg(F.count("*").alias("n")))
    weighted = (terms.join(F.broadcast(weights), "term", "left")
                .withColumn("weight", F.col("n") * F.coalesce("idf", F.lit(unseen))))
    norms = weighted.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    shared = (weighted.where("idf is not null").join(F.broadcast(notices), "term")
              .groupBy("path", "line", "notice", "license").agg(
                  F.sum(F.col("weight") * F.col("share")).alias("dot"), F.count_if(F.col("needed") > 0).alias("named"))
              .join(F.broadcast(notices.groupBy("notice").agg(F.max("needed").alias("needed"))), "notice").where("named = needed"))
    scored = (shared.join(norms, ["path", "line"]).withColumn("cosine", F.round(F.col("dot") / F.col("norm"), 9))
              .where(F.col("cosine") >= cosine))
    declared = (files.select("path", F.regexp_extract("text", SPDX, 1).alias("license")).where("license != ''")
                .select("path", "license", F.lit(1.0).alias("cosine"), F.lit(0).alias("place")))
    found = scored.select("path", "license", "cosine", F.lit(1).alias("place")).unionByName(declared)
    best = found.groupBy("path").agg(
        F.min(F.struct("place", (-F.col("cosine")).alias("less"), "license")).alias("best"),
        F.max(F.when(F.col("license") == EXTENDS[0], F.col("cosine"))).alias("extended"))
    extends = (F.col("best.license") == EXTENDS[1]) & (F.col("best.place") == 1) & F.col("extended").isNotNull()
    return best.select("path", F.when(extends, EXTENDS[0]).otherwise(F.col("best.license")).alias("license"),
                       F.when(extends, F.col("extended")).otherwise(-F.col("best.less")).alias("cosine"))


def scan_licenses(files: DataFrame, templates=TEMPLATES, cosine: float = COSINE) -> DataFrame:
    """The licence of every row of ``files`` (``doc_id, path, text``).

    Returns ``doc_id, path, license, cosine, found_in``. A notice in the file itself
    counts first; then that of a licence file in the nearest directory above. With
    several such files in a directory, the best match decides, then the first path.
    ``found_in`` is the path of the file with the notice. All three are null where no
    licence is found, and for a null path. Rows with equal paths count as one file.
    Other columns are ignored. An empty table gives no rows.
    """
    own = find_notices(files.select("path", "text").where("path is not null"), templates, cosine)
    directory = F.regexp_replace("path", "/?[^/]*$", "")
    granted = (own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(directory.alias("directory"))
               .agg(F.min(F.struct((-F.col("cosine")).alias("less"), "path", "license")).alias("grant")))
    # Each directory of a path, from the root ("") down: a path has few, and files of one directory share them.
    parts = F.split("directory", "/")
    above = (files.where("path is not null").select(directory.alias("directory")).distinct()
             .select("directory", F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .select("directory", "depth", F.array_join(F.slice(F.split("directory", "/"), 1, F.col("depth")), "/").alias("above")))
    inherited = (above.join(granted.withColumnRenamed("directory", "above"), "above").groupBy("directory")
                 .agg(F.max_by("grant", "depth").alias("grant")))
    return (files.select("doc_id", "path", directory.alias("directory")).join(own, "path", "left").join(inherited, "directory", "left")
            .select("doc_id", "path", F.coalesce("license", "grant.license").alias("license"),
                    F.coalesce("cosine", -F.col("grant.less")).alias("cosine"),
                    F.when(F.col("license").isNotNull(), F.col("path")).otherwise(F.col("grant.path")).alias("found_in")))
