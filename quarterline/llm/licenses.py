"""Scan of texts for licence notices.

Texts and notices are cut into shingles of five words. For every notice there are
overlapping text windows, somewhat longer than the notice, one of which holds the
whole notice wherever it stands. A window and a notice that share one of
``BANDS`` MinHash values are compared exactly: the window must contain at least
``CONTAINED`` of the notice's shingles, and all those that name the licence or its
version, as the notices of related licences differ in little else.

A window can only share a value with a notice if it contains the shingle that has
this value. So windows are laid, and their MinHash values computed, only where
one of these few shingles occurs. Everything runs as DataFrame expressions.

Some licences begin alike, and only what follows the notice tells them apart, as in
"version 3 or later". ``SEQUELS`` lists these.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.llm.rows import ROW, numbered, table

GNU = (("GPL", "General Public License", ("2", "3")), ("LGPL", "Lesser General Public License", ("2.1", "3")),
       ("AGPL", "Affero General Public License", ("3",)))
CREATIVE_COMMONS = (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"))


def _declarations() -> list[tuple[str, str]]:
    """Short declarations in their usual variants, and the standard headers of the GNU licences."""
    names = [("Apache-2.0", n) for n in ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0")]
    names += [("MPL-2.0", n) for n in ("Mozilla Public License, Version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0")]
    names += [(f"BSD-{n}-Clause", name) for n in "23" for name in (f"BSD {n}-Clause License", f"{n}-Clause BSD License")]
    found = []
    for short, long, versions in GNU:
        for v in versions:
            spdx = f"{short}-{v if '.' in v else v + '.0'}"
            names += [(f"{spdx}-only", f"{name}{mark}{v}") for name in (f"GNU {long}", f"GNU {short}") for mark in (" version ", " v", " ")]
            names.append((f"{spdx}-only", f"{short} version {v}"))
            terms = f"redistribute it and/or modify it under the terms of the GNU {long} as published by the Free Software Foundation"
            found += [(f"{spdx}-or-later", f"{terms}, either version {v} of the License, or (at your option) any later version"),
                      (f"{spdx}-only", f"{terms}, version {v}")]
    for spdx, name in names:
        found += [(spdx, f"{lead} {name}") for lead in ("under the", "under", "under the terms of the")]
    for short, long in CREATIVE_COMMONS:
        for v in ("3.0", "4.0"):
            found += [(f"CC-{short}-{v}", f"{lead} {name} {v}") for name in (f"CC {short}", f"Creative Commons {long}")
                      for lead in ("under", "under a", "under the")]
    for name in ("MIT", "ISC"):
        found += [(name, f"{verb} under {article} {name} License") for verb in ("licensed", "distributed", "available", "published", "provided", "released")
                  for article in ("the", "an")]
        found.append((name, f"under the terms of the {name} License"))
    for spdx, name in (("MIT", "MIT"), ("Apache-2.0", "Apache 2.0")):
        found += [(spdx, f"{subject} is {name} licensed") for subject in ("this project", "this software", "this library", "this package", "the code")]
    return found


# Identifiers that follow the tag "SPDX-License-Identifier:"; the GNU ones also stand there without "only".
TAGGED = ("MIT", "ISC", "Apache-2.0", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "Unlicense",
          *(f"CC-{short}-{v}" for short, _ in CREATIVE_COMMONS for v in ("3.0", "4.0")))
TAGGED_GNU = tuple(f"{short}-{v if '.' in v else v + '.0'}" for short, _, versions in GNU for v in versions)

# SPDX identifier and the words by which authors declare the licence, or with which its full text begins.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies"),
    ("GPL-2.0-only", "GNU General Public License Version 2, June 1991"),
    ("GPL-3.0-only", "GNU General Public License Version 3, 29 June 2007"),
    ("LGPL-2.1-only", "GNU Lesser General Public License Version 2.1, February 1999"),
    ("LGPL-3.0-only", "GNU Lesser General Public License Version 3, 29 June 2007"),
    ("AGPL-3.0-only", "GNU Affero General Public License Version 3, 19 November 2007"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004"),
    ("MPL-2.0", "Mozilla Public License Version 2.0 1. Definitions"),
    ("CC0-1.0", "CC0 1.0 Universal Public Domain Dedication"),
    *_declarations(),
    *((name, f"SPDX-License-Identifier: {name}") for name in TAGGED),
    *((f"{name}-only", f"SPDX-License-Identifier: {name}") for name in TAGGED_GNU),
)
# The end of a licence's identifier, the words that may follow its notice, and the end that the identifier then has.
SEQUELS = (
    ("-only", r"^(0 )?(of the license )?(or (at your option )?(any )?|(at your option )?any )(later|newer)\b", "-or-later"),
    # The third clause, which only the longer of the two licences has.
    ("BSD-2-Clause", r"\b(neither the names?|the names?( of the author)? may not be used to endorse)\b", "BSD-3-Clause"),
)
# Far enough for the third clause to begin.
SEQUEL_WORDS = 120
# Words that tell related licences and their versions apart.
NAMING = r"^(v?\d+|gnu|cc|mit|isc|attribution)$"

WORDS = 5
# A window has at most 1.5 times the shingles of its notice, so a window that contains 0.8 of them is at least
# 0.47 similar and shares one of 16 values with a probability of 0.99996.
BANDS = 16
CONTAINED = 0.8


def _shingles(words: Column) -> Column:
    """Hashes of all runs of five words."""
    places = F.when(F.size(words) >= WORDS, F.sequence(F.lit(1), F.size(words) - WORDS + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(places, lambda i: F.xxhash64(F.slice(words, i, WORDS)))


def _words(text: Column) -> Column:
    """Runs of letters and digits, and the colon of an SPDX tag: with it, the shortest tag has five words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+|:(?<=spdx-license-identifier:)"), F.lit(0))


def _continued(license_id: Column, after: Column) -> Column:
    """The licence that a notice of ``license_id`` declares if the words ``after`` follow it."""
    decided = license_id
    for end, following, other in SEQUELS:
        decided = F.when(license_id.endswith(end) & after.rlike(following), F.regexp_replace(license_id, f"{end}$", other)).otherwise(decided)
    return decided


def _naming(words: Column) -> Column:
    """Hashes of the runs of five words that hold a word of ``NAMING``."""
    runs = F.transform(F.sequence(F.lit(1), F.size(words) - WORDS + 1), lambda i: F.slice(words, i, WORDS))
    return F.transform(F.filter(runs, lambda run: F.exists(run, lambda word: word.rlike(NAMING))), lambda run: F.xxhash64(run))


def _min_hash(shingles: Column, band: int) -> Column:
    return F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(band))))


def _min_hashes(shingles: Column) -> Column:
    return F.array(*[_min_hash(shingles, band) for band in range(BANDS)])


def _templates(spark: SparkSession, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """(notice, license, template, naming, hashes) of each notice; notices of fewer than five words can't be searched."""
    rows = [(i, license_id, text) for i, (license_id, text) in enumerate(notices)]
    return (spark.createDataFrame(rows, "notice int, license string, text string")
            .select("notice", "license", _words(F.col("text")).alias("words")).filter(F.size("words") >= WORDS)
            .select("notice", "license", F.array_distinct(_shingles(F.col("words"))).alias("template"), _naming(F.col("words")).alias("naming"))
            .withColumn("hashes", _min_hashes(F.col("template"))))


def scan_licenses(docs: DataFrame, notices: Sequence[tuple[str, str]] = NOTICES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document and licence found in it: its best match.

    Returns ``id_col``, license, containment (share of the notice's shingles),
    first_word (place of the matching window, from 1), matched (its words),
    windows (matching windows of this licence) and ``ROW``, the row's number in
    ``numbered(docs)``. Letter case and punctuation don't count. A text without a
    notice, a NULL text and an empty one give no row. Repeated rows and NULL ids
    are scanned each. Of equal matches the first in the text is returned. Other
    columns of ``docs`` are not read.
    """
    templates = _templates(docs.sparkSession, notices)
    least = templates.select("notice", "license", "template", "naming", "hashes", F.explode("template").alias("shingle")).filter(
        F.exists(F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64("shingle", b) == F.get("hashes", b)), lambda same: same))
    # At most BANDS shingles for each notice.
    wanted = [row["shingle"] for row in least.select("shingle").distinct().collect()]

    # As plain columns, words and shingles would be worked out anew for every use, even for each shingle of a text. Spark
    # keeps the output of explode, so each text is split once, whatever is asked of its words.
    source = numbered(docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")))
    split = source.select(ROW, "id", F.explode(F.array(_words(F.col("text")))).alias("words"))
    shingled = split.select(ROW, "id", "words", F.explode(F.array(_shingles(F.col("words")))).alias("shingles"))
    shingled = shingled.filter(F.exists("shingles", lambda h: h.isin(wanted)))
    places = F.filter(F.sequence(F.lit(1), F.size("shingles")), lambda i: F.element_at("shingles", i).isin(wanted))
    hits = (shingled.withColumn("at", F.explode(places)).withColumn("shingle", F.element_at("shingles", F.col("at")))
            .join(F.broadcast(least), "shingle"))

    extra = F.ceil(F.size("template") / 2).cast("int")
    hits = hits.withColumn("length", F.size("template") + extra).withColumn("step", extra + 1)
    earliest = F.greatest(F.col("at") - F.col("length"), F.lit(0))
    first = (F.ceil(earliest / F.col("step")) * F.col("step") + 1).cast("int")
    windows = hits.withColumn("first_word", F.explode(F.when(first <= F.col("at"), F.sequence(first, F.col("at"), F.col("step")))))
    windows = windows.select(ROW, "id", "license", "notice", "first_word", "template", "naming", "hashes",
                             F.slice("shingles", F.col("first_word"), F.col("length")).alias("window"),
                             F.array_join(F.slice("words", F.col("first_word"), F.col("length") + WORDS - 1), " ").alias("matched"),
                             F.slice("words", F.col("first_word"), F.col("length") + WORDS - 1 + SEQUEL_WORDS).alias("onward"))
    retrieved = windows.filter(F.exists(F.zip_with(_min_hashes(F.col("window")), "hashes", lambda a, b: a == b), lambda same: same))
    contained = F.size(F.array_intersect("template", "window")) / F.size("template")
    # The notice ends with its last shingle. If that one differs in the text, nothing is known to follow.
    last = F.array_position("window", F.element_at("template", -1)).cast("int")
    after = F.when(last > 0, F.array_join(F.slice("onward", last + WORDS, SEQUEL_WORDS), " ")).otherwise("")
    best = F.max(F.struct("containment", (-F.col("first_word")).alias("place"), "matched"))
    return (retrieved.withColumn("containment", contained).filter(F.col("containment") >= CONTAINED)
            .filter(F.size(F.array_except("naming", "window")) == 0)
            .withColumn("license", _continued(F.col("license"), after))
            .groupBy(ROW, "id", "license").agg(best.alias("best"), F.count_distinct("notice", "first_word").alias("windows"))
            .select(F.col("id").alias(id_col), "license", "best.containment", (-F.col("best.place")).alias("first_word"),
                    "best.matched", "windows", ROW))


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences declared in the texts of table ``documents``."""
    return scan_licenses(table(spark, folder, "documents"))
