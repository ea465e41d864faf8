"""Finding license notices in documents with MinHash over overlapping windows.

Text is cut into windows of eight words, one every four. A window's MinHash is the smallest hash of
its word triples, under twelve different orders. A window that shares one of the twelve with a window
of a known notice makes the notice a candidate for the document, and it counts as found if the
document holds at least 0.8 of its five-word shingles. Sibling licenses share most of their words, so
a notice gives way to one that matches more, unless the words between the two that are only its own
are there as well. Wherever a notice of five or more words
begins, some window shares three in seven of the triples or more with it. So it is missed with a
chance of at most (4 / 7) ** 12, about one in a thousand.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketseg.llm.common import saved

WINDOW_WORDS, STRIDE = 8, 4
SHINGLE_WORDS = 5
LEAST_SHARE = 0.8
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
TRIPLES = [f"triple_{i}" for i in range(WINDOW_WORDS - 2)]
# Bit masks that reorder the hashes, one for each band: multiples of the golden ratio's 64 bits.
MASKS = [((0x9E3779B97F4A7C15 * k) % (1 << 64)) - (1 << 63) for k in range(1, 13)]

_BSD = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
        "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
        "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution. ")
_BSD_PLAIN = _BSD.replace("1. ", "").replace("2. ", "")
_ADVERTISE = ("All advertising materials mentioning features or use of this software must display the following acknowledgement: This product includes "
              "software developed by the copyright holder. ")
_ENDORSE = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from "
            "this software without specific prior written permission.")
_GRANT = ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
          "(the \"Software\"), to deal {} the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
          "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so")
_MIT = (_GRANT.format("in") + ", subject to the following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.")
_ISC = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
        "Foundation, ")
_GNU_LICENSES = [("GPL-2.0", "General Public License", "2"), ("GPL-3.0", "General Public License", "3"),
                 ("LGPL-2.1", "Lesser General Public License", "2.1"), ("LGPL-3.0", "Lesser General Public License", "3"),
                 ("AGPL-3.0", "Affero General Public License", "3")]

# Usual notices by SPDX identifier. Where a license differs from a sibling by what is left out, its notice
# ends with the first words after the gap.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("BSD-3-Clause", f"{_BSD}3. {_ENDORSE}"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-or-later", f"{_GNU.format('General Public License')}either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
            "files, to deal in the Software without restriction"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", f"{_BSD}THIS SOFTWARE IS PROVIDED"),
    ("BSD-4-Clause", f"{_BSD}3. {_ADVERTISE}4. {_ENDORSE}"),
    # The same with clauses that are not numbered.
    ("BSD-2-Clause", f"{_BSD_PLAIN}THIS SOFTWARE IS PROVIDED"),
    ("BSD-3-Clause", f"{_BSD_PLAIN}{_ENDORSE}"),
    ("BSD-4-Clause", f"{_BSD_PLAIN}{_ADVERTISE}{_ENDORSE}"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("MIT", _MIT),
    ("MIT-0", f"{_GRANT.format('in')}. THE SOFTWARE IS PROVIDED"),
    ("NCSA", f"{_GRANT.format('with')}, subject to the following conditions: Redistributions of source code must retain the above copyright notice"),
    ("X11", f"{_MIT} Except as contained in this notice, the name of the copyright holder shall not be used in advertising or otherwise to promote "
            "the sale, use or other dealings in this Software without prior written authorization"),
    *((f"{name}-or-later", f"{_GNU.format(title)}either version {version} of the License, or (at your option) any later version.")
      for name, title, version in _GNU_LICENSES if name != "GPL-3.0"),
    *((f"{name}-or-later", f"{_GNU.format(title)}either version {version}, or (at your option) any later version.") for name, title, version in _GNU_LICENSES),
    *((name, f"{_GNU.format(title)}version {version}.") for name, title, version in _GNU_LICENSES),
    ("ISC", f"{_ISC}, provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", f"{_ISC}. THE SOFTWARE IS PROVIDED"),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it "
             "freely, subject to the following restrictions"),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation "
                "covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and transmit the Software"),
    ("CC0-1.0", "has waived all copyright and related or neighboring rights to"),
    *((f"EPL-{version}", f"This program and the accompanying materials are made available under the terms of the Eclipse Public License {prefix}{version}")
      for version in ("1.0", "2.0") for prefix in ("v", "v. ", "")),
]


def _words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), NO_WORD), "")


def _windows(texts: DataFrame, stride: int) -> DataFrame:
    """One row per window of a frame with a column words: its start and the hashes of its triples, null past the text's end."""
    def triple(at: Column) -> Column:
        return F.when(at + 2 < F.size("words"), F.xxhash64(*(F.get("words", at + j) for j in range(3))))

    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - 3, F.lit(0)), F.lit(stride))
    window = F.transform(starts, lambda s: F.struct(s.alias("start"), *(triple(s + i).alias(name) for i, name in enumerate(TRIPLES))))
    return texts.withColumn("window", F.explode_outer(window)).drop("words").select("*", "window.*").drop("window")


def _minimum(mask: int) -> Column:
    return F.least(*(F.col(name).bitwiseXOR(F.lit(mask)) for name in TRIPLES))


def _by_band(windows: DataFrame) -> DataFrame:
    keys = F.array(*(F.struct(F.lit(k).alias("band"), _minimum(mask).alias("value")) for k, mask in enumerate(MASKS)))
    return windows.withColumn("key", F.explode(keys)).drop(*TRIPLES)


def _shingles(words: Column) -> Column:
    return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))),
                       lambda i: F.concat_ws(" ", *(F.get(words, i + j) for j in range(SHINGLE_WORDS))))


def notice_table(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """notice (its number in the list), license and words of each notice."""
    short = [text for _, text in notices if len(re.sub(NO_WORD, " ", text.lower()).split()) < SHINGLE_WORDS]
    if short or not notices:
        raise ValueError(f"there must be notices, and each needs at least {SHINGLE_WORDS} words: {short}")
    listed = F.array(*(F.struct(F.lit(i).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                       for i, (name, text) in enumerate(notices)))
    return spark.range(1).select(F.inline(listed)).select("notice", "license", _words(F.col("text")).alias("words"))


def _gives_way(notice: Column, better: Column) -> Column:
    """Whether at most half of the shingles that a notice has beyond a better match are in the document."""
    return 2 * F.size(F.array_except(notice["hit"], better["shingles"])) <= F.size(F.array_except(notice["shingles"], better["shingles"]))


def find_notices(documents: DataFrame, notices: list[tuple[str, str]] | None = None) -> DataFrame:
    """Documents that hold one of the notices, given as (license, text) pairs.

    Returns doc_id, license, notice (its number in the list), share (of its shingles that the
    document has, at least 0.8) and first_word (start of the first window that led to it). Rows
    that share a doc_id count as one document, and so do rows without one that share a text. Of notices with the same words only the best match is
    returned, unless most of what sets the other apart from it is also there. Null and empty texts hold nothing. The notices
    travel in the query's plan, so they are meant to be a list of hundreds, not a table.
    """
    known = notice_table(documents.sparkSession, notices or NOTICES)
    # A short notice has fewer whole windows than one; its single window ends with the notice.
    bands = saved(_by_band(_windows(known, 1)).filter(F.col("key.value").isNotNull()).select("notice", "key").distinct(), "notice-bands")
    values: dict[int, list[int]] = {k: [] for k in range(len(MASKS))}
    for r in bands.select("key.band", "key.value").distinct().collect():
        values[r.band].append(r.value)
    matches = F.lit(False)
    for band, mask in enumerate(MASKS):
        matches = matches | _minimum(mask).isin(values[band])

    # Rows without an id are told apart by their texts.
    texts = documents.select(F.struct("doc_id", F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("nameless")).alias("document"),
                             _words(F.col("text")).alias("words"))
    candidates = saved(_by_band(_windows(texts, STRIDE).filter(matches)).join(F.broadcast(bands), "key")
                       .groupBy("document", "notice").agg(F.min("start").alias("first_word")), "notice-candidates")
    per_document = saved(candidates.groupBy(F.col("document").alias("of")).agg(F.collect_list(F.struct("notice", "first_word")).alias("found")),
                         "notice-candidates")
    wanted = known.select(F.col("notice").alias("number"), "license", F.array_distinct(_shingles(F.col("words"))).alias("shingles"))
    # Of a text's shingles only those of some notice go on, however long it is.
    every = wanted.agg(F.array_distinct(F.flatten(F.collect_list("shingles"))).alias("every"))
    held = (texts.join(per_document, F.col("document") == F.col("of")).crossJoin(F.broadcast(every))
            .select("document", F.array_intersect(_shingles(F.col("words")), "every").alias("held"), "found").select("document", "held", F.inline("found")))
    hit = F.array_intersect("shingles", "held")
    found = (held.join(F.broadcast(wanted), F.col("notice") == F.col("number"))
             .select("document", "license", "notice", "shingles", hit.alias("hit"), "first_word")
             .groupBy("document", "license", "notice", "shingles").agg(F.max(F.struct(F.size("hit").alias("n"), "hit")).alias("best"), F.min("first_word").alias("first_word"))
             .withColumn("share", F.col("best.n") / F.size("shingles")).filter(F.col("share") >= LEAST_SHARE))
    entry = F.struct(F.struct(F.col("best.n").alias("n"), "share", (-F.col("notice")).alias("order")).alias("rank"),
                     "license", "notice", "share", "first_word", "shingles", F.col("best.hit").alias("hit"))
    together = found.groupBy("document").agg(F.collect_list(entry).alias("found"))
    kept = F.filter("found", lambda a: ~F.exists("found", lambda b: (b["rank"] > a["rank"]) & _gives_way(a, b)))
    return together.select("document.doc_id", F.inline(kept)).select("doc_id", "license", "notice", "share", "first_word")


def licensed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License notices found in the documents, with the place of each."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet"))
