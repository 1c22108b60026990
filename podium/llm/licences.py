"""Licence notices and texts in documents, by the similarity of word pairs to licence templates.

Words are normalised (A-Z lower-cased, punctuation dropped).  Every line, and every
window of as many words as a template has, is compared with the template by the
Dice coefficient of their word pairs.  Windows run on across the ends of lines.

Only texts that share enough pairs with a template anywhere are looked at closely.
There, each pair counts for the windows that begin in one range of places, so a
running sum over the ends of these ranges gives the pairs that all windows share.
All of it runs as DataFrame operations.
"""

from __future__ import annotations

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.llm.decontamination import split_words

#: Notices by which a text or page states its licence, under the licences' SPDX identifiers.
NOTICES: Mapping[str, tuple[str, ...]] = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License.",
    ),
    "BSD-3-Clause": (
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 2 of the License, or (at your "
        "option) any later version.",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version.",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions:",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
}


def standard_notices() -> dict[str, tuple[str, ...]]:
    """NOTICES with the full texts of the licences, which lie beside this module."""
    folder = Path(__file__).with_name("licence_texts")
    texts = {path.stem: path.read_text("utf-8") for path in sorted(folder.glob("*.txt"))}
    return {k: (*v, texts[k]) if k in texts else tuple(v) for k, v in NOTICES.items()}


def word_pairs(texts: DataFrame, text: str) -> DataFrame:
    """A row per pair of neighbouring words of each text.

    A text's begin and end count as words, so a text of one word has two pairs.
    Returns the other columns with size (how many pairs) and pair.
    """
    keys = [c for c in texts.columns if c != text]
    words = F.array_remove(split_words(F.col(text)), "")
    texts = texts.select(*keys, F.concat(F.array(F.lit("")), words, F.array(F.lit(""))).alias("words"))
    firsts, seconds = (F.slice("words", F.lit(k), F.size("words") - 1) for k in (1, 2))
    pairs = F.explode(F.zip_with(firsts, seconds, lambda a, b: F.concat(a, F.lit(" "), b)))
    return texts.select(*keys, (F.size("words") - 1).alias("size"), pairs.alias("pair"))


def templates(spark: SparkSession, notices: Mapping[str, tuple[str, ...]]) -> DataFrame:
    """The word pairs of each notice: licence, notice (its number), template_size, pair and template_times."""
    listed = enumerate((k, x) for k, v in notices.items() for x in v)
    rows = (F.struct(F.lit(k).alias("licence"), F.lit(n).alias("notice"), F.lit(x).alias("text")) for n, (k, x) in listed)
    table = word_pairs(spark.range(1).select(F.inline(F.array(*rows))), "text")
    table = table.groupBy("licence", "notice", F.col("size").alias("template_size"), "pair")
    return saved(table.agg(F.count(F.lit(1)).alias("template_times")).coalesce(1), "licence-templates")


def _candidates(docs: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """text_hash and notice where a text has enough of a notice's pairs, wherever they stand."""
    rows = docs.select(F.xxhash64("text").alias("text_hash"), F.monotonically_increasing_id().alias("row_no"), "text")
    known = word_pairs(rows, "text").join(F.broadcast(pairs.select("pair").distinct()), "pair", "left_semi")
    shared = (
        known.groupBy("text_hash", "row_no", "pair")
        .agg(F.count(F.lit(1)).alias("times"))
        .join(F.broadcast(pairs), "pair")
        .groupBy("text_hash", "row_no", "notice", "template_size")
        .agg(F.sum(F.least("times", "template_times")).alias("shared"))
    )
    # The shortest line that can be similar enough has this share of the pairs; two may be its begin and end.
    enough = (F.col("shared") + 2) * (200 - percent) >= F.col("template_size") * percent
    return saved(shared.where(enough).select("text_hash", "notice").distinct(), "licence-candidates")


def _shared_pairs(docs: DataFrame, pairs: DataFrame, candidates: DataFrame) -> DataFrame:
    """Where the candidates have pairs of their notices: a row per place, with the line around it.

    A word's pairs with the begin and the end are listed everywhere, as any window may begin or end there.
    """

    def placed(words: Column, number: Column) -> Column:
        return F.transform(
            words, lambda word, at: F.struct(word.alias("word"), number.alias("line"), at.alias("at"), F.size(words).alias("words"))
        )

    texts = docs.select(F.xxhash64("text").alias("text_hash"), "text")
    texts = texts.join(candidates.select("text_hash").distinct(), "text_hash", "left_semi").dropDuplicates(["text_hash"])
    lines = F.transform(F.split("text", "\n", -1), lambda line: F.array_remove(split_words(line), ""))
    texts = texts.select("text_hash", F.flatten(F.transform(lines, placed)).alias("words"))
    following = F.slice("words", F.lit(2), F.size("words"))
    both = F.zip_with("words", following, lambda a, b: F.struct(a.alias("own"), b["word"].alias("following")))
    places = texts.select("text_hash", F.posexplode(both).alias("place", "both")).select("text_hash", "place", "both.own.*", "both.following")
    kinds = {"begin": F.concat(F.lit(" "), "word"), "end": F.concat("word", F.lit(" ")), "inside": F.concat("word", F.lit(" "), "following")}
    keys = F.inline(F.array(*(F.struct(F.lit(k).alias("kind"), v.alias("pair")) for k, v in kinds.items())))
    places = places.select("text_hash", "place", "line", "at", "words", keys)
    return saved(places.join(F.broadcast(pairs), "pair").join(candidates, ["text_hash", "notice"]), "licence-pairs")


def _similar_lines(found: DataFrame) -> DataFrame:
    """Lines with the pairs they share with each notice."""
    last = F.col("at") == F.col("words") - 1
    own = F.when(F.col("kind") == "begin", F.col("at") == 0).when(F.col("kind") == "end", last).otherwise(~last)
    keys = ["text_hash", "notice", "licence", "template_size", "line", "words"]
    lines = found.where(own).groupBy(*keys, (F.col("place") - F.col("at")).alias("start"), "pair", "template_times")
    lines = lines.agg(F.count(F.lit(1)).alias("times")).groupBy(*keys, "start")
    return lines.agg(F.sum(F.least("times", "template_times")).alias("shared")).drop("line")


def _similar_windows(found: DataFrame) -> DataFrame:
    """Windows of each notice's length with the pairs they share with it, at every place where these change."""
    keys = ["text_hash", "notice", "licence", "template_size"]
    words = F.col("template_size") - 1
    lists = found.groupBy(*keys, "kind", "pair", "template_times").agg(F.sort_array(F.collect_list("place")).alias("places"))

    def starts(place: Column, at: Column) -> Column:
        """The first and last start of the windows for which the pair at a place counts."""
        # A window that begins at or before an earlier place has the pair often enough without this one.
        earlier = F.when(at >= F.col("template_times"), F.get("places", (at - F.col("template_times")).cast("int")) + 1)
        first = F.when(F.col("kind") == "begin", place).when(F.col("kind") == "end", place - words + 1)
        first = F.coalesce(first, F.greatest(place - words + 2, earlier))
        return F.struct(first.alias("first"), F.when(F.col("kind") == "end", first).otherwise(place).alias("last"))

    ranges = lists.select(*keys, F.inline(F.transform("places", starts)))
    ends = F.array(
        F.struct(F.col("first").alias("start"), F.lit(1).alias("change")),
        F.struct((F.col("last") + 1).alias("start"), F.lit(-1).alias("change")),
    )
    changes = ranges.select(*keys, F.inline(ends)).groupBy(*keys, "start").agg(F.sum("change").alias("change"))
    shared = F.sum("change").over(Window.partitionBy("text_hash", "notice").orderBy("start")).alias("shared")
    return changes.select(*keys, words.alias("words"), "start", shared)


def scan_licences(
    docs: DataFrame, notices: Mapping[str, tuple[str, ...]] | None = None, percent: int = 80
) -> DataFrame:
    """The licences whose notices or texts a document has anywhere, in full or slightly altered.

    ``notices`` are the standard ones if not given.  Returns the input's rows with
    licences (sorted), licence (the one of the most similar passage; ties go to
    the first by name) and dice (its coefficient), which replace input columns of
    these names.  A passage is a line, or a window of a notice's length, that is
    similar by ``percent`` or more.  Of passages that overlap only the one that
    shares most word pairs with its notice counts.  Texts that are null, empty or
    without notices have no licences, a null licence and dice 0.
    """
    pairs = templates(docs.sparkSession, notices or standard_notices())
    candidates = _candidates(docs, pairs, percent)
    found = _shared_pairs(docs, pairs, candidates)
    passages = _similar_lines(found).unionByName(_similar_windows(found))
    passages = passages.withColumn("dice", 2 * F.col("shared") / (F.col("words") + 1 + F.col("template_size")))
    rank = F.struct(
        (-F.col("shared")).alias("fewer"), (-F.col("dice")).alias("far"), "licence", "start", (F.col("start") + F.col("words")).alias("end")
    )
    # Passages that begin within a notice's length of each other are the same one, shifted.
    near = F.floor(F.col("start") / F.col("template_size"))
    passages = passages.where(F.col("dice") * 100 >= percent).groupBy("text_hash", "notice", near).agg(F.min(rank).alias("passage"))
    passages = passages.groupBy("text_hash").agg(F.sort_array(F.collect_list("passage")).alias("passages"))
    apart = F.aggregate(
        "passages",
        F.slice("passages", 1, 0),
        lambda kept, x: F.when(
            F.exists(kept, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])), kept
        ).otherwise(F.concat(kept, F.array(x))),
    )
    fits = passages.select("text_hash", apart.alias("kept")).select(
        "text_hash",
        F.array_sort(F.array_distinct("kept.licence")).alias("licences"),
        F.array_min(F.transform("kept", lambda x: F.struct(x["far"].alias("far"), x["licence"].alias("licence")))).alias("best"),
    )
    fits = saved(fits.select("text_hash", "licences", "best.licence", (-F.col("best.far")).alias("dice")), "licences")
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("text_hash")).join(fits, "text_hash", "left")
    return rows.select(
        F.col("row")
        .withField("licences", F.coalesce("licences", F.array().cast("array<string>")))
        .withField("licence", F.col("licence"))
        .withField("dice", F.coalesce("dice", F.lit(0.0)))
        .alias("row")
    ).select("row.*")
