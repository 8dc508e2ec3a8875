"""Find license statements in documents with an exact set-similarity join.

Texts are read in overlapping blocks of words. A block matches a template if it
holds a given share of the template's distinct words. Words are ordered from
rare to frequent over all documents: a matching block must share one of the
first few words of the template, which leaves few blocks to compare.
"""

from __future__ import annotations

import json
import re
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekcast.llm.words import BETWEEN_WORDS, LOWER, UPPER, words_of

# A block starts every ``step`` words and is twice as long, so any step + 1 words lie in one block.
# Templates too long for one step take the next, GROWTH times as long.
STEP, GROWTH = 16, 8
THRESHOLD = 0.8


class Template(NamedTuple):
    """A statement to look for. A phrase must stand word by word; a notice may differ in some words."""

    label: str
    text: str
    phrase: bool = False

    def words(self) -> list[str]:
        folded = self.text.translate(str.maketrans(UPPER, LOWER))
        return [w for w in re.split(BETWEEN_WORDS, folded) if w]

    def step(self) -> int:
        step = STEP
        while step + 1 < len(self.words()):
            step *= GROWTH
        return step


TEMPLATES = (
    Template("mit", "mit license", True),
    Template("apache", "apache license", True),
    Template("gpl", "general public license", True),
    Template("mit-notice", "released under the mit license"),
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    Template("cc-by-4.0", "licensed under a creative commons attribution 4 0 international license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("mit-text", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
        copyright notice and this permission notice shall be included in all copies or substantial portions of the
        Software."""),
    Template("bsd-text", """
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    Template("bsd-disclaimer", """
        This software is provided by the copyright holders and contributors "as is" and any express or implied
        warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular
        purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct,
        indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of
        substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any
        theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising
        in any way out of the use of this software, even if advised of the possibility of such damage."""),
    Template("apache-2.0-text", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
        required by applicable law or agreed to in writing, software distributed under the License is distributed on an
        "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the
        specific language governing permissions and limitations under the License."""),
    Template("gpl-text", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
        even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public
        License for more details."""),
    Template("gpl-preamble", """
        The GNU General Public License is a free, copyleft license for software and other kinds of works. The licenses
        for most software and other practical works are designed to take away your freedom to share and change the works.
        By contrast, the GNU General Public License is intended to guarantee your freedom to share and change all versions
        of a program--to make sure it remains free software for all its users."""),
)


class Head(NamedTuple):
    """A template word that a matching block may share first, and how many of the template's words it starts."""

    word: str
    template: Template
    distinct: list[str]
    needed: int
    left: int


def _word_order(docs: DataFrame, vocabulary: list[str]) -> list[str]:
    """The words of all templates, from rare to frequent in the documents."""
    found = docs.select(F.explode(F.filter(words_of(F.col("text")), lambda w: w.isin(vocabulary))).alias("word"))
    counts = {r.word: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _heads(templates: tuple[Template, ...], order: list[str], threshold: float) -> list[Head]:
    """For each template the words of which a matching block must share one."""
    place, heads = {w: i for i, w in enumerate(order)}, []
    for t in templates:
        distinct = sorted(set(t.words()), key=place.__getitem__)
        needed = len(distinct) if t.phrase else ceil(threshold * len(distinct))
        heads += [Head(word, t, distinct, needed, len(distinct) - i) for i, word in enumerate(distinct[:len(distinct) - needed + 1])]
    return heads


def _index(spark: SparkSession, heads: list[Head]) -> DataFrame:
    """The heads as a small table, one row each."""
    rows = [{"rare": h.word, "of_step": h.template.step(), "label": h.template.label, "phrase": h.template.phrase,
             "template": h.template.words(), "distinct": h.distinct, "needed": h.needed, "left": h.left} for h in heads]
    schema = ("array<struct<rare: string, of_step: int, label: string, phrase: boolean, template: array<string>, "
              "distinct: array<string>, needed: int, left: int>>")
    return spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), schema)))


def _blocks(docs: DataFrame, heads: list[Head], order: list[str]) -> DataFrame:
    """Each document with its blocks that may match, once for each rare word in them: (step, block, words, held, place, word).

    ``held`` are the block's template words from rare to frequent. A document
    without such a block keeps one row.
    """
    rare = sorted({h.word for h in heads})
    read = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    hits = F.filter(F.transform("words", lambda w, i: F.when(w.isin(rare), i)), lambda i: i.isNotNull())
    read = read.select("row", "doc_id", "words", F.size("words").cast("long").alias("n_words"), hits.alias("hits"))

    def of_step(step: int) -> Column:
        mine = [h for h in heads if h.template.step() == step]
        vocabulary = {w for h in mine for w in h.distinct}
        known = F.array(*(F.lit(w) for w in order if w in vocabulary))
        first, least = sorted({h.word for h in mine}), min(h.needed for h in mine)
        at = F.array_distinct(F.transform(F.filter("hits", lambda i: F.get("words", i).isin(first)), lambda i: F.floor(i / step).cast("int")))
        blocks = F.filter(F.array_distinct(F.flatten(F.transform(at, lambda b: F.array(b - 1, b)))), lambda b: b >= 0)
        cut = F.transform(blocks, lambda b: F.struct(F.lit(step).alias("step"), b.alias("block"),
                                                     F.slice("words", b * step + 1, 2 * step).alias("words")))
        held = F.transform(cut, lambda c: F.struct(c["step"].alias("step"), c["block"].alias("block"), c["words"].alias("words"),
                                                   F.array_intersect(known, c["words"]).alias("held")))
        return F.filter(held, lambda c: F.size(c["held"]) >= least)

    steps = sorted({h.template.step() for h in heads})
    found = read.select("row", "doc_id", "n_words", F.explode_outer(F.concat(*map(of_step, steps))).alias("b")).select("row", "doc_id", "n_words", "b.*")
    places = F.filter(F.transform("held", lambda w, i: F.struct(i.alias("place"), w.alias("word"))), lambda p: p["word"].isin(rare))
    return found.select("*", F.explode_outer(places).alias("p")).select("*", "p.place", "p.word").drop("p")


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = TEMPLATES, threshold: float = THRESHOLD) -> DataFrame:
    """License statements per document: (doc_id, n_words, phrases, notices, score).

    ``phrases`` lists each place of a phrase as (first, label), counted in words
    from 0; ``notices`` the labels of notices of which some block holds at least
    ``threshold`` of the distinct words; ``score`` the largest share found, 0 if
    nothing matches. Blocks are two to sixteen times as long as a template, so
    templates and texts may have any length. Null and empty texts have no words.
    Every row stays, repeated ones too.
    """
    order = _word_order(docs, sorted({w for t in templates for w in t.words()}))
    heads = _heads(templates, order, threshold)
    index = _index(docs.sparkSession, heads)
    # A shared word is only useful if enough words follow it on both sides.
    enough = F.least(F.col("left"), F.size("held") - F.col("place")) >= F.col("needed")
    pairs = _blocks(docs, heads, order).join(
        F.broadcast(index), (F.col("word") == F.col("rare")) & (F.col("step") == F.col("of_step")) & enough, "left")
    overlap = F.size(F.array_intersect("held", "distinct"))
    starts = F.filter(F.sequence(F.lit(0), F.col("step") - 1),
                      lambda i: F.slice("words", i + 1, F.size("template")) == F.col("template"))
    matched = overlap >= F.col("needed")
    places = F.when(matched & F.col("phrase"), F.transform(starts, lambda i: F.struct(
        (F.col("block") * F.col("step") + i).cast("long").alias("first"), F.col("label").alias("label"))))
    share = F.when(matched & ~F.col("phrase"), overlap / F.size("distinct")).when(F.size(places) > 0, 1.0).otherwise(0.0)
    rows = pairs.select("row", "doc_id", "n_words", places.alias("places"),
                        F.when(matched & ~F.col("phrase"), F.col("label")).alias("notice"), share.alias("share"))
    return rows.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("places")))).alias("phrases"),
        F.array_sort(F.collect_set("notice")).alias("notices"), F.max("share").alias("score")).drop("row")
