"""Licence notices found by a trained paragraph classifier, in DataFrame
operations and Spark ML only.

A multinomial logistic regression with an elastic-net penalty tells licence
families apart by word unigrams and bigrams.  It learns from the whole licences
in ``license_texts`` and the wordings in ``NOTICES`` and ``PHRASES`` against
notices of other licences and a bounded sample of ordinary paragraphs.  For each
family the level from which a prediction counts lies between what notices of
licences left out of fitting reach and what nearly all of its own held-out
wordings reach; below it a notice is ``unknown``.  A prediction is confirmed when most word pairs
of the paragraph occur in the family's template.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.llm.common import read_table, stored

NONE, UNKNOWN = "none", "unknown"
TEXTS = Path(__file__).with_name("license_texts")   # whole licences, named family.version.txt
SAMPLE = 4_000        # ordinary paragraphs to learn from
ACCEPTED = 0.05       # share of a family's own wordings that may fall below the upper bound of its level
CONFIRMED = 0.6       # share of a paragraph's word pairs that its template must hold
BELONGS = 0.3         # the same for each line of a paragraph that is reported as one

# Names by which notices refer to each family.
NAMES = {
    "mit": ["MIT License", "MIT licence", "Expat License", "The MIT License (MIT)"],
    "apache": ["Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache Software License"],
    "gpl": ["GNU General Public License, version 3", "GNU General Public License, version 2", "GNU GPL v3",
            "GPL-3.0", "GPLv2", "GNU General Public License"],
    "lgpl": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License, version 3", "LGPL-2.1", "LGPLv3"],
    "agpl": ["GNU Affero General Public License, version 3", "AGPL-3.0", "GNU AGPL v3"],
    "bsd": ["BSD License", "BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "New BSD License"],
    "mpl": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "MPL-2.0"],
    "cc-by": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License", "CC BY 3.0"],
    "cc-by-sa": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License", "CC BY-SA 3.0"],
    "cc-by-nc": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License", "CC BY-NC-SA 4.0",
                 "CC BY-NC-ND 4.0"],
    "cc0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero"],
    "isc": ["ISC License", "ISC licence"],
    "unlicense": ["The Unlicense", "Unlicense"],
}
# Licences of no family: the first are learned as unknown, the others only set the levels.
OTHERS = ["Common Development and Distribution License, version 1.0", "Artistic License 2.0", "zlib License", "SIL Open Font License, Version 1.1",
          "European Union Public Licence, version 1.2", "Microsoft Public License", "Python Software Foundation License",
          "GNU Free Documentation License, version 1.3", "Common Public License, Version 1.0", "Academic Free License, version 3.0", "WTFPL",
          "Open Database License 1.0", "PostgreSQL License", "PHP License, version 3.01", "CeCILL-2.1", "Elastic License 2.0"]
LEFT_OUT = ["Boost Software License, Version 1.0", "IBM Public License, Version 1.0", "Server Side Public License, version 1", "Ruby License",
            "Apple Public Source License 2.0", "University of Illinois/NCSA Open Source License", "Business Source License 1.1", "Q Public License 1.0"]
# Sentences in which such a name stands.
PHRASES = ["Licensed under the {}.", "Licensed under {}.", "Released under the {}.", "Released under {}.",
           "This work is licensed under the {}.", "This work is licensed under a {}.", "Distributed under the {}.",
           "This software is released under the terms of the {}.", "License: {}", "SPDX-License-Identifier: {}",
           "This file is part of a program available under the {}.", "Published under {}, see the LICENSE file.",
           "All content is available under the {} unless otherwise noted.", "{}"]
# Opening sentences of the licences and their standard notices.
NOTICES = {
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "apache": ["you may not use this file except in compliance with the License. You may obtain a copy of the License at "
               "http://www.apache.org/licenses/LICENSE-2.0"],
    "gpl": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation, either version 3 of the License, or any later version."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation"],
    "agpl": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
             "the Free Software Foundation"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
            "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}


def wordings() -> list[tuple[str, str, bool]]:
    """Every known wording with its family; every fifth notice is held out of fitting."""
    rows = [(family, text) for family, names in NAMES.items()
            for text in [p.format(n) for n in names for p in PHRASES] + NOTICES.get(family, [])]
    whole = [(path.name.split(".")[0], " ".join(text.split()), False) for path in sorted(TEXTS.glob("*.txt"))
             for text in re.split(r"\n\s*\n", path.read_text(encoding="utf-8"))
             if re.search(r"\w", text) and not re.match(r"\W*copyright\b", text, re.I)]   # owners say nothing about the family
    others = [(UNKNOWN, p.format(n), n in LEFT_OUT) for n in OTHERS + LEFT_OUT for p in PHRASES]
    return [(family, text, i % 5 == 4) for i, (family, text) in enumerate(rows)] + whole + others


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def paragraphs(docs: DataFrame) -> DataFrame:
    """Lines of each text, and all lines between two blank ones as one paragraph.

    Returns ``doc_id, paragraph, text, words, block, joined``: ``paragraph`` is
    the number of the first line, ``block`` is equal for what lies between the
    same blank lines.  A line without letters and digits is blank."""
    lines = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("doc_id", "text").alias("doc"),
                        F.split(F.col("text").cast("string"), r"\r?\n").alias("lines"))
    blank = F.filter(F.transform("lines", lambda line, i: F.when(~line.rlike(r"[\p{L}\p{N}]"), i)), lambda i: i.isNotNull())
    gaps = lines.withColumn("gaps", blank)
    spans = F.zip_with(F.concat(F.array(F.lit(0)), F.transform("gaps", lambda i: i + 1)), F.concat("gaps", F.array(F.size("lines"))),
                       lambda start, end: F.struct(start.alias("start"), F.slice("lines", start + 1, end - start).alias("lines")))
    blocks = gaps.select("doc_id", "doc", F.explode(F.filter(spans, lambda b: F.size(b["lines"]) > 0)).alias("b"))
    each = F.transform("b.lines", lambda line, i: F.struct((F.col("b.start") + i).alias("paragraph"), line.alias("text"), F.lit(False).alias("joined")))
    whole = F.struct(F.col("b.start").alias("paragraph"), F.concat_ws("\n", "b.lines").alias("text"), F.lit(True).alias("joined"))
    read = blocks.select("doc_id", F.struct("doc", "b.start").alias("block"),
                         F.explode(F.when(F.size("b.lines") > 1, F.concat(each, F.array(whole))).otherwise(each)).alias("p"))
    return read.select("doc_id", "p.paragraph", "p.text", words(F.col("p.text")).alias("words"), "block", "p.joined").where(
        F.size("words") > 0)


def belongs(text: Column, template: Column) -> Column:
    """Whether ``template`` holds word pairs of every line, so that no ordinary text stands in the paragraph."""
    def held(line: Column) -> Column:
        found = words(line)
        rest = F.greatest(F.size(found) - 1, F.lit(0))
        pairs = F.array_distinct(F.zip_with(F.slice(found, F.lit(1), rest), F.slice(found, F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b)))
        return F.size(F.array_intersect(pairs, template)) >= BELONGS * F.size(pairs)
    return F.forall(F.split(text, "\n"), held)


def with_terms(df: DataFrame) -> DataFrame:
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(df)
    return pairs.withColumn("terms", F.concat("words", "pairs"))


def find_licenses(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Paragraphs of ``docs`` that state a licence.

    Returns ``doc_id, paragraph, family, probability, template_share,
    confirmed, text``: the number of its first line from 0 and the predicted
    family, or ``unknown`` for a notice that no family's level or template
    supports.  Lines up to a blank one are one paragraph where that is
    confirmed; otherwise each line that states a licence is reported.
    Texts that are null or blank have no paragraphs; repeated rows are each
    reported; an empty table gives an empty result.  ``sample`` bounds the
    ordinary paragraphs used for fitting, taken by hash over the whole table.
    """
    spark = docs.sparkSession
    lines = paragraphs(docs)
    known = spark.createDataFrame(wordings(), "family string, text string, held_out boolean").withColumn("words", words(F.col("text")))
    # A sample of whole documents by hash, a few lines of each, without those that speak of licences.
    share = min(1.0, sample / max(1, docs.count()))
    picked = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1)
    ordinary = (paragraphs(picked).where(~F.col("joined") & ~F.exists("words", lambda w: w.rlike("licen[cs]|copyright")))
                .where(F.pmod(F.xxhash64("doc_id", "paragraph"), F.lit(8)) == 0)
                .select(F.lit(NONE).alias("family"), "text", F.lit(False).alias("held_out"), "words").limit(sample))
    examples = stored(with_terms(known.unionByName(ordinary)).select("family", "held_out", "pairs", "terms"), "license-examples")
    families = [NONE, UNKNOWN, *NAMES]
    label = F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1
    vectors = CountVectorizer(inputCol="terms", outputCol="features", binary=True, vocabSize=1 << 16).fit(
        examples.where(F.col("family") != NONE))
    fitted = LogisticRegression(labelCol="label", family="multinomial", elasticNetParam=0.5, regParam=1e-3, maxIter=60).fit(
        vectors.transform(examples.where("not held_out")).withColumn("label", label).select("label", "features"))

    def predicted(df: DataFrame) -> DataFrame:
        scored = fitted.transform(vectors.transform(df)).withColumn("all", vector_to_array("probability"))
        best = F.array_position(F.array(*map(F.lit, families)), F.lit(NONE))
        return (scored.withColumn("none", F.element_at("all", best.cast("int")))
                .withColumn("family", F.element_at(F.array(*map(F.lit, families)), (F.col("prediction") + 1).cast("int")))
                .withColumn("probability", F.array_max("all")))

    tried = predicted(examples.where(F.col("held_out")).withColumnRenamed("family", "truth")).where(~F.col("family").isin(NONE, UNKNOWN))
    own = F.percentile(F.when(F.col("family") == F.col("truth"), F.col("probability")), F.lit(ACCEPTED))
    other = F.coalesce(F.max(F.when(F.col("truth") == UNKNOWN, F.col("probability"))), F.lit(0.0))
    # Half-way between other licences and the family's own notices; where they overlap, above the others.
    levels = tried.groupBy("family").agg(own.alias("own"), other.alias("other")).select(
        "family", F.greatest(F.col("other"), (F.col("own") + F.col("other")) / 2).alias("level"))
    templates = (examples.where(~F.col("family").isin(NONE, UNKNOWN)).groupBy("family")
                 .agg(F.array_distinct(F.flatten(F.collect_list("pairs"))).alias("template")))
    known_families = stored(templates.join(levels, "family", "left"), "license-templates")
    held = F.size(F.array_intersect("pairs", F.coalesce("template", F.array().cast("array<string>"))))
    share_held = held / F.greatest(F.size(F.array_distinct("pairs")), F.lit(1))
    accepted = (F.col("template_share") >= CONFIRMED) & F.coalesce(F.col("probability") >= F.col("level"), F.lit(False))
    accepted = accepted & (~F.col("joined") | belongs(F.col("text"), F.col("template")))
    notices = (predicted(with_terms(lines)).where((F.col("family") != NONE) & (F.col("none") < 0.5))
               .join(F.broadcast(known_families), "family", "left").withColumn("template_share", share_held)
               .select("doc_id", "paragraph", "family", "probability", "template_share", accepted.alias("confirmed"), "text", "block", "joined"))
    whole = F.max(F.col("joined") & F.col("confirmed")).over(Window.partitionBy("block"))
    return notices.withColumn("whole", whole).where(F.col("joined") == F.col("whole")).select(
        "doc_id", "paragraph", F.when(F.col("confirmed"), F.col("family")).otherwise(UNKNOWN).alias("family"),
        "probability", "template_share", "confirmed", "text")


def license_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices in every document."""
    return find_licenses(read_table(spark, base_dir, "documents"))
