"""Finding licence notices with a trained paragraph classifier.

Every line of a text is a paragraph, and so are neighbouring lines joined together,
because notices are often wrapped. A multinomial logistic regression over word
pairs tells which licence family it belongs to, or that it is none; most of its
weights are zero, so scoring a corpus is a join of its word pairs with a small
table of weights. A paragraph counts as a notice only if it also shares enough
word pairs with a template of the predicted family.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.llm.text import some_rows
from clickmart.sources.scratch import Scratch

# Opening or short notices of well-known licences, by family.
TEMPLATES = {
    "apache-2.0": ["Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the License); you may not use "
                   "this file except in compliance with the License."],
    "mit": ["Released under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files (the Software)."],
    "bsd": ["Released under the BSD 3-Clause License.",
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met."],
    "gpl": ["This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the "
            "terms of the GNU General Public License as published by the Free Software "
            "Foundation."],
    "lgpl": ["This library is free software; you can redistribute it and/or modify it under the "
             "terms of the GNU Lesser General Public License as published by the Free Software "
             "Foundation.",
             "This work is licensed under the GNU Lesser General Public License, version 3."],
    "agpl": ["This program is free software: you can redistribute it and/or modify it under the "
             "terms of the GNU Affero General Public License as published by the Free Software "
             "Foundation.",
             "This work is licensed under the GNU Affero General Public License, version 3."],
    "isc": ["Released under the ISC License.",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted.",
            "Permission to use, copy, modify, and distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice appears."],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, "
            "v. 2.0."],
    "cc-by": ["Licensed under CC BY 4.0.",
              "This work is licensed under a Creative Commons Attribution 4.0 International "
              "License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 "
                 "International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
                 "International License."],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0.",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-"
                    "ShareAlike 4.0 International License."],
    "proprietary": ["All rights reserved.", "Copyright. All rights reserved. No part of this work "
                    "may be reproduced without permission."],
}
# Names of licences in machine-readable notices, by family.
IDENTIFIERS = {"apache-2.0": "Apache-2.0", "mit": "MIT", "bsd": "BSD-3-Clause", "gpl": "GPL-3.0-or-later",
               "lgpl": "LGPL-3.0-or-later", "agpl": "AGPL-3.0-or-later", "isc": "ISC", "mpl": "MPL-2.0"}
UNKNOWN = "unknown"
VARIANTS = 40
BACKGROUND = 4_000
MIN_PROBABILITY = 0.5
MIN_SHARED = 0.5
MOST_LINES = 8  # of a wrapped notice; at 5 words a line, that holds the longest template


def marked_words(text: Column) -> Column:
    """Lower-cased words in their order, with marks for both ends."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.concat(F.array(F.lit("<")), words, F.array(F.lit(">")))


def word_pairs(text: Column) -> Column:
    """Different pairs of words in a row, lower-cased, with marks for both ends."""
    return pairs_of(marked_words(text))


def pairs_of(words: Column) -> Column:
    """Different pairs of neighbouring words."""
    return F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words) - 1),
        lambda a, b: F.concat(a, F.lit(" "), b)))


def paragraphs(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(row, id, paragraph, text) of each line that has text; paragraphs count from 0."""
    return (df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                      F.posexplode(F.split(F.col(text_col).cast("string"), "\n"))
                      .alias("paragraph", "text"))
            .filter(F.trim("text") != ""))


def joined_lines(df: DataFrame, id_col: str, text_col: str, known: list[str],
                 templates: list[list[str]]) -> DataFrame:
    """(row, id, paragraph, lines, pairs) of lines, alone and joined, that can be notices.

    ``pairs`` are those of the ``known`` word pairs that 1 to MOST_LINES lines hold
    from line ``paragraph`` on, those across line ends included. Lines without words
    part notices. Only what shares enough with one of the ``templates`` is kept.
    """
    lines = F.transform(F.split(F.col(text_col).cast("string"), "\n"), marked_words)
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                     lines.alias("words"))
    rows = rows.select("row", "id", F.transform("words", lambda w: F.struct(
        (F.size(w) == 2).alias("blank"), F.get(w, F.lit(1)).alias("first"),
        F.get(w, F.size(w) - 2).alias("last"),
        F.filter(pairs_of(w), lambda p: p.isin(known)).alias("pairs"))).alias("lines"))
    across = F.transform("lines", lambda x, i: F.concat(
        x["last"], F.lit(" "), F.get(F.col("lines"), i + 1)["first"]))
    rows = rows.select("row", "id", "lines", F.transform(
        across, lambda p: F.when(p.isin(known), F.array(p)).otherwise(
            F.array().cast("array<string>"))).alias("across"))

    def joined(i: Column, n: int) -> Column:
        part = F.slice("lines", i + 1, F.lit(n))
        pairs = F.flatten(F.transform(part, lambda x: x["pairs"]))
        if n > 1:
            pairs = F.array_distinct(F.concat(
                pairs, F.flatten(F.slice("across", i + 1, F.lit(n - 1)))))
        whole = (F.size(part) == n) & ~F.exists(part, lambda x: x["blank"])
        return F.struct(i.alias("paragraph"), F.lit(n).alias("lines"),
                        F.when(whole, pairs).alias("pairs"))
    shortest = math.ceil(MIN_SHARED * min(map(len, templates), default=1))

    def near_template(pairs: Column) -> Column:
        def enough(pairs: Column) -> Column:
            return reduce(Column.__or__, [
                F.size(F.array_intersect(pairs, F.array(*map(F.lit, t)))) >= MIN_SHARED * len(t)
                for t in templates], F.lit(False))
        # As an element of an array, the pairs are found once and not for each template.
        return F.exists(F.array(F.array_distinct(pairs)), lambda p: (F.size(p) >= shortest) & enough(p))
    # What a whole text doesn't share with any template, none of its lines do.
    everything = F.concat(F.flatten(F.transform("lines", lambda x: x["pairs"])), F.flatten("across"))
    windows = F.flatten(F.transform("lines", lambda x, i: F.filter(
        F.array(*[joined(i, n) for n in range(1, MOST_LINES + 1)]),
        lambda w: F.size(w["pairs"]) >= shortest)))
    # An outer explode, as a plain one makes Spark compute its input again for a filter.
    found = (rows.select("row", "id", F.explode_outer(F.when(near_template(everything), windows)).alias("w"))
             .filter(F.col("w").isNotNull()).select("row", "id", "w.*"))
    return found.filter(near_template(F.col("pairs")))


def without_overlaps(found: DataFrame) -> DataFrame:
    """Of notices that share a line, the one on a single line, or else the most complete."""
    order = F.struct((F.col("lines") > 1).alias("wrapped"), (-F.col("shared")).alias("missing"),
                     "lines", "paragraph", "family", "probability", "shared")
    texts = found.groupBy("row", "id").agg(F.array_sort(F.collect_list(order)).alias("all"))
    kept = F.aggregate("all", F.slice("all", 1, 0), lambda kept, x: F.when(
        F.exists(kept, lambda k: (k["paragraph"] < x["paragraph"] + x["lines"])
                 & (x["paragraph"] < k["paragraph"] + k["lines"])), kept)
        .otherwise(F.concat(kept, F.array(x))))
    return texts.select("row", "id", F.explode(kept).alias("n")).select("row", "id", "n.*")


def template_table(spark: SparkSession) -> DataFrame:
    """(family, text), a row per template."""
    notices = [(f, t) for f, texts in TEMPLATES.items() for t in texts]
    notices += [(f, f"SPDX-License-Identifier: {name}") for f, name in IDENTIFIERS.items()]
    return spark.createDataFrame(notices, "family string, text string")


def template_pairs(spark: SparkSession) -> list[str]:
    """The different word pairs of all templates."""
    return sorted(r[0] for r in template_table(spark).select(
        F.explode(word_pairs(F.col("text")))).distinct().collect())


def labelled_sample(df: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    background: int = BACKGROUND) -> DataFrame:
    """(family, pairs): variants of the templates, and paragraphs of the corpus as unknown.

    Variants lack some of a template's word pairs and stand among other text.
    ``background`` paragraphs, picked by a hash among those of about as many random
    texts, are the unknown class; some become identifiers of unheard-of licences.
    """
    spark = df.sparkSession
    notices = F.array(*map(F.lit, template_pairs(spark)))
    known_share = F.size(F.array_intersect(word_pairs(F.col("text")), notices))
    other = (paragraphs(some_rows(df, background), id_col, text_col)
             .filter(~F.lower("text").rlike("licen[sc]e|copyright|rights reserved")
                     & (known_share < 0.5 * F.size(word_pairs(F.col("text")))))  # parts of notices
             .select(F.xxhash64("text", "row").alias("place"), "text").orderBy("place")
             .limit(background))
    # Identifiers of licences that have no template.
    unheard = F.when(F.pmod("place", F.lit(16)) == 0, F.concat(
        F.lit("SPDX-License-Identifier: "), F.regexp_extract("text", r"\p{L}+", 0)))
    other = other.select(F.lit(UNKNOWN).alias("family"),
                         word_pairs(F.coalesce(unheard, "text")).alias("pairs"))
    known = (template_table(spark).crossJoin(spark.range(VARIANTS))
             .select("family", F.filter(word_pairs(F.col("text")), lambda p: F.pmod(
                 F.xxhash64(p, "id"), F.lit(10)) >= F.col("id") % 4).alias("pairs")))
    return known.unionByName(other)


class LicenseModel:
    """Weights of word pairs for each family; the last family is the unknown class."""

    def __init__(self, families: list[str], intercepts: list[float],
                 weights: dict[str, list[float]]):
        self.families, self.intercepts, self.weights = families, intercepts, weights


def train(sample: DataFrame, strength: float = 0.00002, prior: float = 0.005) -> LicenseModel:
    """Fit the classifier on a bounded sample.

    ``prior`` is the share of notices among a corpus's paragraphs. It sets how much
    evidence the unknown class gives way to, whatever the sample's own shares.
    """
    spark = sample.sparkSession
    sample = Scratch(spark, "licenses").store(sample)  # fitting reads it many times
    families = [*TEMPLATES, UNKNOWN]
    vocabulary = template_pairs(spark)
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    vectors = CountVectorizerModel.from_vocabulary(vocabulary, "pairs", "features")
    # The sample is bounded; many small tasks would only slow each step of the fit.
    rows = vectors.transform(sample.select(number.cast("double").alias("label"), "pairs").coalesce(1))
    counts = {int(r.label): r["count"] for r in rows.groupBy("label").count().collect()}
    fitted = LogisticRegression(family="multinomial", regParam=strength, elasticNetParam=0.5,
                                standardization=False, maxIter=200).fit(rows)
    matrix = fitted.coefficientMatrix.toArray()
    notices = sum(n for k, n in counts.items() if k < len(families) - 1)
    unknown = max(counts.get(len(families) - 1, 0), 1)
    shift = math.log((1 - prior) / prior) - math.log(unknown / max(notices, 1))
    intercepts = list(fitted.interceptVector.toArray())
    intercepts += [0.0] * (len(families) - len(intercepts))
    intercepts[-1] += shift
    weights = {pair: [float(x) for x in matrix[:, j]] + [0.0] * (len(families) - len(matrix))
               for j, pair in enumerate(vocabulary) if abs(matrix[:, j]).max() > 1e-6}
    return LicenseModel(families, [float(x) for x in intercepts], weights)


def find_licenses(df: DataFrame, model: LicenseModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """(id, paragraph, family, probability, shared) for each licence notice.

    ``paragraph`` is the number of its first line from 0, ``probability`` the calibrated chance
    of its family and ``shared`` the part of the closest template's word pairs that
    it has. Texts without a notice, NULL and empty ones give no row; repeated rows
    each give theirs; other columns are ignored.
    """
    spark = df.sparkSession
    n = len(model.families)
    weights = spark.createDataFrame(list(model.weights.items()), "pair string, w array<double>")
    used = F.array(*map(F.lit, model.weights)) if model.weights else F.array().cast("array<string>")
    templates = (template_table(spark)
                 .select("family", F.array_intersect(word_pairs(F.col("text")), used)
                         .alias("template")).filter(F.size("template") > 0))
    pairs = (joined_lines(df, id_col, text_col, list(model.weights),
                          [r.template for r in templates.collect()])
             .select("row", "id", "paragraph", "lines", F.explode("pairs").alias("pair")))
    scored = (pairs.join(F.broadcast(weights), "pair")  # at most the templates' word pairs
              .groupBy("row", "id", "paragraph", "lines")
              .agg(*[F.sum(F.get("w", F.lit(k))).alias(f"s{k}") for k in range(n)],
                   F.collect_list("pair").alias("pairs")))
    scores = F.array(*[F.col(f"s{k}") + F.lit(model.intercepts[k]) for k in range(n)])
    scored = scored.select("row", "id", "paragraph", "lines", "pairs", scores.alias("scores"))
    best = F.array_max("scores")
    total = F.aggregate("scores", F.lit(0.0), lambda s, x: s + F.exp(x - best))
    found = (scored.select("row", "id", "paragraph", "lines", "pairs", (1 / total).alias("probability"),
                           F.get(F.array(*map(F.lit, model.families)),
                                 (F.array_position("scores", best) - 1).cast("int"))
                           .alias("family"))
             .filter((F.col("family") != UNKNOWN) & (F.col("probability") >= MIN_PROBABILITY)))
    shared = F.size(F.array_intersect("pairs", "template")) / F.size("template")
    found = (found.join(F.broadcast(templates), "family")
             .groupBy("row", "id", "paragraph", "lines", "family", "probability")
             .agg(F.max(shared).alias("shared")).filter(F.col("shared") >= MIN_SHARED))
    return (without_overlaps(found)
            .select(F.col("id").alias(id_col), "paragraph", "family", "probability", "shared"))
