"""Find licence notices in documents, paragraph by paragraph.

A logistic regression over word pairs and triples names the licence family of
a paragraph or calls it unknown. It learns the unknown class, and the limit for
a known one, from all paragraphs. The most probable family counts of which the paragraph
also holds most of a template sentence.
"""

from __future__ import annotations

import json

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimlake.llm.tables import written

#: The Creative Commons licences that ask for attribution, by their short and long names.
ATTRIBUTION = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
               "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
#: The sentence by which the GNU licences are given, but for the licence's name.
GNU = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation"
#: Sentences by which each licence family is recognised.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0",
                   "you may not use this file except in compliance with the License",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
            "Licensed under the BSD License"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
            "Licensed under the ISC License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3", GNU.format("General Public License")],
    "LGPL": ["Licensed under the GNU Lesser General Public License", GNU.format("Lesser General Public License")],
    "AGPL": ["Licensed under the GNU Affero General Public License", GNU.format("Affero General Public License")],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License"],
    "CC0": ["Licensed under CC0 1.0", "This work is licensed under a Creative Commons Zero"],
    **{f"CC-{short}": [f"Licensed under CC {short} 4.0", f"This work is licensed under a Creative Commons {name}"] for short, name in ATTRIBUTION.items()},
}
for _name, _sentences in TEMPLATES.items():
    _sentences.append(f"SPDX-License-Identifier: {_name}")
TEMPLATES["All-Rights-Reserved"] = ["All rights reserved"]
#: How much all paragraphs of the documents weigh in training, where a template's copy weighs 1.
OTHERS = 4000
#: A paragraph ends at a line without letters or digits, and where a line ends with a sentence.
PARAGRAPH_END = r"\n[^\p{L}\p{N}\n]*\n|(?<=[.:;!?])[^\S\n]*\n"
SENTENCE_END = r"(?<=[.:;!?])\s+"


def grams(text: Column) -> Column:
    """Pairs and triples of a text's words, in lower case and without digits or signs."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}]+"), lambda w: w != "")

    def runs(w: Column) -> Column:
        pair = F.transform(F.sequence(F.lit(1), F.size(w) - 1), lambda i: F.concat_ws(" ", F.get(w, i - 1), F.get(w, i)))
        triple = F.transform(F.sequence(F.lit(2), F.size(w) - 1), lambda i: F.concat_ws(" ", F.get(w, i - 2), F.get(w, i - 1), F.get(w, i)))
        empty = F.array().cast("array<string>")
        return F.concat(F.when(F.size(w) > 1, pair).otherwise(empty), F.when(F.size(w) > 2, triple).otherwise(empty))

    return F.get(F.transform(F.array(words), runs), F.lit(0))


def parts(paragraph: Column) -> Column:
    """What is judged of a paragraph: array of (passage, whole).

    A paragraph of several lines gives its sentences, joined over the line
    ends, and also each line, since notices may stand one to a line without a
    full stop. Lines may be cut-off sentences, so they are not ``whole``.
    """
    def marked(passages: Column, whole: bool) -> Column:
        return F.transform(passages, lambda x: F.struct(x.alias("passage"), F.lit(whole).alias("whole")))

    return F.when(F.contains(paragraph, F.lit("\n")), F.concat(
        marked(F.split(paragraph, SENTENCE_END), True), marked(F.split(paragraph, "\n"), False))).otherwise(marked(F.array(paragraph), True))


def weigh(paragraphs: DataFrame, weight: float) -> DataFrame:
    """Every different set of word runs (``grams``), with the number of paragraphs that
    hold it as ``n``. All paragraphs together have the given ``weight``, however many they are."""
    sets = written(paragraphs.groupBy(F.array_sort("grams").alias("grams")).agg(F.count("*").alias("n")))
    return sets.withColumn("weight", F.col("n") * (weight / (sets.agg(F.sum("n")).first()[0] or 1)))


def _train(paragraphs: DataFrame, words: CountVectorizerModel) -> tuple[LogisticRegressionModel, float]:
    """The classifier, and the probability that all known families together must reach.

    Learns from the templates, whole and with words left out, and from all
    paragraphs without a whole template. The limit is what 999 of 1000 of these
    stay below, to four places.
    """
    notices = paragraphs.sparkSession.createDataFrame(
        [(float(n), t) for n, f in enumerate(TEMPLATES) for t in TEMPLATES[f]], "label double, notice string")
    worn = F.array_join(F.filter(F.split("notice", " "), lambda w: F.pmod(F.xxhash64(w, "copy"), F.lit(40)) >= F.col("copy")), " ")
    known = notices.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(19)))).select("label", grams(worn).alias("grams"), F.lit(1.0).alias("weight"))
    others = weigh(paragraphs.where("whole"), OTHERS).where(F.array_max(_compared()["likeness"]) < 1)
    examples = written(known.unionByName(others.select(F.lit(float(len(TEMPLATES))).alias("label"), "grams", "weight")))
    model = LogisticRegression(featuresCol="counts", weightCol="weight", maxIter=60, regParam=1e-3, elasticNetParam=0.5).fit(words.transform(examples))
    doubt = 1 - F.get(vector_to_array("probability"), F.lit(len(TEMPLATES)))
    limit = model.transform(words.transform(others)).agg(F.percentile(F.round(doubt, 4), 0.999, F.col("n"))).first()[0]
    return model, max(limit or 0.0, 0.5)


def _compared() -> Column:
    """Every template against the column ``grams``: array of (family, likeness),
    where likeness is the share of the template's word runs that are held.

    A template is compared both ways. It counts only if something is found that
    tells it from other families, and nothing that only a longer form of it has:
    the text of CC BY-ND holds all of CC BY, but isn't it.
    """
    runs = {f: [set(template_grams(t)) for t in sentences] for f, sentences in TEMPLATES.items()}
    rows = []
    for family, own in [(f, r) for f in runs for r in runs[f]]:
        extended = {f: [r for r in runs[f] if own < r] for f in runs if f != family}
        longer = set().union(*(r for found in extended.values() for r in found)) - own
        telling = own.difference(*(r for f, found in extended.items() if not found for r in runs[f]))
        rows.append({"family": family, "own": sorted(own), "telling": sorted(telling), "longer": sorted(longer)})
    templates = F.from_json(F.lit(json.dumps(rows)), "array<struct<family:string,own:array<string>,telling:array<string>,longer:array<string>>>")

    def compare(t: Column) -> Column:
        fits = F.arrays_overlap("grams", t["telling"]) & ~F.arrays_overlap("grams", t["longer"])
        held = F.size(F.array_intersect("grams", t["own"])) / F.size(t["own"])
        return F.struct(t["family"].alias("family"), F.when(fits, held).otherwise(0.0).alias("likeness"))

    return F.transform(templates, compare)


def template_grams(text: str) -> list[str]:
    """What ``grams`` gives for a template, worked out while the job is planned."""
    words = "".join(c if c.isalpha() else " " for c in text.lower()).split()
    return sorted({" ".join(words[i:i + n]) for n in (2, 3) for i in range(len(words) - n + 1)})


def scan_licenses(docs: DataFrame, least_likeness: float = 0.6) -> DataFrame:
    """The licences that each document names.

    Returns a row per document (doc_id, text): doc_id, licenses (families in
    order of name, without repeats; empty if none) and notices (array of the
    paragraph's number, family, probability and likeness to the family's
    nearest template), one for each family that a paragraph names. Lines that
    break a sentence belong to one paragraph. NULL and empty texts name none,
    and so do rows without doc_id.
    """
    lines = docs.where("doc_id is not null").select("doc_id", F.posexplode(F.split("text", PARAGRAPH_END)).alias("paragraph", "lines")).select(
        "doc_id", "paragraph", F.posexplode(parts(F.col("lines"))).alias("part", "of")).select(
        "doc_id", "paragraph", "part", "of.whole", grams(F.col("of.passage")).alias("grams"))
    vocabulary = sorted({g for f in TEMPLATES for t in TEMPLATES[f] for g in template_grams(t)})
    listed = F.array(*map(F.lit, vocabulary))
    lines = written(lines.withColumn("grams", F.array_intersect("grams", listed)))
    words = CountVectorizerModel.from_vocabulary(vocabulary, "grams", "counts", binary=True)
    model, limit = _train(lines, words)
    families, p = F.array(*map(F.lit, TEMPLATES)), vector_to_array("probability")
    known = model.transform(words.transform(lines.where(F.size("grams") > 0))).withColumn("p", p).where(1 - F.get("p", F.lit(len(TEMPLATES))) >= limit)
    confirmed = F.transform(F.filter(_compared(), lambda c: c["likeness"] >= least_likeness), lambda c: F.struct(
        F.get("p", F.array_position(families, c["family"]).cast("int") - 1).alias("probability"), c["likeness"].alias("likeness"), c["family"].alias("family")))
    found = known.select("doc_id", "paragraph", F.array_max(confirmed).alias("best")).where("best is not null")
    found = found.groupBy("doc_id", "paragraph", "best.family").agg(F.max(F.struct("best.likeness", "best.probability")).alias("best"))
    notice = F.struct("paragraph", "family", "best.probability", "best.likeness")
    found = written(found.groupBy("doc_id").agg(F.sort_array(F.collect_list(notice)).alias("notices")))
    none = F.array().cast(found.schema["notices"].dataType)
    return docs.select("doc_id").join(found, "doc_id", "left").select("doc_id", F.coalesce("notices", none).alias("notices")).select(
        "doc_id", F.sort_array(F.array_distinct("notices.family")).alias("licenses"), "notices")
