"""Licence scans: a trained paragraph classifier names the licence family, and a template comparison confirms it."""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sextant.llm.text import filled

#: Notices by which texts and files name their licence, by family.
NOTICES = {
    "agpl": ["This work is licensed under the GNU Affero General Public License, version 3",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License",
             "Licensed under the GNU Affero General Public License", "Released under the AGPL", "SPDX-License-Identifier: AGPL"],
    "apache": ["Licensed under the Apache License, Version 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
               "SPDX-License-Identifier: Apache"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license",
            "SPDX-License-Identifier: BSD"],
    "cc_by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License",
              "SPDX-License-Identifier: CC-BY-4.0"],
    "cc_by_nc": ["Licensed under CC BY-NC 4.0",
                 "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-NC-4.0"],
    "cc_by_nc_nd": ["Licensed under CC BY-NC-ND 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
                    "SPDX-License-Identifier: CC-BY-NC-ND-4.0"],
    "cc_by_nc_sa": ["Licensed under CC BY-NC-SA 4.0",
                    "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
                    "SPDX-License-Identifier: CC-BY-NC-SA-4.0"],
    "cc_by_nd": ["Licensed under CC BY-ND 4.0",
                 "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-ND-4.0"],
    "cc_by_sa": ["Licensed under CC BY-SA 4.0",
                 "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
                 "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Licensed under the GNU General Public License", "Released under the GPL", "SPDX-License-Identifier: GPL"],
    "lgpl": ["This work is licensed under the GNU Lesser General Public License, version 3",
             "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
             "Licensed under the GNU Lesser General Public License", "Released under the LGPL", "SPDX-License-Identifier: LGPL"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL"],
    "reserved": ["All rights reserved", "No part of this publication may be reproduced without permission"],
}
#: Verbs by which notices grant or reserve something; "not" before them turns a notice into its opposite.
GRANTS = r"(?i)\b(licensed|released|permitted|governed|subject|granted)\b"
#: Words of notices that are common in other texts too.
EVERYDAY = set("a all and any as at be by can code except file for form forms free in is it may no not of or part person program "
               "source style subject terms the this to under use version with without work you".split())
UNKNOWN = "unknown"
FAMILIES = [UNKNOWN, *NOTICES]


class LicenseModel(NamedTuple):
    terms: HashingTF
    classifier: LogisticRegressionModel
    least_probability: float


def notice_words(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")


def with_terms(paragraphs: DataFrame) -> DataFrame:
    """Add words, and terms: single words and pairs of neighbours."""
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b))
    return (paragraphs.withColumn("words", notice_words(F.col("paragraph")))
            .withColumn("terms", F.concat("words", F.filter(pairs, lambda p: p.contains(" ")))))


def notice_sets(family: str) -> list[list[str]]:
    """The different words of each of the family's notices."""
    return [sorted({w for w in "".join(c if c.isalnum() else " " for c in notice.lower()).split()}) for notice in NOTICES[family]]


def template_share(words: Column, family: str) -> Column:
    """The largest share of one of the family's notices whose words the paragraph has."""
    shares = [F.size(F.array_intersect(words, F.array(*map(F.lit, own)))) / len(own) for own in notice_sets(family)]
    return F.greatest(*shares) if len(shares) > 1 else shares[0]


def may_hold_notice(text: Column, confirm: float) -> Column:
    """Whether a text has a word without which no notice is confirmed: of each notice, one word more than may be missing."""
    marks = set()
    for own in (own for family in NOTICES for own in notice_sets(family)):
        rare = sorted(own, key=lambda w: (w in EVERYDAY, -len(w), w))
        marks.update(rare[:len(own) - ceil(confirm * len(own) - 1e-9) + 1])
    return F.lower(text).rlike(rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(sorted(marks))})(?![\p{{L}}\p{{N}}])")


def train_licenses(docs: DataFrame, sample_docs: int = 400, features: int = 1 << 13, variants: int = 24,
                   confirm: float = 0.8, near_lines: int = 8) -> LicenseModel:
    """Fit the classifier on varied notices and on lines of at most about sample_docs documents.

    Each notice is varied by leaving out words and by adding text around it. Notices
    with a "not" before their verb are examples without a licence, and so are the
    sampled lines, unless they and the near_lines lines around them hold a notice's
    words. A fifth of the rows is kept from fitting and calibrates the least
    probability: one that nearly no paragraph without a licence reaches.
    """
    spark = docs.sparkSession
    total = max(docs.count(), 1)
    share = F.pmod(F.xxhash64("doc_id", F.lit("licences")), F.lit(1_000_000)) / 1_000_000
    lines = docs.filter(share * total < sample_docs).select(F.split(filled(F.col("text")), "\n").alias("lines")).withColumn(
        "marked", F.transform("lines", lambda line: may_hold_notice(line, confirm)))
    around_line = lambda c, i: F.slice(c, F.greatest(i + 1 - near_lines, F.lit(1)), F.least(i, F.lit(near_lines)) + near_lines + 1)
    sample = lines.select(F.explode(F.transform("lines", lambda line, i: F.struct(line.alias("paragraph"), F.when(
        F.array_contains(around_line("marked", i), True), notice_words(F.array_join(around_line("lines", i), "\n"))).alias("near")))).alias("s"))
    held = F.greatest(*(template_share(F.col("s.near"), f) for f in NOTICES)) >= confirm
    plain = with_terms(sample.filter(F.col("s.near").isNull() | ~held).select("s.paragraph").limit(50 * sample_docs))
    notices = spark.createDataFrame([(FAMILIES.index(f), n) for f, texts in NOTICES.items() for n in texts], "label int, notice string")
    around = F.element_at(F.array(*map(F.lit, ["", "Copyright 2020 the authors. ", "Note: ", "Notice. "])), F.col("i") % 4 + 1)
    varied = notices.withColumn("i", F.explode(F.sequence(F.lit(0), F.lit(variants - 1)))).select("label", "notice", "i", F.concat(
        around, F.array_join(F.filter(F.split("notice", " "), lambda w, at: (F.col("i") < 4) | (F.pmod(
            F.xxhash64("i", at, w), F.lit(12)) > 0)), " ")).alias("paragraph"))
    denied = varied.filter(F.col("paragraph").rlike(GRANTS)).select(
        F.lit(0).alias("label"), F.regexp_replace("paragraph", GRANTS, "not $1").alias("paragraph"))
    varied = varied.select("label", "paragraph").unionByName(denied)
    terms = HashingTF(inputCol="terms", outputCol="features", numFeatures=features, binary=True)
    rows = terms.transform(with_terms(varied).select("label", "terms").unionByName(plain.select(F.lit(0).alias("label"), "terms")))
    rows = rows.withColumn("held", F.pmod(F.xxhash64("terms", F.lit(7)), F.lit(5)) == 0).coalesce(4).persist()
    try:
        model = LogisticRegression(family="multinomial", regParam=1e-4, elasticNetParam=0.5, maxIter=30).fit(rows.filter("not held"))
        wrong = model.transform(rows.filter("held and label = 0")).select(
            F.array_max(F.slice(vector_to_array("probability"), 2, len(FAMILIES))).alias("p")).agg(F.percentile_approx("p", 0.999)).first()[0]
    finally:
        rows.unpersist()
    return LicenseModel(terms, model, max(0.5, wrong or 0.0))


def passages(docs: DataFrame, confirm: float, most_lines: int, most_chars: int) -> DataFrame:
    """Stretches of lines that may hold a notice: doc_id, key (a hash of the text), at (the first line), n_lines and paragraph.

    A stretch grows line by line until it has most_chars characters or most_lines lines.
    """
    marked = docs.select("doc_id", F.xxhash64("text").alias("key"), filled(F.col("text")).alias("text")).filter(
        may_hold_notice(F.col("text"), confirm)).select("doc_id", "key", F.split("text", "\n").alias("lines")).withColumn(
        "marked", F.transform("lines", lambda line: may_hold_notice(line, confirm)))
    near = F.filter(F.transform("lines", lambda line, i: F.when(
        F.array_contains(F.slice("marked", i + 1, most_lines), True) & (line != ""),
        F.struct(i.alias("at"), F.slice("lines", i + 1, most_lines).alias("ahead"), F.slice("marked", i + 1, most_lines).alias("marks")))),
        lambda s: s.isNotNull())
    joined = lambda n: F.array_join(F.slice("ahead", F.lit(1), n), "\n")
    return (marked.select("doc_id", "key", F.explode(near).alias("s")).select("doc_id", "key", "s.*")
            .withColumn("n_lines", F.explode(F.sequence(F.array_position("marks", True).cast("int"), F.size("ahead"))))
            .filter((F.element_at("ahead", F.col("n_lines")) != "") & (F.length(joined(F.col("n_lines") - 1)) < most_chars))
            .select("doc_id", "key", "at", "n_lines", joined(F.col("n_lines")).alias("paragraph")))


def apart(found: Column) -> Column:
    """Of finds in order, those that share no line with one taken before."""
    def add(taken: Column, s: Column) -> Column:
        shared = F.exists(taken, lambda t: (s["at"] < t["at"] + t["n_lines"]) & (t["at"] < s["at"] + s["n_lines"]))
        return F.when(shared, taken).otherwise(F.array_append(taken, s))

    none = F.array().cast("array<struct<missing:double,n_lines:int,at:int,family:string,probability:double>>")
    return F.aggregate(found, none, add)


def find_licenses(docs: DataFrame, model: LicenseModel, confirm: float = 0.8, most_lines: int = 40, most_chars: int = 300) -> DataFrame:
    """Find licence notices in every document, each in one line or wrapped over several.

    Returns one row per input row: doc_id and notices, an array of (paragraph: the
    number from 0 of the notice's first line, family, probability), empty if there
    are none. Lines count if the classifier's best family reaches the calibrated
    probability and the words of one of that family's notices are in them, up to a
    share of `confirm`. Of finds that share lines, the one with most of its notice's
    words counts, then the one with the fewest lines. The longest notice has 23
    words and 128 characters, so the defaults leave room for one word a line with
    comment marks. Only lines near a word that notices can't do without are
    classified; no other line could be confirmed.

    Null and empty texts have no notices. Rows that repeat a doc_id, or have none,
    get the notices of their own text. Other columns are ignored; an empty table gives an
    empty result.
    """
    scored = model.classifier.transform(model.terms.transform(with_terms(passages(docs, confirm, most_lines, most_chars)))).select(
        "doc_id", "key", "at", "n_lines", "words", F.col("prediction").cast("int").alias("family_no"),
        F.array_max(vector_to_array("probability")).alias("probability"))
    share = F.lit(0.0)
    for i, family in enumerate(FAMILIES[1:], 1):
        share = F.when(F.col("family_no") == i, template_share(F.col("words"), family)).otherwise(share)
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.col("family_no") + 1)
    found = (scored.filter((F.col("family_no") > 0) & (F.col("probability") >= model.least_probability))
             .withColumn("missing", 1 - share).filter(F.col("missing") <= 1 - confirm + 1e-9)
             .groupBy(F.col("doc_id").alias("in_doc"), "key").agg(F.sort_array(F.collect_set(F.struct(
                 "missing", "n_lines", "at", family.alias("family"), "probability"))).alias("found"))
             .select("in_doc", "key", F.sort_array(F.transform(apart(F.col("found")), lambda s: F.struct(
                 s["at"].alias("paragraph"), s["family"].alias("family"), s["probability"].alias("probability")))).alias("notices")))
    none = F.array().cast("array<struct<paragraph:int,family:string,probability:double>>")
    return (docs.select("doc_id", F.xxhash64("text").alias("text_key"))
            .join(found, F.col("doc_id").eqNullSafe(F.col("in_doc")) & (F.col("text_key") == F.col("key")), "left")
            .select("doc_id", F.coalesce("notices", none).alias("notices")))
