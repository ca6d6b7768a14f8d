"""Licence notices in documents, found by a trained paragraph classifier and confirmed by templates.

A sparse logistic regression over word n-grams tells the licence family of a paragraph, that
its licence is an unknown one, or that it has none. It learns from notice templates with
words left out, and as paragraphs without a notice from sentences that mention licences
otherwise and from a bounded sample of the corpus. A second part of that sample
sets the probability from which a family is believed. A believed paragraph must also
hold most words of one of the family's templates, its name among them. One that only reads
like a notice is reported as unknown. A paragraph is a line, or the words
around the end of a line where text runs on, since notices are often wrapped. Spark
expressions and Spark ML only.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gustline.llm.tables import written

NONE, UNKNOWN = "none", "unknown"
#: Usual notices of licence families, in lower case without punctuation.
TEMPLATES = {
    "apache-2.0": ["licensed under the apache license version 2.0", "apache license version 2.0", "spdx license identifier apache 2.0",
                   "you may not use this file except in compliance with the license you may obtain a copy of the license at"],
    "bsd": ["redistribution and use in source and binary forms with or without modification are permitted", "released under the bsd license", "bsd license", "spdx license identifier bsd"],
    "cc-by": ["this work is licensed under a creative commons attribution 4.0 international license", "licensed under cc by 4.0", "spdx license identifier cc by"],
    "cc-by-nc": ["this work is licensed under a creative commons attribution noncommercial 4.0 international license", "licensed under cc by nc 4.0", "spdx license identifier cc by nc"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution sharealike 4.0 international license", "licensed under cc by sa 4.0", "spdx license identifier cc by sa"],
    "gpl": ["this work is licensed under the gnu general public license version 3", "gnu general public license", "spdx license identifier gpl",
            "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation"],
    "isc": ["licensed under the isc license", "isc license", "spdx license identifier isc",
            "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["licensed under the gnu lesser general public license", "gnu lesser general public license", "spdx license identifier lgpl"],
    "mit": ["released under the mit license", "mit license", "spdx license identifier mit",
            "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0", "mozilla public license version 2.0", "spdx license identifier mpl 2.0"],
}
#: Notices with the name left out, as those of licences without a template read.
NAMELESS = ["licensed under the license", "released under the terms of the license", "distributed under the license version", "this software is available under the license", "spdx license identifier"]
#: The same, as a pattern of the words of a paragraph.
NOTICE = r"(?:^| )(?:(?:licensed|released|distributed|published|available|provided) under (?:[^ ]+ ){1,8}?license(?: version| v?[0-9]|$| or| and| see)|spdx license identifier [^ ]+)|^(?:[^ ]+ ){1,4}license(?: version)?(?: [0-9.]+)?$"
#: Sentences that mention licences and permissions without being notices.
MENTIONS = ["her driving license was in the bag", "the film was released under a new license of the state", "he lost his license to practise", "the license fee was raised last year",
            "a license is needed to sell food here", "they asked for permission to use the hall", "permission was granted by the city", "the pilot renewed the license", "without a license you may not fish",
            "the bar was under new management and had no license", "the office issues a license to any person who applies", "the terms of the contract were public"]
#: Words of notices that don't name a licence. Short templates must be matched in all others.
UNNAMED = set(" ".join(NAMELESS).split()) | {"a", "work", "international", "public", "v"}
LEAST_WORDS = 12
#: Words of a line that can be a heading, such as "MIT License".
HEADING = 8
#: Words of the longest template, and lines after its first over which a notice may be wrapped.
LONGEST, WRAPPED = max(len(t.split()) for ts in TEMPLATES.values() for t in ts), 8
#: Words of templates that stand in any text.
_COMMON = {"a", "and", "any", "as", "by", "can", "for", "in", "is", "it", "may", "not", "of", "or", "the", "this", "to", "under", "use", "with", "without", "work", "you"}


def words_of(text: Column) -> Column:
    """Words in lower case, in one spelling of licence."""
    return F.regexp_extract_all(F.regexp_replace(F.lower(text), "licenc", "licens"), F.lit(r"[\p{L}\p{N}]+(?:\.\p{N}+)*"), F.lit(0))


def _grams(words: Column) -> Column:
    """Words and pairs of adjacent words."""
    pairs = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, pairs)


def _vocabulary() -> list[str]:
    split = [t.split() for notices in [*TEMPLATES.values(), NAMELESS, MENTIONS] for t in notices]
    return sorted({w for t in split for w in t} | {" ".join(p) for t in split for p in zip(t, t[1:])})


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


@dataclass(frozen=True)
class LicenseModel:
    """`weights`: for each known n-gram what it adds to the score of each of `families`; `floor`: the least believed probability."""

    families: list[str]
    weights: dict[str, list[float]]
    bias: list[float]
    floor: float

    def probabilities(self, hits: Column) -> Column:
        """Probability of each family, in order, for the known n-grams of a paragraph."""
        number = lambda xs: F.array(*map(F.lit, xs))
        table = F.map_from_arrays(_strings([*self.weights]), F.array(*map(number, self.weights.values())))
        scores = F.aggregate(hits, number(self.bias), lambda s, h: F.zip_with(s, table[h], lambda x, w: x + w), lambda s: F.transform(s, F.exp))
        return F.transform(F.array(scores), lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda s, y: s + y)))[0]


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`key`, `number` and `hits`, the known n-grams, of paragraphs that have any."""
    lines = docs.select(F.col(id_col).alias("key"), F.posexplode(F.split(text_col, "\n", -1)).alias("number", "text"))
    return (lines.withColumn("words", words_of(F.col("text"))).withColumn("hits", F.array_intersect(_grams(F.col("words")), _strings(_vocabulary()))))


def _telling_words(min_match: float) -> str:
    """Pattern of words of which every text with `min_match` of a template's words has one."""
    telling = set()
    for words in (set(t.split()) for notices in [*TEMPLATES.values(), NAMELESS] for t in notices):
        missing = int(len(words) * (1 - min_match) + 1e-9)  # so many may be missing, so one more can't all be
        telling |= set(sorted(words, key=lambda w: (not w.startswith("licens"), w in _COMMON, -len(w), w))[:missing + 1])
    return r"(?iu)(?<![\p{L}\p{N}])(?:licenc|" + "|".join(re.escape(w) for w in sorted(telling)) + ")"


def _wrapped_paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """`_paragraphs` by line, and with `joined` the end of each line together with the text that runs on after it.

    A notice that starts in a line and ends in a later one lies within the last words of
    the one and the first words after it. A line without words ends the text.
    """
    lines = docs.select(F.col(id_col).alias("key"), F.split(text_col, "\n", -1).alias("lines")).select("key", "lines", F.posexplode("lines").alias("number", "text"))
    after = F.split(F.array_join(F.slice("lines", F.col("number") + 2, F.lit(WRAPPED)), "\n"), r"(?:^|\n)[^\p{L}\p{N}\n]*(?:\n|$)", 2)[0]
    lines = lines.select("key", "number", words_of(F.col("text")).alias("own"), F.slice(words_of(after), 1, LONGEST).alias("after"))
    last = F.slice("own", F.greatest(F.size("own") - LONGEST + 1, F.lit(1)), F.lit(LONGEST))
    both = F.when((F.size("own") > 0) & (F.size("after") > 0), F.concat(last, "after"))
    units = lines.select("key", "number", F.posexplode(F.array("own", both)).alias("nth", "words")).where("size(words) > 0")
    return units.select("key", "number", (F.col("nth") == 1).alias("joined"), "words", F.array_intersect(_grams(F.col("words")), _strings(_vocabulary())).alias("hits"))


def train(docs: DataFrame, sample_rows: int = 4000, text_col: str = "text", id_col: str = "doc_id") -> LicenseModel:
    """Fit on the templates and mentions, each with every eighth word left out in turn, and on paragraphs of about `sample_rows` documents."""
    spark, families = docs.sparkSession, [NONE, UNKNOWN, *sorted(TEMPLATES)]
    notices = F.array(*(F.struct(F.lit(float(families.index(f))).alias("label"), _strings(t.split()).alias("words")) for f, ts in [*TEMPLATES.items(), (UNKNOWN, NAMELESS), (NONE, MENTIONS)] for t in ts))
    positive = (spark.range(9).select("id", F.inline(notices)).withColumn("words", F.expr("filter(words, (w, i) -> i % 8 != id)"))
                .select("label", F.array_intersect(_grams(F.col("words")), _strings(_vocabulary())).alias("hits")))
    share = min(1.0, sample_rows / max(1, docs.count()))
    sample = _paragraphs(docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_000)) < int(share * 1_000_000) + 1), id_col, text_col)
    # notices in the sample are no examples of plain text
    sample = sample.where(~F.arrays_overlap("words", _strings(["license", "licensed", "permission", "redistribution", "redistribute"])))
    sample = sample.select(F.lit(0.0).alias("label"), "hits", (F.pmod(F.xxhash64("key", "number"), F.lit(2)) == 0).alias("held"))
    hashing = HashingTF(numFeatures=1 << 14, binary=True, inputCol="hits", outputCol="features")
    examples = positive.unionByName(sample.where("not held").drop("held")).unionByName(spark.range(1).select(F.lit(0.0).alias("label"), F.array().cast("array<string>").alias("hits")))
    weighted = examples.withColumn("weight", F.when(F.arrays_overlap("hits", _strings(["license", "permission"])), 20.0).otherwise(F.when(F.col("label") > 0, 20.0).otherwise(1.0)))
    fitted = LogisticRegression(family="multinomial", regParam=0.001, maxIter=60, weightCol="weight").fit(hashing.transform(written(weighted.coalesce(4), "license_examples")))
    matrix, bias = fitted.coefficientMatrix.toArray(), fitted.interceptVector.toArray()
    model = LicenseModel(families, {g: [float(x) for x in matrix[:, hashing.indexOf(g)]] for g in _vocabulary()}, [float(x) for x in bias], 0.5)
    doubt = sample.where("held and size(hits) > 0").select((1 - model.probabilities(F.col("hits"))[0]).alias("p")).agg(F.percentile_approx("p", 0.999, 10_000)).first()[0]
    return LicenseModel(model.families, model.weights, model.bias, min(0.9, max(0.5, doubt or 0.0)))


def scan_licenses(docs: DataFrame, model: LicenseModel | None = None, min_match: float = 0.75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: `id_col`, `licenses` (distinct families, sorted) and `notices`.

    `notices` lists the number of the line (from 0) in which the paragraph starts, family,
    probability and `match`, the share of a template's words that the paragraph holds, at
    least `min_match`. What reads like a notice but matches no family's template is `unknown`,
    without a match. A notice may be wrapped over several lines. Null and empty texts have
    none. Ids are taken as unique: rows that share one are reported as one document.
    """
    model = model or train(docs, text_col=text_col, id_col=id_col)
    likely = docs.where(F.col(text_col).rlike(_telling_words(min_match)))
    found = _wrapped_paragraphs(likely, id_col, text_col).where("size(hits) > 0").withColumn("p", model.probabilities(F.col("hits")))
    found = found.withColumn("families", F.slice("p", 2, len(model.families) - 1))
    found = found.withColumn("best", F.array_max("families")).withColumn("family", F.element_at(_strings(model.families[1:]), F.array_position("families", F.col("best")).cast("int")))
    # of each template: its words, those that must all be there, and the longest paragraph in which it can be a heading
    longest = lambda words: HEADING if len(words) < 6 and "under" not in words else 1 << 30
    parts = lambda t: F.struct(F.lit(longest(t.split())).alias("longest"), _strings(sorted(words := set(t.split()))).alias("words"), _strings(sorted(words - UNNAMED) if len(words) < LEAST_WORDS else []).cast("array<string>").alias("names"))
    templates = F.map_from_arrays(_strings([*TEMPLATES]), F.array(*(F.array(*map(parts, ts)) for ts in TEMPLATES.values())))
    named = F.filter(templates[F.col("family")], lambda t: (F.size("words") <= t["longest"]) & (F.size(F.array_except(t["names"], "words")) == 0))
    match = F.array_max(F.transform(named, lambda t: F.size(F.array_intersect(t["words"], "words")) / F.size(t["words"])))
    likely = found.where(1 - F.col("p")[0] >= model.floor).withColumn("match", match)
    sure, notice = F.coalesce(F.col("match") >= min_match, F.lit(False)), F.array_join("words", " ").rlike(NOTICE)
    notices = (likely.where(sure | notice).select("key", F.struct(
        "number", F.when(sure, F.col("family")).otherwise(UNKNOWN).alias("family"), F.col("best").alias("probability"), F.when(sure, F.col("match")).alias("match"), "joined").alias("notice")))
    rows = docs.select(F.col(id_col).alias("key"), F.lit(None).cast(notices.schema["notice"].dataType).alias("notice")).unionByName(notices)
    found = rows.groupBy("key").agg(F.sort_array(F.collect_list("notice")).alias("all"))
    # joined lines are no notice of their own beside a line, or earlier joined lines, that hold the same one
    same = lambda n, m: (m["family"] == n["family"]) & (F.abs(m["number"] - n["number"]) <= 1) & (~m["joined"] | (m["number"] < n["number"]))
    other = lambda n, m: (n["family"] == UNKNOWN) & (m["family"] != UNKNOWN) & (F.abs(m["number"] - n["number"]) <= 1)
    single = F.filter("all", lambda n: (~n["joined"] | ~F.exists("all", lambda m: same(n, m))) & ~F.exists("all", lambda m: other(n, m)))
    return found.select("key", F.transform(single, lambda n: n.dropFields("joined")).alias("notices")).select(
        F.col("key").alias(id_col), F.array_sort(F.array_distinct(F.col("notices.family"))).alias("licenses"), "notices")
