"""Licence notices in documents, classified line by line and across line breaks.

A multinomial logistic regression over sparse word n-grams tells licence
families apart.  It is fitted on variants of short standard notices, and on an
``unknown`` class of fragments of them and of ordinary paragraphs.  A family is
named only if its probability passes a limit taken from unknown paragraphs that
the fit has not seen, and if the paragraph holds most words of one of the
family's notices.

Every line is classified, whatever its words, and so are the words around every
line break, as notices are often wrapped.  Lines that speak of licences (see
``TELLING``) without a notice that could be named are kept as ``unknown``.

Null and empty texts have no paragraphs.  Rows that repeat an id each give
their notices.  Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, NGram
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Family and the wording of its usual notices.
NOTICES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0", "you may not use this file except in compliance with the License"),
    ("gpl-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0", "redistribute it and/or modify it under the terms of the GNU General Public License, either version 3"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("bsd", "Released under the BSD License."),
    ("mpl-2.0", "subject to the terms of the Mozilla Public License, v. 2.0."),
    ("cc-by", "Licensed under CC BY 4.0."),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0."),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0."),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("reserved", "All rights reserved."),
    ("reserved", "No part of this publication may be reproduced without prior written permission"),
]
#: Lines with one of these speak of a licence, even if its family is unknown.
TELLING = ["license", "licensed", "redistribution", "redistribute", "permission", "reserved", "copyright", "licence", "licenced",
           "creative commons", "cc by", "cc-by", "gpl", "lgpl", "agpl", "mozilla public"]
#: Words read on each side of a line break; no notice is longer.
REACH = 20
#: Lines after a break that a notice may run on over.
WRAPPED = 3
#: Documents, about, that give their ordinary paragraphs to the unknown class.
ORDINARY = 200
#: Share of a notice's words that a paragraph must hold.
CONFIRMED = 0.8
#: Share of unseen unknown paragraphs that the probability limit keeps out.
CALIBRATED = 0.99


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda x: x != "")


def _paragraphs(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "notice"))


def _passages(docs: DataFrame) -> DataFrame:
    """Each line's words, and the words around the break after it: ``before`` and ``after`` it, null for a line."""
    lines = docs.select("doc_id", F.split("text", "\n").alias("lines"))
    lines = lines.withColumn("words", F.transform("lines", _words))
    lines = lines.withColumn("heads", F.transform("words", lambda x: F.slice(x, 1, REACH)))
    followed = F.transform("words", lambda whole, i: F.struct(
        i.alias("paragraph"), F.get("lines", i).alias("line"), F.slice("lines", i + 2, F.lit(WRAPPED)).alias("rest"),
        whole.alias("whole"), F.slice(whole, F.greatest(F.size(whole) - REACH + 1, F.lit(1)), F.lit(REACH)).alias("before"),
        F.slice(F.flatten(F.slice("heads", i + 2, F.lit(WRAPPED))), 1, REACH).alias("after")))
    lines = lines.select("doc_id", F.explode(followed).alias("at")).select("doc_id", "at.*")
    alone = F.struct(F.col("line").alias("notice"), F.col("whole").alias("words"),
                     F.lit(None).cast("array<string>").alias("before"), F.lit(None).cast("array<string>").alias("after"))
    across = F.when((F.size("before") > 0) & (F.size("after") > 0), F.struct(
        F.concat_ws("\n", "line", "rest").alias("notice"), F.concat("before", "after").alias("words"), "before", "after"))
    passages = F.explode(F.array_compact(F.array(alone, across))).alias("passage")
    return lines.select("doc_id", "paragraph", passages).select("doc_id", "paragraph", "passage.*")


def _grams(rows: DataFrame) -> DataFrame:
    pairs = NGram(n=2, inputCol="words", outputCol="pairs").transform(rows)
    return pairs.withColumn("grams", F.concat("words", "pairs")).drop("pairs")


def _examples(notices: DataFrame, docs: DataFrame) -> DataFrame:
    """Labelled word lists: notices with up to two words missing, their fragments, ordinary paragraphs."""
    words = notices.withColumn("words", _words(F.col("notice"))).withColumn("n", F.size("words"))
    place = F.explode(F.sequence(F.lit(-1), F.col("n") - 1))
    dropped = (words.withColumn("i", place).withColumn("j", F.explode(F.array(F.lit(-1), F.col("i") + 3)))
               .select("family", F.filter("words", lambda x, at: (at != F.col("i")) & (at != F.col("j"))).alias("words")))
    pieces = words.withColumn("i", F.explode(F.sequence(F.lit(1), F.greatest(F.col("n") - 2, F.lit(1)))))
    fragments = pieces.select(F.lit("unknown").alias("family"), F.slice("words", F.col("i"), 2).alias("words"))
    total = docs.count()
    few = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, ORDINARY / max(total, 1))))
    plain = (_paragraphs(few).where(~_telling(F.col("notice")))
             .select(F.lit("unknown").alias("family"), _words(F.col("notice")).alias("words")))
    return dropped.union(fragments).union(plain)


def _telling(text: Column) -> Column:
    return text.rlike(r"(?i)\b(" + "|".join(TELLING) + r")\b")


def find_notices(docs: DataFrame) -> DataFrame:
    """Lines that hold a notice or speak of a licence: doc_id, paragraph (from 0), notice, family, probability, agreement.

    A notice wrapped over lines has a row of its own, with the line where it begins and its lines as ``notice``.
    """
    spark = docs.sparkSession
    notices = spark.createDataFrame(NOTICES, "family string, notice string")
    families = ["unknown", *dict(NOTICES)]
    number = F.array_position(F.array(*map(F.lit, families)), F.col("family")) - 1
    examples = _grams(_examples(notices, docs)).withColumn("label", number.cast("double")).cache()
    known = examples.where("family != 'unknown'").select(F.explode("grams").alias("g")).distinct().orderBy("g")
    vectors = CountVectorizerModel.from_vocabulary([r["g"] for r in known.collect()], "grams", "features")
    vectors.setBinary(True)
    unseen = F.pmod(F.xxhash64("words"), F.lit(4)) == 0
    seen = vectors.transform(examples.where(~(unseen & (F.col("family") == "unknown"))))
    model = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.5, maxIter=60).fit(seen)

    def classified(rows: DataFrame) -> DataFrame:
        rows = model.transform(vectors.transform(rows)).withColumn("odds", vector_to_array("probability"))
        rows = rows.withColumn("probability", F.array_max(F.slice("odds", 2, len(families) - 1)))
        place = F.array_position(F.col("odds"), F.col("probability")).cast("int")
        return rows.withColumn("family", F.element_at(F.array(*map(F.lit, families)), place))

    limit = (classified(examples.where(unseen & (F.col("family") == "unknown")).drop("family", "label"))
             .agg(F.percentile_approx("probability", CALIBRATED)).first()[0])
    examples.unpersist()
    likely = F.col("probability") >= min(limit or 0.5, 0.9)
    speaks = F.col("after").isNull() & _telling(F.col("notice"))
    found = classified(_grams(_passages(docs))).where(likely | speaks).withColumn("agreement", _agreement("words"))
    # Where one side of a break holds enough of the notice, that side's own rows name it.
    whole = F.col("after").isNull() | ((_agreement("before") < CONFIRMED) & (_agreement("after") < CONFIRMED))
    sure = likely & (F.col("agreement") >= CONFIRMED) & whole
    return found.where(sure | speaks).select(
        "doc_id", "paragraph", "notice", F.when(sure, F.col("family")).otherwise("unknown").alias("family"),
        "probability", "agreement")


def _agreement(words: str) -> Column:
    """Largest share of the words of a notice of the row's family that a list of words holds."""
    notices = {}
    for family, notice in NOTICES:
        notices.setdefault(family, []).append(F.array(*map(F.lit, _plain(notice))))
    lists = F.create_map(*(x for family, words_of in notices.items() for x in (F.lit(family), F.array(*words_of))))
    return F.array_max(F.transform(F.element_at(lists, F.col("family")),
                                   lambda notice: F.size(F.array_intersect(words, notice)) / F.size(notice)))


def _plain(notice: str) -> list[str]:
    """Distinct lower-case words of a notice."""
    return sorted(set("".join(c if c.isalnum() else " " for c in notice.lower()).split()))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return find_notices(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
