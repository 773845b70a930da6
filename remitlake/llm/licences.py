"""Licence scan by diagonal voting.

Words are runs of ASCII letters and digits and of all characters beyond ASCII;
A-Z count as a-z.  Every k-gram of a document's words is joined to the places
where the templates have it.  A hit votes for its diagonal, the difference of the
two places; a copied passage puts all its votes on one.  Diagonals close to each
other are merged, since a word added or left out moves the rest of a passage to
the next one.  A merged span counts once enough of the template's words are
verified to be in it, in short templates all of them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

SEPARATOR = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SHORT, LONG = 2, 5
MAX_SHIFT = 3
MIN_COVERAGE = 0.7

# Label and phrase: every place of these counts, exactly as written.
PHRASES = (
    ("mit", "mit license"),
    ("apache", "apache license"),
    ("gpl", "general public license"),
)

# Label and wording of common licence notices; a passage may differ in a few words.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc", "This work is licensed under a Creative Commons Attribution"),
)


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), SEPARATOR), lambda w: w != "")


def _grams(words: Column, size: int) -> Column:
    """Place and hash of each run of ``size`` words."""
    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (size - 1), F.lit(0))), lambda w, i: F.struct(
        i.alias("place"), F.xxhash64(F.lit(size), w, *[F.get(words, i + k) for k in range(1, size)]).alias("gram")))


def find_passages(docs: DataFrame, templates: Sequence[tuple[str, str]], max_shift: int = MAX_SHIFT,
                  min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """Passages of ``docs`` (``doc_key``, ``words``) that follow a template.

    Returns ``doc_key``, ``template`` (its place in ``templates``), ``label``,
    ``start`` (the word at which the template begins, from 0) and ``coverage``
    (the share of the template's words found).  Templates of fewer than five words
    have to be complete and are reported for every place.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(k, label, text) for k, (label, text) in enumerate(templates)],
                                  "template int, label string, text string").withColumn("words", _words(F.col("text")))
    length = F.size("words")
    known = known.select("template", "label", length.alias("length"), F.explode(
        F.when(length < LONG, _grams(F.col("words"), SHORT)).otherwise(_grams(F.col("words"), LONG))).alias("g"))
    known = known.select("template", "label", "length", F.col("g.place").alias("there"), "g.gram")

    every = docs.select("doc_key", F.explode(F.concat(_grams(F.col("words"), SHORT), _grams(F.col("words"), LONG))).alias("g"))
    # Templates come from the caller's memory, so their places are few enough for every task.
    hits = every.select("doc_key", F.col("g.place").alias("here"), "g.gram").join(F.broadcast(known), "gram")
    diagonals = hits.groupBy("doc_key", "template", "label", "length", (F.col("here") - F.col("there")).alias("start")).agg(
        F.collect_set("there").alias("found"))

    order = Window.partitionBy("doc_key", "template").orderBy("start")
    shift = F.when(F.col("length") < LONG, 0).otherwise(max_shift)
    apart = F.coalesce(F.col("start") - F.lag("start").over(order) > shift, F.lit(True)).cast("int")
    merged = diagonals.withColumn("apart", apart).withColumn("span", F.sum("apart").over(order)).groupBy(
        "doc_key", "template", "label", "length", "span").agg(
        F.max_by("start", F.size("found")).alias("start"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
    size = F.when(F.col("length") < LONG, SHORT).otherwise(LONG)
    covered = F.aggregate(F.transform("found", lambda p, i: F.least(size, F.coalesce(F.get("found", i + 1) - p, size))),
                          F.lit(0), lambda total, x: total + x)
    return (merged.withColumn("coverage", covered / F.col("length"))
            .where(F.col("coverage") >= F.when(F.col("length") < LONG, 1.0).otherwise(min_coverage))
            .select("doc_key", "template", "label", "start", "coverage"))


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty.  Returns ``doc_id``,
    ``n_words``, ``n_base`` (places of the phrases), ``first_word`` and
    ``last_word`` (their smallest and largest start, else null), ``base_labels``,
    ``labels`` (with those of notices; distinct, sorted, joined by commas) and
    ``score`` (the best coverage of any template, 0 without one).  Repeated rows
    give repeated results.
    """
    text = F.coalesce("text", F.lit(""))
    keyed = docs.select("doc_id", F.struct(F.coalesce("doc_id", F.lit(0)).alias("id"), F.xxhash64(text).alias("text")).alias("doc_key"),
                        _words(F.col("text")).alias("words"))
    passages = find_passages(keyed, [*PHRASES, *NOTICES])
    base = F.col("template") < len(PHRASES)

    def joined(label: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(label)), ",")

    found = passages.groupBy("doc_key").agg(
        F.count(F.when(base, 1)).alias("n_base"), F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"), joined(F.when(base, F.col("label"))).alias("base_labels"),
        joined(F.col("label")).alias("labels"), F.max("coverage").alias("score"))
    return keyed.select("doc_id", "doc_key", F.size("words").cast("long").alias("n_words")).join(found, "doc_key", "left").select(
        "doc_id", "n_words", F.coalesce("n_base", F.lit(0)).cast("long").alias("n_base"), "first_word", "last_word",
        F.coalesce("base_labels", F.lit("")).alias("base_labels"), F.coalesce("labels", F.lit("")).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))
