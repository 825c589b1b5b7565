"""Find license notices in texts by diagonal voting against notice templates.

Every window of ``GRAM`` words of a text is hashed and joined with the windows of the templates. A
copied notice makes matches whose distance between text and template position stays the same: they
lie on one diagonal. Votes are counted by diagonal, and neighbouring diagonals are merged, since an
inserted or dropped word moves the rest of a notice by one. A span counts when its windows, compared
word by word, cover enough of the template. Well-known phrases are looked up as well, so that a bare
mention is found without a notice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagledger.llm.common import words

GRAM = 4
DRIFT = 3  # diagonals at most so far apart belong to one notice
LEAST_SHARE = 0.6  # of a template's windows

# Phrases that name a license, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Usual license notices: label and text.
NOTICES = [
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file "
     "except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("cc-by-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc-4.0", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 "
     "International License"),
    ("cc-by-sa-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
     "(at your option) any later version"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
     "hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
     "associated documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]


def _gram(at: Column, of: str) -> list[Column]:
    return [F.get(F.col(of), at + i) for i in range(GRAM)]


def template_windows(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """(template, label, windows, place, gram, gram_hash) for every window of every notice."""
    rows = spark.createDataFrame(
        [(i, label, text) for i, (label, text) in enumerate(notices)], "template int, label string, text string")
    split = rows.select("template", "label", words(F.col("text")).alias("words"))
    placed = split.where(F.size("words") >= GRAM).select(
        "*", (F.size("words") - GRAM + 1).alias("windows"),
        F.explode(F.sequence(F.lit(0), F.size("words") - GRAM)).alias("place"))
    gram = _gram(F.col("place"), "words")
    return placed.select("template", "label", "windows", "place", F.array(*gram).alias("gram"),
                         F.xxhash64(*gram).alias("gram_hash"))


def notice_spans(texts: DataFrame, templates: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """(id, mark, label, template, first_word, last_word, share) of each notice found in ``texts``.

    ``texts`` has id, mark and text. ``share`` is the part of the template's windows that the span
    holds. Rows that repeat id and text give the same spans once.
    """
    split = texts.select("id", "mark", words(F.col("text")).alias("words"))
    starts = F.when(F.size("words") >= GRAM, F.sequence(F.lit(0), F.size("words") - GRAM))
    places = split.select("*", F.explode(starts).alias("at"))
    hashed = places.select("*", F.xxhash64(*_gram(F.col("at"), "words")).alias("gram_hash"))
    # The templates are a fixed list of a few hundred windows.
    # The coalesce keeps the comparison of words out of the join's key: only equal hashes need it.
    equal = F.coalesce(F.array(*_gram(F.col("at"), "words")) == F.col("gram"), F.lit(False))
    hits = hashed.join(F.broadcast(templates), "gram_hash").where(equal).select("id", "mark", "template", "label", "windows", "at", "place")
    key = ["id", "mark", "template", "label", "windows"]
    diagonals = hits.groupBy(*key, (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.collect_set("place").alias("places"))
    order = Window.partitionBy("id", "mark", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > DRIFT, F.lit(True))
    notices = diagonals.withColumn("apart", apart.cast("int")).withColumn(
        "notice", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    # A diagonal has each place of a template once at most, so these arrays are as short as it is.
    spans = notices.groupBy(*key, "notice").agg(
        F.min("first").alias("first_word"), (F.max("last") + GRAM - 1).alias("last_word"),
        F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("held"))
    share = F.col("held") / F.col("windows")
    return spans.select("id", "mark", "label", "template", "first_word", "last_word", share.alias("share")).where(
        F.col("share") >= least_share)


def _stands(parts: list[str], of: str) -> Callable[[Column], Column]:
    def here(at: Column) -> Column:
        same = [F.get(F.col(of), at + k) == part for k, part in enumerate(parts)]
        return F.coalesce(reduce(and_, same), F.lit(False))

    return here


def _labelled(label: str) -> Callable[[Column], Column]:
    return lambda at: F.struct(at.alias("at"), F.lit(label).alias("label"))


def phrase_places(of: str) -> Column:
    """Array of (at, label) for every place in the array column ``of`` where a phrase's words stand."""
    none = F.array().cast("array<struct<at:int,label:string>>")
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        starts = F.filter(F.sequence(F.lit(0), F.size(of) - 1), _stands(parts, of))
        # Most texts lack the words, which is quicker to see than where they stand.
        present = F.array_contains(of, parts[0]) & F.array_contains(of, parts[-1])
        found.append(F.when(present, F.transform(starts, _labelled(label))).otherwise(none))
    return F.concat(*found)


def scan_licenses(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", least_share: float = LEAST_SHARE
) -> DataFrame:
    """One row per document: doc_id, n_words, phrases, labels and score.

    ``phrases`` lists (at, label) of every phrase; ``labels`` are the distinct labels of phrases and
    notices, sorted. ``score`` is the largest share of a notice found, or 1 where a phrase names the
    license. NULL and empty texts have no words, no labels and score 0.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("mark"), F.col(text_col).alias("text"))
    spans = notice_spans(texts, template_windows(documents.sparkSession), least_share)
    found = spans.groupBy(F.col("id").alias("of"), F.col("mark").alias("of_mark")).agg(
        F.collect_set("label").alias("notices"), F.max("share").alias("share"))
    rows = texts.select("id", "mark", words(F.col("text")).alias("words")).select(
        "id", "mark", F.size("words").alias("n_words"), phrase_places("words").alias("phrases"))
    none = F.array().cast("array<string>")
    labels = F.array_sort(F.array_union(F.col("phrases.label"), F.coalesce("notices", none)))
    score = F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0)))
    return rows.join(found, rows["id"].eqNullSafe(found["of"]) & (rows["mark"] == found["of_mark"]), "left").select(
        F.col("id").alias("doc_id"), F.col("n_words").cast("long").alias("n_words"), "phrases",
        labels.alias("labels"), score.alias("score"))
