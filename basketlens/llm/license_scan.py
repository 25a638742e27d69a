"""Finding license notices in texts by diagonal voting over word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W


# Short phrases, found where all of their words stand consecutively.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Opening statements of well-known licenses and the notices that name them.
NOTICES = [
    ("mit", "released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated"
            " documentation files, to deal in the Software without restriction"),
    ("apache-2.0", "licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("gpl-3.0", "licensed under the GNU General Public License, version 3"),
    ("gpl-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public"
                " License as published by the Free Software Foundation, either version 3 of the License"),
    ("lgpl", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the"
            " following conditions are met"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by-4.0", "licensed under CC BY 4.0"),
    ("cc-by-sa-4.0", "licensed under CC BY-SA 4.0"),
    ("cc-by-nc-4.0", "licensed under CC BY-NC 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
]

# Pairs of these words are too frequent to tell anything.
COMMON = "a an and any are as at be by for in is it of on or that the this to under with you".split()

# What stands between words, which are runs of 0-9, a-z and any letters or signs beyond ASCII.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def license_spans(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", notices: list[tuple[str, str]] = NOTICES,
    coverage: float = 0.8, slack: int = 3,
) -> DataFrame:
    """Every place of a license phrase or notice, and each text once without a place.

    All word pairs of all texts are joined to the pairs' positions in the
    phrases and notices. A hit votes for its diagonal (position in the text less
    position in the notice). Diagonals at most ``slack`` words apart are merged,
    as words may have been added or left out. Each place is then verified:
    more than ``coverage`` of the notice's pairs must stand in it. A phrase counts
    only if all of its words stand consecutively. Pairs are compared by 64-bit
    hashes.

    Returns ``doc`` (the id), ``text_hash``, ``copies`` (rows with this id and
    text), ``n_words``, and for each place ``label``, ``base`` (true for
    phrases), ``first_word`` (from 0), ``last_word`` and ``covered`` (0 to 1);
    these five are null in the row that stands for the text itself. Null texts
    have no words.
    """
    texts = docs.select(F.col(id_col).alias("doc"), F.xxhash64(text_col).alias("text_hash"), _words(F.col(text_col)).alias("words"))
    # The leading null stands for the text itself.
    pairs = F.zip_with("words", F.slice("words", 2, F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.xxhash64(a, b))
    rolling = texts.withColumn("pairs", F.concat(F.array(F.lit(None).cast("long")), pairs)).select(
        "doc", "text_hash", F.size("words").alias("n_words"), F.posexplode_outer("pairs").alias("at", "pair")
    )
    # Bounded by the given notices, not by the data.
    index = F.broadcast(_index(docs.sparkSession, notices))
    hits = rolling.join(index, "pair", "left").where("at = 0 or notice is not null")
    votes = hits.groupBy("doc", "text_hash", "n_words", "notice", "label", "base", "n_pairs", (F.col("at") - 1 - F.col("pos")).alias("start")).agg(
        F.count("*").alias("votes"), F.min(F.col("at") - 1).alias("first"), F.max("at").alias("last")
    )
    text = W.partitionBy("doc", "text_hash")
    votes = votes.withColumn("copies", F.max(F.when(F.col("notice").isNull(), F.col("votes"))).over(text)).withColumn("votes", F.expr("votes div copies"))
    along = W.partitionBy("doc", "text_hash", "notice").orderBy("start")
    far = F.coalesce(F.col("start") - F.lag("start").over(along) > F.when(F.col("base"), 0).otherwise(slack), F.lit(True))
    spans = votes.withColumn("far", far.cast("int")).withColumn("run", F.sum("far").over(along)).groupBy(
        "doc", "text_hash", "copies", "n_words", "notice", "label", "base", "n_pairs", "run"
    ).agg(F.sum("votes").alias("votes"), F.min("first").alias("first_word"), F.max("last").alias("last_word"))
    covered = F.least(F.col("votes") / F.col("n_pairs"), F.lit(1.0))
    return spans.withColumn("covered", covered).where(
        F.col("notice").isNull()
        | F.when(F.col("base"), F.col("covered") == 1).otherwise(F.col("covered") > coverage)
    ).select("doc", "text_hash", "copies", "n_words", "label", "base", *(F.when(F.col("notice").isNotNull(), F.col(c)).alias(c) for c in ("first_word", "last_word", "covered")))


def license_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """One row for each row of ``docs``: ``id_col`` and what :func:`license_spans` finds in the text.

    ``n_words``; ``n_base``, the places of phrases; ``first_word`` and
    ``last_word``, their smallest and largest start (null without any);
    ``base_labels`` and ``labels`` (phrases only; phrases and notices), distinct,
    sorted and comma-joined; ``score``, the best coverage of a phrase or notice
    (0 without any).
    """
    found = license_spans(docs, id_col, text_col, **options).groupBy("doc", "text_hash", "copies", "n_words")
    joined = lambda only: F.array_join(F.array_sort(F.collect_set(F.when(only, F.col("label")))), ",")
    return (
        found.agg(
            F.count_if("base").alias("n_base"),
            F.min(F.when(F.col("base"), F.col("first_word"))).cast("long").alias("first_word"),
            F.max(F.when(F.col("base"), F.col("first_word"))).cast("long").alias("last_word"),
            joined(F.col("base")).alias("base_labels"), joined(F.lit(True)).alias("labels"),
            F.coalesce(F.max("covered"), F.lit(0.0)).alias("score"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))
        .select(F.col("doc").alias(id_col), F.col("n_words").cast("long").alias("n_words"), "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN), lambda x: x != "")


def _index(spark: SparkSession, notices: list[tuple[str, str]]) -> DataFrame:
    """Positions of the word pairs of all phrases and notices."""
    rows = [(i, label, base, text) for i, (label, text, base) in enumerate(
        [(label, text, True) for text, label in PHRASES.items()] + [(label, text, False) for label, text in notices]
    )]
    words = spark.createDataFrame(rows, "notice int, label string, base boolean, text string").withColumn(
        "words", _words(F.col("text"))
    )
    pairs = words.select("notice", "label", "base", "words", F.explode(F.sequence(F.lit(0), F.size("words") - 2)).alias("pos")).select(
        "notice", "label", "base", "pos", F.expr("words[pos]").alias("word1"), F.expr("words[pos + 1]").alias("word2")
    ).where(~(F.col("word1").isin(COMMON) & F.col("word2").isin(COMMON)))
    return pairs.select(
        "notice", "label", "base", "pos", F.xxhash64("word1", "word2").alias("pair"), F.count("*").over(W.partitionBy("notice")).alias("n_pairs")
    )
