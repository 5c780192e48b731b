"""License phrases and notices found by diagonal voting over word pairs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playlog.llm.texts import ascii_lower

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Short phrases, each found where its words stand consecutively: (label, words).
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]

# Opening sentences of common notices, found even with some words changed: (label, words).
NOTICES = [
    ("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
     "associated documentation files the software to deal in the software without restriction"),
    ("apache-notice", "licensed under the apache license version 2 0 the license you may not use this file except in "
     "compliance with the license"),
    ("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
     "general public license as published by the free software foundation"),
    ("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted "
     "provided that the following conditions are met"),
    ("cc-notice", "this work is licensed under a creative commons attribution"),
]

MIN_SHARE = 0.7  # share of a notice's word pairs that must be present
SHIFT = 3  # words that may be inserted or lost before a match counts as another one


def template_pairs(spark: SparkSession) -> DataFrame:
    """One row per word pair of each template: (hash, template, label, at, pairs, exact, pair).

    An empty pair stands for the end of a document, so that documents without
    any match keep a row.
    """
    rows = [("", -1, None, 0, 1, True)]
    for number, (label, words) in enumerate([*PHRASES, *NOTICES]):
        w = words.split()
        rows += [(f"{a} {b}", number, label, i, len(w) - 1, number < len(PHRASES)) for i, (a, b) in enumerate(zip(w, w[1:]))]
    schema = "pair string, template int, label string, at int, pairs int, exact boolean"
    return spark.createDataFrame(rows, schema).withColumn("hash", F.xxhash64("pair"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License phrases and notices per document.

    (id, n_words, n_base, first_word, last_word, base_labels, labels, score,
    spans), one row per input row, in any order. `n_base` counts all places of
    the phrases and `first_word`, `last_word` are their smallest and largest
    starts. `spans` lists every match as (label, first, last) in words from 0.
    `score` is the largest share of a template that was found. Null and empty
    texts have no words; repeated rows are scanned each for itself.

    Every rolling word pair is hashed and joined to the templates' pairs, and
    each hit votes for its diagonal, the word where the template would begin.
    A phrase stands where one diagonal has a vote from each of its pairs. For a
    notice, votes on diagonals at most SHIFT apart are merged, and the merged
    span holds if enough different pairs of the notice are in it.
    """
    words = F.regexp_extract_all(ascii_lower(F.coalesce(F.col(text_col), F.lit(""))), F.lit(WORD), F.lit(0))
    split = docs.select(F.monotonically_increasing_id().alias("_row"), F.col(id_col).alias("_id"), words.alias("w"))
    pairs = F.zip_with("w", F.expr("slice(w, 2, greatest(size(w), 1))"), lambda a, b: F.concat_ws(" ", a, b))
    rolling = split.select("_row", "_id", F.posexplode(F.concat(pairs, F.array(F.lit("")))).alias("pos", "pair"))

    templates = F.broadcast(template_pairs(docs.sparkSession))  # a few hundred rows, fixed in this file
    hits = (
        rolling.withColumn("hash", F.xxhash64("pair"))
        .join(templates.withColumnRenamed("pair", "expected"), "hash")
        .where(F.col("pair") == F.col("expected"))
    )
    votes = hits.groupBy("_row", "_id", "template", "label", "pairs", "exact", (F.col("pos") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("seen"), F.max("pos").alias("last")
    )
    # Neighbouring diagonals: a run ends where the next diagonal is more than SHIFT words away.
    by_template = "partition by _row, template order by diagonal"
    runs = votes.withColumn(
        "new", F.expr(f"if(exact or diagonal - lag(diagonal) over ({by_template}) <= {SHIFT}, exact, true)")
    ).withColumn("run", F.expr(f"sum(int(new)) over ({by_template})"))
    spans = (
        runs.groupBy("_row", "_id", "template", "label", "pairs", "exact", "run")
        .agg(
            F.min("diagonal").alias("first"),
            F.max("last").alias("last"),
            F.size(F.array_distinct(F.flatten(F.collect_list("seen")))).alias("found"),
        )
        .withColumn("share", F.col("found") / F.col("pairs"))
        .where(F.when(F.col("exact"), F.col("found") == F.col("pairs")).otherwise(F.col("share") >= MIN_SHARE))
    )
    real, base = F.col("template") >= 0, F.col("exact") & (F.col("template") >= 0)
    start = F.greatest(F.col("first"), F.lit(0)).cast("long")

    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    return (
        spans.groupBy("_row", "_id")
        .agg(
            F.max(F.when(~real, F.col("first"))).cast("long").alias("n_words"),
            F.count(F.when(base, 1)).alias("n_base"),
            F.min(F.when(base, start)).alias("first_word"),
            F.max(F.when(base, start)).alias("last_word"),
            labels(base).alias("base_labels"),
            labels(real).alias("labels"),
            F.coalesce(F.max(F.when(real, F.col("share"))), F.lit(0.0)).alias("score"),
            F.sort_array(
                F.collect_list(F.when(real, F.struct("label", start.alias("first"), (F.col("last") + 1).cast("long").alias("last"))))
            ).alias("spans"),
        )
        .withColumnRenamed("_id", id_col)
        .drop("_row")
    )
