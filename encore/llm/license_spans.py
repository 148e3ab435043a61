"""License notices in documents, found by voting along diagonals.

Every run of k words of every document is joined to the places where the license templates have it. Matches
of one copy share the same offset between document and template, a diagonal. Votes are collected for each
diagonal, and neighbouring diagonals are merged, as words added, repeated or left out move the rest of a copy to another one.
A span counts if it has enough of its template.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.sieve import build_sieve, may_occur
from encore.llm.staging import prepare_workers, stage
from encore.llm.words import ALPHANUMERIC, shingles, split_words, text_slices

GRAM_WORDS = 4
#: Diagonals of one copy differ by at most so many words, and by at most half a template.
MAX_DRIFT = 24
MIN_COVERAGE = 0.6

#: Phrases that name a license by themselves, wherever all their words stand together.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Notices that may be reworded in places; each is its own label.
NOTICES = {
    "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons "
    "to whom the Software is furnished to do so, subject to the following conditions",
    "apache-notice": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "bsd-text": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "gpl-notice": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "cc-notice": "This work is licensed under a Creative Commons Attribution",
    "all-rights-reserved": "All rights reserved. No part of this publication may be reproduced",
}


def template_places(phrases: Mapping[str, str] = PHRASES, notices: Mapping[str, str] = NOTICES) -> list[tuple]:
    """Rows of template number, label, whether it is a phrase, its number of k-grams, k, k-gram hash and place."""
    rows = []
    templates = [(label, True, text) for text, label in phrases.items()] + [(label, False, text) for label, text in notices.items()]
    for t, (label, phrase, text) in enumerate(templates):
        data = np.frombuffer(text.encode(), np.uint8)
        words = split_words(data, np.array([0, len(data)]), ALPHANUMERIC)
        k = len(words.hashes) if phrase else GRAM_WORDS
        hashes, whole = shingles(words, k)
        rows += [(t, label, phrase, int(whole.sum()), k, int(h), i) for i, h in enumerate(hashes[whole].view(np.int64))]
    return rows


def license_spans(docs: DataFrame, id: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Find license phrases and notices in whole texts.

    Words are runs of letters, digits and characters beyond ASCII, A-Z read as a-z. Returns two tables. `texts` has a
    row per input row: `row` (its number), `doc_id`, `n_words`; null texts have none. `spans` has a row per
    span found: `row`, `label`, `phrase` (all words of a phrase stand there, in order and together),
    `first_word`, `n_words`, and `coverage`, the share of the template's word runs found there, at least
    0.6. Repeated rows are scanned each; other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    places = spark.createDataFrame(template_places(), "template int, label string, phrase boolean, n_grams int, k int, gram long, at int")
    sieve, sizes = build_sieve(places, "gram"), sorted({r["k"] for r in places.select("k").distinct().collect()})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, data, bounds in text_slices(batch.column(1)):
                words = split_words(data, bounds, ALPHANUMERIC)
                found = [(np.flatnonzero(inside & may_occur(sieve, hashes)), hashes) for hashes, inside in (shingles(words, k) for k in sizes)]
                at, grams = np.concatenate([x for x, _ in found]), np.concatenate([h[x] for x, h in found])
                order = np.argsort(at, kind="stable")
                at, grams = at[order], grams[order]
                hits = pa.StructArray.from_arrays([pa.array(at - np.repeat(words.first[:-1], np.diff(np.searchsorted(at, words.first)))), pa.array(grams.view(np.int64))], ["place", "gram"])
                yield pa.record_batch(
                    [batch.column(0).slice(a, b - a), pa.array(words.counts.astype(np.int64)), pa.ListArray.from_arrays(np.searchsorted(at, words.first).astype(np.int32), hits)],
                    ["doc_id", "n_words", "hits"],
                )

    texts = docs.select(F.col(id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    scanned = texts.mapInArrow(scan, "doc_id long, n_words long, hits array<struct<place: long, gram: long>>")
    scanned = stage(scanned.withColumn("row", F.monotonically_increasing_id()), "license-hits")

    matches = scanned.filter(F.size("hits") > 0).select("row", F.inline("hits")).join(places, "gram")
    template = ["row", "template", "label", "phrase", "n_grams"]
    diagonals = matches.groupBy(*template, (F.col("place") - F.col("at")).alias("diagonal")).agg(
        F.collect_set("at").alias("votes"), F.min("place").alias("start"), (F.max("place") + F.max("k")).alias("end")
    )
    whole = diagonals.filter("phrase").filter(F.size("votes") == F.col("n_grams"))
    whole = whole.select("row", "label", "phrase", F.col("start").alias("first_word"), "end", F.lit(1.0).alias("coverage"))

    # Bands are twice as wide as the drift and overlap by half, so all diagonals of a copy meet in at least one.
    drift = F.greatest(F.lit(1), F.least(F.lit(MAX_DRIFT), F.floor((F.col("n_grams") + GRAM_WORDS - 1) / 2)))
    first = F.floor(F.col("diagonal") / drift)
    bands = diagonals.filter("NOT phrase").withColumn("band", F.explode(F.array(first - 1, first)))
    merged = bands.groupBy(*template, "band").agg(
        (F.size(F.array_distinct(F.flatten(F.collect_list("votes")))) / F.col("n_grams")).alias("coverage"), F.min("start").alias("first_word"), F.max("end").alias("end")
    )
    # A copy found in two bands, or in part in one of them, is one span.
    by_place = Window.partitionBy("row", "template").orderBy("first_word", "end")
    reached = F.max("end").over(by_place.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("first_word") >= reached, F.lit(True)).cast("int")
    found = merged.filter(F.col("coverage") >= MIN_COVERAGE).withColumn("apart", apart)
    copies = found.withColumn("copy", F.sum("apart").over(by_place.rowsBetween(Window.unboundedPreceding, 0)))
    copies = copies.groupBy("row", "template", "label", "phrase", "copy").agg(
        F.min("first_word").alias("first_word"), F.max("end").alias("end"), F.max("coverage").alias("coverage")
    )
    spans = whole.unionByName(copies.select(*whole.columns))
    spans = spans.select("row", "label", "phrase", "first_word", (F.col("end") - F.col("first_word")).alias("n_words"), "coverage")
    return scanned.select("row", "doc_id", "n_words"), spans
