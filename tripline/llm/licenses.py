"""License scan by diagonal voting.

Every pair of neighbouring words in every text is joined by hash with the places where that pair
stands in a notice. A hit votes for a diagonal: its place in the text less its place in the notice. Words copied
in a row vote for one diagonal, and a word added or lost moves the votes to a neighbouring one. Neighbouring
diagonals are merged. A merged span with enough of the notice's pairs is then verified: only pairs that stand in the
notice's own order count.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tripline.llm.contamination import letters_and_digits
from tripline.llm.words import mix, word_blocks

#: Phrases that count wherever their words stand in a row.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Short references to common licenses, and the notices that their texts ask to be kept; a span may differ in some words.
NOTICES = [
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("gpl-3.0", "licensed under the gnu general public license version 3"),
    ("cc-by-nc-4.0", "licensed under cc by nc 4 0"),
    ("cc-by-sa-4.0", "licensed under cc by sa 4 0"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    (
        "apache-2.0",
        "you may not use this file except in compliance with the license you may obtain a copy of the license at "
        "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software "
        "distributed under the license is distributed on an as is basis without warranties or conditions of any kind",
    ),
    (
        "mit",
        "to deal in the software without restriction including without limitation the rights to use copy modify merge "
        "publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is "
        "furnished to do so subject to the following conditions",
    ),
    (
        "bsd",
        "redistributions of source code must retain the above copyright notice this list of conditions and the following "
        "disclaimer redistributions in binary form must reproduce the above copyright notice",
    ),
    (
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
        "license as published by the free software foundation",
    ),
    (
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
        "granted provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "mpl-2.0",
        "this source code form is subject to the terms of the mozilla public license v 2 0",
    ),
    (
        "unlicense",
        "this is free and unencumbered software released into the public domain",
    ),
]
SHARE = 0.8
DRIFT = 2
_DOCUMENT = 0


def _pairs(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, words per row, and for each pair of words: its row, its place and its hash."""
    for block in word_blocks(texts, letters_and_digits()):
        sizes = np.diff(block.first)
        doc = np.repeat(np.arange(len(sizes)), sizes)
        pair = np.flatnonzero(doc[1:] == doc[:-1])
        values = mix(block.hash[pair] + mix(block.hash[pair + 1])).view(np.int64)
        yield block.rows, sizes, doc[pair], pair - block.first[doc[pair]], values


def _roll(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per pair of words, and one per document with its number of words under a fixed hash."""
    row = TaskContext.get().partitionId() << 40
    for batch in batches:
        for rows, sizes, doc, place, values in _pairs(batch.column(1)):
            ids = batch.column(0)[rows.start : rows.stop]
            doc = np.concatenate([np.arange(len(sizes)), doc])
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(row + rows.start + doc),
                    ids.take(pa.array(doc)),
                    pa.array(np.concatenate([sizes, place])),
                    pa.array(np.concatenate([np.full(len(sizes), _DOCUMENT), values])),
                ],
                ["row", "doc_id", "at", "hash"],
            )
        row += len(batch)


def _template_rows() -> list[tuple[int, int, int, int, str, bool]]:
    """(hash, template, place, pairs, label, phrase) for every pair of words of every phrase and notice."""
    texts = [(label, text, True) for text, label in PHRASES.items()] + [(label, text, False) for label, text in NOTICES]
    out = [(_DOCUMENT, -1, 0, 0, "", False)]
    for _, sizes, doc, place, values in _pairs(pa.array([text for _, text, _ in texts])):
        for i, at, value in zip(doc.tolist(), place.tolist(), values.tolist()):
            out.append((value, i, at, int(sizes[i]) - 1, texts[i][0], texts[i][2]))
    return out


def _in_order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many different pairs of the notice each span holds in the notice's own order: the longest rising run of places."""
    for batch in batches:
        votes = []
        for hits in batch.column("hits").to_pylist():
            ends: list[int] = []
            # Of equal places in the text, the later place in the notice comes first, so that only one of them counts.
            for hit in sorted(hits, key=lambda h: (h["at"], -h["place"])):
                at = bisect_left(ends, hit["place"])
                ends[at : at + 1] = [hit["place"]]
            votes.append(len(ends))
        yield batch.drop_columns(["hits"]).append_column("votes", pa.array(votes, pa.int64()))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices in every row of ``docs`` (doc_id, text).

    Words are runs of letters and digits, lower-cased in A-Z. ``n_words``; ``n_base``, places of ``PHRASES``;
    ``first_word`` and ``last_word``, where the first and last of them start, else null; ``base_labels``, theirs;
    ``labels``, those of notices too, sorted and comma-joined; ``score``, the largest share of a phrase or
    counted notice that was found, else 0. A null or empty text has no words. Rows with equal ids stay apart.
    """
    spark = docs.sparkSession
    schema = "hash long, template int, place long, pairs long, label string, phrase boolean"
    templates = F.broadcast(spark.createDataFrame(_template_rows(), schema))
    rolled = docs.select("doc_id", "text").mapInArrow(_roll, "row long, doc_id long, at long, hash long")
    hits = rolled.join(templates, "hash").withColumn("diagonal", F.col("at") - F.col("place"))
    key = ["row", "doc_id", "template", "pairs", "label", "phrase"]
    votes = hits.groupBy(*key, "diagonal").agg(F.collect_list(F.struct("at", "place")).alias("hits"))
    # A phrase must stand whole on one diagonal; a notice may drift to the next ones.
    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("phrase") | (F.col("diagonal") - F.lag("diagonal", 1, -(10**9)).over(along) > DRIFT)
    spans = votes.withColumn("apart", apart.cast("long")).withColumn("span", F.sum("apart").over(along))
    spans = spans.groupBy(*key, "span").agg(F.min("diagonal").alias("start"), F.flatten(F.collect_list("hits")).alias("hits"))
    places = F.size(F.array_distinct("hits.place"))
    whole = (F.col("template") < 0) | F.when(F.col("phrase"), places == F.col("pairs")).otherwise(places >= SHARE * F.col("pairs"))
    spans = spans.where(whole).select(*key, "start", "hits")
    schema = "row long, doc_id long, template int, pairs long, label string, phrase boolean, start long, votes long"
    spans = spans.mapInArrow(_in_order, schema)
    share = F.col("votes") / F.greatest("pairs", F.lit(1))
    found = spans.withColumn("share", share).where((F.col("template") < 0) | F.col("phrase") | (F.col("share") >= SHARE))
    base, any_label = F.when(F.col("phrase"), F.col("label")), F.when(F.col("template") >= 0, F.col("label"))
    start = F.when(F.col("phrase"), F.col("start"))
    return (
        found.groupBy("row", "doc_id")
        .agg(
            F.max(F.when(F.col("template") < 0, F.col("start"))).alias("n_words"),
            F.count(base).alias("n_base"),
            F.min(start).alias("first_word"),
            F.max(start).alias("last_word"),
            F.array_join(F.sort_array(F.collect_set(base)), ",").alias("base_labels"),
            F.array_join(F.sort_array(F.collect_set(any_label)), ",").alias("labels"),
            F.coalesce(F.max(F.when(F.col("template") >= 0, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
