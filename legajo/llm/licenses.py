"""Finds licence names and notices in texts by diagonal voting.

All rolling runs of words of the texts are joined to the places that the same
runs have in the templates. A hit's diagonal is its place in the text less its
place in the template: hits of one copy share a diagonal, and where a copy has
a word more or less, the rest lies on a neighbouring one. Neighbouring diagonals
are merged, and a merged span counts if its hits cover enough of the template.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from legajo.llm.words import LETTERS_DIGITS, LOWER, text_slices, windows, word_hashes

#: words of a run, for short names and for whole notices
NAME_RUN, NOTICE_RUN = 2, 5
#: share of a notice's words that a span must cover, and words by which copies may differ in length, per template word
COVERED, SLACK = 0.6, 0.1

_TABLE = LETTERS_DIGITS[LOWER]


class Template(NamedTuple):
    """Words that stand for a licence. A name is found only as it is, a notice also where parts differ."""

    label: str
    text: str
    notice: bool = False


# names that state a licence outright
LICENCE_NAMES = [
    Template("mit", "mit license"),
    Template("apache", "apache license"),
    Template("gpl", "general public license"),
]

# further names, and the notices that licences ask to be put into files
LICENCE_NOTICES = [
    Template("bsd", "bsd license"),
    Template("cc", "creative commons"),
    Template("cc", "licensed under cc by"),
    Template("isc", "isc license"),
    Template("mpl", "mozilla public license"),
    Template("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in "
             "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/"
             "LICENSE-2.0. Unless required by applicable law or agreed to in writing, software distributed under the "
             "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or "
             "implied.", True),
    Template("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
             "provided that the following conditions are met: Redistributions of source code must retain the above "
             "copyright notice, this list of conditions and the following disclaimer.", True),
    Template("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
             "General Public License as published by the Free Software Foundation, either version 3 of the License, or "
             "(at your option) any later version.", True),
    Template("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
             "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
             "copies.", True),
    Template("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
             "associated documentation files (the Software), to deal in the Software without restriction, including "
             "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
             "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
             "following conditions.", True),
    Template("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
             "MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", True),
]


def template_runs(spark: SparkSession, templates: list[Template]) -> DataFrame:
    """Every run of every template: run, place, template, size (its words), width (the run's words)."""
    rows = []
    for k, t in enumerate(templates):
        words, _ = word_hashes(pa.array([t.text]), _TABLE)
        width = NOTICE_RUN if t.notice else NAME_RUN
        if len(words) < width:
            raise ValueError(f"template needs at least {width} words: {t.text!r}")
        rows += [(int(h), place, k, len(words), width) for place, h in enumerate(windows(words, width).view(np.int64))]
    return spark.createDataFrame(rows, "run long, place int, template int, size int, width int")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text its words and the hashes of its runs: first those of names, then those of notices."""
    for batch in batches:
        for ids, texts in text_slices(batch):
            words, first = word_hashes(texts, _TABLE)
            n = np.diff(first)
            sizes = [np.maximum(n - width + 1, 0) for width in (NAME_RUN, NOTICE_RUN)]
            edges = np.concatenate([[0], np.cumsum(sizes[0] + sizes[1])])
            runs = np.empty(edges[-1], np.uint64)
            for width, count, at in zip((NAME_RUN, NOTICE_RUN), sizes, (edges[:-1], edges[:-1] + sizes[0]), strict=True):
                # runs across two texts are never looked up
                found = windows(words, width)
                step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
                runs[np.repeat(at, count) + step] = found[np.repeat(first[:-1], count) + step]
            lists = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(runs.view(np.int64)))
            yield pa.RecordBatch.from_arrays([ids, pa.array(n), lists], ["row", "n_words", "runs"])


def find_licences(docs: DataFrame, templates: list[Template]) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_words and spans.

    ``spans`` lists template (its index), label, start and length (in words,
    from 0) and covered, the share of the template's words found there, by start
    and then template. Words are runs of ASCII letters and digits and of all
    other characters beyond ASCII, with A-Z in lower case.

    The templates' runs are sent to every task, so their number is what the
    caller's list has. Texts meet them in a join without a shuffle; only hits
    and one row per text travel on. Null and empty texts have no words and no
    spans, repeated rows are scanned each on its own, an empty table stays
    empty, and other columns are not read.
    """
    spark = docs.sparkSession
    docs = docs.select(F.struct(F.col("doc_id").cast("long"), F.monotonically_increasing_id().alias("n")).alias("row"), "text")
    runs = docs.mapInArrow(_runs, "row struct<doc_id: long, n: long>, n_words long, runs array<long>")
    names = F.greatest(F.col("n_words") - (NAME_RUN - 1), F.lit(0))
    at = F.when(F.col("width") == NAME_RUN, F.col("pos")).otherwise(F.col("pos") - names)
    hits = (runs.select("row", "n_words", F.posexplode_outer("runs").alias("pos", "run"))
            .join(F.broadcast(template_runs(spark, templates)), "run", "left")
            # a text's first run stays without a hit too, so that every text is in the result
            .filter("template is not null or coalesce(pos, 0) = 0")
            .withColumn("diagonal", (at - F.col("place")).cast("int")))
    diagonals = hits.groupBy("row", "n_words", "template", "size", "width", "diagonal").agg(
        F.collect_set("place").alias("places"))
    # names have no slack: each of their diagonals is a place of its own
    slack = F.when(F.col("width") == NAME_RUN, 0).otherwise(F.floor(F.col("size") * SLACK))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    opens = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > slack, F.lit(True))
    spans = (diagonals.withColumn("opens", opens.cast("int")).withColumn("span", F.sum("opens").over(order))
             .groupBy("row", "n_words", "template", "size", "width", "span").agg(
                 F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
                 F.max(F.col("diagonal") + F.array_max("places") + F.col("width")).alias("stop"),
                 F.array_distinct(F.flatten(F.collect_list("places"))).alias("places")))
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("width") - 1))))
    spans = spans.withColumn("covered", F.size(words) / F.col("size"))
    enough = F.col("covered") >= F.when(F.col("width") == NAME_RUN, 1.0).otherwise(COVERED)
    labels = F.array(*[F.lit(t.label) for t in templates])
    span = F.struct(F.col("start").cast("long").alias("start"), "template", F.get(labels, F.col("template")).alias("label"),
                    (F.col("stop") - F.col("start")).cast("long").alias("length"), "covered")
    return (spans.groupBy("row", "n_words").agg(F.sort_array(F.collect_list(F.when(enough, span))).alias("spans"))
            .select("row.doc_id", "n_words", "spans"))
