"""License notices in texts, by phrase and by an exact set-similarity join with templates.

A stretch of text matches a template if it holds at least a given share of the
template's distinct words, and all that tell it from other licenses. Candidates
are blocks of neighbouring words. Words are ordered by their frequency in the
whole corpus, rarest first. A block that reaches the threshold must hold one of
the template's first words in that order (prefix filter), must be long enough
(length filter), and from the first shared word on, enough words must be left in both
(positional filter). What passes is compared in full. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import stage
from ..sources.tables import table_path

NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Words that name a license wherever they stand in a row, and its label.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Short public notices by which a text states its license, and the label of each.
TEMPLATES = [
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl-2", "This program is licensed under the GNU General Public License, version 2"),
    ("gpl-3", "GNU General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("gpl-2", "GNU General Public License as published by the Free Software Foundation; either version 2 of the License"),
    ("lgpl-3", "This work is licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("lgpl-3", "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("agpl-3", "This work is licensed under the GNU Affero General Public License, version 3"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("agpl-3", "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
]
CREATIVE_COMMONS = {"by": "Attribution", "by-nc": "Attribution-NonCommercial", "by-sa": "Attribution-ShareAlike", "by-nd": "Attribution-NoDerivatives",
                    "by-nc-sa": "Attribution-NonCommercial-ShareAlike", "by-nc-nd": "Attribution-NonCommercial-NoDerivatives"}
TEMPLATES += [(f"cc-{short}", notice) for short, terms in CREATIVE_COMMONS.items() for notice in (
    f"Licensed under CC {short.upper()} 4.0", f"This work is licensed under a Creative Commons {terms} 4.0 International License")]


def spaced_words(text: Column) -> Column:
    """The words of a text in lower case (A-Z only), with one space before, between and after them."""
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORD, " ")), F.lit(" "))


def _n_words(spaced: Column) -> Column:
    return F.when(F.length(F.trim(spaced)) == 0, 0).otherwise(
        F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) - 1).cast("long")


def _places(spaced: Column, phrase: str) -> Column:
    """Numbers of the words at which ``phrase`` begins."""
    parts = F.split(spaced, f"(?<= )(?={phrase} )")
    counts = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.length(p) - F.length(F.replace(p, F.lit(" "), F.lit(""))))
    first = F.aggregate(counts, F.array().cast("array<long>"),
                        lambda found, n: F.concat(found, F.array((F.coalesce(F.try_element_at(found, F.lit(-1)), F.lit(-1)) + n).cast("long"))))
    return F.when(F.contains(spaced, F.lit(f" {phrase} ")), first).otherwise(F.array().cast("array<long>"))


def _distinct_words(text: Column) -> Column:
    return F.array_distinct(F.split(F.trim(spaced_words(text)), " "))


def _marks(templates: DataFrame) -> DataFrame:
    """Add ``marks``, the words that tell a template from those of other licenses.

    They are the parts of its label that stand in it (a name, a version) and what it has beyond a template of
    another label that it contains.
    """
    other = templates.select(F.col("label").alias("other"), F.col("words").alias("fewer"))
    contained = (F.col("other") != F.col("label")) & (F.size(F.array_except("fewer", "words")) == 0)
    beyond = F.flatten(F.collect_list(F.when(F.col("other").isNotNull(), F.array_except("words", "fewer"))))
    parts = F.array_intersect(F.split(F.translate("label", UPPER, LOWER), "-"), F.col("words"))
    return (templates.join(other, contained, "left").groupBy("template", "label", "words", "span").agg(beyond.alias("beyond"))
            .select("template", "label", "words", "span", F.array_union(parts, "beyond").alias("marks")))


def _notices(run: Column, step: int) -> Column:
    """Where a template's words stand together in ``run``: begin, end and number of distinct words held.

    A notice begins at one of the first ``step`` words and spans at most ``span`` words. It begins with a
    word of the template that does not come again inside it, and ends where the last word is first held.
    """
    def notice(at: Column) -> Column:
        near = F.slice(run, at, F.col("span"))
        first = F.filter(F.transform("words", lambda w: F.array_position(near, w)), lambda k: k > 0)
        again = F.array_position(F.slice(near, 2, F.greatest(F.array_max(first) - 1, F.lit(0)).cast("int")), F.element_at(run, at))
        return F.struct(at.alias("begin"), (at + F.array_max(first)).alias("end"), F.size(first).alias("held"),
                        ((again == 0) & (F.size(F.array_except("marks", near)) == 0)).alias("whole"))

    places = F.filter(F.sequence(F.lit(1), F.least(F.size(run), F.lit(step))), lambda at: F.array_contains("words", F.element_at(run, at)))
    return F.filter(F.transform(places, notice), lambda x: x["whole"] & (x["held"] >= F.col("needed")))


def _match_templates(blocks: DataFrame, templates: DataFrame, share: float, step: int) -> DataFrame:
    """``row``, ``label`` and ``containment`` of notices in blocks (row, start, run, words).

    Where notices of different labels overlap, only the one that holds most of its template stays.
    """
    blocks = stage(blocks.withColumn("block", F.monotonically_increasing_id()), "blocks")
    words = blocks.select("block", F.explode("words").alias("word"))
    order = words.groupBy("word").agg(F.count("*").alias("n"))
    rarest = lambda key: Window.partitionBy(key).orderBy(F.coalesce("n", F.lit(0)), "word")
    place = lambda df, key: df.join(order, "word", "left").withColumn("place", F.row_number().over(rarest(key)))
    needed = F.ceil(F.size("words") * share - 1e-9)
    own = templates.select("template", "label", F.size("words").alias("size"), needed.alias("needed"), F.explode("words").alias("word"))
    prefix = place(own, "template").where("place <= size - needed + 1").select("template", "size", "needed", "word", "place")
    ranked = place(words, "block").select("block", "word", F.col("place").alias("at"), F.count("*").over(Window.partitionBy("block")).alias("held"))
    # From the first shared word on, both sides must have enough words left.
    likely = (ranked.where(F.col("held") >= templates.agg(F.min(needed)).first()[0]).join(prefix, "word")
              .groupBy("block", "template", "size", "needed", "held").agg(F.min("place").alias("place"), F.min("at").alias("at"))
              .where("least(size - place, held - at) + 1 >= needed").select("block", "template", "size", "needed"))
    found = (likely.join(blocks.select("block", "row", "start", "run"), "block").join(templates, "template")
             .select("row", "start", "label", "size", F.explode(_notices(F.col("run"), step)).alias("notice"))
             .select("row", "label", (F.col("start") + F.col("notice.begin")).alias("begin"), (F.col("start") + F.col("notice.end")).alias("end"),
                     (F.col("notice.held") / F.col("size")).alias("containment"), F.col("notice.held").alias("held")))
    near = Window.partitionBy("row").orderBy("begin").rangeBetween(-step, step)
    rivals = F.collect_set(F.struct("label", "begin", "end", "containment", "held")).over(near)
    better = lambda r: ((r["label"] != F.col("label")) & (r["begin"] < F.col("end")) & (r["end"] > F.col("begin"))
                        & (F.struct(r["containment"], r["held"]) > F.struct("containment", "held")))
    return found.withColumn("rivals", rivals).where(~F.exists("rivals", better)).select("row", "label", "containment")


def scan_licenses(docs: DataFrame, templates: DataFrame, id_col: str = "doc_id", text_col: str = "text", share: float = 0.8) -> DataFrame:
    """License labels of every whole text.

    ``templates`` (label, text) are notices, few enough to be named in the plan. A text matches one if some
    stretch of it, at most half as long again as the notice and wrapped over lines or not, holds ``share`` of its
    distinct words and all that tell it from other licenses. Returns one row per row of ``docs``:
    ``id``, ``n_words``, ``n_base`` (places of PHRASES), ``first_word`` and
    ``last_word`` (numbers of the words where the first and last of them begin),
    ``base_labels``, ``labels`` (with those of matching templates) and ``score``
    (1 with a phrase, else the highest share of a template that a stretch holds).
    A null or empty text has no words and no labels.
    """
    n_words = F.size(F.split(F.trim(spaced_words(F.col("text"))), " "))
    templates = templates.where("label is not null").select("label", _distinct_words(F.col("text")).alias("words"), F.ceil(n_words * 1.5).cast("int").alias("span"))
    templates = _marks(templates.where("size(words) > 1").distinct().withColumn("template", F.xxhash64("label", "words", "span")))
    notices = templates.collect()
    templates = docs.sparkSession.createDataFrame(notices, templates.schema)
    vocabulary = sorted({w for t in notices for w in t.words})
    # A match holds a mark or, without marks, one of any so many words that the others are too few; long words are rare.
    spare = lambda t: len(t.words) - math.ceil(len(t.words) * share - 1e-9) + 1
    rare = sorted({w for t in notices for w in ([max(t.marks, key=len)] if max(map(len, t.marks), default=0) > 2
                                                else sorted(t.words, key=len)[-spare(t):])})
    longest = max((t.span for t in notices), default=1)
    step = 2 * longest
    literal = lambda words: F.array(*map(F.lit, words)) if words else F.array().cast("array<string>")
    places = F.flatten(F.array(*(_places(F.col("spaced"), p) for p in PHRASES)))
    named = F.array_distinct(F.filter(F.array(*(F.when(F.contains("spaced", F.lit(f" {p} ")), F.lit(x)) for p, x in PHRASES.items())), F.isnotnull))
    found = docs.select(F.col(id_col).cast("long").alias("id"), spaced_words(F.col(text_col)).alias("spaced"))
    hints = F.col("spaced").rlike(f" ({'|'.join(rare)}) ") if rare else F.lit(False)
    found = stage(found.select("id", _n_words(F.col("spaced")).alias("n_words"), places.alias("places"), named.alias("named"),
                               F.when(hints, F.trim("spaced")).alias("spaced"), F.monotonically_increasing_id().alias("row")), "licenses")
    # Every stretch lies whole in the block in whose first ``step`` words it begins.
    own = found.where("spaced is not null").select("row", F.split("spaced", " ").alias("own"))
    runs = F.transform(F.sequence(F.lit(0), F.size("own") - 1, F.lit(step)),
                       lambda at: F.struct(at.alias("start"), F.slice("own", at + 1, step + longest).alias("run")))
    blocks = (own.select("row", F.explode(F.filter(runs, lambda r: F.arrays_overlap(r["run"], literal(rare)))).alias("block"))
              .select("row", "block.start", "block.run", F.array_intersect("block.run", literal(vocabulary)).alias("words")))
    if not notices:
        found = found.withColumns({"more": F.array().cast("array<string>"), "best": F.lit(0.0)})
    else:
        matches = _match_templates(blocks, templates, share, step)
        found = found.join(matches.groupBy("row").agg(F.collect_set("label").alias("more"), F.max("containment").alias("best")), "row", "left")
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    return found.select(
        "id", "n_words", F.size("places").cast("long").alias("n_base"), F.array_min("places").alias("first_word"),
        F.array_max("places").alias("last_word"), joined(F.col("named")).alias("base_labels"),
        joined(F.array_union("named", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))


def license_labels(spark: SparkSession, tables: str) -> DataFrame:
    """License labels of every document, by the phrases and templates of this module."""
    templates = spark.createDataFrame(TEMPLATES, "label string, text string")
    return scan_licenses(spark.read.parquet(table_path(tables, "documents")), templates).withColumnRenamed("id", "doc_id")
