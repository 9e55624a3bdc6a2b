"""License notices in texts: exact phrases, and passages that contain a known notice.

A notice is found where as many consecutive words as it has hold at least a set share of
its distinct words, wherever lines end.  Texts are cut into overlapping passages, so that
each such stretch of words lies within one.  Passages and notices then meet in a
set-similarity join: words are ordered by how many passages have them, rarest first, so
a passage that contains enough of a notice must share one of the notice's first few
words.  Only such pairs are joined, once each, at the first word they share, and a pair
is dropped early where too few words can still follow it.  Passages that lack the longest
words of all notices can't match and are left out at once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlab.session import new_output_dir

# Words: digits, ASCII letters and all non-ASCII characters.
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Notices as they are usually written, with their labels.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            "software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("gpl-3", "This work is licensed under the GNU General Public License, version 3"),
    ("lgpl", "GNU Lesser General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met"),
    ("all-rights-reserved", "All rights reserved"),
]


def _all_words(text: str) -> list[str]:
    return re.sub(NOT_WORD, " ", text.lower()).split()


def _words(text: str) -> list[str]:
    return list(dict.fromkeys(_all_words(text)))


def _required(size: int, threshold: float) -> int:
    return math.ceil(round(threshold * size, 9))


def _lowered(text: Column) -> Column:
    # The Kelvin sign is the only other character whose lower case is an ASCII letter alone.
    return F.lower(F.replace(text, F.lit("K"), F.lit("é")))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _phrase_places(flat: Column, n_words: Column, phrase: str) -> Column:
    """Places of ``phrase``, and the smallest and largest number of the word it starts at."""
    parts = F.split(F.concat(F.lit("^"), flat), f"(?= {phrase} )")
    last = n_words + 1 - _spaces(F.element_at(parts, -1))
    return F.when(F.contains(flat, F.lit(f" {phrase} ")), F.struct(
        (F.size(parts) - 1).cast("long").alias("n"), _spaces(parts[0]).cast("long").alias("first"),
        last.cast("long").alias("last")))


def _texts(values: Iterable[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


def _passages(flat: Column, telling: list[str], longest: int) -> Column:
    """Passages with a telling word; any ``longest`` consecutive words are in one passage."""
    tells = _texts(telling)
    # The words are an element of an array, so that they are split once and not for each passage.
    return F.transform(F.array(F.split(F.trim(flat), " ")), lambda words: F.when(
        F.arrays_overlap(words, tells), F.filter(F.transform(
            F.sequence(F.lit(1), F.size(words), F.lit(longest)),
            lambda start: F.slice(words, start, 2 * longest)),
            lambda passage: F.arrays_overlap(passage, tells))))[0]


def _scan(docs: DataFrame, phrases: dict[str, str], telling: list[str], longest: int,
          id_column: str, text_column: str) -> DataFrame:
    """One pass over the texts: phrase columns, and the passages that may hold a notice."""
    text = _lowered(F.coalesce(F.col(text_column), F.lit("")))
    read = docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"))
    flat = read.select("doc_id", F.regexp_replace(
        F.concat(F.lit(" "), "text", F.lit(" ")), NOT_WORD, " ").alias("flat"))
    flat = flat.withColumn("n_words", (_spaces(F.col("flat")) - 1).cast("long"))
    places = F.array(*[_phrase_places(F.col("flat"), F.col("n_words"), p) for p in phrases]) \
        .cast("array<struct<n: long, first: long, last: long>>")
    return flat.select("doc_id", "n_words", places.alias("places"),
                       _passages(F.col("flat"), telling, longest).alias("passages")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words",
        F.aggregate("places", F.lit(0).cast("long"),
                    lambda n, p: n + F.coalesce(p["n"], F.lit(0))).alias("n_base"),
        F.array_min(F.transform("places", lambda p: p["first"])).alias("first_word"),
        F.array_max(F.transform("places", lambda p: p["last"])).alias("last_word"),
        F.array_sort(F.array_distinct(F.filter(F.zip_with(
            "places", _texts(phrases.values()), lambda p, label: F.when(p.isNotNull(), label)),
            lambda label: label.isNotNull()))).alias("base_labels"), "passages")


def _first_words(notices: list[tuple[str, str]], order: dict[str, int], threshold: float) -> list[tuple]:
    """The first words of each notice in global order, with what the filters need."""
    rows = []
    for label, text in notices:
        words = sorted(_words(text), key=order.__getitem__)
        needed = _required(len(words), threshold)
        rows += [(word, label, words, words[:at], len(_all_words(text)), needed)
                 for at, word in enumerate(words[:len(words) - needed + 1])]
    return rows


def _found_notices(passages: DataFrame, notices: list[tuple[str, str]], threshold: float) -> DataFrame:
    """Each row's labels and largest share of a notice, from its ``passage`` arrays."""
    vocabulary = sorted({w for _, text in notices for w in _words(text)})
    # One count for each word of the notices.
    frequency = {r["word"]: r["count"] for r in passages.select(
        F.explode(F.array_intersect("passage", _texts(vocabulary))).alias("word")).groupBy("word").count().collect()}
    vocabulary.sort(key=lambda w: (frequency.get(w, 0), w))
    rows = _first_words(notices, {w: i for i, w in enumerate(vocabulary)}, threshold)
    firsts = passages.sparkSession.createDataFrame(
        rows, "word string, label string, notice_words array<string>, earlier array<string>, length int, needed int")
    shared = F.array_max(F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("passage") - F.col("length") + 1, F.lit(1))),
        lambda start: F.size(F.array_intersect(F.slice("passage", start, F.col("length")), "notice_words"))))
    # An intersection keeps the order of its first array, here the global one.
    return passages.select("row", "passage", F.array_intersect(_texts(vocabulary), "passage").alias("known"),
                           F.explode(F.array_intersect("passage", _texts(sorted({r[0] for r in rows})))).alias("word")) \
        .join(F.broadcast(firsts), "word") \
        .where(F.size("known") - F.array_position("known", F.col("word")) + 1 >= F.col("needed")) \
        .where(~F.arrays_overlap("known", "earlier")) \
        .where(F.size(F.array_intersect("known", "notice_words")) >= F.col("needed")) \
        .select("row", "label", "needed", shared.alias("shared"), F.size("notice_words").alias("size")) \
        .where("shared >= needed") \
        .groupBy("row").agg(F.collect_set("label").alias("found"),
                            F.max(F.col("shared") / F.col("size")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  notices: list[tuple[str, str]] | None = None, threshold: float = 0.9,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """License labels of every document, one row per input row.

    ``n_words``; ``n_base``, the places where the words of one of ``phrases`` stand in
    a row; ``first_word`` and ``last_word``, the smallest and largest word number at
    which these start, from 0, null without any; ``base_labels``, the labels of these
    phrases.  ``labels`` adds the labels of all ``notices`` of which as many consecutive
    words as the notice has, wherever lines end, hold at least ``threshold`` of the
    distinct words, and ``score`` is the largest such share, 1 with a phrase and 0 with
    nothing found.  Labels are distinct, sorted and joined by commas.  ``phrases`` and
    ``notices`` can be empty.  A null text counts as an empty one, a text of any length
    is read whole, and an empty table gives no rows.  Other input columns are not read.
    """
    phrases = PHRASES if phrases is None else phrases
    notices = [(label, text) for label, text in (NOTICES if notices is None else notices) if _words(text)]
    telling = set()
    for _, text in notices:
        words = sorted(_words(text), key=lambda w: (-len(w), w))
        # Without all of these, too few of the notice's words are left.
        telling.update(words[:len(words) - _required(len(words), threshold) + 1])
    longest = max((len(_all_words(text)) for _, text in notices), default=1)
    folder = new_output_dir(docs.sparkSession, "licenses")
    _scan(docs, phrases, sorted(telling), longest, id_column, text_column).write.parquet(folder)
    scanned = docs.sparkSession.read.parquet(folder)
    matches = _found_notices(scanned.select("row", F.explode("passages").alias("passage")), notices, threshold)
    has_phrase = F.size("base_labels") > 0
    return scanned.drop("passages").join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base_labels", F.coalesce(
            "found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(has_phrase, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
