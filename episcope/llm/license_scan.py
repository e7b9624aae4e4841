"""Licence notices in texts, found through an index of their rarest words.

Every notice is a template: a text with a key phrase that it can't lack. Its
words that the fewest documents hold are indexed with their places in it. Each
such word in a document says where the notice would begin; where enough words
agree on about the same beginning, and the key phrase stands there word for
word, the notice is found. Words may have been added, dropped or changed around
the key phrase. The score is the share of the indexed words that agree.
"""

from __future__ import annotations

import re
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that are looked up as they are, with their labels.
PHRASES = {"cc-by": "cc by", "gpl": "general public license", "reserved": "all rights reserved"}

# Notices: label, key phrase, and the text around it.
NOTICES = [
    ("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license", """
        Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance
        with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."""),
    ("bsd", "redistribution and use in source and binary forms", """
        Redistribution and use in source and binary forms, with or without modification, are permitted"""),
    ("bsd", "redistributions of source code must retain the above copyright notice", """
        Redistributions of source code must retain the above copyright notice, this list of conditions and the following
        disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and
        the following disclaimer in the documentation and/or other materials provided with the distribution."""),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa"),
    ("gpl", "general public license as published by the free software foundation", """
        This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public
        License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any
        later version."""),
    ("isc", "permission to use copy modify and or distribute this software for any purpose", """
        Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("lgpl", "lesser general public license", "gnu lesser general public license"),
    ("mit", "mit license", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software"""),
    ("mit", "to deal in the software without restriction", """
        Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation
        the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and
        to permit persons to whom the Software is furnished to do so"""),
    ("mpl-2.0", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
]

# Distinct words of a notice that are indexed, and the share of them that must agree.
INDEXED_WORDS, LEAST_SHARE = 8, 0.4
# Indexed words have at least this share of the inverse document frequency of the key phrase's rarest word.
LEAST_RARITY = 0.3
# Beginnings that lie no further apart than this many words agree.
SHIFT = 12

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BREAKS = "".join(c for c in map(chr, range(128)) if not c.isalnum())


def words(text: Column) -> Column:
    """Runs of ASCII letters and digits and of all non-ASCII characters, in their own case."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(_BREAKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))


def template_words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


_POSTING = ("word string, at int, notice int, label string, key array<string>, key_at int, anchor boolean, "
            "fixed boolean, indexed int")


def postings(holding: dict[str, int], documents: int) -> list[tuple]:
    """The index, from the number of documents, and of those that hold each word of the templates.

    The rarest word of a key phrase is its anchor: the phrase is verified where
    it stands. Words that no document holds are not indexed, nor are common ones.
    """
    def rarity(word: str) -> float:
        return log((documents + 1) / holding[word])

    out = []
    templates = [(label, phrase, phrase, True) for label, phrase in PHRASES.items()]
    templates += [(*notice, False) for notice in NOTICES]
    for number, (label, phrase, text, fixed) in enumerate(templates):
        key, full = template_words(phrase), template_words(text)
        key_at = next(i for i in range(len(full)) if full[i:i + len(key)] == key)
        anchor = min(range(key_at, key_at + len(key)), key=lambda i: (holding.get(full[i], 0), i))
        if not holding.get(full[anchor]):
            continue
        least = LEAST_RARITY * rarity(full[anchor])
        rarest = sorted({w for w in full if holding.get(w) and rarity(w) >= least} - {full[anchor]}, key=lambda w: (holding[w], w))
        indexed = {full[anchor], *([] if fixed else rarest[:INDEXED_WORDS - 1])}
        out += [(w, i, number, label, key if i == anchor else None, key_at, i == anchor, fixed, len(indexed))
                for i, w in enumerate(full) if w in indexed and (i == anchor or not fixed)]
    return out


def _documents_holding(split: DataFrame) -> dict[str, int]:
    """Number of documents with each word of the templates; at most one row for each of these words."""
    known = sorted({w for text in [*PHRASES.values(), *(n[2] for n in NOTICES)] for w in template_words(text)})
    distinct = F.array_distinct(F.transform(F.array_distinct("words"), F.lower))
    found = split.select(F.explode(distinct).alias("word"))
    return dict(found.filter(F.col("word").isin(known)).groupBy("word").count().collect())


def find_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """Notices by document: ``row``, ``doc_id``, ``n_words``, ``label``, ``fixed``, ``places``, ``first``, ``last``, ``score``.

    ``row`` tells documents with equal ids apart. A fixed phrase has one row with
    the number of its places and the first and last of them; another notice has
    a row for each place, close ones together. Places are those of the key
    phrase, in words from 0. Each document also has a row without a label,
    so that those without notices are there; a NULL or empty text has no words.
    """
    split = documents.select("doc_id", words(F.col(text)).alias("words"))
    index = postings(_documents_holding(split), documents.count())
    indexed = sorted({word for word, *_ in index})
    split = split.withColumn("row", F.monotonically_increasing_id())
    tokens = split.select("row", "doc_id", F.size("words").cast("long").alias("n_words"), "words",
                          F.posexplode_outer("words").alias("pos", "word"))
    # The first word stays for every document, so that each has a row.
    # Each word found takes those around it along, as far as a key phrase can reach, and not the whole text.
    reach = max((len(key) for _, _, _, _, key, *_ in index if key), default=0)
    around_from = F.greatest(F.col("pos") - reach, F.lit(0))
    looked_up = (tokens.withColumn("word", F.lower("word"))
                 .filter(F.col("pos").isNull() | (F.col("pos") == 0) | F.col("word").isin(indexed))
                 .select("row", "doc_id", "n_words", "pos", "word", F.slice("words", around_from + 1, F.lit(2 * reach)).alias("around"))
                 .join(F.broadcast(documents.sparkSession.createDataFrame(index, _POSTING)), "word", "left"))

    begin = F.col("pos") - F.col("at")
    start = begin + F.col("key_at")
    there = F.transform(F.slice("around", F.greatest(start - around_from, F.lit(0)) + 1, F.size("key")), lambda w: F.translate(w, _CAPITALS, _SMALL))
    stands = F.col("anchor") & (start >= 0) & (there == F.col("key"))
    # An anchor counts in its own stretch of beginnings; other words also agree with those next to theirs.
    beside = F.when(F.col("fixed") | F.col("notice").isNull(), F.array(F.lit(0))).otherwise(F.array(*map(F.lit, (0, -1, 1))))
    stretch = F.when(~F.col("fixed"), F.floor(F.col("begin") / SHIFT) + F.col("beside"))
    hits = looked_up.select("row", "doc_id", "n_words", "notice", "label", "fixed", "indexed", "word", begin.alias("begin"),
                            F.when(stands, start.cast("long")).alias("start"), F.explode(beside).alias("beside"))
    own = F.when(F.col("beside") == 0, F.col("start"))
    found = hits.groupBy("row", "notice", stretch.alias("stretch")).agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.first("label").alias("label"),
        F.first("fixed").alias("fixed"), F.count(own).alias("places"), F.min(own).alias("first"), F.max(own).alias("last"),
        (F.size(F.collect_set("word")) / F.first("indexed")).alias("score"))
    is_notice = (F.col("places") > 0) & (F.col("fixed") | (F.col("score") >= LEAST_SHARE))
    columns = {c: F.when(is_notice, F.col(c)) for c in ("label", "fixed", "places", "first", "last", "score")}
    return found.withColumns(columns).drop("notice", "stretch")


def license_report(documents: DataFrame) -> DataFrame:
    """Per document: places of the fixed phrases, their labels, all labels and the best score."""
    def labels(column: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(column)), ",")

    def of_fixed(column: str) -> Column:
        return F.when(F.col("fixed"), F.col(column))

    return find_licenses(documents).groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"),
        F.coalesce(F.sum(of_fixed("places")), F.lit(0)).alias("n_base"), F.min(of_fixed("first")).alias("first_word"),
        F.max(of_fixed("last")).alias("last_word"), labels(of_fixed("label")).alias("base_labels"),
        labels(F.col("label")).alias("labels"), F.coalesce(F.max("score"), F.lit(0.0)).alias("score")).drop("row")
