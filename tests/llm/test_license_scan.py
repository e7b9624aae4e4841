"""Licence phrases against a plain search over words."""

import random
import re

from episcope.llm.license_scan import NOTICES, PHRASES, find_licenses, license_report, template_words

TEXTS = [
    "Licensed under CC BY-NC 4.0. cc-by, CC\nBY!", "...GNU General Public License; all rights\treserved. All Rights Reserved",
    "general public licence, rights reserved all", "é cc\x85by cc by\x00", None, "", "!?", "cc", "by cc", "reserved",
    "cc by " * 3000, "Apache License, Version 2.0", "a Licensed under the Apache License, Version 2.0.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy", "ſ ALL RIGHTS RESERVED", "cc by",
]


def plain(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for label, phrase in PHRASES.items() for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_phrases_and_notices(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "cc by", "x")],
                                 "doc_id long, text string, words string")
    rows = license_report(docs).collect()
    assert len(rows) == len(TEXTS) + 1
    for r in rows:
        text = "cc by" if r.doc_id is None else TEXTS[r.doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain(text), text
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} and 0 <= r.score <= 1
    by_id = {r.doc_id: r for r in rows}
    assert by_id[0].labels == "cc-by,cc-by-nc" and by_id[13].labels == "mit"
    assert by_id[11].labels == by_id[12].labels == "apache-2.0" and by_id[11].score < by_id[12].score == 1
    assert license_report(docs.limit(0)).count() == 0


def edited(text, key, rng):
    """The notice with a word added, dropped or changed here and there, but not in its key phrase."""
    before, after = " ".join(template_words(text)).split(key, 1)
    def edit(part):
        return " ".join(rng.choice([f"{w} extra", "", "other"]) if rng.random() < 0.1 else w for w in part.split())
    return f"{edit(before)} {key} {edit(after)}"


def test_edited_headers_are_found_and_loose_words_are_not(spark):
    rng = random.Random(5)
    filler = [f"filler{i}" for i in range(500)]
    rows, wanted = [], {}
    for label, key, text in NOTICES:
        if len(template_words(text)) < 20:
            continue
        shuffled = template_words(text)
        rng.shuffle(shuffled)
        broken = text.lower().replace("license", "permit").replace("software", "work").replace("copyright", "author")
        broken = broken.replace("source", "text").replace("charge", "cost").replace("binary", "other")
        for body, found in ((text, True), (edited(text, key, rng), True), (" ".join(shuffled), False), (broken, False)):
            wanted[len(rows)] = label if found else None
            rows.append((len(rows), " ".join(rng.choices(filler, k=rng.randrange(90))) + f" {body} " + " ".join(rng.choices(filler, k=30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in license_report(docs).collect()}
    for i, label in wanted.items():
        assert (label in got[i].labels.split(",")) if label else got[i].labels == "", (rows[i], got[i].labels)
    assert all(got[i].score == 1 for i in range(0, len(rows), 4))
    places = find_licenses(docs).filter("NOT fixed").collect()
    for p in places:
        at = [w.lower() for w in re.findall("[A-Za-z0-9]+", rows[p.doc_id][1])]
        assert any(at[p.first:p.first + len(template_words(key))] == template_words(key) for label, key, _ in NOTICES if label == p.label)
