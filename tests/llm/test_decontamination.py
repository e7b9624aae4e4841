"""Benchmark windows found in documents, against a brute-force search."""

import hashlib
import random
import re

from episcope.llm.decontamination import contamination_report, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def brute_force(docs, items, size=10):
    windows = [(i, w[k:k + size]) for i, text in items if (w := WORD.findall(lower(text)))
               for k in range(max(1, len(w) - size + 1))]
    out = []
    for doc_id, text in docs:
        words, hit, ids = WORD.findall(lower(text)), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k:k + len(window)] == window:
                    hit |= set(range(k, k + len(window)))
                    ids.add(str(item))
        joined = ",".join(sorted(ids)).encode()
        out.append((doc_id, len(words), len(hit), len(ids), hashlib.sha256(joined).hexdigest(), bool(hit)))
    return sorted(out, key=str)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    vocabulary = ["the", "of", "A", "é", "x1", "rare", "word", "test"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randrange(8, 30))) for _ in range(12)]
    items = [*enumerate(texts), (20, "THE"), (21, None), (22, "..."), (3, texts[3]), (9, "a " * 30)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(60)))) for i in range(40)]
    docs += [(100, f"Start, {texts[0].upper()}!\n{texts[1]}"), (101, None), (102, ""), (103, "a-a " * 40), (103, "a-a " * 40)]
    d = spark.createDataFrame([(*r, "x") for r in docs], "doc_id long, text string, n_words string")
    b = spark.createDataFrame(items, "item_id long, text string")
    assert sorted(map(tuple, contamination_report(d, b).collect()), key=str) == brute_force(docs, items)
    clean = {r[0] for r in brute_force(docs, items) if not r[5]}
    kept = remove_contaminated(d, b)
    assert kept.columns == d.columns and {r.doc_id for r in kept.collect()} == clean
    assert contamination_report(d.limit(0), b).count() == 0
    assert contamination_report(d, b.limit(0)).filter("contaminated").count() == 0
