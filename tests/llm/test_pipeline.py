"""The corpus pipeline end to end on a small test folder."""

import os
import random

import corpus_pipeline
from support import data_root


def test_stages_take_effect(spark):
    folder = os.path.join(data_root(), "odd")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = corpus_pipeline.run(spark, folder)
    assert out.columns == [*docs.columns, "token_ids", "token_ends"]
    kept = {r.doc_id for r in out.select("doc_id").collect()}
    assert 0 < len(kept) < docs.count()
    assert out.filter("text rlike 'AKIA[A-Z0-9]{16}' or size(token_ids) = 0").count() == 0


def test_each_stage_takes_out_its_own_document(spark, scratch):
    """Ids are missing or repeated, and columns are named like those that stages compute; all texts are made up."""
    rng = random.Random(11)

    def prose(n):
        return " ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "ta", "su"], k=rng.randrange(1, 4))) for _ in range(n))

    texts, passage = [prose(90) for _ in range(40)], prose(12)
    leaking, careless = prose(600), prose(600)
    secret = "db_pwd = 'Xk29fLq8Zt7Rm3'"
    rows = [(1, t) for t in texts] + [(None, texts[3]), (None, "too short"), (1, f"{leaking} {passage}"), (7, f"{careless} {secret}")]
    names = ["kept", "n_words", "_row", "contaminated", "component_id"]
    spark.createDataFrame([(i, t, "en", *[f"{n}{k}" for n in names]) for k, (i, t) in enumerate(rows)],
                          "doc_id long, text string, lang string, " + ", ".join(f"{n} string" for n in names)).coalesce(1).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    places = []
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, scratch)
        assert docs.columns == ["doc_id", "text", "lang", *names]
        kept = docs.collect()
        assert all(r[f"{n}"] == f"{n}{r.kept[4:]}" for r in kept for n in names)
        places.append({int(r.kept[4:]) for r in kept})
    whole = set(range(44))
    assert places == [whole - {41}, whole - {40, 41}, whole - {40, 41, 42}, whole - {40, 41, 42}]
    assert [r.text for r in kept if r.doc_id == 7] == [f"{careless} db_pwd = '[secret]'"]


def test_first_stage_tells_scripts_apart(spark):
    """One made-up text is prose in Chinese characters that are no words, each standing for a letter."""
    rng = random.Random(12)
    texts = [" ".join("".join(rng.choices(["ka", "lo", "mi", "ren", "ta", "su"], k=rng.randrange(1, 4))) for _ in range(90))
             for _ in range(60)]
    first = 0x4E00 + (ord("a") - 0x4E00) % 26
    texts.append("".join(c if c == " " else chr(first + ord(c) - ord("a")) for c in texts[0]))
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.drop_low_quality(spark, docs, "").collect()} == set(range(60))
