"""Near-duplicate groups against all pairs, and components against a plain search."""

import random
import re

import corpus_pipeline
import pytest
from episcope.llm.components import connected_components
from episcope.llm.near_duplicates import group_duplicates, keep_one_of_each


def shingle_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def smallest_reachable(ids, linked):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    return root


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("size, percent, chunks", [(3, 85, 13), (5, 80, 16)])
def test_groups_equal_all_pairs(spark, size, percent, chunks):
    rng = random.Random(8)
    base = [f"b{i}" for i in range(150)]
    texts = [edited(rng, base, rng.randrange(9)) for _ in range(70)]  # similarities on both sides of the limit
    chain = [f"c{i}" for i in range(100)]
    for _ in range(12):  # each version is near the one before it only
        chain = edited(rng, chain, 3).split()
        texts.append(" ".join(chain))
    texts += [f"own {i} text of {i * 7} words" for i in range(20)]
    texts += [None, None, "", " \n", "one", "ONE", "one two", "one two three", "One  two three", texts[0], texts[0].upper()]
    rng.shuffle(texts)
    sets = [shingle_set(t, size) for t in texts]
    linked = [(i, j) for i in range(len(sets)) for j in range(i)
              if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    want = smallest_reachable(range(len(sets)), linked)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, keys string")
    got = {r.doc_id: r for r in group_duplicates(docs, size, percent, chunks).collect()}
    assert {i: r.component_id for i, r in got.items()} == want
    assert all(r.n_shingles == len(sets[i]) and r.kept == (want[i] == i) for i, r in got.items())
    kept = keep_one_of_each(docs, size, percent, chunks)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i in want if want[i] == i)


def test_pipeline_drops_a_copy_with_a_fifth_added(spark):
    words = [f"w{i}" for i in range(1200)]
    docs = spark.createDataFrame([(1, " ".join(words[:1000])), (2, " ".join(words))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()] == [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_duplicates(docs).count() == keep_one_of_each(docs).count() == 0


def test_components(spark):
    rng = random.Random(3)
    edges = [(i, i + 1) for i in range(40)] + [(rng.randrange(50, 120), rng.randrange(50, 120)) for _ in range(45)]
    edges += [(200, 200 + i) for i in range(1, 30)] + [(7, 7)]
    want = smallest_reachable({v for e in edges for v in e}, edges)
    got = {r.vertex: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {v: r for v, r in want.items() if v in got} and len(got) >= len(want) - 8
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
