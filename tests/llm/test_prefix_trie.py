"""The conversation trie against one built from dictionaries; all turns are made up for the tests."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np

from episcope.llm.prefix_trie import prefix_trie, subtree_sums

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain(rows, others=()):
    turns = defaultdict(list)
    for conv_id, turn, role, text, _ in rows:
        if conv_id is not None:
            turns[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(set), defaultdict(list)
    for conv_id in {*turns, *others}:
        told = tuple(t[2:] for t in sorted(turns[conv_id]))
        for depth in range(len(told) + 1):
            members[told[:depth]].add(conv_id)
        ends[told].append(conv_id)
    out = set()
    for node, of in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = {n[:len(n) - 1] for n in members if n}
        out.add((min(of), len(node), min(members[node[:-1]]) if node else None, len(of),
                 sum(n != () and n[:-1] == node for n in members), sum(n not in children for n in below),
                 sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                 sha256(",".join(map(str, sorted(ends[node]))).encode()).hexdigest()))
    return out


def test_equals_plain_trie_with_odd_rows(spark):
    rng = random.Random(6)
    rows = [(c, t, rng.choice(["user", "assistant"]), rng.choice(["a", "é", "ok"]), "x")
            for c in range(0, 60_000, 300) for t in range(rng.randrange(7))]
    long = [(t, None if t % 3 else "user", f"t{t % 5}") for t in range(700)]
    rows += [(c, t, role, text, None) for c, size in ((7, 700), (8, 700), (9, 600), (10, 300)) for t, role, text in long[:size]]
    rows += [(11, None, None, None, "x"), (11, None, None, None, "x"), (11, 0, "user", "a", "x"), (None, 0, "user", "a", "x")]
    others = [(12,), (7,), (None,), (-3,)]
    made = prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(5), spark.createDataFrame(others, "conv_id long")).collect()
    assert len(made) == len(set(made))
    assert {tuple(r) for r in made} == plain(rows, {12, -3})


def test_a_single_end_and_no_conversations(spark):
    nobody = spark.createDataFrame([], SCHEMA)
    assert prefix_trie(nobody).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(nobody, spark.createDataFrame([(5,)], "conv_id long")).collect()] == [(5, 0, None, 1, 0, 1, 0)]


def test_subtree_sums_of_large_trees():
    rng = random.Random(2)
    for size in (1, 2, 65, 3000):
        levels = [1]
        while len(levels) < size:
            levels.append(rng.randrange(max(2, levels[-1] - 30 * (rng.random() < 0.1)), levels[-1] + 2))
        values = np.array([[1] * size, range(size)])
        found = subtree_sums(np.array(levels), values)
        for i in range(size):
            last = next((j for j in range(i + 1, size) if levels[j] <= levels[i]), size)
            assert found[:, i].tolist() == [last - i, sum(range(i, last))]
