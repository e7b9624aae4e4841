"""The range-partitioned rank equals a brute-force rank, also when one group dominates."""

import random

from pyspark.sql import functions as F

from episcope.operators.ranking import rank_within_groups, top_n_per_group


def test_rank_matches_brute_force_on_skewed_groups(spark):
    rnd = random.Random(5)
    rows = [("HOT", i, float(rnd.randint(0, 50))) for i in range(3000)]
    rows += [(f"S{g}", i, float(rnd.randint(0, 5))) for g in range(20) for i in range(rnd.randint(1, 30))]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = {(r.g, r.id): (r["rank"], r.group_rows)
           for r in rank_within_groups(df, ["g"], [F.col("v").asc()], num_partitions=16).collect()}
    by_group = {}
    for g, i, v in rows:
        by_group.setdefault(g, []).append(v)
    for g, i, v in rows:
        vals = by_group[g]
        assert got[(g, i)] == (1 + sum(1 for x in vals if x < v), len(vals))


def test_top_n_per_group(spark):
    df = spark.createDataFrame([("a", i, i % 7) for i in range(50)] + [("b", 1, 3)], "g string, id int, v int")
    got = top_n_per_group(df, ["g"], [F.col("v").desc(), F.col("id").asc()], 3).collect()
    a = [(r.id, r["rank"]) for r in sorted(got, key=lambda r: (r.g, r["rank"])) if r.g == "a"]
    assert a == [(6, 1), (13, 2), (20, 3)]
    assert len([r for r in got if r.g == "b"]) == 1


def test_rank_keeps_null_group_as_its_own_group(spark):
    rows = [(None, 1, 3.0), (None, 2, 1.0), ("a", 3, 2.0), ("a", 4, 2.0), (None, 5, 1.0)]
    df = spark.createDataFrame(rows, "g string, id int, v double")
    got = {r.id: (r.g, r["rank"], r.group_rows)
           for r in rank_within_groups(df, ["g"], [F.col("v").asc()], num_partitions=3).collect()}
    assert got == {1: (None, 3, 3), 2: (None, 1, 3), 5: (None, 1, 3), 3: ("a", 1, 2), 4: ("a", 1, 2)}
    assert rank_within_groups(df, ["g"], [F.col("v").asc()]).columns == ["g", "id", "v", "group_rows", "rank"]
