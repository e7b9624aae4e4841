"""The join for hot keys gives what a plain left join gives."""

from episcope.llm.hot_keys import join_values


def test_hot_seldom_missing_and_null_keys(spark):
    # Two keys hold most rows, one of them without a value; 2000 keys have one row each.
    keys = [7] * 900 + [8] * 900 + list(range(100, 2100)) + [None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "id int, key int")
    values = spark.createDataFrame([(k, -k) for k in [7, *range(100, 2100, 2), 9999]], "key int, value int")
    want = {(i, k, -k if k == 7 or k and k >= 100 and k % 2 == 0 else None) for i, k in enumerate(keys)}
    got = join_values(rows, values, "key").select("id", "key", "value").collect()
    assert len(got) == len(keys) and {tuple(r) for r in got} == want
    assert join_values(rows.limit(0), values, "key").count() == 0
