"""The skew-safe lookup returns exactly what a plain join returns, with and without hot keys."""

from ingot.operators.joins import lookup, skew_safe_lookup


def test_skew_safe_lookup_equals_plain_join(spark):
    # One key holds most rows, one fact key is NULL and one has no dimension row.
    facts = [(1, i) for i in range(50)] + [(2, 100), (3, 101), (None, 102)]
    fact = spark.createDataFrame(facts, "k int, v int")
    dim = spark.createDataFrame([(1, "one"), (2, "two")], "k int, name string")
    plain = sorted(fact.join(dim, ["k"], "left").collect(), key=str)
    for hot_rows in (1, 10, 1000):
        assert sorted(skew_safe_lookup(fact, dim, ["k"], "left", hot_rows).collect(), key=str) == plain
    assert sorted(lookup(fact, dim, ["k"], "left", broadcast_rows=0, hot_rows=5).collect(), key=str) == plain
    inner = sorted(fact.join(dim, ["k"]).collect(), key=str)
    assert sorted(skew_safe_lookup(fact, dim, ["k"], "inner", 10).collect(), key=str) == inner


def test_keep_keys_broadcast_and_salted_paths_agree(spark):
    from ingot.operators.joins import keep_keys
    # One made-up batch holds most rows; another has no rows at all.
    rows = [("b1", i) for i in range(40)] + [("b2", 100), ("b3", 101), (None, 102)]
    df = spark.createDataFrame(rows, "_batch_id string, v int")
    keys = spark.createDataFrame([("b1",), ("b3",), ("b9",)], "_batch_id string")
    want = sorted(df.join(keys, "_batch_id", "left_semi").collect(), key=str)
    assert sorted(keep_keys(df, keys, "_batch_id").collect(), key=str) == want
    assert sorted(keep_keys(df, keys, "_batch_id", broadcast_rows=0, salt_buckets=4).collect(), key=str) == want
