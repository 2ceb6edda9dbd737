"""Upserts and type-2 history."""

import datetime as dt

from pyspark.sql import functions as F

from ingot.operators.merge import scd2_merge, upsert

T1, T2, T3 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 1)
DIM = ("customer_sk bigint, customer_id int, city string, contact string, valid_from timestamp, "
       "valid_to timestamp, is_current boolean")
STATES = "customer_id int, city string, contact string, load_at timestamp, load_no bigint"


def _apply(spark, dim, states):
    return scd2_merge(dim, spark.createDataFrame(states, STATES), "customer_id", ["city", "contact"],
                      ["city", "contact"], "customer_sk")


def _rows(df):
    return sorted(((r["customer_id"], r["city"], r["contact"], r["valid_from"], r["valid_to"], r["is_current"])
                   for r in df.collect()), key=lambda t: (t[0], t[3]))


def test_upsert_overwrites_matches_inserts_new_and_keeps_the_rest(spark):
    target = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    source = spark.createDataFrame([(2, None), (3, "c")], "k int, v string")
    out = {r["k"]: (r["v"], r["_action"]) for r in upsert(target, source, ["k"]).collect()}
    assert out == {1: ("a", "kept"), 2: (None, "updated"), 3: ("c", "inserted")}
    again = upsert(upsert(target, source, ["k"]).drop("_action"), source, ["k"]).drop("_action")
    assert sorted(again.collect()) == sorted(upsert(target, source, ["k"]).drop("_action").collect())


def test_history_in_one_merge_equals_load_by_load(spark):
    # Made-up customer states over three loads: a move, an unchanged load, NULL contacts on both sides.
    loads = [(1, "Oslo", None, T1, 1), (2, "Rome", "Ann", T1, 1),
             (1, "Oslo", None, T2, 2), (2, "Milan", "Ann", T2, 2), (3, "Kyiv", None, T2, 2),
             (1, "Oslo", "Bob", T3, 3), (2, "Milan", "Ann", T3, 3)]
    empty = spark.createDataFrame([], DIM)
    at_once = _apply(spark, empty, loads).drop("_action")
    step = empty
    for n in (1, 2, 3):
        step = _apply(spark, step, [s for s in loads if s[4] == n]).drop("_action")
    assert _rows(at_once) == _rows(step)
    assert _rows(at_once) == [
        (1, "Oslo", None, T1, T3, False), (1, "Oslo", "Bob", T3, None, True),
        (2, "Rome", "Ann", T1, T2, False), (2, "Milan", "Ann", T2, None, True),
        (3, "Kyiv", None, T2, None, True)]
    sks = [r["customer_sk"] for r in step.collect()]
    assert len(set(sks)) == len(sks)


def test_reapplying_the_current_state_changes_nothing(spark):
    empty = spark.createDataFrame([], DIM)
    first = _apply(spark, empty, [(1, "Oslo", None, T1, 1)]).drop("_action")
    again = _apply(spark, first, [(1, "Oslo", None, T2, 2)])
    assert again.filter(F.col("_action") != "kept").count() == 0
    assert _rows(again.drop("_action")) == _rows(first)


def test_not_null_columns_fail_the_write(spark, tmp_path):
    import pytest
    from pyspark.sql import types as T

    from ingot.operators.merge import enforce_not_null
    schema = T.StructType([T.StructField("k", T.IntegerType(), False), T.StructField("v", T.StringType(), True)])
    ok = spark.createDataFrame([(1, None)], "k int, v string")
    assert enforce_not_null(ok, schema).collect()[0]["k"] == 1
    bad = spark.createDataFrame([(None, "x")], "k int, v string")
    with pytest.raises(Exception, match="NOT NULL column k"):
        enforce_not_null(bad, schema).write.parquet(str(tmp_path / "t"))
    assert not (tmp_path / "t" / "_SUCCESS").exists()
