"""The salted join returns exactly what a plain join returns, also for a very hot key."""

import pytest

from feedwright.operators import joins


def skewed(spark):
    # One key holds a third of the fact rows; some facts have no dimension row or a NULL key.
    facts = [(i, "hot" if i % 3 == 0 else f"k{i % 50}") for i in range(6000)]
    facts += [(10_000 + i, None) for i in range(20)] + [(20_000 + i, "orphan") for i in range(10)]
    dims = [("hot", "H"), ("hot", "H2")] + [(f"k{i}", f"D{i}") for i in range(45)] + [(None, "N")]
    big = spark.createDataFrame(facts, "fid int, key string")
    small = spark.createDataFrame(dims, "dkey string, label string")
    return big, small


def test_hot_keys_are_bounded_and_found(spark):
    big, _ = skewed(spark)
    assert joins.hot_keys(big, "key", share=0.2) == ["hot"]


@pytest.mark.parametrize("how", ["inner", "left", "left_anti", "left_semi"])
def test_salted_join_equals_plain_join(spark, how):
    big, small = skewed(spark)
    plain = big.join(small, big.key == small.dkey, how)
    salted = joins.salted_join(big, small, "key", "dkey", how, ["hot"], buckets=7)
    assert salted.columns == plain.columns
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_join_dimension_falls_back_to_salting_beyond_the_size_bound(spark):
    big, small = skewed(spark)
    broadcast = joins.join_dimension(big, small, "key", "dkey", "inner")
    shuffled = joins.join_dimension(big, small, "key", "dkey", "inner", max_rows=5, hot_share=0.2)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, broadcast.collect())) == sorted(map(tuple, shuffled.collect()))


def test_fits_broadcast_measures_rows_and_bytes(spark):
    df = spark.createDataFrame([("x" * 100,)] * 10, "s string")
    assert joins.fits_broadcast(df, max_rows=10, max_bytes=1000)
    assert not joins.fits_broadcast(df, max_rows=9, max_bytes=10_000)
    assert not joins.fits_broadcast(df, max_rows=10, max_bytes=999)


def test_empty_inputs_and_bounded_hot_key_list(spark):
    assert joins.hot_keys(spark.range(5).where("id < 0"), "id") == []
    empty = spark.createDataFrame([], "dkey string, label string")
    assert joins.fits_broadcast(empty)
    assert joins.hot_keys(spark.createDataFrame([], "key string"), "key") == []
    # Twenty equally common keys: none reaches a share of 10%, all reach 5%, none is NULL.
    rows = [(f"k{i % 20}",) for i in range(2000)] + [(None,)] * 500
    df = spark.createDataFrame(rows, "key string")
    assert joins.hot_keys(df, "key", share=0.1) == []
    found = joins.hot_keys(df, "key", share=0.03)
    assert len(found) == 20 and None not in found
    big, small = df.withColumnRenamed("key", "k"), spark.createDataFrame([("k1", "x")], "dkey string, label string")
    assert joins.join_dimension(big, small, "k", "dkey", "inner", max_rows=0, hot_share=0.03).count() == 100
