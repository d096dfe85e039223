"""Tests that sliced windows and joins match their unsliced equivalents and avoid task skew."""

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallymill.operators import slicing
from tallymill.operators.joins import lookup_many
from tallymill.operators.running import (
    Lead,
    LastNonNull,
    RunningSum,
    assign_ids,
    add_window_measures,
    sort_desc,
)
from tallymill.operators.slicing import SLICE_COLUMN, Slices
from tests.helpers import assert_rows_equal, create_df, get_physical_plan, to_tuples

SCHEMA = "key string, seq bigint, value bigint"

logs = st.lists(
    st.tuples(
        st.sampled_from(["hot", "hot", "hot", None, None, "", 'q"\\', "🦔", "ｚ"]),
        st.integers(-(2**63), 2**63 - 1),
        st.none() | st.none() | st.integers(-9, 9),
    ),
    min_size=60,
    max_size=150,
    unique_by=lambda row: row[1],
)


def assert_same_as_plain_window(df, slices):
    value, seq = F.col("value"), F.col("seq")
    window = Window.partitionBy(*slices.keys).orderBy("seq")
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(value).over(window), F.lit(0)),
        F.last(value, True).over(window),
        F.last(value, True).over(window.rowsBetween(Window.unboundedPreceding, -1)),
        F.lead(seq).over(window),
    )
    measures = {
        "total": RunningSum(value),
        "latest": LastNonNull(value),
        "earlier": LastNonNull(value, earlier_only=True),
        "following": Lead(seq),
    }
    assert_rows_equal(
        add_window_measures(df, slices, **measures), to_tuples(expected_df)
    )


@pytest.mark.parametrize("key", ["key", None])
@given(log=logs)
def test_measures_match_unsliced_window(spark, key, log):
    df = create_df(spark, SCHEMA, [("hot", None, 5), *log])
    assert_same_as_plain_window(df, Slices.sample(df, "seq", key=key))


def test_slice_boundaries_from_another_table_do_not_affect_results(spark):
    other_df = create_df(
        spark, SCHEMA, [(key, n, 0) for key in ("a", "b", None) for n in range(100)]
    )
    df = create_df(
        spark,
        SCHEMA,
        [(key, n, n) for key in ("a", "c", None) for n in (-9, 2, 70, 999)],
    )
    slices = Slices.sample(other_df, "seq", key="key")
    assert len(slices.cuts) > 20
    assert_same_as_plain_window(df, slices)


@given(log=logs)
def test_lookup_many_returns_one_row_per_request(spark, log):
    requests_df = create_df(spark, SCHEMA, log)
    stock_by_key = {"hot": 1, "🦔": 2, "unasked": 3}
    lookup_df = create_df(spark, "key string, stock bigint", list(stock_by_key.items()))
    result_df = lookup_many(
        requests_df, lookup_df, Slices.sample(requests_df, "seq", key="key")
    )
    expected = [
        (seq, key in stock_by_key, stock_by_key.get(key)) for key, seq, _ in log
    ]
    assert_rows_equal(result_df.select("seq", "found", "stock"), expected)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 5, 6])
def test_replicates_record_to_exactly_the_slices_of_its_key(spark, n_keys):
    requests_df = spark.range(900).select((F.col("id") % n_keys).alias("key"), "id")
    slices = Slices.sample(requests_df, "id", key="key")
    expected_df = slices.assign(requests_df).select("key", SLICE_COLUMN).distinct()
    assert_rows_equal(
        slices.replicate(spark.range(n_keys).toDF("key")), to_tuples(expected_df)
    )


@pytest.mark.parametrize("hot_key", [-1, None])
@pytest.mark.parametrize("position", ["id", "id * id * id", "xxhash64(id)"])
def test_hot_key_is_split_across_slices(spark, monkeypatch, hot_key, position):
    monkeypatch.undo()
    n_rows = 300_000
    key = F.when(F.col("id") % 3 == 0, hot_key).otherwise(F.col("id") % 5_000)
    df = spark.range(n_rows).select(key.alias("key"), F.expr(position).alias("seq"))
    slices = Slices.sample(df, "seq", key="key")
    max_rows = (
        slices.assign(df)
        .groupBy("key", SLICE_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_rows < n_rows / 15
    assert {boundary.get("key") for boundary in slices.cuts} == {hot_key}


@pytest.mark.parametrize("n_copies, n_shuffles", [(2, 1), (500, 2)])
def test_deduplication_adds_shuffle_only_for_skewed_duplicates(
    spark, n_copies, n_shuffles
):
    df = create_df(
        spark, "seq bigint", [(n,) for n in range(1_000)] + [(7,)] * n_copies
    )
    slices = Slices.sample(df, "seq")
    deduped_df = slices.distinct(df)
    assert_rows_equal(
        assign_ids(deduped_df, slices, "id"), [(n, n) for n in range(1_000)]
    )
    ranked_df = deduped_df.withColumn(
        "rank", F.rank().over(Window.partitionBy(SLICE_COLUMN).orderBy("seq"))
    )
    assert get_physical_plan(ranked_df).count("Exchange hashpartitioning") == n_shuffles


def test_slice_boundary_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(slicing, "TARGET_SLICE_ROWS", 1)
    monkeypatch.setattr(slicing, "MAX_SLICES", 100)
    assert 80 < len(Slices.sample(spark.range(1_000_000), "id").cuts) < 120


def test_ids_are_dense_and_independent_of_partitioning(spark):
    df = spark.range(0, 900, 3).toDF("seq")
    for input_df in (df.coalesce(1), df.repartition(13)):
        result_df = assign_ids(
            input_df, Slices.sample(input_df, "seq"), "id", start=2**40
        )
        assert_rows_equal(result_df, [(3 * n, 2**40 + n) for n in range(300)])


def test_sort_desc_orders_numbers_and_strings(spark):
    numbers_df = create_df(
        spark, "seq bigint, value int", [(1, 1), (2, 3), (3, 2), (4, 3)]
    )
    assert_rows_equal(
        sort_desc(numbers_df, "value", "seq"),
        [(0, 2, 3), (1, 4, 3), (2, 3, 2), (3, 1, 1)],
    )
    names_df = create_df(
        spark, "name string", [("a",), ("ab",), ("B",), ("🦔",), ("ｚ",)]
    )
    assert_rows_equal(
        sort_desc(names_df, "name"), enumerate(["🦔", "ｚ", "ab", "a", "B"])
    )
