"""Tests for element stream sources, transformations and aggregations."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tallymill.operators import elements
from tallymill.operators.projection import format_messages, map_cases, map_values
from tallymill.sources.sequences import (
    empty_source,
    list_source,
    sequence_source,
    single_source,
)
from tests.helpers import assert_rows_equal, create_df


def test_bounded_sources(spark):
    assert_rows_equal(sequence_source(spark, -1, 1), [(0, -1), (1, 0), (2, 1)])
    assert_rows_equal(sequence_source(spark, 2**63 - 1, 2**63 - 1), [(0, 2**63 - 1)])
    assert_rows_equal(sequence_source(spark, 1, 0), [])
    assert_rows_equal(list_source(spark, [5, None, 5]), [(0, 5), (1, None), (2, 5)])
    assert_rows_equal(list_source(spark, []), [])
    assert_rows_equal(single_source(spark, "hello", "string"), [(0, "hello")])
    assert_rows_equal(empty_source(spark), [])
    assert empty_source(spark).dtypes == sequence_source(spark, 1, 3).dtypes


def test_map_then_take(spark):
    doubled_df = map_values(sequence_source(spark, 1, 10), element=F.col("element") * 2)
    sequenced_df = doubled_df.withColumnRenamed("element_no", "seq")
    result_df = elements.take_first(sequenced_df, 5, order_by="seq")
    assert_rows_equal(
        result_df.select("element_no", "element"), enumerate([2, 4, 6, 8, 10])
    )


@pytest.mark.parametrize("n", [0, 3, 1_200])
def test_take_first_per_stream(spark, n):
    df = spark.range(3_000).select(
        F.col("id").alias("seq"), (F.col("id") % 2).alias("name")
    )
    result_df = elements.take_first(df, n, order_by="seq", by="name")
    assert_rows_equal(result_df, [(seq, seq % 2, seq // 2) for seq in range(2 * n)])


def test_fold_sum_adds_seed_once(spark):
    df = sequence_source(spark, 1, 100).repartition(7)
    assert_rows_equal(elements.fold_sum(df, "element"), [(100, 5_050)])
    assert_rows_equal(elements.fold_sum(df, "element", seed=50), [(100, 5_100)])
    assert_rows_equal(
        elements.fold_sum(empty_source(spark), "element", seed=50), [(0, 50)]
    )


def test_reduce_first_and_last(spark):
    df = sequence_source(spark, 1, 10)
    assert_rows_equal(
        elements.reduce_sum(df, "element", strict=True), [(55, "sum: 55")]
    )
    assert_rows_equal(
        elements.first_and_last(df, "element", "element_no"), [(1, 10, False)]
    )


def test_empty_stream_fails_in_strict_mode(spark):
    empty_df = empty_source(spark)
    assert_rows_equal(
        elements.reduce_sum(empty_df, "element"), [(None, "stream failure!")]
    )
    with pytest.raises(SparkRuntimeException, match="no elements"):
        elements.reduce_sum(empty_df, "element", strict=True).collect()
    with pytest.raises(SparkRuntimeException, match="no elements"):
        elements.first_and_last(
            empty_df, "element", "element_no", strict=True
        ).collect()


def test_map_cases_uses_first_match(spark):
    df = sequence_source(spark, 1, 3).drop("element_no")
    cases = [(F.col("element") == 1, "one"), (F.col("element") < 3, "few")]
    assert_rows_equal(map_cases(df, "size", cases), [(1, "one"), (2, "few")])
    assert_rows_equal(
        map_cases(df, "size", cases, "many"), [(1, "one"), (2, "few"), (3, "many")]
    )


def test_format_messages_inserts_values_verbatim(spark):
    df = create_df(spark, "a string, b bigint", [("{b} %s\n", None)])
    assert (
        format_messages(df, "text", "{{100%}} {a}|{b}").first().text
        == "{100%} {b} %s\n|null"
    )
