"""Transformations and aggregations over ordered streams of elements.

`by` names the grouping columns that identify a stream, so many streams are processed in one pass.
A row with a null value is not an element, but its stream still appears in the results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.strict_json import as_int32, as_string, parse_value
from tallymill.operators.projection import compute_once, map_cases
from tallymill.operators.running import assign_ids
from tallymill.operators.slicing import Slices

# The (label, code) for each known element value, and the default for all other values.
VALUE_CASES = {1: ("first", 42), 2: ("second", 65)}
DEFAULT_CASE = ("unknown", 999)

# Message text for replies and reports.
ECHO_PREFIX = "send back "
SUM_PREFIX = "sum: "
FAILURE_REPORT = "stream failure!"


def take_first(
    df: DataFrame, n: int, order_by: str, by: str | None = None
) -> DataFrame:
    """Return the first `n` rows of each stream, with a 0-based `element_no`."""
    # Up to this threshold, Spark applies the per-group limit within each task before the shuffle.
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n > threshold:
        numbered = assign_ids(df, Slices.sample(df, order_by, key=by), "element_no")
        return numbered.where(F.col("element_no") < n)
    window = (
        Window.orderBy(order_by)
        if by is None
        else Window.partitionBy(by).orderBy(order_by)
    )
    top_n = df.withColumn("_rank", F.row_number().over(window)).where(
        F.col("_rank") <= n
    )
    return top_n.withColumn("element_no", F.col("_rank").cast("bigint") - 1).drop(
        "_rank"
    )


def fold_sum(
    df: DataFrame, column: str, seed: int = 0, by: Sequence[str] = ()
) -> DataFrame:
    """Return each stream's `n_elements` and `total` (`seed` plus the sum of its elements)."""
    total = F.coalesce(F.sum(column), F.lit(0)) + seed
    return df.groupBy(*by).agg(
        F.count(column).alias("n_elements"), total.alias("total")
    )


def reduce_sum(
    df: DataFrame, column: str, by: Sequence[str] = (), strict: bool = False
) -> DataFrame:
    """Return each stream's `total` and a formatted `report` message.

    An empty stream has no sum. It is reported as a failure, or fails the job if `strict`.
    """
    total = _require_non_null(F.sum(column), strict)
    report = F.coalesce(
        F.concat(F.lit(SUM_PREFIX), total.cast("string")), F.lit(FAILURE_REPORT)
    )
    return df.groupBy(*by).agg(total.alias("total"), report.alias("report"))


def first_and_last(
    df: DataFrame,
    column: str,
    order_by: str,
    by: Sequence[str] = (),
    strict: bool = False,
) -> DataFrame:
    """Return each stream's `first_element` and `last_element`.

    An empty stream has neither. It is marked as `failed`, or fails the job if `strict`.
    """
    return df.groupBy(*by).agg(
        _require_non_null(first_value(column, order_by), strict).alias("first_element"),
        _require_non_null(last_value(column, order_by), strict).alias("last_element"),
        (F.count(column) == 0).alias("failed"),
    )


def first_value(column: str, order_by: str) -> Column:
    """Build an aggregate that returns the non-null value with the lowest `order_by`."""
    return F.min_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def last_value(column: str, order_by: str) -> Column:
    """Build an aggregate that returns the non-null value with the highest `order_by`."""
    return F.max_by(column, F.when(F.isnotnull(column), F.col(order_by)))


def label_values(df: DataFrame, column: str) -> DataFrame:
    """Add each element's `case_label` and `case_code`."""

    def build_case(label: str, code: int) -> Column:
        code_column = F.lit(code).cast("bigint")
        return F.struct(
            F.lit(label).alias("case_label"), code_column.alias("case_code")
        )

    cases = [
        (F.col(column) == value, build_case(*case))
        for value, case in VALUE_CASES.items()
    ]
    return map_cases(df, "_case", cases, build_case(*DEFAULT_CASE)).select(
        *df.columns, "_case.*"
    )


def answer_by_type(df: DataFrame, column: str) -> DataFrame:
    """Add a `reply_text` for JSON strings and a `reply_number` for JSON integers.

    Strings are echoed and 32-bit integers are doubled. Rows with any other value are dropped.
    """

    def build_reply(text: Column, number: Column) -> Column:
        return F.struct(text.alias("reply_text"), number.alias("reply_number"))

    parsed = compute_once(
        df.where(F.isnotnull(column)), _value=parse_value(F.col(column))
    )
    text = as_string(F.col("_value"))
    number = as_int32(F.col("_value"))
    null = F.lit(None)
    cases = [
        (text.isNotNull(), build_reply(F.concat(F.lit(ECHO_PREFIX), text), null)),
        (number.isNotNull(), build_reply(null, number * 2)),
    ]
    return map_cases(parsed, "_reply", cases).select(*df.columns, "_reply.*")


def _require_non_null(result: Column, strict: bool) -> Column:
    return (
        F.coalesce(result, F.raise_error("the stream has no elements"))
        if strict
        else result
    )
