"""Row-wise transformations for batch and streaming, chainable with `DataFrame.transform`."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.values import fill_template, first_match


def map_values(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add or replace columns, with exactly one output row for each input row."""
    return rows.withColumns(expressions)


def map_cases(
    rows: DataFrame,
    column: str,
    cases: Iterable[tuple[Column, object]],
    default: object = None,
) -> DataFrame:
    """Set `column` from the first matching case. Without a default, unmatched rows are dropped."""
    if default is not None:
        return rows.withColumn(column, first_match(cases, default))
    return compute_once(rows, **{column: first_match(cases)}).where(
        F.col(column).isNotNull()
    )


def format_messages(
    rows: DataFrame, column: str, template: str, **fields: Column
) -> DataFrame:
    """Render `template` into `column`, filling each {placeholder} from `fields` or the row."""
    return rows.withColumn(column, fill_template(template, **fields))


def compute_once(rows: DataFrame, **expressions: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With `withColumns`, predicate pushdown inlines the expression at every reference to the column
    in a later filter. Filters on a generator's output are not pushed below the generator.
    """
    values = F.struct(*(value.alias(name) for name, value in expressions.items()))
    return rows.select("*", F.inline(F.array(values)))
