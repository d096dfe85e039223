"""CASE WHEN expressions, string formatting and deterministic random values."""

from __future__ import annotations

from collections.abc import Iterable
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_match(
    cases: Iterable[tuple[Column, object]], default: object = None
) -> Column:
    """Return the result of the first matching (condition, result) pair, or `default`."""
    (condition, result), *remaining_cases = cases
    case_expr = F.when(condition, result)
    for condition, result in remaining_cases:
        case_expr = case_expr.when(condition, result)
    return case_expr.otherwise(default)


def fill_template(template: str, **fields: Column) -> Column:
    """Fill each {name} in `template` with `fields[name]`, falling back to the column of that name.

    Values are inserted verbatim, and a null value is written as 'null'.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        parts.append(F.lit(literal))
        if name is not None:
            value = fields[name] if name in fields else F.col(name)
            parts.append(F.coalesce(value.cast("string"), F.lit("null")))
    return F.concat(*parts)


def format_timestamp_ntz(timestamp: Column) -> Column:
    """Format a timestamp_ntz as '2025-03-04 17:06:07'.

    `date_format` would convert through the session time zone and shift times that fall in a
    daylight saving gap.
    """
    return F.substring_index(timestamp.cast("string"), ".", 1)


def seeded_randint(key: Column, n_choices: int, seed: int) -> Column:
    """Return a uniform integer in [0, `n_choices`) that depends only on the key and seed.

    The value is the first 8 hex digits of MD5('<seed>:<key>') modulo `n_choices`, so it is
    reproducible across task retries and in other systems.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % n_choices


def seeded_fraction(key_columns: Iterable[str], seed: int) -> Column:
    """Hash the key columns to a uniform value in [0, 1), so duplicate rows get the same value."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / float(
        2**53
    )
