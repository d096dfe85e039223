"""Strict RFC 8259 JSON parsing with no type coercion.

Spark's JSON reader is lenient in two ways that no option disables, so each document is
preprocessed before parsing:

- The reader ignores trailing content after the first value. To detect it, the document is wrapped
  in an array with a random sentinel as the second element. The sentinel is parsed at that
  position only if the document was exactly one value.
- With a string schema, the reader returns the same result for 914 and "914". To distinguish them,
  a space is inserted after every quote. Outside a string this is insignificant whitespace, so
  all strings, and only strings, are parsed with a leading space.

The parsers return JSON values in this tagged form, for `as_string` and `as_int32` to decode.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.text import replace_all

_SENTINEL_KEY = f"seal_{uuid4().hex[:16]}"

_STRICT_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def parse_object(document: Column, keys: Sequence[str]) -> Column:
    """Parse the given top-level keys into a struct, with null for any missing key.

    The struct is null unless the document is exactly one object. For duplicate keys, the last
    value is used.
    """
    tagged_fields = ", ".join(f"` {key}`: string" for key in keys)

    def unpack(elements: Column) -> Column:
        parsed = F.get(elements, 0)
        sentinel = F.get(elements, 1)

        def get_field(key: str) -> Column:
            has_key = F.array_contains(F.json_object_keys(document), key)
            return F.coalesce(parsed[f" {key}"], F.when(has_key, "null")).alias(key)

        return F.when(
            sentinel[_SENTINEL_KEY] & parsed.isNotNull(),
            F.struct(*map(get_field, keys)),
        )

    element_type = f"struct<{tagged_fields}, {_SENTINEL_KEY}: boolean>"
    return _parse_with_sentinel(
        document, element_type, f'{{"{_SENTINEL_KEY}":true}}', unpack
    )


def parse_value(document: Column) -> Column:
    """Return the document's value, or null if it is JSON null or not exactly one value."""

    def unpack(elements: Column) -> Column:
        return F.when(F.get(elements, 1) == _SENTINEL_KEY, F.get(elements, 0))

    return _parse_with_sentinel(document, "string", f'"{_SENTINEL_KEY}"', unpack)


def as_string(value: Column) -> Column:
    """Decode a JSON string value, returning null for any other type."""
    return F.when(
        value.startswith(" "), replace_all(F.substr(value, F.lit(2)), {'" ': '"'})
    )


def as_int32(value: Column) -> Column:
    """Decode an integer literal in the signed 32-bit range as a bigint.

    Return null for anything else, including out-of-range integers, "7", 7.0 and 7e0.
    """
    return F.when(~value.startswith(" "), value.try_cast("int")).cast("bigint")


def _parse_with_sentinel(
    document: Column,
    element_type: str,
    sentinel: str,
    unpack: Callable[[Column], Column],
) -> Column:
    # The first two replacements normalize all quotes inside strings to \", so that each one gets
    # the space that `as_string` later removes.
    tagged = replace_all(document, {r"\\": r"\u005c", r"\u0022": r"\"", '"': '" '})
    parsed = F.from_json(
        F.concat(F.lit(f'{{"{_SENTINEL_KEY}":['), tagged, F.lit(f",{sentinel}]}}")),
        f"{_SENTINEL_KEY} array<{element_type}>, unreadable string",
        _STRICT_OPTIONS,
    )
    # Bind the result in a lambda so `from_json` runs once, however often `unpack` references it.
    return F.transform(
        F.array(parsed),
        lambda row: F.when(row["unreadable"].isNull(), unpack(row[_SENTINEL_KEY])),
    )[0]
