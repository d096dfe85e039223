"""Parse request URI components. Malformed input returns null instead of raising an error.

Spark's `parse_url` rejects the whole URI if one escape is invalid, and its casts accept ' 1' and
'yes'. These expressions validate each component strictly and independently.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"
_LITERAL_REPLACEMENT_CHARACTER = f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}"


def extract_path(uri: Column) -> Column:
    """Return the part of the URI before the first '?'."""
    return F.substring_index(uri, "?", 1)


def extract_raw_parameter(uri: Column, name: str) -> Column:
    """Return a query parameter's first value, undecoded: null if absent, empty if valueless."""
    pattern = rf"\A[^?]*+\?(?:|(?s:.*?)&){re.escape(name)}(?:=([^&]*+))?(?:&|\z)"
    return F.when(
        uri.contains(name) & uri.rlike(pattern), F.regexp_extract(uri, pattern, 1)
    )


def decode_query_value(raw: Column) -> Column:
    """Percent-decode as UTF-8 with '+' as a space. Invalid escapes or invalid UTF-8 give null."""
    # The decoder turns invalid UTF-8 into U+FFFD, so check for one that wasn't in the input.
    probe = F.try_url_decode(F.regexp_replace(raw, _LITERAL_REPLACEMENT_CHARACTER, "_"))
    is_valid = ~raw.rlike(_INVALID_ESCAPE) & ~probe.contains(_REPLACEMENT_CHARACTER)
    return F.when(~raw.contains("%") | is_valid, F.try_url_decode(raw))


def decode_path_segment(raw: Column) -> Column:
    """Decode like `decode_query_value`, but treat '+' as a literal."""
    return decode_query_value(F.replace(raw, F.lit("+"), F.lit("%2B")))


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse optionally signed ASCII digits as a bigint, if the number fits in `sql_type`."""
    return (
        F.regexp_substr(text, F.lit(r"\A[+-]?[0-9]+\z"))
        .try_cast(sql_type)
        .cast("bigint")
    )


def parse_boolean(text: Column) -> Column:
    """Parse 'true' or 'false' (case-insensitive) as a boolean."""
    return F.regexp_substr(text, F.lit(r"(?i)\A(?:true|false)\z")).try_cast("boolean")
