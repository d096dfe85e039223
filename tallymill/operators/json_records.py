"""JSON serialization and schema validation for flat, strictly typed records."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.strict_json import as_int32, as_string, parse_object
from tallymill.functions.values import first_match
from tallymill.operators.projection import compute_once

_DECODERS = {"string": as_string, "int32": as_int32}
_SQL_TYPES = {"string": "string", "int32": "bigint"}


@dataclass(frozen=True)
class JsonField:
    """A JSON field and the column it maps to. A field without a default is required."""

    name: str
    column: str
    kind: Literal["string", "int32"]
    default: str | int | None = None


@dataclass(frozen=True)
class RecordFormat:
    members: tuple[JsonField, ...]

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.members]

    def encode(self, get_column: Callable[[str], Column] = F.col) -> Column:
        """Serialize a record as a single-line JSON object, resolving fields with `get_column`."""
        return F.to_json(
            F.struct(*(get_column(f.column).alias(f.name) for f in self.members))
        )

    def decode(self, document: Column) -> Column:
        """Parse the output of `encode` into a struct. Use `ingest_json` for external documents."""
        json_fields = ", ".join(
            f"`{f.name}`: {_SQL_TYPES[f.kind]}" for f in self.members
        )
        struct_fields = ", ".join(
            f"`{f.column}`: {_SQL_TYPES[f.kind]}" for f in self.members
        )
        return F.from_json(document, f"struct<{json_fields}>").cast(
            f"struct<{struct_fields}>"
        )


def ingest_json(df: DataFrame, document: Column, schema: RecordFormat) -> DataFrame:
    """Validate each row's JSON document, adding the schema's columns and a `reject_reason`.

    Rejected rows have nulls in the schema's columns and get the first reason that applies:

    - 'malformed': the document is not exactly one strict JSON object;
    - 'missing_field': a required field is absent;
    - 'wrong_type': a field is present with a different type, including JSON null.

    Fields not declared in the schema are ignored.
    """
    field_names = [field.name for field in schema.members]
    parsed = compute_once(df, _object=parse_object(document, field_names))

    missing_checks = [F.lit(False)]
    wrong_type_checks = []
    values = []
    for field in schema.members:
        raw = F.col("_object")[field.name]
        value = _DECODERS[field.kind](raw)
        wrong_type_checks.append(raw.isNotNull() & value.isNull())
        values.append(F.coalesce(value, F.lit(field.default)).alias(field.column))
        if field.default is None:
            missing_checks.append(raw.isNull())
    reason = first_match(
        [
            (F.isnull("_object"), "malformed"),
            (reduce(or_, missing_checks), "missing_field"),
            (reduce(or_, wrong_type_checks), "wrong_type"),
        ]
    )

    validated = compute_once(parsed, reject_reason=reason, _values=F.struct(*values))
    valid_values = F.when(F.isnull("reject_reason"), F.col("_values"))
    columns = [valid_values[name].alias(name) for name in schema.columns]
    return validated.select(*df.columns, *columns, "reject_reason")
