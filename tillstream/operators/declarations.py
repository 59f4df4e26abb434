"""Column constraints for warehouse tables, so exports can filter out rows the target table would reject."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, length, lit, struct, when
from pyspark.sql.types import StructType

from tillstream.functions.numbers import is_finite

_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


@dataclass(frozen=True)
class ColumnConstraints:
    """Not-null, finite-value, maximum-length and type constraints on columns."""

    required: Sequence[str] = ()
    finite: Sequence[str] = ()
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    types: Mapping[str, str] = field(default_factory=dict)

    def with_schema(self, schema: StructType) -> Self:
        """Return these constraints merged with those implied by a table schema."""
        types = {
            column.name: column.metadata.get(
                _CHAR_VARCHAR_METADATA_KEY, column.dataType.simpleString()
            )
            for column in schema
        }
        length_matches = {
            name: re.fullmatch(r"(?:var)?char\((\d+)\)", dtype)
            for name, dtype in types.items()
        }
        return type(self)(
            [
                *self.required,
                *(column.name for column in schema if not column.nullable),
            ],
            self.finite,
            {
                **{
                    name: int(match[1])
                    for name, match in length_matches.items()
                    if match
                },
                **self.max_lengths,
            },
            {
                **{
                    name: dtype
                    for name, dtype in types.items()
                    if not length_matches[name]
                },
                **self.types,
            },
        )

    def faults(self, columns: Sequence[str]) -> Column:
        """Return an array of (`column_name`, `reason`) structs, one per given column that violates a constraint."""
        checks = (
            struct(lit(name).alias("column_name"), self._reason(name).alias("reason"))
            for name in columns
        )
        return F.filter(array(*checks), lambda check: check.reason.isNotNull())

    def holds(self, columns: Sequence[str]) -> Column:
        return coalesce(*map(self._reason, columns)).isNull()

    def _reason(self, name: str) -> Column:
        value = col(name)
        reason = when(
            value.isNull(),
            lit("missing" if name in self.required else None).cast("string"),
        )
        if name in self.finite:
            reason = reason.when(~is_finite(value), "not_finite")
        if name in self.max_lengths:
            reason = reason.when(length(value) > self.max_lengths[name], "too_long")
        if name in self.types:
            reason = reason.when(
                value.try_cast(self.types[name]).isNull(), "wrong_type"
            )
        return reason
