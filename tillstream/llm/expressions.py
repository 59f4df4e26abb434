"""Helpers for large column expressions, mainly to avoid re-evaluating expensive ones.

Catalyst inlines a column's expression into the filters and lambdas that use it. For an array over a whole text, this
turns linear work into quadratic. `let` and `with_computed_column` prevent that inlining.
"""

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, from_json, lit, transform


def array_literal(values: Sequence, element_type: str) -> Column:
    """Build a constant array of any size and nesting depth as a single plan node."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` only once regardless of how often `body` references it."""
    return transform(array(value), lambda x: body(x))[0]


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Like `withColumn`, but downstream filters and projections reuse the value instead of recomputing it."""
    return df.withColumn(name, explode(array(value)))


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns."""
    name = unused_column_name(df, "_record")
    df = with_computed_column(df, name, struct_col)
    return df.withColumns(
        {field: col(name)[field] for field in df.schema[name].dataType.names}
    ).drop(name)
