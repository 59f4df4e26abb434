"""Type coercion for store tables delivered as strings. Columns absent from the input are skipped."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from tillstream.functions.numbers import nan_to_null
from tillstream.functions.text import read_number, read_time


def _coerce_number(value: Column, kind: str) -> Column:
    return read_number(value) if kind == "string" else value.try_cast("double")


def _coerce_timestamp(value: Column, kind: str) -> Column:
    return value if kind == "timestamp" else read_time(value.cast("string"))


def _coerce_metric(value: Column, kind: str) -> Column:
    return value if kind == "bigint" else _coerce_number(value, kind)


def _convert_columns(
    df: DataFrame, converters: Mapping[str, Callable[[Column, str], Column]]
) -> DataFrame:
    return df.withColumns(
        {
            name: converters[name](col(name), dtype)
            for name, dtype in df.dtypes
            if name in converters
        }
    )


def coerce_events(events: DataFrame) -> DataFrame:
    """Coerce `price` to a number and `event_time` to a timestamp. Unparseable values become null."""
    return _convert_columns(
        events, {"price": _coerce_number, "event_time": _coerce_timestamp}
    )


def coerce_totals(totals: DataFrame) -> DataFrame:
    """Coerce `event_count` and `total_revenue` to numbers. Unparseable values become null."""
    return _convert_columns(
        totals, {"event_count": _coerce_metric, "total_revenue": _coerce_metric}
    )


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every double column."""
    return df.withColumns(
        {name: nan_to_null(col(name)) for name, dtype in df.dtypes if dtype == "double"}
    )
