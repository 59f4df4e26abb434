"""The time range of a micro-batch, used to read only the stored rows that the batch can affect."""

from datetime import timedelta
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, timestamp_micros, unix_micros

from tillstream.functions.clock import to_micros


class Horizon(NamedTuple):
    """Time bounds in epoch microseconds. Used as filter literals so predicate pushdown can skip older Parquet files."""

    first: int
    last: int

    @classmethod
    def of(cls, df: DataFrame, start_col: str, end_col: str) -> Self | None:
        """Return the range from the minimum of `start_col` to the maximum of `end_col`, or None if `df` is empty."""
        min_micros, max_micros = df.agg(
            unix_micros(F.min(start_col)), unix_micros(F.max(end_col))
        ).first()
        return None if min_micros is None else cls(min_micros, max_micros)

    def start(self, lookback: timedelta = timedelta()) -> Column:
        return timestamp_micros(lit(self.first - to_micros(lookback)))

    def end(self, lookahead: timedelta = timedelta()) -> Column:
        return timestamp_micros(lit(self.last + to_micros(lookahead)))
