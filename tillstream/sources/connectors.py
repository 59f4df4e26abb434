"""Tables in an outside store, reached through its Spark connector."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillstream.operators.ranking import get_latest_per_key
from tillstream.sources.scratch import cached
from tillstream.sources.tables import TableSpec, TableUnavailable, conform_to_schema


@dataclass(frozen=True)
class Connector:
    """A Spark data source and its options, such as `org.apache.spark.sql.cassandra` or `bigquery`."""

    format: str
    options: Mapping[str, str] = field(default_factory=dict)


class ConnectorTable:
    """A table in an outside store. For upserts the store must itself keep one row per key."""

    def __init__(self, spark: SparkSession, connector: Connector, spec: TableSpec):
        self.spark = spark
        self.connector = connector
        self.spec = spec

    def __str__(self) -> str:
        """Describe the table without the connector options, which may contain credentials."""
        return f"{self.spec.name} in {self.connector.format}"

    def read_as_found(self) -> DataFrame:
        """Read the table with the store's own schema."""
        try:
            return self.spark.read.load(
                format=self.connector.format, **self.connector.options
            )
        except (PySparkException, Py4JJavaError) as error:
            cause = " ".join(str(error).splitlines()[:2])
            raise TableUnavailable(
                f"The table {self.spec.name} can't be read from its store: {cause}"
            ) from error

    def read(self) -> DataFrame:
        """Read the table with its declared schema. Values that can't be cast become null."""
        raw_df = self.read_as_found()
        if missing_columns := [
            name for name in self.spec.columns if name not in raw_df.columns
        ]:
            raise TableUnavailable(
                f"The table {self} lacks the column {missing_columns[0]}."
            )
        return raw_df.select(
            *(col(name).try_cast(dtype) for name, dtype in self.spec.columns.items())
        )

    def append(self, df: DataFrame) -> int:
        """Append the rows and return the row count. The store isn't contacted if the input is empty."""
        with cached(conform_to_schema(df, self.spec.columns)) as cached_df:
            row_count = cached_df.count()
            if row_count:
                cached_df.write.save(
                    format=self.connector.format,
                    mode="append",
                    **self.connector.options,
                )
        return row_count

    def upsert(self, df: DataFrame) -> int:
        """Upsert the rows, first deduplicating each key by precedence (if any) since tasks write in no fixed order."""
        precedence = list(self.spec.precedence)
        return self.append(
            get_latest_per_key(df, self.spec.key, precedence) if precedence else df
        )
