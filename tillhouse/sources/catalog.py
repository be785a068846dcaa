"""Register stored tables and their views in the Spark SQL catalog."""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import file_io_settings
from tillhouse.sources.filesystem import Folder
from tillhouse.sources.table import Table


@dataclass(frozen=True)
class Database:
    """A database in the session catalog. Its tables are external, so it manages no data."""

    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls, spark: SparkSession, location: str, name: str | None = None
    ) -> "Database":
        """Create the database if it does not exist. The default name derives from the location."""
        location = Folder(spark, location).location
        name = name or derive_database_name(location)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_literal(location)}"
        )
        return cls(spark, name)

    def add_location(
        self,
        name: str,
        path: str,
        ddl: str,
        partition_columns: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        """Create an external table if it does not exist, then sync its partitions or refresh it."""
        qualified_name = f"`{self.name}`.`{name}`"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_columns)})"
            if partition_columns
            else ""
        )
        location = _quote_sql_literal(Folder(self.spark, path).location)
        with file_io_settings(self.spark):
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({ddl}) USING {file_format} {partition_clause} "
                f"LOCATION {location}"
            )
        if partition_columns:
            self.spark.sql(f"REPAIR TABLE {qualified_name} SYNC PARTITIONS")
        else:
            self.spark.catalog.refreshTable(qualified_name)

    def add_tables(self, *tables: Table) -> None:
        """Register stored tables under their folder names."""
        for table in tables:
            table.folder.create()
            partition_columns = list(table.partitions)
            self.add_location(
                table.name, table.path, table.ddl, partition_columns, table.format
            )

    def add_view(self, name: str, query_template: str, table_name: str) -> None:
        """Create a view if it does not exist, replacing ``{table}`` with the qualified table name."""
        query = query_template.format(table=f"`{self.name}`.`{table_name}`")
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS `{self.name}`.`{name}` AS {query}")

    def read(self, name: str) -> DataFrame:
        return self.spark.table(f"`{self.name}`.`{name}`")


def derive_database_name(location: str) -> str:
    """Return a deterministic database name based on a hash of the location."""
    return f"tillhouse_{hashlib.sha256(location.encode()).hexdigest()[:12]}"


def _quote_sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
