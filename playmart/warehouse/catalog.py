"""Register warehouse tables in the Spark catalog to enable SQL access and shuffle-free bucketed joins."""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from playmart.schema import Table
from playmart.warehouse.ledger import WHOLE

LOAD_NO = "load_no"
PART = "part"

Partition = tuple[int, str]


class Database:
    """A Spark database of external tables, with one partition for each committed load and ``part`` value."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, buckets: int
    ) -> None:
        self._spark = spark
        self.buckets = buckets
        self.name = name
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quoted(location)}"
        )

    def location(self) -> str:
        return self._spark.catalog.getDatabase(self.name).locationUri

    def has(self, table: Table) -> bool:
        return self._spark.catalog.tableExists(self._qualified(table.name))

    def declare(
        self, table: Table, location: str, partitions: Mapping[Partition, str]
    ) -> None:
        """Create the table if it does not exist, and sync its registered partitions to match ``partitions``."""
        qualified_name = self._qualified(table.name)
        if self.has(table):
            existing = {
                _parse_partition(row[0])
                for row in self._spark.sql(
                    f"SHOW PARTITIONS {qualified_name}"
                ).collect()
            }
        else:
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} {self._definition(table)} LOCATION {_quoted(location)}"
            )
            existing = set()
        to_add = {key: path for key, path in partitions.items() if key not in existing}
        self.amend(table, to_add, existing - partitions.keys())

    def amend(
        self,
        table: Table,
        to_add: Mapping[Partition, str],
        to_drop: Collection[Partition],
    ) -> None:
        """Add and drop the given partitions without listing the existing ones."""
        qualified_name = self._qualified(table.name)
        if to_drop:
            self._spark.sql(
                f"ALTER TABLE {qualified_name} DROP IF EXISTS {', '.join(map(_partition_clause, to_drop))}"
            )
        if to_add:
            add_clauses = " ".join(
                f"{_partition_clause(key)} LOCATION {_quoted(to_add[key])}"
                for key in to_add
            )
            self._spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {add_clauses}"
            )

    def drop(self, table: Table) -> None:
        self._spark.sql(f"DROP TABLE IF EXISTS {self._qualified(table.name)}")

    def read(self, table: Table) -> DataFrame:
        self._spark.catalog.refreshTable(self._qualified(table.name))
        return self._spark.table(self._qualified(table.name)).drop(LOAD_NO, PART)

    def write_files(
        self, table: Table, writer: DataFrameWriter, output_path: str
    ) -> None:
        """Write data files in the table's layout without registering them as partitions.

        Spark only supports bucketed writes to a table, so these go through a temporary external table.
        """
        layout = table.layout
        if not layout.distribution_key:
            writer.parquet(output_path)
            return
        writer = writer.bucketBy(self.buckets, layout.distribution_key)
        if layout.sort_key:
            writer = writer.sortBy(layout.sort_key)
        temp_table = self._qualified(f"writing_{table.name}_{uuid.uuid4().hex[:12]}")
        try:
            writer.format("parquet").option("path", output_path).saveAsTable(temp_table)
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {temp_table}")

    def _definition(self, table: Table) -> str:
        layout = table.layout
        partition_ddl = (
            f"{LOAD_NO} int, {PART} string" if layout.part else f"{LOAD_NO} int"
        )
        table_ddl = f"({table.ddl}) USING parquet PARTITIONED BY ({partition_ddl})"
        if not layout.distribution_key:
            return table_ddl
        sort_clause = f"SORTED BY ({layout.sort_key})" if layout.sort_key else ""
        return f"{table_ddl} CLUSTERED BY ({layout.distribution_key}) {sort_clause} INTO {self.buckets} BUCKETS"

    def _qualified(self, table_name: str) -> str:
        return f"`{self.name}`.`{table_name}`"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_clause(partition: Partition) -> str:
    load_no, part = partition
    return f"PARTITION ({LOAD_NO} = {load_no}" + (
        ")" if part == WHOLE else f", {PART} = {_quoted(part)})"
    )


def _parse_partition(partition_spec: str) -> Partition:
    values = dict(segment.split("=", 1) for segment in partition_spec.split("/"))
    return int(values[LOAD_NO]), values.get(PART, WHOLE)
