"""Catalog tables that can be replaced without deleting their existing data first.

Overwriting a Parquet table deletes the old files first. This module writes to a new directory instead,
and updates the catalog only after the write succeeds. Each table's current directory is also recorded
in a journal next to the data, so tables can be re-registered when the catalog is not persistent.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from blotter.operators.columns import quoted
from blotter.sources.files import Journal, SharedPath
from blotter.workspace import scratch_folder, unique_name


class Database:
    """A database in Spark's catalog, created if absent, with its tables' files under ``location``."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self._spark = spark
        self.name = name
        self.location = SharedPath(spark, location).uri
        self._journal = Journal(spark, f"{self.location}/_journal")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION :at",
            {"at": self.location},
        )
        self._register_all(self._journal.latest)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create a uniquely named scratch database, isolated from other jobs."""
        return cls(spark, unique_name("blotter"), scratch_folder(spark, "database"))

    def table(self, table: str) -> DataFrame:
        return self._spark.table(self._full_name(table))

    def has_table(self, table: str) -> bool:
        return self._spark.catalog.tableExists(self._full_name(table))

    def partition_values(self, table: str) -> list[str]:
        """Return the table's non-null partition values as strings, without scanning its data."""
        partitions = self._spark.sql(
            f"SHOW PARTITIONS {self._full_name(table)}"
        ).collect()
        values = (row[0].partition("=")[2] for row in partitions)
        return [value for value in values if value != "__HIVE_DEFAULT_PARTITION__"]

    def replace_table(self, table: str, df: DataFrame) -> None:
        """Replace a single table's data and schema."""
        with self.loading() as transaction:
            transaction.replace(table, df)

    @contextmanager
    def loading(self) -> Iterator[LoadTransaction]:
        """Open a multi-table load that commits all tables if the block succeeds, and none otherwise."""
        transaction = LoadTransaction(self)
        snapshot = self._journal.latest
        yield transaction
        new_tables = [
            table for table in transaction.written if not self.has_table(table)
        ]
        try:
            self._register_all(transaction.written)
            self._journal.append({**snapshot, **transaction.written})
        except Exception:
            self._register_all(
                {
                    table: snapshot[table]
                    for table in transaction.written
                    if table in snapshot
                }
            )
            for table in filter(self.has_table, new_tables):
                self._unregister(self._full_name(table))
            raise

    def superseded_folders(self) -> list[str]:
        """List directories from previous and failed loads. They can be deleted while no job is using the database."""
        return [
            f"{self.location}/{table}/{name}"
            for table, current_entry in self._journal.latest.items()
            for name in SharedPath(self._spark, f"{self.location}/{table}").children()
            if f"{table}/{name}" != current_entry["folder"]
        ]

    def _register_all(self, tables: dict[str, dict]) -> None:
        for table, entry in tables.items():
            self._register(table, **entry)

    def _register(
        self, table: str, folder: str, schema: dict, divided_by: str | None
    ) -> None:
        name = self._full_name(table)
        args = {"at": f"{self.location}/{folder}"}
        struct = StructType.fromJson(schema)
        if self.has_table(table):
            metadata = json.loads(
                self._spark.sql(f"DESCRIBE TABLE EXTENDED {name} AS JSON").first()[0]
            )
            if metadata["location"].endswith(f"/{folder}"):
                return
            # Each partition has its own location, so SET LOCATION is not enough for a partitioned table.
            is_partitioned = divided_by or metadata.get("partition_columns")
            if (
                not is_partitioned
                and self.table(table).schema.simpleString() == struct.simpleString()
            ):
                self._spark.sql(f"ALTER TABLE {name} SET LOCATION :at", args)
                return
            self._unregister(name)
        partition_clause = (
            f"PARTITIONED BY ({quoted(divided_by)})" if divided_by else ""
        )
        self._spark.sql(
            f"CREATE TABLE {name} ({struct.toDDL()}) USING parquet {partition_clause} LOCATION :at",
            args,
        )
        if divided_by:
            self._spark.catalog.recoverPartitions(name)

    def _unregister(self, name: str) -> None:
        if self._spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(
                f"{name} was not made by this library, and dropping it would delete its files"
            )
        self._spark.sql(f"DROP TABLE {name}")

    def _full_name(self, table: str) -> str:
        return f"{quoted(self.name)}.{quoted(table)}"


class LoadTransaction:
    """The staged writes of one ``Database.loading`` block. Each method writes a DataFrame and returns a scan of it."""

    def __init__(self, database: Database):
        self._database = database
        self.written: dict[str, dict] = {}

    def replace(
        self, table: str, df: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Stage a replacement of a table's data and schema, optionally partitioned by ``divided_by``."""
        folder = f"{table}/{unique_name('load')}"
        path = f"{self._database.location}/{folder}"
        df.write.parquet(path, partitionBy=divided_by)
        staged_df = df.sparkSession.read.schema(df.schema).parquet(path)
        self.written[table] = {
            "folder": folder,
            "schema": staged_df.schema.jsonValue(),
            "divided_by": divided_by,
        }
        return staged_df

    def reload(
        self, table: str, df: DataFrame, divided_by: str | None = None
    ) -> DataFrame:
        """Like ``replace``, but keep an existing table's schema. Columns match by name and need compatible types."""
        if self._database.has_table(table):
            target_schema = self._database.table(table).schema
            df = df.select(*map(quoted, target_schema.names)).to(target_schema)
        return self.replace(table, df, divided_by)
