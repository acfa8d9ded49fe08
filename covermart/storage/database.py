"""The working database, which replaces tables without exposing partial writes."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from covermart.storage.monthly import MonthlyPartitioning
from covermart.storage.notes import MetadataStore
from covermart.storage.parquet import table_writer
from covermart.storage.scratch import (
    materialize,
    new_scratch_path,
    new_scratch_database_name,
)


class Database:
    """A Spark catalog database, created at ``location`` if it does not exist.

    Each table alternates between two directories. New data is written to the inactive one and the
    table location is then swapped atomically, so a failed write leaves the old data intact. The
    active directory and job progress are stored as metadata under the database location, so a new
    process can resume from that metadata alone, even with an empty catalog.
    """

    def __init__(self, spark: SparkSession, name: str, location: str | None = None):
        self.spark = spark
        self.name = name
        location_clause = " LOCATION :location" if location else ""
        self._sql(
            f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name){location_clause}",
            location=location,
        )
        self.location = spark.catalog.getDatabase(name).locationUri
        self._notes = MetadataStore(spark, f"{self.location}/_notes")
        self._table_notes = MetadataStore(spark, f"{self.location}/_notes/tables")
        for table in self._table_notes.subjects():
            if self.manages(table):
                self._publish(table)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Create an empty database in scratch space for one-off runs."""
        return cls(
            spark, new_scratch_database_name(), new_scratch_path(spark, "database")
        )

    def exists(self, table: str) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(f"{self.name}.{table}")

    def read(self, table: str) -> DataFrame:
        """Read the table from the catalog."""
        return self.spark.table(f"{self.name}.{table}")

    def replace(
        self,
        table: str,
        rows: DataFrame,
        partitioning: MonthlyPartitioning | None = None,
    ) -> None:
        """Overwrite the table, creating it if it does not exist.

        An existing table keeps its column order and types; columns are matched by name. An
        externally defined table also keeps its format.
        """
        if self.exists(table):
            rows = _conform_to_schema(rows, self.read(table).schema, table)
            if not self.manages(table):
                self._replace_foreign(table, rows)
                return
        target_side = "b" if self.note("side", table) == "a" else "a"
        _write(rows, self._side_folder(table, target_side), partitioning)
        self.set_notes(table, side=target_side, schema=rows.schema.json())
        self._publish(table)

    def manages(self, table: str) -> bool:
        """Return whether the table was created by ``replace`` rather than defined externally."""
        return bool(self.note("side", table))

    def register(self, table: str, folder: str, schema: StructType) -> None:
        """Register the Parquet files under ``folder`` as an external table without copying them."""
        self._sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toNullable().toDDL()}) USING parquet "
            "OPTIONS (recursiveFileLookup 'true') LOCATION :folder",
            table,
            folder=folder,
        )

    def drop(self, table: str) -> None:
        """Drop the table if it exists."""
        self._table_notes.write(table, {})
        self._sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", table)

    def folder(self, table: str) -> str:
        """Return the table's current storage location."""
        return self._describe(table)["location"]

    def note(self, key: str, table: str | None = None) -> str:
        """Return a table or database metadata value written by ``set_notes``; empty if unset."""
        store = self._table_notes if table else self._notes
        return store.read(table or "database").get(key, "")

    def set_notes(self, table: str | None = None, **values: str) -> None:
        """Record job progress in the table or database metadata in a single update."""
        store, entity = (
            (self._table_notes, table) if table else (self._notes, "database")
        )
        store.write(entity, store.read(entity) | values)

    def _side_folder(self, table: str, side: str) -> str:
        return f"{self.location}/{table}.{side}"

    def _publish(self, table: str) -> None:
        """Point the catalog table at the active directory recorded in its metadata."""
        metadata = self._table_notes.read(table)
        folder = self._side_folder(table, metadata["side"])
        if self.exists(table):
            self._point(table, folder)
        else:
            self.register(
                table, folder, StructType.fromJson(json.loads(metadata["schema"]))
            )

    def _point(self, table: str, folder: str) -> None:
        self._sql(
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder", table, folder=folder
        )

    def _replace_foreign(self, table: str, rows: DataFrame) -> None:
        """Load a staging table in the inactive directory, then point the target table there.

        The catalog cannot swap all partitions atomically, so a partitioned table is overwritten
        in place, but only after the new data has been fully materialized.
        """
        if "partition_columns" in self._describe(table):
            materialize(rows).write.insertInto(f"{self.name}.{table}", overwrite=True)
            return
        inactive_folder = self._side_folder(
            table, "b" if self.folder(table).endswith(".a") else "a"
        )
        staging_table = new_scratch_database_name()
        quoted_staging, quoted_target = (
            _quote_identifier(self.name, name) for name in (staging_table, table)
        )
        self._sql(
            f"CREATE TABLE {quoted_staging} LIKE {quoted_target} LOCATION :folder",
            folder=inactive_folder,
        )
        try:
            rows.write.insertInto(f"{self.name}.{staging_table}", overwrite=True)
        finally:
            self._sql("DROP TABLE IDENTIFIER(:name)", staging_table)
        self._point(table, inactive_folder)

    def _describe(self, table: str) -> dict:
        (description,) = self._sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", table
        ).first()
        return json.loads(description)

    def _sql(
        self, statement: str, table: str | None = None, **params: str | None
    ) -> DataFrame:
        """Run SQL with ``:name`` bound to the table, or to the database if no table is given."""
        name = f"{self.name}.{table}" if table else self.name
        return self.spark.sql(statement, {"name": name, **params})


def _quote_identifier(*parts: str) -> str:
    return ".".join(f"`{part.replace('`', '``')}`" for part in parts)


def _write(
    rows: DataFrame, folder: str, partitioning: MonthlyPartitioning | None
) -> None:
    if partitioning:
        partitioning.write(rows, folder)
    else:
        table_writer(rows).parquet(folder)


def _conform_to_schema(rows: DataFrame, schema: StructType, table: str) -> DataFrame:
    mismatched_cols = {name.lower() for name in schema.names} ^ {
        name.lower() for name in rows.columns
    }
    if mismatched_cols:
        raise ValueError(
            f"{table} and its query differ in the columns {', '.join(sorted(mismatched_cols))}; "
            "recreate the table."
        )
    return rows.to(schema)
