"""The book of business: storage-independent access to the source tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from covermart.sources.binding import bind_source
from covermart.sources.schemas import (
    ALL_SCHEMAS,
    SCHEMAS,
    SchemaMismatchError,
    find_schema_mismatches,
)
from covermart.threads import run_in_parallel

Reader = Callable[[str], DataFrame]


def _table_property(name: str) -> property:
    return property(lambda book: book.table(name), doc=f"The {name} table.")


class Book:
    """The source tables as DataFrames with their declared schemas, loaded lazily.

    Args:
        spark: The session used to read the tables.
        reader: Reads a source with its declared schema.
        raw_reader: Reads a source with its stored schema, for ``check_schemas``.
    """

    policies = _table_property("policies")
    policy_clients = _table_property("policy_clients")
    submissions = _table_property("submissions")
    policy_snapshot = _table_property("policy_snapshot")
    customers = _table_property("customers")
    agents = _table_property("agents")
    agent_identities = _table_property("agent_identities")
    agent_scorecard = _table_property("agent_scorecard")
    margin_history = _table_property("margin_history")
    plan_map = _table_property("plan_map")
    locations = _table_property("locations")
    policy_status_history = _table_property("policy_status_history")
    owner_link_changes = _table_property("owner_link_changes")
    partner_costs = _table_property("partner_costs")
    margin_revisions = _table_property("margin_revisions")

    def __init__(self, spark: SparkSession, reader: Reader, raw_reader: Reader):
        self.spark = spark
        self.table = cache(reader)
        self._as_stored = cache(raw_reader)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Book:
        """Read each source from ``<folder>/<source>.parquet``, either a file or a directory."""
        return cls(
            spark,
            lambda name: spark.read.schema(ALL_SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
            lambda name: spark.read.parquet(f"{folder}/{name}.parquet"),
        )

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        tables: Mapping[str, str],
        column_mappings: Mapping[str, Mapping[str, str]] | None = None,
    ) -> Book:
        """Read each source from the ``database.table`` it maps to in ``tables``.

        ``column_mappings`` maps each source's declared column names to stored names where they
        differ. Values are cast to their declared types as described in ``bind_source``.
        """

        @cache
        def read_source(name: str) -> DataFrame:
            if name not in tables:
                raise SchemaMismatchError(f"No table is named for the source {name}")
            return bind_source(
                spark, name, tables[name], (column_mappings or {}).get(name, {})
            )

        return cls(spark, read_source, read_source)

    def replace(self, **overrides: DataFrame) -> Book:
        """Return a copy with the given sources overridden, e.g. by a streaming micro-batch."""
        if unknown := overrides.keys() - ALL_SCHEMAS.keys():
            raise ValueError(f"Not source tables: {', '.join(sorted(unknown))}")

        def with_overrides(reader: Reader) -> Reader:
            return lambda name: overrides[name] if name in overrides else reader(name)

        return Book(
            self.spark, with_overrides(self.table), with_overrides(self._as_stored)
        )

    def check_schemas(self, *sources: str) -> None:
        """Raise ``SchemaMismatchError`` listing any declared columns that are missing or mistyped.

        By default the mart's eleven sources are checked. Parquet reads a missing column as nulls,
        so without this check a renamed column would silently null out part of the results.
        """
        mismatches = run_in_parallel(
            self.spark,
            lambda name: find_schema_mismatches(name, self._as_stored(name).schema),
            sources or SCHEMAS,
        )
        if any(mismatches):
            raise SchemaMismatchError(
                "; ".join(
                    error for table_errors in mismatches for error in table_errors
                )
            )
