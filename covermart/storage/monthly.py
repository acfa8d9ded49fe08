"""Parquet datasets partitioned by month, so individual months can be read or overwritten."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, last_day
from pyspark.sql.types import DateType, StructField, StructType

from covermart.operators.sizing import is_small
from covermart.session import default_settings
from covermart.storage.parquet import table_writer

# Keep splits small: each task sorts its rows by month, using many times their disk size in memory.
_SMALL_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}


@dataclass(frozen=True)
class MonthlyPartitioning:
    """Partitions rows into ``<name>=<month end>`` directories by the month of ``date_column``."""

    name: str
    date_column: str

    def write(self, rows: DataFrame, folder: str) -> None:
        """Overwrite everything in ``folder`` with ``rows``."""
        self._write(rows, folder, "static")

    def replace_months(
        self, rows: DataFrame, folder: str, months: Collection[date]
    ) -> None:
        """Overwrite ``months`` with the materialized ``rows``, leaving other partitions intact."""
        with default_settings(rows.sparkSession, _SMALL_SPLIT_SETTINGS):
            self._write(rows, folder, "dynamic")
        for empty_month in set(months) - self.months(rows):
            rows.limit(0).write.mode("overwrite").parquet(
                f"{folder}/{self.name}={empty_month}"
            )

    def read(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        months: Collection[date] | None = None,
    ) -> DataFrame:
        """Read all partitions, or prune to the given month-end dates."""
        read_schema = StructType([*schema, StructField(self.name, DateType())])
        rows = spark.read.schema(read_schema).parquet(folder)
        if months is not None:
            rows = rows.filter(col(self.name).isin(list(months)))
        return rows.drop(self.name)

    def months(self, rows: DataFrame) -> set[date]:
        """Collect the distinct month-end dates in ``rows`` (at most twelve per year of data)."""
        month_rows = rows.select(last_day(self.date_column)).distinct().collect()
        return {month for (month,) in month_rows if month is not None}

    def _write(self, rows: DataFrame, folder: str, overwrite_mode: str) -> None:
        """Rebalance a small table into one file per month; write a large one without a shuffle."""
        with_month_df = rows.withColumn(self.name, last_day(self.date_column))
        writer = table_writer(
            with_month_df.hint("rebalance", self.name)
            if is_small(rows)
            else with_month_df
        )
        writer = writer.option("partitionOverwriteMode", overwrite_mode)
        writer.partitionBy(self.name).parquet(folder)


BY_ISSUE_MONTH = MonthlyPartitioning("issue_month", "pol_iss_dt")
BY_IMPORT_MONTH = MonthlyPartitioning("import_month", "api_import_time")
