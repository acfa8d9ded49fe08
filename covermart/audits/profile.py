"""Column-level profiling of sources and stored tables."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.operators.rows import create_literal_df, union_all
from covermart.sources.book import Book
from covermart.sources.schemas import SCHEMAS
from covermart.storage.database import Database


def profile_sources(book: Book) -> DataFrame:
    """Compute exact counts of null, distinct, blank and padded values for each source column.

    Each table is scanned once, and values are pre-aggregated before the shuffle.
    """
    column_metadata = [
        (table, column, dtype == "string")
        for table in SCHEMAS
        for column, dtype in book.table(table).dtypes
    ]
    columns = create_literal_df(
        book.spark, column_metadata, ["table_name", "column_name", "is_text"]
    )
    column_stats = (
        union_all(_value_counts(table, book.table(table)) for table in SCHEMAS)
        .groupBy("table_name", "column_name")
        .agg(
            expr("sum(copies) AS row_count"),
            expr("sum(if(value IS NULL, copies, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
            expr("sum(if(trim(value) = '', copies, 0)) AS blank_count"),
            expr("sum(if(trim(value) NOT IN ('', value), copies, 0)) AS padded_count"),
            expr("max(length(value)) AS max_length"),
        )
    )
    return columns.join(column_stats, ["table_name", "column_name"], "left").selectExpr(
        "table_name",
        "column_name",
        "nvl(row_count, 0) AS row_count",
        "nvl(null_count, 0) AS null_count",
        "nvl(distinct_count, 0) AS distinct_count",
        "if(is_text, nvl(blank_count, 0), NULL) AS blank_count",
        "if(is_text, nvl(padded_count, 0), NULL) AS padded_count",
        "if(is_text, max_length, NULL) AS max_length",
    )


def build_table_inventory(database: Database, tables: Iterable[str]) -> DataFrame:
    """List the stored columns of each table in order, with row and null counts."""

    def profile_table(table: str) -> DataFrame:
        df = database.read(table)
        null_counts = ", ".join(
            f"'{column}', count(*) - count({column})" for column in df.columns
        )
        return (
            df.selectExpr("count(*) AS row_count", f"map({null_counts}) AS nulls")
            .selectExpr(
                "row_count", "posexplode(nulls) AS (index, column_name, null_count)"
            )
            .selectExpr(
                f"'{table}' AS table_name",
                "column_name",
                "index + 1 AS column_no",
                "row_count",
                "null_count",
            )
        )

    return union_all(map(profile_table, tables))


def source_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column, failing if a source does not match its declared schema."""
    book = Book.from_folder(spark, data_dir)
    book.check_schemas()
    return profile_sources(book)


def _value_counts(table: str, df: DataFrame) -> DataFrame:
    """Count occurrences of each value per column. The shuffle uses column indexes, not names."""
    values = ", ".join(f"string({column})" for column in df.columns)
    names = ", ".join(f"'{column}'" for column in df.columns)
    return (
        df.selectExpr(f"posexplode(array({values})) AS (index, value)")
        .groupBy("index", "value")
        .count()
        .selectExpr(
            f"'{table}' AS table_name",
            f"elt(index + 1, {names}) AS column_name",
            "value",
            "count AS copies",
        )
    )
