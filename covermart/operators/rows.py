"""Helpers for creating literal DataFrames, unioning DataFrames and replicating rows."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

_COPIES_PER_CHUNK = 10_000


def create_literal_df(
    spark: SparkSession, rows: Iterable[tuple], columns: Sequence[str]
) -> DataFrame:
    """Create a small DataFrame of strings, numbers and booleans.

    The values are inlined in the query plan, so no Python worker is needed.
    """
    values = ", ".join(map(repr, rows))
    return spark.sql(f"SELECT * FROM VALUES {values} AS listed({', '.join(columns)})")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, dfs)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Replicate each row by its value in ``count_col``, distributing large counts across tasks."""
    chunk_size = f"int(least({count_col} - _done, {_COPIES_PER_CHUNK}))"
    return (
        df.filter(f"{count_col} > 0")
        .withColumn(
            "_done", expr(f"explode(sequence(0, {count_col} - 1, {_COPIES_PER_CHUNK}))")
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "_done"
        )
        .withColumn("_copy", expr(f"explode(array_repeat(0, {chunk_size}))"))
        .drop(count_col, "_done", "_copy")
    )
