"""Shared Parquet writer settings."""

from pyspark.sql import DataFrame, DataFrameWriter


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return an overwrite-mode writer using the session's compression codec, or zstd if unset."""
    codec = (
        df.sparkSession.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"
    )
    return df.write.mode("overwrite").option("compression", codec)
