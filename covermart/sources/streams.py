"""Sources that arrive as a stream of Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from covermart.sources.schemas import ALL_SCHEMAS


def read_stream(
    spark: SparkSession, table: str, folder: str, max_batch_bytes: int = 64 * 2**30
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the declared schema of ``table``.

    ``max_batch_bytes`` caps the micro-batch size, so a backlog is processed in even batches.
    """
    reader = spark.readStream.schema(ALL_SCHEMAS[table])
    return reader.option("maxBytesPerTrigger", max_batch_bytes).parquet(folder)
