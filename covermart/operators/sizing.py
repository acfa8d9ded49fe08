"""Size checks that let small inputs skip the extra passes that large ones need."""

import math

from pyspark.sql import DataFrame, SparkSession

from covermart.storage.scratch import materialize


def is_small(rows: DataFrame) -> bool:
    """Whether every table under ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    return not rows.isStreaming and max(
        _get_input_sizes(rows)
    ) <= _get_broadcast_threshold(rows)


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the broadcast threshold."""
    if rows.isStreaming:
        return False
    estimated_bytes = rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return estimated_bytes <= _get_broadcast_threshold(rows)


def materialize_if_needed(rows: DataFrame) -> DataFrame:
    """Prepare ``rows`` for reuse, materializing a large join to avoid recomputing it."""
    return rows if is_small(rows) else computed_once(rows)


def computed_once(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` regardless of size, unless it is a stream or scans a single table."""
    return (
        rows
        if rows.isStreaming or len(_get_input_sizes(rows)) == 1
        else materialize(rows)
    )


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_tasks(spark: SparkSession, row_count: int, rows_per_task: int) -> int:
    """Return a task count that uses all cores and limits tasks to about ``rows_per_task`` rows.

    Spark sizes tasks by compressed bytes, which is a poor predictor of aggregation memory usage.
    """
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def _get_broadcast_threshold(rows: DataFrame) -> int:
    return (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _get_input_sizes(rows: DataFrame) -> list[int]:
    """Return each source table's size in bytes from file listings, without running a Spark job."""
    tables = rows._jdf.queryExecution().analyzed().collectLeaves()
    return [tables.apply(index).stats().sizeInBytes() for index in range(tables.size())]
