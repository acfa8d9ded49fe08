"""Checkpointing between the passes of a multi-pass job.

Later passes recover from the checkpoint, so the shuffle files that produced it are cleaned up
immediately. Executor disks then only need to hold the largest pass rather than all of them.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from covermart.storage.scratch import (
    resolve_hadoop_path,
    materialize,
    new_scratch_path,
    short_lived_scratch,
)

_PASS_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # The JVM does not JIT-compile larger methods, so Spark must split wide expressions instead.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


def checkpoint(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared scratch storage and read them back."""
    with _pass_settings(rows.sparkSession):
        return materialize(rows)


def run_and_checkpoint(
    spark: SparkSession, run_passes: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``run_passes`` and delete its intermediate checkpoints."""
    output_dir = new_scratch_path(spark, "outcome")
    with short_lived_scratch(spark):
        result = run_passes()
        with _pass_settings(spark):
            result.write.parquet(output_dir)
    return spark.read.schema(result.schema).parquet(output_dir)


@contextmanager
def stored_briefly(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``checkpoint``, but delete the files on exit. Use for large intermediate results."""
    spark = rows.sparkSession
    checkpoint_dir = new_scratch_path(spark, "pass")
    fs, path = resolve_hadoop_path(spark, checkpoint_dir)
    try:
        with _pass_settings(spark):
            rows.write.parquet(checkpoint_dir)
        yield spark.read.schema(rows.schema).parquet(checkpoint_dir)
    finally:
        fs.delete(path, True)


def allow_integer_overflow(spark: SparkSession) -> AbstractContextManager[None]:
    """Disable ANSI mode so integer overflow wraps in passes built and checkpointed in the block."""
    return _override_settings(spark, {"spark.sql.ansi.enabled": "false"})


def _pass_settings(spark: SparkSession) -> AbstractContextManager[None]:
    return _override_settings(spark, _PASS_SETTINGS)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {key: spark.conf.get(key) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)
