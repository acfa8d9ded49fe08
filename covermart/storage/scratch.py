"""Scratch space on shared storage, so intermediate data survives executor loss.

Each run creates its own directory under ``spark.checkpoint.dir`` and deletes it when Spark exits.
The setting is optional only in local mode, where all tasks run on one machine.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_RUN_ID = f"covermart_{uuid4().hex}"
_temp_folders: ContextVar[list[str]] = ContextVar("short_lived_folders")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path in this run's scratch directory."""
    return f"{_get_run_folder(spark, _shared_folder(spark))}/{purpose}-{uuid4().hex}"


def new_scratch_database_name() -> str:
    """Generate a unique name for a scratch database."""
    return f"{_RUN_ID}_{uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to scratch space and read them back.

    This truncates the lineage, prevents values from changing on recomputation, and gives downstream
    steps accurate size statistics and a columnar file that supports pruning.
    """
    folder = new_scratch_path(rows.sparkSession, "rows")
    _temp_folders.get([]).append(folder)
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the data ``materialize`` wrote within the block, e.g. for one micro-batch."""
    token = _temp_folders.set(folders := [])
    try:
        yield
    finally:
        _temp_folders.reset(token)
        for fs, path in (resolve_hadoop_path(spark, folder) for folder in folders):
            fs.delete(path, True)


def release_scratch(spark: SparkSession) -> None:
    """Delete this run's scratch databases and directory, invalidating DataFrames that read them."""
    for database in spark.catalog.listDatabases(f"{_RUN_ID}_*"):
        spark.sql(f"DROP DATABASE {database.name} CASCADE")
    fs, path = resolve_hadoop_path(spark, _get_run_folder(spark, _shared_folder(spark)))
    fs.delete(path, True)


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


@cache
def _get_run_folder(spark: SparkSession, shared: str) -> str:
    fs, path = resolve_hadoop_path(spark, f"{shared}/{_RUN_ID}")
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return fs.makeQualified(path).toString()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return tempfile.gettempdir()
