"""Run streaming jobs on live data or as backfills over static tables."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from covermart.session import default_settings
from covermart.sources.book import Book
from covermart.sources.streams import read_stream
from covermart.storage.parquet import table_writer
from covermart.storage.scratch import (
    resolve_hadoop_path,
    new_scratch_path,
    short_lived_scratch,
)

# State grows with the book, so store it on disk in RocksDB unless the session overrides this.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch writer and result reader.

    Attributes:
        folder: Shared directory for the job's tables and checkpoint.
        updates: The streaming DataFrame.
        store: Writes one micro-batch; must be idempotent for a given batch ID.
        read: Returns the current stored result.
    """

    folder: str
    updates: DataFrame
    store: Callable[[DataFrame, int], object]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint, with a trigger like ``processingTime``."""
        writer = self.updates.writeStream.outputMode("update").foreachBatch(
            self._store_batch
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/progress").trigger(
            **trigger
        )
        with default_settings(self.updates.sparkSession, _STATE_STORE_SETTINGS):
            return writer.start()

    def catch_up(self) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(availableNow=True).awaitTermination()

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.updates.sparkSession):
            self.store(batch_df, batch_id)


JobFactory = Callable[[Book, str], StreamJob]


def backfill(
    job_factory: JobFactory,
    book: Book,
    streaming_tables: Sequence[str],
    output: str | None = None,
    num_deliveries: int = 3,
) -> DataFrame:
    """Backfill a job by replaying the ``streaming_tables`` of ``book`` as separate file deliveries.

    Each delivery lands in ``<output>/arrivals/<table>`` and is processed by its own run, which
    resumes from the previous run's checkpoint. Live files can later use the same directories.
    After a failure, repeating the call resumes where it stopped. ``output`` defaults to a scratch
    path. Returns the stored result.
    """
    output = output or new_scratch_path(book.spark, "stream")
    landing_dirs = {table: f"{output}/arrivals/{table}" for table in streaming_tables}
    book.check_schemas(*streaming_tables)
    for table in streaming_tables:
        _stage_deliveries(
            book.table(table), f"{output}/history/{table}", num_deliveries
        )
    for delivery_id in range(num_deliveries):
        for table, landing_dir in landing_dirs.items():
            _move_pending_files(
                book.spark,
                f"{output}/history/{table}/delivery={delivery_id}",
                landing_dir,
            )
        streams = {
            table: read_stream(book.spark, table, landing_dirs[table])
            for table in streaming_tables
        }
        job = job_factory(book.replace(**streams), output)
        job.catch_up()
    return job.read()


def _stage_deliveries(df: DataFrame, staging_dir: str, num_deliveries: int) -> None:
    """Hash-partition a table into deliveries in one pass, unless it is already staged."""
    fs, success_marker = resolve_hadoop_path(df.sparkSession, f"{staging_dir}/_SUCCESS")
    if not fs.exists(success_marker):
        deliveries_df = df.withColumn(
            "delivery", expr(f"pmod(xxhash64(*), {num_deliveries})")
        )
        writer = table_writer(deliveries_df).partitionBy("delivery")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            staging_dir
        )


def _move_pending_files(
    spark: SparkSession, staging_dir: str, landing_dir: str
) -> None:
    """Move the remaining staged files to ``landing_dir``. No file is ever in both directories."""
    fs, landing_path = resolve_hadoop_path(spark, landing_dir)
    fs.mkdirs(landing_path)
    for file_status in (
        fs.globStatus(resolve_hadoop_path(spark, f"{staging_dir}/*.parquet")[1]) or []
    ):
        _, target_path = resolve_hadoop_path(
            spark, f"{landing_dir}/{uuid4().hex}.parquet"
        )
        if not fs.rename(file_status.getPath(), target_path):
            raise OSError(
                f"Could not deliver {file_status.getPath()} to {landing_dir}."
            )
