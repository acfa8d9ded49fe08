"""Validate the partner feed, storing accepted rows and quarantining the rest with a reason."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from covermart.operators.joins import lookup_join
from covermart.operators.rows import repeat_rows
from covermart.operators.sizing import materialize_if_needed
from covermart.sources.book import Book
from covermart.storage.monthly import BY_IMPORT_MONTH
from covermart.storage.scratch import new_scratch_path
from covermart.threads import run_in_parallel

_REJECTION_REASON = """CASE
    WHEN pol_num IS NULL THEN 'no_policy_number'
    WHEN is_known IS NULL THEN 'unknown_policy'
    WHEN api_import_time IS NULL THEN 'no_import_time'
    WHEN batch_trxn_amt IS NULL THEN 'no_amount'
END"""


def split_feed(book: Book) -> tuple[DataFrame, DataFrame]:
    """Split the feed into accepted and quarantined rows, adding a ``verdict`` to the latter.

    Valid rows are deduplicated: one copy is accepted and the rest are marked ``repeated``.
    Duplicates are counted rather than ranked, so a heavily duplicated row cannot cause skew.
    """
    columns = book.submissions.columns
    row_counts = book.submissions.groupBy(columns).agg(expr("count(*) AS copies"))
    known_policies = book.policies.selectExpr("pol_num", "true AS is_known")
    validated = materialize_if_needed(
        lookup_join(
            row_counts, known_policies, ["pol_num"], like=book.submissions
        ).selectExpr(*columns, "copies", f"{_REJECTION_REASON} AS fault")
    )
    rejected = validated.selectExpr(
        *columns,
        "nvl(fault, 'repeated') AS verdict",
        "copies - int(fault IS NULL) AS refused",
    )
    return validated.filter("fault IS NULL").drop("copies", "fault"), repeat_rows(
        rejected, "refused"
    )


def validate_feed(book: Book, output: str) -> DataFrame:
    """Validate the feed and overwrite ``<output>/accepted`` and ``<output>/quarantine``.

    Accepted rows are partitioned by import month.

    Returns:
        Every feed row with its ``verdict``, read back from both outputs.
    """
    book.check_schemas("submissions", "policies")
    spark = book.spark
    accepted, quarantined = split_feed(book)
    writes = (
        lambda: BY_IMPORT_MONTH.write(accepted, f"{output}/accepted"),
        lambda: quarantined.write.mode("overwrite").parquet(f"{output}/quarantine"),
    )
    run_in_parallel(spark, lambda write: write(), writes)
    return (
        BY_IMPORT_MONTH.read(spark, f"{output}/accepted", accepted.schema)
        .withColumn("verdict", lit("accepted"))
        .unionByName(
            spark.read.schema(quarantined.schema).parquet(f"{output}/quarantine")
        )
    )


def feed_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's validation result, after writing the outputs to scratch space."""
    results = validate_feed(
        Book.from_folder(spark, data_dir), new_scratch_path(spark, "feed")
    )
    return results.select(
        "pol_num", "source", "api_import_time", "batch_trxn_amt", "verdict"
    )
