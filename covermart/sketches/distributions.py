"""Approximate premium quantiles and heavy-hitter account detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_valid_sale
from covermart.functions.money import annual_premium
from covermart.operators.rows import union_all
from covermart.sources.book import Book
from covermart.threads import run_in_parallel

PERCENTILES = (25, 50, 75, 95)

ACCOUNT_COLUMNS = (
    "policy_clients.cli_num",
    "policy_snapshot.po_num",
    "policies.agt_code",
    "policies.wa_cd_1",
)


def estimate_premium_quantiles(policies: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate annual premium percentiles by plan and issue year (rank error 1/``accuracy``)."""
    quantiles_sql = ", ".join(str(percentile / 100) for percentile in PERCENTILES)
    return (
        policies.filter(is_valid_sale())
        .filter("pol_iss_dt IS NOT NULL")
        .withColumn("premium", annual_premium())
        .groupBy(
            expr("plan_code_base AS plan_code"), expr("year(pol_iss_dt) AS issue_year")
        )
        .agg(
            expr("count(premium) AS policies"),
            expr(
                f"percentile_approx(double(premium), array({quantiles_sql}), {accuracy}) AS found"
            ),
        )
        .filter("policies > 0")
        .selectExpr(
            "plan_code",
            "issue_year",
            "policies",
            *[
                f"found[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ],
        )
    )


def find_heavy_hitters(book: Book, inverse_support: int = 100) -> DataFrame:
    """Find clients and agents in at least 1/``inverse_support`` of a key column's non-null rows.

    A Misra-Gries pass yields a bounded candidate set with no false negatives, and a second pass
    counts only those candidates. The full set of account keys is never shuffled.
    """

    def find_frequent_keys(key_column: str) -> DataFrame:
        table, column = key_column.split(".")
        values = (
            book.table(table)
            .selectExpr(f"{column} AS value")
            .filter("value IS NOT NULL")
        )
        (candidates,) = (
            values.selectExpr("xxhash64(value) AS key")
            .freqItems(["key"], 0.5 / inverse_support)
            .first()
        )
        candidates_sql = ", ".join(f"{key}L" for key in candidates) or "NULL"
        return (
            values.groupBy(
                expr(
                    f"if(xxhash64(value) IN ({candidates_sql}), value, NULL) AS key_value"
                )
            )
            .agg(expr("count(*) AS estimated_rows"))
            .selectExpr(
                "collect_list(struct(*)) AS counts", "sum(estimated_rows) AS total_rows"
            )
            .selectExpr(f"'{key_column}' AS key_column", "inline(counts)", "total_rows")
            .filter(
                f"key_value IS NOT NULL AND estimated_rows * {inverse_support} >= total_rows"
            )
        )

    return union_all(run_in_parallel(book.spark, find_frequent_keys, ACCOUNT_COLUMNS))


def approx_premium_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate annual premium percentiles for the valid sales in ``data_dir``."""
    return estimate_premium_quantiles(Book.from_folder(spark, data_dir).policies)


def approx_dominant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy-hitter accounts (corporate clients and house agents) in ``data_dir``."""
    return find_heavy_hitters(Book.from_folder(spark, data_dir))
