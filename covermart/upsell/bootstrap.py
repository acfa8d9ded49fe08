"""Bootstrap confidence intervals for upsell premium per buyer, which is highly skewed."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.dates import is_window_over
from covermart.operators.sizing import get_shuffle_partitions
from covermart.plans.purchases import build_buyer_journeys, build_purchases
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book


def bootstrap_means(
    values_df: DataFrame, num_replicates: int = 1000, num_buckets: int = 2048
) -> DataFrame:
    """Compute the mean client ``value`` and its 95% percentile interval per ``plan_code``.

    Clients are hashed into buckets, and the buckets are resampled. Each bucket holds independent
    clients, so the resampled mean has the same variance as with client-level resampling, while the
    resampling cost does not grow with the client count (Chamandy et al., "Estimating uncertainty
    for massive data streams", 2012). Sampling is hash-based, so the interval is deterministic.
    """
    plan_stats_df = (
        values_df.groupBy(
            "plan_code", expr(f"pmod(xxhash64(cli_num), {num_buckets}) AS bucket")
        )
        .agg(expr("sum(value) AS amount"), expr("count(*) AS clients"))
        .groupBy("plan_code")
        .agg(
            expr("sum(clients) AS buyers"),
            expr("double(sum(amount)) / sum(clients) AS mean_value"),
            expr(
                "sort_array(collect_list(struct(bucket, double(amount) amount, clients))) urn"
            ),
        )
    )
    num_tasks = min(get_shuffle_partitions(values_df), num_replicates)
    sample_index_sql = "int(pmod(xxhash64(replicate, draw), size(amounts)))"
    return (
        plan_stats_df.selectExpr(
            "plan_code",
            "buyers",
            "mean_value",
            "urn.amount AS amounts",
            "urn.clients AS sizes",
            f"explode(sequence(1, {num_tasks})) AS task",
        )
        .repartition(num_tasks, "plan_code", "task")
        .withColumn(
            "replicate", expr(f"explode(sequence(task, {num_replicates}, {num_tasks}))")
        )
        .withColumn("draw", expr("explode(sequence(1, size(amounts)))"))
        .groupBy("plan_code", "buyers", "mean_value", "replicate")
        .agg(
            expr(
                f"round(sum(amounts[{sample_index_sql}]) / sum(sizes[{sample_index_sql}]), 6) AS resampled"
            )
        )
        .groupBy("plan_code", "buyers", "mean_value")
        .agg(
            expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY resampled) AS ci_low"),
            expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY resampled) AS ci_high"),
        )
    )


def upsell_value_bootstrap(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Bootstrap mean upsell premium by first digital plan, for buyers whose window has closed."""
    return bootstrap_means(
        build_buyer_journeys(build_purchases(Book.from_folder(spark, data_dir)))
        .filter(is_window_over("start_date", run_date))
        .selectExpr("plan_code", "cli_num", "upsell_premium AS value")
    )
