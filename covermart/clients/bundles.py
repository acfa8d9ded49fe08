"""Market basket analysis of plans that clients frequently buy together."""

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, product

from covermart.operators.sizing import get_shuffle_partitions
from covermart.plans.purchases import build_purchases
from covermart.sources.book import Book
from covermart.storage.scratch import materialize


def find_plan_bundles(
    purchases: DataFrame, min_clients: int = 5, support_divisor: int = 500
) -> DataFrame:
    """Find frequent itemsets of two or more plans using FP-Growth.

    An itemset needs at least ``min_clients`` clients and ``1 / support_divisor`` support.
    Baskets contain distinct plans, so their size is bounded by the plan catalogue regardless of
    purchase volume. ``lift`` is an itemset's support divided by its expected support if its plans
    were bought independently.
    """
    baskets = materialize(
        purchases.groupBy("cli_num")
        .agg(expr("collect_set(plan_code) AS items"))
        .drop("cli_num")
    )
    num_baskets = max(baskets.count(), 1)
    min_count = max(min_clients, math.ceil(num_baskets / support_divisor))
    # Subtract 0.5 so that floating-point error cannot round the minimum count up by one.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / num_baskets, 1.0),
        numPartitions=get_shuffle_partitions(baskets),
    )
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_count}")
        .selectExpr("sort_array(items) AS plans", "freq AS clients")
        .withColumn("support", col("clients") / num_baskets)
    )
    plan_support = itemsets.filter("size(plans) = 1").selectExpr(
        "plans[0] AS plan", "support AS alone"
    )
    return (
        itemsets.filter("size(plans) > 1")
        .withColumn("plan", explode("plans"))
        .join(plan_support, "plan")
        .groupBy("plans", "clients", "support")
        .agg((col("support") / product("alone")).alias("lift"))
    )


def frequent_plan_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent plan bundles in ``data_dir`` as a basis for cross-sell offers."""
    return find_plan_bundles(build_purchases(Book.from_folder(spark, data_dir)))
