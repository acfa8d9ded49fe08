"""Approximate distinct buyer counts per plan and period, and audience overlap between plans."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode, expr, lit

from covermart.functions.codes import to_sql_list, is_digital
from covermart.functions.dates import quarter_label
from covermart.plans.purchases import build_purchases
from covermart.rules import DIGITAL_PLANS
from covermart.sources.book import Book
from covermart.storage.scratch import materialize, new_scratch_path

# A sketch keeps 2 ** 14 registers or hashes, for a standard error below 1%.
_SKETCH_BITS = 14


def write_buyer_sketches(purchases: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite ``<output_dir>/buyer_summaries`` with an HLL sketch per digital plan and month."""
    sketches = (
        purchases.filter("is_digital")
        .groupBy("plan_code", expr("last_day(issue_date) AS sales_month"))
        .agg(
            expr("count(*) AS purchases"),
            expr(f"hll_sketch_agg(cli_num, {_SKETCH_BITS}) AS sketch"),
        )
    )
    path = f"{output_dir}/buyer_summaries"
    sketches.write.mode("overwrite").parquet(path)
    return purchases.sparkSession.read.schema(sketches.schema).parquet(path)


def estimate_buyer_counts(sketches: DataFrame) -> DataFrame:
    """Roll up purchase counts and estimated distinct buyers by plan and period.

    Periods are months, quarters and years. Both dimensions include an ``all`` total.
    """
    periods = array(
        expr("left(string(sales_month), 7)"),
        quarter_label("sales_month"),
        expr("string(year(sales_month))"),
        lit("all"),
    )
    return (
        sketches.withColumn("plan_code", expr("explode(array(plan_code, 'all'))"))
        .withColumn("sales_period", explode(periods))
        .groupBy("plan_code", "sales_period")
        .agg(
            expr("sum(purchases) AS purchases"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
        )
    )


def estimate_plan_overlap(purchases: DataFrame) -> DataFrame:
    """Estimate audience sizes, union and intersection for each digital plan and every other plan.

    Purchases are aggregated to one theta sketch per plan, so only the sketches are joined.
    """
    plan_sketches = materialize(
        purchases.groupBy("plan_code").agg(
            expr(f"theta_sketch_agg(cli_num, {_SKETCH_BITS}) AS sketch")
        )
    )
    digital_sketches = plan_sketches.filter(is_digital("plan_code")).toDF(
        "digital_plan", "ours"
    )
    return (
        plan_sketches.toDF("other_plan", "theirs")
        .withColumn("digital_plan", expr(f"explode(array{to_sql_list(DIGITAL_PLANS)})"))
        .filter("digital_plan != other_plan")
        .join(digital_sketches, "digital_plan")
        .selectExpr(
            "digital_plan",
            "other_plan",
            "theta_sketch_estimate(ours) AS digital_clients",
            "theta_sketch_estimate(theirs) AS other_clients",
            f"theta_sketch_estimate(theta_union(ours, theirs, {_SKETCH_BITS})) AS either_clients",
            "theta_sketch_estimate(theta_intersection(ours, theirs)) AS shared_clients",
        )
    )


def approx_buyer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct digital buyers by plan and period via monthly sketches in scratch space."""
    purchases = build_purchases(Book.from_folder(spark, data_dir))
    return estimate_buyer_counts(
        write_buyer_sketches(purchases, new_scratch_path(spark, "sketches"))
    )


def approx_plan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the size of each cross-sell audience in ``data_dir``."""
    return estimate_plan_overlap(build_purchases(Book.from_folder(spark, data_dir)))
