"""Aggregate views of the customer mart.

The mart's grain is a (sale, upsell) pair, and duplicate source keys cause further fan-out, so
summing its amounts would double count. These views aggregate sales and upsells without expanding
them into pairs.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.money import total
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import estimate_num_tasks
from covermart.plans.follow_on import FollowOns
from covermart.plans.mart import build_follow_ons
from covermart.rules import CLOSING_DATE
from covermart.sources.book import Book
from covermart.storage.scratch import materialize

_CUBE_INPUT_COLUMNS = (
    "reporting_date",
    "source",
    "plan_code",
    "pol_num",
    "batch_trxn_amt",
    "nbv",
    "new_ind",
)
_CUBE_ITEMS_PER_TASK = 100_000


def build_sales_cube(mart: FollowOns) -> DataFrame:
    """Build a cube over month, source and plan, counting each sale and upsell once.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for month, 2 for source and 1 for
    plan. Policies, buyers and upsells are stacked as (kind, item) rows to share one aggregation.
    Rows are repartitioned by item before being exploded into the eight levels, so the exploded rows
    are never shuffled. Each item has few rows, and partitions are sized to fit once exploded.
    """
    sale_items_sql = """stack(2,
        'policy', pol_num, batch_trxn_amt, nbv, false,
        'buyer', cli_num, NULL, NULL, new_ind = 'Y'
    ) AS (kind, item, amount, value, is_new)"""
    dimension_bits = {"reporting_date": 4, "source": 2, "plan_code": 1}
    dedup_aggs = [
        expr(f"max({column}) AS {column}") for column in ("amount", "value", "is_new")
    ]
    upsell_items = mart.credited_upsells("source", "plan_code").selectExpr(
        *("sale_month", "source", "plan_code"),
        *("'upsell'", "cc_upsell", "nvl(ape_upsell, 0)", "nvl(nbv_upsell, 0)", "false"),
    )
    num_items = 2 * mart.sales.count() + mart.upsells.count()
    num_partitions = estimate_num_tasks(
        mart.sales.sparkSession, num_items, _CUBE_ITEMS_PER_TASK
    )
    return (
        mart.sales.selectExpr(*dimension_bits, sale_items_sql)
        .union(upsell_items)
        .filter("item IS NOT NULL")
        .groupBy(*dimension_bits, "kind", "item")
        .agg(*dedup_aggs)
        .repartition(num_partitions, "kind", "item")
        .withColumn("rollup_level", expr("explode(sequence(0, 7))"))
        .withColumns(
            {
                name: expr(f"if(rollup_level & {bit} = 0, {name}, NULL)")
                for name, bit in dimension_bits.items()
            }
        )
        .groupBy("rollup_level", *dimension_bits, "kind", "item")
        .agg(*dedup_aggs)
        .groupBy("rollup_level", *dimension_bits)
        .agg(
            expr("count_if(kind = 'policy') AS policies"),
            expr("count_if(kind = 'buyer') AS buyers"),
            expr("count_if(is_new) AS new_buyers"),
            expr("count_if(kind = 'upsell') AS upsells"),
            total("if(kind = 'policy', amount, NULL)").alias("premium"),
            total("if(kind = 'policy', value, NULL)").alias("nbv"),
            total("if(kind = 'upsell', amount, NULL)").alias("ape_upsell"),
            total("if(kind = 'upsell', value, NULL)").alias("nbv_upsell"),
        )
    )


def build_buyer_profile(mart: FollowOns) -> DataFrame:
    """Compute buyer counts and upsell rates by gender, age band, city, VIP tier and agent flag."""
    segments_sql = """stack(5,
        'gender', gender,
        'age_band', string(floor(age_curr / 10) * 10),
        'city', city,
        'vip_cat', vip_cat,
        'agent_ind', agent_ind
    ) AS (dimension, segment)"""
    segment_counts = materialize(
        mart.counted_sales()
        .groupBy("cli_num", "gender", "age_curr", "city", "vip_cat", "agent_ind")
        .agg(
            expr("bool_or(new_ind = 'Y') AS is_new"), expr("max(upsells) > 0 AS upsold")
        )
        .selectExpr("is_new", "upsold", segments_sql)
        .groupBy("dimension", "segment")
        .agg(
            expr("count(*) AS buyers"),
            expr("count_if(is_new) AS new_buyers"),
            expr("count_if(upsold) AS upsold_buyers"),
        )
    )
    # Aggregate and join: city is free text, so its cardinality is too high for a window partition.
    dimension_totals = segment_counts.groupBy("dimension").agg(
        expr("sum(buyers) AS everyone")
    )
    return lookup_join(
        segment_counts, dimension_totals, ["dimension"], "inner"
    ).selectExpr(
        *segment_counts.columns,
        "upsold_buyers / buyers AS upsell_rate",
        "buyers / everyone AS buyer_share",
    )


def summarize_product_flows(mart: FollowOns) -> DataFrame:
    """Summarize (sale, upsell) pairs by digital plan and upsell product group.

    Reports pair and client counts, median days to upsell and the share of the plan's pairs. The
    exact median stores one count per distinct value, so the upsell window bounds its memory use.
    """
    deduplicated = FollowOns(
        mart.sales.select("cli_num", "pol_num", "plan_code", "pol_iss_dt").distinct(),
        mart.upsells.select(
            "cli_num", "cc_upsell", "cc_productgroup", "iss_dt_upsell"
        ).distinct(),
    )
    return (
        deduplicated.credited_upsells("plan_code")
        .selectExpr("plan_code", "cc_productgroup", "cli_num", "inline(waits)")
        .groupBy("plan_code", "cc_productgroup")
        .agg(
            expr("sum(sales) AS pairs"),
            expr("count(DISTINCT cli_num) AS clients"),
            expr("percentile(days, 0.5, sales) AS median_days"),
        )
        .withColumn(
            "share_of_plan", expr("pairs / sum(pairs) OVER (PARTITION BY plan_code)")
        )
    )


def dashboard_sales_cube(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Build the mart's sales cube from ``data_dir``."""
    return build_sales_cube(
        build_follow_ons(
            Book.from_folder(spark, data_dir), run_date, _CUBE_INPUT_COLUMNS
        )
    )


def dashboard_buyer_profile(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Build the mart's buyer profile from ``data_dir``."""
    return build_buyer_profile(
        build_follow_ons(Book.from_folder(spark, data_dir), run_date)
    )


def upsell_product_flows(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Summarize the product groups upsold after each digital plan in ``data_dir``."""
    return summarize_product_flows(
        build_follow_ons(Book.from_folder(spark, data_dir), run_date)
    )
