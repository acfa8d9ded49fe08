"""Upsell leads: digital customers who are still within their upsell window."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.plans.customers import aggregate_holdings, with_vip_tier
from covermart.plans.purchases import build_purchases
from covermart.rules import CLOSING_DATE, UPSELL_DAYS
from covermart.sources.book import Book
from covermart.storage.scratch import new_scratch_path

# Use standard CSV quoting and preserve whitespace so codes round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def find_open_leads(book: Book, run_date: date) -> DataFrame:
    """Return customers with a digital purchase in the upsell window and no later purchase."""
    cutoff_date = run_date - timedelta(days=UPSELL_DAYS)
    sale_struct = "struct(issue_date, pol_num, plan_code, agt_code)"
    return (
        build_purchases(book, up_to=run_date, details=["agt_code"])
        .filter(f"issue_date > DATE '{cutoff_date}'")
        .groupBy("cli_num")
        .agg(
            expr(f"max(if(is_digital, {sale_struct}, NULL)) AS sale"),
            expr("max(if(is_digital, NULL, issue_date)) AS last_other"),
        )
        .filter(
            "sale IS NOT NULL AND (last_other IS NULL OR last_other <= sale.issue_date)"
        )
        .join(with_vip_tier(book.customers, aggregate_holdings(book)), "cli_num")
        .selectExpr(
            "cli_num",
            "sale.pol_num",
            "sale.plan_code",
            "sale.issue_date",
            "sale.agt_code",
            f"datediff(sale.issue_date, DATE '{cutoff_date}') AS days_left",
            "vip_cat",
        )
    )


def export_leads(book: Book, output: str, run_date: date | None = None) -> DataFrame:
    """Overwrite the leads CSV in ``<output>/run_date=<date>`` (default today) and read it back."""
    book.check_schemas("policies", "policy_clients", "customers", "policy_snapshot")
    run_date = run_date or date.today()
    leads = find_open_leads(book, run_date)
    partition_path = f"{output}/run_date={run_date}"
    leads.write.mode("overwrite").options(**_CSV_OPTIONS).csv(partition_path)
    # Use a null sentinel that no code contains, so a quoted empty string is not read as null.
    reader = book.spark.read.schema(leads.schema).options(
        **_CSV_OPTIONS, multiLine=True, nullValue="\0"
    )
    return reader.csv(partition_path)


def open_upsell_leads(
    spark: SparkSession, data_dir: str, run_date: date = CLOSING_DATE
) -> DataFrame:
    """Export the open upsell leads to a scratch path and return them."""
    return export_leads(
        Book.from_folder(spark, data_dir), new_scratch_path(spark, "leads"), run_date
    )
