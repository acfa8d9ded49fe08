"""Catalog reads of source and staging tables, using scratch databases."""

from pyspark.sql import DataFrame, SparkSession

from covermart.jobs.mart import MartRefresh
from covermart.plans.enrichment import with_writing_location
from covermart.sources.book import Book
from covermart.sources.schemas import SCHEMAS
from covermart.storage.database import Database


def catalog_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join policies to their writing location, reading tables from two catalog databases."""
    table_names = {}
    for source in ("policies", "agents"):
        database = Database.scratch(spark)
        database.register(source, f"{data_dir}/{source}.parquet", SCHEMAS[source])
        table_names[source] = f"{database.name}.{source}"
    book = Book.from_catalog(spark, table_names)
    return with_writing_location(book.policies, book).select(
        *book.policies.columns, "loc_code"
    )


def stored_owner_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the first-purchase and holdings staging tables, then read and join them by owner."""
    database = Database.scratch(spark)
    stages = ("first_purchase", "customer_holdings")
    MartRefresh.begin(Book.from_folder(spark, data_dir), database).store_stages(stages)
    first_purchases_df, holdings_df = map(database.read, stages)
    return first_purchases_df.join(holdings_df, "po_num", "left")
