"""Detect customers with multiple client numbers, who can be misclassified as new customers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.functions.codes import is_valid_identity_number
from covermart.operators.joins import lookup_join
from covermart.operators.sizing import materialize_if_needed
from covermart.plans.customers import get_first_purchases
from covermart.sources.book import Book


def find_shared_identities(book: Book) -> DataFrame:
    """Return customers who share a normalized ID number, with their earliest purchase date."""
    normalized_id = f"translate(trim(id_num), '{ascii_lowercase}', '{ascii_uppercase}')"
    first_purchases = get_first_purchases(book).selectExpr(
        "po_num AS cli_num", "frst_iss_dt AS own_first_dt"
    )
    clients = materialize_if_needed(
        book.customers.selectExpr("cli_num", f"{normalized_id} AS person")
        .filter(is_valid_identity_number("person"))
        .join(first_purchases, "cli_num", "left")
    )
    shared_ids = (
        clients.groupBy("person")
        .agg(
            expr("min(cli_num) AS master_cli_num"),
            expr("count(*) AS client_numbers"),
            expr("min(own_first_dt) AS person_first_dt"),
        )
        .filter("client_numbers > 1")
    )
    return lookup_join(clients, shared_ids, ["person"], "inner").select(
        "cli_num", "master_cli_num", "client_numbers", "own_first_dt", "person_first_dt"
    )


def duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers in ``data_dir`` who are registered more than once."""
    return find_shared_identities(Book.from_folder(spark, data_dir))
