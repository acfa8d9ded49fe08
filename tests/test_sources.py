"""Tests for source table loading and schema validation."""

from datetime import date
from decimal import Decimal

import pytest

from covermart import Book, Database
from covermart.sources.schemas import SCHEMAS, SchemaMismatchError
from tests.support import rows_of


def test_schema_check_reports_all_missing_columns_and_type_mismatches(spark, odd_dir):
    book = Book.from_folder(spark, odd_dir)
    invalid_book = book.replace(
        agents=book.agents.drop("loc_code"),
        customers=book.customers.selectExpr(
            "* EXCEPT (cur_age)", "string(cur_age) AS cur_age"
        ),
    )
    with pytest.raises(SchemaMismatchError) as exc_info:
        invalid_book.check_schemas()
    assert "agents.loc_code is missing" in str(exc_info.value)
    assert "customers.cur_age is string, expected int" in str(exc_info.value)


def test_schema_check_allows_extra_columns(spark, odd_dir):
    book = Book.from_folder(spark, odd_dir)
    book.replace(agents=book.agents.selectExpr("*", "1 AS extra")).check_schemas()


def test_replace_rejects_unknown_source_table(spark, odd_dir):
    with pytest.raises(ValueError, match="polices"):
        Book.from_folder(spark, odd_dir).replace(polices=spark.range(1))


def test_catalog_and_folder_sources_return_same_rows(spark, odd_dir):
    database = Database.scratch(spark)
    database.register("feed", f"{odd_dir}/submissions.parquet", SCHEMAS["submissions"])
    catalog_book = Book.from_catalog(spark, {"submissions": f"{database.name}.feed"})
    assert rows_of(catalog_book.submissions) == rows_of(
        Book.from_folder(spark, odd_dir).submissions
    )


def test_mapped_columns_are_cast_and_missing_column_is_reported(spark):
    database = Database.scratch(spark)
    rows = [
        (2.5, " Shop", "2023-01-31", None, 0.125),
        (-2.5, "", "unknown", "fee", -1.005),
    ]
    schema = (
        "entry double, source string, COST_DT string, cost_type string, amount double"
    )
    database.replace("costs", spark.createDataFrame(rows, schema))
    tables = {"partner_costs": f"{database.name}.costs"}
    book = Book.from_catalog(spark, tables, {"partner_costs": {"entry_id": "entry"}})
    assert rows_of(book.partner_costs) == [
        (-3, "", None, "fee", Decimal("-1.01")),
        (3, " Shop", date(2023, 1, 31), None, Decimal("0.13")),
    ]
    with pytest.raises(SchemaMismatchError, match=r"\.costs\.entry_id is missing"):
        Book.from_catalog(spark, tables).check_schemas("partner_costs")
