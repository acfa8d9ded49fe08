"""End-to-end tests for the CLI."""

import json
from uuid import uuid4

import pytest

from covermart import Database
from covermart.cli import main
from covermart.definitions import get_definition
from covermart.jobs.report import SOURCES
from covermart.sources.schemas import SchemaMismatchError
from tests.support import assert_same_table, rows_of, run_sql, write_book, write_table


def test_refresh_mart(spark, odd_dir, tmp_path):
    database = f"work_{uuid4().hex}"
    database_args = ["--database", database, "--location", str(tmp_path)]
    main(
        [
            "refresh-mart",
            "--sources",
            odd_dir,
            "--run-date",
            "2023-12-31",
            *database_args,
        ]
    )
    output_df = spark.table(f"{database}.customer_mart")
    assert_same_table(output_df, run_sql(odd_dir, get_definition("customer_mart")))


def test_query_output_persists_after_scratch_cleanup(spark, odd_dir, tmp_path):
    main(["query", "purchase_history", "--sources", odd_dir, "--output", str(tmp_path)])
    output_df = spark.read.parquet(f"{tmp_path}/purchase_history")
    assert_same_table(output_df, run_sql(odd_dir, get_definition("purchase_history")))


def test_report_reads_two_databases_with_different_column_names_and_types(
    spark, odd_dir, tmp_path
):
    databases = [Database(spark, f"dwh_{uuid4().hex}", f"{tmp_path}/{n}") for n in "ab"]
    type_map = {"timestamp_ntz": "string", "date": "string"}
    type_map |= {"decimal(18,2)": "double", "int": "float"}
    bindings = {}
    for index, source in enumerate(SOURCES):
        df, database = (
            spark.read.parquet(f"{odd_dir}/{source}.parquet"),
            databases[index % 2],
        )
        casts = [
            f"cast({c} AS {type_map.get(dtype, dtype)}) AS x_{c}"
            for c, dtype in df.dtypes
        ]
        database.replace(f"t{index}", df.selectExpr(*casts))
        columns = {column: f"x_{column}" for column in df.columns}
        bindings[source] = {"table": f"{database.name}.t{index}", "columns": columns}
    (bindings_path := tmp_path / "bindings.json").write_text(json.dumps(bindings))
    path_args = ["--bindings", str(bindings_path), "--output", str(tmp_path)]
    main(["store-report", "--run-date", "2023-12-31", *path_args])
    output_df = spark.read.parquet(f"{tmp_path}/submission_report").drop("issue_month")
    assert_same_table(output_df, run_sql(odd_dir, get_definition("submission_report")))


def test_stream(spark, odd_dir, tmp_path):
    write_table(
        tmp_path / "in/submissions/1.parquet",
        "submissions",
        [{"pol_num": "unheard of"}],
    )
    path_args = ["--arrivals", f"{tmp_path}/in", "--output", f"{tmp_path}/out"]
    main(["stream", "feed_values", "--sources", odd_dir, *path_args])
    output_df = spark.read.parquet(f"{tmp_path}/out/feed_values/rows")
    assert rows_of(output_df, "pol_num", "nbv") == [("unheard of", None)]


@pytest.mark.usefixtures("spark")
def test_source_schema_mismatch_fails_before_job_runs(tmp_path):
    source_dir = write_book(tmp_path / "sources")
    write_table(tmp_path / "sources/agents.parquet", "locations", [])
    with pytest.raises(SchemaMismatchError, match="agents.agt_code"):
        main(["store-report", "--sources", source_dir, "--output", f"{tmp_path}/out"])
    assert not (tmp_path / "out").exists()
