"""Helpers for building small test datasets and comparing results with their SQL definitions."""

import math
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from covermart.sources.schemas import ALL_SCHEMAS


def write_table(path: Path, table: str, rows: Iterable[Mapping]) -> None:
    """Write a source table to Parquet. Omitted columns are null; dates and amounts may be text."""
    rows, schema = list(rows), to_arrow_schema(ALL_SCHEMAS[table])
    assert all(row.keys() <= set(schema.names) for row in rows)
    columns = [[row.get(name) for row in rows] for name in schema.names]
    string_arrays = [
        pa.array([v if v is None else str(v) for v in c], "string") for c in columns
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(string_arrays, schema.names).cast(schema), path)


def write_book(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all source tables to ``folder``. Omitted tables are written empty."""
    for table in ALL_SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, ()))
    return str(folder)


def make_policy(
    number: str,
    plan: str | None,
    issue_date: object,
    premium: object = 100,
    **overrides,
) -> dict:
    """Build a policy row, in force and paid annually unless changed by ``overrides``."""
    row = {
        "pol_num": number,
        "plan_code_base": plan,
        "pol_iss_dt": issue_date,
        "mode_prem": premium,
    }
    return {"pol_stat_cd": "1", "pmt_mode": "12", **row, **overrides}


def make_link(
    policy_number: str, client: str, role: str | None = "O", status: str | None = "A"
) -> dict:
    """Build a policy-client link row, defaulting to an active owner."""
    return {
        "pol_num": policy_number,
        "cli_num": client,
        "link_typ": role,
        "rec_status": status,
    }


def make_purchase_tables(purchases: Iterable[tuple]) -> dict[str, list[dict]]:
    """Build policies (numbered from P0000) and owner links from (client, plan, date[, premium])."""
    numbered = [(f"P{n:04}", *purchase) for n, purchase in enumerate(purchases)]
    return {
        "policies": [make_policy(number, *details) for number, _, *details in numbered],
        "policy_clients": [
            make_link(number, client) for number, client, *_ in numbered
        ],
    }


def run_sql(folder: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in ALL_SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples (nulls first), optionally selecting only ``columns``."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(
        zip(*values, strict=True), key=lambda row: [(v is not None, v) for v in row]
    )


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, within floating-point tolerance."""
    table = actual.toArrow()
    assert table.column_names == expected.column_names
    assert table.schema.types == expected.schema.types
    assert table.num_rows == expected.num_rows
    for left, right in zip(rows_of(table), rows_of(expected), strict=True):
        assert left == right or all(map(_is_close, left, right)), f"{left} != {right}"


def _is_close(ours: object, theirs: object) -> bool:
    if isinstance(ours, float) and isinstance(theirs, float):
        return math.isclose(ours, theirs, rel_tol=1e-9, abs_tol=1e-6)
    return ours == theirs
