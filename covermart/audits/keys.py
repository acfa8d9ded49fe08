"""Checks for orphan and duplicate keys.

These silently cause dropped rows, null values or join fan-out in the mart and report.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from covermart.operators.joins import split_for_aggregation
from covermart.operators.rows import create_literal_df, union_all
from covermart.sources.book import Book
from covermart.threads import run_in_parallel

# Maps each foreign key column to the parent column it references.
FOREIGN_KEYS = {
    "policy_clients.pol_num": "policies.pol_num",
    "submissions.pol_num": "policies.pol_num",
    "policy_snapshot.pol_num": "policies.pol_num",
    "policy_clients.cli_num": "customers.cli_num",
    "policy_snapshot.po_num": "customers.cli_num",
    "policies.agt_code": "agents.agt_code",
    "policies.wa_cd_1": "agents.agt_code",
    "policies.plan_code_base": "plan_map.plan_code",
    "agents.loc_code": "locations.loc_cd",
}

# The join key that the mart and the report use for each lookup table.
LOOKUP_KEYS = {
    "policy_clients": ("pol_num",),
    "submissions": ("pol_num",),
    "margin_history": ("plan_code", "effective_qtr"),
    "plan_map": ("plan_code",),
    "agent_scorecard": ("agt_code", "monthend_dt"),
    "locations": ("loc_cd",),
    "agent_identities": ("id_num",),
}


def count_orphan_keys(book: Book) -> DataFrame:
    """Count the null and orphan rows for each foreign key.

    All keys are unioned and checked in one join. Rows are pre-aggregated by value, so a hot key
    enters the join as a single row.
    """
    column_ids = {
        name: i for i, name in enumerate([*FOREIGN_KEYS, *FOREIGN_KEYS.values()])
    }

    def select_keys(name: str, parent: str) -> DataFrame:
        table, column = name.split(".")
        return book.table(table).selectExpr(
            f"{column_ids[name]} AS own_no",
            f"{column_ids[parent]} AS parent_no",
            f"{column} AS value",
        )

    children = union_all(
        select_keys(child, parent) for child, parent in FOREIGN_KEYS.items()
    )
    parents = union_all(
        select_keys(parent, parent) for parent in dict.fromkeys(FOREIGN_KEYS.values())
    )
    parent_keys = parents.selectExpr(
        "parent_no", "value", "true AS is_known"
    ).distinct()
    counts = (
        children.groupBy("own_no", "parent_no", "value")
        .count()
        .join(parent_keys, ["parent_no", "value"], "left")
        .withColumn("is_orphan", expr("value IS NOT NULL AND is_known IS NULL"))
        .groupBy("own_no")
        .agg(
            expr("sum(count) AS child_rows"),
            expr("sum(if(value IS NULL, count, 0)) AS null_rows"),
            expr("sum(if(is_orphan, count, 0)) AS orphan_rows"),
            expr("count_if(is_orphan) AS orphan_keys"),
        )
    )
    key_rows = [
        (column_ids[child], child, parent) for child, parent in FOREIGN_KEYS.items()
    ]
    foreign_keys = create_literal_df(
        book.spark, key_rows, ["own_no", "child", "parent"]
    )
    return foreign_keys.join(counts, "own_no", "left").drop("own_no").fillna(0)


def find_duplicate_keys(book: Book, rows_per_task: int = 250_000) -> DataFrame:
    """Find lookup keys that occur in multiple rows; ``distinct_rows`` is 1 for exact duplicates.

    ``rows_per_task`` limits memory use per task and does not affect the result.
    """
    lookup_book = book.replace(
        policy_clients=book.policy_clients.filter("link_typ = 'O'")
    )

    def find_table_duplicates(table: str) -> DataFrame:
        key_cols = LOOKUP_KEYS[table]
        df = lookup_book.table(table).filter(
            " AND ".join(f"{column} IS NOT NULL" for column in key_cols)
        )
        first_key, second_key, *_ = (*key_cols, "''")
        counts = union_all(
            chunk.groupBy(df.columns)
            .count()
            .groupBy(*key_cols)
            .agg(expr("sum(count) AS row_count"), expr("count(*) AS distinct_rows"))
            for chunk in split_for_aggregation(df, key_cols, rows_per_task)
        )
        return counts.filter("row_count > 1").selectExpr(
            f"'{table}' AS table_name",
            f"{first_key} AS first_key",
            f"string({second_key}) AS second_key",
            "row_count",
            "distinct_rows",
        )

    return union_all(run_in_parallel(book.spark, find_table_duplicates, LOOKUP_KEYS))


def source_orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the referential integrity of the sources in ``data_dir``."""
    return count_orphan_keys(Book.from_folder(spark, data_dir))


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lookup keys in the sources in ``data_dir``."""
    return find_duplicate_keys(Book.from_folder(spark, data_dir))
