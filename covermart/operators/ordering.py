"""Ranks, running totals and exact medians over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from covermart.operators.sizing import get_shuffle_partitions
from covermart.storage.scratch import materialize


def add_running_columns(
    df: DataFrame,
    group: str | None,
    order: Sequence[str],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add row numbers, running totals and lagged values per group, in ascending ``order``.

    A standard window sorts an entire group in one task. To avoid that, rows are range-partitioned
    and windows are evaluated within each partition. The few groups that span a partition boundary
    are then offset by the totals of their preceding partitions.

    Args:
        group: A non-null grouping column, or None to treat all rows as one group.
        order: Sort columns that uniquely identify a row within its group.
        sums: Non-null columns to sum. Each adds ``running_<column>`` and ``total_<column>``.
        previous: Columns to lag. Each adds ``previous_<column>``, null in a group's first row.

    Returns:
        The input with those columns added, plus ``position`` (1-based) and ``group_rows``.
    """
    partitioned = materialize(
        df.withColumn("_group", F.expr(group or "0"))
        .repartitionByRange(get_shuffle_partitions(df), "_group", *order)
        .withColumn("_slice", spark_partition_id())
    )
    partition_by = "PARTITION BY _group, _slice"
    window = f"{partition_by} ORDER BY {', '.join(order)}"
    exprs = [
        f"row_number() OVER ({window}) + coalesce(_rows_before, 0) AS position",
        f"coalesce(_rows_in_all, count(*) OVER ({partition_by})) AS group_rows",
    ]
    for column in sums:
        running_sum = f"sum({column}) OVER ({window} ROWS UNBOUNDED PRECEDING)"
        exprs += [
            f"{running_sum} + coalesce(_{column}_before, 0) AS running_{column}",
            f"coalesce(_{column}_in_all, sum({column}) OVER ({partition_by})) AS total_{column}",
        ]
    for column in previous:
        exprs.append(
            f"if(row_number() OVER ({window}) = 1, _{column}_last, lag({column}) OVER ({window}))"
            f" AS previous_{column}"
        )
    offsets = broadcast(_compute_partition_offsets(partitioned, order, sums, previous))
    return partitioned.join(offsets, ["_group", "_slice"], "left").selectExpr(
        *df.columns, *exprs
    )


def exact_median(df: DataFrame, group: str, value_col: str) -> DataFrame:
    """Compute the exact ``median`` of a non-null column per group.

    For an even row count, this is the mean of the two middle values.
    """
    counts = df.groupBy(group, value_col).agg(F.expr("count(*) AS copies"))
    return (
        add_running_columns(counts, group, [value_col], sums=["copies"])
        .filter(
            "total_copies BETWEEN 2 * (running_copies - copies) AND 2 * running_copies"
        )
        .groupBy(group)
        .agg(F.expr(f"(min({value_col}) + max({value_col})) * 0.5 AS median"))
    )


def _compute_partition_offsets(
    df: DataFrame, order: Sequence[str], sums: Sequence[str], previous: Sequence[str]
) -> DataFrame:
    """Compute per-partition offsets, totals and lagged values for groups that may span partitions.

    Only a partition's first and last group can appear in other partitions, so the result has at
    most two rows per partition regardless of the input size.
    """
    first_groups = (
        df.groupBy("_slice").agg(F.expr("min(_group) AS _group")).select("_group")
    )
    window = "PARTITION BY _group ORDER BY _slice"
    totals = {"rows": "count(*)"} | {column: f"sum({column})" for column in sums}
    last_values = {
        column: f"max_by({column}, struct({', '.join(order)}))" for column in previous
    }
    return (
        df.join(broadcast(first_groups), "_group", "left_semi")
        .groupBy("_group", "_slice")
        .agg(
            *[F.expr(f"{expr} AS _{name}") for name, expr in totals.items()],
            *[F.expr(f"{expr} AS _{name}_last") for name, expr in last_values.items()],
        )
        .selectExpr(
            "_group",
            "_slice",
            *[
                f"sum(_{name}) OVER ({window}) - _{name} AS _{name}_before"
                for name in totals
            ],
            *[
                f"sum(_{name}) OVER (PARTITION BY _group) AS _{name}_in_all"
                for name in totals
            ],
            *[
                f"lag(_{name}_last) OVER ({window}) AS _{name}_last"
                for name in last_values
            ],
        )
    )
