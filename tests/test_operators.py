"""Tests that skew-safe operators match native Spark results and balance their partitions."""

from datetime import date
from statistics import median

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from covermart.operators.joins import (
    HotKeys,
    deduplicate_for_join,
    lookup_join,
    many_to_many_join,
)
from covermart.operators.ordering import exact_median, add_running_columns
from covermart.operators.rows import repeat_rows
from covermart.operators.sizing import is_small
from covermart.operators.temporal import fill_calendar, join_as_of, join_following
from covermart.storage.scratch import materialize
from tests.support import rows_of


@pytest.fixture
def fixed_tasks(configure, as_on_a_cluster):
    """Disable AQE so that each shuffle partition maps to one task and sizes can be compared."""
    configure("spark.sql.adaptive.enabled", "false")


def make_skewed_df(spark, hot_key="7", rows=30_000):
    """Build a DataFrame where a third of the rows have ``hot_key`` and a few have a null key."""
    key_expr = (
        f"CASE WHEN id % 3 = 0 THEN {hot_key} WHEN id % 101 > 0 THEN id % 5000 END"
    )
    return spark.range(rows, numPartitions=32).selectExpr(f"{key_expr} AS key", "id")


def max_partition_fraction(rows):
    partition_sizes = [
        n for _, n in rows.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_is_small_uses_broadcast_threshold(spark):
    assert is_small(spark.range(1000))
    assert not is_small(spark.range(10**9))
    assert not is_small(spark.range(1000).join(spark.range(10**9), "id"))


def test_only_hot_keys_are_salted(spark):
    assert len(HotKeys.measure(make_skewed_df(spark), ["key"]).pieces) == 1
    assert HotKeys.measure(make_skewed_df(spark), ["id"]) is None


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "NULL"])
@pytest.mark.usefixtures("fixed_tasks")
def test_lookup_join_matches_native_join_and_distributes_hot_key(spark, how, hot):
    df = make_skewed_df(spark, hot)
    lookup_df = spark.range(4000).selectExpr(
        "nullif(id % 3000, 5) AS key", "id AS detail"
    )
    joined_df = lookup_join(df, lookup_df, ["key"], how)
    assert rows_of(joined_df) == rows_of(df.join(lookup_df, "key", how))
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("fixed_tasks")
def test_lookup_join_distributes_duplicate_rows(spark):
    duplicates_df = make_skewed_df(spark).select("key")
    lookup_df = spark.range(5000).selectExpr("id AS key", "id AS detail")
    assert max_partition_fraction(duplicates_df.join(lookup_df, "key")) > 0.3
    assert max_partition_fraction(lookup_join(duplicates_df, lookup_df, ["key"])) < 0.15


@pytest.mark.usefixtures("fixed_tasks")
def test_lookup_join_distributes_rows_with_map_columns(spark):
    df = make_skewed_df(spark).selectExpr(
        "*", "map('n', id) AS plain", "array(map(1, id)) AS nested"
    )
    joined_df = lookup_join(df, spark.range(5000).toDF("key"), ["key"])
    assert joined_df.count() == df.count()
    assert max_partition_fraction(joined_df) < 0.15


def test_measure_each_detects_hot_keys_per_key_set(spark):
    skewed, uniform = HotKeys.measure_each(make_skewed_df(spark), [["key"], ["id"]])
    assert (len(skewed.pieces), uniform) == (1, None)


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("right_hot", ["7", "8", "-1"])
@pytest.mark.usefixtures("fixed_tasks")
def test_many_to_many_join_matches_native_join_with_skew_on_either_side(
    spark, how, right_hot
):
    left_df = make_skewed_df(spark, rows=6000)
    right_df = make_skewed_df(spark, right_hot, rows=6000).selectExpr(
        "key", "id % 4000 AS other"
    )
    in_range = expr("other - id BETWEEN 0 AND 6")
    expected_df = left_df.join(
        right_df, (left_df.key == right_df.key) & in_range, how
    ).drop(right_df.key)
    assert rows_of(
        many_to_many_join(left_df, right_df, ["key"], how, in_range, ["other"])
    ) == rows_of(expected_df)


@pytest.mark.usefixtures("fixed_tasks")
def test_many_to_many_left_join_distributes_skewed_right_side(spark):
    left_df = spark.range(6000).selectExpr("id AS key")
    joined_df = many_to_many_join(left_df, make_skewed_df(spark), ["key"], "left")
    assert rows_of(joined_df) == rows_of(
        left_df.join(make_skewed_df(spark), "key", "left")
    )
    assert max_partition_fraction(joined_df) < 0.15


@pytest.mark.parametrize("key, shuffled_by", [("id", "(id#"), ("key", ", id#")])
@pytest.mark.usefixtures("fixed_tasks")
def test_deduplicate_reuses_join_shuffle_only_without_hot_keys(
    spark, capsys, key, shuffled_by
):
    df = materialize(make_skewed_df(spark))
    deduplicated_df = deduplicate_for_join(df.union(df), [key], like=df)
    assert rows_of(deduplicated_df) == rows_of(df)
    assert max_partition_fraction(deduplicated_df) < 0.15
    deduplicated_df.explain()
    (shuffle,) = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert shuffled_by in shuffle


@pytest.mark.parametrize("days", [1, 7, 180])
def test_join_following_matches_range_join_across_bucket_boundaries(spark, days):
    left_df = spark.range(-200, 200).selectExpr(
        "0 AS key", "date_from_unix_date(int(id)) AS a"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    expected_df = left_df.join(right_df, "key").filter(
        f"datediff(b, a) BETWEEN 1 AND {days}"
    )
    actual_df = join_following(left_df, right_df, "key", "a", "b", days, "inner")
    assert rows_of(actual_df) == rows_of(expected_df)


def test_join_as_of_aggregates_events_on_or_before_date(spark):
    days = [date(2023, 1, n) for n in (1, 2, 3, 4)]
    lookups = [
        *[("k", day) for day in days],
        ("k", None),
        (None, days[3]),
        ("other", days[3]),
    ]
    df = spark.createDataFrame(lookups, "key string, day date")
    events = [
        ("k", days[1], 10),
        ("k", days[1], 10),
        ("k", days[3], 5),
        ("k", days[3], None),
    ]
    events += [(None, days[0], 99), ("k", None, 99)]
    events_df = spark.createDataFrame(events, "key string, day date, n int")
    totals = {
        (k, d): n
        for k, d, n in join_as_of(df, events_df, "key", "day", n="sum").collect()
    }
    assert [totals[row] for row in lookups] == [None, 20, 20, 25, None, None, None]


def test_fill_calendar_zero_fills_missing_months_per_series(spark):
    rows = [("a", date(2024, 1, 31), 5), ("b", date(2024, 3, 31), 7)]
    totals_df = spark.createDataFrame(rows, "series string, month date, n int")
    filled = rows_of(fill_calendar(totals_df, "month", "month", "series"))
    assert [n for *_, n in filled] == [5, 0, 0, 0, 0, 7]
    assert filled[1][1] == date(2024, 2, 29)


@pytest.mark.parametrize("group", ["key", None])
@pytest.mark.usefixtures("fixed_tasks")
def test_add_running_columns_matches_native_window_without_skew(spark, group):
    df = (
        make_skewed_df(spark)
        .dropna()
        .selectExpr("*", "id % 13 - 4 AS n", "nullif(id % 5, 0) AS tag")
    )
    partition_clause = f"PARTITION BY {group or 0}"
    expected_df = df.selectExpr(
        "*",
        f"row_number() OVER ({partition_clause} ORDER BY id) AS position",
        f"count(*) OVER ({partition_clause}) AS group_rows",
        f"sum(n) OVER ({partition_clause} ORDER BY id) AS running_n",
        f"sum(n) OVER ({partition_clause}) AS total_n",
        f"lag(tag) OVER ({partition_clause} ORDER BY id) AS previous_tag",
    )
    actual_df = add_running_columns(df, group, ["id"], sums=["n"], previous=["tag"])
    assert rows_of(actual_df) == rows_of(expected_df)
    assert max_partition_fraction(actual_df.filter("position > 0")) < 0.2


@pytest.mark.usefixtures("as_on_a_cluster")
def test_exact_median(spark):
    groups = {"odd": [9, 1, 4], "even": [1, 2, 4, 9], "ties": [3, 3, 3, 8], "one": [5]}
    groups["split"] = [1] * 50 + [2] * 50
    rows = [(name, value) for name, values in groups.items() for value in values]
    medians_df = exact_median(
        spark.createDataFrame(rows, "name string, value int"), "name", "value"
    )
    assert dict(medians_df.collect()) == {
        name: median(values) for name, values in groups.items()
    }


def test_repeat_rows_is_inverse_of_group_count(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 25_001)]
    df = spark.createDataFrame([*counts, ("none", 0)], "name string, copies long")
    assert rows_of(repeat_rows(df, "copies").groupBy("name").count()) == counts
