"""Tests that tables stay consistent after failed, retried and empty writes."""

from datetime import date
from types import SimpleNamespace

import pytest

from covermart import Database
from covermart.storage.batches import BatchLog, KeyedTable
from covermart.storage.monthly import MonthlyPartitioning
from covermart.storage.scratch import materialize, new_scratch_path, short_lived_scratch
from tests.support import rows_of


@pytest.fixture
def pairs(spark):
    return lambda *rows: spark.createDataFrame(list(rows), "name string, n int")


def test_replace_matches_columns_by_name_and_can_empty_a_table(spark, pairs):
    database = Database.scratch(spark)
    database.replace("t", pairs(("a", 1)))
    database.replace("t", pairs(("b", 2)).select("n", "name"))
    assert rows_of(database.read("t")) == [("b", 2)]
    database.replace("t", pairs())
    assert rows_of(database.read("t")) == []


def test_replace_preserves_existing_table_format_and_column_order(spark, pairs):
    database = Database.scratch(spark)
    spark.sql(
        f"CREATE TABLE {database.name}.t USING orc AS SELECT 0 AS n, 'old' AS name"
    )
    database.replace("t", pairs(("a", 1)))
    assert rows_of(database.read("t")) == [(1, "a")]
    assert all(file.endswith(".orc") for file in database.read("t").inputFiles())


def test_replace_rejects_mismatched_columns(spark, pairs):
    database = Database.scratch(spark)
    database.replace("t", pairs(("a", 1)))
    with pytest.raises(ValueError, match="recreate"):
        database.replace("t", pairs(("a", 1)).withColumnRenamed("n", "m"))


@pytest.mark.parametrize(
    "declared", [None, "USING orc", "USING parquet PARTITIONED BY (n)"]
)
def test_failed_write_preserves_existing_rows(spark, pairs, declared):
    database = Database.scratch(spark)
    if declared:
        spark.sql(f"CREATE TABLE {database.name}.t (name string, n int) {declared}")
    database.replace("t", pairs(("a", 1)))
    failing_df = pairs(("b", 2), ("c", 3)).selectExpr(
        "name", "if(n = 3, raise_error('lost'), n) AS n"
    )
    with pytest.raises(Exception, match="lost"):
        database.replace("t", failing_df)
    assert rows_of(database.read("t")) == [("a", 1)]
    database.replace("t", pairs(("d", 4)))
    assert rows_of(database.read("t")) == [("d", 4)]
    assert [table.name for table in spark.catalog.listTables(database.name)] == ["t"]


def test_replace_months_overwrites_or_clears_only_target_partitions(spark, tmp_path):
    partitioning = MonthlyPartitioning("month", "day")
    path = str(tmp_path / "rows")
    january = date(2023, 1, 31)
    february = date(2023, 2, 28)
    march = date(2023, 3, 31)
    old_df = spark.createDataFrame(
        [(day, 1) for day in (january, february, march)], "day date, n int"
    )
    partitioning.write(old_df, path)
    new_df = spark.createDataFrame([(march, 2)], old_df.schema)
    partitioning.replace_months(new_df, path, {february, march})
    assert rows_of(partitioning.read(spark, path, old_df.schema)) == [
        (january, 1),
        (march, 2),
    ]


def test_batch_log_ignores_replayed_and_uncommitted_batches(spark, tmp_path, pairs):
    log = BatchLog(spark, str(tmp_path), pairs().schema)
    assert rows_of(log.read()) == []
    log.append(pairs(("a", 1)), 0)
    log.append(pairs(("a", 1)), 0)
    no_success_marker = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": False}
    pairs(("half", 2)).write.options(**no_success_marker).parquet(f"{tmp_path}/batch=1")
    assert rows_of(log.read()) == [("a", 1)]


def test_keyed_table_handles_upserts_replays_deletes_and_compaction(
    spark, tmp_path, pairs
):
    table = KeyedTable(
        spark, str(tmp_path), pairs().schema, ["name"], "n > 0", compact_after=2
    )
    batches = [{"a": 1, None: 1}, {"a": 0, "b": 2}, {None: 3}, {"a": 4}, {"b": 0}]
    expected = {}
    for batch_id, changes in enumerate(batches):
        for _ in range(2):
            table.upsert(pairs(*changes.items()), batch_id)
        assert dict(table.read(before=batch_id).collect()) == expected
        expected = {name: n for name, n in (expected | changes).items() if n}
        assert dict(table.read().collect()) == expected
    assert not any("changes/batch=2" in file for file in table.read().inputFiles())


def test_keyed_table_cleans_up_old_batches_from_current_run_only(spark, tmp_path):
    def make_batch(batch_id):
        return spark.range(1, numPartitions=1).selectExpr("id", f"{batch_id} AS n")

    previous_run_table, table = (
        KeyedTable(spark, str(tmp_path), make_batch(0).schema, ["id"], compact_after=2)
        for _ in "ab"
    )
    previous_run_table.upsert(make_batch(0), 0)
    for batch_id in range(1, 16):
        table.upsert(make_batch(batch_id), batch_id)
        assert len(list(tmp_path.glob("*/batch=*"))) <= 6
    assert rows_of(table.read()) == [(0, 15)]
    assert (tmp_path / "changes/batch=0").exists()


def test_materialize_uses_checkpoint_dir_and_scoped_scratch_is_cleaned_up(
    spark, tmp_path
):
    session = spark.newSession()
    sql_conf = session._jsparkSession.sessionState().conf()
    sql_conf.setConfString("spark.checkpoint.dir", str(tmp_path))
    retained_df = materialize(session.range(3))
    with short_lived_scratch(session):
        materialize(session.range(3))
        assert len(list(tmp_path.glob("*/rows-*"))) == 2
    assert len(list(tmp_path.glob("*/rows-*"))) == 1
    assert retained_df.count() == 3


def test_materialize_does_not_set_spark_context_checkpoint_dir(spark):
    materialize(spark.range(3))
    assert bool(spark.sparkContext.getCheckpointDir()) == bool(
        spark.conf.get("spark.checkpoint.dir", None)
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "rows")
