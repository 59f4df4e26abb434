from dataclasses import replace
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tests.building import columns, make_df
from tests.comparing import assert_rows_equal
from tillstream.sources import files, scratch, tables
from tillstream.sources.connectors import Connector, ConnectorTable
from tillstream.sources.tables import AppendTable, KeyedTable, TableSpec

APPEND_SPEC = TableSpec("log", {"name": "string", "amount": "bigint"})
KEYED_SPEC = TableSpec("stock", APPEND_SPEC.columns, key=["name"])
PRECEDENCE_SPEC = TableSpec(
    "ranked", APPEND_SPEC.columns, key=["name"], precedence={"rank": "bigint"}
)


@pytest.fixture
def stock(spark, tmp_path):
    return KeyedTable(spark, str(tmp_path), KEYED_SPEC)


def list_data_dirs(table):
    return [path for path in Path(table.path).iterdir() if path.name != "_commits"]


def test_upserts_replace_and_remove_rows(spark, stock):
    assert_rows_equal(stock.read(), [])
    stock.upsert(make_df(spark, KEYED_SPEC, [("a", 1), ("b", 2), (None, 3)]))
    stock.upsert(
        make_df(spark, KEYED_SPEC, [("a", None), ("b", 0), (None, 4)]),
        remove_if=col("amount").eqNullSafe(0),
    )
    assert_rows_equal(stock.read(), [("a", None), (None, 4)])


def test_precedence_overrides_write_order(spark, tmp_path, capsys):
    table = KeyedTable(spark, str(tmp_path), PRECEDENCE_SPEC)
    table.replace(make_df(spark, PRECEDENCE_SPEC, [("a", 0), ("b", 0)]))
    table.upsert(columns(spark, name=["a", "a"], amount=[5, 9], rank=[5, 9]))
    table.upsert(columns(spark, name=["a"], amount=[7], rank=[7]))
    assert_rows_equal(table.read(), [("a", 9), ("b", 0)])

    table.compact()
    assert_rows_equal(table.read(), [("a", 9), ("b", 0)])
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out


def test_labelled_writes_are_idempotent(spark, stock, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), APPEND_SPEC)
    for label in ["first", "first", "second", "second"]:
        append_table.append(make_df(spark, APPEND_SPEC, [(label, 1)]), label)
        stock.accumulate(make_df(spark, KEYED_SPEC, [("a", 10)]), label)
    assert_rows_equal(append_table.read(), [("first", 1), ("second", 1)])
    assert_rows_equal(stock.read(), [("a", 20)])


def test_empty_upsert_is_noop(spark, stock):
    assert stock.upsert(make_df(spark, KEYED_SPEC, [])) == 0
    assert stock.is_new() and not list_data_dirs(stock)


def test_failed_write_is_not_visible_to_readers(spark, stock):
    stock.upsert(make_df(spark, KEYED_SPEC, [("a", 1)]))
    amount = when(col("id") == 3, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(PySparkException):
        stock.replace(
            spark.range(4).select(col("id").alias("name"), amount.alias("amount"))
        )
    assert_rows_equal(stock.read(), [("a", 1)])
    assert len(stock.unused_folders()) == 1


def test_read_snapshot_is_isolated_from_table_replacement(spark, stock):
    stock.upsert(make_df(spark, KEYED_SPEC, [("a", 1)]))
    snapshot_df = stock.read()
    stock.replace(make_df(spark, KEYED_SPEC, [("b", 2)]))
    assert_rows_equal(stock.read(), [("b", 2)])
    stock.replace(make_df(spark, KEYED_SPEC, []))
    assert_rows_equal(stock.read(), [])
    assert_rows_equal(snapshot_df, [("a", 1)])


def test_compaction_runs_only_on_request_and_preserves_last_label(
    spark, stock, tmp_path
):
    append_table = AppendTable(spark, str(tmp_path), APPEND_SPEC)
    changes = [("a", 1), ("b", 1), ("a", 2), ("b", 0)]
    for batch_id, change in enumerate(changes):
        stock.upsert(
            make_df(spark, KEYED_SPEC, [change]),
            str(batch_id),
            remove_if=col("amount") == 0,
        )
        append_table.append(make_df(spark, APPEND_SPEC, [change]), str(batch_id))
    for table, expected in (stock, [("a", 2)]), (append_table, changes):
        assert len(list_data_dirs(table)) == 4 and not table.unused_folders()
        table.compact()
        assert_rows_equal(table.read(), expected)
        assert spark.read.parquet(*table.read().inputFiles()).count() == len(expected)
        assert table.holds("3") and len(table.unused_folders()) == 4


def test_compaction_preserves_concurrent_write(spark, stock, monkeypatch):
    for amount in (1, 2):
        stock.upsert(make_df(spark, KEYED_SPEC, [("a", amount), ("b", amount)]))

    def upsert_before_commit(_, marker):
        monkeypatch.undo()
        stock.upsert(make_df(spark, KEYED_SPEC, [("a", 3)]), "meanwhile")
        files.make_marker(spark, marker)

    monkeypatch.setattr(files, "make_marker", upsert_before_commit)
    stock.compact()
    assert_rows_equal(stock.read(), [("a", 3), ("b", 2)])
    assert stock.holds("meanwhile")


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_read_after_small_upsert_does_not_shuffle_base(
    spark, stock, monkeypatch, capsys, broadcast_limit
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_ROWS", broadcast_limit)
    stock.replace(make_df(spark, KEYED_SPEC, [("a", 1), ("b", 1), (None, 1)]))
    stock.upsert(make_df(spark, KEYED_SPEC, [("b", 2), (None, 2), ("c", 2)]))
    assert_rows_equal(stock.read(), [("a", 1), ("b", 2), (None, 2), ("c", 2)])
    stock.read().explain()
    base_plan = capsys.readouterr().out.partition("FileScan")[0]
    assert ("Exchange" not in base_plan and "LeftAnti" in base_plan) == bool(
        broadcast_limit
    )


def test_key_lookup_prunes_buckets(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), replace(KEYED_SPEC, bucket_by="name"))
    for amount in (1, 2):
        table.upsert(make_df(spark, KEYED_SPEC, [(str(i), amount) for i in range(200)]))
    result_df = table.read(among=columns(spark, name=["7"]))
    assert_rows_equal(result_df, [("7", 2)])
    assert (len(result_df.inputFiles()), len(table.read().inputFiles())) == (
        2,
        2 * tables.NUM_BUCKETS,
    )
    assert table.read().count() == 200


def test_connector_upsert_deduplicates_by_key_and_writes_only_declared_columns(
    spark, tmp_path
):
    table = ConnectorTable(
        spark, Connector("json", {"path": str(tmp_path / "outside")}), PRECEDENCE_SPEC
    )
    assert (
        table.upsert(columns(spark, name=["a", "a"], amount=[9, 5], rank=[9, 5])) == 1
    )
    assert spark.read.json(str(tmp_path / "outside")).columns == ["amount", "name"]
    assert_rows_equal(table.read(), [("a", 9)])


def test_removes_only_directories_created_by_this_process(spark, tmp_path):
    existing_dir = tmp_path / "given"
    owned_dir = tmp_path / "made"
    existing_dir.mkdir()
    for directory in (existing_dir, owned_dir):
        files.make_folder(spark, str(directory))
        files.remove_if_owned(spark, str(directory))
    assert existing_dir.exists() and not owned_dir.exists()


def test_materialize_writes_under_shared_root(spark):
    (output_file,) = scratch.materialize(spark.range(3).coalesce(1)).inputFiles()
    assert scratch.get_shared_root(spark).removeprefix("file:") in output_file


def test_iteration_retains_only_latest_state(spark):
    state = scratch.IterationState()
    first_df = state.advance(spark.range(1).coalesce(1))
    (first_file,) = first_df.inputFiles()
    assert Path(urlparse(first_file).path).exists()
    assert_rows_equal(
        state.advance(first_df.select((col("id") + 1).alias("id"))), [(1,)]
    )
    assert not Path(urlparse(first_file).path).exists()


def test_create_scratch_folder_raises_on_cluster_without_checkpoint_dir(
    spark, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
