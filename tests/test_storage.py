"""Test table consistency across failures and replays, and guards against accidental overwrites."""

from __future__ import annotations

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from feedweir.errors import StorageError
from feedweir.storage.ledger import RunLedger
from feedweir.storage.scratch import new_scratch_path, get_scratch_dir
from feedweir.storage.snapshots import read_snapshot, replace_partitions, write_snapshot
from feedweir.storage.table import KeyedTable, Table, read_current_table
from tests.support import get_file_mtimes, create_df, collect_sorted_tuples


def ids(df):
    return [row[0] for row in collect_sorted_tuples(df, "id")]


def test_create_if_absent_creates_empty_table_only_once(spark, tmp_path):
    table = Table(spark, str(tmp_path)).create_if_absent("id bigint, note string")
    assert (table.read().columns, table.read().count()) == (["id", "note"], 0)
    table.append(spark.range(2))
    reopened_table = Table(spark, str(tmp_path)).create_if_absent("x int")
    assert collect_sorted_tuples(reopened_table.read()) == [(0, None), (1, None)]


def test_writes_do_not_modify_imported_or_existing_files(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "old"))
    table = Table(spark, str(tmp_path / "t")).create_if_absent(
        "id bigint", str(tmp_path / "old")
    )
    table.append(spark.range(2, 3))
    mtimes_before = get_file_mtimes(tmp_path)
    assert table.append(spark.range(3, 5)).rows == 2
    assert ids(table.read()) == [0, 1, 2, 3, 4]
    table.replace(table.read().filter("id % 2 = 0"))
    assert ids(table.read()) == [0, 2, 4]
    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert len(table.superseded()) == 2


def test_failed_write_preserves_previous_state(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_col = when(col("id") == 99, raise_error("disk full")).otherwise(col("id"))
    with pytest.raises(Exception, match="disk full"):
        table.replace(spark.range(100).withColumn("id", failing_col))
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 1, 2]


def test_append_with_same_label_is_idempotent(spark, tmp_path):
    for label in ("first", "first", "second"):
        Table(spark, str(tmp_path)).append(spark.range(1), label)
    assert ids(Table(spark, str(tmp_path)).read()) == [0, 0]


def test_append_batch_compacts_small_parts_and_skips_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("feedweir.storage.table.MAX_PARTS", 2)
    monkeypatch.setattr("feedweir.storage.table.SMALL_PART_ROWS", 10)
    (large_part,) = (
        Table(spark, str(tmp_path)).append_batch(spark.range(10), "large").parts
    )
    for batch_id in (10, 11, 11, 12, 12, 13):
        table = Table(spark, str(tmp_path))
        table.append_batch(spark.range(batch_id, batch_id + 1), f"batch-{batch_id}")
        assert ids(table.read_last_write()) == [batch_id]
    assert ids(table.read()) == list(range(14))
    assert (
        list(table.head.parts.values()) == [10, 3, 1] and large_part in table.head.parts
    )


def test_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.append(spark.range(1))
    with pytest.raises(StorageError, match="another run"):
        second_writer.append(spark.range(5))
    assert ids(Table(spark, str(tmp_path)).read()) == [0]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        table = KeyedTable(spark, str(tmp_path), ["id"], "id int, value int")
        changes = [
            (key, batch_id, rng.random() < 0.3) for key in rng.sample(range(12), 6)
        ]
        table.apply(
            create_df(spark, changes, "id int, value int, _deleted boolean"),
            f"batch-{batch_id}",
        )
        expected.update(
            {key: None if is_deleted else value for key, value, is_deleted in changes}
        )
        assert collect_sorted_tuples(table.read()) == sorted(
            row for row in expected.items() if row[1] is not None
        )
    assert len(table.table.head.parts) < 4
    assert collect_sorted_tuples(
        read_current_table(spark, str(tmp_path))
    ) == collect_sorted_tuples(table.read())


def test_write_snapshot_rejects_overwriting_its_source(spark, tmp_path):
    path = str(tmp_path / "with space")
    snapshot_df = write_snapshot(spark.range(3), path)
    with pytest.raises(StorageError, match="read from it"):
        write_snapshot(snapshot_df.filter("id > 0"), path)
    assert ids(write_snapshot(snapshot_df, f"{path} 2")) == [0, 1, 2]


@pytest.mark.parametrize("target", ["", "precious.parquet"])
def test_write_snapshot_overwrites_only_existing_snapshots(spark, tmp_path, target):
    (tmp_path / "precious.parquet").write_text("not ours")
    with pytest.raises(StorageError, match="not a folder of"):
        write_snapshot(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "precious.parquet").read_text() == "not ours"
    for num_rows in (3, 1):
        assert ids(write_snapshot(spark.range(num_rows), f"{tmp_path}/ours")) == list(
            range(num_rows)
        )


def test_replace_partitions_overwrites_only_affected_partitions(spark, tmp_path):
    path, schema = str(tmp_path), "id int, day string"
    replace_partitions(
        create_df(spark, [(1, "a"), (2, "b"), (3, "c")], schema), path, "day"
    )
    mtimes_before = get_file_mtimes(tmp_path / "day=a")
    replace_partitions(
        create_df(spark, [(4, "b")], schema), path, "day", emptied=["c", "d"]
    )
    assert collect_sorted_tuples(read_snapshot(spark, path, schema)) == [
        (1, "a"),
        (4, "b"),
    ]
    assert get_file_mtimes(tmp_path / "day=a") == mtimes_before


def test_ledger_persists_across_instances(spark, tmp_path):
    first_date = date(2024, 1, 1)
    second_date = date(2024, 1, 2)
    RunLedger(spark, str(tmp_path)).record(
        {second_date: {"status": "a", "rows": 3}, first_date: {"status": "a"}}
    )
    RunLedger(spark, str(tmp_path)).record({second_date: {"status": "b"}})
    ledger = RunLedger(spark, str(tmp_path))
    assert ledger.runs("a", "b") == [first_date, second_date]
    assert ledger.entries[second_date] == {"status": "b", "rows": 3}


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path and first_path.startswith(
        spark.sparkContext.getCheckpointDir()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=mock_context, conf={}))
