import math
from collections import Counter
from pathlib import Path
from types import SimpleNamespace
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import input_file_name, regexp_extract, xxhash64

from tallymart.storage import files
from tallymart.storage.loads import (
    UpsertTable,
    LoadConflict,
    AppendTable,
    PartitionOverwriteTable,
    read_loaded_table,
)
from tallymart.storage.ranges import KeyRanges
from tallymart.storage.tables import (
    materialize,
    scratch_scope,
    get_shared_folder,
    write_table,
)
from tests.support import Stopped, make_df, rows_of, sorted_rows, stop_at_marker

SCHEMA = "part int, key string, amount long"


def test_materialize_writes_to_checkpoint_dir(spark):
    data_files = materialize(spark.range(3)).inputFiles()
    assert data_files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in data_files
    )


def test_scratch_scope_deletes_only_its_own_temp_files(spark, tmp_path):
    outer_df = materialize(spark.range(1))
    with scratch_scope():
        inner_df = materialize(spark.range(1))
        output_df = write_table(outer_df, str(tmp_path), "kept")
    files_exist = [
        files.exists(spark, df.inputFiles()[0])
        for df in (outer_df, inner_df, output_df)
    ]
    assert files_exist == [True, False, True]


def test_failed_write_preserves_existing_table(spark, tmp_path):
    write_table(spark.range(2), str(tmp_path), "table")
    with pytest.raises(Exception, match="made up"):
        write_table(
            spark.range(1).where("raise_error('made up') is null"),
            str(tmp_path),
            "table",
        )
    assert pq.read_table(tmp_path / "table").num_rows == 2
    assert write_table(spark.range(3), str(tmp_path), "table").count() == 3
    assert [
        pq.read_table(path).num_rows for path in tmp_path.glob("_replaced/*/table")
    ] == [2]


def unconfigured_session(master: str) -> SimpleNamespace:
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf={}, sparkContext=spark_context)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(unconfigured_session(master))


def test_local_session_creates_default_shared_folder():
    assert Path(get_shared_folder(unconfigured_session("local[2]"))).is_dir()


def test_marker_file_is_created_only_once(spark, tmp_path):
    marker_path = f"{tmp_path}/markers/7.done"
    assert files.read_text(spark, marker_path) is None
    files.create_text(spark, marker_path, "año")
    with pytest.raises(FileExistsError):
        files.create_text(spark, marker_path, "other")
    assert files.read_text(spark, marker_path) == "año"
    assert files.numbers_in(spark, f"{tmp_path}/markers", ".done") == [7]


def test_appends_are_idempotent_and_reject_out_of_order_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    assert rows_of(table.read()) == []
    with pytest.raises(FileNotFoundError):
        read_loaded_table(spark, str(tmp_path))
    table.write(2, spark.range(2))
    table.write(2, spark.range(50))
    table.write(10, spark.range(2, 3))
    assert sorted_rows(table.read()) == [(0,), (1,), (2,)]
    assert sorted_rows(table.read(before=10)) == [(0,), (1,)]
    with pytest.raises(ValueError, match="load 5 cannot follow load 10"):
        table.write(5, spark.range(1))


@pytest.mark.parametrize("kind", [AppendTable, PartitionOverwriteTable])
def test_uncommitted_load_is_not_visible_until_retried(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), "id long")
    table.write(1, spark.range(1))
    with stop_at_marker("2.done"), pytest.raises(Stopped):
        table.write(2, spark.range(5, 9))
    assert rows_of(table.read()) == [(0,)]
    table.write(2, spark.range(1, 2))
    assert sorted_rows(table.read()) == (
        [(0,), (1,)] if kind is AppendTable else [(1,)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    table = PartitionOverwriteTable(spark, str(tmp_path), SCHEMA, "part")
    table.upsert(
        1, make_df(spark, [(1, "a", 1), (2, "b", 2), (2, "c", 3)], SCHEMA), "key"
    )
    table.upsert(2, make_df(spark, [(2, "b", 20), (3, "d", 4)], SCHEMA), "key")
    table.upsert(3, make_df(spark, [], SCHEMA), "key")
    load_col = regexp_extract(input_file_name(), r"load=(\d)", 1).cast("int")
    assert sorted_rows(
        read_loaded_table(spark, str(tmp_path)).withColumn("load", load_col)
    ) == [
        (1, "a", 1, 1),
        (2, "b", 20, 2),
        (2, "c", 3, 2),
        (3, "d", 4, 2),
    ]
    table.upsert(20, make_df(spark, [(1, "a", 5)], SCHEMA), "key")
    assert table.superseded() == [f"{tmp_path}/load=1", f"{tmp_path}/load=3"]


@pytest.mark.parametrize("kind", [PartitionOverwriteTable, UpsertTable])
def test_totals_apply_each_load_exactly_once_after_failure(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path), SCHEMA, "part")
    increment_df = make_df(spark, [(1, "a", 5)], SCHEMA)
    table.add(1, increment_df, ["amount"])
    with stop_at_marker("2.done"), pytest.raises(Stopped):
        table.add(2, increment_df, ["amount"])
    assert rows_of(table.read()) == [(1, "a", 5)]
    table.add(2, increment_df, ["amount"])
    table.add(2, increment_df, ["amount"])
    assert rows_of(table.read()) == [(1, "a", 10)]


def test_upsert_table_writes_only_changed_keys_until_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), SCHEMA, "key", max_loads=2)
    totals = Counter()
    for load_id, keys in enumerate(["abc", "a", "d", "b"]):
        table.add(
            load_id, make_df(spark, [(1, key, 1) for key in keys], SCHEMA), ["amount"]
        )
        totals.update(keys)
        expected = [(1, *total) for total in sorted(totals.items())]
        assert sorted_rows(read_loaded_table(spark, str(tmp_path))) == expected
    assert [pq.read_table(tmp_path / f"load={n}").num_rows for n in range(4)] == [
        3,
        1,
        4,
        1,
    ]
    assert table.superseded() == [f"{tmp_path}/load=0", f"{tmp_path}/load=1"]


def test_reusing_load_id_for_different_input_raises_conflict(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    for _ in range(2):
        table.write(1, spark.range(1), origin="monday")
    with pytest.raises(LoadConflict, match="load 1 .* other input"):
        table.write(1, spark.range(2), origin="tuesday")


def test_corrupt_latest_pointer_falls_back_to_commit_markers(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long")
    table.write(4, spark.range(1))
    # Simulate an interrupted write with a truncated pointer file.
    (tmp_path / "_loads" / "latest").write_text("[4")
    assert table.latest() == 4


def test_key_ranges_cover_batch_keys_and_skip_gaps_between_ranges(spark):
    outlier_id = 5 << 20
    stored_df = spark.range(outlier_id + 9)
    batch_df = make_df(spark, [(2,), (4,), (None,), (outlier_id,)], "id long")
    filtered_df = stored_df.where(KeyRanges(batch_df, "id").cover("id"))
    assert sorted_rows(filtered_df) == [(2,), (3,), (4,), (outlier_id,)]
    assert (
        rows_of(stored_df.where(KeyRanges(batch_df.limit(0), "id").cover("id"))) == []
    )
    sparse_df = spark.range(20_000).select(xxhash64("id").alias("id"))
    assert sparse_df.where(KeyRanges(sparse_df, "id").cover("id")).count() == 20_000


def test_batch_with_late_row_reads_few_files_after_many_loads(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), "id long", range_key="id")
    step = 1 << 18
    table.write(0, spark.range(1))
    file_counts = []
    with mock.patch.object(
        files, "numbers_in", side_effect=AssertionError("markers were listed")
    ):
        for load_id in range(1, 51):
            batch_df = make_df(spark, [(load_id * step,), (load_id,)], "id long")
            file_counts.append(
                len(table.read_ranges(KeyRanges(batch_df, "id")).inputFiles())
            )
            table.write(load_id, batch_df)
    assert max(file_counts) <= table.max_loads * math.log(50, table.max_loads)
    assert table.read().distinct().count() == table.read().count() == 101


def test_upsert_table_compacts_each_key_range_independently(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), "id long, amount long", "id", max_loads=2)
    totals = Counter()
    for load_id, ids in enumerate(
        [[1, 2, 1 << 30], [1], [1 << 30], [2], [1, 3], [], [1 << 30, 3]]
    ):
        table.add(
            load_id,
            make_df(spark, [(n, 1) for n in ids], "id long, amount long"),
            ["amount"],
        )
        totals.update(ids)
        assert sorted_rows(read_loaded_table(spark, str(tmp_path))) == sorted(
            totals.items()
        )
