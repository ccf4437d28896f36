"""Tests that overwriting an output never loses existing data, whether the write succeeds or fails."""

import pytest

from blotter.sources.csv_folders import export_csv
from blotter.sources.files import replacing
from blotter.workspace import store
from tests.helpers import assert_same_rows, write_tree

parametrize_writers = pytest.mark.parametrize("write", [store, export_csv])


@parametrize_writers
def test_overwrite_backs_up_existing_files(spark, tmp_path, write):
    path = write_tree(tmp_path / "a table", {"notes.txt": b"mine"})
    assert_same_rows(write(spark.range(2), path), [(0,), (1,)])
    [backup_file] = tmp_path.rglob("notes.txt")
    assert (
        backup_file.parent.name.startswith("_superseded_a table_")
        and backup_file.read_bytes() == b"mine"
    )


@parametrize_writers
def test_failed_write_preserves_previous_output(spark, tmp_path, write):
    previous_df = write(spark.range(2), str(tmp_path / "table"))
    with pytest.raises(Exception, match="broken row"):
        write(
            spark.range(1).selectExpr("bigint(raise_error('broken row')) AS id"),
            str(tmp_path / "table"),
        )
    assert_same_rows(previous_df, [(0,), (1,)])


@parametrize_writers
def test_write_can_overwrite_its_own_input(spark, tmp_path, write):
    previous_df = write(spark.range(2), str(tmp_path / "table"))
    assert_same_rows(
        write(previous_df.selectExpr("id + 5 AS id"), str(tmp_path / "table")),
        [(5,), (6,)],
    )


def test_recursive_read_of_parent_folder_returns_only_current_output(spark, tmp_path):
    for start in (0, 7):
        store(spark.range(start, start + 1), str(tmp_path / "table"))
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(7,)]
    )


def test_failed_rename_restores_previous_output(spark, tmp_path):
    path = write_tree(tmp_path / "table", {"notes.txt": b"mine"})
    with pytest.raises(Exception, match="_draft_table_"), replacing(spark, path):
        pass
    assert (tmp_path / "table" / "notes.txt").read_bytes() == b"mine"
