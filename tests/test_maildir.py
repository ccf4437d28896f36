"""Tests for reading a mail directory tree from disk. All messages are synthetic."""

import os
from pathlib import Path

import pyarrow as pa

from blotter.sources.maildir import land_new_files, list_files, read_files, read_maildir
from blotter.sources.trees import ENTRIES_PER_WALK, FileTree, _list_folders
from tests.helpers import assert_same_rows, write_tree

FILES = {
    "top": b"To: a\n\nat the root",
    "ann/_sent/1.": b"\xff\r\n",
    "ann/.drafts/_2": b"",
    "ann/in box/old/2024/.3%20:x": b"deep",
    "bö/[list]*/4.gz": b"not compressed",
}


def test_reads_all_files_regardless_of_name(spark, tmp_path):
    root = write_tree(tmp_path / "mail root", FILES)
    assert_same_rows(read_maildir(spark, root).select("path", "content"), FILES.items())


def test_lists_all_files_when_tree_exceeds_walk_limit(spark, tmp_path):
    files = {
        f"{mailbox}/inbox/{n}/message": b""
        for mailbox in ("ann", "bo")
        for n in range(ENTRIES_PER_WALK + 1)
    }
    assert_same_rows(
        list_files(spark, write_tree(tmp_path, files)).select("path"), zip(files)
    )


def test_unreadable_file_has_null_content(spark, tmp_path):
    listing_df = list_files(
        spark, write_tree(tmp_path / "listed", {"a": b"1", "b": b"2"})
    )
    root_without_b = write_tree(tmp_path / "later", {"a": b"1"})
    assert_same_rows(
        read_files(listing_df, root_without_b).select("path", "content"),
        [("a", b"1"), ("b", None)],
    )


def test_only_new_files_are_landed(spark, tmp_path):
    landing_path = str(tmp_path / "mail_files.parquet")
    for files in ({"a": b"1"}, {"b": b"2"}):
        land_new_files(spark, write_tree(tmp_path / "root", files), landing_path)
    assert_same_rows(
        spark.read.parquet(landing_path).select("path", "content"),
        [("a", b"1"), ("b", b"2")],
    )


def test_regular_files_are_read_once_despite_non_utf8_names_symlinks_and_unlistable_dirs(
    spark, tmp_path, monkeypatch
):
    root = write_tree(
        tmp_path / "root", {"ann/1": b"one", os.fsdecode(b"caf\xe9/caf\xe9"): b"two"}
    )
    Path(root, "ann", "up").symlink_to("..")
    Path(root, "loop").symlink_to("loop")
    os.mkfifo(f"{root}/pipe")
    # Exceed the OS path length limit so the directory cannot be listed, regardless of user privileges.
    with monkeypatch.context() as patch:
        patch.chdir(root)
        for _ in range(20):
            os.mkdir("d" * 250)
            os.chdir("d" * 250)

    listing_df = list_files(spark, root, skipped_to=str(tmp_path / "skipped"))
    assert_same_rows(
        read_files(listing_df, root).drop("modified_at"),
        [("ann/1", b"one"), (r"caf\xe9/caf\xe9", b"two")],
    )
    reason_counts_df = (
        spark.read.parquet(str(tmp_path / "skipped")).groupBy("reason").count()
    )
    assert_same_rows(reason_counts_df, [("special", 3), ("unlisted_folder", 1)])


def test_flat_directory_is_listed_in_bounded_batches(tmp_path):
    tree = FileTree(
        write_tree(
            tmp_path, {str(index): b"" for index in range(2 * ENTRIES_PER_WALK + 1)}
        )
    )
    batches = _list_folders(tree, iter([pa.record_batch({"raw_path": [b""]})]))
    assert list(map(len, batches)) == [ENTRIES_PER_WALK, ENTRIES_PER_WALK, 1]
