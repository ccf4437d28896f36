import csv
import io
import json
from itertools import product

import pyarrow as pa
import pytest

from blotter.operators.inference import with_inferred_types
from blotter.sources.csv_folders import export_csv, read_csv
from blotter.sources.extract_files import read_extracts
from tests.helpers import assert_same_rows, table_to_rows, write_tree


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    characters = ["", '"', ",", "\n", "\r", "\\", " ", "#", "\0", "﻿", "a"]
    texts = sorted(
        {"".join(combination) for combination in product(characters, repeat=4)}
    )
    input_table = pa.table(
        {"first": texts, "n": range(len(texts)), "last": texts[::-1]}
    )
    round_trip_df = export_csv(
        spark.createDataFrame(input_table), str(tmp_path / "csv")
    )
    assert_same_rows(
        round_trip_df,
        [
            (first or None, n, last or None)
            for first, n, last in table_to_rows(input_table)
        ],
    )
    assert_same_rows(
        round_trip_df.select("n"), table_to_rows(input_table.select(["n"]))
    )


def test_types_are_inferred_from_all_non_missing_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        f"n,x,flag,word,blank,huge\n008,1,TRUE,1,,1\nNA, 2e1 ,false,x,null,{'9' * 20}\n"
    )
    typed_df = with_inferred_types(read_csv(spark, str(tmp_path)))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "boolean",
        "string",
        "string",
        "string",
    ]
    assert table_to_rows(typed_df) == [
        (8, 1.0, True, "1", None, "1"),
        (None, 20.0, False, "x", None, "9" * 20),
    ]


def response(response_id, offset, status, body):
    return {
        "response_id": response_id,
        "fetch_id": 1,
        "page_offset": offset,
        "status": status,
        "body": body,
    }


def test_reads_csv_files_with_any_name_and_reports_skipped_files(spark, tmp_path):
    names = ["a.csv", "_b.csv", "C.CSV", ".d/[e].csv"]
    input_dir = write_tree(
        tmp_path / "in", dict.fromkeys([*names, "notes.txt"], b"id\n1\n")
    )
    assert_same_rows(
        read_extracts(spark, input_dir, skipped_to=str(tmp_path / "skipped")).select(
            "path"
        ),
        zip(names),
    )
    assert table_to_rows(spark.read.parquet(str(tmp_path / "skipped"))) == [
        ("notes.txt", "not_csv")
    ]
