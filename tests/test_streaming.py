"""Streaming tests for out-of-order micro-batches and rejected records."""

import os
import shutil

import pyarrow.parquet as pq
import pytest
from blotter.sources.tables import stream_table
from blotter.streaming import incidents, landing
from tests.helpers import make_table, table_to_rows


def test_rejected_responses_include_body_and_reason(spark, odd_dir, tmp_path):
    landing.start_record_landing(
        stream_table(spark, odd_dir, "api_pages"), str(tmp_path)
    ).awaitTermination()
    rejected = landing.RECORD_LANDING.rejected(spark, str(tmp_path)).collect()
    expected = {
        (None, "no_answer"),
        (429, "throttled"),
        (500, "http_error"),
        (200, "bad_body"),
    }
    assert {(row.status, row.reason) for row in rejected} == expected and "<html>" in {
        row.body for row in rejected
    }


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    input_dir = tmp_path / "incident_rows.parquet"
    output_dir = str(tmp_path / "job")
    input_dir.mkdir()
    query = incidents.start_curation(
        stream_table(spark, str(tmp_path), "incident_rows"),
        output_dir,
        interval="1 second",
    )
    try:
        for src_order, latitude, expected in (
            (1, "bad", []),
            (5, "1", [(5,)]),
            (9, "1", [(5,)]),
            (3, "1", [(3,)]),
        ):
            row = {
                "src_order": src_order,
                "id": 1,
                "latitude": latitude,
                "longitude": "1",
            }
            pq.write_table(
                make_table("incident_rows", [row]), tmp_path / f"{src_order}.parquet"
            )
            (input_dir / f"{src_order}.parquet").hardlink_to(
                tmp_path / f"{src_order}.parquet"
            )
            query.processAllAvailable()
            assert (
                table_to_rows(
                    incidents.read_curated(spark, output_dir).select("src_order")
                )
                == expected
            )
    finally:
        query.stop()
    assert table_to_rows(
        incidents.read_invalid_rows(spark, output_dir).select("src_order", "reason")
    ) == [(1, "bad_coordinate")]
