"""Check every corpus query against an independent reference implementation.

The "odd" tables contain nulls, empty and very long texts, ties and duplicates. Both the "odd" and "empty" tables
include extra columns to test for column name collisions.
"""

import zlib

import duckdb
import pytest

from blotter.llm import queries
from tests.helpers import assert_same_rows, physical_plan, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import DOCUMENT_SCHEMA, PAGE_SCHEMA, read_rows

pytestmark = pytest.mark.parametrize("tables", ["shared", "odd", "empty"])


def run_query(spark, name, corpus_dir):
    result = getattr(queries, name)(spark, corpus_dir)
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan(result)
    return result.toArrow()


@pytest.mark.parametrize(
    "name",
    [
        "document_quality",
        "repeated_passage_removal",
        "nearest_embeddings",
        "license_notices",
    ],
)
def test_query_matches_reference_sql(spark, corpora, name, tables):
    with duckdb.connect() as conn:
        for table, columns in (
            ("documents", "doc_id, text"),
            ("embeddings", "vec_id, embedding"),
        ):
            conn.sql(
                f"CREATE VIEW {table} AS SELECT {columns} FROM '{corpora[tables]}/{table}.parquet'"
            )
        expected = conn.sql(queries.expected_sql(name)).to_arrow_table()
    actual = run_query(spark, name, corpora[tables]).select(expected.column_names)
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("page_main_texts", "pages"),
        ("simhash_groups", "documents"),
        ("repeated_byte_removal", "documents"),
        ("sentencepiece_round_trip", "documents"),
        ("warc_round_trip", "pages"),
    ],
)
def test_query_matches_brute_force(spark, corpora, name, table, tables):
    rows = read_rows(
        corpora[tables], table, PAGE_SCHEMA if table == "pages" else DOCUMENT_SCHEMA
    )
    assert_same_rows(
        run_query(spark, name, corpora[tables]), getattr(brute_force, name)(rows)
    )


def test_packed_pieces_preserve_token_ids_and_match_best_fit_packing(
    spark, corpora, tables
):
    packed = run_query(spark, "packed_pieces", corpora[tables])
    pieces = brute_force.token_pieces(read_rows(corpora[tables], "documents"))
    piece_metadata = packed.select(["doc_id", "piece", "start", "length", "ids_crc32"])
    assert_same_rows(
        piece_metadata, [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces]
    )
    loads = brute_force.sequence_loads(
        table_to_rows(packed.select(["sequence_id", "offset", "length"]))
    )
    assert loads == brute_force.best_fit_loads((piece[3] for piece in pieces), 4096)
