import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from blotter.llm.quality import keep_good_documents
from blotter.workspace import materialize
from tests.helpers import assert_same_rows, fail_first_attempt, table_to_rows
from tests.llm import brute_force
from tests.llm.samples import (
    make_dataframe,
    make_edge_case_documents,
    make_prose,
    read_rows,
    with_clashing_columns,
)

PIECE_COLUMNS = ("doc_id", "piece", "start", "length", "ids")


def get_expected_deduplicated_docs(docs):
    canonical_ids = {group_id for _, _, group_id in brute_force.simhash_groups(docs)}
    docs = [(doc_id, text) for doc_id, text in docs if doc_id in canonical_ids]
    removed_by_doc = brute_force.repeated_words(docs, 20)
    return [
        (
            doc_id,
            " ".join(
                word
                for pos, word in enumerate(brute_force.words(text))
                if pos not in removed_by_doc[doc_id]
            ),
        )
        for doc_id, text in docs
    ]


@pytest.mark.parametrize("tables", ["shared", "odd", "empty"])
def test_pipeline_packs_filtered_and_deduplicated_documents(spark, corpora, tables):
    filtered_docs = table_to_rows(
        keep_good_documents(
            make_dataframe(spark, read_rows(corpora[tables], "documents"))
        )
    )
    packed_df = corpus_pipeline.run(spark, corpora[tables])
    assert_same_rows(
        packed_df.select(*PIECE_COLUMNS),
        brute_force.token_pieces(get_expected_deduplicated_docs(filtered_docs)),
    )
    assert (
        max(
            brute_force.sequence_loads(
                table_to_rows(packed_df.select("sequence_id", "offset", "length"))
            ),
            default=0,
        )
        <= 4096
    )


def test_stages_produce_expected_output_after_task_retries(spark):
    base_text = make_prose(1, 2000)
    passage = make_prose(2, 60)
    unique_text = f"Then {make_prose(3, 70)}"
    texts = [
        "too short",
        base_text,
        base_text + " more",
        f"{passage} {make_prose(4, 70)}",
        f"{passage}\n{unique_text}",
    ]
    docs_df, ids_by_stage = (
        make_dataframe(spark, enumerate(texts)).withColumn(
            "n_chars", length("text").cast("long")
        ),
        [],
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, fail_first_attempt(docs_df), ""), name)
        ids_by_stage.append(sorted(row.doc_id for row in docs_df.collect()))
    assert ids_by_stage == [[1, 2, 3, 4], [1, 3, 4], [1, 3, 4]]
    assert_same_rows(
        docs_df,
        [
            (1, base_text, len(base_text)),
            (3, texts[3], len(texts[3])),
            (4, unique_text, len(unique_text)),
        ],
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES[:-1]])
def test_stage_handles_edge_cases_and_preserves_other_columns(spark, stage):
    null_id_doc = (None, make_prose(7, 60))
    duplicate_doc = (99, make_prose(8, 60))
    docs_df = with_clashing_columns(
        make_dataframe(
            spark,
            [
                *make_edge_case_documents(),
                null_id_doc,
                (None, None),
                duplicate_doc,
                duplicate_doc,
            ],
        )
    )
    docs_df = docs_df.withColumn("n_chars", lit(None).cast("long"))
    result_df = stage(spark, docs_df, "")
    assert result_df.dtypes == docs_df.dtypes
    rows = table_to_rows(result_df)
    assert {null_id_doc, duplicate_doc} <= {row[:2] for row in rows}
    assert {value for row in rows for value in row[2:-1]} == {"mine"}
