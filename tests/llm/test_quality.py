import pytest

from blotter.llm.quality import Rule, assess_quality, keep_good_documents
from tests.helpers import physical_plan, table_to_rows
from tests.llm.samples import make_dataframe, make_prose, with_clashing_columns

LINES = [make_prose(seed, 12) for seed in range(10)]

# Synthetic low-quality texts, each constructed to violate exactly one rule.
FAILING_TEXT_BY_RULE = {
    "word_count": make_prose(0, 49),
    "repeated_phrases": f"{make_prose(0, 30)} {make_prose(0, 30)}",
    "word_length": " ".join(f"the {number}{'x' * 30}" for number in range(30)),
    "symbols": make_prose(0, 60) + "#######",
    "letterless_words": f"{make_prose(0, 50)} {' '.join(map(str, range(20)))}",
    "stop_words": " ".join(f"word{number}" for number in range(60)),
    "repeated_lines": "\nHome\n".join(LINES),
    "bullet_lines": "\n".join(f" - {line}" for line in LINES),
    "ellipsis_lines": "... \n".join(LINES),
}


def test_each_rule_rejects_only_its_failing_text(spark):
    assessed_df = assess_quality(
        make_dataframe(
            spark, enumerate([*FAILING_TEXT_BY_RULE.values(), "\n".join(LINES)])
        )
    )
    expected = [
        ([name], name in ("word_count", "repeated_phrases"), False)
        for name in FAILING_TEXT_BY_RULE
    ]
    assert table_to_rows(assessed_df.select("broken_rules", "base_failed", "kept")) == [
        *expected,
        ([], False, True),
    ]


@pytest.mark.parametrize(
    "text",
    [
        make_prose(0, 50),
        make_prose(0, 60) + "######",
        f"{make_prose(0, 15)} {make_prose(1, 30)} {make_prose(0, 15)}",
    ],
)
def test_thresholds_are_inclusive(spark, text):
    assert keep_good_documents(make_dataframe(spark, [(1, text)])).count() == 1


def test_custom_rules_replace_defaults(spark):
    docs = make_dataframe(spark, [(1, "ja"), (2, "nein nein"), (3, None)])
    rules = [Rule("agreeable", "n_stop_words", per="n_words", at_least=1)]
    assert table_to_rows(keep_good_documents(docs, rules, stop_words={"ja"})) == [
        (1, "ja"),
        (3, None),
    ]
    assert keep_good_documents(docs, rules=[]).count() == 3


def test_rows_with_null_or_duplicate_ids_are_assessed_independently(spark):
    valid_text = make_prose(0, 60)
    docs = with_clashing_columns(
        make_dataframe(
            spark, [(None, valid_text), (1, valid_text), (1, valid_text), (1, None)]
        )
    )
    assert table_to_rows(assess_quality(docs).select("doc_id", "kept", "count")) == [
        (None, True, "mine"),
        (1, True, "mine"),
        (1, True, "mine"),
        (1, False, "mine"),
    ]


def test_assessment_agrees_with_quality_labels(spark, data_dir):
    assessed_df = assess_quality(
        spark.read.parquet(f"{data_dir}/documents.parquet")
    ).filter("n_words >= 50")
    labelled_df = assessed_df.join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    pass_rates = dict(
        labelled_df.selectExpr("quality", "int(kept) AS kept")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert pass_rates[1] >= 0.98
    assert pass_rates[0] <= 0.02


def test_plan_has_no_python_udf_or_shuffle_and_splits_text_once(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    plan = physical_plan(assess_quality(docs))
    assert "Python" not in plan and "Exchange" not in plan
    assert plan.count("array_remove(split(") == 1
