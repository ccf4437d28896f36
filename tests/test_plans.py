"""Tests for physical plan properties that determine how jobs scale to large tables."""

import re
from types import SimpleNamespace

import pytest

from blotter import workspace
from blotter.operators.curation import curate
from blotter.plans.mail_corpus import parse_and_validate_files
from blotter.queries import find_queries
from blotter.sources.tables import read_table
from tests.helpers import physical_plan


@pytest.fixture
def plan_of(spark, data_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": 2000})
    return lambda name: physical_plan(find_queries()[name](spark, data_dir))


def test_report_pushes_down_category_filter_and_prunes_columns(plan_of):
    plan = plan_of("theft_rolling_report")
    assert "EqualTo(primary_type,THEFT)" in plan and not re.search(
        "latitude|case_number|Python|Join", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "theft_rolling_report",
        "top_districts_per_type",
        "rolling_calendar_history",
        "theft_spike_days",
    ],
)
def test_report_dates_reuse_counts_exchange(spark, data_dir, name):
    report_df = find_queries()[name](spark, data_dir)
    report_df.collect()
    assert "ReusedExchange [_groupingexpression" in physical_plan(report_df)


def test_search_pushes_down_all_predicates(plan_of):
    pushed_filters = re.search(
        r"PushedFilters: \[(.*?)\]", plan_of("time_place_search")
    )[1]
    assert all(
        f"GreaterThanOrEqual({name}," in pushed_filters
        for name in ("occurrence_date", "latitude", "longitude")
    )


def test_curation_parses_once_and_partially_deduplicates_before_single_shuffle(
    spark, data_dir
):
    plan = physical_plan(curate(read_table(spark, data_dir, "incident_rows")))
    assert plan.count("Exchange") == 1 and re.search(
        r"(?s)Exchange.*partial_min_by", plan
    )
    assert plan.count("RLIKE(latitude") == 1 and not re.search(
        "description|Python", plan
    )


def test_mail_is_parsed_and_cleaned_once_without_python_or_shuffle(spark, data_dir):
    validated_df = parse_and_validate_files(read_table(spark, data_dir, "mail_files"))
    plan = physical_plan(validated_df.filter("reason IS NULL"))
    assert plan.count("regexp_replace(") == physical_plan(validated_df).count(
        "regexp_replace("
    )
    assert plan.count("reverse(regexp_replace(reverse(") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "chunk_documents",
        "mailbox_yield",
        "chunk_setting_costs",
        "approx_token_quantiles",
    ],
)
def test_text_is_tokenized_in_a_single_pass(plan_of, name):
    assert plan_of(name).count("ArrowEvalPython") == 1


def make_mock_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, applicationId="application_1"
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_folder_on_cluster_requires_checkpoint_dir():
    session = make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.scratch_folder(session, "links").startswith(
        "hdfs:///shared/blotter/application_1/links_"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.scratch_folder(make_mock_cluster_session({}), "links")


def test_local_session_creates_and_reuses_checkpoint_dir(monkeypatch, tmp_path):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        workspace.shared_folder(session)
        == workspace.shared_folder(session)
        == str(next(tmp_path.iterdir()))
    )
