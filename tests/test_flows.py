"""End-to-end tests for the flows and the CLI. The source URL and messages are synthetic."""

import json
from functools import partial

import pytest

from blotter import cli
from blotter.plans import incident_flow
from blotter.plans.mail_corpus import MailRun, run_mail_flow
from blotter.plans.progress import RunCheckpoint
from blotter.sources.csv_folders import read_csv
from blotter.sources.paged_api import PagedSource
from blotter.sources.tables import read_table
from blotter.streaming.landing import CHUNK_LANDING
from tests.helpers import table_to_rows, write_tree

MAIL_FILES = {
    "ann/1.": b"To: bo@example.org\n\none two three four five six",
    "ann/2.": b"To: bo@example.org\n\nThanks, see you",
    "ann/3.": b"Content-Type: message/rfc822\n\nContent-Type: multipart/mixed\n\n",
}


def fail(*_arguments, **_options):
    raise RuntimeError("executor on fire")


def test_incident_flow_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    theft = {
        "date": "2024-05-01T10:00:00.000",
        "primary_type": "THEFT",
        "district": "001",
        "latitude": "1",
        "longitude": "1",
    }
    records = [
        {"id": 1, **theft},
        {"id": "1", **theft},
        {"id": 2, **theft},
        {"id": 3, **theft, "latitude": None},
    ]

    def mock_get(_url, parameters, _timeout_s):
        return 200, json.dumps(records[parameters["$offset"] :][: parameters["$limit"]])

    def run_flow():
        source = PagedSource(
            "https://example.org/incidents.json",
            page_size=3,
            pause_s=0,
            connections=2,
            get=mock_get,
        )
        return incident_flow.run_incident_flow(
            spark, source, str(tmp_path), database_name="flow_test"
        )

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="on fire"):
        patch.setattr(incident_flow, "reload_curated", fail)
        run_flow()
    monkeypatch.setattr(incident_flow, "download", fail)
    monkeypatch.setattr(incident_flow, "read_snapshot", fail)
    resumed = run_flow()

    assert table_to_rows(
        resumed.database.table("top_district_series").drop("crime_date")
    ) == [("001", 2, 2.0, 2, 1)]
    assert (
        resumed.figures["audit"]["duplicate_rows"] == 1
        and resumed.figures["audit"]["latitude_missing_pct"] == 25
    )
    assert resumed.figures["curate"]["missing_coordinate"] == 1


def test_resumes_only_incomplete_runs_with_matching_settings(spark, tmp_path):
    def run_first_stage(result, category):
        checkpoint = RunCheckpoint(spark, str(tmp_path), {"category": category})
        return checkpoint.stage("first", lambda: result), checkpoint

    assert [run_first_stage(n, category)[0] for n, category in enumerate("aab")] == [
        0,
        0,
        2,
    ]
    run_first_stage(3, "b")[1].finish()
    assert run_first_stage(4, "b")[0] == 4


def test_run_is_not_resumed_with_different_source_table(
    spark, data_dir, odd_dir, tmp_path
):
    sources = [
        read_table(spark, input_dir, "api_pages")
        for input_dir in (data_dir, data_dir, odd_dir)
    ]
    checkpoints = (
        RunCheckpoint(spark, str(tmp_path), {"source": source}) for source in sources
    )
    assert [
        checkpoint.stage("first", partial(int, index))
        for index, checkpoint in enumerate(checkpoints)
    ] == [0, 0, 2]


def test_mail_flow_stops_at_cleaned_message_limit(spark, tmp_path):
    root = write_tree(
        tmp_path / "mail",
        MAIL_FILES | {"bo/1.": MAIL_FILES["ann/1."], "bo/2.": MAIL_FILES["ann/1."]},
    )
    run = run_mail_flow(spark, root, str(tmp_path / "out"), max_messages=2)
    assert (run.n_files, run.cleaned_messages) == (4, 2)


def test_mail_run_raises_when_counts_do_not_reconcile():
    with pytest.raises(RuntimeError, match="account for every file"):
        MailRun(
            n_files=3,
            rejected_files=1,
            basic_rows=1,
            short_messages=0,
            cleaned_messages=1,
            chunk_rows=1,
        )


def test_cli_runs_new_mail_model_chunks_and_type_inference(
    spark, odd_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    for name in ("ann/1.", "bo/1."):
        root = write_tree(tmp_path / "mail", {name: MAIL_FILES["ann/1."]})
        cli.main(
            [
                "new-mail",
                "--root",
                root,
                "--output",
                str(tmp_path / "new"),
                "--model",
                "multilingual",
            ]
        )
    assert sorted(
        row.path
        for row in CHUNK_LANDING.accepted(spark, f"{tmp_path}/new/chunks").collect()
    ) == ["ann/1.", "bo/1."]

    messages_path = f"{odd_dir}/mail_messages.parquet"
    cli.main(
        [
            "model-chunks",
            "--messages",
            messages_path,
            "--output",
            str(tmp_path / "models"),
            "--models",
            "general",
        ]
    )
    exported_df = read_csv(spark, f"{tmp_path}/models/model-general")
    assert json.loads(capsys.readouterr().out) == {"general": exported_df.count()}

    extracts_dir = write_tree(tmp_path / "extracts", {"a.csv": b"id,ward\n1,008\n"})
    cli.main(
        [
            "extracts",
            "--folder",
            extracts_dir,
            "--output",
            str(tmp_path),
            "--database",
            "typed_test",
            "--infer-types",
        ]
    )
    assert table_to_rows(spark.sql("SELECT ward FROM typed_test.raw_incidents")) == [
        (8,)
    ]
