"""Tests for paginated downloads against a mock HTTP source. The URL is a dummy value."""

import json
from dataclasses import replace

import pytest
import requests

from blotter.sources import paged_api, pages
from blotter.sources.paged_api import PagedSource, download
from tests.helpers import TASK_ATTEMPTS, table_to_rows


def make_mock_source(
    log_path, n_records, max_page_size=5, failures=None, **options
) -> PagedSource:
    """Build a mock source with sequential ids from 0. ``failures`` maps an offset to the statuses of its initial failed requests."""
    log_path.touch()

    def mock_get(_url, parameters, _timeout_s):
        offset = parameters["$offset"]
        limit = min(parameters["$limit"], max_page_size)
        remaining_failures = (failures or {}).get(offset, [])[
            log_path.read_text().split().count(str(offset)) :
        ]
        with log_path.open("a") as log_file:
            log_file.write(f"{offset}\n")
        if remaining_failures:
            return remaining_failures[0], "try later"
        return 200, json.dumps(
            [{"id": n} for n in range(offset, min(offset + limit, n_records))]
        )

    defaults = {
        "page_size": 5,
        "pause_s": 0,
        "throttle_wait_s": 0,
        "connections": 2,
        "pages_per_wave": 2,
    }
    return PagedSource(
        "https://example.org/incidents.json", get=mock_get, **defaults | options
    )


def collect_record_ids(responses_df) -> list[int]:
    records = table_to_rows(
        pages.explode_page_records(pages.parse_pages(responses_df)).selectExpr(
            "record_offset", "int(record.id)"
        )
    )
    assert all(offset == record_id for offset, record_id in records)
    return sorted(record_id for _, record_id in records)


@pytest.mark.parametrize(
    ("n_records", "longest_page", "max_records", "n_expected"),
    [(20, 3, 12, 12), (7, 5, 12, 7), (20, 2, None, 20), (0, 5, None, 0)],
)
def test_short_pages_leave_no_gaps(
    spark, tmp_path, n_records, longest_page, max_records, n_expected
):
    source = make_mock_source(
        tmp_path / "log", n_records, longest_page, max_records=max_records
    )
    assert collect_record_ids(download(spark, source, str(tmp_path / "pages"))) == list(
        range(n_expected)
    )


def test_failures_are_retried_at_the_same_offset_and_logged(spark, tmp_path):
    source = make_mock_source(tmp_path / "log", 8, failures={5: [429, None, 500, 200]})
    responses_df = download(spark, source, str(tmp_path / "pages"))
    assert collect_record_ids(responses_df) == list(range(8))
    progress = pages.summarize_fetch_progress(responses_df).first()
    assert (progress.n_throttled, progress.n_failed, progress.is_complete) == (
        1,
        3,
        True,
    )


def test_download_fails_after_max_attempts_and_resumes_from_landed_pages(
    spark, tmp_path
):
    log_path = tmp_path / "log"
    landing_path = str(tmp_path / "pages")
    source = make_mock_source(
        log_path, 17, failures={15: [500] * 3 * TASK_ATTEMPTS}, max_attempts=3
    )
    with pytest.raises(Exception, match="No page at offset 15 in 3 attempts"):
        download(spark, source, landing_path)
    assert collect_record_ids(download(spark, source, landing_path)) == list(range(17))
    assert log_path.read_text().split().count("0") == 1


def test_throttling_waits_longer_than_the_pause_between_pages(tmp_path, monkeypatch):
    sleep_durations = []
    monkeypatch.setattr(paged_api.time, "sleep", sleep_durations.append)
    source = replace(
        make_mock_source(tmp_path / "log", 5, failures={0: [429]}),
        throttle_wait_s=30,
        pause_s=0.1,
    )
    assert [response["status"] for response in paged_api.fetch_range(source, 0, 5)] == [
        429,
        200,
    ]
    assert sleep_durations == [30, 0.1]


def test_timeout_returns_response_without_status(monkeypatch):
    def raise_timeout(*_args, **_kwargs):
        raise requests.Timeout

    monkeypatch.setattr(requests, "get", raise_timeout)
    assert paged_api.http_get("https://example.org", {}, 1) == (None, None)
