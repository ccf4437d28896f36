"""Tests for API page parsing and validation. The corrupted response bodies are synthetic."""

import json
from random import Random

from blotter.sources.pages import (
    field_census,
    deduplicate_page_records,
    parse_pages,
    summarize_pages,
)
from tests.helpers import assert_same_rows, physical_plan, table_to_rows

PAGE = '[{"a":"x\\n","b":{"c":[1,{"d":"e"}]},"f":-1.5e3},{"g":true,"h":null},{}]'


def generate_corrupted_page(random: Random) -> str:
    body = PAGE
    for _ in range(random.randint(1, 2)):
        position = random.randrange(len(body) + 1)
        body = (
            body[:position]
            + random.choice(["", *"[]{},:\"'\\\n 0x/"])
            + body[position + random.choice([0, 1, 1, 3, 99]) :]
        )
    return body


def n_records(body: str) -> int | None:
    try:
        page = json.loads(body)
    except ValueError:
        return None
    return (
        len(page)
        if isinstance(page, list) and all(isinstance(record, dict) for record in page)
        else None
    )


def test_body_parses_as_page_iff_it_is_a_strict_json_array_of_objects(table):
    random = Random(0)
    bodies = {generate_corrupted_page(random) for _ in range(10_000)} | {
        '[{"a":{"b":1,"b":2}}]'
    }
    responses_df = table(
        "api_pages", ({"status": 200, "body": body} for body in bodies)
    )
    actual = table_to_rows(
        parse_pages(responses_df).selectExpr("body", "array_size(records)")
    )
    assert [(body, n) for body, n in actual if n != n_records(body)] == []
    assert {
        sum(counts) for _, *counts in table_to_rows(field_census(responses_df))
    } == {sum(n or 0 for _, n in actual)}


def test_original_number_formatting_is_preserved(table):
    numbers = [
        "41.80",
        "12345678.0",
        "1e3",
        "-57.1234567890123456789",
        "-0",
        "1E+400",
        "9" * 30,
    ]
    cases = dict(zip(numbers, numbers)) | {
        '{"a": 1.10}': '{"a":1.10}',
        '[2.50 ,"3.50"]': '[2.50,"3.50"]',
    }
    cases[r'"say \": 1.10, \\"'] = 'say ": 1.10, \\'
    body = "[" + ", ".join(f'{{"v": {raw_value}\n}}' for raw_value in cases) + "]"
    parsed_df = parse_pages(
        table(
            "api_pages",
            [{"status": 200, "body": body}, {"status": 200, "body": "[{1.5: 2}]"}],
        )
    )
    valid_page, malformed_page = parsed_df.collect()
    assert [record["v"] for record in valid_page.records] == list(cases.values())
    assert (
        valid_page.body == body
        and malformed_page.records is None
        and "Python" not in physical_plan(parsed_df)
    )


def test_deduplication_keeps_lowest_response_id_without_shuffling_records(table):
    random, responses, expected = Random(0), [], {}
    for response_id in range(60):
        fetch_id, offset, length = (
            response_id % 2,
            random.randrange(-70, 900, 7),
            random.choice([0, 1, 7, 63, 64, 65, 200]),
        )
        body = json.dumps([{"from": str(response_id)}] * length)
        responses.append(
            {
                "response_id": response_id,
                "fetch_id": fetch_id,
                "page_offset": offset,
                "status": 200,
                "body": body,
            }
        )
        expected = {
            (fetch_id, offset + position): str(response_id)
            for position in range(length)
        } | expected
    responses_df = table("api_pages", responses[::-1])
    records_df = deduplicate_page_records(
        parse_pages(responses_df), summarize_pages(responses_df)
    )
    assert_same_rows(
        records_df.withColumn("record", records_df.record["from"]),
        [(*key, n) for key, n in expected.items()],
    )
    assert (
        "Exchange" not in physical_plan(records_df).partition("Generate posexplode")[0]
    )
