"""Tests for message parsing. All messages, addresses and invalid bytes are synthetic."""

from datetime import datetime
from random import Random

from blotter.functions import messages
from blotter.operators.mail import parse_messages
from tests.helpers import apply_column_function

MULTIPART_HEADER = "Content-Type: multipart/mixed; boundary=b\n\n"


def parse_message_column(table, texts, column):
    files_df = table(
        "mail_files", ({"path": text, "content": text.encode()} for text in texts)
    )
    return dict(parse_messages(files_df).select("path", column).collect())


def test_raw_header_values_are_preserved(table):
    cases = {
        "to:\t a \nTo: second\n\n": "a ",
        "To: a,\r\n\tb\r\n\r\nbody": "a,\n\tb",
        "To:\n b\n": "\n b",
        "To: =?utf-8?q?a?=": "=?utf-8?q?a?=",
        "To:\n\n": "",
        "From someone\n: nameless\nTo: a": "a",
        "Reply-To: a\nX: y\n To: b\n\nTo: c": None,
        "not a header\nTo: a": None,
        "": None,
    }
    assert parse_message_column(table, cases, "to_header") == cases


def test_payload_is_body_of_message_or_first_mime_part(table):
    cases = {
        "": "",
        "A: b\n\n\nbody\n": "\nbody\n",
        "A: b\nno empty line": "no empty line",
        "Content-Transfer-Encoding: quoted-printable\n\na=20b": "a=20b",
        f"{MULTIPART_HEADER}intro\n--b\nContent-Type: text/html\n\n<p>\n\n--b\n\nsecond\n--b--\n": "<p>\n",
        f"{MULTIPART_HEADER}--b \t\nunclosed\n--bb\n": "unclosed\n--bb",
        f"{MULTIPART_HEADER}no boundary line --b\n": "no boundary line --b\n",
        f"{MULTIPART_HEADER}--b\nContent-Type: MULTIPART/x; boundary=c\n\n--c\n\nx\n--c--\n--b--": None,
        "Content-Type: multipart/mixed\n\n--\nno boundary": "--\nno boundary",
        f"Content-Type: text/plain\n{MULTIPART_HEADER}--b\nx": "--b\nx",
        "Content-Type: message/rfc822\n\nTo: inner\n\ninner body\n": "inner body\n",
    }
    assert parse_message_column(table, cases, "payload") == cases


def test_long_header_does_not_cause_stack_overflow(table):
    recipients = ",\n ".join(["a@example.org"] * 100_000)
    files_df = table(
        "mail_files",
        [{"path": "long", "content": f"To: {recipients}\n\nbody".encode()}],
    )
    assert parse_messages(files_df).select("to_header", "payload").first() == (
        recipients,
        "body",
    )


def test_invalid_byte_removal_matches_python_decode(spark):
    random = Random(0)
    alphabet = bytes.fromhex(
        "00 41 80 85 8f 90 9f a0 bd bf c0 c2 df e0 e1 ed ef f0 f1 f4 f5 ff"
    )
    contents = [
        bytes(random.choices(alphabet, k=random.randrange(8))) for _ in range(20_000)
    ]
    assert apply_column_function(spark, messages.decode_text, contents) == [
        content.decode(errors="ignore") for content in contents
    ]


def test_line_endings_are_normalized_after_dropping_invalid_bytes(spark):
    assert apply_column_function(
        spark, messages.decode_text, [b"a\r\xff\nb\rc\r\r\n"]
    ) == ["a\nb\nc\n\n"]


def test_addresses_are_extracted_left_to_right_without_overlap(spark):
    headers = ['"Doe, J" <J@X.org>,\n j@x.org', "a@b_c@d", "a@b@c", "x" * 200_000]
    assert apply_column_function(spark, messages.addresses, headers) == [
        ["j@x.org"],
        ["a@b", "_c@d"],
        ["a@b"],
        [],
    ]


def test_dates_are_converted_to_utc(spark):
    cases = {
        "Tue, 4 Mar 2025 21:15:00 -0430 (X)": datetime(2025, 3, 5, 1, 45),
        "Sun, 10 Mar 2024 02:30:00 -0030": datetime(2024, 3, 10, 3),
        "01 Jan 2025 00:00:00 +0100": datetime(2024, 12, 31, 23),
        "31 Feb 2025 00:00:00 +0100": None,
        "4 Mar 2025 24:00:00 +0100": None,
        "4 Mar 2025 09:15:00": None,
    }
    assert apply_column_function(spark, messages.sent_at, cases) == list(cases.values())
