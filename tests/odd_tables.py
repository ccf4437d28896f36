"""Small input tables dominated by edge cases: nulls, duplicates, hot keys, ties and boundary values.

All people, addresses and malformed text here are synthetic.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from random import Random

from blotter.functions.cleaning import DISCLAIMERS, SIGNOFFS

HOTSPOT_COORDINATES = (41.8, -57.7)
EDGE_CASE_COORDINATES = [
    (90, 0),
    (89.9995, 170),
    (0, 180),
    (0, -179.9995),
    (0, 0),
    (-57.7, 41.8),
    (90.000001, 0),
    (None, 1),
    (1, None),
]
MISSING_VALUES = [None, "", "NA", "N/A", "NaN", "nan", "NULL", "null"]
DISTRICTS = ["001", "001", "002", "10", "2", "003", "004", "005", "é", None]
CATEGORIES = ["THEFT"] * 6 + ["FRAUD", "theft", "THEFT ", None]

TEXT_FRAGMENTS = [
    *(
        "word",
        "plain words here",
        "é",
        "日本語",
        "😀",
        "<|endoftext|>",
        "a,b",
        '"',
        "\\",
        "NA",
        "#",
    ),
    *(
        " ",
        " ",
        "\n",
        "\n",
        "\n\n",
        "\t",
        "\r",
        "\xa0",
        "\x1c",
        "\u2028",
        "\x85",
        "-",
        "--",
        "-----",
        "__",
    ),
    *(
        "Original Message",
        "-- original message --",
        "From:",
        "mailto:x",
        "SENT:",
        "Subject:",
        "Cc:",
    ),
]
RARE_TEXT_FRAGMENTS = [
    *DISCLAIMERS,
    *SIGNOFFS,
    "disREGARDS",
    "thank  you",
    DISCLAIMERS[2] + DISCLAIMERS[0][1:],
]


def generate_edge_case_text(random: Random, n_fragments: int) -> str:
    return "".join(
        random.choice(RARE_TEXT_FRAGMENTS if random.random() < 0.03 else TEXT_FRAGMENTS)
        for _ in range(n_fragments)
    )


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    random = Random(seed)
    raw_rows = [_generate_raw_row(random, index) for index in range(600)]
    messages = [_generate_message(random, message_id) for message_id in range(500)]
    return {
        "incident_rows": raw_rows,
        "incidents": [
            {
                "id": index * 70_001 - 5,
                **_generate_incident(random),
                **_generate_location(random),
            }
            for index in range(900)
        ],
        "incident_feed": _generate_incident_feed(random),
        "block_points": [_generate_block_point(random) for _ in range(120)] * 2,
        "district_shapes": _generate_district_shapes(),
        "api_pages": _generate_api_responses(random, raw_rows),
        "incident_files": _generate_csv_extracts(random, raw_rows),
        "mail_messages": messages,
        "mail_files": [
            _generate_mail_file(random, message) for message in messages[:200]
        ],
        "documents": [
            {"doc_id": m["message_id"], "text": m["body"]} for m in messages[:60]
        ],
    }


def _generate_timestamp(random: Random) -> datetime:
    if random.random() < 0.05:
        return datetime(
            2024, 3, 10, 2, 30
        )  # Falls in the North American daylight saving time gap.
    day = random.choice([day for day in range(60) if day not in (20, 21, 45)])
    return datetime(2024, 2, 1) + timedelta(
        day, hours=random.choice([0, 12, 23]), microseconds=random.choice([0, 0, 1])
    )


def _place(random: Random) -> tuple:
    draw = random.random()
    if draw < 0.15:
        return random.choice(EDGE_CASE_COORDINATES)
    max_jitter = 0 if draw < 0.3 else 3 if draw < 0.6 else 30
    return tuple(
        coordinate + random.randint(-max_jitter, max_jitter) / 1000
        for coordinate in HOTSPOT_COORDINATES
    )


def _generate_incident(random: Random) -> dict:
    latitude, longitude = _place(random)
    return {
        "case_number": random.choice(
            ["A1", "A1", "a1 ", "", "😀" * 20, "X" * 21, None]
        ),
        "occurrence_date": (
            _generate_timestamp(random) if random.random() < 0.95 else None
        ),
        "primary_type": random.choice(CATEGORIES),
        "district": random.choice(DISTRICTS),
        "latitude": latitude,
        "longitude": longitude,
    }


def _generate_location(random: Random) -> dict:
    return {
        "location": random.choice(
            [None, None, {"latitude": 1, "longitude": 2, "srid": 4326}, {"srid": None}]
        )
    }


def _generate_raw_row(random: Random, row_index: int) -> dict:
    def sample_value(typical_value, *edge_cases):
        return (
            typical_value
            if random.random() < 0.85
            else random.choice([*edge_cases, *MISSING_VALUES])
        )

    timestamp = _generate_timestamp(random)
    return {
        "src_order": row_index * 3,
        "id": random.choice(
            [
                7,
                random.randrange(-5, 300),
                random.randrange(300) if random.random() < 0.9 else None,
            ]
        ),
        "case_number": sample_value("C1", "😀" * 20, "X" * 21, " NA"),
        "date": sample_value(
            timestamp.isoformat(timespec="milliseconds"),
            *(
                str(timestamp),
                f"{timestamp:%Y-%m-%d}",
                f"{timestamp:%Y-%m-%dT%H:%M:%S}.1234567",
                f"{timestamp.isoformat()}Z",
            ),
            *(
                "2024-02-30T00:00:00",
                "2024-02-01T24:00:00",
                "2024-02-01T00:00:60",
                "soon",
            ),
        ),
        "block": sample_value(
            random.choice(["1 MAIN", "1 MAIN", "2 SIDE", f"{row_index} LONE"]),
            " 1 main ",
            " ",
            "1 MAIN\t",
        ),
        "primary_type": sample_value(random.choice(CATEGORIES), "T" * 101),
        "description": sample_value(
            "plain", 'said "no",\nthen left', "back\\slash\\", "two\r\nlines"
        ),
        "place_type": sample_value(random.choice(["SHOP", "ONLINE"])),
        "arrest": sample_value(random.choice(["true", "false", "false"]), "TRUE"),
        "beat": sample_value("0101"),
        "district": sample_value(
            random.choice(DISTRICTS),
            " 001\t",
            "\xa0002",
            " nan ",
            " NA",
            " ",
            "8.0",
            "D" * 11,
        ),
        "latitude": sample_value(
            f"41.{random.randrange(10**6):06d}5",
            *(
                "90",
                "90.0000001",
                " -4.1e1 ",
                ".5",
                "5.",
                "-0.0000001",
                "41,5",
                "41.5°",
                "Infinity",
                "1e999",
                "1d",
                "\t41",
            ),
        ),
        "longitude": sample_value(
            f"-57.{random.randrange(10**7)}", "-180", "+180.5", "0x10", "west"
        ),
    }


def _generate_incident_feed(random: Random) -> list[dict]:
    repeated_payloads = [_generate_incident(random) for _ in range(3)] + [
        {"latitude": 1, "longitude": 1}
    ]
    deliveries = [
        {
            "delivery_id": delivery_id,
            "received_at": _generate_timestamp(random) + timedelta(20),
            "id": random.choice(
                [
                    -5,
                    random.randrange(880, 920) * 70_001 - 5,
                    random.choice([None, random.randrange(50)]),
                ]
            ),
            "updated_on": (
                _generate_timestamp(random) if random.random() < 0.9 else None
            ),
            **(
                random.choice(repeated_payloads)
                if random.random() < 0.5
                else _generate_incident(random)
            ),
        }
        for delivery_id in range(500)
    ]
    return (
        random.sample(deliveries, len(deliveries))
        + deliveries[:40]
        + deliveries[:1] * 30
    )


def _generate_block_point(random: Random) -> dict:
    latitude, longitude = _place(random)
    block = random.choice(
        ["1 MAIN", " 1 main", "2 SIDE", "NA", f"{random.randrange(600)} LONE"]
    )
    return {
        "block": block,
        "latitude": latitude,
        "longitude": longitude,
        "score": random.choice([100, 100, 60, None]),
    }


def _generate_district_shapes() -> list[dict]:
    rings = {
        "002": [
            (41.78, -57.72),
            (41.78, -57.7),
            (41.8, -57.7),
            (41.82, -57.7),
            (41.82, -57.72),
        ],
        "001": [
            (41.78, -57.7),
            (41.78, -57.68),
            (41.79, -57.68),
            (41.79, -57.69),
            (41.81, -57.69),
            (41.8207, -57.6713),
            (41.82, -57.7),
        ],
        "10": [(-1.0, -1.0), (-1.0, 1.0), (1.0, 0.0)],
    }
    stations = {"002": HOTSPOT_COORDINATES, "001": (0.001, -179.999), "10": (10, 10)}
    return [
        {
            "district": district,
            "district_name": f"District {district}",
            "station_latitude": stations[district][0],
            "station_longitude": stations[district][1],
            "boundary": [{"latitude": lat, "longitude": lon} for lat, lon in ring],
        }
        for district, ring in rings.items()
    ]


def _generate_api_responses(random: Random, raw_rows: list[dict]) -> list[dict]:
    extra_fields = [
        {},
        {},
        {"ward": 1.5},
        {"origin": {"id": 1, "district": "x"}},
        {"ID": [], "a.b`": True, "": None, "fetch_id": "x"},
    ]
    invalid_bodies = [
        None,
        "",
        "<html>",
        '{"error":true}',
        "[1]",
        "[null]",
        "[{}] x",
        "[{}],[{}]",
        "[{'a':1}]",
        '[{"id":"1"},',
        "null",
    ]

    def generate_page() -> str:
        rows = random.choices(raw_rows, k=random.choice([0, 0, 1, 5, 10]))
        records = [
            {k: v for k, v in row.items() if v is not None or random.random() < 0.5}
            | random.choice(extra_fields)
            for row in rows
        ]
        return json.dumps(records, indent=random.choice([None, 1]))

    responses = [
        {
            "fetch_id": random.choice([1, random.randrange(25)]),
            "page_offset": random.choice([0, 0, 1, 5, 10, random.randrange(200)]),
            "status": random.choice([200] * 7 + [429, 500, None]),
            "body": (
                generate_page()
                if random.random() < 0.85
                else random.choice(invalid_bodies)
            ),
        }
        for _ in range(250)
    ]
    return [
        {"response_id": n, "page_limit": 10, "fetched_at": "2024-04-01", **r}
        for n, r in enumerate(responses)
    ]


def _generate_csv_extracts(random: Random, raw_rows: list[dict]) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = set(text) & set(',"\r\n') or random.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    def generate_extract() -> str:
        header = random.sample(list(raw_rows[0]), random.randint(8, len(raw_rows[0])))
        lines = [",".join(map(format_field, header))]
        for row in random.choices(raw_rows, k=random.randrange(8)):
            line = ",".join(format_field(row[name]) for name in header)
            lines.append(
                random.choice(
                    [line] * 8
                    + [line + ",extra", "1.5,2", "", 'a"b,"c"d', "9" * 20, ",,"]
                )
            )
        return random.choice(["\n", "\r\n"]).join(lines) + random.choice(
            ["", "\n", "\n", '\n1,"never closed\n2,x\n']
        )

    contents = [None, "", "\n\n", *(generate_extract() for _ in range(60))]
    return [
        {"path": f"day/{index}.csv", "content": content}
        for index, content in enumerate(contents)
    ]


def _generate_message(random: Random, message_id: int) -> dict:
    def generate_address() -> str:
        person_id = random.choice([0, message_id // 3, message_id // 3 + 1])
        template = random.choice(
            ["p{}@example.org", "P{}@Example.org", '"Doe, J" <p{}@example.org>']
        )
        return template.format(person_id or random.choice(["", message_id]))

    timestamp = _generate_timestamp(random)
    date = f"{timestamp.day} {timestamp:%b %Y %H:%M:%S} {random.choice(['-0400', '+0530', '+0000 (UTC)'])}"
    long_text = " ".join(
        random.choices(["word", "日本語", "😀"], k=random.choice([400, 401, 750, 751]))
    )
    return {
        "message_id": message_id,
        "date_header": random.choice(
            [
                date,
                f"Xyz, {date}",
                f"Tue, {date}",
                "30 Feb 2024 10:00:00 -0400",
                "",
                None,
            ]
        ),
        "from_header": random.choice(
            [
                generate_address(),
                generate_address(),
                f"{generate_address()}, {generate_address()}",
                "nobody",
                None,
            ]
        ),
        "to_header": random.choice(
            [
                generate_address(),
                f"{generate_address()},\n\t{generate_address()}",
                "a@b_c@d",
                "",
                None,
            ]
        ),
        "body": random.choice(
            [None, "", "NA", long_text]
            + [generate_edge_case_text(random, random.randrange(25))] * 26
        ),
    }


def _generate_mail_file(random: Random, message: dict) -> dict:
    header_names = {"date_header": "Date", "from_header": "FROM", "to_header": "To"}
    headers = "".join(
        f"{name}: {message[column]}\n"
        for column, name in header_names.items()
        if message[column] is not None
    )
    body = message["body"] or ""
    multipart_header = 'Content-Type: Multipart/Mixed; note="a;boundary=no";\n\tboundary="=_(x)+ \\"y"\n\n'
    boundary = '--=_(x)+ "y'
    nested_part = (
        "Content-Type: multipart/alternative; boundary=in\n\n--in\n\nx\n--in--"
    )
    text = random.choice(
        [
            *[f"{headers}\n{body}"] * 6,
            f"From nobody Tue Mar  5\n{headers}to: second\n\n{body}",
            f"{headers}no empty line\n{body}",
            f"{headers}{multipart_header}intro\n{boundary} \nContent-Type: text/html\n\n{body}\n{boundary}\n\nsecond\n{boundary}--\n",
            f"{headers}{multipart_header}{boundary}\n\n{body}\n{boundary}not the end\n",
            f"{headers}{multipart_header}{body}",
            f"{headers}{multipart_header}{boundary}\n{nested_part}\n{boundary}--",
            f"{headers}Content-Type: message/rfc822\n\nFrom: inner\n\n{body}",
            f"{headers}Content-Type: message/rfc822\n\nContent-Type: message/rfc822\n\n\n{body}",
            "",
        ]
    )
    content = text.replace("\n", random.choice(["\n", "\r\n", "\r"])).encode()
    content = content.replace(
        b"word",
        random.choice(
            [b"word", b"wo\xffrd", b"w\xe2\x82o\xef\xbf\xbd\xed\xa0\x80\xc0\xaf"]
        ),
    )
    mailbox = random.choice(["ann/_sent/", "ann/.drafts/", "bö/in box/", ""])
    is_readable = random.random() < 0.97
    return {
        "path": f"{mailbox}{message['message_id']}.",
        "content": content if is_readable else None,
        "modified_at": "2024-04-01",
    }
