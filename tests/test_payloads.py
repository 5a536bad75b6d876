"""Tests comparing payload parsing and validation with Python's json module.

All payloads are synthetic, and many are deliberately malformed.
"""

from __future__ import annotations

import json
import random
import re
from decimal import Decimal

import pytest

from postyard.operators.records import (
    to_messages,
    explode_json_fields,
    missing_id_reason,
    parse_posts,
)
from postyard.schemas import (
    INTEGER_FIELDS,
    POST_FIELDS,
    SOURCE_POST,
    TEXT,
    build_schema,
)
from tests.comparing import values
from tests.samples import SAMPLE_POST, make_df, make_message, make_post_json

pytestmark = pytest.mark.usefixtures("any_ansi_mode")

LITERALS = [
    *[
        "0",
        "-0",
        "7",
        "-7.9",
        "1.50",
        "1e3",
        "1E-2",
        "2147483647.9",
        "2147483648",
        "-2147483649",
    ],
    *["1e999", "1" + "0" * 30, "0.99999999999999999999", "true", "false", "null"],
    *[
        "[]",
        "[1]",
        '{"z":1}',
        '""',
        '"7"',
        '" +7 "',
        '"7.0"',
        '"1.50"',
        '"\\t7"',
        '"0"',
        '"true"',
    ],
    *['"[x"', '"{"', r'"a\" \\"', r'"\u0022"', '"Infinity"', '"' + "0" * 50 + '7"'],
    *["NaN", "'x'", "07", "+7", "1.", "", '"\\q"', "7,"],
    *["[NaN]", "[tru]", "[1{]", '["x"[]', "[{}x, 1]", '{"z": nul}', '"open\\q'],
]
TYPE_NAMES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


class RawJsonNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text: str) -> None:
        self.text = text
        self.is_integer = text.lstrip("-").isdigit()
        self.whole = int(Decimal(text))


def parse_json_object(text: str) -> dict | None:
    try:
        value = json.loads(
            text, parse_int=RawJsonNumber, parse_float=RawJsonNumber, parse_constant=int
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def fits_int32(number: int) -> bool:
    return -(2**31) <= number < 2**31


def parse_field(name: str, value: object) -> object:
    if name in INTEGER_FIELDS:
        is_int32 = (
            isinstance(value, RawJsonNumber)
            and value.is_integer
            and fits_int32(value.whole)
        )
        return value.whole if is_int32 else None
    if isinstance(value, RawJsonNumber):
        return value.text
    if isinstance(value, bool | list | dict):
        return json.dumps(
            value, separators=(",", ":"), default=lambda number: number.whole
        )
    return value


def validate_field(name: str, record: dict) -> tuple[str | None, object]:
    """Return (error code, None) if the field is invalid, otherwise (None, coerced value)."""
    value = record.get(name)
    if value is None:
        return "null" if name in record else "missing", None
    if isinstance(value, list | dict):
        return "wrong_type", None
    if name not in INTEGER_FIELDS:
        return None, value.text if isinstance(value, RawJsonNumber) else str(value)
    if isinstance(value, str) and not re.fullmatch(" *[+-]?[0-9]+ *", value):
        return "wrong_type", None
    number = value.whole if isinstance(value, RawJsonNumber) else int(value)
    return (None, number) if fits_int32(number) else ("out_of_range", None)


@pytest.fixture(scope="module")
def bodies(spark):
    payloads = [
        make_post_json(**{name: "?"}).replace('"?"', literal)
        for name in ("unique_id", "index", "save_location")
        for literal in LITERALS
    ]
    valid_json = make_post_json()
    rng = random.Random(1)
    for position in range(len(valid_json)):
        payloads += [
            valid_json[:position],
            valid_json[:position] + valid_json[position + 1 :],
        ]
        payloads.append(
            valid_json[:position] + rng.choice('"\\{}[],: \n1') + valid_json[position:]
        )
    payloads += [
        valid_json + suffix
        for suffix in [
            " ",
            "}",
            "]",
            ",",
            ",null",
            ",null]",
            f",{valid_json}",
            valid_json,
        ]
    ]
    payloads += [
        f"[{valid_json}]",
        "null",
        "7",
        make_post_json(Title="x", **{'a "b"': 1.5, "": None}),
    ]
    return make_df(
        spark, [{"body": payload} for payload in set(payloads)], build_schema(body=TEXT)
    )


def test_parse_posts_matches_reference_parser(bodies):
    for row in parse_posts(bodies, "body").toArrow().to_pylist():
        body = row.pop("body")
        record = parse_json_object(body) or {}
        assert row == {
            name: parse_field(name, record.get(name)) for name in POST_FIELDS
        }, body


def test_explode_json_fields_reports_json_types(bodies):
    def get_json_type(value: object) -> str:
        return TYPE_NAMES.get(type(value)) or (
            "integer" if value.is_integer else "float"
        )

    expected = [
        (body, name, get_json_type(value))
        for body in values(bodies, "body")
        for name, value in (parse_json_object(body) or {}).items()
    ]
    assert values(
        explode_json_fields(bodies, "body"), "body", "field", "json_type"
    ) == sorted(expected)


def test_missing_id_reason_classifies_invalid_payloads(spark):
    cases = [
        (None, "no_value"),
        (b'{"unique_id": "\xff"}', "not_utf8"),
        ("", "not_json"),
        ("{} x", "not_json"),
        ("null", "not_object"),
        ("[{}]", "not_object"),
        (' {"unique_id": null}', "no_id"),
    ]
    messages_df = make_df(
        spark, [make_message(n, value) for n, (value, _) in enumerate(cases)]
    )
    result_df = messages_df.withColumn("cause", missing_id_reason("msg_value"))
    assert values(result_df, "log_offset", "cause") == list(
        enumerate(reason for _, reason in cases)
    )


def test_serialization_round_trip_preserves_text(spark):
    post = {
        **SAMPLE_POST,
        "title": ' "\\\r\n\x00 é😀 ',
        "description": "1.50",
        "category": None,
    }
    posts_df = make_df(spark, [post], SOURCE_POST).selectExpr(
        "*", "0L AS position", "now() AS time"
    )
    messages_df = to_messages(posts_df, POST_FIELDS, "position", "time")
    assert parse_posts(messages_df).select(*POST_FIELDS).first().asDict() == post
