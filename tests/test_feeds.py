"""Tests for raw feed parsing. All CSV lines and JSON bodies, valid or malformed, are synthetic."""

import csv
import io
import random
from datetime import date, datetime
from decimal import Decimal

from tablewright import Table
from tablewright.plans.loading.jobs import CATALOGUE
from tablewright.sources import json_documents as shapes
from tablewright.sources.csv_lines import parse_csv_lines
from tests.support import assert_rows, make_df


def parse(spark, lines, table):
    return parse_csv_lines(make_df(spark, "line string", zip(lines)), "line", table)


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(4)
    records = [
        ["".join(rng.choices('a ,"\\\n\té😀', k=rng.randrange(5))) for _ in range(3)]
        for _ in range(400)
    ]
    records.append(['",' * 100_000, "x" * 200_000, ""])
    lines = []
    for record in records:
        buffer = io.StringIO()
        csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        ).writerow(record)
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    parsed_df = parse(
        spark, [*lines, "x,y,z"], Table("t", dict.fromkeys("xyz", "string"))
    )
    assert_rows(
        parsed_df.drop("line"),
        [(*(field or None for field in r), None) for r in records],
    )


def test_reports_first_parse_error_per_line(spark):
    bad_lines = {
        "shape": [
            "",
            "k,,,1",
            "k,,,1,2025-01-01,",
            'k,a"b,,1,2025-01-01',
            'k,"a" ,,1,2025-01-01',
        ],
        "sku": [",,,x,x", '"",,,1,2025-01-01'],
        "list_price": [
            f"k,,,{price},x"
            for price in [
                " 1",
                "1.",
                ".5",
                "+1",
                "1e2",
                "1.234",
                "١",
                "1\n",
                "123456789",
            ]
        ],
        "changed_on": [
            f"k,,,,{day}"
            for day in [
                "",
                "2025-02-29",
                "2025-1-1",
                "0000-01-01",
                "2025-01-01\n",
                "2025-01-01T00",
            ]
        ],
    }
    expected = [
        (line, *[None] * 5, error)
        for error, lines in bad_lines.items()
        for line in lines
    ]
    valid_line = ' ,"",,"-99999999.9",2024-02-29'
    expected.append(
        (valid_line, " ", None, None, Decimal("-99999999.90"), date(2024, 2, 29), None)
    )
    assert_rows(parse(spark, [row[0] for row in expected], CATALOGUE), expected)


def test_numeric_boolean_and_timestamp_fields_are_parsed_strictly(spark):
    table = Table(
        "t", {"n": "tinyint", "x": "double", "ok": "boolean", "at": "timestamp_ntz"}
    )
    lines = [
        "-5,1e3,true,2025-01-02 03:04:05",
        "128,,,",
        ",NaN,,",
        ",,yes,",
        ",,,2025-01-02",
    ]
    expected = [(-5, 1000.0, True, datetime(2025, 1, 2, 3, 4, 5), None)]
    expected += [(None, None, None, None, name) for name in table.columns]
    assert_rows(parse(spark, lines, table).drop("line"), expected)


def test_document_must_be_single_valid_json_object_matching_schema(spark):
    schema = shapes.Object(
        {
            "no": shapes.Text(),
            "items": shapes.Array(
                shapes.Object({"n": shapes.Integer(1, 10)}), min_length=1
            ),
            "day": shapes.Optional("date"),
        }
    )

    def make_body(no='"A"', items='[{"n": 10}]', extra=""):
        return f'{{"no": {no}, "items": {items}{extra}}}'

    valid = [
        make_body(),
        f" \n{make_body()}\t",
        make_body(no='"\\u0041"'),
        make_body(extra=', "day": {"x": 1}'),
        make_body(
            extra=', "x": {"k": 1, "k": 1e999}, "x": [[]], "unparsed": 1, "NO": 5'
        ),
    ]
    invalid = [
        "",
        "null",
        "timeout",
        f"[{make_body()}]",
        make_body()[:-1],
        make_body().replace('"', "'"),
    ]
    invalid += [
        make_body() + suffix
        for suffix in [" x", "]", "]}", ",", make_body(), f",{make_body()}"]
    ]
    invalid += [make_body(no=no) for no in ["7", "null", '["A"]', '"\t"', '"\\q"']]
    bad_items = ["[]", "null", '""', '{"n": 1}', "[null]", "[1]", "[{}]"]
    bad_numbers = ["0", "11", "1.0", "1e0", '"1"', "01", "true", "9" * 30]
    invalid += [make_body(items=items) for items in bad_items]
    invalid += [make_body(items=f'[{{"n": 1}}, {{"n": {n}}}]') for n in bad_numbers]
    invalid += [
        make_body(extra=extra)
        for extra in [",", ', "x": NaN', ', "x": tru', " /* note */"]
    ]

    raw_df = make_df(spark, "body string", zip(valid + invalid))
    parsed_df = shapes.parse_documents(raw_df, "body", schema)
    expected = [(text, ("A", [(10,)], None)) for text in valid] + [
        (text, None) for text in invalid
    ]
    assert_rows(parsed_df, expected)
