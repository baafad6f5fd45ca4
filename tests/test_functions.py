"""Test column expressions on edge cases. The malformed inputs are synthetic."""

import re
import sys
from datetime import UTC, date, datetime
from urllib.parse import quote

import pytest
from pyspark.sql import functions as F

from firmbell.functions.addresses import is_email, request_key
from firmbell.functions.dates import (
    format_date,
    parse_date,
    parse_date_lenient,
    to_utc_date,
    utc_week_start,
    format_wait_time,
)
from firmbell.functions.embedded import parse_json_objects, extract_vendor_list
from firmbell.functions.links import percent_encode, slug
from firmbell.functions.text import SPACE_CLASS, WHITE_SPACE, trim_whitespace
from tests.support import create_session


def check(spark, expression, cases, data_type="string"):
    result_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    ).select(expression)
    assert dict(zip(cases, result_df.toArrow()[0].to_pylist())) == cases


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_date_never_rolls_over_or_raises(spark, ansi):
    valid = dict.fromkeys(
        ["2025/4/1", "2025/04/01", " 2025/4/1\n", "\xa02025/4/1\t"], date(2025, 4, 1)
    )
    invalid = [
        "2025/2/30",
        "2025/2/29",
        "2025/13/1",
        "2025/0/1",
        "2025-04-01",
        "25/4/1",
        "2025/4/1b",
        "2025/ 4/1",
    ]
    invalid += [
        "2025/4",
        "2025/004/1",
        "12025/4/1",
        "２０２５/4/1",
        "2025/4/1\n2025/4/2",
        "",
        None,
    ]
    cases = (
        valid
        | dict.fromkeys(invalid)
        | {"2024/2/29": date(2024, 2, 29), "0987/1/2": date(987, 1, 2)}
    )
    check(
        create_session(spark, spark__sql__ansi__enabled=ansi),
        parse_date("value"),
        cases,
    )


def test_parse_date_lenient_rolls_over(spark):
    cases = {
        "2025/2/30": date(2025, 3, 2),
        "2025/13/1": date(2026, 1, 1),
        "2025/0/0": date(2024, 11, 30),
        "x": None,
    }
    check(spark, parse_date_lenient("value"), cases)


def test_format_date_strips_leading_zeros_from_month_and_day(spark):
    cases = {
        date(2025, 10, 6): "2025/10/6",
        date(2000, 1, 20): "2000/1/20",
        date(987, 1, 2): "0987/1/2",
        None: None,
    }
    check(spark, format_date(F.col("value")), cases, "date")


def test_day_and_week_boundaries_use_utc(spark):
    sunday_night = datetime(2025, 10, 5, 23, 59, 59, 999999, UTC)
    before_epoch = datetime(1969, 12, 31, 23, tzinfo=UTC)
    check(
        spark,
        to_utc_date("value"),
        {sunday_night: date(2025, 10, 5), before_epoch: date(1969, 12, 31)},
        "timestamp",
    )
    check(
        spark, utc_week_start("value"), {sunday_night: date(2025, 9, 29)}, "timestamp"
    )


def test_format_wait_time(spark):
    check(
        spark,
        format_wait_time("value"),
        {0: "in 0m", 45: "in 45m", 60: "in 1h", 192: "in 3h 12m", 1440: "in 24h"},
        "int",
    )


def test_whitespace_regex_and_character_list_are_consistent(spark):
    all_chars = re.sub(
        "[\ud800-\udfff]", "", "".join(map(chr, range(1, sys.maxunicode + 1)))
    )
    check(
        spark,
        F.regexp_replace("value", f"[^{SPACE_CLASS}]", ""),
        {all_chars: WHITE_SPACE},
    )
    check(
        spark,
        trim_whitespace("value"),
        {f"{WHITE_SPACE}a b{WHITE_SPACE}": "a b", "\x1fa": "\x1fa"},
    )


def test_is_email_validates_format(spark):
    valid = ["a@b.c", "é+x@ü.example", "a@..c", "a@b.c.", ".@b.."]
    invalid = [
        "a@b.c\n",
        "a b@c.d",
        "a@b\xa0.c",
        "a@b",
        "@b.c",
        "a@.c",
        "a@b.",
        "a@b@c.d",
        "",
        None,
    ]
    invalid.append("a@" + "." * 100_000 + " ")
    check(
        spark,
        is_email("value"),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_request_key(spark):
    cases = {
        "1.2.3.4:80": "1.2.3.4",
        "1.2.3.4:8x\n": "1.2.3.4",
        "2001:db8::1": "2001:db8:",
        "::ffff:1.2.3.4": "::ffff",
    }
    check(
        spark,
        request_key("value"),
        cases | {ip: ip for ip in ["1.2.3.4", "2001:db8::a1", "a:", "", None]},
    )


def test_percent_encoding(spark):
    texts = ["".join(map(chr, range(1, 128))), "é😀 +%21"]
    check(
        spark,
        percent_encode("value"),
        {text: quote(text, safe="-_.!~*'()") for text in texts} | {None: None},
    )


def test_slug(spark):
    check(spark, slug("value"), {"A  b/c\xa0É%": "A%20%20bc%20É%", "": "", None: None})


def test_extract_vendor_list(spark):
    cases = {
        "x=[['no']]; allmodels\n=\xa0[ ['a ]', \"b'\"] ,\xa0[] ]; y=[['no']]": [
            ["a ]", "b'"],
            [],
        ],
        r"""allmodels=[['it\'s', "a \"b\"", 'back\\', 'a  b']]""": [
            ["it's", 'a "b"', "back\\", "a  b"]
        ],
        "show(allmodels); allmodels=[['a']]; allmodels=[['b']]": [["a"]],
        "allmodels=[]": [],
    }
    malformed = [
        "allmodels=[['a'],['b",
        "allmodels=['a']",
        "allmodels=[['a',1]]",
        "allmodels=[[['a']]]",
        "",
        None,
    ]
    check(
        spark,
        extract_vendor_list("value"),
        cases | dict.fromkeys([*malformed, "allmodels=null; allmodels=[['later']]"]),
    )


def test_extract_vendor_list_does_not_truncate_large_input(spark):
    page = (
        "allmodels=["
        + ",".join(["['name','AM5','AMD']"] * 50_000)
        + ",['"
        + r"\'x" * 50_000
        + "']]"
    )
    check(spark, F.size(extract_vendor_list("value")), {page: 50_001})


def test_parse_json_objects_requires_single_valid_array_of_objects(spark):
    cases = {
        ' [{"id": 1700, "other": {}},\n{}] ': [{"id": "1700"}, {"id": None}],
        "[]": [],
    }
    malformed = [
        '{"id": "a"}',
        '[{"id": "a"}',
        '[{"id": "a"}] x',
        '[{"id": "a"}]]',
        '[{"id": "a"},]',
    ]
    malformed += [
        "[{},null]",
        "[{},1]",
        "[[{}]]",
        "[{}],[{}]",
        "[{'id': 'a'}]",
        '[{"id": NaN}]',
        "null",
        " ",
        None,
    ]
    check(
        spark,
        parse_json_objects("value", "id:string"),
        cases | dict.fromkeys(malformed),
    )
