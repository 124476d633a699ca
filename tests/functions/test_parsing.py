"""Test that each parser accepts only its own format. The malformed values are synthetic."""

from datetime import UTC, date, datetime
from urllib.parse import unquote_plus

from pyspark.sql import functions as F

from tests.support.frames import evaluate_expression
from trendlake.functions import parsing


def assert_parses(spark, parser, accepted: dict, rejected: list):
    texts = [*accepted, *rejected, None]
    actual = dict(
        zip(
            texts, evaluate_expression(spark, parser(F.col("text")), texts), strict=True
        )
    )
    assert actual == dict.fromkeys(texts) | accepted


def test_parses_integers(spark):
    accepted = {
        "0": 0,
        " 12 ": 12,
        "+5": 5,
        "-7": -7,
        "007": 7,
        str(2**63 - 1): 2**63 - 1,
    }
    rejected = [
        "",
        " ",
        "1,200",
        "1.0",
        "1e3",
        "1.2M",
        "\t5",
        "5\n",
        "٣",
        "+",
        "- 1",
        str(2**63),
    ]
    assert_parses(spark, parsing.integer, accepted, rejected)


def test_rejects_integer_overflow(spark):
    accepted = {"-2147483648": -(2**31)}
    rejected = ["2147483648"]
    assert_parses(spark, lambda text: parsing.integer(text, "int"), accepted, rejected)


def test_parses_chart_dates_as_year_day_month(spark):
    accepted = {"24.15.03": date(2024, 3, 15), "99.01.02": date(2099, 2, 1)}
    rejected = [
        "23.29.02",
        "24.03.15",
        "24.00.01",
        "24.1.3",
        "24.15.03 ",
        "2024-03-15",
        "",
    ]
    assert_parses(spark, parsing.chart_day, accepted, rejected)


def test_parses_timestamps_as_utc(spark):
    accepted = {
        "2024-02-29T23:59:59.999Z": datetime(2024, 2, 29, 23, 59, 59, 999_000, UTC)
    }
    rejected = [
        "2023-02-29T00:00:00.000Z",
        "2024-01-01T24:00:00.000Z",
        "2024-03-07T10:50:46Z",
    ]
    rejected += [
        "2024-01-01T23:59:60.000Z",
        "2024-03-07T10:50:46.000+02:00",
        "2024-03-07",
    ]
    assert_parses(spark, parsing.instant, accepted, rejected)


def test_parses_booleans(spark):
    assert_parses(
        spark, parsing.flag, {"tRuE": True, "FALSE": False}, [" true", "t", "1", "yes"]
    )


def test_tag_list_preserves_quotes_and_empty_elements(spark):
    accepted = {
        "[none]": [],
        '"a"|b c||': ['"a"', "b c", "", ""],
        "[none]|a": ["[none]", "a"],
    }
    assert_parses(spark, parsing.tag_list, accepted, [])


def test_json_document_must_be_single_complete_object(spark):
    accepted = {'{"a": 1}': {"a": 1}, ' {\n"b": [2]\n}\n': {"a": None}}
    rejected = [
        '{"a": 1',
        '{"a": 1, "b": [',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
    ]
    rejected += ['[{"a": 1}]', "{'a': 1}", "null", "1", ""]
    rejected += [
        '{"a": 1}],"x":[1',
        '{"a": 1}],"complete":true} junk',
        '{"a": 1},{}]',
        '{"a": 1}]',
    ]
    assert_parses(
        spark,
        lambda text: parsing.parse_json_document(text, "a: int"),
        accepted,
        rejected,
    )


def test_url_decodes_once_and_preserves_invalid_escapes(spark):
    keys = [
        "a+b%2Fc",
        "caf%C3%A9",
        "100%",
        "%4",
        "%zz%%41",
        "%2541",
        "%FF%E2%82",
        "é%2B",
    ]
    assert_parses(
        spark, parsing.url_decoded, {key: unquote_plus(key) for key in keys}, []
    )
