from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, expr

from counterfoil.functions import deep_json, times
from counterfoil.functions.identifiers import is_uuid
from counterfoil.functions.json_paths import (
    DOCUMENT_COLUMN,
    integer_at,
    number_at,
    string_at,
    with_parsed_json,
)
from counterfoil.functions.json_text import with_json_object
from counterfoil.functions.parsing import parse_amount, parse_timestamp
from tests.building import MICROSECOND, frame, utc_datetime
from tests.comparing import collect_rows


def evaluate(spark, expression, texts):
    return dict(
        collect_rows(
            frame(spark, {"text": "string"}, [(text,) for text in texts]).select(
                "text", expression
            )
        )
    )


def select_from_documents(spark, texts, *expressions):
    input_df = frame(spark, {"text": "string"}, [(text,) for text in texts])
    return collect_rows(
        with_parsed_json(input_df, "text").selectExpr("text", *expressions)
    )


def test_parse_timestamp_requires_valid_datetime_with_timezone(spark):
    expected = {
        "2026-03-01T10:02:03.123456Z": utc_datetime(2026, 3, 1, 10, 2, 3, 123456),
        "2026-03-01T10:02:03,9999999Z": utc_datetime(2026, 3, 1, 10, 2, 3, 999999),
        "2026-03-01T03:00:00+07:00": utc_datetime(2026, 2, 28, 20),
        "2026-03-01T03:00:00-0230": utc_datetime(2026, 3, 1, 5, 30),
        "20261028T120000Z": utc_datetime(2026, 10, 28, 12),
        "20261028T120001,5+0530": utc_datetime(2026, 10, 28, 6, 30, 1, 500000),
        "20261028T1230-02": utc_datetime(2026, 10, 28, 14, 30),
        "2024-02-29T03:00+01": utc_datetime(2024, 2, 29, 2),
    }
    # Intentionally invalid timestamps (synthetic test data).
    invalid = [
        "2026-03-01T10:02:03",
        "2026-03-01",
        "2026",
        "2026-02-29T00:00:00Z",
        "2026-03-01T25:00:00Z",
    ]
    invalid += [
        "2026-03-01T10:02:03Z\n",
        " 2026-03-01T10:02:03Z",
        "now",
        "",
        None,
        "20261028T120000",
    ]
    expected |= dict.fromkeys(invalid)
    assert evaluate(spark, expr(parse_timestamp("text")), expected) == expected


def test_parse_amount_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid = {
        "1.00005": "1.0001",
        "-1.00005": "-1.0001",
        "+7": "7",
        ".5": "0.5",
        "2.5e3": "2500",
    }
    valid["999999999999999.99994"] = "999999999999999.9999"
    expected = {text: Decimal(value) for text, value in valid.items()}
    expected |= dict.fromkeys(
        [
            "999999999999999.99995",
            "1e999",
            "12,500.00",
            " 1",
            "1\n",
            "",
            "NaN",
            "١٢",
            None,
        ]
    )
    assert evaluate(spark, expr(parse_amount("text")), expected) == expected


def test_date_functions_use_utc_before_and_after_epoch(spark):
    timestamps = [
        (utc_datetime(2026, 1, 1) - MICROSECOND,),
        (utc_datetime(1970, 1, 1) - MICROSECOND,),
    ]
    result_df = frame(spark, {"t": "timestamp"}, timestamps).select(
        *[
            date_fn("t")
            for date_fn in (
                times.utc_date,
                times.utc_year,
                times.utc_month,
                times.week_start,
            )
        ],
        times.truncate("t", times.MILLISECOND),
        times.truncate("t", times.HOUR),
    )
    assert collect_rows(result_df) == [
        (
            date(y, 12, 31),
            y,
            y * 100 + 12,
            date(y, 12, 29),
            utc_datetime(y, 12, 31, 23, 59, 59, 999000),
            utc_datetime(y, 12, 31, 23),
        )
        for y in (2025, 1969)
    ]


def test_is_uuid_validates_format(spark):
    valid_uuid = "0123abcd-4567-89EF-0123-456789abcdef"
    expected = {
        valid_uuid: True,
        valid_uuid + "\n": False,
        valid_uuid.replace("a", "g"): False,
        valid_uuid[1:]: False,
        None: None,
    }
    assert evaluate(spark, is_uuid("text"), expected) == expected


def test_json_parsing_requires_exactly_one_valid_value(spark):
    valid = ["{}", " [1, {}] ", "null", '"text"', "-1.5e3", '{"end_of_text":true}']
    # Intentionally malformed JSON (synthetic test data).
    invalid = [
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "1,2",
        "{}]}",
        "{}]",
        "{'a':1}",
        "[1,]",
        "NaN",
        "01",
        '"a\nb"',
        None,
    ]
    invalid += ['1,{"end_of_text":true}]', '1,{"end_of_text":"guess"}]']
    expected = dict.fromkeys(valid, True) | dict.fromkeys(invalid, False)
    assert (
        dict(select_from_documents(spark, expected, f"{DOCUMENT_COLUMN} IS NOT NULL"))
        == expected
    )


def test_json_field_type_mismatch_does_not_affect_other_fields(spark):
    expected = {
        '{"n": 1, "s": "x", "extra": [1]}': {"n": 1, "s": "x"},
        '{"n": "one", "s": true}': {"n": None, "s": "true"},
        '{"n": {"deep": [1]}, "s": "x", "s": "y"}': {"n": None, "s": "y"},
        '{"n": one, "s": "x"}': None,
        '{"n": 1} trailing': None,
        '[{"n": 1}]': None,
        '{"n": 1}]}': None,
        '{"n": 1}, {}': None,
        '{"n": 1},{"end_of_text":true}]} junk': None,
        '{"n": NaN}': None,
        '{"skipped": [1,], "n": 1}': None,
        '{"skipped": {"a": x}, "n": 1}': None,
        "null": None,
    }
    input_df = frame(spark, {"text": "string"}, [(text,) for text in expected])
    parsed_df = with_json_object(input_df, "parsed", "text", "n bigint, s string")
    assert (
        dict(
            collect_rows(
                parsed_df.select("text", col("parsed").dropFields("end_of_text"))
            )
        )
        == expected
    )


def test_typed_accessors_do_not_coerce_types(spark):
    expected = [
        ("7", None, 7, 7.0),
        ("7.0", None, None, 7.0),
        ("7e0", None, None, 7.0),
        ('"7"', "7", None, None),
    ]
    expected += [(text, None, None, None) for text in ("true", "null", "[7]")] + [
        (str(2**63), None, None, 2.0**63)
    ]
    assert (
        select_from_documents(
            spark,
            [row[0] for row in expected],
            string_at(""),
            integer_at(""),
            number_at(""),
        )
        == expected
    )


def test_deep_nesting_does_not_affect_json_validation_or_parsed_values():
    depth = 30_000
    for text in [
        '{"a": [1.50, {}, [[]]], "b": "]\\"[", "a": {"c": [null]}}',
        "[]",
        " true ",
        "-0.1e+5",
    ]:
        value = deep_json.load('{"in":[' * depth + text + "]}" * depth)
        for _ in range(depth):
            (value,) = value["in"]
        assert value == deep_json.load(text)
    # Intentionally malformed JSON (synthetic test data).
    for text in [
        "[",
        "]",
        "1 2",
        "[1,]",
        "{[]: 1}",
        '{"a"}',
        "[}",
        '"open',
        "NaN",
        "[] []",
        "\u00a01",
    ]:
        with pytest.raises(ValueError):
            deep_json.load("[" * depth + text + "]" * depth)
