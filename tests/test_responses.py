from counterfoil.plans.responses import jobs
from tests.building import key
from tests.comparing import assert_same_rows


def test_extracts_first_valid_value_for_each_field(spark, extract):
    # Synthetic provider responses, some deliberately malformed.
    cases = {
        '{"code": "007", "provider": "caf\\u00e9 ", "latency_ms": 1e2}': (
            True,
            7,
            "café ",
            100.0,
            None,
        ),
        '{"code": 200.0, "data": {"code": 2147483648}, "error": {"code": -4}}': (
            True,
            -4,
            None,
            None,
            None,
        ),
        '{"code": "-4", "data": {"code": " 1"}, "error": {"code": true}}': (
            True,
            None,
            None,
            None,
            None,
        ),
        '{"code": 1, "code": 2, "provider": 5, "data": {"provider": {"name": ""}}}': (
            True,
            2,
            "",
            None,
            None,
        ),
        '{"latency_ms": "3", "attempts": [{"provider": "p", "latency_ms": 0.1}, null]}': (
            True,
            None,
            "p",
            0.1,
            2,
        ),
        '{"Code": 1, "data": [{"code": 1}], "attempts": {"provider": "p"}}': (
            True,
            None,
            None,
            None,
            None,
        ),
        '{"attempts": []}': (True, None, None, None, 0),
        '{"attempts": [1, "a", [], true]}': (True, None, None, None, 4),
        '[{"code": 1}]': (True, None, None, None, None),
        "null": (True, None, None, None, None),
        '{"code": 1} and more': (False, None, None, None, None),
        "": (False, None, None, None, None),
    }
    data_dir = extract(
        idempotency_keys=[key(payload, payload=payload) for payload in cases]
        + [key("no response")]
    )
    expected = [(payload, *fields, payload) for payload, fields in cases.items()]
    assert_same_rows(jobs.extract_response_fields(spark, data_dir), expected)


def test_profile_counts_values_and_documents_at_any_depth(spark, extract):
    nested_json = '{"a": {"b": 1}, "a.b": 2.5, "list": [[], [true, null]], "twice": 1, "twice": "last"}'
    payloads = [nested_json, nested_json, "[" * 60 + "]" * 60, '"ok"', "NaN", "{", None]
    profile_df = jobs.response_shape_profile(
        spark,
        extract(
            idempotency_keys=[
                key(str(i), payload=payload) for i, payload in enumerate(payloads)
            ]
        ),
    )
    expected = [
        ("$", "object", 2, 2),
        ("$", "string", 1, 1),
        ("$.a", "object", 2, 2),
        ("$.a.b", "number", 2, 4),
        ("$.list", "array", 2, 2),
        ("$.list[]", "array", 2, 4),
        ("$.list[][]", "boolean", 2, 2),
        ("$.list[][]", "null", 2, 2),
        ("$.twice", "string", 2, 2),
    ]
    assert_same_rows(
        profile_df,
        expected + [("$" + "[]" * depth, "array", 1, 1) for depth in range(60)],
    )


def test_deeply_nested_responses_are_parsed_and_profiled_without_changing_session_config(
    spark, extract
):
    depth = 12_000
    nested_json = f'{{"code": 7, "latency_ms": 0.{"5" * 1500}, "attempts": [{"[" * depth}{"]" * depth}, 2]}}'
    data_dir = extract(
        idempotency_keys=[
            key("deep", payload=nested_json),
            key("cut off", payload=nested_json[:-9]),
        ]
    )
    fields_df = jobs.extract_response_fields(spark, data_dir).drop("response_payload")
    assert_same_rows(
        fields_df,
        [("deep", True, 7, None, 5 / 9, 2), ("cut off", False, None, None, None, None)],
    )
    assert (
        jobs.response_shape_profile(spark, data_dir)
        .where("json_type = 'array'")
        .count()
        == depth + 1
    )
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
