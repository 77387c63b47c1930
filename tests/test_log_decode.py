"""Tests for log message validation and decoding. All payloads are synthetic."""

from __future__ import annotations

from feedweir.plans.logs.decode import decode
from tests.support import ABSENT, create_df, payload, records


def assert_decodes(spark, column, cases):
    df = create_df(spark, enumerate(raw for raw, _ in cases), "n int, payload binary")
    assert [
        (row["payload"], row[column]) for row in records(decode(df).orderBy("n"))
    ] == cases


def test_reports_first_matching_rejection_reason(spark):
    invalid_times = ("10:00", "24:00:00", "10:00:60", "10:00:00.", "10:00:00+05")
    invalid_timestamps = [
        None,
        1704100000,
        "",
        "soon",
        "2024-01-05",
        "2024-02-30 10:00:00",
    ]
    invalid_timestamps += [f"2024-01-05T{time}" for time in invalid_times]
    cases = [
        (payload(), None),
        (payload(insertId=None, severity=None), None),
        (payload(textPayload="x", protoPayload={"status": "late"}), None),
        (payload().replace(b"ERROR", b"\xff"), "bad_encoding"),
        (b"\xed\xa0\x80", "bad_encoding"),
        *(
            (raw, "not_object")
            for raw in (b"", b"null", b"[]", payload()[:-1], payload() + b"}")
        ),
        (payload(severity=ABSENT, timestamp="soon"), "missing_key"),
        (payload(insertId=ABSENT, insertid="a"), "missing_key"),
        *(
            (payload(timestamp=ts, protoPayload=None), "bad_timestamp")
            for ts in invalid_timestamps
        ),
        (payload(textPayload="x", protoPayload=None), "bad_proto"),
        (payload(textPayload=0, protoPayload={"status": None}), "bad_proto"),
        (payload(jsonPayload={"a": 1}, protoPayload={"status": []}), "bad_proto"),
    ]
    assert_decodes(spark, "reason", cases)


def test_text_falls_back_to_first_non_empty_payload(spark):
    empty_values = [ABSENT, None, "", 0, 0.0, False, [], {}]
    cases = [
        *(
            (payload(textPayload=empty, jsonPayload=empty), "{}")
            for empty in empty_values
        ),
        *(
            (payload(textPayload=text), text)
            for text in (" ", "0", "false", "null", "{}", '""')
        ),
        (payload(textPayload=41), "41"),
        (
            payload(jsonPayload=[1], protoPayload={"status": {"message": "quota"}}),
            "quota",
        ),
        (
            payload(jsonPayload={"b": "é", "a": {"z": 1, "y": []}}),
            '{"a":{"y":[],"z":1},"b":"é"}',
        ),
        (payload(jsonPayload="words"), '"words"'),
        (
            payload(protoPayload={"status": {"message": ""}}),
            '{"status":{"message":""}}',
        ),
    ]
    assert_decodes(spark, "text_payload", cases)


def test_severity_rank_is_case_insensitive_for_ascii_only(spark):
    ranks = {
        "DEFAULT": 0,
        "warning": 4,
        "Emergency": 8,
        "ınfo": None,
        " ERROR": None,
        500: None,
    }
    assert_decodes(
        spark, "severity_rank", [(payload(severity=s), r) for s, r in ranks.items()]
    )


def test_non_string_ids_are_serialized_as_json(spark):
    ids = [(None, None), (17, "17"), (True, "true"), (["a"], '["a"]'), ("", "")]
    assert_decodes(
        spark,
        "message_id",
        [(payload(insertId=raw), expected) for raw, expected in ids],
    )


def test_preserves_numbers_not_representable_as_double(spark):
    json_values = ["1e400", "9" * 42, '{"a":[9007199254740993e0],"b":"1e5"}']
    cases = [
        (payload(jsonPayload="?").replace(b'"?"', text.encode()), text)
        for text in json_values
    ]
    assert_decodes(spark, "text_payload", cases)
    malformed = [
        payload(jsonPayload="?").replace(b'"?"', raw) for raw in (b"01e5", b"{1e5:2}")
    ]
    assert_decodes(spark, "reason", [(raw, "not_object") for raw in malformed])


def test_entry_exceeding_parser_limits_is_rejected_as_too_large(spark):
    def make_nested(depth):
        return payload(jsonPayload="?").replace(b'"?"', b"[" * depth + b"]" * depth)

    too_large = [make_nested(1100), payload(textPayload="x" * 20_000_001)]
    cases = [
        (make_nested(50), None),
        (payload(n=10**1200), None),
        (make_nested(1100)[:-1], "not_object"),
    ]
    assert_decodes(spark, "reason", cases + [(raw, "too_large") for raw in too_large])
