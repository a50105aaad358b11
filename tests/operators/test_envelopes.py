"""Tests for envelope encoding and decoding. The malformed JSON is synthetic."""

import json
from random import Random

from pyspark.sql.functions import length

from tests.awkward import EDGE_CASE_JSON
from tests.builders import NOON, event, make_df, poll
from tests.plain import json_object
from wardcast.operators.envelopes import (
    decode_records,
    event_texts,
    poll_texts,
    encode_envelopes,
)

UNUSUAL_JSON = [
    '{"message": "first", "message": "second"}',
    '{"message": "a", "extra": {"k": 1, "k": 2}}',
    '{"message": {"k": 1, "k": 2}, "uuid": "kept"}',
    '{"message": ["a", {"k": 1, "k": 2}]}',
    '{"message": "a", "uuid": {"k": 1, "k": 2}}',
    '{"message": "a", "load": NaN}',
    '{"message": "a", "load": -Infinity}',
    '{"message": "a", "load": 1e999}',
    '{"message": 1e999}',
    '{"message": "a", "pid": 01}',
    '{"message": "a",}',
    '{"message": "a"} // comment',
    '{message: "a"}',
    '\ufeff{"message": "a"}',
    '{"message": "a"}]}',
    '{"message": "\\"quoted\\""}',
    '{"message": "[\\"a list in a string\\"]"}',
    '{"message": "1", "deep": ' + "[" * 1100 + "]" * 1100 + "}",
    '{"long": ' + "9" * 1100 + ', "message": "1"}',
    '{"message": "a", "end of text": "x"}',
    '{"message": "a", "end of text": [{}]}',
]


def generate_corrupted_texts() -> list[str | None]:
    """Return the edge cases plus valid JSON mutated by replacing, inserting or deleting one character."""
    rng = Random(0)
    texts = [*EDGE_CASE_JSON, *UNUSUAL_JSON]
    for valid_json in (
        '{"uuid": "u", "n": [1.5, null], "message": "a\\n\\u00e8"}',
        '{"message": ["a", 1, {"b": "c"}, ""]}',
    ):
        for _ in range(1500):
            pos = rng.randrange(len(valid_json))
            texts.append(
                valid_json[:pos]
                + rng.choice([*'{}[]",:\\ 0e-\t', ""])
                + valid_json[pos + rng.randint(0, 1) :]
            )
    return texts


def text_or_none(value) -> str | None:
    return value if isinstance(value, str) else None


def test_decode_records_matches_strict_json_parser():
    texts = generate_corrupted_texts()
    records_df = make_df(
        "topic_records",
        [(n, None, text and text.encode(), NOON) for n, text in enumerate(texts)],
    )
    for row in decode_records(records_df).collect():
        text = texts[row.record_offset]
        envelope = json_object(text)
        message, uuid = (
            text_or_none((envelope or {}).get(name)) for name in ("message", "uuid")
        )
        status_checks = {
            "empty": not text,
            "bad_json": envelope is None,
            "no_message": message is None,
            "ok": True,
        }
        assert (row.status, row.message, row.uuid) == (
            next(filter(status_checks.get, status_checks)),
            message,
            uuid,
        ), text


def test_poll_texts_matches_strict_json_parser():
    texts = generate_corrupted_texts()
    expected = set()
    for text in texts:
        elements = (json_object(text) or {}).get("message")
        parts = enumerate(elements, 1) if isinstance(elements, list) else [(0, None)]
        expected |= {
            (text, part_no, text_or_none(element)) for part_no, element in parts
        }
    parts_df = poll_texts(
        make_df(
            "weekly_polls", [(n, "north", NOON, text) for n, text in enumerate(texts)]
        )
    )
    assert {
        (texts[row.origin_id], row.part_no, row.text) for row in parts_df.collect()
    } == expected


def test_large_truncated_response_is_rejected_in_one_pass():
    valid_poll = poll(1, '"quoted",' * 500_000)
    texts_df = poll_texts(
        make_df("weekly_polls", [valid_poll, (2, *valid_poll[1:3], valid_poll[3][:-3])])
    )
    assert sorted(texts_df.select("origin_id", length("text")).collect()) == [
        (1, 4_500_000),
        (2, None),
    ]


def test_size_limit_applies_to_compact_json_envelope():
    message = 'è 😀 \u2028 / " \\ \n \x01 \x7f'
    size = len(
        json.dumps(
            {"message": message, "uuid": "0" * 36}, ensure_ascii=False, separators=",:"
        ).encode()
    )
    texts_df = event_texts(make_df("shipper_events", [event(1, message)]))
    assert [
        encode_envelopes(texts_df, "producer", limit).first().reason
        for limit in (size, size - 1)
    ] == [None, "oversize"]


def test_record_keys_are_stable_on_retry_and_unique_per_text_and_producer():
    texts_df = event_texts(
        make_df("shipper_events", [event(1, "same"), event(2, "same")])
    )
    first_keys, retry_keys, other_keys = (
        {
            bytes(row.record_key)
            for row in encode_envelopes(texts_df, producer, 999).collect()
        }
        for producer in "aab"
    )
    assert first_keys == retry_keys
    assert len(first_keys | other_keys) == 4
