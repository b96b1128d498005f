"""Tests for classifying raw feed messages. All payloads are synthetic, and malformed ones are intentional."""

import json
import random
from datetime import datetime, timezone

from tagtide.sources.feed import parse_feed, statuses_from_feed
from tagtide.sources.inbox import feed_from_records
from tests.made_up import timestamp_at, create_df, collect_sorted_rows

BASE_STATUS = {
    "created_at": "Fri Mar 01 02:00:05 +0000 2024",
    "id": 1,
    "text": "hi #a",
    "user": {"screen_name": "ann"},
}


def make_status_json(**overrides) -> str:
    return json.dumps({**BASE_STATUS, **overrides})


def parse_payloads(spark, payloads, *columns):
    messages_df = create_df(
        spark,
        [(index, timestamp_at(0), payload) for index, payload in enumerate(payloads)],
        "feed_messages",
    )
    rows = collect_sorted_rows(parse_feed(messages_df), "message_id", *columns)
    return [row[1] if len(row) == 2 else row[1:] for row in rows]


def test_messages_are_classified_by_first_matching_kind(spark):
    payloads_by_kind = {
        "keepalive": [None, "", " \t\r\n"],
        "malformed": [
            *["<html>", "null", "412", '""', "[]", "\xa0"],
            *["{'id':1}", '{"id":01}', '{"id":NaN}', '{"id":1,}'],
            *[
                make_status_json()[:-1],
                f"[{make_status_json()}]",
                f"{make_status_json()} x",
                make_status_json() * 2,
                f"{make_status_json()},{make_status_json()}",
            ],
            *[
                f"{make_status_json()}]",
                f"{make_status_json()}]}}",
                f'{make_status_json()}],"more":[1',
            ],
            *['{"text":"a\tb"}', '{"text":"a\\q,"id":1}'],
        ],
        "delete": [
            '{"delete":{"status":{"id":1}}}',
            '{"delete":null}',
            make_status_json(delete=1, limit=1),
        ],
        "limit": ['{"limit":{"track":7}}', make_status_json(limit=None)],
        "status": [
            *[
                make_status_json(),
                f" {make_status_json()}\r\n",
                make_status_json(text=""),
                make_status_json(id=-(2**63)),
                make_status_json(Delete=1),
            ],
            *[
                make_status_json(quoted_status={"delete": 1, "text": 5}),
                make_status_json()[:-1] + ',"extra":{"a":1,"a":2}}',
            ],
        ],
        "invalid": [
            *[
                "{}",
                make_status_json(id=2**63),
                make_status_json(id="1"),
                make_status_json(id=1.0),
                make_status_json(id=True),
                make_status_json(id=None),
            ],
            *[
                make_status_json(text=5),
                make_status_json(text=None),
                make_status_json(user="ann"),
                make_status_json(user=[BASE_STATUS["user"]]),
            ],
            *[
                make_status_json(user={"screen_name": 5}),
                json.dumps({"quoted_status": BASE_STATUS}),
                make_status_json(created_at=0),
            ],
        ],
    }
    expected = {
        payload: kind
        for kind, payloads in payloads_by_kind.items()
        for payload in payloads
    }
    assert dict(zip(expected, parse_payloads(spark, expected, "kind"))) == expected


def test_rejects_forged_end_markers_and_tolerates_nested_duplicate_keys(spark):
    expected = {
        make_status_json() + ',{"end_of_payload":1}]} junk': "malformed",
        make_status_json() + ',{"end":"0"}] junk': "malformed",
        '{}],"items":[' + make_status_json(): "malformed",
        make_status_json().replace('"ann"', '"ann","lang":"en","lang":"en"'): "status",
        '{"delete":{"a":1,"a":2}}': "delete",
        '{"id":{"a":1,"a":2}}': "invalid",
    }
    assert dict(zip(expected, parse_payloads(spark, expected, "kind"))) == expected


def test_type_mismatch_does_not_affect_other_fields(spark):
    invalid_values = [
        "",
        5,
        [{"text": "no"}],
        {"status": [{"text": "no"}], "track": {"text": "no"}},
    ]
    payloads = [
        json.dumps({field: value, "text": "yes"})
        for field in ("user", "delete", "limit")
        for value in invalid_values
    ]
    assert set(parse_payloads(spark, payloads, "text")) == {"yes"}


def test_detects_json_corruption_at_any_position(spark):
    rng = random.Random(3)
    valid_json = make_status_json(
        text='café "quoted" \\ #a', entities={"tags": [1, 2.5, None, {"x": True}]}
    )

    def mutate_payload() -> str:
        position = rng.randrange(len(valid_json))
        return (
            valid_json[:position]
            + rng.choice(["", *'"\\{}[],: 0\n'])
            + valid_json[position + rng.randrange(3) :]
        )

    def is_json_object(payload: str) -> bool:
        try:
            return isinstance(json.loads(payload), dict)
        except ValueError:
            return False

    payloads = [mutate_payload() for _ in range(3000)] + [
        valid_json[:length] for length in range(1, len(valid_json))
    ]
    kinds = parse_payloads(spark, payloads, "kind")
    misclassified = [
        payload
        for payload, kind in zip(payloads, kinds)
        if (kind != "malformed") != is_json_object(payload)
    ]
    assert misclassified == []


def test_timestamps_parse_to_utc_or_null_if_invalid(spark):
    cases = {
        "Mon Mar 01 02:00:05 +0530 2024": datetime(2024, 2, 29, 20, 30, 5),
        "Thu Feb 29 23:59:59 -2301 2024": datetime(2024, 3, 1, 23, 0, 59),
        "Sun Mar 10 02:30:00 +0000 2024": datetime(2024, 3, 10, 2, 30),
        "Fri Feb 30 02:00:05 +0000 2024": None,
        "Fri Mar 01 24:00:00 +0000 2024": None,
        "Fri Mar 01 02:00:60 +0000 2024": None,
        "Fri Mar 01 02:00:05 +0000 2024\n": None,
        "2024-03-01T02:00:05Z": None,
    }
    payloads = [make_status_json(created_at=created_at_str) for created_at_str in cases]
    assert parse_payloads(spark, payloads, "created_at") == list(cases.values())


def test_preserves_id_precision_and_decodes_escapes(spark):
    payload = make_status_json(id=2**63 - 1, text=' \U0001f525\n"é" ')
    assert parse_payloads(spark, [payload], "status_id", "text") == [
        (2**63 - 1, ' \U0001f525\n"é" ')
    ]


def test_only_rejected_messages_have_a_reason(spark):
    assert parse_payloads(
        spark,
        [
            "{",
            make_status_json(id=None, created_at="yesterday"),
            make_status_json(),
            None,
        ],
        "reason",
    ) == [
        "not one well-formed JSON object",
        "missing or unusable: status_id, created_at",
        None,
        None,
    ]


def test_converts_kafka_records_to_feed_messages(spark):
    sent_at = timestamp_at(1).replace(tzinfo=timezone.utc)
    records_df = spark.createDataFrame(
        [(0, 7, sent_at, "é".encode()), (1, 7, sent_at, None)],
        "partition int, offset long, timestamp timestamp, value binary",
    )
    assert collect_sorted_rows(feed_from_records(records_df)) == [
        (7, timestamp_at(1), "é"),
        (2**48 + 7, timestamp_at(1), None),
    ]


def test_converts_non_status_messages_to_heartbeats(spark):
    messages = [
        (1, timestamp_at(1), make_status_json()),
        (2, timestamp_at(2), ""),
        (3, timestamp_at(3), make_status_json(id=None)),
    ]
    assert collect_sorted_rows(
        statuses_from_feed(create_df(spark, messages, "feed_messages"))
    ) == [
        (None, None, timestamp_at(2), None, None),
        (None, None, timestamp_at(3), None, None),
        (1, datetime(2024, 3, 1, 2, 0, 5), timestamp_at(1), "ann", "hi #a"),
    ]
