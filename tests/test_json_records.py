"""Tests for strict validation of topic payloads. The malformed payloads are synthetic."""

import json
import random

from fraudlake.operators.json_records import validate_messages
from fraudlake.queries import ingest
from fraudlake.queries.shared_sql import VALID_TRANSACTIONS
from tests.support import as_dict, make_event, run_sql, table

VALID_PAYLOAD = json.dumps(make_event())


def payload(**overrides):
    return json.dumps(make_event(**overrides)).encode()


ERROR_CODE_CASES = [
    (payload(), ""),
    (payload(amount=12), ""),
    (payload(amount=0), ""),
    (payload(amount=10**40), ""),
    (payload(country="🇩🇪"), ""),
    (payload(timestamp=""), ""),
    (f" \n{VALID_PAYLOAD}\r\n\t".encode(), ""),
    (VALID_PAYLOAD.replace("event_id", r"event_id").encode(), ""),
    (None, "undecodable"),
    (b'{"event_id": "\xff"}', "undecodable"),
    (VALID_PAYLOAD.encode("utf-16"), "undecodable"),
    (b"", "json_decode"),
    (b"not json", "json_decode"),
    (b"\xef\xbb\xbf" + payload(), "json_decode"),
    (payload()[:-1], "json_decode"),
    (payload() * 2, "json_decode"),
    (payload() + b",1", "json_decode"),
    (payload() + b"]", "json_decode"),
    (payload()[:-1] + b",}", "json_decode"),
    (payload()[:-1] + b', "amount": 1}', "json_decode"),
    (payload(amount=float("nan")), "json_decode"),
    (VALID_PAYLOAD.replace('"', "'").encode(), "json_decode"),
    (VALID_PAYLOAD.replace("100.0", "0100").encode(), "json_decode"),
    (VALID_PAYLOAD.replace("user_1", "user\n1").encode(), "json_decode"),
    (b"[" * 100_000, "json_decode"),
    (b"[]", "not_object"),
    (b"null", "not_object"),
    (json.dumps(VALID_PAYLOAD).encode(), "not_object"),
    (payload(user_id=...), "missing:user_id"),
    (payload(event_id=5), "type:event_id"),
    (payload(timestamp={"at": 1}), "type:timestamp"),
    (payload(amount="12"), "type:amount"),
    (payload(amount=True), "type:amount"),
    (payload(amount=None), "type:amount"),
    (VALID_PAYLOAD.replace("100.0", "1e999").encode(), "type:amount"),
    (payload(amount=-1), "minimum:amount"),
    (payload(event_id=""), "min_length:event_id"),
    (payload(device_type="desktop"), "enum:device_type"),
    (payload(country="India"), "length:country"),
    (payload(country="U"), "length:country"),
    (payload(x=None, y=[1]), "unknown_field"),
    (payload(amount=..., Amount=1), "missing:amount,unknown_field"),
    (payload(country="India", amount=-1), "minimum:amount,length:country"),
]


def validate_payloads(spark, payloads, *columns):
    results = as_dict(
        validate_messages(
            table(spark, "n int, payload binary", list(enumerate(payloads)))
        ),
        "n",
        *columns,
    )
    return [results[index] for index in range(len(payloads))]


def test_each_rule_reports_its_error_code(spark):
    payloads = [raw_payload for raw_payload, _ in ERROR_CODE_CASES]
    assert (
        list(zip(payloads, validate_payloads(spark, payloads, "error_codes")))
        == ERROR_CODE_CASES
    )


def test_amounts_are_parsed_without_precision_loss(spark):
    rng = random.Random(1)
    amounts = [
        5e-324,
        1.7976931348623157e308,
        *[rng.random() * 10 ** rng.randint(-8, 20) for _ in range(500)],
    ]
    assert (
        validate_payloads(
            spark, [payload(amount=amount) for amount in amounts], "amount"
        )
        == amounts
    )


def test_json_decode_errors_match_strict_parser_on_fuzzed_payloads(spark):
    rng, texts = random.Random(2), []
    for _ in range(4000):
        text = json.dumps(make_event(extra=[1.5e3, {"a": None}, True]))
        for _ in range(rng.randint(1, 2)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", *'{}[]",:\\/ \t\n\x00.-+0e'])
                + text[index + rng.randint(0, 2) :]
            )
        texts.append(text)

    outcomes = validate_payloads(spark, [text.encode() for text in texts], "outcome")
    assert [
        text
        for text, outcome in zip(texts, outcomes)
        if is_strict_json(text) == (outcome == "json_decode")
    ] == []


def is_strict_json(text):
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated name")

    try:
        json.loads(text, object_pairs_hook=reject_duplicate_keys, parse_constant=int)
    except ValueError:
        return False
    return True


def test_republished_transactions_round_trip_and_pass_validation(spark, data_dir):
    messages_df = ingest.republish_events_as_json(spark, data_dir)
    expected = {}
    for row in run_sql(f"FROM {VALID_TRANSACTIONS}", data_dir).to_pylist():
        event = {
            name: row.get(name, row["event_ts"].isoformat()) for name in make_event()
        }
        expected[row["ingest_id"]] = (row["user_id"], event["timestamp"], event)

    actual = as_dict(messages_df, "ingest_id", "msg_key", "time_text", "payload")
    assert {
        ingest_id: (key, time, json.loads(text))
        for ingest_id, (key, time, text) in actual.items()
    } == expected
    assert validate_messages(messages_df).filter("NOT is_valid").isEmpty()
