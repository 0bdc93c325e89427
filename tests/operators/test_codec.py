"""Tests for event encoding and decoding. The malformed payloads are synthetic test data."""

import json
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.functions.rules import is_valid
from fleetwake.operators.codec import decode_events, encode_events, header
from fleetwake.schema import EVENT_FIELDS, NUMBER_FIELDS, PRODUCED_NUMBER
from fleetwake.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.session import get_physical_plan
from tests.support.tables import event, create_df, make_message

# Each case is (payload, expected id, expected speed).
PAYLOADS = [
    ('{"id": "a", "speed": 1.5, "extra": {"id": "b"}}', "a", 1.5),
    ('{"id": " a ", "speed": null}', " a ", None),
    ('{"Id": "a", "speed": 2}', None, 2.0),
    ("{'id': 'a', 'speed': 2}", "a", 2.0),
    ('\n{"id": "a"} {"id": "b"}', "a", None),
    ('{"id": 7, "speed": 359.999999}', "7", 360.0),
    ('{"id": {"k": [1, true]}, "speed": 1e40}', '{"k":[1,true]}', math.inf),
    ('{"id": "a", "speed": NaN}', "a", math.nan),
    ('{"id": "a", "speed": "-Infinity", "latitude": "x"}', "a", -math.inf),
    ('{"speed": "1.5", "id": "a"}', "a", None),
    ('{"speed": [1, {"id": "b"}], "id": "it\'s \\"a\\""}', 'it\'s "a"', None),
    ('{"speed": true, "id": "a"}', "a", None),
    ('{"speed": 1, "id": "a", "speed": 2}', "a", 2.0),
    ('{"speed": "fast", "id": "a", "speed": 2}', "a", 2.0),
    ('{"speed": 1, "id": "a", "speed": "fast"}', "a", None),
    ('{"\\u0069d": "a", "_faulty": "x", "speed": 1}', "a", 1.0),
    ('{"speed": 1, "id": {"k": tru}, "z": 1}', None, None),
    ('{"id": "a", "speed": "x", "pad": "' + '\\"' * 100_000 + '"}', "a", None),
    (b'{"id": "v\xe9lo"}', "v�lo", None),
    ('[{"id": "a"}]', None, None),
    *((value, None, None) for value in (None, "", " ", "null", "{}", "ping", '"a"')),
]


def decoded(spark, payloads, **options):
    messages = create_df(
        spark,
        "topic_messages",
        [make_message(i, payload) for i, payload in enumerate(payloads)],
    )
    return decode_events(messages, carry=["offset"], **options)


def test_permissive_parsing_is_consistent_for_full_and_pruned_schemas(spark):
    payloads = [payload for payload, _, _ in PAYLOADS]
    expected = [(i, *fields) for i, (_, *fields) in enumerate(PAYLOADS)]
    assert_same_rows(decoded(spark, payloads).select("offset", "id", "speed"), expected)
    assert_same_rows(decoded(spark, payloads, fields=["id", "speed"]), expected)


def test_truncated_payload_decodes_to_all_nulls(spark):
    payload = json.dumps(event(device_id={"nested": [1, "x"]}))
    result = decoded(spark, [payload[:length] for length in range(len(payload))])
    assert_same_rows(result, [(i, *[None] * 9) for i in range(len(payload))])


EVENT_STRATEGY = st.fixed_dictionaries(
    {
        name: st.none() | (st.floats() if name in NUMBER_FIELDS else st.text())
        for name in EVENT_FIELDS
    }
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(events=st.lists(EVENT_STRATEGY, min_size=5, max_size=30))
def test_encode_decode_round_trip(spark, events):
    messages = encode_events(create_df(spark, "location_events", events))
    expected = [tuple(fields[name] for name in EVENT_FIELDS) for fields in events]
    assert_same_rows(decode_events(messages, number_type=PRODUCED_NUMBER), expected)
    with np.errstate(over="ignore"):
        expected_float32 = [
            [
                float(np.float32(value)) if isinstance(value, float) else value
                for value in row
            ]
            for row in expected
        ]
    assert_same_rows(decode_events(messages), expected_float32)


def test_message_is_keyed_by_id_and_contains_all_fields_in_order(spark):
    fields = event(id="é", elevation=None)
    messages = encode_events(
        create_df(spark, "location_events", [fields]), headers=["speed"]
    )
    message = messages.withColumn("speed", header("speed")).first()
    assert bytes(message.key) == "é".encode()
    assert list(json.loads(message.value).items()) == list(fields.items())
    assert message.speed == "30.0"


def test_filters_do_not_reparse_payload(spark, sample_dir):
    events = decode_events(read_table(spark, sample_dir, "topic_messages"))
    plan = get_physical_plan(events.filter(is_valid()))
    assert plan.count("cast(value#") == 1
    assert "ReadSchema: struct<value:binary>" in plan
    assert "Python" not in plan and "Exchange" not in plan


@pytest.mark.parametrize(
    "excess",
    ['"x": ' + "1" * 1001, '"x": ' + "[" * 1001 + "]" * 1001, f'"{"x" * 50_001}": 1'],
    ids=["digits", "nesting", "name"],
)
def test_payload_exceeding_spark_parser_limits_decodes_to_all_nulls(spark, excess):
    messages = create_df(
        spark, "topic_messages", [make_message(0, f'{{"id": "a", {excess}}}')]
    )
    assert decode_events(messages).first() == (None,) * 9
