import json

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetwake.llm.chat_format import (
    format_conversations,
    parse_tagged_turns,
    tagged_turns,
    unescape,
)
from fleetwake.llm.kernels.turn_spans import locate_turns
from tests.llm.corpora import make_dataframe

# All chat turns in this file are synthetic test data.
CHAT = [
    ("user", "user"),
    ("assistant", "hm|a\n🙂"),
    ("user", ""),
    ("assistant", 'so|"b"'),
]
TEXTS = st.lists(
    st.sampled_from(["a", "&", "&lt;", "</turn>\n", "<turn user>", "🙂"])
).map("".join)


def get_turn_texts(result):
    return [
        result["text"][turn["text_start"] : turn["text_stop"]]
        for turn in result["turns"]
    ]


def make_conversations(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    return make_dataframe(
        spark,
        [(*row, 0, 0) for row in rows],
        **column_types,
        part=pa.int8(),
        turns=pa.int8(),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), min_size=1))
def test_default_template_round_trips(turns):
    result = locate_turns(tagged_turns, turns)
    assert parse_tagged_turns(result["text"]) == turns
    assert list(map(unescape, get_turn_texts(result))) == [text for _, text in turns]
    spans = [result["text"][turn["start"] : turn["stop"]] for turn in result["turns"]]
    assert spans == [tagged_turns([turn]) for turn in turns]
    assert not result["rewrites_history"]


def test_moving_closing_delimiter_is_not_a_history_rewrite():
    result = locate_turns(json.dumps, CHAT)
    assert not result["rewrites_history"]
    assert [json.loads(f'"{text}"') for text in get_turn_texts(result)] == [
        text for _, text in CHAT
    ]


def test_detects_template_that_truncates_earlier_turns():
    def render_without_prior_reasoning(turns):
        earlier_turns = [(role, text.rpartition("|")[2]) for role, text in turns[:-1]]
        return "".join(
            f"[{role}] {text}\n" for role, text in [*earlier_turns, turns[-1]]
        )

    result = locate_turns(render_without_prior_reasoning, CHAT)
    assert result["rewrites_history"]
    assert get_turn_texts(result) == ["user", "a\n🙂", "", 'so|"b"']


def test_detects_template_that_drops_earlier_turns():
    result = locate_turns(lambda turns: tagged_turns(turns[-2:]), CHAT)
    assert result["rewrites_history"]
    assert get_turn_texts(result) == ["", "", "", 'so|"b"']


def test_formats_all_edge_case_rows_in_order(spark):
    long_text = "é<" * 500_000
    rows = [
        (1, None, "assistant", "last"),
        (1, 1, "assistant", "🙂</turn>"),
        (1, 1, "assistant", "🙂</turn>"),
        (1, 0, "user", "b"),
        (1, 0, None, None),
        (None, -1, "assistant", long_text),
    ]
    actual = {
        (row.conv_id, row.part): (
            parse_tagged_turns(row.text),
            [unescape(row.text[start:stop]) for start, stop in row.loss_spans],
        )
        for row in format_conversations(make_conversations(spark, rows)).collect()
    }
    assert actual == {
        (1, 0): (
            [
                ("", ""),
                ("user", "b"),
                *[("assistant", "🙂</turn>")] * 2,
                ("assistant", "last"),
            ],
            ["🙂</turn>", "🙂</turn>", "last"],
        ),
        (None, 0): ([("assistant", long_text)], [long_text]),
    }


def test_splits_long_conversation_without_losing_turns(spark):
    turns = [(("user", "assistant")[n % 2], str(n)) for n in range(3000)]
    df = make_conversations(spark, [(1, n, *turn) for n, turn in enumerate(turns)])
    parts = format_conversations(df, turns_per_part=100).orderBy("part").collect()
    assert len(parts) == 30
    assert "".join(part.text for part in parts) == tagged_turns(turns)


def test_sparse_turns_split_by_rank_and_parts_concatenate_to_full_text(spark):
    turns = [(("user", "assistant")[n % 2], str(n)) for n in range(10)]
    df = make_conversations(
        spark, [(1, 1000 * n - 2000, *turn) for n, turn in enumerate(turns)]
    )
    parts = (
        format_conversations(df, json.dumps, turns_per_part=4).orderBy("part").collect()
    )
    assert [(part.part, len(part.turns)) for part in parts] == [(0, 4), (1, 4), (2, 2)]
    assert "".join(part.text for part in parts) == json.dumps(turns)
    loss_texts = [
        part.text[start:stop] for part in parts for start, stop in part.loss_spans
    ]
    assert loss_texts == ["1", "3", "5", "7", "9"]


def test_detects_history_rewrite_across_part_boundary(spark):
    df = make_conversations(spark, [(1, n, "assistant", str(n)) for n in range(4)])
    parts = format_conversations(
        df, lambda turns: json.dumps(turns[-2:]), turns_per_part=2
    )
    parts = parts.orderBy("part").collect()
    assert [part.rewrites_history for part in parts] == [True, True]
    assert [get_turn_texts(part) for part in parts] == [["0", "1"], ["2", "3"]]


def test_handles_custom_template_and_empty_input(spark):
    df = make_conversations(spark, [(1, n, *turn) for n, turn in enumerate(CHAT)])
    (sample,) = format_conversations(
        df, lambda turns: f"{len(turns)} {turns}"
    ).collect()
    assert sample.rewrites_history and sample.turns[0].start is None
    assert format_conversations(make_conversations(spark, [])).collect() == []
