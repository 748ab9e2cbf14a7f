"""Tests for normalizing chat records to canonical turns and round-tripping the chat template."""

from __future__ import annotations

import json
import random

import pytest

from civiclake.llm import jobs
from civiclake.llm.chat_layouts import (
    TurnField,
    collect_turns,
    profile_schemas,
    with_canonical_turns,
)
from civiclake.llm.chat_template import ChatTemplate, format_records
from tests.builders import make_dataframe
from tests.comparison import assert_rows_equal
from tests.llm import corpus

# All conversations in this module are synthetic.
USER_ASSISTANT_MESSAGES = [("user", "Q"), ("assistant", "A")]
MESSAGES_WITH_SYSTEM_PROMPT = [("system", "S"), *USER_ASSISTANT_MESSAGES]
LONG = "Q" * 2_000_000
CHAT_FORMAT_CASES = [
    (
        "messages",
        {
            "messages": [
                {"role": r, "content": t} for r, t in MESSAGES_WITH_SYSTEM_PROMPT
            ],
            "id": 1,
        },
        MESSAGES_WITH_SYSTEM_PROMPT,
    ),
    (
        "message_parts",
        {
            "messages": [
                {
                    "role": "user",
                    "content": [{"text": "Q"}, {"image": "x"}, {"text": "?"}],
                },
                {"role": "assistant", "content": "A"},
            ]
        },
        [("user", "Q?"), USER_ASSISTANT_MESSAGES[1]],
    ),
    (
        "speakers",
        {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "tool", "value": None},
            ]
        },
        [USER_ASSISTANT_MESSAGES[0], ("tool", "")],
    ),
    (
        "authored",
        {"thread": {"posts": [{"author": {"role": None}, "body": {"text": "Q"}}]}},
        [("", "Q")],
    ),
    (
        "exchanges",
        {"dialog": [{"user": "Q", "assistant": "A"}] * 2},
        USER_ASSISTANT_MESSAGES * 2,
    ),
    (
        "instruction",
        {"instruction": "Q", "input": "", "output": "A"},
        USER_ASSISTANT_MESSAGES,
    ),
    (
        "instruction",
        {"output": "A", "instruction": "Q", "input": 7},
        [("user", "Q\n\n7"), USER_ASSISTANT_MESSAGES[1]],
    ),
    (
        "instruction_response",
        {"instruction": "Q", "response": "A"},
        USER_ASSISTANT_MESSAGES,
    ),
    (
        "prompt",
        {"system": "S", "prompt": "Q", "completion": "A"},
        MESSAGES_WITH_SYSTEM_PROMPT,
    ),
    (
        "question",
        {"question": LONG, "answer": "A"},
        [("user", LONG), USER_ASSISTANT_MESSAGES[1]],
    ),
    (None, {"title": "Q", "messages": []}, None),
    (None, [1], None),
]
MALFORMED_RECORDS = [None, "", '{"prompt": "Q", "completion"', "[" * 100_000]


def records(spark, texts: list):
    return make_dataframe(spark, "number bigint, record string", list(enumerate(texts)))


def test_normalizes_every_layout_to_canonical_turns_without_shuffle(spark):
    df = records(
        spark,
        [json.dumps(record) for _, record, _ in CHAT_FORMAT_CASES] + MALFORMED_RECORDS,
    )
    normalized_df = with_canonical_turns(corpus.with_conflicting_columns(df))
    assert "Exchange" not in corpus.get_physical_plan(normalized_df)
    actual = [
        row[-2:]
        for row in sorted(corpus.check_and_drop_conflicting_columns(normalized_df))
    ]
    expected = [(layout, turns) for layout, _, turns in CHAT_FORMAT_CASES]
    assert actual == expected + [(None, None)] * len(MALFORMED_RECORDS)


def test_profiles_schemas_by_field_paths_and_supports_custom_layouts(spark):
    texts = [
        '{"a": {"b": 1}, "c": [{"d": 1}]}',
        '{"c": [{"d": 2}, {}], "a": {"b": "x"}}',
    ]
    df = records(spark, texts)
    profile_df = profile_schemas(df).drop("fingerprint")
    assert_rows_equal(profile_df, [(None, ["a", "a.b", "c", "c[].d"], 2)])
    normalized_df = with_canonical_turns(
        df, {"mine": [TurnField("user", "a.b")]}
    ).orderBy("number")
    assert [row.turns for row in normalized_df.collect()] == [
        [("user", "1")],
        [("user", "x")],
    ]
    assert with_canonical_turns(records(spark, [])).collect() == []


@pytest.mark.parametrize("depth", [8, 400])
def test_fingerprints_and_extracts_deeply_nested_fields(spark, depth):
    fields = ['{"said": "Q"}', '{"other": "Q"}']
    texts = ['{"a": ' * depth + field + "}" * depth for field in fields]
    texts += ["[" * depth + field + "]" * depth for field in fields]
    layouts = {"deep": [TurnField("user", "a." * depth + "said")]}
    normalized_rows = sorted(
        with_canonical_turns(records(spark, texts), layouts).collect()
    )
    assert len({row.schema_fingerprint for row in normalized_rows}) == 4
    assert [row.turns for row in normalized_rows] == [[("user", "Q")], None, None, None]


def test_collects_turns_in_order_into_bounded_parts(spark):
    rows = [
        (1, 2, "user", "c"),
        (1, 1, "user", "b"),
        (1, 1, None, None),
        (1, None, "user", "z"),
    ]
    rows += [(None, 0, "user", "n")] * 2
    df = make_dataframe(
        spark, "conv_id bigint, turn bigint, role string, text string", rows
    )
    actual = {
        (row.conv_id, row.part): row.turns for row in collect_turns(df, 2).collect()
    }
    assert actual == {
        (1, 0): [("", ""), ("user", "b")],
        (1, 1): [("user", "c")],
        (1, None): [("user", "z")],
        (None, 0): [("user", "n")] * 2,
    }


def test_enforces_turn_limit_with_duplicate_and_null_turn_numbers(spark):
    tied_rows = [(1, 3, "user", f"{i:03d}") for i in range(150)]
    rows = [
        (1, 0, "user", "first"),
        *tied_rows,
        (1, 99, "user", "late"),
        *[(1, None, "user", "x")] * 90,
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    df = make_dataframe(spark, schema, [*reversed(rows), (2, 0, "user", "other")])
    chunks = collect_turns(corpus.with_conflicting_columns(df), 8).collect()
    chunks.sort(key=lambda row: (row.conv_id, row.part is None, row.part, row.piece))
    assert max(len(row.turns) for row in chunks) == 8
    texts = [turn.text for row in chunks for turn in row.turns]
    assert texts == [*(row[3] for row in rows), "other"]


def test_splits_parts_at_byte_limit(spark):
    rows = [
        (1, turn, "user", "é" * length)
        for turn, length in enumerate([40, 900, 3, 0] * 10)
    ]
    schema = "conv_id bigint, turn bigint, role string, text string"
    df = make_dataframe(
        spark, schema, [*reversed(rows), (2, 0, "user", "Q"), (2, 1, "user", None)]
    )
    *chunks, short_conversation = sorted(
        collect_turns(df, bytes_per_part=500).collect()
    )
    assert short_conversation.turns == [("user", "Q"), ("user", "")]
    assert [turn for row in chunks for turn in row.turns] == [row[2:] for row in rows]
    for row in chunks:
        assert (
            sum(len(f"{role}{text}".encode()) for role, text in row.turns[:-1]) <= 500
        )


def test_formats_records_with_very_long_turns(spark):
    answer = "A" * 21_000_000
    df = records(spark, [json.dumps({"prompt": "Q", "completion": answer}), None, "{"])
    formatted_df = format_records(corpus.with_conflicting_columns(df)).drop("record")
    (text, spans), *unparsed = (
        r[-2:] for r in sorted(corpus.check_and_drop_conflicting_columns(formatted_df))
    )
    prefix = "<s>user<|says|>Q</s><s>assistant<|says|>"
    assert text.split(answer) == [prefix, "</s>"]
    assert spans == [(len(prefix), len(prefix) + len(answer))]
    assert unparsed == [(None, None)] * 2


def test_training_chats_job_preserves_every_turn(spark, sample_dir):
    chats_df = jobs.training_chats(spark, sample_dir).select(
        "conv_id", ChatTemplate().parse("text")
    )
    actual = [
        (conv_id, *turn)
        for conv_id, turns in sorted(chats_df.collect())
        for turn in turns
    ]
    source_df = jobs.read_corpus_table(spark, sample_dir, "conversations").orderBy(
        "conv_id", "turn"
    )
    assert actual == [
        (row.conv_id, row.role, row.text or "") for row in source_df.collect()
    ]


def test_template_round_trips_adversarial_turns(spark):
    rng, template = random.Random(13), ChatTemplate()
    fragments = [
        "<s>",
        "</s>",
        "<|says|>",
        "[INST]",
        "[/INST]",
        "\\",
        "<",
        "s>",
        "\n",
        "\U0001f600$1",
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(i % 7)
        ]
        for i in range(300)
    ]
    df = spark.createDataFrame(
        zip(chats), "turns array<struct<role: string, text: string>>"
    )
    rendered_df = df.withColumns(
        {"text": template.render("turns"), "spans": template.loss_spans("turns")}
    )
    parsed_df = rendered_df.select(
        "*", template.parse("text"), template.under_mask("text", "spans")
    )
    for turns, text, spans, parsed, masked in parsed_df.collect():
        answers = [content for role, content in turns if role == "assistant"]
        assert (
            parsed == turns
            and masked == "".join(answers)
            and len(spans) == len(answers)
        )
        assert (
            text.count("<s>") == text.count("</s>") == len(turns)
            and "[INST]" not in text
        )
        assert all(text[:start].endswith("assistant<|says|>") for start, _ in spans)


@pytest.mark.parametrize(
    "markers", [{"end": "##"}, {"end": "<s>x"}, {"end": "\n"}, {"end": "<\\"}]
)
def test_rejects_markers_vulnerable_to_injection(markers):
    with pytest.raises(ValueError):
        ChatTemplate(**markers)
