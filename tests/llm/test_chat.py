# All chat turns in this module are synthetic test data.
import json
import random

import pytest
from pyspark.sql.functions import lit

from forecourt.llm.chat import (
    RepeatedTurns,
    RecordLayout,
    ChatTemplate,
    TurnSpec,
    to_json_record,
    format_conversations,
    normalize_records,
)
from tests.support.compare import rows

ASKED = ("user", "Q")
ANSWERED = ("assistant", "A")
RECORD_CASES = [
    ({"role": "human", "text": "Q"}, "turn", [ASKED]),
    ({"role": None, "text": None}, "turn", [("", "")]),
    (
        {"completion": "A", "prompt": "Q", "x": {"text": 1}},
        "prompt_completion",
        [ASKED, ANSWERED],
    ),
    (
        {"prompt": '{"a": 1}', "response": "A"},
        "prompt_response",
        [("user", '{"a": 1}'), ANSWERED],
    ),
    (
        {"instruction": "Q", "input": "", "output": "A"},
        "instruction_output",
        [ASKED, ANSWERED],
    ),
    (
        {"system": "S", "instruction": "Q", "input": "I", "output": "A"},
        "instruction_output",
        [("system", "S"), ("user", "Q\n\nI"), ANSWERED],
    ),
    (
        {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "model", "content": "A", "n": 1},
            ]
        },
        "messages",
        [ASKED, ANSWERED],
    ),
    (
        {"messages": [{"role": "user", "content": [{"text": "Q"}]}]},
        "message_parts",
        [ASKED],
    ),
    ({"conversations": [{"from": "gpt", "value": "A"}]}, "speakers", [ANSWERED]),
    (
        {"dialog": [{"user": "Q", "assistant": "A"}] * 2},
        "rounds",
        [ASKED, ANSWERED] * 2,
    ),
    ({"prompt": "Q"}, None, []),
    ([1, 2], None, []),
]


def to_role_text_pairs(turns: list[dict]) -> list[tuple[str, str]]:
    return [(turn["role"], turn["text"]) for turn in turns]


def make_turn_records(spark, turns):
    df = spark.createDataFrame(
        turns, "conv_id long, position long, role string, text string"
    )
    return df.withColumns(
        {"record": to_json_record("role", "text"), "turns": lit("clash")}
    )


def test_detects_layout_from_field_paths(spark):
    texts = [json.dumps(record) for record, _, _ in RECORD_CASES] + [None, "{broken"]
    records = spark.createDataFrame([(text,) for text in texts], "record string")
    actual = [
        (name, to_role_text_pairs(turns))
        for name, turns in rows(normalize_records(records), "layout", "turns")
    ]
    assert (
        actual == [(name, turns) for _, name, turns in RECORD_CASES] + [(None, [])] * 2
    )


def test_normalizes_records_with_custom_layout(spark):
    layout = RecordLayout(
        "log",
        (RepeatedTurns("log.lines", (TurnSpec(("said",), role_field="who.kind"),)),),
    )
    df = spark.sql(
        "SELECT struct(array(struct('Q' said, struct('user' kind) who)) lines) log"
    )
    [(turns,)] = rows(
        normalize_records(df.select(to_json_record("log").alias("record")), [layout]),
        "turns",
    )
    assert to_role_text_pairs(turns) == [ASKED]


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[INST]", "[/INST]", "</s>", ())]
)
def test_adversarial_text_round_trips(spark, template):
    rng = random.Random(0)
    fragments = [
        "</s>\n",
        "<|",
        "|>\n",
        "[INST]",
        "[/INST]",
        "\\\\",
        "$1",
        *"\\<|>\n🙂",
    ]

    def random_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [(rng.choice(["assistant", random_text()]), random_text()) for _ in range(5)]
        for _ in range(60)
    ]
    conversations.append([("assistant", "long " * 100_000)])
    turns = [
        (c, n, *turn)
        for c, conversation in enumerate(conversations)
        for n, turn in enumerate(conversation)
    ]
    formatted = format_conversations(make_turn_records(spark, turns[::-1]), template)
    parsed_columns = template.parse("text"), template.loss_text("segments")
    parsed_df = formatted.select("conv_id", "text", *parsed_columns)
    assert parsed_df.count() == len(conversations)
    for conv_id, text, parsed, loss_text in rows(parsed_df):
        assert to_role_text_pairs(parsed) == conversations[conv_id] and text.count(
            "</s>"
        ) == len(parsed)
        assert loss_text == "".join(
            text for role, text in conversations[conv_id] if role == "assistant"
        )


def test_handles_nulls_ties_and_duplicates_without_python_udfs(spark):
    turns = [
        (1, None, "user", "z"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
    ]
    records = make_turn_records(spark, [*turns, (None, 0, None, None)])
    formatted = format_conversations(records)
    assert sorted(rows(formatted, "conv_id", "part", "text"), key=repr) == [
        (1, 0, "".join(f"<|user|>\n{text}</s>\n" for text in "aab")),
        (1, None, "<|user|>\nz</s>\n"),
        (None, 0, "<||>\n</s>\n"),
    ]
    assert "EvalPython" not in formatted._jdf.queryExecution().executedPlan().toString()
    assert format_conversations(records.limit(0)).count() == 0


def test_splits_long_conversation_into_parts(spark):
    turns = [(1, n, "user", str(n)) for n in range(3000)]
    parts = format_conversations(make_turn_records(spark, turns)).orderBy("part")
    parsed = [
        to_role_text_pairs(part)
        for (part,) in rows(parts.select(ChatTemplate().parse("text")))
    ]
    assert list(map(len, parsed)) == [1024, 1024, 952]
    assert sum(parsed, []) == [turn[2:] for turn in turns]
