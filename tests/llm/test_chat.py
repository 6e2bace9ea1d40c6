from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ringtrace.llm.chat import ChatTemplate, format_conversations, parse_conversation
from ringtrace.llm.queries import conversation_digests
from ringtrace.runtime.session import create_small_dataframe
from tests.llm.corpus import generate_text, uses_python_udf, add_conflicting_columns
from tests.support import records, rows

# All conversation turns in this module are synthetic.
TURN_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = ["user", "assistant", "assistant", "system", "tool", None, "[/TURN] +%\n😀"]
FRAGMENTS = [
    *ChatTemplate().controls,
    "[",
    "<",
    "\\",
    "/s>",
    "INST]",
    "\n",
    " ",
    "$0",
    "😀",
    "\ufeff",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def compute_expected_digests(turns: list[tuple]) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(conv_turns),
            sha256(transcript),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


def test_adversarial_and_edge_case_turns_round_trip(spark):
    rng = random.Random(9)
    turns = [
        (
            rng.choice([None, *range(150)]),
            rng.choice([None, *range(6)]),
            rng.choice(ROLES),
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) or None,
        )
        for _ in range(1500)
    ]
    turns += [
        *turns[:20],
        (200, 0, "assistant", generate_text("long", 30_000) + "<" + "\\" * 20_000),
    ]
    turns += [(201, turn, ROLES[turn % 2], f"é{turn}") for turn in range(3000)]
    turns_df = add_conflicting_columns(
        create_small_dataframe(spark, turns, TURN_SCHEMA)
    )
    digests_df = conversation_digests(turns_df.repartition(3))
    assert {row[0]: row[1:5] for row in rows(digests_df)} == compute_expected_digests(
        turns
    )
    assert not uses_python_udf(digests_df)


def test_only_conflicting_content_is_escaped(spark):
    messages = [("user", r"a\b [x]"), ("assistant", "</s>[INST]"), ("tool", r"<\/s>")]
    turns_df = create_small_dataframe(
        spark, [(1, i, *message) for i, message in enumerate(messages)], TURN_SCHEMA
    )
    (actual,) = records(format_conversations(turns_df))
    answer = r"<\/s>[\INST]"
    expected = (
        rf"<s>[INST]a\b [x][/INST][ANSWER]{answer}</s>"
        + "[TURN]tool\n"
        + r"<\\/s>[/TURN]"
    )
    assert (actual["formatted"], actual["n_escaped"]) == (expected, 2)
    assert [expected[span["start"] : span["end"]] for span in actual["loss_mask"]] == [
        answer
    ]


def test_parser_returns_null_for_malformed_input(spark):
    malformed = [
        None,
        "",
        "x<s>",
        "<s>[INST]a",
        "<s>[INST]a</s>",
        "<s>[INST]a[/INST]b",
        "<s></s></s>",
    ]
    parsed_df = create_small_dataframe(spark, zip(malformed), "text string").select(
        parse_conversation(F.col("text"))
    )
    assert rows(parsed_df) == [(None,)] * len(malformed)


def test_formats_with_custom_template(spark):
    roles = tuple((role, f"<|{role}|>", "<|end|>") for role in ("user", "assistant"))
    turns_df = create_small_dataframe(
        spark, [(1, 0, "assistant", "<|end|></s>")], TURN_SCHEMA
    )
    formatted_df = format_conversations(
        turns_df, ChatTemplate("<|begin|>", roles, ("<|other|>", "<|end|>"))
    )
    assert (
        formatted_df.first().formatted == r"<|begin|><|assistant|><\|end|></s><|end|>"
    )


def test_ambiguous_template_raises_instead_of_corrupting_text(spark):
    template = ChatTemplate(roles=(("assistant", "[A]", "##"),))
    turns_df = create_small_dataframe(spark, [(1, 0, "assistant", "#")], TURN_SCHEMA)
    with pytest.raises(PySparkException, match="control strings overlap"):
        format_conversations(turns_df, template).collect()


def test_empty_input_returns_no_conversations(spark):
    assert (
        rows(conversation_digests(create_small_dataframe(spark, [], TURN_SCHEMA))) == []
    )


def test_conversation_digests_match_reference_on_sample_data(spark, sample_tables):
    turns_df = spark.read.parquet(f"{sample_tables}/conversations.parquet")
    actual = {row[0]: row[1:5] for row in rows(conversation_digests(turns_df))}
    assert actual == compute_expected_digests(rows(turns_df))
