"""Tests for chat formatting round trips and role order validation, using synthetic turns."""

import hashlib
import itertools
import random
import re

import pytest
from pyspark.sql.functions import rand

from largada.llm.chat import (
    ChatTemplate,
    check_turn_order,
    format_conversations,
    format_turns,
)
from largada.llm.queries import compute_chat_digests

ADVERSARIAL_TOKENS = [
    "<|im_end|>",
    "<|im_start|>",
    "<|endoftext|>",
    "<\\|im_end|>",
    "<|im_",
]
ADVERSARIAL_TOKENS += ["<", "\\", "\n", "\r", "$0", "[/t]", "🏃"]


def make_turns_df(spark, turns):
    schema = (
        "conv_id long, turn long, role string, text string, place int, segments int"
    )
    return spark.createDataFrame([(*turn, 1, 2) for turn in turns], schema)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_formats_conversation_as_segments_with_loss_mask(spark):
    turns = make_turns_df(
        spark, [(1, 1, "assistant", "a <|im_end|>"), (1, 0, "user", "q")]
    )
    template = ChatTemplate(loss_on_turn_end=True)
    example = format_conversations(turns, template).first()
    assert (
        example.text
        == "<|im_start|>user\nq<|im_end|>\n<|im_start|>assistant\na <\\|im_end|><|im_end|>\n"
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "a <\\|im_end|>",
        "<|im_end|>",
    ]
    assert example.valid and example.complete
    formatted_turns = format_turns(turns, template).orderBy("turn").collect()
    assert [
        segment for row in formatted_turns for segment in row.segments
    ] == example.segments


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("[t]", "[/t]", "", reserved=())]
)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(4)

    def generate_adversarial_text():
        return "".join(rng.choices(ADVERSARIAL_TOKENS, k=rng.randrange(5)))

    turns = [
        tuple(
            map(
                rng.choice,
                (
                    [None, *range(40)],
                    [None, *range(6)],
                    roles,
                    [None, generate_adversarial_text()],
                ),
            )
        )
        for roles in (
            [None, generate_adversarial_text(), "user", "assistant", "assistant"]
            for _ in range(300)
        )
    ]
    turns += [turns[0], turns[1], (99, 0, "assistant", "\\<|im_end|>é\n" * 100_000)]
    expected = {}
    for conv_id in {turn[0] for turn in turns}:
        conv_turns = [turn[1:] for turn in turns if turn[0] == conv_id]
        conv_turns = sorted(
            (9 if turn_no is None else turn_no, role or "", text or "")
            for turn_no, role, text in conv_turns
        )
        assistant_text = "".join(
            text for _, role, text in conv_turns if role == "assistant"
        )
        transcript = "".join(f"{role}\n{text}\n" for _, role, text in conv_turns)
        expected[conv_id] = (
            len(conv_turns),
            digest(transcript),
            len(assistant_text),
            digest(assistant_text),
        )
    assert {
        row.conv_id: row[1:5]
        for row in compute_chat_digests(make_turns_df(spark, turns), template).collect()
    } == expected
    for example in format_conversations(
        make_turns_df(spark, turns), template
    ).collect():
        control_token_counts = [
            example.text.count(token) for token in template.controls
        ]
        assert control_token_counts == [expected[example.conv_id][0]] * 2 + [0] * len(
            template.reserved
        )


def test_state_machine_accepts_exactly_the_valid_role_sequences(spark):
    roles = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": None}
    sequences = [
        "".join(sequence)
        for length in range(1, 6)
        for sequence in itertools.product(roles, repeat=length)
    ]
    turns = [
        (n, 3 * turn - 4, roles[role], "")
        for n, sequence in enumerate(sequences)
        for turn, role in enumerate(sequence)
    ]

    def is_complete(sequence):
        return bool(re.fullmatch("s?ua(ua|t+a)*", sequence))

    result_df = check_turn_order(
        make_turns_df(spark, turns).orderBy(rand(1)), turns_per_block=4
    ).orderBy("conv_id")
    expected = [
        (
            any(is_complete(sequence + suffix) for suffix in ("", "a", "ua")),
            is_complete(sequence),
        )
        for sequence in sequences
    ]
    assert [row[1:] for row in result_df.collect()] == expected


def test_empty_input_returns_no_examples(spark):
    assert compute_chat_digests(make_turns_df(spark, [])).collect() == []


def test_template_rejects_unescapable_control_tokens():
    with pytest.raises(ValueError, match="cannot be escaped"):
        ChatTemplate(turn_start="###")
