"""Format conversations as training text with a loss mask, using a declarative chat template.

The input has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Turns are ordered by
number, nulls last, with ties broken by role and text. A null role or text is treated as empty, duplicate rows
are kept, texts are never truncated, and rows with a null ``conv_id`` form one conversation. Empty input
produces empty output. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    flatten,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from largada.llm.expressions import or_empty

ESCAPE = "\\"
MAX_TURN_INDEX = 2**63 - 1
TURNS_PER_BLOCK = 1024


@dataclass(frozen=True)
class TurnStateMachine:
    """A finite-state machine mapping each state and allowed role to the next state. It starts in the first state."""

    moves: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: {
            "start": {"system": "briefed", "user": "asked"},
            "briefed": {"user": "asked"},
            "asked": {"assistant": "answered"},
            "answered": {"user": "asked", "tool": "informed"},
            "informed": {"tool": "informed", "assistant": "answered"},
        }
    )
    final_states: tuple[str, ...] = ("answered",)

    def number(self, state: str) -> int:
        """Return the state's 1-based index. State 0 is the absorbing error state, entered on a disallowed role."""
        return list(self.moves).index(state) + 1

    def step(self, state: Column, role: Column) -> Column:
        next_state = lit(0)
        for source, transitions in self.moves.items():
            for allowed_role, target in transitions.items():
                matches = (state == self.number(source)) & (role == allowed_role)
                next_state = when(matches, self.number(target)).otherwise(next_state)
        return next_state


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders a turn as ``turn_start``, role, a newline, text, ``turn_end`` and ``separator``.

    Loss is computed on the text of ``loss_roles``, and also on their end markers if ``loss_on_turn_end`` is set.
    Text is escaped to prevent marker injection: backslashes are doubled, and one is inserted after the first
    character of each control string (the two markers and any ``reserved`` strings).
    """

    turn_start: str = "<|im_start|>"
    turn_end: str = "<|im_end|>"
    separator: str = "\n"
    reserved: tuple[str, ...] = ("<|endoftext|>",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    order: TurnStateMachine = TurnStateMachine()

    def __post_init__(self):
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            if (
                len(control) < 2
                or {ESCAPE, "\n"} & set(control)
                or first_chars & set(control[1:])
            ):
                raise ValueError(
                    f"{control!r} cannot be escaped: it is too short or can overlap a control string"
                )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        control_pattern = "|".join(
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        return regexp_replace(text, rf"\\|{control_pattern}", r"$0\\")

    def segments(self, role: Column, text: Column) -> Column:
        """Render one turn as an array of (``text``, ``loss``) structs."""
        is_loss_role = role.isin(*self.loss_roles)
        header = replace(self.escape(role), lit("\n"), lit(ESCAPE + "\n"))
        parts = [
            (concat(lit(self.turn_start), header, lit("\n")), lit(False)),
            (self.escape(text), is_loss_role),
            (lit(self.turn_end), is_loss_role & lit(self.loss_on_turn_end)),
            (lit(self.separator), lit(False)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in parts)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation back into an array of (``role``, ``text``) structs."""
        turn_pattern = rf"(?s)\A((?:\\.|[^\\\n])*+)\n(.*){re.escape(self.turn_end + self.separator)}\z"

        def parse_turn(turn: Column) -> Column:
            role, text = (
                unescape(regexp_extract(turn, turn_pattern, group)) for group in (1, 2)
            )
            return struct(role.alias("role"), text.alias("text"))

        return transform(
            F.filter(
                split(formatted, re.escape(self.turn_start)), lambda turn: turn != ""
            ),
            parse_turn,
        )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Return ``conv_id``, ``turn`` and ``segments`` per turn. With no aggregation, conversations can be any length."""
    return _normalize_turns(turns).select(
        "conv_id", "turn", template.segments(col("role"), col("text")).alias("segments")
    )


def check_turn_order(
    turns: DataFrame,
    state_machine: TurnStateMachine = TurnStateMachine(),
    turns_per_block: int = TURNS_PER_BLOCK,
) -> DataFrame:
    """Check per ``conv_id`` that all transitions are allowed (``valid``) and also end in a final state (``complete``).

    Each block of turns is evaluated from every start state, so only the end states are collected per conversation.
    """
    roles = sort_array(collect_list(struct("place", "role")))["role"]
    states = sequence(lit(0), lit(len(state_machine.moves)))
    end_states = transform(
        states, lambda state: aggregate("roles", state, state_machine.step)
    )
    blocks = (
        _normalize_turns(turns)
        .groupBy("conv_id", expr(f"place div {turns_per_block} AS block"))
        .agg(roles.alias("roles"))
        .select("conv_id", struct("block", end_states.alias("outcomes")).alias("run"))
    )
    last_state = aggregate(
        sort_array(collect_list("run")),
        lit(1),
        lambda state, run: run["outcomes"][state],
    )
    is_final = col("last").isin(*map(state_machine.number, state_machine.final_states))
    conversation_states = blocks.groupBy("conv_id").agg(last_state.alias("last"))
    return conversation_states.select(
        "conv_id", (col("last") > 0).alias("valid"), is_final.alias("complete")
    )


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Build one training example per ``conv_id``: ``segments``, their joined ``text``, ``valid`` and ``complete``.

    Conversations with an invalid turn order are flagged, not dropped. Each example must fit in a single row;
    for longer conversations, use ``format_turns`` and ``check_turn_order``.
    """
    sorted_turns = sort_array(collect_list(struct("place", "role", "text")))
    segments = flatten(
        transform(
            sorted_turns, lambda turn: template.segments(turn["role"], turn["text"])
        )
    )
    # A struct join key matches null ids and, unlike a null-safe comparison, lets the join reuse the texts' shuffle.
    join_key = struct("conv_id").alias("key")
    examples = _normalize_turns(turns).groupBy(join_key).agg(segments.alias("segments"))
    order_checks = check_turn_order(turns, template.order).select(join_key, "*")
    return examples.join(order_checks.hint("shuffle_hash"), "key").select(
        "conv_id",
        "segments",
        concat_ws("", "segments.text").alias("text"),
        "valid",
        "complete",
    )


def _normalize_turns(turns: DataFrame) -> DataFrame:
    return turns.select(
        "conv_id",
        "turn",
        coalesce(col("turn").cast("long"), lit(MAX_TURN_INDEX)).alias("place"),
        or_empty(col("role").cast("string")).alias("role"),
        or_empty(col("text").cast("string")).alias("text"),
    )
