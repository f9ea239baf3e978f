"""Format conversations for training with a finite-state machine over roles.

The machine begins in `START`, and each turn transitions to the state named after the turn's role. A template defines
the allowed transitions, the final states, and the text segments that a transition emits.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    expr,
    lag,
    lead,
    lit,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from quadmill.plans.joins import (
    null_safe_join,
    prefilter,
    salted_join,
    union_all,
    filtered_anti_join,
)
from quadmill.plans.python_tasks import map_rows
from quadmill.plans.sizing import is_broadcastable
from quadmill.plans.staging import stage

START = "<start>"
ESCAPE = "\\"
# Blocks of this many turn numbers are validated in parallel, so that a very long conversation does not skew one task.
TURNS_PER_BLOCK = 4096

_TRANSITION_KEY = ["conv_id", "turn", "role"]
_TRANSITIONS = {
    START: ("system", "user"),
    "system": ("user",),
    "user": ("assistant",),
    "assistant": ("user", "tool"),
    "tool": ("assistant", "tool"),
}


@dataclass(frozen=True)
class ChatTemplate:
    """A template that renders each turn as ``turn_start``, role, ``role_end``, text, ``turn_end``.

    ``controls`` are the control strings that identify those delimiters. Inside a role or text, each is escaped with a
    backslash after its first character, and backslashes are doubled. This prevents delimiter injection, and `unescape`
    restores the original text.
    """

    turn_start: str = "### "
    role_end: str = ":\n"
    turn_end: str = "</turn>\n"
    controls: tuple[str, ...] = ("###", "</turn>")
    transitions: Mapping[str, tuple[str, ...]] = field(
        default_factory=_TRANSITIONS.copy
    )
    final_states: tuple[str, ...] = ("assistant",)
    loss_roles: tuple[str, ...] = ("assistant",)
    loss_on_turn_end: bool = False
    loss_when_out_of_order: bool = True

    def __post_init__(self) -> None:
        if any(
            len(marker) < 2 or ESCAPE in marker
            for marker in (*self.controls, self.role_end)
        ):
            raise ValueError(
                "control strings and role_end need two characters or more, and no backslash"
            )
        if not all(
            any(control in marker for control in self.controls)
            for marker in (self.turn_start, self.turn_end)
        ):
            raise ValueError("turn_start and turn_end must each hold a control string")

    def escape(self, text: Column, *extra_markers: str) -> Column:
        marker_pattern = "|".join(
            f"{re.escape(marker[0])}(?={re.escape(marker[1:])})"
            for marker in (*self.controls, *extra_markers)
        )
        return regexp_replace(text, rf"\\|{marker_pattern}", r"$0\\")

    def segments(self, role: Column, text: Column, is_allowed: Column) -> Column:
        """Return the segments emitted by the transition to state ``role``, each with its loss flag."""
        has_loss = role.isin(*self.loss_roles) & (
            is_allowed | lit(self.loss_when_out_of_order)
        )
        header = concat(
            lit(self.turn_start), self.escape(role, self.role_end), lit(self.role_end)
        )
        emitted = [
            (header, lit(False)),
            (self.escape(text), has_loss),
            (lit(self.turn_end), has_loss & lit(self.loss_on_turn_end)),
        ]
        return array(
            *(struct(part.alias("text"), loss.alias("loss")) for part, loss in emitted)
        )

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted string into the ``role`` and ``text`` of each turn."""
        start, separator, end = map(
            re.escape, (self.turn_start, self.role_end, self.turn_end)
        )
        turn_pattern = lit(rf"(?s){start}(.*?){separator}(.*?){end}(?={start}|\z)")
        return zip_with(
            regexp_extract_all(formatted, turn_pattern, 1),
            regexp_extract_all(formatted, turn_pattern, 2),
            lambda role, text: struct(
                unescape(role).alias("role"), unescape(text).alias("text")
            ),
        )


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"(?s)\\(.)", "$1")


def format_turns(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int = TURNS_PER_BLOCK
) -> DataFrame:
    """Validate and format rows of ``conv_id``, ``turn``, ``role`` and ``text``. Other columns are ignored.

    Each row is returned with its key and role, its ``segments`` (``text`` and ``loss``) and a ``problem``: null,
    ``out_of_order`` if the template does not allow the transition, or ``unfinished`` if the conversation ends there in
    a non-final state. No rows are dropped, and duplicate rows count as separate turns.

    A null role or text is treated as empty. Rows are ordered by ``turn`` (nulls first), then role, then segments. Rows
    with the same turn and role get the same ``problem``. Rows with a null ``conv_id`` form a single conversation.

    Validation reads only roles, so very little text is shuffled apart from that of invalid turns.
    """
    turns = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    violations = stage(
        _validate_transitions(turns, template, turns_per_block).where(
            "problem IS NOT NULL"
        )
    )
    if is_broadcastable(violations):
        validated = null_safe_join(
            turns, broadcast(violations), _TRANSITION_KEY, "left"
        )
    else:
        invalid_turns = salted_join(
            prefilter(turns, violations, _TRANSITION_KEY), violations, _TRANSITION_KEY
        )
        validated = union_all(
            [invalid_turns, filtered_anti_join(turns, violations, _TRANSITION_KEY)]
        )
    segments = template.segments(
        col("role"), col("text"), ~col("problem").eqNullSafe("out_of_order")
    )
    return validated.select(*_TRANSITION_KEY, segments.alias("segments"), "problem")


def _validate_transitions(
    turns: DataFrame, template: ChatTemplate, turns_per_block: int
) -> DataFrame:
    """Return the ``problem`` for each distinct conversation, turn and role, or null if it is valid."""
    distinct_turns = (
        turns.groupBy("conv_id", "turn", "role")
        .agg(count("*").alias("times"))
        .withColumn("block", expr(f"turn DIV {turns_per_block}"))
    )
    conversation_window = Window.partitionBy("conv_id").orderBy("block")
    blocks = (
        distinct_turns.groupBy("conv_id", "block")
        .agg(F.max(struct("turn", "role"))["role"].alias("exit"))
        .select(
            "conv_id",
            "block",
            lag("exit", 1, START).over(conversation_window).alias("entry"),
            lead("exit").over(conversation_window).isNull().alias("last_block"),
        )
    )
    transition_map = create_map(
        *(
            part
            for state, roles in template.transitions.items()
            for part in (lit(state), array(*map(lit, roles)))
        )
    )

    def can_transition_from(state: Column) -> Column:
        return array_contains(
            try_element_at(transition_map, state), col("role")
        ).eqNullSafe(True)

    block_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role")
    previous_state = coalesce(lag("role").over(block_window), "entry")
    is_last = col("last_block") & lead("role").over(block_window).isNull()
    is_allowed = can_transition_from(previous_state) & (
        (col("times") == 1) | can_transition_from(col("role"))
    )
    is_unfinished = is_last & ~col("role").isin(*template.final_states)
    problem = when(~is_allowed, "out_of_order").when(is_unfinished, "unfinished")
    return null_safe_join(distinct_turns, blocks, ["conv_id", "block"]).select(
        *_TRANSITION_KEY, problem.alias("problem")
    )


def audit_conversations(formatted: DataFrame, template: ChatTemplate) -> DataFrame:
    """Parse the output of `format_turns` and compute per-conversation digests for comparison with the source.

    ``turns_sha256`` covers the role and text of each parsed turn, each followed by a newline. ``loss_chars`` and
    ``loss_sha256`` cover the unescaped text under the loss mask. ``valid`` is true if no turn has a problem. SHA-256
    cannot be parallelised, so a single task streams each conversation in order, holding one batch of turns in memory
    at a time.
    """
    text = array_join(col("segments.text"), "")
    loss_texts = F.filter("segments", lambda segment: segment["loss"])["text"]
    rows = formatted.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "segments"
    )
    parsed = rows.select(
        "conv_id",
        transform(
            template.parse(text),
            lambda turn: concat_ws("\n", turn["role"], turn["text"], lit("")),
        ),
        array_join(transform(loss_texts, lambda part: unescape(part)), ""),
        F.length(text),
        col("problem").isNull(),
    ).toDF("conv_id", "turns", "learned", "length", "valid")
    schema = (
        f"conv_id {dict(formatted.dtypes)['conv_id']}, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint, valid boolean"
    )
    return map_rows(parsed, _digest_conversations, schema)


def _digest_conversations(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conv_id, conversation_rows in groupby(rows, key=lambda row: row[0]):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = formatted_chars = 0
        all_valid = True
        for _, turns, loss_text, length, valid in conversation_rows:
            turns_hash.update("".join(turns).encode())
            loss_hash.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += length
            all_valid &= valid
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars, all_valid
