"""Format conversations as training text with a loss mask, using only built-in Spark functions.

A template defines the markers, the roles included in the loss, and a finite-state machine that validates role order.
Long conversations are split into parts. The state machine runs over each part from every possible start state, so the
results can be composed without collecting the whole conversation. The text is shuffled only once.
"""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cityshade.functions.binding import bind

# An optional system turn, followed by alternating user and assistant turns.
ROLE_TRANSITIONS = {
    "start": {"system": "instructed", "user": "asked"},
    "instructed": {"user": "asked"},
    "asked": {"assistant": "answered"},
    "answered": {"user": "asked"},
}

TURNS_PER_PART = 10_000


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders each turn as `opening`, role, `separator`, text, `closing` and `gap`.

    Within roles and text, `escape` is doubled and is inserted after the first character of each marker, so content
    cannot inject another turn. `transitions` maps a state and a role to the next state.
    """

    opening: str = "<turn>"
    separator: str = "<says>"
    closing: str = "</turn>"
    gap: str = "\n"
    escape: str = "\\"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_closing: bool = False
    transitions: Mapping[str, Mapping[str, str]] = field(
        default_factory=lambda: ROLE_TRANSITIONS
    )
    start: str = "start"
    accepting: tuple[str, ...] = ("answered",)

    def __post_init__(self):
        if len(self.escape) != 1 or any(
            len(marker) < 2 or self.escape in marker for marker in self.markers
        ):
            raise ValueError(
                "The escape must be one character, and each marker two or more others."
            )
        for left, right in product(self.markers, repeat=2):
            overlaps = any(
                right.startswith(left[offset:]) for offset in range(1, len(left))
            )
            if (
                overlaps
                or left in self.gap
                or (left in right and left != right)
                or self.markers.count(left) > 1
            ):
                raise ValueError(
                    f"The markers {left!r} and {right!r} could be mistaken for each other or the gap."
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The opening, separator and closing markers."""
        return self.opening, self.separator, self.closing

    def escaped(self, text: Column) -> Column:
        """Escape all markers and escape characters in `text`."""
        text = F.replace(text, F.lit(self.escape), F.lit(2 * self.escape))
        for marker in self.markers:
            text = F.replace(
                text, F.lit(marker), F.lit(marker[0] + self.escape + marker[1:])
            )
        return text

    def unescaped(self, text: Column) -> Column:
        """Reverse the escaping applied by `escaped`."""
        return F.regexp_replace(text, f"(?s){re.escape(self.escape)}(.)", "$1")


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int | None = TURNS_PER_PART,
) -> DataFrame:
    """Format rows of `conv_id`, `turn`, `role` and `text`, returning one row per conversation `part`.

    Each part spans `turns_per_part` turn numbers, or the whole conversation if None. Its `segments` hold `text` and
    `loss` fields and concatenate to `formatted`. Two columns describe the whole conversation: `first_violation` is
    the zero-based position of the first turn the state machine rejects, and `is_valid` is true if there is no
    violation and the final state is accepting. Invalid conversations are still formatted; the caller may filter them.

    Turns and parts are ordered by number, nulls last, with ties broken by role and text. Null roles and texts become
    empty strings. Duplicate rows are kept, rows with a null id form one conversation, and other columns are ignored.
    Empty input produces empty output.
    """
    role, text = (F.coalesce(name, F.lit("")).alias(name) for name in ("role", "text"))
    sort_keys = F.isnull("turn").alias("is_unnumbered"), "turn"
    part = (
        F.floor(F.col("turn") / turns_per_part)
        if turns_per_part
        else F.lit(0).cast("bigint")
    )
    turn_rows = turns.select(
        "conv_id", part.alias("part"), F.struct(*sort_keys, role, text).alias("row")
    )
    verdicts = _validate_conversations(
        turns.select(
            "conv_id", part.alias("part"), F.struct(*sort_keys, role).alias("row")
        ),
        template,
    )
    # Map-side aggregation would not reduce the data size, so repartition before grouping.
    combined = turn_rows.unionByName(verdicts, allowMissingColumns=True).repartition(
        "conv_id", "part"
    )
    parts = combined.groupBy("conv_id", "part").agg(
        _collect_sorted("row").alias("turns"), F.max("verdict").alias("verdict")
    )
    return parts.withColumn(
        "segments",
        F.flatten(F.transform("turns", lambda turn: _build_segments(turn, template))),
    ).select(
        "conv_id",
        "part",
        "segments",
        F.array_join("segments.text", "").alias("formatted"),
        "verdict.*",
    )


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(raw_turn: Column) -> Column:
        body = F.substring_index(raw_turn, template.closing, 1)
        role, text = (
            template.unescaped(F.substring_index(body, template.separator, side))
            for side in (1, -1)
        )
        return F.struct(role.alias("role"), text.alias("text"))

    raw_turns = F.split(formatted, re.escape(template.opening))
    return bind(
        raw_turns, lambda arr: F.transform(F.slice(arr, 2, F.size(arr)), parse_turn)
    )


def extract_loss_text(
    segments: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Concatenate and unescape the segments that contribute to the loss."""
    return template.unescaped(
        F.array_join(F.filter(segments, lambda segment: segment["loss"])["text"], "")
    )


def _validate_conversations(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Validate role order and return the conversation-level `verdict` for each part."""
    target_states = (
        state
        for next_states in template.transitions.values()
        for state in next_states.values()
    )
    states = F.lit(sorted({template.start, *target_states}))
    runs = F.transform(
        states, lambda state: _run_state_machine(F.col("turns.role"), state, template)
    )
    parts = turns.groupBy("conv_id", "part").agg(_collect_sorted("row").alias("turns"))
    summaries = parts.select(
        "conv_id",
        F.struct(F.isnull("part"), "part", runs.alias("runs")).alias("summary"),
    )

    def apply_part(acc: Column, summary: Column) -> Column:
        part_result = F.get(
            summary["runs"], F.array_position(states, acc["state"]).cast("int") - 1
        )
        return _state_struct(
            part_result["state"],
            acc["allowed"] + F.coalesce(part_result["allowed"], F.lit(0)),
        )

    results = summaries.groupBy("conv_id").agg(
        _collect_sorted("summary").alias("parts")
    )
    results = results.withColumn(
        "end",
        F.aggregate(
            "parts", _state_struct(F.lit(template.start), F.lit(0)), apply_part
        ),
    )
    verdict = F.struct(
        F.coalesce(F.col("end.state").isin(*template.accepting), F.lit(False)).alias(
            "is_valid"
        ),
        F.when(F.isnull("end.state"), F.col("end.allowed")).alias("first_violation"),
    )
    return results.select(
        "conv_id", F.explode("parts.part").alias("part"), verdict.alias("verdict")
    )


def _run_state_machine(
    roles: Column, start_state: Column, template: ChatTemplate
) -> Column:
    def to_map_column(mapping: Mapping) -> Column:
        args = [
            to_map_column(item) if isinstance(item, Mapping) else F.lit(item)
            for pair in mapping.items()
            for item in pair
        ]
        return F.create_map(*args)

    def apply_transition(acc: Column, role: Column) -> Column:
        next_state = F.try_element_at(
            F.try_element_at(to_map_column(template.transitions), acc["state"]), role
        )
        return _state_struct(
            next_state, acc["allowed"] + next_state.isNotNull().cast("int")
        )

    return F.aggregate(roles, _state_struct(start_state, F.lit(0)), apply_transition)


def _state_struct(state: Column, n_allowed: Column) -> Column:
    """Build a struct of the current state (null after a violation) and the number of turns accepted so far."""
    return F.struct(state, n_allowed).cast("struct<state: string, allowed: bigint>")


def _collect_sorted(col_name: str) -> Column:
    return F.sort_array(F.collect_list(col_name))


def _build_segments(turn: Column, template: ChatTemplate) -> Column:
    in_loss = turn["role"].isin(*template.learned_roles)
    segments = [
        (
            F.concat(
                F.lit(template.opening),
                template.escaped(turn["role"]),
                F.lit(template.separator),
            ),
            F.lit(False),
        ),
        (template.escaped(turn["text"]), in_loss),
        (F.lit(template.closing), in_loss & F.lit(template.learn_closing)),
        (F.lit(template.gap), F.lit(False)),
    ]
    return F.array(
        *(F.struct(text.alias("text"), loss.alias("loss")) for text, loss in segments)
    )
