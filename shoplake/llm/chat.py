"""Format conversations as training text with loss flags, with built-in functions only.

A template declares the marks around a turn, the order in which roles may follow each
other and the roles whose text is learned. Every control mark starts with ``<|``; texts
are escaped so that they never hold it, and can be restored exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """Marks around roles and texts, learned roles, and the states of the turn-order machine."""

    role_mark: str = "<|turn|>"
    text_mark: str = "<|says|>"
    end_mark: str = "<|end|>"
    learned_roles: tuple[str, ...] = ("assistant",)
    # From each state, the roles that may speak next; a role is the state after its turn.
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"),
        "system": ("user",),
        "user": ("assistant",),
        "assistant": ("user",),
    })

    def __post_init__(self):
        if not all(m.startswith("<|") for m in (self.role_mark, self.text_mark, self.end_mark)):
            raise ValueError("control marks must start with <|")


def escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def restored(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def format_conversations(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` text, its ``segments`` and ``valid_order``.

    ``segments`` cut the formatted text into pieces (``text``, ``learned``) whose
    concatenation is the whole; only texts of learned roles have the flag set.
    ``valid_order`` tells whether the roles follow the template's machine from its start.
    Rows are ordered by turn, NULL turns first, ties by role and text; repeated rows stay
    repeated turns. NULL roles and texts count as empty. Other columns are ignored.
    """
    role, text = F.coalesce(F.col("role"), F.lit("")), F.coalesce(F.col("text"), F.lit(""))
    talks = (turns.select("conv_id", F.struct(F.col("turn"), role.alias("role"), text.alias("text")).alias("_turn"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns")))

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(template.role_mark), escaped(turn["role"]), F.lit(template.text_mark))
        piece = lambda text, learned: F.struct(text.alias("text"), learned.alias("learned"))
        return F.array(piece(head, F.lit(False)),
                       piece(escaped(turn["text"]), turn["role"].isin(*template.learned_roles)),
                       piece(F.lit(template.end_mark), F.lit(False)))

    moves = F.create_map(*[x for state, roles in template.follows.items()
                           for x in (F.lit(state), F.array(*map(F.lit, roles)))])

    def step(state: Column, turn: Column) -> Column:
        # No role may follow a state that the machine does not list, "invalid" among them.
        allowed = F.coalesce(F.array_contains(F.try_element_at(moves, state), turn["role"]), F.lit(False))
        return F.when(allowed, turn["role"]).otherwise(F.lit("invalid"))

    return (talks.select("conv_id",
                         F.flatten(F.transform("_turns", segments)).alias("segments"),
                         (F.aggregate("_turns", F.lit("start"), step) != "invalid").alias("valid_order"))
            .select("conv_id", F.array_join(F.col("segments.text"), "").alias("formatted"), "segments", "valid_order"))


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns (``role``, ``text``) held in a formatted text, restored."""
    literal = lambda mark: "\\Q" + mark + "\\E"
    parts = F.split(formatted, literal(template.end_mark))
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)

    def turn(part: Column) -> Column:
        body = F.substr(part, F.lit(len(template.role_mark) + 1))
        cut = F.locate(template.text_mark, body)
        return F.struct(restored(F.substr(body, F.lit(1), cut - 1)).alias("role"),
                        restored(F.substr(body, cut + len(template.text_mark))).alias("text"))

    return F.transform(turns, turn)


def learned_text(segments: Column) -> Column:
    """All text under the loss flag, restored."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["learned"]), lambda s: restored(s["text"])), "")
