"""Conversations as training examples, one per assistant reply. Built-in functions only.

An example is the formatted conversation up to and including one reply, and only that reply is trainable. The
turns are shuffled once. The examples, whose total size grows with the square of a conversation's length, are made
after that shuffle and one at a time, so no task ever holds more of a conversation than its longest example.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallystream.llm.frames import quoted_col, text_or_empty


@dataclass(frozen=True)
class ChatTemplate:
    """A turn is ``turn_start``, the role, ``text_start``, the text and ``turn_end``.

    These markers and the ``reserved`` strings must never come from a role or a text. Escaping therefore puts a
    backslash after their first character, and one more where backslashes already stand there. That is reversible,
    and leaves all other text as it is.
    """

    turn_start: str = "<|role|>"
    text_start: str = "<|text|>"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")

    def __post_init__(self) -> None:
        controls = self.control_strings
        if any(len(control) < 2 or "\\" in control for control in controls):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )
        if any(control[0] in other[1:] for control in controls for other in controls):
            raise ValueError(
                "no character that begins a control string may occur inside one"
            )

    @property
    def control_strings(self) -> tuple[str, ...]:
        """All that is escaped."""
        return (self.turn_start, self.text_start, self.turn_end, *self.reserved)

    def escape(self, text: Column) -> Column:
        """The text without any control string."""
        return F.regexp_replace(text, self._opening(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """The inverse of ``escape``."""
        return F.regexp_replace(text, self._opening(r"\\++") + r"\\", "$1")

    def header(self, role: Column) -> Column:
        """What precedes a turn's text."""
        return F.concat(
            F.lit(self.turn_start), self.escape(role), F.lit(self.text_start)
        )

    def parse(self, formatted: Column) -> Column:
        """The turns of a formatted text, as an array of the original ``role`` and ``text``."""

        def parse_turn(turn: Column) -> Column:
            parts = F.split(
                F.substr(turn, F.lit(len(self.turn_start) + 1)),
                re.escape(self.text_start),
            )
            return F.struct(
                self.unescape(parts[0]).alias("role"),
                self.unescape(parts[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def _opening(self, backslashes: str) -> str:
        """A pattern that captures a control string's first character, where ``backslashes`` and the rest follow."""
        openings = (
            f"{re.escape(each[0])}(?={backslashes}{re.escape(each[1:])})"
            for each in self.control_strings
        )
        return f"({'|'.join(openings)})"


def build_prefix_examples(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
    order: str = "turn",
    role: str = "role",
    text: str = "text",
    trained_role: str = "assistant",
    train_on_turn_end: bool = False,
    keep_unanswered: bool = False,
) -> DataFrame:
    """One row per reply: ``key``, ``n_turns``, the example's ``text``, its loss span and ``is_complete``.

    The span runs from ``loss_start`` up to ``loss_end``, in code points from 0. It covers the reply's escaped text,
    and with ``train_on_turn_end`` the end marker too. ``is_complete`` marks an example that holds every turn. With
    ``keep_unanswered``, a conversation that doesn't end in a reply gets such an example too, with an empty span.

    Turns are ordered by ``order`` with nulls last, then by role and text. A repeated row is a turn of its own. A
    null role or text is empty, null keys form one conversation, and nothing is shortened. No rows in, no rows out.
    """
    turn = F.struct(
        quoted_col(order).isNull().alias("unnumbered"),
        quoted_col(order).alias("number"),
        text_or_empty(role).alias("role"),
        text_or_empty(text).alias("text"),
    )
    conversations = turns.groupBy(quoted_col(key).alias("id")).agg(
        F.sort_array(F.collect_list(turn)).alias("turns")
    )

    def render(one: Column) -> Column:
        return F.concat(
            template.header(one["role"]),
            template.escape(one["text"]),
            F.lit(template.turn_end),
        )

    def ends_example(count: Column) -> Column:
        is_reply = F.element_at("roles", count) == trained_role
        return is_reply | (count == F.size("roles")) if keep_unanswered else is_reply

    rendered = conversations.withColumns(
        {"roles": F.col("turns.role"), "parts": F.transform("turns", render)}
    )
    planned = rendered.withColumn(
        "ends", F.filter(F.sequence(F.lit(1), F.size("roles")), ends_example)
    )
    cuts = planned.select("id", "roles", "parts", F.explode("ends").alias("n_turns"))

    last_role, last_part = (
        F.element_at(name, F.col("n_turns")) for name in ("roles", "parts")
    )
    reply_chars = F.length(last_part) - F.length(template.header(last_role))
    examples = cuts.select(
        "id",
        "n_turns",
        F.array_join(F.slice("parts", 1, F.col("n_turns")), "").alias("text"),
        F.when(last_role == trained_role, reply_chars)
        .otherwise(0)
        .alias("reply_chars"),
        (F.col("n_turns") == F.size("parts")).alias("is_complete"),
    )
    loss_start = F.length("text") - F.col("reply_chars")
    loss_end = F.length("text") - (0 if train_on_turn_end else len(template.turn_end))
    return examples.select(
        F.col("id").alias(key),
        "n_turns",
        "text",
        loss_start.alias("loss_start"),
        F.greatest(loss_start, loss_end).alias("loss_end"),
        "is_complete",
    )


def audit_examples(
    examples: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    *,
    key: str = "conv_id",
) -> DataFrame:
    """Read examples back, to show per conversation that no turn was lost and that only replies are trainable.

    ``n_turns`` and ``turns_sha256`` (role, line feed, text and line feed per turn) come from parsing the complete
    example, and are null without one. ``loss_chars`` and ``loss_sha256`` cover the unescaped loss spans in order.
    ``formatted_chars`` is the length of all examples together.
    """
    span = F.substr(
        "text", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")
    )
    pieces = examples.select(
        quoted_col(key).alias("id"),
        F.struct("n_turns", template.unescape(span).alias("text")).alias("reply"),
        F.when(F.col("is_complete"), F.col("text")).alias("complete"),
        F.length("text").alias("chars"),
    )
    read = pieces.groupBy("id").agg(
        template.parse(F.max("complete")).alias("turns"),
        F.array_join(F.sort_array(F.collect_list("reply"))["text"], "").alias("loss"),
        F.sum("chars").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return read.select(
        F.col("id").alias(key),
        F.array_size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
