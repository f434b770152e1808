"""Chat transcripts from records of different layouts, formatted with a reversible template.

Every known layout is a set of nested field paths with a mapping to canonical turns.  A
record's fingerprint is a hash of the known paths it fills in; the fingerprint selects
the mapping.  Everything here is a column expression.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS = "array<struct<role: string, text: string>>"
OPEN, CLOSE = "<|im_start|>", "<|im_end|>\n"
# A control string of this or another common chat template, after its first character.
CONTROL = r"(\||/?s>|/?INST\]|</?SYS>)"


def _turn(role: str, text: Column) -> Column:
    return F.struct(F.lit(role).alias("role"), text.cast("string").alias("text"))


def _spoken(turns: Column, role: str, text: str) -> Column:
    return F.transform(turns, lambda t: F.struct(
        t[role].cast("string").alias("role"), t[text].cast("string").alias("text")))


def _named(turns: Column) -> Column:
    """Speaker names of some layouts as roles."""
    names = {"human": "user", "gpt": "assistant", "bot": "assistant"}

    def role(t: Column) -> Column:
        named = t["role"]
        for other, own in names.items():
            named = F.when(t["role"] == other, own).otherwise(named)
        return F.struct(named.alias("role"), t["text"].alias("text"))

    return F.transform(turns, role)


@dataclass(frozen=True)
class Layout:
    """Field paths a record of this layout fills in, and its mapping to turns."""

    paths: tuple[str, ...]
    turns: Callable[[], Column]


LAYOUTS = (
    Layout(("turns[].role", "turns[].text"), lambda: _spoken(F.col("turns"), "role", "text")),
    Layout(("messages[].content", "messages[].role"), lambda: _spoken(F.col("messages"), "role", "content")),
    Layout(("conversations[].from", "conversations[].value"),
           lambda: _named(_spoken(F.col("conversations"), "from", "value"))),
    Layout(("prompt", "response"),
           lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("response")))),
    Layout(("completion", "prompt"),
           lambda: F.array(_turn("user", F.col("prompt")), _turn("assistant", F.col("completion")))),
    Layout(("instruction", "output"),
           lambda: F.array(_turn("user", F.col("instruction")), _turn("assistant", F.col("output")))),
    Layout(("input", "instruction", "output"),
           lambda: F.array(_turn("user", F.concat_ws("\n\n", "instruction", "input")), _turn("assistant", F.col("output")))),
)


def field_paths(kind: DataType, prefix: str = "") -> list[str]:
    """Nested field paths of a schema, ``[]`` marking array elements."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{prefix}[]")
    if isinstance(kind, StructType):
        return [p for f in kind for p in field_paths(f.dataType, f"{prefix}.{f.name}" if prefix else f.name)]
    return [prefix]


def canonical_turns(records: DataFrame, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The canonical turns of each record, by the layout whose fingerprint it has.

    One table may mix layouts; a record fills in the fields of its own and leaves the
    others null.  Fields no layout names are ignored.  A record that fits no layout gives
    null turns.
    """
    there = set(field_paths(records.schema))
    known = sorted({p for x in layouts for p in x.paths} & there)
    filled = F.concat_ws("\n", *[F.when(F.col(p.split("[")[0].split(".")[0]).isNotNull(), F.lit(p)) for p in known])
    fingerprint, turns = F.xxhash64(filled), F.lit(None).cast(TURNS)
    for layout in layouts:
        if set(layout.paths) <= there:
            own = F.xxhash64(F.lit("\n".join(sorted(layout.paths))))
            turns = F.when(fingerprint == own, layout.turns().cast(TURNS)).otherwise(turns)
    return turns


def gather_turns(rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 text_col: str = "text") -> DataFrame:
    """One record (conv id, turns) per conversation from a table with one row per turn.

    Turns are in turn order, null turns first; equal turn numbers are ordered by role and
    text, so repeated rows stay and reruns agree.  Rows with a null conversation id form
    one conversation.  A conversation is one training example and becomes one row.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    return rows.groupBy(F.col(conv_col)).agg(F.array_sort(F.collect_list(turn)).alias("turns"))


def escape(text: Column) -> Column:
    """Text in which no control string is left: each gets one more backslash after its first character."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1$2\\$3")


def unescape(text: Column) -> Column:
    """The text that :func:`escape` was given."""
    return F.regexp_replace(text, r"([<\[])(\\*)\\" + CONTROL, "$1$2$3")


def format_chat(turns: Column) -> Column:
    """Struct (formatted, loss_mask) of canonical turns.

    A turn is written ``<|im_start|>role``, a line break, the escaped text and
    ``<|im_end|>``.  ``loss_mask`` has one entry per turn: the characters to skip from the
    turn's start, and the characters after them that a model is trained to produce, which
    are the assistant's text.  Null roles and texts count as empty; line breaks in a role
    become spaces.  Null turns give an empty text and mask.
    """
    role = lambda t: escape(F.translate(F.coalesce(t["role"], F.lit("")), "\n", " "))
    parts = F.transform(F.coalesce(turns, F.array().cast(TURNS)), lambda t: F.struct(
        F.concat(F.lit(OPEN), role(t), F.lit("\n")).alias("head"),
        escape(F.coalesce(t["text"], F.lit(""))).alias("body"),
        F.coalesce(t["role"] == "assistant", F.lit(False)).alias("trained")))
    text = F.array_join(F.transform(parts, lambda p: F.concat(p["head"], p["body"], F.lit(CLOSE))), "")
    mask = F.transform(parts, lambda p: F.struct(
        F.length(p["head"]).alias("skip"), F.when(p["trained"], F.length(p["body"])).otherwise(0).alias("train")))
    return F.struct(text.alias("formatted"), mask.alias("loss_mask"))


def _pieces(formatted: Column) -> Column:
    """The written turns without their closing marks."""
    pieces = F.split(formatted, r"<\|im_end\|>\n")
    return F.slice(pieces, 1, F.size(pieces) - 1)


def read_turns(formatted: Column) -> Column:
    """The canonical turns of a formatted chat."""
    return F.transform(_pieces(formatted), lambda p: F.struct(
        unescape(F.substr(F.substring_index(p, "\n", 1), F.lit(len(OPEN) + 1))).alias("role"),
        unescape(F.substr(p, F.instr(p, "\n") + 1)).alias("text")))


def read_loss_text(formatted: Column, loss_mask: Column) -> Column:
    """All text under the loss mask, unescaped, nothing between the parts."""
    return F.array_join(F.zip_with(_pieces(formatted), loss_mask, lambda p, m: unescape(
        F.substr(p, m["skip"] + 1, m["train"]))), "")
