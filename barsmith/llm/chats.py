"""Conversations as training text with a loss mask, and back.

A template says which role may follow which, and whose texts are learned. It turns a
conversation into segments, each with a flag for the loss; joined, they are the text
to train on. Texts can't imitate a marker, as ``<|`` in them is written ``<\\|``.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ends a turn. A turn starts with its role, URL-encoded and so without a slash.
END_TURN = "<|/turn|>\n"


@dataclass(frozen=True)
class ChatTemplate:
    """A finite-state machine over roles: (state, role) leads to the next state."""

    moves: dict[tuple[str, str], str] = field(
        default_factory=lambda: {
            ("start", "system"): "briefed",
            ("start", "user"): "asked",
            ("briefed", "user"): "asked",
            ("asked", "assistant"): "answered",
            ("answered", "user"): "asked",
        }
    )
    start: str = "start"
    #: States in which a conversation may end.
    final: tuple[str, ...] = ("answered",)
    learned: tuple[str, ...] = ("assistant",)


def escape(text: Column) -> Column:
    """Add a backslash between every ``<`` and ``|`` that have nothing but backslashes between them."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Take out what ``escape`` added."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _broken_at(turns: Column, template: ChatTemplate) -> Column:
    """Place of the first turn that the machine has no move for, or the number of turns
    if it stops in a state that isn't final; null for a conversation in order."""
    moves = F.create_map(*[F.lit(part) for (state, role), to in template.moves.items() for part in (f"{state}\n{role}", to)])
    start = F.struct(F.lit(template.start).alias("state"), F.lit(0).alias("done"))

    def move(at: Column, turn: Column) -> Column:
        to = F.try_element_at(moves, F.concat_ws("\n", at["state"], turn["role"]))
        return F.struct(to.alias("state"), (at["done"] + to.isNotNull().cast("int")).alias("done"))

    def result(at: Column) -> Column:
        return F.when(~F.coalesce(at["state"].isin(*template.final), F.lit(False)), at["done"])

    return F.aggregate(turns, start, move, result)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per conversation: ``conv_id``, ``segments`` of text with their ``loss``, ``broken_at``.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; a null role or text is empty.
    Turns are ordered by ``turn``, null first, then role and text; repeated rows are
    turns of their own. A row without ``conv_id`` is a conversation of one turn. Turns
    out of order are formatted too: ``broken_at`` says where the order breaks, from 0,
    so a caller can leave such conversations out. An empty table gives no rows. A
    conversation is one row of the result, so it has to fit into one.
    """
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    one = F.struct("turn", text("role"), text("text"))
    whole = turns.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list(one)).alias("turns"))
    chats = whole.union(turns.where("conv_id is null").select("conv_id", F.array(one)))

    def segments(turn: Column) -> Column:
        parts = [(F.concat(F.lit("<|"), F.url_encode(turn["role"]), F.lit("|>")), F.lit(False)), (escape(turn["text"]), turn["role"].isin(*template.learned)), (F.lit(END_TURN), F.lit(False))]
        return F.array(*[F.struct(part.alias("text"), loss.alias("loss")) for part, loss in parts])

    return chats.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), _broken_at(F.col("turns"), template).alias("broken_at"))


def read_turns(formatted: Column) -> Column:
    """The turns, as structs of ``role`` and ``text``, that a formatted conversation was made from."""

    def read(turn: Column) -> Column:
        inside = F.substring(turn, 3, 2**31 - 1)
        role = F.substring_index(inside, "|>", 1)
        text = F.substring(inside, F.length(role) + 3, F.length(inside))
        return F.struct(F.url_decode(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|/turn\|>\n")
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), read)


def learned_texts(segments: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda one: one["loss"]), lambda one: unescape(one["text"]))


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What can be read back from formatted conversations, as counts and digests.

    ``turns_sha256`` covers role, line feed, text and line feed of each turn,
    ``loss_sha256`` the texts under the loss mask with nothing between them."""
    formatted = format_chats(turns, template).select("*", F.array_join("segments.text", "").alias("formatted"))
    back = formatted.select("*", read_turns(F.col("formatted")).alias("back"), F.array_join(learned_texts(F.col("segments")), "").alias("learned"))
    lines = F.array_join(F.transform("back", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("back").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "broken_at",
    )
