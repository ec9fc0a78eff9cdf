"""Training texts from chat logs: replay each conversation's events, then render the final messages.

A chat service logs what happens, not how it ends: an answer streams in as
many deltas, users edit their words, answers are regenerated.  All events of a
conversation are brought together once and sorted; a message is what its
events leave after the last edit or regeneration.

A rendered conversation is a list of segments, each with a flag that says
whether a model should learn to write it (the loss mask).  Joined, they are
the training text.  Strings that have a meaning to a chat template are escaped
inside texts and roles, so no user can end a turn or speak for another, and
:func:`read_back` recovers every turn.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, END = "<|start|>", "<|message|>", "<|end|>"
#: Markers of this template, then those of other common ones, which tokenizers may also read as control tokens.
RESERVED = [START, BODY, END, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>"]
#: An opening character, then backslashes, then the rest of a reserved string.
_OPEN = "([" + re.escape("".join(sorted({r[0] for r in RESERVED}))) + "])"
_REST = "(?:" + "|".join(re.escape(r[1:]) for r in RESERVED) + ")"


def escaped(text: Column) -> Column:
    """``text`` with one more backslash after the first character of every reserved string."""
    return F.regexp_replace(text, F.lit(_OPEN + r"(\\*" + _REST + ")"), F.lit(r"$1\\$2"))


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, F.lit(_OPEN + r"\\(\\*" + _REST + ")"), F.lit("$1$2"))


def _joined(parts: Column) -> Column:
    return F.array_join(parts, "")


def messages(log: DataFrame) -> DataFrame:
    """The final messages of each conversation: one row per ``conv_id`` with ``turns``, an array of (role, text).

    ``log`` has ``conv_id``, ``seq`` (any type that sorts), ``message`` (names a
    message within its conversation), ``role``, ``event`` and ``text``.
    ``delta`` adds to a message, ``edit`` and ``regenerate`` start it anew with
    their text.  Messages come in the order of their first events and have
    those events' roles.  A null text or role is empty; a message without text
    stays; an unknown event counts as a delta.  A conversation's events, then
    its text, have to fit one task: it becomes one training text.
    """
    events = F.array_sort(F.collect_list(F.struct("seq", "role", "event", "text")))
    anew = F.transform("events", lambda e: F.coalesce(e.event.isin("edit", "regenerate"), F.lit(False)))
    since = F.greatest(F.size("events") - F.array_position(F.reverse(anew), True).cast("int") + 1, F.lit(1))
    last = F.when(F.exists(anew, lambda a: a), since).otherwise(1)
    text = _joined(F.transform(F.slice("events", last, F.size("events")), lambda e: F.coalesce(e.text, F.lit(""))))
    each = log.repartition("conv_id").groupBy("conv_id", "message").agg(events.alias("events")).select(
        "conv_id", F.struct(F.col("events")[0].seq.alias("seq"), "message",
                            F.coalesce(F.col("events")[0].role, F.lit("")).alias("role"), text.alias("text")).alias("m"))
    return each.groupBy("conv_id").agg(F.array_sort(F.collect_list("m")).alias("m")).select(
        "conv_id", F.transform("m", lambda m: F.struct(m.role.alias("role"), m.text.alias("text"))).alias("turns"))


def render(turns: DataFrame, learned: str = "assistant") -> DataFrame:
    """``turns`` with ``segments``: (text, learn) pairs that make up the training text when joined.

    What turns of the role ``learned`` say is to be learned, markers and roles are not.
    """
    def segments(turn):
        head = F.concat(F.lit(START), escaped(turn.role), F.lit(BODY))
        parts = ((head, F.lit(False)), (escaped(turn.text), turn.role == learned), (F.lit(END), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), learn.alias("learn")) for text, learn in parts])

    return turns.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"))


def training_text(segments: str | Column) -> Column:
    """The whole text of a rendered conversation."""
    return _joined(F.transform(segments, lambda s: s.text))


def learned_text(segments: str | Column) -> Column:
    """All text under the loss mask, as it was before escaping."""
    return _joined(F.transform(F.filter(segments, lambda s: s.learn), lambda s: unescaped(s.text)))


def read_back(text: str | Column) -> Column:
    """The turns of a training text as an array of (role, text)."""
    text = F.col(text) if isinstance(text, str) else text
    pieces = F.split(text, re.escape(END))
    turns = F.slice(pieces, 1, F.size(pieces) - 1)

    def turn(piece):
        head, body = F.substring_index(piece, BODY, 1), F.substring_index(piece, BODY, -1)
        return F.struct(unescaped(F.substring_index(head, START, -1)).alias("role"), unescaped(body).alias("text"))

    return F.transform(turns, turn)


def digests(rendered: DataFrame) -> DataFrame:
    """Per conversation, what can be read back from its training text: counts and digests, for comparing runs."""
    found = rendered.select("conv_id", training_text("segments").alias("text"), learned_text("segments").alias("learned"))
    found = found.withColumn("turns", read_back("text"))
    said = _joined(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))))
    return found.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"))
