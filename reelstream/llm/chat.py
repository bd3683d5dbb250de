"""Chat transcripts rebuilt from event logs and rendered for training.

A log holds what a chat client did: text that streamed in by deltas, edits that
replace a message, and regenerations that start it again. Folding the events of
a conversation in sequence gives its final messages, which a template renders
with a mask of the text to learn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
_END_OF_TURN = END + "\n"


def escaped(text: Column) -> Column:
    """The text with no control string in it: ``<|`` becomes ``<||``."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def final_messages(events: DataFrame) -> DataFrame:
    """Columns ``conversation, turns`` from ``events (conversation, sequence,
    message, action, role, text)``; turns are (role, text) in order.

    Actions on a message: ``delta`` adds its text, ``edit`` puts its text in
    place of all before it, and ``regenerate`` drops all before it and begins
    with its own text. A message stands where its first event was, in the role
    of that event. Messages that began at the same sequence number are ordered
    by role, then text; null sequence numbers come first; null roles and texts
    are empty. An event that was delivered again, with equal sequence number and
    text, counts once. Events are folded for each message before conversations are put
    together, so only final texts meet."""
    event = F.struct("sequence", F.coalesce("text", F.lit("")).alias("text"))
    restart = F.when(F.col("action").isin("edit", "regenerate"), F.col("sequence"))
    folded = events.groupBy("conversation", "message").agg(
        F.min(F.struct("sequence", F.coalesce("role", F.lit("")).alias("role"))).alias("first"),
        F.max(restart).alias("restart"), F.collect_set(event).alias("events"))
    live = F.filter("events", lambda e: F.col("restart").isNull() | (e["sequence"] >= F.col("restart")))
    text = F.array_join(F.transform(F.sort_array(live), lambda e: e["text"]), "")
    message = folded.select("conversation", F.struct(F.col("first.sequence"), F.col("first.role"), text.alias("text")).alias("m"))
    return (message.groupBy("conversation").agg(F.sort_array(F.collect_list("m")).alias("m"))
            .select("conversation", F.transform("m", lambda m: F.struct(m["role"].alias("role"), m["text"].alias("text"))).alias("turns")))


def rendered(conversations: DataFrame, learn: str = "assistant") -> DataFrame:
    """Column ``turns`` replaced by ``segments``: the formatted text in pieces
    (text, loss), where ``loss`` marks the texts of role ``learn``.

    A turn reads ``<|im_start|>role``, a new line, the text and ``<|im_end|>``.
    Control strings inside roles and texts are escaped, as are new lines inside
    roles, so ``parsed`` gets back what went in. A column ``segments`` of the
    input is replaced."""
    fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))
    turn = lambda t: F.array(
        fixed(F.concat(F.lit(START), F.replace(escaped(t["role"]), F.lit("\n"), F.lit("<|n")), F.lit("\n"))),
        F.struct(escaped(t["text"]).alias("text"), (t["role"] == learn).alias("loss")),
        fixed(F.lit(_END_OF_TURN)))
    others = [c for c in conversations.columns if c not in ("turns", "segments")]
    return conversations.select(*others, F.flatten(F.transform("turns", turn)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The whole formatted text."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def learned(segments: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescaped(s["text"])), "")


def parsed(text: Column) -> Column:
    """The turns (role, text) read back from a formatted text."""
    def turn(part: Column) -> Column:
        halves = F.split(part, "\n", 2)
        role = F.replace(F.substring(F.get(halves, F.lit(0)), len(START) + 1, 1 << 30), F.lit("<|n"), F.lit("\n"))
        return F.struct(unescaped(role).alias("role"), unescaped(F.get(halves, F.lit(1))).alias("text"))

    parts = F.split(text, r"<\|im_end\|>\n")
    return F.transform(F.filter(parts, lambda p: p != ""), turn)


def transcript_digests(events: DataFrame) -> DataFrame:
    """For each conversation of an event log, digests of its turns and of the
    text to learn, both read back from the formatted transcript."""
    step = rendered(final_messages(events)).select("conversation", formatted(F.col("segments")).alias("formatted"),
                                                   learned(F.col("segments")).alias("learned"))
    step = step.select("*", parsed(F.col("formatted")).alias("turns"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return step.select(
        F.col("conversation").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
