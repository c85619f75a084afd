"""Chat formatting: conversation turns to one training text with a loss mask.

Turn rows are collected per conversation, sorted by turn number, and turns of
the same role that follow each other are merged into one message.  All steps
are Spark column expressions.  The template is

    <|im_start|>ROLE\\nTEXT<|im_part|>TEXT<|im_end|>\\n

where ``<|im_part|>`` separates the merged turns of one message.  A text that
itself contains a control string cannot end or start a turn: every ``<``,
backslashes, ``|`` gets one backslash more, and :func:`read_turns` takes it away
again, so any text survives the round trip.

Defined cases: a NULL text or role counts as empty; turns that share a number
(repeated rows too) are all kept, ordered by role and text; NULL turn numbers
come first; NULL conversation ids form one conversation; extra columns are
ignored; an empty table gives an empty result.  A conversation has to fit in
one row (Spark's limit for a string is 2 GB).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>"
LINE_BREAK_IN_ROLE = "<|im_nl|>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """``text`` with one more backslash in everything that looks like a control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Inverse of :func:`escape`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit(LINE_BREAK_IN_ROLE))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit(LINE_BREAK_IN_ROLE), F.lit("\n")))


def merge_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, messages``: per conversation the messages (role, texts) in order."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    collected = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # positions at which the role changes, then the run of turns from each to the next
    first = F.filter(F.sequence(F.lit(1), F.size("turns")), lambda i: (i == 1) | (
        F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    runs = collected.withColumn("first", first)

    def message(start: Column, k: Column) -> Column:
        after = F.coalesce(F.get("first", k + 1), F.size("turns") + 1)
        return F.struct(F.get("turns", start - 1)["role"].alias("role"),
                        F.transform(F.slice("turns", start, after - start),
                                    lambda t: t["text"]).alias("texts"))

    return runs.select("conv_id", F.transform("first", message).alias("messages"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, segments`` for turn rows (conv_id, turn, role, text).

    ``segments`` cuts ``formatted`` into pieces (text, loss); a trainer computes
    its loss on the pieces whose ``loss`` is true, the assistant's own words.
    """
    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def pieces(message: Column) -> Column:
        trained = message["role"] == TRAINED_ROLE
        head = F.concat(F.lit(START), _escape_role(message["role"]), F.lit("\n"))
        texts = F.flatten(F.transform(message["texts"], lambda text, i: F.array(
            piece(F.when(i == 0, head).otherwise(F.lit(PART)), F.lit(False)),
            piece(escape(text), trained))))
        return F.concat(texts, F.array(piece(F.lit(END + "\n"), F.lit(False))))

    cut = merge_turns(turns).select(
        "conv_id", F.flatten(F.transform("messages", pieces)).alias("segments"))
    return cut.select("conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "")
                      .alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def turns(message: Column) -> Column:
        role = F.substring_index(message, "\n", 1)
        body = F.substring_index(F.substr(message, F.char_length(role) + 2), END, 1)
        return F.transform(F.split(body, _literally(PART), -1), lambda text: F.struct(
            _unescape_role(role).alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, _literally(START), -1)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def _literally(marker: str) -> str:
    return marker.replace("|", r"\|")


def read_trained_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped, in order, nothing between."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]),
                                    lambda s: unescape(s["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format the conversations and describe what the output gives back.

    ``turns_sha256`` covers role, line break, text, line break of every turn;
    ``loss_sha256`` and ``loss_chars`` cover the text under the loss mask.
    """
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_trained_text(F.col("segments")).alias("trained"))
    spelled = F.array_join(F.transform("turns", lambda t: F.concat(
        t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(spelled, 256).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
