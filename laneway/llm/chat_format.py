"""Training examples from conversations: one for each reply, with all turns before it as context.

An example is the conversation up to and including one assistant turn, in a template of control strings, with the
characters of that reply as its only trainable part. Control strings inside texts are escaped by a backslash
after their ``<`` and come back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(content: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, however many there are; afterwards no ``<|`` is left."""
    return F.regexp_replace(content, r"<(\\*)\|", r"<$1\\|")


def unescape(content: Column) -> Column:
    return F.regexp_replace(content, r"<(\\*)\\\|", "<$1|")


def _header(role: Column) -> Column:
    return F.concat(F.lit(START), F.replace(escape(role), F.lit("\n"), F.lit(LINE_END)), F.lit("\n"))


def format_replies(turns: DataFrame) -> DataFrame:
    """Expand conversations into one example for each assistant turn.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Returns conv_id, position (of the last turn
    of the example, from 1), formatted, loss_start and loss_end (the trainable characters, from 0, end exclusive).
    A conversation that does not end with an assistant turn has one more example without a trainable part, so
    that every turn is in the output. A null role or text counts as empty. Turns with the same number, repeated rows
    included, are all kept, ordered by role and text; null numbers come first. Rows with a null conv_id form
    one conversation. An example is as long as its context, so the output grows with the square of a conversation.
    """
    filled = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = filled.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    written = ordered.select("conv_id", F.transform("turns", lambda t: F.struct(
        (t.role == "assistant").alias("reply"), _header(t.role).alias("header"), escape(t.text).alias("text"))).alias("turns"))
    each = written.select("conv_id", "turns", F.posexplode("turns").alias("before", "last")).where("last.reply or before + 1 = size(turns)")
    context = F.array_join(F.transform(F.slice("turns", 1, F.col("before")), lambda t: F.concat(t.header, t.text, F.lit(f"{END}\n"))), "")
    begun = each.select("conv_id", (F.col("before") + 1).alias("position"), "last", F.concat(context, "last.header").alias("begun"))
    start = F.char_length("begun")
    return begun.select(
        "conv_id", "position", F.concat("begun", "last.text", F.lit(f"{END}\n")).alias("formatted"),
        F.when(F.col("last.reply"), start).otherwise(0).alias("loss_start"),
        F.when(F.col("last.reply"), start + F.char_length("last.text")).otherwise(0).alias("loss_end"))


def parse_turns(formatted: Column) -> Column:
    """The turns of an example, as an array of role and text."""
    parts = F.split(formatted, r"<\|im_start\|>")
    parts = F.slice(parts, 2, F.size(parts) - 1)
    role = lambda part: F.substring_index(part, "\n", 1)
    return F.transform(parts, lambda part: F.struct(
        unescape(F.replace(role(part), F.lit(LINE_END), F.lit("\n"))).alias("role"),
        unescape(F.substring(part, F.char_length(role(part)) + 2, F.char_length(part) - F.char_length(role(part)) - len(END) - 2)).alias("text")))


def conversation_digests(examples: DataFrame) -> DataFrame:
    """What formatted examples hold of each conversation, for comparison with its source.

    Returns conv_id, n_turns, turns_sha256 (of role, line end, text, line end for each turn), loss_chars and loss_sha256
    (of all trainable text in order) and formatted_chars.
    """
    loss = unescape(F.substring(F.col("formatted"), F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))
    whole = examples.groupBy("conv_id").agg(
        F.max_by("formatted", "position").alias("last"), F.sort_array(F.collect_list(F.struct("position", loss.alias("loss")))).alias("losses"),
        F.sum(F.char_length("formatted")).alias("formatted_chars"))
    read = whole.select("conv_id", parse_turns(F.col("last")).alias("turns"), F.array_join("losses.loss", "").alias("loss"), "formatted_chars")
    content = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(content.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
