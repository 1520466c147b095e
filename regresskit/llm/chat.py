"""Chat conversations as training examples, one for each reply of the assistant.

An example holds all turns up to one reply, each between markers, and a model learns
only that reply. Control strings inside texts are made harmless by a backslash behind
their first character, which reading the example back takes out again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Strings that common chat tokenizers give a special meaning.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
ESCAPE = "\\"


@dataclass(frozen=True)
class Template:
    """Markers around a turn, and all strings that may not stand inside a text as they are."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    control: tuple[str, ...] = CONTROL

    def __post_init__(self):
        strings = {self.start, self.end, *self.control}
        heads = {s[:1] for s in strings}
        if "" in heads or any(c in heads or c == ESCAPE for s in strings for c in s[1:]):
            raise ValueError("control strings need a first character that occurs nowhere else in them, and no backslash")

    def sites(self, backslashes: str) -> str:
        """Pattern of the first character of a control string that has so many backslashes behind it."""
        strings = {self.start, self.end, *self.control}
        heads = "|".join(sorted({re.escape(s[0]) for s in strings}))
        rests = "|".join(sorted({re.escape(s[1:]) for s in strings}))
        return f"({heads}){backslashes}(?={rests})"

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.sites(r"(\\*)"), r"$1\\$2")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, self.sites(r"\\(\\*)"), "$1$2")


def format_replies(
    turns: DataFrame, template: Template = Template(), conversation: str = "conv_id", turn: str = "turn",
    role: str = "role", text: str = "text",
) -> DataFrame:
    """One example for each turn of the role 'assistant': that reply with all turns before it.

    Columns: conv_id, n_turns (turns in the example), formatted, loss_start and loss_end
    (the part to learn, in characters from 0, end exclusive). A conversation that does
    not end with a reply has one more example with all its turns and nothing to learn.

    Null roles and texts count as empty. Turns are ordered by number, null last, then by
    role and text; repeated rows are turns of their own. Rows with a null conversation
    form one conversation. An example holds its whole context, so a conversation must
    fit a single value, and its examples grow with the square of its length.
    """
    rows = turns.select(
        F.col(f"`{conversation}`").alias("conv_id"), F.col(f"`{turn}`").alias("_turn"),
        F.coalesce(F.col(f"`{role}`").cast("string"), F.lit("")).alias("_role"),
        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("_text"),
    )
    in_order = Window.partitionBy("conv_id").orderBy(F.col("_turn").asc_nulls_last(), "_role", "_text")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = template.end + "\n"
    marked = F.concat(F.lit(template.start), F.url_encode("_role"), F.lit("\n"), "_safe", F.lit(closing))
    is_reply = F.col("_role") == "assistant"
    return (
        rows.withColumn("_safe", template.escape(F.col("_text")))
        .withColumn("_marked", marked)
        .select(
            "conv_id", "_role", F.length("_safe").alias("_length"),
            F.row_number().over(in_order).alias("n_turns"),
            F.lead(F.lit(1)).over(in_order).isNull().alias("_last"),
            F.collect_list("_marked").over(so_far).alias("_turns"),
        )
        .filter(is_reply | F.col("_last"))
        .withColumn("formatted", F.array_join("_turns", ""))
        .withColumn("loss_end", F.length("formatted") - len(closing))
        .select(
            "conv_id", "n_turns", "formatted",
            (F.col("loss_end") - F.when(is_reply, F.col("_length")).otherwise(0)).alias("loss_start"), "loss_end",
        )
    )


def turns_of(formatted: Column, template: Template = Template()) -> Column:
    """The (role, text) turns of a formatted example, as they were before."""

    def turn(part: Column) -> Column:
        body = F.substring(part, len(template.start) + 1, F.length(part))
        text = F.substring(body, F.instr(body, "\n") + 1, F.length(body))
        return F.struct(
            F.url_decode(F.substring_index(body, "\n", 1)).alias("role"), template.unescape(text).alias("text")
        )

    parts = F.split(formatted, re.escape(template.end) + "\n")
    return F.transform(F.slice(parts, 1, F.size(parts) - 1), turn)


def learned_text(template: Template = Template()) -> Column:
    """What a model learns from an example of ``format_replies``."""
    return template.unescape(F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start")))


def digest_examples(examples: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation, read back from its examples, to compare with its source.

    Columns: conv_id, n_turns, turns_sha256 (role and text of each turn, each followed by
    a line feed), loss_chars and loss_sha256 (all learned texts in order, joined), and
    formatted_chars (length of all examples).
    """
    line = F.transform(turns_of(F.col("formatted"), template), lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = examples.select(
        "conv_id", "n_turns", F.size(line).cast("long").alias("_read"),
        F.sha2(F.array_join(line, ""), 256).alias("_sha256"),
        learned_text(template).alias("_learned"), F.length("formatted").cast("long").alias("_chars"),
    )
    learned = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n_turns", "_learned"))), lambda x: x["_learned"]), "")
    return (
        read.groupBy("conv_id")
        .agg(
            F.max_by("_read", "n_turns").alias("n_turns"), F.max_by("_sha256", "n_turns").alias("turns_sha256"),
            learned.alias("_learned"), F.sum("_chars").alias("formatted_chars"),
        )
        .select(
            "conv_id", "n_turns", "turns_sha256", F.length("_learned").cast("long").alias("loss_chars"),
            F.sha2("_learned", 256).alias("loss_sha256"), "formatted_chars",
        )
    )
