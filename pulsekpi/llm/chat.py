"""Format conversations for chat training and prove by parsing that nothing is lost, with Spark's own expressions only.

A turn is rendered as ``<s>[INST] role [/INST] text</s>``. A text may itself hold these control strings. So the rendered
conversation is parsed again with a deterministic parser and compared with its source; where they differ, or where it
has more control strings than its turns need, the conversation is rendered with escaped texts, which always parse back
to the source and leave no control string inside a text.

Escaping puts one backslash after the first character of a control string: ``</s>`` becomes ``<\\/s>``, and ``<\\/s>``
becomes ``<\\\\/s>``. The parser takes one backslash away again, so the step is reversible for every text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, MIDDLE, CLOSE = "<s>[INST] ", " [/INST] ", "</s>"

CONTROLS_PER_TURN = 4
#: A control string with any number of backslashes after its first character.
CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
ESCAPED = r"([<\[])\\(\\*)(/?(?:s>|INST\]))"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def _render(turns: Column) -> Column:
    pieces = F.transform(turns, lambda t: F.concat(F.lit(OPEN), t["role"], F.lit(MIDDLE), t["text"], F.lit(CLOSE)))
    return F.array_join(pieces, "")


def _pieces(formatted: Column) -> Column:
    """The rendered turns without their closing string."""
    parts = F.split(formatted, r"\Q" + CLOSE + r"\E", -1)
    return F.slice(parts, F.lit(1), F.size(parts) - 1)


def parse(formatted: Column) -> Column:
    """Recover the turns, an array of ``role`` and ``text``, from a rendered conversation."""

    def turn(piece: Column) -> Column:
        head = F.substring_index(piece, MIDDLE, 1)
        return F.struct(
            unescape(F.substring(head, len(OPEN) + 1, 2**31 - 1)).alias("role"),
            unescape(F.substr(piece, F.length(head) + len(MIDDLE) + 1)).alias("text"),
        )

    return F.transform(_pieces(formatted), turn)


def format_conversations(turns: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """Render each conversation and mark the characters to learn from.

    Reads ``conv_id, turn, role, text``; further columns are ignored. Turns are ordered by ``turn``, then role and text,
    nulls first; repeated rows stay. Null roles and texts count as empty. Rows with a null ``conv_id`` form one
    conversation. An empty table gives no conversations.

    Returns ``conv_id, formatted`` and ``loss_mask``: for each turn in order, the code points to ``skip``, to ``learn``
    and again to skip (``rest``). Together they cover the formatted text.
    """
    ordered = turns.groupBy("conv_id").agg(
        F.array_sort(
            F.collect_list(
                F.struct(
                    F.col("turn"),
                    F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                    F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                )
            )
        ).alias("turns")
    )
    source = F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    plain = ordered.select("conv_id", source.alias("source")).withColumn("plain", _render(F.col("source")))
    safe = F.transform(
        "source", lambda t: F.struct(escape(t["role"]).alias("role"), escape(t["text"]).alias("text"))
    )
    # A forged control string can parse back to the source and still be read as a real one by a model.
    own = F.regexp_count("plain", F.lit(CONTROL)) == CONTROLS_PER_TURN * F.size("source")
    same = own & (parse(F.col("plain")) == F.col("source"))
    rendered = plain.withColumn("sent", F.when(same, F.col("source")).otherwise(safe))

    def runs(t: Column) -> Column:
        head = F.length(t["role"]) + len(OPEN) + len(MIDDLE)
        learn = F.when(t["role"] == learn_role, F.length(t["text"])).otherwise(0)
        skip = F.when(t["role"] == learn_role, head).otherwise(head + F.length(t["text"]))
        return F.struct(skip.alias("skip"), learn.alias("learn"), F.lit(len(CLOSE)).alias("rest"))

    return rendered.select(
        "conv_id", _render(F.col("sent")).alias("formatted"), F.transform("sent", runs).alias("loss_mask")
    )


def learned_text(formatted: Column, loss_mask: Column) -> Column:
    """The unescaped text under the loss mask."""
    texts = F.zip_with(
        _pieces(formatted), loss_mask, lambda piece, run: F.substr(piece, run["skip"] + 1, run["learn"])
    )
    return F.array_join(F.transform(texts, unescape), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe what can be read back from the formatted text alone.

    Returns ``conv_id, n_turns, turns_sha256`` (of each turn's role and text, each followed by a line feed),
    ``loss_chars, loss_sha256`` (of all text under the loss mask) and ``formatted_chars``.
    """
    read = format_conversations(turns).select(
        "conv_id",
        F.length("formatted").cast("long").alias("formatted_chars"),
        parse(F.col("formatted")).alias("turns"),
        learned_text(F.col("formatted"), F.col("loss_mask")).alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        "formatted_chars",
    )
