"""Conversations as training text, with Spark functions only.

Turns consist of typed parts.  Text is kept, with anything that looks like a
control string escaped so that it can be restored; an image, audio or document
part becomes a placeholder, and its reference and the number of tokens it will
expand to are recorded in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Tokens that one unit of an attachment expands to: an image tile, a second of
#: sound, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 700}
PART_TYPE = "struct<kind:string,text:string,ref:string,units:int>"


def text_part(text: Column | str) -> Column:
    """A part of kind text; null text is empty."""
    value = F.col(text) if isinstance(text, str) else text
    return F.struct(F.lit("text").alias("kind"), F.coalesce(value, F.lit("")).alias("text"), F.lit(None).alias("ref"), F.lit(0).alias("units")).cast(PART_TYPE)


def escape(text: Column) -> Column:
    """Put one backslash more between ``<`` and ``|``, so no control string is left."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _visit(parts: Column) -> Column:
    """The text that stands for the parts of a turn.

    Neighbouring texts are joined before they are escaped, as a control string may
    begin in one and end in the next.
    """

    def add(done: Column, part: Column) -> Column:
        shown = F.lit(None).cast("string")
        for kind in UNIT_TOKENS:
            shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
        return F.when(shown.isNull(), F.struct(done["shown"].alias("shown"), F.concat(done["open"], F.coalesce(part["text"], F.lit(""))).alias("open"))).otherwise(
            F.struct(F.concat(done["shown"], escape(done["open"]), shown).alias("shown"), F.lit("").alias("open"))
        )

    start = F.struct(F.lit("").alias("shown"), F.lit("").alias("open"))
    return F.aggregate(parts, start, add, lambda done: F.concat(done["shown"], escape(done["open"])))


def _expanded(part: Column) -> Column:
    tokens = F.lit(0)
    for kind, each in UNIT_TOKENS.items():
        tokens = F.when(part["kind"] == kind, F.coalesce(part["units"], F.lit(1)) * each).otherwise(tokens)
    return tokens


def format_conversations(turns: DataFrame, conversation_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         parts_col: str = "parts", learned_role: str = "assistant") -> DataFrame:
    """``(<conversation>, segments, formatted, attachments)`` per conversation.

    ``segments`` cut the formatted text into stretches ``(text, loss)``; loss is
    true exactly for what the learned role says.  ``attachments`` lists ``(kind,
    ref, tokens)`` in the order of the placeholders.

    Turns are ordered by number, then role, then content; repeated turns stay and
    null numbers come first.  A null role or part list is empty, a part of another
    or no kind counts as text, and an attachment without units as one unit.  Rows
    with a null conversation form one conversation.
    """
    rows = turns.select(
        F.col(conversation_col).alias("conversation"),
        F.struct(F.col(turn_col).alias("number"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(parts_col, F.array().cast(f"array<{PART_TYPE}>")).alias("parts")).alias("turn"),
    )
    whole = rows.groupBy("conversation").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def pieces(turn: Column) -> Column:
        content = _visit(turn["parts"])
        piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
        return F.array(
            piece(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(TEXT)), F.lit(False)),
            piece(content, turn["role"] == learned_role),
            piece(F.lit(END), F.lit(False)),
        )

    attached = F.filter(F.flatten(F.col("turns.parts")), lambda p: F.coalesce(p["kind"].isin(*UNIT_TOKENS), F.lit(False)))
    cut = whole.select("conversation", F.flatten(F.transform("turns", pieces)).alias("segments"), F.transform(
        attached, lambda p: F.struct(p["kind"].alias("kind"), p["ref"].alias("ref"), _expanded(p).alias("tokens"))
    ).alias("attachments"))
    return cut.select(F.col("conversation").alias(conversation_col), "segments", F.array_join("segments.text", "").alias("formatted"), "attachments")


def read_turns(formatted: Column | str) -> Column:
    """Array of ``(role, text)`` read back from formatted text, unescaped;
    placeholders stay as they are."""
    value = F.col(formatted) if isinstance(formatted, str) else formatted
    turns = F.split(value, r"<\|turn\|>")
    body = F.slice(turns, 2, F.greatest(F.size(turns) - 1, F.lit(0)))

    def read(turn: Column) -> Column:
        halves = F.split(turn, r"<\|text\|>|<\|end\|>")
        return F.struct(unescape(F.get(halves, F.lit(0))).alias("role"), unescape(F.get(halves, F.lit(1))).alias("text"))

    return F.transform(body, read)


def learned_text(segments: Column | str) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    under = F.filter(segments, lambda s: s["loss"])
    return F.array_join(F.transform(under, lambda s: unescape(s["text"])), "")


def digests(formatted: DataFrame, conversation_col: str = "conv_id") -> DataFrame:
    """Checksums of formatted conversations, read back from their text and loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col(conversation_col), read_turns("formatted").alias("turns"), learned_text("segments").alias("learned"), F.length("formatted").cast("long").alias("formatted_chars")
    ).select(
        F.col(conversation_col), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned"), 256).alias("loss_sha256"), "formatted_chars",
    )
