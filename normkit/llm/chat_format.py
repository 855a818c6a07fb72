"""Chat formatting of messages with typed content parts.

Each part of a message is visited in order: text is written out, an image, audio or document part
leaves a placeholder, and its reference and token count are recorded. Turns are marked by control
strings. Where a text holds one, a backslash goes between its ``<`` and ``|``, and ``unescape`` takes
exactly that one out again, so a text can never open or close a turn.

All of it is DataFrame functions. The loss mask holds, for each turn, where its trained text starts
in the turn and how long it is (null for turns that are not trained on).

Defined results: null texts and roles are empty; equal turn numbers are ordered by role and text;
repeated rows are turns of their own; an empty table stays empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
#: Tokens that one unit of an attachment takes: a tile, a second, a page.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 800}
PART = "struct<kind:string,text:string,uri:string,units:int>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def text_part(text: Column) -> Column:
    """A message that is one text."""
    part = F.struct(F.lit("text"), F.coalesce(text, F.lit("")), F.lit(None), F.lit(None))
    return F.array(part).cast(f"array<{PART}>")


def _visit(parts: Column) -> Column:
    """The parts' text; a control string split over two text parts is escaped too."""
    full = F.filter(parts, lambda part: (part["kind"] != "text") | (F.length(part["text"]) > 0))
    after = F.concat(F.slice(full, 2, F.greatest(F.size(full), F.lit(1))), F.array(F.lit(None).cast(PART)))

    def written(part: Column, following: Column) -> Column:
        split = part["text"].rlike(r"<\\*$") & (following["kind"] == "text") & following["text"].rlike(r"^\\*\|")
        text = F.concat(escape(part["text"]), F.when(split, "\\").otherwise(""))
        return F.when(part["kind"] == "text", text).otherwise(F.concat(F.lit("<|"), part["kind"], F.lit("|>")))

    return F.array_join(F.zip_with(full, after, written), "")


def _attachments(parts: Column) -> Column:
    tokens = F.create_map(*(F.lit(x) for item in UNIT_TOKENS.items() for x in item))
    return F.transform(
        F.filter(parts, lambda part: part["kind"] != "text"),
        lambda part: F.struct(
            part["kind"].alias("kind"), part["uri"].alias("uri"),
            (F.coalesce(part["units"], F.lit(1)) * F.coalesce(tokens[part["kind"]], F.lit(1))).alias("tokens"),
        ),
    )


def format_chats(messages: DataFrame, id_col: str = "conv_id", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted``, ``loss_mask``, ``attachments``, ``attachment_tokens``.

    ``messages`` has ``turn``, ``role`` and ``parts`` (an array of ``PART``).
    """
    said = messages.select(
        F.col(id_col), "turn", F.coalesce("role", F.lit("")).alias("role"),
        escape(F.coalesce("role", F.lit(""))).alias("name"), _visit(F.col("parts")).alias("body"),
        _attachments(F.col("parts")).alias("attachments"),
    )
    mask = F.when(
        F.col("role") == trained_role,
        F.struct((F.length("name") + len(START) + 1).alias("start"), F.length("body").alias("length")),
    )
    turn = F.struct(
        "turn", "role", F.concat(F.lit(START), "name", F.lit("\n"), "body", F.lit(END)).alias("text"),
        mask.alias("mask"), "attachments",
    )
    chats = said.groupBy(id_col).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return chats.select(
        id_col,
        F.array_join("turns.text", "").alias("formatted"),
        F.col("turns.mask").alias("loss_mask"),
        F.flatten("turns.attachments").alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0), lambda total, one: total + one["tokens"]))


def read_back(chats: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``turns`` (role, newline, text) and ``trained`` text, both read from ``formatted``."""
    turns = F.split("formatted", r"<\|im_end\|>\n")
    turns = F.slice(turns, 1, F.size(turns) - 1)
    trained = F.zip_with(
        turns, "loss_mask", lambda turn, mask: F.when(mask.isNotNull(), turn.substr(mask["start"] + 1, mask["length"]))
    )
    return chats.select(
        id_col, "formatted",
        F.transform(turns, lambda turn: unescape(F.substring(turn, len(START) + 1, 2**31 - 1))).alias("turns"),
        F.array_join(F.transform(trained, unescape), "").alias("trained"),
    )


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format plain-text ``messages`` (conv_id, turn, role, text) and digest what the output says."""
    chats = format_chats(messages.withColumn("parts", text_part(F.col("text"))))
    lines = F.transform("turns", lambda turn: F.concat(turn, F.lit("\n")))
    return read_back(chats).select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
