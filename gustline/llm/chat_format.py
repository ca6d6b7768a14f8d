"""Conversations as training text: marked turns, merged where one role speaks on, with a loss mask.

    <|im_start|>ROLE
    TEXT<|im_next|>TEXT OF THE SAME ROLE'S NEXT TURN<|im_end|>

Everything is a Spark expression. Control strings inside texts are escaped by one
backslash after their `<`, so the original turns can be read back from the output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|im_line|>"
ASSISTANT = "assistant"


def escape(text: Column) -> Column:
    """A text in which no control string is left: `<|` becomes `<\\|`, `<\\|` becomes `<\\\\|`, and so on."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def _is_loss(role: Column) -> Column:
    return role == ASSISTANT


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: `id_col`, `formatted` and `loss_spans`.

    Turns are ordered by turn (null first), then role and text; repeated rows stay.
    Adjacent turns of one role become one message. Null roles and texts count as empty;
    rows with a null id form one conversation. `loss_spans` holds start (from 1) and
    length, in characters of `formatted`, of each assistant text; marks are outside.
    """
    ordered = turns.select(
        F.col(id_col).alias("id"), F.struct(
            F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
            F.coalesce(F.col(text_col), F.lit("")).alias("text")).alias("t"),
    ).groupBy("id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    # where each message begins, and where the one after it does
    at = F.sequence(F.lit(1), F.size("turns"))
    begins = F.filter(at, lambda i: (i == 1) | (F.element_at("turns", i)["role"] != F.element_at("turns", F.greatest(i - 1, F.lit(1)))["role"]))
    messages = F.transform("begins", lambda i, k: F.struct(
        F.element_at("turns", i)["role"].alias("role"),
        F.transform(F.slice("turns", i, F.coalesce(F.get("begins", k + 1), F.size("turns") + 1) - i), lambda t: escape(t["text"])).alias("texts")))
    head = lambda m: F.concat(F.lit(START), F.replace(escape(m["role"]), F.lit("\n"), F.lit(LINE)), F.lit("\n"))
    # marks and texts in turn; the mask follows from their lengths
    parts = F.flatten(F.transform("messages", lambda m: F.concat(
        F.array(F.struct(head(m).alias("text"), F.lit(False).alias("loss"))),
        F.flatten(F.transform(m["texts"], lambda t, i: F.array(
            F.struct(F.when(i > 0, NEXT).otherwise("").alias("text"), F.lit(False).alias("loss")),
            F.struct(t.alias("text"), _is_loss(m["role"]).alias("loss"))))),
        F.array(F.struct(F.lit(END + "\n").alias("text"), F.lit(False).alias("loss"))))))
    empty = F.lit(None).cast("array<struct<start:int,length:int>>")
    spans = F.aggregate(
        "parts", F.struct(F.lit(1).alias("at"), F.coalesce(empty, F.array().cast("array<struct<start:int,length:int>>")).alias("spans")),
        lambda s, p: F.struct((s["at"] + F.char_length(p["text"])).alias("at"), F.when(p["loss"], F.concat(
            s["spans"], F.array(F.struct(s["at"].alias("start"), F.char_length(p["text"]).alias("length"))))).otherwise(s["spans"]).alias("spans")),
        lambda s: s["spans"])
    return (ordered.withColumn("begins", begins).withColumn("messages", messages).withColumn("parts", parts)
            .select(F.col("id").alias(id_col), F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("formatted"), spans.alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The original turns, as structs of role and text, read back from a formatted conversation."""
    def turns(message: Column) -> Column:
        role = unescape(F.replace(F.substring_index(message, "\n", 1), F.lit(LINE), F.lit("\n")))
        body = F.substring(message, F.instr(message, "\n") + 1, F.char_length(message))
        body = F.substring(body, F.lit(1), F.char_length(body) - len(END + "\n"))
        return F.transform(F.split(body, r"<\|im_next\|>", -1), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))
    messages = F.split(formatted, r"<\|im_start\|>", -1)
    return F.flatten(F.transform(F.slice(messages, 2, F.greatest(F.size(messages) - 1, F.lit(0))), turns))


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substring(formatted, s["start"], s["length"]))), "")


def digest_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and report what can be read back from the output.

    `conv_id`, `n_turns`, `turns_sha256` (role and text of each turn, a line break after
    either), `loss_chars` and `loss_sha256` (text under the loss mask), `formatted_chars`.
    """
    back = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted"))).withColumn("loss", read_loss_text(F.col("formatted"), F.col("loss_spans")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))
