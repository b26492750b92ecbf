"""Chat formatting: rebuild conversations from their event log and render them.

An event belongs to a message (``conv_id``, ``turn``) and has a place in the log
(``seq``).  ``append`` adds streamed text, ``edit`` and ``regenerate`` start the message
anew with their own text.  Messages are folded first, so only final texts are gathered
per conversation.

The template marks a turn as ``<|im_start|>role`` line feed text ``<|im_end|>`` line feed.
In texts, a backslash goes between ``<`` and ``|``, after any that are there already;
taking one away restores the text, and no text can open or close a turn.

Defined cases: null text and null roles are empty; a redelivered event (all columns equal)
counts once; events of one ``seq`` are taken in order of their action and text; null
conversation ids form one conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``turn``, ``role``, ``text``."""
    event = F.struct("seq", "action", F.coalesce("text", F.lit("")).alias("text"), F.coalesce("role", F.lit("")).alias("role"))
    log = events.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_set(event)).alias("_log"))
    restarts = F.transform("_log", lambda e, i: F.when(e["action"] != "append", i).otherwise(0))
    final = F.filter("_log", lambda e, i: i >= F.col("_from"))
    return log.withColumn("_from", F.array_max(restarts)).select(
        "conv_id", "turn", F.get("_log", F.lit(0))["role"].alias("role"), F.concat_ws("", F.transform(final, lambda e: e["text"])).alias("text")
    )


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: ``formatted``, and ``loss_spans`` (start and length, in characters)."""
    head = F.concat(F.lit(START), F.regexp_replace(escape(F.col("role")), "\n", " "), F.lit("\n"))
    parts = messages.select("conv_id", "turn", "role", head.alias("_head"), escape(F.col("text")).alias("_body"))
    whole = F.length("_head") + F.length("_body") + len(END)
    so_far = Window.partitionBy("conv_id").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = parts.withColumn("_start", F.sum(whole).over(so_far) - len(END) - F.length("_body"))
    piece = F.struct(
        "turn", F.concat("_head", "_body", F.lit(END)).alias("piece"), (F.col("role") == LEARNED_ROLE).alias("learned"),
        F.struct(F.col("_start").alias("start"), F.length("_body").alias("length")).alias("span"),
    )
    turns = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(piece)).alias("_turns"))
    return turns.select(
        "conv_id",
        F.concat_ws("", F.transform("_turns", lambda t: t["piece"])).alias("formatted"),
        F.transform(F.filter("_turns", lambda t: t["learned"]), lambda t: t["span"]).alias("loss_spans"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a rendered conversation as an array of ``role`` and ``text``."""
    marked = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda t: t != "")
    bare = lambda t: F.substring(t, F.lit(len(START) + 1), F.length(t))
    role = lambda t: F.substring_index(t, "\n", 1)
    turn = lambda t: F.struct(unescape(role(t)).alias("role"), unescape(F.substring(t, F.length(role(t)) + 2, F.length(t))).alias("text"))
    return F.transform(F.transform(marked, bare), turn)


def read_learned_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.concat_ws("", F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["length"]))))


def format_conversations(events: DataFrame) -> DataFrame:
    """Conversations rendered from their event log."""
    return render(fold_events(events))


def with_turn_digests(rendered: DataFrame) -> DataFrame:
    """What a reader of the rendered text finds: turn count, lengths and digests."""
    read = rendered.withColumns({"_turns": read_turns(F.col("formatted")), "_loss": read_learned_text(F.col("formatted"), F.col("loss_spans"))})
    turns = F.concat_ws("", F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    return read.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
