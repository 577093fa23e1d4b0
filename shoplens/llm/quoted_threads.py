"""Reply threads from quoted text, in DataFrame operations only.

Messages quote what they answer with leading ``>`` marks, nested for older messages. Runs of
lines at one quote level are passages. Their normalised text is hashed and joined to the message
that first wrote it, which links replies to what they answer even where nothing else does."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import written

MARKS = r"^(?:[ \t]*>)*"


def _normalised(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def parse_quotes(messages: DataFrame) -> DataFrame:
    """Add ``reply`` (the text without quotes) and ``passages``: an array of (``level``,
    ``hash``, ``size``), one for every run of lines at one quote level and one for every line of
    a run, so that a quoted extract is still found. Level 0 is the message's own text."""
    return (messages
            .withColumn("_raw", F.split(F.coalesce(F.col("text"), F.lit("")), "\r?\n"))
            .withColumn("_lines", F.transform("_raw", lambda line: F.struct(
                F.char_length(F.regexp_replace(F.regexp_extract(line, MARKS, 0), "[^>]", ""))
                .alias("level"),
                F.regexp_replace(line, MARKS + "[ \t]?", "").alias("body"))))
            .withColumn("_starts", F.expr(
                "filter(sequence(0, size(_lines) - 1), "
                "i -> i = 0 or _lines[i].level != get(_lines, i - 1).level)"))
            .withColumn("_runs", F.expr(
                "transform(_starts, (s, k) -> struct(_lines[s].level as level, array_join("
                "slice(_lines.body, s + 1, coalesce(get(_starts, k + 1), size(_lines)) - s), '\n')"
                " as body))"))
            .withColumn("reply", F.trim(F.array_join(F.transform(
                F.filter("_runs", lambda r: r["level"] == 0), lambda r: r["body"]), "\n")))
            .withColumn("passages", F.array_distinct(F.filter(
                F.transform(F.concat("_runs", "_lines"), lambda r: F.struct(
                    r["level"].alias("level"), F.xxhash64(_normalised(r["body"])).alias("hash"),
                    F.char_length(_normalised(r["body"])).alias("size"))),
                lambda p: p["size"] > 0)))
            .drop("_raw", "_lines", "_starts", "_runs"))


def link_replies(parsed: DataFrame) -> DataFrame:
    """``id`` and ``parent`` of every message that quotes an earlier one of its conversation.

    ``parsed`` has ``id``, ``conv_id``, ``turn`` and ``passages``. Each passage belongs to the
    first message that wrote it unquoted, one row per passage, so common phrases cannot multiply
    rows. The parent is the author of the outermost quote; among several, of the longest."""
    passages = parsed.select("id", "conv_id", "turn", F.explode("passages").alias("p")).select(
        "id", "conv_id", "turn", "p.*")
    written_first = (passages.where("level = 0 and turn is not null")
                     .groupBy("conv_id", "hash")
                     .agg(F.min(F.struct("turn", "id")).alias("first")))
    found = (passages.where("level > 0").join(written_first, ["conv_id", "hash"])
             .where(F.col("first.turn") < F.col("turn")))
    best = F.min_by(F.col("first.id"), F.struct("level", -F.col("size"), -F.col("first.turn")))
    return found.groupBy("id").agg(best.alias("parent"))


def thread_positions(links: DataFrame) -> DataFrame:
    """``id``, ``root`` and ``depth`` of every linked message, by pointer doubling: each step
    replaces a message's ancestor by that ancestor's own, so chains of any length end after
    about log2(length) joins."""
    state = written(links.select("id", F.col("parent").alias("root"), F.lit(1).alias("depth")),
                    "thread-links")
    while True:
        above = state.select(F.col("id").alias("root"), F.col("root").alias("_next"),
                             F.col("depth").alias("_more"))
        joined = state.join(above, "root", "left")
        if joined.where(F.col("_next").isNotNull()).isEmpty():
            return state
        state = written(joined.select(
            "id", F.coalesce("_next", "root").alias("root"),
            (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth")), "thread-links")


def thread_conversations(messages: DataFrame) -> DataFrame:
    """Conversations in reply order, without quotes.

    ``messages`` has ``conv_id``, ``turn`` (the order of sending), ``role`` and ``text``; other
    columns are ignored. Returns one row per message: ``conv_id``, ``turn``, ``role``,
    ``reply``, ``parent_turn`` (null if it answers none), ``root_turn`` and ``depth``. Rows are
    sorted so that each follows what it answers: by conversation, thread, depth and turn.

    A message with null turn starts a thread of its own and cannot be answered. Null and empty
    texts have an empty reply. Repeated rows get equal results."""
    sent = messages.select("conv_id", "turn", "role", "text").withColumn(
        "id", F.xxhash64("conv_id", F.coalesce("turn", F.lit(-1)), F.coalesce("role", F.lit("")),
                         F.coalesce("text", F.lit(""))))
    parsed = written(parse_quotes(sent).drop("text"), "parsed-messages")
    links = written(link_replies(parsed), "reply-links")
    turns = parsed.select("id", "turn").groupBy("id").agg(F.first("turn").alias("turn"))
    placed = (links.join(thread_positions(links), "id")
              .join(turns.select(F.col("id").alias("parent"), F.col("turn").alias("parent_turn")),
                    "parent")
              .join(turns.select(F.col("id").alias("root"), F.col("turn").alias("_root")), "root"))
    return (parsed.join(placed.select("id", "parent_turn", "_root", "depth"), "id", "left")
            .select("conv_id", "turn", "role", "reply", "parent_turn",
                    F.coalesce("_root", "turn").alias("root_turn"),
                    F.coalesce("depth", F.lit(0)).alias("depth"))
            .orderBy("conv_id", "root_turn", "depth", "turn"))
