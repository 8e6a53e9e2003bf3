"""Linking quotations in messages to the messages they quote.

Lines that begin with ``>`` are quoted, once for each sign. Neighbouring lines of one level are a passage, and a passage is
known by its sentences, so that it is found however a mail program has wrapped it. Its lines count as well, for lists and
other text without sentences. Each is looked up in the nearest earlier message of its conversation that says it in its own
words. The message whose words a reply quotes most at the first level is the one it answers. What remains are conversations
in reply order without quotes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.llm.textarrays import keep_table

SLICE_TURNS = 1_000
_QUOTED = r"\A\s*>"
_SENTENCE_END = r"(?<=[.!?…。！？]) "


def _lines(text: Column) -> Column:
    """Level and words of each line, without regard to case, quote signs and white space."""
    def line(raw: Column) -> Column:
        said = F.ltrim(raw, F.lit(" >"))
        signs = F.substr(raw, F.lit(1), F.length(raw) - F.length(said))
        return F.struct(F.length(F.replace(signs, F.lit(" "))).alias("level"), F.rtrim(said).alias("said"))

    return F.transform(F.split(F.lower(F.regexp_replace(text, r"[^\S\n]+", " ")), "\n"), line)


def _passages(lines: Column) -> Column:
    """Neighbouring lines of one level as one, after as many signs as they have levels. Blank lines part passages."""
    def joined(line: Column, i: Column) -> Column:
        before = F.get(lines, i - 1)
        goes_on = (before["level"] == line["level"]) & (before["said"] != "") & (line["said"] != "")
        return F.when(goes_on, F.concat(F.lit(" "), line["said"])).otherwise(
            F.concat(F.lit("\n"), F.repeat(F.lit(">"), line["level"]), line["said"]))

    return F.split(F.array_join(F.transform(lines, joined), ""), "\n")


def _sentences(passage: Column) -> Column:
    said = F.ltrim(passage, F.lit(">"))
    level = F.length(passage) - F.length(said)
    return F.transform(F.split(said, _SENTENCE_END), lambda x: F.struct(level.alias("level"), x.alias("said")))


def _pieces(messages: DataFrame) -> DataFrame:
    """Each line and sentence of a message once for each level at which it stands there."""
    lines = messages.withColumn("lines", _lines(F.col("text")))
    both = lines.select("thread", "turn", F.explode(F.array(
        F.struct(F.lit(True).alias("is_line"), F.col("lines").alias("pieces")),
        F.struct(F.lit(False).alias("is_line"), F.flatten(F.transform(_passages(F.col("lines")), _sentences)).alias("pieces")))).alias("x"))
    pieces = both.select("thread", "turn", "x.is_line", F.explode("x.pieces").alias("piece")).where("piece.said != ''")
    chars = F.length("piece.said")
    return pieces.groupBy("thread", "turn", F.col("piece.level").alias("level"), F.xxhash64("piece.said").alias("hash")).agg(
        F.max(F.when(F.col("is_line"), chars)).alias("line_chars"), F.max(F.when(~F.col("is_line"), chars)).alias("sentence_chars"))


def _with_origin(pieces: DataFrame) -> DataFrame:
    """Quoted pieces with the latest earlier turn that says them (``origin``). Long conversations are cut into slices, and
    what earlier slices say last enters each as one more row, so that no phrase of a conversation is one task."""
    keys = ["thread", "hash", "slice"]
    sliced = pieces.withColumns({"slice": F.floor(F.col("turn") / SLICE_TURNS), "said_at": F.when(F.col("level") == 0, F.col("turn"))})
    earlier = Window.partitionBy("thread", "hash").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = sliced.groupBy(keys).agg(F.max("said_at").alias("said_at")).withColumn("said_at", F.max("said_at").over(earlier))
    before = Window.partitionBy(keys).orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    return sliced.unionByName(carried.where("said_at is not null"), allowMissingColumns=True).withColumn(
        "origin", F.max("said_at").over(before)).where("level > 0 and origin is not null")


def own_words(text: Column) -> Column:
    """A message without its quoted lines."""
    return F.trim(F.array_join(F.filter(F.split(text, "\r?\n"), lambda x: ~x.rlike(_QUOTED)), "\n"))


def _threads(replies: DataFrame) -> DataFrame:
    """The first message (``root``) above each reply and the number of replies up to it (``depth``). Each round doubles
    the distance that a message looks up; those that have met their root stay out of later rounds."""
    moving = replies.select("thread", "turn", F.col("parent").alias("root"), F.lit(1).cast("long").alias("depth"), F.lit(False).alias("ended"))
    ended = moving.where("false")
    while True:
        above = ended.unionByName(moving).select("thread", F.col("turn").alias("root"), F.col("root").alias("higher"),
                                                 F.col("depth").alias("more"), F.col("ended").alias("at_root"))
        step = keep_table(moving.join(above, ["thread", "root"], "left").select(
            "thread", "turn", F.coalesce("higher", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("at_root", F.lit(True)).alias("ended")), "threads")
        ended, moving = ended.unionByName(step.where("ended")), step.where("not ended")
        if moving.isEmpty():
            return ended.drop("ended")


def link_quotations(df: DataFrame, thread: str = "conv_id", turn: str = "turn", text: str = "text") -> DataFrame:
    """Add to every message ``own_text``, ``parent`` (the turn it answers), ``root``, ``depth`` and ``quotes``: for each level
    of quotation the ``turn`` most quoted there and the ``chars`` quoted from it.

    A message that quotes nothing known begins a thread of its own: no parent, depth 0. Repeated rows of a turn count as
    one message. Null texts have no words; messages without a turn or conversation are neither quoted nor linked.
    """
    messages = df.select(F.col(thread).alias("thread"), F.col(turn).cast("long").alias("turn"), F.col(text).alias("text"))
    pieces = keep_table(_pieces(messages.where("thread is not null and turn is not null")), "quoted-pieces")
    linked = _with_origin(pieces).groupBy("thread", "turn", "level", "origin").agg(
        F.greatest(F.sum("line_chars"), F.sum("sentence_chars")).alias("chars"))
    levels = linked.groupBy("thread", "turn", "level").agg(F.max(F.struct("chars", "origin")).alias("most"))
    quote = F.struct("level", F.col("most.origin").alias("turn"), F.col("most.chars").alias("chars"))
    replies = keep_table(levels.groupBy("thread", "turn").agg(F.array_sort(F.collect_list(quote)).alias("quotes")).withColumn(
        "parent", F.when(F.col("quotes")[0]["level"] == 1, F.col("quotes")[0]["turn"])), "replies")
    above = _threads(replies.where("parent is not null"))
    found = replies.join(above, ["thread", "turn"], "left").select(
        F.col("thread").alias("_thread"), F.col("turn").alias("_turn"), "quotes", "parent", "root", "depth")
    # plain columns, not one struct, so that a caller who needs few of them moves only those
    kept = {c: f"_column_{i}" for i, c in enumerate(df.columns) if c not in ("own_text", "parent", "root", "depth", "quotes")}
    messages = df.select(*[F.col(f"`{c}`").alias(inner) for c, inner in kept.items()], F.col(thread).alias("_thread"),
                         F.col(turn).cast("long").alias("_turn"), own_words(F.col(text)).alias("own_text"))
    return messages.join(found, ["_thread", "_turn"], "left").select(
        *[F.col(inner).alias(c) for c, inner in kept.items()], "own_text", "parent", F.coalesce("root", "_turn").alias("root"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "quotes")


def reply_order(linked: DataFrame, thread: str = "conv_id", turn: str = "turn") -> DataFrame:
    """Messages sorted so that each thread is together and a reply follows what it answers."""
    return linked.orderBy(thread, "root", "depth", turn)
