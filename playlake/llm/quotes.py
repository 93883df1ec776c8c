"""Rebuild conversations from messages that quote each other.

Mail and forum replies repeat the text they answer, each line behind one
``>`` per quote level.  Quoted passages are matched by hash to the messages
that first said them, which tells what answers what, and the quotes go.
Only built-in functions run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlake.session import saved

#: Turns searched together for who said something last.
BLOCK = 1000
MARKS = r"\A[ \t]*((?:>[ \t]?)+)"


def _passage_hash(text: Column) -> Column:
    """Equal for passages that differ only in case and spacing; null if blank."""
    plain = F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def _split(text: Column) -> Column:
    """Lines with their quote level and what stands behind the marks."""
    return F.transform(F.split(text, "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, MARKS, 1), "[^>]", "")).alias("level"),
        F.regexp_replace(line, MARKS, "").alias("body")))


def _said(lines: Column, level: Column) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["body"]), "\n")


def _quotes(lines: Column) -> Column:
    """The quoted passage of every level that occurs."""
    levels = F.array_distinct(F.filter(F.transform(lines, lambda x: x["level"]), lambda n: n > 0))
    return F.transform(levels, lambda n: F.struct(n.alias("level"), _said(lines, n).alias("text")))


def link_quotes(messages: DataFrame) -> DataFrame:
    """Messages without quotes, each linked to the message it answers.

    Takes ``conv_id``, ``turn``, ``role``, ``text``.  Returns one row per
    input row: ``conv_id``, ``turn``, ``role``, ``text`` (own words only; null
    text: empty), ``quote_levels`` (deepest nesting), ``reply_to`` (turn of the
    last message in the conversation, before this one, that said a quoted
    passage, whole or a line of it; the outermost quote level with a match
    decides, in it the longest match, then the latest; null: none) and ``thread`` (the turn at the end of the chain of
    replies, its own if it answers nothing).  Ordered by ``conv_id``,
    ``thread``, ``turn``, so that in every thread a message follows the one it
    answers.  Rows without ``conv_id`` or ``turn`` answer nothing.
    """
    lines = saved(messages.select("conv_id", "turn", "role", _split(F.coalesce("text", F.lit(""))).alias("lines"))
                  .select("conv_id", "turn", "role", F.btrim(_said(F.col("lines"), F.lit(0)), F.lit(" \t\r\n")).alias("own"),
                          _quotes(F.col("lines")).alias("quotes"),
                          F.array_max(F.transform("lines", lambda x: x["level"])).alias("quote_levels")))

    def passages(texts: DataFrame) -> DataFrame:
        every = F.array_distinct(F.concat(F.array("text"), F.split("text", "\n")))
        return (texts.where("text != ''").select("conv_id", "turn", "level", F.explode(every).alias("passage"))
                .select("conv_id", "turn", "level", _passage_hash(F.col("passage")).alias("digest"),
                        F.length("passage").alias("n")).where("digest is not null"))

    own = lines.select("conv_id", "turn", F.lit(0).alias("level"), F.col("own").alias("text"))
    quoted = lines.select("conv_id", "turn", F.explode("quotes").alias("quote")).select("conv_id", "turn", "quote.*")
    best = F.min(F.struct(F.col("level"), (-F.col("n")).alias("n"), (-F.col("said")).alias("said")))["said"]
    replies = saved(_last_said(passages(own), passages(quoted)).groupBy("conv_id", "turn").agg((-best).alias("reply_to")))
    threads = _roots(replies)
    return (lines.join(replies, ["conv_id", "turn"], "left").join(threads, ["conv_id", "turn"], "left")
            .select("conv_id", "turn", "role", F.col("own").alias("text"), "quote_levels", "reply_to",
                    F.coalesce("thread", "turn").alias("thread"))
            .orderBy("conv_id", "thread", "turn"))


def _last_said(own: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` passages with the last turn before them, ``said``, that has the passage.

    Turns are searched in blocks, and what earlier blocks said last is carried
    over, so a line that every message says is ordered block by block."""
    key, block = ["conv_id", "digest"], F.floor(F.col("turn") / BLOCK).alias("block")
    said = own.select(*key, "turn", block, F.lit(None).cast("int").alias("level"), F.lit(None).cast("int").alias("n"),
                      F.col("turn").alias("said")).where("conv_id is not null and turn is not null").distinct()
    asked = quoted.select(*key, "turn", block, "level", "n", F.lit(None).cast("bigint").alias("said"))
    asked = asked.where("conv_id is not null and turn is not null")
    latest = lambda order: F.max("said").over(order.rowsBetween(Window.unboundedPreceding, -1))
    rows = saved(said.unionAll(asked))
    blocks = rows.groupBy(*key, "block").agg(F.max("said").alias("said"))
    carried = blocks.select(*key, "block", latest(Window.partitionBy(*key).orderBy("block")).alias("carried"))
    # A turn's quotes come before what it says itself.
    within = rows.withColumn("within", latest(Window.partitionBy(*key, "block").orderBy("turn", F.asc_nulls_first("said"))))
    return within.where("level is not null").join(carried, [*key, "block"]).select(
        "conv_id", "turn", "level", "n", F.coalesce("within", "carried").alias("said")).where("said is not null")


def _roots(replies: DataFrame) -> DataFrame:
    """The first turn of every reply's chain.  Each round doubles the length
    of the chains that are followed and sets aside those that have ended."""
    chain, ended = replies.select("conv_id", "turn", F.col("reply_to").alias("thread")), None
    while True:
        known = chain if ended is None else chain.unionAll(ended)
        above = known.select("conv_id", F.col("turn").alias("thread"), F.col("thread").alias("higher"))
        longer = saved(chain.join(above, ["conv_id", "thread"], "left"))
        done = longer.where("higher is null").select("conv_id", "turn", "thread")
        ended = done if ended is None else ended.unionAll(done)
        following = longer.where("higher is not null")
        if following.isEmpty():
            return ended
        chain = following.select("conv_id", "turn", F.col("higher").alias("thread"))
