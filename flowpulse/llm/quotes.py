"""Turn messages that quote each other into reply-ordered conversations without the quotes.

Quoted lines are marked by ">" once for each level. A quoted passage belongs to the last message before that said it in the
same thread; the message that a reply quotes most, by length, is the one it answers. Quotes within quotes count where the
outer ones are of nothing known. DataFrame operations only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowpulse.llm.tables import stored

_MARKS = r"^(\s*(?:>\s?)+)"


def normalised_hash(line: Column) -> Column:
    """Hash of a line without regard to letter case, punctuation and blanks; null if nothing else is in it."""
    plain = F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", "")
    return F.when(plain != "", F.unhex(F.sha2(plain, 256)))


def parse_quotes(text: str) -> Column:
    """The lines of a text with their quote level, 0 for the author's own, and without the marks."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, _MARKS, 1)
        return F.struct(F.length(F.regexp_replace(marks, r"[^>]", "")).alias("level"), F.regexp_replace(line, _MARKS, "").alias("line"))

    return F.transform(F.split(F.coalesce(F.col(text).cast("string"), F.lit("")), "\r?\n"), parsed)


def climb(paths: DataFrame) -> DataFrame:
    """``paths`` (thread, turn, reply_to, up, depth) with up moved to the first message, and depth counted on the way.

    Each round doubles the steps, so very long conversations take few rounds; messages that have arrived wait.
    """
    columns = ["thread", "turn", "reply_to", "up", "depth"]
    moving = stored(paths, "reply-paths")
    arrived = moving.where("up = turn")
    moving = moving.where("up <> turn")
    while not moving.isEmpty():
        above = arrived.withColumn("done", F.lit(True)).union(moving.withColumn("done", F.lit(False)))
        above = above.select("thread", F.col("turn").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"), "done")
        climbed = stored(moving.join(above, ["thread", "up"]).select("thread", "turn", "reply_to", F.col("next").alias("up"), (F.col("depth") + F.col("more")).alias("depth"), "done"), "reply-paths")
        arrived = arrived.union(climbed.where("done").select(columns))
        moving = climbed.where("not done").select(columns)
    return arrived


def link_replies(messages: DataFrame, thread: str = "conv_id", order: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The messages as conversations: thread, turn, role, text without quotes, reply_to, first_turn and depth.

    reply_to is the turn of the answered message, first_turn that of the conversation's first message, and depth the number
    of replies between; sorted by thread, first_turn, depth and turn, the messages read as conversations. Messages that
    quote nothing known begin one. A message is known by thread and turn: where several rows share them, the one with the
    greatest text stays. Rows with a null thread or turn are left out; null texts are empty.
    """
    rows = messages.select(F.col(thread).alias("thread"), F.col(order).alias("turn"), F.col(role).alias("role"), parse_quotes(text).alias("lines"))
    known = rows.where("thread is not null and turn is not null").groupBy("thread", "turn").agg(F.max(F.struct("lines", "role")).alias("message"))
    parsed = stored(known.select("thread", "turn", "message.role", "message.lines"), "parsed-messages")
    passages = stored(parsed.select("thread", "turn", F.inline("lines")).select("thread", "turn", "level", normalised_hash(F.col("line")).alias("said"), F.length("line").alias("size")).where("said is not null"), "passages")

    lines = passages.groupBy("thread", "said", "turn", "level").agg(F.sum("size").alias("size"))
    # A message's own lines come after its quotes, so that it never quotes itself.
    before = Window.partitionBy("thread", "said").orderBy("turn", F.col("level") == 0).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    origin = F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(before)
    votes = lines.withColumn("origin", origin).where("level > 0 and origin is not null").groupBy("thread", "turn", "level", "origin").agg(F.sum("size").alias("size"))
    replies = votes.groupBy("thread", "turn").agg(F.max(F.struct(-F.col("level"), "size", "origin"))["origin"].alias("reply_to"))

    start = parsed.select("thread", "turn").join(replies, ["thread", "turn"], "left")
    paths = climb(start.select("thread", "turn", "reply_to", F.coalesce("reply_to", "turn").alias("up"), F.col("reply_to").isNotNull().cast("long").alias("depth")))

    own = F.regexp_replace(F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n"), r"^\s+|\s+$", "")
    return parsed.select("thread", "turn", "role", own.alias("text")).join(paths, ["thread", "turn"]).select("thread", "turn", "role", "text", "reply_to", F.col("up").alias("first_turn"), "depth")
