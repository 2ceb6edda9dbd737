"""Builds conversations from messages that quote each other.

Lines that start with ``>`` are quotations, one level for each mark.  A quoted passage is looked up, by a hash of its
words, among what messages say themselves.  Of several that said the same, the one quoted is the first that answered what
the next level quotes, or else the first of all.  The message quoted most on the first level that names one is the parent,
and parents lead to the message that began the conversation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch

_MARKS = r"^\s*((?:>\s?)*)"


def _passages(messages: DataFrame) -> DataFrame:
    """``message_id, sent, level, line``: every line with the number of quotation marks before it."""
    lines = messages.select("message_id", "sent", F.explode(F.split("text", "\n")).alias("raw"))
    return lines.select("message_id", "sent", F.regexp_count(F.regexp_extract("raw", _MARKS, 1), F.lit(">")).alias("level"), F.regexp_replace("raw", _MARKS, "").alias("line"))


def _same(line: Column) -> Column:
    """Equal for passages that differ in case, punctuation or white space alone; null if no word is left."""
    words = F.trim(F.regexp_replace(F.lower(line), r"[^\p{L}\p{N}]+", " "))
    return F.when(words != "", F.sha2(words, 256))


def _own_text(text: Column) -> Column:
    kept = F.filter(F.split(text, "\n"), lambda line: ~F.rlike(line, F.lit(r"^\s*>")))
    return F.trim(F.array_join(kept, "\n"))


def _most_quoted(quoted: DataFrame) -> DataFrame:
    """``message_id, level, n, first``: the message that most passages on each level of a message come from."""
    votes = quoted.groupBy("message_id", "level", "first").agg(F.count("*").alias("n"))
    return votes.groupBy("message_id", "level").agg(F.max(F.struct("n", "first")).alias("most")).select("message_id", "level", "most.*")


def build_conversations(messages: DataFrame) -> DataFrame:
    """Conversations of ``messages(message_id, sent, text)``, in reply order and without quotations.

    Returns ``conversation_id`` (the message that began it), ``depth`` (replies since), ``sent``, ``message_id``,
    ``parent_id`` and ``text``, sorted by the first four.  A message that quotes nothing known, or has no text, begins
    a conversation.  Only messages sent earlier can be quoted.  Rows without
    ``message_id`` or ``sent`` are conversations of their own.
    """
    scratch = Scratch(messages.sparkSession, "quotations")
    messages = messages.select(F.col("message_id").cast("bigint").alias("message_id"), "sent", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    passages = _passages(messages.where("message_id is not null and sent is not null")).withColumn("same", _same(F.col("line"))).where("same is not null")
    # One row for each passage, however many messages contain it.
    said = passages.where("level = 0").groupBy("same").agg(F.min(F.struct("sent", "message_id")).alias("first"))
    quoted = passages.where("level > 0").join(said, "same").where(F.col("first") < F.struct("sent", "message_id"))
    # What each level answers: the message that the level below it quotes.
    answered = scratch.keep(_most_quoted(quoted).select("message_id", (F.col("level") - 1).alias("level"), F.col("first.message_id").alias("answered")), "answered")
    replies = passages.where("level = 0").join(answered, ["message_id", "level"]).groupBy("same", "answered").agg(F.min(F.struct("sent", "message_id")).alias("reply"))
    quoted = quoted.join(answered, ["message_id", "level"], "left").join(replies, ["same", "answered"], "left")
    earlier = F.when(F.col("reply") < F.struct("sent", "message_id"), F.col("reply"))
    quoted = quoted.select("message_id", "level", F.coalesce(earlier, "first").alias("first"))
    parents = _most_quoted(quoted).groupBy("message_id").agg(F.min_by("first", "level")["message_id"].alias("parent_id"))

    links = scratch.keep(parents.select("message_id", "parent_id", F.col("parent_id").alias("root"), F.lit(1).alias("depth")), "links-0")
    round_no = 0
    # Each round doubles the distance to the ancestor known, until all have arrived at one without a parent.
    while True:
        above = links.select(F.col("message_id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("further"))
        moved = links.join(above, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        round_no += 1
        links = scratch.keep(moved.select("message_id", "parent_id", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")), f"links-{round_no}")
    found = messages.join(links, "message_id", "left").select(
        F.coalesce("root", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).alias("depth"), "sent", "message_id", "parent_id", _own_text(F.col("text")).alias("text"))
    return found.repartitionByRange("conversation_id", "depth", "sent", "message_id").sortWithinPartitions("conversation_id", "depth", "sent", "message_id")
