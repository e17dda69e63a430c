"""Conversations rebuilt from what replies quote.

Lines that begin with ``>`` quote an earlier message, one mark for each level.  Every quoted line is
a passage; its words are hashed and joined to the messages that wrote it.  The least nested passage
that is found names the message replied to, and following those links upwards gives each message
its thread and its depth in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexalign.session import reliable_checkpoint

MARKS = r"^[ \t]*(>[> \t]*)?"


def _lines(text: Column) -> Column:
    """Each line's quote level, its words' hash (null without words) and what follows the marks."""

    def parse(line: Column) -> Column:
        body = F.regexp_replace(line, MARKS, "")
        words = F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " "))
        level = F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">"))
        return F.struct(level.alias("level"), F.when(words != "", F.xxhash64(words)).alias("passage"), line.alias("line"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"\r\n?|\n"), parse)


def _ancestors(links: DataFrame) -> DataFrame:
    """``message, root, depth`` from ``message, parent``, doubling the distance seen each round."""
    links = reliable_checkpoint(links.select("message", F.col("parent").alias("root"), F.lit(1).alias("depth")))
    while True:
        above = links.select(F.col("message").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"))
        joined = reliable_checkpoint(links.join(above, "root", "left"))
        links = joined.select("message", F.coalesce("next", "root").alias("root"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"))
        if joined.where("next is not null").isEmpty():
            return links


def thread_replies(messages: DataFrame, scope: list[str], order: str) -> DataFrame:
    """``messages`` without quotes in ``text``, with ``reply_to``, ``thread``, ``depth``, ``n_quoted``.

    A passage is looked for among the messages that agree in the columns ``scope``, and counts as
    written by the first of them by ``order``; only earlier messages can be quoted.  ``reply_to``
    and ``thread`` are values of ``order``: of the message replied to and of the thread's first one.
    Sorted by ``scope``, ``thread``, ``depth`` and ``order``, a conversation reads in reply order.
    A message that quotes nothing known starts a thread; so does one with a null in ``scope`` or
    ``order``, and nothing links to it.  A null text counts as empty.  Repeated rows are all kept.
    """
    known = F.col(order).isNotNull()
    for column in scope:
        known &= F.col(column).isNotNull()
    lines = _lines(F.col("text"))
    spoken = F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"])
    worded = F.filter("lines", lambda x: x["passage"].isNotNull())
    parsed = reliable_checkpoint(
        messages.select(F.struct("*").alias("row"), F.when(known, F.xxhash64(*scope)).alias("scope"), lines.alias("lines"))
        .select(
            F.monotonically_increasing_id().alias("message"), "row", "scope", F.col(f"row.{order}").alias("at"),
            F.array_distinct(F.transform(worded, lambda x: F.struct(x["level"].alias("level"), x["passage"].alias("passage")))).alias("passages"),
            F.regexp_replace(F.array_join(spoken, "\n"), r"^\s+|\s+$", "").alias("own"),
        )
    )
    passages = parsed.where("scope is not null").select("message", "scope", "at", F.explode("passages").alias("p")).select("message", "scope", "at", "p.*")
    written = passages.where("level = 0").groupBy("scope", "passage").agg(F.min(F.struct("at", "message")).alias("original"))
    links = reliable_checkpoint(
        passages.where("level > 0").join(written, ["scope", "passage"]).where(F.col("original.at") < F.col("at"))
        .groupBy("message").agg(F.max(F.struct(-F.col("level"), F.col("original"))).alias("best"))
        .select("message", "best.original.message", F.col("best.original.at").alias("reply_to")).toDF("message", "parent", "reply_to")
    )
    roots = _ancestors(links).join(parsed.select(F.col("message").alias("root"), F.col("at").alias("thread")), "root")
    threads = links.select("message", "reply_to").join(roots.select("message", "thread", "depth"), "message")
    kept = [F.col("own").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in messages.columns]
    quoted = F.size(F.filter("passages", lambda p: p["level"] > 0))
    return parsed.join(threads, "message", "left").select(
        *kept, "reply_to", F.coalesce("thread", "at").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"), quoted.alias("n_quoted")
    )
