"""Conversations put together from messages that quote each other.

A reply often carries what it answers as lines that start with ``>``, once for
each level. The quoted paragraphs name the message they come from, wherever it
is, so no headers are needed to find the order of replies.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate, groupby

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.llm.storage import stored

_QUOTE = re.compile(r"(?:[ \t]?>)+")
_PARSED = "message_id long, text string, own array<long>, quoted array<struct<level: int, matched: int, n_words: int, passage: long>>"


def thread_messages(messages: DataFrame) -> DataFrame:
    """Link messages to what they quote and take the quotes out.

    ``messages`` needs ``message_id``, which grows with the time of sending, and
    ``text``. A quoted passage is a paragraph of lines of one quote level; case
    and white space don't count when it is compared with the paragraphs that
    messages wrote themselves. Its original is an earlier message that wrote it.
    If several did, it is the one whose own quotes equal the reply's deeper ones
    for the most levels, then the latest. Of the originals of several passages a
    message answers the one quoted at the lowest level, then the one with the
    most such levels, then with the longest passage, then the latest. Later
    messages never change what a message answers.

    Returns for each row ``conversation_id`` (the first message that its chain
    of replies leads to), ``depth`` (replies from there), ``message_id``,
    ``reply_to`` (null for a first message) and ``text`` without quotes. In the
    order of ``conversation_id`` and ``message_id``, each message comes after
    the one it answers.

    A null text counts as empty. Rows that repeat a ``message_id`` are each
    returned, with one ``reply_to``. A null ``message_id`` is a conversation of
    its own.
    """
    parsed = stored(messages.select(F.col("message_id").cast("long"), "text").mapInArrow(_parse, _PARSED), "parsed-messages")
    named = parsed.where("message_id IS NOT NULL")
    answered = _latest_originals(named.select("message_id", F.explode("own").alias("passage")), named.select("message_id", F.inline("quoted")))
    replies = answered.groupBy("message_id").agg(F.max_by("original", F.struct(-F.col("level"), "matched", "n_words", "original")).alias("reply_to"))
    threads = _to_first(stored(replies, "replies"))
    return parsed.join(threads, "message_id", "left").select(F.coalesce("first", "message_id").alias("conversation_id"), F.coalesce("depth", F.lit(0)).cast("long").alias("depth"), "message_id", "reply_to", "text")


def _latest_originals(wrote: DataFrame, quoted: DataFrame) -> DataFrame:
    """``quoted`` with the latest earlier message that wrote each passage as ``original``; passages without one go.

    Both are sorted together by passage and message and cut into ranges, so a
    passage that very many messages hold is spread over several. Each range
    takes over the latest original of the passage that the one before ended in.
    """
    # a message's quotes come before what it wrote, so it never answers itself
    both = quoted.withColumn("original", F.lit(None).cast("long")).unionByName(wrote.withColumn("original", F.col("message_id")), allowMissingColumns=True)
    ranged = stored(both.orderBy("passage", "message_id", "original").withColumn("range", F.spark_partition_id()), "sorted-passages")
    ends = ranged.groupBy("range").agg(F.max(F.struct("passage", "original")).alias("end")).select("range", "end.*")
    following = F.lead("range").over(Window.orderBy("range"))
    taken_over = ends.select(following.alias("range"), "passage", F.max("original").over(Window.partitionBy("passage").orderBy("range")).alias("before"))
    inside = Window.partitionBy("range", "passage").orderBy("message_id", "original").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    latest = ranged.withColumn("latest", F.max("original").over(inside)).where("original IS NULL")
    return latest.join(F.broadcast(taken_over), ["range", "passage"], "left").select(*quoted.columns, F.coalesce("latest", "before").alias("original")).where("original IS NOT NULL")


def _to_first(replies: DataFrame) -> DataFrame:
    """Follows each chain of replies to its start; every round doubles the steps that are known, and leaves out the chains that have ended."""
    going = replies.select("message_id", "reply_to", F.col("reply_to").alias("first"), F.lit(1).cast("long").alias("depth"))
    ended = going.limit(0)
    while True:
        further = ended.union(going).select(F.col("message_id").alias("first"), F.col("first").alias("next"), F.col("depth").alias("more"))
        joined = going.join(further, "first", "left")
        step = stored(joined.select("message_id", "reply_to", F.coalesce("next", "first").alias("first"), (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")), "reply-chains")
        ended, going = ended.union(step.where("NOT moved").drop("moved")), step.where("moved").drop("moved")
        if going.isEmpty():
            return ended


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """The text without quoted lines, and all paragraphs with their quote levels (0: written here)."""
    lines = []
    for line in text.split("\n"):
        marks = _QUOTE.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    paragraphs = [(level, " ".join(" ".join(line for _, line in run).lower().split())) for (level, blank), run in groupby(lines, lambda x: (x[0], not x[1].strip())) if not blank]
    return "\n".join(line for level, line in lines if level == 0).strip(), paragraphs


def _hash(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) - (1 << 63)


def _with_quotes(passage: str, levels: list[int]) -> list[int]:
    """Hashes of a passage alone, with the first of the quote levels below it, with the first two, and so on."""
    return list(accumulate(levels, lambda above, level: _hash(f"{above} {level}"), initial=_hash(passage)))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    quotes = pa.list_(pa.struct([("level", pa.int32()), ("matched", pa.int32()), ("n_words", pa.int32()), ("passage", pa.int64())]))
    for batch in batches:
        texts, own, quoted = [], [], []
        for text in batch.column("text").to_pylist():
            kept, paragraphs = split_quotes(text or "")
            by_level: dict[int, list[str]] = {}
            for level, passage in paragraphs:
                by_level.setdefault(level, []).append(passage)
            wrote = by_level.pop(0, [])
            levels = sorted(by_level)
            hashes = [_hash("\n".join(by_level[level])) for level in levels]
            texts.append(kept)
            own.append([h for p in wrote for h in _with_quotes(p, hashes)])
            quoted.append([{"level": level, "matched": n, "n_words": p.count(" ") + 1, "passage": h} for i, level in enumerate(levels, 1) for p in by_level[level] for n, h in enumerate(_with_quotes(p, hashes[i:]))])
        yield pa.record_batch([batch.column("message_id"), pa.array(texts, pa.string()), pa.array(own, pa.list_(pa.int64())), pa.array(quoted, quotes)], names=["message_id", "text", "own", "quoted"])
