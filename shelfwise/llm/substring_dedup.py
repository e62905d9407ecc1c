"""Removal of long passages that an earlier document already holds.

Comparing every run of words of every document would shuffle a row per word.
Instead, short runs are hashed only at *cover positions*: positions whose
remainder modulo ``PERIOD`` lies in a difference cover. Whatever the offset
between two copies of a passage, some position of the passage is a cover
position in both copies. So two documents that share a long passage also share
an anchor there, and only text around shared anchors is compared in full.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.llm.storage import stored
from shelfwise.llm.words import per_document, run_hashes, text_key, word_hashes

#: Every remainder modulo 31 is a difference of two of these six numbers.
PERIOD, COVER = 31, (0, 1, 3, 8, 12, 18)

_NO_ID = 2**63 - 1
_SECOND_BASE = 0xD6E8FEB86659FD93
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def drop_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Cut passages of ``window`` or more words that also occur in a document with a smaller id.

    ``docs`` needs ``doc_id`` and ``text``; all other columns pass through.
    Words are runs of anything but ASCII white space, compared unchanged. A
    word goes if it lies in a run of ``window`` words that also starts in a
    document with a smaller ``doc_id``, judged on the input texts. The text
    between cuts stays as it is, and the parts are joined by one space.

    Adds ``n_words`` and ``n_removed`` (replacing input columns of those
    names). A null or empty text has no words and stays. Rows that share a
    ``doc_id`` don't remove each other's text. A null ``doc_id`` counts as
    larger than any other. ``window`` must be more than ``PERIOD``.
    """
    if window <= PERIOD:
        raise ValueError(f"window must be more than {PERIOD} words")
    source = docs.select(F.coalesce("doc_id", F.lit(_NO_ID)).cast("long").alias("doc"), text_key().alias("key"), F.col("text").cast("binary").alias("text"))

    anchors = stored(source.mapInArrow(per_document(_anchors(window), _ANCHOR), _ddl(_ANCHOR)), "passage-anchors")
    shared = stored(_in_several(anchors, "anchor").select("anchor"), "shared-anchors")
    near = stored(anchors.join(shared, "anchor", "left_semi").groupBy("key").agg(F.collect_set("at").alias("anchors")), "documents-to-compare")

    runs = stored(source.join(near, "key").select("doc", "key", "text", "anchors").mapInArrow(per_document(_runs(window), _RUN), _ddl(_RUN)), "passage-runs")
    repeated = stored(_in_several(runs, "run", "check"), "repeated-runs")
    cuts = stored(runs.join(repeated, ["run", "check"]).where("doc > first").groupBy("key").agg(F.collect_set("at").alias("cuts")), "passages-to-cut")

    rows = docs.select(F.struct("*").alias("row"), text_key().alias("key")).join(cuts, "key", "left").select("row", "cuts")
    schema = T.StructType([*rows.select("row").schema, T.StructField("text", T.BinaryType()), T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    done = rows.mapInArrow(_cut(window), schema)
    made = {"text": F.col("text").cast("string"), "n_words": F.col("n_words"), "n_removed": F.col("n_removed")}
    kept = [made.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns]
    return done.select(*kept, *(c for c in ("n_words", "n_removed") if c not in docs.columns))


_ANCHOR = pa.schema([("anchor", pa.int64()), ("doc", pa.int64()), ("key", pa.int64()), ("at", pa.int32())])
_RUN = pa.schema([("run", pa.int64()), ("check", pa.int32()), ("doc", pa.int64()), ("key", pa.int64()), ("at", pa.int32())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"`{f.name}` {'int' if f.type == pa.int32() else 'long'}" for f in schema)


def _in_several(rows: DataFrame, *by: str) -> DataFrame:
    """The hashes that occur in more than one document, with the smallest document id as ``first``."""
    return rows.groupBy(*by).agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")


def _anchors(window: int) -> Callable[[int, int, bytes | None], tuple | None]:
    size = window - PERIOD + 1

    def make(doc: int, key: int, text: bytes | None) -> tuple | None:
        words = text.split() if text else []
        if len(words) < window:
            return None
        found = run_hashes(word_hashes(words), size)
        at = (np.arange(0, len(found), PERIOD)[:, None] + np.array(COVER)).ravel()
        at = at[at < len(found)]
        return found[at], np.full(len(at), doc), np.full(len(at), key), at.astype(np.int32)

    return make


def _runs(window: int) -> Callable[[int, int, bytes, list[int]], tuple | None]:
    """Hashes of the runs of ``window`` words that hold a shared anchor."""

    def make(doc: int, key: int, text: bytes, anchors: list[int]) -> tuple | None:
        hashes = word_hashes(text.split())
        at = np.flatnonzero(_covered(np.maximum(np.array(anchors) - PERIOD + 1, 0), np.array(anchors) + 1, len(hashes) - window + 1))
        check = (run_hashes(hashes, window, _SECOND_BASE)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
        return run_hashes(hashes, window)[at], check, np.full(len(at), doc), np.full(len(at), key), at.astype(np.int32)

    return make


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the half-open ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, np.minimum(starts, size), 1)
    np.add.at(steps, np.minimum(ends, size), -1)
    return np.cumsum(steps[:-1]) > 0


def _cut(window: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def one(text: bytes | None, cuts: list[int] | None) -> tuple[bytes | None, int, int]:
        if not cuts:
            return text, len(text.split()) if text else 0, 0
        spans = [m.span() for m in _WORD.finditer(text)]
        starts = np.array(cuts)
        gone = _covered(starts, starts + window, len(spans))
        edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
        parts = [text[spans[a][0] : spans[b - 1][1]] for a, b in zip(edges[::2], edges[1::2], strict=True)]
        return b" ".join(parts), len(spans), int(gone.sum())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            texts = row.field("text").cast(pa.binary()).to_pylist()
            text, words, removed = zip(*map(one, texts, batch.column("cuts").to_pylist()), strict=True) if texts else ((), (), ())
            yield pa.record_batch([row, pa.array(text, pa.binary()), pa.array(words, pa.int64()), pa.array(removed, pa.int64())], names=["row", "text", "n_words", "n_removed"])

    return run
