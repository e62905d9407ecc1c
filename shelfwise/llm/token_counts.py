"""Token counts of a unigram tokenizer, without making the tokens.

An automaton lists every vocabulary entry that occurs in a text. The best
segmentation is the one with the highest sum of scores; for a count, each
position needs only the best sum up to it and that segmentation's length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.words import Remembered

#: Stands for a space in vocabulary entries.
SPACE = "▁"
#: How far an unknown character scores below the worst entry.
UNKNOWN_PENALTY = 10.0

#: Bytes of text parts and their counts that a task remembers.
REMEMBERED = 160 << 20


def read_vocabulary(model_file: str) -> list[tuple[str, float]]:
    """The entries of a sentencepiece model file that text can match, and their scores.

    Control marks such as ``<s>`` and the names of single bytes are no text.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return [(model.id_to_piece(i), model.get_score(i)) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]


def count_tokens(docs: DataFrame, vocabulary: list[tuple[str, float]]) -> DataFrame:
    """``doc_id`` of each document and the number of tokens of its text, ``n_tokens``.

    The count is that of a unigram tokenizer over ``vocabulary`` that writes a
    space as ``▁``, puts one before the text, and writes characters without an
    entry as their UTF-8 bytes. Of segmentations with equal scores it takes the
    one whose last entry is the longest, at each position. A null or empty text
    has no tokens.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_count(vocabulary), "doc_id long, n_tokens long")


class TokenCounter(Remembered):
    """Number of tokens of each part of a text that no vocabulary entry crosses the ends of."""

    def __init__(self, vocabulary: list[tuple[str, float]]) -> None:
        super().__init__(REMEMBERED)
        self.automaton = ahocorasick.Automaton()
        for piece, score in vocabulary:
            if piece:
                self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.unknown = min(score for _, score in vocabulary) - UNKNOWN_PENALTY
        crossed = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece, _ in vocabulary)
        self.parts = re.compile(".+" if crossed else f"{SPACE}*[^{SPACE}]+|{SPACE}+", re.DOTALL)

    def __missing__(self, part: str) -> int:
        return self.keep(part, self._tokens(part))

    def _tokens(self, part: str) -> int:
        score, tokens = [0.0] + [-np.inf] * len(part), [0] * (len(part) + 1)
        longest = [0] * (len(part) + 1)
        matches = self.automaton.iter(part)
        end, (length, gain) = next(matches, (len(part), (0, 0.0)))
        for at in range(1, len(part) + 1):
            single = False
            while end == at - 1:
                start = at - length
                single |= length == 1
                total = score[start] + gain
                if total > score[at] or total == score[at] and length > longest[at]:
                    score[at], tokens[at], longest[at] = total, tokens[start] + 1, length
                end, (length, gain) = next(matches, (len(part), (0, 0.0)))
            if not single and (total := score[at - 1] + self.unknown) > score[at]:
                score[at], tokens[at], longest[at] = total, tokens[at - 1] + len(part[at - 1].encode()), 1
        return tokens[-1]

    def of(self, text: str | None) -> int:
        if not text:
            return 0
        text = text.replace(" ", SPACE)
        return sum(map(self.__getitem__, self.parts.findall(text if text[0] == SPACE else SPACE + text)))


def _count(vocabulary: list[tuple[str, float]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(vocabulary)
        for batch in batches:
            yield pa.record_batch([batch.column("doc_id"), pa.array([counter.of(t) for t in batch.column("text").to_pylist()], pa.int64())], names=["doc_id", "n_tokens"])

    return run
