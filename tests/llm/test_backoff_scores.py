"""Language-model scores against probabilities worked out word by word. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shelfwise.llm import backoff_scores
from shelfwise.llm.backoff_scores import score_texts

SCHEMA = "doc_id long, text string, score string, tokens string"


def tokens(text: str | None) -> list[str]:
    low = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", low), "\n"]


def expected(rows: list[tuple], learn, order: int, prior: float) -> Counter:
    """Scores by the definition: shares of what followed each history, shorter ones mixed in."""
    grams, histories = Counter(), Counter()
    for doc_id, text in rows:
        if learn(doc_id):
            line = [" ", *tokens(text)]
            for i in range(1, len(line)):
                for n in range(min(order, i + 1)):
                    grams[tuple(line[i - n : i + 1])] += 1
                    histories[tuple(line[i - n : i])] += 1
    learned = histories[()]
    distinct = sum(len(g) == 1 for g in grams)

    def chance(history: tuple, word: str) -> float:
        if not history:
            return (grams[(word,)] + 0.1) / (learned + 0.1 * (distinct + 1))
        return (grams[(*history, word)] + prior * chance(history[1:], word)) / (histories[history] + prior)

    found = Counter()
    for doc_id, text in rows:
        line = [" ", *tokens(text)]
        score = sum(math.log10(chance(tuple(line[max(0, i - order + 1) : i]), line[i])) for i in range(1, len(line)))
        base = sum(math.log10(chance((), w)) for w in line[1:])
        found[(doc_id, len(line) - 1, sum(grams[(w,)] > 0 for w in line[1:]), learned, round(base, 6), round(score, 6))] += 1
    return found


def found(df) -> Counter:
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert df.columns == list(columns)
    return Counter((*r[:4], round(r[4], 6), round(r[5], 6)) for r in df.collect())


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    pick = random.Random(5)
    words = ["a", "A", "b", "ÉA", "éa", "the", "The", "x.y", " ", " z", "tail"]
    texts = [" ".join(pick.choices(words, weights=range(1, 12), k=pick.randint(1, 60))) for _ in range(60)]
    odd = [None, "", " \t\n\x0b\x0c\r ", "tail", "never\tseen", texts[0], texts[0], " ".join(pick.choices(words, k=20_000))]
    rows = list(enumerate(texts + odd))
    return [*rows, rows[3], (None, texts[4])]


@pytest.mark.parametrize(("order", "batch", "group"), [(2, 500_000, 1_000_000), (2, 300, 1_000), (3, 300, 1_000), (4, 50, 5_000)])
def test_scores_follow_the_definition(spark, rows, monkeypatch, order, batch, group):
    monkeypatch.setattr(backoff_scores, "BATCH", batch)
    monkeypatch.setattr(backoff_scores, "GROUP", group)
    docs = spark.createDataFrame([(i, t, "x", None) for i, t in rows], SCHEMA).repartition(3)
    want = expected(rows, lambda i: i is not None and i % 5 != 0, order, 2.5)
    assert found(score_texts(docs, F.col("doc_id") % 5 != 0, order, 2.5)) == want


def test_nothing_to_learn_from(spark):
    rows = [(1, "some words"), (2, None)]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in rows], SCHEMA)
    assert found(score_texts(docs, F.lit(None).cast("boolean"))) == expected(rows, lambda i: False, 2, 30.0)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
    with pytest.raises(ValueError):
        score_texts(docs, F.lit(True), order=1)
