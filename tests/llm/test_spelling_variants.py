"""Spelling variants against comparing every two words. All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from shelfwise.llm import spelling_variants as module
from shelfwise.llm.spelling_variants import count_words, near_words, spelling_variants, usual_forms


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts: dict[str, int], ratio: int = 2) -> set[tuple]:
    forms, sizes = {}, {}
    for word in counts:
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        sizes[word] = len(others)
        forms[word] = best if best is not None and counts[best] >= ratio * counts[word] else None

    def root(word: str) -> str:
        return word if forms[word] is None else root(forms[word])

    return {(w, forms[w], root(w), n, sizes[w], counts.get(forms[w])) for w, n in counts.items()}


def made_up(seed: int, letters: str, longest: int, size: int) -> dict[str, int]:
    pick = random.Random(seed)
    words = ["".join(pick.choices(letters, k=pick.randint(1, longest))) for _ in range(size)]
    return {w: 2 ** pick.randint(0, 12) for w in words}


def test_scan_of_a_list_finds_every_near_word():
    for seed in range(30):
        counts = made_up(seed, "abé", 6, 80)
        for width in range(1, 7):
            words = sorted(w for w in counts if len(w) in (width, width + 1))
            found = near_words(words, [counts[w] for w in words], width)
            pairs = [(a, b) for a in words for b in words if near(a, b) and min(len(a), len(b)) == width]
            assert {words[i]: n for i, (n, *_) in found.items()} == Counter(a for a, _ in pairs)


@pytest.mark.parametrize("group", [3, 10_000])
def test_forms_of_words(spark, monkeypatch, group):
    monkeypatch.setattr(module, "GROUP", group)
    long = "x" * 5000
    counts = made_up(1, "ab", 9, 400) | made_up(2, "abcdeÿ×", 5, 200) | {long: 1, long + "y": 2, "y" + long: 9, "begin" + "a" * 30: 3, "begin" + "a" * 31: 30, "begin" + "a" * 32: 300}
    words = spark.createDataFrame([*counts.items(), (None, 5), ("ab" * 20, None)], "word string, n long").repartition(3)
    found = usual_forms(words)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = found.collect()
    assert len(rows) == len(counts) and set(map(tuple, rows)) == expected(counts)


def test_words_of_texts(spark):
    texts = ["Grocer grocer's GROCER-grocer", "grocr grocr grocr Ébène ébène", None, "", "123 ½ Ж", "grocer_grocer grocer"]
    docs = spark.createDataFrame([(t, "x") for t in texts], "text string, word string")
    counts = Counter(grocer=7, s=1, grocr=3, **{"Ébène": 1, "ébène": 1})
    assert {tuple(r) for r in count_words(docs).collect()} == set(counts.items())
    assert {tuple(r) for r in spelling_variants(docs).collect()} == {("grocer", None, "grocer", 7, 1, None), ("grocr", "grocer", "grocer", 3, 1, 7)}
    assert spelling_variants(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        usual_forms(count_words(docs), ratio=1)
