"""The corpus operators against brute force on small tables, odd rows included. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import struct
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models, pre_tokenizers

from shelfwise.llm import decontamination, hilbert_shards, jaccard_join, license_scan
from shelfwise.llm.decontamination import mark_benchmark_passages, words_of
from shelfwise.llm.hilbert_shards import assign_shards, hilbert_index
from shelfwise.llm.jaccard_join import drop_near_duplicates, near_duplicates
from shelfwise.llm.language_id import fit_languages, identify
from shelfwise.llm.license_scan import NOTICES, find_licenses, notices
from shelfwise.llm.packing import WordIds, pack
from shelfwise.llm.quality_votes import judge_quality
from shelfwise.llm.quote_threads import thread_messages
from shelfwise.llm.substring_dedup import COVER, PERIOD, drop_repeated_passages
from shelfwise.llm.token_counts import TokenCounter, count_tokens, read_vocabulary
from shelfwise.llm.words import Remembered

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key string, row string"
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def prose(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choices("abcdeé", k=pick.randint(2, 6))) for _ in range(n)]


def edited(words: list[str], every: int) -> str:
    return " ".join("new" if i % every == every - 1 else w for i, w in enumerate(words))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    long, shared = prose(1, 3000), prose(2, 60)
    copies = [(20 + i, edited(prose(3, 300), 100 + 7 * i)) for i in range(12)]
    rows = [(1, " ".join(long)), (2, " ".join(prose(4, 200))), (3, " ".join(prose(4, 200))), (4, " ".join(prose(5, 80) + shared)), (5, " ".join(shared) + "\n" + " ".join(prose(6, 90)))]
    rows += [(6, None), (7, ""), (8, " \t\n "), (9, "one two"), (10, "One TWO"), (11, "x"), (None, " ".join(prose(7, 70))), (13, " ".join(long[100:170] + prose(8, 70) + long[:50]))]
    return [*rows, *copies, rows[1], (3, " ".join(prose(9, 60)))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if n % 2 else None, None if n % 3 else "web", None, "k", "r") for n, (i, t) in enumerate(texts)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def result(df, *columns: str) -> Counter:
    return Counter(map(tuple, df.select(*columns).collect()))


def test_cover_has_every_offset():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_repeated_passages(docs, texts, empty):
    def order(i: int | None) -> int:
        return 1 << 62 if i is None else i

    first: dict[tuple, int] = {}
    for i, text in texts:
        words = (text or "").split()
        for at in range(len(words) - 49):
            run = tuple(words[at : at + 50])
            first[run] = min(first.get(run, 1 << 62), order(i))
    want = Counter()
    for i, text in texts:
        words = (text or "").split()
        gone = {at + k for at in range(len(words) - 49) if first[tuple(words[at : at + 50])] < order(i) for k in range(50)}
        want[i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)] += 1
    cut = drop_repeated_passages(docs)
    assert cut.columns == [*docs.columns, "n_words", "n_removed"]
    assert Counter((i, n, m, " ".join((t or "").split())) for (i, n, m, t), k in result(cut, "doc_id", "n_words", "n_removed", "text").items() for _ in range(k)) == want
    assert drop_repeated_passages(empty).count() == 0


def near_classes(texts: list[tuple[int | None, str | None]]) -> tuple[list[set], list[int]]:
    """The shingle set of each text, and a number for its class, by comparing all pairs."""
    sets = []
    for _, text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                group = [group[b] if g == group[a] else g for g in group]
    return sets, group


def test_near_duplicates(docs, texts, empty):
    sets, group = near_classes(texts)
    names = {g: min((i for (i, _), h in zip(texts, group, strict=True) if h == g and i is not None), default=None) for g in group}
    want = Counter((i, len(s), names[g]) for (i, _), s, g in zip(texts, sets, group, strict=True))
    assert result(near_duplicates(docs, 4, 85), "doc_id", "n_shingles", "component_id") == want
    kept = drop_near_duplicates(docs, 4, 85)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets, strict=True) if s}) + 3
    assert near_duplicates(empty).count() == 0


@pytest.mark.parametrize("block", [300, 2000, 9000])
def test_large_regions_of_near_duplicates(spark, monkeypatch, block):
    """Made-up copies of four related texts, changed in few to many places, so that chains of links cross the pivots' parts."""
    monkeypatch.setattr(jaccard_join, "BLOCK", block)
    pick, base = random.Random(5), prose(11, 120)
    texts = []
    for i in range(160):
        words = [*base[: 60 + 15 * (i % 4)], *prose(20 + i % 4, 60 - 15 * (i % 4))]
        for at in pick.sample(range(120), pick.randint(0, 5)):
            words[at] = f"new{i}"
        texts.append((i, " ".join(words)))
    _, group = near_classes(texts)
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string").repartition(4), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: group.index(g) for i, g in enumerate(group)}
    assert 4 < len(set(group)) < 120


def test_texts_with_a_common_line_are_not_compared(spark):
    """Documents that share passages, but too few to be near duplicates, form no region; near duplicates among them are found."""
    lines = [" ".join(prose(300 + i, 9)) for i in range(12)]
    texts = [(i, " ".join([lines[i % 12], *(f"w{i}x{k}" for k in range(60)), lines[(i + 1) % 12]])) for i in range(150)]
    texts += [(1000 + i, f"{text} more") for i, text in texts[:5]]
    nodes = spark.createDataFrame([(i, jaccard_join._parts(np.unique(jaccard_join._shingles(text.encode(), 4)), 85).view(np.int64).tolist()) for i, text in texts], "node long, parts array<long>")
    met = nodes.selectExpr("node", "explode(parts) AS part").groupBy("part").agg(F.collect_set("node").alias("nodes")).where("size(nodes) > 1")
    assert {tuple(sorted(r.nodes)) for r in met.collect()} == {(i, 1000 + i) for i in range(5)}
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"), 4, 85)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i % 1000 for i, _ in texts}


def test_common_lines_make_no_candidates():
    """Of sets that share a third of their elements, only the near copy of a set is looked at."""
    shared = np.arange(20, dtype=np.uint64)
    sets = [np.concatenate([shared, np.arange(100 * i, 100 * i + 40, dtype=np.uint64)]) for i in range(1, 50)]
    block = jaccard_join._Block(sets, 85)
    copy = np.sort(np.append(sets[7][:-1], np.uint64(10**6)))
    assert block.candidates(copy).tolist() == [7]
    assert block.near(copy, np.arange(len(sets))).tolist() == [7]


@pytest.mark.parametrize("percent", [40, 70, 85, 95])
def test_linked_sets_have_a_part_in_common(percent):
    pick, linked = np.random.default_rng(3), 0
    for size in [*range(1, 60), *range(60, 900, 40)] * 8:
        one = np.unique(pick.integers(0, 2**64, size, np.uint64))
        changed = pick.integers(0, 2**64, pick.integers(0, size // 8 + 2), np.uint64)
        other = np.unique(np.concatenate([one[pick.random(len(one)) < pick.choice([0.7, 0.9, 0.95, 1])], changed]))
        common = len(np.intersect1d(one, other))
        union = len(one) + len(other) - common
        if common < union and 100 * common >= percent * union:
            linked += 1
            assert len(np.intersect1d(jaccard_join._parts(one, percent), jaccard_join._parts(other, percent)))
    assert linked > 20


@pytest.mark.parametrize("size", [decontamination.SLICE, 100])
def test_benchmark_passages(spark, docs, texts, empty, monkeypatch, size):
    monkeypatch.setattr(decontamination, "SLICE", size)
    items = [(1, " ".join(prose(2, 30))), (2, "TWO"), (3, None), (4, ""), (5, "no-such words"), (2, "one, two!"), (None, "x")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    patterns = {}
    for item, text in items:
        words = words_of(text.encode()) if text and item else []
        for at in range(max(1, len(words) - 12) if words else 0):
            patterns.setdefault(tuple(words[at : at + 13]), set()).add(str(item))
    want = Counter()
    for i, text in texts:
        words, hit, found = words_of((text or "").encode()), set(), set()
        for p, names in patterns.items():
            for at in range(len(words) - len(p) + 1):
                if tuple(words[at : at + len(p)]) == p:
                    hit |= set(range(at, at + len(p)))
                    found |= names
        want[i, len(words), len(hit), ",".join(sorted(found)), bool(hit) and 20 * len(hit) >= len(words)] += 1
    marked = mark_benchmark_passages(docs, benchmark).selectExpr("doc_id", "n_words", "n_hit", "array_join(items, ',') i", "contaminated")
    assert result(marked, *marked.columns) == want
    assert mark_benchmark_passages(docs, benchmark.limit(0)).where("contaminated").count() == 0
    assert mark_benchmark_passages(empty, benchmark).count() == 0


def test_packing_loses_no_token(docs, texts, empty):
    with open(f"{TOKENIZERS}/word_bpe_49k.json", encoding="utf-8") as f:
        content = f.read()
    tokenizer = Tokenizer.from_str(content)
    odd = "Éa. don't ß,x 12ab <|endoftext|> 日本 éA İI ΑΣ a b"
    assert WordIds(content).of(odd.encode()) == b"".join(struct.pack("<I", i) for i in tokenizer.encode(odd, add_special_tokens=False).ids)
    pieces = pack(docs, content, 2, size=256, open_windows=2, slack=4).collect()
    for i in {i for i, _ in texts if [j for j, _ in texts].count(i) == 1}:
        ids = [*tokenizer.encode(dict(texts)[i] or "", add_special_tokens=False).ids, 2]
        own = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == struct.pack(f"<{len(ids)}I", *ids)
        assert [p.start for p in own] == [sum(q.length for q in own[:k]) for k in range(len(own))]
    sequences: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sum(q.length for q in sequences.get(p.sequence_id, []))
        sequences.setdefault(p.sequence_id, []).append(p)
    sizes = [sum(p.length for p in s) for s in sequences.values()]
    assert all(n >= 252 or n & (n - 1) == 0 for n in sizes) and max(sizes) == 256
    assert pack(empty, content, 2).count() == 0


def test_quality_counts_and_votes(spark, docs, texts, empty):
    good = [(100 + i, " ".join(prose(100 + i, 90)) + ".") for i in range(60)]
    junk = [(200 + i, " ".join(w.upper() + "!!%%" for w in prose(200 + i, 60))) for i in range(6)]
    judged = judge_quality(spark.createDataFrame([*good, *junk], "doc_id long, text string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == {i for i, _ in good}
    want = Counter()
    for i, text in texts:
        words = (text or "").split()
        runs = Counter(tuple(words[k : k + 3]) for k in range(len(words) - 2))
        again = {k + j for k in range(len(words) - 2) if runs[tuple(words[k : k + 3])] > 1 for j in range(3)}
        want[i, len(words), sum(map(len, words)), len(again)] += 1
    assert result(judge_quality(docs), "doc_id", "n_words", "word_chars", "n_repeat_words") == want
    assert judge_quality(empty).count() == 0


def test_shards(docs, texts, empty):
    points = sorted(((x, y, z) for x in range(8) for y in range(8) for z in range(8)), key=lambda p: hilbert_index(p, 3))
    assert all(sum(abs(a - b) for a, b in zip(p, q, strict=True)) == 1 for p, q in zip(points, points[1:], strict=False))
    placed = assign_shards(docs, shards=4).collect()
    assert Counter((r.doc_id, r["size"], r.text_crc32) for r in placed) == Counter((i, len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in texts)
    for shard in {r.shard for r in placed}:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))
    assert assign_shards(empty).count() == 0


def test_shard_placement(spark, monkeypatch):
    """Made-up pages whose sources begin alike; a third of the texts are empty, and the others come in pairs."""
    monkeypatch.setattr(hilbert_shards, "GROUP_ROWS", 200)
    rows = [(i, "" if i % 3 == 0 else f"{i // 6} {i % 3}" * (i // 6 % 40 + 1), f"https://example.org/{i // 6 % 64:02}", i // 6 * 7 % 1000) for i in range(6000)]
    pages = spark.createDataFrame(rows, "doc_id long, text string, source string, n_chars long")
    placed = assign_shards(pages, ("source", "n_chars"), shards=8).collect()
    size, groups, sources = Counter(), {}, {}
    text = {i: t for i, t, *_ in rows}
    for r in placed:
        size[r.shard] += r["size"]
        groups.setdefault(text[r.doc_id], set()).add(r.shard)
        if text[r.doc_id]:
            sources.setdefault(r.shard, set()).add(r.source)
    assert len(placed) == len(rows) and len(size) == 8
    assert max(size.values()) < 1.05 * min(size.values())
    assert all(len(shards) == 1 for t, shards in groups.items() if t)
    assert all(len(found) <= 40 for found in sources.values())
    for shard in size:
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(sum(r.shard == shard for r in placed)))


def test_licenses(spark, docs, empty):
    changed = NOTICES["BSD-3-Clause"].replace("binary", "object")
    rows = [(1, f"{' '.join(prose(1, 500))} {NOTICES['MIT'].upper()}. more"), (2, changed), (3, NOTICES["Apache-2.0"][:30]), (4, None)]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), notices(spark), percent=70)
    assert {(r.doc_id, r.license_id, r.first_word) for r in found.collect()} == {(1, "MIT", 500), (2, "BSD-3-Clause", 0)}
    assert find_licenses(docs, notices(spark)).count() == find_licenses(empty, notices(spark)).count() == 0


def test_licence_search_in_several_passes(spark, docs, monkeypatch):
    templates = spark.createDataFrame(NOTICES.items(), "license_id string, text string")
    rows = spark.createDataFrame([(i, f"one two {t}, three") for i, t in enumerate(NOTICES.values())], "doc_id long, text string")
    at_once = result(find_licenses(rows, templates), "doc_id", "license_id", "contained", "first_word")
    monkeypatch.setattr(license_scan, "MOST_SHINGLES", 30)
    assert result(find_licenses(rows, templates), "doc_id", "license_id", "contained", "first_word") == at_once
    assert {(i, name) for i, name, _, _ in at_once} == set(enumerate(NOTICES))


def test_usual_licence_wordings_and_texts(spark):
    """Made-up documents around real licence wordings."""
    text = {f.stem: f.read_text() for f in (Path(license_scan.__file__).parent / "licence_texts").iterdir()}
    header = "This is free software under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    rows = [
        ("LicenseRef-All-Rights-Reserved", "one two. All rights reserved."),
        ("MIT", "Licensed under the MIT License"),
        ("GPL-3.0-or-later", header.format("General Public License")),
        ("LGPL-3.0-or-later", header.format("Lesser General Public License")),
        ("Apache-2.0", "// SPDX-License-Identifier: Apache-2.0"),
        ("CC-BY-SA-4.0", "Shared under CC BY-SA 4.0"),
        ("GPL-3.0-or-later", "GNU General Public License version 3 or later"),
        ("GPL-2.0-or-later", "GNU General Public License version 2 or any later version"),
        ("GPL-2.0-only", "GNU General Public License version 2, as is"),
        ("LicenseRef-Public-Domain", "This map was released into the public domain by the Census Bureau"),
        (None, "SPDX-License-Identifier: MIT-0"),
        ("MIT", "SPDX-License-Identifier: MIT. It-is-short"),
        *((name, f"one two three {text[name]}") for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "GPL-3.0-only", "Unlicense")),
        (None, "all rights are reserved"),
    ]
    found = find_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "doc_id long, text string"), notices(spark))
    assert sorted((r.doc_id, r.license_id) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(rows) if name]


def test_languages(spark, docs, empty):
    train = [("the cat and the dog", "en"), ("and that is the house", "en"), ("der Hund und die Katze", "de"), ("und das ist das Haus", "de"), (None, "fr"), ("x", None)]
    model = fit_languages(spark.createDataFrame(train, "text string, lang string"))
    tested = [(1, "The house"), (2, "Häuser und Hunde"), (3, "123 !"), (4, None), (5, "that")]
    found = identify(spark.createDataFrame(tested, "doc_id long, text string"), model)
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    assert identify(docs, model).where("lang_score BETWEEN 0 AND 1").count() == docs.count()
    assert identify(docs, fit_languages(empty)).where("lang_pred != 'und'").count() == 0


def test_letters_of_any_script(spark):
    """Number signs are no letters, and vowel signs belong to their word."""
    train = spark.createDataFrame([("the cat ½", "en"), ("हिन्दी में लिखा", "hi")], "text string, lang string")
    model = fit_languages(train)
    assert model.words.keys() == {"the", "cat", "हिन्दी", "में", "लिखा"}
    tested = spark.createDataFrame([(1, "½ ²"), (2, "①"), (3, "\u0301"), (4, "हिन्दी")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in identify(tested, model).collect()} == {1: "und", 2: "und", 3: "und", 4: "hi"}


def test_copies_do_not_shrink_the_training_sample(spark):
    words = ["".join(chr(97 + int(d)) for d in str(i)) for i in range(100, 120)]
    train = spark.createDataFrame([(w, "en") for w in words], "text string, lang string")
    copies = spark.range(20_000).selectExpr("'copy' AS text", "'en' AS lang")
    assert fit_languages(train.union(copies), texts_per_language=21).words.keys() == {*words, "copy"}


def test_token_counts(docs, texts, empty):
    pieces = ["<unk>", *(f"<0x{b:02X}>" for b in range(256)), "▁", "▁▁", *"abcde", "ab", "▁a", "bc", "abc", "de", "cde"]
    vocabulary = [(p, -float(i % 7)) for i, p in enumerate(pieces)]
    exact = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=True))
    exact.pre_tokenizer = pre_tokenizers.Metaspace(prepend_scheme="always", split=False)
    for text in ("", " ", "a  b", "日本 xé", *(t for _, t in texts if t)):
        assert TokenCounter(vocabulary).of(text) == len(exact.encode(text, add_special_tokens=False).ids), text[:50]
    assert count_tokens(docs, vocabulary).where("n_tokens > 0").count() == sum(bool(t) for _, t in texts)
    assert count_tokens(empty, vocabulary).count() == 0


def test_control_marks_are_plain_text():
    counter = TokenCounter(read_vocabulary(f"{TOKENIZERS}/piece_bpe_32k.model"))
    assert counter.of("<s>") > 1 and counter.of("<0x41>") > 1


def test_remembered_results_stay_within_their_bytes():
    held = Remembered(1000)
    assert held.keep("x" * 2000, 1) == 1 and not held
    for i in range(100):
        held.keep(f"word {i}", i)
    assert 0 < len(held) < 10 and held["word 0"] == 0


def test_threads(spark):
    """2 and 3 answer 1, 4 answers 3; 5 quotes what two messages wrote and answers the later, 6 quotes only what is lost."""
    rows = [(1, "Is the Store open?\n\nBye"), (2, "> is the store  open?\n\nYes"), (3, "> Is the\n> Store open?\nNo way"), (4, ">> Is the Store open?\n> No way\nPity\n\nBye"), (5, "> Bye\nWhat?"), (6, "> lost\nHm"), (7, None), (7, "")]
    found = thread_messages(spark.createDataFrame(rows, "message_id long, text string"))
    got = {r.message_id: (r.conversation_id, r.depth, r.reply_to, r.text) for r in found.collect()}
    assert got == {1: (1, 0, None, "Is the Store open?\n\nBye"), 2: (1, 1, 1, "Yes"), 3: (1, 1, 1, "No way"), 4: (1, 2, 3, "Pity\n\nBye"), 5: (1, 3, 4, "What?"), 6: (6, 0, None, "Hm"), 7: (7, 0, None, "")}
    assert found.count() == len(rows)


def test_threads_with_repeated_texts(spark):
    """Made-up messages: 'Yes' answers two questions, and the deeper quote tells which; later repeats change nothing."""
    rows = [(1, "Lunch?"), (2, "Dinner?"), (3, "> Lunch?\nYes"), (4, "> Dinner?\nYes"), (5, ">> Lunch?\n> Yes\nWhere?"), (6, "> Yes\nGood"), (7, ">> Lunch?\n> Yes\n\nYes")]
    want = {1: None, 2: None, 3: 1, 4: 2, 5: 3, 6: 4, 7: 3}
    for later in ([], [(8, "Yes"), (9, "Lunch?"), (10, "> Lunch?\nYes")]):
        found = thread_messages(spark.createDataFrame([*rows, *later], "message_id long, text string"))
        assert {r.message_id: r.reply_to for r in found.where("message_id < 8").collect()} == want


def test_threads_with_one_very_common_text(spark):
    """Made-up messages: every second one says 'Thanks', and the others answer the latest of these."""
    rows = spark.range(2000).selectExpr("id AS message_id", "IF(id % 2 = 0, 'Thanks', concat('> Thanks\n', id)) AS text")
    assert thread_messages(rows).where("reply_to <=> IF(message_id % 2 = 0, NULL, message_id - 1)").count() == 2000
