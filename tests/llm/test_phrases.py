"""Phrase mining against a plain count of every run of words."""

import re
from collections import Counter

import pytest
from pyspark.sql import Row

from tidelake.llm import phrases

TEXT = "The cat sat, the cat ran; the big cat sat.\nA cat sat! the\tcat sat: New York  is big. new york is new york"


def plain_counts(rows):
    found = {}
    for text, lang in rows:
        counts = found.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            counts.update(tuple(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1))
    return found


def plain_phrases(rows, limit, min_count):
    found = []
    for lang, counts in plain_counts(rows).items():
        n = sum(c for words, c in counts.items() if len(words) == 1)
        scored = []
        for words, a in counts.items():
            if len(words) == 1 or a < min_count:
                continue
            if any(len(x) == 3 and c >= min_count and words in (x[:2], x[1:]) and 100 * c >= 50 * a for x, c in counts.items() if len(words) == 2):
                continue
            cuts = [(1000000 * a * a // (counts[words[:k]] * counts[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), counts[words[:k]], counts[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:limit], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


ROWS = [(TEXT, "en")] * 5 + [("el gato negro. el gato negro, ÁRBOL gato", "es")] * 4 + [(None, "en"), ("", "de"), ("x y z x y", None), ("x y", None)]


@pytest.mark.parametrize("limit, min_count", [(2000, 2), (3, 1), (2000, 10)])
def test_top_phrases_match_plain_counts(spark, limit, min_count):
    docs = spark.createDataFrame([Row(text=t, lang=lang, phrase="other", count=1) for t, lang in ROWS], "text string, lang string, phrase string, count int")
    got = phrases.top_phrases(docs.repartition(3), limit, min_count)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, got.collect())) == plain_phrases(ROWS, limit, min_count)


def test_many_shards_blocks_and_ranges_change_nothing(spark, monkeypatch):
    texts = [(" ".join(f"w{(i * i + j) % 23}" + "," * (j % 11 == 0) for j in range(90)), "en") for i in range(40)]
    batch = phrases.pa.RecordBatch.from_pydict({"lang": ["en"] * 40, "text": [t for t, _ in texts]})
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 7)
    monkeypatch.setattr("tidelake.llm.arrow_text.SLICE_BYTES", 500)
    parts = {}
    for row in phrases._automata(5)(iter([batch])):
        parts.setdefault(row["part"][0].as_py(), []).append(row["automaton"][0].as_py())
    assert len(parts) == 5
    counts = Counter()
    for part in parts.values():
        united = phrases.CountAutomaton.union([phrases.CountAutomaton.from_bytes(p) for p in part])
        names = [None, *united.words.to_pylist()]
        for first, second, third, count in zip(*united.counts()):
            counts[tuple(names[x] for x in (first, second, third) if x)] += count
    assert counts == plain_counts(texts)["en"]


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 3 * 10**12 + 1, 5 * 10**12 + 3, 7 * 10**12 + 9
    rows = [("en", "a b", 2, a), ("en", "a", 1, left), ("en", "b", 1, right), ("en", None, 0, 10**13)]
    counts = spark.createDataFrame(rows, "lang string, phrase string, n_words int, count long")
    assert phrases.score_phrases(counts).first()["score"] == 10**6 * a * a // (left * right)


def test_no_texts_give_no_phrases(spark):
    assert phrases.top_phrases(spark.createDataFrame([], "text string, lang string")).collect() == []
