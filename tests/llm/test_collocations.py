"""Phrase scores against a plain count of all phrases, over small invented texts."""

import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest

from podium.llm import collocations
from podium.llm.collocations import find_collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, least, limit):
    counts, totals = Counter(), Counter()
    for lang, text in docs:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, tuple(words[k : k + n])) for n in range(1, 6) for k in range(len(words) - n + 1))
    found = {}
    for (lang, words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [(x, y) for x, y in counts if x == lang and len(words) < len(y) and counts[x, y] >= max(a, least)]
        if any(y[k : k + len(words)] == words for _, y in longer for k in range(len(y))):
            continue
        cuts = [(counts[lang, words[:k]], counts[lang, words[k:]]) for k in range(1, len(words))]
        score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    for lang, rows in found.items():
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:limit], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


@pytest.mark.parametrize("group_words", [3_000_000, 300])
def test_scores_equal_a_plain_count(spark, monkeypatch, group_words):
    monkeypatch.setattr(collocations, "GROUP_WORDS", group_words)
    rng = random.Random(11)
    words = ["the"] * 12 + ["of"] * 8 + [f"w{k}" for k in range(9)] + ["É", "Of", "new york", "new york city hall", "a b c d e f"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" "] * 9 + [", ", "\n", "\t", "."]) for _ in range(n))
    docs = [(rng.choice(["en", "de", None]), text(rng.randrange(60))) for _ in range(120)]
    docs += [("en", None), ("fr", ""), ("en", "one"), ("es", "x y " * 50), *docs[:9]]
    table = spark.createDataFrame([(*x, 1) for x in docs], "lang string, text string, n int").repartition(4)
    for least, limit in ((10, 2000), (10, 7)):
        got = find_collocations(table, least=least, limit=limit).collect()
        assert sorted(map(tuple, got)) == sorted(brute_force(docs, least, limit))
    assert find_collocations(table.limit(0)).count() == 0


def test_long_batches_are_handled_in_small_parts():
    texts = ["one two three " * 5_000] * 100  # 7 MB
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "text": texts})
    counts = [part.column("n").to_pylist() for part in collocations._vocabulary(iter([batch]))]
    assert [sum(x) for x in zip(*counts, strict=True)] == [500_000] * 3
    assert max(sum(x) for x in counts) * len("one two three ") / 3 <= 2 << 20


def test_few_words_make_suffixes():
    batch = pa.RecordBatch.from_pydict({"lang": ["en"], "text": ["one two three"]})
    (part,) = collocations._suffixes(5, 1, [])(iter([batch]))
    found = collocations._phrases(5, 1, [])(pa.Table.from_batches([part]))
    assert sorted(map(len, found["words"].to_pylist())) == [2, 2, 3]


def test_suffixes_take_little_memory():
    rng = random.Random(7)
    words = [f"word{k}" for k in range(3_000)]
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 1_000, "text": [" ".join(rng.choices(words, k=1_100)) for _ in range(1_000)]})
    tracemalloc.start()
    try:
        for _ in collocations._suffixes(5, 3, [])(iter([batch])):
            pass
        assert tracemalloc.get_traced_memory()[1] < 240 << 20
    finally:
        tracemalloc.stop()
