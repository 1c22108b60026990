"""Ranked search against a plain scoring of every document, over small invented texts."""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from podium.llm import ranked_search
from podium.llm.ranked_search import rank_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def brute_force(docs, items, limit):
    texts = [(doc, Counter(TERM.findall((text or "").translate(LOWER)))) for doc, text in docs if doc is not None]
    texts = [(doc, terms) for doc, terms in texts if terms]
    n, total = len(texts), sum(sum(terms.values()) for _, terms in texts)
    df = Counter(term for _, terms in texts for term in terms)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item].update(TERM.findall((text or "").translate(LOWER)))
    for item, words in wanted.items():
        found = []
        for doc, terms in texts:
            m = 50 + 50 * sum(terms.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[x] + 1))) * (10**9 * terms[x] // (1000 * terms[x] + 20 * m))
                for x in words & terms.keys()
            )
            if score > 0:
                found.append((-score, doc))
        yield from ((item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(found)[:limit], 1))


@pytest.mark.parametrize(("limit", "block"), [(3, 1_000_000), (50, 40)])
def test_ranking_equals_scoring_every_document(spark, documents, monkeypatch, limit, block):
    monkeypatch.setattr(ranked_search, "BLOCK_TERMS", block)
    rng = random.Random(5)
    vocabulary = [f"{rng.choice(['w', 'É', 'Q'])}{k}" for k in range(60)]
    text = lambda n: "".join(rng.choice(vocabulary[: rng.randrange(1, 61)]) + rng.choice([" ", ", ", "_", "\n"]) for _ in range(n))
    docs = [(k, text(rng.randrange(1, 60))) for k in range(300)]
    docs += [(400, docs[0][1]), (401, docs[0][1]), (402, docs[0][1]), (403, None), (404, ""), (405, "..."), (406, text(5000)), (None, "w1")]
    items = [(k, text(12)) for k in range(12)] + [(20, docs[0][1]), (21, None), (22, "unknown"), (23, "w1"), (23, "w2"), (24, " ".join(vocabulary))]
    table = spark.createDataFrame(items, "item_id long, text string")
    got = rank_documents(documents(docs).repartition(5), table, limit)
    assert sorted(map(tuple, got.collect())) == sorted(brute_force(docs, items, limit))


def test_empty_tables(spark, documents):
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents([]), items).count() == 0
    assert rank_documents(documents([(1, "a")]), items.limit(0)).count() == 0
