"""Repeated byte strings against a brute-force count, over small invented texts."""

import random
from collections import Counter

from podium.llm.common import saved
from podium.llm.repeated_spans import merge_runs, remove_repeated_spans
from pyspark.sql import functions as F


def test_removal_equals_brute_force(documents):
    rng = random.Random(6)
    text = lambda n: "".join(rng.choices("abcé \n", k=n))
    shared, edge = text(260), "x" * 200
    docs = [(k, text(300)) for k in range(12)]
    docs += [(20, text(90) + shared + text(50)), (21, shared[:230] + text(80)), (22, text(10) + shared[40:]), (23, shared[:150] + text(99))]
    docs += [(30, docs[0][1]), (31, docs[0][1]), (32, "y" * 450), (33, edge), (34, edge[:199]), (35, edge + "z"), (36, None), (37, ""), (None, edge)]
    docs += [(40, text(60_000) + shared)]
    docs += [(50 + k, text(70) + shared + text(60)) for k in range(9)]  # one passage in many texts
    docs += [(100 + n, text(n)) for n in (1, 2, 31, 39, 40, 41, 60, 100)]
    raw = [(doc, (x or "").encode()) for doc, x in docs]
    counts = Counter(x[k : k + 200] for _, x in raw for k in range(len(x) - 199))
    want = []
    for doc, x in raw:
        gone = [False] * len(x)
        for k in range(len(x) - 199):
            if counts[x[k : k + 200]] > 1:
                gone[k : k + 200] = [True] * 200
        spans = sum(a and not b for a, b in zip(gone, [False, *gone]))
        want.append((doc, len(x), sum(gone), spans, bytes(c for c, g in zip(x, gone) if not g)))
    for fan_in in (2, 500):
        left = remove_repeated_spans(documents(docs).repartition(5), fan_in=fan_in)
        got = [(*r[:4], bytes(r[4])) for r in left.collect()]
        assert sorted(got, key=repr) == sorted(want, key=repr)
    assert sum(n > 0 for _, _, n, _, _ in want) >= 10
    assert remove_repeated_spans(documents([])).count() == 0


def test_suffixes_around_a_common_passage_spread_over_the_merges(documents, monkeypatch):
    tables = {}

    def kept(df, name):
        tables[name] = saved(df, name)
        return tables[name]

    monkeypatch.setattr("podium.llm.repeated_spans.saved", kept)
    monkeypatch.setattr("podium.llm.repeated_spans.MERGED_SUFFIXES", 10)
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    passage = text(260)
    remove_repeated_spans(documents([(k, text(50) + passage + text(50)) for k in range(60)])).count()
    sizes = [r.n for r in tables["runs"].groupBy("deal").agg(F.sum(F.size("pieces")).alias("n")).collect()]
    assert sum(sizes) > 100 and max(sizes) < 0.3 * sum(sizes)


def test_merged_runs_are_sorted_with_their_shared_prefixes():
    rng = random.Random(7)
    runs = [sorted(bytes(rng.choices(b"ab", k=6)) for _ in range(rng.randrange(0, 30))) for _ in range(5)]
    lcp = lambda a, b: next((k for k in range(6) if a[k] != b[k]), 6)

    def coded(run):
        for before, x in zip([None, *run], run):
            same = lcp(before, x) if before else 0
            yield same, x[same:]

    places, merged = [0] * 5, []
    for k, same, x in merge_runs([coded(run) for run in runs], 6):
        assert x == runs[k][places[k]]
        assert not merged or same == lcp(merged[-1], x)
        merged.append(x)
        places[k] += 1
    assert merged == sorted(x for run in runs for x in run)
