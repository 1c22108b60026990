"""Repeated word passages against a brute-force count, over small invented texts."""

import random
import re
from collections import Counter

from podium.llm.repeated_passages import remove_repeated_passages


def brute_force(docs, size=35):
    words = [(doc, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc, text in docs]
    counts = Counter(tuple(x[k : k + size]) for _, x in words for k in range(len(x) - size + 1))
    for doc, x in words:
        gone = set()
        for k in range(len(x) - size + 1):
            if counts[tuple(x[k : k + size])] > 1:
                gone.update(range(k, k + size))
        yield doc, len(x), len(gone), " ".join(word for k, word in enumerate(x) if k not in gone)


def test_removal_equals_brute_force(documents):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choice("aAbé") * rng.randrange(1, 3) + rng.choice([" ", "\n", "\t ", "  "]) for _ in range(n))
    shared = text(60)
    docs = [(k, text(90)) for k in range(10)]
    docs += [(20 + k, text(rng.randrange(40)) + shared + text(rng.randrange(40))) for k in range(25)]
    docs += [(50, docs[0][1]), (51, docs[0][1]), (52, docs[0][1].upper()), (52, docs[1][1]), (None, docs[2][1])]
    docs += [(60, "x " * 35), (61, "x " * 34), (62, "y " * 36), (63, None), (64, ""), (65, " \n"), (66, "one")]
    docs += [(70, text(9000) + shared), (71, text(20) + " ".join(shared.split(" ")[10:50]) + " " + text(20))]
    want = list(brute_force(docs))
    for parts in (1, 6):
        got = remove_repeated_passages(documents(docs).repartition(parts)).collect()
        assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert sum(n > 0 for _, _, n, _ in want) > 25
    assert remove_repeated_passages(documents([])).count() == 0


def test_hashes_are_compared_in_several_groups(documents, monkeypatch):
    monkeypatch.setattr("podium.llm.repeated_passages.GROUP_BYTES", 2000)
    monkeypatch.setattr("podium.llm.repeated_passages.SLICE_BYTES", 1000)
    rng = random.Random(13)
    passages = [" ".join(rng.choices("abcdefgh", k=50)) for _ in range(6)]
    docs = [(k, " ".join(rng.choices("abcdefgh", k=k)) + " " + rng.choice(passages) + " end" * (k % 5)) for k in range(80)]
    got = remove_repeated_passages(documents(docs).repartition(4)).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(docs))
