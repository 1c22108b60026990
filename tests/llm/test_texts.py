"""Operators on texts against brute-force versions, over small invented rows."""

import random
import re

import pytest

from podium.llm.components import components
from podium.llm.decontamination import contamination, find_near, phrases_of, positional_index
from podium.llm.licences import scan_licences, standard_notices
from podium.llm.line_dedup import LineRuns, drop_repeated_lines
from podium.llm.near_duplicates import near_duplicates
from pyspark.sql import functions as F

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "!!!"), (904, "É É é"), (None, "no id"), (905, "one")]


def words_of(seed, n, size=400):
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_contamination_equals_brute_force(spark, documents):
    passage = words_of(1, 30)
    items = [(1, " ".join(passage)), (2, "Short, item!"), (3, None), (4, "..."), (5, " ".join(passage[5:25])), (None, "w1")]
    docs = [(k, " ".join(words_of(k + 10, 80))) for k in range(20)]
    docs += [(100 + k, " ".join(words_of(k, 9) + passage[k : k + 10 + k] + ["end"])) for k in range(8)]
    docs += [(200, "- a SHORT item; short item"), (201, "x" * 200_000 + " short item")] + ODD
    items_table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(documents(docs), items_table).collect()}

    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    phrases = {}
    for item, text in items:
        own = split(text)
        for start in range(max(1, len(own) - 9)):
            if own and item is not None:
                phrases.setdefault(tuple(own[start : start + 10]), set()).add(str(item))
    want = {}
    for doc, text in docs:
        own, hit, found = split(text), set(), set()
        for phrase, ids in phrases.items():
            for start in range(len(own) - len(phrase) + 1):
                if tuple(own[start : start + len(phrase)]) == phrase:
                    hit.update(range(start, start + len(phrase)))
                    found |= ids
        if doc is not None:
            want[doc] = (len(own), len(hit), sorted(found))
    assert got == want
    assert sum(n_hit > 0 for _, n_hit, _ in want.values()) >= 9
    assert contamination(documents([]), items_table).count() == 0
    clean = contamination(documents(docs), items_table.limit(0)).agg(F.sum("n_hit"), F.count("*")).first()
    assert tuple(clean) == (0, len(want))


def test_repeated_rows_of_a_contaminated_document_add_up(spark, documents):
    passage = " ".join(words_of(1, 12))
    items = spark.createDataFrame([(1, passage), (2, "short")], "item_id long, text string")
    docs = [(1, f"before {passage} after")] * 2 + [(2, "- short"), (2, "short text"), (2, "clean")]
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in contamination(documents(docs), items).collect()}
    assert got == {1: (28, 24, ["1"]), 2: (4, 2, ["2"])}


def test_words_near_each_other_in_any_order(spark, documents):
    items = spark.createDataFrame([(1, "alpha beta gamma")], "item_id long, text string")
    phrases = phrases_of(items)
    vocabulary = phrases.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("word_id"), "word")
    texts = [(1, "gamma x alpha beta"), (2, "alpha x x x x x beta gamma"), (3, "alpha beta"), (4, "beta gamma alpha alpha")]
    found = find_near(positional_index(documents(texts), vocabulary), vocabulary, phrases, reach=3)
    assert {r.doc_id for r in found.collect()} == {1, 4}


def test_line_dedup_equals_brute_force(documents):
    rng = random.Random(5)
    lines = ["Shared line number %d, long enough to count as one" % k for k in range(12)] + ["short", "", "  "]
    docs = []
    for k in range(60):
        own = [rng.choice(lines) for _ in range(rng.randrange(1, 8))] + [f"a line that only document {k} has, just as long"]
        own = [line.upper() + " \t" if rng.random() < 0.2 else line for line in own]
        docs.append((k, "\n".join(own)))
    docs += [row for row in ODD if row[0]] + [(77, "\n".join(lines * 300))]
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(LOWER)
    holders = {}
    for doc, text in docs:
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(doc)
    want = {}
    for doc, text in docs:
        own = (text or "").split("\n")
        gone = [len(key(x)) >= 40 and len(holders[key(x)]) >= 5 and max(holders[key(x)]) != doc for x in own]
        want[doc] = (len(own), sum(gone), "\n".join(x for x, drop in zip(own, gone) if not drop))
    for batches in (1, 7):
        got = drop_repeated_lines(documents(docs), batches=batches)
        assert got.columns == ["doc_id", "text", "n_words", "n_chars", "n_lines", "n_dropped"]
        assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in got.collect()} == want
    assert drop_repeated_lines(documents([])).count() == 0


def test_line_runs_merge_by_level_and_skip_settled_lines(spark):
    runs = LineRuns(min_docs=2)
    for batch in range(9):
        rows = [(7, 7, 1, 100 - batch), (batch, 0, 1, 100 - batch)]
        runs.add(spark.createDataFrame(rows, "hash long, hash2 long, n_docs long, last_doc long"))
    assert [len(level) for level in runs.levels] == [1, 2]
    assert [tuple(r) for r in runs.repeated().collect()] == [(7, 7, 2, 100)]


def near_duplicate_groups(docs, size):
    sets = {}
    for doc, text in docs:
        own = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(own[k : k + size]) for k in range(max(1, len(own) - size + 1))} if own else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {doc: (len(sets[doc]), group[doc]) for doc in sets}


def test_near_duplicates_equal_brute_force(documents):
    base = words_of(3, 150, 5000)
    docs = [(k, " ".join(words_of(k, 60 + k, 5000))) for k in range(30)]
    for k in range(60):  # edits drift, so that links form chains
        at = random.Random(k).randrange(150)
        base = base[:at] + [f"edit{k}"] + base[at + 1 :]
        docs.append((100 + k, " ".join(base)))
    docs += [(300 + k, "The same  text\tas others") for k in range(40)] + [(400, "THE SAME text as others"), (401, "other same text as others")]
    docs += [(500, "a b"), (501, "A\nb"), (502, "b a"), (503, " ".join(words_of(8, 40_000)))]
    docs += [row for row in ODD if row[0]]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(docs), 4).collect()}
    assert got == near_duplicate_groups(docs, 4)
    null = near_duplicates(documents([(None, "a b c d e f"), (1, "a b c d e f")])).where("doc_id IS NULL").first()
    assert null.component_id is None and null.kept
    assert near_duplicates(documents([])).count() == 0


def test_near_duplicates_of_lower_similarity(documents):
    text = words_of(5, 104, 50_000)
    pairs = []  # each pair shares about half of its shingles
    for k in range(60):
        own = [f"{word}v{k}" for word in text]
        pairs += [(2 * k, " ".join(own)), (2 * k + 1, " ".join(own[:70] + [f"end{k}x{i}" for i in range(34)]))]
    got = near_duplicates(documents(pairs), percent=45).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: k - k % 2 for k in range(120)}


@pytest.mark.parametrize("task_links", [20, 1_000_000])
def test_components_of_a_long_chain_and_a_star(spark, monkeypatch, task_links):
    monkeypatch.setattr("podium.llm.components.TASK_LINKS", task_links)
    links = [(k, k + 1) for k in range(200, 300)] + [(5, k) for k in range(6, 40)] + [(9, 9), (3, 40), (40, 6), (50, 50)]
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long").repartition(7)).collect()}
    assert got == {k: 200 for k in range(200, 301)} | {k: 3 for k in [3, *range(5, 41)]}


def test_licence_notices(documents):
    docs = [
        (1, "Some text\nreleased under the MIT licence!\nmore"),
        (2, "Released under the MIT License.\nLicensed under CC BY-NC 4.0"),
        (3, "The word license alone says nothing, nor does under the"),
        (4, "released " * 5000),
        (5, "This work is licensed under the GNU General Public License, version 3."),
    ]
    got = {r.doc_id: (r.licences, r.licence, round(r.dice, 3)) for r in scan_licences(documents(docs + docs[1:2] + ODD), percent=60).collect()}
    assert got[1] == (["MIT"], "MIT", 0.667)
    assert got[2] == (["CC-BY-NC-4.0", "MIT"], "CC-BY-NC-4.0", 1.0)
    assert got[5][1:] == ("GPL-3.0", 1.0)
    assert all(got[k] == ([], None, 0.0) for k in (3, 4, None, 900, 901, 902, 903, 904, 905))
    assert scan_licences(documents(docs[:1])).first().licences == []


def test_licence_texts_and_notices_within_other_text(documents):
    notices = standard_notices()
    wrapped = lambda text, n: re.sub(r"((?:\S+\s+){%d})" % n, r"\1\n", text)
    docs = [
        (1, "Copyright 2020 Jane Doe. Released under the MIT License. All the rest is made up."),
        (2, "Some code\n" + wrapped(notices["GPL-3.0"][1], 7) + "\nmore code"),
        (3, "This work is licensed under the GNU General Public\nLicense, version 3."),
        (4, "Title\n" + notices["GPL-2.0"][-1]),
        (5, notices["MIT"][2]),
        (6, notices["MIT"][-1] + "\n\n" + notices["Apache-2.0"][-1]),
        (7, "the software and the license of the work " * 300),
    ]
    got = {r.doc_id: r.licences for r in scan_licences(documents(docs)).collect()}
    assert got == {1: ["MIT"], 2: ["GPL-3.0"], 3: ["GPL-3.0"], 4: ["GPL-2.0"], 5: ["MIT"], 6: ["Apache-2.0", "MIT"], 7: []}
