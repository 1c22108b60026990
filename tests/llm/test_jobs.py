"""The ready-made jobs over small tables that the tests make up, against plain Python."""

import random
from collections import Counter
from hashlib import sha256

import pytest
from podium.llm import jobs

RULES = {("net", "/"): "block", ("example.net", "/en/"): "allow", ("example.com", "/de/"): "block", ("org", "/fr/"): "allow"}


@pytest.fixture
def tables(spark, tmp_path):
    """Write tables into a folder: each name with its rows and schema."""

    def write(**given):
        for name, (rows, schema) in given.items():
            spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
        return str(tmp_path)

    return write


def hexed(text: str | bytes) -> str:
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def judged(url: str | None) -> tuple:
    rest = url.partition("://")[2] if url and "://" in url else ""
    ends = [k for k, c in enumerate(rest) if c in "/?#"]
    cut = ends[0] if ends else len(rest)
    host, path = rest[:cut].lower(), rest[cut:].split("?")[0].split("#")[0]
    fits = [
        (len(name) + len(start), name + start, verdict)
        for (name, start), verdict in RULES.items()
        if (host == name or host.endswith("." + name)) and path.startswith(start)
    ]
    return (host, path, *(max(fits)[1:] if fits else (None, "allow")))


def test_url_verdicts_equal_a_plain_pass(spark, tables):
    rng = random.Random(11)
    hosts = ["example.net", "a.Example.net", "badexample.net", "example.com", "www.example.com", "x.org", "org", "net", "", "net.de"]
    paths = ["", "/", "/en/", "/en", "/de/a", "/fr/?q=/en/", "?x=/de/", "#/fr/", "//en/", "/en/#a?b"]
    urls = [f"{rng.choice(['http', 'HTTPS'])}://{rng.choice(hosts)}{rng.choice(paths)}" for _ in range(400)]
    urls += [None, "", "example.net/en/", "://", "http://a.net/x://example.net/en/"]
    folder = tables(pages=(list(enumerate(urls)), "page_id long, url string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in jobs.url_verdicts(spark, folder).collect()}
    assert got == {k: judged(url) for k, url in enumerate(urls)}


def test_contamination_columns(spark, tables):
    words = [f"w{k}" for k in range(40)]
    items = [("b", " ".join(words[:12])), ("a", " ".join(words[2:14])), ("c", "never seen"), ("d", None)]
    docs = [(1, "x " + " ".join(words[:14]).upper() + " y"), (2, " ".join(words[:9])), (3, None), (4, "")]
    folder = tables(documents=(docs, "doc_id long, text string"), benchmark=(items, "item_id string, text string"))
    got = {r.doc_id: r[1:] for r in jobs.benchmark_contamination(spark, folder).collect()}
    clean = (0, 0, hexed(""), False)
    assert got == {1: (16, 14, 2, hexed("a,b"), True), 2: (9, *clean), 3: (0, *clean), 4: (0, *clean)}


def test_kept_lines_have_the_checksum_of_the_text_left(spark, tables):
    shared = "This line stands in many of the documents."
    docs = [(k, f"Own line {k}\n {shared.upper() if k % 2 else shared}\t\n") for k in range(6)] + [(9, None), (10, "")]
    folder = tables(documents=(docs, "doc_id long, text string"))
    got = {r.doc_id: r[1:] for r in jobs.line_deduplication(spark, folder).collect()}
    want = {k: (3, 1, hexed(f"Own line {k}\n")) for k in range(5)}
    assert got == want | {5: (3, 0, hexed(docs[5][1])), 9: (1, 0, hexed("")), 10: (1, 0, hexed(""))}


def test_kept_bytes_have_the_checksum_of_the_bytes_left(spark, tables):
    rng = random.Random(12)
    text = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = text(300)
    docs = [(k, text(100) + shared[k * 10 :] + text(100)) for k in range(8)] + [(8, None), (9, text(500))]
    raw = {doc: (x or "").encode() for doc, x in docs}
    counts = Counter(x[k : k + 200] for x in raw.values() for k in range(len(x) - 199))
    want = {}
    for doc, x in raw.items():
        gone = {k + i for k in range(len(x) - 199) if counts[x[k : k + 200]] > 1 for i in range(200)}
        left = bytes(c for k, c in enumerate(x) if k not in gone)
        want[doc] = (len(x), len(gone), sum(k - 1 not in gone for k in gone), hexed(left))
    folder = tables(documents=(docs, "doc_id long, text string"))
    assert {r.doc_id: r[1:] for r in jobs.repeated_span_removal(spark, folder).collect()} == want
