"""Phrases whose words occur together far more often than apart, by a multikey quicksort of suffixes.

Every word begins a suffix of at most ``longest`` words within its clause.  Tasks
send suffixes to one another by their leading words, so that all suffixes with the
same first words meet; a suffix that begins with very frequent words is dealt by
more of them, so that no pair of words fills a task.  There a three-way quicksort
splits the suffixes at one word after the other.  The size of a partition with
equal words is the count of its phrase, and partitions that are too small are
abandoned, so only frequent phrases are sorted to their full length.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.common import saved
from podium.llm.shingles import byte_buffer, mix, text_slices
from podium.llm.words import LOWER_CODES, RunHashes, bytes_in, find_words
from podium.sources.storage import ship_package

CLAUSE_ENDS = bytes_in(".,;:!?\n\x0b\f\r")
SEPARATORS = CLAUSE_ENDS | bytes_in(" \t")
LOWERED = np.arange(256, dtype=np.uint8)
LOWERED[65:91] += 32
SLICE_BYTES = 2 << 20  # of text, whose words are found at once
SUFFIX_BYTES = 4 << 20  # of text, whose suffixes are dealt at once; larger, since each time words go to every group
GROUP_WORDS = 3_000_000  # suffixes compared in one task, on average
PAIR_BITS = 20  # pairs of words are first counted together by so many bits of their hashes
SUFFIXES = "group long, words binary, codes binary, counts binary"


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """The language, text, first byte, end and id of all words; a word has an id of its own in each language."""
    for batch in batches:
        for begin, stop in text_slices(batch.column(1), SLICE_BYTES):
            part = batch.slice(begin, stop - begin)
            raw, bounds = byte_buffer(part.column(1))
            own, starts, ends = find_words(raw, bounds, SEPARATORS)
            if len(own):
                langs = part.column(0).dictionary_encode()
                salts = [int.from_bytes(blake2b(x.encode(), digest_size=8).digest(), "little") for x in langs.dictionary.to_pylist()]
                salts = np.array(salts, np.uint64)[langs.indices.to_numpy()]
                ids = mix(RunHashes(LOWER_CODES[raw]).between(starts, ends) ^ salts[own])
                yield part.column(0), raw, own, starts, ends, np.maximum(ids, np.uint64(1))


def _vocabulary(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each slice with their counts."""
    for langs, raw, own, starts, ends, ids in _slices(batches):
        ids, first, counts = np.unique(ids, return_index=True, return_counts=True)
        sizes = (ends - starts)[first]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        letters = LOWERED[raw[np.repeat(starts[first] - offsets[:-1], sizes) + np.arange(offsets[-1])]]
        words = pa.Array.from_buffers(
            pa.string(), len(ids), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(letters)]
        )
        columns = [pa.array(ids.view(np.int64)), langs.take(pa.array(own[first])), words, pa.array(counts)]
        yield pa.RecordBatch.from_arrays(columns, names=["id", "lang", "word", "n"])


def _clauses(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The clause and the id of all words, for about SUFFIX_BYTES of text at once.

    Words are found in smaller slices, since their hashes take many times the memory of the text.
    """
    clauses, ids, size, last = [], [], 0, 0
    for _, raw, own, starts, _, found in _slices(batches):
        # Neither number ever falls, so their sum changes with the text and with the clause.
        clause = last + 1 + own + np.cumsum(CLAUSE_ENDS[raw], dtype=np.int32)[starts]
        clauses.append(clause)
        ids.append(found)
        size, last = size + len(raw), clause[-1]
        if size >= SUFFIX_BYTES:
            yield np.concatenate(clauses), np.concatenate(ids)
            clauses, ids, size, last = [], [], 0, 0
    if ids:
        yield np.concatenate(clauses), np.concatenate(ids)


def routed_words(hot: np.ndarray) -> np.ndarray:
    """By how many leading words each suffix is dealt: two, and one more for each that follows only hot ones.

    ``hot`` has a line for each word of the suffixes, from the first.
    """
    return 2 + np.logical_and.accumulate(hot[1:-1] & hot[0], axis=0).sum(axis=0)


def _suffixes(longest: int, groups: int, frequent: list[int]):
    """The different suffixes of each slice with their counts, dealt by their leading words."""
    frequent = np.array(frequent, np.int64).view(np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for clause, ids in _clauses(batches):
            words, code = np.unique(ids, return_inverse=True)
            words = np.concatenate([np.zeros(1, np.uint64), words])  # code 0: no word left
            codes = np.zeros((longest, len(code)), np.int32)
            codes[0] = code + 1
            for k in range(1, min(longest, len(code))):
                codes[k, :-k] = np.where(clause[k:] == clause[:-k], codes[0, k:], 0)
            codes = codes[:, codes[1] > 0]
            if not codes.shape[1]:
                continue
            route = routed_words(np.isin(words, frequent)[codes])
            group = np.zeros(codes.shape[1], np.uint64)
            for k in range(longest):
                group = np.where(k < route, mix(group + words[codes[k]]), group)
            group %= np.uint64(groups)
            pairs = [codes[k].astype(np.int64) * len(words) + (codes[k + 1] if k + 1 < longest else 0) for k in range(0, longest, 2)]
            order = np.lexsort((*pairs[::-1], group))
            codes, group = codes[:, order], group[order]
            first = np.ones(len(order), bool)
            first[1:] = (codes[:, 1:] != codes[:, :-1]).any(axis=0)
            at = np.flatnonzero(first)
            counts = np.diff(np.append(at, len(order))).astype(np.int32)
            codes, group = codes[:, at], group[at]
            edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(at)]
            rows = []
            for a, b in zip(edges, edges[1:], strict=False):
                used = np.zeros(len(words), bool)
                used[codes[:, a:b]] = used[0] = True
                dealt = (np.cumsum(used) - 1).astype(np.int32)[codes[:, a:b]]
                packed = [pa.compress(x.tobytes(), codec="zstd", asbytes=True) for x in (dealt, counts[a:b])]
                rows.append((int(group[a]), words[used].tobytes(), *packed))
            columns = [pa.array(x, k) for x, k in zip(zip(*rows, strict=True), [pa.int64()] + [pa.binary()] * 3, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, names=["group", "words", "codes", "counts"])

    return run


def frequent_prefixes(codes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Multikey three-way quicksort of suffixes, one in each column of ``codes``.

    Yields the length, a suffix and the total count of every prefix that occurs
    ``least`` times or more.  Code 0 ends a suffix.
    """
    waiting = [(np.arange(codes.shape[1]), 0)]
    while waiting:
        suffixes, depth = waiting.pop()
        words = codes[depth, suffixes]
        pivot = words[len(words) // 2]
        for side in (words < pivot, words > pivot):
            rest = suffixes[side]
            if counts[rest].sum() >= least:
                waiting.append((rest, depth))
        same = suffixes[words == pivot]
        total = int(counts[same].sum())
        if pivot and total >= least:
            yield depth + 1, int(same[0]), total
            if depth + 1 < len(codes):
                waiting.append((same, depth + 1))


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    return np.frombuffer(pa.input_stream(packed.as_buffer(), compression="zstd").read(), np.int32)


def _phrases(longest: int, least: int, frequent: list[int]):
    """Counts of the phrases of a group; those shorter than what suffixes are dealt by are parts of a sum."""
    frequent = np.array(frequent, np.int64).view(np.uint64)

    def run(table: pa.Table) -> pa.Table:
        def slices() -> Iterator[tuple]:
            """The words, codes, counts and hashed pairs of the suffixes, one slice after the other."""
            for words, codes, counts in zip(table["words"], table["codes"], table["counts"], strict=True):
                words = np.frombuffer(words.as_buffer(), np.uint64)
                codes = _unpacked(codes).reshape(longest, -1)
                pairs = mix(mix(words[codes[0]]) + words[codes[1]]) >> np.uint64(64 - PAIR_BITS)
                yield words, codes, _unpacked(counts), pairs.astype(np.int64)

        # All suffixes with the same two words are here, unless both are hot.  Most pairs are too
        # rare: what they share a hash with is too, and only the other suffixes are unpacked for good.
        sums = np.zeros(1 << PAIR_BITS)
        for _, _, counts, pairs in slices():
            np.add.at(sums, pairs, counts)
        vocabulary = np.unique(np.concatenate([np.frombuffer(x.as_buffer(), np.uint64) for x in table["words"]]))
        kept = []
        for words, codes, counts, pairs in slices():
            route = routed_words(np.isin(words, frequent)[codes])
            stay = (sums[pairs] >= least) | (route > 2)
            places = np.searchsorted(vocabulary, words).astype(np.int32)
            kept.append((places[codes[:, stay]], counts[stay].astype(np.int64), route[stay].astype(np.int8)))
        codes, counts, route = (np.concatenate(x, axis=-1) for x in zip(*kept, strict=True))
        del kept
        found = []
        for dealt_by in range(2, longest + 1):
            chosen = route == dealt_by
            if not chosen.any():
                continue
            own, sizes = codes[:, chosen], counts[chosen]
            found += [(own[:k, at], n) for k, at, n in frequent_prefixes(own, sizes, least) if k >= dealt_by]
            for k in range(2, dealt_by):
                prefixes, which = np.unique(own[:k], axis=1, return_inverse=True)
                found += zip(prefixes.T, np.bincount(which.ravel(), sizes).astype(np.int64).tolist(), strict=True)
        phrases = [vocabulary[x].view(np.int64) for x, _ in found]
        return pa.table(
            {"words": pa.array(phrases, pa.list_(pa.int64())), "a": pa.array([n for _, n in found], pa.int64())}
        )

    return run


def _top(phrases: DataFrame, limit: int, *groups) -> DataFrame:
    """The first phrases of each group by score and count, with all that are equal to the last of them."""
    rank = F.rank().over(Window.partitionBy(*groups).orderBy(F.desc("score"), F.desc("a")))
    return phrases.withColumn("place", rank).where(F.col("place") <= limit).drop("place")


def find_collocations(docs: DataFrame, least: int = 100, longest: int = 5, limit: int = 2000) -> DataFrame:
    """The ``limit`` phrases of each language whose words stick together most.

    Phrases have 2 to ``longest`` words, occur ``least`` times or more, and don't
    run across punctuation or line breaks; the case of A-Z doesn't matter.  A
    phrase cut in two scores 1000 times its count over the count expected if both
    parts (l and r times in all) occurred independently among the n words of its
    language; its worst cut counts.  Phrases that only ever occur inside a longer one are dropped.
    Returns lang, rank, phrase, a (the phrase's count), l, r, n and score, a null
    lang as 'und'.  Null texts have no words; repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), "text")
    words = texts.mapInArrow(_vocabulary, "id long, lang string, word string, n long")
    words = words.groupBy("id").agg(F.first("lang").alias("lang"), F.first("word").alias("word"), F.sum("n").alias("n"))
    words = saved(words, "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    groups = (words.agg(F.sum("n")).first()[0] or 0) // GROUP_WORDS + 1
    # At most 4 * groups words can have that share of all.
    share = words.agg(F.sum("n") / F.lit(4 * groups)).first()[0] or 0
    frequent = [x.id for x in words.where(F.col("n") > share).select("id").collect()]

    suffixes = texts.mapInArrow(_suffixes(longest, groups, frequent), SUFFIXES)
    phrases = suffixes.groupBy("group").applyInArrow(_phrases(longest, least, frequent), "words array<long>, a long")
    phrases = saved(phrases.groupBy("words").agg(F.sum("a").alias("a")).where(F.col("a") >= least), "phrases")

    # A phrase inside a longer one of the same count is also inside one with a single word more.
    size = F.size("words")
    inner = F.explode(F.array(F.slice("words", F.lit(1), size - 1), F.slice("words", F.lit(2), size - 1)))
    inside = phrases.where(size > 2).select(inner.alias("words"), "a")
    free = phrases.join(inside, ["words", "a"], "left_anti")

    known = phrases.unionByName(words.where(F.col("n") >= least).select(F.array("id").alias("words"), F.col("n").alias("a")))
    cuts = free.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.withColumns({"first": F.slice("words", F.lit(1), F.col("k")), "rest": F.slice("words", F.col("k") + 1, size - F.col("k"))})
    cuts = cuts.join(known.select(F.col("words").alias("first"), F.col("a").alias("l")), "first")
    cuts = cuts.join(known.select(F.col("words").alias("rest"), F.col("a").alias("r")), "rest")
    langs = words.select(F.col("id").alias("head"), "lang").join(F.broadcast(totals), "lang")
    cuts = cuts.withColumn("head", F.get("words", F.lit(0))).join(langs, "head")
    score = F.expr("(1000BD * a * n) div (CAST(l AS DECIMAL(38, 0)) * r)")  # products may pass 64 bits
    worst = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "n", "words", "a").agg(worst).select("lang", "n", "words", "a", "cut.l", "cut.r", "cut.score")

    # First within parts of a language, so that no task ranks all its phrases.
    top = _top(_top(scored, limit, "lang", F.pmod(F.xxhash64("words"), F.lit(groups + 15))), limit, "lang")
    top = saved(top, "top-phrases")
    spelled = top.select("words", F.posexplode("words").alias("at", "id")).join(words.select("id", "word"), "id")
    spelled = spelled.groupBy("words").agg(F.sort_array(F.collect_list(F.struct("at", "word"))).alias("spelled"))
    named = top.join(spelled, "words").withColumn("phrase", F.array_join("spelled.word", " "))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return named.select("lang", rank.alias("rank"), "phrase", "a", "l", "r", "n", "score").where(F.col("rank") <= limit)
