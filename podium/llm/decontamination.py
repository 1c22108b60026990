"""Benchmark passages in a corpus, found with a positional inverted index.

The index stores, for every word that a benchmark uses, where it stands in the
corpus: postings of word, row, document and position.  Each task indexes its own
documents and sorts their postings by word, so that building the index needs no
shuffle and reading the lists of a few words skips the rest of the files.

A phrase is searched from its rarest words: their lists, each shifted back by
the word's place in the phrase, meet in the possible starts of the phrase.  The
lists of the other words then confirm or reject each start.  All of it runs as
DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.common import ascii_lower, saved

#: What separates words: ASCII characters other than letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Lists that must meet before the other words of a phrase are looked up.
RAREST = 2


def split_words(text: Column) -> Column:
    """The words of a text in order, with an empty string where its words end.

    There is another empty string in front if the text begins with a separator.
    """
    return F.split(F.concat(ascii_lower(F.coalesce(text, F.lit(""))), F.lit(" ")), SEPARATORS, -1)


def phrases_of(items: DataFrame, window: int = 10) -> DataFrame:
    """The distinct phrases of ``window`` words in the items' texts, with the items that have them.

    An item of fewer words, but not of none, is one phrase.  Returns phrase_id,
    words and item_ids.  Items with a null item_id or text have no phrases.
    """
    words = F.filter(split_words(F.col("text")), lambda word: word != "")
    items = items.where("item_id IS NOT NULL").select("item_id", words.alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    phrases = items.select("item_id", "words", F.explode(starts).alias("start"))
    phrases = phrases.select("item_id", F.slice("words", F.col("start"), F.lit(window)).alias("words"))
    phrases = phrases.groupBy("words").agg(F.collect_set("item_id").alias("item_ids"))
    return phrases.select(F.xxhash64("words").alias("phrase_id"), "words", "item_ids")


def positional_index(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (word_id, row_no, doc_id, position) of the vocabulary's words in all texts.

    ``vocabulary`` has word_id and word.  The word_id 0 marks the end of each
    text, so that every text has a posting and its length is known.  Each row has
    a row_no of its own, which tells rows with the same doc_id apart.  Rows with a null doc_id can't be cited and are left out.
    """
    marks = vocabulary.sparkSession.range(1).select(F.lit(0).cast("long").alias("word_id"), F.lit("").alias("word"))
    words = saved(vocabulary.select("word_id", "word").unionByName(marks).coalesce(1), "vocabulary")
    rows = docs.where("doc_id IS NOT NULL").select(F.monotonically_increasing_id().alias("row_no"), "doc_id", "text")
    tokens = rows.select("row_no", "doc_id", F.posexplode(split_words(F.col("text"))))
    tokens = tokens.select("row_no", "doc_id", F.col("pos").alias("position"), F.col("col").alias("word"))
    return saved(
        tokens.join(words, "word").select("word_id", "row_no", "doc_id", "position").sortWithinPartitions("word_id"),
        "postings",
    )


def document_lengths(index: DataFrame) -> DataFrame:
    """doc_id and n_words of every indexed document, from the marks of word_id 0.

    The words of all rows with the same doc_id are added up.
    """
    rows = index.where("word_id = 0").groupBy("row_no", "doc_id")
    rows = rows.agg((F.max("position") - F.count(F.lit(1)) + 1).alias("n_words"))
    return rows.groupBy("doc_id").agg(F.sum("n_words").alias("n_words"))


def _ranked_terms(index: DataFrame, vocabulary: DataFrame, phrases: DataFrame) -> DataFrame:
    """The words of each phrase with their place in it and their rank, the rarest first."""
    counts = vocabulary.join(index.groupBy("word_id").count(), "word_id", "left")
    terms = phrases.select("phrase_id", F.size("words").alias("length"), F.posexplode("words").alias("place", "word"))
    terms = terms.join(counts, "word").groupBy("phrase_id", "length")
    terms = terms.agg(F.sort_array(F.collect_list(F.struct(F.coalesce("count", F.lit(0)), "place", "word_id"))).alias("terms"))
    terms = terms.select("phrase_id", "length", F.posexplode("terms").alias("rank", "term"))
    return saved(terms.select("phrase_id", "length", "rank", "term.place", "term.word_id"), "phrase-terms")


def find_phrases(index: DataFrame, vocabulary: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every exact occurrence of the phrases: phrase_id, row_no, doc_id, start and length.

    ``start`` is a position in the index.
    """
    terms = _ranked_terms(index, vocabulary, phrases)
    first = terms.where(F.col("rank") < RAREST)
    start = (F.col("position") - F.col("place")).alias("start")
    starts = (
        index.join(first, "word_id")
        .groupBy("phrase_id", "length", "row_no", "doc_id", start)
        .agg(F.count(F.lit(1)).alias("met"))
        .where(F.col("met") == F.least(F.col("length"), F.lit(RAREST)))
        .drop("met")
    )
    starts = saved(starts, "phrase-starts")
    others = starts.where(F.col("length") > RAREST).join(
        terms.where(F.col("rank") >= RAREST).drop("length", "rank"), "phrase_id"
    )
    others = others.withColumn("position", F.col("start") + F.col("place"))
    whole = (
        others.join(index.drop("doc_id"), ["row_no", "position", "word_id"])
        .groupBy("phrase_id", "length", "row_no", "doc_id", "start")
        .agg(F.count(F.lit(1)).alias("met"))
        .where(F.col("met") == F.col("length") - RAREST)
        .drop("met")
    )
    return whole.unionByName(starts.where(F.col("length") <= RAREST))


def find_near(index: DataFrame, vocabulary: DataFrame, phrases: DataFrame, reach: int) -> DataFrame:
    """Documents in which all words of a phrase stand close together, in any order.

    Returns phrase_id, row_no, doc_id and position: places of the phrase's rarest word
    with every other word of the phrase at most ``reach`` positions away.
    """
    terms = _ranked_terms(index, vocabulary, phrases).select("phrase_id", "word_id", "rank")
    terms = terms.groupBy("phrase_id", "word_id").agg(F.min("rank").alias("rank"))
    sizes = terms.groupBy("phrase_id").agg(F.count(F.lit(1)).alias("n_words"))
    # Positions within reach are in the same block of that many positions or in the next ones.
    block = F.floor(F.col("position") / (reach + 1))
    rarest = index.join(terms.where("rank = 0").drop("rank"), "word_id").drop("word_id")
    rarest = rarest.join(terms.select("phrase_id", "word_id"), "phrase_id")
    rarest = rarest.withColumn("block", F.explode(F.array(block - 1, block, block + 1)))
    lists = index.select("word_id", "row_no", F.col("position").alias("other"), block.alias("block"))
    close = rarest.join(lists, ["word_id", "row_no", "block"]).where(F.abs(F.col("position") - F.col("other")) <= reach)
    close = close.groupBy("phrase_id", "row_no", "doc_id", "position").agg(F.count_distinct("word_id").alias("met"))
    return close.join(sizes, "phrase_id").where("met = n_words").drop("met", "n_words")


def contamination(docs: DataFrame, items: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document consists of phrases of benchmark items.

    Returns doc_id, n_words, n_hit (words inside any occurrence of a phrase of
    ``window`` item words), n_items and item_ids (the items with occurring
    phrases, sorted as strings), a row for every doc_id that isn't null.
    Texts that are null or without words have no hits.  Rows that repeat a
    doc_id count as one document with the words and hits of all.  Other columns of either
    table are ignored.
    """
    phrases = saved(phrases_of(items, window), "phrases")
    words = phrases.select(F.explode("words").alias("word")).distinct()
    vocabulary = saved(words.select(F.xxhash64("word").alias("word_id"), "word"), "phrase-words")
    index = positional_index(docs, vocabulary)
    found = saved(find_phrases(index, vocabulary, phrases), "phrase-matches")

    hit = found.select("row_no", "doc_id", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("position"))
    hits = hit.distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_hit"))
    held = found.select("doc_id", "phrase_id").distinct().join(phrases.drop("words"), "phrase_id")
    held = held.select("doc_id", F.explode(F.col("item_ids").cast("array<string>")).alias("item_id")).distinct()
    held = held.groupBy("doc_id").agg(F.sort_array(F.collect_list("item_id")).alias("item_ids"))
    return (
        document_lengths(index)
        .join(hits, "doc_id", "left")
        .join(held, "doc_id", "left")
        .select(
            "doc_id",
            F.col("n_words").cast("long"),
            F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
            F.coalesce(F.size("item_ids"), F.lit(0)).cast("long").alias("n_items"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        )
    )
