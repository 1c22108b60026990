"""Ready-made jobs over a folder of tables: each takes (spark, tables) and returns a DataFrame.

They run the operators of this package with production settings on whole tables
and reduce texts, spans and files to counts and checksums, which are easy to
compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.collocations import find_collocations
from podium.llm.common import only_result
from podium.llm.decontamination import contamination
from podium.llm.language_id import identify_languages, learn_languages
from podium.llm.licences import scan_licences
from podium.llm.line_dedup import drop_repeated_lines
from podium.llm.near_duplicates import near_duplicates
from podium.llm.nearest import nearest_neighbours
from podium.llm.packing import pack_documents
from podium.llm.ranked_search import rank_documents
from podium.llm.repeated_passages import remove_repeated_passages
from podium.llm.repeated_spans import remove_repeated_spans
from podium.llm.token_files import read_documents, write_token_files
from podium.llm.url_rules import Rule, judge_urls

URL_RULES = (
    Rule("net", "/", "block"),
    Rule("example.net", "/en/", "allow"),
    Rule("example.com", "/de/", "block"),
    Rule("org", "/fr/", "allow"),
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_path() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    found = contamination(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    items = F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", "n_items", items, (F.col("n_hit") > 0).alias("contaminated"))


def line_deduplication(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without the lines that many documents share."""

    def build() -> DataFrame:
        kept = drop_repeated_lines(_table(spark, tables, "documents").select("doc_id", "text"))
        return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))

    return only_result(spark, build, "kept-lines")


def language_identification(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a network that never saw a third of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)).alias("held_out")
    docs = _table(spark, tables, "documents").select("doc_id", held_out, "text", "lang")
    network = learn_languages(docs.where("NOT held_out").select("text", "lang"))
    found = identify_languages(docs.drop("lang"), network)
    return found.select("doc_id", "held_out", "lang_pred", "score")


def token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the corpus as token ids and read every document back from the files."""
    folder = write_token_files(_table(spark, tables, "documents"), tokenizer_path())
    return read_documents(spark.read.parquet(folder))


def sequence_packing(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in training sequences of 2048 tokens."""
    return pack_documents(_table(spark, tables, "documents"), tokenizer_path())


def embedding_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest other vectors of every vector whose vec_id is divisible by 20."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so."""
    return judge_urls(_table(spark, tables, "pages").select("page_id", "url"), URL_RULES).drop("url")


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share four fifths of their runs of four words, and which one to keep."""
    return only_result(spark, lambda: near_duplicates(_table(spark, tables, "documents"), shingle_words=4), "groups")


def licence_notices(spark: SparkSession, tables: str) -> DataFrame:
    """The licences that each document states."""
    docs = _table(spark, tables, "documents").select("doc_id", "text")
    return scan_licences(docs).drop("text")


def repeated_span_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that also occur elsewhere."""

    def build() -> DataFrame:
        left = remove_repeated_spans(_table(spark, tables, "documents"))
        return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))

    return only_result(spark, build, "kept-bytes")


def repeated_passage_removal(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document without passages of 35 words that also occur elsewhere."""

    def build() -> DataFrame:
        left = remove_repeated_passages(_table(spark, tables, "documents"))
        return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))

    return only_result(spark, build, "kept-words")


def benchmark_search(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that rank highest for each benchmark item."""

    def build() -> DataFrame:
        return rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))

    return only_result(spark, build, "ranked-documents")


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""

    def build() -> DataFrame:
        return find_collocations(_table(spark, tables, "documents"))

    return only_result(spark, build, "collocations")
