"""Copies of tables whose rows stay where they are when later results are joined to them."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.common import only_result, work_folder

#: What tells the numbered rows of a placed copy apart.
PLACE = ["part", "row"]


def _colocating(spark: SparkSession) -> SparkSession:
    """A session with the same settings that joins bucketed tables on more keys than their own.

    The setting is Spark's; a session of its own keeps it away from the caller's queries.
    """
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    session.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    return session


def placed(df: DataFrame, name: str, order: str = "row") -> DataFrame:
    """Write a copy of df, sorted by ``order`` in each file, with one more column, part.

    The copy is a bucketed table, and each task writes its rows to one bucket, so
    making it moves nothing.  Joins on part and further columns then shuffle only
    the other side, and grouping by them shuffles nothing.  df needs a column row
    that numbers what shall be found again, such as monotonically_increasing_id().
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    number = F.col("id").cast("int")
    bucket = F.pmod(F.hash(number), F.lit(buckets))
    # One number for each bucket, so that tasks spread over them evenly.
    numbers = spark.range(20 * buckets + 100).groupBy(bucket.alias("bucket")).agg(F.min(number).alias("number"))
    numbers = [x.number for x in numbers.orderBy("bucket").collect()]
    part = F.element_at(F.lit(numbers), F.spark_partition_id() % len(numbers) + 1)
    table, path = f"podium_{uuid.uuid4().hex}", work_folder(spark, name)
    writer = df.withColumn("part", part).write.bucketBy(buckets, "part").sortBy(order).option("compression", "zstd").option("path", path)
    writer.saveAsTable(table)
    copy = _colocating(spark).table(table)
    spark.sql(f"DROP TABLE {table}")  # its files stay, since it was given a path
    return copy


def placed_rows(docs: DataFrame, name: str) -> DataFrame:
    """A placed copy of whole rows, each in the column ``doc``, so that no name of theirs can clash."""
    return placed(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), name)


def without_documents(docs: DataFrame, find: Callable[[DataFrame], DataFrame], name: str) -> DataFrame:
    """docs without the rows that ``find`` returns; only numbers are shuffled.

    ``find`` gets row, doc_id and text, and returns the column row of those to
    drop.  As rows are told apart by number, missing and repeated doc_ids do no
    harm.  All other tables that ``find`` saves are deleted.
    """
    rows = placed_rows(docs, name)

    def dropped() -> DataFrame:
        found = find(rows.select("row", "doc.doc_id", "doc.text"))
        return rows.select(*PLACE).join(found.select("row"), "row", "left_semi").select(*PLACE)

    return rows.join(only_result(docs.sparkSession, dropped, f"{name}-dropped"), PLACE, "left_anti").select("doc.*")
