"""Helpers the operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.storage import new_work_folder

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


#: Folders made for each ``only_result`` that isn't done yet.
_made: list[list[str]] = []


def work_folder(spark: SparkSession, name: str) -> str:
    """A new folder for a table; the innermost ``only_result`` deletes it."""
    path = new_work_folder(spark, name)
    if _made:
        _made[-1].append(path)
    return path


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made, in any store that Spark can use."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    where.getFileSystem(spark._jsc.hadoopConfiguration()).delete(where, True)


def only_result(spark: SparkSession, build: Callable[[], DataFrame], name: str) -> DataFrame:
    """Save what ``build`` returns, then delete all other tables that it saved."""
    _made.append([])
    try:
        df = build()
        result = new_work_folder(spark, name)
        df.write.option("compression", "zstd").parquet(result)
    finally:
        for path in _made.pop():
            delete_folder(spark, path)
    if _made:
        _made[-1].append(result)
    return spark.read.schema(df.schema).parquet(result)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared folder and read it back.

    This cuts the lineage, so a lost executor costs one stage and not the whole
    job, and gives the planner the table's real size: it broadcasts a table only
    when its files are small, and otherwise can split skewed join partitions.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def freeing(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run`` for mapInArrow, with the memory that its batches took given back at the end.

    Spark keeps idle Python workers for later tasks, and whatever they hold is
    missing for other work on the same executor.
    """

    def freed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()

    return freed


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters keep their case, unlike with lower()."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER)
    )
