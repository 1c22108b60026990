"""Table scans and writes: Parquet layers, CSV, and JDBC databases."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tables_pattern(folder: str, names: str) -> str:
    """A path pattern for tables in ``folder`` by name, each a single file or a folder of files.

    ``names`` may hold wildcards.  The braces make a pattern of a plain name too:
    a file stream takes a single file only through a pattern.
    """
    return f"{folder}/{{{names}}}"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """CSV with a header.  Types are inferred unless a schema is given.

    Reader options such as ``multiLine`` and ``escape`` pass straight through;
    with none the reader runs on Spark's defaults.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema) if schema else reader.option("inferSchema", True)
    return reader.options(**dict(options or {})).csv(path)


def overwrite_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the table at ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """A whole database table with the database's own column types.

    Give a numeric ``partition_column`` with bounds and a partition count to
    read in parallel; without it one task reads the table.
    """
    props = dict(properties or {})
    if partition_column is not None:
        return spark.read.jdbc(
            url,
            table,
            column=partition_column,
            lowerBound=lower_bound,
            upperBound=upper_bound,
            numPartitions=num_partitions,
            properties=props,
        )
    return spark.read.jdbc(url, table, properties=props)


def append_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table, creating it when missing.  No upsert."""
    df.write.jdbc(url, table, mode="append", properties=dict(properties or {}))


def overwrite_jdbc(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None) -> None:
    """Replace the contents of a database table, keeping its definition."""
    props = dict(properties or {})
    props.setdefault("truncate", "true")
    df.write.jdbc(url, table, mode="overwrite", properties=props)
