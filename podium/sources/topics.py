"""Message topics: Kafka, or a folder of Parquet segments with the same columns.

A topic record has the columns a Kafka reader returns: binary ``key`` and
``value``, ``topic``, ``partition``, ``offset``, ``timestamp`` and
``timestampType``.  A folder topic stores such records as Parquet files;
producers append files and a file stream source reads them, oldest first,
with exactly-once bookkeeping in the query checkpoint.  Caller-supplied
options (security settings included) reach both the reader and the writer.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import tables_pattern

RECORD_SCHEMA = (
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)
RECORD_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


@dataclass(frozen=True)
class Topic:
    """A named topic held in Kafka (``kafka`` options) or in a folder (``path``).

    ``file_glob`` narrows a folder topic to the matching files and folders in it,
    so a topic snapshot stored among other tables can be read in place, whether
    it is one file or a folder of files.
    ``partitions`` is the partition count used when publishing to a folder.
    """

    name: str
    path: str | None = None
    kafka: Mapping[str, str] | None = None
    file_glob: str | None = None
    partitions: int = 2
    options: Mapping[str, str] = field(default_factory=dict)

    def _check(self) -> None:
        if (self.path is None) == (self.kafka is None):
            raise ValueError("a topic needs exactly one of path or kafka options")

    def _location(self) -> str:
        return tables_pattern(self.path, self.file_glob) if self.file_glob else self.path

    def read(self, spark: SparkSession) -> DataFrame:
        """Everything in the topic now, as a bounded table."""
        self._check()
        if self.kafka is not None:
            return (
                spark.read.format("kafka")
                .options(**dict(self.kafka))
                .options(**dict(self.options))
                .option("subscribe", self.name)
                .option("startingOffsets", "earliest")
                .load()
            )
        return spark.read.schema(RECORD_SCHEMA).parquet(self._location())

    def read_stream(
        self,
        spark: SparkSession,
        starting_offsets: str = "earliest",
        max_per_trigger: int | None = None,
    ) -> DataFrame:
        """The topic as a stream, from ``starting_offsets``.

        ``max_per_trigger`` caps the records admitted per micro-batch: Kafka
        applies it as ``maxOffsetsPerTrigger``; a folder topic admits one
        segment per micro-batch, so it must be published with at most that
        many records per segment (see ``publish``).
        """
        self._check()
        if self.kafka is not None:
            reader = (
                spark.readStream.format("kafka")
                .options(**dict(self.kafka))
                .options(**dict(self.options))
                .option("subscribe", self.name)
                .option("startingOffsets", starting_offsets)
            )
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load()
        if starting_offsets != "earliest":
            raise ValueError("a folder topic is read from its earliest segment")
        reader = spark.readStream.schema(RECORD_SCHEMA).options(**dict(self.options))
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", "1")
        return reader.parquet(self._location())

    def publish(self, records: DataFrame, records_per_segment: int | None = None) -> None:
        """Append records with a ``value`` (and optionally a ``key``) column.

        For Kafka the broker assigns partitions and offsets.  A folder topic
        places keyed records by key hash and unkeyed ones by task, stamps the
        write time, and gives offsets that are unique within one publish.
        Records that already carry all topic columns are appended as they are,
        which mirrors another topic.
        """
        self._check()
        if self.kafka is not None:
            cols = [c for c in ("key", "value") if c in records.columns]
            (
                records.select(*cols)
                .write.format("kafka")
                .options(**dict(self.kafka))
                .options(**dict(self.options))
                .option("topic", self.name)
                .save()
            )
            return
        if set(RECORD_COLUMNS) <= set(records.columns):
            out = records.select(*RECORD_COLUMNS)
        else:
            key = F.col("key").cast("binary") if "key" in records.columns else F.lit(None).cast("binary")
            placement: Column = F.when(
                key.isNotNull(), F.pmod(F.hash(key), F.lit(self.partitions))
            ).otherwise(F.pmod(F.spark_partition_id(), F.lit(self.partitions)))
            out = records.select(
                key.alias("key"),
                F.col("value").cast("binary").alias("value"),
                F.lit(self.name).alias("topic"),
                placement.cast("int").alias("partition"),
                F.monotonically_increasing_id().alias("offset"),
                F.current_timestamp().alias("timestamp"),
                F.lit(0).alias("timestampType"),
            )
        writer = out.write.mode("append")
        if records_per_segment:
            writer = writer.option("maxRecordsPerFile", records_per_segment)
        writer.parquet(self.path)


def json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Each row as one JSON record: ``value`` holds the row's non-NULL columns in order.

    With ``key`` the record key is that column rendered as text, NULL when the
    column is NULL.  Timestamps are written with milliseconds.
    """
    value = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]))
    cols = [value.alias("value")]
    if key is not None:
        cols.insert(0, F.col(f"`{key}`").cast("string").alias("key"))
    return df.select(*cols)
