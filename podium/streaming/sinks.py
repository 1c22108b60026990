"""Micro-batch sinks and the fan-out that feeds several of them from one computed batch.

A sink is anything with ``write(batch, batch_id)``.  ``FanOut`` persists the
batch once, hands it to every sink in turn, retries a failed write for the
same batch, and releases the cache.  Table sinks keyed by batch id replace
an earlier attempt of the same batch; topic and JDBC sinks are at-least-once,
so a reader keeps the latest update per group.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.tables import append_jdbc
from podium.sources.topics import Topic, json_records


@dataclass
class BatchTableSink:
    """A Parquet table with one ``batch_id=<n>`` folder per micro-batch.

    Writing a batch overwrites its own folder, so a retried or replayed batch
    replaces its earlier attempt instead of adding rows.  With ``schema`` (the
    batch columns, without ``batch_id``) reading a table that no batch has
    written yet gives an empty frame instead of failing.
    """

    path: str
    name: str = "table"
    schema: str | None = None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={batch_id}")

    def read(self, spark: SparkSession) -> DataFrame:
        try:
            table = spark.read.parquet(self.path)
        except AnalysisException:
            if self.schema is None:
                raise
            return spark.createDataFrame([], f"{self.schema}, batch_id bigint")
        return table.withColumn("batch_id", F.col("batch_id").cast("bigint"))


@dataclass
class TopicSink:
    """Each row as an unkeyed JSON record on ``topic``; optionally with the batch id in the record."""

    topic: Topic
    name: str = "topic"
    with_batch_id: bool = False
    key: str | None = None

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) if self.with_batch_id else batch
        self.topic.publish(json_records(rows, key=self.key))


@dataclass
class JdbcSink:
    """Rows appended to a database table, which is created when missing.

    With ``with_batch_id`` each row also carries its micro-batch id, so a
    reader can take the latest revision of each group even if a retried
    batch was appended twice.
    """

    url: str
    table: str
    properties: dict[str, str] = field(default_factory=dict)
    name: str = "jdbc"
    with_batch_id: bool = False

    def write(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) if self.with_batch_id else batch
        append_jdbc(rows, self.url, self.table, self.properties)


@dataclass
class ConsoleSink:
    """Prints up to ``rows`` rows of each micro-batch on the driver's output."""

    rows: int = 20
    name: str = "console"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        print(f"-------- batch {batch_id} --------")
        batch.show(self.rows, truncate=False)


@dataclass
class FanOut:
    """``foreachBatch`` function writing one persisted batch to every sink, with retries."""

    sinks: Sequence[object]
    attempts: int = 3
    backoff_seconds: float = 1.0

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in self.sinks:
                self._write_with_retry(sink, batch, batch_id)
        finally:
            batch.unpersist()

    def _write_with_retry(self, sink, batch: DataFrame, batch_id: int) -> None:
        for attempt in range(1, self.attempts + 1):
            try:
                sink.write(batch, batch_id)
                return
            except Exception:
                if attempt == self.attempts:
                    raise
                time.sleep(self.backoff_seconds * attempt)
