"""Messages and bytes per topic partition per minute of broker time, tolerant of late messages.

The stream groups by partition and one-minute event-time windows with a
watermark, so window state lives only until messages of the allowed lateness
have been counted, and append mode writes each finished minute exactly once.
When a bounded run ends, minutes the watermark has not yet closed are
computed from the same input in one batch pass and added.  Both parts are
disjoint: a minute is either closed (its end is at or before the watermark)
or still open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.sources.topics import Topic
from podium.streaming.running import DEFAULT_STATE_PARTITIONS, shuffle_partitions

RATE_COLUMNS = ["partition", "minute_start", "messages", "value_bytes"]


def minute_rates(messages: DataFrame) -> DataFrame:
    """Per partition and minute: message count and total value length (NULL counts 0)."""
    return (
        messages.groupBy(F.col("partition"), F.window(F.col("timestamp"), "1 minute").alias("w"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.sum(F.coalesce(F.length(F.col("value")), F.lit(0))).cast("bigint").alias("value_bytes"),
        )
        .select("partition", F.col("w.start").alias("minute_start"), "messages", "value_bytes")
    )


def watermark_of(query) -> str | None:
    """The query's last watermark as text in UTC, as ``2025-03-03T00:00:00.000Z``."""
    progress = query.lastProgress or {}
    return (progress.get("eventTime") or {}).get("watermark")


def rate_per_minute(
    spark: SparkSession,
    topic: Topic,
    output: str,
    checkpoint: str,
    lateness: str = "2 hours",
    state_partitions: int | None = DEFAULT_STATE_PARTITIONS,
) -> DataFrame:
    """Run the windowed count over everything available, then return all minutes.

    ``output`` receives each closed minute once (append mode).  The returned
    frame adds the minutes still open when the run ended.  Window state holds
    only the minutes within the lateness per partition, so a fixed number of
    state partitions suffices.
    """
    stream = topic.read_stream(spark).withWatermark("timestamp", lateness)
    writer = (
        minute_rates(stream)
        .writeStream.outputMode("append")
        .format("parquet")
        .option("path", output)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
    )
    with shuffle_partitions(spark, state_partitions):
        query = writer.start()
    query.awaitTermination()
    closed = spark.read.schema("partition int, minute_start timestamp, messages bigint, value_bytes bigint").parquet(
        output
    )
    mark = watermark_of(query)
    tail_input = topic.read(spark)
    if mark is not None:
        boundary = F.lit(mark).cast("timestamp")
        tail_input = tail_input.where(F.col("timestamp") >= boundary - F.expr("INTERVAL 1 MINUTE"))
        tail = minute_rates(tail_input).where(
            F.col("minute_start") + F.expr("INTERVAL 1 MINUTE") > boundary
        )
    else:
        tail = minute_rates(tail_input)
    return closed.unionByName(tail)
