"""Moving tables onto topics and watching topics: replay a table, tail a topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from podium.sources.messages import decode_fields
from podium.sources.topics import Topic, json_records
from podium.streaming.running import run_to_end
from podium.streaming.sinks import FanOut


def replay_table(table: DataFrame, topic: Topic, key: str | None = None) -> None:
    """Publish every row of a bounded table as one JSON record, keyed by ``key`` when given.

    Every call sends every row again; the topic's readers decide what counts.
    """
    topic.publish(json_records(table, key=key))


def tail_topic(
    spark: SparkSession,
    topic: Topic,
    fields: Sequence[tuple[str, str]],
    sinks: Sequence[object],
    checkpoint: str,
    starting_offsets: str = "earliest",
) -> StreamingQuery:
    """Decode each record of ``topic`` into ``fields`` and hand every micro-batch to ``sinks``.

    Runs in append mode until everything available is processed.  A record
    that is NULL, empty or not JSON gives a row of NULLs.
    """
    decoded = decode_fields(
        topic.read_stream(spark, starting_offsets=starting_offsets),
        fields,
        numbers_as_written=[name for name, kind in fields if kind == "string"],
    )
    writer = decoded.writeStream.outputMode("append").foreachBatch(FanOut(list(sinks)))
    return run_to_end(writer, checkpoint, spark)
