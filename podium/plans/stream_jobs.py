"""Streaming jobs: running means and their variants, enrichment, quarantine, tailing and rates.

Each job reads its topic from the earliest offset, runs until everything
available is processed (``availableNow``), and keeps offsets and state in a
checkpoint under a fresh work folder on shared storage.  The returned frame
is read back from the job's own sinks.
"""

from __future__ import annotations

import dataclasses
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.aggregates import latest_per_group
from podium.operators.joins import DEFAULT_BROADCAST_ROWS, join_dimension
from podium.operators.transforms import filter_numeric
from podium.sources.messages import AGGREGATE_FIELDS, RESULT_FIELDS, decode_fields, with_status
from podium.sources.storage import new_work_folder
from podium.sources.tables import read_table, tables_pattern
from podium.sources.topics import RECORD_COLUMNS, Topic
from podium.spec import STREAM_SPEC, MeansSpec
from podium.streaming.rates import RATE_COLUMNS, rate_per_minute
from podium.streaming.replay import replay_table, tail_topic
from podium.streaming.running import (
    current_means,
    message_facts,
    run_to_end,
    start_running_means,
)
from podium.streaming.sinks import BatchTableSink, ConsoleSink, FanOut, TopicSink

INPUT_TOPIC = "athlete_event_results"
OUTPUT_TOPIC = "aggregated_results"
BATCH_RECORDS = 5_000_000
MEANS_COLUMNS = STREAM_SPEC.output_columns()
MEANS_SCHEMA = (
    "sport string, medal string, sex string, country_noc string, "
    "avg_height double, avg_weight double, calculation_time timestamp"
)


def input_topic(tables: str) -> Topic:
    """The input topic snapshot ``result_messages.parquet``, read in place."""
    return Topic(INPUT_TOPIC, path=tables, file_glob="result_messages.parquet")


def update_topic(tables: str) -> Topic:
    """The update topic snapshot ``aggregate_messages.parquet``, read in place."""
    return Topic(OUTPUT_TOPIC, path=tables, file_glob="aggregate_messages.parquet")


def segmented_copy(spark: SparkSession, source: Topic, work: str, records_per_segment: int) -> Topic:
    """The same records in a folder topic with at most ``records_per_segment`` per segment file."""
    topic = Topic(source.name, path=f"{work}/topics/{source.name}")
    topic.publish(source.read(spark).select(*RECORD_COLUMNS).repartition("partition", F.floor(F.col("offset") / records_per_segment)), records_per_segment=records_per_segment)
    return topic


def in_batches(spark: SparkSession, source: Topic, work: str, batches: int = 8) -> tuple[Topic, int]:
    """A segmented copy of ``source`` and the per-batch cap that reads it in about ``batches`` micro-batches.

    A micro-batch never takes more than BATCH_RECORDS, so long topics take more
    micro-batches and not larger ones.
    """
    records = source.read(spark).count()
    cap = min(max(1, math.ceil(records / batches)), BATCH_RECORDS)
    return segmented_copy(spark, source, work, cap), cap


class MeansRun:
    """The sinks and checkpoint of one running-means job under a work folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.work = new_work_folder(spark, name)
        self.output = Topic(OUTPUT_TOPIC, path=f"{self.work}/topics/{OUTPUT_TOPIC}")
        self.table = BatchTableSink(f"{self.work}/db/results", schema=MEANS_SCHEMA)
        self.checkpoint = f"{self.work}/_checkpoints/means"

    def sinks(self) -> list:
        return [TopicSink(self.output), self.table]

    def start(self, topic: Topic, dim: DataFrame, spec: MeansSpec = STREAM_SPEC, **options):
        return start_running_means(self.spark, topic, dim, self.sinks(), self.checkpoint, spec, **options)

    def table_means(self, spec: MeansSpec = STREAM_SPEC) -> DataFrame:
        return current_means(self.table.read(self.spark), spec)

    def topic_means(self) -> DataFrame:
        decoded = decode_fields(self.output.read(self.spark), AGGREGATE_FIELDS)
        keys = STREAM_SPEC.key_names()
        return latest_per_group(decoded, keys, STREAM_SPEC.stamp).select(*MEANS_COLUMNS)


def _run_means(spark: SparkSession, tables: str, name: str, spec: MeansSpec = STREAM_SPEC, **options) -> DataFrame:
    run = MeansRun(spark, name)
    query = run.start(input_topic(tables), read_table(spark, tables, "athlete_bio"), spec, **options)
    query.awaitTermination()
    return run.table_means(spec).select(*MEANS_COLUMNS)


def stream_running_means(spark: SparkSession, tables: str) -> DataFrame:
    """Running mean height and weight per sport, medal, sex and entered country; the current row per group."""
    return _run_means(spark, tables, "stream-means")


def stream_means_finite(spark: SparkSession, tables: str) -> DataFrame:
    """Running means where dimension rows with a non-finite measure are rejected too."""
    return _run_means(spark, tables, "stream-means-finite", dataclasses.replace(STREAM_SPEC, finite_only=True))


def stream_means_deduplicated(spark: SparkSession, tables: str, state_partitions: int | None = None) -> DataFrame:
    """Running means where a message repeated with the same key and value counts once.

    The state remembers every message, so its partitions follow the topic's size:
    as many as the session shuffles to, unless ``state_partitions`` says otherwise.
    """
    return _run_means(spark, tables, "stream-means-dedup", dedupe=True, state_partitions=state_partitions)


def stream_means_capped_intake(spark: SparkSession, tables: str, cap: int = 50) -> DataFrame:
    """Running means admitting at most ``cap`` messages per micro-batch.

    A micro-batch touches at most ``cap`` groups and the state holds one row
    per group, so two state partitions serve this stream at any input size;
    fewer state tasks per micro-batch keep the many small batches cheap.
    """
    run = MeansRun(spark, "stream-means-capped")
    topic = segmented_copy(spark, input_topic(tables), run.work, cap)
    query = run.start(topic, read_table(spark, tables, "athlete_bio"), max_per_trigger=cap, state_partitions=2)
    query.awaitTermination()
    return run.table_means().select(*MEANS_COLUMNS)


def stream_means_restart(spark: SparkSession, tables: str) -> DataFrame:
    """Running means stopped after the first micro-batch and resumed from the checkpoint."""
    run = MeansRun(spark, "stream-means-restart")
    topic, segment = in_batches(spark, input_topic(tables), run.work)
    dim = read_table(spark, tables, "athlete_bio")
    first = run.start(topic, dim, max_per_trigger=segment, trigger={"processingTime": "0 seconds"})
    while not first.awaitTermination(0.2):
        progress = first.recentProgress
        if any(p.get("numInputRows", 0) > 0 for p in progress) or (progress and not first.status["isDataAvailable"]):
            break
    first.stop()
    if first.exception() is not None:
        raise first.exception()
    second = run.start(topic, dim, max_per_trigger=segment)
    second.awaitTermination()
    return run.table_means().select(*MEANS_COLUMNS)


def stream_means_fan_out(spark: SparkSession, tables: str) -> DataFrame:
    """The current means as each sink holds them: the output topic and the results table."""
    run = MeansRun(spark, "stream-means-fan-out")
    run.start(input_topic(tables), read_table(spark, tables, "athlete_bio")).awaitTermination()
    table = run.table_means().select(F.lit("table").alias("sink"), *MEANS_COLUMNS)
    topic = run.topic_means().select(F.lit("topic").alias("sink"), *MEANS_COLUMNS)
    return table.unionByName(topic)


def stream_means_file_sink(spark: SparkSession, tables: str) -> DataFrame:
    """Each update batch written under its batch id; the current means with their batch id."""
    run = MeansRun(spark, "stream-means-file-sink")
    run.start(input_topic(tables), read_table(spark, tables, "athlete_bio")).awaitTermination()
    cols = STREAM_SPEC.key_names() + [f"avg_{m}" for m in STREAM_SPEC.measures] + ["batch_id"]
    return run.table_means().select(*cols)


def stream_means_changelog(spark: SparkSession, tables: str) -> DataFrame:
    """Every revision of every group: one row per group per micro-batch that touched it."""
    run = MeansRun(spark, "stream-means-changelog")
    topic, cap = in_batches(spark, input_topic(tables), run.work)
    run.start(topic, read_table(spark, tables, "athlete_bio"), max_per_trigger=cap).awaitTermination()
    return run.table.read(spark).select(*MEANS_COLUMNS, "batch_id")


def replay_and_stream_means(spark: SparkSession, tables: str) -> DataFrame:
    """Replay the results table into an empty input topic, then stream it into running means."""
    run = MeansRun(spark, "replay-and-stream")
    topic = Topic(INPUT_TOPIC, path=f"{run.work}/topics/{INPUT_TOPIC}")
    replay_table(read_table(spark, tables, "athlete_event_results"), topic, key="result_id")
    run.start(topic, read_table(spark, tables, "athlete_bio")).awaitTermination()
    return run.table_means().select(*MEANS_COLUMNS)


def enrich_result_stream(
    spark: SparkSession, tables: str, broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS
) -> DataFrame:
    """Each streamed result joined to the validated dimension, appended as micro-batches arrive."""
    work = new_work_folder(spark, "enrich-stream")
    facts = message_facts(input_topic(tables).read_stream(spark))
    dim = filter_numeric(read_table(spark, tables, "athlete_bio"), ["height", "weight"], "float")
    dim = dim.where("athlete_id IS NOT NULL").select(F.col("athlete_id").alias("bio_id"), "sex", "height", "weight")
    joined = join_dimension(facts, dim, "athlete_id", "bio_id", broadcast_rows).select(
        "athlete_id", "sport", "medal", "sex", "country_noc", "height", "weight"
    )
    out = f"{work}/enriched"
    writer = joined.writeStream.outputMode("append").format("parquet").option("path", out)
    run_to_end(writer, f"{work}/_checkpoints/enrich", spark)
    return spark.read.parquet(out)


def events_running_means(spark: SparkSession, tables: str) -> DataFrame:
    """Running event count and mean value per event type over the events table read as a stream."""
    work = new_work_folder(spark, "events-means")
    schema = read_table(spark, tables, "events").schema
    stream = spark.readStream.schema(schema).parquet(tables_pattern(tables, "events.parquet"))
    means = stream.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"), F.avg("value").alias("avg_value"))
    table = BatchTableSink(f"{work}/db/event_means")
    writer = means.writeStream.outputMode("update").foreachBatch(FanOut([table]))
    run_to_end(writer, f"{work}/_checkpoints/events", spark, state_partitions=8)
    return latest_per_group(table.read(spark), ["event_type"], "batch_id").select("event_type", "events", "avg_value")


EVENTS_RUNNING_MEANS_SQL = "SELECT event_type, count(*) AS events, avg(value) AS avg_value FROM events GROUP BY 1"


def tail_aggregate_topic(spark: SparkSession, tables: str) -> DataFrame:
    """Every update message with its seven fields as text, printed per micro-batch and kept."""
    work = new_work_folder(spark, "tail")
    text_fields = [(name, "string") for name, _ in AGGREGATE_FIELDS]
    table = BatchTableSink(f"{work}/tail")
    tail_topic(spark, update_topic(tables), text_fields, [ConsoleSink(20), table], f"{work}/_checkpoints/tail")
    return table.read(spark).select(*[name for name, _ in text_fields])


def quarantine_batch(quarantine: BatchTableSink, clean: BatchTableSink):
    """Route a labelled micro-batch; a retried batch replaces its rows in both tables."""

    def route(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            bad = batch.where(F.col("status") != "ok").select(
                "partition", "offset", "key", "value", "timestamp", F.col("status").alias("reason")
            )
            quarantine.write(bad, batch_id)
            clean.write(batch.where(F.col("status") == "ok").select(*RECORD_COLUMNS), batch_id)
        finally:
            batch.unpersist()

    return route


def quarantine_bad_messages(spark: SparkSession, tables: str) -> DataFrame:
    """Input messages that do not decode cleanly, with raw bytes and reason; good ones pass on.

    Each micro-batch is labelled once; damaged messages are appended to the
    quarantine table and clean ones go on unchanged to a clean topic, both with
    one folder per batch, so a retried batch replaces its attempt.  The running
    means then read the clean topic.
    """
    work = new_work_folder(spark, "quarantine")
    labelled = with_status(input_topic(tables).read_stream(spark), RESULT_FIELDS)
    quarantine = BatchTableSink(f"{work}/quarantine")
    clean = BatchTableSink(f"{work}/topics/{INPUT_TOPIC}-clean")
    writer = labelled.writeStream.outputMode("append").foreachBatch(quarantine_batch(quarantine, clean))
    run_to_end(writer, f"{work}/_checkpoints/quarantine", spark)
    means = MeansRun(spark, "clean-means")
    means.start(Topic(INPUT_TOPIC, path=clean.path), read_table(spark, tables, "athlete_bio")).awaitTermination()
    columns = ["partition", "offset", "key", "value", "timestamp", "reason"]
    return spark.read.parquet(quarantine.path).select(*columns)


def message_rate_per_minute(spark: SparkSession, tables: str) -> DataFrame:
    """Input messages and value bytes per partition per broker-time minute, late messages included."""
    work = new_work_folder(spark, "rates")
    rates = rate_per_minute(spark, input_topic(tables), f"{work}/rates", f"{work}/_checkpoints/rates")
    return rates.select(*RATE_COLUMNS)


MESSAGE_RATE_PER_MINUTE_SQL = """
SELECT partition, time_bucket(INTERVAL 1 MINUTE, timestamp::TIMESTAMP) AS minute_start,
       count(*) AS messages, sum(coalesce(octet_length(value), 0)) AS value_bytes
FROM result_messages GROUP BY 1, 2
"""
