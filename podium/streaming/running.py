"""Running means over a message stream joined to a static, validated dimension.

The stream decodes each message, joins it to the dimension rows whose
measures read as numbers, and keeps sum and count per group in the state
store.  Every micro-batch emits the cumulative row of each group it touched
(update mode) through ``foreachBatch`` to any number of sinks.  Earlier rows
are never retracted, so the current means are the latest row per group.
"""

from __future__ import annotations

import contextlib
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from podium.operators.aggregates import joined_means, latest_per_group
from podium.operators.joins import DEFAULT_BROADCAST_ROWS
from podium.sources.messages import decode_fields
from podium.sources.topics import Topic
from podium.spec import STREAM_SPEC, MeansSpec
from podium.streaming.sinks import FanOut

# Message fields the running means need; the rest of each record is not converted.
MEANS_FIELDS: tuple[tuple[str, str], ...] = (
    ("sport", "string"),
    ("medal", "string"),
    ("country_noc", "string"),
    ("athlete_id", "int"),
)

# State partitions of a running aggregate.  Groups are bounded by the key
# domain (sport, medal, sex, country), not by the number of messages, so a
# modest fixed count keeps each micro-batch cheap at any input rate.
DEFAULT_STATE_PARTITIONS = 32


# State store that keeps state in RocksDB on local disk, with changelog
# checkpoints, instead of in the executor heap.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextlib.contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str | None]) -> Iterator[None]:
    """Apply ``settings`` (None values are skipped) inside the block, then restore them.

    A streaming query captures its shuffle partitions and state store when it
    first starts and keeps them in its checkpoint, so these only matter for
    the start.
    """
    applied = {k: v for k, v in settings.items() if v is not None}
    previous = {k: spark.conf.get(k, None) for k in applied}
    for key, value in applied.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_partitions(spark: SparkSession, partitions: int | None):
    """Use ``partitions`` for queries started inside the block, then restore the setting."""
    return session_settings(spark, {"spark.sql.shuffle.partitions": None if partitions is None else str(partitions)})


def run_to_end(writer: DataStreamWriter, checkpoint: str, spark: SparkSession, state_partitions: int | None = None) -> StreamingQuery:
    """Start with ``availableNow`` on ``checkpoint`` and wait until all available input is processed."""
    with shuffle_partitions(spark, state_partitions):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def message_facts(messages: DataFrame, dedupe: bool = False) -> DataFrame:
    """Decode the fields the means need; with ``dedupe`` a message repeated with the same key and value counts once.

    Deduplication keeps the key and a SHA-256 digest of the value in state,
    not the value itself, and remembers them across micro-batches and
    restarts through the checkpoint.
    """
    if dedupe:
        messages = messages.withColumn("_digest", F.unhex(F.sha2(F.col("value"), 256))).dropDuplicates(
            ["key", "_digest"]
        )
    return decode_fields(messages, MEANS_FIELDS)


def running_means(
    facts: DataFrame,
    dim: DataFrame,
    spec: MeansSpec = STREAM_SPEC,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Streaming means per group, stamped with the micro-batch's processing time."""
    means = joined_means(facts, dim, spec, broadcast_rows)
    return means.withColumn(spec.stamp, F.current_timestamp())


def start_running_means(
    spark: SparkSession,
    topic: Topic,
    dim: DataFrame,
    sinks: Sequence[object],
    checkpoint: str,
    spec: MeansSpec = STREAM_SPEC,
    max_per_trigger: int | None = None,
    dedupe: bool = False,
    state_partitions: int | None = DEFAULT_STATE_PARTITIONS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    trigger: dict | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Start the running-means query from the topic's earliest offset.

    With the default trigger the query processes everything available and
    stops (``availableNow``); pass ``trigger`` (for example
    ``{"processingTime": "10 seconds"}``) to keep it running.  With
    ``dedupe`` the remembered messages grow with the topic, so their state is
    kept in RocksDB unless ``state_store`` names another provider.
    """
    messages = topic.read_stream(spark, max_per_trigger=max_per_trigger)
    facts = message_facts(messages, dedupe=dedupe)
    provider = state_store or (ROCKSDB_STATE_STORE if dedupe else None)
    return start_means_query(
        spark, facts, dim, sinks, checkpoint, spec, state_partitions, broadcast_rows, trigger, provider
    )


def start_means_query(
    spark: SparkSession,
    facts: DataFrame,
    dim: DataFrame,
    sinks: Sequence[object],
    checkpoint: str,
    spec: MeansSpec = STREAM_SPEC,
    state_partitions: int | None = DEFAULT_STATE_PARTITIONS,
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
    trigger: dict | None = None,
    state_store: str | None = None,
) -> StreamingQuery:
    """Start running means over any stream of fact rows, writing updates to ``sinks``."""
    means = running_means(facts, dim, spec, broadcast_rows)
    writer = (
        means.writeStream.outputMode("update")
        .foreachBatch(FanOut(sinks))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
    )
    settings = {
        "spark.sql.shuffle.partitions": None if state_partitions is None else str(state_partitions),
        "spark.sql.streaming.stateStore.providerClass": state_store,
    }
    with session_settings(spark, settings):
        return writer.start()


def current_means(changelog: DataFrame, spec: MeansSpec = STREAM_SPEC, order_by: str = "batch_id") -> DataFrame:
    """The latest update of each group in a changelog of running means."""
    columns = spec.output_columns() + ([order_by] if order_by not in spec.output_columns() else [])
    latest = latest_per_group(changelog.select(*columns), spec.key_names(), order_by)
    return latest.select(*columns)
