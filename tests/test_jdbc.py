"""JDBC reads and writes against an embedded in-memory Derby database (no server)."""

import uuid

from pyspark.sql import functions as F

from podium.sources.tables import append_jdbc, overwrite_jdbc, scan_jdbc
from podium.sources.topics import json_records
from podium.streaming.sinks import FanOut, JdbcSink

from .conftest import same_rows

PROPS = {"driver": "org.apache.derby.jdbc.EmbeddedDriver", "pushDownPredicate": "false"}


def derby_url():
    return f"jdbc:derby:memory:podium{uuid.uuid4().hex[:8]};create=true"


def test_results_round_trip_with_partitioned_read(spark, sf):
    url = derby_url()
    results = spark.read.parquet(f"{sf}/athlete_event_results.parquet")
    append_jdbc(results, url, "results", PROPS)
    whole = scan_jdbc(spark, url, "results", PROPS)
    assert {c: t for c, t in whole.dtypes}["result_id"] == "bigint"
    parallel = scan_jdbc(spark, url, "results", PROPS, "edition_id", 1, 56, 4)
    assert parallel.rdd.getNumPartitions() == 4
    for read in (whole, parallel):
        back = read.select(*[F.col(c).cast(t) for c, t in results.dtypes])
        assert back.exceptAll(results).count() == 0 and results.exceptAll(back).count() == 0
    replayed = json_records(parallel.select(*results.columns), key="result_id")
    assert same_rows(replayed.collect(), json_records(results, key="result_id").collect())


def test_append_then_overwrite(spark):
    url = derby_url()
    rows = spark.createDataFrame([("Judo", 1.5), (None, 2.0)], "sport string, avg_height double")
    append_jdbc(rows, url, "means", PROPS)
    append_jdbc(rows, url, "means", PROPS)
    assert scan_jdbc(spark, url, "means", PROPS).count() == 4
    overwrite_jdbc(rows, url, "means", PROPS)
    assert same_rows(scan_jdbc(spark, url, "means", PROPS).collect(), rows.collect())


def test_jdbc_sink_in_fan_out(spark):
    url = derby_url()
    sink = JdbcSink(url, "updates", dict(PROPS))
    batch = spark.createDataFrame([("Judo", "Gold", 170.0)], "sport string, medal string, avg_height double")
    FanOut([sink])(batch, 0)
    FanOut([sink])(batch, 1)
    assert scan_jdbc(spark, url, "updates", PROPS).count() == 2


def test_running_means_into_a_database_table(spark, tmp_path):
    import os

    from podium.plans.stream_jobs import input_topic
    from podium.sources.topics import Topic
    from podium.streaming.running import current_means, start_running_means
    from podium.streaming.sinks import TopicSink
    from tests.test_streaming import assert_means, expected_means

    tables = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    url = derby_url()
    sinks = [
        TopicSink(Topic("aggregated_results", path=str(tmp_path / "topic"))),
        JdbcSink(url, "results", dict(PROPS), with_batch_id=True),
    ]
    bio = spark.read.parquet(f"{tables}/athlete_bio.parquet")
    start_running_means(spark, input_topic(tables), bio, sinks, str(tmp_path / "ck")).awaitTermination()
    stored = scan_jdbc(spark, url, "results", PROPS)
    assert_means(current_means(stored).collect(), expected_means(spark, tables))
