"""Streaming jobs against plain-Python computations of the same rules."""

import json
import math
import re
from collections import defaultdict

import numpy as np
import pytest

from podium.plans import stream_jobs
from podium.sources.topics import Topic
from podium.streaming.running import start_running_means
from podium.streaming.sinks import BatchTableSink, FanOut, TopicSink

from .conftest import same_rows

DECIMAL = re.compile(r" *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *")
WORDS = re.compile(r" *[+-]?(nan|inf|infinity) *", re.IGNORECASE)


def readable_float(text):
    if text is None or not (DECIMAL.fullmatch(text) or WORDS.fullmatch(text)):
        return None
    with np.errstate(over="ignore"):
        return float(np.float32(float(text.strip())))


def message_fields(value):
    if not value:
        return None
    try:
        obj = json.loads(bytes(value).decode("utf-8", "replace"))
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    athlete_id = obj.get("athlete_id")
    if not (isinstance(athlete_id, int) and not isinstance(athlete_id, bool) and -(2**31) <= athlete_id < 2**31):
        athlete_id = None

    def text(name):
        v = obj.get(name)
        return v if isinstance(v, str) else None

    return text("sport"), text("medal"), text("country_noc"), athlete_id


def expected_means(spark, tables, finite=False, dedupe=False, messages=None):
    dim = defaultdict(list)
    for b in spark.read.parquet(f"{tables}/athlete_bio.parquet").collect():
        h, w = readable_float(b.height), readable_float(b.weight)
        if h is None or w is None:
            continue
        if finite and not (math.isfinite(h) and math.isfinite(w)):
            continue
        dim[b.athlete_id].append((b.sex, h, w))
    sums = defaultdict(lambda: [0.0, 0.0, 0])
    seen = set()
    rows = messages if messages is not None else spark.read.parquet(f"{tables}/result_messages.parquet").collect()
    for m in rows:
        if dedupe:
            ident = (None if m.key is None else bytes(m.key), None if m.value is None else bytes(m.value))
            if ident in seen:
                continue
            seen.add(ident)
        fields = message_fields(m.value)
        if fields is None or fields[3] is None:
            continue
        sport, medal, country, athlete_id = fields
        for sex, h, w in dim.get(athlete_id, []):
            acc = sums[(sport, medal, sex, country)]
            acc[0] += h
            acc[1] += w
            acc[2] += 1
    return {k: (v[0] / v[2], v[1] / v[2]) for k, v in sums.items()}


def assert_means(rows, expected):
    got = {(r.sport, r.medal, r.sex, r.country_noc): (r.avg_height, r.avg_weight) for r in rows}
    assert set(got) == set(expected)
    for key, (h, w) in expected.items():
        gh, gw = got[key]
        for a, b in ((gh, h), (gw, w)):
            assert (math.isnan(a) and math.isnan(b)) or a == pytest.approx(b, rel=1e-9, abs=1e-9), key


def test_stream_running_means_matches_python(spark, sf):
    out = stream_jobs.stream_running_means(spark, sf)
    assert out.columns == ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "calculation_time"]
    rows = out.collect()
    assert_means(rows, expected_means(spark, sf))
    assert all(r.calculation_time is not None for r in rows)


def test_finite_variant(spark, odd):
    rows = stream_jobs.stream_means_finite(spark, odd).collect()
    assert_means(rows, expected_means(spark, odd, finite=True))
    assert all(math.isfinite(r.avg_height) and math.isfinite(r.avg_weight) for r in rows)


def test_deduplicated_variant(spark, odd):
    assert_means(stream_jobs.stream_means_deduplicated(spark, odd).collect(), expected_means(spark, odd, dedupe=True))


def test_restart_equals_uninterrupted(spark, sf):
    assert_means(stream_jobs.stream_means_restart(spark, sf).collect(), expected_means(spark, sf))


def test_fan_out_sinks_agree(spark, sf):
    rows = stream_jobs.stream_means_fan_out(spark, sf).collect()
    expected = expected_means(spark, sf)
    for sink in ("table", "topic"):
        assert_means([r for r in rows if r.sink == sink], expected)


def test_file_sink_and_changelog(spark, sf):
    expected = expected_means(spark, sf)
    assert_means(stream_jobs.stream_means_file_sink(spark, sf).collect(), expected)
    log = stream_jobs.stream_means_changelog(spark, sf)
    assert log.select("batch_id").distinct().count() > 1
    from podium.streaming.running import current_means

    assert_means(current_means(log).collect(), expected)


def test_capped_intake_respects_the_cap(spark):
    import os

    tables = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    out = stream_jobs.stream_means_capped_intake(spark, tables)
    assert_means(out.collect(), expected_means(spark, tables))


def test_cap_is_enforced_per_batch(spark, tmp_path):
    import os

    tables = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    topic = stream_jobs.segmented_copy(spark, stream_jobs.input_topic(tables), str(tmp_path), 50)
    n = topic.read(spark).count()
    table = BatchTableSink(str(tmp_path / "t"))
    query = start_running_means(
        spark, topic, spark.read.parquet(f"{tables}/athlete_bio.parquet"), [table], str(tmp_path / "ck"),
        max_per_trigger=50, state_partitions=2,
    )
    query.awaitTermination()
    sizes = [p["numInputRows"] for p in query.recentProgress if p["numInputRows"] > 0]
    assert max(sizes) <= 50
    assert query.lastProgress["batchId"] + 1 >= math.ceil(n / 50)


class FailOnce:
    """A sink that fails its first write, to exercise retries."""

    def __init__(self, inner):
        self.inner, self.failed, self.name = inner, False, inner.name

    def write(self, batch, batch_id):
        if not self.failed:
            self.failed = True
            raise RuntimeError("made-up sink failure for the test")
        self.inner.write(batch, batch_id)


def test_fan_out_retries_a_failed_sink(spark, sf, tmp_path):
    table = BatchTableSink(str(tmp_path / "table"))
    topic = Topic("aggregated_results", path=str(tmp_path / "topic"))
    sinks = [TopicSink(topic), FailOnce(table)]
    q = start_running_means(
        spark, stream_jobs.input_topic(sf), spark.read.parquet(f"{sf}/athlete_bio.parquet"), sinks, str(tmp_path / "ck")
    )
    q.awaitTermination()
    assert sinks[1].failed
    from podium.streaming.running import current_means

    assert_means(current_means(table.read(spark)).collect(), expected_means(spark, sf))


def test_batch_table_sink_replaces_a_retried_batch(spark, tmp_path):
    sink = BatchTableSink(str(tmp_path / "t"))
    batch = spark.createDataFrame([("a", 1.0)], "k string, v double")
    FanOut([sink])(batch, 3)
    FanOut([sink])(batch, 3)
    assert sink.read(spark).count() == 1


def test_enrich_stream_pairs(spark, sf):
    out = stream_jobs.enrich_result_stream(spark, sf)
    dim = defaultdict(list)
    for b in spark.read.parquet(f"{sf}/athlete_bio.parquet").collect():
        if readable_float(b.height) is not None and readable_float(b.weight) is not None:
            dim[b.athlete_id].append((b.sex, b.height, b.weight))
    expected = []
    for m in spark.read.parquet(f"{sf}/result_messages.parquet").collect():
        f = message_fields(m.value)
        if f is None or f[3] is None:
            continue
        for sex, h, w in dim.get(f[3], []):
            expected.append((f[3], f[0], f[1], sex, f[2], h, w))
    from tests.conftest import same_rows

    assert same_rows(out.collect(), expected)


def test_events_running_means(spark, sf):
    from tests.conftest import duck_rows, same_rows

    sql = stream_jobs.EVENTS_RUNNING_MEANS_SQL
    assert same_rows(stream_jobs.events_running_means(spark, sf).collect(), duck_rows(sf, sql))


def test_tail_shows_numbers_as_written(spark, sf):
    out = stream_jobs.tail_aggregate_topic(spark, sf).collect()
    messages = spark.read.parquet(f"{sf}/aggregate_messages.parquet").collect()
    assert len(out) == len(messages)
    expected = []
    for m in messages:
        try:
            obj = json.loads(bytes(m.value).decode("utf-8"), parse_float=str, parse_int=str) if m.value else None
        except ValueError:
            obj = None
        names = ["sport", "medal", "sex", "country_noc", "avg_height", "avg_weight", "calculation_time"]
        expected.append(tuple(obj.get(n) if isinstance(obj, dict) else None for n in names))
    from tests.conftest import same_rows

    assert same_rows(out, expected)


def test_rates_per_minute(spark, sf):
    from tests.conftest import duck_rows, same_rows

    sql = stream_jobs.MESSAGE_RATE_PER_MINUTE_SQL
    got = stream_jobs.message_rate_per_minute(spark, sf).collect()
    assert same_rows(got, duck_rows(sf, sql))


def test_empty_topic_gives_empty_means(spark, sf, tmp_path):
    from podium.plans.stream_jobs import MEANS_COLUMNS, MeansRun

    empty = spark.read.parquet(f"{sf}/result_messages.parquet").limit(0)
    topic = Topic("athlete_event_results", path=str(tmp_path / "topic"))
    topic.publish(empty)
    run = MeansRun(spark, "empty")
    run.start(topic, spark.read.parquet(f"{sf}/athlete_bio.parquet")).awaitTermination()
    out = run.table_means().select(*MEANS_COLUMNS)
    assert out.count() == 0
    assert out.columns == MEANS_COLUMNS


def test_enrichment_is_the_same_without_a_broadcast(spark, odd):
    broadcast = stream_jobs.enrich_result_stream(spark, odd).collect()
    assert same_rows(stream_jobs.enrich_result_stream(spark, odd, broadcast_rows=0).collect(), broadcast) and broadcast
