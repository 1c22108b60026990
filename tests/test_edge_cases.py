"""Inputs at the edge of what counts as one JSON object, a number, a file name or a late message."""

import os
import subprocess
import sys

import pytest
from podium.functions.numbers import parse_measure
from podium.plans import stream_jobs, table_jobs
from podium.sources.messages import decode_fields, decode_messages, holds_one_object
from podium.sources.storage import arrow_location
from podium.streaming.sinks import BatchTableSink
from pyspark.sql import functions as F


def test_only_a_single_json_object_is_readable(spark):
    # Made-up message values: the first three are one object, the others aren't.
    good = ['{"sport":"Judo"}', ' {"sport":"Judo"}\n', "{}"]
    bad = ['{"sport":"Judo"} junk', '{"sport":"Judo"}{"a":1}', '{"sport":"Judo"},{"a":1}', '{"sport":"Judo"}],[{}', '{"a":1}} {', "[1]", "5", "", '{"a":']
    values = spark.createDataFrame([(x.encode(), None) for x in good + bad], "value binary, key binary")
    assert [r[0] for r in values.select(F.coalesce(holds_one_object(F.col("value").cast("string")), F.lit(False))).collect()] == [True] * 3 + [False] * 9
    fields = [("sport", "string")]
    assert [r.sport for r in decode_fields(values, fields).collect()] == ["Judo", "Judo"] + [None] * 10
    status = [r.status for r in decode_messages(values, fields, keep=()).collect()]
    assert status[:3] == ["ok"] * 3 and set(status[3:]) == {"malformed", "empty"}


def test_numbers_keep_their_digits_as_text(spark):
    value = b'{"avg_height": 170.10, "avg_weight": "7.0", "sport": "a \\"avg_height\\": 5"}'
    rows = spark.createDataFrame([(value,), (b'{"avg_height":1E2}',)], "value binary")
    fields = [("avg_height", "string"), ("avg_weight", "string")]
    got = decode_fields(rows, fields, numbers_as_written=["avg_height", "avg_weight"]).collect()
    assert [tuple(r) for r in got] == [("170.10", "7.0"), ("1E2", None)]


def test_a_trailing_line_break_is_no_number(spark):
    rows = spark.createDataFrame([(x,) for x in ("180\n", "NaN\n", "\n", "180 ", "180\t")], "h string")
    assert [r[0] for r in rows.select(parse_measure("h")).collect()] == [None, None, None, 180.0, None]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Tokyo"])
def test_rates_count_every_message_in_any_time_zone(sf, tmp_path, zone):
    script = (
        "from pyspark.sql import SparkSession, functions as F\n"
        "from podium.plans.stream_jobs import message_rate_per_minute as rates\n"
        "s = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".config('spark.sql.shuffle.partitions', 2).getOrCreate()\n"
        f"r = rates(s, {sf!r}).toPandas()\n"
        f"print('COUNTS', r.messages.sum() == s.read.parquet({sf + '/result_messages.parquet'!r}).count(),"
        " r.duplicated(['partition', 'minute_start']).sum())"
    )
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    out = subprocess.run([sys.executable, "-c", script], env=os.environ | {"TZ": zone}, cwd=root, capture_output=True, text=True)
    assert "COUNTS True 0" in out.stdout, out.stderr[-2000:]


def test_a_retried_quarantine_batch_repeats_no_message(spark, tmp_path):
    bad, clean = BatchTableSink(f"{tmp_path}/bad"), BatchTableSink(f"{tmp_path}/clean")
    row = "1 partition, {} offset, binary('k') key, binary('v') value, 't' topic, now() timestamp, 0 timestampType, '{}' status"
    batch = spark.sql("SELECT " + row.format(1, "ok")).union(spark.sql("SELECT " + row.format(2, "malformed")))
    for _ in range(2):
        stream_jobs.quarantine_batch(bad, clean)(batch, 0)
    assert [r.offset for r in clean.read(spark).collect()] == [1]
    assert [r.offset for r in bad.read(spark).collect()] == [2]


def test_spark_paths_name_the_stores_that_pyarrow_knows():
    files, location = arrow_location("s3a://bucket/landing?region=us-east-1")
    assert (files.type_name, location) == ("s3", "bucket/landing")
    assert arrow_location("file:///tmp/x")[1] == arrow_location("file:/tmp/x")[1] == arrow_location("/tmp/x")[1] == "/tmp/x"


def test_individual_medals_count_for_each_athlete(spark, tmp_path):
    columns = table_jobs.FACT_COLUMNS
    base = dict.fromkeys(columns) | {"edition": "2000 Games", "country_noc": "abc", "edition_id": 1}
    rows = [base | {"result_id": 1, "athlete_id": k, "athlete": f"a{k}", "medal": "Bronze", "isTeamSport": "False"} for k in (1, 2)]
    rows += [base | {"result_id": 2, "athlete_id": k, "athlete": f"a{k}", "medal": "Gold", "isTeamSport": "True"} for k in (1, 2, 3)]
    kinds = {"edition_id": "int", "result_id": "long", "athlete_id": "long"}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)
    spark.createDataFrame([tuple(r[c] for c in columns) for r in rows], schema).write.parquet(f"{tmp_path}/athlete_event_results.parquet")
    got = table_jobs.medal_counts_by_country(spark, str(tmp_path)).first()
    assert (got.gold, got.silver, got.bronze, got.total) == (1, 0, 2, 3)


def test_career_spans_equal_a_plain_pass(spark, sf, odd):
    for folder in (sf, odd):
        clean = lambda text: text if text is None else text.lower().strip(" ")
        spans, countries = {}, {}
        rows = {tuple(clean(v) if isinstance(v, str) else v for v in r) for r in spark.read.parquet(f"{folder}/athlete_event_results.parquet").select(*table_jobs.FACT_COLUMNS).collect()}
        for row in rows:
            r = dict(zip(table_jobs.FACT_COLUMNS, row))
            if r["athlete_id"] is not None:
                editions, medals = spans.setdefault(r["athlete_id"], [set(), 0])
                editions.update({r["edition"]} - {None})
                spans[r["athlete_id"]][1] = medals + (r["medal"] in ("gold", "silver", "bronze"))
        for r in spark.read.parquet(f"{folder}/athlete_bio.parquet").collect():
            countries.setdefault(r.athlete_id, set()).add(clean(r.country_noc))
        want = {
            (k, c): (min(e, default=None), max(e, default=None), len(e), m)
            for k, (e, m) in spans.items()
            for c in countries.get(k, {None})
        }
        got = {(r[0], r[1]): tuple(r[2:]) for r in table_jobs.athlete_career_span(spark, folder).collect()}
        assert got == want


def test_only_top_level_members_count(spark):
    # Made-up message values with repeated names, nested objects and other text after the object.
    values = [
        '{"x":{"avg_height":5},"avg_height":170.10}',
        '{"avg_height":"7.0","x":{"avg_height":5}}',
        '{"sport":5,"sport":6}',
        '{"athlete_id":5} junk',
        '{"athlete_id":5,"sport":[1]}',
    ]
    rows = spark.createDataFrame([(k, x.encode(), None) for k, x in enumerate(values)], "offset long, value binary, key binary")
    heights = decode_fields(rows, [("avg_height", "string")], numbers_as_written=["avg_height"]).collect()
    assert [r[0] for r in heights] == ["170.10", "7.0", None, None, None]
    got = decode_messages(rows, [("sport", "string"), ("athlete_id", "int")], keep=["offset"]).collect()
    assert [tuple(r)[2:] for r in got[2:]] == [(None, None, "mistyped"), (None, None, "malformed"), (None, 5, "mistyped")]
