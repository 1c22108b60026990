"""Operators on small hand-made tables, including the two-pipeline golden case."""

import os
import time

import pytest
from pyspark.sql import functions as F

from podium.operators.aggregates import joined_means, latest_per_group, pre_aggregated_means
from podium.operators.transforms import (
    derive_columns,
    distinct_rows,
    filter_numeric,
    flatten_struct,
    preview,
    rename_columns,
    select_from_sides,
)
from podium.plans.lake import gold_rows, silver_rows
from podium.spec import BATCH_SPEC, STREAM_SPEC
from podium.streaming.running import current_means, run_to_end, running_means
from podium.streaming.sinks import BatchTableSink, FanOut

from .conftest import same_rows

BIO = [
    (1, "Male", "AAA", "180", "80"),
    (2, "Male", "AAA", "174", "70-75"),
    (3, "Female", "BBB", "160", "55"),
    (4, "Female", "BBB", None, None),
    (5, " MALE ", "AAA", "190", "95"),
    (6, "Male", "AAA", "150", "50"),
]
RESULTS = [
    (0, 10, 1, "Judo", "Gold", "AAA"),
    (0, 10, 1, "Judo", "Gold", "AAA"),
    (0, 11, 2, "Judo", "Gold", "AAA"),
    (0, 12, 3, "Judo", None, "CCC"),
    (1, 13, 4, "Swim", None, "BBB"),
    (1, 14, 5, "Judo", "Gold", "AAA"),
    (1, 15, 9, "Judo", "Gold", "AAA"),
    (1, 16, 6, "Judo", "Gold", "AAA"),
]
BIO_SCHEMA = "athlete_id int, sex string, country_noc string, height string, weight string"
RESULTS_SCHEMA = "micro_batch int, result_id bigint, athlete_id int, sport string, medal string, country_noc string"


@pytest.fixture()
def tiny(spark):
    return spark.createDataFrame(RESULTS, RESULTS_SCHEMA), spark.createDataFrame(BIO, BIO_SCHEMA)


def test_gold_keeps_text_and_groups_without_measures(tiny):
    results, bio = tiny
    gold = gold_rows(silver_rows(results.drop("micro_batch"), False), silver_rows(bio, False), BATCH_SPEC, stamp=False)
    assert same_rows(
        gold.collect(),
        [
            ("Judo", "Gold", "Male", "AAA", 168.0, 65.0),
            ("Judo", "Gold", " MALE ", "AAA", 190.0, 95.0),
            ("Judo", None, "Female", "BBB", 160.0, 55.0),
            ("Swim", None, "Female", "BBB", None, None),
        ],
    )


def test_gold_with_normalized_text_merges_variants(tiny):
    results, bio = tiny
    gold = gold_rows(silver_rows(results.drop("micro_batch"), True), silver_rows(bio, True), BATCH_SPEC, stamp=False)
    rows = {tuple(r[:4]): (r[4], r[5]) for r in gold.collect()}
    assert rows[("judo", "gold", "male", "aaa")] == (173.5, 75.0)


def test_pre_aggregated_means_equal_plain_means(tiny):
    results, bio = tiny
    facts = results.drop("micro_batch")
    assert same_rows(
        pre_aggregated_means(facts, bio, STREAM_SPEC).collect(),
        joined_means(facts, bio, STREAM_SPEC).collect(),
    )
    assert same_rows(
        pre_aggregated_means(facts, bio, BATCH_SPEC).collect(),
        joined_means(facts, bio, BATCH_SPEC).collect(),
    )


def test_stream_batches_emit_cumulative_updates(spark, tiny, tmp_path):
    results, bio = tiny
    folder = str(tmp_path / "facts")
    for batch in (0, 1):
        results.where(F.col("micro_batch") == batch).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(1.1)
    files = sorted(
        (os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet")), key=os.path.getmtime
    )
    assert len(files) == 2
    facts = spark.readStream.schema(results.schema).option("maxFilesPerTrigger", 1).parquet(folder)
    table = BatchTableSink(str(tmp_path / "changelog"))
    writer = running_means(facts, bio).writeStream.outputMode("update").foreachBatch(FanOut([table]))
    run_to_end(writer, str(tmp_path / "ck"), spark, state_partitions=2)
    log = table.read(spark)
    got = [(r.batch_id, r.sport, r.medal, r.sex, r.country_noc, r.avg_height, r.avg_weight) for r in log.collect()]
    assert same_rows(
        got,
        [
            (0, "Judo", "Gold", "Male", "AAA", 180.0, 80.0),
            (0, "Judo", None, "Female", "CCC", 160.0, 55.0),
            (1, "Judo", "Gold", "Male", "AAA", 170.0, 70.0),
            (1, "Judo", "Gold", " MALE ", "AAA", 190.0, 95.0),
        ],
    )
    final = current_means(log).drop("calculation_time", "batch_id")
    assert final.count() == 3
    stamps = log.groupBy("batch_id").agg(F.countDistinct("calculation_time").alias("n")).collect()
    assert all(r.n == 1 for r in stamps)


def test_distinct_treats_null_and_nan_as_equal(spark):
    df = spark.createDataFrame([(None,), (None,), (float("nan"),), (float("nan"),), (0.0,), (-0.0,)], "x double")
    assert distinct_rows(df).count() == 3


def test_filter_numeric_keeps_types_and_repeats(spark):
    df = spark.createDataFrame([(1, "180", "80"), (1, "180", "80"), (2, "NaN", "70"), (3, "n/a", "70")], "id int, h string, w string")
    kept = filter_numeric(df, ["h", "w"])
    assert kept.schema == df.schema
    assert sorted(r.id for r in kept.collect()) == [1, 1, 2]
    assert [r.id for r in filter_numeric(df, ["h", "w"], finite=True).collect()] == [1, 1]


def test_small_projection_operators(spark):
    df = spark.createDataFrame([(1, "a", '{"x": 1, "y": "b"}')], "id int, t string, j string")
    assert rename_columns(df, {"t": "u"}).columns == ["id", "u", "j"]
    derived = derive_columns(df, {"k": "id + 1", "id": F.col("id") * 10})
    assert derived.first().k == 2 and derived.first().id == 10
    parsed = df.select(F.from_json("j", "x int, y string").alias("s"))
    assert flatten_struct(parsed, "s").columns == ["x", "y"]
    left, right = df.alias("f"), df.alias("d")
    both = select_from_sides(left.join(right, "id"), "f", "d", ["t"], ["j"])
    assert both.columns == ["t", "j"]
    assert preview(spark.range(50), 20).count() == 20


def test_latest_per_group_picks_greatest(spark):
    df = spark.createDataFrame([("a", 1, 10.0), ("a", 3, 30.0), ("b", 2, 20.0), (None, 1, 5.0)], "k string, v int, m double")
    rows = {r.k: (r.v, r.m) for r in latest_per_group(df, ["k"], "v").collect()}
    assert rows == {"a": (3, 30.0), "b": (2, 20.0), None: (1, 5.0)}
