"""Physical plans: pruned scans, no Python on the row path, pre-aggregation, and skew."""

from pyspark.sql import functions as F

from podium.operators.aggregates import joined_means
from podium.plans import lake as L
from podium.plans import stream_jobs, table_jobs
from podium.spec import BATCH_SPEC, STREAM_SPEC

from .conftest import same_rows

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_gold_plan_is_jvm_only_and_pre_aggregates(spark, sf):
    results = spark.read.parquet(f"{sf}/athlete_event_results.parquet")
    bio = spark.read.parquet(f"{sf}/athlete_bio.parquet")
    plan = plan_text(L.gold_rows(L.silver_rows(results), L.silver_rows(bio)))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "BroadcastHashJoin" in plan
    join_at = plan.index("BroadcastHashJoin")
    assert "partial_count(1)" in plan[join_at:]


def test_scans_read_only_used_columns(spark, sf):
    plan = plan_text(table_jobs.country_mismatch(spark, sf))
    assert "ReadSchema: struct<country_noc:string,athlete_id:bigint>" in plan
    assert "ReadSchema: struct<athlete_id:bigint,country_noc:string>" in plan
    counts = plan_text(table_jobs.approx_distinct_athletes(spark, sf))
    assert "ReadSchema: struct<sport:string,athlete_id:bigint,medal:string>" in counts


def test_stream_decodes_value_only_and_narrows_the_dimension(spark, sf):
    from podium.streaming.running import message_facts, running_means

    facts = message_facts(stream_jobs.input_topic(sf).read_stream(spark))
    means = running_means(facts, spark.read.parquet(f"{sf}/athlete_bio.parquet"))
    text = means._jdf.queryExecution().logical().toString()
    assert means.isStreaming
    assert not any(node in text for node in PYTHON_NODES)
    dim_plan = plan_text(
        joined_means(spark.read.parquet(f"{sf}/athlete_event_results.parquet"), spark.read.parquet(f"{sf}/athlete_bio.parquet"), STREAM_SPEC, 1000000)
    )
    assert "ReadSchema: struct<athlete_id:bigint,sex:string,height:string,weight:string>" in dim_plan


def test_no_broadcast_beyond_the_bound(spark, sf):
    results = spark.read.parquet(f"{sf}/athlete_event_results.parquet")
    bio = spark.read.parquet(f"{sf}/athlete_bio.parquet")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        bounded = plan_text(joined_means(results, bio, BATCH_SPEC, broadcast_rows=10))
        hinted = plan_text(joined_means(results, bio, BATCH_SPEC, broadcast_rows=10_000_000))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "BroadcastHashJoin" not in bounded and "SortMergeJoin" in bounded
    assert "BroadcastHashJoin" in hinted


def test_hot_athlete_gives_exact_means(spark, sf):
    results = spark.read.parquet(f"{sf}/athlete_event_results.parquet")
    bio = spark.read.parquet(f"{sf}/athlete_bio.parquet")
    hot_id = bio.select(F.min("athlete_id")).first()[0]
    n = results.count()
    hot = results.limit(n // 2).withColumn("athlete_id", F.lit(hot_id).cast("bigint"))
    skewed = results.unionByName(hot)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        folded = L.gold_rows(skewed, bio, BATCH_SPEC, stamp=False)
        plain = joined_means(skewed, bio, BATCH_SPEC)
        assert same_rows(folded.collect(), plain.collect())
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
