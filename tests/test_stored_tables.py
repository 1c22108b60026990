"""Streaming jobs over tables that are folders of several files, as larger tables are."""

import pytest

from podium.plans import stream_jobs
from podium.spec import BATCH_SPEC
from .conftest import same_rows

TABLES = ["result_messages", "aggregate_messages", "delayed_messages", "athlete_bio", "events"]


@pytest.fixture(scope="module")
def folders(spark, sf, tmp_path_factory):
    copy = str(tmp_path_factory.mktemp("folders"))
    for table in TABLES:
        spark.read.parquet(f"{sf}/{table}.parquet").repartition(3).write.parquet(f"{copy}/{table}.parquet")
    return copy


def reads_all(spark, job, sf, folders):
    """Whether a job finds the same rows in folders as in single files, apart from the time of the run."""
    expected, found = (job(spark, tables).drop("calculation_time", BATCH_SPEC.stamp).collect() for tables in (sf, folders))
    return len(found) > 0 and same_rows(found, expected)


def test_event_means_read_all_files(spark, sf, folders):
    assert reads_all(spark, stream_jobs.events_running_means, sf, folders)


def test_enrichment_reads_all_files(spark, sf, folders):
    assert reads_all(spark, stream_jobs.enrich_result_stream, sf, folders)


def test_quarantine_reads_all_files(spark, sf, folders):
    assert reads_all(spark, stream_jobs.quarantine_bad_messages, sf, folders)


def test_fan_out_reads_all_files(spark, sf, folders):
    assert reads_all(spark, stream_jobs.stream_means_fan_out, sf, folders)


def test_tail_reads_all_files(spark, sf, folders):
    def fields(session, tables):
        return stream_jobs.tail_aggregate_topic(session, tables).withColumnRenamed("calculation_time", "written")

    assert reads_all(spark, fields, sf, folders)
