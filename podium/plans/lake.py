"""The batch lake: landed CSV to bronze, bronze to silver, silver to gold.

Layout under a lake folder::

    landing/<table>/*.csv      raw files as they arrived
    bronze/<table>/            every record, typed
    silver/<table>/            text normalized (optional), exact repeats removed
    gold/avg_stats/            mean height and weight per sport, medal, sex, country

Each full step replaces its layer.  ``incremental_refresh`` instead folds in
only files it has not seen, tracked by a streaming checkpoint per table, and
updates gold from stored sums and counts rather than from all of silver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.text import quote_name
from podium.operators.aggregates import means_from_state, means_state, merge_states, pre_aggregated_means
from podium.operators.transforms import distinct_rows, normalize_text
from podium.sources.landing import (
    FAITHFUL_CSV_OPTIONS,
    bronze_schema,
    check_headers,
    read_landed_table,
)
from podium.sources.tables import overwrite_parquet
from podium.spec import BATCH_SPEC, MeansSpec

LAKE_TABLES: tuple[str, ...] = ("athlete_bio", "athlete_event_results")
FACT_TABLE = "athlete_event_results"
DIM_TABLE = "athlete_bio"


def silver_rows(bronze: DataFrame, normalize: bool = True) -> DataFrame:
    """Normalize text (when asked), then keep each distinct row once."""
    return distinct_rows(normalize_text(bronze) if normalize else bronze)


def gold_rows(
    results: DataFrame,
    bio: DataFrame,
    spec: MeansSpec = BATCH_SPEC,
    stamp: bool = True,
) -> DataFrame:
    """Mean height and weight per result row, by the spec's groups, stamped with the run time."""
    means = pre_aggregated_means(results, bio, spec)
    cols = spec.key_names() + [f"avg_{m}" for m in spec.measures]
    out = means.select(*[quote_name(c) for c in cols])
    return out.withColumn(spec.stamp, F.current_timestamp()) if stamp else out


def to_bronze(spark: SparkSession, lake: str, table: str) -> DataFrame:
    overwrite_parquet(read_landed_table(spark, lake, table), f"{lake}/bronze/{table}")
    return spark.read.parquet(f"{lake}/bronze/{table}")


def to_silver(spark: SparkSession, lake: str, table: str, normalize: bool = True) -> DataFrame:
    bronze = spark.read.parquet(f"{lake}/bronze/{table}")
    overwrite_parquet(silver_rows(bronze, normalize), f"{lake}/silver/{table}")
    return spark.read.parquet(f"{lake}/silver/{table}")


def to_gold(spark: SparkSession, lake: str, spec: MeansSpec = BATCH_SPEC) -> DataFrame:
    results = spark.read.parquet(f"{lake}/silver/{FACT_TABLE}")
    bio = spark.read.parquet(f"{lake}/silver/{DIM_TABLE}")
    overwrite_parquet(gold_rows(results, bio, spec), f"{lake}/gold/avg_stats")
    return spark.read.parquet(f"{lake}/gold/avg_stats")


def check_landing(
    spark: SparkSession, lake: str, tables: Sequence[str] = LAKE_TABLES, require_all: bool = True
) -> list[str]:
    """Check the header of every landed file in one pass; returns the tables that have files.

    Fails when a header is wrong, and with ``require_all`` also when a table
    has no landed file.  Only file heads are read, and only one summary row
    per table reaches the Spark driver.
    """
    try:
        files = (
            spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .load(f"{lake}/landing/")
        )
        summary = (
            check_headers(files)
            .groupBy("table")
            .agg(
                F.count(F.lit(1)).alias("files"),
                F.min(F.when(~F.col("header_ok"), F.col("path"))).alias("bad_path"),
            )
            .collect()
        )
    except AnalysisException:
        summary = []
    by_table = {row["table"]: row for row in summary}
    bad = [row["bad_path"] for row in summary if row["bad_path"] is not None]
    if bad:
        raise ValueError("landed files with a wrong header: " + ", ".join(sorted(bad)))
    present = [t for t in tables if t in by_table]
    missing = [t for t in tables if t not in by_table]
    if require_all and missing:
        raise FileNotFoundError(f"no landed file for {', '.join(missing)} under {lake}/landing")
    return present


def refresh_lake(
    spark: SparkSession,
    lake: str,
    normalize: bool = True,
    spec: MeansSpec = BATCH_SPEC,
    tables: Sequence[str] = LAKE_TABLES,
) -> DataFrame:
    """Rebuild bronze and silver for every table, then gold; returns gold."""
    check_landing(spark, lake, tables)
    for table in tables:
        to_bronze(spark, lake, table)
        to_silver(spark, lake, table, normalize)
    return to_gold(spark, lake, spec)


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


SOURCE_FILE = "_source_file"
ROW_HASHES = ["_row_hash", "_row_hash2"]


def _row_hashes(columns: Sequence[str]) -> dict[str, Column]:
    """128 bits of hashes over every column, which tell different rows apart; NULL equals NULL."""
    names = [F.col(quote_name(c)) for c in columns]
    return dict(zip(ROW_HASHES, (F.xxhash64(*names), F.xxhash64(F.lit("second"), *names)), strict=True))


def _take_batch(lake: str, table: str):
    """``foreachBatch`` function: append bronze, and record which files the batch read."""

    def take(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            batch.drop(SOURCE_FILE).write.mode("overwrite").parquet(f"{lake}/bronze/{table}/batch_id={batch_id}")
            batch.select(F.col(SOURCE_FILE).alias("file")).distinct().write.mode("overwrite").parquet(
                f"{lake}/_processed/{table}/batch_id={batch_id}"
            )
        finally:
            batch.unpersist()

    return take


def extend_silver(spark: SparkSession, lake: str, table: str, normalize: bool = True) -> None:
    """Add what bronze got since the last run to silver, without the rows that silver has.

    Silver rows are known by their hashes, kept in a narrow table beside it, so
    earlier rows are neither read nor compared again, however many files came.
    A run writes one folder, named by the last bronze batch it covers; a run
    that was stopped is repeated by the next one and replaces it.
    """
    bronze, silver = _existing(spark, f"{lake}/bronze/{table}"), f"{lake}/silver/{table}"
    known = _existing(spark, f"{lake}/_silver_hashes/{table}")
    written = _existing(spark, silver)
    through = -1 if written is None else _max_batch(written)
    if bronze is None:
        return
    fresh = bronze.where(F.col("batch_id") > through)
    last = _max_batch(fresh)
    if last < 0:
        return
    fresh = silver_rows(fresh.drop("batch_id"), normalize)
    fresh = fresh.withColumns(_row_hashes(fresh.columns))
    if known is not None:
        # The new side is the small one: it finds its repeats in one scan of the hashes.
        repeats = known.where(F.col("batch_id") <= through).join(fresh.select(*ROW_HASHES), ROW_HASHES, "left_semi")
        fresh = fresh.join(repeats.select(*ROW_HASHES), ROW_HASHES, "left_anti")
    fresh.persist()
    try:
        # Hashes go first: without their rows in silver they are beyond what the next run counts as known.
        fresh.select(*ROW_HASHES).write.mode("overwrite").parquet(f"{lake}/_silver_hashes/{table}/batch_id={last}")
        fresh.drop(*ROW_HASHES).write.mode("overwrite").parquet(f"{silver}/batch_id={last}")
    finally:
        fresh.unpersist()


def incremental_refresh(
    spark: SparkSession,
    lake: str,
    normalize: bool = True,
    spec: MeansSpec = BATCH_SPEC,
    tables: Sequence[str] = LAKE_TABLES,
    files_per_batch: int = 256,
) -> DataFrame | None:
    """Fold files landed since the last run into bronze and silver, then rebuild gold.

    A file stream per table, with its checkpoint under ``<lake>/_checkpoints``,
    records which files each run processed, so a rerun after a stop neither
    skips nor repeats a file.  A micro-batch takes at most ``files_per_batch``
    files, which bounds the work a retry repeats.  Each micro-batch writes its own bronze
    folder (``batch_id=<n>``), replacing an earlier attempt, and records which
    files it read under ``_processed``.  Silver then gets the new rows that it
    lacks, once for all micro-batches (``extend_silver``), and gold folds in the
    new silver rows (``fold_gold``) once both tables have rows; until then the
    result is None.
    """
    present = check_landing(spark, lake, tables, require_all=False)
    for table in present:
        stream = (
            spark.readStream.schema(bronze_schema(table))
            .option("header", True)
            .options(**dict(FAITHFUL_CSV_OPTIONS))
            .option("maxFilesPerTrigger", files_per_batch)
            .csv(f"{lake}/landing/{table}/")
            .withColumn(SOURCE_FILE, F.col("_metadata.file_path"))
        )
        query = (
            stream.writeStream.foreachBatch(_take_batch(lake, table))
            .option("checkpointLocation", f"{lake}/_checkpoints/{table}")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        extend_silver(spark, lake, table, normalize)
    return fold_gold(spark, lake, spec)


def _max_batch(df: DataFrame) -> int:
    value = df.agg(F.max("batch_id")).first()[0]
    return -1 if value is None else int(value)


def fold_gold(spark: SparkSession, lake: str, spec: MeansSpec = BATCH_SPEC) -> DataFrame | None:
    """Bring gold up to date with silver rows added since the last fold.

    Gold keeps a state of sums and counts per group under ``_gold_state``,
    with marks saying through which silver batch of each table it is
    complete.  New result rows meet all bio rows and earlier result rows meet
    the new bio rows, which together add exactly the new joined rows, so the
    old state never has to be recomputed.  Earlier result rows are narrowed
    to the athletes of the new bio rows before they are counted.
    """
    silver_results = _existing(spark, f"{lake}/silver/{FACT_TABLE}")
    silver_bio = _existing(spark, f"{lake}/silver/{DIM_TABLE}")
    if silver_results is None or silver_bio is None:
        return None
    state_root = f"{lake}/_gold_state"
    marks = _existing(spark, f"{state_root}/marks")
    last = marks.agg(F.max("run")).first()[0] if marks is not None else None
    if last is None:
        run, r_mark, b_mark, old = 0, -1, -1, None
    else:
        through = {r["table"]: r["through_batch"] for r in marks.where(F.col("run") == last).collect()}
        run, r_mark, b_mark = last + 1, through[FACT_TABLE], through[DIM_TABLE]
        old = spark.read.parquet(f"{state_root}/state/run={last}")
    r_new, b_new = _max_batch(silver_results), _max_batch(silver_bio)
    if old is not None and (r_new, b_new) == (r_mark, b_mark):
        state = old
    else:
        batch = F.col("batch_id")
        new_results = silver_results.where((batch > r_mark) & (batch <= r_new)).drop("batch_id")
        old_results = silver_results.where(batch <= r_mark).drop("batch_id")
        new_bio = silver_bio.where((batch > b_mark) & (batch <= b_new)).drop("batch_id")
        all_bio = silver_bio.where(batch <= b_new).drop("batch_id")
        parts = [means_state(new_results, all_bio, spec)]
        if r_mark >= 0:
            touched = new_bio.select(spec.join_key).distinct()
            parts.append(
                means_state(old_results.join(touched, spec.join_key, "left_semi"), new_bio, spec)
            )
        if old is not None:
            parts.insert(0, old)
        merge_states(parts, spec).write.mode("overwrite").parquet(f"{state_root}/state/run={run}")
        spark.createDataFrame(
            [(run, FACT_TABLE, r_new), (run, DIM_TABLE, b_new)], "run bigint, table string, through_batch bigint"
        ).write.mode("append").parquet(f"{state_root}/marks")
        state = spark.read.parquet(f"{state_root}/state/run={run}")
    gold_path = f"{lake}/gold/avg_stats"
    gold = means_from_state(state, spec).withColumn(spec.stamp, F.current_timestamp())
    overwrite_parquet(gold, gold_path)
    return spark.read.parquet(gold_path)
