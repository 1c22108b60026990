"""Jobs over the athlete tables: typed attributes, repaired ids, and comparisons of groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.free_text import birth_date, birth_year, measure
from podium.functions.numbers import is_decimal_text, is_finite, parse_measure
from podium.functions.text import normalize_column
from podium.operators.aggregates import means_from_state, means_state
from podium.operators.transforms import derive_columns, distinct_rows, rename_columns
from podium.plans.lake import silver_rows
from podium.sources.storage import new_work_folder
from podium.sources.tables import overwrite_parquet, read_table
from podium.spec import BATCH_SPEC, STREAM_SPEC, MeansSpec

BIO, RESULTS = "athlete_bio", "athlete_event_results"
MEDALS = ("gold", "silver", "bronze")
#: Size of a summary of athletes, as a power of two; 14 gives a standard error of 0.8 %.
SKETCH_SIZE = 14


def typed_athlete_bio(spark: SparkSession, tables: str) -> DataFrame:
    """athlete_bio with birth dates, heights and weights read from their free text."""
    typed = {
        "birth_date": birth_date(F.col("born")),
        "birth_year": birth_year(F.col("born")),
        "height_cm": measure(F.col("height"), "cm"),
        "weight_kg": measure(F.col("weight"), "kg"),
    }
    unchanged = ("athlete_id", "name", "sex"), ("country", "country_noc", "description", "special_notes")
    first, last = ({name: F.col(name) for name in names} for names in unchanged)
    return derive_columns(read_table(spark, tables, BIO), first | typed | last, keep=False)


def recovered_ids(results: DataFrame, bio: DataFrame) -> DataFrame:
    """Results with the id of the one athlete of that name and country where their own is missing or unknown.

    id_source tells where an id comes from: 'own', 'name', or 'none' for rows that
    stay without a known athlete.  Names shared by several athletes recover nothing.
    """
    known = bio.select(F.col("athlete_id").alias("known_id")).distinct()
    named = bio.groupBy(F.col("name").alias("known_name"), F.col("country_noc").alias("known_country"))
    named = named.agg(F.min("athlete_id").alias("found_id"), F.max("athlete_id").alias("other_id"))
    named = named.where("found_id = other_id").drop("other_id")
    joined = results.join(known, results["athlete_id"] == known["known_id"], "left")
    # Only lost rows look for a name, so that those of one frequent athlete don't meet in one task.
    name = F.when(F.col("known_id").isNull(), F.col("athlete"))
    joined = joined.join(named, (name == F.col("known_name")) & (joined["country_noc"] == named["known_country"]), "left")
    source = F.when(F.col("known_id").isNotNull(), "own").when(F.col("found_id").isNotNull(), "name").otherwise("none")
    athlete_id = F.coalesce("known_id", "found_id", "athlete_id").alias("athlete_id")
    return joined.select(*[athlete_id if c == "athlete_id" else c for c in results.columns], source.alias("id_source"))


def recover_athlete_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Write silver results in which rows with a missing or unknown athlete id have it back where a name tells it."""
    results, bio = (silver_rows(read_table(spark, tables, name)) for name in (RESULTS, BIO))
    path = f"{new_work_folder(spark, 'recovered')}/silver/{RESULTS}"
    overwrite_parquet(recovered_ids(results, bio), path)
    return spark.read.parquet(path)


def stream_batch_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """The running means of the stream beside the means of the batch lake, for every group of either."""
    results, bio = (read_table(spark, tables, name) for name in (RESULTS, BIO))
    keys, values = STREAM_SPEC.key_names(), ("results", "avg_height", "avg_weight")

    def side(name: str, facts: DataFrame, dim: DataFrame, spec: MeansSpec) -> DataFrame:
        means = means_from_state(means_state(facts, dim, spec, rows="results"), spec, keep=["results"])
        return rename_columns(means, {"bio_country_noc": "country_noc"} | {v: f"{name}_{v}" for v in values})

    stream = side("stream", results, bio, STREAM_SPEC)
    batch = side("batch", distinct_rows(results), distinct_rows(bio), BATCH_SPEC)
    # Each side has one row for a group at most, so the greatest value is its only one.
    both = stream.unionByName(batch, allowMissingColumns=True).groupBy(*keys)
    columns = [f"{name}_{v}" for name in ("stream", "batch") for v in values]
    both = both.agg(*[F.max(c).alias(c) for c in columns])
    counted = {c: F.coalesce(c, F.lit(0)) for c in columns if c.endswith("_results")}
    return derive_columns(both, counted).select(*keys, *columns)


def athlete_summaries(results: DataFrame) -> DataFrame:
    """One small summary of the different athletes of each sport and edition (a HyperLogLog sketch)."""
    known = results.where("edition_id IS NOT NULL AND athlete_id IS NOT NULL")
    known = known.select(normalize_column("sport").alias("sport"), "edition_id", "athlete_id")
    return known.groupBy("sport", "edition_id").agg(F.hll_sketch_agg("athlete_id", F.lit(SKETCH_SIZE)).alias("athletes"))


def athletes_by_period(summaries: DataFrame) -> DataFrame:
    """The estimated number of different athletes of each sport over every span of its editions."""
    editions = F.sort_array(F.collect_list(F.struct("edition_id", "athletes"))).alias("editions")
    sports = summaries.groupBy("sport").agg(editions)
    spans = sports.select("sport", F.posexplode("editions").alias("at", "first"), "editions")
    spans = spans.select("sport", "first", F.slice("editions", F.col("at") + 1, F.size("editions") - F.col("at")).alias("editions"))

    # Each span adds one edition to the span before it.
    start = F.array(F.struct(F.col("first.edition_id").alias("edition_id"), F.col("first.athletes").alias("athletes")))

    def extended(done, edition):
        union = F.hll_union(F.element_at(done, -1)["athletes"], edition["athletes"])
        return F.concat(done, F.array(F.struct(edition["edition_id"].alias("edition_id"), union.alias("athletes"))))

    later = F.slice("editions", F.lit(2), F.size("editions") - 1)
    spans = spans.select("sport", F.col("first.edition_id").alias("first_edition_id"), F.explode(F.aggregate(later, start, extended)).alias("span"))
    athletes = F.hll_sketch_estimate("span.athletes").cast("double").alias("athletes")
    return spans.select("sport", "first_edition_id", F.col("span.edition_id").alias("last_edition_id"), athletes)


def distinct_athletes_by_period(spark: SparkSession, tables: str) -> DataFrame:
    """Store a summary per sport and edition, then answer every span of editions from the summaries alone."""
    path = f"{new_work_folder(spark, 'periods')}/gold/athlete_summaries"
    overwrite_parquet(athlete_summaries(read_table(spark, tables, RESULTS)), path)
    return athletes_by_period(spark.read.parquet(path))


def medallist_size_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Mean height and weight of medallists and other competitors per sport and sex, with the difference's standard error."""
    results, bio = (silver_rows(read_table(spark, tables, name)) for name in (RESULTS, BIO))
    medal = F.coalesce(F.max(F.col("medal").isin(*MEDALS)), F.lit(False)).alias("medallist")
    competitors = results.where("athlete_id IS NOT NULL").groupBy("sport", "athlete_id").agg(medal)
    bodies = bio.select("athlete_id", "sex", F.explode(F.create_map(F.lit("height"), "height", F.lit("weight"), "weight")).alias("measure", "text"))
    value = F.when(is_decimal_text("text"), parse_measure("text"))
    bodies = bodies.withColumn("value", value).where(is_finite("value") & (F.col("value") > 0))
    bodies = bodies.groupBy("athlete_id", "sex", "measure").agg(F.avg("value").alias("value"))

    sides = {"medallist": F.when(F.col("medallist"), F.col("value")), "other": F.when(~F.col("medallist"), F.col("value"))}
    aggregates = [f(v).alias(f"{side}_{name}") for side, v in sides.items() for name, f in (("count", F.count), ("mean", F.avg), ("variance", F.var_samp))]
    groups = competitors.join(bodies, "athlete_id").groupBy("sport", "sex", "measure").agg(*aggregates)
    error = F.sqrt(sum(F.col(f"{side}_variance") / F.col(f"{side}_count") for side in sides))
    enough = F.least("medallist_count", "other_count") > 1
    return groups.select(
        "sport", "sex", "measure",
        F.col("medallist_count").alias("medallists"), F.col("other_count").alias("others"),
        "medallist_mean", "other_mean", F.when(enough, error).alias("standard_error"),
    )
