"""Jobs over the athlete tables: cleaning steps, joins, data-quality reports and summaries.

Each job takes the folder holding ``athlete_bio.parquet`` and
``athlete_event_results.parquet``.  The SQL constants state the same results
for DuckDB over views of those tables, and serve as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.numbers import is_decimal_text, is_finite, is_non_finite_text, parse_measure
from podium.operators.joins import enrich
from podium.operators.transforms import distinct_rows, filter_numeric, normalize_text, rename_columns
from podium.sources.tables import read_table

FACT = "athlete_event_results"
DIM = "athlete_bio"
FACT_COLUMNS = [
    "edition", "edition_id", "country_noc", "sport", "event", "result_id",
    "athlete", "athlete_id", "pos", "medal", "isTeamSport",
]
BIO_COLUMNS = [
    "athlete_id", "name", "sex", "born", "height", "weight",
    "country", "country_noc", "description", "special_notes",
]

# DuckDB: text that reads as a 32-bit float or a double, by the same grammar as podium.functions.numbers.
_READABLE = (
    "(regexp_full_match({c}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') "
    "OR regexp_full_match({c}, ' *[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]) *'))"
)


def _float_sql(c: str, kind: str = "FLOAT") -> str:
    return f"CASE WHEN {_READABLE.format(c=c)} THEN TRY_CAST(trim({c}) AS {kind}) END"


def distinct_results(spark: SparkSession, tables: str) -> DataFrame:
    """Result rows that repeat another row in every column, kept once."""
    return distinct_rows(read_table(spark, tables, FACT))


DISTINCT_RESULTS_SQL = "SELECT DISTINCT * FROM athlete_event_results"


def distinct_bio(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete rows that repeat another row in every column, kept once; conflicting versions stay."""
    return distinct_rows(read_table(spark, tables, DIM))


DISTINCT_BIO_SQL = "SELECT DISTINCT * FROM athlete_bio"


def normalize_bio_text(spark: SparkSession, tables: str) -> DataFrame:
    """Every text column of athlete_bio lower-cased and stripped of outer spaces, row for row."""
    return normalize_text(read_table(spark, tables, DIM))


def filter_numeric_bio(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete rows whose height and weight both read as 32-bit floats (NaN and infinity pass)."""
    return filter_numeric(read_table(spark, tables, DIM), ["height", "weight"], "float")


FILTER_NUMERIC_BIO_SQL = (
    "SELECT * FROM athlete_bio WHERE "
    + f"({_float_sql('height')}) IS NOT NULL AND ({_float_sql('weight')}) IS NOT NULL"
)


def filter_finite_bio(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete rows whose height and weight both read as finite 32-bit floats."""
    return filter_numeric(read_table(spark, tables, DIM), ["height", "weight"], "float", finite=True)


FILTER_FINITE_BIO_SQL = (
    "SELECT * FROM athlete_bio WHERE "
    + f"isfinite({_float_sql('height')}) AND isfinite({_float_sql('weight')})"
)


def enrich_results(spark: SparkSession, tables: str) -> DataFrame:
    """Every result joined to every bio row of its athlete, with the bio country as bio_country_noc."""
    bio = rename_columns(read_table(spark, tables, DIM), {"country_noc": "bio_country_noc"})
    joined = enrich(read_table(spark, tables, FACT), bio, "athlete_id")
    bio_cols = [c if c != "country_noc" else "bio_country_noc" for c in BIO_COLUMNS if c != "athlete_id"]
    return joined.select(*FACT_COLUMNS, *bio_cols)


ENRICH_RESULTS_SQL = """
SELECT r.*, b.name, b.sex, b.born, b.height, b.weight, b.country,
       b.country_noc AS bio_country_noc, b.description, b.special_notes
FROM athlete_event_results r JOIN athlete_bio b ON r.athlete_id = b.athlete_id
"""


def _bio_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct athlete ids of the dimension; one narrow column, bounded by the athlete count."""
    return read_table(spark, tables, DIM).select("athlete_id").distinct()


def orphan_results(spark: SparkSession, tables: str) -> DataFrame:
    """Result rows whose athlete id is NULL or absent from athlete_bio, with the reason."""
    facts = read_table(spark, tables, FACT)
    ids = _bio_ids(spark, tables)
    orphans = facts.join(ids, "athlete_id", "left_anti")
    reason = F.when(F.col("athlete_id").isNull(), F.lit("no_athlete_id")).otherwise(F.lit("unknown_athlete"))
    return orphans.select(*FACT_COLUMNS, reason.alias("reason"))


ORPHAN_RESULTS_SQL = """
SELECT r.*, CASE WHEN r.athlete_id IS NULL THEN 'no_athlete_id' ELSE 'unknown_athlete' END AS reason
FROM athlete_event_results r
WHERE r.athlete_id IS NULL OR r.athlete_id NOT IN (SELECT athlete_id FROM athlete_bio)
"""


def country_mismatch(spark: SparkSession, tables: str) -> DataFrame:
    """Joined results per (entered country, bio country) pair where the two differ as exact text.

    Results are first counted per (athlete, country), so a prolific athlete
    adds one row per country to the join rather than one per result.
    """
    counted = read_table(spark, tables, FACT).groupBy("athlete_id", "country_noc").agg(F.count(F.lit(1)).alias("n"))
    pairs = (
        read_table(spark, tables, DIM)
        .select("athlete_id", F.col("country_noc").alias("bio_country_noc"))
        .distinct()
    )
    joined = counted.join(pairs, "athlete_id")
    differing = joined.where(~F.col("country_noc").eqNullSafe(F.col("bio_country_noc")))
    return differing.groupBy("country_noc", "bio_country_noc").agg(F.sum("n").cast("bigint").alias("results"))


COUNTRY_MISMATCH_SQL = """
SELECT r.country_noc, b.bio_country_noc, count(*) AS results
FROM athlete_event_results r
JOIN (SELECT DISTINCT athlete_id, country_noc AS bio_country_noc FROM athlete_bio) b
  ON r.athlete_id = b.athlete_id
WHERE r.country_noc IS DISTINCT FROM b.bio_country_noc
GROUP BY 1, 2
"""


def bio_duplicate_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Athlete ids on two or more bio rows: how many rows, and how many distinct versions."""
    bio = read_table(spark, tables, DIM)
    versions = bio.groupBy(*bio.columns).agg(F.count(F.lit(1)).alias("copies"))
    per_id = versions.groupBy("athlete_id").agg(
        F.sum("copies").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("versions")
    )
    return per_id.where(F.col("rows") >= 2)


BIO_DUPLICATE_IDS_SQL = """
SELECT athlete_id, sum(copies) AS rows, count(*) AS versions
FROM (SELECT *, count(*) AS copies FROM athlete_bio GROUP BY ALL)
GROUP BY athlete_id HAVING sum(copies) >= 2
"""


def _measure_classes(name: str):
    text = F.col(name)
    value = F.when(is_decimal_text(text), F.trim(text).try_cast("double"))
    blank = text.rlike(r"^ *\z")
    numeric = is_finite(value)
    non_finite = is_non_finite_text(text) | (value.isNotNull() & ~is_finite(value))

    def count_if(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return [
        count_if(text.isNull()).alias(f"{name}_null"),
        count_if(text.isNotNull() & blank).alias(f"{name}_blank"),
        count_if(text.isNotNull() & ~blank & numeric).alias(f"{name}_numeric"),
        count_if(text.isNotNull() & ~blank & ~numeric & non_finite).alias(f"{name}_non_finite"),
    ]


def bio_measure_quality(spark: SparkSession, tables: str) -> DataFrame:
    """For height and weight: rows that are NULL, blank, finite numbers, non-finite, or unparseable.

    One pass over the table computes all counts; the two output rows are
    unpivoted from that single aggregate row.
    """
    bio = read_table(spark, tables, DIM)
    totals = bio.agg(F.count(F.lit(1)).alias("rows"), *_measure_classes("height"), *_measure_classes("weight"))
    per_measure = [
        F.struct(
            F.lit(m).alias("measure"),
            F.col("rows"),
            F.col(f"{m}_null").alias("null_values"),
            F.col(f"{m}_blank").alias("blank_values"),
            F.col(f"{m}_numeric").alias("numeric_values"),
            F.col(f"{m}_non_finite").alias("non_finite_values"),
        )
        for m in ("height", "weight")
    ]
    rows = totals.select(F.explode(F.array(*per_measure)).alias("r")).select("r.*")
    classified = F.col("null_values") + F.col("blank_values") + F.col("numeric_values") + F.col("non_finite_values")
    return rows.withColumn("unparseable_values", F.col("rows") - classified)


def _quality_sql(m: str) -> str:
    number = f"CASE WHEN regexp_full_match({m}, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *') THEN TRY_CAST(trim({m}) AS DOUBLE) END"
    words = f"regexp_full_match({m}, ' *[+-]?([nN][aA][nN]|[iI][nN][fF]|[iI][nN][fF][iI][nN][iI][tT][yY]) *')"
    blank = f"regexp_full_match({m}, ' *')"
    return f"""
SELECT '{m}' AS measure, count(*) AS rows,
       count(*) FILTER (WHERE {m} IS NULL) AS null_values,
       count(*) FILTER (WHERE {m} IS NOT NULL AND {blank}) AS blank_values,
       count(*) FILTER (WHERE {m} IS NOT NULL AND NOT {blank} AND coalesce(isfinite({number}), false)) AS numeric_values,
       count(*) FILTER (WHERE {m} IS NOT NULL AND NOT {blank} AND NOT coalesce(isfinite({number}), false)
                        AND ({words} OR {number} IS NOT NULL)) AS non_finite_values,
       count(*) FILTER (WHERE {m} IS NOT NULL AND NOT {blank} AND NOT coalesce(isfinite({number}), false)
                        AND NOT ({words} OR {number} IS NOT NULL)) AS unparseable_values
FROM athlete_bio"""


BIO_MEASURE_QUALITY_SQL = _quality_sql("height") + "\nUNION ALL" + _quality_sql("weight")


def group_means_per_athlete(spark: SparkSession, tables: str) -> DataFrame:
    """Mean height and weight per sport, medal, sex and bio country, each athlete version counted once.

    Results are reduced to distinct (athlete, sport, medal) before the join,
    so the join carries at most one row per athlete and group instead of one
    per result; each joined row is then a distinct bio row of the group.
    """
    facts = distinct_rows(read_table(spark, tables, FACT)).select("athlete_id", "sport", "medal").distinct()
    bio = distinct_rows(read_table(spark, tables, DIM)).select(
        "athlete_id",
        "sex",
        F.col("country_noc").alias("bio_country_noc"),
        parse_measure("height", "double").alias("h"),
        parse_measure("weight", "double").alias("w"),
    )
    joined = facts.join(bio, "athlete_id")
    return joined.groupBy("sport", "medal", "sex", "bio_country_noc").agg(
        F.countDistinct("athlete_id").alias("athletes"),
        F.avg("h").alias("avg_height"),
        F.avg("w").alias("avg_weight"),
    )


GROUP_MEANS_PER_ATHLETE_SQL = f"""
WITH r AS (SELECT DISTINCT athlete_id, sport, medal FROM (SELECT DISTINCT * FROM athlete_event_results)),
     b AS (SELECT DISTINCT * FROM athlete_bio)
SELECT r.sport, r.medal, b.sex, b.country_noc AS bio_country_noc,
       count(DISTINCT b.athlete_id) AS athletes,
       avg({_float_sql('b.height', 'DOUBLE')}) AS avg_height,
       avg({_float_sql('b.weight', 'DOUBLE')}) AS avg_weight
FROM r JOIN b ON r.athlete_id = b.athlete_id
GROUP BY 1, 2, 3, 4
"""


def approx_distinct_athletes(spark: SparkSession, tables: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct athletes and exact rows per sport and medal (HyperLogLog++ sketches)."""
    return read_table(spark, tables, FACT).groupBy("sport", "medal").agg(
        F.approx_count_distinct("athlete_id", rsd).cast("bigint").alias("athletes"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_height_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of finite bio heights per result sport and bio sex.

    Heights are drawn from the join of distinct results and distinct bio
    rows.  ``percentile_approx`` keeps a bounded sketch per group and merges
    sketches across tasks; rank error is at most ``n / accuracy``.
    """
    facts = distinct_rows(read_table(spark, tables, FACT)).select("athlete_id", "sport")
    bio = distinct_rows(read_table(spark, tables, DIM)).select(
        "athlete_id", "sex", parse_measure("height", "double").alias("h")
    ).where(is_finite(F.col("h")))
    joined = facts.join(bio, "athlete_id")
    q = F.percentile_approx("h", [0.5, 0.9], accuracy)
    return (
        joined.groupBy("sport", "sex")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("sport", "sex", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


MEDALS = ("gold", "silver", "bronze")


def medal_counts_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Medals per edition and entered country, a team medal counted once per contest.

    Results are taken in their silver form (text lower-cased and trimmed,
    exact repeats removed), so 'Gold', 'GOLD' and ' Gold' are one medal.  An
    award is one (edition, country, contest, medal); team entrants share the
    contest's result_id and so add one award, while athletes who share a placing
    in an individual event add one each.  A row without a result_id is its own award.  Rows without one of the three medals are not counted.
    """
    silver = distinct_rows(normalize_text(read_table(spark, tables, FACT)))
    medalled = silver.where(F.col("medal").isin(*MEDALS))
    whole_row = F.struct(*[F.col(c) for c in FACT_COLUMNS])
    team = F.coalesce(F.col("isTeamSport").isin("true", "1"), F.lit(False))
    contest = F.struct(
        F.col("result_id"),
        F.when(~team, F.coalesce(F.col("athlete_id").cast("string"), "athlete")).alias("entrant"),
        F.when(F.col("result_id").isNull(), whole_row).alias("row"),
    )
    awards = medalled.select("edition", "country_noc", "medal", contest.alias("contest")).distinct()
    counts = awards.groupBy("edition", "country_noc").agg(
        *[F.count(F.when(F.col("medal") == m, 1)).alias(m) for m in MEDALS], F.count(F.lit(1)).alias("total")
    )
    return counts


MEDAL_COUNTS_BY_COUNTRY_SQL = """
WITH silver AS (
  SELECT DISTINCT trim(lower(edition), ' ') AS edition, edition_id, trim(lower(country_noc), ' ') AS country_noc,
         trim(lower(sport), ' ') AS sport, trim(lower(event), ' ') AS event, result_id,
         trim(lower(athlete), ' ') AS athlete, athlete_id, trim(lower(pos), ' ') AS pos,
         trim(lower(medal), ' ') AS medal, trim(lower(isTeamSport), ' ') AS isTeamSport
  FROM athlete_event_results),
awards AS (
  SELECT DISTINCT edition, country_noc, medal,
         CASE WHEN coalesce(isTeamSport IN ('true', '1'), false) THEN NULL
              ELSE coalesce(CAST(athlete_id AS VARCHAR), athlete) END AS entrant,
         CASE WHEN result_id IS NOT NULL THEN CAST(result_id AS VARCHAR)
              ELSE 'row:' || to_json(struct_pack(edition, edition_id, country_noc, sport, event, athlete,
                                                 athlete_id, pos, medal, isTeamSport)) END AS contest
  FROM silver WHERE medal IN ('gold', 'silver', 'bronze'))
SELECT edition, country_noc,
       count(*) FILTER (WHERE medal = 'gold') AS gold,
       count(*) FILTER (WHERE medal = 'silver') AS silver,
       count(*) FILTER (WHERE medal = 'bronze') AS bronze,
       count(*) AS total
FROM awards GROUP BY 1, 2
"""


def athlete_career_span(spark: SparkSession, tables: str) -> DataFrame:
    """First and last edition, edition count and medal count per athlete, beside the bio country.

    Both tables are taken in their silver form.  An athlete has a row for each
    different bio country, or one without a country if the dimension lacks the
    athlete.  Results are counted before the join, so bio versions raise no count.
    """
    results = distinct_rows(normalize_text(read_table(spark, tables, FACT)))
    spans = results.where(F.col("athlete_id").isNotNull()).groupBy("athlete_id").agg(
        F.min("edition").alias("first_edition"),
        F.max("edition").alias("last_edition"),
        F.count_distinct("edition").alias("editions"),
        F.count(F.when(F.col("medal").isin(*MEDALS), 1)).alias("medals"),
    )
    bio = normalize_text(read_table(spark, tables, DIM)).select("athlete_id", F.col("country_noc").alias("bio_country_noc"))
    return spans.join(bio.distinct(), "athlete_id", "left").select(
        "athlete_id", "bio_country_noc", "first_edition", "last_edition", "editions", "medals"
    )
