"""Table jobs against their DuckDB statements, on the regular and the odd tables."""

import pytest

from podium.plans import table_jobs as T

from .conftest import duck_rows, same_rows

CHECKED = [
    (T.distinct_results, T.DISTINCT_RESULTS_SQL),
    (T.distinct_bio, T.DISTINCT_BIO_SQL),
    (T.filter_numeric_bio, T.FILTER_NUMERIC_BIO_SQL),
    (T.filter_finite_bio, T.FILTER_FINITE_BIO_SQL),
    (T.enrich_results, T.ENRICH_RESULTS_SQL),
    (T.orphan_results, T.ORPHAN_RESULTS_SQL),
    (T.country_mismatch, T.COUNTRY_MISMATCH_SQL),
    (T.bio_duplicate_ids, T.BIO_DUPLICATE_IDS_SQL),
    (T.bio_measure_quality, T.BIO_MEASURE_QUALITY_SQL),
    (T.group_means_per_athlete, T.GROUP_MEANS_PER_ATHLETE_SQL),
    (T.medal_counts_by_country, T.MEDAL_COUNTS_BY_COUNTRY_SQL),
]


@pytest.mark.parametrize("job,sql", CHECKED, ids=[j.__name__ for j, _ in CHECKED])
@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_job_matches_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert same_rows(job(spark, tables).collect(), duck_rows(tables, sql))


def test_quality_classes_add_up(spark, odd):
    for row in T.bio_measure_quality(spark, odd).collect():
        parts = row.null_values + row.blank_values + row.numeric_values + row.non_finite_values + row.unparseable_values
        assert parts == row.rows
        assert min(parts for parts in row[2:]) >= 0


def test_normalize_bio_text_keeps_rows_and_is_idempotent(spark, odd):
    bio = spark.read.parquet(f"{odd}/athlete_bio.parquet")
    once = T.normalize_bio_text(spark, odd)
    assert once.count() == bio.count()
    from podium.operators.transforms import normalize_text

    assert once.exceptAll(normalize_text(once)).count() == 0
    expected = [
        tuple(v.lower().strip(" ") if isinstance(v, str) else v for v in row) for row in bio.collect()
    ]
    assert same_rows(once.collect(), expected)


def test_distinct_laws(spark, odd):
    out = T.distinct_results(spark, odd)
    assert out.count() == out.distinct().count()
    source = spark.read.parquet(f"{odd}/athlete_event_results.parquet")
    assert source.subtract(out).count() == 0
    assert T.distinct_rows(out).count() == out.count()


def test_approx_distinct_athletes_within_bounds(spark, odd):
    exact = {
        (r[0], r[1]): (r[2], r[3])
        for r in duck_rows(
            odd,
            "SELECT sport, medal, count(DISTINCT athlete_id), count(*) FROM athlete_event_results GROUP BY 1, 2",
        )
    }
    got = T.approx_distinct_athletes(spark, odd).collect()
    assert len(got) == len(exact)
    for r in got:
        distinct, rows = exact[(r.sport, r.medal)]
        assert r.rows == rows
        assert abs(r.athletes - distinct) <= 0.15 * distinct


def test_approx_height_quantiles_rank_error(spark, odd):
    sql = """
    SELECT r.sport, b.sex, TRY_CAST(trim(b.height) AS DOUBLE) AS h
    FROM (SELECT DISTINCT * FROM athlete_event_results) r
    JOIN (SELECT DISTINCT * FROM athlete_bio) b ON r.athlete_id = b.athlete_id
    WHERE regexp_full_match(b.height, ' *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *')
      AND isfinite(TRY_CAST(trim(b.height) AS DOUBLE))
    """
    groups: dict = {}
    for sport, sex, h in duck_rows(odd, sql):
        groups.setdefault((sport, sex), []).append(h)
    got = T.approx_height_quantiles(spark, odd).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r.sport, r.sex)])
        n = len(values)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_medal_counts_brute_force(spark, odd):
    rows = spark.read.parquet(f"{odd}/athlete_event_results.parquet").collect()
    silver = {tuple(v.lower().strip(" ") if isinstance(v, str) else v for v in r) for r in rows}
    names = T.FACT_COLUMNS
    awards = set()
    for r in silver:
        row = dict(zip(names, r))
        if row["medal"] not in T.MEDALS:
            continue
        contest = row["result_id"] if row["result_id"] is not None else ("row", r)
        entrant = None if row["isTeamSport"] in ("true", "1") else str(row["athlete_id"] or row["athlete"])
        awards.add((row["edition"], row["country_noc"], row["medal"], (contest, entrant)))
    table: dict = {}
    for edition, country, medal, _ in awards:
        counts = table.setdefault((edition, country), {"gold": 0, "silver": 0, "bronze": 0})
        counts[medal] += 1
    expected = [(e, c, v["gold"], v["silver"], v["bronze"], sum(v.values())) for (e, c), v in table.items()]
    assert same_rows(T.medal_counts_by_country(spark, odd).collect(), expected)
