"""Jobs over the athlete tables against plain-Python passes over the same tables."""

import datetime as dt
import math
import re
import statistics
import struct
from collections import defaultdict

import pytest

from podium.functions.free_text import MONTHS, birth_date, birth_year, measure
from podium.plans import athlete_jobs
from pyspark.sql import functions as F

from .conftest import same_rows

DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
WORD = re.compile(r" *[+-]?(nan|inf|infinity) *", re.I)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, sf):
    return sf.replace("sf0.01", request.param)


def rows(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").collect()


def silver(spark, tables, name):
    """Different rows with text in lower case and without outer spaces, as dictionaries."""
    table = spark.read.parquet(f"{tables}/{name}.parquet")
    low = {tuple(v.lower().strip(" ") if isinstance(v, str) else v for v in r) for r in table.collect()}
    return [dict(zip(table.columns, r)) for r in low]


def parsed(text, words=True):
    if text is not None and (DECIMAL.fullmatch(text) or (words and WORD.fullmatch(text))):
        return float(text)
    return None


def typed(text, unit):
    number = r"\+?[0-9]+(?:[.,][0-9]+)?(?:e[+-]?[0-9]+)?"
    found = re.fullmatch(rf"({number})(?:-({number}))?(?: ?{unit})?", (text or "").lower().strip(" "))
    if not found:
        return None
    low, high = (float(x.replace(",", ".")) for x in (found[1], found[2] or found[1]))
    return low / 2 + high / 2 if 0 < low / 2 + high / 2 < math.inf else None


def born(text):
    text = (text or "").lower().strip(" ")
    month = "|".join(MONTHS)
    year = day = None
    if m := re.fullmatch(rf"(?:([0-9]{{1,2}}) )?({month}) ([0-9]{{4}})", text):
        year, day = int(m[3]), m[1] and (int(m[3]), MONTHS.index(m[2]) + 1, int(m[1]))
    elif m := re.fullmatch(r"(?:c\. )?([0-9]{4})", text):
        year = int(m[1])
    elif m := re.fullmatch(r"([0-9]{4})-([0-9]{2})-([0-9]{2})", text):
        year, day = int(m[1]), tuple(map(int, m.groups()))
    try:
        return day and dt.date(*day), year
    except ValueError:
        return None, year


def test_typed_athlete_bio(spark, tables):
    want = [
        (r.athlete_id, r.name, r.sex, *born(r.born), typed(r.height, "cm"), typed(r.weight, "kg"), r.country, r.country_noc, r.description, r.special_notes)
        for r in rows(spark, tables, "athlete_bio")
    ]
    assert same_rows(athlete_jobs.typed_athlete_bio(spark, tables).collect(), want)


def test_free_text_forms(spark):
    # Made-up values, some of them deliberately malformed.
    texts = ["70-75", " 180 CM ", "72,5kg", "72,5 kg", "1e2", "1E999", "0", "-1", "+5", "5-", "5 - 6", "1e308-1.7e308", "180  cm", "kg", "1.", ".5", "180\n", "", None]
    texts += ["30 February 1968", "9 MAY 1968", "09 may 1968", "c. 1890", "c.1890", "May 1968", "1968-05-09", "1968-5-9", "1968-13-01", "31 april 2001", "0000", "1968 ", "1968\n"]
    table = spark.createDataFrame([(x,) for x in texts], "t string")
    got = table.select(measure(F.col("t"), "kg"), birth_date(F.col("t")), birth_year(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(typed(x, "kg"), *born(x)) for x in texts]


def test_recover_athlete_ids(spark, tables):
    bio = silver(spark, tables, "athlete_bio")
    named, known = defaultdict(set), {b["athlete_id"] for b in bio}
    for b in bio:
        if b["name"] is not None and b["country_noc"] is not None:
            named[b["name"], b["country_noc"]].add(b["athlete_id"])
    want = []
    for r in silver(spark, tables, "athlete_event_results"):
        ids, source = named.get((r["athlete"], r["country_noc"]), ()), "own"
        if r["athlete_id"] not in known or r["athlete_id"] is None:
            source = "name" if len(ids) == 1 else "none"
            r["athlete_id"] = next(iter(ids)) if len(ids) == 1 else r["athlete_id"]
        want.append((*r.values(), source))
    assert same_rows(athlete_jobs.recover_athlete_ids(spark, tables).collect(), want)
    assert {row[-1] for row in want} >= {"own", "name"}


def test_stream_batch_comparison(spark, tables):
    single = lambda x: struct.unpack("f", struct.pack("f", x))[0]
    groups = defaultdict(lambda: ([], []))
    for side in (0, 1):
        bio, results = (rows(spark, tables, name) for name in ("athlete_bio", "athlete_event_results"))
        bio, results = (set(bio), set(results)) if side else (bio, results)
        athletes = defaultdict(list)
        for b in bio:
            values = parsed(b.height), parsed(b.weight)
            if side or None not in values:
                athletes[b.athlete_id].append((b, values if side else tuple(map(single, values))))
        for r in results:
            for b, values in athletes.get(r.athlete_id, ()):
                groups[r.sport, r.medal, b.sex, b.country_noc if side else r.country_noc][side].append(values)
    mean = lambda values: sum(values) / len(values) if values else None
    want = []
    for group, sides in groups.items():
        want.append((*group, *(x for found in sides for x in (len(found), *(mean([v[k] for v in found if v[k] is not None]) for k in (0, 1))))))
    assert same_rows(athlete_jobs.stream_batch_comparison(spark, tables).collect(), want)


def test_distinct_athletes_by_period(spark, tables):
    editions = defaultdict(lambda: defaultdict(set))
    for r in rows(spark, tables, "athlete_event_results"):
        if r.edition_id is not None and r.athlete_id is not None:
            editions[r.sport and r.sport.lower().strip(" ")][r.edition_id].add(r.athlete_id)
    want = {}
    for sport, held in editions.items():
        for first in held:
            for last in held:
                if first <= last:
                    want[sport, first, last] = len(set().union(*(held[k] for k in held if first <= k <= last)))
    got = {tuple(r[:3]): r.athletes for r in athlete_jobs.distinct_athletes_by_period(spark, tables).collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_medallist_size_comparison(spark, tables):
    medals, bodies = defaultdict(set), defaultdict(list)
    for r in silver(spark, tables, "athlete_event_results"):
        if r["athlete_id"] is not None:
            medals[r["athlete_id"], r["sport"]].add(r["medal"])
    for b in silver(spark, tables, "athlete_bio"):
        for name in ("height", "weight"):
            value = parsed(b[name], words=False)
            if value is not None and 0 < value < math.inf:
                bodies[b["athlete_id"]].append((b["sex"], name, value))
    groups = defaultdict(lambda: ([], []))
    for (athlete, sport), won in medals.items():
        own = defaultdict(list)
        for sex, name, value in bodies.get(athlete, ()):
            own[sex, name].append(value)
        for (sex, name), values in own.items():
            groups[sport, sex, name][not won & {"gold", "silver", "bronze"}].append(statistics.fmean(values))
    want = []
    for group, (first, second) in groups.items():
        means = (statistics.fmean(x) if x else None for x in (first, second))
        error = None
        if min(len(first), len(second)) > 1:
            error = math.sqrt(sum(statistics.variance(x) / len(x) for x in (first, second)))
        want.append((*group, len(first), len(second), *means, error))
    assert same_rows(athlete_jobs.medallist_size_comparison(spark, tables).collect(), want)
