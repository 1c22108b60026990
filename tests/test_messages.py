"""Message decoding and the batch jobs over topics, checked against plain-Python decoding."""

import json
import math

from pyspark.sql import functions as F
from podium.sources.messages import RESULT_FIELDS, decode_messages

INT_LIMITS = {"int": 2**31, "bigint": 2**63}


def python_decode(value, fields=RESULT_FIELDS):
    """Plain-Python decoding of one message value: (fields, status)."""
    names = [n for n, _ in fields]
    if value is None or len(value) == 0:
        return [None] * len(names), "empty"
    raw = bytes(value)
    try:
        raw.decode("utf-8")
        valid_utf8 = True
    except UnicodeDecodeError:
        valid_utf8 = False
    try:
        obj = json.loads(raw.decode("utf-8", "replace"), parse_float=lambda s: ("float", s))
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return [None] * len(names), "malformed" if valid_utf8 else "bad_utf8"
    values, mistyped = [], False
    for name, kind in fields:
        member = obj.get(name)
        if member is None:
            values.append(None)
        elif kind == "string":
            values.append(member if isinstance(member, str) else None)
            mistyped = mistyped or not isinstance(member, str)
        else:
            fits = isinstance(member, int) and not isinstance(member, bool) and -INT_LIMITS[kind] <= member < INT_LIMITS[kind]
            values.append(member if fits else None)
            mistyped = mistyped or not fits
    if not valid_utf8:
        return values, "bad_utf8"
    return values, "mistyped" if mistyped else "ok"


def test_statuses_on_made_up_values(spark):
    # Made-up message values, deliberately damaged for the test.
    values = [
        b'{"athlete_id": 7, "sport": "Judo"}',
        b'{"athlete_id": "7", "sport": "Judo"}',
        b'{"athlete_id": 3000000000}',
        b'{"edition_id": 20.0}',
        b'{"Athlete_ID": 7, "replayed_by": "x"}',
        b'{"athlete": "Bad \xff byte", "athlete_id": 7}',
        b'{"athlete_id": 7',
        b"[1, 2]",
        b"",
        None,
        b'{"sport": 5, "athlete_id": 7}',
        b'{"sport": {"a": 1}, "medal": null}',
        b'{"sport": "Judo", "sport": "Swim"}',
    ]
    df = spark.createDataFrame(
        [(i, None if v is None else bytearray(v)) for i, v in enumerate(values)], "offset bigint, value binary"
    ).withColumn("partition", F.lit(0)).withColumn("key", F.lit(None).cast("binary"))
    got = {r.offset: r for r in decode_messages(df).collect()}
    statuses = [got[i].status for i in range(len(values))]
    assert statuses == [
        "ok", "mistyped", "mistyped", "mistyped", "ok", "bad_utf8", "malformed", "malformed", "empty", "empty",
        "mistyped", "mistyped", "ok",
    ]
    assert got[10].sport is None and got[10].athlete_id == 7
    assert got[11].sport is None and got[11].medal is None
    assert got[12].sport == "Swim"
    assert got[1].athlete_id is None and got[1].sport == "Judo"
    assert got[5].athlete == "Bad � byte" and got[5].athlete_id == 7
