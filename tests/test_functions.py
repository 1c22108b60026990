import math

from pyspark.sql import functions as F

from podium.functions.numbers import is_decimal_text, is_finite, is_non_finite_text, parse_measure
from podium.functions.text import normalize_column


def test_measure_text_reads_by_grammar(spark):
    cases = [
        ("180", 180.0), (" 180 ", 180.0), ("1e2", 100.0), ("-5", -5.0), ("0", 0.0), (".5", 0.5),
        ("72.", 72.0), ("+3", 3.0), ("", None), ("70-75", None), ("72,5", None), ("180 cm", None),
        ("72 kg", None), ("n/a", None), ("1f", None), ("1d", None), ("0x10", None), (None, None),
        ("\t180", None), ("NaN", "nan"), ("nan", "nan"), ("inf", math.inf), ("-Infinity", -math.inf),
        ("1e50", math.inf),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = df.select("t", parse_measure("t", "float").alias("v")).collect()
    by_text = {r.t: r.v for r in got}
    for text, expected in cases:
        value = by_text[text]
        if expected is None:
            assert value is None, text
        elif expected == "nan":
            assert math.isnan(value), text
        else:
            assert value == expected, text


def test_double_precision_keeps_digits(spark):
    row = spark.createDataFrame([("70.1",)], "t string").select(
        parse_measure("t", "float").alias("f"), parse_measure("t", "double").alias("d")
    ).first()
    assert row.d == 70.1
    assert abs(row.f - 70.0999984741211) < 1e-12


def test_finite_and_word_classes(spark):
    df = spark.createDataFrame([("NaN",), ("inf",), ("12",), (None,), ("x",)], "t string")
    got = {
        r.t: (r.dec, r.word, r.fin)
        for r in df.select(
            "t",
            is_decimal_text("t").alias("dec"),
            is_non_finite_text("t").alias("word"),
            is_finite(parse_measure("t")).alias("fin"),
        ).collect()
    }
    assert got["NaN"] == (False, True, False)
    assert got["inf"] == (False, True, False)
    assert got["12"] == (True, False, True)
    assert got["x"] == (False, False, False)
    assert got[None][2] is False


def test_normalize_is_full_unicode_lower_and_space_trim(spark):
    texts = ["ΟΔΟΣ", "\u0130Z", " Gold ", "\tTab\t", "\u00a0Nb\u00a0", "   ", "", None, "ΣΑΣ ΟΣ"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.n for r in df.select(normalize_column("t").alias("n")).collect()]
    assert got == ["οδος", "i\u0307z", "gold", "\ttab\t", "\u00a0nb\u00a0", "", "", None, "σας ος"]
    assert got == [None if t is None else t.lower().strip(" ") for t in texts]


def test_normalize_handles_odd_column_names(spark):
    df = spark.createDataFrame([(" A ", 1)], "`a.b c` string, n int")
    from podium.operators.transforms import normalize_text

    out = normalize_text(df)
    assert out.columns == ["a.b c", "n"]
    assert out.first()[0] == "a"
    assert out.select(F.col("`a.b c`")).first()[0] == "a"
