"""Decoding JSON message values into typed rows, with a status for damaged messages.

A value is read as UTF-8; invalid bytes become U+FFFD so the rest of the
message still decodes.  Fields are matched by exact, case-sensitive name;
unknown members are ignored and a member whose JSON type does not fit the
field (a quoted or fractional number for an integer, a number beyond its
range, anything but a string for text) gives NULL for that field alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Fields of a result record, in the order producers write them.
RESULT_FIELDS: tuple[tuple[str, str], ...] = (
    ("edition", "string"),
    ("edition_id", "int"),
    ("country_noc", "string"),
    ("sport", "string"),
    ("event", "string"),
    ("result_id", "bigint"),
    ("athlete", "string"),
    ("athlete_id", "int"),
    ("pos", "string"),
    ("medal", "string"),
    ("isTeamSport", "string"),
)

# Fields of a running-means update record, typed.
AGGREGATE_FIELDS: tuple[tuple[str, str], ...] = (
    ("sport", "string"),
    ("medal", "string"),
    ("sex", "string"),
    ("country_noc", "string"),
    ("avg_height", "double"),
    ("avg_weight", "double"),
    ("calculation_time", "timestamp"),
)


def value_text(value: Column | str = "value") -> Column:
    """The message value as text, with invalid UTF-8 bytes replaced by U+FFFD."""
    col = F.col(value) if isinstance(value, str) else value
    return F.make_valid_utf8(col.cast("string"))


def is_one_value(text: Column) -> Column:
    """True when the text is a single JSON value with nothing after it.

    Spark's parsers stop at the end of the first value and accept whatever
    follows.  Inside an array a second value counts and other text breaks the
    parse; inside an object so does text that closes the array itself.
    """
    one = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    return one & (F.size(F.json_object_keys(F.concat(F.lit('{"v":'), text, F.lit("}")))) == 1)


def member_names(text: Column) -> Column:
    """Top-level member names of a JSON object; NULL for anything that is not one object."""
    return F.when(is_one_value(text), F.json_object_keys(text))


def holds_one_object(text: Column) -> Column:
    """True when the text is one JSON object and nothing else."""
    return member_names(text).isNotNull()


# Number types of a VARIANT, as schema_of_variant names them; only whole numbers without fraction or exponent are BIGINT.
NUMBER_TYPES = r"^(BIGINT|DECIMAL.*|FLOAT|DOUBLE)$"
NON_FINITE = {"NaN": "nan", "Infinity": "inf", "-Infinity": "-inf"}


def with_members(messages: DataFrame, names: Sequence[str], text: Column | None = None) -> DataFrame:
    """The messages with one more column, ``_members``: the named top-level members of each value.

    It is a struct of VARIANTs, which keep each member's own JSON type, and NULL
    unless the value is one JSON object with nothing after it.  A name that
    occurs twice gives its last value.  Each value is parsed once: standing in an
    array, a second value makes the array longer and other text breaks it.  Only
    a value with a bracket could close the array itself, and is parsed again.
    """
    schema = f"array<struct<{', '.join(f'`{name}` variant' for name in names)}>>"
    staged = messages.withColumn("_text", value_text("value") if text is None else text)
    wrapped = F.concat(F.lit("["), F.col("_text"), F.lit("]"))
    staged = staged.withColumn("_array", F.from_json(wrapped, schema, {"allowSingleQuotes": "false"}))
    alone = (F.size("_array") == 1) & (~F.contains("_text", F.lit("]")) | is_one_value(F.col("_text")))
    return staged.withColumn("_members", F.when(alone, F.get("_array", F.lit(0)))).drop("_text", "_array")


def member(name: str, kind: str, record: str = "_members") -> Column:
    """A member as ``kind``, or NULL if its JSON type doesn't fit.

    Text must be a string, an integer must be written without quotes, fraction or
    exponent and fit its range, a double may also be the string NaN or Infinity,
    and a timestamp is a string that names an instant.
    """
    value = F.col(record).getField(name)
    json_type = F.schema_of_variant(value)
    if kind in ("int", "bigint"):
        return F.when(json_type == "BIGINT", F.try_variant_get(value, "$", kind))
    text = F.when(json_type == "STRING", F.try_variant_get(value, "$", "string"))
    if kind == "string":
        return text
    if kind == "timestamp":
        return text.try_cast("timestamp")
    words = F.coalesce(*[F.when(text == word, F.lit(float(number))) for word, number in NON_FINITE.items()])
    return F.when(json_type.rlike(NUMBER_TYPES), F.try_variant_get(value, "$", "double")).otherwise(words)


def is_mistyped(fields: Sequence[tuple[str, str]]) -> Column:
    """True when some member is there, isn't null, and doesn't fit its field."""
    out = F.lit(False)
    for name, kind in fields:
        value = F.col("_members").getField(name)
        there = F.coalesce(F.schema_of_variant(value) != "VOID", F.lit(False))
        out = out | (there & member(name, kind).isNull())
    return out


def message_status(value: Column, readable: Column, mistyped: Column) -> Column:
    """'empty', 'bad_utf8', 'malformed', 'mistyped' or 'ok', the first that applies."""
    return (
        F.when(value.isNull() | (F.length(value) == 0), F.lit("empty"))
        .when(~F.is_valid_utf8(value.cast("string")), F.lit("bad_utf8"))
        .when(~readable, F.lit("malformed"))
        .when(mistyped, F.lit("mistyped"))
        .otherwise(F.lit("ok"))
    )


def decode_messages(
    messages: DataFrame,
    fields: Sequence[tuple[str, str]] = RESULT_FIELDS,
    keep: Sequence[str] = ("partition", "offset"),
    with_status: bool = True,
) -> DataFrame:
    """One row per message: the ``keep`` columns, the key as text, typed fields and a status.

    Fields of an empty or malformed message are all NULL.
    """
    out = [*keep, F.col("key").cast("string").alias("key")]
    out += [member(name, kind).alias(name) for name, kind in fields]
    if with_status:
        out.append(message_status(F.col("value"), F.col("_members").isNotNull(), is_mistyped(fields)).alias("status"))
    return with_members(messages, [name for name, _ in fields]).select(*out)


def with_status(messages: DataFrame, fields: Sequence[tuple[str, str]] = RESULT_FIELDS) -> DataFrame:
    """The messages unchanged, plus the ``status`` their decoding would get."""
    status = message_status(F.col("value"), F.col("_members").isNotNull(), is_mistyped(fields))
    return with_members(messages, [name for name, _ in fields]).select(*messages.columns, status.alias("status"))


def number_as_written(name: str) -> Column:
    """The digits of a number member as the message has them; NULL if the member is no number.

    Members of nested objects may have the same name, so the digits must give the
    member's value; of several such, the last ones count.
    """
    value = F.col("_members").getField(name)
    number = F.when(F.schema_of_variant(value).rlike(NUMBER_TYPES), F.try_variant_get(value, "$", "double"))
    written = F.regexp_extract_all(value_text("value"), F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda digits: digits.try_cast("double") == number)
    return F.when(number.isNotNull(), F.try_element_at(same, F.lit(-1)))


def decode_fields(
    messages: DataFrame,
    fields: Sequence[tuple[str, str]],
    keep: Sequence[str] = (),
    numbers_as_written: Sequence[str] = (),
) -> DataFrame:
    """The listed fields of each message (and the ``keep`` columns), no status.

    This is the narrow decode used on streams: only the named members are
    converted, and a broken, empty or NULL value gives all-NULL fields.  Text
    fields in ``numbers_as_written`` also take numbers, with the digits they have.
    """
    out = [*keep]
    for name, kind in fields:
        value = member(name, kind)
        if name in numbers_as_written:
            value = F.coalesce(value, number_as_written(name))
        out.append(value.alias(name))
    return with_members(messages, [name for name, _ in fields]).select(*out)
