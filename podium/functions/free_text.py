"""Dates and measures from free text: '9 May 1968', 'c. 1890', '180 cm', '70-75', '72,5'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTHS = (
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
)
NUMBER = r"\+?[0-9]+(?:[.,][0-9]+)?(?:e[+-]?[0-9]+)?"
_MONTH = f"({'|'.join(MONTHS)})"
#: Where each form of a date has its year, month and day; 0 where it has none.
DATE_FORMS = (
    (rf"^([0-9]{{1,2}}) {_MONTH} ([0-9]{{4}})\z", 3, 2, 1),
    (rf"^{_MONTH} ([0-9]{{4}})\z", 2, 0, 0),
    (r"^(?:c\. )?([0-9]{4})\z", 1, 0, 0),
    (r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z", 1, 2, 3),
)


def _plain(text: Column) -> Column:
    return F.trim(F.lower(text))


def measure(text: Column, unit: str) -> Column:
    """The number in the text, or the middle of a range, with or without its unit; NULL for anything else.

    Zero and values beyond a double's range give NULL too.
    """
    form = rf"^({NUMBER})(?:-({NUMBER}))?(?: ?{unit})?\z"
    low, high = (F.replace(F.regexp_extract(_plain(text), form, k), F.lit(","), F.lit(".")).try_cast("double") for k in (1, 2))
    # Halves are added, as the sum of two large numbers may leave the range.
    value = F.coalesce(low / 2 + high / 2, low)
    return F.when((value > 0) & (value < float("inf")), value)


def birth_year(text: Column) -> Column:
    """The year in any of DATE_FORMS, else NULL."""
    years = (F.regexp_extract(_plain(text), form, year).try_cast("int") for form, year, _, _ in DATE_FORMS)
    return F.coalesce(*years)


def birth_date(text: Column) -> Column:
    """The day, if the text names a full date that exists."""
    found = []
    for form, year, month, day in DATE_FORMS:
        if day:
            parts = [F.regexp_extract(_plain(text), form, k) for k in (year, month, day)]
            number = F.array_position(F.lit(list(MONTHS)), parts[1]).cast("string")
            parts[1] = F.when(number != "0", number).otherwise(parts[1])
            found.append(F.concat_ws("-", parts[0], F.lpad(parts[1], 2, "0"), F.lpad(parts[2], 2, "0")).try_cast("date"))
    return F.when(birth_year(text) > 0, F.coalesce(*found))
