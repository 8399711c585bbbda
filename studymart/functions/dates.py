"""Parsing and validation of start dates, which sponsors report with day or month precision."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    left,
    lit,
    regexp_count,
    regexp_extract,
    regexp_replace,
    translate,
    unix_seconds,
    when,
    year,
)

from studymart.functions.text import as_column, normalize_whitespace

# The two accepted formats. `\z` is used because `$` would allow a trailing line break.
DAY_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_PATTERN = r"\A[0-9]{4}-[0-9]{2}\z"

# Years that sponsors enter when they don't know the date.
PLACEHOLDER_YEARS = (1900, 2099)

SECONDS_PER_DAY = 86_400

_FULL_WIDTH_DIGITS = "０１２３４５６７８９"


def matches_date_format(text: Column | str) -> Column:
    """Check whether text matches YYYY-MM-DD or YYYY-MM exactly, without validating the date."""
    return as_column(text).rlike(f"{DAY_PATTERN}|{MONTH_PATTERN}")


def parse_partial_date(text: Column | str) -> Column:
    """Parse YYYY-MM-DD or YYYY-MM as a date, defaulting to the first day of the month.

    Returns null for other formats, invalid dates and years outside 0001 to 9999.
    """
    text = as_column(text)
    return when(
        matches_date_format(text) & ~text.startswith("0000"), text.try_cast("date")
    )


def is_invalid_calendar_date(text: Column | str) -> Column:
    """Check whether text has an accepted format but is not a valid date, such as 2021-02-30."""
    return matches_date_format(text) & parse_partial_date(text).isNull()


def classify_date_format(text: Column | str) -> Column:
    """Classify date text as missing, other, impossible, month or day."""
    text = as_column(text)
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(~matches_date_format(text), "other")
        .when(parse_partial_date(text).isNull(), "impossible")
        .when(text.rlike(MONTH_PATTERN), "month")
        .otherwise("day")
    )


def repair_date_text(text: Column | str) -> Column:
    """Normalize a malformed date string to YYYY-MM-DD, YYYY-MM or YYYY, preserving its precision.

    Handles extra whitespace, full-width digits, a time component, unpadded numbers and DD/MM/YYYY.
    Returns null for free text, invalid dates and placeholder years.
    """
    cleaned = translate(normalize_whitespace(text), _FULL_WIDTH_DIGITS, "0123456789")
    year_first = regexp_replace(
        cleaned, r"\A([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})", "$3-$2-$1"
    )
    date_text = regexp_extract(
        year_first, r"\A([0-9]{4}(-[0-9]{1,2}){0,2})([ T][0-9]+:.*)?\z", 1
    )
    parsed_date = date_text.try_cast("date")
    iso_date = when(
        ~year(parsed_date).isin(0, *PLACEHOLDER_YEARS), parsed_date.cast("string")
    )
    return left(iso_date, len("YYYY") + len("-MM") * regexp_count(date_text, lit("-")))


def utc_day(moment: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(moment) / SECONDS_PER_DAY).cast("int")
    )
