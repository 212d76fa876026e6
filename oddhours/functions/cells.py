"""Lenient parsers for log fields. Invalid values become null instead of raising an error."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value markers used by spreadsheets and data tools.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"
_NUMBER_PATTERN = r"\A *[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)? *\z"
_YEAR_PATTERN = r"(?!0000)\d{4}"
_ISO_TIME_PATTERN = rf"\A *{_YEAR_PATTERN}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d)? *\z"
_MONTH_FIRST_TIME_PATTERN = (
    rf"\A *(\d\d?)/(\d\d?)/({_YEAR_PATTERN})((?: \d\d?:\d\d:\d\d)?) *\z"
)


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name, without treating dots as nested field access."""
    return F.col(quote_identifier(name))


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters only, for locale-independent matching of English keywords."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def unless_missing(text: Column) -> Column:
    """Replace missing-value tokens with null and leave other strings unchanged."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinity with null; Spark would otherwise sort NaN above every number."""
    return F.when(F.abs(number) < float("inf"), number)


def parse_number(text: Column) -> Column:
    """Parse a decimal string such as ``08``, ``+4``, ``2.5`` or ``1e1`` as a double."""
    number = text.try_cast("double")
    # Most values are too short to overflow, so checking the length first avoids a second cast.
    is_finite = (F.octet_length(text) < len("2e308")) | (F.abs(number) < float("inf"))
    return F.when(text.rlike(_NUMBER_PATTERN) & is_finite, number)


def parse_integer(text: Column) -> Column:
    """Parse an integer directly as a bigint, avoiding the precision loss of casting through a double."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_time(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO or month-first date, with an optional time, as a ``timestamp_ntz``.

    Rows are parsed independently, so formats may be mixed. ``extra_formats`` are Spark datetime
    patterns, tried in order as fallbacks.
    """
    iso_text = F.when(text.rlike(_ISO_TIME_PATTERN), text).when(
        text.rlike(_MONTH_FIRST_TIME_PATTERN),
        F.regexp_replace(text, _MONTH_FIRST_TIME_PATTERN, "$3-$1-$2$4"),
    )
    # try_to_timestamp applies the session time zone, so use it only to check that to_timestamp_ntz will succeed.
    fallbacks = [
        F.when(
            F.try_to_timestamp(F.trim(text), pattern).isNotNull(),
            F.to_timestamp_ntz(F.trim(text), pattern),
        )
        for pattern in map(F.lit, extra_formats)
    ]
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def to_binary_label(number: Column) -> Column:
    """Convert 0 (normal) and 1 (anomalous) to integer labels, and any other value to null."""
    return F.try_element_at(F.expr("map(0D, 0, 1D, 1)"), number)
