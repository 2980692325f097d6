"""Column expressions that turn delivered text into typed values.

All of them are built from Spark's own expressions, so they run inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month names and their three-letter abbreviations, January first.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]

# A lenient sales date: four-digit year, month as 1-2 digits or an English
# name, day as 1-2 digits, separated by '-' and nothing else.
_DATE_PATTERN = r"^([0-9]{4})-([0-9]{1,2}|[A-Za-z]+)-([0-9]{1,2})$"

# A price: optional sign, digits with an optional fraction or a fraction
# alone, optional exponent; or NaN / Infinity with an optional sign.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_SPECIAL_PATTERN = r"^[+-]?(?i:nan|infinity)$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# White space removed around delivered text: space, tab, line feed, carriage
# return, form feed and vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(c) -> Column:
    """Remove surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def _month_lookup() -> Column:
    """A literal map from lower-case month names and abbreviations to numbers."""
    pairs = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        pairs += [F.lit(name), F.lit(i), F.lit(name[:3]), F.lit(i)] if name != "may" else [F.lit(name), F.lit(i)]
    return F.create_map(*pairs)


def _month_number(text: Column) -> Column:
    numeric = F.when(text.rlike("^[0-9]{1,2}$"), text.cast("int"))
    return F.coalesce(numeric, F.try_element_at(_month_lookup(), F.lower(text)))


def lenient_timestamp(c) -> Column:
    """Parse a sales date under the warehouse's lenient rule.

    '2024-03-07', '2024-3-7', '2024-Mar-07' and ' 2024-mar-7 ' all give
    midnight UTC of 2024-03-07; slashes, times, impossible dates such as
    2024-02-30, empty text and NULL give NULL. The session time zone must be
    UTC (see ``tallyspark.session.prepare``).
    """
    text = strip_space(c)
    year = F.regexp_extract(text, _DATE_PATTERN, 1)
    month = _month_number(F.regexp_extract(text, _DATE_PATTERN, 2))
    day = F.regexp_extract(text, _DATE_PATTERN, 3)
    canonical = F.concat_ws("-", year, F.lpad(month.cast("string"), 2, "0"), F.lpad(day, 2, "0"))
    # A text that does not match gives empty pieces, which fail the strict parse.
    return F.try_to_timestamp(canonical, F.lit("yyyy-MM-dd"))


def price_is_valid(c) -> Column:
    """True when the text is a number under the warehouse's price rule."""
    text = strip_space(c)
    return F.coalesce(text.rlike(_NUMBER_PATTERN) | text.rlike(_SPECIAL_PATTERN), F.lit(False))


def parse_price(c) -> Column:
    """The price as a double, or NULL when the warehouse would reject it.

    Accepts '12.5', '-4', '1e3', ' 12 ', 'NaN', '-Infinity'; rejects '12$',
    '$12', '1,200', '12d', 'N/A', empty text and NULL.
    """
    text = strip_space(c)
    lower = F.lower(text)
    special = (
        F.when(lower.rlike("^[+]?nan$") | (lower == "-nan"), F.lit(float("nan")))
        .when(lower.rlike("^[+]?infinity$"), F.lit(float("inf")))
        .when(lower == "-infinity", F.lit(float("-inf")))
    )
    number = F.when(text.rlike(_NUMBER_PATTERN), text.try_cast("double"))
    return F.coalesce(number, special)


def strict_date(c, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date that must be valid; bad text fails the job (ANSI mode)."""
    return F.to_date(_col(c), fmt)


def name_part(c, index: int, sep: str = " ") -> Column:
    """The zero-based piece of a name split at every separator, NULL past the end.

    'A B C' gives 'A' at 0 and 'B' at 1; 'A  B' gives '' at 1; 'A' gives NULL
    at 1; NULL gives NULL.
    """
    return F.get(F.split(_col(c), re.escape(sep)), index)


def day_key(c) -> Column:
    """A run timestamp cut to its 'yyyy-MM-dd' day text."""
    return F.date_format(_col(c), "yyyy-MM-dd")


def folder_day(c, area: str) -> Column:
    """The day folder 'yyyy-MM-dd' after '<area>/' in a delivered file path, as a date."""
    text = F.regexp_extract(_col(c), area + r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1)
    return F.try_to_date(F.nullif(text, F.lit("")), "yyyy-MM-dd")
