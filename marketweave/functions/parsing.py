"""Column expressions that turn landed CSV text into typed values.

Landed files are read as text so that no value is lost before it is checked.
These helpers decide, row by row and inside the JVM, what counts as a number,
a date or a ticker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with an optional exponent. Text such as 'NaN', 'n/a',
# '#N/A', '-', '1e' or 'inf' does not match and is treated as missing.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Suffixes of listings priced in rupees; every other ticker is priced in dollars.
RUPEE_SUFFIXES = (".NS", ".BO")


def parse_number(text: Column) -> Column:
    """Trimmed text as a double, or NULL when it is not a plain number."""
    t = F.trim(text)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def is_number_text(text: Column) -> Column:
    return F.trim(text).rlike(NUMBER_PATTERN)


def daily_ticker(source_file: Column) -> Column:
    """`{ticker}_raw.csv` -> ticker, case kept."""
    return F.regexp_replace(source_file, r"_raw\.csv$", "")


def intraday_ticker(source_file: Column) -> Column:
    """`{ticker}_{interval}_raw.csv` -> ticker (everything before the interval)."""
    return F.regexp_extract(source_file, r"^(.*)_([^_]*)_raw\.csv$", 1)


def intraday_interval(source_file: Column) -> Column:
    """`{ticker}_{interval}_raw.csv` -> interval."""
    return F.regexp_extract(source_file, r"^(.*)_([^_]*)_raw\.csv$", 2)


def bar_date(bar_time: Column) -> Column:
    """Local calendar date of a daily bar: the first ten characters as yyyy-MM-dd.

    Any time of day or UTC offset after them is ignored, so the local date is kept.
    Header lines, 'NaT' and markup give NULL.
    """
    head = F.substring(F.trim(bar_time), 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(head, "yyyy-MM-dd"))


def bar_local_time(bar_time: Column) -> Column:
    """Local wall time of an intraday bar; the UTC offset is dropped (09:15+05:30 stays 09:15)."""
    head = F.substring(F.trim(bar_time), 1, 19)
    ok = head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
    return F.when(ok, head.try_cast("timestamp_ntz"))


def is_rupee_listing(ticker: Column) -> Column:
    return ticker.endswith(RUPEE_SUFFIXES[0]) | ticker.endswith(RUPEE_SUFFIXES[1])
