"""Parsing of the order date texts.

Order exports keep their three dates as free text. A text is a date when,
with surrounding white space removed, it is a four-digit year, a one- or
two-digit month and a one- or two-digit day joined by hyphens, and names a
real calendar day. Everything else (empty text, ``0000-00-00``, ``2017-02-30``,
words, other separators or field orders) becomes null instead of failing
the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_DATE_COLUMNS = ("order_date", "required_date", "shipped_date")

# Accepted shape of a date text once trimmed: year-month-day with hyphens.
DATE_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def _strip(text: Column) -> Column:
    return F.btrim(text, F.lit(" \t\n\x0b\f\r"))


def parse_date_text(text: Column | str) -> Column:
    """Parse a date text column into a ``DateType`` column, null when invalid."""
    col = F.col(text) if isinstance(text, str) else text
    trimmed = _strip(col)
    return F.when(trimmed.rlike(DATE_TEXT_PATTERN), trimmed.try_cast("date"))


def utc_day(timestamp: str) -> Column:
    """A timestamp column's UTC calendar date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def with_parsed_dates(df: DataFrame, columns=ORDER_DATE_COLUMNS) -> DataFrame:
    """Replace each date text column by its parsed date, keeping column order."""
    return df.withColumns({c: parse_date_text(c) for c in columns})


def date_text_rejected(text: Column | str) -> Column:
    """True when the text is present but does not parse (empty text included)."""
    col = F.col(text) if isinstance(text, str) else text
    return col.isNotNull() & parse_date_text(col).isNull()
