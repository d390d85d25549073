"""History months: spreadsheet day serials, timestamps and date text to 'YYYY-MM'."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.keys import strip_text

# Spreadsheet day serials count from this date.
SERIAL_EPOCH = dt.date(1899, 12, 30)
# Larger serials lie outside the supported date range and are kept as text.
SERIAL_MAX = 132320

# Date layouts tried in order on the first ten characters of a month text.
MONTH_FIRST_PATTERNS = ("yyyy-M-d", "yyyy-M", "yyyy/M/d", "M/d/yyyy", "d/M/yyyy", "M/yyyy")
DAY_FIRST_PATTERNS = ("yyyy-M-d", "yyyy-M", "yyyy/M/d", "d/M/yyyy", "M/d/yyyy", "M/yyyy")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def excel_serial_to_date(serial: Column | str) -> Column:
    """The date `serial` days after 1899-12-30; null outside 0..132320."""
    n = _col(serial)
    return F.when((n >= 0) & (n <= SERIAL_MAX), F.date_add(F.lit(SERIAL_EPOCH), n.cast("int")))


def normalize_month(raw: Column | str, day_first: bool = False) -> Column:
    """Month text 'YYYY-MM' from whatever a history cell holds.

    In order: strip and drop one trailing '.0'; four or more digits are a day
    serial; otherwise the first ten characters are tried against fixed date
    layouts; otherwise text with '-' in fifth place keeps its first seven
    characters; otherwise the stripped text is returned. Null gives 'nan'.
    """
    r = _col(raw)
    v = F.regexp_replace(strip_text(r), r"\.0$", "")
    is_serial = v.rlike(r"^[0-9]{4,}$")
    serial_date = excel_serial_to_date(v.try_cast("long"))
    head = F.substring(v, 1, 10)
    patterns = DAY_FIRST_PATTERNS if day_first else MONTH_FIRST_PATTERNS
    text_date = F.coalesce(*[F.try_to_date(head, p) for p in patterns])
    parsed = F.when(is_serial, serial_date).otherwise(text_date)
    dash_fifth = (F.length(v) >= 7) & (F.substring(v, 5, 1) == "-")
    return (
        F.when(r.isNull(), F.lit("nan"))
        .when(parsed.isNotNull(), F.date_format(parsed, "yyyy-MM"))
        .when(~is_serial & dash_fifth, F.substring(v, 1, 7))
        .otherwise(v)
    )
