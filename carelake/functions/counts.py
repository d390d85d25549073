"""Member counts from spreadsheet cells that are numbers or text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.functions.keys import strip_text


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_count_number(col: Column | str) -> Column:
    """A number cell truncated toward zero; its sign is kept. Not a number gives null,
    and a number too large for a long fails the query."""
    c = _col(col).cast("double")
    too_large = F.raise_error(F.concat(F.lit("count too large: "), c.cast("string"))).cast("long")
    return F.when(F.isnan(c), F.lit(None)).when(F.abs(c) >= F.lit(2.0**63), too_large).otherwise(c.cast("long"))


def clean_count_text(col: Column | str) -> Column:
    """A text cell as a count: drop one trailing '.0', then every non-digit.

    So '1.234.567' is 1234567, ' -5' is 5 and '12,5' is 125; no digit is 0. A
    count too large for a long fails the query.
    """
    stripped = strip_text(col)
    no_zero_fraction = F.regexp_replace(stripped, r"\.0$", "")
    digits = F.regexp_replace(no_zero_fraction, "[^0-9]", "")
    return (
        F.when(F.coalesce(digits, F.lit("")) == "", F.lit(0).cast("long"))
        .when(digits.try_cast("long").isNotNull(), digits.try_cast("long"))
        .otherwise(F.raise_error(F.concat(F.lit("count too large: '"), digits, F.lit("'"))).cast("long"))
    )
