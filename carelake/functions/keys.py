"""Keys: operator ids and account codes are text, trimmed on both sides."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's trim() removes only spaces; ids arrive padded with tabs as well.
# These are the white-space characters stripped from both ends: space, tab,
# line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\u000b\f\r"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    btrim is a plain character scan, much cheaper per row than a regular
    expression, which matters on the member table.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c.cast("string"), F.lit(WHITE_SPACE))


def clean_key(col: Column | str) -> Column:
    """An id or account code as text without surrounding white space.

    Keys stay text so that leading zeros survive: '005813' and '5813' differ.
    """
    return strip_text(col)
