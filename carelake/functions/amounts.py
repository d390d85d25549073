"""Money amounts written as text with ',' as the decimal mark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.rules import DEFAULT_RULES, Rules

# An optional '-', ASCII digits, then optionally ',' and more digits.
WELL_FORMED_AMOUNT = r"^-?[0-9]+(,[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_well_formed_amount(col: Column | str) -> Column:
    """True when the text is a plain amount; null stays null."""
    return _col(col).rlike(WELL_FORMED_AMOUNT)


def _as_decimal(c: Column, rules: Rules) -> Column:
    return F.translate(c, ",", ".").cast(rules.amount_type)


def parse_amount_strict(col: Column | str, rules: Rules = DEFAULT_RULES, what: str = "amount") -> Column:
    """Decimal value of an amount; null is 0 and any other text fails the query.

    '1.234,56' (a thousands mark) is not an amount here: the job stops
    instead of silently yielding a wrong figure.
    """
    c = _col(col)
    return (
        F.when(c.isNull(), F.lit(0).cast(rules.amount_type))
        .when(is_well_formed_amount(c), _as_decimal(c, rules))
        .otherwise(F.raise_error(F.concat(F.lit(f"malformed {what}: '"), c, F.lit("'"))).cast(rules.amount_type))
    )


def parse_amount_lenient(col: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Decimal value of an amount; null and any other text are 0."""
    c = _col(col)
    return F.when(is_well_formed_amount(c), _as_decimal(c, rules)).otherwise(F.lit(0).cast(rules.amount_type))


def period_movement(opening: Column | str, closing: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Closing minus opening balance of the same ledger line."""
    return (parse_amount_strict(closing, rules, "closing") - parse_amount_strict(opening, rules, "opening")).cast(
        rules.amount_type
    )
