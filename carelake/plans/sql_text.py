"""Shared DuckDB fragments for the expected-result SQL kept beside each job.

The SQL restates what a job returns over the same input tables
registered as views under their names; the test suite runs both and compares.
"""

from __future__ import annotations

from collections.abc import Iterable


def trimmed(expr: str) -> str:
    """DuckDB: text without surrounding white space."""
    return f"regexp_replace(CAST({expr} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"


def quoted(values: Iterable[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def strict_amount(expr: str, amount_type: str) -> str:
    """Null is 0; a well-formed amount is cast; any other text makes the cast fail."""
    return (
        f"CASE WHEN {expr} IS NULL THEN CAST(0 AS {amount_type}) "
        f"WHEN regexp_full_match({expr}, '-?[0-9]+(,[0-9]+)?') THEN CAST(replace({expr}, ',', '.') AS {amount_type}) "
        f"ELSE CAST({expr} AS {amount_type}) END"
    )


def lenient_amount(expr: str, amount_type: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(coalesce({expr}, ''), '-?[0-9]+(,[0-9]+)?') "
        f"THEN CAST(replace({expr}, ',', '.') AS {amount_type}) ELSE CAST(0 AS {amount_type}) END"
    )
