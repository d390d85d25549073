"""carelake: Spark jobs for health-plan regulatory open data.

The package reads an operator registry, one-row-per-member files and
quarterly accounting ledgers in the shapes the regulator publishes them, and
computes operator size bands, premium revenue, claims expense, loss ratios,
audit extracts, yearly indicators and a monthly member history. Every job is a
DataFrame-to-DataFrame function; business rules come from `carelake.rules`.
"""

from carelake.rules import DEFAULT_RULES, Rules

__all__ = ["DEFAULT_RULES", "Rules"]
