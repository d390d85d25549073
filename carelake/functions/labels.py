"""Labels derived from counts and modalities: size band and segment."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from carelake.rules import DEFAULT_RULES, Rules


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def size_band(members: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Small, medium or large by number of member rows."""
    n = _col(members)
    return (
        F.when(n <= rules.small_max, F.lit(rules.band_small))
        .when(n <= rules.medium_max, F.lit(rules.band_medium))
        .when(n.isNotNull(), F.lit(rules.band_large))
    )


def classify_segment(modality: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Dashboard segment of a modality, byte-exact; anything else (null too) is 'Outros'."""
    m = _col(modality)
    return (
        F.when(m.isin(*rules.medical_modalities), F.lit(rules.medical_segment))
        .when(m.isin(*rules.dental_modalities), F.lit(rules.dental_segment))
        .otherwise(F.lit(rules.other_segment))
    )


def recode_segment(segment: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Replace the workbook's segment spellings; other values pass unchanged."""
    s = _col(segment)
    out = None
    for alias, target in rules.segment_aliases:
        out = (F.when(s == alias, F.lit(target)) if out is None else out.when(s == alias, F.lit(target)))
    return s if out is None else out.otherwise(s)


def default_label(col: Column | str, label: str) -> Column:
    return F.coalesce(_col(col), F.lit(label))


def nan_if_null(col: Column | str) -> Column:
    """Text of a history key, with a missing value written 'nan' as the stored files do."""
    return F.coalesce(_col(col).cast("string"), F.lit("nan"))
