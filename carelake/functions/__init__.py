"""Column builders: pure expressions that stay inside whole-stage codegen."""

from carelake.functions.amounts import (
    is_well_formed_amount,
    parse_amount_lenient,
    parse_amount_strict,
    period_movement,
)
from carelake.functions.counts import clean_count_number, clean_count_text
from carelake.functions.keys import clean_key, strip_text
from carelake.functions.labels import (
    classify_segment,
    default_label,
    nan_if_null,
    recode_segment,
    size_band,
)
from carelake.functions.months import excel_serial_to_date, normalize_month

__all__ = [
    "classify_segment",
    "clean_count_number",
    "clean_count_text",
    "clean_key",
    "default_label",
    "excel_serial_to_date",
    "is_well_formed_amount",
    "nan_if_null",
    "normalize_month",
    "parse_amount_lenient",
    "parse_amount_strict",
    "period_movement",
    "recode_segment",
    "size_band",
    "strip_text",
]
