"""Scalar rules on hand-picked values, odd ones included."""

from decimal import Decimal

import pytest

from carelake.functions import (
    classify_segment,
    clean_count_number,
    clean_count_text,
    clean_key,
    normalize_month,
    parse_amount_lenient,
    parse_amount_strict,
    recode_segment,
    size_band,
)


def one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_month_normalisation(spark):
    cases = {
        "45717": "2025-03",
        "46082.0": "2026-03",
        "2026-03-15 10:00:00": "2026-03",
        "2026": "1905-07",
        "2026-13-01": "2026-13",
        "01/03/2026": "2026-01",
        "25/03/2026": "2026-03",
        "202603": "202603",
        "xyz": "xyz",
        "mar/2025": "mar/2025",
        " 45352 ": "2024-03",
        "2024-07": "2024-07",
        "3/2026": "2026-03",
        "132320": "2262-04",
        "132321": "132321",
        None: "nan",
    }
    got = dict(one_column(spark, list(cases)).select("v", normalize_month("v").alias("m")).collect())
    assert got == cases


def test_month_day_first(spark):
    got = one_column(spark, ["01/03/2026"]).select(normalize_month("v", day_first=True)).first()[0]
    assert got == "2026-03"


def test_text_counts(spark):
    cases = {"1.234.567": 1234567, "10.0": 10, "1.000": 1000, "-5": 5, " -5": 5, "12,5": 125, "abc": 0, "n/d": 0, "": 0, None: 0}
    got = dict(one_column(spark, list(cases)).select("v", clean_count_text("v")).collect())
    assert got == cases


def test_number_counts(spark):
    got = [r[0] for r in one_column(spark, [12.9, -5.0, -12.9, None, float("nan")], "double").select(clean_count_number("v")).collect()]
    assert got == [12, -5, -12, None, None]


def test_strict_amount_rejects_thousands_mark(spark):
    ok = one_column(spark, ["1234,56", None, "-0,5"]).select(parse_amount_strict("v")).collect()
    assert [r[0] for r in ok] == [Decimal("1234.56"), Decimal("0.00"), Decimal("-0.50")]
    with pytest.raises(Exception, match="malformed"):
        one_column(spark, ["1.234,56"]).select(parse_amount_strict("v")).collect()


def test_lenient_amount(spark):
    got = one_column(spark, ["1234,56", None, "1.234,56", "abc", "1.000,50"]).select(parse_amount_lenient("v")).collect()
    assert [r[0] for r in got] == [Decimal("1234.56"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("0.00")]


def test_keys_trim_tabs_and_keep_zeros(spark):
    got = one_column(spark, [" 005813\t", "\t41191 ", "5813"]).select(clean_key("v")).collect()
    assert [r[0] for r in got] == ["005813", "41191", "5813"]


def test_size_band_bounds(spark):
    got = one_column(spark, [1, 19999, 20000, 99999, 100000], "long").select(size_band("v")).collect()
    assert [r[0] for r in got] == ["Pequeno", "Pequeno", "Médio", "Médio", "Grande"]


def test_segments_are_byte_exact(spark):
    values = ["Medicina de Grupo", "MEDICINA DE GRUPO", "Cooperativa Odontológica", "Cooperativa odontológica",
              "Filantropia ", "Autogestão", "Autogéstao", None]
    got = one_column(spark, values).select(classify_segment("v")).collect()
    assert [r[0] for r in got] == [
        "Médico-Hospitalar", "Outros", "Exclusivamente Odontológico", "Outros", "Outros", "Médico-Hospitalar", "Outros", "Outros",
    ]


def test_segment_recoding(spark):
    values = ["ASSISTÊNCIA MÉDICA", "ASSISTENCIA MEDICA", "EXCLUSIVAMENTE ODONTOLOGICA", " ASSISTENCIA MEDICA", "Outro", None]
    got = one_column(spark, values).select(recode_segment("v")).collect()
    assert [r[0] for r in got] == [
        "Médico-Hospitalar", "Médico-Hospitalar", "Exclusivamente Odontológico", " ASSISTENCIA MEDICA", "Outro", None,
    ]
