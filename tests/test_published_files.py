"""Files headed as the publisher heads them."""

import os

import pytest

from carelake.sources import delimited


def write(folder, name, text, encoding):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_registry_in_any_column_order(spark, scratch):
    path = write(scratch, "a.csv", "Modalidade;EXTRA;REGISTRO_OPERADORA;Nome_Fantasia\nAutogestão;x;000123;Um\n", "utf-8-sig")
    row = delimited.read_registry_csv(spark, path).rows.first()
    assert (row.operator_id, row.trade_name, row.modality, row.cnpj) == ("000123", "Um", "Autogestão", None)


def test_members_and_ledger(spark, scratch):
    members = write(scratch, "m.csv", "COMPETENCIA;REGISTRO_OPERADORA\n202603;000123\n", "cp1252")
    assert [r.operator_id for r in delimited.read_member_csv(spark, members).collect()] == ["000123"]
    ledger = write(scratch, "l.csv", "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL\n2026-01-01;000123;311;1,00;3,50\n", "cp1252")
    row = delimited.read_ledger_csv(spark, ledger).rows.first()
    assert (row.period, row.operator_id, row.account, row.opening, row.closing) == ("2026-01-01", "000123", "311", "1,00", "3,50")


def test_a_missing_key_column_fails(spark, scratch):
    path = write(scratch, "bad.csv", "COMPETENCIA;OUTRA\n202603;000123\n", "cp1252")
    with pytest.raises(ValueError, match="operator_id"):
        delimited.read_member_csv(spark, path)


def test_a_header_longer_than_one_read(spark, scratch):
    path = write(scratch, "long.csv", "x" * 70_000 + ";REGISTRO_OPERADORA\n1;000123\n", "cp1252")
    assert delimited.read_member_csv(spark, path).first().operator_id == "000123"
