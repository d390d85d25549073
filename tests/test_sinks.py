"""Published documents, stored table versions and workbooks."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carelake.plans import documents
from carelake.sinks import tables
from carelake.sinks.documents import write_delimited, write_json_array
from carelake.sinks.workbooks import safe_file_part, write_workbooks


def dashboard_rows(spark, n=3):
    rows = [("2026-01-01", "Médico-Hospitalar", f"Mod {i}", None if i == 0 else "Grande", Decimal("12345678901.25"), Decimal("-0.10"))
            for i in range(n)]
    return spark.createDataFrame(rows, "period string, segment string, modality string, size_band string, "
                                       "revenue decimal(20,2), claims decimal(20,2)").repartition(3)


def test_dashboard_json_is_one_array_with_nulls_and_plain_numbers(spark, scratch):
    back = documents.dashboard_document(spark, dashboard_rows(spark), scratch).collect()
    text = open(f"{scratch}/dashboard.json", encoding="utf-8").read()
    data = json.loads(text)
    assert len(data) == 3 == len(back)
    assert list(data[0]) == ["DATA", "Visao", "Modalidade", "Porte", "Contraprestacoes_Efetivas", "Eventos_Indenizaveis"]
    assert any(d["Porte"] is None for d in data)
    assert "e+" not in text.lower() and "12345678901.25" in text and "Médico" in text


def test_empty_array(spark, scratch):
    write_json_array(spark, dashboard_rows(spark).limit(0), documents.DASHBOARD_FIELDS, f"{scratch}/empty.json")
    assert json.loads(open(f"{scratch}/empty.json").read()) == []


def test_delimited_quotes_separator_and_quotes(spark, scratch):
    df = spark.createDataFrame([("a;b", 'say "hi"', None, 1)], "x string, y string, z string, n int")
    target = write_delimited(spark, df, [("X", "x"), ("Y", "y"), ("Z", "z"), ("N", "n")], f"{scratch}/out.csv")
    assert open(target).read() == 'X;Y;Z;N\n"a;b";"say ""hi""";;1\n'


def test_history_document_order_and_line_numbers(spark, scratch):
    rows = [("2026-02", "B", "m", "G", 2), ("2026-01", "Z", "m", "G", 1), ("2026-01", "A", "M", "G", 3), ("2026-01", "A", "Á", "G", 4)]
    df = spark.createDataFrame(rows, "month string, segment string, modality string, size_band string, members long").repartition(4)
    back = documents.history_document(spark, df, scratch).orderBy("line_no").collect()
    csv_lines = open(f"{scratch}/historico_acumulado.csv", encoding="utf-8").read().splitlines()
    assert csv_lines[0] == "DATA_REF;Visao;Modalidade;Porte;Beneficiarios_Ativos"
    expected = sorted(rows, key=lambda r: [s.encode() for s in r[:4]])
    assert csv_lines[1:] == [";".join(map(str, r)) for r in expected]
    array = json.loads(open(f"{scratch}/beneficiarios.json", encoding="utf-8").read())
    assert [a["Beneficiarios_Ativos"] for a in array] == [r[4] for r in expected] == [r.Beneficiarios_Ativos for r in back]
    assert [r.line_no for r in back] == [1, 2, 3, 4]


def test_medical_document_key_is_utf8(spark, scratch):
    rows = spark.createDataFrame([("2025", 3.0, 2.0, 66.7), ("2024", 1.0, 0.5, 50.0)], "year string, revenue double, claims double, loss_ratio double")
    back = documents.medical_annual_document(spark, rows, [2024, 2025], scratch).orderBy("position").collect()
    raw = open(f"{scratch}/dados_medico.json", "rb").read()
    assert "evoluçãoGeral".encode("utf-8") in raw
    doc = json.loads(raw.decode("utf-8"))
    assert list(doc) == ["evoluçãoGeral"] and [d["ano"] for d in doc["evoluçãoGeral"]] == ["2024", "2025"]
    assert [r.ano for r in back] == ["2024", "2025"]


def test_latin1_audit_files(spark, scratch):
    rows = spark.createDataFrame([(2024, "100002", Decimal("800.00"), Decimal("250.00"))], "year int, operator_id string, revenue decimal(20,2), claims decimal(20,2)")
    back = documents.dental_audit_document(spark, rows, scratch).collect()
    assert open(f"{scratch}/auditoria_2024.csv", encoding="latin-1").read() == "REG_ANS;RECEITA;DESPESA\n100002;800.00;250.00\n"
    assert [(r.file, r.RECEITA) for r in back] == [("auditoria_2024.csv", 800.0)]


def test_table_versions(spark, scratch):
    table = f"{scratch}/t"
    tables.replace_table(spark.range(3), table)
    tables.replace_table(spark.range(5), table)
    assert tables.read_current(spark, table).count() == 5
    unfinished = tables.new_version_folder(table)
    spark.range(7).write.parquet(unfinished)
    import os
    os.remove(unfinished.replace("file:", "") + "/_SUCCESS")
    assert tables.read_current(spark, table).count() == 5


def test_workbook_names_differ_for_different_groups():
    names = [safe_file_part(text) for text in ("01/04/2024", "01-04-2024", "01 04 2024", "01=2f=04", "", "=")]
    assert len(set(names)) == len(names)


def test_workbooks_per_group_and_sheet_limit(spark, scratch):
    df = spark.createDataFrame([("p1", "b", 1.0), ("p1", "a", 2.0), ("p/2", "c", 3.0)], "period string, op string, v double")
    written = write_workbooks(df, "period", [("DATA", "period"), ("REG_ANS", "op"), ("V", "v")], ["REG_ANS"], scratch, "fin")
    assert sorted(r.workbook for r in written.collect()) == ["fin_p1.xlsx", "fin_p=2f=2.xlsx"]
    back = documents.read_sheet_rows(spark, f"{scratch}/fin_p1.xlsx", [("REG_ANS", "string"), ("V", "double")]).orderBy("sheet_row").collect()
    assert [(r.sheet_row, r.REG_ANS, r.V) for r in back] == [(1, "a", 2.0), (2, "b", 1.0)]
    with pytest.raises(ValueError, match="more than a sheet holds"):
        write_workbooks(df, "period", [("DATA", "period")], [], f"{scratch}/small", "fin", max_rows=2)


def test_document_written_from_many_partitions_stays_in_order(spark, scratch):
    df = spark.range(0, 2000, numPartitions=7).select(F.col("id").cast("string").alias("k"), F.col("id").alias("v"))
    write_json_array(spark, df, [("k", "k"), ("v", "v")], f"{scratch}/big.json", order=[F.col("v")])
    data = json.loads(open(f"{scratch}/big.json").read())
    assert [d["v"] for d in data] == list(range(2000))
