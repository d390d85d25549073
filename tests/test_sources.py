"""Readers on small made-up files: quoting, encodings, ragged and malformed
lines, archives, workbooks and listing pages. All names, ids and amounts
below are invented for the tests."""

import io
import os
import zipfile

import pytest

from carelake.sources import delimited, fetch, listing, workbook
from carelake.sources.xlsx_codec import build_workbook, iter_first_sheet_cells

REGISTRY_HEADER = "operator_id;cnpj;company_name;trade_name;modality;state;city;registered_on\n"


def write(path, text, encoding="utf-8"):
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_registry_csv_quotes_line_breaks_and_malformed_lines(spark, scratch):
    body = (
        '000123;1;"  Empresa; com ponto e vírgula";"Nome ""entre aspas""";Medicina de Grupo;SP;"Cidade\nNova";2020-01-01\n'
        "000124;2;Outra;;Autogestão;RJ;Rio;2021-02-02\n"
        "999;too;few\n"
        "998;1;2;3;4;5;6;7;8;too many\n"
    )
    read = delimited.read_registry_csv(spark, write(f"{scratch}/cadop.csv", REGISTRY_HEADER + body))
    rows = sorted(read.rows.collect())
    assert [r.operator_id for r in rows] == ["000123", "000124"]
    assert rows[0].company_name == "  Empresa; com ponto e vírgula"
    assert rows[0].trade_name == 'Nome "entre aspas"'
    assert rows[0].city == "Cidade\nNova"
    assert rows[1].trade_name is None
    assert read.dropped_lines() == 2
    assert read.rows.select("operator_id").count() == 2


def test_member_csv_cp1252_ragged_and_long_lines(spark, scratch):
    header = ";".join(delimited.MEMBER_COLUMNS) + "\n"
    body = (
        "1;sib_ativo_SP.csv;202603;000641;SP;3550308;Médico-hospitalar;Coletivo – empresarial;F;30 a 34 anos;2020-01-01\n"
        "2;sib_ativo_SP.csv;202603;000641;SP;3550308;Odontológico\n"
        "3;sib_ativo_SP.csv;202602;000642;SP;;Médico-hospitalar;Individual € plano;M;0 a 4 anos;2019-05-05;extra\n"
    )
    path = write(f"{scratch}/sib_ativo_SP.csv", header + body, encoding="cp1252")
    rows = {r.record_id: r for r in delimited.read_member_csv(spark, path).collect()}
    assert rows[1].contract_type == "Coletivo – empresarial"
    assert rows[2].coverage == "Odontológico" and rows[2].sex is None and rows[2].enrolled_on is None
    assert rows[3].municipality_code is None and rows[3].contract_type == "Individual € plano"
    assert rows[3].enrolled_on == "2019-05-05"


def test_ledger_csv_doubled_quotes_and_malformed_lines(spark, scratch):
    header = ";".join(delimited.LEDGER_COLUMNS) + "\n"
    body = (
        '1;"2026/1T2026.zip";"2026-01-01";" 000641\t";"311";"Receita; mensalidades ""A""";"0,00";"10,00"\n'
        '2;"2026/1T2026.zip";"2026-01-01";"000641";"411";"Eventos";;"-5,00"\n'
        '3;"2026/1T2026.zip";"unclosed quote;x\n'
        '4;"2026/1T2026.zip";"2026-01-01"\n'
        '5;"2026/1T2026.zip";"2026-01-01";"000641";"411";"Eventos";"1,00";"2,00\n'
        '6;"2026/1T2026.zip";"2026-01-01";"000641";"411;"Eventos";"1,00";"2,00"\n'
    )
    read = delimited.read_ledger_csv(spark, write(f"{scratch}/1T2026.csv", header + body, encoding="cp1252"))
    rows = {r.line_id: r for r in read.rows.collect()}
    assert set(rows) == {1, 2}
    assert rows[1].description == 'Receita; mensalidades "A"' and rows[1].operator_id == " 000641\t"
    assert rows[2].opening is None
    assert read.dropped_lines() == 4


def test_registry_latin1(spark, scratch):
    text = REGISTRY_HEADER + "000125;3;Associação São João;Odonto;Cooperativa Odontológica;MA;Açailândia;2010-10-10\n"
    row = delimited.read_registry_latin1(spark, write(f"{scratch}/cadop_latin1.csv", text, encoding="latin-1")).first()
    assert row.company_name == "Associação São João" and row.city == "Açailândia"


def test_annual_ledger_headers_vary_per_file(spark, scratch):
    a = write(f"{scratch}/4T2024.csv", " line_id; reg_ans ;Cd_Conta_Contabil;valor\n1; 100002 ;31112;800,00\n", "latin-1")
    b = write(f"{scratch}/4T2025.csv", "LINE_ID;REG_ANS;CD_CONTA_CONTABIL;VALOR;VL_SALDO_FINAL\n2;100002;31112;1,00;9,00\n", "latin-1")
    rows = {r.year: r for r in delimited.read_annual_ledger(spark, [a, b]).collect()}
    assert rows[2024].value_text == "800,00" and rows[2024].operator_id == "100002"
    assert rows[2025].value_text == "9,00"


def make_zip(path, entries):
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in entries:
            zf.writestr(name, text)
    return path


def test_workbook_round_trip_keeps_cell_types(spark, scratch):
    rows = [
        ["DATA_REF", "Visao", " Beneficiarios Ativos", "beneficiarios_ativos ", "Porte", "Modalidade"],
        ["45352", "ASSISTÊNCIA MÉDICA", 12.5, 99.0, "Grande", "X & <Y>"],
        ["2024-04", "B", None, "1.234", "Médio", "Z"],
        ["2024-05", "C", "", None, " Pequeno", "W"],
    ]
    path = f"{scratch}/hist.xlsx"
    with open(path, "wb") as f:
        f.write(build_workbook(rows))
    with open(path, "rb") as f:
        cells = list(iter_first_sheet_cells(f.read()))
    assert (2, 3, "number", None, 12.5) in cells
    got = {r.row_no: r for r in workbook.read_history_workbook(spark, path).collect()}
    assert got[1].members_number == 12.5 and got[1].members_text is None and got[1].modality == "X & <Y>"
    assert got[2].members_number is None and got[2].members_text == "1.234"
    assert got[3].members_text == "" and got[3].size_band == " Pequeno"


PAGES = [
    (1, "https://example.test/pda/balancetes/",
     "<a href=\"../\">up</a><a name='x'>no</a><A HREF='2019'>y</A><a href=\"2025/\">a</a>"
     "<a class=\"c\" href=\"20261/\">b</a><a href=\"2027.zip\">c</a><a href=\"2026/\">d</a>"),
    (2, "https://example.test/pda/balancetes/2026/", '<a href="1T2026.zip">q</a><a href="leiame.txt">r</a>'),
    (3, "https://example.test/pda/beneficiarios/",
     '<a href="sib_ativo_SP.zip">s</a><a href="sib_ativo_XX.zip.tmp">t</a><a href="sib_inativo_SP.zip">u</a>'
     '<a href="sib_ativo_SP.zip">again</a>'),
]


def test_links_manifest_and_latest_year(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    links = listing.extract_links(pages)
    first_page = [r.href for r in links.where("page_id = 1").orderBy("ordinal").collect()]
    assert first_page == ["../", "2019", "2025/", "20261/", "2027.zip", "2026/"]
    manifest = listing.file_manifest(links).collect()
    assert sorted(r.file_name for r in manifest) == ["1T2026.zip", "sib_ativo_SP.zip", "sib_ativo_SP.zip"]
    assert all(r.file_url == r.page_url + r.file_name for r in manifest)
    assert listing.latest_year(links).first().latest_year == 2026


def test_attributes_inside_values_are_no_links(spark):
    html = (
        """<a title=' href="x"' href="b">1</a><a data-href="no" HREF = 'c>d'>2</a><a title="href='y'">3</a>"""
        """<a class=plain href=e>4</a><a href="">5</a><a href="f" href="g">6</a>"""
    )
    pages = spark.createDataFrame([(1, "https://example.test/", html)], "page_id long, url string, html string")
    assert [r.href for r in listing.extract_links(pages).orderBy("ordinal").collect()] == ["b", "c>d", "e", "", "f"]


def test_listing_errors(spark):
    pages = spark.createDataFrame([(1, "https://example.test/pda/balancetes/", '<a href="x.txt">x</a>')], "page_id long, url string, html string")
    links = listing.extract_links(pages)
    with pytest.raises(Exception, match="no year folder"):
        listing.latest_year(links).collect()
    with pytest.raises(ValueError, match="no member files"):
        listing.file_manifest(links)


def test_fetch_files(spark, scratch):
    src = write(f"{scratch}/remote.zip", "content")
    manifest = spark.createDataFrame([(f"file://{src}", "remote.zip")], "file_url string, file_name string")
    row = fetch.fetch_files(manifest, f"{scratch}/dl").first()
    assert row.bytes == 7 and os.path.exists(row.path.replace("file:", ""))
    missing = spark.createDataFrame([(f"file://{scratch}/nothing.zip", "nothing.zip")], "file_url string, file_name string")
    with pytest.raises(Exception, match="nothing.zip"):
        fetch.fetch_files(missing, f"{scratch}/dl2").collect()


def test_repeated_non_count_header_keeps_first_column(spark, scratch):
    rows = [["DATA_REF", "Porte", "Porte", "Beneficiarios_Ativos"], ["2024-03", None, "Grande", 5.0], ["2024-04", "Médio", "Grande", 6.0]]
    path = f"{scratch}/dup.xlsx"
    with open(path, "wb") as f:
        f.write(build_workbook(rows))
    got = {r.row_no: r.size_band for r in workbook.read_history_workbook(spark, path).collect()}
    assert got == {1: None, 2: "Médio"}
    csv = write(f"{scratch}/hist.csv", "DATA_REF;Porte;Porte; beneficiarios ativos;Beneficiarios_Ativos\n2024-03;;Grande;;7\n")
    row = delimited.read_stored_history(spark, csv).first()
    assert (row.size_band, row.members) == (None, 7)


def test_member_files_with_reordered_headers(spark, scratch):
    cols = list(delimited.MEMBER_COLUMNS)
    a = write(f"{scratch}/sib_ativo_AC.csv", ";".join(cols) + "\n1;sib_ativo_AC.csv;202603;000641;AC\n", "cp1252")
    swapped = [cols[3], cols[0]] + cols[1:3] + cols[4:]
    b = write(f"{scratch}/sib_ativo_AL.csv", ";".join(swapped) + "\n000777;2;sib_ativo_AL.csv;202603;AL\n", "cp1252")
    rows = {r.record_id: r for r in delimited.read_member_csv(spark, [a, b]).collect()}
    assert rows[1].operator_id == "000641" and rows[2].operator_id == "000777" and rows[2].state == "AL"


def test_workbook_cells_without_references_keep_their_places():
    """A made-up sheet whose rows and cells carry no reference."""
    sheet = "<row><c><v>1</v></c><c><v>2</v></c></row><row><c><v>3</v></c></row>"
    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    data = io.BytesIO(build_workbook([["a"], [1.0]]))
    with zipfile.ZipFile(data) as source:
        parts = {n: source.read(n) for n in source.namelist()}
    name = next(n for n in parts if n.startswith("xl/worksheets/"))
    parts[name] = f'<worksheet xmlns="{main}"><sheetData>{sheet}</sheetData></worksheet>'.encode()
    changed = io.BytesIO()
    with zipfile.ZipFile(changed, "w") as target:
        for n, content in parts.items():
            target.writestr(n, content)
    cells = iter_first_sheet_cells(changed.getvalue())
    assert [(row, col, number) for row, col, _, _, number in cells] == [(1, 1, 1.0), (1, 2, 2.0), (2, 1, 3.0)]
