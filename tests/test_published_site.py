"""The chains fed from a site's address, over a small made-up mirror, and files
published at fixed places."""

import glob
import json
import os
import zipfile

import pytest

from carelake.plans.site import Site, published_annual_refresh, published_quarterly_refresh
from carelake.rules import Rules
from carelake.sinks import published
from carelake.sources import fetch
from carelake.sources.crawl import crawl


def put(path, data):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(data if isinstance(data, bytes) else data.encode())


def put_zip(path, **entries):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with zipfile.ZipFile(path, "w") as zf:
        for name, text in entries.items():
            zf.writestr(f"{name}.csv", text.encode("cp1252"))


def list_folders(root):
    """A listing page in every folder of the mirror."""
    for folder, below, files in os.walk(root):
        names = [f"{d}/" for d in below] + [f for f in files if f != "index.html"]
        put(f"{folder}/index.html", '<a href="?C=M">Date</a><a href="../">..</a>' + "".join(f'<a href="{n}">{n}</a>' for n in names))


@pytest.fixture()
def mirror(scratch):
    site = Site(f"file://{scratch}/site", index="index.html")
    root = f"{scratch}/site"
    put(f"{root}/{site.registry}/Relatorio_cadop.csv", "Modalidade;REGISTRO_OPERADORA;Nome_Fantasia\nMedicina de Grupo;000001;Um\n")
    put_zip(f"{root}/{site.members}/sib_ativo_SP.zip", a="X;REGISTRO_OPERADORA\n1;000001\n", b="REGISTRO_OPERADORA\n000001\n")
    put_zip(f"{root}/{site.members}/sib_inativo_SP.zip", a="REGISTRO_OPERADORA\n000001\n")
    head = "DATA;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_INICIAL;VL_SALDO_FINAL\n"
    put_zip(f"{root}/{site.ledger}/2025/1T2025.zip", a=head + "2025-01-01;000001;311;;999,00\n")
    put_zip(f"{root}/{site.ledger}/2026/1T2026.zip", a=head + "2026-01-01;000001;311;1,00;101,00\n2026-01-01;000001;411;;40,00\n")
    list_folders(root)
    return site, root


def test_quarterly_chain_from_the_address(spark, scratch, mirror):
    site, root = mirror
    rows = published_quarterly_refresh(spark, site, f"{scratch}/w1", f"{scratch}/out").collect()
    assert [(r.period, r.size_band, float(r.revenue), float(r.claims)) for r in rows] == [("2026-01-01", "Pequeno", 100.0, 40.0)]
    place = f"{scratch}/out/published/dashboard.json"
    before = open(place, encoding="utf-8").read()
    assert json.loads(before)[0]["Contraprestacoes_Efetivas"] == 100.0

    put_zip(f"{root}/{site.members}/sib_ativo_AC.zip", a="OUTRA\n000001\n")
    list_folders(root)
    with pytest.raises(ValueError, match="operator_id"):
        published_quarterly_refresh(spark, site, f"{scratch}/w2", f"{scratch}/out")
    assert open(place, encoding="utf-8").read() == before


def test_annual_chain_reports_absent_and_broken_years(spark, scratch, mirror):
    site, root = mirror
    rules = Rules(dental_years=(2024,), medical_years=(2022, 2023, 2024, 2025))
    with pytest.raises(Exception, match="Relatorio_cadastral"):
        published_annual_refresh(spark, site, f"{scratch}/w1", f"{scratch}/out", rules)
    put(f"{root}/{site.annual_registry}", "Registro_ANS;Modalidade\n000001;Odontologia de Grupo\n")
    put_zip(f"{root}/{site.ledger}/2024/4T2024.zip", a=" reg_ans;Cd_conta_contabil ;valor\n000001;31112;2000000000,00\n000001;31111;1000000000,00\n")
    put(f"{root}/{site.ledger}/2023/4T2023.zip", b"no archive " * 50)
    put_zip(f"{root}/{site.ledger}/2022/4T2022.zip", a="REG_ANS;OUTRA\n000001;1\n")
    rows = published_annual_refresh(spark, site, f"{scratch}/w2", f"{scratch}/out", rules).collect()
    assert sorted((r.segment[:3], r.year, r.revenue) for r in rows) == [("Exc", "2024", 2.0), ("Méd", "2024", 1.0)]
    failed = open(glob.glob(f"{scratch}/out/v=*/anos_com_falha.csv")[0], encoding="utf-8").read().splitlines()
    reasons = {line[:4]: line[5:] for line in failed[1:]}
    assert set(reasons) == {"2022", "2023", "2025"}
    assert "CD_CONTA_CONTABIL" in reasons["2022"] and "BadZipFile" in reasons["2023"] and reasons["2025"].startswith("absent")
    assert json.load(open(f"{scratch}/out/published/dados_medico.json", encoding="utf-8"))["evoluçãoGeral"][0]["receita"] == 1.0


def test_crawl_follows_folders_below_only(spark, scratch):
    root = f"{scratch}/site"
    put(f"{root}/index.html", f'<a href="a">1</a><a href="./b/">2</a><a href="/c/">3</a><a href="../site2/">4</a><a href="file://{root}/d/">5</a><a href="x.zip">6</a>')
    for name in "abd":
        put(f"{root}/{name}/index.html", '<a href="?C=N;O=D">order</a><a href="e/">deeper</a>')
        put(f"{root}/{name}/e/index.html", f'<a href="{root}/{name}/">up</a>')
    pages = crawl(spark, [f"file://{root}"], r"^(?!.*[.]zip$)", index="index.html")
    assert sorted(r.url.replace(f"file://{root}", "") for r in pages.collect()) == ["/", "/a/", "/a/e/", "/b/", "/b/e/", "/d/", "/d/e/"]
    with pytest.raises(Exception, match="cannot read the listing"):
        crawl(spark, [f"file://{root}/none/"], "/$", index="index.html")


def test_outcomes_of_available_and_absent_files(spark, scratch):
    put(f"{scratch}/a.zip", "abc")
    wanted = spark.createDataFrame([(f"file://{scratch}/{n}", n) for n in ("a.zip", "b.zip")], "file_url string, file_name string")
    found = {r.file_name: (r.outcome, r.bytes) for r in fetch.fetch_available(wanted, f"{scratch}/dl").collect()}
    assert found == {"a.zip": ("fetched", 3), "b.zip": ("absent", None)}


def test_files_change_together_or_not_at_all(spark, scratch, monkeypatch):
    folder = f"{scratch}/published"

    def contents():
        return {n: open(f"{folder}/{n}").read() for n in ("a.json", "b.json") if os.path.exists(f"{folder}/{n}")}

    def finished(text):
        for name in ("a", "b"):
            put(f"{scratch}/new-{text}/{name}.json", f"{name}{text}")
        return {f"{name}.json": f"{scratch}/new-{text}/{name}.json" for name in ("a", "b")}

    published.publish_together(spark, finished("1"), folder)
    assert contents() == {"a.json": "a1", "b.json": "b1"}
    with pytest.raises(Exception, match="missing"):
        published.publish_together(spark, {**finished("2"), "c.json": f"{scratch}/missing"}, folder)
    assert contents() == {"a.json": "a1", "b.json": "b1"}

    replace = published.FileSystem.replace
    with monkeypatch.context() as stopped:
        stopped.setattr(published.FileSystem, "replace", lambda fs, src, dst: replace(fs, src, dst) if not dst.endswith("b.json") else 1 / 0)
        with pytest.raises(ZeroDivisionError):
            published.publish_together(spark, finished("3"), folder)
    assert contents() == {"a.json": "a3", "b.json": "b1"}
    published.complete_publication(spark, folder)
    assert contents() == {"a.json": "a3", "b.json": "b3"}
