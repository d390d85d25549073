"""The annual chain from made-up archives, one of them cut in half."""

import glob
import zipfile

from carelake.plans import site

REGISTRY = (
    "operator_id;cnpj;company_name;trade_name;modality;state;city;registered_on\n"
    "100002;1;Odonto Ltda;Sorriso;Odontologia de Grupo;SP;São Paulo;2020-01-01\n"
    "100001;2;Saúde Ltda;Vida;Medicina de Grupo;SP;São Paulo;2020-01-01\n"
)


def archive(path, header, rows):
    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("leiame.txt", "x")
        zf.writestr("dados.csv", (header + "\n" + "\n".join(rows) + "\n").encode("latin-1"))
        zf.writestr("outro.csv", header + "\n1;100002;31112;999,99\n")
    return path


def test_annual_from_archives_skips_unreadable_year(spark, scratch):
    registry = f"{scratch}/cadop.csv"
    with open(registry, "w", encoding="latin-1") as f:
        f.write(REGISTRY)
    a2024 = archive(f"{scratch}/4T2024.zip", " line_id; reg_ans ;Cd_Conta_Contabil;valor",
                    ["1; 100002 ;31112;800000000,00", "2;100002;41192;-250000000,00", "3;100001;31111;2000000000,00",
                     "4;100001;41111;-1500000000,00"])
    a2025 = archive(f"{scratch}/4T2025.zip", "LINE_ID;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL",
                    ["5;100001;31111;1000000000,00", "6;100001;41121;-500000000,00"])
    with open(a2025, "rb") as f:
        data = f.read()
    with open(a2025, "wb") as f:
        f.write(data[: len(data) // 2])
    rows = site.annual_refresh_from_archives(spark, registry, [a2024, a2025], f"{scratch}/work", f"{scratch}/out").collect()
    got = {(r.segment, r.year): (r.revenue, r.claims, r.loss_ratio) for r in rows}
    assert got == {
        ("Exclusivamente Odontológico", "2024"): (0.8, -0.25, None),
        ("Médico-Hospitalar", "2024"): (2.0, 1.5, 75.0),
    }
    failed = open(glob.glob(f"{scratch}/out/v=*/anos_com_falha.csv")[0], encoding="utf-8").read()
    assert failed.startswith("ano;erro\n2025;")


def test_unreadable_registry_fails_instead_of_zeros(spark, scratch):
    import pytest

    a2024 = archive(f"{scratch}/4T2024.zip", "LINE_ID;REG_ANS;CD_CONTA_CONTABIL;VL_SALDO_FINAL", ["1;100002;31112;800,00"])
    with pytest.raises(Exception, match="(?i)path.*not.*exist|PATH_NOT_FOUND"):
        site.annual_refresh_from_archives(spark, f"{scratch}/missing.csv", [a2024], f"{scratch}/work", f"{scratch}/out").collect()
    assert not glob.glob(f"{scratch}/out/v=*/_SUCCESS")
