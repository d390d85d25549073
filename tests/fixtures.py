"""Small hand-made inputs whose results were worked out by hand.

The registry rows, member counts and ledger lines below are invented for
the tests; they exercise both sides of every size bound, an excluded
modality, a null modality, a lower-case dental modality, padded keys, an
empty balance and an operator missing from the registry.
"""

from pyspark.sql import functions as F

REGISTRY_ROWS = [
    ("100001", "Alfa", "Medicina de Grupo"),
    ("100002", "Beta", "Odontologia de Grupo"),
    ("100003", "Gama", "Administradora de Benefícios"),
    ("100004", "Delta", "Autogestão"),
    ("100005", "Épsilon", "Cooperativa odontológica"),
    ("100006", "Zeta", None),
]
MEMBER_COUNTS = {"100001": 100_000, "100002": 20_000, "100003": 99_999, "100005": 19_999}
LEDGER_ROWS = [
    ("2026-01-01", "100001", "311", "100,00", "1100,50"),
    ("2026-01-01", " 100001 ", "32", None, "-50,25"),
    ("2026-01-01", "100001", "3111", "0", "999,00"),
    ("2026-01-01", "100001", "411", "200,00", "900,00"),
    ("2026-01-01", "100002", "312", "0", "400,00"),
    ("2026-01-01", "100002", "412", "0", "150,00"),
    ("2026-01-01", "100003", "311", "0", "70,00"),
    ("2026-01-01", "100004", "313", "30,00", "30,00"),
    ("2026-01-01", "100005", "311", "0", "80,00"),
    ("2026-01-01", "999999", "411", "10,00", None),
]


def operators(spark, rows=REGISTRY_ROWS):
    return spark.createDataFrame(
        [(op, "00000000000100", f"Empresa {name}", name, modality, "SP", "São Paulo", "2020-01-01") for op, name, modality in rows],
        "operator_id string, cnpj string, company_name string, trade_name string, modality string, "
        "state string, city string, registered_on string",
    )


def member_records(spark, counts=MEMBER_COUNTS):
    ranges = None
    start = 1
    for op, n in counts.items():
        part = spark.range(start, start + n).select(
            F.col("id").alias("record_id"),
            F.lit("sib_ativo_SP.csv").alias("source_file"),
            F.lit("202603").alias("competence"),
            F.lit(op).alias("operator_id"),
        )
        ranges = part if ranges is None else ranges.unionByName(part)
        start += n
    for c in ("state", "municipality_code", "coverage", "contract_type", "sex", "age_band", "enrolled_on"):
        ranges = ranges.withColumn(c, F.lit(None).cast("string"))
    return ranges


def ledger_lines(spark, rows=LEDGER_ROWS, source_file="2026/1T2026.zip"):
    return spark.createDataFrame(
        [(i + 1, source_file, period, op, acct, "descrição", opening, closing) for i, (period, op, acct, opening, closing) in enumerate(rows)],
        "line_id long, source_file string, period string, operator_id string, account string, "
        "description string, opening string, closing string",
    )
