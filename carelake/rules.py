"""Business rules of the health-plan jobs, as one frozen parameter object.

Every threshold, account list and label lives here so that a job can be run
with other rules (another size band, another snapshot month) without code
changes. Matching on these values is byte-exact everywhere: case, accents,
white space and Unicode normal form all count.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Rules:
    # Registry rows of this modality (and rows without modality) are not used
    # by the quarterly jobs.
    excluded_modality: str = "Administradora de Benefícios"

    # Size bands by number of member rows: up to small_max is small, up to
    # medium_max is medium, anything above is large.
    small_max: int = 19999
    medium_max: int = 99999
    band_small: str = "Pequeno"
    band_medium: str = "Médio"
    band_large: str = "Grande"
    unknown_band: str = "Sem Informação"

    # Dashboard segments and the modalities that belong to each.
    medical_segment: str = "Médico-Hospitalar"
    dental_segment: str = "Exclusivamente Odontológico"
    other_segment: str = "Outros"
    medical_modalities: tuple[str, ...] = (
        "Autogestão",
        "Cooperativa Médica",
        "Filantropia",
        "Medicina de Grupo",
        "Seguradora Especializada em Saúde",
    )
    dental_modalities: tuple[str, ...] = (
        "Cooperativa Odontológica",
        "Odontologia de Grupo",
    )

    # Segment spellings of the hand-kept workbook, mapped to dashboard segments.
    segment_aliases: tuple[tuple[str, str], ...] = (
        ("ASSISTÊNCIA MÉDICA", "Médico-Hospitalar"),
        ("ASSISTENCIA MEDICA", "Médico-Hospitalar"),
        ("EXCLUSIVAMENTE ODONTOLÓGICA", "Exclusivamente Odontológico"),
        ("EXCLUSIVAMENTE ODONTOLOGICA", "Exclusivamente Odontológico"),
    )

    # Quarterly accounts (movement = closing - opening): premium revenue and
    # claims expense. Child accounts such as 3111 are deliberately not listed.
    revenue_accounts: tuple[str, ...] = ("311", "312", "313", "32")
    claims_accounts: tuple[str, ...] = ("411", "412")

    # Annual accounts (fourth-quarter closing balance).
    dental_revenue_accounts: tuple[str, ...] = ("31112", "31172", "31192")
    dental_claims_accounts: tuple[str, ...] = ("41112", "41122", "41132", "41142", "41152", "41162", "41172", "41182", "41192")
    medical_revenue_accounts: tuple[str, ...] = ("31111", "31171", "31191")
    # Eight codes, 41111 to 41181: 41191 is not a medical claims account.
    medical_claims_accounts: tuple[str, ...] = ("41111", "41121", "41131", "41141", "41151", "41161", "41171", "41181")

    # Selling and administration, which the combined ratio adds to the claims.
    dental_overhead_accounts: tuple[str, ...] = ("43", "46")

    # Contract types of the dental board document, by the names it shows.
    contract_shares: tuple[tuple[str, str], ...] = (
        ("Empresarial", "Coletivo empresarial"),
        ("Individual", "Individual ou familiar"),
        ("Adesão", "Coletivo por adesão"),
    )
    dental_coverage: str = "Odontológico"

    snapshot_month: str = "2026-03"
    dental_years: tuple[int, ...] = (2024,)
    medical_years: tuple[int, ...] = (2024, 2025)
    dental_overview_years: tuple[int, ...] = (2024, 2025)

    # Money is exact decimal text with ',' as the decimal mark.
    amount_precision: int = 20
    amount_scale: int = 2
    dental_billions_places: int = 3
    medical_billions_places: int = 2
    loss_ratio_places: int = 1

    # Month text is read day first ('01/03/2026' is March) when True.
    day_first: bool = False

    # Largest dimension (registry, operator sizes) shipped to every task as a
    # broadcast; a larger one is joined by a shuffle instead.
    broadcast_max_bytes: int = 64 * 1024 * 1024

    # An XLSX sheet holds this many rows, the header included.
    sheet_max_rows: int = 1_048_576

    @property
    def quarterly_accounts(self) -> tuple[str, ...]:
        return self.revenue_accounts + self.claims_accounts

    @property
    def amount_type(self) -> str:
        return f"decimal({self.amount_precision},{self.amount_scale})"


DEFAULT_RULES = Rules()
