"""The quarterly inputs loaded from the open-data site itself.

From the site's address, or from listing pages kept as a table: the registry file,
every state member archive and the ledger archives of the latest year folder are
listed, fetched by the executors, unpacked and read with the publisher's encodings.
Only the listed files are read, never leftovers of earlier runs, because
each run downloads and stages into its own folders.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions import parse_amount_lenient
from carelake.plans import annual, documents, refresh
from carelake.rules import DEFAULT_RULES, Rules
from carelake.session import checkpointed
from carelake.sinks.documents import write_delimited
from carelake.sinks.published import publish_together
from carelake.sinks.tables import commit_version, new_version_folder
from carelake.sources import archives, delimited, fetch, listing
from carelake.sources.crawl import crawl

log = logging.getLogger(__name__)

REGISTRY_FILE = listing.Selection("registry file", r"/cadastro/$", "operadoras_ativas", ".csv")


@dataclass(frozen=True)
class Site:
    """The publisher's site: its address and the folders and files below it.

    `index` names the page that lists a folder where the folder's own address does not
    give it, as on a mirror kept in a file system.
    """

    address: str
    registry: str = "operadoras_de_plano_de_saude_ativas"
    registry_file: str = "Relatorio_cadop.csv"
    members: str = "dados_de_beneficiarios_por_operadora"
    ledger: str = "demonstracoes_contabeis"
    annual_registry: str = "operadoras_de_planos_de_saude_ativas/Relatorio_cadastral_das_operadoras_ativas.csv"
    index: str = ""

    def url(self, path: str) -> str:
        return f"{self.address.rstrip('/')}/{path}"


def registry_from_site(
    spark: SparkSession, links: DataFrame, work: str, selection: listing.Selection = REGISTRY_FILE
) -> delimited.CheckedRead:
    """The active-operator registry file named on the registry listing."""
    manifest = listing.file_manifest(links, [selection])
    fetched = fetch.fetch_files(manifest, f"{work}/downloads/registry")
    paths = [r.path for r in fetched.select("path").collect()]
    return delimited.read_registry_csv(spark, paths)


def member_records_from_site(
    spark: SparkSession, links: DataFrame, work: str, selection: listing.Selection = listing.MEMBER_FILES
) -> DataFrame:
    """Rows of every CSV inside every listed state member archive."""
    manifest = listing.file_manifest(links, [selection])
    fetched = fetch.fetch_files(manifest, f"{work}/downloads/members")
    staged = archives.unpack_archives(spark, fetched.select("path"), f"{work}/staged/members")
    paths = archives.staged_paths(staged)
    if not paths:
        raise ValueError("the member archives hold no CSV file")
    return delimited.read_member_csv(spark, paths)


def latest_ledger_lines_from_site(spark: SparkSession, links: DataFrame, work: str, root: str = "balancetes") -> DataFrame:
    """Lines of every CSV inside the '.zip' files of the latest year folder below
    `root`; `source_file` is the archive's folder and name."""
    year = listing.latest_year(links, rf"/{root}/$")
    manifest = listing.year_files(links, year, root=root)
    if manifest.isEmpty():
        raise ValueError("no ledger archive in the latest year folder")
    fetched = fetch.fetch_files(manifest, f"{work}/downloads/ledger")
    staged = archives.unpack_archives(spark, fetched.select("path"), f"{work}/staged/ledger")
    paths = archives.staged_paths(staged)
    if not paths:
        raise ValueError("the ledger archives hold no CSV file")
    source = F.regexp_extract("file_url", r"([^/]+/[^/]+)$", 1).alias("source_file")
    archive_of = staged.join(fetched.select(F.col("path").alias("archive_path"), source), "archive_path")
    names = archive_of.select(F.substring_index("staged", "/", -1).alias("file_name"), "source_file")
    rows = delimited.read_ledger_csv(spark, paths, with_file_name=True).rows.drop("source_file")
    return rows.join(F.broadcast(names), "file_name").select(*delimited.LEDGER_COLUMNS)


def quarterly_inputs_from_site(spark: SparkSession, pages: DataFrame, work: str) -> refresh.QuarterlyInputs:
    links = listing.extract_links(pages)
    return refresh.QuarterlyInputs(
        operators=registry_from_site(spark, links, work).rows,
        member_records=member_records_from_site(spark, links, work),
        ledger_lines=latest_ledger_lines_from_site(spark, links, work),
    )


def quarterly_refresh_from_site(
    spark: SparkSession, pages: DataFrame, work: str, output: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The quarterly chain fed straight from the site's listing pages."""
    return refresh.quarterly_refresh(spark, quarterly_inputs_from_site(spark, pages, work), output, rules)


def published_quarterly_refresh(spark: SparkSession, site: Site, work: str, output: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The quarterly chain from the site's address alone: its folders are crawled, the
    registry, every member archive and the latest year's ledger archives are fetched
    and read, and `output`/published/dashboard.json is replaced at the end. `work` takes
    the downloads and is a new folder for each run."""
    folders = [site.url(f) for f in (site.registry, site.members, site.ledger)]
    links = checkpointed(listing.extract_links(crawl(spark, folders, r"^(\./)?[0-9]{4}/?$", site.index)))
    registry = listing.Selection("registry file", f"/{site.registry}/$", site.registry_file, "")
    members = listing.Selection("member files", f"/{site.members}/$", listing.MEMBER_FILES.prefix, listing.MEMBER_FILES.suffix)
    inputs = refresh.QuarterlyInputs(
        operators=registry_from_site(spark, links, work, registry).rows,
        member_records=member_records_from_site(spark, links, work, members),
        ledger_lines=latest_ledger_lines_from_site(spark, links, work, site.ledger),
    )
    return refresh.quarterly_refresh(spark, inputs, output, rules)


def mirror_pages(pages: DataFrame, site_root: str, mirror_root: str) -> DataFrame:
    """Listing pages pointed at a mirror of the site (same paths below the root)."""
    return pages.withColumn(
        "url",
        F.when(F.col("url").startswith(site_root), F.concat(F.lit(mirror_root), F.expr(f"substring(url, {len(site_root) + 1})"))).otherwise(
            F.col("url")
        ),
    )


# Annual indicators from fourth-quarter archives ------------------------------

FAILURE_SCHEMA = "year string, error string"


def annual_values_from_archives(
    spark: SparkSession, archive_paths: list[str], work: str, rules: Rules = DEFAULT_RULES
) -> tuple[DataFrame, DataFrame]:
    """(values, failures) of fourth-quarter archives named '4TYYYY.zip'.

    Only the first '.csv' entry of each archive is read, its headers upper-cased
    and stripped, the closing column VL_SALDO_FINAL or else VALOR per file. An
    archive that cannot be read, holds no CSV or lacks a column drops its whole
    year: it becomes one failure row (year, error) and contributes no line. values
    are (year, operator_id, account, value) with the closing read leniently.
    """
    manifest = archives.unpack_archives(spark, archive_paths, f"{work}/staged", first_csv_only=True, fail_on_error=False)
    year = F.regexp_extract("archive", r"4T([0-9]{4})", 1)
    entries = [(r.year, r.staged, r.error) for r in manifest.select(year.alias("year"), "staged", "error").collect()]
    lacking = delimited.annual_header_faults(spark, [staged for _, staged, error in entries if error is None])
    failed = {y: error or lacking[staged] for y, staged, error in entries if error or staged in lacking}
    found = {y for y, _, _ in entries}
    failed |= {y: "the archive holds no CSV file" for y in map(_archive_year, archive_paths) if y not in found}
    failures = spark.createDataFrame(sorted(failed.items()), FAILURE_SCHEMA)
    readable = {staged: y for y, staged, error in entries if y not in failed}
    if not readable:
        return spark.createDataFrame([], f"year int, operator_id string, account string, value {rules.amount_type}"), failures
    names = [(path.rsplit("/", 1)[-1], int(y)) for path, y in readable.items()]
    lines = delimited.read_annual_ledger(spark, list(readable), file_years=spark.createDataFrame(names, "file_name string, year int"))
    return lines.select("year", "operator_id", "account", parse_amount_lenient("value_text", rules).alias("value")), failures


def _archive_year(path: str) -> str:
    return re.search(r"4T([0-9]{4})[^/]*$", path).group(1)


def annual_refresh_from_archives(
    spark: SparkSession,
    registry_path: str,
    archive_paths: list[str],
    work: str,
    output: str,
    rules: Rules = DEFAULT_RULES,
    missing: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Dental and medical yearly indicators from the second registry file
    (ISO-8859-1) and the fourth-quarter archives, with the dental audit CSVs,
    the two published documents and a list of the years that failed, in a new
    version folder under `output`; `output`/published holds the two documents at
    fixed places. A registry that cannot be read fails the job; a year whose
    archive cannot be read, or is `missing` for a reason, drops from its segment only."""
    registry = delimited.read_registry_latin1(spark, registry_path)
    dental_ids = checkpointed(annual.dental_operator_set(registry, rules))
    values, failures = annual_values_from_archives(spark, archive_paths, work, rules)
    if missing:
        failures = failures.unionByName(spark.createDataFrame(list(missing), FAILURE_SCHEMA))
    values = checkpointed(annual.summed_values(values, rules))
    dental_values = values.where(F.col("year").isin(*rules.dental_years))
    medical_values = values.where(F.col("year").isin(*rules.medical_years))
    dental_rows = annual.dental_annual(dental_values, dental_ids, rules)
    medical_rows = annual.medical_annual(medical_values, rules)

    folder = new_version_folder(output)
    documents.dental_audit_document(spark, annual.dental_audit(dental_values, dental_ids, rules), folder)
    documents.dental_annual_document(spark, dental_rows, rules.dental_years, folder)
    documents.medical_annual_document(spark, medical_rows, rules.medical_years, folder)
    write_delimited(spark, failures, [("ano", "year"), ("erro", "error")], f"{folder}/anos_com_falha.csv")
    for row in failures.collect():
        log.warning("year %s skipped: %s", row.year, row.error)
    commit_version(spark, folder)
    publish_together(spark, {name: f"{folder}/{name}" for name in ("dados_odonto.json", "dados_medico.json")}, f"{output}/published")
    return annual.annual_indicators(dental_rows, medical_rows, rules)


def published_annual_refresh(spark: SparkSession, site: Site, work: str, output: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The annual chain from the site's address: the second registry and the
    fourth-quarter archive of every listed year are fetched, and what can be read is
    published as `annual_refresh_from_archives` does. A year whose archive the site
    lacks or cannot give is reported with the reason; without a registry the job fails."""
    registry = spark.createDataFrame([(site.url(site.annual_registry), "registry.csv")], "file_url string, file_name string")
    registry_path = fetch.fetch_files(registry, f"{work}/downloads/registry").first().path
    years = sorted({*rules.dental_years, *rules.medical_years})
    wanted = spark.createDataFrame([(str(y), site.url(f"{site.ledger}/{annual.annual_file_name(y)}"), f"4T{y}.zip") for y in years], "year string, file_url string, file_name string")
    outcomes = wanted.select("year", "file_url").join(fetch.fetch_available(wanted, f"{work}/downloads/ledger"), "file_url").collect()
    missing = [(r.year, f"{r.outcome}: {r.reason}") for r in outcomes if r.outcome != fetch.FETCHED]
    return annual_refresh_from_archives(spark, registry_path, [r.path for r in outcomes if r.path], work, output, rules, missing)
