"""The stored multi-year ledger, kept in step with the publisher's site.

Each visit lists the site's ledger archives and compares them with a log of what
earlier visits took: only archives that are new, or whose time stamp or size differ,
are fetched. Lines of an archive that the site has withdrawn leave the ledger.

A visit writes the lines it took once, in a folder of its own, and then a new version
of the log, which says for every archive which visit holds its lines. Readers go by the
log, so they see the ledger of before or of after a visit. A visit that fails has
changed nothing; an archive that cannot be fetched or read keeps its earlier lines.
Either way the next visit tries again.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.ledger_store import STORED_COLUMNS, ledger_rows
from carelake.plans.site import Site
from carelake.rules import DEFAULT_RULES, Rules
from carelake.session import checkpointed
from carelake.sinks.tables import current_version, read_current, replace_table
from carelake.sources import archives, delimited, fetch, listing
from carelake.sources.crawl import crawl

log = logging.getLogger(__name__)

UNREADABLE, WITHDRAWN = "unreadable", "withdrawn"

# One row per archive the site has ever listed. `load` names the folder that holds its
# lines, and is null if none are stored; `fetched_in` is the visit that wrote them.
LOG_SCHEMA = (
    "source_file string, modified string, size string, outcome string, reason string, "
    "load string, fetched_in int, checked_in int"
)
LISTED = ["source_file", "modified", "size"]


def listed_archives(spark: SparkSession, site: Site) -> DataFrame:
    """(source_file, modified, size, file_url, file_name) of every archive in the year
    folders of the site's ledger; `source_file` is its folder and name."""
    pages = crawl(spark, [site.url(site.ledger)], r"^(\./)?[0-9]{4}/?$", site.index)
    entries = listing.listed_entries(pages).where(F.col("url").rlike(rf"/{site.ledger}/[0-9]{{4}}/$") & F.col("href").endswith(".zip"))
    url = F.concat("url", F.regexp_replace("href", r"^(\./)+", ""))
    found = entries.select(F.regexp_extract(url, r"([^/]+/[^/]+)$", 1).alias("source_file"), "modified", "size", url.alias("file_url"))
    return found.withColumn("file_name", F.substring_index("file_url", "/", -1)).dropDuplicates(["source_file"])


def sync_ledger(spark: SparkSession, site: Site, store: str, work: str, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Visit the site once and return the ledger stored in `store` (`read_synced_ledger`).

    `work` takes the downloads and is a new folder for each visit. A listing that cannot
    be read, one without any archive and a malformed amount fail the visit.
    """
    log_table = f"{store}/archives"
    known = read_current(spark, log_table) if current_version(spark, log_table) else spark.createDataFrame([], LOG_SCHEMA)
    visit = (known.agg(F.max("checked_in")).first()[0] or 0) + 1
    listed = checkpointed(listed_archives(spark, site))
    if listed.isEmpty():
        raise ValueError(f"the site lists no ledger archive below {site.url(site.ledger)}")

    unchanged = known.where((F.col("outcome") == fetch.FETCHED) & (F.col("modified") != "")).select(*LISTED)
    fresh = checkpointed(listed.join(unchanged, LISTED, "left_anti"))
    load = uuid.uuid4().hex
    taken = _take(spark, fresh, f"{store}/lines/load={load}", work, rules)

    held = known.select("source_file", F.col("load").alias("_load"), F.col("fetched_in").alias("_fetched_in"))
    read = F.col("outcome") == fetch.FETCHED
    visited = fresh.join(taken, "source_file").join(held, "source_file", "left").select(
        *LISTED,
        "outcome",
        "reason",
        F.when(read, F.lit(load)).otherwise(F.col("_load")).alias("load"),
        F.when(read, F.lit(visit)).otherwise(F.col("_fetched_in")).alias("fetched_in"),
    )
    others = known.drop("checked_in").join(fresh, "source_file", "left_anti")
    gone = others.join(listed, "source_file", "left_anti").select(
        *LISTED, F.lit(WITHDRAWN).alias("outcome"), *(F.lit(None).cast(t).alias(c) for c, t in (("reason", "string"), ("load", "string"), ("fetched_in", "int")))
    )
    kept = others.join(listed, "source_file", "left_semi")
    replace_table(kept.unionByName(gone).unionByName(visited).withColumn("checked_in", F.lit(visit)).coalesce(1), log_table)
    return read_synced_ledger(spark, store)


def _take(spark: SparkSession, fresh: DataFrame, target: str, work: str, rules: Rules) -> DataFrame:
    """Fetch the archives and store their lines in `target`, a folder per archive;
    returns (source_file, outcome, reason)."""
    if fresh.isEmpty():
        return spark.createDataFrame([], "source_file string, outcome string, reason string")
    fetched = fetch.fetch_available(fresh, f"{work}/downloads").join(fresh.select("file_url", "source_file"), "file_url")
    here = fetched.where(F.col("path").isNotNull())
    staged = archives.unpack_archives(spark, here.select("path"), f"{work}/staged", fail_on_error=False)
    contents = staged.groupBy(F.col("archive_path").alias("path")).agg(F.first("error", ignorenulls=True).alias("error"), F.lit(True).alias("has_csv"))
    problem = F.when(F.col("path").isNotNull() & F.col("has_csv").isNull(), F.lit("the archive holds no CSV file")).otherwise(F.col("error"))
    outcomes = checkpointed(
        fetched.join(contents, "path", "left").select(
            "source_file", F.when(problem.isNotNull(), UNREADABLE).otherwise(F.col("outcome")).alias("outcome"), F.coalesce(problem, "reason").alias("reason")
        )
    )
    for row in outcomes.where(F.col("outcome") != fetch.FETCHED).collect():
        log.warning("ledger archive %s is %s: %s", row.source_file, row.outcome, row.reason)
    if paths := archives.staged_paths(staged):
        names = staged.join(here.select(F.col("path").alias("archive_path"), "source_file"), "archive_path")
        names = names.select(F.substring_index("staged", "/", -1).alias("file_name"), "source_file")
        rows = delimited.read_ledger_csv(spark, paths, with_file_name=True).rows.drop("source_file").join(F.broadcast(names), "file_name")
        ledger_rows(rows, rules).write.partitionBy("source_file").parquet(target)
    return outcomes


def read_synced_ledger(spark: SparkSession, store: str) -> DataFrame:
    """The lines of every archive that the last visit found on the site, with the
    visit that last fetched them."""
    held = read_current(spark, f"{store}/archives").where(F.col("load").isNotNull()).select("source_file", "load", "fetched_in")
    if held.isEmpty():
        raise FileNotFoundError(f"no ledger line is stored in {store}")
    schema = f"line_id long, period string, operator_id string, account string, movement {DEFAULT_RULES.amount_type}, load string, source_file string"
    lines = spark.read.schema(schema).parquet(f"{store}/lines")
    return lines.join(F.broadcast(held), ["source_file", "load"]).select(*STORED_COLUMNS, "fetched_in")
