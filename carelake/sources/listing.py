"""Directory listing pages of the open-data site: anchors, file manifests and
the latest year folder.

Pages are rows (page_id, url, html); every step is a column expression over
them, so any number of listings is handled in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_COMMENT = r"(?s)<!--.*?-->"
# An opening <a ...> tag, any case; attribute values may be quoted either way and
# may hold a '>'.
_ANCHOR = r"""(?i)<a(\s(?:"[^"]*"|'[^']*'|[^>"'])*)?>"""
# One attribute with its value, quoted either way or not at all. Values are taken
# whole, so nothing inside them passes for another attribute.
_ATTRIBUTE = r"""(?s)([^\s=>"'/]+)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)"""

# What a listing shows beside a link: '2026-04-13 09:30' or '13-Apr-2026 09:30', then '1.2M'.
_SHOWN = r"([0-9]+-[0-9A-Za-z]+-[0-9]+[ T][0-9]+:[0-9]+(?::[0-9]+)?)\s*([0-9][0-9.,]*(?:\s?[KMGT])?)?"


def attribute(tag: Column, name: str) -> Column:
    """The value of a tag's attribute `name`, any case, verbatim; null without one."""
    names = F.transform(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 1), F.lower)
    place = F.array_position(names, name)
    value = F.get(F.regexp_extract_all(tag, F.lit(_ATTRIBUTE), 2), (place - 1).cast("int"))
    quoted = value.startswith('"') | value.startswith("'")
    return F.when(place > 0, F.when(quoted, F.substring(value, F.lit(2), F.length(value) - 2)).otherwise(value))


def extract_links(pages: DataFrame) -> DataFrame:
    """(page_id, url, ordinal, href) for every anchor that has an href, in
    document order; values are verbatim, neither trimmed nor resolved."""
    tags = F.regexp_extract_all(F.regexp_replace("html", _COMMENT, ""), F.lit(_ANCHOR), 0)
    hrefs = F.filter(F.transform(tags, lambda tag: attribute(tag, "href")), lambda href: href.isNotNull())
    return pages.select("page_id", "url", F.posexplode(hrefs).alias("pos", "href")).select(
        "page_id", "url", (F.col("pos") + 1).cast("int").alias("ordinal"), "href"
    )


def listed_entries(pages: DataFrame) -> DataFrame:
    """(url, href, modified, size) for every anchor with an href: the time stamp and the
    size that the listing shows after the link, as it writes them, or empty."""
    # Everything from one opening tag to the next belongs to one entry.
    entry = F.explode(F.split(F.regexp_replace("html", _COMMENT, ""), r"(?i)(?=<a\s)")).alias("entry")
    shown = F.regexp_replace(F.regexp_replace("entry", _ANCHOR + r"(?s).*?</a\s*>", ""), r"<[^>]*>|&nbsp;", " ")
    found = pages.select("url", entry).select("url", attribute(F.regexp_extract("entry", _ANCHOR, 0), "href").alias("href"), shown.alias("shown"))
    return found.where(F.col("href").isNotNull()).select(
        "url", "href", F.regexp_extract("shown", _SHOWN, 1).alias("modified"), F.regexp_extract("shown", _SHOWN, 2).alias("size")
    )


@dataclass(frozen=True)
class Selection:
    """Files of the listing pages whose url matches `page_url_pattern`, with
    hrefs starting with `prefix` and ending with `suffix` (case-sensitive)."""

    name: str
    page_url_pattern: str
    prefix: str
    suffix: str


MEMBER_FILES = Selection("member files", r"/beneficiarios/$", "sib_ativo_", ".zip")
LEDGER_FILES = Selection("ledger files", r"/balancetes/[0-9]{4}/$", "", ".zip")
DEFAULT_SELECTIONS = (MEMBER_FILES, LEDGER_FILES)


def select_files(links: DataFrame, selection: Selection) -> DataFrame:
    href = F.col("href")
    return links.where(
        F.col("url").rlike(selection.page_url_pattern)
        & href.startswith(selection.prefix)
        & href.endswith(selection.suffix)
    ).select(
        F.col("url").alias("page_url"),
        F.concat(F.col("url"), href).alias("file_url"),
        F.substring_index(F.concat(F.col("url"), href), "/", -1).alias("file_name"),
    )


def file_manifest(links: DataFrame, selections: Sequence[Selection] = DEFAULT_SELECTIONS) -> DataFrame:
    """Files to load for every selection; a selection matching nothing fails."""
    parts = [select_files(links, s) for s in selections]
    for selection, part in zip(selections, parts):
        if part.isEmpty():
            raise ValueError(f"no {selection.name} found on the listing pages")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def latest_year(links: DataFrame, root_pattern: str = r"/balancetes/$") -> DataFrame:
    """One row: the largest year folder ('2024' or '2024/') on the ledger root
    listing. No such folder fails the job when the row is computed."""
    candidates = links.where(F.col("url").rlike(root_pattern) & F.col("href").rlike(r"^[0-9]{4}/?$"))
    found = candidates.agg(F.max(F.substring(F.col("href"), 1, 4).cast("int")).alias("latest_year"))
    return found.select(
        F.when(F.col("latest_year").isNull(), F.raise_error(F.lit("no year folder on the ledger listing")))
        .otherwise(F.col("latest_year"))
        .cast("int")
        .alias("latest_year")
    )


def year_files(links: DataFrame, year_col: DataFrame, suffix: str = ".zip", root: str = "balancetes") -> DataFrame:
    """Files of the year folder below `root` named by the one-row `year_col` (latest_year)."""
    pages = links.withColumn("_year", F.regexp_extract("url", rf"/{root}/([0-9]{{4}})/$", 1).try_cast("int"))
    chosen = pages.join(F.broadcast(year_col.withColumnRenamed("latest_year", "_year")), "_year", "left_semi")
    return select_files(chosen.drop("_year"), Selection("year files", rf"/{root}/[0-9]{{4}}/$", "", suffix))


# Expected results as DuckDB SQL over the listing pages --------------------

_TAGS = (
    "list_filter(regexp_extract_all(html, '(?i)<a(\\s[^>]*)?>', 0), "
    "lambda x: regexp_matches(x, '(?is)\\shref\\s*=\\s*\"([^\"]*)\"') OR regexp_matches(x, '(?is)\\shref\\s*=\\s*''([^'']*)'''))"
)
_VALUE = (
    "CASE WHEN regexp_matches(x, '(?is)\\shref\\s*=\\s*\"([^\"]*)\"') "
    "THEN regexp_extract(x, '(?is)\\shref\\s*=\\s*\"([^\"]*)\"', 1) "
    "ELSE regexp_extract(x, '(?is)\\shref\\s*=\\s*''([^'']*)''', 1) END"
)
EXTRACT_LINKS_SQL = (
    f"WITH h AS (SELECT page_id, url, list_transform({_TAGS}, lambda x: {_VALUE}) AS hrefs FROM listing_pages) "
    "SELECT page_id, url, CAST(generate_subscripts(hrefs, 1) AS INTEGER) AS ordinal, unnest(hrefs) AS href FROM h"
)
FILE_MANIFEST_SQL = (
    f"WITH l AS ({EXTRACT_LINKS_SQL}) SELECT url AS page_url, url || href AS file_url, "
    "regexp_extract(url || href, '[^/]*$') AS file_name FROM l WHERE "
    "(regexp_matches(url, '/beneficiarios/$') AND starts_with(href, 'sib_ativo_') AND ends_with(href, '.zip')) "
    "OR (regexp_matches(url, '/balancetes/[0-9]{4}/$') AND ends_with(href, '.zip'))"
)
LATEST_YEAR_SQL = (
    f"WITH l AS ({EXTRACT_LINKS_SQL}) SELECT CAST(max(CAST(substr(href, 1, 4) AS INTEGER)) AS INTEGER) AS latest_year "
    "FROM l WHERE regexp_matches(url, '/balancetes/$') AND regexp_full_match(href, '[0-9]{4}/?')"
)
