"""The listing pages of a site, found from addresses of folders.

A breadth-first search: each round fetches the pages of all folders found so far on
the executors and takes new folders from their links. Rounds are as many as folders
are deep.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import checkpointed, ship_package
from carelake.sources.fetch import opened
from carelake.sources.listing import extract_links

# Links to other orders of the same listing, or to a place inside it.
_QUERY = r"[?#].*$"


def resolved(url: Column, href: Column) -> Column:
    """The address that `href` means on the page at `url`, a folder."""
    host = F.regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*://[^/]*)", 1)
    return (
        F.when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), href)
        .when(href.startswith("//"), F.concat(F.regexp_extract(url, r"^([^/]*)", 1), href))
        .when(href.startswith("/"), F.concat(host, href))
        .otherwise(F.concat(url, F.regexp_replace(href, r"^(\./)+", "")))
    )


def _read_pages(index: str, timeout: float):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            pages = []
            for url in batch["url"]:
                try:
                    with opened(url + index, timeout) as (body, _):
                        pages.append(body.read().decode("utf-8", errors="replace"))
                except Exception as exc:
                    raise RuntimeError(f"cannot read the listing {url}: {exc}") from exc
            yield batch.assign(html=pages)

    return run


def crawl(spark: SparkSession, folders: Sequence[str], follow: str, index: str = "", timeout: float = 60.0) -> DataFrame:
    """(page_id, url, html) of the listings of `folders` and of every folder below
    them that links matching `follow` lead to.

    Addresses end with a slash. `index` is the name of the page that lists a folder,
    where the address of the folder alone does not give it, as on a mirror. A listing
    that cannot be read fails the crawl.
    """
    ship_package(spark)
    waiting = spark.createDataFrame([(f.rstrip("/") + "/",) for f in folders], "url string").distinct()
    pages = None
    while True:
        n = spark.sparkContext.defaultParallelism
        fetched = checkpointed(waiting.repartition(n, "url").mapInPandas(_read_pages(index, timeout), "url string, html string"))
        pages = fetched if pages is None else pages.unionByName(fetched)
        links = extract_links(fetched.withColumn("page_id", F.lit(0).cast("long"))).withColumn("href", F.regexp_replace("href", _QUERY, ""))
        found = links.where(F.col("href").rlike(follow)).select("url", F.concat(F.regexp_replace(resolved(F.col("url"), F.col("href")), "/+$", ""), F.lit("/")).alias("found"))
        below = found.where(F.col("found").startswith(F.col("url")) & ~F.col("found").contains("/../"))
        waiting = checkpointed(below.select(F.col("found").alias("url")).distinct().join(pages, "url", "left_anti"))
        if waiting.isEmpty():
            return pages.select(F.xxhash64("url").alias("page_id"), "url", "html")
