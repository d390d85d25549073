"""Download files and pages on the executors.

Each task fetches its share of the manifest over HTTP(S), or from a file system
for a mirror, and streams the body to the shared staging folder in bounded buffers,
one sub-folder per URL so that equal file names never collide. `fetch_files` fails
on any bad status or transfer error, naming the file; `fetch_available` reports an
outcome for every file and goes on.
"""

from __future__ import annotations

import contextlib
import hashlib
import urllib.request
from collections.abc import Iterator
from urllib.error import HTTPError

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.files import open_input, published_output
from carelake.session import checkpointed, ship_package

FETCH_SCHEMA = "file_url string, file_name string, path string, bytes long, status int"
FETCHED, ABSENT, FAILED = "fetched", "absent", "failed"
GONE = (404, 410)
_BUFFER = 1 << 16


@contextlib.contextmanager
def opened(url: str, timeout: float):
    """The body behind `url` as a stream, and its status."""
    if url.startswith(("http://", "https://")):
        with urllib.request.urlopen(url, timeout=timeout) as response:
            yield response, int(response.status)
    else:
        with open_input(url) as stored:
            yield stored, 200


def _fetch_one(url: str, target: str, timeout: float) -> tuple[int, int]:
    with opened(url, timeout) as (body, status), published_output(target) as sink:
        size = 0
        while chunk := body.read(_BUFFER):
            sink.write(chunk)
            size += len(chunk)
    return size, status


def _fetch(dest: str, timeout: float, strict: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for url, name in zip(batch["file_url"], batch["file_name"]):
                target = f"{dest}/{hashlib.sha1(url.encode()).hexdigest()[:16]}/{name}"
                try:
                    out.append((url, name, target, *_fetch_one(url, target, timeout), FETCHED, None))
                except Exception as exc:
                    if strict:
                        raise RuntimeError(f"download of {url} failed: {exc}") from exc
                    gone = isinstance(exc, FileNotFoundError) or isinstance(exc, HTTPError) and exc.code in GONE
                    out.append((url, name, None, None, getattr(exc, "code", None), ABSENT if gone else FAILED, f"{type(exc).__name__}: {exc}"))
            columns = ["file_url", "file_name", "path", "bytes", "status", "outcome", "reason"]
            yield pd.DataFrame(out, columns=columns).astype({"bytes": "Int64", "status": "Int32"})

    return run


def _fetched(manifest: DataFrame, dest: str, timeout: float, tasks: int | None, strict: bool) -> DataFrame:
    ship_package(manifest.sparkSession)
    files = manifest.select("file_url", "file_name").dropDuplicates(["file_url"])
    n = tasks or manifest.sparkSession.sparkContext.defaultParallelism
    return checkpointed(files.repartition(n, "file_url").mapInPandas(_fetch(dest, timeout, strict), f"{FETCH_SCHEMA}, outcome string, reason string"))


def fetch_files(manifest: DataFrame, dest: str, timeout: float = 300.0, tasks: int | None = None) -> DataFrame:
    """Fetch every manifest row (file_url, file_name) into `dest`.

    The result is materialised (checkpointed) so that each file is fetched
    once; its rows are (file_url, file_name, path, bytes, status).
    """
    return _fetched(manifest, dest, timeout, tasks, strict=True).drop("outcome", "reason").orderBy(F.col("file_name"))


def fetch_available(manifest: DataFrame, dest: str, timeout: float = 300.0, tasks: int | None = None) -> DataFrame:
    """As `fetch_files`, but a file that cannot be fetched gives a row too: `outcome`
    is fetched, absent (the source has no such file) or failed, with the `reason`."""
    return _fetched(manifest, dest, timeout, tasks, strict=False)
