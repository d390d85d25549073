"""Executor-side file access by path or URI (local disk, HDFS, object stores),
through Arrow's file systems."""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Iterator, Sequence
from urllib.parse import unquote, urlparse

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import SparkSession

from carelake.session import ship_package

_BUFFER = 1 << 20


def _resolve(uri: str):
    parsed = urlparse(uri)
    if parsed.scheme in ("", "file"):
        return pafs.LocalFileSystem(), unquote(parsed.path) if parsed.scheme else uri
    return pafs.FileSystem.from_uri(uri)


def open_input(uri: str):
    """A seekable binary file for `uri`."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


def file_size(uri: str) -> int:
    fs, path = _resolve(uri)
    return fs.get_file_info(path).size


def open_output(uri: str):
    """A binary output stream creating `uri` (parent folders included)."""
    fs, path = _resolve(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    return fs.open_output_stream(path)


@contextlib.contextmanager
def published_output(uri: str):
    """An output stream whose file appears under `uri` only once it is
    complete: the bytes go to a temporary name that is moved into place on
    success and removed on failure. A retried task therefore never leaves a
    half-written file under the final name."""
    fs, path = _resolve(uri)
    parent = path.rsplit("/", 1)[0]
    if parent:
        fs.create_dir(parent, recursive=True)
    temporary = f"{path}.writing-{uuid.uuid4().hex}"
    stream = fs.open_output_stream(temporary)
    try:
        yield stream
        stream.close()
        fs.move(temporary, path)
    except BaseException:
        if not stream.closed:
            stream.close()
        fs.delete_file(temporary)
        raise


def append_files(parts: Iterable[str], out) -> None:
    """Copy the bytes of `parts`, one after another, to the open stream `out`."""
    for part in parts:
        with open_input(part) as stored:
            while chunk := stored.read(_BUFFER):
                out.write(chunk)


def join_files(spark: SparkSession, parts: Sequence[str], target: str, skip_first_byte_of: str | None = None) -> None:
    """Write `parts` one after another into the new file `target`.

    A task of an executor streams them in bounded buffers, so no byte passes the Spark
    driver; `skip_first_byte_of` names a part whose first byte is dropped.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with published_output(target) as joined:
            for batch in batches:
                for part in batch["path"]:
                    with open_input(part) as stored:
                        if part == skip_first_byte_of:
                            stored.read(1)
                        while chunk := stored.read(_BUFFER):
                            joined.write(chunk)
        yield pd.DataFrame({"path": [target]})

    ship_package(spark)
    ordered = spark.createDataFrame([(path,) for path in parts], "path string").coalesce(1)
    ordered.mapInPandas(run, "path string").collect()
