"""Text files and ZIP archives written by many tasks each.

The tasks that render lines stream them into parts, deflated ones for an archive, so
lines need no sorting or moving, however many a file has. Then one task per file or
archive copies its finished parts into it.
"""

from __future__ import annotations

import contextlib
import io
import zipfile
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from carelake.session import ship_package
from carelake.sinks.workbooks import safe_file_part
from carelake.sources.files import append_files, file_size, published_output


class Part(NamedTuple):
    """A written piece of a text file: its path, and length and CRC-32 of its text."""

    path: str
    length: int
    crc: int


class _PartWriter:
    """Writes texts into a part, which other parts can follow: a deflated one ends at a
    full byte and leaves the stream open."""

    def __init__(self, path: str, out, deflated: bool):
        self.path, self.out, self.length, self.crc = path, out, 0, 0
        self.packer = zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS) if deflated else None

    def write(self, text: bytes) -> None:
        self.length += len(text)
        self.crc = zlib.crc32(text, self.crc)
        self.out.write(self.packer.compress(text) if self.packer else text)

    def finish(self) -> Part:
        if self.packer:
            self.out.write(self.packer.flush(zlib.Z_FULL_FLUSH))
        return Part(self.path, self.length, self.crc)


# An entry of an archive: its name, its first bytes, and the deflated parts that follow.
Entry = tuple[str, bytes, list[Part]]


def write_parts(lines: DataFrame, folder: str, encoding: str, *keys: str, deflated: bool = False) -> dict[tuple[str, ...], list[Part]]:
    """Write column `value` of `lines` verbatim as text and return the written files by
    their value of `keys`, in the order of the tasks that wrote them. A task keeps one file
    open for each value of `keys` that it meets."""
    codec = python_codec(encoding)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writers = TaskContext.get().partitionId(), {}
        with contextlib.ExitStack() as files:
            for batch in batches:
                groups = pa.Table.from_batches([batch]).group_by(list(keys), use_threads=False).aggregate([("value", "list")])
                texts = pc.binary_join(groups["value_list"], "\n")
                for text, *key in zip(texts.to_pylist(), *(groups[k].to_pylist() for k in keys)):
                    key = tuple(key)
                    if key not in writers:
                        path = f"{folder}/{safe_file_part(chr(10).join(map(str, key)))}/part-{task:06d}"
                        writers[key] = _PartWriter(path, files.enter_context(published_output(path)), deflated)
                    writers[key].write(f"{text}\n".encode(codec, "replace"))
            written = [dict(zip(keys, key)) | writer.finish()._asdict() for key, writer in writers.items()]
        if written:
            yield pa.RecordBatch.from_pylist(written, schema)

    schema = pa.schema([*((k, pa.string()) for k in keys), ("path", pa.string()), ("length", pa.int64()), ("crc", pa.int64())])
    ship_package(lines.sparkSession)
    columns = ", ".join([*(f"`{k}` string" for k in keys), "path string, length long, crc long"])
    parts = defaultdict(list)
    for row in sorted(lines.select(*keys, "value").mapInArrow(write, columns).collect(), key=lambda r: r.path):
        parts[tuple(row[: len(keys)])].append(Part(*row[len(keys) :]))
    return dict(parts)


def python_codec(encoding: str) -> str:
    return encoding.replace("windows-", "cp")


def first_line(header: str, encoding: str) -> bytes:
    return f"{header}\n".encode(python_codec(encoding))


def write_line_files(lines: DataFrame, folder: str, header: str, encoding: str) -> list[str]:
    """Write column `value` of `lines` as one text file in `folder` per value of `_file`,
    which names it; each starts with `header`. One task joins the parts of a file."""
    head = first_line(header, encoding)

    def join(file: tuple[str, list[Part]]) -> str:
        target, parts = file
        with published_output(target) as out:
            out.write(head)
            append_files((p.path for p in parts), out)
        return target

    parts = write_parts(lines, f"{folder}.parts", encoding, "_file")
    return _each(lines.sparkSession, [(f"{folder}/{name}", written) for (name,), written in parts.items()], lambda f: sum(p.length for p in f[1]), join)


def _crc_product(a: int, b: int) -> int:
    """The product of two polynomials modulo that of CRC-32, highest power in bit 0."""
    product = 0
    for bit in range(31, -1, -1):
        if a >> bit & 1:
            product ^= b
        b = b >> 1 ^ (0xEDB88320 if b & 1 else 0)
    return product


def joined_crc(first: int, second: int, second_length: int) -> int:
    """CRC-32 of two texts in a row, from the CRC-32 of each."""
    power = 1 << 23  # x to the 8th: one byte further
    while second_length:
        if second_length & 1:
            first = _crc_product(power, first)
        power = _crc_product(power, power)
        second_length >>= 1
    return first ^ second


def _add_entry(packed: zipfile.ZipFile, name: str, head: bytes, parts: Sequence[Part]) -> None:
    """Append an entry of `head` and the deflated `parts`, whose bytes are copied as they are."""
    start = io.BytesIO()
    writer = _PartWriter(name, start, deflated=True)
    writer.write(head)
    first, end = writer.finish(), zlib.compressobj(1, zlib.DEFLATED, -zlib.MAX_WBITS).flush()
    info = zipfile.ZipInfo(name)
    info.compress_type, info.header_offset = zipfile.ZIP_DEFLATED, packed.fp.tell()
    info.file_size = first.length + sum(p.length for p in parts)
    info.CRC = reduce(lambda crc, part: joined_crc(crc, part.crc, part.length), parts, first.crc)
    info.compress_size = len(start.getvalue()) + sum(file_size(p.path) for p in parts) + len(end)
    packed.fp.write(info.FileHeader(zip64=True) + start.getvalue())
    append_files((p.path for p in parts), packed.fp)
    packed.fp.write(end)
    packed.start_dir = packed.fp.tell()
    packed.filelist.append(info)


def pack_archives(spark: SparkSession, archives: Mapping[str, Sequence[Entry]]) -> list[str]:
    """Write a ZIP archive with these entries under every path. One task puts an archive
    together from parts that the tasks which wrote them have deflated."""

    def pack(archive: tuple[str, Sequence[Entry]]) -> str:
        target, entries = archive
        with published_output(target) as raw, zipfile.ZipFile(raw, "w") as packed:
            for entry in entries:
                _add_entry(packed, *entry)
        return target

    return _each(spark, list(archives.items()), lambda a: sum(p.length for _, _, parts in a[1] for p in parts), pack)


def _each(spark: SparkSession, files: list, length: Callable, write: Callable) -> list[str]:
    """Paths of the files that `write` makes, a task for each, the longest first."""
    ship_package(spark)
    largest_first = sorted(files, key=length, reverse=True)
    return sorted(spark.sparkContext.parallelize(largest_first, max(1, len(files))).map(write).collect())
