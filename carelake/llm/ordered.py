"""Digests of long ordered groups, read as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.session import ship_package

EMPTY_SHA256 = hashlib.sha256().hexdigest()


def ordered_digests(rows: DataFrame, keys: list[str], order: list[str], piece: str, separator: str, spelled: str | None = None) -> DataFrame:
    """Per group of `keys`, as `sha256` the digest of its `piece` texts in `order`
    with `separator` between them, null ones left out; and as `spelled` the texts of
    the column `spelled` after each other.

    A digest needs its texts in one order, so a group streams through one task,
    which holds the digest's state and the spelled text alone.
    """
    ship_package(rows.sparkSession)
    columns = [*keys, piece, *([spelled] if spelled else [])]
    fields = [rows.schema[k] for k in keys]
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, digest, letters, between = None, hashlib.sha256(), bytearray(), b""
        schema, done = None, []
        for batch in batches:
            schema = pa.schema([*(batch.schema.field(k) for k in keys), pa.field("sha256", pa.string()), pa.field("spelled", pa.string())])
            for *key, text, letter in zip(*(batch.column(c).to_pylist() for c in columns), *([] if spelled else [[None] * batch.num_rows])):
                if key != group:
                    if group is not None:
                        done.append((*group, digest.hexdigest(), letters.decode()))
                    group, digest, letters, between = key, hashlib.sha256(), bytearray(), b""
                letters += (letter or "").encode()
                if text is not None:
                    digest.update(between + text.encode())
                    between = separator.encode()
            if done:
                yield _batch(done, schema)
                done = []
        if group is not None:
            yield _batch([(*group, digest.hexdigest(), letters.decode())], schema)

    placed = rows.select(*dict.fromkeys([*columns, *order])).repartition(*keys).sortWithinPartitions(*keys, *order)
    return placed.select(*columns).mapInArrow(run, f"{types}, sha256 string, spelled string")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
