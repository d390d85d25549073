"""Token ids of a corpus in compact binary files.

A file holds documents in ascending order of id, in shards of a few million
token ids. Each shard is compressed by a grammar of its own (Re-Pair): frequent
pairs of neighbouring ids are replaced by new symbols, again and again. A shard
stores the rules, the length that each rule expands to, and the remaining
symbols, so a reader can jump to any document and expand just that part.

The shards are rows of a Parquet dataset, so Spark's committed writes and any
file system it knows serve for them.

Null texts are empty documents, which hold the end id alone. A document longer than a
shard makes a shard of its own. Repeated ids keep all their documents, next to each
other; other columns are not read; an empty table gives an empty dataset.
"""

from __future__ import annotations

from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.llm.batches import ranges, text_slices, texts_of
from carelake.llm.bpe import round_encoder
from carelake.session import ship_package

SHARD_IDS = 1 << 22
RULES_PER_ROUND = 3000
LEAST_REPEATS = 32
HASH_BITS = 20

SHARD = "shard long, n_ids long, doc_ids array<long>, ends array<long>, base int, rules binary, lengths binary, wide boolean, symbols binary"


def compress(ids: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Symbols and rules that expand to `ids`; symbol base + k stands for the
    pair rules[k]. `base` is above every id. Pairs are replaced until none is left
    that repeats LEAST_REPEATS times, which a rule needs to pay for itself.

    Each round counts all neighbouring pairs and replaces the most frequent
    ones from left to right. Pairs are first counted by a hash, so only those
    that can be frequent are told apart.
    """
    symbols, rules = ids.astype(np.uint32), [np.zeros((0, 2), np.uint32)]
    while len(symbols) > 1:
        hashed = symbols[:-1] * np.uint32(0x9E3779B1)
        hashed += symbols[1:] * np.uint32(0x85EBCA77)
        hashed = (hashed >> np.uint32(32 - HASH_BITS)).astype(np.intp)  # as an index, converted once for both uses
        often = np.bincount(hashed, minlength=1 << HASH_BITS)
        ranked = np.partition(often, -RULES_PER_ROUND)[-RULES_PER_ROUND]
        at = np.flatnonzero((often >= max(LEAST_REPEATS, int(ranked))).take(hashed))
        del hashed
        coded = pa.array(symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]).dictionary_encode()
        pairs, which = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        frequent = np.flatnonzero(np.bincount(which, minlength=len(pairs)) >= LEAST_REPEATS)
        if not len(frequent):
            break
        frequent = frequent[np.argsort(pairs[frequent])]
        number = np.full(len(pairs), -1, np.int32)
        number[frequent] = np.arange(len(frequent))
        which = number[which]
        at, which = at[which >= 0], which[which >= 0]
        # Overlapping pairs: every second one of a run of neighbours is replaced.
        fresh = np.append(True, np.diff(at) > 1)
        run_start = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        chosen = (np.arange(len(at)) - run_start) % 2 == 0
        at, which = at[chosen], which[chosen]
        first = base + sum(map(len, rules))
        rules.append(np.stack([pairs[frequent] >> np.uint64(32), pairs[frequent] & np.uint64(0xFFFFFFFF)], axis=1).astype(np.uint32))
        symbols[at] = first + which
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols = symbols[kept]
    return symbols, np.concatenate(rules)


def expansion_lengths(rules: np.ndarray, base: int) -> np.ndarray:
    """How many ids each rule stands for; a rule uses earlier rules only."""
    lengths: list[int] = []
    for left, right in rules.tolist():
        lengths.append((lengths[left - base] if left >= base else 1) + (lengths[right - base] if right >= base else 1))
    return np.array(lengths, np.uint32)


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids that `symbols` stand for."""
    symbols = symbols.astype(np.uint32)
    while len(at := np.flatnonzero(symbols >= base)):
        repeats = np.ones(len(symbols), np.int64)
        repeats[at] = 2
        starts = np.cumsum(repeats) - repeats
        pairs = rules[symbols[at] - base]
        symbols = np.repeat(symbols, repeats)
        symbols[starts[at]], symbols[starts[at] + 1] = pairs[:, 0], pairs[:, 1]
    return symbols


class Shard:
    """A stored shard, read by position."""

    def __init__(self, row: dict):
        self.base = row["base"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], "<u4" if row["wide"] else "<u2")
        self.lengths = np.append(np.ones(self.base, np.int64), np.frombuffer(row["lengths"], "<u4"))
        self.ends = np.cumsum(self.lengths[self.symbols])
        # What every symbol stands for, one after another. A rule replaced LEAST_REPEATS pairs, so this is far smaller than the ids.
        self.expanded = expand(np.arange(len(self.lengths)), self.rules, self.base)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at positions start to stop, expanding only the symbols there."""
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        symbols = self.symbols[first : last + 1]
        return self.expanded[ranges(self.starts[symbols], self.lengths[symbols])][start - before : stop - before]


def _shard_row(number: int, doc_ids: list, ids: list[np.ndarray], base: int) -> dict:
    joined = np.concatenate(ids)
    symbols, rules = compress(joined, base)
    wide = base + len(rules) > 1 << 16
    return {
        "shard": number,
        "n_ids": len(joined),
        "doc_ids": doc_ids,
        "ends": np.cumsum([len(x) for x in ids]),
        "base": base,
        "rules": rules.astype("<u4").tobytes(),
        "lengths": expansion_lengths(rules, base).astype("<u4").tobytes(),
        "wide": wide,
        "symbols": symbols.astype("<u4" if wide else "<u2").tobytes(),
    }


SHARD_TYPES = pa.schema(
    [
        ("shard", pa.int64()),
        ("n_ids", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("ends", pa.list_(pa.int64())),
        ("base", pa.int32()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("wide", pa.bool_()),
        ("symbols", pa.binary()),
    ]
)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int) -> None:
    """Encode every whole text of `docs` (doc_id, text), add `end_id` to each,
    and store all of them at `path`, which must not exist yet."""
    ship_package(docs.sparkSession)
    definition = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text("utf-8"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = round_encoder(definition.value)
        base = max(encoder.library.get_vocab_size(), end_id + 1)
        number = TaskContext.get().partitionId() << 32
        doc_ids: list = []
        held: list[np.ndarray] = []
        size = 0
        for part in text_slices(batches, "text", 2 << 20):
            ids, offsets = encoder.encode(texts_of(part, "text"))
            for doc_id, start, stop in zip(part.column("doc_id").to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist()):
                doc_ids.append(doc_id)
                held.append(np.append(ids[start:stop], np.int32(end_id)))
                size += stop - start + 1
                if size >= SHARD_IDS:
                    yield pa.RecordBatch.from_pylist([_shard_row(number, doc_ids, held, base)], SHARD_TYPES)
                    number, doc_ids, held, size = number + 1, [], [], 0
        if held:
            yield pa.RecordBatch.from_pylist([_shard_row(number, doc_ids, held, base)], SHARD_TYPES)

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, SHARD).write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str, only: list[int] | None = None) -> DataFrame:
    """Documents stored at `path`: doc_id, `start` (ids of all documents before
    it), `n_tokens`, and `ids`, little-endian unsigned 32-bit integers.

    With `only`, just those documents are expanded.
    """
    ship_package(spark)
    shards = spark.read.schema(SHARD).parquet(path)
    if only is not None:
        wanted = F.array(*map(F.lit, only)).cast("array<long>")
    # One row per shard, so the running sum is over a small table.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = spark.read.schema(SHARD).parquet(path).select("shard", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("first"))
    located = shards.join(first, "shard")
    if only is not None:
        located = located.where(F.arrays_overlap("doc_ids", wanted))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                shard, ends = Shard(row), row["ends"]
                spans = [x for x in zip(row["doc_ids"], [0, *ends], ends) if only is None or x[0] in only]
                for k in range(0, len(spans), 1000):
                    some = spans[k : k + 1000]
                    yield _expanded(shard, some, row["first"], whole=only is None)

    return located.mapInArrow(run, "doc_id long, start long, n_tokens long, ids binary")


def _expanded(shard: Shard, spans: list[tuple], first: int, whole: bool) -> pa.RecordBatch:
    if whole:  # neighbours in the shard: one expansion for all
        origin = spans[0][1]
        ids = shard.ids(origin, spans[-1][2]).astype("<u4")
        found = [ids[a - origin : b - origin].tobytes() for _, a, b in spans]
    else:
        found = [shard.ids(a, b).astype("<u4").tobytes() for _, a, b in spans]
    return pa.RecordBatch.from_pydict(
        {
            "doc_id": pa.array([d for d, _, _ in spans], pa.int64()),
            "start": pa.array([first + a for _, a, _ in spans], pa.int64()),
            "n_tokens": pa.array([b - a for _, a, b in spans], pa.int64()),
            "ids": pa.array(found, pa.binary()),
        }
    )
