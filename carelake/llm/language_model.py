"""Stupid-backoff scores of documents under the n-gram counts of their corpus.

A word's score is the share of its n-gram among the occurrences of the n-gram's
first words; if the n-gram is unseen, the share for the next shorter one times a
constant. Every n-gram of a document in the corpus occurs there at least once, where it
is being scored; with `least_count` 2, one that occurs nowhere else counts as unseen.
Single words always count.

Documents are dealt into blocks. Each block sends its distinct n-grams with their
numbers to the count table, which is partitioned by their hash; a partition adds
up what it gets and answers every block with the totals, in the order asked. So a
very frequent n-gram costs one entry per block, and the answers need no keys.
Joined to the block's own n-grams again, they are summed per document.

Words are what white space separates, without regard to ASCII case. Null and
empty texts have no words and a null score; repeated rows count as often as they
occur, and get equal scores. Only the id and the text are read.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from carelake.llm.rolling import PartHashes, mixed
from carelake.session import ship_package

BACKOFF = 0.4
BLOCK_BYTES = 8 << 20

SPACES = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


@F.pandas_udf(BinaryType())
def compressed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: zlib.compress(text.encode(), 1), na_action="ignore")


def plain_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a compressed column as one array of bytes, and where each starts
    (one more than rows); null counts as empty."""
    plain = [zlib.decompress(text) if text else b"" for text in texts.to_pylist()]
    return np.frombuffer(b"".join(plain), np.uint8), np.cumsum([0, *map(len, plain)])


def word_hashes(docs: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each document."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for batch in docs.select(["text"]).combine_chunks().to_batches():
        for start in range(0, batch.num_rows, 500):
            data, offsets = plain_bytes(batch.slice(start, 500).column(0))
            gap = np.append(True, SPACES[data])
            first = np.zeros(len(data) + 1, bool)
            first[offsets] = True  # words end with their document
            edge = first | gap
            starts = np.flatnonzero(edge[:-1] & ~gap[1:])
            stops = np.flatnonzero(np.append(SPACES[data], True)[: len(data) + 1] | first)
            stops = stops[np.searchsorted(stops, starts, side="right")]
            found.append(PartHashes(LOWER[data]).of(starts, stops))
            counts.append(np.diff(np.searchsorted(starts, offsets)))
    return np.concatenate(found), np.concatenate(counts)


def packed(numbers: np.ndarray) -> bytes:
    """The numbers compressed: the lowest bytes of all, then the next ones, so that
    small numbers have long runs of zeros. Repeated strings are not looked for."""
    coder = zlib.compressobj(1, strategy=zlib.Z_RLE)
    return coder.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes()) + coder.flush()


def unpacked(data: bytes, kind: type) -> np.ndarray:
    return np.frombuffer(zlib.decompress(data), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


class Grams:
    """The n-grams of a block's documents."""

    def __init__(self, docs: pa.Table, order: int):
        words, self.counts = word_hashes(docs)
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.counts) - self.counts, self.counts)
        self.ends = [np.flatnonzero(place >= n) for n in range(order)]  # last words of the (n + 1)-grams
        keys, key = [], words
        for n, ends in enumerate(self.ends):
            if n:
                key = np.append(np.uint64(0), mixed(key[:-1] + np.uint64(n)) ) + words
            keys.append(np.maximum(mixed(key[ends]), np.uint64(1)))
        # Key 0 stands for the number of all words.
        self.keys, self.which, self.times = np.unique(np.concatenate([np.zeros(1, np.uint64), *keys]), return_inverse=True, return_counts=True)
        self.times[0] = len(words)

    def scores(self, totals: np.ndarray, least_count: int) -> np.ndarray:
        """Sum of the logarithms of the words' scores, per document."""
        total, seen = totals[self.which[1:]].astype(np.float64), []
        n_words = int(self.counts.sum())
        start = 0
        for ends in self.ends:
            level = np.zeros(n_words)
            level[ends] = total[start : start + len(ends)]
            seen.append(level)
            start += len(ends)
        share = seen[0] / max(float(totals[0]), 1.0)
        for ends, shorter, level in zip(self.ends[1:], seen, seen[1:]):
            before = np.append(1.0, shorter[:-1])[ends]
            share[ends] = np.where(level[ends] >= least_count, level[ends] / np.maximum(before, 1.0), BACKOFF * share[ends])
        logs = np.append(0.0, np.cumsum(np.log10(share)))
        ends = np.cumsum(self.counts)
        return logs[ends] - logs[ends - self.counts]


def score(docs: DataFrame, order: int = 3, least_count: int = 1) -> DataFrame:
    """(doc_id, n_words, score) of every document; `score` is the mean logarithm
    (base 10) of its words' scores. N-grams of two words and more that occur fewer
    than `least_count` times count as unseen."""
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = size // BLOCK_BYTES + 1
    part_bits = (2 * order * n_blocks // 3).bit_length()
    kind = docs.schema["doc_id"].dataType.simpleString()
    blocks = docs.select("doc_id", compressed("text").alias("text"), F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(n_blocks)).alias("block"))

    def ask(docs: pa.Table) -> pa.Table:
        grams = Grams(docs, order)
        parts = (grams.keys >> np.uint64(64 - part_bits)).astype(np.int64)
        cuts = np.searchsorted(parts, np.arange((1 << part_bits) + 1)).tolist()
        rows = [(part, a, b) for part, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
        return pa.table(
            {
                "block": pa.array([docs["block"][0].as_py()] * len(rows), pa.int64()),
                "part": pa.array([part for part, _, _ in rows], pa.int64()),
                "keys": pa.array([packed(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for _, a, b in rows], pa.binary()),
                "times": pa.array([packed(grams.times[a:b].astype(np.uint32)) for _, a, b in rows], pa.binary()),
            }
        )

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(unpacked(x, np.uint64), dtype=np.uint64) for x in asked["keys"].to_pylist()]
        times = np.concatenate([unpacked(x, np.uint32) for x in asked["times"].to_pylist()])
        _, which = np.unique(np.concatenate(keys), return_inverse=True)
        totals = np.bincount(which, weights=times)[which].astype(np.uint64)
        cuts = np.cumsum([0, *map(len, keys)]).tolist()
        return pa.table({"block": asked["block"], "part": asked["part"], "totals": pa.array([packed(totals[a:b]) for a, b in zip(cuts, cuts[1:])], pa.binary())})

    def add_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(docs, order)
        totals = np.concatenate([unpacked(x, np.uint64) for x in answers.sort_by("part")["totals"].to_pylist()])
        scores = grams.scores(totals, least_count)
        mean = np.divide(scores, grams.counts, out=np.full(len(scores), np.nan), where=grams.counts > 0)
        return pa.table({"doc_id": docs["doc_id"], "n_words": pa.array(grams.counts, pa.int64()), "score": pa.array(mean, pa.float64(), from_pandas=True)})

    asked = blocks.groupBy("block").applyInArrow(ask, "block long, part long, keys binary, times binary")
    answers = asked.groupBy("part").applyInArrow(answer, "block long, part long, totals binary")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, f"doc_id {kind}, n_words long, score double")
